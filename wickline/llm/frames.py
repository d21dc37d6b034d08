"""Column and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.texts import chunk_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FINGERPRINT_BYTES = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fingerprint(text: Column) -> Column:
    """Return a 96-bit hash of the text. The probability of any collision among 10^11 texts is below 10^-7."""
    return F.unhex(
        F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 2 * FINGERPRINT_BYTES)
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so the optimizer cannot inline it into downstream filters or lambdas."""
    return F.explode(F.array(expr))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Return a select expression that runs a kernel over chunks of whole texts. Other columns stay in the JVM."""

    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk_slice]) for chunk_slice in chunk_slices(texts)]
        )

    return evaluate_once(F.arrow_udf(apply_to_chunks, result_type)(text))


def seeded_sample(rows: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows of a materialized DataFrame by content hash, into one partition.

    A plain top-k would send ``max_rows`` rows from every task to a single task, so the rows are prefiltered.
    """
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(2**52))
    prefiltered_df = rows.filter(
        row_hash < 2**52 * (2 * max_rows + 100) / max(rows.count(), 1)
    )
    return prefiltered_df.distinct().orderBy(row_hash).limit(max_rows)


def positional_column_names(rows: DataFrame) -> list[str]:
    return [f"_{i}" for i in range(len(rows.columns))]


def stash_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Rename the input columns by position to avoid name collisions, and append the given working columns."""
    return rows.select("*", *working_cols.values()).toDF(
        *positional_column_names(rows), *working_cols
    )


def restore_columns(
    stashed_df: DataFrame, rows: DataFrame, *result_cols: str
) -> DataFrame:
    """Undo :func:`stash_columns` and keep the result columns, which replace input columns of the same name."""
    replaced_names = {name.lower() for name in result_cols}
    name_pairs = zip(positional_column_names(rows), rows.columns)
    restored_cols = [
        F.col(stashed).alias(name)
        for stashed, name in name_pairs
        if name.lower() not in replaced_names
    ]
    return stashed_df.select(*restored_cols, *result_cols)
