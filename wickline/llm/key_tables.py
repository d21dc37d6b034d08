"""Count keys extracted from texts, such as words or byte n-grams, and sum a lookup table's values over them.

A table of corpus counts is unbounded in size, and its key distribution is heavily skewed. The most
frequent keys, up to a fixed limit, are therefore broadcast to every task, and occurrences of the
remaining keys are joined with the table. The sums are exact, and the join has no hot keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.frames import (
    positional_column_names,
    apply_text_kernel,
    restore_columns,
)
from wickline.llm.key_index import KeyIndex
from wickline.llm.texts import TextChunk, chunk_slices, list_array, struct_array
from wickline.workspace import materialize

KeyExtractor = Callable[[TextChunk], tuple[np.ndarray, np.ndarray]]
"""Returns the keys of a chunk of lowercased texts, at least one per text, and the start offset of each text's keys."""

MAX_BROADCAST_KEYS = 2_000_000
_MAX_KEYS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class KeyTable:
    """Lookup table with one row per corpus ``key``, its ``occurrences`` and the columns named in ``values``."""

    rows: DataFrame
    keys_of: KeyExtractor
    values: tuple[str, ...]


def byte_gram_keys(depth: int) -> KeyExtractor:
    """Return an extractor that emits each byte, and the end-of-text marker, with ``depth`` bytes of left context."""
    if not 0 <= depth <= 6:
        raise ValueError("a context has 0 to 6 bytes")
    return lambda chunk: (chunk.byte_grams(depth), chunk.bounds)


def count_keys(
    docs: DataFrame, text: Column, extract_keys: KeyExtractor, **subsets: Column
) -> DataFrame:
    """Count the ``occurrences`` of each ``key`` across all texts and within each named subset.

    Each task pre-aggregates its counts in bounded memory before the shuffle.
    """
    subset_bits = [
        F.when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(subsets.values())
    ]

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(_KeyCounter)
        for batch in batches:
            bitmasks = batch["subsets"].to_numpy()
            for part in chunk_slices(batch["text"]):
                for bitmask in np.unique(bitmasks[part]):
                    keys, _ = extract_keys(
                        TextChunk(
                            batch["text"][part].filter(bitmasks[part] == bitmask),
                            lower=True,
                        )
                    )
                    if counters[bitmask].add(keys) > _MAX_KEYS_PER_TASK:
                        yield from counters.pop(bitmask).batches(bitmask)
        for bitmask, counter in counters.items():
            yield from counter.batches(bitmask)

    tagged_df = docs.select(
        text.alias("text"), sum(subset_bits, F.lit(0)).alias("subsets")
    )
    partial_counts = tagged_df.mapInArrow(
        count_batches, "key long, subsets int, n long"
    )
    subset_sums = [
        F.expr(f"sum(n * getbit(subsets, {i})) AS {name}")
        for i, name in enumerate(subsets)
    ]
    return partial_counts.groupBy("key").agg(
        F.expr("sum(n) AS occurrences"), *subset_sums
    )


class _KeyCounter:
    """Task-local key counts, sorted by key."""

    def __init__(self):
        self._keys = np.zeros(0, np.int64)
        self._counts = np.zeros(0, np.int64)

    def add(self, keys: np.ndarray) -> int:
        """Add the keys to the counts and return the number of distinct keys stored."""
        keys, counts = np.unique(keys.view(np.int64), return_counts=True)
        positions = np.searchsorted(self._keys, keys)
        is_new = np.searchsorted(self._keys, keys, "right") == positions
        self._counts[positions[~is_new]] += counts[~is_new]
        self._keys = np.insert(self._keys, positions[is_new], keys[is_new])
        self._counts = np.insert(self._counts, positions[is_new], counts[is_new])
        return len(self._keys)

    def batches(self, bitmask: np.int32) -> list[pa.RecordBatch]:
        table = pa.table(
            {
                "key": self._keys,
                "subsets": np.full(len(self._keys), bitmask),
                "n": self._counts,
            }
        )
        return table.to_batches(65_536)


def sum_over_keys(
    docs: DataFrame,
    text: Column,
    tables: Sequence[KeyTable],
    keep_cols: Sequence[Column | str],
    broadcast_keys: int,
) -> DataFrame:
    """Return one row per document with ``keep_cols``, ``n_keys_<i>`` for table i, and the sum of each value column.

    The tables must have been built from the same texts. At most ``broadcast_keys`` rows of each are
    collected to the driver.
    """
    lookups = [_FrequentKeys(table, broadcast_keys) for table in tables]
    value_cols = [name for table in tables for name in table.values]

    def look_up_keys(texts: pa.Array) -> pa.Array:
        chunk = TextChunk(texts, lower=True)
        return struct_array(
            **{f"table_{i}": lookup.look_up(chunk) for i, lookup in enumerate(lookups)}
        )

    lookup_schema = ", ".join(
        f"table_{i} {lookup.result_type}" for i, lookup in enumerate(lookups)
    )
    base_df = docs.select(*keep_cols)
    df = docs.select(
        *keep_cols, apply_text_kernel(look_up_keys, lookup_schema, text)
    ).toDF(*positional_column_names(base_df), "found")
    if not all(lookup.is_whole for lookup in lookups):
        # IDs may not be unique, so add a surrogate key and checkpoint to keep it stable.
        df = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
    result_df = df
    for i, (table, lookup) in enumerate(zip(tables, lookups)):
        lookup_result = F.col(f"found.table_{i}")
        sums = {name: lookup_result[name] for name in table.values}
        if not lookup.is_whole:
            rare_df = df.select(
                "serial", F.explode(lookup_result["missed"]).alias("key")
            ).join(table.rows, "key")
            rare_df = rare_df.groupBy("serial").agg(
                *(F.sum(name).alias(name) for name in table.values)
            )
            result_df = result_df.join(rare_df, "serial", "left")
            sums = {
                name: lookup_result[name] + F.coalesce(name, F.lit(0.0))
                for name in table.values
            }
        result_df = result_df.withColumns(
            {**sums, f"n_keys_{i}": lookup_result["n_keys"]}
        )
    return restore_columns(
        result_df, base_df, *(f"n_keys_{i}" for i in range(len(tables))), *value_cols
    )


class _FrequentKeys:
    """In-memory lookup of a table's most frequent keys.

    The occurrence threshold is the lowest power of two that selects at most ``max_keys`` rows.
    """

    def __init__(self, table: KeyTable, max_keys: int):
        df = table.rows.withColumn("octave", F.expr("tinyint(log2(occurrences))"))
        histogram = sorted(df.groupBy("octave").count().collect(), reverse=True)
        top_bins = [
            row.octave
            for row, total in zip(histogram, np.cumsum([n for _, n in histogram]))
            if total <= max_keys
        ]
        top_keys = (
            df.filter(F.col("octave").isin(top_bins))
            .select("key", "octave", *table.values)
            .toArrow()
        )
        top_keys = top_keys.sort_by([("octave", "descending")])
        self.is_whole = len(top_bins) == len(histogram)
        self.result_type = f"struct<n_keys long, missed array<long>, {', '.join(f'{v} double' for v in table.values)}>"
        self._keys_of = table.keys_of
        self._keys = KeyIndex(top_keys["key"].to_numpy())
        # Missing keys get position -1, which selects the appended zero.
        self._values = {
            name: np.append(top_keys[name].to_numpy().astype(np.float64), 0.0)
            for name in table.values
        }

    def look_up(self, chunk: TextChunk) -> pa.StructArray:
        keys, key_offsets = self._keys_of(chunk)
        keys = keys.view(np.int64)
        positions = self._keys.places(keys)
        miss_indices = np.flatnonzero(positions < 0)
        sums = {
            name: np.add.reduceat(values[positions], key_offsets[:-1])
            for name, values in self._values.items()
        }
        missed_keys = list_array(
            keys[miss_indices], np.searchsorted(miss_indices, key_offsets)
        )
        return struct_array(n_keys=np.diff(key_offsets), missed=missed_keys, **sums)
