"""Choose the number of shuffle partitions from the row count.

Spark sizes tasks by compressed shuffle bytes and never exceeds the session's shuffle partition count.
Narrow rows that widen after the shuffle, in windows or aggregation buffers, can then exhaust a task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wickline.settings import ROWS_PER_TASK
from wickline.sources.files import SharedPath

# Slightly below the size of one bar in Parquet.
_STORED_BYTES_PER_ROW = 24
_MAX_SAMPLED_FILES = 32


def estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count from input file sizes without running a Spark job. Return 0 if there are no files."""
    files = sorted(df.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    sampled_bytes = sum(
        SharedPath(df.sparkSession, unquote(file)).size() for file in sampled_files
    )
    return math.ceil(
        sampled_bytes * len(files) / len(sampled_files) / _STORED_BYTES_PER_ROW
    )


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count for ``n_rows``, or ``None`` to let Spark choose if one task per core is enough."""
    required_partitions = math.ceil(n_rows / ROWS_PER_TASK.get(spark))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    # With fewer partitions than the session default, a downstream join would shuffle the rows again.
    return max(required_partitions, shuffle_partitions)


def repartition_if_large(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition a large DataFrame by ``keys`` to bound task size in a subsequent aggregation or join.

    A small DataFrame is returned unchanged. ``n_rows`` defaults to :func:`estimate_row_count`.
    """
    num_partitions = choose_num_partitions(
        df.sparkSession, estimate_row_count(df) if n_rows is None else n_rows
    )
    return df.repartition(num_partitions, *keys) if num_partitions else df
