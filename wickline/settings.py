"""Performance tuning settings, read from the session configuration. They do not affect results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer-valued Spark configuration key and its default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


CHUNK_MINUTES = Setting("spark.wickline.chunkMinutes", 2 * 24 * 60)
"""Length in minutes of the per-symbol time chunk that is sorted and windowed as one window partition.

Two days of one-minute bars stay below the 4,096 rows that Spark's window operator buffers without an
external sorter, which halves its cost. Scale this setting with the bar interval.
"""

BROADCAST_BYTES = Setting("spark.wickline.broadcastBytes", 32 * 1024 * 1024)
"""Maximum measured size in bytes for broadcasting a lookup table. Larger tables use a salted join."""

ROWS_PER_SALT = Setting("spark.wickline.rowsPerSalt", 200_000)
"""Target rows per salt bucket in a salted join. Keys with more rows are split across buckets."""

ROWS_PER_TASK = Setting("spark.wickline.rowsPerTask", 250_000)
"""Target rows per task when sorting, windowing or grouping a large table."""
