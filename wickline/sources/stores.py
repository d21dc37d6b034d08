"""Crash-safe tables on plain Parquet that jobs can update in place.

Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.functions.numeric import quoted
from wickline.functions.times import MINUTES_PER_DAY, period_number
from wickline.operators.ranking import get_latest_per_key
from wickline.operators.sizing import repartition_if_large
from wickline.sources.files import SharedPath
from wickline.sources.tables import create_empty_df

_STAGED = "staged"
_LAID_OUT = "laid out"
_PUBLISHED = "published"
_MAX_RANGES = 32
_COMPACTION_FILE_THRESHOLD = 16


def repartition_for_write(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` to write one file per key. Rows per key must be bounded by a time period.

    The partition count is explicit because file creation dominates the cost, which AQE coalescing ignores.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def restore_empty_partition_values(
    rows: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Restore empty strings in string partition columns, which Spark reads back as null."""
    return rows.fillna("", list(partition_by)) if partition_by else rows


class DatePartitionedTable:
    """A table stored in ``folder/data``, partitioned by date and optionally by additional columns.

    Spark overwrites a partition by deleting it and then moving the new files in. A crash between
    those steps would lose rows derived from the table itself, so :meth:`update` writes them to a
    write-ahead journal first, and :meth:`recover` completes any interrupted update. The initial load
    has nothing to overwrite, so its journal uses the table's partitioning and is committed by a rename.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, partition_by: Sequence[str]
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = list(partition_by)
        self._columns = [quoted(name) for name in StructType.fromDDL(schema).names]
        self._data = SharedPath(spark, f"{folder}/data")
        self._journal = f"{folder}/journal"
        self._status = SharedPath(spark, f"{folder}/journal.status")

    def dates_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition dates in ``rows``. At most one row per date is collected."""
        dates_df = rows.selectExpr(f"{self.partition_by[0]} AS day").distinct()
        return [row[0] for row in dates_df.selectExpr("string(day)").collect()]

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Read the table. If ``dates`` is given, only those partitions are listed and scanned."""
        paths = [self._data.location] if self._data.exists() else []
        if dates is not None:
            partition_dirs = {f"{self.partition_by[0]}={day}" for day in dates}
            paths = [
                f"{self._data.location}/{name}"
                for name in sorted(
                    partition_dirs.intersection(self._data.child_names())
                )
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self._data.location)
            .parquet(*paths)
        )
        return restore_empty_partition_values(df, self.partition_by).selectExpr(
            *self._columns
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows`` without journaling. ``rows`` must be recomputable on retry."""
        self._write_partitions(rows, self._data.location, "dynamic")

    def _write_partitions(
        self, rows: DataFrame, folder: str, overwrite_mode: str
    ) -> None:
        rows = rows.selectExpr(*self._columns)
        if "symbol" in self.partition_by:
            rows = repartition_for_write(rows, self.partition_by)
        else:
            rows = self._arranged(rows)
        writer = rows.write.partitionBy(*self.partition_by).mode("overwrite")
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(folder)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns so that each partition's file count scales with its size."""
        return rows.hint("rebalance", *self.partition_by)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], version: str, dates: Iterable[str]
    ) -> None:
        """Idempotently upsert ``rows``, keeping the highest ``version`` per key. ``dates`` must cover all of them."""
        self.recover()
        self.update(
            get_latest_per_key(
                repartition_if_large(self.read(dates).unionByName(rows), keys),
                keys,
                [version],
            )
        )

    def update(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows`` via the journal. ``rows`` may be derived from them."""
        self.stage(rows)
        self.recover()

    def stage(self, rows: DataFrame) -> None:
        """Write ``rows`` to the journal. Once this returns, the update is durable and :meth:`recover` applies it."""
        if self._is_unfinished():
            raise RuntimeError(
                "an earlier update is unfinished; call recover() before reading the table"
            )
        if self._status.exists() or self._data.exists():
            # Reset the status first: after a crash right after the rename, it would mark a partial journal as complete.
            self._status.write_text(_PUBLISHED)
            rows.selectExpr(*self._columns).write.mode("overwrite").parquet(
                self._journal
            )
            self._status.write_text(_STAGED)
        else:
            self._write_partitions(rows, self._journal, "static")
            self._status.write_text(_LAID_OUT)

    def staged(self) -> DataFrame | None:
        """Return the rows of the pending update, or ``None`` if there is none."""
        if not self._is_unfinished():
            return None
        df = self.spark.read.schema(self.schema).parquet(self._journal)
        return restore_empty_partition_values(df, self.partition_by).selectExpr(
            *self._columns
        )

    def recover(self) -> None:
        """Apply the pending update to the table, if there is one."""
        if not self._is_unfinished():
            return
        if self._status.read_text() == _LAID_OUT and not self._data.exists():
            SharedPath(self.spark, self._journal).move_to(self._data.location)
        else:
            self.overwrite(self.staged())
        self._status.write_text(_PUBLISHED)

    def _is_unfinished(self) -> bool:
        status = self._status.read_text()
        return status == _STAGED or (
            status == _LAID_OUT and SharedPath(self.spark, self._journal).exists()
        )


class TimeCoverage(NamedTuple):
    """The dates present in a DataFrame and a bounded list of minute-number ranges that cover its rows."""

    days: list[str]
    ranges: list[tuple[int, int]]

    @classmethod
    def of(cls, rows: DataFrame, time: str) -> TimeCoverage:
        """Collect one range per non-empty 10-minute bucket, then merge them across all but the largest gaps."""
        minutes_df = rows.selectExpr(f"{period_number(time, 1)} AS minute")
        buckets_df = minutes_df.groupBy(F.expr("minute DIV 10")).agg(
            F.min("minute"), F.max("minute")
        )
        bucket_ranges = sorted(bucket[1:] for bucket in buckets_df.collect())
        if not bucket_ranges:
            return cls([], [])
        gaps = sorted(
            ((end, start) for (_, end), (start, _) in pairwise(bucket_ranges)),
            key=lambda gap: gap[0] - gap[1],
        )
        bounds = sorted(
            [
                bucket_ranges[0][0],
                bucket_ranges[-1][1],
                *(bound for gap in gaps[: _MAX_RANGES - 1] for bound in gap),
            ]
        )
        days = {
            date.fromordinal(start // MINUTES_PER_DAY + 1).isoformat()
            for start, _ in bucket_ranges
        }
        return cls(sorted(days), list(zip(bounds[::2], bounds[1::2])))


class DatePartitionedLog(DatePartitionedTable):
    """A merge-on-read table, partitioned by day, to which each micro-batch appends only its own rows.

    Reads deduplicate by key and keep the highest ``version``, so appends are idempotent. Files are
    sorted by minute, which lets :meth:`during` use Parquet statistics to skip the rest of a day. A
    partition that has accumulated many files is compacted by the next batch that does not write to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        time: str,
        keys: Sequence[str],
        version: str,
    ):
        super().__init__(spark, folder, f"{schema}, _minute BIGINT, day DATE", ["day"])
        self._stamps = [f"{period_number(time, 1)} AS _minute", f"date({time}) AS day"]
        self._keys, self._version = keys, version
        self._appends = SharedPath(spark, f"{folder}/appends.json")

    def append(self, rows: DataFrame, coverage: TimeCoverage) -> None:
        """Append ``rows``, which must fall within ``coverage``, and compact any partitions that are due."""
        self.recover()
        output_df = self._arranged(
            rows.selectExpr("*", *self._stamps).selectExpr(*self._columns)
        )
        output_df.write.partitionBy("day").mode("append").parquet(self._data.location)

        append_counts = json.loads(self._appends.read_text() or "{}")
        append_counts |= {day: append_counts.get(day, 0) + 1 for day in coverage.days}
        days_to_compact = {
            day
            for day, count in append_counts.items()
            if count >= _COMPACTION_FILE_THRESHOLD
        }.difference(coverage.days)
        if days_to_compact:
            self.update(
                get_latest_per_key(
                    repartition_if_large(self.read(days_to_compact), self._keys),
                    self._keys,
                    [self._version],
                )
            )
        self._appends.write_text(
            json.dumps(
                {
                    day: count
                    for day, count in append_counts.items()
                    if day not in days_to_compact
                }
            )
        )

    def current(self) -> DataFrame:
        """Return the latest record for each key."""
        return self._counting(self.read())

    def during(self, coverage: TimeCoverage) -> DataFrame:
        """Return the rows of :meth:`current` that fall within ``coverage``."""
        self.recover()
        range_filter = " OR ".join(
            [
                "false",
                *(
                    f"_minute BETWEEN {start} AND {end}"
                    for start, end in coverage.ranges
                ),
            ]
        )
        return self._counting(self.read(coverage.days).filter(range_filter))

    def _counting(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(
            repartition_if_large(rows.drop("_minute", "day"), self._keys),
            self._keys,
            [self._version],
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return super()._arranged(rows).sortWithinPartitions("day", "_minute")


class SnapshotTable:
    """A table that is replaced atomically, usually by a snapshot derived from the previous one.

    Versions alternate between two directories, and a pointer file records the current version.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._pointer = SharedPath(spark, f"{folder}/version")

    def version(self) -> int:
        """Return the current zero-based version number, or -1 before the first write."""
        return int(self._pointer.read_text() or -1)

    def read(self) -> DataFrame:
        version = self.version()
        if version < 0:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._slot(version))

    def replace(self, rows: DataFrame) -> None:
        version = self.version() + 1
        rows.write.mode("overwrite").parquet(self._slot(version))
        self._pointer.write_text(str(version))

    def _slot(self, version: int) -> str:
        return f"{self.folder}/slot-{version % 2}"
