"""Partitioned bar tables with two write strategies: row-level upsert and partition overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.bars import nullify_non_finite
from wickline.operators.exploration import summarize_daily_coverage
from wickline.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA, OHLCV_COLUMNS
from wickline.sources.stores import DatePartitionedTable
from wickline.workspace import materialize

_SYMBOL_DAY_KEY = ["symbol", "bar_date"]


def _with_bar_date(bars: DataFrame) -> DataFrame:
    return bars.selectExpr(*BAR_COLUMNS, "date(date_time) AS bar_date")


class UpsertBarStore:
    """Bar table partitioned by date and updated with row-level upserts."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = DatePartitionedTable(
            spark, folder, f"{BAR_SCHEMA}, outcome STRING, bar_date DATE", ["bar_date"]
        )

    def fill(self, bars: DataFrame) -> None:
        """Overwrite the date partitions present in ``bars``, replacing NaN and infinite values with null."""
        self._table.recover()
        self._table.overwrite(
            _with_bar_date(nullify_non_finite(bars)).selectExpr(
                "*", "'kept' AS outcome"
            )
        )

    def merge(self, new_bars: DataFrame) -> DataFrame:
        """Upsert ``new_bars``, rewriting only the affected date partitions.

        Returns the full table after the write, with each bar's ``outcome`` for this merge:
        ``inserted``, ``updated``, ``unchanged``, or ``kept`` if it was not in ``new_bars``.
        """
        self._table.recover()
        new_bars = materialize(_with_bar_date(new_bars))
        affected_dates = self._table.dates_of(new_bars)
        ohlcv_struct = f"struct({', '.join(OHLCV_COLUMNS)})"
        existing_bars = self._table.read(affected_dates).selectExpr(
            *BAR_KEY, f"{ohlcv_struct} AS stored"
        )
        joined = existing_bars.join(
            new_bars.selectExpr(*BAR_KEY, f"{ohlcv_struct} AS fresh"), BAR_KEY, "full"
        )
        self._table.update(
            joined.selectExpr(
                *BAR_KEY,
                *(
                    f"coalesce(fresh, stored).{name} AS {name}"
                    for name in OHLCV_COLUMNS
                ),
                "CASE WHEN stored IS NULL THEN 'inserted' WHEN fresh IS NULL THEN 'kept' "
                "WHEN stored = fresh THEN 'unchanged' ELSE 'updated' END AS outcome",
                "date(date_time) AS bar_date",
            )
        )
        outcome = F.when(
            F.col("bar_date").cast("string").isin(affected_dates), F.col("outcome")
        ).otherwise("kept")
        return self._table.read().select(*BAR_COLUMNS, outcome.alias("outcome"))


class OverwriteBarStore:
    """Bar table partitioned by date and symbol and updated by overwriting entire partitions."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = DatePartitionedTable(
            spark, folder, f"{BAR_SCHEMA}, bar_date DATE", ["bar_date", "symbol"]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def fill(self, bars: DataFrame) -> None:
        """Overwrite the (date, symbol) partitions present in ``bars``, leaving the others unchanged."""
        self._table.overwrite(_with_bar_date(bars))

    def replace_days(self, new_bars: DataFrame) -> DataFrame:
        """Write ``new_bars`` with :meth:`fill` and report every partition's bar count before and after."""
        new_bars = materialize(_with_bar_date(new_bars))
        existing_counts = (
            self._table.read(self._table.dates_of(new_bars))
            .groupBy(*_SYMBOL_DAY_KEY)
            .agg(F.expr("count(*) AS n_stored"))
        )
        affected_partitions = new_bars.selectExpr(
            *_SYMBOL_DAY_KEY, "true AS downloaded"
        ).distinct()
        counts_before_write = materialize(
            affected_partitions.join(existing_counts, _SYMBOL_DAY_KEY, "left")
        )
        self.fill(new_bars)
        return (
            summarize_daily_coverage(self.read())
            .join(counts_before_write, _SYMBOL_DAY_KEY, "left")
            .selectExpr(
                *_SYMBOL_DAY_KEY,
                "IF(downloaded, 'download', 'archive') AS origin",
                "IF(downloaded, coalesce(n_stored, 0), n_bars) AS n_bars_before",
                "n_bars",
                "first_time",
                "last_time",
            )
        )
