"""Incrementally update bar and feature tables from out-of-order kline pages, trades and bar versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.times import interval_start
from wickline.operators.bars import resample_trades, clean_trades
from wickline.operators.features import DEFAULT_CATALOG, FeatureCatalog
from wickline.operators.lookup import join_lookup
from wickline.plans.feature_store import FeatureStore
from wickline.schemas import BAR_KEY, BAR_SCHEMA
from wickline.sources.klines import klines_to_bars, parse_pages, get_rejected_klines
from wickline.sources.stores import DatePartitionedLog, TimeCoverage
from wickline.sources.tables import write_table
from wickline.streaming.base import StreamJob
from wickline.workspace import materialize

_LEDGER_SCHEMA = "trade_id BIGINT, symbol STRING, traded_at TIMESTAMP_NTZ, price DOUBLE, quantity DOUBLE"


class KlineIngest(StreamJob):
    """Upserts bars from incoming kline pages, keeping the highest ``page_id`` regardless of arrival order.

    Malformed pages and invalid klines are written to ``output/rejects``.
    """

    input_table = "kline_pages"
    arrival_time = "fetched_at"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._bars = DatePartitionedLog(
            spark,
            f"{output}/bars",
            f"{BAR_SCHEMA}, page_id BIGINT",
            "date_time",
            BAR_KEY,
            "page_id",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        klines_df = materialize(parse_pages(batch_df))
        write_table(
            get_rejected_klines(klines_df), f"{self.output}/rejects/batch={batch_id}"
        )
        self._bars.append(
            klines_to_bars(klines_df),
            TimeCoverage.of(klines_df.filter("problem IS NULL"), "date_time"),
        )

    def result(self) -> DataFrame:
        return self._bars.current()


class TicksToBars(StreamJob):
    """Aggregates trades into one-minute bars and updates them when late trades arrive.

    Trades are appended to a log partitioned by day. Every minute affected by a batch is recomputed
    from that log, which deduplicates trades by ``trade_id``.
    """

    input_table = "trade_ticks"
    arrival_time = "received_at"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._ledger = DatePartitionedLog(
            spark,
            f"{output}/trades",
            _LEDGER_SCHEMA,
            "traded_at",
            ["trade_id"],
            "traded_at",
        )
        bar_schema = f"{BAR_SCHEMA}, n_trades BIGINT"
        # A bar's trade count never decreases, so n_trades serves as its version column.
        self._bars = DatePartitionedLog(
            spark, f"{output}/bars", bar_schema, "date_time", BAR_KEY, "n_trades"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        trades_df = materialize(clean_trades(batch_df))
        coverage = TimeCoverage.of(trades_df, "traded_at")
        minute_expr = f"{interval_start('traded_at', 1)} AS date_time"
        self._ledger.append(trades_df, coverage)
        stored_df = self._ledger.during(coverage).selectExpr("*", minute_expr)
        affected_df = join_lookup(
            stored_df, trades_df.selectExpr("symbol", minute_expr).distinct(), BAR_KEY
        )
        self._bars.append(resample_trades(affected_df.drop("date_time")), coverage)

    def result(self) -> DataFrame:
        return self._bars.current()


class RollingFeatures(StreamJob):
    """Merges each batch of bar versions into a :class:`FeatureStore` and recomputes the affected rows."""

    input_table = "minute_bars"
    arrival_time = "loaded_at"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        features: Sequence[str],
        catalog: FeatureCatalog = DEFAULT_CATALOG,
    ):
        super().__init__(spark, output)
        self._store = FeatureStore(
            spark, f"{output}/features", features, catalog=catalog
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.merge(batch_df)

    def result(self) -> DataFrame:
        return self._store.read()
