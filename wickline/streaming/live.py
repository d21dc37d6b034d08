"""Crossover alerts and live predictions, emitted once per bar on arrival and never revised."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.indicators import crossover_signal
from wickline.functions.numeric import quoted
from wickline.functions.series import Series, as_series
from wickline.operators.bars import HAS_VALID_PRICES, IS_TRADED
from wickline.operators.chunks import CHUNK_KEY, partition_by_chunk, join_chunk_metadata
from wickline.operators.series import IncrementalState, select_series
from wickline.operators.signals import DEFAULT_SPANS, Spans
from wickline.schemas import BAR_KEY, OHLCV_COLUMNS, TABLE_SCHEMAS
from wickline.sources.files import SharedPath, write_report
from wickline.sources.stores import SnapshotTable
from wickline.sources.tables import create_empty_df, write_table
from wickline.streaming.base import StreamJob
from wickline.workspace import materialize


def filter_accepted_bars(incoming_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the closed bars that, in ``loaded_at`` order, are newer than every bar accepted for their symbol.

    This needs no sequential scan: the first closed version of a bar is accepted if and only if no
    later bar was loaded before it, which is a minimum of ``loaded_at`` over the rest of the series.
    """
    closed_df = incoming_df.filter("loaded_at >= date_time + INTERVAL '1' MINUTE")
    first_versions_df = closed_df.groupBy(*BAR_KEY).agg(
        F.expr("min(loaded_at) AS loaded_at"),
        *(F.expr(f"min_by({name}, loaded_at) AS {name}") for name in OHLCV_COLUMNS),
    )
    chunked_df = partition_by_chunk(first_versions_df)
    later_chunks_window = "PARTITION BY symbol ORDER BY _chunk DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    chunk_bounds_df = (
        chunked_df.groupBy(*CHUNK_KEY)
        .agg(F.expr("min(loaded_at) AS _first_load"))
        .selectExpr(
            *CHUNK_KEY, f"min(_first_load) OVER ({later_chunks_window}) AS _next_load"
        )
        .join(
            history_df.groupBy("symbol").agg(F.expr("max(date_time) AS _newest")),
            "symbol",
            "left",
        )
    )
    rest_of_chunk_window = "PARTITION BY symbol, _chunk ORDER BY date_time DESC"
    flagged_df = join_chunk_metadata(chunked_df, chunk_bounds_df).selectExpr(
        "*",
        f"loaded_at <= least(min(loaded_at) OVER ({rest_of_chunk_window}), _next_load) AS _in_order",
    )
    return flagged_df.filter(
        "_in_order AND (_newest IS NULL OR date_time > _newest)"
    ).select(*first_versions_df.columns)


class LiveSeriesProcessor(StreamJob):
    """Extends each symbol's series with a batch's accepted bars and appends the rows that match ``wanted``.

    Files must arrive in ``loaded_at`` order. Unclosed, invalid, late, restated and duplicate bars
    are dropped and counted in ``output/reports``. The state kept between batches is limited to each
    symbol's most recent bars and running means.
    """

    input_table = "minute_bars"
    arrival_time = "loaded_at"

    usable: ClassVar[str]
    """SQL predicate that selects the valid input rows."""
    wanted: ClassVar[str]
    """SQL predicate that selects the computed rows to write."""
    column_types: ClassVar[str]
    """DDL schema of the computed columns."""

    def __init__(self, spark: SparkSession, output: str, columns: Mapping[str, Series]):
        super().__init__(spark, output)
        self._columns = {"loaded_at": as_series("loaded_at"), **columns}
        self._row_schema = f"symbol STRING, date_time TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, {self.column_types}"
        self._continuation = IncrementalState(self._columns.values())
        state_fields = [
            f"{quoted(name)} {data_type}"
            for name, data_type in self._continuation.state_types.items()
        ]
        self._history = SnapshotTable(
            spark,
            f"{output}/history",
            ", ".join([TABLE_SCHEMAS["minute_bars"], *state_fields]),
        )
        state_definition = {
            "columns": list(self._continuation.columns()),
            "bars": self._continuation.bars_needed,
        }
        SharedPath(spark, f"{output}/definition.json").claim(
            json.dumps(state_definition)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Skip committed batches. The history is written last, once per batch, so its version is the commit marker.
        if self._history.version() >= batch_id:
            return
        history_df = self._history.read()
        accepted_df = materialize(
            filter_accepted_bars(batch_df.filter(self.usable), history_df)
        )
        computed_df = materialize(
            select_series(
                accepted_df, self._continuation.columns() | self._columns, history_df
            )
        )
        output_df = computed_df.filter(self.wanted).selectExpr(
            *BAR_KEY, *map(quoted, self._columns)
        )
        write_table(output_df, f"{self.output}/rows/batch={batch_id}")
        n_rows = batch_df.count()
        n_accepted = accepted_df.count()
        report_path = f"{self.output}/reports/batch-{batch_id}.json"
        write_report(
            self.spark,
            report_path,
            rows_accepted=n_accepted,
            rows_not_accepted=n_rows - n_accepted,
        )
        self._history.replace(
            self._continuation.tail(
                history_df.unionByName(computed_df, allowMissingColumns=True)
            )
        )

    def result(self) -> DataFrame:
        if not SharedPath(self.spark, f"{self.output}/rows").exists():
            return create_empty_df(self.spark, self._row_schema)
        return (
            self.spark.read.schema(self._row_schema)
            .parquet(f"{self.output}/rows")
            .drop("batch")
        )


class CrossoverAlerts(LiveSeriesProcessor):
    """Emits an alert for each accepted bar that triggers a MACD crossover signal."""

    usable = HAS_VALID_PRICES
    wanted = "signal != 0"
    column_types = "close DOUBLE, signal INT"

    def __init__(self, spark: SparkSession, output: str, spans: Spans = DEFAULT_SPANS):
        super().__init__(
            spark,
            output,
            {"close": as_series("close"), "signal": crossover_signal(*spans)},
        )


class LivePredictions(LiveSeriesProcessor):
    """Emits a prediction for each accepted bar that has trades and all of the model's features."""

    usable = IS_TRADED
    wanted = "prediction IS NOT NULL"
    column_types = "prediction DOUBLE"

    def __init__(self, spark: SparkSession, output: str, prediction: Series):
        super().__init__(spark, output, {"prediction": prediction})
