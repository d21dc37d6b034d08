"""Streaming jobs that score incoming requests and monitor prediction accuracy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.times import interval_start
from wickline.models.affine import AffineModel
from wickline.models.scoring import score_requests
from wickline.operators.evaluation import (
    TALLY_SCHEMA,
    merge_tallies,
    metric_tallies,
    prediction_pairs,
)
from wickline.operators.sizing import repartition_if_large
from wickline.sources.stores import (
    DatePartitionedLog,
    DatePartitionedTable,
    TimeCoverage,
)
from wickline.streaming.base import StreamJob
from wickline.workspace import materialize

_RESPONSE_SCHEMA = "request_id BIGINT, experiment STRING, symbol STRING, sent_at TIMESTAMP_NTZ, status STRING, prediction DOUBLE"
_LABELLED_PREDICTION_SCHEMA = (
    "experiment STRING, row_id BIGINT, scored_at TIMESTAMP_NTZ, date_time TIMESTAMP_NTZ, label DOUBLE, "
    "prediction DOUBLE"
)
_MINUTE_STATS_SCHEMA = f"experiment STRING, minute TIMESTAMP_NTZ, {TALLY_SCHEMA}, batch BIGINT, bar_date DATE"
_DAILY_METRICS_SCHEMA = (
    "experiment STRING, bar_date DATE, n_rows BIGINT, n_complete BIGINT, sign_accuracy DOUBLE, correlation DOUBLE, "
    "mse DOUBLE, batch BIGINT, month DATE"
)


class RequestScorer(StreamJob):
    """Writes one response per request: a prediction from the requested model, or an error status.

    A retry keeps the original ``sent_at``, so deduplication only needs to scan the responses for that minute.
    """

    input_table = "score_requests"
    arrival_time = "sent_at"

    def __init__(
        self, spark: SparkSession, output: str, models: Mapping[str, AffineModel]
    ):
        super().__init__(spark, output)
        self._networks = models
        self._answers = DatePartitionedLog(
            spark,
            f"{output}/answers",
            _RESPONSE_SCHEMA,
            "sent_at",
            ["request_id"],
            "sent_at",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        coverage = TimeCoverage.of(batch_df, "sent_at")
        responses_df = score_requests(batch_df, self._networks).distinct()
        self._answers.append(
            responses_df.join(self._answers.during(coverage), "request_id", "anti"),
            coverage,
        )

    def result(self) -> DataFrame:
        return self._answers.current()


class PredictionMonitor(StreamJob):
    """Incrementally updates metrics per experiment and date of the labelled rows.

    Prediction-label pairs are appended to a log. Statistics for the minutes affected by a batch are
    recomputed from it, so a rescored row exactly replaces its earlier contribution. Daily metrics are
    rolled up from the per-minute statistics.
    """

    input_table = "stored_predictions"
    arrival_time = "scored_at"

    def __init__(self, spark: SparkSession, output: str, labeled_df: DataFrame):
        super().__init__(spark, output)
        self._labeled = labeled_df
        pair_key = ["experiment", "row_id"]
        self._ledger = DatePartitionedLog(
            spark,
            f"{output}/pairs",
            _LABELLED_PREDICTION_SCHEMA,
            "date_time",
            pair_key,
            "scored_at",
        )
        self._tallies = DatePartitionedTable(
            spark, f"{output}/tallies", _MINUTE_STATS_SCHEMA, ["bar_date"]
        )
        self._metrics = DatePartitionedTable(
            spark, f"{output}/metrics", _DAILY_METRICS_SCHEMA, ["month"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        n_rows, *id_range = batch_df.selectExpr(
            "count(*)", "min(row_id)", "max(row_id)"
        ).first()
        # The range filter is pushed down to the scan, which skips most labelled rows when IDs increase with time.
        labeled_df = self._labeled.filter(F.col("row_id").between(*id_range))
        pairs_df = materialize(
            prediction_pairs(
                repartition_if_large(batch_df, ["row_id"], n_rows), labeled_df
            )
        )
        coverage = TimeCoverage.of(pairs_df, "date_time")
        version_expr = f"{batch_id}L AS batch"
        self._ledger.append(pairs_df, coverage)

        affected_df = self._ledger.during(coverage).selectExpr(
            "*", f"{interval_start('date_time', 1)} AS minute"
        )
        affected_df = repartition_if_large(affected_df, ["experiment", "minute"])
        minute_stats_df = metric_tallies(
            affected_df, ["experiment", "minute"]
        ).selectExpr("*", version_expr, "date(minute) AS bar_date")
        self._tallies.upsert(
            minute_stats_df, ["experiment", "minute"], "batch", coverage.days
        )
        daily_key = ["experiment", "bar_date"]
        metrics_df = merge_tallies(
            repartition_if_large(self._tallies.read(coverage.days), daily_key),
            daily_key,
        )
        metrics_df = metrics_df.selectExpr(
            "*", version_expr, "trunc(bar_date, 'month') AS month"
        )
        self._metrics.upsert(
            metrics_df,
            ["experiment", "bar_date"],
            "batch",
            {f"{day[:7]}-01" for day in coverage.days},
        )

    def result(self) -> DataFrame:
        return self._metrics.read().drop("batch", "month")
