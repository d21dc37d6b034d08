"""Queries that replay a stored table through a streaming job and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.models.affine import load_networks
from wickline.models.scoring import saved_prediction_series
from wickline.schemas import BAR_KEY
from wickline.sources.tables import load_table
from wickline.streaming.bars import KlineIngest, RollingFeatures, TicksToBars
from wickline.streaming.base import StreamJob
from wickline.streaming.live import CrossoverAlerts, LivePredictions
from wickline.streaming.serving import PredictionMonitor, RequestScorer
from wickline.workspace import create_scratch_dir

ROLLING_FEATURES = ("15m_price_chg", "60m_draw_down", "60m_z_price", "fso")
LIVE_EXPERIMENT = "few_inputs"


def _replay(job: StreamJob, sf_dir: str) -> DataFrame:
    return job.replay(load_table(job.spark, sf_dir, job.input_table))


def stream_kline_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert bars into the bar table as exchange responses arrive."""
    return _replay(
        KlineIngest(spark, create_scratch_dir(spark, "kline-stream")), sf_dir
    )


def stream_ticks_to_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate a stream of trades into one-minute bars, updating them when late trades arrive."""
    return _replay(TicksToBars(spark, create_scratch_dir(spark, "tick-stream")), sf_dir)


def stream_rolling_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rolling features from a stream of bars, recomputing them for late or restated bars."""
    job = RollingFeatures(
        spark, create_scratch_dir(spark, "feature-stream"), ROLLING_FEATURES
    )
    return _replay(job, sf_dir).select(*BAR_KEY, "close", *ROLLING_FEATURES)


def stream_crossover_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert for each incoming bar that triggers a MACD crossover. Alerts are never retracted."""
    return _replay(
        CrossoverAlerts(spark, create_scratch_dir(spark, "alert-stream")), sf_dir
    )


def stream_bars_to_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each incoming bar once with the eight-feature network. Predictions are never revised."""
    specs_df = load_table(spark, sf_dir, "experiment_specs")
    units_df = load_table(spark, sf_dir, "network_units")
    prediction = saved_prediction_series(LIVE_EXPERIMENT, specs_df, units_df)
    return _replay(
        LivePredictions(
            spark, create_scratch_dir(spark, "prediction-stream"), prediction
        ),
        sf_dir,
    )


def score_request_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each incoming request with the saved network it specifies, returning one response per request."""
    networks = load_networks(load_table(spark, sf_dir, "network_units"))
    return _replay(
        RequestScorer(spark, create_scratch_dir(spark, "request-stream"), networks),
        sf_dir,
    )


def stream_prediction_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each experiment's daily accuracy metrics as its predictions arrive."""
    labeled_df = load_table(spark, sf_dir, "labeled_rows")
    return _replay(
        PredictionMonitor(
            spark, create_scratch_dir(spark, "metric-stream"), labeled_df
        ),
        sf_dir,
    )
