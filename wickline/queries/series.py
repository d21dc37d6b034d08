"""Queries for time series feature primitives, labels, and the MACD crossover rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import indicators, recurrences, series
from wickline.operators.bars import (
    get_latest_bars,
    get_priced_bars,
    get_traded_bars,
    nullify_non_finite,
)
from wickline.operators.datasets import label_name
from wickline.operators.series import select_series
from wickline.operators.signals import sweep_spans
from wickline.plans.analysis import run_benchmark
from wickline.sources.tables import load_table
from wickline.workspace import create_scratch_dir


def _load_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "minute_bars")


def _load_latest_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    return nullify_non_finite(get_latest_bars(_load_archive(spark, sf_dir)))


def shifts_and_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the previous and next close, first difference and relative changes for each traded bar."""
    columns = {
        "close": "close",
        "prev_close": series.lag("close"),
        "next_close": series.lead("close"),
        "close_diff": series.difference("close"),
        "change_1": series.pct_change("close"),
        "change_15": series.pct_change("close", 15),
    }
    return select_series(get_traded_bars(_load_archive(spark, sf_dir)), columns)


def rolling_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 60-bar rolling volume statistics, which are null unless the window has 60 non-null values."""
    columns = {
        "volume_mean": series.rolling_mean("volume", 60),
        "volume_sum": series.rolling_sum("volume", 60),
        "volume_min": series.rolling_min("volume", 60),
        "volume_max": series.rolling_max("volume", 60),
        "volume_std": series.rolling_std("volume", 60),
    }
    return select_series(_load_latest_bars(spark, sf_dir), columns)


def running_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cumulative volume over each symbol's whole history, carrying on past missing values."""
    return select_series(
        _load_latest_bars(spark, sf_dir),
        {"running_volume": recurrences.running_sum("volume")},
    )


def adjusted_exponential_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close with spans 12 and 26 and normalised weights."""
    ema_columns = {
        f"ema_{span}": recurrences.exponential_mean("close", span) for span in (12, 26)
    }
    return select_series(
        get_priced_bars(_load_archive(spark, sf_dir)), {"close": "close", **ema_columns}
    )


def seeded_recursive_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 15-bar recursive moving average of volume, seeded with a simple average."""
    return select_series(
        _load_latest_bars(spark, sf_dir),
        {"smoothed_volume": recurrences.seeded_mean("volume", 15)},
    )


def macd_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and divergence for each priced bar."""
    columns = {"close": "close", **recurrences.macd_lines()._asdict()}
    return select_series(get_priced_bars(_load_archive(spark, sf_dir)), columns)


def directional_movement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute directional movement, true range, +DI, -DI and the directional index (DX)."""
    return select_series(
        get_traded_bars(_load_archive(spark, sf_dir)),
        indicators.directional_movement()._asdict(),
    )


def forward_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute labels: forward returns at 1, 5 and 10 bars, and their direction at 1, 10 and 60 bars."""
    change_labels = {
        label_name(horizon): indicators.forward_change(horizon)
        for horizon in (1, 5, 10)
    }
    sign_labels = {
        f"{label_name(horizon)}_sign": indicators.forward_direction(horizon)
        for horizon in (1, 10, 60)
    }
    return select_series(
        get_traded_bars(_load_archive(spark, sf_dir)), change_labels | sign_labels
    )


def crossover_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the MACD crossover signal (up, down or none) for each priced bar."""
    columns = {"close": "close", "signal": indicators.crossover_signal()}
    return select_series(get_priced_bars(_load_archive(spark, sf_dir)), columns)


def macd_crossover_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the crossover rule's signal frequency and accuracy at horizons of 1, 10 and 60 bars."""
    return run_benchmark(
        _load_archive(spark, sf_dir), create_scratch_dir(spark, "benchmark")
    )


def crossover_span_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure next-bar crossover accuracy for twelve span combinations around the standard 12, 26 and 9."""
    return sweep_spans(
        get_priced_bars(_load_archive(spark, sf_dir)),
        fast=(6, 12, 24),
        slow=(26, 52),
        signal=(5, 9),
    )
