"""Exploratory queries over the bar archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import exploration, studies
from wickline.operators.bars import get_latest_bars, get_priced_bars, get_traded_bars
from wickline.plans.analysis import explore_history
from wickline.schemas import BAR_KEY
from wickline.sources.tables import load_table
from wickline.workspace import create_scratch_dir


def _load_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "minute_bars")


def _load_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return exploration.with_returns(
        get_priced_bars(_load_archive(spark, sf_dir)).select(*BAR_KEY, "close")
    )


def explore_bar_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each symbol's time range, price range and return statistics, and write the chart tables."""
    return explore_history(
        _load_archive(spark, sf_dir), create_scratch_dir(spark, "explore")
    )


def daily_extent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first and last bar timestamps and completeness for each symbol and day."""
    return exploration.summarize_daily_coverage(
        get_latest_bars(_load_archive(spark, sf_dir))
    )


def missing_minute_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find time gaps between traded bars, which row-based windows silently span."""
    return exploration.find_time_gaps(get_latest_bars(_load_archive(spark, sf_dir)))


def return_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of each symbol's one-bar returns with 200 equal-width bins."""
    return exploration.return_histogram(_load_returns(spark, sf_dir))


def approx_return_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the quantiles and tails of each symbol's one-bar returns."""
    return exploration.estimate_return_quantiles(_load_returns(spark, sf_dir))


def candle_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bars with date and color columns for a candlestick chart."""
    return exploration.build_candles(get_priced_bars(_load_archive(spark, sf_dir)))


def head_and_tail_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first and last five bars for each symbol."""
    return exploration.head_and_tail(get_latest_bars(_load_archive(spark, sf_dir)))


def hourly_session_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate volume and forward returns by hour of day."""
    return studies.compute_hourly_profile(get_traded_bars(_load_archive(spark, sf_dir)))


def volume_decile_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate forward returns by volume decile within each symbol."""
    return studies.compute_volume_deciles(get_traded_bars(_load_archive(spark, sf_dir)))


def volume_regime_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster bars into four volume regimes and compare their forward returns."""
    return studies.cluster_volume_regimes(get_traded_bars(_load_archive(spark, sf_dir)))


def peer_return_feature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each bar, compute the mean return of the other symbols in the same minute."""
    return studies.compute_peer_returns(get_traded_bars(_load_archive(spark, sf_dir)))
