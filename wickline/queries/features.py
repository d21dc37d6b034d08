"""Queries that compute, store and screen features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.indicators import close_relative_to
from wickline.functions.series import formula, rolling_mean, rolling_sum
from wickline.operators import exploration
from wickline.operators.bars import get_traded_bars
from wickline.operators.features import (
    ALL_FEATURES,
    DEFAULT_CATALOG,
    CORE_FEATURES,
    compute_features,
)
from wickline.operators.screening import (
    flag_redundant_features,
    select_least_correlated,
)
from wickline.plans.analysis import build_features, correlate_features
from wickline.plans.feature_store import FeatureStore
from wickline.schemas import BAR_KEY
from wickline.sources.tables import load_table
from wickline.workspace import create_scratch_dir

REFRESHED_FEATURES = ("60m_z_price", "60m_chg_std", "obv", "macd", "adx")
_FIRST_RUN_FILTER = "loaded_at < TIMESTAMP_NTZ '2024-12-31 00:00:00'"


def _load_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "minute_bars")


def _features(spark: SparkSession, sf_dir: str, *feature_names: str) -> DataFrame:
    return compute_features(
        get_traded_bars(_load_archive(spark, sf_dir)), feature_names, keep=[]
    )


def bar_shape_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each bar's log volume and its close relative to its open, high and low."""
    return _features(
        spark, sf_dir, "log_volume", "close_to_open", "close_to_high", "close_to_low"
    )


def price_change_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute momentum as the price change over the last 1, 15 and 60 bars."""
    return _features(spark, sf_dir, "1m_price_chg", "15m_price_chg", "60m_price_chg")


def volume_change_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the bar-over-bar volume change and its five-bar rolling mean."""
    return _features(spark, sf_dir, "volume_chg", "5m_smoothed_volume_chg")


def draw_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute drawdown from the rolling high and drawup from the rolling low over 15 and 60 bars."""
    return _features(
        spark, sf_dir, "15m_draw_down", "60m_draw_down", "15m_draw_up", "60m_draw_up"
    )


def standard_score_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rolling z-scores of close and volume over 15 and 60 bars."""
    return _features(
        spark, sf_dir, "15m_z_price", "60m_z_price", "15m_z_volume", "60m_z_volume"
    )


def volatility_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of one-bar returns over 15 and 60 bars."""
    return _features(spark, sf_dir, "15m_chg_std", "60m_chg_std")


def stochastic_oscillators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fast and slow stochastic oscillators over 15 bars."""
    return _features(spark, sf_dir, "fso", "sso")


def relative_strength_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) over 15 bars."""
    return _features(spark, sf_dir, "rsi")


def on_balance_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute on-balance volume (OBV), the cumulative signed volume over each symbol's full history."""
    return _features(spark, sf_dir, "obv")


def average_directional_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 15-period average directional index (ADX), a measure of trend strength."""
    return _features(spark, sf_dir, "adx")


def requested_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a deduplicated list of features in request order, dropping bars where any of them is null."""
    feature_names = ["sso", "15m_z_volume", "sso", "rsi"]
    return compute_features(
        get_traded_bars(_load_archive(spark, sf_dir)), feature_names, complete_only=True
    )


def custom_feature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute two user-defined features, one derived from another custom feature and one from a built-in."""
    typical_price = formula("({} + {} + {}) / 3", "high", "low", "close")
    turnover = formula("{} * {}", typical_price, "volume")
    vwap = formula(
        "try_divide({}, {})", rolling_sum(turnover, 30), rolling_sum("volume", 30)
    )
    catalog = DEFAULT_CATALOG.extended(
        {
            "typical_price": typical_price,
            "30m_vwap_gap": close_relative_to(vwap),
            "5m_smoothed_rsi": rolling_mean(DEFAULT_CATALOG["rsi"], 5),
        }
    )
    bars_df = get_traded_bars(_load_archive(spark, sf_dir))
    return compute_features(
        bars_df, ["30m_vwap_gap", "5m_smoothed_rsi"], keep=[], catalog=catalog
    )


def build_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute all 25 features for every traded bar, write them to one table and read it back."""
    return build_features(
        _load_archive(spark, sf_dir), create_scratch_dir(spark, "features")
    )


def refresh_features_incrementally(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store features for bars loaded before 2024-12-31, then incrementally merge all later loads."""
    archive_df = _load_archive(spark, sf_dir)
    store = FeatureStore(
        spark, create_scratch_dir(spark, "feature-store"), REFRESHED_FEATURES
    )
    store.merge(archive_df.filter(_FIRST_RUN_FILTER))
    store.merge(archive_df.filter(f"NOT {_FIRST_RUN_FILTER}"))
    return store.read().select(*BAR_KEY, "close", *REFRESHED_FEATURES)


def feature_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each symbol's first 500 complete bars with close, volume, color and both stochastic oscillators."""
    return exploration.build_feature_preview(
        get_traded_bars(_load_archive(spark, sf_dir)), ["fso", "sso"]
    )


def feature_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pairwise absolute correlations of all 25 features."""
    return correlate_features(_load_archive(spark, sf_dir))


def core_correlation_by_symbol(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pairwise absolute correlations of the 13 core model features per symbol."""
    return correlate_features(
        _load_archive(spark, sf_dir), CORE_FEATURES, per_symbol=True
    ).filter("feature_a < feature_b")


def screen_redundant_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag features that are highly correlated with another feature whose name sorts earlier."""
    return flag_redundant_features(
        feature_correlation_matrix(spark, sf_dir), ALL_FEATURES
    )


def pick_least_correlated_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 13 of the 25 features by repeatedly dropping one feature from the most correlated pair."""
    return select_least_correlated(feature_correlation_matrix(spark, sf_dir), keep=13)
