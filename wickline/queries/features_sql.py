"""DuckDB SQL equivalents of the queries in :mod:`wickline.queries.features`."""

from __future__ import annotations

from collections.abc import Sequence

from wickline.operators.features import ALL_FEATURES, CORE_FEATURES
from wickline.queries.ingest_sql import BAR_SELECT_LIST, TRADED_BARS
from wickline.queries.series_sql import (
    TIME_WINDOW_CLAUSE,
    directional_movement_sql,
    macd_sql,
    recursive_mean_sql,
    rolling_agg_sql,
)


def select_list_sql(features: Sequence[str]) -> str:
    """Format feature names as a quoted SELECT list."""
    return ", ".join(f'"{name}"' for name in features)


def all_not_null_sql(features: Sequence[str]) -> str:
    """Build a predicate that is true when all the given features are non-null."""
    return " AND ".join(f'"{name}" IS NOT NULL' for name in features)


def _rolling_features_sql(window_size: int) -> str:
    def z_score_sql(column: str) -> str:
        has_variance = f"{rolling_agg_sql('min', column, window_size)} < {rolling_agg_sql('max', column, window_size)}"
        z_score = f"({column} - {rolling_agg_sql('avg', column, window_size)}) / {rolling_agg_sql('stddev_samp', column, window_size)}"
        return f"CASE WHEN {has_variance} THEN {z_score} END"

    return f"""
        {rolling_agg_sql("stddev_samp", "ret", window_size)} AS "{window_size}m_chg_std",
        (close / {rolling_agg_sql("max", "high", window_size)} - 1) * 10000 AS "{window_size}m_draw_down",
        (close / {rolling_agg_sql("min", "low", window_size)} - 1) * 10000 AS "{window_size}m_draw_up",
        (close / lag(close, {window_size}) OVER w - 1) * 10000 AS "{window_size}m_price_chg",
        {z_score_sql("close")} AS "{window_size}m_z_price",
        {z_score_sql("volume")} AS "{window_size}m_z_volume"
    """


def windowed_features_sql(bars_sql: str) -> str:
    """Build a query that computes all features except ``macd`` and ``adx`` from row-indexed bars."""
    return f"""
    WITH steps AS (
        SELECT *, close / lag(close) OVER w - 1 AS ret, volume / lag(volume) OVER w - 1 AS volume_chg,
               {rolling_agg_sql("min", "low", 15)} AS lo, {rolling_agg_sql("max", "high", 15)} AS hi,
               100 * (close - lo) / nullif(hi - lo, 0) - 50 AS fso
        FROM ({bars_sql}) {TIME_WINDOW_CLAUSE}
    )
    SELECT *, {_rolling_features_sql(15)}, {_rolling_features_sql(60)}, ret * 10000 AS "1m_price_chg", ln(volume) AS log_volume,
           (close / open - 1) * 10000 AS close_to_open, (close / high - 1) * 10000 AS close_to_high,
           (close / low - 1) * 10000 AS close_to_low,
           {rolling_agg_sql("avg", "volume_chg", 5)} AS "5m_smoothed_volume_chg", {rolling_agg_sql("avg", "fso", 3)} AS sso,
           50 * {rolling_agg_sql("sum", "ret", 15)} / nullif({rolling_agg_sql("sum", "abs(ret)", 15)}, 0) AS rsi,
           sum(volume * sign(ret)) OVER w AS obv
    FROM steps {TIME_WINDOW_CLAUSE}
    """


def all_features_sql(bars_sql: str) -> str:
    """Build a query that returns the bar columns and all 25 features from row-indexed bars."""
    dx_sql = (
        f"SELECT symbol, date_time, dx AS x FROM ({directional_movement_sql(bars_sql)})"
    )
    return f"""
    SELECT {BAR_SELECT_LIST}, {select_list_sql(ALL_FEATURES)}
    FROM ({windowed_features_sql(bars_sql)})
    JOIN (SELECT symbol, date_time, divergence AS macd FROM ({macd_sql(bars_sql)})) USING (symbol, date_time)
    JOIN ({recursive_mean_sql(dx_sql, 15, "adx")}) USING (symbol, date_time)
    """


def _select_features_sql(*features: str) -> str:
    return f"SELECT symbol, date_time, {select_list_sql(features)} FROM ({WINDOWED_FEATURES})"


def _correlations_sql(features: Sequence[str], group_keys: str) -> str:
    """Build a query that returns one (feature_a, feature_b, n_rows, abs_corr) row per group and feature pair."""
    pair_structs = ", ".join(
        f"""{{feature_a: '{a}', feature_b: '{b}', n_rows: count(*), abs_corr:
            CASE WHEN min("{a}") < max("{a}") AND min("{b}") < max("{b}") THEN abs(corr("{a}", "{b}")) END}}"""
        for a in features
        for b in features
    )
    grouped_sql = f"SELECT {group_keys} [{pair_structs}] AS cells FROM ({FEATURE_TABLE}) WHERE {all_not_null_sql(features)} GROUP BY ALL"
    return f"SELECT {group_keys} unnest(cells, recursive := true) FROM ({grouped_sql})"


WINDOWED_FEATURES = windowed_features_sql(TRADED_BARS)
FEATURE_TABLE = all_features_sql(TRADED_BARS)

BAR_SHAPES = _select_features_sql(
    "log_volume", "close_to_open", "close_to_high", "close_to_low"
)
PRICE_CHANGES = _select_features_sql("1m_price_chg", "15m_price_chg", "60m_price_chg")
VOLUME_CHANGES = _select_features_sql("volume_chg", "5m_smoothed_volume_chg")
DRAWDOWNS_AND_DRAWUPS = _select_features_sql(
    "15m_draw_down", "60m_draw_down", "15m_draw_up", "60m_draw_up"
)
STANDARD_SCORES = _select_features_sql(
    "15m_z_price", "60m_z_price", "15m_z_volume", "60m_z_volume"
)
VOLATILITIES = _select_features_sql("15m_chg_std", "60m_chg_std")
STOCHASTIC_OSCILLATORS = _select_features_sql("fso", "sso")
RELATIVE_STRENGTH = _select_features_sql("rsi")
ON_BALANCE_VOLUME = _select_features_sql("obv")
AVERAGE_DIRECTIONAL_INDEX = f"SELECT symbol, date_time, adx FROM ({FEATURE_TABLE})"

REQUESTED_FEATURES = f"""
SELECT {BAR_SELECT_LIST}, sso, "15m_z_volume", rsi FROM ({WINDOWED_FEATURES}) WHERE sso + "15m_z_volume" + rsi IS NOT NULL
"""

CUSTOM_FEATURES = f"""
SELECT symbol, date_time,
       (close / ({rolling_agg_sql("sum", "(high + low + close) / 3 * volume", 30)} / {rolling_agg_sql("sum", "volume", 30)}) - 1)
           * 10000 AS "30m_vwap_gap",
       {rolling_agg_sql("avg", "rsi", 5)} AS "5m_smoothed_rsi"
FROM ({WINDOWED_FEATURES}) {TIME_WINDOW_CLAUSE}
"""

REFRESHED_FEATURE_TABLE = f"""
SELECT symbol, date_time, close, "60m_z_price", "60m_chg_std", obv, macd, adx FROM ({FEATURE_TABLE})
"""

FEATURE_PREVIEW = f"""
SELECT symbol, date_time, row_number() OVER w - 1 AS row_idx, close, volume,
       CASE WHEN open > close THEN 'red' ELSE 'green' END AS color, fso, sso
FROM ({FEATURE_TABLE}) WHERE {all_not_null_sql(ALL_FEATURES)} {TIME_WINDOW_CLAUSE} QUALIFY row_idx < 500
"""

CORRELATION_MATRIX = _correlations_sql(ALL_FEATURES, "")
CORE_CORRELATIONS = f"SELECT * FROM ({_correlations_sql(CORE_FEATURES, 'symbol,')}) WHERE feature_a < feature_b"

REDUNDANT_FEATURES = f"""
WITH earlier AS (
    SELECT feature_a, feature_b, CASE WHEN feature_b < feature_a THEN abs_corr END AS strength
    FROM ({CORRELATION_MATRIX})
)
SELECT feature_a AS feature, max(strength) AS max_abs_corr,
       min(feature_b) FILTER (strength >= strongest - 1e-9) AS closest_feature,
       coalesce(max(strength) >= 0.8, false) AS is_redundant
FROM (SELECT *, max(strength) OVER (PARTITION BY feature_a) AS strongest FROM earlier) GROUP BY feature_a
"""
