"""DuckDB reference SQL for :mod:`wickline.queries.series`. Recurrences are evaluated one bar at a time."""

from __future__ import annotations

from itertools import product

from wickline.queries.ingest_sql import (
    LATEST_BARS,
    PRICED_BARS,
    TRADED_BARS,
    finite_or_null_sql,
    with_row_index_sql,
)

TIME_WINDOW_CLAUSE = "WINDOW w AS (PARTITION BY symbol ORDER BY date_time)"


def rolling_agg_sql(aggregate: str, value: str, window_size: int) -> str:
    """Build a rolling aggregate over window ``w`` that is null unless it has ``window_size`` non-null values."""
    frame = f"OVER (w ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({value}) {frame} = {window_size} THEN {aggregate}({value}) {frame} END"


def macd_sql(bars_sql: str, fast: int = 12, slow: int = 26, signal: int = 9) -> str:
    """Build SQL for the MACD line, signal line and divergence. The input bars must have a ``row_idx`` column."""

    def ema_update_sql(prev_ema: str, value: str, span: int) -> str:
        decay = f"(1 - 2::DOUBLE / {span + 1})"
        return f"({prev_ema} + ({value} - {prev_ema}) * (1 - {decay}) / (1 - pow({decay}, b.row_idx + 1)))"

    fast_ema = ema_update_sql("fast", "b.close", fast)
    slow_ema = ema_update_sql("slow", "b.close", slow)
    return f"""
    WITH RECURSIVE closes AS MATERIALIZED (SELECT symbol, date_time, row_idx, close FROM ({bars_sql})), means AS (
        SELECT *, close AS fast, close AS slow, 0::DOUBLE AS signal FROM closes WHERE row_idx = 0
        UNION ALL
        SELECT b.*, {fast_ema}, {slow_ema}, {ema_update_sql("signal", f"{fast_ema} - {slow_ema}", signal)}
        FROM means m JOIN closes b ON b.symbol = m.symbol AND b.row_idx = m.row_idx + 1
    )
    SELECT symbol, date_time, close, fast - slow AS macd_line, signal AS signal_line,
           fast - slow - signal AS divergence
    FROM means
    """


def crossover_signals_sql(macd_lines_sql: str) -> str:
    """Build SQL that derives the crossover signal from MACD lines."""
    return f"""
    SELECT symbol, date_time, close,
           CASE WHEN row_number() OVER w <= 2 THEN 0 ELSE sign(side - lag(side) OVER w) END::INT AS signal
    FROM (SELECT *, CASE WHEN abs(divergence) <= 1e-12 * close THEN 0 ELSE sign(divergence) END AS side FROM ({macd_lines_sql}))
    {TIME_WINDOW_CLAUSE}
    """


def recursive_mean_sql(values_sql: str, seed_start: int, output_col: str) -> str:
    """Build SQL for the 15-bar recursive moving average of column ``x``, seeded with a simple average."""
    in_seed_window = f"row_idx BETWEEN {seed_start} AND {seed_start + 14}"
    prev_weight = "pow(14::DOUBLE / 15, m.missed + 1)"
    return f"""
    WITH RECURSIVE seeded AS MATERIALIZED (
        SELECT symbol, date_time, row_idx,
               CASE WHEN {in_seed_window} THEN avg(x) FILTER ({in_seed_window}) OVER (PARTITION BY symbol) ELSE x END AS x
        FROM ({with_row_index_sql(values_sql)})
    ), smoothed AS (
        SELECT symbol, date_time, row_idx, x AS y, 0 AS missed, (x IS NOT NULL)::INT AS seen
        FROM seeded WHERE row_idx = 0
        UNION ALL
        SELECT s.symbol, s.date_time, s.row_idx, coalesce(({prev_weight} * m.y + s.x / 15) / ({prev_weight} + 1 / 15), m.y, s.x),
               CASE WHEN s.x IS NULL THEN m.missed + 1 ELSE 0 END, m.seen + (s.x IS NOT NULL)::INT
        FROM smoothed m JOIN seeded s ON s.symbol = m.symbol AND s.row_idx = m.row_idx + 1
    )
    SELECT symbol, date_time, CASE WHEN seen >= 15 THEN y END AS {output_col} FROM smoothed
    """


def directional_movement_sql(bars_sql: str) -> str:
    """Build SQL for directional movement, true range, +DI, -DI and DX."""
    movement_cols = ["plus_dm", "minus_dm", "true_range"]
    return f"""
    WITH moves AS (
        SELECT symbol, date_time, close,
               CASE WHEN row_idx > 0 THEN greatest(high - lag(high) OVER w, 0) END AS plus_dm,
               CASE WHEN row_idx > 0 THEN greatest(lag(low) OVER w - low, 0) END AS minus_dm,
               greatest(high - low, high - lag(close) OVER w, low - lag(close) OVER w) AS true_range
        FROM ({bars_sql}) {TIME_WINDOW_CLAUSE}
    ), sums AS (
        SELECT *, {", ".join(f"{rolling_agg_sql('sum', x, 15)} AS sum_{x}" for x in movement_cols)} FROM moves {TIME_WINDOW_CLAUSE}
    ), smooth AS (
        SELECT *, {", ".join(f"coalesce(sum_{x} - lag(sum_{x}) OVER w / 15 + {x}, sum_{x}) AS s_{x}" for x in movement_cols)}
        FROM sums {TIME_WINDOW_CLAUSE}
    )
    SELECT symbol, date_time, plus_dm, minus_dm, true_range,
           CASE WHEN abs(s_true_range) > 1e-12 * close THEN 100 * s_plus_dm / s_true_range END AS plus_di,
           CASE WHEN abs(s_true_range) > 1e-12 * close THEN 100 * s_minus_dm / s_true_range END AS minus_di,
           CASE WHEN abs(plus_di + minus_di) >= 1e-6
                THEN 100 * abs(plus_di - minus_di) / abs(plus_di + minus_di) END AS dx
    FROM smooth
    """


def _rule_metrics_sql(signals_sql: str, horizons: list[int]) -> str:
    direction_exprs = ", ".join(
        f"sign(lead(close, {horizon}) OVER w - close)" for horizon in horizons
    )
    return f"""
    SELECT symbol, horizon, count(*) AS n_rows, count(*) FILTER (signal <> 0) AS n_signals,
           n_signals / n_rows AS prediction_frequency,
           count(*) FILTER (signal = move) / nullif(n_signals, 0) AS prediction_accuracy,
           count(*) FILTER (signal = move AND signal <> 0) / nullif(n_signals, 0) AS strict_accuracy
    FROM (
        SELECT symbol, signal, unnest({horizons}) AS horizon, unnest(moves) AS move
        FROM (SELECT *, [{direction_exprs}] AS moves FROM ({signals_sql}) {TIME_WINDOW_CLAUSE})
    )
    WHERE move IS NOT NULL GROUP BY symbol, horizon
    """


_VOLUMES = f"SELECT symbol, date_time, {finite_or_null_sql('volume')} AS x FROM ({LATEST_BARS})"

SHIFTS_AND_CHANGES = f"""
SELECT symbol, date_time, close, lag(close) OVER w AS prev_close, lead(close) OVER w AS next_close,
       close - prev_close AS close_diff, close / prev_close - 1 AS change_1,
       close / lag(close, 15) OVER w - 1 AS change_15
FROM ({TRADED_BARS}) {TIME_WINDOW_CLAUSE}
"""

ROLLING_VOLUME_STATISTICS = f"""
SELECT symbol, date_time, {rolling_agg_sql("avg", "x", 60)} AS volume_mean, {rolling_agg_sql("sum", "x", 60)} AS volume_sum,
       {rolling_agg_sql("min", "x", 60)} AS volume_min, {rolling_agg_sql("max", "x", 60)} AS volume_max,
       CASE WHEN volume_min = volume_max THEN 0 ELSE {rolling_agg_sql("stddev_samp", "x", 60)} END AS volume_std
FROM ({_VOLUMES}) {TIME_WINDOW_CLAUSE}
"""

RUNNING_VOLUME = f"""
SELECT symbol, date_time, CASE WHEN x IS NOT NULL THEN sum(x) OVER w END AS running_volume FROM ({_VOLUMES}) {TIME_WINDOW_CLAUSE}
"""

EXPONENTIAL_MEANS = f"""
WITH RECURSIVE closes AS MATERIALIZED (SELECT symbol, date_time, row_idx, close FROM ({PRICED_BARS})), sums AS (
    SELECT *, close AS sum_12, 1::DOUBLE AS weight_12, close AS sum_26, 1::DOUBLE AS weight_26
    FROM closes WHERE row_idx = 0
    UNION ALL
    SELECT b.*, b.close + sum_12 * 11 / 13, 1 + weight_12 * 11 / 13, b.close + sum_26 * 25 / 27, 1 + weight_26 * 25 / 27
    FROM sums s JOIN closes b ON b.symbol = s.symbol AND b.row_idx = s.row_idx + 1
)
SELECT symbol, date_time, close, sum_12 / weight_12 AS ema_12, sum_26 / weight_26 AS ema_26 FROM sums
"""

SMOOTHED_VOLUME = recursive_mean_sql(_VOLUMES, 0, "smoothed_volume")
MACD_LINES = macd_sql(PRICED_BARS)
DIRECTIONAL_MOVEMENT = directional_movement_sql(TRADED_BARS)
CROSSOVER_SIGNALS = crossover_signals_sql(MACD_LINES)
CROSSOVER_BENCHMARK = _rule_metrics_sql(CROSSOVER_SIGNALS, [1, 10, 60])

_FORWARD_CHANGE_EXPRS = ", ".join(
    f'(lead(close, {h}) OVER w / close - 1) * 10000 AS "{h}m_fwd_chg"'
    for h in (1, 5, 10)
)
_FORWARD_SIGN_EXPRS = ", ".join(
    f'sign(lead(close, {h}) OVER w - close)::INT AS "{h}m_fwd_chg_sign"'
    for h in (1, 10, 60)
)
FORWARD_RETURNS = f"SELECT symbol, date_time, {_FORWARD_CHANGE_EXPRS}, {_FORWARD_SIGN_EXPRS} FROM ({TRADED_BARS}) {TIME_WINDOW_CLAUSE}"

_METRICS_PER_SETTING = " UNION ALL ".join(
    f"SELECT symbol, {fast} AS fast_span, {slow} AS slow_span, {signal} AS signal_span, * EXCLUDE (symbol, horizon) "
    f"FROM ({_rule_metrics_sql(crossover_signals_sql(macd_sql(PRICED_BARS, fast, slow, signal)), [1])})"
    for fast, slow, signal in product((6, 12, 24), (26, 52), (5, 9))
)
SPAN_SWEEP = f"""
SELECT *, strict_accuracy IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY symbol ORDER BY strict_accuracy DESC NULLS LAST, fast_span, slow_span, signal_span
       ) AS is_best
FROM ({_METRICS_PER_SETTING})
"""
