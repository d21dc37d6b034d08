"""DuckDB SQL equivalents of the queries in :mod:`wickline.queries.exploration`."""

from __future__ import annotations

from wickline.queries.ingest_sql import (
    FINITE_VALUES,
    LATEST_BARS,
    PRICED_BARS,
    TRADED_BARS,
    finite_or_null_sql,
)
from wickline.queries.series_sql import TIME_WINDOW_CLAUSE

RETURNS = f"SELECT *, (close / lag(close) OVER w - 1) * 10000 AS bps FROM ({PRICED_BARS}) {TIME_WINDOW_CLAUSE}"
_FORWARD_CHANGES = f"""
SELECT *, (lead(close) OVER w / close - 1) * 10000 AS y FROM ({TRADED_BARS}) {TIME_WINDOW_CLAUSE} QUALIFY y IS NOT NULL
"""

HISTORY_SUMMARY = f"""
SELECT symbol, count(DISTINCT date_time::DATE) AS n_days, count(*) AS n_bars, min(date_time) AS first_time,
       max(date_time) AS last_time, arg_min(open, date_time) AS first_open, arg_max(close, date_time) AS last_close,
       max(high) AS highest, min(low) AS lowest, min(bps) AS min_bps, max(bps) AS max_bps, avg(bps) AS mean_bps,
       stddev_samp(bps) AS std_bps
FROM ({RETURNS}) GROUP BY symbol
"""

DAILY_EXTENT = f"""
SELECT symbol, date_time::DATE AS bar_date, count(*) AS n_bars,
       count(*) FILTER (isfinite(volume) AND volume > 0) AS n_traded, min(date_time) AS first_time,
       max(date_time) AS last_time, count(*) = 1440 AS is_full_day
FROM ({LATEST_BARS}) GROUP BY ALL
"""

MISSING_MINUTES = f"""
WITH gaps AS (
    SELECT symbol, lag(date_time) OVER w AS last_before, date_time AS first_after FROM ({TRADED_BARS}) {TIME_WINDOW_CLAUSE}
    QUALIFY first_after > last_before + INTERVAL 1 MINUTE
)
SELECT *, date_sub('minute', last_before, first_after) - 1 AS missing_minutes,
       (SELECT count(DISTINCT date_time) FROM minute_bars b
        WHERE b.symbol = gaps.symbol AND date_time > last_before AND date_time < first_after) AS n_dropped
FROM gaps
"""

RETURN_HISTOGRAM = f"""
WITH ranged AS (
    SELECT symbol, bps, min(bps) OVER (PARTITION BY symbol) AS lo, max(bps) OVER (PARTITION BY symbol) AS hi
    FROM ({RETURNS}) WHERE bps IS NOT NULL
), counts AS (
    SELECT symbol, CASE WHEN lo = hi THEN 100 ELSE least(floor((bps - lo) / (hi - lo) * 200), 199) END::INT AS bin,
           count(*) AS n
    FROM ranged GROUP BY ALL
), bins AS (
    SELECT symbol, unnest(range(200))::INT AS bin, lo - (lo = hi)::INT / 2 AS start, hi - lo + (lo = hi)::INT AS extent
    FROM (SELECT DISTINCT symbol, lo, hi FROM ranged)
)
SELECT symbol, bin, start + bin * extent / 200 AS lower_bps, start + (bin + 1) * extent / 200 AS upper_bps,
       coalesce(n, 0) AS n_returns
FROM bins LEFT JOIN counts USING (symbol, bin)
"""

CANDLES = f"""
SELECT symbol, date_time, date_time::DATE AS bar_date, open, high, low, close, {finite_or_null_sql("volume")} AS volume,
       CASE WHEN open > close THEN 'red' ELSE 'green' END AS color
FROM ({PRICED_BARS})
"""

HEAD_AND_TAIL = " UNION ALL ".join(f"""
    SELECT symbol, '{side}' AS side, (row_number() OVER (PARTITION BY symbol ORDER BY date_time {sort_order}))::INT AS place,
           date_time, {FINITE_VALUES}
    FROM ({LATEST_BARS}) QUALIFY place <= 5
    """ for side, sort_order in (("head", "ASC"), ("tail", "DESC")))

HOURLY_PROFILE = f"""
SELECT symbol, hour(date_time)::INT AS hour_of_day, count(*) AS n_bars, avg(volume) AS mean_volume,
       avg(y) AS mean_fwd_chg, stddev_samp(y) AS std_fwd_chg, avg((y > 0)::INT) AS up_share
FROM ({_FORWARD_CHANGES}) GROUP BY ALL
"""

VOLUME_DECILES = f"""
SELECT symbol, decile, count(*) AS n_bars, min(volume) AS min_volume, max(volume) AS max_volume,
       avg(y) AS mean_fwd_chg, avg(abs(y)) AS mean_abs_fwd_chg
FROM (
    SELECT *, (10 * (rank() OVER (PARTITION BY symbol ORDER BY volume) - 1)
               // count(*) OVER (PARTITION BY symbol))::INT AS decile
    FROM ({_FORWARD_CHANGES})
) GROUP BY ALL
"""

PEER_RETURNS = f"""
SELECT symbol, date_time, bps AS "1m_price_chg", count(bps) OVER peers AS n_peers, avg(bps) OVER peers AS peer_price_chg
FROM (SELECT *, (close / lag(close) OVER w - 1) * 10000 AS bps FROM ({TRADED_BARS}) {TIME_WINDOW_CLAUSE})
WINDOW peers AS (PARTITION BY date_time ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
"""
