"""DuckDB SQL equivalents of the queries in :mod:`wickline.queries.ingest`, plus shared base queries for bars."""

from __future__ import annotations

from wickline.schemas import OHLCV_COLUMNS, PRICE_COLUMNS

BAR_SELECT_LIST = "symbol, date_time, open, high, low, close, volume"


def finite_or_null_sql(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def _all_positive_sql(columns: list[str]) -> str:
    return (
        "coalesce("
        + " AND ".join(f"isfinite({name}) AND {name} > 0" for name in columns)
        + ", false)"
    )


def _parse_decimal_sql(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null_sql(f'try_cast({expr} AS DOUBLE)')} END"


def with_row_index_sql(bars_sql: str) -> str:
    """Build a query that adds a zero-based ``row_idx`` per symbol, ordered by time."""
    return f"SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date_time) - 1 AS row_idx FROM ({bars_sql})"


FINITE_VALUES = ", ".join(
    f"{finite_or_null_sql(name)} AS {name}" for name in OHLCV_COLUMNS
)
HAS_VALID_PRICES = _all_positive_sql(PRICE_COLUMNS)
IS_TRADED = _all_positive_sql(OHLCV_COLUMNS)

LATEST_BARS = f"""
SELECT {BAR_SELECT_LIST} FROM minute_bars
QUALIFY row_number() OVER (PARTITION BY symbol, date_time ORDER BY loaded_at DESC) = 1
"""
PRICED_BARS = with_row_index_sql(
    f"SELECT * FROM ({LATEST_BARS}) WHERE {HAS_VALID_PRICES}"
)
TRADED_BARS = with_row_index_sql(f"SELECT * FROM ({LATEST_BARS}) WHERE {IS_TRADED}")

_PAGES = """
SELECT page_id, symbol, payload, count(*) AS n_copies,
       CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'ARRAY' THEN
           CASE WHEN len(list_filter(json_type(payload, '$[*]'), lambda kind: kind <> 'ARRAY')) = 0
                THEN json_extract(payload, '$[*]') END
       END END AS klines
FROM kline_pages GROUP BY page_id, symbol, payload
"""

_VALID_KLINES = f"""
WITH listed AS (
    SELECT page_id, symbol, unnest(klines) AS kline, generate_subscripts(klines, 1) AS place FROM ({_PAGES})
), typed AS (
    SELECT page_id, symbol, place,
           CASE WHEN regexp_full_match(kline ->> 0, '[0-9]+') THEN try_cast(kline ->> 0 AS BIGINT) END AS millis,
           {", ".join(f"{_parse_decimal_sql(f'(kline ->> {i})')} AS {name}" for i, name in enumerate(OHLCV_COLUMNS, 1))}
    FROM listed
)
SELECT *, epoch_ms(millis) AS date_time FROM typed
WHERE millis < epoch_ms(TIMESTAMP '10000-01-01') AND open + high + low + close + volume IS NOT NULL
"""

DECODED_KLINES = f"""
SELECT {BAR_SELECT_LIST}, page_id FROM ({_VALID_KLINES})
QUALIFY row_number() OVER (PARTITION BY symbol, date_time ORDER BY page_id DESC, place DESC) = 1
"""

PAGE_AUDIT = f"""
WITH good AS (
    SELECT page_id, count(*) AS n, min(date_time) AS first_time, max(date_time) AS last_time
    FROM ({_VALID_KLINES}) GROUP BY page_id
)
SELECT page_id, symbol, n_copies,
       CASE WHEN payload IS NULL THEN 'missing' WHEN klines IS NULL THEN 'unreadable'
            WHEN len(klines) = 0 THEN 'empty' WHEN coalesce(n, 0) < len(klines) THEN 'bad_klines'
            ELSE 'ok' END AS status,
       coalesce(len(klines), 0) AS n_klines, coalesce(n, 0) AS n_good, first_time, last_time
FROM ({_PAGES}) LEFT JOIN good USING (page_id)
"""

DAILY_FILES = f"""
SELECT symbol, date_time::DATE AS bar_date, count(*) AS n_bars, min(date_time) AS first_time,
       max(date_time) AS last_time, arg_max(close, date_time) AS last_close, sum(volume) AS total_volume
FROM ({DECODED_KLINES}) GROUP BY ALL
"""

# New York has one DST transition from July to December 2024: UTC-4 to UTC-5 on 3 November at 06:00 UTC.
RECENT_NEW_YORK_LINES = f"""
WITH local AS (
    SELECT * REPLACE (date_time - INTERVAL 1 HOUR * IF(date_time < '2024-11-03 06:00:00', 4, 5) AS date_time)
    FROM ({DECODED_KLINES}) bars WHERE bars.date_time >= '2024-07-05' AND bars.date_time < '2025-01-01'
)
SELECT symbol, date_time::DATE AS bar_date, date_time, {", ".join(OHLCV_COLUMNS)} FROM local
"""

_SPLIT_LINES = r"SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS fields FROM bar_file_lines"

_FILES = rf"""
WITH grouped AS (
    SELECT file_name, count(*) FILTER (line_no > 1) AS n_lines, any_value(fields) FILTER (line_no = 1) AS header,
           regexp_extract(file_name, '^([A-Z0-9]+)_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.csv$', ['symbol', 'day'])
               AS named
    FROM ({_SPLIT_LINES}) GROUP BY file_name
), dated AS (
    SELECT *, CASE WHEN named.day >= '0001' THEN try_cast(named.day AS DATE) END AS file_date FROM grouped
)
SELECT file_name, row_number() OVER (ORDER BY file_name) AS file_rank,
       CASE WHEN file_date IS NOT NULL THEN named.symbol END AS symbol, file_date, n_lines,
       CASE WHEN file_date IS NULL THEN 'bad_name'
            WHEN list_sort(list_filter(header, lambda h: h IN ('date_time', 'open', 'high', 'low', 'close', 'volume')))
                 IS DISTINCT FROM ['close', 'date_time', 'high', 'low', 'open', 'volume'] THEN 'bad_header'
            WHEN n_lines = 0 THEN 'empty' ELSE 'ok' END AS status,
       header
FROM dated
"""

FILE_MANIFEST = f"SELECT * EXCLUDE (header) FROM ({_FILES})"

_FIELD_TEMPLATE = "fields[list_position(header, '{}')]"
FILE_BARS = with_row_index_sql(f"""
WITH typed AS (
    SELECT symbol, file_name, line_no, {_FIELD_TEMPLATE.format("date_time")} AS written,
           try_cast(written AS TIMESTAMP) AS date_time,
           {", ".join(f"{_parse_decimal_sql(_FIELD_TEMPLATE.format(name))} AS {name}" for name in OHLCV_COLUMNS)}
    FROM ({_SPLIT_LINES}) JOIN ({_FILES}) USING (file_name)
    WHERE status = 'ok' AND line_no > 1 AND len(fields) = len(header)
), winners AS (
    SELECT * FROM typed
    WHERE strftime(date_time, '%Y-%m-%d %H:%M:%S') = written AND year(date_time) BETWEEN 1 AND 9999
      AND open + high + low + close + volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date_time ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT {BAR_SELECT_LIST} FROM winners WHERE volume > 0
""")

MERGED_BARS = f"""
WITH stored AS (SELECT symbol, date_time, {FINITE_VALUES}, true AS known FROM ({LATEST_BARS}))
SELECT symbol, date_time, {", ".join(f"coalesce(d.{name}, s.{name}) AS {name}" for name in OHLCV_COLUMNS)},
       CASE WHEN known IS NULL THEN 'inserted' WHEN page_id IS NULL THEN 'kept'
            WHEN {" AND ".join(f"d.{name} = s.{name}" for name in OHLCV_COLUMNS)} THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM stored s FULL JOIN ({DECODED_KLINES}) d USING (symbol, date_time)
"""

REPLACED_DAYS = f"""
WITH stored AS (
    SELECT symbol, date_time::DATE AS bar_date, count(*) AS n_bars, min(date_time) AS first_time,
           max(date_time) AS last_time
    FROM ({LATEST_BARS}) GROUP BY ALL
)
SELECT symbol, bar_date, CASE WHEN d.n_bars IS NULL THEN 'archive' ELSE 'download' END AS origin,
       coalesce(s.n_bars, 0) AS n_bars_before, coalesce(d.n_bars, s.n_bars) AS n_bars,
       coalesce(d.first_time, s.first_time) AS first_time, coalesce(d.last_time, s.last_time) AS last_time
FROM stored s FULL JOIN ({DAILY_FILES}) d USING (symbol, bar_date)
"""

_BAR_CLASSES = [
    "missing",
    "bad_price",
    "negative_volume",
    "inconsistent",
    "zero_volume",
    "clean",
]
BAR_QUALITY = f"""
WITH versions AS (
    SELECT symbol, date_time, count(*) AS n, count(DISTINCT loaded_at) AS loads FROM minute_bars GROUP BY ALL
), classes AS (
    SELECT symbol, date_time,
           CASE WHEN open + high + low + close + volume IS NULL THEN 'missing'
                WHEN NOT {HAS_VALID_PRICES} THEN 'bad_price'
                WHEN volume < 0 THEN 'negative_volume'
                WHEN high < open OR high < low OR high < close OR low > open OR low > close THEN 'inconsistent'
                WHEN volume = 0 THEN 'zero_volume' ELSE 'clean' END AS kind
    FROM (SELECT symbol, date_time, {FINITE_VALUES} FROM ({LATEST_BARS}))
)
SELECT symbol, sum(n)::BIGINT AS n_rows, count(*) AS n_bars, sum(n - loads)::BIGINT AS n_copies,
       count(*) FILTER (loads > 1) AS n_restated,
       {", ".join(f"count(*) FILTER (kind = '{bar_class}') AS n_{bar_class}" for bar_class in _BAR_CLASSES)}
FROM versions JOIN classes USING (symbol, date_time) GROUP BY symbol
"""

LAST_180_DAYS = f"""
SELECT symbol, date_time, {FINITE_VALUES} FROM ({LATEST_BARS})
WHERE date_time >= TIMESTAMP '2024-07-04' AND date_time < TIMESTAMP '2024-12-31'
"""

BARS_FROM_TICKS = f"""
SELECT symbol, date_trunc('minute', traded_at) AS date_time, first(price ORDER BY traded_at, trade_id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY traded_at, trade_id) AS close,
       sum(quantity) AS volume, count(*) AS n_trades
FROM (SELECT DISTINCT * FROM trade_ticks) WHERE {_all_positive_sql(["price", "quantity"])} GROUP BY ALL
"""

ROLLED_UP_BARS = f"""
SELECT symbol, interval_minutes, time_bucket(to_minutes(interval_minutes), b.date_time) AS date_time,
       arg_min(open, b.date_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, b.date_time) AS close, sum(volume) AS volume, count(*) AS n_bars
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS interval_minutes FROM ({PRICED_BARS})) b
WHERE isfinite(b.volume) AND b.volume >= 0 GROUP BY 1, 2, 3
"""

STACKED_BARS = f"""
SELECT 'archive' AS origin, symbol, date_time, {FINITE_VALUES} FROM minute_bars
UNION ALL SELECT 'file', {BAR_SELECT_LIST} FROM ({FILE_BARS})
UNION ALL SELECT 'download', {BAR_SELECT_LIST} FROM ({DECODED_KLINES})
"""
