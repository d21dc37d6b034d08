"""Decode the exchange's kline responses.

Each page's payload is a JSON array of klines. A kline is an array of the open time in
epoch milliseconds, followed by open, high, low, close and volume. Values may be quoted, and extra
fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.fence import pushdown_barrier
from wickline.functions.parsing import parse_decimal, parse_json
from wickline.functions.times import from_epoch_millis
from wickline.operators.ranking import get_latest_per_key
from wickline.schemas import BAR_COLUMNS, BAR_KEY, OHLCV_COLUMNS, require_columns
from wickline.sources.tables import repartition_for_parsing

_MAX_EPOCH_MILLIS = 253_402_300_799_999
_PAGE_PROBLEMS = "'missing', 'unreadable', 'empty'"


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per kline, or a single row for a page with none. Pages are not deduplicated.

    ``problem`` is null for a valid kline. Otherwise it holds a page-level error
    (``missing``, ``unreadable``, ``empty``) or a kline-level error (``too_few_fields``, ``bad_time``,
    ``bad_number``), and ``raw`` holds the invalid text.
    """
    require_columns(pages_df, ["page_id", "symbol", "payload"])
    klines_expr = pushdown_barrier(
        {"klines": parse_json("payload", "ARRAY<ARRAY<STRING>>")}
    )
    parsed_df = repartition_for_parsing(pages_df).selectExpr("*", klines_expr)
    validated_df = parsed_df.selectExpr(
        "*",
        "CASE WHEN payload IS NULL THEN 'missing' "
        "WHEN klines IS NULL OR exists(klines, kline -> kline IS NULL) THEN 'unreadable' "
        "WHEN size(klines) = 0 THEN 'empty' END AS page_problem",
    )
    klines_df = validated_df.selectExpr(
        "*", "IF(page_problem IS NULL, NULL, payload) AS bad_payload"
    ).selectExpr(
        "page_id",
        "symbol",
        "page_problem",
        "bad_payload",
        "posexplode_outer(IF(page_problem IS NULL, klines, NULL)) AS (position, fields)",
    )
    millis_expr = r"IF(get(fields, 0) RLIKE r'\A[0-9]+\z', try_cast(get(fields, 0) AS BIGINT), NULL)"
    open_time_expr = from_epoch_millis(
        f"IF({millis_expr} <= {_MAX_EPOCH_MILLIS}, {millis_expr}, NULL)"
    )
    ohlcv_exprs = {
        name: parse_decimal(f"get(fields, {idx})")
        for idx, name in enumerate(OHLCV_COLUMNS, start=1)
    }
    typed_df = klines_df.selectExpr(
        "*", pushdown_barrier({"date_time": open_time_expr, **ohlcv_exprs})
    ).selectExpr(
        "*",
        "CASE WHEN page_problem IS NOT NULL THEN page_problem "
        f"WHEN size(fields) <= {len(OHLCV_COLUMNS)} THEN 'too_few_fields' WHEN date_time IS NULL THEN 'bad_time' "
        f"WHEN {' + '.join(OHLCV_COLUMNS)} IS NULL THEN 'bad_number' END AS problem",
    )
    raw_expr = "IF(problem IS NULL, NULL, coalesce(bad_payload, string(fields))) AS raw"
    return typed_df.selectExpr(*BAR_COLUMNS, "page_id", "position", "problem", raw_expr)


def klines_to_bars(klines_df: DataFrame) -> DataFrame:
    """Deduplicate valid klines by symbol and open time, keeping the last by page ID and position."""
    valid_df = klines_df.filter("problem IS NULL").select(
        *BAR_COLUMNS, "page_id", "position"
    )
    return get_latest_per_key(valid_df, BAR_KEY, ["page_id", "position"]).drop(
        "position"
    )


def decode_pages(pages_df: DataFrame) -> DataFrame:
    """Parse raw pages into deduplicated bars."""
    return klines_to_bars(parse_pages(pages_df))


def get_rejected_klines(klines_df: DataFrame) -> DataFrame:
    """Return the distinct invalid pages and klines, with the rejection reason and raw text."""
    rejected_df = klines_df.filter("problem IS NOT NULL AND problem != 'empty'")
    return rejected_df.selectExpr(
        "page_id", "symbol", "position", "problem AS reason", "raw"
    ).distinct()


def audit_pages(klines_df: DataFrame) -> DataFrame:
    """Summarise each page: number of copies received, ``status``, total and valid kline counts, and time range."""
    copy_count_expr = "count_if(coalesce(position, 0) = 0)"
    page_problem = F.expr(f"IF(problem IN ({_PAGE_PROBLEMS}), problem, NULL) AS fault")
    page_stats_df = klines_df.groupBy("page_id", "symbol", page_problem).agg(
        F.expr(f"{copy_count_expr} AS n_copies"),
        F.expr(f"count(position) DIV {copy_count_expr} AS n_klines"),
        F.expr(f"count_if(problem IS NULL) DIV {copy_count_expr} AS n_good"),
        F.expr("min(IF(problem IS NULL, date_time, NULL)) AS first_time"),
        F.expr("max(IF(problem IS NULL, date_time, NULL)) AS last_time"),
    )
    return page_stats_df.selectExpr(
        "page_id",
        "symbol",
        "n_copies",
        "coalesce(fault, IF(n_good < n_klines, 'bad_klines', 'ok')) AS status",
        "n_klines",
        "n_good",
        "first_time",
        "last_time",
    )
