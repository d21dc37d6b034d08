"""DuckDB reference queries for :mod:`wickline.queries.datasets`."""

from __future__ import annotations

from collections.abc import Sequence

from wickline.operators.features import CORE_FEATURES, SMALL_FEATURES
from wickline.queries.features_sql import (
    FEATURE_TABLE,
    all_not_null_sql,
    select_list_sql,
)
from wickline.queries.ingest_sql import TRADED_BARS, with_row_index_sql
from wickline.queries.series_sql import TIME_WINDOW_CLAUSE

_SPLIT_EXPR = "CASE WHEN row_idx < 6 * count(*) OVER (PARTITION BY symbol) // 10 THEN 'train' ELSE 'test' END AS split"


def has_finite_inputs(num_features: str | int) -> str:
    """Return a SQL predicate that checks that ``inputs`` has exactly ``num_features`` values, all finite."""
    return f"coalesce(len(inputs) = {num_features} AND len(list_filter(inputs, lambda x: isfinite(x))) = {num_features}, false)"


def labeled_bars_sql(features: Sequence[str], horizon: int) -> str:
    """Return SQL selecting the features, forward ``label``, ``inputs`` and ``split`` of bars with no missing values."""
    labeled_query = f"""
    SELECT symbol, date_time, (lead(close, {horizon}) OVER w / close - 1) * 10000 AS label, {select_list_sql(features)}
    FROM ({FEATURE_TABLE}) WHERE {all_not_null_sql(features)} {TIME_WINDOW_CLAUSE} QUALIFY label IS NOT NULL
    """
    return f"SELECT *, [{select_list_sql(features)}] AS inputs, {_SPLIT_EXPR} FROM ({with_row_index_sql(labeled_query)})"


USABLE_ROWS = (
    f"SELECT * FROM labeled_rows WHERE isfinite(label) AND {has_finite_inputs(13)}"
)
TRAINING_LINES = f"SELECT split, label, inputs FROM ({USABLE_ROWS})"

SUPERVISED_MATRIX = f"""
SELECT symbol, date_time, label AS "1m_fwd_chg", {select_list_sql(CORE_FEATURES)} FROM ({labeled_bars_sql(CORE_FEATURES, 1)})
"""
FEATURE_VECTORS = f"SELECT symbol, date_time, label, inputs FROM ({labeled_bars_sql(SMALL_FEATURES, 5)})"

TRAINING_SETS = f"""
SELECT symbol, split, count(*) AS n_rows, min(date_time) AS first_time, max(date_time) AS last_time,
       min(label) AS min_label, max(label) AS max_label
FROM ({labeled_bars_sql(CORE_FEATURES, 1)}) GROUP BY ALL
"""

CHRONOLOGICAL_SPLIT = (
    f"SELECT symbol, date_time, row_idx, {_SPLIT_EXPR} FROM ({TRADED_BARS})"
)

SPLIT_EXTENTS = f"""
SELECT symbol, split, count(*) AS n_rows, min(date_time) AS first_time, max(date_time) AS last_time
FROM ({CHRONOLOGICAL_SPLIT}) GROUP BY ALL
"""

SPLIT_CUTOFFS = f"""
SELECT symbol, count(*) AS n_bars, min(date_time) FILTER (split = 'test') AS cutoff_time,
       count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM ({CHRONOLOGICAL_SPLIT}) GROUP BY symbol
"""

SHARED_CUTOFF_SPLIT = f"""
WITH labeled AS (
    SELECT symbol, date_time, lead(date_time, 10) OVER w AS label_time FROM ({TRADED_BARS}) {TIME_WINDOW_CLAUSE}
    QUALIFY label_time IS NOT NULL
), cut AS (
    SELECT *, (SELECT list(date_time ORDER BY date_time)[6 * count(*) // 10 + 1] FROM labeled) AS cutoff_time
    FROM labeled
)
SELECT *, CASE WHEN date_time >= cutoff_time THEN 'test' WHEN label_time >= cutoff_time THEN 'purged'
               ELSE 'train' END AS split
FROM cut
"""
