"""Column names and table schemas shared across the library.

All timestamps are ``timestamp_ntz`` values in UTC. Symbols and experiment names are compared by exact match.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

BAR_KEY = ["symbol", "date_time"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
OHLCV_COLUMNS = [*PRICE_COLUMNS, "volume"]
BAR_COLUMNS = [*BAR_KEY, *OHLCV_COLUMNS]
BAR_SCHEMA = "symbol STRING, date_time TIMESTAMP_NTZ, " + ", ".join(
    f"{name} DOUBLE" for name in OHLCV_COLUMNS
)

# Experiments are defined by hand, so jobs hold the list in memory and reject lists that exceed this limit.
MAX_EXPERIMENTS = 100_000

SPLITS = ["train", "test"]
SUMMARY_METRICS = [
    f"{split}_{name}"
    for split in SPLITS
    for name in ("count", "sign_accuracy", "correlation", "mse")
]
SUMMARY_SCHEMA = "experiment STRING, " + ", ".join(
    f"{metric} {'BIGINT' if metric.endswith('_count') else 'DOUBLE'}"
    for metric in SUMMARY_METRICS
)

TABLE_SCHEMAS = {
    "minute_bars": f"{BAR_SCHEMA}, loaded_at TIMESTAMP_NTZ",
    "kline_pages": "page_id BIGINT, symbol STRING, fetched_at TIMESTAMP_NTZ, payload STRING",
    "bar_file_lines": "file_name STRING, line_no BIGINT, line STRING",
    "trade_ticks": (
        "trade_id BIGINT, symbol STRING, traded_at TIMESTAMP_NTZ, price DOUBLE, quantity DOUBLE, "
        "received_at TIMESTAMP_NTZ"
    ),
    "labeled_rows": (
        "row_id BIGINT, symbol STRING, date_time TIMESTAMP_NTZ, split STRING, label DOUBLE, inputs ARRAY<DOUBLE>"
    ),
    "stored_predictions": "row_id BIGINT, experiment STRING, prediction DOUBLE, scored_at TIMESTAMP_NTZ",
    "score_requests": (
        "request_id BIGINT, experiment STRING, symbol STRING, sent_at TIMESTAMP_NTZ, inputs ARRAY<DOUBLE>"
    ),
    "summary_documents": "run_id BIGINT, symbol STRING, saved_at TIMESTAMP_NTZ, body STRING",
    "experiment_specs": (
        "experiment STRING, algorithm STRING, horizon INT, features ARRAY<STRING>, hidden ARRAY<INT>, epochs INT"
    ),
    "network_units": "experiment STRING, layer_no BIGINT, unit_no BIGINT, bias DOUBLE, weights ARRAY<DOUBLE>",
}


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"the input lacks the column(s) {', '.join(missing_cols)}")
