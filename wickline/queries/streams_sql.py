"""DuckDB reference SQL for the final output of the jobs in :mod:`wickline.queries.streams`."""

from __future__ import annotations

from wickline.queries.datasets_sql import has_finite_inputs
from wickline.queries.evaluation_sql import grouped_metrics_sql
from wickline.queries.features_sql import WINDOWED_FEATURES, all_features_sql
from wickline.queries.ingest_sql import HAS_VALID_PRICES, IS_TRADED, with_row_index_sql
from wickline.queries.models_sql import NETWORKS, forward_pass_sql, predictions_sql
from wickline.queries.series_sql import macd_sql, crossover_signals_sql


def _accepted_bars_sql(predicate: str) -> str:
    return with_row_index_sql(f"""
    SELECT * FROM minute_bars WHERE loaded_at >= date_time + INTERVAL 1 MINUTE AND {predicate}
    QUALIFY coalesce(date_time > max(date_time) OVER (
        PARTITION BY symbol ORDER BY loaded_at, date_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
    """)


ROLLING_FEATURE_TABLE = f"""
SELECT symbol, date_time, close, "15m_price_chg", "60m_draw_down", "60m_z_price", fso FROM ({WINDOWED_FEATURES})
"""

CROSSOVER_ALERTS = f"""
SELECT symbol, date_time, loaded_at, bars.close, signal
FROM ({crossover_signals_sql(macd_sql(_accepted_bars_sql(HAS_VALID_PRICES)))}) JOIN ({_accepted_bars_sql(HAS_VALID_PRICES)}) bars USING (symbol, date_time)
WHERE signal <> 0
"""

LIVE_PREDICTIONS = f"""
SELECT symbol, date_time, loaded_at, prediction
FROM ({predictions_sql(all_features_sql(_accepted_bars_sql(IS_TRADED)), "few_inputs")})
JOIN ({_accepted_bars_sql(IS_TRADED)}) USING (symbol, date_time)
"""

_VALIDATED_REQUESTS = f"""
SELECT DISTINCT ON (request_id) request_id, experiment, symbol, sent_at, inputs,
       CASE WHEN width IS NULL THEN 'unknown_model' WHEN {has_finite_inputs("width")} THEN 'ok'
            ELSE 'bad_inputs' END AS status
FROM score_requests LEFT JOIN ({NETWORKS}) USING (experiment)
"""
ANSWERED_REQUESTS = f"""
SELECT requests.* EXCLUDE (inputs), prediction
FROM ({_VALIDATED_REQUESTS}) requests
LEFT JOIN ({forward_pass_sql(f"SELECT * FROM ({_VALIDATED_REQUESTS}) WHERE status = 'ok'")}) USING (request_id)
"""

DAILY_METRICS = grouped_metrics_sql("experiment, date_time::DATE AS bar_date")
