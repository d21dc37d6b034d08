"""DuckDB SQL equivalents of the queries that score with saved networks. Layers are applied sequentially."""

from __future__ import annotations

from wickline.operators.features import ALL_FEATURES
from wickline.queries.datasets_sql import has_finite_inputs
from wickline.queries.features_sql import FEATURE_TABLE, select_list_sql
from wickline.queries.ingest_sql import finite_or_null_sql
from wickline.queries.series_sql import CROSSOVER_SIGNALS, FORWARD_RETURNS

NETWORKS = """
SELECT experiment, list(units ORDER BY layer_no) AS layers, len(arg_min(units, layer_no)[1].weights) AS width
FROM (
    SELECT experiment, layer_no, list({bias: bias, weights: weights} ORDER BY unit_no) AS units
    FROM network_units GROUP BY ALL
) GROUP BY experiment
"""


def forward_pass_sql(input_sql: str) -> str:
    """Build a query that replaces each row's ``inputs`` with its network's ``prediction``.

    Rows must have an ``experiment`` column and ``inputs`` that match the network's input dimension.
    """
    return f"""
    WITH RECURSIVE networks AS MATERIALIZED ({NETWORKS}), passed AS (
        SELECT *, 0 AS depth FROM ({input_sql})
        UNION ALL
        SELECT p.* REPLACE (
            list_transform(layers[depth + 1], lambda u: u.bias + list_dot_product(u.weights, inputs)) AS inputs,
            depth + 1 AS depth
        )
        FROM passed p JOIN networks n ON n.experiment = p.experiment AND depth < len(layers)
    )
    SELECT p.* EXCLUDE (inputs, depth), inputs[1] AS prediction
    FROM passed p JOIN networks n ON n.experiment = p.experiment AND depth = len(layers)
    """


def predictions_sql(feature_table_sql: str, experiment: str) -> str:
    """Build a query that scores a feature table with the experiment's network, skipping rows with missing inputs."""
    return forward_pass_sql(f"""
    SELECT symbol, date_time, close, experiment,
           list_transform(features, lambda name: [{select_list_sql(ALL_FEATURES)}][list_position({list(ALL_FEATURES)}, name)])
               AS inputs
    FROM ({feature_table_sql}) JOIN experiment_specs ON experiment = '{experiment}'
    WHERE {has_finite_inputs("len(features)")}
    """)


_ROWS_TO_SCORE = f"SELECT experiment, labeled_rows.* FROM labeled_rows JOIN ({NETWORKS}) ON width = 13"
SAVED_NETWORK_SCORES = f"""
SELECT experiment, row_id, split, {finite_or_null_sql("label")} AS label, prediction
FROM ({_ROWS_TO_SCORE})
LEFT JOIN ({forward_pass_sql(f"SELECT experiment, row_id, inputs FROM ({_ROWS_TO_SCORE}) WHERE {has_finite_inputs(13)}")})
USING (experiment, row_id)
"""

BAR_PREDICTIONS = f"""
SELECT symbol, date_time, close, prediction, date_time = max(date_time) OVER (PARTITION BY symbol) AS is_latest
FROM ({predictions_sql(FEATURE_TABLE, "base_net")})
"""

MODEL_VERSUS_RULE = f"""
SELECT symbol, count(*) AS n_bars, count(*) FILTER (signal = move) AS rule_hits,
       count(*) FILTER (sign(prediction) = move) AS model_hits,
       count(*) FILTER (signal = move AND sign(prediction) = move) AS both_hits,
       rule_hits / n_bars AS rule_accuracy, model_hits / n_bars AS model_accuracy
FROM ({CROSSOVER_SIGNALS})
JOIN ({BAR_PREDICTIONS}) USING (symbol, date_time)
JOIN (SELECT symbol, date_time, "1m_fwd_chg_sign" AS move FROM ({FORWARD_RETURNS})) USING (symbol, date_time)
WHERE signal <> 0 AND move IS NOT NULL GROUP BY symbol
"""
