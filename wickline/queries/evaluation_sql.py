"""DuckDB reference queries for :mod:`wickline.queries.evaluation`."""

from __future__ import annotations

from wickline.queries.evaluation import COMPARED_EXPERIMENTS
from wickline.queries.ingest_sql import finite_or_null_sql
from wickline.queries.series_sql import CROSSOVER_BENCHMARK
from wickline.schemas import SUMMARY_METRICS

_LATEST_PREDICTIONS = f"""
SELECT experiment, row_id, {finite_or_null_sql("prediction")} AS prediction, scored_at FROM stored_predictions
QUALIFY row_number() OVER (PARTITION BY experiment, row_id ORDER BY scored_at DESC) = 1
"""
_LABELS = f"SELECT row_id, symbol, date_time, split, {finite_or_null_sql('label')} AS label FROM labeled_rows"
PREDICTION_PAIRS = (
    f"SELECT * FROM ({_LATEST_PREDICTIONS}) JOIN ({_LABELS}) USING (row_id)"
)


def grouped_metrics_sql(keys: str) -> str:
    """Return SQL that computes regression metrics for the stored prediction-label pairs, grouped by ``keys``."""
    return f"""
    SELECT {keys}, count(*) AS n_rows, count(*) FILTER (whole) AS n_complete,
           count(*) FILTER (sign(label) = sign(prediction)) / count(*) AS sign_accuracy,
           CASE WHEN count(DISTINCT label) FILTER (whole) > 1 AND count(DISTINCT prediction) FILTER (whole) > 1
                THEN corr(label, prediction) END AS correlation,
           coalesce(sum((prediction - label) ** 2), 0) / count(*) AS mse
    FROM (SELECT *, label + prediction IS NOT NULL AS whole FROM ({PREDICTION_PAIRS})) GROUP BY ALL
    """


def _split_metric_sql(metric: str) -> str:
    split, base_metric = metric.split("_", 1)
    if base_metric == "count":
        return f"coalesce(max(n_rows) FILTER (split = '{split}'), 0) AS {metric}"
    return f"max({base_metric}) FILTER (split = '{split}') AS {metric}"


def _json_metric_sql(metric: str) -> str:
    double_expr = f"try_cast(value ->> '{metric}' AS DOUBLE)"
    bigint_expr = f"CASE WHEN {double_expr} = floor({double_expr}) THEN try_cast({double_expr} AS BIGINT) END"
    is_number = f"json_type(value, '{metric}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN {bigint_expr if metric.endswith('_count') else finite_or_null_sql(double_expr)} END AS {metric}"


ALIGNED_PREDICTIONS = f"""
WITH expected AS (
    SELECT unnest((SELECT list(DISTINCT experiment) FROM stored_predictions)) AS experiment, * FROM ({_LABELS})
)
SELECT experiment, row_id, symbol, date_time, split, label, prediction,
       CASE WHEN split IS NULL THEN 'unknown_row' WHEN scored_at IS NULL THEN 'not_scored' ELSE 'matched' END AS status
FROM expected FULL JOIN ({_LATEST_PREDICTIONS}) USING (experiment, row_id)
"""

REGRESSION_METRICS = grouped_metrics_sql("experiment, symbol, split")

TRAIN_TEST_METRICS = f"""
SELECT experiment, {", ".join(map(_split_metric_sql, SUMMARY_METRICS))}
FROM ({grouped_metrics_sql("experiment, split")}) GROUP BY experiment
"""

RANKED_PAIRS = f"""
SELECT experiment, row_id, split, label AS actual, prediction,
       row_number() OVER (PARTITION BY experiment, split ORDER BY label NULLS LAST, row_id) - 1 AS row_idx
FROM ({PREDICTION_PAIRS})
"""

BINNED_PREDICTIONS = f"""
SELECT experiment, split, row_idx // 2500 AS bin, count(*) AS n_rows, avg(actual) AS mean_actual,
       avg(prediction) AS mean_prediction
FROM ({RANKED_PAIRS}) GROUP BY ALL
"""

SUMMARY_RESULTS = f"""
WITH objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS document
    FROM summary_documents
)
SELECT run_id, key AS experiment, symbol, saved_at, {", ".join(map(_json_metric_sql, SUMMARY_METRICS))}
FROM objects, json_each(document)
QUALIFY bool_and(type = 'OBJECT') OVER (PARTITION BY run_id)
    AND row_number() OVER (PARTITION BY run_id, key ORDER BY id DESC) = 1
"""

METRIC_TABLE = f"""
SELECT run_id, metric, symbol,
       {", ".join(f"max(amount) FILTER (experiment = '{name}') AS {name}" for name in COMPARED_EXPERIMENTS)}
FROM (
    SELECT *, unnest({SUMMARY_METRICS}) AS metric, unnest([{", ".join(SUMMARY_METRICS)}]) AS amount
    FROM ({SUMMARY_RESULTS})
) GROUP BY ALL
"""

RESULTS_AGAINST_BENCHMARK = f"""
WITH newest AS (
    SELECT * FROM ({SUMMARY_RESULTS})
    QUALIFY run_id = first(run_id) OVER (PARTITION BY symbol ORDER BY saved_at DESC, run_id DESC)
)
SELECT symbol, experiment, run_id, horizon, test_sign_accuracy, test_correlation, test_mse,
       prediction_frequency AS benchmark_frequency, prediction_accuracy AS benchmark_accuracy,
       test_sign_accuracy > prediction_accuracy AS beats_benchmark,
       CASE WHEN test_sign_accuracy IS NOT NULL THEN 1 + (
           SELECT count(*) FROM newest other
           WHERE other.run_id = this.run_id AND other.test_sign_accuracy > this.test_sign_accuracy
       ) END::INT AS accuracy_rank
FROM newest this LEFT JOIN experiment_specs USING (experiment)
LEFT JOIN ({CROSSOVER_BENCHMARK}) USING (symbol, horizon)
"""

RESULTS_AGAINST_STRICT_BENCHMARK = f"""
SELECT symbol, experiment, run_id, horizon, test_sign_accuracy, test_correlation, test_mse, benchmark_frequency,
       strict_accuracy AS benchmark_strict_accuracy, test_sign_accuracy > strict_accuracy AS beats_benchmark,
       accuracy_rank
FROM ({RESULTS_AGAINST_BENCHMARK}) LEFT JOIN ({CROSSOVER_BENCHMARK}) USING (symbol, horizon)
"""
