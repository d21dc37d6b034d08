"""Compare saved experiment results with each other and with the crossover benchmark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.schemas import SUMMARY_METRICS


def pivot_metrics(results: DataFrame, experiments: Sequence[str]) -> DataFrame:
    """Pivot each run to one row per metric and one column per listed experiment, matched by exact name."""
    as_doubles = [f"double({metric}) AS {metric}" for metric in SUMMARY_METRICS]
    id_cols = ["run_id", "symbol", "experiment"]
    unpivoted = results.selectExpr(*id_cols, *as_doubles).unpivot(
        id_cols, SUMMARY_METRICS, "metric", "value"
    )
    columns = [
        F.max(F.when(F.col("experiment") == name, F.col("value"))).alias(name)
        for name in experiments
    ]
    return unpivoted.groupBy("run_id", "metric", "symbol").agg(*columns)


def get_latest_runs(results: DataFrame) -> DataFrame:
    """Return the results of each symbol's latest saved run. Tasks drop older runs before the shuffle."""
    ranked = results.selectExpr(
        "*",
        "rank() OVER (PARTITION BY symbol ORDER BY saved_at DESC, run_id DESC) AS _age",
    )
    return ranked.filter("_age = 1").drop("_age")


def compare_to_benchmark(
    results: DataFrame, specs: DataFrame, benchmark: DataFrame, strict: bool = False
) -> DataFrame:
    """Rank each symbol's latest test results by accuracy and join them to the benchmark at the same horizon.

    ``specs`` provides each experiment's horizon. The comparison is null if the spec or benchmark row is missing.
    With ``strict``, benchmark accuracy is the true hit rate, where a bar with no signal never counts as a hit.
    """
    accuracy_col = "strict_accuracy" if strict else "prediction_accuracy"
    accuracy_window = "PARTITION BY symbol ORDER BY test_sign_accuracy DESC NULLS LAST"
    ranked = get_latest_runs(results).selectExpr(
        "*",
        f"IF(test_sign_accuracy IS NULL, NULL, rank() OVER ({accuracy_window})) AS accuracy_rank",
    )
    joined = ranked.join(
        specs.select("experiment", "horizon"), "experiment", "left"
    ).join(benchmark, ["symbol", "horizon"], "left")
    return joined.selectExpr(
        "symbol",
        "experiment",
        "run_id",
        "horizon",
        "test_sign_accuracy",
        "test_correlation",
        "test_mse",
        "prediction_frequency AS benchmark_frequency",
        f"{accuracy_col} AS {'benchmark_strict_accuracy' if strict else 'benchmark_accuracy'}",
        f"test_sign_accuracy > {accuracy_col} AS beats_benchmark",
        "accuracy_rank",
    )
