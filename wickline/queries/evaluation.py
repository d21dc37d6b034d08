"""Queries that evaluate stored predictions and compare saved results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import evaluation
from wickline.operators.comparison import pivot_metrics
from wickline.plans import reports
from wickline.sources.summaries import summary_results
from wickline.sources.tables import load_table
from wickline.workspace import create_scratch_dir

# Experiments included in the pivoted metric table, in column order.
COMPARED_EXPERIMENTS = (
    "base_net",
    "deep_net",
    "few_inputs",
    "all_inputs",
    "net_h5",
    "net_h10",
    "trees_h10",
    "linear_h10",
)
_EXPERIMENT_SPLIT_KEY = ["experiment", "split"]


def _load_predictions_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, sf_dir, "stored_predictions"), load_table(
        spark, sf_dir, "labeled_rows"
    )


def _load_prediction_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.prediction_pairs(*_load_predictions_and_labels(spark, sf_dir))


def align_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join stored predictions to their labels by key, flagging unmatched rows on either side."""
    return evaluation.align_predictions(*_load_predictions_and_labels(spark, sf_dir))


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute row count, sign accuracy, correlation and MSE per experiment, symbol and split."""
    return evaluation.regression_metrics(
        _load_prediction_pairs(spark, sf_dir), ["experiment", "symbol", "split"]
    )


def rank_by_actual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank prediction-label pairs by actual value within each experiment and split."""
    pairs = _load_prediction_pairs(spark, sf_dir).select(
        "row_id", *_EXPERIMENT_SPLIT_KEY, "label", "prediction"
    )
    ranked = evaluation.rank_by_actual(pairs, _EXPERIMENT_SPLIT_KEY, ["row_id"])
    return ranked.selectExpr(
        "experiment", "row_id", "split", "label AS actual", "prediction", "row_idx"
    )


def binned_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean predicted and actual values in bins of 2,500 rows ordered by actual value."""
    return evaluation.binned_predictions(
        _load_prediction_pairs(spark, sf_dir), _EXPERIMENT_SPLIT_KEY, ["row_id"]
    )


def approx_prediction_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean predicted and actual values in 20 approximate quantile bins."""
    return evaluation.quantile_bins(
        _load_prediction_pairs(spark, sf_dir), _EXPERIMENT_SPLIT_KEY
    )


def evaluate_and_save_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save each experiment's eight train and test metrics as JSON and read them back."""
    return reports.evaluate_predictions(
        *_load_predictions_and_labels(spark, sf_dir),
        create_scratch_dir(spark, "evaluation"),
    )


def read_summary_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse saved summaries into one row of metrics per run and experiment."""
    return reports.load_summaries(
        load_table(spark, sf_dir, "summary_documents"),
        create_scratch_dir(spark, "summaries"),
    )


def experiment_metric_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot each saved run into one row per metric and one column per experiment."""
    return pivot_metrics(
        summary_results(load_table(spark, sf_dir, "summary_documents")),
        COMPARED_EXPERIMENTS,
    )


def compare_with_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each symbol's latest results with the crossover rule at the same horizon."""
    tables = (
        load_table(spark, sf_dir, name)
        for name in ("summary_documents", "experiment_specs", "minute_bars")
    )
    return reports.compare_summaries(*tables)


def compare_with_strict_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each symbol's latest results with the rule's strict accuracy, where bars with no signal never count as correct."""
    tables = (
        load_table(spark, sf_dir, name)
        for name in ("summary_documents", "experiment_specs", "minute_bars")
    )
    return reports.compare_summaries(*tables, strict=True)
