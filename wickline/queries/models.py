"""Queries that fit, save, reload and apply models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.models import linear
from wickline.models.linear import LeastSquares
from wickline.models.network import LOSS_SCHEMA, DenseNetwork
from wickline.models.trees import CURVE_SCHEMA, BoostedTrees
from wickline.operators.datasets import filter_usable_rows, with_holdout_flag
from wickline.operators.evaluation import regression_metrics
from wickline.plans import follow_ups, ingest, predictions, training
from wickline.plans.experiments import (
    Experiment,
    experiments_from,
    run_experiment,
    run_suite,
)
from wickline.queries.datasets import MATRIX_WIDTH
from wickline.sources.tables import load_table, create_local_df, write_table
from wickline.workspace import create_scratch_dir

SERVED_EXPERIMENT = "base_net"


def _load_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "minute_bars")


def _load_usable_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_usable_rows(load_table(spark, sf_dir, "labeled_rows"), MATRIX_WIDTH)


def _load_specs_and_units(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, sf_dir, "experiment_specs"), load_table(
        spark, sf_dir, "network_units"
    )


def fit_linear_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit least squares on the feature matrix's train split and return the intercept (term 0) and coefficients."""
    matrix_df = _load_usable_matrix(spark, sf_dir)
    model = training.fit_and_save(
        matrix_df, LeastSquares(), create_scratch_dir(spark, "linear-model")
    )
    coefficient_rows = (
        [(term, value, model.n_rows) for term, value in enumerate(model.coefficients)]
        if model
        else []
    )
    return create_local_df(
        spark, coefficient_rows, "term INT, coefficient DOUBLE, n_train BIGINT"
    )


def fit_linear_per_symbol(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and evaluate a separate linear model for each symbol."""
    matrix_df = _load_usable_matrix(spark, sf_dir)
    coefficients_df = linear.fit_per_symbol(matrix_df.filter("split = 'train'"))
    saved_coefficients_df = write_table(
        coefficients_df, f"{create_scratch_dir(spark, 'symbol-models')}/coefficients"
    )
    return linear.evaluate_per_symbol(matrix_df, saved_coefficients_df, MATRIX_WIDTH)


def walk_forward_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate a linear model on four consecutive folds using an expanding training window."""
    return linear.walk_forward(_load_usable_matrix(spark, sf_dir))


def fit_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save boosted trees with early stopping on the feature matrix, and score every row."""
    matrix_df = with_holdout_flag(_load_usable_matrix(spark, sf_dir))
    model = training.fit_and_save(
        matrix_df, BoostedTrees(), create_scratch_dir(spark, "tree-model")
    )
    return training.scored(matrix_df, model).select(
        "row_id", "split", "held_out", "label", "prediction"
    )


def boosting_learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training and holdout error per boosting round on the feature matrix, and the early stopping point."""
    matrix_df = with_holdout_flag(_load_usable_matrix(spark, sf_dir))
    model = training.fit_and_save(
        matrix_df, BoostedTrees(least_trees=0), create_scratch_dir(spark, "tree-model")
    )
    return create_local_df(spark, model.curve if model else [], CURVE_SCHEMA)


def train_network_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the feature matrix's train split to files, train the network on them, and score with the saved model."""
    output_dir = create_scratch_dir(spark, "network")
    train_df = load_table(spark, sf_dir, "labeled_rows").filter("split = 'train'")
    training.export_matrix(train_df, output_dir, MATRIX_WIDTH)
    model = training.train_from_files(
        spark, f"{output_dir}/sets", f"{output_dir}/model", MATRIX_WIDTH, DenseNetwork()
    )
    return training.scored(_load_usable_matrix(spark, sf_dir), model).select(
        "row_id", "split", "label", "prediction"
    )


def network_loss_by_epoch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the network's mean training loss per epoch on the feature matrix, for checking convergence."""
    model = DenseNetwork().fit(
        _load_usable_matrix(spark, sf_dir).filter("split = 'train'")
    )
    return create_local_df(
        spark, enumerate(model.losses if model else [], start=1), LOSS_SCHEMA
    )


def score_with_reloaded_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model type's test predictions before saving and after reloading."""
    matrix_df = with_holdout_flag(_load_usable_matrix(spark, sf_dir))
    learners = [LeastSquares(), BoostedTrees(), DenseNetwork()]
    predictions_df = training.score_before_and_after_saving(
        matrix_df, learners, create_scratch_dir(spark, "models")
    )
    return predictions_df.select(
        "algorithm", "row_id", "label", "prediction", "reloaded_prediction"
    )


def score_with_saved_networks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the full feature matrix with every saved network that has a matching input dimension."""
    matrix_df = load_table(spark, sf_dir, "labeled_rows")
    units_df = load_table(spark, sf_dir, "network_units")
    return predictions.score_matrix(
        matrix_df, units_df, MATRIX_WIDTH, create_scratch_dir(spark, "scores")
    )


def predict_from_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the one-bar forward return from raw bars with the base network."""
    specs_df, units_df = _load_specs_and_units(spark, sf_dir)
    output_dir = create_scratch_dir(spark, "predictions")
    return predictions.predict_bars(
        _load_archive(spark, sf_dir), SERVED_EXPERIMENT, specs_df, units_df, output_dir
    )


def model_versus_crossover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the base network with the crossover rule on bars that have a crossover signal."""
    return predictions.compare_network_to_rule(
        _load_archive(spark, sf_dir),
        SERVED_EXPERIMENT,
        *_load_specs_and_units(spark, sf_dir),
    )


def network_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a network from raw bars and predict the one-bar forward return for every bar."""
    experiment = Experiment("network", DenseNetwork(epochs=100))
    result = run_experiment(
        _load_archive(spark, sf_dir),
        experiment,
        create_scratch_dir(spark, "experiment"),
    )
    return result.predictions.drop("held_out")


def linear_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear model of the ten-bar forward return from raw bars and report metrics per symbol and split."""
    experiment = Experiment("linear", LeastSquares(), horizon=10)
    result = run_experiment(
        _load_archive(spark, sf_dir),
        experiment,
        create_scratch_dir(spark, "experiment"),
        binned=False,
    )
    return regression_metrics(result.predictions, ["symbol", "split"]).drop(
        "n_complete"
    )


def boosted_trees_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train boosted trees from raw bars and predict the ten-bar forward return for every bar."""
    experiment = Experiment("trees", BoostedTrees(), horizon=10)
    result = run_experiment(
        _load_archive(spark, sf_dir),
        experiment,
        create_scratch_dir(spark, "experiment"),
        binned=False,
    )
    return result.predictions


def run_experiment_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every experiment in ``experiment_specs`` end to end and return its train and test metrics."""
    specs_df = load_table(spark, sf_dir, "experiment_specs")
    metrics_df = run_suite(
        _load_archive(spark, sf_dir),
        experiments_from(specs_df),
        create_scratch_dir(spark, "suite"),
    )
    return specs_df.select("experiment", "algorithm", "horizon").join(
        metrics_df, "experiment"
    )


def multi_output_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train one multi-output network from raw bars to predict the 1-, 5- and 10-bar forward returns."""
    output_dir = create_scratch_dir(spark, "experiment")
    return follow_ups.predict_horizons(
        _load_archive(spark, sf_dir), output_dir, DenseNetwork(epochs=100)
    )


def follow_up_experiments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare day/night models, volume-segmented models and peer return features with a single baseline model."""
    return follow_ups.evaluate_model_variants(
        _load_archive(spark, sf_dir), create_scratch_dir(spark, "ideas")
    )


def study_from_daily_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train per-symbol models from the daily files and compare them with the crossover rule on the same test bars."""
    output_dir = create_scratch_dir(spark, "study")
    bars_df = ingest.load_bar_lines(
        load_table(spark, sf_dir, "bar_file_lines"), output_dir, keep_untraded=True
    )
    return follow_ups.run_symbol_study(bars_df, output_dir)
