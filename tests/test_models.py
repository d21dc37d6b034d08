"""Test model fitting, persistence and scoring against NumPy references and synthetic or held-out labels."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.compare import approx_list
from wickline.models.base import shuffle_into_shards
from wickline.queries import models
from wickline.queries.datasets_sql import USABLE_ROWS
from wickline.sources.tables import create_local_df


def make_linear_dataset(spark, num_rows: int, inputs: str = "a, b"):
    """Create a synthetic dataset whose label is ``2 * a - 0.003 * b + 0.5``."""
    random_df = spark.range(num_rows, numPartitions=4).selectExpr(
        "id", "randn(1) AS a", "randn(2) * 1000 + 5000 AS b"
    )
    return random_df.selectExpr(
        "2 * a - 0.003 * b + 0.5 AS label",
        f"array({inputs}) AS inputs",
        "'train' AS split",
        "id % 5 = 0 AS held_out",
    )


def join_model_inputs(predictions_df, tables_dir):
    rows = by_hand.query_to_pandas(USABLE_ROWS, tables_dir)
    merged = rows.merge(
        predictions_df.toPandas(),
        on=["row_id", "split", "label"],
        validate="one_to_one",
    )
    assert len(merged) == len(rows) == predictions_df.count()
    return merged


def test_linear_coefficients_match_least_squares(tables):
    train = by_hand.query_to_pandas(USABLE_ROWS, tables[1]).query("split == 'train'")
    terms = models.fit_linear_model(*tables).orderBy("term").collect()
    assert [(row.term, row.n_train) for row in terms] == [
        (term, len(train)) for term in range(14)
    ]
    assert [row.coefficient for row in terms] == pytest.approx(
        by_hand.least_squares(train), abs=1e-8
    )


def test_fits_one_linear_model_per_symbol(tables):
    rows = by_hand.query_to_pandas(USABLE_ROWS, tables[1])
    result = {
        row.symbol: row for row in models.fit_linear_per_symbol(*tables).collect()
    }
    assert set(result) == set(rows.symbol)
    for symbol, symbol_rows in rows.groupby("symbol"):
        train = symbol_rows[symbol_rows.split == "train"]
        test = symbol_rows[symbol_rows.split == "test"]
        expected = [len(train), len(test), None, None, None]
        if len(train) >= 20:
            coefficients = by_hand.least_squares(train)
            expected[2] = by_hand.mse(
                by_hand.design_matrix(train) @ coefficients, train.label
            )
            if len(test):
                metrics = by_hand.metrics(
                    by_hand.design_matrix(test) @ coefficients, test.label
                )
                expected[3:] = metrics["mse"], metrics["sign_accuracy"]
        assert list(result[symbol][1:]) == approx_list(expected, 1e-8)


def test_walk_forward_trains_each_fold_on_all_earlier_blocks(tables):
    rows = by_hand.query_to_pandas(USABLE_ROWS, tables[1]).sort_values(
        ["date_time", "row_id"]
    )
    block = (
        5
        * rows.groupby("symbol").cumcount()
        // rows.groupby("symbol").label.transform("size")
    )
    folds = models.walk_forward_evaluation(*tables).orderBy("fold").collect()
    assert [row.fold for row in folds] == [1, 2, 3, 4]
    for row in folds:
        train = rows[block < row.fold]
        test = rows[block == row.fold]
        expected = by_hand.metrics(
            by_hand.design_matrix(test) @ by_hand.least_squares(train), test.label
        )
        sizes = {"fold": row.fold, "n_train": len(train), "n_test": len(test)}
        baseline = by_hand.mse(train.label.mean(), test.label)
        assert row.asDict() == pytest.approx(
            {**sizes, **expected, "baseline_mse": baseline}, rel=1e-8
        )


def test_sharding_balances_duplicates_and_preserves_all_rows(spark):
    df = spark.range(3000).selectExpr("IF(id < 2000, -1, id) AS value")
    sharded_df = shuffle_into_shards(df, 7, seed=1)
    sizes = [
        row["count"]
        for row in sharded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 7 and max(sizes) < 1.2 * min(sizes)
    assert sorted(sharded_df.collect()) == sorted(df.collect())


@pytest.mark.parametrize("scale, most_error", [("sf0.01", 1.2), ("sf0.1", 1.1)])
def test_network_approximates_least_squares(spark, data_dir, scale, most_error):
    rows = join_model_inputs(
        models.train_network_from_files(spark, str(data_dir / scale)), data_dir / scale
    )
    train = rows[rows.split == "train"]
    ols_predictions = by_hand.design_matrix(train) @ by_hand.least_squares(train)
    assert by_hand.design_matrix(rows) @ by_hand.least_squares(
        rows, "prediction"
    ) == pytest.approx(rows.prediction, abs=1e-8)
    assert np.corrcoef(ols_predictions, train.prediction)[0, 1] > 0.8
    assert by_hand.mse(train.prediction, train.label) < most_error * by_hand.mse(
        ols_predictions, train.label
    )


def test_network_scores_exactly_the_usable_rows_of_edge_case_data(
    awkward_spark, odd_tables
):
    rows = join_model_inputs(
        models.train_network_from_files(awkward_spark, odd_tables), odd_tables
    )
    assert by_hand.design_matrix(rows) @ by_hand.least_squares(
        rows, "prediction"
    ) == pytest.approx(rows.prediction, abs=1e-8)


def test_network_loss_decreases_over_epochs(tables):
    history = models.network_loss_by_epoch(*tables).orderBy("epoch").collect()
    assert [row.epoch for row in history] == list(range(1, 11))
    assert history[0].mean_loss > history[4].mean_loss > history[9].mean_loss


def test_boosted_trees_learn_signal_in_edge_case_data(awkward_spark, odd_tables):
    rows = join_model_inputs(
        models.fit_boosted_trees(awkward_spark, odd_tables), odd_tables
    )
    test = rows[rows.split == "test"]
    assert rows.held_out.equals(by_hand.validation_mask(rows, ["date_time", "row_id"]))
    assert (
        np.isfinite(rows.prediction).all()
        and np.corrcoef(test.prediction, test.label)[0, 1] > 0.5
    )


@pytest.mark.parametrize("scale, most_error", [("sf0.01", 1.2), ("sf0.1", 1.02)])
def test_boosted_trees_test_mse_is_comparable_to_least_squares(
    spark, data_dir, scale, most_error
):
    rows = join_model_inputs(
        models.fit_boosted_trees(spark, str(data_dir / scale)), data_dir / scale
    )
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    assert rows.held_out.equals(by_hand.validation_mask(rows, ["date_time", "row_id"]))
    ols_predictions = by_hand.design_matrix(test) @ by_hand.least_squares(train)
    assert by_hand.mse(test.prediction, test.label) <= most_error * by_hand.mse(
        ols_predictions, test.label
    )


def test_boosting_loss_decreases_gradually_and_stops_ten_rounds_after_best(
    spark, data_dir
):
    tables_dir = str(data_dir / "sf0.1")
    curve = (
        models.boosting_learning_curve(spark, tables_dir)
        .toPandas()
        .sort_values("round_no")
    )
    best_round = curve.held_out_mse.argmin()
    assert list(curve.status) == ["kept"] * (best_round + 1) + ["discarded"] * 10 + [
        "not_run"
    ] * (190 - best_round)
    assert (
        curve.fitted_mse[0] - curve.fitted_mse[1]
        < (curve.fitted_mse[0] - curve.fitted_mse[10]) / 2
    )

    train = by_hand.query_to_pandas(USABLE_ROWS, tables_dir).query("split == 'train'")
    is_held_out = by_hand.validation_mask(train, ["date_time", "row_id"])
    fit_rows = train[~is_held_out]
    held_out_rows = train[is_held_out]
    assert (curve.n_fitted[0], curve.n_held_out[0]) == (
        len(fit_rows),
        len(held_out_rows),
    )
    assert curve.held_out_mse[0] == pytest.approx(
        by_hand.mse(fit_rows.label.mean(), held_out_rows.label)
    )
    ols_predictions = by_hand.design_matrix(held_out_rows) @ by_hand.least_squares(
        fit_rows
    )
    assert curve.held_out_mse[best_round] <= 1.02 * by_hand.mse(
        ols_predictions, held_out_rows.label
    )


def make_grouped_dataset(spark, *groups: tuple[int, float, list[float], bool]):
    """Create a dataset of repeated rows from ``(num_copies, label, inputs, held_out)`` tuples."""
    rows = [row for num_copies, *row in groups for _ in range(num_copies)]
    return create_local_df(
        spark, rows, "label DOUBLE, inputs ARRAY<DOUBLE>, held_out BOOLEAN"
    )


def test_reloaded_models_match_original_predictions(tables):
    rows = by_hand.query_to_pandas(USABLE_ROWS, tables[1]).sort_values("row_id")
    test = rows[rows.split == "test"]
    scores = models.score_with_reloaded_models(*tables).toPandas().sort_values("row_id")
    assert scores.algorithm.value_counts().to_dict() == dict.fromkeys(
        ["linear", "trees", "network"], len(test)
    )
    assert np.isfinite(scores.prediction).all() and scores.prediction.equals(
        scores.reloaded_prediction
    )
    ols_predictions = by_hand.design_matrix(test) @ by_hand.least_squares(
        rows[rows.split == "train"]
    )
    assert list(scores[scores.algorithm == "linear"].prediction) == pytest.approx(
        ols_predictions, abs=1e-8
    )
