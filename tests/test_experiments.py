"""End-to-end tests for experiments, from bars to metrics, run individually and as a suite."""

from __future__ import annotations

import json
import weakref
from dataclasses import replace

import numpy as np
import pytest

from tests import by_hand
from tests.odd_rows import experiment_specs
from wickline.functions.series import rolling_mean
from wickline.operators.features import CORE_FEATURES
from wickline.queries import models
from wickline.queries.datasets_sql import labeled_bars_sql
from wickline.sources.tables import load_table


def join_model_inputs(result_df, folder, horizon):
    rows = by_hand.query_to_pandas(labeled_bars_sql(CORE_FEATURES, horizon), folder)
    merged = rows.merge(
        result_df.toPandas(),
        on=["symbol", "date_time", "split"],
        suffixes=("_expected", ""),
    )
    assert len(merged) == len(rows) == result_df.count()
    assert (
        merged.label.equals(merged.label_expected)
        and np.isfinite(merged.prediction).all()
    )
    return merged


def test_linear_experiment_metrics_match_least_squares(tables):
    rows = by_hand.query_to_pandas(labeled_bars_sql(CORE_FEATURES, 10), tables[1])
    rows["prediction"] = by_hand.design_matrix(rows) @ by_hand.least_squares(
        rows[rows.split == "train"]
    )
    result = {
        (row.symbol, row.split): list(row[2:])
        for row in models.linear_experiment(*tables).collect()
    }
    assert result == {
        key: pytest.approx(
            [len(group), *by_hand.metrics(group.prediction, group.label).values()],
            rel=1e-7,
        )
        for key, group in rows.groupby(["symbol", "split"])
    }


def test_network_experiment_approximates_least_squares(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    train = join_model_inputs(
        models.network_experiment(spark, folder), folder, 1
    ).query("split == 'train'")
    ols_predictions = by_hand.design_matrix(train) @ by_hand.least_squares(train)
    assert by_hand.mse(train.prediction, train.label) <= 1.02 * by_hand.mse(
        ols_predictions, train.label
    )
    assert np.corrcoef(ols_predictions, train.prediction)[0, 1] >= 0.7


def test_tree_experiment_learns_without_overfitting(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rows = join_model_inputs(models.boosted_trees_experiment(spark, folder), folder, 10)
    assert rows.held_out.equals(by_hand.validation_mask(rows, ["date_time"]))
    train = rows[(rows.split == "train") & ~rows.held_out]
    validation = rows[rows.held_out]
    assert by_hand.mse(train.prediction, train.label) < train.label.var(ddof=0)
    assert by_hand.mse(
        validation.prediction, validation.label
    ) <= 1.05 * validation.label.var(ddof=0)


def test_each_suite_experiment_approximates_its_least_squares_baseline(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    results = {
        row.experiment: row
        for row in models.run_experiment_suite(spark, folder).collect()
    }
    specs = load_table(spark, folder, "experiment_specs").collect()
    assert len(results) == len(specs)
    for spec in specs:
        result = results[spec.experiment]
        rows = by_hand.query_to_pandas(
            labeled_bars_sql(spec.features, spec.horizon), folder
        )
        train = rows[rows.split == "train"]
        ols_mse = by_hand.mse(
            by_hand.design_matrix(train) @ by_hand.least_squares(train), train.label
        )
        assert (result.algorithm, result.horizon) == (spec.algorithm, spec.horizon)
        assert (result.train_count, result.test_count) == (
            len(train),
            len(rows) - len(train),
        )
        assert (
            result.train_mse
            <= {"linear": 1 + 1e-9, "network": 1.02, "trees": 1.1}[spec.algorithm]
            * ols_mse
        )


@pytest.mark.parametrize(
    "query, horizon",
    [(models.network_experiment, 1), (models.boosted_trees_experiment, 10)],
)
def test_experiments_score_exactly_the_labeled_rows_of_edge_case_bars(
    awkward_spark, odd_tables, query, horizon
):
    assert (
        join_model_inputs(
            query(awkward_spark, odd_tables), odd_tables, horizon
        ).prediction.nunique()
        > 1
    )


def test_each_suite_experiment_filters_bars_only_on_its_own_features(
    awkward_spark, odd_tables
):
    results = {
        row.experiment: row
        for row in models.run_experiment_suite(awkward_spark, odd_tables).collect()
    }
    for name, algorithm, horizon, features, *_ in experiment_specs():
        rows = by_hand.query_to_pandas(labeled_bars_sql(features, horizon), odd_tables)
        train = rows[rows.split == "train"]
        test = rows[rows.split == "test"]
        assert (results[name].train_count, results[name].test_count) == (
            len(train),
            len(test),
        )
        if algorithm == "linear":
            expected = by_hand.mse(
                by_hand.design_matrix(test) @ by_hand.least_squares(train), test.label
            )
            assert results[name].test_mse == pytest.approx(expected)
