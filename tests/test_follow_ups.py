"""Tests that compare the multi-horizon, regime and cross-symbol studies with NumPy fits on the same rows."""

from __future__ import annotations

import json

import numpy as np
import pytest

from tests import by_hand
from tests.compare import approx_list
from wickline.operators.features import CORE_FEATURES
from wickline.plans.follow_ups import run_folder_study, evaluate_model_variants
from wickline.queries import exploration_sql, models
from wickline.queries.datasets_sql import labeled_bars_sql
from wickline.sources.tables import load_table

JOIN_KEYS = ["symbol", "date_time"]


def least_squares_predictions(rows):
    return by_hand.design_matrix(rows) @ by_hand.least_squares(
        rows[rows.split == "train"]
    )


def test_multi_output_network_approximates_least_squares_at_each_horizon(
    spark, data_dir
):
    folder = str(data_dir / "sf0.01")
    result = models.multi_output_network(spark, folder).toPandas()
    expected_keys = by_hand.query_to_pandas(
        labeled_bars_sql(CORE_FEATURES, 10), folder
    )[[*JOIN_KEYS, "split"]]
    assert len(result) == 3 * len(expected_keys)
    for horizon, predictions in result.groupby("horizon"):
        rows = (
            by_hand.query_to_pandas(labeled_bars_sql(CORE_FEATURES, horizon), folder)
            .drop(columns="split")
            .merge(expected_keys)
        )
        rows = rows.merge(predictions, on=[*JOIN_KEYS, "split", "label"])
        train = rows[rows.split == "train"]
        assert (
            len(rows) == len(expected_keys)
            and np.corrcoef(least_squares_predictions(train), train.prediction)[0, 1]
            >= 0.7
        )
        assert by_hand.mse(train.prediction, train.label) <= 1.02 * by_hand.mse(
            least_squares_predictions(train), train.label
        )


def test_model_variant_metrics_match_least_squares(tables, tmp_path):
    session, folder = tables
    peers = by_hand.query_to_pandas(exploration_sql.PEER_RETURNS, folder)
    rows = by_hand.query_to_pandas(labeled_bars_sql(CORE_FEATURES, 1), folder).merge(
        peers, on=JOIN_KEYS
    )
    inputs_with_peers = [
        np.append(*parts) for parts in zip(rows.inputs, rows.peer_price_chg.fillna(0))
    ]
    variants = {
        "base": least_squares_predictions(rows),
        "peers": least_squares_predictions(rows.assign(inputs=inputs_with_peers)),
    }
    for variant, regime_mask in {
        "session": rows.date_time.dt.hour.between(6, 17),
        "volume": rows["60m_z_volume"] > 1,
    }.items():
        variants[variant] = variants["base"].copy()
        for _, regime_rows in rows.groupby(regime_mask):
            if (regime_rows.split == "train").sum() >= 100:
                variants[variant][regime_rows.index] = least_squares_predictions(
                    regime_rows
                )

    result = evaluate_model_variants(
        load_table(session, folder, "minute_bars"), str(tmp_path)
    )
    assert {row[:2]: list(row[2:]) for row in result.collect()} == {
        (variant, split): pytest.approx(
            [
                len(group),
                *by_hand.metrics(predictions[group.index], group.label).values(),
            ]
        )
        for variant, predictions in variants.items()
        for split, group in rows.groupby("split")
    }
    assert set(json.loads((tmp_path / "summary.json").read_text())) == set(variants)
    assert len(list(tmp_path.glob("models/*/model.json"))) == 6


def test_model_variants_read_and_clean_archive_once(
    spark, odd_tables, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    input_files = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: input_files.append(df.inputFiles()) or original_checkpoint(df),
    )
    assert (
        evaluate_model_variants(
            load_table(spark, odd_tables, "minute_bars"), str(tmp_path)
        ).count()
        == 8
    )
    assert sum(map(bool, input_files)) == 1
