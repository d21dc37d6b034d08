"""Tests that jobs which evaluate their input eagerly can handle empty tables."""

from __future__ import annotations

import pytest

from tests.odd_rows import write_tables
from wickline.queries import (
    datasets,
    evaluation,
    exploration,
    features,
    ingest,
    models,
    streams,
)

EMPTY_INPUT_ROW_COUNTS = {
    ingest.ingest_klines_to_daily_files: 0,
    ingest.upsert_downloaded_bars: 0,
    exploration.volume_regime_clusters: 4,
    features.feature_correlation_matrix: 625,
    datasets.shared_cutoff_split: 0,
    datasets.export_training_sets: 0,
    models.fit_linear_model: 0,
    models.train_network_from_files: 0,
    models.score_with_reloaded_models: 0,
    models.walk_forward_evaluation: 4,
    models.boosting_learning_curve: 0,
    models.multi_output_network: 0,
    models.follow_up_experiments: 0,
    models.study_from_daily_files: 0,
    ingest.ingest_recent_local_days: 0,
    evaluation.align_predictions: 0,
    evaluation.evaluate_and_save_summary: 0,
    streams.stream_crossover_alerts: 0,
}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-tables"), empty=True)


@pytest.mark.parametrize(
    "query", EMPTY_INPUT_ROW_COUNTS, ids=lambda query: query.__name__
)
def test_empty_input_returns_expected_row_count(spark, empty_tables, query):
    assert len(query(spark, empty_tables).collect()) == EMPTY_INPUT_ROW_COUNTS[query]
