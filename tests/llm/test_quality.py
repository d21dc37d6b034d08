"""Tests for quality filtering: text statistics, the isolation forest and threshold calibration."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    words_of,
)
from wickline.llm.calibration import calibrate_threshold
from wickline.llm.isolation import IsolationForest
from wickline.llm.quality import (
    STATISTICS,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    rule_statistics,
)
from wickline.sources.tables import create_local_df

LABELS_SCHEMA = "doc_id long, quality int"


def statistics_by_hand(text: str | None) -> tuple[int, ...]:
    words, text = words_of(text), text or ""
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    char_classes = ["#*$%&|<>", string.ascii_uppercase, string.punctuation + "\0\x1c"]
    char_counts = [sum(map(text.count, characters)) for characters in char_classes]
    return (
        len(words),
        sum(map(len, words)),
        char_counts[0],
        len(lines) - len(set(lines)),
        len(repeated_positions),
        *char_counts[1:],
    )


def make_corpus_rows(ids: range) -> list[tuple]:
    """Generate synthetic documents. Every 10th is low quality; every 25th repeats a passage but is still good quality."""
    rows = []
    for n in ids:
        text = random_text(n, 80 + n % 200)
        if n % 10 == 0:
            text = text.replace(" ", " | " if n % 20 else "!! ")
        elif n % 25 == 1:
            text += f"\n{text[:70]}" * 2
        rows.append((n, text, "a"))
    return rows


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aaB#é.   \n\n\r", max_size=80), min_size=1, max_size=5
    )
)
def test_statistics_match_python_reference(texts):
    statistics = rule_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(statistics[name].tolist() for name in STATISTICS))) == list(
        map(statistics_by_hand, texts)
    )


def test_isolation_forest_scores_outliers_highest():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(1000, 3)), [[9, 9, 0], [0, -8, 8]]]
    )
    scores = IsolationForest.grow(points, 100, 256, seed=1).scores(points)
    assert scores[-2:].min() > scores[:-2].max() and np.median(scores) < 0.5


@pytest.mark.parametrize("n_points", [0, 1, 2, 50])
def test_isolation_forest_fit_on_identical_points_returns_neutral_scores(n_points):
    forest = IsolationForest.grow(np.ones((n_points, 2)), 5, 256, seed=1)
    assert forest.scores(np.array([[1.0, 1.0], [7.0, 0.0]])) == pytest.approx(
        [0.5, 0.5]
    )


def test_threshold_balances_false_positives_and_negatives_with_margin(spark):
    rows = [
        (0.2, False),
        (0.4, True),
        (0.4, True),
        (0.4, False),
        (0.8, True),
        (0.9, None),
    ]
    scored = create_local_df(spark, rows, "score double, is_bad boolean")
    thresholds = [
        calibrate_threshold(scored, F.col("score"), F.col("is_bad"), (0, 1), 9, cost)
        for cost in (1, 3)
    ]
    assert thresholds == pytest.approx([0.3, 0.6], abs=1e-3)
    assert (
        calibrate_threshold(
            scored.filter("is_bad"), F.col("score"), F.col("is_bad"), (0, 1), 9
        )
        == 9
    )


def test_rejects_low_quality_and_keeps_good_documents_in_held_out_set(
    spark, awkward_spark
):
    labels = [(n, int(n % 10 > 0)) for n in range(600)] + [
        (None, 0),
        (3, None),
        (10, 1),
    ]
    model, stress_model = (
        fit_quality_model(
            create_documents_df(session, make_corpus_rows(range(700))),
            create_local_df(session, labels, LABELS_SCHEMA),
        )
        for session in (spark, awkward_spark)
    )
    assert model.threshold == stress_model.threshold
    scored = score_quality(
        create_documents_df(spark, make_corpus_rows(range(1000, 1500))), model
    ).collect()
    assert sum(row.kept for row in scored if row.doc_id % 10 == 0) <= 1
    assert sum(not row.kept for row in scored if row.doc_id % 10) <= 4


def test_applies_only_base_rules_to_edge_case_rows_without_labels(spark):
    boundary_rows = [(1, random_text(1, 49), "a"), (2, random_text(2, 50), "a")]
    boundary_rows += [
        (3, "a " * 30 + random_text(3, 30), "a"),
        (4, "a " * 31 + random_text(4, 30), "a"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows(300_000) + boundary_rows),
        "Kept",
        "verdict",
    )
    model = fit_quality_model(docs, create_local_df(spark, [], LABELS_SCHEMA))
    scored = score_quality(docs, model).collect()
    assert all(
        tuple(row[name] for name in STATISTICS) == statistics_by_hand(row.text)
        for row in scored
    )
    assert all(
        row.kept != row.base_failed and row.anomaly_score == 0.5 for row in scored
    )

    filtered = drop_low_quality(docs, model).collect()
    assert Counter(row.doc_id for row in filtered) == Counter(
        [2, 3, 9006, 9008, 9008, 9009, 9009, None]
    )
    assert_columns_preserved(filtered, "Kept", "verdict")


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert (
        score_quality(
            docs,
            fit_quality_model(docs, create_local_df(spark, [(1, 0)], LABELS_SCHEMA)),
        ).count()
        == 0
    )
