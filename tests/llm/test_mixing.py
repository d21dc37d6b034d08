"""Tests for source mixing: computing targets by water-filling and sampling documents to meet them."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    bag,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
    words_of,
)
from wickline.llm.mixing import mix_sources, sample_mix, water_fill
from wickline.llm.recipe import source_weights
from wickline.sources.tables import create_local_df

WEIGHTS_SCHEMA = "source string, weight double"


def compute_targets(spark, sources, budget, max_epochs) -> list[float]:
    sources_df = create_local_df(
        spark, sources, "source string, source_size long, weight double"
    )
    return [
        row.target
        for row in water_fill(sources_df, budget, max_epochs)
        .orderBy("source")
        .collect()
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # With a 1500-word budget, source a is capped immediately; b is capped only after receiving its share of a's excess.
    sources = [
        ("a", 100, 4.0),
        ("b", 200, 2.0),
        ("c", 400, 1.0),
        ("d", 300, 1.0),
        ("e", 0, 2.0),
    ]
    assert compute_targets(spark, sources, 1.5, 2) == pytest.approx(
        [200, 400, 450, 450, 0]
    )


def test_weighted_sources_reach_their_caps_when_budget_exceeds_capacity(spark):
    assert compute_targets(
        spark, [("a", 10, 1.0), ("b", 30, 5.0), ("c", 7, 0.0)], 9, 2.5
    ) == [25, 75, 0]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = create_documents_df(
        spark, [(0, "", source) for source in ["b", None, "B", "😀", "￿", "", "b"]]
    )
    assert dict(source_weights(docs).collect()) == {
        "": 3,
        "B": 1,
        "b": 2,
        "￿": 3,
        "😀": 1,
        None: 2,
    }


def test_sampled_size_per_source_is_within_half_a_document_of_target(
    spark, awkward_spark
):
    rows = [
        (n, "w " * (1 + n * 7 % 40), "hot" if n % 3 else f"s{n % 4}")
        for n in range(600)
    ]
    weights = [("hot", 3.0), ("s0", 1.0), ("s1", 0.1), ("s2", 9.0), ("s3", 0.7)]
    mixed = mix_sources(
        create_documents_df(spark, rows),
        create_local_df(spark, weights, WEIGHTS_SCHEMA),
        1.2,
        3,
    ).collect()
    sampled_sizes = Counter()
    targets = {row.source: row.target for row in mixed}
    for row in mixed:
        sampled_sizes[row.source] += row.size * row.repeats
        assert (
            row.repeats - row.target // row.source_size in (0, 1) and row.repeats <= 3
        )
    assert sum(targets.values()) == pytest.approx(1.2 * sum(row.size for row in mixed))
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )

    docs, weights = create_documents_df(awkward_spark, rows[::-1]).repartition(
        5
    ), create_local_df(awkward_spark, weights, WEIGHTS_SCHEMA)
    samples = [
        bag(mix_sources(docs, weights, 1.2, 3, seed), "doc_id", "repeats")
        for seed in (1, 2)
    ]
    assert (
        Counter((row.doc_id, row.repeats) for row in mixed) == samples[0] != samples[1]
    )


def test_handles_edge_case_rows_and_weights(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows(300_000)), "SIZE", "repeats"
    )
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        (None, 2.0),
        ("b", float("nan")),
        ("É", -1.0),
        ("absent", 5.0),
        ("", None),
    ]
    weights = create_local_df(spark, weights, WEIGHTS_SCHEMA)
    mixed = mix_sources(docs, weights, budget=9, max_epochs=2).collect()
    assert len(mixed) == len(edge_case_rows()) and "SIZE" not in mixed[0]
    assert all(row.size == len(words_of(row.text)) for row in mixed)
    assert all(row.repeats == (2 if row.source in ("a", None) else 0) for row in mixed)

    sampled = sample_mix(docs, weights, budget=9, max_epochs=2)
    assert sampled.columns == docs.columns
    assert_columns_preserved(rows := sampled.collect(), "SIZE", "repeats")
    assert Counter(row[:3] for row in rows) == Counter(
        2 * [row for row in edge_case_rows(300_000) if row[2] in ("a", None)]
    )


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert mix_sources(docs, source_weights(docs)).count() == 0
