"""Test near-duplicate grouping against exact pairwise Jaccard similarity."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    ascii_lower,
    assert_columns_preserved,
    bag,
    brute_force_components,
    create_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    words_of,
)
from wickline.llm import similarity_classes
from wickline.llm.components import connected_components
from wickline.llm.near_dedup import (
    NearDuplicateRule,
    drop_near_duplicates,
    near_duplicate_groups,
)
from wickline.llm.similarity_classes import CellSize
from wickline.sources.tables import create_local_df


def brute_force_groups(texts: list[str | None], min_similarity_percent: int) -> Counter:
    """Return the expected ``near_duplicate_groups`` rows, using each text's index as its document ID."""
    tokenized = [words_of(ascii_lower(text)) for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]

    def is_near_duplicate(a: int, b: int) -> bool:
        n_shared = len(shingles[a] & shingles[b])
        return n_shared > 0 and 100 * n_shared >= min_similarity_percent * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        )

    labels = brute_force_components(len(texts), is_near_duplicate)
    return Counter(
        (n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)
    )


def make_near_duplicate_texts() -> list[str | None]:
    """Generate a cluster of edited copies, a transitive chain, pairs at and just below 85%, shared boilerplate and edge cases."""
    rng = random.Random(1)
    base_words = random_text(1, 130).split()
    chain_words = random_text(2, 300).split()
    numbers = list(map(str, range(99)))
    texts = [
        " ".join("new" if rng.random() < 0.018 else word for word in base_words)
        for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 120, 6)]
    texts += [
        " ".join(numbers[start:end])
        for start, end in [(0, 24), (0, 21), (50, 73), (50, 70)]
    ]
    texts += [f"{random_text(3, 60)} {random_text(100 + n, 2 + n)}" for n in range(20)]
    texts += [
        None,
        "",
        " ",
        "",
        "Two words",
        "two\tWORDS ",
        "words two",
        "É",
        "é",
        "a a a a a a",
        "a " * 40,
        "a a a a",
    ]
    texts += texts[:5]
    rng.shuffle(texts)
    return texts


def test_collision_threshold_is_highest_within_miss_probability_bound():
    def miss_probability(min_collisions: int) -> float:
        return sum(
            math.comb(128, n) * 0.85**n * 0.15 ** (128 - n)
            for n in range(min_collisions)
        )

    min_collisions = NearDuplicateRule(85).least_collisions()
    assert (
        miss_probability(min_collisions) <= 1e-6 < miss_probability(min_collisions + 1)
    )
    assert NearDuplicateRule(100).least_collisions() == 128
    with pytest.raises(ValueError):
        NearDuplicateRule(5, coordinates=8)


@pytest.mark.parametrize(
    "least_percent, cell_size", [(80, CellSize()), (85, CellSize(rows=4))]
)
def test_groups_match_brute_force(spark, awkward_spark, least_percent, cell_size):
    texts = make_near_duplicate_texts()
    docs = create_documents_df(
        spark if cell_size == CellSize() else awkward_spark,
        [(n, t, "a") for n, t in enumerate(texts)],
    )
    groups = near_duplicate_groups(docs, NearDuplicateRule(least_percent), cell_size)
    assert bag(groups) == brute_force_groups(texts, least_percent)


def test_star_shaped_cluster_shuffles_each_document_about_once(spark, monkeypatch):
    rng = random.Random(2)
    original = random_text(5, 140).split()
    join_cells = similarity_classes._join_cells
    visit_counts = []
    edits = [[], *(rng.sample(range(140), 2) for _ in range(1999))]
    texts = [
        " ".join(f"x{n}" if i in positions else w for i, w in enumerate(original))
        for n, positions in enumerate(edits)
    ]

    def join_cells_spy(members, visits, *args, **kwargs):
        visit_counts.append(visits.count())
        return join_cells(members, visits, *args, **kwargs)

    monkeypatch.setattr(similarity_classes, "_join_cells", join_cells_spy)
    docs = create_documents_df(spark, [(n, text, "a") for n, text in enumerate(texts)])
    groups = near_duplicate_groups(docs, NearDuplicateRule(85), CellSize(rows=50))
    assert bag(groups, "component_id") == {(0,): 2000}
    assert sum(visit_counts) < 1.5 * 2000, visit_counts


def test_connected_components_of_path_and_star_graphs(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(1000), 150)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((nodes[60], node) for node in nodes[60:100]),
    ]
    edges += [tuple(rng.choices(nodes[100:], k=2)) for _ in range(40)]
    undirected_edges = {frozenset(edge) for edge in edges}
    labels = brute_force_components(
        1000, lambda a, b: frozenset((a, b)) in undirected_edges
    )
    components = connected_components(
        create_local_df(spark, edges * 2, "a long, b long")
    )
    assert bag(components) == Counter(
        (node, label) for node, label in enumerate(labels) if node != label
    )


def test_query_planning_stays_fast_across_iterations_on_long_path(spark):
    components = connected_components(
        spark.range(40_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert bag(components, "component") == {(0,): 40_000}


def test_keeps_one_row_per_group_for_edge_case_rows(spark):
    rows = edge_case_rows(200_000)
    duplicates = [
        (9100, f"{rows[5][1]} and more", None),
        (None, random_text(9009, 60), "a"),
        (9101, "ONE", "a"),
        (9102, "", "a"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + duplicates), "kept", "component_id"
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert Counter(row[:3] for row in deduplicated) == Counter({*rows, duplicates[-1]})
    assert_columns_preserved(deduplicated, "kept", "component_id")


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
