"""Tests for decontamination: block-max WAND against brute-force BM25, and detection of injected benchmark items."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from wickline.llm import bm25
from wickline.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from wickline.sources.tables import create_local_df

ITEMS_SCHEMA = "item_id long, question string, answer string"
QUESTION = random_text(101, 30)
ANSWER = random_text(102, 20)
LONG_QUESTION = random_text(103, 700)
BENCHMARK = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, LONG_QUESTION, None),
    (3, "Which planet is the largest?", "Jupiter"),
    (4, "an", ""),
    (5, None, None),
    (None, None, random_text(104, 15)),
    *((n, random_text(n, 25), "B") for n in range(200, 240)),
]


def brute_force_bm25_scores(
    entries: list[list[int]], queries: list[set[int]]
) -> dict[tuple[int, int], float]:
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    scores = {}
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * 2.2
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            scores[query_id, entry_id] = sum(
                weights[term] for term in query & weights.keys()
            ) / sum(weights.values())
    return scores


@pytest.mark.parametrize(
    "n_entries, threshold",
    [(1, 0.31), (7, 0.11), (150, 0.21), (150, 0.46), (150, 0.93)],
)
def test_wand_retrieves_exactly_the_entries_above_the_threshold(
    n_entries, threshold, monkeypatch
):
    monkeypatch.setattr(bm25, "_BLOCKS_AT_ONCE", 2000)
    rng = np.random.default_rng(n_entries)
    entries = [
        rng.zipf(1.3, rng.integers(1, 40)).astype(np.uint64) for _ in range(n_entries)
    ]
    queries = [
        rng.zipf(1.3, rng.integers(0, 120)).astype(np.uint64) for _ in range(80)
    ] + entries[:3]
    index = bm25.Bm25Index(entries)
    term_ids = index.term_numbers(np.concatenate(queries))
    query_ids = np.repeat(np.arange(len(queries)), list(map(len, queries)))
    actual = {
        (q, entry): score
        for q, entry, score in index.search(
            query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold
        )
    }
    scores = brute_force_bm25_scores(
        [entry.tolist() for entry in entries],
        [set(query.tolist()) for query in queries],
    )
    assert actual and actual == pytest.approx(
        {pair: s for pair, s in scores.items() if s >= threshold}, abs=1e-4
    )


@pytest.mark.parametrize("index_bytes", [8 << 20, 9000])
def test_detects_injected_items_without_flagging_clean_documents(spark, index_bytes):
    words = QUESTION.split()
    expected_leaks = {
        f"{QUESTION}\n{ANSWER}": [(1, 1.0, 1.0)],
        QUESTION.title().replace(" ", ", ").replace("É", "é"): [(1, 1.0, 0.0)],
        ANSWER: [(1, 0.0, 1.0)],
        " ".join([*words[:12], "edited", *words[13:]]): [(1, 29 / 30, 0.0)],
        " ".join(words[:21]): [(1, 0.7, 0.0)],
        LONG_QUESTION: [(2, 1.0, None)],
        "which planet is the largest - it's Jupiter": [(3, 1.0, 1.0)],
        f"{random_text(104, 15)} {random_text(200, 25)}": [
            (None, None, 1.0),
            (200, 1.0, 0.0),
        ],
        " ".join(words[:9]): [],
        " ".join(sorted(words)): [],
        "Which planet is the largest?": [],
        "B an Jupiter": [],
    }
    cases = [
        (passage, offset) for passage in expected_leaks for offset in (0, 50, 63, 120)
    ]
    rows = [
        (
            n,
            f"{random_text(n, offset)} {passage} {random_text(1000 + n, n % 3 * 70)}",
            "a",
        )
        for n, (passage, offset) in enumerate(cases)
    ]
    result = find_leaks(
        create_documents_df(spark, rows),
        create_local_df(spark, BENCHMARK, ITEMS_SCHEMA),
        index_bytes=index_bytes,
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        passage = cases[row.doc_id][0]
        assert [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in row.leaks
        ] == expected_leaks[passage]
        if passage in (ANSWER, LONG_QUESTION):
            assert (
                row.text[row.leaks[0].start : row.leaks[0].end] == passage
                and row.leaks[0].bm25 == 1
            )


def test_keeps_edge_case_rows_and_drops_long_text_with_trailing_leak(spark):
    contaminated_rows = [(None, f"{random_text(1, 200_000)} {QUESTION}", None)] * 2
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows() + contaminated_rows), "leaks"
    )
    clean_rows = drop_contaminated(
        docs, create_local_df(spark, BENCHMARK, ITEMS_SCHEMA)
    ).collect()
    assert Counter(row[:3] for row in clean_rows) == Counter(edge_case_rows())
    assert_columns_preserved(clean_rows, "leaks")


def test_split_uses_last_sentence_as_answer(spark):
    texts = ["One. Two?\nThree 3.5. Four five.", "Just one.", "", None]
    items = split_question_answer(
        create_local_df(spark, enumerate(texts), "item_id long, text string")
    ).orderBy("item_id")
    expected = [
        ("One. Two?\nThree 3.5.", "Four five."),
        ("Just one.", ""),
        ("", ""),
        (None, None),
    ]
    assert [row[1:] for row in items.collect()] == expected


def test_empty_input_or_no_usable_benchmark_items(spark):
    assert (
        find_leaks(
            create_documents_df(spark, []),
            create_local_df(spark, BENCHMARK, ITEMS_SCHEMA),
        ).count()
        == 0
    )
    for items in ([], [(1, None, "")]):
        clean_df = drop_contaminated(
            create_documents_df(spark, edge_case_rows()),
            create_local_df(spark, items, ITEMS_SCHEMA),
        )
        assert clean_df.count() == len(edge_case_rows())
