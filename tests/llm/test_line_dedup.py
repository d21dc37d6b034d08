"""Test line deduplication against brute-force pairwise edit distances."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_columns_preserved,
    bag,
    brute_force_components,
    create_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    words_of,
)
from wickline.llm import shared_keys
from wickline.llm.edit_distance import within_edit_distance
from wickline.llm.frames import fingerprint
from wickline.llm.line_dedup import SubstringKeys, dedup_lines
from wickline.llm.similarity_classes import CellSize
from wickline.settings import BROADCAST_BYTES


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def apply_random_edits(line: str, n_edits: int, rng: random.Random) -> str:
    """Return the line with up to ``n_edits`` random character insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(deadline=None, max_examples=1500)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_reference(a, b, max_edits):
    assert within_edit_distance(a, b, max_edits) == (edit_distance(a, b) <= max_edits)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 5])
def test_longer_near_duplicate_probes_a_segment_key_of_the_shorter(max_edits):
    rng = random.Random(max_edits)
    key_fn = SubstringKeys(max_edits)
    for n in range(400):
        line = random_text(n, 20)[: rng.randint(3 * max_edits + 1, 40)]
        pair = sorted([line, apply_random_edits(line, max_edits, rng)], key=len)
        shorter_keys, longer_keys = key_fn(pa.array(pair)).tolist()
        assert set(shorter_keys[: max_edits + 1]) & set(
            longer_keys
        ) and within_edit_distance(*pair, max_edits)


def test_find_shared_keys_returns_all_hot_key_entries_and_omits_unshared_keys(
    spark, monkeypatch
):
    def key_fn(texts):
        return np.array(
            [[0, int(text) + 1 << 50] for text in texts.to_pylist()], np.uint64
        )

    monkeypatch.setattr(shared_keys, "_ENTRIES_AT_ONCE", 1000)
    texts = spark.range(6000, numPartitions=4).selectExpr("string(id % 3000) AS text")
    texts = texts.selectExpr("text", "rpad(binary(text), 12, X'00') AS node")
    result = shared_keys.find_shared_keys(
        texts, key_fn, n_indexed=1, n_keys=12_000
    ).collect()
    assert sorted(map(tuple, result)) == sorted(
        (0, str(n).encode().ljust(12, b"\0")) for n in range(3000)
    )


def test_packed_entries_are_deterministic_when_task_retry_reorders_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(shared_keys, "_ENTRIES_AT_ONCE", 300)
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rows = [
        (n, apply_random_edits(random_text(n // 2, 9), 1, rng), "a") for n in range(200)
    ]

    def pack_shuffled_rows() -> Counter:
        lines = create_documents_df(session, rng.sample(rows, len(rows))).coalesce(1)
        return bag(
            shared_keys._pack_entries(
                lines.withColumn("node", fingerprint(lines.text)),
                SubstringKeys(2),
                3,
                7,
            )
        )

    assert pack_shuffled_rows() == pack_shuffled_rows()


@pytest.mark.parametrize(
    "max_edits, cell_size", [(2, CellSize()), (3, CellSize(rows=3))]
)
def test_keeps_one_line_per_connected_component(
    spark, awkward_spark, monkeypatch, max_edits, cell_size
):
    monkeypatch.setattr(shared_keys, "_ENTRIES_AT_ONCE", 300)
    rng = random.Random(max_edits)
    base_lines = [random_text(n, 9)[: 17 + 2 * n] for n in range(7)] + [
        "",
        " \r",
        "Home",
    ]
    texts = [
        [
            apply_random_edits(rng.choice(base_lines), rng.randint(0, 3), rng)
            for _ in range(5)
        ]
        for _ in range(40)
    ]
    positions = [
        (n, line_no)
        for n, lines in enumerate(texts)
        for line_no, line in enumerate(lines)
        if words_of(line)
    ]
    lines = [texts[n][line_no] for n, line_no in positions]

    def is_duplicate(a: int, b: int) -> bool:
        short, long = sorted((lines[a], lines[b]), key=len)
        is_near = (
            len(short) >= 20
            and len(long) - len(short) <= max_edits
            and edit_distance(short, long) <= max_edits
        )
        return is_near or short == long

    canonical_positions = {
        pos: positions[label]
        for pos, label in zip(
            positions, brute_force_components(len(lines), is_duplicate)
        )
    }
    session = spark if cell_size == CellSize() else awkward_spark
    docs = create_documents_df(
        session, [(n, "\n".join(doc_lines), "a") for n, doc_lines in enumerate(texts)]
    )
    result = dedup_lines(docs, max_edits, cell_size=cell_size).collect()
    assert len(result) == 40
    for row in result:
        removed = {
            line_no: canonical
            for (n, line_no), canonical in canonical_positions.items()
            if n == row.doc_id and canonical != (n, line_no)
        }
        assert (
            row.removed
            == [(line_no, *canonical) for line_no, canonical in removed.items()]
            and row.n_lines == 5
        )
        assert row.text == "\n".join(
            line
            for line_no, line in enumerate(texts[row.doc_id])
            if line_no not in removed
        )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 128])
def test_handles_edge_case_rows_and_long_line_edited_at_both_ends(
    spark, broadcast_bytes
):
    session = spark.newSession()
    rows = edge_case_rows(200_000)
    session.conf.set(BROADCAST_BYTES.key, broadcast_bytes)
    duplicates = [
        (9100, f"#{rows[5][1][1:-1]}", None),
        (None, f"new\n\n{random_text(9008, 60)}\nnew", None),
    ]
    result = dedup_lines(
        with_conflicting_columns(
            create_documents_df(session, rows + duplicates), "removed"
        )
    ).collect()
    assert_columns_preserved(result)
    expected = [*rows, (9100, "", None), (None, "new\n", None)]
    assert Counter((row.doc_id, row.text, row.source) for row in result) == Counter(
        expected
    )
    assert sorted(row.removed for row in result if row.removed) == [
        [(0, 9006, 0)],
        [(2, 9008, 0), (3, None, 0)],
    ]
    assert {row.n_lines for row in result if row.text is None} == {0}


def test_empty_input(spark):
    assert dedup_lines(create_documents_df(spark, [])).count() == 0
