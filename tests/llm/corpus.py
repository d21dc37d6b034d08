"""Helpers for building small test corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.sources.tables import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
INTERNAL_COLUMN_NAMES = [
    "key",
    "node",
    "bucket",
    "doc",
    "draw",
    "found",
    "lines",
    "turn",
    "col",
    "_0",
    "_1",
    "a.b",
    "x`y",
]


def random_text(seed: int, n_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "dé",
        "el",
        "fu",
        "gi",
        "ho",
        "is",
        "ju",
        "ka",
        "lo",
        "mer",
        "nü",
        "or",
        "pa",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_rows(long_text_length: int = 3000) -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, unusual whitespace, and duplicate rows and IDs."""
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c", "b"),
        (9004, "one", "É"),
        (9005, "ÉÉ no break 😀 \x00 \x1c İ", ""),
        (9006, random_text(9006, long_text_length), "a"),
        (9007, "x" * long_text_length, "b"),
        (9008, random_text(9008, 60), "a"),
        (9008, random_text(9008, 60), "a"),
        (9009, random_text(9009, 60), "b"),
        (9009, random_text(9010, 70), None),
        (None, random_text(9011, 60), "a"),
        (None, None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add a map column, plus a sentinel column set to "mine" for each internal column name and each of ``names``."""
    sentinel_cols = [
        F.lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *names)
    ]
    return docs.select(
        "*", F.create_map(F.lit("id"), "doc_id").alias("notes"), *sentinel_cols
    )


def assert_columns_preserved(rows: Iterable, *names: str) -> None:
    assert all(
        row[name] == "mine" for row in rows for name in (*INTERNAL_COLUMN_NAMES, *names)
    )


def bag(rows: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in rows.select(*(columns or "*")).collect())


def brute_force_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the lowest node index in its connected component."""
    labels = list(range(n_nodes))
    for a, b in combinations(range(n_nodes), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
