"""Test that license scanning with LSH banding matches a brute-force comparison of every template and window."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from wickline.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from wickline.llm.licenses import LicenseScanner, MatchRule, scan_licenses


def matches(texts: list[str], templates=STANDARD_TEMPLATES) -> list[list[dict]]:
    return LicenseScanner(templates, MatchRule())(pa.array(texts)).to_pylist()


def trigrams(text: str) -> set:
    words = text.split()
    return set(zip(words, words[1:], words[2:]))


def test_distinguishes_standard_notices_from_similar_licenses_at_any_offset():
    cases = [
        (template, random_text(n, n))
        for template in STANDARD_TEMPLATES
        for n in (0, 1, 7, 130)
    ]
    texts = [
        f"{prefix} {template.text.upper()}. {random_text(1, 9)}"
        for template, prefix in cases
    ]
    for (template, prefix), text, actual in zip(cases, texts, matches(texts)):
        assert [(match["license"], match["containment"]) for match in actual] == [
            (template.license, 1.0)
        ]
        assert text[
            actual[0]["start"] : actual[0]["end"]
        ] == template.text.upper().rstrip(".")


def test_edited_notices_match_iff_containment_meets_threshold():
    rng = random.Random(0)
    # Generate synthetic notices, then corrupt them with random word substitutions and insertions.
    templates = [
        LicenseTemplate(f"L{n}", " ".join(f"w{n}x{pos}" for pos in range(n)))
        for n in (3, 8, 20, 27, 53, 54, 200)
    ]
    texts = []
    for n in range(700):
        words = templates[n % 7].text.split()
        for _ in range(rng.randint(0, 1 + len(words) // 10)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["changed"]
        texts.append(
            " ".join(
                [
                    random_text(n, rng.randrange(300)),
                    *words,
                    random_text(-n, rng.randrange(300)),
                ]
            )
        )
    n_matches = 0
    for text, actual in zip(texts, matches(texts, templates)):
        containment = {
            name: len(trigrams(notice) & trigrams(text)) / len(trigrams(notice))
            for name, notice in templates
        }
        assert {m["license"]: m["containment"] for m in actual} == {
            k: v for k, v in containment.items() if v >= 0.8
        }
        n_matches += len(actual)
    assert 200 < n_matches < 650


def test_band_count_bounds_miss_probability_at_minimum_similarity():
    # Matching 16 of 20 shingles in a window of 64 gives a Jaccard similarity of 16 / 68.
    n_bands = MatchRule().bands_needed(20, 64)
    band_miss_probability = 1 - (16 / 68) ** 2
    assert (
        band_miss_probability**n_bands <= 1e-6 < band_miss_probability ** (n_bands - 1)
    )


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    text = f"All rights reserved. {random_text(1, 300_000)}\n# Released under the\n# MIT license. All rights reserved"
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*edge_case_rows(), (1, text, None), (2, "all rights", "a")]
        ),
        "matches",
    )
    scanned = scan_licenses(docs).collect()
    assert len(scanned) == len(edge_case_rows()) + 2
    assert_columns_preserved(scanned)
    (row,) = [row for row in scanned if row.matches or row.licenses]
    assert row.licenses == ["LicenseRef-All-Rights-Reserved", "MIT"]
    spans = [text[match.start : match.end] for match in row.matches]
    assert spans == [
        "All rights reserved",
        "under the\n# MIT license",
        "All rights reserved",
    ]


def test_accepts_empty_inputs_and_rejects_short_template(spark):
    assert scan_licenses(create_documents_df(spark, [])).count() == 0
    assert matches(["All rights reserved"], templates=[]) == [[]]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        matches([""], [LicenseTemplate("MIT", "MIT License")])
