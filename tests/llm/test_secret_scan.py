"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

from __future__ import annotations

import random
import re
import string

import pytest

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from wickline.llm.secret_scan import (
    find_candidates,
    fit_secret_forest,
    frequent_words,
    classify_findings,
    scan_secrets,
)
from wickline.sources.tables import create_local_df

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def make_synthetic_documents(ids: range) -> list[tuple]:
    """Generate documents that contain a secret (odd IDs) or a false positive (even IDs)."""
    rows = []
    for doc_id in ids:
        rng = random.Random(doc_id)
        alphanumeric = "".join(rng.choices(string.ascii_letters + "0123", k=32))
        hexadecimal = "".join(rng.choices("0123abcd", k=32))
        secrets = [
            f'token = "{hexadecimal}"',
            f"password={alphanumeric[:12]}",
            f"ghp_{alphanumeric}",
            f"db://me:{alphanumeric[:10]}@host",
        ]
        false_positives = [
            f"commit {hexadecimal}",
            "password=your_password_here",
            "DefaultRequestHandler",
            str(10**17 + doc_id),
        ]
        candidate = rng.choice(secrets if doc_id % 2 else false_positives)
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, 9)} {candidate} {random_text(-doc_id, 9)}",
                rng.choice(["app/main.py", None]),
            )
        )
    return rows


@pytest.fixture(scope="module")
def forest(spark):
    findings = find_candidates(
        create_documents_df(spark, make_synthetic_documents(range(400)))
    )
    return fit_secret_forest(
        findings.selectExpr("*", "doc_id % 2 = 1 AS is_secret"), n_trees=15
    )


def test_candidates_include_offsets_and_context(spark):
    values = [
        "hunter2hunter2",
        "Zm9vYmFyMTIzNDU2Nzg5MA==",
        "s3cr3t",
        "0123456789abcdef",
        "abcdef123456",
        "A1" * 9,
    ]
    text = (
        f"😀 é PASSWORD: {values[0]} then {values[1]}, ftp://me:{values[2]}@host\n{values[3]}. Internationalization "
        f"counterrevolutionary key=short A_VERY_LONG_NAME_FOR_A_TOKEN='{values[4]}' long_name_of_a_setting={values[5]}"
    )
    candidates = sorted(
        find_candidates(create_documents_df(spark, [(1, text, "a/b")])).collect(),
        key=lambda row: row.start,
    )
    assert (
        [row.value for row in candidates]
        == [text[row.start : row.end] for row in candidates]
        == values
    )
    assert all(
        text[: row.start].endswith(row.before) and text[row.end :].startswith(row.after)
        for row in candidates
    )
    assert (candidates[0].path, candidates[0].before, candidates[0].after) == (
        "a/b",
        "😀 é PASSWORD: ",
        " then ",
    )


def test_forest_removes_held_out_false_positives(spark, forest):
    secrets = scan_secrets(
        create_documents_df(spark, make_synthetic_documents(range(1000, 1300))), forest
    )
    assert sorted(row.doc_id for row in secrets.collect()) == list(range(1001, 1300, 2))
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        secrets._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_edge_case_rows_and_text_with_many_candidates(spark, forest):
    commit_log = (
        "\n".join(f"commit {n:040x}" for n in range(5000))
        + "\n"
        + make_synthetic_documents(range(1, 2))[0][1]
    )
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*edge_case_rows(300_000), *[(None, commit_log, None)] * 2]
        ),
        "path",
        "value",
    )
    classified = classify_findings(find_candidates(docs), forest).collect()
    assert len(classified) == 2 * 5001 and all(
        commit_log[row.start : row.end] == row.value for row in classified
    )
    assert sum(row.is_secret for row in classified) == 2

    (null_finding,) = classify_findings(
        create_local_df(spark, [(None,) * 5], FINDINGS_SCHEMA), forest
    ).collect()
    assert 0 <= null_finding.votes <= 1 and null_finding.is_secret is not None


@pytest.mark.parametrize("marks", [[], [None], [False, False]])
def test_keeps_all_candidates_when_training_data_lacks_a_class(spark, marks):
    forest = fit_secret_forest(
        create_local_df(
            spark, [(None, None, "", "", label) for label in marks], FINDINGS_SCHEMA
        ),
        [],
    )
    assert (
        scan_secrets(
            create_documents_df(spark, make_synthetic_documents(range(6))), forest
        ).count()
        == 6
    )


def test_frequent_words_breaks_ties_alphabetically(spark):
    docs = create_documents_df(
        spark, [(1, "Pear pear, plum kiwi fig fig fig", "a"), (2, None, "a")]
    )
    assert frequent_words(docs, 2) == ["pear", "kiwi"]


def test_handles_empty_input(spark, forest):
    assert (
        scan_secrets(create_documents_df(spark, []), forest).count() == 0
        and frequent_words(create_documents_df(spark, [])) == []
    )
