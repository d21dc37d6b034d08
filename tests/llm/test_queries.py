"""Tests for the predefined corpus queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from wickline.llm import queries, queries_sql
from wickline.sources.tables import create_local_df

REFERENCE_SQL = {
    queries.source_mix: queries_sql.MIX_TARGETS,
    queries.quality_verdicts: queries_sql.RULE_STATISTICS,
    queries.language_model_scores: queries_sql.WORD_FREQUENCY_SCORES,
    queries.benchmark_leaks: queries_sql.VERBATIM_LEAKS,
    queries.url_verdicts: queries_sql.URL_RULE_MATCHES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return dict(
        zip(
            *pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_columns_match_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(REFERENCE_SQL[query]))
    assert_tables_equal(query(spark, folder).select(expected.column_names), expected)


def test_shards_preserve_all_texts(spark, folder, texts):
    rows = queries.shuffled_shards(spark, folder).collect()
    digests = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(digests)
    assert set(Counter(row.shard for row in rows).values()) <= {
        len(texts) // 24,
        len(texts) // 24 + 1,
    }


def test_detects_licenses_mentioned_in_each_document(spark, folder, texts):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "MIT License",
    }
    actual = {
        row.doc_id: row.licenses
        for row in queries.license_notices(spark, folder).collect()
    }
    assert actual == {
        n: [name for name, phrase in phrases.items() if phrase in text]
        for n, text in texts.items()
    }


def write_corpus(
    spark, path, rows: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "leaks", "size", "repeats"
    )
    docs.write.parquet(f"{path}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    create_local_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [(n, random_text(n, 90 + n), "abc"[n % 3]) for n in range(90)]
    # Synthetic low-quality documents.
    low_quality = [
        (100 + n, random_text(100 + n, 80).replace(" ", " | "), "a") for n in range(8)
    ]
    duplicates = [(200, clean[0][1], "b"), (201, f"{clean[1][1]} again", "c")]
    contaminated = [(300, f"{random_text(300, 70)} {random_text(301, 20)}", "a")]
    labels = [(n, 1) for n in range(80)] + [(100 + n, 0) for n in range(6)]
    input_dir = write_corpus(
        spark,
        tmp_path,
        clean + low_quality + duplicates + contaminated + edge_case_rows(),
        labels,
        [(1, random_text(301, 20))],
    )
    sharded = corpus_pipeline.run_pipeline(
        spark, input_dir, f"{tmp_path}/out"
    ).collect()

    stages = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    filtered, deduplicated, decontaminated, mixed, _ = (
        Counter(row.doc_id for row in stage.collect()) for stage in stages
    )
    assert filtered == Counter(
        [*range(90), 200, 201, 300, 9006, 9008, 9008, 9009, 9009, None]
    )
    assert filtered - deduplicated == Counter(
        [200, 201, 9008]
    ) and deduplicated - decontaminated == Counter([300])
    assert set(mixed) <= set(decontaminated) and all(
        mixed[n] <= 2 * decontaminated[n] for n in mixed
    )
    word_counts = [
        stage.selectExpr("sum(size(split(text, ' ')))").first()[0]
        for stage in stages[2:4]
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.08)

    assert Counter(row.doc_id for row in sharded) == mixed and len(
        {row[-2:] for row in sharded}
    ) == len(sharded)
    assert all(
        stage.columns == spark.read.parquet(f"{input_dir}/documents.parquet").columns
        for stage in stages[:-1]
    )
    assert_columns_preserved(sharded, "kept", "leaks", "size", "repeats")


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_corpus(spark, tmp_path, [], [], [])
        ).count()
        == 0
    )
