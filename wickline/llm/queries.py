"""Queries that run each corpus operator with standard settings, given a Spark session and a table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.decontamination import find_leaks, split_question_answer
from wickline.llm.language_model import score_texts
from wickline.llm.licenses import scan_licenses
from wickline.llm.line_dedup import dedup_lines
from wickline.llm.mixing import mix_sources
from wickline.llm.near_dedup import NearDuplicateRule, near_duplicate_groups
from wickline.llm.quality import fit_quality_model, score_quality
from wickline.llm.recipe import (
    MIX_BUDGET,
    MIX_MAX_EPOCHS,
    N_SHARDS,
    URL_RULES,
    load_corpus_table,
    source_weights,
)
from wickline.llm.sharding import shuffle_into_shards, write_shards
from wickline.llm.url_filter import filter_urls
from wickline.workspace import create_scratch_dir


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    mixed = mix_sources(docs, source_weights(docs), MIX_BUDGET, MIX_MAX_EPOCHS)
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, load_corpus_table(spark, sf_dir, "labels"))
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "anomaly_score")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under models trained with about 1/7 of the documents held out."""
    return score_texts(
        load_corpus_table(spark, sf_dir, "documents"),
        held_out=F.expr("crc32(string(doc_id)) % 7 = 2"),
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their match locations."""
    return scan_licenses(load_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id", "licenses", "matches"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, with the matched benchmark items and their locations."""
    items = split_question_answer(load_corpus_table(spark, sf_dir, "benchmark"))
    leaks = find_leaks(load_corpus_table(spark, sf_dir, "documents"), items)
    return leaks.selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "size(leaks) AS n_leaks", "leaks"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule, if any."""
    return filter_urls(load_corpus_table(spark, sf_dir, "pages"), URL_RULES).drop("url")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with exact and near-duplicate lines removed, and the locations of the kept occurrences."""
    deduped = dedup_lines(
        load_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduped.selectExpr(
        "doc_id", "n_lines", "size(removed) AS n_removed", "removed", "text"
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as shuffled shards balanced by row count, and return a listing of the written rows."""
    sharded = shuffle_into_shards(
        load_corpus_table(spark, sf_dir, "documents"), N_SHARDS
    )
    return write_shards(
        sharded, f"{create_scratch_dir(spark, 'shards')}/documents"
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% Jaccard similarity, and whether the document is kept."""
    return near_duplicate_groups(
        load_corpus_table(spark, sf_dir, "documents"),
        NearDuplicateRule(least_percent=85),
    )
