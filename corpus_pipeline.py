"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, regardless
of their names. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wickline.llm.decontamination import drop_contaminated, split_question_answer
from wickline.llm.mixing import sample_mix
from wickline.llm.near_dedup import drop_near_duplicates
from wickline.llm.quality import drop_low_quality, fit_quality_model
from wickline.llm.recipe import (
    MIX_BUDGET,
    MIX_MAX_EPOCHS,
    N_SHARDS,
    load_corpus_table,
    source_weights,
)
from wickline.llm.sharding import shuffle_into_shards
from wickline.session import build_session
from wickline.workspace import create_scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows are kept or dropped together."""
    return drop_low_quality(
        docs, fit_quality_model(docs, load_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group (80% similarity). Texts with no words are not grouped."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts, empty texts and duplicate rows are preserved."""
    return drop_contaminated(
        docs, split_question_answer(load_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Null counts as a source, and a null text has zero words."""
    return sample_mix(docs, source_weights(docs), MIX_BUDGET, MIX_MAX_EPOCHS)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates. Existing columns with those names are replaced."""
    return shuffle_into_shards(docs, N_SHARDS).sortWithinPartitions("shard", "slot")


STAGES = [
    ("quality_rules", keep_good),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``, writing each result to a new subdirectory of ``output_dir`` and reading it back.

    If ``output_dir`` is omitted, results go to a shared scratch directory that exists for the lifetime of the application.
    """
    output_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to shuffled training shards."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args()
    shards = run_pipeline(build_session("corpus pipeline"), args.tables, args.output)
    shards.groupBy("shard").count().orderBy("shard").show(N_SHARDS)


if __name__ == "__main__":
    main()
