"""Input tables and standard settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.url_filter import ALLOW, BLOCK, UrlRule
from wickline.operators.ranking import with_group_row_index

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2.0
N_SHARDS = 24
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``data_dir/table_name.parquet``: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_weights(
    docs: DataFrame, weights: Sequence[float] = MIX_WEIGHTS
) -> DataFrame:
    """Assign ``weights`` round-robin to the distinct sources, sorted by code point with nulls last."""
    sources = with_group_row_index(
        docs.select("source").distinct(), [], [F.col("source").asc_nulls_last()]
    )
    weight_idx = (F.col("row_idx") % len(weights)).cast("int")
    return sources.select(
        "source", F.array(*map(F.lit, weights))[weight_idx].alias("weight")
    )
