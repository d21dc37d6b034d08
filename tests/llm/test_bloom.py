"""Test that the Bloom filter has no false negatives at any size and prunes non-matching rows without a shuffle."""

from __future__ import annotations

import pytest

from tests.llm.corpus import bag
from wickline.llm.bloom import bloom_left_join, split_by_bloom_filter
from wickline.settings import BROADCAST_BYTES
from wickline.sources.tables import create_local_df


@pytest.mark.parametrize(
    "allowed_bytes, most_others",
    [(1 << 20, 200), (2048, 20_000), (128, 38_000), (-1, 38_000)],
)
def test_no_false_negatives_at_any_filter_size(spark, allowed_bytes, most_others):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, allowed_bytes)
    df = session.range(40_000, numPartitions=4).selectExpr(
        "id", "binary(string(id)) AS node"
    )
    candidates, rejected = split_by_bloom_filter(df, df.filter("id % 20 = 0"), "node")
    same_partition_expr = "bool_and(place = id DIV 10000)"
    with_partition_id = candidates.selectExpr("id", "spark_partition_id() AS place")
    n_matches, n_false_positives, same_partition = with_partition_id.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 > 0)", same_partition_expr
    ).first()
    assert (
        n_matches == 2000
        and n_false_positives <= most_others
        and same_partition
        and candidates.columns == df.columns
    )
    assert rejected.count() == 38_000 - n_false_positives


def test_handles_null_keys_duplicate_keys_and_empty_key_set(spark):
    df = create_local_df(spark, [("a",), ("a",), ("b",), (None,)], "node string")
    splits = split_by_bloom_filter(df, df.filter("NOT node <=> 'b'"), "node")
    assert list(map(bag, splits)) == [{("a",): 2, (None,): 1}, {("b",): 1}]
    assert [
        split.count() for split in split_by_bloom_filter(df, df.limit(0), "node")
    ] == [0, 4]


@pytest.mark.parametrize("allowed_bytes", [1 << 20, 128, -1])
def test_bloom_left_join_matches_left_join_for_every_strategy(spark, allowed_bytes):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, allowed_bytes)
    df = session.range(1000).selectExpr(
        "id", "struct(nullif(id % 500, 0) AS number) AS key"
    )
    lookup = df.filter("id < 500 AND id % 4 = 0").selectExpr(
        "key", "array(id) AS found"
    )
    assert sorted(
        bloom_left_join(df, lookup, "key").select("id", "found").collect()
    ) == [(n, None if n % 4 else [n % 500]) for n in range(1000)]
