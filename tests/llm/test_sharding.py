"""Tests for sharding: Fisher-Yates correctness, shard balance and lossless file round trips."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    assert_columns_preserved,
    bag,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from wickline.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from wickline.sources.tables import create_local_df


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_fisher_yates_matches_sequential_swaps(spark):
    buckets = create_local_df(
        spark, enumerate([*range(1, 20), *[4] * 60, 1000, 4097]), "bucket long, n long"
    )
    draws_expr = "transform(sequence(0L, n - 1), step -> pmod(xxhash64('swap', 7, bucket, step), step + 1)) AS draws"
    for row in (
        fisher_yates(buckets, seed=7).selectExpr("n", "places", draws_expr).collect()
    ):
        elements = list(range(row.n))
        for i, j in enumerate(row.draws):
            elements[i], elements[j] = elements[j], elements[i]
        assert [elements[position] for position in row.places] == list(range(row.n))


def test_permutations_are_approximately_uniform(spark):
    buckets = spark.range(2400).selectExpr("id AS bucket", "4L AS n")
    permutation_counts = Counter(
        tuple(row.places) for row in fisher_yates(buckets, seed=1).collect()
    )
    assert (
        len(permutation_counts) == 24
        and 60 < min(permutation_counts.values())
        and max(permutation_counts.values()) < 140
    )


def test_order_is_random_and_depends_only_on_seed(spark, awkward_spark):
    rows = [(n, "same" if n % 3 else str(n), "a") for n in range(1003)]
    sharded_rows = (
        shuffle_into_shards(create_documents_df(spark, rows), 7, bucket_rows=30)
        .orderBy("shard", "slot")
        .collect()
    )
    assert_balanced_and_contiguous(sharded_rows, 7)
    ids = [row.doc_id for row in sharded_rows]
    assert sorted(ids) == list(range(1003))
    assert (
        abs(np.corrcoef(ids, range(1003))[0, 1]) < 0.1
        and abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.1
    )

    repartitioned_df = create_documents_df(awkward_spark, rows[::-1]).repartition(5)
    same_seed_rows, other_seed_rows = (
        bag(shuffle_into_shards(repartitioned_df, 7, seed, bucket_rows=30))
        for seed in (1, 2)
    )
    assert Counter(map(tuple, sharded_rows)) == same_seed_rows != other_seed_rows


def test_plan_shuffles_text_once_without_python_udfs(spark, data_dir):
    sharded_df = shuffle_into_shards(
        spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")), 4
    )
    plan = sharded_df._sc._jvm.PythonSQLUtils.explainString(
        sharded_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*\b(?:text|_1)#", plan)) == 1
    assert not re.search("Python|Pandas|Arrow", plan)


def test_edge_case_and_duplicate_rows_round_trip(spark, tmp_path):
    rows = edge_case_rows(300_000) + [(1, "again", "a")] * 200
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(create_documents_df(spark, rows), "Shard", "position"),
        5,
        bucket_rows=16,
    )
    written_rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert Counter(row[:3] for row in written_rows) == Counter(rows)
    assert_columns_preserved(written_rows, "position")
    assert_balanced_and_contiguous(written_rows, 5)
    assert len({row.shard for row in written_rows if row.doc_id != 1}) > 2
    for file in tmp_path.rglob("*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(tmp_path / "shards"))


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    sharded_df = shuffle_into_shards(
        create_documents_df(spark, [(n, None, None) for n in range(n_rows)]), 24
    )
    written_rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert len(written_rows) == n_rows
    assert_balanced_and_contiguous(written_rows, 24)
