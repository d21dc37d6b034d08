"""Test that the task count scales with the input while partition sizes stay bounded."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, run_sql
from wickline.operators.bars import get_latest_bars
from wickline.operators.series import with_row_index
from wickline.queries import features, features_sql
from wickline.schemas import OHLCV_COLUMNS
from wickline.settings import CHUNK_MINUTES, ROWS_PER_TASK


def with_small_tasks(spark, rows_per_task: int):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set(ROWS_PER_TASK.key, rows_per_task)
    return session


@pytest.mark.parametrize("from_files", [True, False])
def test_row_index_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, from_files
):
    session = with_small_tasks(spark, 2000)
    session.conf.set(CHUNK_MINUTES.key, 60)
    for row_count in (8000, 32_000):
        bars_df = session.range(row_count).selectExpr(
            "'A' AS symbol",
            "TIMESTAMP_NTZ '2020-01-01 00:00:00' + id * INTERVAL '1' MINUTE AS date_time",
            *(f"rand({seed}) AS value_{seed}" for seed in (0, 100, 200)),
        )
        if from_files:
            bars_df.write.parquet(path := f"{tmp_path}/{row_count} bars, 100%")
            bars_df = session.read.parquet(path)
        partition_sizes = [
            row["count"]
            for row in with_row_index(bars_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == row_count and max(partition_sizes) < 3500


def test_deduplication_partition_size_stays_bounded_as_input_grows(spark, tmp_path):
    session = with_small_tasks(spark, 6000)
    session.conf.set(CHUNK_MINUTES.key, 60)
    for row_count in (8000, 32_000):
        session.range(row_count).selectExpr(
            "IF(id < 100, NULL, 'A') AS symbol",
            "TIMESTAMP_NTZ '2020-01-01 00:00:00' + nullif(id DIV 2, 70) * INTERVAL '1' MINUTE AS date_time",
            *(f"rand({100 * i}) AS {name}" for i, name in enumerate(OHLCV_COLUMNS)),
            "id % 2 AS loaded_at",
        ).write.parquet(path := f"{tmp_path}/{row_count}")
        archive_df = session.read.parquet(path)
        latest_df = get_latest_bars(archive_df)
        assert (
            max(
                row["count"]
                for row in latest_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 3000
        )
        assert Counter(latest_df.collect()) == Counter(
            archive_df.filter("loaded_at = 1").drop("loaded_at").collect()
        )


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            features.feature_preview, features_sql.FEATURE_PREVIEW, id="preview"
        ),
    ],
)
def test_small_tasks_match_reference_sql_with_single_shuffle_by_chunk(
    spark, data_dir, capsys, query, sql
):
    input_dir = str(data_dir / "sf0.001")
    result_df = query(with_small_tasks(spark, 700), input_dir)
    assert_tables_equal(result_df.toArrow(), run_sql(sql, input_dir))
    result_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    (num_partitions,) = re.findall(
        r"- Exchange .*_chunk#\w+, (\d+)\), REPARTITION", plan
    )
    assert int(num_partitions) > 2
