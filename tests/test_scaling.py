"""Test the physical plan properties that keep jobs fast on large and skewed input."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from wickline.functions.series import rolling_mean
from wickline.operators.bars import get_latest_bars, get_traded_bars
from wickline.operators.features import compute_features
from wickline.operators.lookup import join_lookup
from wickline.operators.moments import moments
from wickline.operators.series import select_series, with_row_index
from wickline.queries import datasets, exploration, ingest, series
from wickline.sources.tables import load_table
from wickline.workspace import get_checkpoint_dir, create_scratch_dir


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


def test_features_use_one_scan_one_repartition_by_chunk_and_no_python_udfs(
    spark, odd_tables, final_plan
):
    plan = final_plan(
        compute_features(get_traded_bars(load_table(spark, odd_tables, "minute_bars")))
    )
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"- Exchange .*REPARTITION_BY_COL", plan)) == 1
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition|Broadcast|Cartesian", plan
    )


def test_feature_codegen_stays_below_jit_method_size_limit(spark, odd_tables, capsys):
    features_df = compute_features(
        get_traded_bars(load_table(spark, odd_tables, "minute_bars"))
    )
    features_df.collect()
    features_df.explain("codegen")
    # The JVM does not JIT-compile larger methods, which makes computing the feature table three times slower.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_labeling_checkpoints_once_and_shuffles_only_chunk_boundaries(
    spark, odd_tables, final_plan, monkeypatch
):
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )
    matrix_df = datasets.supervised_matrix(spark, odd_tables)
    assert len(checkpointed_dfs) == 1

    def get_shuffle_keys(plan) -> list[str]:
        return sorted(
            re.sub(r"#\d+L?", "", keys)
            for keys in re.findall(r"- Exchange \w+\((.*), \d+\), (?:\w+)", plan)
        )

    feature_plan = final_plan(checkpointed_dfs[0])
    label_plan = final_plan(matrix_df)
    assert (
        get_shuffle_keys(feature_plan).count("symbol, date_time")
        == len(re.findall(r"- Exchange .*REPARTITION", feature_plan))
        == 1
    )
    # One row per chunk is shuffled by symbol, then back to its chunk's partition.
    assert (
        get_shuffle_keys(label_plan) == ["symbol", "symbol, _chunk"]
        and "REPARTITION" not in label_plan
    )


@pytest.mark.parametrize("window, sends_bars", [(60, True), (1440, False)])
def test_long_window_does_not_shuffle_bars_by_symbol(
    spark, odd_tables, window, sends_bars
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    bars = get_traded_bars(load_table(session, odd_tables, "minute_bars"))
    stack = [
        select_series(bars, {"mean": rolling_mean("close", window)})
        ._jdf.queryExecution()
        .executedPlan()
    ]
    assert stack[0].toString().count("FileScan") == 1
    symbol_shuffle_schemas = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if re.match(
            r"Exchange hashpartitioning\(symbol#\d+, \d+\)", node.simpleString(9)
        ):
            symbol_shuffle_schemas.append(node.schema().catalogString())
    assert symbol_shuffle_schemas and all(
        ("close" in schema) == sends_bars for schema in symbol_shuffle_schemas
    )


def test_moments_use_two_level_aggregation_for_many_partitions(
    spark, final_plan, monkeypatch
):
    monkeypatch.setattr("wickline.operators.moments._TASKS_MERGED_FIRST", 3)
    moments_df = moments(spark.range(1000, numPartitions=8), "array(id)")
    assert final_plan(moments_df).count("FlatMapGroupsInArrow") == 2
    assert list(moments_df.first()) == [
        1000,
        [pytest.approx(499.5)],
        [pytest.approx(1000 * (1000**2 - 1) / 12)],
    ]


def test_skewed_symbol_with_duplicate_bars_is_balanced_across_partitions(awkward_spark):
    archive_df = awkward_spark.range(30_000).selectExpr(
        "'HOT' AS symbol",
        "TIMESTAMP_NTZ '2020-01-01 00:00:00' + least(id, 20000) * INTERVAL '1' MINUTE AS date_time",
        *(f"1D AS {name}" for name in ("open", "high", "low", "close", "volume")),
        "date_time AS loaded_at",
    )
    indexed_df = with_row_index(get_latest_bars(archive_df)).withColumn(
        "task", F.spark_partition_id()
    )
    sizes = [row["count"] for row in indexed_df.groupBy("task").count().collect()]
    assert sum(sizes) == 20_001 and len(sizes) == 3 and max(sizes) < 8000


def test_date_range_filter_is_pushed_down(spark, odd_tables, capsys):
    ingest.select_date_range(spark, odd_tables).explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_time.*LessThan\(date_time",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize("query", [series.running_volume, exploration.daily_extent])
def test_unused_price_columns_are_pruned(spark, odd_tables, capsys, query):
    query(spark, odd_tables).explain("formatted")
    schemas = set(re.findall(r"ReadSchema: (.*)", capsys.readouterr().out))
    assert schemas == {
        "struct<symbol:string,date_time:timestamp_ntz,volume:double,loaded_at:timestamp_ntz>"
    }


def test_each_payload_is_parsed_once(spark, odd_tables, final_plan):
    assert (
        final_plan(ingest.decode_kline_payloads(spark, odd_tables)).count("from_json")
        == 1
    )


def test_head_and_tail_apply_group_limit_before_shuffle(spark, odd_tables, final_plan):
    plan = final_plan(exploration.head_and_tail_bars(spark, odd_tables))
    assert len(re.findall(r"WindowGroupLimit .*Partial", plan)) == 2


def test_lookup_join_is_broadcast_if_small_and_salted_otherwise(
    spark, awkward_spark, final_plan
):
    def build_join(session):
        return join_lookup(
            session.range(100).selectExpr("id", "id % 3 AS key"),
            session.range(2).toDF("key"),
            ["key"],
        )

    assert "BroadcastHashJoin" in final_plan(build_join(spark))
    assert "_salt" in final_plan(build_join(awkward_spark))
    assert sorted(build_join(spark).collect()) == sorted(
        build_join(awkward_spark).collect()
    )


def test_scratch_dir_is_under_shared_checkpoint_dir(spark):
    assert create_scratch_dir(spark, "test").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
