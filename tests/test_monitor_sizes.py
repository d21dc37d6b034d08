"""Test the prediction monitor on batches that need more tasks than the session has shuffle partitions."""

from __future__ import annotations

from tests.compare import assert_tables_equal, run_sql
from tests.test_task_sizes import with_small_tasks
from wickline.queries import streams, streams_sql


def test_large_batch_is_repartitioned_by_each_grouping_key_without_changing_metrics(
    spark, data_dir, monkeypatch
):
    df_class = type(spark.range(0))
    partition_keys = set()
    tables_dir = str(data_dir / "sf0.01")
    repartition = df_class.repartition
    monkeypatch.setattr(
        df_class,
        "repartition",
        lambda df, n, *keys: partition_keys.add(keys) or repartition(df, n, *keys),
    )
    session = with_small_tasks(spark, 1200)
    assert_tables_equal(
        streams.stream_prediction_metrics(session, tables_dir),
        run_sql(streams_sql.DAILY_METRICS, tables_dir),
    )
    assert partition_keys >= {
        ("row_id",),
        *(("experiment", key) for key in ("row_id", "minute", "bar_date")),
    }
