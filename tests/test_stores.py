"""Test which partitions a table update rewrites and how the stores recover from a mid-write crash."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.compare import assert_tables_equal
from tests.odd_rows import (
    MINUTE,
    create_bars_df,
    collect_ordered_column,
    minute_range,
    random_walk,
)
from wickline.operators.bars import get_traded_bars
from wickline.operators.features import compute_features
from wickline.plans.bar_store import OverwriteBarStore, UpsertBarStore
from wickline.plans.feature_store import FeatureStore
from wickline.schemas import TABLE_SCHEMAS
from wickline.sources.stores import DatePartitionedTable, TimeCoverage, SnapshotTable
from wickline.sources.tables import create_local_df


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def files_by_partition(table_dir: Path) -> dict[str, set[str]]:
    partition_files: dict[str, set[str]] = {}
    for file in (table_dir / "data").rglob("*.parquet"):
        partition_files.setdefault(
            str(file.parent.relative_to(table_dir / "data")), set()
        ).add(file.name)
    return partition_files


def rewritten_partitions(before: dict, after: dict) -> list[str]:
    return sorted(
        partition for partition in after if before.get(partition) != after[partition]
    )


def inject_crash_after_delete(monkeypatch, partition_dir: Path) -> None:
    """Make the next overwrite crash at the worst point: after deleting the old files, before writing new ones."""

    def crashing_overwrite(self, rows):
        monkeypatch.undo()
        for file in partition_dir.glob("*.parquet"):
            file.unlink()
        raise SimulatedCrash

    monkeypatch.setattr(DatePartitionedTable, "overwrite", crashing_overwrite)


@pytest.fixture
def two_days(spark):
    """Return stored bars (12 on one day, 3 on the next) and an update with the last two plus one new bar."""
    updates_df = create_bars_df(spark, [1] * 14 + [2, 3]).filter(
        "date_time > TIMESTAMP_NTZ '2024-03-10 00:00:00'"
    )
    return create_bars_df(spark, [1] * 15), updates_df


def test_merge_rewrites_only_affected_days_and_is_idempotent(spark, tmp_path, two_days):
    existing_df, updates_df = two_days
    store = UpsertBarStore(spark, str(tmp_path))
    store.fill(existing_df)
    before = files_by_partition(tmp_path)
    assert collect_ordered_column(store.merge(updates_df), "outcome") == [
        "kept"
    ] * 13 + ["unchanged", "updated", "inserted"]
    assert rewritten_partitions(before, files_by_partition(tmp_path)) == [
        "bar_date=2024-03-10"
    ]
    assert (
        collect_ordered_column(store.merge(updates_df), "outcome")
        == ["kept"] * 13 + ["unchanged"] * 3
    )
    assert (
        collect_ordered_column(store.merge(existing_df.limit(1)), "outcome")
        == ["unchanged"] + ["kept"] * 15
    )


def test_interrupted_merge_loses_no_bars(spark, tmp_path, monkeypatch, two_days):
    existing_df, updates_df = two_days
    UpsertBarStore(spark, str(tmp_path)).fill(existing_df)
    inject_crash_after_delete(monkeypatch, tmp_path / "data" / "bar_date=2024-03-10")
    with pytest.raises(SimulatedCrash):
        UpsertBarStore(spark, str(tmp_path)).merge(updates_df)
    assert collect_ordered_column(
        UpsertBarStore(spark, str(tmp_path)).merge(updates_df), "close"
    ) == [1] * 14 + [2, 3]


def test_replace_days_overwrites_whole_partition_after_crash(
    spark, tmp_path, monkeypatch, two_days
):
    existing_df, updates_df = two_days
    store = OverwriteBarStore(spark, str(tmp_path))
    store.fill(existing_df)
    before = files_by_partition(tmp_path)
    inject_crash_after_delete(
        monkeypatch, tmp_path / "data" / "bar_date=2024-03-10" / "symbol=A"
    )
    with pytest.raises(SimulatedCrash):
        store.replace_days(updates_df)
    store.replace_days(updates_df)
    assert collect_ordered_column(store.read(), "close") == [1] * 13 + [2, 3]
    assert rewritten_partitions(before, files_by_partition(tmp_path)) == [
        "bar_date=2024-03-10/symbol=A"
    ]


def test_failed_replace_leaves_snapshot_unchanged(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    assert snapshot.read().count() == 0
    for _ in range(3):
        snapshot.replace(snapshot.read().union(spark.range(1)))
    with pytest.raises(Exception, match="stopped"):
        snapshot.replace(
            snapshot.read().selectExpr("IF(id = 0, raise_error('stopped'), id) AS id")
        )
    assert (snapshot.version(), snapshot.read().count()) == (2, 3)


def create_bar_versions_df(spark, rows):
    return create_local_df(spark, rows, TABLE_SCHEMAS["minute_bars"])


HALF_YEAR_TIMESTAMPS = minute_range(360, datetime(2024, 1, 1), timedelta(hours=12))
HISTORY = random_walk("A", HALF_YEAR_TIMESTAMPS, 50) + random_walk(
    "B", HALF_YEAR_TIMESTAMPS, 5
)
INVALID_BAR_MARCH_30 = (*HISTORY[179][:5], None, 1.0, HISTORY[179][7] + MINUTE)


@pytest.mark.parametrize(
    "features, months",
    [(["15m_z_price", "sso"], [3, 4]), (["obv", "macd", "adx"], [3, 4, 5, 6])],
    ids=["windowed features", "features with unbounded memory"],
)
def test_late_update_rewrites_only_affected_partitions(
    spark, tmp_path, features, months
):
    store = FeatureStore(spark, str(tmp_path), features, period="month")
    store.merge(create_bar_versions_df(spark, HISTORY))
    before = files_by_partition(tmp_path)
    store.merge(create_bar_versions_df(spark, [INVALID_BAR_MARCH_30]))
    bucket = (
        spark.read.parquet(str(tmp_path / "data")).filter("symbol = 'A'").first().bucket
    )
    assert rewritten_partitions(before, files_by_partition(tmp_path)) == [
        f"period=2024-0{n}-01/bucket={bucket}" for n in months
    ]
    store.merge(create_bar_versions_df(spark, [HISTORY[179]]))
    assert_tables_equal(
        store.read(),
        compute_features(
            get_traded_bars(
                create_bar_versions_df(spark, [*HISTORY, INVALID_BAR_MARCH_30])
            ),
            features,
        ),
    )


def test_merge_writes_one_file_per_partition_and_preserves_unchanged_symbols(
    spark, tmp_path
):
    history = [
        bar
        for i in range(30)
        for bar in random_walk(f"S{i}", HALF_YEAR_TIMESTAMPS[:40], 50)
    ]
    late_bar = history.pop(20)
    store = FeatureStore(spark, str(tmp_path), ["1m_price_chg"], buckets=2)
    store.merge(create_bar_versions_df(spark, history))
    store.merge(create_bar_versions_df(spark, [late_bar]))
    assert [len(files) for files in files_by_partition(tmp_path).values()] == [1] * 6
    assert_tables_equal(
        store.read(),
        compute_features(
            get_traded_bars(create_bar_versions_df(spark, [*history, late_bar])),
            ["1m_price_chg"],
        ),
    )


def test_time_coverage_limits_range_count_and_excludes_widest_gaps(spark):
    timestamps = [
        datetime(2024, 1, 1) + step * step * 10 * MINUTE for step in range(40)
    ]
    coverage = TimeCoverage.of(
        create_local_df(spark, [(ts,) for ts in timestamps], "time TIMESTAMP_NTZ"),
        "time",
    )
    minute_offsets = [(ts - datetime(1, 1, 1)) // MINUTE for ts in timestamps]
    assert coverage.ranges == [
        (minute_offsets[0], minute_offsets[8]),
        *((offset, offset) for offset in minute_offsets[9:]),
    ]
    assert coverage.days == sorted({str(ts.date()) for ts in timestamps})


def test_merge_handles_distant_updates_and_fully_invalid_period(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path), ["15m_price_chg"])
    zero_volume_bars = [(*row[:6], 0.0, row[7] + MINUTE) for row in HISTORY[20:70]]
    late_bars = HISTORY[:3] + HISTORY[300:302]
    store.merge(
        create_bar_versions_df(spark, [row for row in HISTORY if row not in late_bars])
    )
    store.merge(create_bar_versions_df(spark, zero_volume_bars + late_bars))
    assert_tables_equal(
        store.read(),
        compute_features(
            get_traded_bars(create_bar_versions_df(spark, HISTORY + zero_volume_bars)),
            ["15m_price_chg"],
        ),
    )


def test_next_merge_recovers_interrupted_merge(spark, tmp_path, monkeypatch):
    FeatureStore(spark, str(tmp_path), ["obv"]).merge(
        create_bar_versions_df(spark, HISTORY[:100])
    )
    inject_crash_after_delete(
        monkeypatch, next(tmp_path.glob("data/period=2024-02-19/bucket=*"))
    )
    with pytest.raises(SimulatedCrash):
        FeatureStore(spark, str(tmp_path), ["obv"]).merge(
            create_bar_versions_df(spark, HISTORY[100:250])
        )
    store = FeatureStore(spark, str(tmp_path), ["obv"])
    store.merge(create_bar_versions_df(spark, HISTORY[250:]))
    assert_tables_equal(
        store.read(),
        compute_features(
            get_traded_bars(create_bar_versions_df(spark, HISTORY)), ["obv"]
        ),
    )


def test_feature_store_rejects_mismatched_feature_list(spark, tmp_path):
    FeatureStore(spark, str(tmp_path), ["obv"])
    with pytest.raises(ValueError, match="other settings"):
        FeatureStore(spark, str(tmp_path), ["obv", "macd"])


def test_initial_merge_writes_rows_once(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path), ["obv"], period="year")
    store.merge(create_bar_versions_df(spark, HISTORY))
    assert {
        file.relative_to(tmp_path).parts[0] for file in tmp_path.rglob("*.parquet")
    } == {"data", "counts"}
    assert_tables_equal(
        store.read(),
        compute_features(
            get_traded_bars(create_bar_versions_df(spark, HISTORY)), ["obv"]
        ),
    )


@pytest.mark.parametrize("renamed", [False, True])
def test_initial_update_recovers_from_crash_before_or_after_rename(
    spark, tmp_path, renamed
):
    table = DatePartitionedTable(spark, str(tmp_path), "id BIGINT, day DATE", ["day"])
    df = spark.range(4).selectExpr("id", "date_add(DATE '2024-01-01', int(id)) AS day")
    table.stage(df)
    assert sorted(table.staged().collect()) == df.collect()
    if renamed:
        (tmp_path / "journal").rename(tmp_path / "data")
    table.recover()
    with pytest.raises(Exception, match="stopped"):
        table.update(
            df.selectExpr("IF(id = 3, raise_error('stopped'), -id) AS id", "day")
        )
    assert table.staged() is None and sorted(table.read().collect()) == df.collect()
