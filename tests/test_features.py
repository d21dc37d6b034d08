"""Tests for the feature catalog and the invariants that every feature must satisfy."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_tables_equal
from tests.odd_rows import create_bars_df, collect_ordered_column
from wickline.functions.series import formula, rolling_mean
from wickline.operators.bars import get_priced_bars, select_date_range, get_traded_bars
from wickline.operators.exploration import build_candles, build_feature_preview
from wickline.operators.features import (
    ALL_FEATURES,
    DEFAULT_CATALOG,
    FEATURE_PRESETS,
    compute_features,
)
from wickline.plans.analysis import build_features, explore_history, run_benchmark
from wickline.plans.ingest import check_archive
from wickline.sources.tables import load_table

FIRST_DEFINED_BAR = {
    0: ["close_to_high", "close_to_low", "close_to_open", "log_volume", "macd"],
    1: ["1m_price_chg", "obv", "volume_chg"],
    5: ["5m_smoothed_volume_chg"],
    14: ["15m_draw_down", "15m_draw_up", "15m_z_price", "15m_z_volume", "fso"],
    15: ["15m_chg_std", "15m_price_chg", "rsi"],
    16: ["sso"],
    29: ["adx"],
    59: ["60m_draw_down", "60m_draw_up", "60m_z_price", "60m_z_volume"],
    60: ["60m_chg_std", "60m_price_chg"],
}


@pytest.fixture(scope="module")
def ramp(spark):
    close = [100 + t for t in range(100)]
    bars = create_bars_df(
        spark,
        close,
        high=[c + 1 for c in close],
        low=[c - 1 for c in close],
        volume=range(1, 101),
    )
    return compute_features(bars).toArrow().sort_by("date_time").to_pydict()


def test_features_are_null_until_window_is_full(ramp):
    starts = {
        name: start for start, names in FIRST_DEFINED_BAR.items() for name in names
    }
    assert sorted(starts) == list(ALL_FEATURES)
    for name, start in starts.items():
        assert [value is None for value in ramp[name]] == [
            t < start for t in range(100)
        ], name


def test_indicators_match_known_values_on_linear_uptrend(ramp):
    assert ramp["rsi"][15:] == [50] * 85
    assert ramp["adx"][29:] == pytest.approx([100] * 71)
    assert ramp["fso"][14:] == [43.75] * 86
    assert ramp["15m_z_price"][14:] == pytest.approx([7 / math.sqrt(20)] * 86)


def test_constant_series_yields_nulls_and_exact_zeros(spark):
    columns = (
        compute_features(create_bars_df(spark, [0.1] * 100, volume=[0.3] * 100))
        .toArrow()
        .to_pydict()
    )
    for name in [
        "rsi",
        "fso",
        "sso",
        "adx",
        "15m_z_price",
        "60m_z_price",
        "15m_z_volume",
        "60m_z_volume",
    ]:
        assert set(columns[name]) == {None}, name
    for name in ["macd", "obv", "15m_chg_std", "60m_chg_std", "60m_draw_down"]:
        assert set(columns[name]) - {None} == {0}, name


def test_windows_count_traded_bars_not_minutes(spark):
    bars = get_traded_bars(create_bars_df(spark, [100, 500, 101], volume=[1, 0, 1]))
    assert collect_ordered_column(
        compute_features(bars, ["1m_price_chg"]), "1m_price_chg"
    ) == [None, pytest.approx(100)]


def test_feature_is_null_on_overflow(spark):
    features_df = compute_features(
        create_bars_df(spark, [1e-300, 1e300]), ["1m_price_chg"]
    )
    assert collect_ordered_column(features_df, "1m_price_chg") == [None, None]


def test_features_have_no_lookahead_or_cross_symbol_leakage(spark, odd_tables):
    bars = get_traded_bars(load_table(spark, odd_tables, "minute_bars"))
    predicate = "symbol = 'AAA' AND date_time < TIMESTAMP_NTZ '2024-03-10 03:00:00'"
    assert_tables_equal(
        compute_features(bars.filter(predicate)),
        compute_features(bars).checkpoint().filter(predicate),
    )


def test_presets_have_expected_sizes():
    assert {
        name: len(DEFAULT_CATALOG.resolve(names))
        for name, names in FEATURE_PRESETS.items()
    } == {
        "small8": 8,
        "core13": 13,
        "all25": 25,
    }


def test_extending_catalog_does_not_mutate_original(spark):
    catalog = DEFAULT_CATALOG.extended(
        {
            "2m_obv": rolling_mean(DEFAULT_CATALOG["obv"], 2),
            "a.b `c`": formula("{} * 2", "close"),
        }
    )
    assert catalog.names() == sorted([*ALL_FEATURES, "2m_obv", "a.b `c`"])
    assert DEFAULT_CATALOG.names() == list(ALL_FEATURES)
    features_df = compute_features(
        create_bars_df(spark, [1, 2, 3, 2]),
        ["2m_obv", "a.b `c`"],
        complete_only=True,
        catalog=catalog,
    )
    assert (
        collect_ordered_column(features_df, "2m_obv"),
        collect_ordered_column(features_df, "a.b `c`"),
    ) == ([1.5, 1.5], [6, 4])


@pytest.mark.parametrize("name", ["rsi", "RSI", "close"])
def test_rejects_conflicting_feature_name(name):
    with pytest.raises(ValueError, match="already in use"):
        DEFAULT_CATALOG.extended({name: formula("1")})


def test_rejects_unknown_features(spark):
    with pytest.raises(ValueError, match="unknown feature.*moon_phase"):
        compute_features(create_bars_df(spark, [1]), ["rsi", "moon_phase"])


@pytest.mark.parametrize("shown", [[], ["fso", "sso", "rsi"], ["moon_phase"]])
def test_preview_requires_one_or_two_known_features(spark, shown):
    with pytest.raises(ValueError):
        build_feature_preview(create_bars_df(spark, [1]), shown)


@pytest.mark.parametrize(
    "job", [build_features, check_archive, explore_history, run_benchmark]
)
def test_jobs_report_missing_bar_column(spark, odd_tables, tmp_path, job):
    with pytest.raises(ValueError, match="lacks the column.*volume"):
        job(load_table(spark, odd_tables, "minute_bars").drop("volume"), str(tmp_path))


def test_build_features_overwrites_existing_table(spark, tmp_path):
    build_features(create_bars_df(spark, [1, 2, 3]), str(tmp_path), ["log_volume"])
    assert (
        build_features(
            create_bars_df(spark, [1, 2]), str(tmp_path), ["log_volume"]
        ).count()
        == 2
    )


def test_explore_history_writes_chart_tables(spark, tmp_path):
    explore_history(create_bars_df(spark, [1, 2, 3]), str(tmp_path))
    row_counts = {
        folder.name: spark.read.parquet(str(folder)).count()
        for folder in tmp_path.iterdir()
    }
    assert row_counts == {"head_and_tail": 6, "candles": 3, "return_histogram": 200}


def test_invalid_bars_are_quarantined_with_bar_class(spark, tmp_path):
    bars = create_bars_df(
        spark,
        [None, 0, 1, 1, 1, 1],
        high=[1, 1, 1, 0.5, 1, 1],
        volume=[1, 1, -1, 1, 0, 1],
    )
    check_archive(bars.withColumn("loaded_at", bars.date_time), str(tmp_path))
    invalid_df = spark.read.parquet(str(tmp_path / "broken"))
    assert collect_ordered_column(invalid_df, "bar_class") == [
        "missing",
        "bad_price",
        "negative_volume",
        "inconsistent",
    ]


def test_candles_support_string_timestamps_and_capitalised_columns(awkward_spark):
    bars = create_bars_df(awkward_spark, close=[1, 2, 3] * 10, open=[2] * 30)
    string_time_bars = bars.withColumn("date_time", bars.date_time.cast("string"))
    assert_tables_equal(
        build_candles(get_priced_bars(string_time_bars)), build_candles(bars)
    )
    assert collect_ordered_column(build_candles(bars), "color")[:3] == [
        "red",
        "green",
        "green",
    ]
    assert {"Open", "High", "Low", "Close", "Volume"} < set(
        build_candles(bars, capitalised=True).columns
    )
    with pytest.raises(SparkRuntimeException, match="not a real time"):
        get_priced_bars(bars.withColumn("date_time", bars.symbol)).collect()


def test_date_range_includes_start_and_excludes_end(spark, odd_tables):
    archive = load_table(spark, odd_tables, "minute_bars")
    before = collect_ordered_column(
        select_date_range(archive, as_of=date(2024, 3, 10), symbol="aaa"), "date_time"
    )
    after = collect_ordered_column(
        select_date_range(archive, date(2030, 1, 1), "aaa", start=date(2024, 3, 10)),
        "date_time",
    )
    assert (len(before), len(after), after[0]) == (120, 40, datetime(2024, 3, 10))
