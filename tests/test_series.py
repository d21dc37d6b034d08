"""Test lag/lead, rolling windows and recurrences against hand-computed values and pure-Python references."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_tables_equal, approx_list
from tests.odd_rows import MINUTE, START, create_bars_df, collect_ordered_column
from wickline.functions import indicators
from wickline.functions.recurrences import (
    exponential_mean,
    macd_lines,
    running_max,
    running_sum,
    seeded_mean,
)
from wickline.functions.series import (
    LENGTH,
    ROW_IDX,
    lead,
    lag,
    rolling_max,
    rolling_mean,
    rolling_min,
    rolling_std,
    rolling_sum,
)
from wickline.operators.series import IncrementalState, get_boundary_bars, select_series
from wickline.sources.tables import create_local_df

VALUES_SCHEMA = "symbol STRING, date_time TIMESTAMP_NTZ, x DOUBLE"


def evaluate_series(bars, series) -> list:
    return collect_ordered_column(select_series(bars, {"result": series}), "result")


def reference_rolling(values, window_size, agg_func) -> list:
    windows = [
        values[max(0, end - window_size) : end] for end in range(1, len(values) + 1)
    ]
    return [
        agg_func(window) if len(window) == window_size and None not in window else None
        for window in windows
    ]


def reference_exponential_mean(values, span) -> list:
    decay = 1 - 2 / (span + 1)
    total = 0.0
    weight = 0.0
    means = []
    for value in values:
        total = value + decay * total
        weight = 1 + decay * weight
        means.append(total / weight)
    return means


def reference_seeded_mean(values, period) -> list:
    seed_values = [value for value in values[:period] if value is not None]
    values = [statistics.fmean(seed_values) if seed_values else None] * len(
        values[:period]
    ) + values[period:]
    mean = None
    consecutive_nulls = 0
    num_observed = 0
    means = []
    for value in values:
        if value is None:
            consecutive_nulls += 1
        else:
            prev_weight = (1 - 1 / period) ** (consecutive_nulls + 1)
            mean = (
                value
                if mean is None
                else (prev_weight * mean + value / period) / (prev_weight + 1 / period)
            )
            consecutive_nulls = 0
            num_observed = num_observed + 1
        means.append(mean if num_observed >= period else None)
    return means


def test_exponential_mean_normalises_weights(awkward_spark):
    assert evaluate_series(
        create_bars_df(awkward_spark, [1, 2, 4]), exponential_mean("close", 3)
    ) == approx_list([1, 5 / 3, 3])


def test_running_sum_continues_after_nulls(awkward_spark):
    bars = create_bars_df(awkward_spark, [1] * 4, volume=[None, 1, None, 2])
    assert evaluate_series(bars, running_sum("volume")) == [None, 1, None, 3]


def test_on_balance_volume_starts_with_null(awkward_spark):
    bars = create_bars_df(awkward_spark, [10, 11, 11, 9], volume=[5, 2, 3, 4])
    assert evaluate_series(bars, indicators.on_balance_volume()) == [None, 2, 2, -2]


def test_forward_change_is_in_basis_points(spark):
    assert evaluate_series(
        create_bars_df(spark, [100, 101, 99.99]), indicators.forward_change(1)
    ) == approx_list([100, -100, None])


def test_outside_bar_sets_both_directional_movements_and_true_range_ignores_gap_down(
    spark,
):
    bars = create_bars_df(spark, close=[10, 20, 10], high=[11, 13, 11], low=[9, 8, 9])
    movement_df = select_series(bars, indicators.directional_movement()._asdict())
    assert collect_ordered_column(movement_df, "plus_dm") == [None, 2, 0]
    assert collect_ordered_column(movement_df, "minus_dm") == [None, 1, 0]
    assert collect_ordered_column(movement_df, "true_range") == [2, 5, 2]


def test_macd_is_exactly_zero_until_first_price_change(awkward_spark):
    bars = create_bars_df(awkward_spark, [0.1] * 30 + [0.2, 0.1])
    macd_df = select_series(
        bars,
        {
            "divergence": macd_lines().divergence,
            "signal": indicators.crossover_signal(),
        },
    )
    assert collect_ordered_column(macd_df, "divergence")[:30] == [0] * 30
    assert collect_ordered_column(macd_df, "signal") == [0] * 30 + [1, 0]


def test_crossover_signal_is_zero_for_first_two_bars(spark):
    assert evaluate_series(
        create_bars_df(spark, [5, 6, 1]), indicators.crossover_signal()
    ) == [0, 0, -1]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    steps=st.lists(
        st.tuples(st.sampled_from([1, 1, 1, 7, 60, 10**6]), st.integers(-20, 20)),
        min_size=20,
        max_size=90,
    ),
    bars=st.integers(2, 14),
)
def test_series_match_reference_for_any_spacing_and_window_size(
    awkward_spark, steps, bars
):
    time, rows = START, []
    for gap, number in steps:
        time += gap * MINUTE
        rows.append(("A", time, None if number < -17 else number / 4))
    values = [row[2] for row in rows]
    expected = {
        lag("x", bars): ([None] * bars + values)[: len(values)],
        lead("x", bars): (values + [None] * bars)[bars:],
        rolling_sum("x", bars): reference_rolling(values, bars, sum),
        rolling_mean("x", bars): reference_rolling(values, bars, statistics.fmean),
        rolling_std("x", bars): reference_rolling(values, bars, statistics.stdev),
        rolling_min("x", bars): reference_rolling(values, bars, min),
        rolling_max("x", bars): reference_rolling(values, bars, max),
        seeded_mean("x", bars): reference_seeded_mean(values, bars),
        ROW_IDX: list(range(len(values))),
        LENGTH: [len(values)] * len(values),
    }
    columns = {f"c{i}": series for i, series in enumerate(expected)}
    result = (
        select_series(
            create_local_df(awkward_spark, rows[::-1], VALUES_SCHEMA), columns
        )
        .toArrow()
        .sort_by("date_time")
    )
    for name, series in columns.items():
        assert result[name].to_pylist() == approx_list(expected[series])


@pytest.mark.parametrize(
    "step", [timedelta(seconds=1), 3 * MINUTE], ids=["one chunk", "many chunks"]
)
def test_recurrences_are_exact_over_many_segments(spark, step):
    rng = random.Random(7)
    prices = [100 + rng.random() for _ in range(30_000)]
    # This outlier still affects results thousands of bars later, so a truncated window would miss it.
    prices[900] = 1e150
    volumes = [
        None if 5_000 < t < 19_000 or rng.random() < 0.3 else rng.random()
        for t in range(len(prices))
    ]
    rows = [
        ("A", START + t * step, price, volume)
        for t, (price, volume) in enumerate(zip(prices, volumes))
    ]
    columns = {
        "quick": exponential_mean("x", 2),
        "slow": exponential_mean("x", 200),
        "signal_line": macd_lines("x").signal_line,
        "smoothed": seeded_mean("volume", 15),
        "peak": running_max("x"),
    }
    result = (
        select_series(
            create_local_df(spark, rows, f"{VALUES_SCHEMA}, volume DOUBLE"), columns
        )
        .toArrow()
        .sort_by("date_time")
    )

    macd = [
        a - b
        for a, b in zip(
            reference_exponential_mean(prices, 12),
            reference_exponential_mean(prices, 26),
        )
    ]
    assert result["quick"].to_pylist() == approx_list(
        reference_exponential_mean(prices, 2)
    )
    assert result["slow"].to_pylist() == approx_list(
        reference_exponential_mean(prices, 200)
    )
    assert result["signal_line"].to_pylist() == approx_list(
        reference_exponential_mean(macd, 9)
    )
    assert result["smoothed"].to_pylist() == approx_list(
        reference_seeded_mean(volumes, 15)
    )
    assert result["peak"].to_pylist()[900:] == [1e150] * (len(prices) - 900)


def test_rolling_and_exponential_means_can_be_nested(awkward_spark):
    prices = [random.Random(t).uniform(5, 6) for t in range(60)]
    inner_means = reference_exponential_mean(prices, 5)
    nested_series = rolling_mean(exponential_mean(exponential_mean("close", 5), 3), 7)
    expected = reference_rolling(
        reference_exponential_mean(inner_means, 3), 7, statistics.fmean
    )
    assert evaluate_series(
        create_bars_df(awkward_spark, prices), nested_series
    ) == approx_list(expected)


@pytest.mark.parametrize("cut", [1, 20, 50])
def test_incremental_run_matches_full_recompute(awkward_spark, cut):
    rng = random.Random(cut)
    close = [rng.uniform(9, 11) for _ in range(70)]
    bars = create_bars_df(
        awkward_spark, close, high=[price + rng.random() for price in close]
    )
    columns = {
        "adx": indicators.average_directional_index(),
        "obv": indicators.on_balance_volume(),
        "signal": indicators.crossover_signal(),
    }
    state = IncrementalState(columns.values())
    is_old = bars.date_time.cast("string") < str(START + 10 * cut * MINUTE)
    first_run_df = select_series(
        bars.where(is_old), state.columns() | columns
    ).checkpoint()
    second_run_df = select_series(
        bars.where(~is_old), state.columns() | columns, state.tail(first_run_df)
    )
    combined_df = first_run_df.unionByName(second_run_df).select(
        "symbol", "date_time", *columns
    )
    assert_tables_equal(combined_df, select_series(bars, columns))


@pytest.mark.parametrize(
    "count", [2, 101], ids=["trimmed per task", "numbered in chunks"]
)
def test_latest_boundary_bars_are_ranked_newest_first(awkward_spark, count):
    latest_df = get_boundary_bars(
        create_bars_df(awkward_spark, range(1, 121)), count, newest=True
    )
    assert collect_ordered_column(latest_df, "place") == list(range(count, 0, -1))
    assert collect_ordered_column(latest_df, "close")[-1] == 120


def test_duplicate_bars_raise_instead_of_shifting_windows(spark):
    bars = create_bars_df(spark, [1, 2, 3])
    with pytest.raises(
        SparkRuntimeException, match="repeats one: A 2024-03-09 22:00:00"
    ):
        evaluate_series(bars.union(bars.limit(1)), lag("close"))


def test_exponential_mean_rejects_nulls(spark):
    with pytest.raises(SparkRuntimeException, match="missing value"):
        evaluate_series(
            create_bars_df(spark, [1, None, 3]), exponential_mean("close", 3)
        )


@pytest.mark.parametrize(
    "build",
    [
        lambda: lag("x", -1),
        lambda: lead("x", 0),
        lambda: rolling_sum("x", 0),
        lambda: rolling_std("x", 1),
        lambda: exponential_mean("x", 1),
        lambda: seeded_mean("x", 1),
        lambda: IncrementalState([lead("x")]),
    ],
)
def test_invalid_arguments_raise_value_error(build):
    with pytest.raises(ValueError):
        build()


@pytest.mark.parametrize("spike", [1e250, 1e308])
def test_means_stay_finite_with_extreme_outlier(spark, spike):
    values = [100.0 + t % 7 for t in range(2500)]
    values[1200] = spike
    bars = create_local_df(
        spark,
        [("A", START + t * MINUTE / 60, value) for t, value in enumerate(values)],
        VALUES_SCHEMA,
    )
    columns = {
        "mean": exponential_mean("x", 9),
        "macd": macd_lines("x").divergence,
        "seeded": seeded_mean("x", 15),
    }
    means = select_series(bars, columns).toPandas().sort_values("date_time")
    assert means[list(columns)][15:].abs().lt(float("inf")).all(axis=None)
    assert list(means["mean"]) == approx_list(
        reference_exponential_mean(values, 9), 1e-9
    )


def test_long_windows_span_multiple_chunks_and_history(awkward_spark):
    values = [float(t * t % 101) for t in range(700)]
    rows = [
        ("A", START + (t + t * t // 90) * MINUTE, value)
        for t, value in enumerate(values)
    ]
    bars = create_local_df(awkward_spark, rows, VALUES_SCHEMA)
    result = select_series(
        bars, {"sum": rolling_sum("x", 150), "later": lead("x", 200)}
    )
    assert collect_ordered_column(result, "sum") == reference_rolling(values, 150, sum)
    assert collect_ordered_column(result, "later") == values[200:] + [None] * 200

    lagged = lag("x", 150)
    is_old = f"date_time < TIMESTAMP_NTZ '{START + 2000 * MINUTE}'"
    state = IncrementalState([lagged])
    history_df = state.tail(select_series(bars.where(is_old), state.columns()))
    resumed = collect_ordered_column(
        select_series(bars.where(f"NOT {is_old}"), {"earlier": lagged}, history_df),
        "earlier",
    )
    assert len(resumed) > 200 and resumed == values[-len(resumed) - 150 : -150]
