"""Profile bar histories: coverage, gaps, return distributions and chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.indicators import price_change
from wickline.functions.numeric import finite_or_null, is_positive, quoted
from wickline.functions.recurrences import running_max
from wickline.functions.series import ROW_IDX, formula, lag
from wickline.functions.times import MINUTES_PER_DAY, whole_minutes_between
from wickline.operators.bars import IS_TRADED, nullify_non_finite
from wickline.operators.features import (
    ALL_FEATURES,
    DEFAULT_CATALOG,
    FeatureCatalog,
    compute_features,
)
from wickline.operators.lookup import join_lookup
from wickline.operators.series import get_boundary_bars, with_series
from wickline.schemas import BAR_KEY, OHLCV_COLUMNS, PRICE_COLUMNS
from wickline.workspace import materialize

_COLOR_EXPR = "IF(open > close, 'red', 'green') AS color"
DEFAULT_PER_MILLES = (1, 10, 50, 250, 500, 750, 950, 990, 999)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``return_bps``, the change from the previous close in basis points."""
    return with_series(
        bars, {"return_bps": formula(finite_or_null("{0}"), price_change(1))}
    )


def summarize_history(returns: DataFrame) -> DataFrame:
    """Summarize each symbol's history length, price range and return statistics."""
    return returns.groupBy("symbol").agg(
        F.expr("count(DISTINCT date(date_time)) AS n_days"),
        F.expr("count(*) AS n_bars"),
        F.expr("min(date_time) AS first_time"),
        F.expr("max(date_time) AS last_time"),
        F.expr("min_by(open, date_time) AS first_open"),
        F.expr("max_by(close, date_time) AS last_close"),
        F.expr("max(high) AS highest"),
        F.expr("min(low) AS lowest"),
        F.expr("min(return_bps) AS min_bps"),
        F.expr("max(return_bps) AS max_bps"),
        F.expr("avg(return_bps) AS mean_bps"),
        F.expr("stddev_samp(return_bps) AS std_bps"),
    )


def return_histogram(returns: DataFrame, bins: int = 200) -> DataFrame:
    """Count each symbol's returns in equal-width bins between its minimum and maximum, including empty bins.

    The last bin includes its upper edge. If all returns are equal, the range is widened by half
    a basis point on either side.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, got {bins}")
    values = materialize(returns.select("symbol", "return_bps").dropna())
    bounds = values.groupBy("symbol").agg(
        F.expr("min(return_bps) AS lo"), F.expr("max(return_bps) AS hi")
    )
    bin_idx = f"least(int(coalesce(try_divide(return_bps - lo, hi - lo), 0.5) * {bins}), {bins - 1})"
    counts = (
        join_lookup(values, bounds, ["symbol"])
        .groupBy("symbol", "lo", "hi", F.expr(f"{bin_idx} AS bin"))
        .count()
    )
    all_bins = (
        counts.groupBy("symbol", "lo", "hi")
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
        .selectExpr(
            "symbol",
            "counts",
            "IF(lo = hi, lo - 0.5, lo) AS start",
            "IF(lo = hi, 1, hi - lo) AS extent",
            f"explode(sequence(0, {bins - 1})) AS bin",
        )
    )
    return all_bins.selectExpr(
        "symbol",
        "bin",
        f"start + bin * extent / {bins} AS lower_bps",
        f"start + (bin + 1) * extent / {bins} AS upper_bps",
        "coalesce(try_element_at(counts, bin), 0) AS n_returns",
    )


def estimate_return_quantiles(
    returns: DataFrame,
    per_milles: Sequence[int] = DEFAULT_PER_MILLES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each symbol's return quantiles with a mergeable sketch. Rank error is at most ``1 / accuracy``."""
    probabilities = ", ".join(f"{per_mille}D / 1000" for per_mille in per_milles)
    quantiles = returns.groupBy("symbol").agg(
        F.expr("count(return_bps) AS n_returns"),
        F.expr(
            f"percentile_approx(return_bps, array({probabilities}), {accuracy}) AS estimates"
        ),
    )
    return quantiles.selectExpr(
        "*", "posexplode(estimates) AS (place, return_bps)"
    ).selectExpr(
        "symbol",
        f"array({', '.join(map(str, per_milles))})[place] AS per_mille",
        "n_returns",
        "return_bps",
    )


def summarize_daily_coverage(bars: DataFrame) -> DataFrame:
    """Return total and traded bar counts, first and last timestamps, and a full-day flag per symbol and day."""
    return bars.groupBy("symbol", F.expr("date(date_time) AS bar_date")).agg(
        F.expr("count(*) AS n_bars"),
        F.expr(f"count_if({is_positive('volume')}) AS n_traded"),
        F.expr("min(date_time) AS first_time"),
        F.expr("max(date_time) AS last_time"),
        F.expr(f"count(*) = {MINUTES_PER_DAY} AS is_full_day"),
    )


def find_time_gaps(bars: DataFrame) -> DataFrame:
    """Find the gaps between consecutive traded bars. ``n_dropped`` counts the untraded bars in each gap."""
    last_traded = {
        "last_before": running_max(
            formula("IF({}, {}, NULL)", "traded", "date_time"), "TIMESTAMP_NTZ"
        ),
        "last_idx": running_max(
            formula("IF({}, {}, NULL)", "traded", ROW_IDX), "BIGINT"
        ),
    }
    lagged = with_series(
        bars.selectExpr(*BAR_KEY, f"{IS_TRADED} AS traded"),
        {
            "row_idx": ROW_IDX,
            **{name: lag(series) for name, series in last_traded.items()},
        },
    )
    return lagged.filter(
        "traded AND date_time - last_before > INTERVAL '1' MINUTE"
    ).selectExpr(
        "symbol",
        "last_before",
        "date_time AS first_after",
        f"{whole_minutes_between('last_before', 'date_time')} - 1 AS missing_minutes",
        "row_idx - last_idx - 1 AS n_dropped",
    )


def head_and_tail(bars: DataFrame, count: int = 5) -> DataFrame:
    """Return each symbol's first and last ``count`` bars. ``place`` is the 1-based rank from the end in ``side``."""
    head = get_boundary_bars(bars, count).selectExpr("*", "'head' AS side")
    tail = get_boundary_bars(bars, count, newest=True).selectExpr("*", "'tail' AS side")
    combined = head.unionByName(tail).selectExpr(
        "symbol", "side", "int(place) AS place", "date_time", *OHLCV_COLUMNS
    )
    return nullify_non_finite(combined)


def build_candles(bars: DataFrame, capitalised: bool = False) -> DataFrame:
    """Build candlestick data by adding a date and color to priced bars. A bar that closes at its open is green.

    ``capitalised`` produces the column names ``Open`` to ``Volume`` that candlestick charting tools expect.
    """
    candles = bars.selectExpr(
        *BAR_KEY,
        "date(date_time) AS bar_date",
        *PRICE_COLUMNS,
        f"{finite_or_null('volume')} AS volume",
        _COLOR_EXPR,
    )
    return (
        candles.toDF(*(name.capitalize() for name in candles.columns))
        if capitalised
        else candles
    )


def build_feature_preview(
    bars: DataFrame,
    plot_features: Sequence[str],
    count: int = 500,
    required_features: Sequence[str] = ALL_FEATURES,
    catalog: FeatureCatalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Build chart data for one or two features over each symbol's first bars that have all ``required_features``."""
    plot_features = list(dict.fromkeys(plot_features))
    if len(plot_features) not in (1, 2):
        raise ValueError(
            f"a preview shows one or two features, got {len(plot_features)}"
        )
    feature_df = compute_features(
        bars, [*plot_features, *required_features], complete_only=True, catalog=catalog
    )
    chart_df = feature_df.selectExpr(
        *BAR_KEY, "close", "volume", _COLOR_EXPR, *map(quoted, plot_features)
    )
    first_bars = get_boundary_bars(chart_df, count)
    return first_bars.selectExpr(
        *BAR_KEY,
        "place - 1 AS row_idx",
        "close",
        "volume",
        "color",
        *map(quoted, plot_features),
    )
