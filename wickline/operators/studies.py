"""Analyse how the next price change relates to hour of day, traded volume and other symbols' returns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.indicators import forward_change, price_change, z_score
from wickline.functions.numeric import double, is_finite
from wickline.operators.lookup import join_lookup
from wickline.operators.ranking import with_group_row_index
from wickline.operators.series import select_series
from wickline.schemas import BAR_KEY
from wickline.sources.tables import create_local_df
from wickline.workspace import materialize

_REGIME_SCHEMA = "regime INT, center DOUBLE, n_bars BIGINT, mean_fwd_chg DOUBLE, mean_abs_fwd_chg DOUBLE"
# Returns beyond this many basis points are summed separately to avoid floating-point precision loss in the rest.
_EXTREME_RETURN_THRESHOLD = 1_000_000


def _select_volume_and_forward_change(bars: DataFrame) -> DataFrame:
    return select_series(
        bars, {"volume": "volume", "fwd_chg": forward_change(1)}
    ).filter("fwd_chg IS NOT NULL")


def compute_hourly_profile(bars: DataFrame) -> DataFrame:
    """Compute mean volume and the next change's mean, standard deviation and up share per symbol and UTC hour."""
    return (
        _select_volume_and_forward_change(bars)
        .groupBy("symbol", F.expr("hour(date_time) AS hour_of_day"))
        .agg(
            F.expr("count(*) AS n_bars"),
            F.expr("avg(volume) AS mean_volume"),
            F.expr("avg(fwd_chg) AS mean_fwd_chg"),
            F.expr("stddev_samp(fwd_chg) AS std_fwd_chg"),
            F.expr("count_if(fwd_chg > 0) / count(*) AS up_share"),
        )
    )


def compute_volume_deciles(bars: DataFrame) -> DataFrame:
    """Aggregate the next price change by exact volume decile within each symbol. Equal volumes share a decile."""
    ranked_df = with_group_row_index(
        _select_volume_and_forward_change(bars), ["symbol"], ["volume", "date_time"]
    )
    per_volume_df = ranked_df.groupBy("symbol", "volume").agg(
        F.expr("int(min(10 * row_idx DIV group_size)) AS decile"),
        F.expr("count(*) AS size"),
        F.expr("sum(fwd_chg) AS total"),
        F.expr("sum(abs(fwd_chg)) AS total_abs"),
    )
    return per_volume_df.groupBy("symbol", "decile").agg(
        F.expr("sum(size) AS n_bars"),
        F.expr("min(volume) AS min_volume"),
        F.expr("max(volume) AS max_volume"),
        F.expr("sum(total) / sum(size) AS mean_fwd_chg"),
        F.expr("sum(total_abs) / sum(size) AS mean_abs_fwd_chg"),
    )


def cluster_volume_regimes(
    bars: DataFrame,
    centers: Sequence[float] = (-1, 0, 1, 3),
    max_iterations: int = 20,
    window_size: int = 60,
) -> DataFrame:
    """Cluster all bars by volume z-score and summarise the next price change per cluster.

    Implements Lloyd's k-means because MLlib's does not accept initial centres. Each iteration is
    one aggregation with a row per cluster. Ties go to the lower cluster, and an empty cluster keeps its centre.
    """
    if max_iterations < 1 or len(set(centers)) < max(len(centers), 2):
        raise ValueError(
            "clustering needs at least one iteration and at least two centres, all different"
        )
    scores_df = select_series(
        bars, {"score": z_score("volume", window_size), "fwd_chg": forward_change(1)}
    )
    points_df = materialize(
        scores_df.select("score", "fwd_chg").filter(is_finite("score", "fwd_chg"))
    ).persist()
    centers = sorted(map(float, centers))
    try:
        for _ in range(max_iterations):
            clusters = _assign_to_nearest_center(points_df, centers)
            new_centers = [center for _, center, *_ in clusters]
            if new_centers == centers:
                break
            centers = new_centers
    finally:
        points_df.unpersist()
    return create_local_df(bars.sparkSession, clusters, _REGIME_SCHEMA)


def _assign_to_nearest_center(
    points_df: DataFrame, centers: list[float]
) -> list[tuple]:
    # An array literal is not inlined into the generated code, so all iterations can reuse the compiled code.
    midpoints = ", ".join(
        double((lower + upper) / 2) for lower, upper in pairwise(centers)
    )
    cluster_id_sql = f"size(filter(array({midpoints}), midpoint -> score > midpoint))"
    agg_exprs = ["avg(score)", "count(*)", "avg(fwd_chg)", "avg(abs(fwd_chg))"]
    cluster_stats = {
        row[0]: tuple(row)
        for row in points_df.groupBy(F.expr(cluster_id_sql))
        .agg(*map(F.expr, agg_exprs))
        .collect()
    }
    return [
        cluster_stats.get(regime, (regime, center, 0, None, None))
        for regime, center in enumerate(centers)
    ]


def compute_peer_returns(bars: DataFrame) -> DataFrame:
    """Return each bar's price change with the count and mean of all other symbols' changes in the same minute.

    The leave-one-out mean subtracts the bar's own return from the per-minute total, which avoids a self-join.
    """
    returns_df = materialize(select_series(bars, {"own": price_change(1)}))
    regular_return = f"IF(abs(own) <= {_EXTREME_RETURN_THRESHOLD}, own, 0)"
    extreme_return = f"IF(abs(own) > {_EXTREME_RETURN_THRESHOLD}, own, 0)"
    minute_totals_df = returns_df.groupBy("date_time").agg(
        F.expr("count(own) AS n_returns"),
        F.expr(f"sum({regular_return}) AS tame"),
        F.expr(f"sum({extreme_return}) AS wild"),
    )
    n_peers = "n_returns - int(own IS NOT NULL)"
    return join_lookup(returns_df, minute_totals_df, ["date_time"]).selectExpr(
        *BAR_KEY,
        "own AS `1m_price_chg`",
        f"{n_peers} AS n_peers",
        f"try_divide((tame - {regular_return}) + (wild - {extreme_return}), {n_peers}) AS peer_price_chg",
    )
