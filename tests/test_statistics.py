"""Check approximate statistics against their error bounds and iterative algorithms against reference loops."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from tests import by_hand
from tests.odd_rows import START
from wickline.operators.datasets import split_at_shared_cutoff
from wickline.operators.ranking import with_group_row_index
from wickline.operators.screening import (
    compute_correlation_matrix,
    flag_redundant_features,
    select_least_correlated,
)
from wickline.queries import evaluation, exploration, features
from wickline.queries.evaluation_sql import PREDICTION_PAIRS
from wickline.queries.exploration_sql import RETURNS
from wickline.queries.features_sql import CORRELATION_MATRIX, STANDARD_SCORES
from wickline.queries.series_sql import FORWARD_RETURNS
from wickline.sources.tables import create_local_df


def test_return_quantiles_are_within_rank_error(tables):
    returns = by_hand.query_to_pandas(
        f"SELECT symbol, bps FROM ({RETURNS}) WHERE bps IS NOT NULL", tables[1]
    )
    sorted_returns = {
        symbol: np.sort(group.bps) for symbol, group in returns.groupby("symbol")
    }
    estimates = exploration.approx_return_quantiles(*tables).collect()
    assert len(estimates) == 9 * len(sorted_returns)
    for row in estimates:
        values = sorted_returns[row.symbol]
        quantile = row.per_mille / 1000
        min_rank = max(math.floor((quantile - 5e-4) * len(values)), 1)
        max_rank = min(math.ceil((quantile + 5e-4) * len(values)) + 1, len(values))
        assert row.n_returns == len(values)
        assert values[min_rank - 1] <= row.return_bps <= values[max_rank - 1]


def test_quantile_bins_have_edges_within_rank_error_and_exact_aggregates(tables):
    groups = (
        by_hand.query_to_pandas(PREDICTION_PAIRS, tables[1])
        .dropna()
        .groupby(["experiment", "split"])
    )
    result = evaluation.approx_prediction_bins(*tables).toPandas().sort_values("bin")
    assert len(result) == 20 * groups.ngroups
    for key, bins in result.groupby(["experiment", "split"]):
        pairs = groups.get_group(key)
        lower_edge = -math.inf
        for row in bins.itertuples():
            bin_pairs = pairs[
                (pairs.label > lower_edge) & (pairs.label <= row.upper_actual)
            ]
            assert row.upper_actual >= lower_edge and row.upper_actual in set(
                pairs.label
            )
            assert (pairs.label <= row.upper_actual).sum() >= (
                row.bin / 20 - 0.001
            ) * len(pairs) - 1
            assert (pairs.label < row.upper_actual).sum() <= (
                row.bin / 20 + 0.001
            ) * len(pairs) + 1
            assert [
                row.n_total,
                row.n_rows,
                row.mean_actual,
                row.mean_prediction,
            ] == pytest.approx(
                [
                    len(pairs),
                    len(bin_pairs),
                    bin_pairs.label.mean(),
                    bin_pairs.prediction.mean(),
                ],
                nan_ok=True,
            )
            lower_edge = row.upper_actual
        assert lower_edge == pairs.label.max()


def test_volume_regimes_match_reference_kmeans(tables):
    points = by_hand.query_to_pandas(
        f'SELECT "60m_z_volume" AS x, "1m_fwd_chg" AS y FROM ({STANDARD_SCORES}) '
        f"JOIN ({FORWARD_RETURNS}) USING (symbol, date_time)",
        tables[1],
    ).dropna()
    centers = np.array([-1.0, 0, 1, 3])
    for _ in range(20):
        assignments = np.abs(points.x.to_numpy()[:, None] - centers).argmin(axis=1)
        clusters = [points[assignments == regime] for regime in range(4)]
        centers = np.array(
            [
                cluster.x.mean() if len(cluster) else center
                for cluster, center in zip(clusters, centers)
            ]
        )
    assert [
        list(row)
        for row in exploration.volume_regime_clusters(*tables)
        .orderBy("regime")
        .collect()
    ] == [
        (
            pytest.approx(
                [
                    regime,
                    centers[regime],
                    len(cluster),
                    cluster.y.mean(),
                    cluster.y.abs().mean(),
                ],
                abs=1e-8,
            )
            if len(cluster)
            else [regime, pytest.approx(centers[regime]), 0, None, None]
        )
        for regime, cluster in enumerate(clusters)
    ]


def test_most_correlated_features_are_dropped_first(tables):
    pairs = by_hand.query_to_pandas(CORRELATION_MATRIX, tables[1])
    matrix = pairs.pivot(index="feature_a", columns="feature_b", values="abs_corr")
    matrix = matrix.mask(np.eye(len(matrix), dtype=bool))
    result = features.pick_least_correlated_features(*tables).collect()
    for row in sorted(
        (row for row in result if not row.kept), key=lambda row: row.dropped_in_round
    ):
        assert (
            row.abs_corr
            == pytest.approx(matrix.max(axis=None))
            == matrix.loc[row.feature, row.partner]
        )
        assert matrix[row.feature].sum() >= matrix[row.partner].sum()
        matrix = matrix.drop(index=row.feature, columns=row.feature)
    assert (
        sorted(row.feature for row in result if row.kept) == list(matrix.index)
        and len(matrix) == 13
    )


def test_screening_breaks_ties_by_name_and_handles_constant_column(spark):
    df = spark.range(50, numPartitions=7).selectExpr(
        "1e9 + id AS a", "-id AS b", "0.1D AS c", "id % 2 AS d"
    )
    matrix = compute_correlation_matrix(df, df.columns).checkpoint()
    flags = {
        row.feature: (row.closest_feature, row.is_redundant)
        for row in flag_redundant_features(matrix, "abcd").collect()
    }
    assert flags == {
        "a": (None, False),
        "b": ("a", True),
        "c": (None, False),
        "d": ("a", False),
    }
    selection = {
        row.feature: (row.dropped_in_round, row.partner)
        for row in select_least_correlated(matrix, 2).collect()
    }
    assert selection == {
        "a": (None, None),
        "b": (1, "a"),
        "c": (2, "a"),
        "d": (None, None),
    }


def test_row_index_is_contiguous_across_partitions_of_skewed_group(awkward_spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["huge"] * 8 + ["small", None]), max(0, rng.randint(-300, 99)), n)
        for n in range(900)
    ]
    indexed_df = with_group_row_index(
        create_local_df(awkward_spark, rows, "key STRING, value INT, n INT"),
        ["key"],
        ["value", "n"],
    )
    groups = {
        key: sorted(row[1:] for row in rows if row[0] == key)
        for key in ("huge", "small", None)
    }
    assert {tuple(row) for row in indexed_df.collect()} == {
        (key, *member, index, len(members))
        for key, members in groups.items()
        for index, member in enumerate(members)
    }


def test_shared_cutoff_has_microsecond_precision(spark):
    timestamps = [START + timedelta(microseconds=70_001 * i) for i in range(101)]
    bars_df = create_local_df(
        spark,
        [("A", ts) for ts in timestamps],
        "symbol STRING, date_time TIMESTAMP_NTZ",
    )
    rows = split_at_shared_cutoff(bars_df, horizon=1).orderBy("date_time").collect()
    assert {row.cutoff_time for row in rows} == {timestamps[60]}
    assert [row.split for row in rows] == ["train"] * 59 + ["purged"] + ["test"] * 40
