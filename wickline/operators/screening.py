"""Detect redundant features by their absolute pairwise correlation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.numeric import quoted
from wickline.operators.features import drop_incomplete_rows
from wickline.operators.moments import moments
from wickline.sources.tables import collect_bounded, create_local_df

_TIE_TOLERANCE = 1e-9
_MAX_FEATURES = 1000
_SELECTION_SCHEMA = "feature STRING, kept BOOLEAN, dropped_in_round INT, partner STRING, abs_corr DOUBLE"


def compute_correlation_matrix(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``abs_corr`` per group for every ordered feature pair, using only rows with no missing features.

    The correlation is null if either feature is constant. Without ``keys``, all pairs are returned
    even if there are no complete rows.
    """
    features = list(dict.fromkeys(features))
    n_features = len(features)
    moments_df = moments(
        drop_incomplete_rows(df, features),
        f"array({', '.join(map(quoted, features))})",
        keys,
    )
    if not keys:
        moments_df = moments_df.selectExpr(
            "coalesce(first(n), 0) AS n", "first(scatter) AS scatter"
        )
    cells_df = moments_df.selectExpr(
        "*", f"explode(sequence(0, {n_features * n_features - 1})) AS cell"
    ).selectExpr("*", f"int(cell DIV {n_features}) AS a", f"cell % {n_features} AS b")
    denominator = (
        f"sqrt(scatter[a * {n_features + 1}]) * sqrt(scatter[b * {n_features + 1}])"
    )
    feature_names = F.lit(features)
    return cells_df.select(
        *keys,
        F.get(feature_names, "a").alias("feature_a"),
        F.get(feature_names, "b").alias("feature_b"),
        F.expr("n AS n_rows"),
        F.expr(
            f"IF({denominator} > 0, least(try_divide(abs(scatter[cell]), {denominator}), 1), NULL) AS abs_corr"
        ),
    )


def flag_redundant_features(
    corr_df: DataFrame, features: Sequence[str], threshold: float = 0.8
) -> DataFrame:
    """Return each feature's highest correlation with any listed before it, flagged if it reaches ``threshold``."""
    feature_order = F.lit(list(features))
    indexed_df = corr_df.withColumns(
        {
            side: F.array_position(feature_order, F.col(f"feature_{side}"))
            for side in "ab"
        }
    )
    candidates_df = indexed_df.filter("a > 0 AND b > 0").selectExpr(
        "*", "IF(b < a, abs_corr, NULL) AS candidate"
    )
    max_corr_df = candidates_df.selectExpr(
        "*", "max(candidate) OVER (PARTITION BY feature_a) AS strongest"
    )
    return max_corr_df.groupBy(F.expr("feature_a AS feature")).agg(
        F.expr("max(candidate) AS max_abs_corr"),
        F.expr(
            f"min_by(feature_b, IF(candidate >= strongest - {_TIE_TOLERANCE}, b, NULL)) AS closest_feature"
        ),
        F.expr(f"coalesce(max(candidate) >= {threshold}, false) AS is_redundant"),
    )


def select_least_correlated(corr_df: DataFrame, keep: int) -> DataFrame:
    """Greedily drop one feature of the most correlated pair until ``keep`` features remain.

    Each round drops the one with the higher total correlation with the remaining features. Null
    correlations count as 1, and ties are broken by name. The matrix has one row per feature pair
    regardless of the number of bars, so the selection runs on the driver.
    """
    if keep < 1:
        raise ValueError(f"at least one feature must be kept, got {keep}")
    cells = collect_bounded(corr_df, _MAX_FEATURES**2, "pairs of features")
    abs_corr = {
        (cell.feature_a, cell.feature_b): (
            1.0 if cell.abs_corr is None else cell.abs_corr
        )
        for cell in cells
    }
    remaining = sorted({cell.feature_a for cell in cells})
    dropped_rows = []
    while len(remaining) > keep:
        pairs = list(combinations(remaining, 2))
        max_corr = max(abs_corr[pair] for pair in pairs)
        pair = next(
            pair for pair in pairs if abs_corr[pair] >= max_corr - _TIE_TOLERANCE
        )
        corr_sum_a, corr_sum_b = (
            sum(abs_corr[name, other] for other in remaining if other != name)
            for name in pair
        )
        to_drop, partner = (
            pair if corr_sum_a > corr_sum_b + _TIE_TOLERANCE else reversed(pair)
        )
        remaining.remove(to_drop)
        dropped_rows.append(
            (to_drop, False, len(dropped_rows) + 1, partner, abs_corr[pair])
        )
    selected_rows = [(name, True, None, None, None) for name in remaining]
    return create_local_df(
        corr_df.sparkSession, selected_rows + dropped_rows, _SELECTION_SCHEMA
    )
