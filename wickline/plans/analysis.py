"""Analysis jobs that precede model training: exploration, baseline, feature generation and screening.

Each job takes the bar archive, with or without ``loaded_at``, and cleans it before use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline.operators import exploration
from wickline.operators.bars import get_latest_bars, get_priced_bars, get_traded_bars
from wickline.operators.features import (
    ALL_FEATURES,
    DEFAULT_CATALOG,
    FeatureCatalog,
    compute_features,
)
from wickline.operators.screening import compute_correlation_matrix
from wickline.operators.signals import (
    DEFAULT_HORIZONS,
    DEFAULT_SPANS,
    Spans,
    compute_crossover_metrics,
)
from wickline.sources.tables import write_table
from wickline.workspace import materialize, materialize_preserving_partitioning


def explore_history(archive: DataFrame, output: str) -> DataFrame:
    """Summarise each symbol's history and write the ``head_and_tail``, ``candles`` and ``return_histogram`` tables."""
    bars = materialize(get_latest_bars(archive))
    returns_df = materialize(exploration.with_returns(get_priced_bars(bars)))
    write_table(exploration.head_and_tail(bars), f"{output}/head_and_tail")
    write_table(exploration.build_candles(returns_df), f"{output}/candles")
    write_table(exploration.return_histogram(returns_df), f"{output}/return_histogram")
    return exploration.summarize_history(returns_df)


def run_benchmark(
    archive: DataFrame,
    output: str,
    spans: Spans = DEFAULT_SPANS,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Evaluate the crossover rule per symbol and horizon, and write the metrics to ``output/benchmark``.

    The rule runs on all priced bars, including those without trades.
    """
    metrics_df = compute_crossover_metrics(
        get_priced_bars(archive), [spans], horizons
    ).drop(*Spans._fields)
    return write_table(metrics_df, f"{output}/benchmark")


def build_features(
    archive: DataFrame,
    output: str,
    features: Sequence[str] = ALL_FEATURES,
    catalog: FeatureCatalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Compute features for every traded bar and write them to ``output/features``, overwriting any existing table."""
    return write_table(
        compute_features(get_traded_bars(archive), features, catalog=catalog),
        f"{output}/features",
    )


def build_feature_table(
    archive: DataFrame,
    features: Sequence[str],
    catalog: FeatureCatalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Checkpoint the close and features of every traded bar, preserving the chunk partitioning for labelling."""
    features_df = compute_features(
        get_traded_bars(archive), features, keep=["close", "_chunk"], catalog=catalog
    )
    return materialize_preserving_partitioning(features_df)


def correlate_features(
    archive: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    per_symbol: bool = False,
    catalog: FeatureCatalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Compute features from the archive and return their absolute pairwise correlations, overall or per symbol."""
    features_df = compute_features(
        get_traded_bars(archive), features, keep=[], catalog=catalog
    )
    return compute_correlation_matrix(
        features_df, features, ["symbol"] if per_symbol else []
    )
