"""Follow-up studies that extend the single global model: multi-horizon, per-regime and per-symbol models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.indicators import crossover_signal
from wickline.functions.numeric import double, finite_or_null
from wickline.models.linear import LinearFit, fit_per_symbol, score_per_symbol
from wickline.models.network import DenseNetwork
from wickline.models.scoring import load_model
from wickline.operators.bars import get_priced_bars
from wickline.operators.datasets import build_labeled_vectors
from wickline.operators.evaluation import regression_metrics, train_test_metrics
from wickline.operators.features import CORE_FEATURES
from wickline.operators.moments import Moments, moments
from wickline.operators.series import select_series
from wickline.operators.sizing import repartition_if_large, estimate_row_count
from wickline.operators.studies import compute_peer_returns
from wickline.plans.analysis import build_feature_table
from wickline.plans.ingest import load_bar_folder
from wickline.plans.training import fit_and_save
from wickline.schemas import BAR_KEY
from wickline.sources.summaries import write_summary, write_symbol_summaries
from wickline.sources.tables import write_table
from wickline.workspace import materialize

STUDY_HORIZONS = (1, 5, 10)
MIN_TRAIN_ROWS = 100


def predict_horizons(
    archive: DataFrame,
    output: str,
    network: DenseNetwork,
    features: Sequence[str] = CORE_FEATURES,
    horizons: Sequence[int] = STUDY_HORIZONS,
) -> DataFrame:
    """Train a network with one output per horizon and return the saved model's predictions per bar and horizon.

    Writes ``model``, ``predictions`` and ``metrics``. The result is empty if there are no training rows.
    """
    horizons = list(dict.fromkeys(horizons))
    dataset = materialize(
        build_labeled_vectors(
            build_feature_table(archive, features), features, horizons
        )
    )
    if fit_and_save(dataset, network, f"{output}/model"):
        dataset = load_model(archive.sparkSession, f"{output}/model").transform(dataset)
        prediction_array = (
            F.col("prediction") if len(horizons) > 1 else F.array("prediction")
        )
    else:
        dataset = dataset.limit(0)
        prediction_array = F.col("label")
    by_horizon = dataset.select(
        *BAR_KEY,
        "split",
        F.inline(F.arrays_zip(F.lit(horizons), "label", prediction_array)),
    )
    by_horizon = by_horizon.toDF(*BAR_KEY, "split", "horizon", "label", "prediction")
    output_rows = by_horizon.select(*BAR_KEY, "horizon", "split", "label", "prediction")
    predictions = write_table(output_rows, f"{output}/predictions")
    write_table(train_test_metrics(predictions, ["horizon"]), f"{output}/metrics")
    return predictions


def evaluate_model_variants(
    archive: DataFrame,
    output: str,
    day_hours: Sequence[int] = (6, 17),
    volume_z_threshold: float = 1.0,
) -> DataFrame:
    """Evaluate four least-squares model variants for predicting the next price change, per split.

    ``base`` is a single global model. ``session`` fits separate models inside and outside the inclusive
    UTC range ``day_hours``, and ``volume`` does so by whether ``60m_z_volume`` exceeds ``volume_z_threshold``.
    A regime with fewer than ``MIN_TRAIN_ROWS`` training rows falls back to the base model. ``peers`` adds the
    mean price change of the other symbols as a feature. All models are fitted in one pass over the training rows.
    Writes ``models`` and ``summary.json``. The result is empty if there are no training rows.
    """
    first_hour, last_hour = day_hours
    feature_table = build_feature_table(archive, CORE_FEATURES)
    labeled = repartition_if_large(
        build_labeled_vectors(feature_table, CORE_FEATURES),
        BAR_KEY,
        estimate_row_count(archive) or feature_table.count(),
    )
    dataset = labeled.join(
        compute_peer_returns(feature_table).hint("shuffle_hash"), BAR_KEY
    ).selectExpr(
        "split",
        "label",
        f"array_append(inputs, coalesce({finite_or_null('peer_price_chg')}, 0)) AS inputs",
        f"hour(date_time) BETWEEN {first_hour} AND {last_hour} AS is_day",
        f"inputs[{CORE_FEATURES.index('60m_z_volume')}] > {double(volume_z_threshold)} AS is_busy",
    )
    dataset = materialize(dataset)
    moment_rows = moments(
        dataset.filter("split = 'train'"),
        "array_prepend(inputs, label)",
        ["is_day", "is_busy"],
    ).collect()
    models = (
        _fit_regime_models(
            {(row.is_day, row.is_busy): Moments.from_record(row) for row in moment_rows}
        )
        if moment_rows
        else {}
    )
    for name, model in models.items():
        model.save(archive.sparkSession, f"{output}/models/{name}")

    def prediction_sql(name: str) -> str:
        return models[name].prediction() if models else "double(NULL)"

    variants_expr = (
        f"stack(4, 'base', {prediction_sql('base')}, 'session', IF(is_day, {prediction_sql('day')}, {prediction_sql('night')}), "
        f"'volume', IF(is_busy, {prediction_sql('busy')}, {prediction_sql('quiet')}), 'peers', {prediction_sql('peers')}) AS (idea, prediction)"
    )
    pairs = (dataset if models else dataset.limit(0)).selectExpr(
        "split", "label", variants_expr
    )
    # Persist the metrics so that the summary, which runs the same aggregation, reuses the cached result.
    metrics = regression_metrics(pairs, ["idea", "split"]).persist()
    try:
        summary = train_test_metrics(pairs, ["idea"]).withColumnRenamed(
            "idea", "experiment"
        )
        write_summary(summary, f"{output}/summary.json")
        return materialize(metrics.drop("n_complete"))
    finally:
        metrics.unpersist()


def _fit_regime_models(
    moments_by_regime: dict[tuple[bool, bool], Moments],
) -> dict[str, LinearFit]:
    """Fit all models from moments keyed by ``(is_day, is_busy)``. The peer feature must be the last dimension."""

    def fit_without_peers(partial_moments: Iterable[Moments]) -> LinearFit:
        merged = reduce(Moments.merge, partial_moments)
        return LinearFit(Moments(merged.n, merged.mean[:-1], merged.scatter[:-1, :-1]))

    models = {
        "base": fit_without_peers(moments_by_regime.values()),
        "peers": LinearFit(reduce(Moments.merge, moments_by_regime.values())),
    }
    for name, key_index, key_value in [
        ("day", 0, True),
        ("night", 0, False),
        ("busy", 1, True),
        ("quiet", 1, False),
    ]:
        partial_moments = [
            stats
            for key, stats in moments_by_regime.items()
            if key[key_index] == key_value
        ]
        models[name] = (
            fit_without_peers(partial_moments)
            if sum(stats.n for stats in partial_moments) >= MIN_TRAIN_ROWS
            else models["base"]
        )
    return models


def run_folder_study(
    spark: SparkSession,
    folder: str,
    output: str,
    horizons: Sequence[int] = STUDY_HORIZONS,
) -> DataFrame:
    """Load a folder of daily CSV files into ``output`` and run :func:`run_symbol_study` on its bars."""
    return run_symbol_study(
        load_bar_folder(spark, folder, output, keep_untraded=True), output, horizons
    )


def run_symbol_study(
    bars: DataFrame, output: str, horizons: Sequence[int] = STUDY_HORIZONS
) -> DataFrame:
    """Fit a linear model per symbol and horizon, and compare it with the crossover rule on the same test bars.

    Symbols with fewer than ``MIN_TRAIN_ROWS`` training rows get no model and report only counts and rule accuracy.
    Writes ``coefficients``, ``predictions`` and one summary file per symbol under ``summaries``.
    """
    horizons, keys = list(dict.fromkeys(horizons)), ["symbol", "horizon"]
    feature_table = build_feature_table(bars, CORE_FEATURES)
    horizon_datasets = (
        build_labeled_vectors(feature_table, CORE_FEATURES, horizon).withColumn(
            "horizon", F.lit(horizon)
        )
        for horizon in horizons
    )
    dataset = materialize(reduce(DataFrame.unionByName, horizon_datasets))
    coefficients = fit_per_symbol(
        dataset.filter("split = 'train'"), MIN_TRAIN_ROWS, keys
    )
    scored = score_per_symbol(
        dataset,
        write_table(coefficients, f"{output}/coefficients"),
        len(CORE_FEATURES),
        keys,
    )
    predictions = write_table(
        scored.drop("inputs", "held_out"), f"{output}/predictions"
    )

    metrics = materialize(train_test_metrics(predictions, keys))
    fitted_metrics = metrics.filter(f"train_count >= {MIN_TRAIN_ROWS}")
    experiment_metrics = fitted_metrics.selectExpr(
        "*", "'linear_' || horizon AS experiment"
    )
    write_symbol_summaries(
        experiment_metrics,
        [f"linear_{horizon}" for horizon in horizons],
        f"{output}/summaries",
    )

    signals = select_series(
        get_priced_bars(bars), {"signal": crossover_signal()}
    ).filter("signal != 0")
    predictions_with_signal = predictions.filter("split = 'test'").join(
        signals, BAR_KEY
    )
    accuracy_comparison = predictions_with_signal.groupBy(*keys).agg(
        F.expr("count(*) AS n_signals"),
        F.expr("avg(int(signal = signum(label))) AS rule_accuracy"),
        F.expr("avg(int(signum(prediction) = signum(label))) AS model_accuracy"),
    )
    symbol_horizons = (
        bars.select("symbol")
        .distinct()
        .withColumn("horizon", F.explode(F.lit(horizons)))
    )
    split_counts = metrics.selectExpr(
        *keys, "train_count AS n_train", "test_count AS n_test"
    )
    model_scores = fitted_metrics.select(
        *keys, "train_mse", "test_mse", "test_sign_accuracy", "test_correlation"
    )
    report = (
        symbol_horizons.join(split_counts, keys, "left")
        .join(model_scores, keys, "left")
        .join(accuracy_comparison, keys, "left")
    )
    return report.fillna(0, ["n_train", "n_test", "n_signals"])
