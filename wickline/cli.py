"""Command-line entry point for the jobs: ``python -m wickline <job> --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.models.affine import load_networks
from wickline.models.network import DenseNetwork
from wickline.models.scoring import load_model, saved_prediction_series
from wickline.models.trees import CURVE_SCHEMA, BoostedTrees
from wickline.operators.datasets import (
    TRAIN_RATIO,
    filter_usable_rows,
    with_holdout_flag,
)
from wickline.operators.features import ALL_FEATURES, CORE_FEATURES, FEATURE_PRESETS
from wickline.operators.signals import DEFAULT_HORIZONS, DEFAULT_SPANS, Spans
from wickline.plans import analysis, follow_ups, ingest, predictions, reports, training
from wickline.plans.bar_store import OverwriteBarStore, UpsertBarStore
from wickline.plans.experiments import (
    Experiment,
    experiments_from,
    learner_for,
    run_experiment,
    run_suite,
)
from wickline.plans.feature_store import FeatureStore
from wickline.plans.follow_ups import STUDY_HORIZONS
from wickline.session import build_session
from wickline.sources.klines import decode_pages
from wickline.sources.tables import read_table, create_local_df, write_table
from wickline.streaming.bars import KlineIngest, RollingFeatures, TicksToBars
from wickline.streaming.base import StreamJob
from wickline.streaming.live import CrossoverAlerts, LivePredictions
from wickline.streaming.serving import PredictionMonitor, RequestScorer

JOBS: dict[str, Callable] = {}


def _feature_list(text: str) -> tuple[str, ...]:
    return FEATURE_PRESETS.get(text) or tuple(text.split(","))


def _whole_numbers(text: str) -> tuple[int, ...]:
    return tuple(int(number) for number in text.split(",") if number)


def _tree_settings(text: str) -> dict[str, float]:
    defaults = asdict(BoostedTrees())
    settings = dict(setting.split("=") for setting in text.split(","))
    if unknown_keys := settings.keys() - defaults.keys():
        raise argparse.ArgumentTypeError(
            f"unknown tree settings: {', '.join(sorted(unknown_keys))}"
        )
    return {name: type(defaults[name])(value) for name, value in settings.items()}


# Maps each job parameter to its argparse type and help text.
_OPTIONS = {
    "algorithm": (str, "network, trees or linear"),
    "as_of": (
        date.fromisoformat,
        "day before which the default 180 days lie; by default today in UTC",
    ),
    "bars": (
        str,
        "Parquet table of bars; with loaded_at, each bar's latest version counts",
    ),
    "batch_size": (int, "rows per training step"),
    "busy_above": (float, "60m_z_volume above which a bar counts as busy"),
    "copies": (
        int,
        "copies of the network that train side by side and are averaged after each epoch",
    ),
    "data": (
        str,
        "folder with a headerless train.csv, or with such files in split=... subfolders",
    ),
    "day_hours": (
        _whole_numbers,
        "first and last UTC hour of the day session, such as 6,17",
    ),
    "end": (date.fromisoformat, "first day that is left out, YYYY-MM-DD"),
    "epochs": (int, "passes over the rows; for trees, the most trees"),
    "every": (
        str,
        "keep running at this interval, such as '1 minute'; without it, stop when up to date",
    ),
    "experiment": (str, "name of the experiment"),
    "features": (
        _feature_list,
        f"one of {', '.join(FEATURE_PRESETS)}, or names with commas from {', '.join(ALL_FEATURES)}",
    ),
    "folder": (str, "folder of input files"),
    "force": (bool, "replace finished output"),
    "hidden": (_whole_numbers, "widths of the hidden layers, such as 8,6"),
    "horizon": (int, "bars that the label looks ahead"),
    "horizons": (
        _whole_numbers,
        "bars ahead at which to predict or judge, such as 1,10,60",
    ),
    "keep_untraded": (bool, "keep bars without volume too"),
    "labels": (int, "number of labels at the start of each line, and so of outputs"),
    "landing": (str, "folder in which Parquet files arrive"),
    "matrix": (str, "Parquet table of labelled rows"),
    "model": (str, "folder of the saved model"),
    "most_files": (int, "most files per micro-batch"),
    "output": (str, "folder for the results"),
    "pages": (str, "Parquet table of landed kline pages"),
    "per_symbol": (bool, "within each symbol instead of over all"),
    "rate": (float, "learning rate"),
    "ratio": (float, "share of each symbol's rows that trains"),
    "scores": (str, "Parquet table of stored predictions"),
    "seed": (int, "seed of all random choices"),
    "spans": (_whole_numbers, "fast, slow and signal span, such as 12,26,9"),
    "specs": (str, "Parquet table of experiment specifications"),
    "start": (date.fromisoformat, "first day, YYYY-MM-DD"),
    "store": (str, "folder of the stored table"),
    "strict": (bool, "count only the rule's real signals as hits"),
    "symbol": (str, "only this symbol"),
    "trees": (
        _tree_settings,
        f"settings such as depth=4,patience=20, from {', '.join(asdict(BoostedTrees()))}",
    ),
    "units": (str, "Parquet table of saved networks' units"),
    "width": (int, "number of model inputs"),
    "zone": (str, "time zone of the written times and days, such as America/New_York"),
}


def job(function: Callable) -> Callable:
    """Register a function as a subcommand. Its parameters after the session become CLI options."""
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def download(
    spark, pages, output, symbol=None, start=None, end=None, as_of=None, zone="UTC"
):
    """Export landed kline pages as one CSV file per symbol and day, by default for the last 180 days."""
    pages = read_table(spark, pages, "kline_pages")
    as_of = as_of or end or datetime.now(UTC).date()
    return ingest.export_recent_pages_in_local_time(
        pages, output, as_of, zone, symbol, start, end
    )


@job
def audit(spark, pages, output):
    """Report which landed pages are valid and which must be refetched."""
    return write_table(
        ingest.audit_landed_pages(read_table(spark, pages, "kline_pages"), output),
        f"{output}/audit",
    )


@job
def load(spark, folder, output, keep_untraded=False):
    """Load a folder of daily CSV files as a table of traded bars."""
    return ingest.load_bar_folder(spark, folder, output, keep_untraded)


@job
def merge_bars(spark, pages, store):
    """Upsert the bars from landed pages into a stored bar table."""
    return UpsertBarStore(spark, store).merge(
        decode_pages(read_table(spark, pages, "kline_pages"))
    )


@job
def replace_days(spark, pages, store):
    """Overwrite daily partitions of a bar store with the bars from landed pages."""
    return OverwriteBarStore(spark, store).replace_days(
        decode_pages(read_table(spark, pages, "kline_pages"))
    )


@job
def validate(spark, bars, output):
    """Count duplicates, restatements and invalid values in the bar archive."""
    return write_table(
        ingest.check_archive(spark.read.parquet(bars), output), f"{output}/quality"
    )


@job
def explore(spark, bars, output):
    """Summarise each symbol's history and write the chart data tables."""
    return write_table(
        analysis.explore_history(spark.read.parquet(bars), output), f"{output}/summary"
    )


@job
def benchmark(spark, bars, output, spans=DEFAULT_SPANS, horizons=DEFAULT_HORIZONS):
    """Evaluate the MACD crossover rule."""
    return analysis.run_benchmark(
        spark.read.parquet(bars), output, Spans(*spans), horizons
    )


@job
def build_features(spark, bars, output, features=ALL_FEATURES):
    """Compute features for every traded bar."""
    return analysis.build_features(spark.read.parquet(bars), output, features)


@job
def refresh_features(spark, bars, store, features=ALL_FEATURES):
    """Merge new, late and restated bars into a stored feature table."""
    feature_store = FeatureStore(spark, store, features)
    feature_store.merge(spark.read.parquet(bars))
    return feature_store.read()


@job
def correlate(spark, bars, output, features=ALL_FEATURES, per_symbol=False):
    """Compute pairwise absolute correlations between features."""
    correlations_df = analysis.correlate_features(
        spark.read.parquet(bars), features, per_symbol
    )
    return write_table(correlations_df, f"{output}/correlations")


@job
def export(
    spark,
    bars,
    output,
    features=CORE_FEATURES,
    horizon=1,
    ratio=TRAIN_RATIO,
    force=False,
):
    """Write each symbol's train and test rows as headerless CSV."""
    return training.export_training_sets(
        spark.read.parquet(bars), output, features, horizon, ratio, force
    )


@job
def train(
    spark,
    data,
    model,
    width=13,
    labels=1,
    hidden=(8, 6),
    epochs=10,
    rate=0.001,
    batch_size=64,
    seed=1,
    copies=8,
):
    """Train the dense network on headerless CSV, or resume an interrupted training run."""
    network = DenseNetwork(hidden, epochs, rate, batch_size, seed, copies=copies)
    training.train_from_files(spark, data, model, width, network, labels)


@job
def boost(spark, matrix, model, width=13, trees=None):
    """Fit boosted trees on a stored feature matrix and show the training and holdout error after each tree."""
    training_df = with_holdout_flag(
        filter_usable_rows(read_table(spark, matrix, "labeled_rows"), width)
    )
    fitted_model = training.fit_and_save(
        training_df, BoostedTrees(**trees or {}), model
    )
    return create_local_df(
        spark, fitted_model.curve if fitted_model else [], CURVE_SCHEMA
    )


@job
def experiment(
    spark,
    bars,
    output,
    algorithm="network",
    features=CORE_FEATURES,
    horizon=1,
    hidden=(8, 6),
    epochs=100,
    trees=None,
):
    """Train a model from bars, save it and report its train and test metrics."""
    if trees and algorithm != BoostedTrees.kind:
        raise ValueError("tree settings need the algorithm trees")
    learner = replace(learner_for(algorithm, hidden, epochs), **trees or {})
    return run_experiment(
        spark.read.parquet(bars),
        Experiment(algorithm, learner, features, horizon),
        output,
    ).metrics


@job
def predict_horizons(
    spark,
    bars,
    output,
    features=CORE_FEATURES,
    horizons=STUDY_HORIZONS,
    hidden=(8, 6),
    epochs=100,
):
    """Train a multi-output network from bars to predict several horizons at once."""
    network = DenseNetwork(hidden, epochs)
    return follow_ups.predict_horizons(
        spark.read.parquet(bars), output, network, features, horizons
    )


@job
def try_ideas(spark, bars, output, day_hours=(6, 17), busy_above=1.0):
    """Compare day/night, volume-regime and cross-symbol model variants with a baseline model."""
    return follow_ups.evaluate_model_variants(
        spark.read.parquet(bars), output, day_hours, busy_above
    )


@job
def study(spark, folder, output, horizons=STUDY_HORIZONS):
    """Train per-symbol models from daily CSV files and compare them with the crossover rule."""
    return write_table(
        follow_ups.run_folder_study(spark, folder, output, horizons),
        f"{output}/comparison",
    )


@job
def suite(spark, bars, specs, output):
    """Run every specified experiment and save the summary."""
    return run_suite(
        spark.read.parquet(bars),
        experiments_from(read_table(spark, specs, "experiment_specs")),
        output,
    )


@job
def score(spark, matrix, model, output):
    """Score a stored feature matrix with a saved model of any type."""
    return write_table(
        load_model(spark, model).transform(spark.read.parquet(matrix)),
        f"{output}/predictions",
    )


@job
def predict(spark, bars, experiment, specs, units, output):
    """Predict the next price change for every complete bar with a saved network."""
    specs, units = _read_specs_and_units(spark, specs, units)
    return predictions.predict_bars(
        spark.read.parquet(bars), experiment, specs, units, output
    )


@job
def evaluate(spark, scores, matrix, output):
    """Evaluate stored predictions against their labels and save the summary."""
    predictions_df = read_table(spark, scores, "stored_predictions")
    labeled_df = read_table(spark, matrix, "labeled_rows")
    return reports.evaluate_predictions(predictions_df, labeled_df, output)


@job
def compare(spark, folder, specs, bars, output, strict=False):
    """Compare the summary files under folder/symbol=... with the crossover rule."""
    specs = read_table(spark, specs, "experiment_specs")
    archive_df = spark.read.parquet(bars)
    return write_table(
        reports.compare_summary_files(folder, specs, archive_df, strict),
        f"{output}/comparison",
    )


@job
def stream_klines(spark, output):
    """Incrementally update a bar table from incoming kline pages."""
    return KlineIngest(spark, output)


@job
def stream_ticks(spark, output):
    """Aggregate incoming trades into one-minute bars."""
    return TicksToBars(spark, output)


@job
def stream_features(spark, output, features=ALL_FEATURES):
    """Incrementally update features from incoming bar versions."""
    return RollingFeatures(spark, output, features)


@job
def stream_alerts(spark, output, spans=DEFAULT_SPANS):
    """Emit an alert when an incoming bar triggers a MACD crossover."""
    return CrossoverAlerts(spark, output, Spans(*spans))


@job
def stream_predictions(spark, experiment, specs, units, output):
    """Score each incoming bar with a saved network."""
    return LivePredictions(
        spark,
        output,
        saved_prediction_series(
            experiment, *_read_specs_and_units(spark, specs, units)
        ),
    )


@job
def stream_requests(spark, units, output):
    """Serve incoming scoring requests with the saved networks."""
    return RequestScorer(
        spark, output, load_networks(read_table(spark, units, "network_units"))
    )


@job
def stream_metrics(spark, matrix, output):
    """Incrementally update each experiment's daily accuracy from incoming predictions."""
    return PredictionMonitor(spark, output, read_table(spark, matrix, "labeled_rows"))


def _read_specs_and_units(
    spark: SparkSession, specs: str, units: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, specs, "experiment_specs"), read_table(
        spark, units, "network_units"
    )


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    default: object = inspect.Parameter.empty,
) -> None:
    arg_type, help_text = _OPTIONS[name]
    flag = f"--{name.replace('_', '-')}"
    if arg_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    else:
        parser.add_argument(
            flag,
            type=arg_type,
            default=default,
            required=default is inspect.Parameter.empty,
            help=help_text,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wickline", description="Market-bar analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, function in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter.name, parameter.default)
        if name.startswith("stream-"):
            _add_option(subparser, "landing")
            _add_option(subparser, "every", None)
            _add_option(subparser, "most_files", None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    stream_options = {
        key: options.pop(key)
        for key in ("landing", "every", "most_files")
        if key in options
    }
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)

    result = JOBS[job_name](
        SparkSession.getActiveSession() or build_session(f"wickline {job_name}"),
        **options,
    )
    if isinstance(result, StreamJob):
        result.start(**stream_options).awaitTermination()
        result = result.result()
    if result is not None:
        result.show(truncate=False)
