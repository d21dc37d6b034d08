"""Jobs that evaluate stored predictions and compare saved summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline.operators.bars import get_priced_bars
from wickline.operators.comparison import compare_to_benchmark
from wickline.operators.evaluation import prediction_pairs, train_test_metrics
from wickline.operators.lookup import join_lookup
from wickline.operators.signals import compute_crossover_metrics
from wickline.schemas import SUMMARY_METRICS
from wickline.sources.summaries import (
    read_summary_files,
    summary_results,
    unreadable_documents,
    write_summary,
)
from wickline.sources.tables import write_table


def evaluate_predictions(
    predictions: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Save each experiment's eight train and test metrics as ``output/summary.json``, and read them back."""
    path = f"{output}/summary.json"
    write_summary(
        train_test_metrics(prediction_pairs(predictions, labels), ["experiment"]), path
    )
    return summary_results(read_summary_files(predictions.sparkSession, path)).select(
        "experiment", *SUMMARY_METRICS
    )


def load_summaries(documents: DataFrame, output: str) -> DataFrame:
    """Parse summary documents into result rows, writing malformed documents to ``output/unreadable``."""
    write_table(unreadable_documents(documents), f"{output}/unreadable")
    return summary_results(documents)


def compare_summaries(
    documents: DataFrame, specs: DataFrame, archive: DataFrame, strict: bool = False
) -> DataFrame:
    """Compare each symbol's latest results with the crossover rule, evaluated only for symbols in ``documents``."""
    filtered_archive = join_lookup(
        archive, documents.select("symbol").distinct(), ["symbol"]
    )
    return compare_to_benchmark(
        summary_results(documents),
        specs,
        compute_crossover_metrics(get_priced_bars(filtered_archive)),
        strict,
    )


def compare_summary_files(
    folder: str, specs: DataFrame, archive: DataFrame, strict: bool = False
) -> DataFrame:
    """Run :func:`compare_summaries` on the JSON files under ``folder/symbol=...``."""
    return compare_summaries(
        read_summary_files(archive.sparkSession, folder), specs, archive, strict
    )
