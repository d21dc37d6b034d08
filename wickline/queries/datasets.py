"""Queries that label, split and export training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import datasets
from wickline.operators.bars import get_traded_bars
from wickline.operators.features import CORE_FEATURES, SMALL_FEATURES
from wickline.plans import training
from wickline.plans.analysis import build_feature_table
from wickline.schemas import BAR_KEY
from wickline.sources.tables import load_table
from wickline.workspace import create_scratch_dir

MATRIX_WIDTH = len(CORE_FEATURES)


def _load_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "minute_bars")


def _load_traded_bar_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return get_traded_bars(_load_archive(spark, sf_dir)).select(*BAR_KEY)


def supervised_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the next price change and the 13 model features for each bar with no missing values."""
    return datasets.build_supervised_matrix(
        build_feature_table(_load_archive(spark, sf_dir), CORE_FEATURES), CORE_FEATURES
    )


def assemble_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five-bar label and an ordered, unscaled eight-feature vector for each bar with no missing values."""
    feature_table = build_feature_table(_load_archive(spark, sf_dir), SMALL_FEATURES)
    return datasets.build_labeled_vectors(
        feature_table, SMALL_FEATURES, horizon=5
    ).select(*BAR_KEY, "label", "inputs")


def chronological_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the first 60% of each symbol's traded bars to the train split and the rest to the test split."""
    return training.split_by_time(
        _load_traded_bar_keys(spark, sf_dir), create_scratch_dir(spark, "split")
    )


def split_extents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and time range of each symbol's train and test splits."""
    return datasets.summarize_splits(
        datasets.chronological_split(_load_traded_bar_keys(spark, sf_dir))
    )


def approx_split_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cutoff time that puts 60% of each symbol's traded bars in the train split (exact, despite the name)."""
    return datasets.compute_split_cutoffs(_load_traded_bar_keys(spark, sf_dir))


def shared_cutoff_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split all symbols at one cutoff time, purging bars whose ten-bar label window crosses the cutoff."""
    return datasets.split_at_shared_cutoff(
        _load_traded_bar_keys(spark, sf_dir), horizon=10
    )


def export_training_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each symbol's train and test rows as headerless files, then read them back and summarize them."""
    return training.export_training_sets(
        _load_archive(spark, sf_dir), create_scratch_dir(spark, "training-sets")
    )


def training_files_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the stored matrix as headerless files, rerun the export (which skips the write), and read them back."""
    matrix = load_table(spark, sf_dir, "labeled_rows")
    output = create_scratch_dir(spark, "training-files")
    training.export_matrix(matrix, output, MATRIX_WIDTH, force=True)
    return training.export_matrix(matrix, output, MATRIX_WIDTH)
