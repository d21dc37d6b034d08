"""Queries that load, validate, merge and resample bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import bars
from wickline.operators.series import with_row_index
from wickline.plans import ingest
from wickline.plans.bar_store import OverwriteBarStore, UpsertBarStore
from wickline.sources import bar_files
from wickline.sources.klines import decode_pages
from wickline.sources.tables import load_table
from wickline.workspace import create_scratch_dir

AS_OF = date(2024, 12, 31)


def decode_kline_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw exchange responses into typed bars, deduplicated by symbol and minute."""
    return decode_pages(load_table(spark, sf_dir, "kline_pages"))


def audit_kline_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which raw responses are valid and which must be refetched."""
    return ingest.audit_landed_pages(
        load_table(spark, sf_dir, "kline_pages"), create_scratch_dir(spark, "audit")
    )


def ingest_klines_to_daily_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all downloaded bars as one CSV file per symbol and day, and return a summary of each file."""
    return ingest.export_pages_to_daily_files(
        load_table(spark, sf_dir, "kline_pages"), create_scratch_dir(spark, "download")
    )


def ingest_recent_local_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the last 180 days of 2024 as daily files in New York time, and read their lines back."""
    pages_df = load_table(spark, sf_dir, "kline_pages")
    output_dir = create_scratch_dir(spark, "download")
    return ingest.export_recent_pages_in_local_time(
        pages_df, output_dir, as_of=date(2025, 1, 1), zone="America/New_York"
    )


def load_daily_bar_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the daily CSV files into one row-indexed series of traded bars per symbol."""
    return ingest.load_bar_lines(
        load_table(spark, sf_dir, "bar_file_lines"), create_scratch_dir(spark, "load")
    )


def bar_file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the daily files in name order with their line count and validation status."""
    return bar_files.build_file_manifest(load_table(spark, sf_dir, "bar_file_lines"))


def upsert_downloaded_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the archive, upsert the downloaded bars into it, and return each bar's merge outcome."""
    store = UpsertBarStore(spark, create_scratch_dir(spark, "merged-bars"))
    store.fill(bars.get_latest_bars(load_table(spark, sf_dir, "minute_bars")))
    return store.merge(decode_kline_payloads(spark, sf_dir))


def replace_downloaded_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the archive, overwrite the partitions of the downloaded days, and compare each day before and after."""
    store = OverwriteBarStore(spark, create_scratch_dir(spark, "daily-bars"))
    store.fill(bars.get_latest_bars(load_table(spark, sf_dir, "minute_bars")))
    return store.replace_days(decode_kline_payloads(spark, sf_dir))


def validate_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate, restated and invalid bars in the archive per symbol."""
    return ingest.check_archive(
        load_table(spark, sf_dir, "minute_bars"), create_scratch_dir(spark, "validate")
    )


def traded_bar_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned, row-indexed series of traded bars used to compute all features."""
    return with_row_index(
        bars.get_traded_bars(load_table(spark, sf_dir, "minute_bars"))
    )


def select_date_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bars of all symbols for the 180 days before 2024-12-31."""
    return bars.select_date_range(load_table(spark, sf_dir, "minute_bars"), AS_OF)


def resample_ticks_to_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample trade ticks into one-minute bars."""
    return bars.resample_trades(
        bars.clean_trades(load_table(spark, sf_dir, "trade_ticks"))
    )


def roll_up_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate one-minute bars into 5-minute, 15-minute, hourly and daily bars."""
    return bars.roll_up(bars.get_priced_bars(load_table(spark, sf_dir, "minute_bars")))


def union_bar_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the archive, daily files and downloads without deduplicating."""
    lines_df = load_table(spark, sf_dir, "bar_file_lines")
    return bars.stack_bars(
        {
            "archive": load_table(spark, sf_dir, "minute_bars"),
            "file": bar_files.extract_file_bars(bar_files.parse_lines(lines_df)),
            "download": decode_kline_payloads(spark, sf_dir),
        }
    )
