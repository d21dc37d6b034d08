"""Jobs that ingest bars from exchange responses and daily files, and run data quality checks on stored data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.bars import (
    DEFAULT_LOOKBACK,
    filter_between_dates,
    filter_invalid_bars,
    classify_bars,
    build_quality_report,
)
from wickline.operators.lookup import join_lookup
from wickline.operators.series import with_row_index
from wickline.schemas import OHLCV_COLUMNS
from wickline.sources import bar_files, klines
from wickline.sources.files import write_report
from wickline.sources.tables import write_table
from wickline.workspace import materialize


def export_pages_to_daily_files(
    pages: DataFrame,
    output: str,
    symbol: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Export landed pages as one CSV file per symbol and day, then read back and summarize the date range.

    Files are written to ``output/bars``, overwriting only the downloaded days. Unparseable pages and invalid
    klines are written to ``output/rejects/symbol=...``. ``end`` is exclusive, and ``None`` disables a filter.
    """
    stored_bars = _store_daily_files(pages, output, symbol, start, end, "UTC")
    return (
        filter_between_dates(stored_bars, symbol, start, end, time="bar_date")
        .groupBy("symbol", "bar_date")
        .agg(
            F.expr("count(*) AS n_bars"),
            F.expr("min(date_time) AS first_time"),
            F.expr("max(date_time) AS last_time"),
            F.expr("max_by(close, date_time) AS last_close"),
            F.expr("sum(volume) AS total_volume"),
        )
    )


def export_recent_pages_in_local_time(
    pages: DataFrame,
    output: str,
    as_of: date,
    zone: str = "UTC",
    symbol: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Export like :func:`export_pages_to_daily_files`, in the local time of ``zone``, and read the rows back.

    The date range is in UTC and defaults to the 180 days before ``as_of``.
    """
    start, end = start or as_of - DEFAULT_LOOKBACK, end or as_of
    stored_bars = filter_between_dates(
        _store_daily_files(pages, output, symbol, start, end, zone), symbol
    )
    local_start, local_end = (
        bar_files.utc_to_local_time(F.lit(day).cast("timestamp_ntz"), zone)
        for day in (start, end)
    )
    in_range = (F.col("bar_date") >= local_start.cast("date")) & (
        F.col("bar_date").cast("timestamp_ntz") < local_end
    )
    return stored_bars.filter(in_range).select(
        "symbol", "bar_date", "date_time", *OHLCV_COLUMNS
    )


def _store_daily_files(
    pages: DataFrame,
    output: str,
    symbol: str | None,
    start: date | None,
    end: date | None,
    zone: str,
) -> DataFrame:
    parsed = materialize(klines.parse_pages(filter_between_dates(pages, symbol)))
    rejects_writer = (
        klines.get_rejected_klines(parsed)
        .hint("rebalance", "symbol")
        .write.partitionBy("symbol")
    )
    rejects_writer.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(f"{output}/rejects")
    bar_files.write_daily_files(
        filter_between_dates(klines.klines_to_bars(parsed), None, start, end),
        f"{output}/bars",
        zone,
    )
    return bar_files.read_daily_files(pages.sparkSession, f"{output}/bars")


def audit_landed_pages(pages: DataFrame, output: str) -> DataFrame:
    """Return each page's status and write the pages to refetch, with their payloads, to ``output/refetch``."""
    audit = materialize(klines.audit_pages(klines.parse_pages(pages)))
    failed_pages = audit.filter("status NOT IN ('ok', 'empty')").select(
        "page_id", "status"
    )
    write_table(
        join_lookup(pages, failed_pages, ["page_id"]).distinct(), f"{output}/refetch"
    )
    return audit


def load_bar_folder(
    spark: SparkSession, folder: str, output: str, keep_untraded: bool = False
) -> DataFrame:
    """Load bars like :func:`load_bar_lines`, from a folder of daily CSV files or a single file."""
    return _store_file_bars(
        bar_files.parse_folder(spark, folder), output, keep_untraded
    )


def load_bar_lines(
    lines: DataFrame, output: str, keep_untraded: bool = False
) -> DataFrame:
    """Parse lines from daily files into traded bars with a per-symbol row index, and write them to ``output/bars``.

    Skipped files and invalid lines are recorded in ``output/rejects``, and the counts in ``output/report.json``.
    ``keep_untraded`` also retains bars without volume, which the crossover benchmark includes.
    """
    return _store_file_bars(
        materialize(bar_files.parse_lines(lines)), output, keep_untraded
    )


def _store_file_bars(parsed: DataFrame, output: str, keep_untraded: bool) -> DataFrame:
    write_table(bar_files.get_rejected_lines(parsed), f"{output}/rejects")
    bars = write_table(
        with_row_index(bar_files.extract_file_bars(parsed, keep_untraded)),
        f"{output}/bars",
    )
    counts = parsed.selectExpr(
        "count_if(problem = 'header') AS files_read",
        "count_if(line_no = 1 AND problem != 'header') AS files_skipped",
        "count_if(problem != 'header') AS lines_rejected",
    )
    write_report(
        parsed.sparkSession,
        f"{output}/report.json",
        **counts.first().asDict(),
        bars=bars.count(),
    )
    return bars


def check_archive(archive: DataFrame, output: str) -> DataFrame:
    """Count duplicates, restatements and invalid values per symbol, and write invalid bars to ``output/broken``."""
    classified = materialize(classify_bars(archive))
    write_table(filter_invalid_bars(classified), f"{output}/broken")
    return build_quality_report(classified)
