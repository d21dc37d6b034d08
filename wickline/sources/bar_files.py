"""Read and write daily bar CSV files: one file per symbol and day, each with a header.

Files are represented as a DataFrame of lines (``file_name``, ``line_no``, ``line``). Spark's CSV reader
maps columns by position and is lenient with malformed fields, so this module parses each file using its
own header and records why any line is not a bar. Files in a directory are identified by
``path``, since files in different subdirectories may share a name.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.fence import pushdown_barrier
from wickline.functions.parsing import (
    DATE_PATTERN,
    parse_bar_time,
    parse_decimal,
    percent_decode,
)
from wickline.operators.lookup import join_lookup
from wickline.operators.ranking import get_latest_per_key, with_group_row_index
from wickline.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA, OHLCV_COLUMNS
from wickline.sources.files import SharedPath
from wickline.sources.stores import (
    repartition_for_write,
    restore_empty_partition_values,
)
from wickline.sources.tables import create_local_df
from wickline.workspace import materialize

_FILE_COLUMNS = ["date_time", *OHLCV_COLUMNS]
_FILE_NAME_PATTERN = rf"\A([A-Z0-9]+)_({DATE_PATTERN})\.csv\z"
_PARTITIONED_PATH_PATTERN = r"/symbol=([^/]*)/bar_date=([^/]*)/[^/]*\.csv\z"
_MARKER_FILE_PATTERN = re.compile(r"/(_SUCCESS|\.[^/]*\.crc)$")
_CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
_SPLIT_FIELDS_EXPR = (
    r"split(IF(endswith(line, '\r'), left(line, length(line) - 1), line), ',')"
)


def write_daily_files(
    bars_df: DataFrame, output_dir: str, time_zone: str = "UTC"
) -> None:
    """Write bars to ``output_dir/symbol=S/bar_date=D/*.csv``, one file per symbol and day with data.

    Timestamps and dates are local to ``time_zone``. Rows are sorted by UTC time, so an hour repeated by a
    daylight saving change appears twice. Dynamic partition overwrite preserves other partitions. Files are
    staged and committed at the end, so retrying an interrupted write leaves no partial or duplicated days.
    """
    local_time_df = bars_df.selectExpr(*BAR_COLUMNS, "date_time AS utc_time")
    local_time_df = local_time_df.withColumn(
        "date_time", utc_to_local_time(F.col("utc_time"), time_zone)
    )
    partitioned_df = repartition_for_write(
        local_time_df.selectExpr("*", "date(date_time) AS bar_date"),
        ["symbol", "bar_date"],
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "symbol", "bar_date", "utc_time"
    ).drop("utc_time")
    writer = sorted_df.write.partitionBy("symbol", "bar_date")
    writer.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **_CSV_OPTIONS
    ).csv(output_dir)


def utc_to_local_time(utc_time: Column, time_zone: str) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time)


def read_daily_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read bars written by :func:`write_daily_files`. Filters on ``symbol`` and ``bar_date`` prune partitions."""
    reader = spark.read.schema(f"{BAR_SCHEMA}, bar_date DATE").options(
        mode="FAILFAST", **_CSV_OPTIONS
    )
    return restore_empty_partition_values(reader.csv(input_dir), ["symbol"]).select(
        *BAR_COLUMNS, "bar_date"
    )


def build_file_manifest(lines_df: DataFrame) -> DataFrame:
    """Return one row per file, ranked by name, with its symbol, date, data line count and ``status``."""
    ranked_df = with_group_row_index(
        _extract_file_metadata(lines_df), [], ["file_name"]
    )
    status_expr = "coalesce(file_problem, IF(n_lines = 0, 'empty', 'ok')) AS status"
    return ranked_df.selectExpr(
        "file_name",
        "row_idx + 1 AS file_rank",
        "symbol",
        "file_date",
        "n_lines",
        status_expr,
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed fields. ``problem`` is null for a valid bar and ``header`` for a valid header.

    Otherwise it holds a file-level error (``bad_name``, ``bad_header``) or a line-level error
    (``field_count``, ``bad_time``, ``bad_number``), and ``raw`` holds the original line.
    """
    return _mark_header_lines(
        _parse_fields(
            lines_df.selectExpr("*", "file_name AS path"),
            _extract_file_metadata(lines_df),
        )
    )


def parse_folder(spark: SparkSession, input_path: str) -> DataFrame:
    """Parse a file or directory tree like :func:`parse_lines`. Lines are checkpointed but not shuffled.

    For files written by :func:`write_daily_files`, ``file_name`` is derived from the symbol and date partitions.
    Each empty file yields one ``empty_file`` row, and each file with a path component that starts with
    ``_`` or ``.`` yields one ``hidden_file`` row.
    """
    text_df = spark.read.schema("value STRING").text(
        input_path, lineSep="\n", recursiveFileLookup=True
    )
    symbol_expr, date_expr = (
        f"regexp_extract(_metadata.file_path, r'{_PARTITIONED_PATH_PATTERN}', {group})"
        for group in (1, 2)
    )
    lines_df = text_df.selectExpr(
        f"{percent_decode('_metadata.file_path')} AS path",
        f"IF({date_expr} = '', {percent_decode('_metadata.file_name')}, concat({symbol_expr}, '_', {date_expr}, '.csv')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    headers_df = (
        lines_df.filter("split_start = 0")
        .groupBy("path", "file_name")
        .agg(F.expr("min_by(line, serial) AS line"))
    )
    typed_df = materialize(_parse_fields(lines_df, _parse_file_headers(headers_df)))
    # IDs are consecutive within a file split, so line numbers only need the row counts of the preceding splits.
    splits_df = typed_df.groupBy("path", "split_start").agg(
        F.expr("min(serial) AS first"), F.expr("count(*) AS size")
    )
    offset_expr = "sum(size) OVER (PARTITION BY path ORDER BY split_start) - size - first + 1 AS shift"
    with_offsets_df = join_lookup(
        typed_df,
        splits_df.selectExpr("path", "split_start", offset_expr),
        ["path", "split_start"],
    )
    parsed_df = _mark_header_lines(
        with_offsets_df.selectExpr("*", "serial + shift AS line_no")
    )
    return parsed_df.unionByName(
        _find_unread_files(spark, input_path), allowMissingColumns=True
    )


def extract_file_bars(parsed_df: DataFrame, keep_untraded: bool = False) -> DataFrame:
    """Deduplicate valid bars by symbol and time, keeping the last by file name, path and line number.

    Bars without positive volume are then dropped unless ``keep_untraded`` is set.
    """
    order_cols = ["file_name", "path", "line_no"]
    bars_df = get_latest_per_key(
        parsed_df.filter("problem IS NULL").select(*BAR_COLUMNS, *order_cols),
        BAR_KEY,
        order_cols,
    ).select(*BAR_COLUMNS)
    return bars_df if keep_untraded else bars_df.filter("volume > 0")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines and all lines of skipped files, with the rejection reason."""
    rejected_df = parsed_df.filter("problem IS NOT NULL AND problem != 'header'")
    return rejected_df.selectExpr(
        "file_name", "path", "line_no", "problem AS reason", "raw AS line"
    )


def _parse_fields(lines_df: DataFrame, file_metadata_df: DataFrame) -> DataFrame:
    layouts_df = file_metadata_df.select(
        "path", "symbol", "file_problem", "width", "places"
    )
    fields_df = join_lookup(lines_df, layouts_df, ["path"]).selectExpr(
        "*", pushdown_barrier({"fields": _SPLIT_FIELDS_EXPR})
    )
    raw_exprs = {
        name: f"get(fields, get(places, {idx}))"
        for idx, name in enumerate(_FILE_COLUMNS)
    }
    typed_exprs = {
        name: (parse_decimal if name in OHLCV_COLUMNS else parse_bar_time)(expr)
        for name, expr in raw_exprs.items()
    }
    typed_df = fields_df.selectExpr("*", pushdown_barrier(typed_exprs)).selectExpr(
        "*",
        "CASE WHEN file_problem IS NOT NULL THEN file_problem "
        "WHEN size(fields) != width THEN 'field_count' WHEN date_time IS NULL THEN 'bad_time' "
        f"WHEN {' + '.join(OHLCV_COLUMNS)} IS NULL THEN 'bad_number' END AS problem",
    )
    return typed_df.selectExpr(
        "* EXCEPT (line, fields, width, places)",
        "IF(problem IS NULL, NULL, line) AS raw",
    )


def _mark_header_lines(typed_df: DataFrame) -> DataFrame:
    problem_expr = (
        "IF(line_no <= 1 AND file_problem IS NULL, 'header', problem) AS problem"
    )
    return typed_df.selectExpr(
        *BAR_COLUMNS, "file_name", "path", "line_no", problem_expr, "raw"
    )


def _find_unread_files(spark: SparkSession, input_path: str) -> DataFrame:
    """List the hidden and empty files that Spark's reader skips, excluding ``_SUCCESS`` and checksum files."""
    unread_files = []
    for relative_path, size in SharedPath(spark, input_path).walk():
        problem = (
            "hidden_file"
            if re.search("/[_.]", relative_path)
            else None if size else "empty_file"
        )
        if problem and not _MARKER_FILE_PATTERN.search(relative_path):
            path = input_path.rstrip("/") + relative_path
            unread_files.append((path.rpartition("/")[2], path, 1, problem))
    return create_local_df(
        spark,
        unread_files,
        "file_name STRING, path STRING, line_no BIGINT, problem STRING",
    )


def _extract_file_metadata(lines_df: DataFrame) -> DataFrame:
    line_counts_df = lines_df.groupBy("file_name").agg(
        F.expr("count_if(line_no > 1) AS n_lines")
    )
    headers_df = lines_df.filter("line_no = 1").select("file_name", "line")
    return _parse_file_headers(
        line_counts_df.join(headers_df.hint("merge"), "file_name", "left").selectExpr(
            "*", "file_name AS path"
        )
    )


def _parse_file_headers(headers_df: DataFrame) -> DataFrame:
    """Derive each file's symbol, date, ``file_problem`` and column positions from its name and header ``line``."""
    parsed_df = headers_df.selectExpr(
        "*",
        f"{_SPLIT_FIELDS_EXPR} AS header",
        f"try_cast(regexp_extract(file_name, r'{_FILE_NAME_PATTERN}', 2) AS DATE) AS file_date",
    )
    required_cols = f"array({', '.join(map(repr, _FILE_COLUMNS))})"
    is_valid_header = f"forall({required_cols}, name -> array_size(filter(header, field -> field = name)) <=> 1)"
    return parsed_df.selectExpr(
        "* EXCEPT (line, header)",
        f"IF(file_date IS NULL, NULL, regexp_extract(file_name, r'{_FILE_NAME_PATTERN}', 1)) AS symbol",
        f"CASE WHEN file_date IS NULL THEN 'bad_name' WHEN NOT {is_valid_header} THEN 'bad_header' END AS file_problem",
        "array_size(header) AS width",
        f"transform({required_cols}, name -> int(array_position(header, name)) - 1) AS places",
    )
