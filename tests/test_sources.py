"""Test I/O for exchange pages, daily files, training files and summaries using real files."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from tests import odd_rows
from tests.compare import assert_tables_equal, run_sql
from tests.odd_rows import (
    HEADER,
    MINUTE,
    START,
    collect_ordered_column,
    make_kline,
    minute_range,
)
from wickline.plans import ingest, reports
from wickline.queries.ingest_sql import FILE_BARS
from wickline.schemas import SUMMARY_METRICS, TABLE_SCHEMAS
from wickline.sources.bar_files import parse_folder
from wickline.sources.klines import audit_pages, parse_pages
from wickline.sources.tables import load_table, create_local_df
from wickline.sources.training_files import read_training_files


def create_pages_df(spark, *pages: tuple[str, list]):
    rows = [
        (page_id, symbol, START, json.dumps(klines))
        for page_id, (symbol, klines) in enumerate(pages)
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["kline_pages"])


def read_csv_lines(root_dir: Path) -> dict[str, list[str]]:
    """Return the lines of all CSV files, grouped by subdirectory and ordered by file name."""
    lines: dict[str, list[str]] = {}
    for file in sorted(root_dir.rglob("*.csv")):
        lines.setdefault(str(file.parent.relative_to(root_dir)), []).extend(
            file.read_text().splitlines()
        )
    return lines


def test_export_writes_one_csv_with_header_per_symbol_and_day(spark, tmp_path):
    klines = [
        make_kline(time, 0.1 + 0.2)
        for time in reversed(minute_range(3, START + 118 * MINUTE))
    ]
    ingest.export_pages_to_daily_files(
        create_pages_df(spark, ("AAA", klines)), str(tmp_path)
    )
    values = "2.0,3.5,1.0,0.30000000000000004,0.25"
    assert read_csv_lines(tmp_path / "bars") == {
        "symbol=AAA/bar_date=2024-03-09": [
            HEADER,
            f"2024-03-09 23:58:00,{values}",
            f"2024-03-09 23:59:00,{values}",
        ],
        "symbol=AAA/bar_date=2024-03-10": [HEADER, f"2024-03-10 00:00:00,{values}"],
    }


def test_reexport_overwrites_only_affected_partitions(spark, tmp_path):
    times = minute_range(4, START + 118 * MINUTE)
    old_klines, new_klines = (
        [make_kline(time, close) for time in times] for close in (2, 3)
    )
    ingest.export_pages_to_daily_files(
        create_pages_df(spark, ("AAA", old_klines), ("BBB", old_klines)), str(tmp_path)
    )
    for _ in range(2):
        pages_df = create_pages_df(spark, ("AAA", new_klines[:3]), ("BBB", new_klines))
        report_df = ingest.export_pages_to_daily_files(
            pages_df, str(tmp_path), "AAA", date(2024, 3, 10), date(2024, 3, 11)
        )
    assert [(row.symbol, row.n_bars) for row in report_df.collect()] == [("AAA", 1)]
    loaded_df = ingest.load_bar_folder(
        spark, str(tmp_path / "bars"), str(tmp_path / "loaded")
    )
    assert collect_ordered_column(loaded_df, "close") == [2, 2, 3] + [2, 2, 2, 2]


def test_invalid_pages_and_klines_are_quarantined_once_with_reason(
    spark, odd_tables, tmp_path
):
    pages_df = load_table(spark, odd_tables, "kline_pages")
    ingest.export_pages_to_daily_files(pages_df, str(tmp_path))
    reasons = Counter(
        row.reason for row in spark.read.parquet(str(tmp_path / "rejects")).collect()
    )
    assert reasons == {
        "bad_number": 12,
        "bad_time": 7,
        "too_few_fields": 2,
        "missing": 1,
        "unreadable": 12,
    }

    ingest.audit_landed_pages(pages_df, str(tmp_path))
    refetch_rows = spark.read.parquet(str(tmp_path / "refetch")).collect()
    assert Counter(row.status for row in refetch_rows) == {
        "bad_klines": 2,
        "missing": 1,
        "unreadable": 12,
    }
    assert "<html>busy</html>" in {row.payload for row in refetch_rows}


def test_corrupt_payload_parsing_matches_strict_json_parser(spark):
    # Fuzz a valid payload by replacing a few characters with a random JSON fragment.
    rng = random.Random(1)
    valid_payload = '[[1,"1","2","3","4","5"],[2,1,2,3,4,5]]'
    fragments = [
        "",
        "[",
        "]",
        "}",
        ",",
        '"',
        " ",
        "null",
        "[]",
        "[1]",
        '{"a":1}',
        '],"x":[',
    ]
    offsets = [rng.randrange(len(valid_payload) + 1) for _ in range(3000)]
    payloads = [
        valid_payload[:i]
        + rng.choice(fragments)
        + valid_payload[i + rng.choice([0, 1, 3, 13]) :]
        for i in offsets
    ]

    def count_klines(payload: str) -> int | None:
        try:
            value = json.loads(payload)
        except json.JSONDecodeError:
            return None
        return (
            len(value)
            if isinstance(value, list) and all(isinstance(item, list) for item in value)
            else None
        )

    rows = [
        (page_id, "AAA", START, payload) for page_id, payload in enumerate(payloads)
    ]
    audit_df = audit_pages(
        parse_pages(create_local_df(spark, rows, TABLE_SCHEMAS["kline_pages"]))
    ).orderBy("page_id")
    actual_counts = [
        None if row.status == "unreadable" else row.n_klines
        for row in audit_df.collect()
    ]
    assert actual_counts == [count_klines(payload) for payload in payloads]


def test_load_bar_folder_matches_reference_sql(spark, odd_tables, tmp_path):
    (tmp_path / "in").mkdir()
    for name, lines in odd_rows.make_bar_files().items():
        (tmp_path / "in" / name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    assert_tables_equal(
        ingest.load_bar_folder(spark, str(tmp_path / "in"), str(tmp_path)),
        run_sql(FILE_BARS, odd_tables),
    )

    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    expected_reasons = {
        "bad_name": 8,
        "bad_header": 6,
        "field_count": 3,
        "bad_time": 6,
        "bad_number": 6,
    }
    assert Counter(row.reason for row in rejects) == expected_reasons
    assert "AAA_2024-03-10 (+cöpy%).csv" in {row.file_name for row in rejects}
    report = json.loads((tmp_path / "report.json").read_text())
    assert report == {
        "files_read": 4,
        "files_skipped": 7,
        "lines_rejected": 29,
        "bars": 6,
    }


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "".join(f"{number}\n" for number in range(1, 3001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    lines = parse_folder(session, str(tmp_path / "big.csv")).collect()
    assert sorted((row.line_no, int(row.raw)) for row in lines) == [
        (number, number) for number in range(1, 3001)
    ]


def test_same_named_files_use_their_own_headers_and_all_files_are_counted(
    spark, tmp_path
):
    reordered_header = "date_time,volume,close,low,high,open"
    files = {
        "a/AAA_2024-01-01.csv": f"{HEADER}\n2024-01-01 00:00:00,10,12,9,11,500\n2024-01-01 00:01:00,1,1,1,1,1",
        "b/AAA_2024-01-01.csv": f"{reordered_header}\n2024-01-01 00:01:00,700,21,19,22,20\n",
        "b/AAA_2024-01-02.csv": "",
        "b/_AAA_2024-01-03.csv": f"{HEADER}\n2024-01-03 00:00:00,1,1,1,1,1\n",
        "_SUCCESS": "",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    bars = ingest.load_bar_folder(spark, str(tmp_path / "in"), str(tmp_path)).orderBy(
        "date_time"
    )
    assert [row[2:7] for row in bars.collect()] == [
        (10, 12, 9, 11, 500),
        (20, 22, 19, 21, 700),
    ]
    rejects = {
        row.file_name: row.reason
        for row in spark.read.parquet(str(tmp_path / "rejects")).collect()
    }
    assert rejects == {
        "AAA_2024-01-02.csv": "empty_file",
        "_AAA_2024-01-03.csv": "hidden_file",
    }
    report = json.loads((tmp_path / "report.json").read_text())
    assert (report["files_read"], report["files_skipped"], report["bars"]) == (2, 2, 2)


def test_exporting_one_symbol_preserves_rejects_of_other_symbols(spark, tmp_path):
    for symbol in ("AAA", "BBB"):
        ingest.export_pages_to_daily_files(
            create_pages_df(spark, (symbol, [make_kline(START, "oops")])),
            str(tmp_path),
            symbol,
        )
    assert sorted(
        row.symbol for row in spark.read.parquet(str(tmp_path / "rejects")).collect()
    ) == ["AAA", "BBB"]


def test_local_time_export_keeps_repeated_dst_hour_and_only_last_180_days(
    awkward_spark, tmp_path
):
    times = [
        "05-07T23:59",
        "05-08T00:00",
        "11-03T05:30",
        "11-03T05:45",
        "11-03T06:30",
        "11-03T23:59",
        "11-04T00:00",
    ]
    klines = [
        make_kline(datetime.fromisoformat(f"2024-{time}"), close)
        for close, time in enumerate(times)
    ]
    pages_df = create_pages_df(awkward_spark, ("AAA", klines[::-1]))
    assert (
        ingest.export_recent_pages_in_local_time(
            pages_df, str(tmp_path), date(2024, 11, 4), "America/New_York"
        ).count()
        == 5
    )
    bars_by_day = {
        partition_dir[-5:]: [
            (line[11:16], float(line.split(",")[4])) for line in lines[1:]
        ]
        for partition_dir, lines in read_csv_lines(tmp_path / "bars").items()
    }
    assert bars_by_day == {
        "05-07": [("20:00", 1)],
        "11-03": [("01:30", 2), ("01:45", 3), ("01:30", 4), ("18:59", 5)],
    }


def test_training_files_with_wrong_column_count_are_rejected(spark, tmp_path):
    (tmp_path / "train.csv").write_text("1.0,2.0,3.0\n")
    assert read_training_files(spark, str(tmp_path), 2, apart_by=[]).first().inputs == [
        2,
        3,
    ]
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_training_files(spark, str(tmp_path), 1, apart_by=[]).collect()


def test_summary_is_single_json_object_overwritten_on_each_run(
    spark, odd_tables, tmp_path
):
    predictions_df, labeled_df = (
        load_table(spark, odd_tables, name)
        for name in ("stored_predictions", "labeled_rows")
    )
    reports.evaluate_predictions(predictions_df, labeled_df, str(tmp_path))
    assert 'größer "v1".b' in json.loads((tmp_path / "summary.json").read_text())
    summary_df = reports.evaluate_predictions(
        predictions_df.filter("experiment = 'constant'"), labeled_df, str(tmp_path)
    )
    summary = json.loads((tmp_path / "summary.json").read_text())
    assert (
        list(summary) == ["constant"] and list(summary["constant"]) == SUMMARY_METRICS
    )
    assert (
        summary["constant"]["train_count"],
        summary["constant"]["test_correlation"],
    ) == (0, None)
    assert [row.asDict() for row in summary_df.collect()] == [
        {"experiment": "constant", **summary["constant"]}
    ]


def test_unreadable_summaries_are_quarantined(spark, odd_tables, tmp_path):
    reports.load_summaries(
        load_table(spark, odd_tables, "summary_documents"), str(tmp_path)
    )
    unreadable_rows = spark.read.parquet(str(tmp_path / "unreadable")).collect()
    assert sorted(row.run_id for row in unreadable_rows) == [3, 4, 6, 7, 8, 9, 10, 11]


def test_benchmark_comparison_uses_latest_summary_file_per_symbol(
    spark, odd_tables, tmp_path
):
    (tmp_path / "symbol=AAA").mkdir()
    for saved_at, accuracy in [(2_000_000, 99.0), (1_000_000, 0.0)]:
        file = tmp_path / "symbol=AAA" / f"{saved_at}.json"
        file.write_text(json.dumps({"base_net": {"test_sign_accuracy": accuracy}}))
        os.utime(file, (saved_at, saved_at))
    specs_df, archive_df = (
        load_table(spark, odd_tables, name)
        for name in ("experiment_specs", "minute_bars")
    )
    [row] = reports.compare_summary_files(str(tmp_path), specs_df, archive_df).collect()
    assert (row.symbol, row.horizon, row.test_sign_accuracy, row.beats_benchmark) == (
        "AAA",
        1,
        99.0,
        True,
    )
