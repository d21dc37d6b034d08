"""Small edge-case input tables for tests. All rows are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wickline.operators.features import CORE_FEATURES, SMALL_FEATURES
from wickline.schemas import BAR_SCHEMA, SPLITS, TABLE_SCHEMAS
from wickline.sources.tables import create_local_df

NAN, INF = math.nan, math.inf
MINUTE = timedelta(minutes=1)
# Series starting here cross midnight and New York's spring-forward DST gap.
START = datetime(2024, 3, 9, 22, 0)
HEADER = "date_time,open,high,low,close,volume"

_ARROW_TYPES = {
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "ARRAY<INT>": pa.list_(pa.int32()),
}


def create_bars_df(
    spark: SparkSession, close: Sequence, **overrides: Sequence
) -> DataFrame:
    """Create bars for one symbol at ten-minute intervals. Other prices default to the close, and volume to 1."""
    columns = [overrides.get(name, close) for name in ("open", "high", "low")]
    values = zip(*columns, close, overrides.get("volume", [1] * len(close)))
    return create_local_df(
        spark,
        [("A", START + 10 * t * MINUTE, *bar) for t, bar in enumerate(values)],
        BAR_SCHEMA,
    )


def collect_ordered_column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by symbol and time."""
    return [
        row[name]
        for row in sorted(df.collect(), key=lambda row: (row.symbol, row.date_time))
    ]


def random_walk(
    symbol: str, times: Sequence[datetime], start_price: float, flat: range = range(0)
) -> list[tuple]:
    """Generate random-walk bars, each loaded just after its minute ends. The price is constant at the ``flat`` indices."""
    rng = random.Random(symbol)
    rows = []
    close = start_price
    for i, time in enumerate(times):
        step = 0 if i in flat else start_price / 1000
        open_price = close
        close = close + step * rng.randint(-3, 3)
        high = max(open_price, close) + step * rng.randint(0, 2)
        low = min(open_price, close) - step * rng.randint(0, 2)
        rows.append(
            (
                symbol,
                time,
                open_price,
                high,
                low,
                close,
                rng.randint(0, 40) / 4,
                time + 1.1 * MINUTE,
            )
        )
    return rows


def minute_range(
    count: int, start: datetime = START, step: timedelta = MINUTE
) -> list[datetime]:
    return [start + i * step for i in range(count)]


def minute_bars() -> list[tuple]:
    rng = random.Random(1)
    long_history = (
        minute_range(45, datetime(1969, 12, 31, 23, 40))
        + minute_range(400)
        + minute_range(90, datetime(2024, 12, 30, 23))
    )
    rows = [
        *random_walk(
            "AAA",
            [time for time in long_history if rng.random() < 0.95],
            64,
            flat=range(150, 235),
        ),
        *random_walk("aaa", minute_range(160), 1 / 512, flat=range(34)),
        *random_walk("a b/ü=%", minute_range(110, datetime(2024, 7, 3, 23)), 7),
        *random_walk("", minute_range(100), 3),
        *random_walk(
            "007", minute_range(90, datetime(2024, 10, 25), timedelta(hours=19)), 2
        ),
        *random_walk("DENSE", minute_range(120, step=timedelta(seconds=7.5)), 40),
        *random_walk("FLAT", minute_range(80), 5, flat=range(80)),
        *random_walk("TWO", minute_range(2), 9),
        *random_walk("ONE", minute_range(1), 9),
    ]
    for row in rng.sample(rows, 70):
        restated = list(row)
        restated[rng.randint(2, 6)] = rng.choice(
            [None, NAN, INF, -INF, 0.0, -1.0, row[5] * 0.5, row[5] * 1.25]
        )
        restated[7] = row[7] + rng.choice([-0.5, 0.5, 3, 5000, 600_000]) * MINUTE
        rows.append(tuple(restated))
    rows = [
        (*row[:7], row[7] + 9 * MINUTE) if rng.random() < 0.02 else row for row in rows
    ]
    rows += (
        rng.sample(rows, 30)
        + [rows[100]] * 300
        + [("BROKEN", START, None, NAN, 0.0, INF, -1.0, START)]
    )
    rng.shuffle(rows)
    return rows


def make_kline(time: datetime, close: object = "2.5") -> list:
    return [
        (time - datetime(1970, 1, 1)) // timedelta(milliseconds=1),
        "2",
        "3.5",
        "1e0",
        close,
        "0.25",
        0,
        "ignored",
    ]


def kline_pages() -> list[tuple]:
    valid_json = json.dumps(
        [make_kline(time) for time in minute_range(4, START + 118 * MINUTE)]
    )
    millis = make_kline(START)[0]
    invalid_numbers = [
        "NaN",
        "Infinity",
        "",
        " 1",
        "1d",
        "0x10",
        "1e999",
        "1\n",
        None,
        True,
        [1],
        {"a": 1},
    ]
    invalid_times = [-1, 1.5, "", None, "12a", 253402300800000, 10**30]
    payloads = [
        valid_json,
        json.dumps(
            [
                make_kline(START + 119 * MINUTE, 7),
                make_kline(START + 119 * MINUTE, "-8."),
            ],
            indent=2,
        ),
        json.dumps(
            [
                [str(millis), 0, -1.5, ".5", "+2", 1e-7],
                [0, 1, 1, 1, 1, 1],
                make_kline(datetime(9999, 12, 31)),
            ]
        ),
        json.dumps(
            [
                make_kline(START + 5 * MINUTE),
                *(make_kline(START + 5 * MINUTE, close) for close in invalid_numbers),
            ]
        ),
        json.dumps(
            [[time, 1, 1, 1, 1, 1] for time in invalid_times]
            + [[], [millis, 1, 1, 1, 1]]
        ),
        *(
            None,
            "",
            " [ ] ",
            "null",
            "[null]",
            "[1]",
            '{"code":-1}',
            "<html>busy</html>",
        ),
        *(
            valid_json[:-9],
            valid_json + " x",
            valid_json + "]",
            valid_json + "," + valid_json,
            valid_json.replace('"', "'"),
            valid_json[:-1] + ",5]",
        ),
    ]
    rows = [
        (page, "AAA", START - page * MINUTE, payload)
        for page, payload in enumerate(payloads)
    ]
    rows += [
        (100 + page, symbol, START, valid_json)
        for page, symbol in enumerate(["", "007", "a b/ü=%", "NEW"])
    ]
    dst_end_times = minute_range(8, datetime(2024, 11, 3, 3, 30), 30 * MINUTE)
    rows.append(
        (200, "NEW", START, json.dumps([make_kline(time) for time in dst_end_times]))
    )
    unchanged_klines = [[millis, *random_walk("ONE", minute_range(1), 9)[0][2:7]]]
    return [
        *rows,
        rows[0],
        rows[0],
        rows[3],
        rows[5],
        (-7, "ONE", START, json.dumps(unchanged_klines)),
    ]


def make_bar_files() -> dict[str, list[str]]:
    def make_line(minute: int, close: str = "2", volume: str = "1") -> str:
        return f"{START + minute * MINUTE},1,3,0.5,{close},{volume}"

    invalid_times = [
        "2024-02-30 00:00:00",
        "2024-03-09 24:00:00",
        "0000-01-01 00:00:00",
    ]
    invalid_times += ["2024-03-09T22:00:00", "2024-3-9 1:2:3"]
    invalid_names = [
        "AAA_2024-03-10.csv.tmp",
        "aaa_2024-03-09.csv",
        "G_2024-02-30.csv",
        "AAA_2024-03-10 (+cöpy%).csv",
    ]
    return {
        "AAA_2024-03-09.csv": [
            *(
                HEADER,
                make_line(0),
                make_line(1),
                make_line(1, "2.5"),
                make_line(2),
                make_line(2, volume="0"),
                make_line(3, "-1e-3"),
                make_line(270),
            ),
            *(
                "",
                HEADER,
                make_line(4)[:25],
                make_line(4) + ",9",
                make_line(5, "nan"),
                make_line(6, ""),
                make_line(7, " 2"),
                make_line(8, '"2"'),
            ),
            *(
                make_line(9, "9" * 400),
                make_line(10) + "\r\r",
                *(f"{time},1,1,1,1,1" for time in invalid_times),
            ),
        ],
        "AAA_2024-03-10.csv": [
            HEADER + "\r",
            make_line(0, "4") + "\r",
            make_line(130) + "\r",
        ],
        "B2_2024-03-09.csv": [
            "volume,note,close,low,high,open,date_time",
            f"5,x,4,3,2,1,{START}",
        ],
        "C_2024-03-09.csv": [HEADER],
        "D_2024-03-09.csv": ["date_time,open,high,low,close", make_line(0)],
        "E_2024-03-09.csv": [HEADER + ",close", make_line(0) + ",1"],
        "F_2024-03-09.csv": [HEADER.upper(), make_line(0)],
        **dict.fromkeys(invalid_names, [HEADER, make_line(0, "99")]),
    }


def bar_file_lines() -> list[tuple]:
    rows = [
        (name, number, line)
        for name, lines in make_bar_files().items()
        for number, line in enumerate(lines, start=1)
    ]
    return [*rows, ("NOHEADER_2024-03-09.csv", 2, f"{START},1,1,1,1,1")][::-1]


def trade_ticks() -> list[tuple]:
    rng, rows = random.Random(2), []
    for trade_id in rng.sample(range(1000), 300):
        time = (
            START
            + rng.choice([119, 120, 270]) * MINUTE
            + timedelta(seconds=rng.choice([0, 0, 30, 59.999999, 61]))
        )
        price, quantity = (
            rng.choice([rng.randint(1, 9) / 2] * 12 + [None, NAN, INF, 0.0, -1.0])
            for _ in range(2)
        )
        symbol = rng.choice(["AAA", "AAA", ""])
        rows.append(
            (
                trade_id,
                symbol,
                time,
                price,
                quantity,
                time + rng.randint(0, 900) * MINUTE,
            )
        )
    return rows + rng.sample(rows, 40)


def labeled_rows() -> list[tuple]:
    rng, rows = random.Random(3), []
    for symbol, n_train, n_test in [
        ("AAA", 150, 90),
        ("aaa", 40, 0),
        ("", 19, 9),
        ("LATE", 0, 4),
        ("ONE", 1, 0),
    ]:
        for i in range(n_train + n_test):
            inputs = [rng.gauss(0, 10.0 ** (column % 5 - 2)) for column in range(13)]
            label = rng.choice(
                [
                    0.0,
                    1.5,
                    *[round(2 * inputs[2] - 0.3 * inputs[3] + rng.gauss(0, 1), 1)] * 6,
                ]
            )
            time = START + i // 2 * timedelta(hours=13)
            rows.append(
                (
                    len(rows) * 7 % 1009,
                    symbol,
                    time,
                    "train" if i < n_train else "test",
                    label,
                    inputs,
                )
            )
    ones = [1.0] * 12
    invalid_examples = [(None, [*ones, 1.0]), (NAN, [*ones, 1.0]), (INF, [*ones, 1.0])]
    invalid_examples += [
        (1.0, inputs) for inputs in (None, [], ones, [*ones, 1.0, 1.0])
    ]
    invalid_examples += [(1.0, [*ones, last]) for last in (None, NAN, INF)]
    duplicates = [(0.1 + 0.2, [1e-300, *ones])] * 2
    return rows + [
        (2000 + n, "AAA", START, SPLITS[n % 3 % 2], *row)
        for n, row in enumerate(invalid_examples + duplicates)
    ]


def stored_predictions() -> list[tuple]:
    rng, rows = random.Random(4), []
    for row_id, _, _, split, *_ in labeled_rows():
        for experiment, coverage in [
            ("base_net", 0.9),
            ("Base_Net", 0.3),
            ('größer "v1".b', 0.2),
        ]:
            for offset_minutes in (
                rng.sample(range(50), rng.choice([1, 1, 1, 3]))
                if rng.random() < coverage
                else []
            ):
                prediction = rng.choice([None, NAN, -INF, 0.0, *[rng.gauss(0, 2)] * 12])
                rows.append(
                    (row_id, experiment, prediction, START + offset_minutes * MINUTE)
                )
        if split == "test":
            rows.append((row_id, "constant", 0.1, START + rng.randint(0, 50) * MINUTE))
    orphan_or_null_rows = [
        (5000, "base_net", 1.0, START),
        (5001, "lost", 1.0, START),
        (0, "silent", None, START),
    ]
    return rows + rng.sample(rows, 20) + orphan_or_null_rows


def score_requests() -> list[tuple]:
    names = ["base_net", "few_inputs", "Base_Net", "base_net ", None]
    vectors = [
        [0.5] * 13,
        [-2.0] * 8,
        None,
        [],
        [0.5] * 12 + [NAN],
        [0.5] * 7 + [None],
        [0.5] * 12 + [INF],
    ]
    pairs = [(name, inputs) for name in names for inputs in vectors]
    rows = [
        (n, name, "AAA", START + 7 * n * MINUTE, inputs)
        for n, (name, inputs) in enumerate(pairs)
    ]
    return rows + rows[:9]


def summary_documents() -> list[tuple]:
    valid_metrics = {
        "train_count": 6,
        "train_mse": 1.5,
        "test_count": 4,
        "test_sign_accuracy": 0.5,
        "test_correlation": -0.1,
    }
    invalid_metrics = {
        "train_count": 2.5,
        "test_count": "4",
        "train_mse": NAN,
        "test_mse": INF,
        "test_correlation": [1],
        "x": 1,
    }
    base_json = json.dumps(
        {
            "base_net": valid_metrics,
            "Base_Net": valid_metrics | {"test_sign_accuracy": 1},
            'ö "v1".b': invalid_metrics,
            "net_h5": {},
        }
    )
    bodies = [
        base_json,
        json.dumps(
            {
                "base_net": valid_metrics,
                "trees_h10": valid_metrics,
                "net_h5": valid_metrics | {"test_sign_accuracy": 0.25},
            },
            indent=1,
        ),
        '{"base_net": {"test_mse": 1}, "deep_net": {"test_mse": 2}, "base_net": {"train_mse": 3}}',
        *(
            None,
            "",
            "{}",
            "[]",
            base_json[:-5],
            base_json + "}",
            '{"a": null}',
            '{"a": {}, "b": 1}',
            "{'a': {}}",
        ),
    ]
    rows = [
        (run, "AAA", START + run // 2 * MINUTE, body)
        for run, body in enumerate(bodies)
        if run != 2
    ]
    return [
        *rows,
        (2, "aaa", START, bodies[2]),
        (50, "UNLISTED", START, base_json),
        (51, "FLAT", START, base_json),
    ]


def experiment_specs() -> list[tuple]:
    return [
        ("base_net", "network", 1, list(CORE_FEATURES), [8, 6], 3),
        ("few_inputs", "network", 1, list(SMALL_FEATURES), [4], 2),
        ("net_h5", "linear", 5, ["rsi", "obv"], [], 1),
        ("trees_h10", "trees", 10, ["log_volume"], [], 2),
    ]


def network_units() -> list[tuple]:
    rng = random.Random(5)
    return [
        (
            name,
            layer,
            unit + 1,
            rng.gauss(0, 1),
            [rng.gauss(0, 0.2) for _ in range(n_in)],
        )
        for name, sizes in {
            "base_net": [13, 8, 6, 1],
            "few_inputs": [8, 4, 1],
            "plain": [13, 1],
        }.items()
        for layer, (n_in, n_out) in enumerate(pairwise(sizes), start=1)
        for unit in range(n_out)
    ][::-1]


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows to a Parquet file with the given input table's schema, using small row groups."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, TABLE_SCHEMAS[table].split(", "))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path, row_group_size=400)


def write_tables(folder: Path, empty: bool = False) -> str:
    """Write all input tables. If ``empty`` is set, only ``experiment_specs`` and ``network_units`` are populated."""
    static_tables = [experiment_specs, network_units]
    fact_tables = [minute_bars, kline_pages, bar_file_lines, trade_ticks]
    fact_tables += [labeled_rows, stored_predictions, score_requests, summary_documents]
    for table in static_tables + fact_tables:
        write_rows(
            folder / f"{table.__name__}.parquet",
            table.__name__,
            [] if empty and table in fact_tables else table(),
        )
    return str(folder)
