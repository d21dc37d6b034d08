"""From features to supervised rows: forward labels, input vectors and splits by time."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.indicators import forward_change
from wickline.functions.numeric import double, is_finite, is_finite_vector, quoted
from wickline.functions.series import LENGTH, ROW_IDX, lead, formula
from wickline.operators.features import drop_incomplete_rows
from wickline.operators.ranking import with_group_row_index
from wickline.operators.series import select_series, with_series
from wickline.schemas import BAR_KEY, require_columns
from wickline.workspace import materialize

TRAIN_RATIO = 0.6
_HOLDOUT_DIVISOR = 5


def label_name(horizon: int) -> str:
    """The name of the label that looks ``horizon`` bars ahead."""
    return f"{horizon}m_fwd_chg"


def build_labeled_vectors(
    table: DataFrame,
    features: Sequence[str],
    horizon: int | Sequence[int] = 1,
    ratio: float = TRAIN_RATIO,
    purge: bool = False,
) -> DataFrame:
    """Model input from a feature table with ``close``: key, ``split``, ``held_out``, ``label`` and ``inputs``.

    Rows that lack one of these features go first, so the label (in basis points) looks ``horizon``
    surviving rows ahead. For several horizons it is an array, and a row needs them all. Of each
    symbol's labelled rows the first ``ratio`` train, and the last fifth of those is marked ``held_out``
    for learners that stop early. The last train labels use prices of the test period; ``purge`` leaves
    those rows out. A table that is still in its chunks is not shuffled.
    """
    features = list(dict.fromkeys(features))
    require_columns(table, ["close", *features])
    vectors = drop_incomplete_rows(table, features).withColumn(
        "inputs", F.array(*map(quoted, features))
    )
    if isinstance(horizon, int):
        label = forward_change(horizon)
        reach = horizon
        is_labeled = is_finite("label")
    else:
        label = formula(
            f"array({', '.join(['{}'] * len(horizon))})", *map(forward_change, horizon)
        )
        reach = max(horizon)
        is_labeled = is_finite_vector("label", len(horizon))
    columns = {"label": label, "inputs": "inputs", "row_idx": ROW_IDX, "length": LENGTH}
    n_train = _train_size_sql(f"length - {reach}", ratio)
    labeled = select_series(vectors, columns).filter(is_labeled)
    if purge:
        labeled = labeled.filter(
            f"row_idx >= {n_train} OR row_idx + {reach} < {n_train}"
        )
    return labeled.selectExpr(
        *BAR_KEY,
        _split(n_train),
        f"{_is_holdout_sql(n_train)} AS held_out",
        "label",
        "inputs",
    )


def build_supervised_matrix(
    table: DataFrame, features: Sequence[str], horizon: int = 1
) -> DataFrame:
    """The rows of :func:`labeled_vectors` as a flat table: key, named label, then one column per feature."""
    unpacked = [
        f"inputs[{place}] AS {quoted(name)}"
        for place, name in enumerate(dict.fromkeys(features))
    ]
    vectors = build_labeled_vectors(table, features, horizon)
    return vectors.selectExpr(
        *BAR_KEY, f"label AS {quoted(label_name(horizon))}", *unpacked
    )


def is_usable_sql(width: int, n_labels: int = 1) -> str:
    """SQL: the row has a finite ``label``, or an array of several, and exactly ``width`` finite ``inputs``."""
    is_labeled = (
        is_finite_vector("label", n_labels) if n_labels > 1 else is_finite("label")
    )
    return f"({is_labeled} AND {is_finite_vector('inputs', width)})"


def filter_usable_rows(rows: DataFrame, width: int, n_labels: int = 1) -> DataFrame:
    """The rows of a stored matrix that a model of this width can learn from."""
    require_columns(rows, ["label", "inputs"])
    return rows.filter(is_usable_sql(width, n_labels))


def with_holdout_flag(rows: DataFrame) -> DataFrame:
    """Mark the last fifth of each symbol's train rows in a stored matrix as ``held_out``."""
    train = with_group_row_index(
        rows.filter("split = 'train'"), ["symbol"], ["date_time", "row_id"]
    )
    marked = train.selectExpr(
        *map(quoted, rows.columns), f"{_is_holdout_sql('group_size')} AS held_out"
    )
    # As a constant, the split lets a later filter for other rows skip the stored train rows unread.
    marked = marked.withColumn("split", F.lit("train"))
    return marked.unionByName(
        rows.filter("NOT split <=> 'train'").selectExpr("*", "false AS held_out")
    )


def chronological_split(bars: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Add ``row_idx`` and ``split``: the first ``floor(ratio * N)`` of a symbol's rows train, the rest test."""
    placed = with_series(bars, {"row_idx": ROW_IDX, "_n_rows": LENGTH})
    return placed.selectExpr(
        "* EXCEPT (_n_rows)", _split(_train_size_sql("_n_rows", ratio))
    )


def summarize_splits(rows: DataFrame) -> DataFrame:
    """Per symbol and split: the number of rows and their first and last time."""
    return rows.groupBy("symbol", "split").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(date_time) AS first_time"),
        F.expr("max(date_time) AS last_time"),
    )


def compute_split_cutoffs(bars: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Per symbol: the time of its first test bar under :func:`chronological_split`, and the sizes of the splits."""
    placed = select_series(bars, {"n_train": ROW_IDX, "n_bars": LENGTH})
    return placed.filter(f"n_train = {_train_size_sql('n_bars', ratio)}").selectExpr(
        "symbol",
        "n_bars",
        "date_time AS cutoff_time",
        "n_train",
        "n_bars - n_train AS n_test",
    )


def split_at_shared_cutoff(
    bars: DataFrame, horizon: int, ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Split all symbols at the one moment before which ``ratio`` of the labelled bars lie.

    Bars before it whose label, ``horizon`` bars on, is at or after it are ``purged``, so that a
    pooled model learns nothing from the test period.
    """
    _validate_ratio(ratio)
    labeled = with_series(bars, {"label_time": lead("date_time", horizon)})
    labeled = materialize(labeled.filter("label_time IS NOT NULL"))
    return labeled.withColumn(
        "cutoff_time", F.lit(_find_time_quantile(labeled, ratio)).cast("timestamp_ntz")
    ).selectExpr(
        "*",
        "CASE WHEN date_time >= cutoff_time THEN 'test' WHEN label_time >= cutoff_time THEN 'purged' "
        "ELSE 'train' END AS split",
    )


def _find_time_quantile(rows: DataFrame, share: float) -> str | None:
    """The exact ``date_time`` at position ``floor(share * N)`` in sorted order, found without sorting.

    Rows are counted by day, then by second within the one day that matters, then by instant
    within that second. The calendar bounds each of these tallies.
    """
    position = None
    for bucket in (
        ["date(date_time)"],
        ["hour(date_time)", "minute(date_time)", "second(date_time)"],
        ["date_time"],
    ):
        counted = rows.groupBy(*map(F.expr, bucket)).agg(
            F.expr("count(*) AS size"),
            F.expr("min(date_time) AS lo"),
            F.expr("max(date_time) AS hi"),
        )
        tally = (
            counted.orderBy("lo")
            .selectExpr("size", "string(lo) AS lo", "string(hi) AS hi")
            .collect()
        )
        if not tally:
            return None
        starts = list(accumulate((entry.size for entry in tally), initial=0))
        position = math.floor(share * starts[-1]) if position is None else position
        place = bisect_right(starts, position) - 1
        found = tally[place]
        position = position - starts[place]
        if found.lo == found.hi:
            break
        rows = rows.filter(
            f"date_time BETWEEN TIMESTAMP_NTZ '{found.lo}' AND TIMESTAMP_NTZ '{found.hi}'"
        )
    return found.lo


def _validate_ratio(ratio: float) -> None:
    if not 0 < ratio < 1:
        raise ValueError(f"the train ratio must lie between 0 and 1, got {ratio}")


def _train_size_sql(n_rows: str, ratio: float) -> str:
    _validate_ratio(ratio)
    return f"floor(({n_rows}) * {double(ratio)})"


def _split(n_train: str) -> str:
    return f"IF(row_idx < {n_train}, 'train', 'test') AS split"


def _is_holdout_sql(n_train: str) -> str:
    return f"(row_idx < {n_train} AND row_idx >= {n_train} - {n_train} DIV {_HOLDOUT_DIVISOR})"
