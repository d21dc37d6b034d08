"""Split long series into overlapping chunks, so that no symbol has to fit into one task.

Bars are shuffled once, by symbol and two-day period. Each chunk is then aggregated to one row
that holds its size and its first and last few bars (its edges). Only these rows are windowed per symbol
(at most 183 a year), to compute each chunk's offset in the series and its overlap with other chunks. Overlap
is measured in bars, so it spans gaps of any length and any number of nearly empty chunks.

For long windows the edges make up much of a chunk. In that case only the sizes are windowed per symbol,
and the overlap bars are fetched from their source chunks by a join on the chunk key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.fence import pushdown_barrier
from wickline.functions.numeric import quoted
from wickline.functions.times import period_number
from wickline.operators.sizing import estimate_row_count, choose_num_partitions
from wickline.settings import CHUNK_MINUTES

CHUNK_KEY = ["symbol", "_chunk"]
IS_OWN_BAR = "_row_idx BETWEEN _first_idx AND _last_idx"
_HISTORY_CHUNK_ID = -(2**62)
_MAX_EDGE_BARS_PER_SYMBOL_ROW = 128


def partition_by_chunk(df: DataFrame, time_col: str = "date_time") -> DataFrame:
    """Add ``_chunk`` and repartition by the chunk key. Input that has the column is assumed to be partitioned.

    The partition count is based on the size of the source files. Input that is not file-backed is counted first.
    """
    if "_chunk" in df.columns:
        return df
    chunk_id = (
        f"coalesce({period_number(time_col, CHUNK_MINUTES.get(df.sparkSession))}, 0)"
    )
    num_partitions = choose_num_partitions(
        df.sparkSession, estimate_row_count(df) or df.count()
    )
    if num_partitions:
        # Constant folding would drop a literal symbol from later join keys, causing a reshuffle into fewer partitions.
        df = df.selectExpr("* EXCEPT (symbol)", pushdown_barrier({"symbol": "symbol"}))
    # Joins would infer this filter for only one side. Applying it explicitly gives every
    # branch the same plan below the shuffle, so Spark reuses the exchange.
    chunked = df.filter("symbol IS NOT NULL").selectExpr("*", f"{chunk_id} AS _chunk")
    return (
        chunked.repartition(num_partitions, *CHUNK_KEY)
        if num_partitions
        else chunked.repartition(*CHUNK_KEY)
    )


def join_chunk_metadata(chunked: DataFrame, chunk_metadata: DataFrame) -> DataFrame:
    """Left join one metadata row per chunk without shuffling or re-sorting the bars."""
    return chunked.join(chunk_metadata.hint("shuffle_hash"), CHUNK_KEY, "left")


def build_overlapping_chunks(
    bars: DataFrame, before: int, after: int, history: DataFrame | None = None
) -> DataFrame:
    """Partition bars into chunks, each padded with ``before`` preceding and ``after`` following bars.

    Indices refer to the symbol's full series of ``_length`` bars. A chunk's rows begin at
    ``_start_idx``; those from ``_first_idx`` to ``_last_idx`` are its own and the rest are overlap.

    ``history`` holds the last ``before`` bars preceding each symbol's input, with their ``_row_idx``.
    They are used as overlap like any other bars, and row numbering continues from them.
    """
    # A minimum overlap of one bar prevents pruning of the bar struct, so both branches share the shuffle.
    before = max(before, 1)
    value_cols = [
        quoted(name) for name in bars.columns if name not in (*CHUNK_KEY, "date_time")
    ]
    bar_struct = f"struct({', '.join(['date_time', *value_cols])})"
    key_cols = [name for name in CHUNK_KEY if name in bars.columns]
    packed = partition_by_chunk(
        bars.selectExpr(*key_cols, f"{bar_struct} AS _bar"), "_bar.date_time"
    )

    edges = _compute_chunk_edges(packed, before, after)
    if history is not None:
        edges = edges.unionByName(
            _history_to_edges(history, bar_struct), allowMissingColumns=True
        )

    overlap_cols = ["_before", "_after"] if after else ["_before"]
    # Emit the overlap bars with each chunk's first bar; downstream windows sort them into order.
    bar_arrays = ", ".join(
        ["array(_bar)", *(f"coalesce({name}, array())" for name in overlap_cols)]
    )
    compute_layout = (
        _compute_chunk_layout
        if before + after <= _MAX_EDGE_BARS_PER_SYMBOL_ROW
        else _compute_layout_by_reference
    )
    return join_chunk_metadata(packed, compute_layout(edges, before, after)).selectExpr(
        *CHUNK_KEY,
        f"greatest(_first_idx - {before}, 0) AS _start_idx",
        "_first_idx",
        "_last_idx",
        "_length",
        "0 AS _segment",
        f"inline(IF(_bar.date_time = _first_time, concat({bar_arrays}), array(_bar)))",
    )


def _compute_chunk_edges(packed: DataFrame, before: int, after: int) -> DataFrame:
    """Return each chunk's size, first timestamp, and head and tail bars. Null or duplicate timestamps fail the job."""
    chunk_window = "PARTITION BY symbol, _chunk ORDER BY _time"
    has_invalid_time = f"_time IS NULL OR _time = lead(_time) OVER ({chunk_window})"
    error_sql = "raise_error(concat_ws(' ', 'a bar has no date_time or repeats one:', symbol, _time))"
    numbered = packed.selectExpr("*", "_bar.date_time AS _time").selectExpr(
        "*",
        f"row_number() OVER ({chunk_window}) AS _place",
        f"IF({has_invalid_time}, {error_sql}, lead(_time, {before}) OVER ({chunk_window}) IS NULL) AS _in_tail",
    )
    return (
        numbered.filter(f"_in_tail OR _place <= {max(after, 1)}")
        .groupBy(*CHUNK_KEY)
        .agg(
            F.expr("bigint(max(_place)) AS _size"),
            F.expr("min(_time) AS _first_time"),
            F.expr(
                f"sort_array(collect_list(IF(_place <= {after}, _bar, NULL))) AS _head"
            ),
            F.expr("sort_array(collect_list(IF(_in_tail, _bar, NULL))) AS _tail"),
        )
    )


def _history_to_edges(history: DataFrame, bar_struct: str) -> DataFrame:
    """Represent each symbol's history as a synthetic chunk that sorts before all others."""
    return history.groupBy("symbol").agg(
        F.expr(f"{_HISTORY_CHUNK_ID}L AS _chunk"),
        F.expr("max(_row_idx) + 1 AS _size"),
        F.expr(f"sort_array(collect_list({bar_struct})) AS _tail"),
    )


def _compute_chunk_layout(edges: DataFrame, before: int, after: int) -> DataFrame:
    """Return each chunk's index range in the series and the overlap bars on either side of it."""
    window_prefix = (
        "PARTITION BY symbol ORDER BY _chunk ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    by_end = "PARTITION BY symbol ORDER BY _last_idx"
    by_start = "PARTITION BY symbol ORDER BY _first_idx"
    tails = f"flatten(collect_list(_tail) OVER ({by_end} RANGE BETWEEN {before - 1} PRECEDING AND CURRENT ROW))"
    layout = (
        edges.selectExpr(
            "*",
            f"sum(_size) OVER ({window_prefix} CURRENT ROW) - 1 AS _last_idx",
            f"sum(_size) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS _length",
        )
        .selectExpr(
            "*",
            "_last_idx - _size + 1 AS _first_idx",
            f"slice(reverse({tails}), 1, {before}) AS _up_to_end",
        )
        .selectExpr("*", f"lag(_up_to_end) OVER ({by_end}) AS _before")
    )
    if not after:
        return layout
    heads = f"flatten(collect_list(_head) OVER ({by_start} RANGE BETWEEN CURRENT ROW AND {after - 1} FOLLOWING))"
    return layout.selectExpr(
        "*", f"slice({heads}, 1, {after}) AS _from_start"
    ).selectExpr("*", f"lead(_from_start) OVER ({by_start}) AS _after")


def _compute_layout_by_reference(
    edges: DataFrame, before: int, after: int
) -> DataFrame:
    """Run :func:`_compute_chunk_layout` on chunk ids instead of bars, then join the overlap bars back in."""
    # Referencing the bars prevents column pruning in this branch, so it shares the other branches' shuffle.
    placeholders = {
        edge_col: F.expr(f"IF(size({edge_col}) > 0, array(_chunk), array())")
        for edge_col in ("_head", "_tail")
    }
    id_layout = layout = _compute_chunk_layout(
        edges.withColumns(placeholders), before, after
    )
    for overlap_col, edge_col, count in [
        ("_before", "_tail", before),
        ("_after", "_head", after),
    ]:
        if not count:
            continue
        chunk_pairs = id_layout.selectExpr(
            "symbol", "_chunk AS _borrower", f"explode({overlap_col}) AS _chunk"
        )
        chunk_pairs = chunk_pairs.join(
            edges.select(*CHUNK_KEY, edge_col).hint("merge"), CHUNK_KEY
        )
        nearest_bars = f"slice(sort_array(flatten(collect_list({edge_col})), {edge_col == '_head'}), 1, {count}) AS {overlap_col}"
        overlap = chunk_pairs.groupBy("symbol", F.expr("_borrower AS _chunk")).agg(
            F.expr(nearest_bars)
        )
        layout = layout.drop(overlap_col).join(overlap.hint("merge"), CHUNK_KEY, "left")
    return layout
