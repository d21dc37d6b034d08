"""Evaluate series (shifts, trailing windows, recurrences) over bars, entirely in the JVM.

The input must be unique on ``symbol`` and ``date_time``. The bars are shuffled once regardless of
the number of series requested, and each symbol's history is split into chunks that are processed
in parallel.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from itertools import batched, zip_longest
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.fence import pushdown_barrier
from wickline.functions.numeric import quoted
from wickline.functions.recurrences import ColumnExprs, Recurrence
from wickline.functions.series import (
    LENGTH,
    ROW_IDX,
    HelperColumn,
    Series,
    as_series,
    formula,
    collect_helpers,
    required_overlap,
    as_helper_column,
)
from wickline.operators.chunks import (
    CHUNK_KEY,
    IS_OWN_BAR,
    partition_by_chunk,
    join_chunk_metadata,
    build_overlapping_chunks,
)
from wickline.schemas import BAR_KEY, require_columns

_IMPLICIT_COLUMNS = {*BAR_KEY, *CHUNK_KEY, *LENGTH.reads}
_RECURRENCES_PER_METHOD = 4


def select_series(
    bars: DataFrame,
    columns: Mapping[str, Series | str],
    history: DataFrame | None = None,
) -> DataFrame:
    """Return one row per bar with ``symbol``, ``date_time`` and the named series.

    For incremental processing, select :meth:`IncrementalState.columns` in both runs and pass the
    previous run's :meth:`IncrementalState.tail` as ``history``. If ``_chunk`` is also selected,
    a later call on the result reuses its partitioning and avoids a shuffle.
    """
    # Wrapping the outputs as helper columns evaluates them as early as possible, which keeps the rows narrow.
    outputs = {name: as_helper_column(value) for name, value in columns.items()}
    input_cols = _get_input_columns(outputs.values())
    require_columns(bars, [*BAR_KEY, *input_cols])
    pending = collect_helpers(outputs.values())
    lookback, lookahead = required_overlap(pending)
    needs_ordering = lookback or lookahead or _depends_on_position(outputs.values())

    df = bars.selectExpr(
        *BAR_KEY, *map(quoted, input_cols), *{"_chunk"}.intersection(bars.columns)
    )
    if needs_ordering:
        df = build_overlapping_chunks(df, lookback, lookahead, history)
        pending |= ROW_IDX.needs
    elif "_chunk" in columns:
        df = partition_by_chunk(df)
    while pending:
        ready = _select_next_helpers(pending)
        pending = pending.difference(ready)
        if isinstance(ready[0], Recurrence):
            df = _scan_recurrences(
                df, ready, lead_in=required_overlap(pending)[0], history=history
            )
        else:
            df = _add_columns(df, {helper.name: helper.source.sql for helper in ready})
    if needs_ordering:
        df = df.filter(IS_OWN_BAR)
    # Aliasing ``_chunk``, even to its own name, would make a checkpoint lose the partitioning information.
    output_exprs = (
        name if name == "_chunk" else f"{series.sql} AS {quoted(name)}"
        for name, series in outputs.items()
    )
    return df.selectExpr(*BAR_KEY, *output_exprs)


def with_series(bars: DataFrame, columns: Mapping[str, Series | str]) -> DataFrame:
    """Append the named series to the existing columns of ``bars``."""
    passthrough_cols = {name: name for name in bars.columns if name not in BAR_KEY}
    return select_series(bars, {**passthrough_cols, **columns})


def with_row_index(bars: DataFrame) -> DataFrame:
    """Add ``row_idx``, a consecutive zero-based index of each symbol's bars in time order."""
    return with_series(bars, {"row_idx": ROW_IDX})


def get_boundary_bars(bars: DataFrame, count: int, newest: bool = False) -> DataFrame:
    """Return each symbol's ``count`` earliest or newest bars, with ``place`` as the 1-based rank from that end.

    For small counts, Spark's window group limit prunes each task's rows before the shuffle. Above
    that threshold a window would put a whole symbol in one task, so the bars are numbered in chunks instead.
    """
    if count <= int(
        bars.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window_spec = (
            f"PARTITION BY symbol ORDER BY date_time {'DESC' if newest else 'ASC'}"
        )
        ranked_df = bars.selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
    else:
        rank = (
            formula("{} - {}", LENGTH, ROW_IDX)
            if newest
            else formula("{} + 1", ROW_IDX)
        )
        # Nest the input columns in a struct so they cannot collide with internal ones, as a history's ``_row_idx`` would.
        nested_df = with_series(
            bars.selectExpr(*BAR_KEY, "struct(*) AS row"), {"place": rank}
        )
        ranked_df = nested_df.select("row.*", "place")
    return ranked_df.filter(f"place <= {count}").withColumn(
        "place", F.expr("bigint(place)")
    )


class IncrementalState:
    """Defines the state to persist between runs to extend the same series with newer bars."""

    def __init__(self, series_list: Iterable[Series]):
        self._series = list(series_list)
        helpers = collect_helpers(self._series)
        lookback, lookahead = required_overlap(helpers)
        if lookahead or any(LENGTH.reads <= series.reads for series in self._series):
            raise ValueError(
                "a series that depends on later bars cannot be extended bar by bar"
            )
        self.bars_needed = lookback + 1
        self.remembers_everything = _depends_on_position(self._series)
        recurrences = _get_recurrences(helpers)
        self.state_types = {"_row_idx": "BIGINT"} | {
            rec.name: rec.state_type for rec in recurrences
        }
        self._states = {"_row_idx": ROW_IDX} | {
            rec.name: rec.series for rec in recurrences
        }

    def columns(self) -> dict[str, Series]:
        """Return the input columns, row index and recurrence states to select along with the series."""
        return {
            name: as_series(name) for name in _get_input_columns(self._series)
        } | self._states

    def tail(self, df: DataFrame) -> DataFrame:
        """Return the latest rows per symbol that the next run needs as history."""
        state_df = df.selectExpr(*BAR_KEY, *map(quoted, self.columns()))
        return get_boundary_bars(state_df, self.bars_needed, newest=True).drop("place")


def _get_input_columns(series_list: Iterable[Series]) -> list[str]:
    return sorted(
        {name for series in series_list for name in series.reads} - _IMPLICIT_COLUMNS
    )


def _depends_on_position(series_list: Collection[Series]) -> bool:
    """Return whether any series has an unbounded dependency, so that adding a distant bar can change its value."""
    helpers = collect_helpers(series_list)
    return (
        bool(_get_recurrences(helpers))
        or ROW_IDX.needs <= helpers
        or any(LENGTH.reads <= series.reads for series in series_list)
    )


def _get_recurrences(helpers: Iterable[HelperColumn]) -> list[Recurrence]:
    return sorted(
        (helper for helper in helpers if isinstance(helper, Recurrence)),
        key=attrgetter("name"),
    )


def _select_next_helpers(pending: set[HelperColumn]) -> list[HelperColumn]:
    """Return the cheapest helpers whose dependencies are met, deferring expensive ones so they share a pass."""

    def get_cost(helper: HelperColumn) -> int:
        return 2 if isinstance(helper, Recurrence) else int(helper.windowed)

    ready = [helper for helper in pending if pending.isdisjoint(helper.source.needs)]
    min_cost = min(map(get_cost, ready))
    return sorted(
        (helper for helper in ready if get_cost(helper) == min_cost),
        key=attrgetter("name"),
    )


def _add_columns(df: DataFrame, columns: ColumnExprs) -> DataFrame:
    return df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in columns.items()))


def _add_column_sequences(
    df: DataFrame, sequences: Iterable[list[ColumnExprs]]
) -> DataFrame:
    for groups in zip_longest(*sequences, fillvalue={}):
        df = _add_columns(df, _merge_column_groups(groups))
    return df


def _merge_column_groups(groups: Iterable[ColumnExprs]) -> ColumnExprs:
    return {name: sql for group in groups for name, sql in group.items()}


def _scan_recurrences(
    df: DataFrame,
    recurrences: list[Recurrence],
    lead_in: int,
    history: DataFrame | None,
) -> DataFrame:
    """Add recurrence state columns for each chunk's own bars and the ``lead_in`` bars preceding them."""
    df = _assign_segments(df, min(rec.segment_rows for rec in recurrences), lead_in)
    df = _add_column_sequences(df, (rec.within_segment() for rec in recurrences))
    start_states_df = _compute_segment_start_states(
        df.filter("_ends_segment"), recurrences, lead_in, history
    )
    df = join_chunk_metadata(df, start_states_df).selectExpr(
        "* EXCEPT (_starts)", "get(_starts, _segment) AS _start"
    )
    # The state corrections are large expressions. Too many of them, or copies inlined into a caller's filter,
    # would make a generated method too large for the JVM to compile; each pushdown barrier starts a new method.
    for batch in batched(recurrences, _RECURRENCES_PER_METHOD):
        df = _add_columns(
            df,
            {name: f"_start.{name}" for rec in batch for name in rec.entering.values()},
        )
        df = df.selectExpr(
            "*",
            pushdown_barrier(_merge_column_groups(rec.true_state() for rec in batch)),
        )
    return df.selectExpr(
        "* EXCEPT (_start)",
        *(f"{rec.packed_state()} AS {rec.name}" for rec in recurrences),
    )


def _assign_segments(df: DataFrame, max_segment_rows: int, lead_in: int) -> DataFrame:
    """Assign segment and step numbers within each chunk, counting from the start of its lead-in.

    State carries over at the bar just before the next chunk's lead-in, so ``_ends_segment`` marks
    that bar as the end of a chunk's last segment, although the segment also includes the few bars after it.
    """
    if lead_in > max_segment_rows // 2:
        raise ValueError(
            f"windows over this exponential mean may look back {max_segment_rows // 2} bars, not {lead_in}; "
            "compute the mean in a call of its own and window over the resulting column"
        )
    segment_size = max_segment_rows - lead_in
    offset = f"(_row_idx - _first_idx + {lead_in})"
    last_offset = "(_last_idx - _first_idx)"
    segment_sql = f"int(least({offset}, {last_offset}) DIV {segment_size})"
    columns = {
        "_segment": segment_sql,
        "_step": f"{offset} - {segment_sql} * {segment_size}L + 1",
        "_ends_segment": f"{offset} = {last_offset} OR ({offset} < {last_offset} AND ({offset} + 1) % {segment_size} = 0)",
    }
    return df.filter(f"{offset} >= 0").withColumns(
        {name: F.expr(sql) for name, sql in columns.items()}
    )


def _compute_segment_start_states(
    segment_ends_df: DataFrame,
    recurrences: list[Recurrence],
    lead_in: int,
    history: DataFrame | None,
) -> DataFrame:
    """Run a prefix scan over the segments' last rows and return each chunk's segment start states as ``_starts``."""
    summary_exprs = [f"{rec.summarise()} AS {rec.summary}" for rec in recurrences]
    segments_df = segment_ends_df.selectExpr(
        *CHUNK_KEY, "_segment", "_row_idx", *summary_exprs
    )
    if history is not None:
        segments_df = segments_df.unionByName(
            _history_to_segment(history, recurrences, lead_in), allowMissingColumns=True
        )
    segments_df = _add_column_sequences(
        segments_df, (rec.across_segments() for rec in recurrences)
    )
    start_state_cols = ", ".join(
        name for rec in recurrences for name in rec.entering.values()
    )
    sorted_states_sql = f"sort_array(collect_list(struct(_segment, struct({start_state_cols}) AS start)))"
    return segments_df.groupBy(*CHUNK_KEY).agg(
        F.expr(f"{sorted_states_sql}.start AS _starts")
    )


def _history_to_segment(
    history: DataFrame, recurrences: list[Recurrence], lead_in: int
) -> DataFrame:
    """Represent all bars before the first new segment as one synthetic segment that ends in the stored states."""
    history_df = history.selectExpr(
        "*", f"max(_row_idx) OVER (PARTITION BY symbol) - {lead_in} AS _handover"
    )
    summary_exprs = [
        f"named_struct('state', {rec.name}) AS {rec.summary}" for rec in recurrences
    ]
    return history_df.filter("_row_idx = _handover").selectExpr(
        "symbol", "_row_idx", *summary_exprs
    )
