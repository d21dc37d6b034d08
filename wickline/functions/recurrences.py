"""Cumulative aggregates and exponential moving averages over a symbol's full history.

These are computed as a parallel scan (Blelloch, "Prefix Sums and Their Applications", 1990).
A series is split into segments, and window functions evaluate each segment from an empty state.
The last rows of the segments are then combined to find each segment's initial state, which is
used to correct every row. The result matches a single sequential pass, up to rounding.

Within a segment, ``y[t] = d * y[t-1] + x[t]`` is the running sum of ``x / d^t`` times ``d^t``,
where the column ``_step`` counts ``t`` from 1. Segments are kept short enough for ``d^t`` to stay
far from underflow, and it is scaled up by a power of two, so that no finite value overflows when
divided by it. The trade-off is that differences below about 1e-220 are lost.
"""

from __future__ import annotations

import math
import sys
from abc import ABC, abstractmethod
from dataclasses import replace
from typing import NamedTuple

from wickline.functions.numeric import double
from wickline.functions.series import (
    CHUNK_WINDOW,
    ROW_IDX,
    HelperColumn,
    Series,
    formula,
    lag,
    as_helper_column,
)

ColumnExprs = dict[str, str]
"""Mapping of column or struct field names to their SQL expressions."""

_SEGMENT_WINDOW = "PARTITION BY symbol, _chunk, _segment ORDER BY date_time"
_CROSS_SEGMENT_WINDOW = "PARTITION BY symbol ORDER BY _row_idx"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_MIN_SEGMENT_WEIGHT = 1e-100
_SCALE_FACTOR = double(2.0**340)
_SMALLEST_DOUBLE = math.ulp(0.0)
_MISSING_VALUE_ERROR = (
    "an exponential mean met a missing value; seeded_mean allows for those"
)


class Recurrence(HelperColumn, ABC):
    """Base class for a running state whose fields are all null while the state is empty.

    ``state`` is the segment-local state, computed from an empty initial state, and ``response``
    describes how it depends on the initial state. Both read the columns of :meth:`within_segment`.
    The helper's own column holds the corrected state as a struct, for persistence; formulas use
    :meth:`field`.
    """

    field_types: ColumnExprs
    state: ColumnExprs
    response: ColumnExprs
    segment_rows: int = sys.maxsize

    @property
    def state_type(self) -> str:
        return (
            "STRUCT<"
            + ", ".join(
                f"{field}: {data_type}" for field, data_type in self.field_types.items()
            )
            + ">"
        )

    @property
    def summary(self) -> str:
        """Name of the column that holds ``state`` and ``response`` at the end of a segment."""
        return f"{self.name}_summary"

    @property
    def entering(self) -> ColumnExprs:
        """Names of the columns that hold a segment's initial state, keyed by field."""
        return {field: f"{self.name}_entering_{field}" for field in self.state}

    def field(self, name: str) -> Series:
        """Return one field of each bar's corrected state."""
        return replace(self.series, sql=f"{self.name}_true_{name}")

    @abstractmethod
    def within_segment(self) -> list[ColumnExprs]:
        """Return the per-bar columns in groups: row-wise expressions first, then one group per window layer."""

    @abstractmethod
    def across_segments(self) -> list[ColumnExprs]:
        """Return the column groups that derive ``entering`` from the segments' ``summary``, in evaluation order."""

    @abstractmethod
    def correct(
        self, start: ColumnExprs, state: ColumnExprs, response: ColumnExprs
    ) -> ColumnExprs:
        """Return ``state`` corrected for the initial state ``start``, assuming neither is empty."""

    def summarise(self) -> str:
        """Return the SQL for ``summary``, which is null for a segment that leaves the state unchanged."""
        field_groups = {"state": self.state, "response": self.response}
        summary = _named_struct(
            {
                name: _named_struct(fields)
                for name, fields in field_groups.items()
                if fields
            }
        )
        return f"IF({next(iter(self.state.values()))} IS NULL, NULL, {summary})"

    def true_state(self) -> ColumnExprs:
        """Return the corrected state columns that :meth:`field` reads, computed from ``entering``."""
        fields = self._advance(self.entering, self.state, self.response)
        return {self.field(name).sql: sql for name, sql in fields.items()}

    def packed_state(self) -> str:
        """Return the SQL that packs the corrected state into the helper's struct column."""
        return _named_struct({name: self.field(name).sql for name in self.state})

    def _advance(
        self, start: ColumnExprs, state: ColumnExprs, response: ColumnExprs
    ) -> ColumnExprs:
        corrected = self.correct(start, state, response)
        return {
            field: f"coalesce({corrected[field]}, {state[field]}, {start[field]})"
            for field in state
        }


class _RunningAggregate(Recurrence):
    """A running ``sum`` or ``max`` that skips missing values."""

    def __init__(
        self, agg_func: str, merge_template: str, value: Series | str, value_type: str
    ):
        super().__init__(
            f"running_{agg_func}",
            as_helper_column(formula(f"CAST({{}} AS {value_type})", value)),
        )
        self._aggregate = agg_func
        self._merge = merge_template
        self.field_types = {"value": value_type}
        self.state = {"value": f"{self.name}_value"}
        self.response = {}

    def within_segment(self) -> list[ColumnExprs]:
        return [
            {},
            {
                self.state["value"]: _cumulative_in_segment(
                    f"{self._aggregate}({self.source.sql})"
                )
            },
        ]

    def across_segments(self) -> list[ColumnExprs]:
        preceding_agg = f"{self._aggregate}({self.summary}.state.value) OVER ({_CROSS_SEGMENT_WINDOW} {_PRECEDING_FRAME})"
        return [{self.entering["value"]: preceding_agg}]

    def correct(
        self, start: ColumnExprs, state: ColumnExprs, response: ColumnExprs
    ) -> ColumnExprs:
        return {"value": self._merge.format(start["value"], state["value"])}


class _DecayingRecurrence(Recurrence, ABC):
    """A recurrence whose previous state is multiplied by one of the ``decays`` at every step."""

    def __init__(self, label: str, source: Series, decays: list[float]):
        super().__init__(label, source)
        self.segment_rows = int(math.log(_MIN_SEGMENT_WEIGHT, min(decays)))
        self._memory = math.ceil(math.log(_SMALLEST_DOUBLE, max(decays)))

    def across_segments(self) -> list[ColumnExprs]:
        return self._chained(steps_so_far="_row_idx")

    def _chained(self, steps_so_far: str) -> list[ColumnExprs]:
        """Fold each segment with its predecessors, looking back until their weight underflows to zero."""
        lookback_window = f"PARTITION BY symbol ORDER BY {steps_so_far} RANGE BETWEEN {self._memory} PRECEDING AND CURRENT ROW"
        segment_fields = _fields("part.state", self.state), _fields(
            "part.response", self.response
        )
        merge_expr = _named_struct(
            self._advance(_fields("reached", self.state), *segment_fields)
        )
        summaries = f"collect_list({self.summary}) OVER ({lookback_window})"
        end_state_col = f"{self.name}_leaving"
        prev_state_col = f"{self.name}_before"
        return [
            {
                end_state_col: f"aggregate({summaries}, CAST(NULL AS {self.state_type}), (reached, part) -> {merge_expr})"
            },
            {prev_state_col: f"lag({end_state_col}) OVER ({_CROSS_SEGMENT_WINDOW})"},
            {
                name: f"{prev_state_col}.{field}"
                for field, name in self.entering.items()
            },
        ]


class _EmaTerms:
    """SQL expressions for an exponential moving average (EMA) with normalised weights.

    The EMA is tracked as its distance from the latest value and updated from first differences.
    This preserves precision at any price level, and a constant series gives exactly zero. ``fade``
    is the cumulative decay ``d^t`` within the segment, and ``normaliser`` scales the weights so far
    to sum to 1.
    """

    def __init__(self, span: int, first_diff: Series):
        if span < 2 or span != int(span):
            raise ValueError(f"a span must be a whole number of at least 2, got {span}")
        self.span = int(span)
        self.decay = 1 - 2 / (span + 1)
        self.newest_weight = double(1 - self.decay)
        self.normaliser = f"{first_diff.sql}_normaliser_{self.span}"
        self.fade = f"{first_diff.sql}_fade_{self.span}"
        self.distance = f"{first_diff.sql}_distance_{self.span}"
        self._step_change = first_diff.sql
        self._log_decay = double(math.log(self.decay))
        self._weight_so_far = f"(1 - exp((_row_idx + 1D) * {self._log_decay}))"

    def weight_columns(self) -> ColumnExprs:
        return {
            self.fade: f"exp(_step * {self._log_decay})",
            self.normaliser: f"1 / {self._weight_so_far}",
        }

    def smoothed(self, value: str) -> str:
        return _decayed_sum(value, self.fade)

    def distance_column(self) -> ColumnExprs:
        checked_diff = (
            f"coalesce({self._step_change}, raise_error('{_MISSING_VALUE_ERROR}'))"
        )
        return {
            self.distance: self.smoothed(
                f"({self.newest_weight} - {self._weight_so_far}) * {checked_diff}"
            )
        }


class _ExponentialMean(_DecayingRecurrence):
    def __init__(self, first_diff: Series, span: int):
        self.span = _EmaTerms(span, first_diff)
        super().__init__(f"ema_{span}", first_diff, [self.span.decay])
        self.field_types = {"distance": "DOUBLE"}
        self.state = {"distance": self.span.distance}
        self.response = {"fade": self.span.fade}

    def within_segment(self) -> list[ColumnExprs]:
        return [self.span.weight_columns(), self.span.distance_column()]

    def correct(
        self, start: ColumnExprs, state: ColumnExprs, response: ColumnExprs
    ) -> ColumnExprs:
        return {
            "distance": f"{state['distance']} + {response['fade']} * {start['distance']}"
        }


class _Macd(_DecayingRecurrence):
    """Fast and slow EMAs of the price, and a signal EMA of their difference.

    All three are linear, so they share one scan. The ``*_echo`` fields hold the contribution to the
    signal per unit of fast or slow distance at the start of the segment.
    """

    def __init__(self, first_diff: Series, fast: int, slow: int, signal: int):
        self.spans = {
            line: _EmaTerms(span, first_diff)
            for line, span in {"fast": fast, "slow": slow, "signal": signal}.items()
        }
        super().__init__(
            f"macd_{fast}_{slow}_{signal}",
            first_diff,
            [terms.decay for terms in self.spans.values()],
        )
        self.field_types = dict.fromkeys(self.spans, "DOUBLE")
        self.state = {line: self.spans[line].distance for line in ("fast", "slow")} | {
            "signal": f"{self.name}_signal"
        }
        self.response = {line: terms.fade for line, terms in self.spans.items()} | {
            f"{line}_echo": f"{self.spans[line].distance}_echo_{signal}"
            for line in ("fast", "slow")
        }

    def within_segment(self) -> list[ColumnExprs]:
        fast, slow, signal = self.spans.values()

        def apply_signal_ema(value: str) -> str:
            return signal.smoothed(f"{signal.newest_weight} * ({value})")

        return [
            fast.weight_columns() | slow.weight_columns() | signal.weight_columns(),
            fast.distance_column() | slow.distance_column(),
            {
                self.state["signal"]: apply_signal_ema(
                    self.gap(fast.distance, slow.distance)
                ),
                self.response["fast_echo"]: apply_signal_ema(
                    f"{fast.fade} * {fast.normaliser}"
                ),
                self.response["slow_echo"]: apply_signal_ema(
                    f"{slow.fade} * {slow.normaliser}"
                ),
            },
        ]

    def gap(self, fast: str, slow: str) -> str:
        """Return the SQL for the fast EMA minus the slow EMA, given their distances."""
        return f"{fast} * {self.spans['fast'].normaliser} - {slow} * {self.spans['slow'].normaliser}"

    def correct(
        self, start: ColumnExprs, state: ColumnExprs, response: ColumnExprs
    ) -> ColumnExprs:
        corrected = {
            line: f"{state[line]} + {response[line]} * {start[line]}" for line in state
        }
        corrected[
            "signal"
        ] += f" + {response['fast_echo']} * {start['fast']} - {response['slow_echo']} * {start['slow']}"
        return corrected


class _RecursiveMean(_DecayingRecurrence):
    """An exponential mean that holds still over missing values and then discounts them all at once.

    A blank segment starts at its ``first`` value, and ``kept`` is the share of that still in the mean.
    """

    def __init__(self, value: Series, gap: Series, period: int, seed_idx: int):
        super().__init__(
            f"recursive_mean_{period}", formula("{}, {}", value, gap), [1 - 1 / period]
        )
        self._value = value.sql
        self._gap = gap.sql
        self._period = period
        self.field_types = {"mean": "DOUBLE", "last_idx": "BIGINT", "seen": "BIGINT"}
        self.response = {
            field: f"{self.name}_{field}"
            for field in ("kept", "first", "first_idx", "steps")
        }
        extra_seed_count = (
            f"IF({self.response['first_idx']} = {seed_idx}, {period - 1}, 0)"
        )
        self.state = {
            "mean": f"{self.name}_mean",
            "last_idx": f"{self.name}_last_idx",
            "seen": f"({self.response['steps']} + {extra_seed_count})",
        }

    def _share_of_old(self, gap: str) -> str:
        alpha = 1 / self._period
        return f"(1 / (1 + {double(alpha)} * exp(({gap}) * {double(-math.log(1 - alpha))})))"

    def within_segment(self) -> list[ColumnExprs]:
        value = self._value
        cumulative_decay_col = self.response["kept"]
        non_null_idx = f"IF({value} IS NULL, NULL, _row_idx)"
        prev_weight_col = f"{self.name}_share_of_old"
        return [
            {
                prev_weight_col: f"IF({self._gap} < _step, {self._share_of_old(self._gap)}, NULL)"
            },
            {
                cumulative_decay_col: f"exp({_cumulative_in_segment(f'sum(coalesce(ln({prev_weight_col}), 0))')})",
                self.response["first"]: _cumulative_in_segment(f"first({value}, true)"),
                self.response["first_idx"]: _cumulative_in_segment(
                    f"min({non_null_idx})"
                ),
                self.response["steps"]: _cumulative_in_segment(f"count({value})"),
                self.state["last_idx"]: _cumulative_in_segment(f"max({non_null_idx})"),
            },
            {
                self.state["mean"]: _decayed_sum(
                    f"{value} * coalesce(1 - {prev_weight_col}, 1)",
                    cumulative_decay_col,
                )
            },
        ]

    def across_segments(self) -> list[ColumnExprs]:
        steps_col = f"{self.name}_steps_so_far"
        step_count = {
            steps_col: f"sum(coalesce({self.summary}.response.steps, 0)) OVER ({_CROSS_SEGMENT_WINDOW} {_CUMULATIVE_FRAME})"
        }
        return [step_count, *self._chained(steps_col)]

    def correct(
        self, start: ColumnExprs, state: ColumnExprs, response: ColumnExprs
    ) -> ColumnExprs:
        gap = f"{response['first_idx']} - {start['last_idx']}"
        start_weight = f"{response['kept']} * {self._share_of_old(gap)}"
        return {
            "mean": f"{state['mean']} + {start_weight} * ({start['mean']} - {response['first']})",
            "last_idx": state["last_idx"],
            "seen": f"{start['seen']} + {state['seen']}",
        }


class MacdLines(NamedTuple):
    """The MACD line (fast EMA minus slow EMA), its signal line, and the difference between the two."""

    macd_line: Series
    signal_line: Series
    divergence: Series


def running_sum(value: Series | str) -> Series:
    """Return the cumulative sum. A null value gives null for that bar without resetting the sum."""
    total = _RunningAggregate(
        "sum", "{} + {}", as_helper_column(value), "DOUBLE"
    ).field("value")
    return formula("IF({} IS NULL, NULL, {})", as_helper_column(value), total)


def running_max(value: Series | str, value_type: str = "DOUBLE") -> Series:
    """Return the cumulative maximum, ignoring nulls."""
    return _RunningAggregate("max", "greatest({}, {})", value, value_type).field(
        "value"
    )


def exponential_mean(value: Series | str, span: int) -> Series:
    """Return the EMA of all values so far, weighted ``(1 - 2 / (span + 1)) ^ age``. A null fails the job."""
    ema = _ExponentialMean(_step_change(value), span)
    return formula(
        f"{{}} + {{}} * {ema.span.normaliser}",
        as_helper_column(value),
        ema.field("distance"),
    )


def macd_lines(
    value: Series | str = "close", fast: int = 12, slow: int = 26, signal: int = 9
) -> MacdLines:
    """Return the three MACD lines, using EMAs as defined by :func:`exponential_mean`."""
    macd = _Macd(_step_change(value), fast, slow, signal)
    macd_line = formula(macd.gap("{}", "{}"), macd.field("fast"), macd.field("slow"))
    signal_line = formula(
        f"{{}} * {macd.spans['signal'].normaliser}", macd.field("signal")
    )
    return MacdLines(macd_line, signal_line, formula("{} - {}", macd_line, signal_line))


def seeded_mean(value: Series | str, period: int, start: int = 0) -> Series:
    """Return the recursive EMA with ``a = 1 / period``, seeded by the simple mean of ``period`` bars from ``start``.

    After ``g`` null bars the next value ``x`` updates ``y`` to ``(w * y + a * x) / (w + a)``
    with ``w = (1 - a) ^ (g + 1)``; a null value carries ``y`` forward. The result is null until
    ``period`` values have been seen, and the seed counts as ``period`` values.
    """
    if period < 2:
        raise ValueError(f"the period must be at least 2, got {period}")
    seed_idx = start + period - 1

    def build_window_column(label: str, template: str) -> Series:
        return HelperColumn(
            label,
            formula(template, x=as_helper_column(value), t=ROW_IDX),
            before=period - 1,
        ).series

    seed = f"avg(IF({{t}} >= {start}, {{x}}, NULL)) OVER ({CHUNK_WINDOW} {_CUMULATIVE_FRAME})"
    seeded = build_window_column(
        "seeded",
        f"CASE WHEN {{t}} > {seed_idx} THEN {{x}} WHEN {{t}} = {seed_idx} THEN {seed} END",
    )
    effective_idx = (
        f"IF({{x}} IS NULL OR {{t}} < {start}, NULL, greatest({{t}}, {seed_idx}))"
    )
    gap = build_window_column(
        "gap",
        f"IF({{t}} > {seed_idx}, {effective_idx} - max({effective_idx}) OVER ({CHUNK_WINDOW} {_PRECEDING_FRAME}), NULL)",
    )
    mean = _RecursiveMean(seeded, gap, period, seed_idx)
    return formula(
        f"IF({{}} >= {period}, {{}}, NULL)", mean.field("seen"), mean.field("mean")
    )


def _step_change(value: Series | str) -> Series:
    return as_helper_column(
        formula("double({0} - coalesce({1}, {0}))", as_helper_column(value), lag(value))
    )


def _cumulative_in_segment(agg_expr: str) -> str:
    return f"{agg_expr} OVER ({_SEGMENT_WINDOW} {_CUMULATIVE_FRAME})"


def _decayed_sum(value: str, cumulative_decay: str) -> str:
    """Return the SQL for a running sum within the segment, weighting each value by the decay since its bar."""
    weight = f"({cumulative_decay} * {_SCALE_FACTOR})"
    return f"{weight} * {_cumulative_in_segment(f'sum(({value}) / {weight})')}"


def _named_struct(fields: ColumnExprs) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def _fields(struct: str, names: ColumnExprs) -> ColumnExprs:
    return {name: f"{struct}.{name}" for name in names}
