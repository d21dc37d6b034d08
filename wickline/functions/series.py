"""Lag, lead and rolling window expressions over bars.

A :class:`Series` is a SQL expression together with the helper columns it reads. Every helper
declares its lookback and lookahead in bars, which tells
:func:`wickline.operators.series.select_series` how much adjacent chunks must overlap.

Windows are measured in bars, not minutes, and a rolling statistic is null unless its window is
complete and has no nulls. Wherever a series is expected, a string names an input column.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

from wickline.functions.numeric import BASIS_POINTS, double, quoted

# Segments are already in time order. Ordering by them too lets chunk and segment windows share one sort.
CHUNK_WINDOW = "PARTITION BY symbol, _chunk ORDER BY _segment, date_time"
_NAN = "double('nan')"


@dataclass(frozen=True)
class Series:
    """A per-bar SQL expression over the input columns ``reads`` and the helper columns ``needs``."""

    sql: str
    reads: frozenset[str] = frozenset()
    needs: frozenset[HelperColumn] = frozenset()


class HelperColumn:
    """An intermediate column, named by a hash of its SQL so that duplicates are computed only once."""

    def __init__(self, label: str, source: Series, before: int = 0, after: int = 0):
        self.name = f"_{label}_{hashlib.sha256(source.sql.encode()).hexdigest()[:10]}"
        self.source = source
        self.windowed = before + after > 0
        self.before = before
        self.after = after

    def __eq__(self, other: object) -> bool:
        return isinstance(other, HelperColumn) and other.name == self.name

    def __hash__(self) -> int:
        return hash(self.name)

    @property
    def series(self) -> Series:
        """A series that references this column, for use in other formulas."""
        return Series(self.name, self.source.reads, frozenset([self]))


def as_series(value: Series | str) -> Series:
    """Convert an input column name to a series. A series is returned unchanged."""
    return (
        value
        if isinstance(value, Series)
        else Series(quoted(value), frozenset([value]))
    )


class _RowNumber(HelperColumn):
    """Row index counted from ``_start_idx``, the index of a chunk's first bar, including overlap rows."""

    def __init__(self) -> None:
        super().__init__(
            "row_idx", Series(f"_start_idx + row_number() OVER ({CHUNK_WINDOW}) - 1")
        )
        self.name = "_row_idx"
        self.windowed = True


ROW_IDX = _RowNumber().series
"""The zero-based index of a bar in its symbol's series."""

LENGTH = as_series("_length")
"""The number of bars in the symbol's series."""


def formula(template: str, *args: Series | str, **kwargs: Series | str) -> Series:
    """Build a row-wise Spark SQL expression over other series, e.g. ``formula("{a} - {b}", a="high", b="low")``.

    Columns must be passed through placeholders, because only those columns are included in the shuffle.
    """
    positional_series = [as_series(value) for value in args]
    named_series = {key: as_series(value) for key, value in kwargs.items()}
    operands = [*positional_series, *named_series.values()]
    sql = template.format(
        *(operand.sql for operand in positional_series),
        **{key: operand.sql for key, operand in named_series.items()},
    )
    return Series(
        f"({sql})",
        frozenset().union(*(operand.reads for operand in operands)),
        frozenset().union(*(operand.needs for operand in operands)),
    )


def as_helper_column(value: Series | str) -> Series:
    """Wrap a formula in a helper column so that it can be reused. Column references need no wrapping."""
    series = as_series(value)
    return (
        HelperColumn("value", series).series if series.sql.startswith("(") else series
    )


def collect_helpers(series: Iterable[Series]) -> set[HelperColumn]:
    """Return all helper columns that the series depend on, directly or transitively."""
    visited: set[HelperColumn] = set()
    frontier = {helper for expr in series for helper in expr.needs}
    while frontier:
        visited |= frontier
        frontier = {dep for helper in frontier for dep in helper.source.needs} - visited
    return visited


def required_overlap(helpers: set[HelperColumn]) -> tuple[int, int]:
    """Return the maximum lookback and lookahead, in bars, over all dependency chains among the helpers."""

    @cache
    def get_max_offset(helper: HelperColumn, direction: str) -> int:
        return getattr(helper, direction) + max(
            (get_max_offset(dep, direction) for dep in helper.source.needs & helpers),
            default=0,
        )

    before, after = (
        max((get_max_offset(helper, direction) for helper in helpers), default=0)
        for direction in ("before", "after")
    )
    return before, after


def lag(value: Series | str, bars: int = 1) -> Series:
    """Return the value ``bars`` bars earlier."""
    _require_min_bars(bars, 0)
    if bars == 0:
        return as_helper_column(value)
    return HelperColumn(
        "lag",
        formula(f"lag({{}}, {bars}) OVER ({CHUNK_WINDOW})", as_helper_column(value)),
        before=bars,
    ).series


def lead(value: Series | str, bars: int = 1) -> Series:
    """Return the value ``bars`` bars later."""
    _require_min_bars(bars, 1)
    return HelperColumn(
        "lead",
        formula(f"lead({{}}, {bars}) OVER ({CHUNK_WINDOW})", as_helper_column(value)),
        after=bars,
    ).series


def difference(value: Series | str) -> Series:
    """Return the current value minus the previous value."""
    return formula("{} - {}", as_helper_column(value), lag(value))


def relative_to(value: Series | str, base: Series | str) -> Series:
    """Return ``value / base - 1``, or null where the base is zero."""
    return formula("try_divide({}, {}) - 1", value, base)


def pct_change(value: Series | str, bars: int = 1) -> Series:
    """Return the relative change over the last ``bars`` bars, as a fraction."""
    return relative_to(as_helper_column(value), lag(value, bars))


def to_bps(fraction: Series) -> Series:
    """Convert a fraction to basis points."""
    return formula(f"{{}} * {BASIS_POINTS}", fraction)


def rolling_sum(value: Series | str, bars: int) -> Series:
    """Return the sum over the current bar and the ``bars - 1`` preceding bars."""
    return _nan_as_null(_window_sum(_null_as_nan(value), bars))


def rolling_mean(value: Series | str, bars: int) -> Series:
    """Return the mean over the current bar and the ``bars - 1`` preceding bars. Exact for a constant window."""
    return _nan_as_null(_window_mean(_null_as_nan(value), bars))


def rolling_std(value: Series | str, bars: int) -> Series:
    """Return the sample standard deviation over the window. A constant window gives exactly zero."""
    _require_min_bars(bars, 2)
    return formula(
        f"sqrt({{}} / {bars - 1})",
        _nan_as_null(_sum_squared_deviations(_null_as_nan(value), bars)),
    )


def rolling_max(value: Series | str, bars: int) -> Series:
    """Return the maximum over the current bar and the ``bars - 1`` preceding bars."""
    return _nan_as_null(_window_max(_null_as_nan(value), bars))


def rolling_min(value: Series | str, bars: int) -> Series:
    """Return the minimum over the current bar and the ``bars - 1`` preceding bars."""
    return formula("0 - {}", rolling_max(formula("-{}", value), bars))


# Spark re-aggregates a sliding frame for every row, at a cost that grows with its width. The
# functions below combine lagged results of shorter windows instead: 60 bars take nine lags, and
# the 15-bar statistics are computed as a by-product. Internally, nulls are encoded as NaN, which
# propagates through arithmetic and ``greatest`` without null checks in the generated code.


def _null_as_nan(value: Series | str) -> Series:
    return as_helper_column(formula(f"coalesce(double({{}}), {_NAN})", value))


def _nan_as_null(value: Series) -> Series:
    return formula("nanvl({}, NULL)", value)


def _subwindow_widths(bars: int) -> list[int]:
    """Split a window into subwindow widths, most recent first: 60 into 4 x 15, 15 into 3 x 5."""
    _require_min_bars(bars, 1)
    for count in (4, 3, 5, 2):
        if bars % count == 0:
            return [bars // count] * count
    return [1, bars - 1]


def _pieces(
    statistic: Callable[[Series, int], Series], value: Series, bars: int
) -> list[Series]:
    """Return the statistic for each subwindow of a window of ``bars`` bars."""
    widths = _subwindow_widths(bars)
    return [
        _lag_or_nan(statistic(value, width), offset)
        for width, offset in zip(widths, accumulate(widths, initial=0))
    ]


def _lag_or_nan(value: Series, bars: int) -> Series:
    is_constant = not (value.reads or value.needs)
    if bars == 0 or is_constant:
        return value
    return HelperColumn(
        "lag",
        formula(f"lag({{}}, {bars}, {_NAN}) OVER ({CHUNK_WINDOW})", value),
        before=bars,
    ).series


def _add_terms(terms: list[Series]) -> Series:
    return formula(" + ".join("{}" for _ in terms), *terms)


@cache
def _window_sum(value: Series, bars: int) -> Series:
    return (
        value
        if bars == 1
        else as_helper_column(_add_terms(_pieces(_window_sum, value, bars)))
    )


@cache
def _window_max(value: Series, bars: int) -> Series:
    if bars == 1:
        return value
    subwindow_maxima = _pieces(_window_max, value, bars)
    return as_helper_column(
        formula(
            f"greatest({', '.join('{}' for _ in subwindow_maxima)})", *subwindow_maxima
        )
    )


@cache
def _window_mean(value: Series, bars: int) -> Series:
    if bars == 1:
        return value
    latest_mean, *earlier_means = _pieces(_window_mean, value, bars)
    weights = [double(width / bars) for width in _subwindow_widths(bars)[1:]]
    weighted_deltas = [
        formula(f"{weight} * ({{}} - {{}})", mean, latest_mean)
        for weight, mean in zip(weights, earlier_means)
    ]
    return as_helper_column(
        formula("{} + {}", latest_mean, _add_terms(weighted_deltas))
    )


@cache
def _sum_squared_deviations(value: Series, bars: int) -> Series:
    """Sum the squared deviations within subwindows and between their means (Chan, Golub and LeVeque, 1979)."""
    if bars == 1:
        return Series("0D")
    between_terms = [
        formula(
            f"{width} * ({{piece}} - {{whole}}) * ({{piece}} - {{whole}})",
            piece=subwindow_mean,
            whole=_window_mean(value, bars),
        )
        for width, subwindow_mean in zip(
            _subwindow_widths(bars), _pieces(_window_mean, value, bars)
        )
    ]
    return as_helper_column(
        _add_terms(_pieces(_sum_squared_deviations, value, bars) + between_terms)
    )


def _require_min_bars(bars: int, min_bars: int) -> None:
    if bars < min_bars:
        raise ValueError(f"the number of bars must be at least {min_bars}, got {bars}")
