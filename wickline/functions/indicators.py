"""Technical indicators, labels and signals with configurable periods.

Oscillators are centred on zero. The relative strength index, the directional index and the
crossover rule differ from their textbook definitions, as described in their docstrings.
"""

from __future__ import annotations

from typing import NamedTuple

from wickline.functions.numeric import direction
from wickline.functions.recurrences import macd_lines, running_sum, seeded_mean
from wickline.functions.series import (
    ROW_IDX,
    Series,
    pct_change,
    difference,
    lead,
    formula,
    to_bps,
    lag,
    relative_to,
    as_helper_column,
    rolling_max,
    rolling_mean,
    rolling_min,
    rolling_std,
    rolling_sum,
)

# Differences below this fraction of the close are floating-point noise and are treated as zero.
_PRICE_TOLERANCE = "1e-12"
# DX is null when the absolute sum of the directional indicators is below this threshold.
_MIN_DIRECTIONAL_SUM = "1e-6"


def log_volume() -> Series:
    """Return the natural logarithm of the volume."""
    return formula("ln({})", "volume")


def close_relative_to(price: Series | str) -> Series:
    """Return the close relative to another price, in basis points."""
    return to_bps(relative_to("close", price))


def price_change(bars: int) -> Series:
    """Return the change in the close over the last ``bars`` bars, in basis points."""
    return to_bps(pct_change("close", bars))


def smoothed_volume_change(bars: int) -> Series:
    """Return the mean of the last ``bars`` one-bar volume changes, as a fraction."""
    return rolling_mean(pct_change("volume"), bars)


def draw_down(bars: int) -> Series:
    """Return the close relative to the highest high in the window, in basis points."""
    return close_relative_to(rolling_max("high", bars))


def draw_up(bars: int) -> Series:
    """Return the close relative to the lowest low in the window, in basis points."""
    return close_relative_to(rolling_min("low", bars))


def z_score(value: Series | str, bars: int) -> Series:
    """Return the rolling z-score, or null if the window has zero variance."""
    return formula(
        "try_divide({} - {}, {})",
        value,
        rolling_mean(value, bars),
        rolling_std(value, bars),
    )


def volatility(bars: int) -> Series:
    """Return the standard deviation of the last ``bars`` one-bar returns, as a fraction."""
    return rolling_std(pct_change("close"), bars)


def fast_stochastic(bars: int = 15) -> Series:
    """Return the position of the close between the window's lowest low (-50) and highest high (50)."""
    return formula(
        "100 * try_divide({close} - {lowest}, {highest} - {lowest}) - 50",
        close="close",
        lowest=rolling_min("low", bars),
        highest=rolling_max("high", bars),
    )


def slow_stochastic(bars: int = 15, smoothing: int = 3) -> Series:
    """Return the simple moving average of the fast stochastic oscillator."""
    return rolling_mean(fast_stochastic(bars), smoothing)


def relative_strength_index(bars: int = 15) -> Series:
    """Return the RSI on a -50 to 50 scale, using simple averages of returns instead of Wilder smoothing."""
    returns = pct_change("close")
    return formula(
        "100 * try_divide({gains}, {gains} + {losses}) - 50",
        gains=rolling_sum(_positive_part(returns), bars),
        losses=rolling_sum(_positive_part(formula("-{}", returns)), bars),
    )


def on_balance_volume() -> Series:
    """Return the cumulative sum of volume signed by the change in the close; null on the first bar."""
    return running_sum(formula("{} * signum({})", "volume", difference("close")))


class DirectionalMovement(NamedTuple):
    """The directional index ``dx`` and the intermediate series used to compute it."""

    plus_dm: Series
    minus_dm: Series
    true_range: Series
    plus_di: Series
    minus_di: Series
    dx: Series


def directional_movement(bars: int = 15) -> DirectionalMovement:
    """Return the directional movement series and their indicators.

    Unlike the textbook definition, +DM and -DM can both be positive on the same bar, the true
    range uses no absolute values, and smoothing uses a one-step lag instead of recursion. As a
    result, ``dx`` can exceed 100.
    """
    plus_dm = _positive_part(difference("high"))
    minus_dm = _positive_part(formula("{} - {}", lag("low"), "low"))
    true_range = as_helper_column(
        formula(
            "greatest({h} - {l}, {h} - {c}, {l} - {c})",
            h="high",
            l="low",
            c=lag("close"),
        )
    )

    def smooth(value: Series) -> Series:
        window_sum = rolling_sum(value, bars)
        return formula(
            f"{{}} - coalesce({{}} / {bars} - {{}}, 0)",
            window_sum,
            lag(window_sum),
            value,
        )

    def directional_indicator(movement: Series) -> Series:
        template = f"IF(abs({{span}}) > {_PRICE_TOLERANCE} * {{close}}, try_divide(100 * {{move}}, {{span}}), NULL)"
        return as_helper_column(
            formula(
                template, move=smooth(movement), span=smooth(true_range), close="close"
            )
        )

    plus_di = directional_indicator(plus_dm)
    minus_di = directional_indicator(minus_dm)
    dx = formula(
        f"IF({{total}} >= {_MIN_DIRECTIONAL_SUM}, try_divide(100 * {{spread}}, {{total}}), NULL)",
        spread=formula("abs({} - {})", plus_di, minus_di),
        total=formula("abs({} + {})", plus_di, minus_di),
    )
    return DirectionalMovement(plus_dm, minus_dm, true_range, plus_di, minus_di, dx)


def average_directional_index(bars: int = 15) -> Series:
    """Return the ADX trend strength: the recursive mean of ``dx``, seeded with its simple mean over ``bars`` bars."""
    return seeded_mean(directional_movement(bars).dx, period=bars, start=bars)


def forward_change(bars: int) -> Series:
    """Return the change from the current close to the close ``bars`` bars ahead, in basis points."""
    return to_bps(relative_to(lead("close", bars), "close"))


def forward_direction(bars: int) -> Series:
    """Return 1, 0 or -1 when the close ``bars`` bars ahead is above, equal to or below the current close."""
    return formula(direction("{}", "{}"), lead("close", bars), "close")


def crossover_signal(fast: int = 12, slow: int = 26, signal: int = 9) -> Series:
    """Return 1 when the sign of the MACD divergence increases, -1 when it decreases, and 0 otherwise.

    A transition to or from zero also triggers a signal. The first two bars always return 0.
    """
    divergence = as_helper_column(macd_lines("close", fast, slow, signal).divergence)
    divergence_sign = as_helper_column(
        formula(
            f"IF(abs({{0}}) <= {_PRICE_TOLERANCE} * {{1}}, 0, signum({{0}}))",
            divergence,
            "close",
        )
    )
    return formula(
        f"IF({{}} < 2, 0, {direction('{}', '{}')})",
        ROW_IDX,
        divergence_sign,
        lag(divergence_sign),
    )


def _positive_part(value: Series) -> Series:
    """Return ``max(value, 0)``, preserving nulls, which ``greatest`` would turn into zero."""
    return as_helper_column(formula("IF({0} <= 0, 0D, {0})", value))
