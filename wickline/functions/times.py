"""Scalar SQL expressions for ``timestamp_ntz`` values interpreted as UTC.

``date_trunc``, ``timestamp_millis`` and similar functions depend on the session time zone. These
helpers use interval arithmetic instead, so their results are independent of that setting.
"""

from __future__ import annotations

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_FIRST_DAY = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
MINUTES_PER_DAY = 1440


def from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp."""
    return f"({_EPOCH} + {millis} * INTERVAL '0.001' SECOND)"


def whole_minutes_between(start: str, end: str) -> str:
    """Return the time from ``start`` to ``end``, truncated to whole minutes."""
    return f"(({end} - {start}) DIV INTERVAL '1' MINUTE)"


def period_number(timestamp: str, minutes: int) -> str:
    """Return the index of the fixed-length period that contains ``timestamp``. Indices increase with time."""
    return f"({whole_minutes_between(_FIRST_DAY, timestamp)} DIV {minutes})"


def minute_of_day(timestamp: str) -> str:
    """Return the number of whole minutes since midnight."""
    return f"(hour({timestamp}) * 60 + minute({timestamp}))"


def time_from_day_minute(day: str, minute: str) -> str:
    """Return the timestamp ``minute`` minutes after midnight on ``day``."""
    return f"(CAST({day} AS TIMESTAMP_NTZ) + ({minute}) * INTERVAL '1' MINUTE)"


def interval_start(timestamp: str, minutes: int) -> str:
    """Truncate ``timestamp`` to the start of its interval, with intervals aligned to midnight each day."""
    return time_from_day_minute(
        f"date({timestamp})", f"{minute_of_day(timestamp)} DIV {minutes} * {minutes}"
    )
