"""SQL expressions for numeric values that may be null, NaN or infinite.

Spark orders NaN above every number, so ``x > 0`` alone does not filter it out. These predicates
never return null and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

BASIS_POINTS = 10_000
_INFINITY = "double('inf')"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Return a SQL literal that Spark parses to exactly this double."""
    return f"double('{float(value)!r}')"


def is_finite(*values: str) -> str:
    """Return a predicate that is true if none of the values is null, NaN or infinite."""
    condition = " AND ".join(f"abs({value}) < {_INFINITY}" for value in values)
    return f"coalesce({condition}, false)"


def is_positive(*values: str) -> str:
    """Return a predicate that is true if all values are finite and greater than zero."""
    condition = " AND ".join(
        f"{value} > 0 AND {value} < {_INFINITY}" for value in values
    )
    return f"coalesce({condition}, false)"


def finite_or_null(value: str) -> str:
    """Return an expression that replaces NaN and infinite values with null."""
    return f"IF(abs({value}) < {_INFINITY}, {value}, NULL)"


def is_finite_vector(array: str, width: int) -> str:
    """Return a predicate that is true if the array has exactly ``width`` elements, all finite."""
    elements = [f"get({array}, {i})" for i in range(width)]
    return f"(array_size({array}) <=> {width} AND {is_finite(*elements)})"


def direction(later: str, earlier: str) -> str:
    """Return an expression that is 1, 0 or -1 when ``later`` is above, equal to or below ``earlier``."""
    return f"int(signum({later} - {earlier}))"


def pearson(x: str, y: str) -> str:
    """Return a Pearson correlation aggregate over non-null pairs; null if either input is constant.

    The built-in ``corr`` raises on a constant input in ANSI mode, and merging partial variances
    can leave floating-point noise instead of zero, so constant inputs are detected with min and max.
    """
    paired_x = f"IF({y} IS NULL, NULL, {x})"
    paired_y = f"IF({x} IS NULL, NULL, {y})"
    corr = f"try_divide(covar_pop({x}, {y}), stddev_pop({paired_x}) * stddev_pop({paired_y}))"
    clamped = f"CASE WHEN {corr} > 1 THEN 1 WHEN {corr} < -1 THEN -1 ELSE {corr} END"
    return f"IF(min({paired_x}) < max({paired_x}) AND min({paired_y}) < max({paired_y}) AND NOT isnan({corr}), {clamped}, NULL)"
