"""Strict parsers for text fields. Each returns null for malformed input that Spark's casts would accept."""

from __future__ import annotations

from wickline.functions.numeric import finite_or_null

_DECIMAL_PATTERN = r"\A[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+\z"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_BAR_TIME_PATTERN = rf"\A{DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"


def parse_decimal(text: str) -> str:
    """Parse a finite decimal with an optional exponent, rejecting padding, suffixes, hexadecimal and ``NaN``."""
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def parse_bar_time(text: str) -> str:
    """Parse a valid timestamp in ``YYYY-MM-DD HH:MM:SS`` format."""
    return f"IF({text} RLIKE r'{_BAR_TIME_PATTERN}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_json(text: str, schema: str, allow_nan: bool = False) -> str:
    """Parse exactly one well-formed JSON value with the given schema.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the text is
    parsed inside a wrapper object and accepted only if a sentinel key (the text's hash) directly follows it.
    """
    sentinel_key = f"string(xxhash64({text}))"
    wrapped = f"""concat('{{"value":[', {text}, '],"', {sentinel_key}, '":[]}}')"""
    options = f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', '{str(allow_nan).lower()}')"
    parsed = f"from_json({wrapped}, 'MAP<STRING, ARRAY<{schema}>>', {options})"
    is_single_value = (
        f"map_keys(doc) = array('value', {sentinel_key}) AND size(doc['value']) = 1"
    )
    return f"transform(array({parsed}), doc -> IF({is_single_value}, doc['value'][0], NULL))[0]"


def percent_decode(url_part: str) -> str:
    """Decode percent escapes in part of a file URL, preserving literal plus signs."""
    return f"url_decode(replace({url_part}, '+', '%2B'))"
