"""Parse and normalize raw string columns.

The strict parsers pass nulls through and fail the job on any malformed value, reporting the column and the
value. Their behavior doesn't depend on the session's ANSI mode or time zone.
"""

from __future__ import annotations

from marketmill.functions.money import MONEY_TYPE

ZIP_PREFIX_LENGTH = 5

_TIMESTAMP_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d\d?)? *\z"
_MONEY_PATTERN = r"^ *[+-]?(?=\.?\d)\d*+(?:\.\d?\d?0*+)? *\z"


def _cast_if_matches(column: str, pattern: str, data_type: str) -> str:
    """Cast only values matching ``pattern``, since Spark's casts accept ``12f`` and ``inf`` and round ``1.005``."""
    return f"if({column} RLIKE r'{pattern}', try_cast({column} AS {data_type}), NULL)"


def _raise_if_unparsed(column: str, parsed_expr: str, type_label: str) -> str:
    error_expr = (
        f"raise_error(concat('Malformed {type_label} in {column}: ', {column}))"
    )
    return f"if({column} IS NULL, NULL, coalesce({parsed_expr}, {error_expr}))"


def try_parse_timestamp(column: str) -> str:
    """Parse a valid timestamp formatted exactly as ``YYYY-MM-DD HH:MM:SS``; null for any other string."""
    return _cast_if_matches(column, _TIMESTAMP_PATTERN, "timestamp_ntz")


def is_bad_time(column: str) -> str:
    """Check whether :func:`parse_timestamp` would reject the value."""
    return f"({column} IS NOT NULL AND {try_parse_timestamp(column)} IS NULL)"


def parse_timestamp(column: str) -> str:
    """Parse a timestamp without time zone."""
    return _raise_if_unparsed(column, try_parse_timestamp(column), "time")


def parse_int(column: str) -> str:
    """Parse an integer. Spreadsheet exports write 3 as ``3.0``, so a zero fractional part is allowed."""
    return _raise_if_unparsed(
        column,
        rf"try_cast(regexp_replace({column}, r'\.0+\z', '') AS int)",
        "whole number",
    )


def parse_number(column: str) -> str:
    """Parse a number as a double."""
    return _raise_if_unparsed(
        column, _cast_if_matches(column, _NUMBER_PATTERN, "double"), "number"
    )


def parse_money(column: str) -> str:
    """Parse a monetary amount as a decimal, rejecting fractional cents."""
    return _raise_if_unparsed(
        column, _cast_if_matches(column, _MONEY_PATTERN, MONEY_TYPE), "amount"
    )


def clean_zip(column: str) -> str:
    """Left-pad a zip prefix to restore leading zeros. Longer values are truncated to five characters."""
    return f"lpad({column}, {ZIP_PREFIX_LENGTH}, '0')"


def clean_label(column: str) -> str:
    """Trim and lowercase a label such as a city, status or type."""
    return f"lower(trim({column}))"


def clean_state(column: str) -> str:
    """Trim and uppercase a state code."""
    return f"upper(trim({column}))"
