"""Strict parsing of strings into numbers and timestamps. Invalid input becomes null.

A plain cast is unsuitable: it accepts ``70d`` and ``NaN`` as numbers, adds today's date to
``10:00:00``, and rejects ``80.0`` as an integer.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_PLAIN_INTEGER = r"[+-]?\d++"
_PLAIN_NUMBER = r"[+-]?\d{1,20}+(?:\.\d*+)?"
_ZERO = rf"(?=[+-]?[0.]++(?!\d)){NUMBER_PATTERN}"
# Allow at most 19 significant digits, and limit the exponent length to avoid overflow on parsing.
_UP_TO_19_DIGITS = (
    rf"(?=[+-]?[0.]*+(?:\d\.?){{1,19}}+[0.]*+(?![eE]\D?0*+\d{{10}}|\d)){NUMBER_PATTERN}"
)
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_OFFSET = r"[+-]\d\d:\d\d"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^ *+{pattern} *+\z'"


def to_number(text: str) -> str:
    """Parse a decimal number with magnitude below 1e20 as a double."""
    value = f"try_cast({text} AS double)"
    is_valid = f"{_matches_pattern(text, _PLAIN_NUMBER)} OR ({_matches_pattern(text, NUMBER_PATTERN)} AND abs({value}) < 1e20)"
    return f"CASE WHEN {is_valid} THEN {value} END"


def to_integer(text: str, sql_type: str = "bigint") -> str:
    """Losslessly parse an integer that fits ``sql_type``. Both ``80.0`` and ``8e1`` parse as 80.

    The result is never converted through a double, so IDs above 2^53 keep their precision. Integer
    types have at most 19 significant digits, and a decimal represents any such number with
    magnitude of at least 1 without rounding.
    """
    as_decimal = f"try_cast({text} AS decimal(38, 18))"
    return f"""CASE
        WHEN {_matches_pattern(text, _PLAIN_INTEGER)} THEN try_cast({text} AS {sql_type})
        WHEN {_matches_pattern(text, _ZERO)} THEN 0
        WHEN {_matches_pattern(text, _UP_TO_19_DIGITS)}
            AND abs(try_cast({text} AS double)) >= 1
            AND {as_decimal} % 1 = 0 THEN try_cast({as_decimal} AS {sql_type})
    END"""


def to_time(text: str) -> str:
    """Parse an ISO 8601 date or datetime as a UTC timestamp. Assume UTC if there is no offset."""
    as_timestamp = f"try_cast({text} AS timestamp_ntz)"
    return f"""CASE
        WHEN {_matches_pattern(text, f"{_DATE}(?:{_TIME}Z?)?")} THEN {as_timestamp}
        WHEN {_matches_pattern(text, _DATE + _TIME + _OFFSET)}
            THEN convert_timezone(substr(rtrim({text}), -6), 'Z', {as_timestamp})
    END"""


def coerce(text: str, kind: DataType) -> str:
    """Convert ``text`` to the data type ``kind``. Strings are returned unchanged."""
    match kind:
        case StringType():
            return text
        case IntegralType():
            return to_integer(text, kind.simpleString())
        case DoubleType():
            return to_number(text)
        case TimestampNTZType():
            return to_time(text)
    raise TypeError(f"Text cannot be converted to {kind.simpleString()}.")
