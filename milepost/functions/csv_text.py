"""CSV parsing for incident files, whose headers can differ from file to file.

Fields are comma-separated. A field that starts with a double quote extends to the closing quote and
may contain commas, line breaks and doubled quotes. Other quotes and backslashes are literal.
``from_csv`` is unsuitable because it cannot detect unclosed quotes or extra empty fields.
"""

from __future__ import annotations

from milepost.functions.literals import is_in

# Field values treated as null, whether quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers match input of any length in linear time and constant stack space.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = f',((?:"{_INSIDE_QUOTES}"?)?[^,]*+)'
_QUOTED_AND_REST = f'(?s)^"({_INSIDE_QUOTES})"?(.*)'
_ENDS_INSIDE_QUOTES = rf'^(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}\z'


def split_fields(line: str) -> str:
    """Split a record into fields, unquoting them without trimming whitespace."""
    raw_fields = f"regexp_extract_all(',' || {line}, r'{_FIELD_AFTER_COMMA}', 1)"
    quoted, suffix = (
        f"regexp_extract(field, r'{_QUOTED_AND_REST}', {group})" for group in (1, 2)
    )
    unquoted = f"""if(startswith(field, '"'), replace({quoted}, '""', '"') || {suffix}, field)"""
    return f"""if(
        contains({line}, '"'), transform({raw_fields}, field -> {unquoted}), split({line}, ','))"""


def has_unclosed_quote(line: str) -> str:
    """Check whether the line ends inside a quoted field."""
    return f"""(contains({line}, '"') AND {line} RLIKE r'{_ENDS_INSIDE_QUOTES}')"""


def header_names(line: str) -> str:
    """Parse column names from a header, stripping any BOM. An empty line yields an empty array."""
    header = rf"regexp_replace({line}, r'^\uFEFF', '')"
    return f"if({header} = '', array(), {split_fields(header)})"


def null_if_token(field: str) -> str:
    """Return null if the field exactly matches a null token, otherwise its value."""
    return f"CASE WHEN NOT {is_in(field, NULL_TOKENS)} THEN {field} END"
