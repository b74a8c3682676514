"""Parsing of paginated JSON responses from the road-object API.

A page has the form ``{"objekter": [...], "metadata": {"neste": {"href": "<next page>"}}}``.

Spark parses numbers with a fraction or exponent as doubles. These numbers are quoted before parsing
to preserve their original digits.
"""

from __future__ import annotations

import uuid

from pyspark.sql.types import ArrayType, DataType, StructType

from milepost.schemas import ROAD_OBJECT, TEXT, make_struct

_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '_misfit')"""
# A random token that will not collide with page content.
_SENTINEL = f"m{uuid.uuid4().hex}"
_METADATA_SCHEMA = "struct<neste: struct<href: string>>"
_PAGE_SCHEMA = (
    f"struct<objekter: array<string>, metadata: {_METADATA_SCHEMA}, {_SENTINEL}: int>"
)

_IN_STRING = r'(?:[^"\\]++|\\.)*+'
_SHORT_INTEGER = r"-?\d{1,18}+(?![.eE\d])"
_NUMERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,\]}])"
# Anchor each match to the end of the previous one so that it never starts inside a string.
_NEXT_NUMERAL = rf'\G((?:"{_IN_STRING}"|[^"\d-]++|{_SHORT_INTEGER})*+)({_NUMERAL})'
_NEXT_NUMERAL_OR_LISTED_STRING = (
    rf'\G((?:"{_IN_STRING}"\s*+:(?:\s*+"{_IN_STRING}")?+|[^"\d-]++|{_SHORT_INTEGER})*+)'
    rf'(?:({_NUMERAL})|"({_IN_STRING})")'
)


def parse_page_envelope(body: str, *, restorable: bool = False) -> str:
    """Parse ``metadata`` and ``objekter`` (as strings); null unless the body is one JSON object.

    With ``restorable``, numbers and strings are tagged so that ``restore_element_json`` can recover
    their original types.

    Spark stops parsing after the first value, so a sentinel value is appended to detect trailing
    content. Spark also continues after errors, which is only desirable for schema mismatches, so
    any page with an error gets an additional syntax check.
    """
    if restorable:
        replacement = f'$1"{_SENTINEL}$2:$3"'
        quoted_body = f"regexp_replace({body}, r'{_NEXT_NUMERAL_OR_LISTED_STRING}', '{replacement}')"
    else:
        quoted_body = f"""regexp_replace({body}, r'{_NEXT_NUMERAL}', '$1"$2"')"""
    wrapped = (
        f"""concat('{{"{_SENTINEL}":[', {quoted_body}, ',{{"{_SENTINEL}":1}}]}}')"""
    )
    parsed = f"from_json({wrapped}, '{_SENTINEL} array<{_PAGE_SCHEMA}>, _misfit string', {_JSON_OPTIONS})"
    is_well_formed = f"""get(read.{_SENTINEL}, 1).{_SENTINEL} = 1
        AND (read._misfit IS NULL OR json_array_length('[' || {quoted_body} || ']') = 1)"""
    return f"transform(array({parsed}), read -> if({is_well_formed}, read.{_SENTINEL}[0], NULL))[0]"


def get_page_error(status: str, page: str) -> str:
    """Return the error code for a page from ``parse_page_envelope``, or null if it is readable."""
    return f"""CASE
        WHEN NOT {status} <=> 200 THEN 'request_error'
        WHEN {page} IS NULL THEN 'bad_json'
    END"""


def road_object(element: str) -> str:
    """Parse an element as a ``ROAD_OBJECT``, nulling only the fields that do not match the schema.

    Spark's parser cannot recover from a schema mismatch inside an array, so such objects are
    reparsed one array at a time.
    """
    parsed = _parse(element, make_struct(*ROAD_OBJECT, _misfit=TEXT))
    fast_path = f"struct({', '.join(f'whole.{name}' for name in ROAD_OBJECT.names)})"
    shallow = _parse(element, _with_string_arrays(ROAD_OBJECT))
    fallback = (
        f"transform(array({shallow}), part -> {_parse_arrays('part', ROAD_OBJECT)})[0]"
    )
    result = f"if(whole._misfit IS NULL, {fast_path}, {fallback})"
    return f"transform(array({parsed}), whole -> {result})[0]"


def restore_element_json(element: str) -> str:
    """Convert an element parsed with ``restorable=True`` back to JSON with its original value."""
    quoted = (
        f"substr(to_json(array({element})), 2, length(to_json(array({element}))) - 2)"
    )
    tagged_json = f"if(startswith({element}, '{_SENTINEL}'), {quoted}, coalesce({element}, 'null'))"
    return f"""regexp_replace(replace({tagged_json}, '{_SENTINEL}:'), '"{_SENTINEL}([^:]++):"', '$1')"""


def extract_raw_id(element: str) -> str:
    """Extract the raw ``id`` from an element parsed with ``restorable=True``."""
    return f"regexp_replace({_parse(element, make_struct(id=TEXT))}.id, '^{_SENTINEL}(.+):$', '$1')"


def extract_key_paths(object_json: str) -> str:
    """Return ``path`` and ``is_null`` for each key in the top two levels of a JSON object."""

    def parse_entries(text: str, value_type: str = "string") -> str:
        return f"coalesce(map_entries(from_json({text}, 'map<string, {value_type}>')), array())"

    # Use the variant type to distinguish a nested object from a string that contains JSON.
    nested_json = (
        "if(try_variant_get(typed.value, '$', 'struct<>') IS NULL, NULL, own.value)"
    )
    key_paths = f"""array_append(
        transform({parse_entries(nested_json)}, child -> (
            own.key || '.' || child.key AS path, child.value IS NULL AS is_null)),
        (own.key AS path, own.value IS NULL AS is_null))"""
    entry_arrays = (
        f"{parse_entries(object_json)}, {parse_entries(object_json, 'variant')}"
    )
    return f"flatten(zip_with({entry_arrays}, (own, typed) -> {key_paths}))"


def _parse(text: str, schema: DataType) -> str:
    return f"from_json({text}, '{schema.simpleString()}', {_JSON_OPTIONS})"


def _with_string_arrays(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return make_struct(
            **{field.name: _with_string_arrays(field.dataType) for field in schema}
        )
    return ArrayType(TEXT) if isinstance(schema, ArrayType) else schema


def _parse_arrays(value: str, schema: DataType) -> str:
    if schema == _with_string_arrays(schema):
        return value
    if isinstance(schema, ArrayType):
        return f"transform({value}, entry -> {_parse('entry', schema.elementType)})"
    fields = (
        f"{_parse_arrays(f'{value}.{f.name}', f.dataType)} AS {f.name}" for f in schema
    )
    return f"struct({', '.join(fields)})"
