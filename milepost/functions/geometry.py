"""Measurements on geometries stored as well-known text (WKT)."""

from __future__ import annotations

from milepost.functions.coercion import NUMBER_PATTERN


def _build_linestring_pattern(geometry_type: str, dimensions: int) -> str:
    point = " ++".join([NUMBER_PATTERN] * dimensions)
    return rf"{geometry_type} *+\( *+{point}(?: *+, *+{point})++ *+\)"


_LINESTRING_PATTERN = rf"^(?:{_build_linestring_pattern('LINESTRING', 2)}|{_build_linestring_pattern('LINESTRING Z', 3)}) *+\z"


def line_length(wkt: str) -> str:
    """Return the planar length of a valid ``LINESTRING`` or ``LINESTRING Z``, otherwise null."""
    coordinate_text = f"btrim(substring_index({wkt}, '(', -1), ' )')"
    coordinates = f"cast(split({coordinate_text}, '[ ,]+') AS array<double>)"
    dimensions = f"if(startswith({wkt}, 'LINESTRING Z'), 3, 2)"
    line = f"named_struct('at', {coordinates}, 'step', {dimensions})"
    length = """aggregate(
        sequence(0, size(l.at) - 2 * l.step, l.step),
        0D,
        (total, i) -> total + hypot(
            l.at[i + l.step] - l.at[i], l.at[i + l.step + 1] - l.at[i + 1]))"""
    # Bind the parsed line to a lambda variable via a one-element array so it is parsed only once.
    return f"CASE WHEN {wkt} RLIKE r'{_LINESTRING_PATTERN}' THEN transform(array({line}), l -> {length})[0] END"
