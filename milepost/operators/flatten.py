"""Flatten nested road objects into typed rows and deduplicate them to the latest version."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from milepost.functions.coercion import coerce, to_integer, to_number, to_time
from milepost.functions.literals import literal
from milepost.functions.road_objects import FIELD_EXPRS, is_in_county
from milepost.operators.grouping import get_latest_records
from milepost.schemas import LINK_ID_COLUMN, SPEED_LIMITS

FLAT_COLUMNS = tuple(SPEED_LIMITS.names)
VERSION_ORDER = ("sist_modifisert", "record_id")


def extract_raw_fields(
    objects: DataFrame,
    passthrough: Sequence[str] = (),
    columns: Sequence[str] = FLAT_COLUMNS,
) -> DataFrame:
    """Select the ``passthrough`` expressions, then each object's ``columns`` as raw strings."""
    return objects.selectExpr(
        *passthrough, *(f"{FIELD_EXPRS[name]} AS {name}" for name in columns)
    )


def flatten(
    objects: DataFrame,
    passthrough: Sequence[str] = (),
    columns: Sequence[str] = FLAT_COLUMNS,
) -> DataFrame:
    """Extract and cast fields. An invalid value nulls only its own field. Supports streaming."""
    raw_df = extract_raw_fields(objects, passthrough, columns)
    return raw_df.selectExpr(
        *raw_df.columns[: len(passthrough)],
        *(f"{coerce(name, SPEED_LIMITS[name].dataType)} AS {name}" for name in columns),
    )


def filter_by_county(objects: DataFrame, county: int) -> DataFrame:
    """Return the nested objects located fully or partly in ``county``."""
    return objects.filter(is_in_county(county))


def filter_modified_since(objects: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the nested objects last modified strictly after ``cutoff``."""
    return objects.filter(
        f"{to_time(FIELD_EXPRS['sist_modifisert'])} > {literal(cutoff)}"
    )


def find_invalid_id_objects(objects: DataFrame) -> DataFrame:
    """Return the nested objects whose id is missing or not an integer."""
    return objects.filter(f"({to_integer(FIELD_EXPRS['nvdb_id'])}) IS NULL")


def explode_properties(
    objects: DataFrame, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Return one row per object and lowercased property name, with that property's first value.

    Names are deduplicated within each object's array, which avoids a shuffle.
    """
    names_expr = "transform(egenskaper, p -> lower(p.navn)) AS _names"
    return (
        objects.selectExpr(*passthrough, names_expr, "egenskaper.verdi AS _values")
        .selectExpr("*", "explode(array_distinct(_names)) AS property_name")
        .filter("property_name IS NOT NULL")
        .selectExpr(
            *passthrough,
            "property_name",
            "get(_values, int(array_position(_names, property_name)) - 1) AS property_value",
            "size(_names) - size(array_remove(_names, property_name)) AS occurrences",
        )
    )


def get_current_objects(
    raw_objects: DataFrame,
    columns: Sequence[str] = FLAT_COLUMNS,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Return the latest version of each object with a valid id, flattened to ``columns``.

    Versions are ranked by latest ``sist_modifisert``, then highest ``record_id``, so a correction
    supersedes the original. Request only the columns needed, to keep geometry out of the shuffle.
    """
    required_columns = list(dict.fromkeys([*columns, "nvdb_id", "sist_modifisert"]))
    versions = flatten(
        raw_objects, ["record_id", *passthrough], required_columns
    ).filter("nvdb_id IS NOT NULL")
    return get_latest_records(versions, ["nvdb_id"], VERSION_ORDER)


def get_current_placements(raw_objects: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the segments covered by current objects: ``columns``, link, ``start`` and ``stop``.

    The link is null if a placement is not a valid interval within [0, 1]. An object without
    placements gets one row with a null link, so every current object appears.
    """
    objects = get_current_objects(
        raw_objects, columns, ["lokasjon.stedfestinger AS placements"]
    )
    placements = objects.selectExpr(
        *columns, "explode_outer(placements) AS placement"
    ).selectExpr(
        *columns,
        f"{to_integer('placement.veglenkesekvensid')} AS link",
        f"{to_number('placement.startposisjon')} AS start",
        f"{to_number('placement.sluttposisjon')} AS stop",
    )
    link_expr = "if(0 <= start AND start <= stop AND stop <= 1, link, NULL)"
    return placements.selectExpr(
        *columns, f"{link_expr} AS {LINK_ID_COLUMN}", "start", "stop"
    )
