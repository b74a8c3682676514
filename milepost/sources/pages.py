"""Parse landed JSON pages independently, without following links. Supports batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milepost.functions import json_pages
from milepost.functions.coercion import to_integer


def parse_pages(pages: DataFrame, *, restorable: bool = False) -> DataFrame:
    """Parse each page once and add ``fault``, ``elements``, ``object_count`` and ``next_href``.

    A page is valid if its status is 200 and its entire body is a JSON object. Invalid pages have a
    ``fault`` and no elements. Only they retain their ``body``, so the result is small enough to
    persist and reuse. ``extract_object_json`` requires ``restorable=True``.
    """
    envelope_expr = json_pages.parse_page_envelope("body", restorable=restorable)
    # Parse inside a generator so that predicate pushdown cannot parse the body again.
    parsed = pages.selectExpr("*", f"explode(array({envelope_expr})) AS _page")
    validated = parsed.selectExpr(
        "*", f"{json_pages.get_page_error('status', '_page')} AS fault"
    )
    return validated.selectExpr(
        "* EXCEPT (body, _page)",
        "if(fault IS NULL, NULL, body) AS body",
        "if(fault IS NULL, _page.objekter, NULL) AS elements",
        "coalesce(array_size(elements), 0) AS object_count",
        "if(object_count > 0, nullif(_page.metadata.neste.href, ''), NULL) AS next_href",
    )


def with_objects(parsed_pages: DataFrame) -> DataFrame:
    """Replace ``elements`` with ``objects``, which contain only the declared fields."""
    objects_expr = f"transform(elements, element -> {json_pages.road_object('element')}) AS objects"
    return parsed_pages.selectExpr("* EXCEPT (elements)", objects_expr)


def find_unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return invalid pages with their original columns and the failure ``reason``."""
    invalid_pages = parsed_pages.filter("fault IS NOT NULL").withColumnRenamed(
        "fault", "reason"
    )
    return invalid_pages.drop("elements", "objects", "object_count", "next_href")


def road_objects(pages: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode ``objects`` into one row per object, with ``keep_columns`` and ``object_no``."""
    exploded = pages.selectExpr(
        *keep_columns, "posexplode_outer(objects) AS (_place, _object)"
    )
    # A non-outer explode would add a filter on the array size, which would recompute the array.
    return exploded.filter("_place >= 0").selectExpr(
        *keep_columns, "_place + 1 AS object_no", "_object.*"
    )


def extract_object_json(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per object with its id and JSON text, including undeclared keys."""
    return (
        parsed_pages.selectExpr(
            "page_id", "fetch_id", "posexplode(elements) AS (_place, _element)"
        )
        .selectExpr("*", f"{json_pages.extract_raw_id('_element')} AS _id")
        .selectExpr(
            "page_id",
            "_place + 1 AS object_no",
            "fetch_id",
            f"{to_integer('_id')} AS nvdb_id",
            f"{json_pages.restore_element_json('_element')} AS object_json",
        )
    )
