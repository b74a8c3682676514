"""Resumable ingestion of long paginated fetches in batches.

The landing table has one row per pagination step, containing the page's objects and the next-page
link, so data and progress are committed in a single write. Each batch is committed atomically as a
new ``leg`` partition, so an interrupted batch leaves no partial data and can be retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from milepost.operators.grouping import summarize
from milepost.runtime import checkpoint_reliably
from milepost.schemas import INT, ROAD_OBJECT, make_struct
from milepost.sources.service import STEPS_SCHEMA, PagedService, build_initial_cursors
from milepost.tables.table import Table

LANDING_SCHEMA = make_struct(*STEPS_SCHEMA, objects=ArrayType(ROAD_OBJECT), leg=INT)


def ingest_page_batch(
    fetches: DataFrame,
    service: PagedService,
    landing_table: Table,
    max_pages: int | None = None,
) -> bool:
    """Ingest up to ``max_pages`` more pages per unfinished fetch. Return whether there were any."""
    batch_id = 1 + max(
        landing_table.create(LANDING_SCHEMA, "leg").partitions(), default=0
    )
    cursors = build_initial_cursors(fetches)
    visited = None
    if batch_id > 1:
        landed = landing_table.read()
        cursors = checkpoint_reliably(_advance_cursors(cursors, landed))
        visited = landed.select("fetch_id", "href")
    if cursors.isEmpty():
        return False
    pagination = service.follow(cursors, visited=visited, max_pages=max_pages)
    nonempty_pages = pagination.pages().select(*STEPS_SCHEMA.names, "objects")
    empty_steps = pagination.steps.filter("object_count = 0").select(
        *STEPS_SCHEMA.names
    )
    batch = nonempty_pages.unionByName(
        empty_steps, allowMissingColumns=True
    ).selectExpr("*", f"{batch_id} AS leg")
    landing_table.replace_where("leg", [batch_id], batch)
    return True


def ingest_fetches(
    fetches: DataFrame,
    service: PagedService,
    landing_table: Table,
    pages_per_leg: int = 1_000,
) -> None:
    """Ingest all fetches to completion. To resume, call again with the same arguments."""
    service = service.limited_to(fetches)
    while ingest_page_batch(fetches, service, landing_table, pages_per_leg):
        pass


def read_landed_objects(landing_table: Table) -> DataFrame:
    """Read the landed, nested road objects with ``fetch_id``, ``page_no`` and ``object_no``."""
    exploded = landing_table.read().selectExpr(
        "fetch_id", "page_no", "posexplode(objects) AS (place, object)"
    )
    return exploded.selectExpr(
        "fetch_id", "page_no", "place + 1 AS object_no", "object.*"
    )


def _advance_cursors(cursors: DataFrame, landed: DataFrame) -> DataFrame:
    """Advance each cursor past the pages already ingested, and drop fetches that have ended."""
    progress = summarize(
        landed, ["fetch_id"], last="max((page_no, next_href, end_reason))"
    )
    return (
        cursors.join(progress, "fetch_id", "left")
        .filter("last.end_reason IS NULL")
        .selectExpr(
            "fetch_id",
            "request_url",
            "coalesce(last.next_href, href) AS href",
            "coalesce(last.page_no, pages_before) AS pages_before",
        )
    )
