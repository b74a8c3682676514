"""Plans for the paginated road-object API. All but ``scan_live_service`` use recorded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import object_checks
from milepost.jobs import ingest, landing
from milepost.jobs.findings import quarantine
from milepost.jobs.organize import write_partitioned_by_region
from milepost.operators.flatten import flatten
from milepost.operators.grouping import summarize
from milepost.plans.rehearsal import create_scratch_speed_limits
from milepost.runtime import stage
from milepost.sources import pages
from milepost.sources.landed import Landed
from milepost.sources.live_service import LiveService
from milepost.sources.recorded_service import RecordedService
from milepost.sources.service import (
    OBJECT_POSITION_COLUMNS,
    PagedService,
    build_initial_cursors,
    build_initial_requests,
)
from milepost.tables.warehouse import Warehouse


def request_options(spark: SparkSession, folder: str) -> DataFrame:
    """Build the initial request for each fetch, applying the default and omitting unset options."""
    return build_initial_requests(Landed(spark, folder).api_fetches)


def scan_paginated_api(spark: SparkSession, folder: str) -> DataFrame:
    """Follow each fetch's pagination links through the recorded pages and flatten the objects."""
    landing_zone = Landed(spark, folder)
    return flatten(
        landing_zone.service.follow(
            build_initial_cursors(landing_zone.api_fetches)
        ).objects(),
        OBJECT_POSITION_COLUMNS,
    )


def scan_live_service(
    spark: SparkSession, folder: str, service: PagedService | None = None
) -> DataFrame:
    """Run all fetches against the live API in parallel and return objects of any type.

    Each row has the flattened columns and all ``properties`` as JSON. Failed fetches are
    quarantined.
    """
    fetches_df = Landed(spark, folder).api_fetches
    pagination = (service or LiveService()).follow(build_initial_cursors(fetches_df))
    quarantine(
        pagination.failures(),
        Warehouse.scratch(spark).table("objects"),
        "failed_fetches",
    )
    objects_df = pagination.of_fetches(
        fetches_df.select("fetch_id", "object_type")
    ).objects("object_type")
    return flatten(
        objects_df,
        [*OBJECT_POSITION_COLUMNS, "object_type", "to_json(egenskaper) AS properties"],
    )


def walk_page_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Report each fetch's outcome, page and object counts, and unreached recorded page count."""
    landing_zone = Landed(spark, folder)
    service = RecordedService(landing_zone.api_pages, links_only=True)
    outcomes_df = service.follow(
        build_initial_cursors(landing_zone.api_fetches)
    ).outcomes()
    page_counts_df = summarize(
        landing_zone.api_pages, ["fetch_id"], recorded="count(*)"
    )
    return outcomes_df.join(page_counts_df, "fetch_id", "left").selectExpr(
        "fetch_id",
        "end_reason",
        "is_complete",
        "page_count",
        "object_count",
        "coalesce(recorded, 0) - answered_requests AS unreached_pages",
    )


def unnest_json_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Explode all readable pages, linked or not, to one row per object. Quarantine the rest."""
    parsed_df = stage(
        pages.parse_pages(Landed(spark, folder).api_pages, restorable=True)
    )
    quarantine(
        pages.find_unreadable_pages(parsed_df),
        Warehouse.scratch(spark).table("pages"),
        "unreadable",
    )
    return pages.extract_object_json(parsed_df)


def page_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys the API returns per object type to detect added or removed fields."""
    landing_zone = Landed(spark, folder)
    return object_checks.profile_schema_drift(
        landing_zone.api_pages, landing_zone.api_fetches
    )


def ingest_speed_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the speed-limit table from full fetches, even incomplete ones, and return it."""
    landing_zone = Landed(spark, folder)
    table = create_scratch_speed_limits(landing_zone.speed_limits)
    fetches_df = ingest.full_fetches(landing_zone.api_fetches)
    ingest.ingest_speed_limits(
        fetches_df, landing_zone.service, table, mode="replace", allow_partial=True
    )
    return table.read()


def ingest_changed_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the completed incremental fetches into the speed-limit table and return it."""
    landing_zone = Landed(spark, folder)
    table = create_scratch_speed_limits(landing_zone.speed_limits)
    fetches_df = ingest.change_fetches(landing_zone.api_fetches)
    ingest.ingest_speed_limits(
        fetches_df, landing_zone.service, table, mode="merge", allow_partial=True
    )
    return table.read()


def refresh_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh each county and return its outcome. Failed or empty fetches keep existing rows."""
    landing_zone = Landed(spark, folder)
    table = Warehouse.scratch(spark).speed_limits
    write_partitioned_by_region(landing_zone.speed_limits, table)
    return ingest.refresh_counties(
        landing_zone.api_fetches, landing_zone.service, table
    )


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report what the full fetches would add, remove or change, without applying the changes."""
    landing_zone = Landed(spark, folder)
    pagination = landing_zone.service.follow(
        build_initial_cursors(ingest.full_fetches(landing_zone.api_fetches))
    )
    return object_checks.diff_snapshots(
        landing_zone.speed_limits, flatten(pagination.objects())
    )


def resume_ingest(
    spark: SparkSession, folder: str, stop_after_pages: int = 2
) -> DataFrame:
    """Stop an ingest early, resume it in a second run and return the objects from all fetches."""
    landing_zone = Landed(spark, folder)
    table = Warehouse.scratch(spark).table("landed_pages")
    service = landing_zone.service.limited_to(landing_zone.api_fetches)
    landing.ingest_page_batch(
        landing_zone.api_fetches, service, table, stop_after_pages
    )
    landing.ingest_page_batch(landing_zone.api_fetches, service, table)
    return flatten(
        landing.read_landed_objects(table), OBJECT_POSITION_COLUMNS, ["nvdb_id"]
    )
