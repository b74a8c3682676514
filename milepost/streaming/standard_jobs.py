"""Factories that connect each streaming job to its default sources and warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milepost.jobs.reporting import RunningCounts
from milepost.schemas import (
    BIGINT,
    INCIDENTS,
    INITIAL_YEARS,
    LANDED_TABLES,
    make_struct,
)
from milepost.sources.landed import Landed
from milepost.streaming import incidents, objects
from milepost.streaming.inbox import read_parquet_stream
from milepost.streaming.live_report import ReportState, keep_live_report
from milepost.streaming.run import StreamRun
from milepost.tables.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job. ``start`` takes one stream per feed; ``result`` reads the stored output."""

    feeds: list[str]
    start: Callable[..., list[StreamingQuery]]
    result: Callable[[], DataFrame]

    def watch(self, landed: Landed, run: StreamRun) -> list[StreamingQuery]:
        """Start the job with one Parquet file stream per feed. Each feed must be a directory."""
        streams = (
            read_parquet_stream(landed.spark, landed.path(name), LANDED_TABLES[name])
            for name in self.feeds
        )
        return self.start(*streams, run=run)


def incident_files(landed: Landed, warehouse: Warehouse) -> StreamJob:
    """Build the incident file ingestion job. A new table also gets file and line lineage."""
    lineage_schema = make_struct(*INCIDENTS, file_id=BIGINT, line_no=BIGINT)
    table = warehouse.incidents.create(lineage_schema, "year", open_years=INITIAL_YEARS)
    read_lines = partial(landed.read, "incident_lines")
    start = partial(incidents.load_arriving_files, read_lines=read_lines, target=table)
    return StreamJob(["incident_files"], start, table.read)


def page_objects(landed: Landed, warehouse: Warehouse) -> StreamJob:
    """Build the job that flattens objects from API pages, using the fetches known at startup."""
    table = warehouse.table("page_objects")
    start = partial(
        objects.ingest_arriving_pages, fetches=landed.api_fetches, target=table
    )
    return StreamJob(
        ["api_pages"], start, lambda: table.read().drop("fetch_id", "batch")
    )


def current_objects(landed: Landed, warehouse: Warehouse) -> StreamJob:
    """Build the job that maintains the latest version of each object."""
    table = warehouse.table("current_objects")
    start = partial(objects.keep_newest_versions, target=table)
    return StreamJob(["road_objects"], start, table.read)


def object_versions(landed: Landed, warehouse: Warehouse) -> StreamJob:
    """Build the job that deduplicates object versions."""
    table = warehouse.table("object_versions")
    start = partial(objects.pass_versions_once, target=table)
    return StreamJob(["road_objects"], start, table.read)


def limit_changes(landed: Landed, warehouse: Warehouse) -> StreamJob:
    """Build the job that tracks speed limit increases and decreases."""
    view = warehouse.table("limit_changes")
    start = partial(objects.track_limit_changes, changes=view)
    return StreamJob(["road_objects"], start, view.read)


def pair_counts(landed: Landed, warehouse: Warehouse) -> StreamJob:
    """Build the job that counts incoming incidents against a startup snapshot of speed limits."""
    counts = RunningCounts(warehouse.table("pair_counts"))
    speed_limits_df = landed.speed_limits
    start = partial(
        incidents.count_arriving_incidents, speed_limits=speed_limits_df, counts=counts
    )
    return StreamJob(["incidents"], start, counts.read)


def live_report(landed: Landed, warehouse: Warehouse) -> StreamJob:
    """Build the job that counts incoming incidents against a stream of road object updates."""
    table = warehouse.table("live_report")
    counts = RunningCounts(table)
    start = partial(keep_live_report, counts=counts, state=ReportState(table))
    return StreamJob(["incidents", "road_objects"], start, counts.read)


def daily_loads(landed: Landed, warehouse: Warehouse) -> StreamJob:
    """Build the job that monitors daily loads of the incident feed."""
    table = warehouse.table("daily_loads")
    start = partial(incidents.monitor_daily_loads, target=table)
    return StreamJob(["incidents"], start, table.read)


JobFactory = Callable[[Landed, Warehouse], StreamJob]
JOB_FACTORIES: dict[str, JobFactory] = {
    "incident-files": incident_files,
    "page-objects": page_objects,
    "current-objects": current_objects,
    "object-versions": object_versions,
    "limit-changes": limit_changes,
    "pair-counts": pair_counts,
    "live-report": live_report,
    "daily-loads": daily_loads,
}
