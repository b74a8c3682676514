"""Bucketing by road link and partitioning by region for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from milepost.functions.literals import is_in
from milepost.operators.grouping import summarize
from milepost.operators.skew import HotGroups
from milepost.runtime import run_concurrently
from milepost.schemas import LINK_ID_COLUMN, SPEED_LIMITS
from milepost.tables.layout import Layout
from milepost.tables.table import Table
from milepost.tables.warehouse import Warehouse

INCIDENTS_PER_BUCKET = 50_000_000


def organize_by_link(warehouse: Warehouse, buckets: int | None = None) -> None:
    """Bucket both tables identically by link ID so they can be joined without a shuffle.

    Incidents remain partitioned by year. Speed limits are partitioned by county and sorted by
    municipality. Later writes preserve this layout. Calling this again only refreshes the list of
    hot links, and rewrites no data unless ``buckets`` changes.
    """
    incidents = warehouse.incidents
    limits = warehouse.speed_limits
    incident_count = incidents.read().count()
    current_layout = incidents.layout()
    default_buckets = max(
        warehouse.spark.sparkContext.defaultParallelism,
        incident_count // INCIDENTS_PER_BUCKET,
    )
    buckets = buckets or (current_layout.buckets if current_layout else default_buckets)
    links = (
        incidents.read()
        .select(LINK_ID_COLUMN)
        .union(limits.read().select(LINK_ID_COLUMN))
        .dropna()
    )
    hot_links = HotGroups.find(
        links, [LINK_ID_COLUMN], least=incident_count // buckets
    ).pieces
    run_concurrently(
        warehouse.spark,
        lambda: incidents.organize(
            "year", Layout([LINK_ID_COLUMN], LINK_ID_COLUMN, buckets)
        ),
        lambda: limits.organize(
            "fylke", Layout(["kommune", LINK_ID_COLUMN], LINK_ID_COLUMN, buckets)
        ),
    )
    incidents.keep_settings(
        hot_links=(
            []
            if hot_links is None
            else [row[LINK_ID_COLUMN] for row in hot_links.collect()]
        )
    )


def compute_join_cardinality(warehouse: Warehouse) -> DataFrame:
    """Return per-table row counts and join cardinality for each link in both bucketed tables.

    Each bucket is read by a single task, so a hot link would cause a straggler. The bucketed scan
    therefore skips hot links, whose sorted rows fill entire row groups. They are counted in a
    separate scan that is parallelized by file split.
    """
    tables = warehouse.speed_limits, warehouse.incidents
    hot_links = warehouse.incidents.setting("hot_links", [])
    is_hot = is_in(LINK_ID_COLUMN, hot_links)
    counts = _compute_join_cardinality(
        *(table.read().filter(f"NOT {is_hot}") for table in tables)
    )
    if not hot_links:
        return counts
    return counts.union(
        _compute_join_cardinality(
            *(_read_as_parquet(table).filter(is_hot) for table in tables)
        )
    )


def write_partitioned_by_region(speed_limits: DataFrame, target: Table) -> None:
    """Write speed limits to a new table partitioned by county, with files sorted by municipality.

    This enables partition pruning by county and row group skipping by municipality.
    """
    target.create(SPEED_LIMITS, "fylke", Layout(["kommune"])).replace(speed_limits)


def _read_as_parquet(table: Table) -> DataFrame:
    links = table.read().select(LINK_ID_COLUMN)
    return table.spark.read.schema(links.schema).parquet(*table.filled_folders())


def _compute_join_cardinality(
    speed_limits: DataFrame, incidents: DataFrame
) -> DataFrame:
    limit_counts = summarize(speed_limits, [LINK_ID_COLUMN], limit_rows="count(*)")
    joined = limit_counts.join(
        summarize(incidents, [LINK_ID_COLUMN], incident_rows="count(*)"), LINK_ID_COLUMN
    )
    return joined.selectExpr("*", "limit_rows * incident_rows AS pair_count")
