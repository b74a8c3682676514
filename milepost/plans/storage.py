"""Plans that create, optimize, inspect and repair the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics.object_checks import describe, profile
from milepost.analytics.regions import compute_region_coverage
from milepost.jobs import ingest, inspection, load, organize, repair, restore
from milepost.jobs.compact import TARGET_FILE_BYTES, compact
from milepost.plans.rehearsal import (
    expect_refusal,
    create_scratch_incidents,
    create_scratch_warehouse,
)
from milepost.runtime import new_scratch_path, checkpoint_reliably
from milepost.schemas import INCIDENT_REQUIRED, SPEED_LIMIT_KEY, SPEED_LIMITS
from milepost.sources.csv_files import read_csv, write_csv
from milepost.sources.landed import Landed
from milepost.tables.warehouse import INCIDENT_TABLE, SPEED_LIMIT_TABLE, Warehouse


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create and populate both tables, then return their columns and sizes.

    The namespace is dropped afterwards. Create and drop each run twice, as both are idempotent.
    """
    warehouse = create_scratch_warehouse(*Landed(spark, folder).stored).create()
    incident_columns_df, limit_columns_df = (
        describe(table.read(), table.short_name)
        for table in (warehouse.incidents, warehouse.speed_limits)
    )
    columns_df = checkpoint_reliably(incident_columns_df.union(limit_columns_df))
    warehouse.drop()
    warehouse.drop()
    return columns_df


def inspect_speed_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and five sample rows to check that speed limits are loaded."""
    Landed(spark, folder).speed_limits.createOrReplaceTempView(SPEED_LIMIT_TABLE)
    return inspection.inspect_table(spark, SPEED_LIMIT_TABLE)


def inspect_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and five sample rows to check that incidents are loaded."""
    Landed(spark, folder).incidents.createOrReplaceTempView(INCIDENT_TABLE)
    return inspection.inspect_table(spark, INCIDENT_TABLE)


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls and distinct values in each column of both tables."""
    landing_zone = Landed(spark, folder)
    return profile(landing_zone.incidents, "incidents", INCIDENT_REQUIRED).union(
        profile(landing_zone.speed_limits, "speed_limits", SPEED_LIMIT_KEY)
    )


def restore_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Back up incidents to CSV, restore them and return the table. A second restore is rejected."""
    incidents_df = Landed(spark, folder).incidents
    backup_folder = new_scratch_path(spark, "backup")
    write_csv(incidents_df, backup_folder)
    table = (
        Warehouse.scratch(spark)
        .create(restore.get_distinct_years(incidents_df))
        .incidents
    )
    backup_df = read_csv(spark, backup_folder)
    restore.restore_incidents(backup_df, table)
    with expect_refusal(backup_df):
        restore.restore_incidents(backup_df, table)
    return table.read()


def drop_year_partition(
    spark: SparkSession, folder: str, year: int = 2022
) -> DataFrame:
    """Drop the ``year`` partition and return the incident table. That year cannot be reloaded."""
    incidents_df = Landed(spark, folder).incidents
    table = create_scratch_incidents(incidents_df)
    table.retire(year)
    table.retire(year)
    dropped_df = incidents_df.filter(f"year = {year:d}")
    with expect_refusal(dropped_df):
        restore.restore_incidents(dropped_df, table)
    return table.read()


def remove_reloaded_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate incidents from repeated loads, saving the removed rows separately."""
    return repair.overwrite_deduplicated(
        Landed(spark, folder).incidents, Warehouse.scratch(spark).incidents
    )


def compact_incidents(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Load incidents in four quarterly batches, compact the files and return the table."""
    incidents_df = Landed(spark, folder).incidents
    table = (
        Warehouse.scratch(spark)
        .create(restore.get_distinct_years(incidents_df))
        .incidents
    )
    for quarter in range(1, 5):
        table.append(incidents_df.filter(f"quarter(created_at) = {quarter}"))
    compact(table, target_bytes)
    return table.read()


def bucket_by_link(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the join cardinality per link from copies of both tables bucketed by link."""
    warehouse = create_scratch_warehouse(*Landed(spark, folder).stored)
    organize.organize_by_link(warehouse)
    return organize.compute_join_cardinality(warehouse)


def keep_table_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Load data into both bucketed tables, then count speed limits, links and pairs by region."""
    landing_zone = Landed(spark, folder)
    warehouse = create_scratch_warehouse(*landing_zone.stored)
    organize.organize_by_link(warehouse)
    limits_table = warehouse.speed_limits
    incidents_table = warehouse.incidents
    fetches_df = ingest.full_fetches(landing_zone.api_fetches)
    ingest.ingest_speed_limits(
        fetches_df,
        landing_zone.service,
        limits_table,
        mode="replace",
        allow_partial=True,
    )
    load.load_incidents(landing_zone.deliveries, incidents_table)
    return compute_region_coverage(incidents_table.read(), limits_table.read())


def cluster_by_region(spark: SparkSession, folder: str, county: int = 61) -> DataFrame:
    """Read the speed limits for ``county`` from a copy partitioned by region."""
    table = Warehouse.scratch(spark).speed_limits
    organize.write_partitioned_by_region(Landed(spark, folder).speed_limits, table)
    return table.read().filter(f"fylke = {county:d}").select(*SPEED_LIMITS.names)
