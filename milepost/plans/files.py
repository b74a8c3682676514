"""Plans that validate and load delivered incident files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import file_checks
from milepost.functions.literals import literal
from milepost.jobs import end_to_end, load
from milepost.operators.grouping import summarize
from milepost.plans.rehearsal import create_scratch_incidents
from milepost.runtime import alongside
from milepost.schemas import INITIAL_YEARS, LINK_ID_COLUMN
from milepost.sources.deliveries import Deliveries
from milepost.sources.landed import Landed
from milepost.tables.warehouse import Warehouse, YearlyTable


def check_csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each file's header against the incident table's columns."""
    landing_zone = Landed(spark, folder)
    return file_checks.check_headers(
        landing_zone.incident_files, landing_zone.incident_lines
    )


def check_partition_range(spark: SparkSession, folder: str) -> DataFrame:
    """List the year partitions that the pending files require and whether each is open."""
    return file_checks.check_years(
        Deliveries(Landed(spark, folder).incident_lines), INITIAL_YEARS
    )


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that repeat an earlier delivery and would load duplicate rows."""
    landing_zone = Landed(spark, folder)
    return file_checks.find_duplicate_files(
        landing_zone.incident_files, landing_zone.incident_lines
    )


def quarantine_incident_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid and invalid records separately and return every value that would fail a load."""
    deliveries = Deliveries(Landed(spark, folder).incident_lines)
    return load.quarantine(
        deliveries, INITIAL_YEARS, Warehouse.scratch(spark).table("records")
    )


def load_incidents(
    spark: SparkSession, folder: str, load_time: datetime = datetime(2027, 1, 1)
) -> DataFrame:
    """Append every fully valid file at ``load_time`` and return the resulting incident table."""
    deliveries, table = _prepare_deliveries_and_table(Landed(spark, folder))
    load.load_incidents(deliveries, table, load_time)
    return table.read()


def load_and_inspect(spark: SparkSession, folder: str) -> DataFrame:
    """Load into an empty incident table, run the speed-limit check and return the run log."""
    landing_zone = Landed(spark, folder)
    warehouse = Warehouse.scratch(spark).create()
    warehouse.speed_limits.append(landing_zone.speed_limits)
    return end_to_end.load_and_inspect(landing_zone.deliveries, warehouse).drop(
        "file_path", "reason"
    )


def resume_incident_load(
    spark: SparkSession, folder: str, stop_at: datetime = datetime(2026, 11, 15)
) -> DataFrame:
    """Load files that arrived before ``stop_at``, restart twice and return row counts by year."""
    landing_zone = Landed(spark, folder)
    table = create_scratch_incidents(landing_zone.incidents)
    initial_files = landing_zone.incident_files.filter(
        f"arrived_at < {literal(stop_at)}"
    )
    for input_files in (
        initial_files,
        landing_zone.incident_files,
        landing_zone.incident_files,
    ):
        load.load_once(Deliveries(landing_zone.incident_lines, input_files), table)
    return _count_added_rows_by_year(landing_zone.incidents, table).filter(
        "row_count > 0"
    )


def add_year_partition(spark: SparkSession, folder: str, year: int = 2027) -> DataFrame:
    """Open the ``year`` partition, load files rejected without it and return row counts by year."""
    landing_zone = Landed(spark, folder)
    deliveries, table = _prepare_deliveries_and_table(landing_zone)
    pending_deliveries = load.waiting_for(deliveries, year)
    if year not in table.open_years():
        load.load_incidents(pending_deliveries, table)
    table.open(year)
    table.open(year)
    load.load_incidents(pending_deliveries, table)
    return _count_added_rows_by_year(landing_zone.incidents, table)


def reload_year(spark: SparkSession, folder: str, year: int = 2026) -> DataFrame:
    """Overwrite ``year`` from the delivered files and return row and link counts by year."""
    deliveries, table = _prepare_deliveries_and_table(Landed(spark, folder))
    load.reload_year(deliveries, table, year)
    return summarize(
        table.read(),
        ["year"],
        row_count="count(*)",
        link_count=f"count(DISTINCT {LINK_ID_COLUMN})",
    )


def _prepare_deliveries_and_table(
    landing_zone: Landed,
) -> tuple[Deliveries, YearlyTable]:
    """Seed a scratch table with the existing incidents while reading file headers concurrently."""
    deliveries = landing_zone.deliveries
    with alongside(landing_zone.incidents.sparkSession, lambda: deliveries.manifest):
        return deliveries, create_scratch_incidents(landing_zone.incidents)


def _count_added_rows_by_year(before: DataFrame, table: YearlyTable) -> DataFrame:
    """Return ``row_count`` and ``rows_added`` since ``before`` for each open or non-empty year."""
    open_years_expr = f"explode(array({', '.join(map(literal, table.open_years()))}))"
    row_deltas = (
        table.read()
        .selectExpr("year", "1 AS stored", "1 AS change")
        .union(before.selectExpr("year", "0", "-1"))
        .union(table.spark.sql(f"SELECT {open_years_expr}, 0, 0"))
    )
    return summarize(
        row_deltas, ["year"], row_count="sum(stored)", rows_added="sum(change)"
    )
