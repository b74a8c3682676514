"""Plans for the yearly report and related analytics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import estimates, regions, report
from milepost.jobs import end_to_end
from milepost.jobs.inspection import run_sql
from milepost.jobs.reporting import RunningCounts, publish_report, refresh_counts
from milepost.runtime import new_scratch_path
from milepost.schemas import TIME
from milepost.sources.landed import Landed
from milepost.tables.warehouse import INCIDENT_TABLE, SPEED_LIMIT_TABLE, Warehouse

FAST_ROAD_PAIRS_SQL = """
    WITH limits AS (
        SELECT veglenkesekvensid, kommune, count(*) AS objects
        FROM vegobjekter_fartsgrense
        WHERE fartsgrense >= :min_limit AND kommune IS NOT NULL
        GROUP BY ALL
    ), incidents AS (
        SELECT veglenkesekvensid, year, count(*) AS incidents
        FROM hendelser
        WHERE year >= :from_year
        GROUP BY ALL
    )
    SELECT kommune, year, sum(objects * incidents) AS pair_count, count(*) AS link_count
    FROM limits JOIN incidents USING (veglenkesekvensid)
    GROUP BY ALL"""


def incidents_per_year_category(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the main report: zero-filled incident/speed-limit pair counts by year and category."""
    return publish_report(
        *Landed(spark, folder).stored, new_scratch_path(spark, "report")
    )


def raw_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the main report from API pages and incident files, starting with empty tables."""
    landing_zone = Landed(spark, folder)
    return end_to_end.raw_to_report(
        landing_zone.api_fetches,
        landing_zone.service,
        landing_zone.deliveries,
        Warehouse.scratch(spark),
        new_scratch_path(spark, "report"),
        allow_partial=True,
    )


def refresh_report_incrementally(
    spark: SparkSession, folder: str, first_cutoff: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Compare counts at ``first_cutoff`` with refreshed counts. The repeated refresh is a no-op."""
    stored_dfs = Landed(spark, folder).stored
    counts = RunningCounts(Warehouse.scratch(spark).table("pair_counts"), TIME)
    refresh_counts(*stored_dfs, counts, loaded_before=first_cutoff)
    initial_counts_df = counts.read().withColumnRenamed("pair_count", "earlier")
    refresh_counts(*stored_dfs, counts)
    refresh_counts(*stored_dfs, counts)
    comparison_df = counts.read().join(
        initial_counts_df, list(report.REPORT_KEYS), "left"
    )
    return comparison_df.selectExpr(
        *report.REPORT_KEYS,
        "coalesce(earlier, 0) AS pairs_before",
        "pair_count - pairs_before AS pairs_added",
        "pair_count",
    )


def sql_query(
    spark: SparkSession, folder: str, min_limit: float = 70, from_year: int = 2024
) -> DataFrame:
    """Count pairs on high-speed roads per municipality and year using parameterized SQL."""
    landing_zone = Landed(spark, folder)
    return run_sql(
        spark,
        FAST_ROAD_PAIRS_SQL,
        {"min_limit": min_limit, "from_year": from_year},
        {
            INCIDENT_TABLE: landing_zone.incidents,
            SPEED_LIMIT_TABLE: landing_zone.speed_limits,
        },
    )


def join_incidents_to_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Join each incident to every speed-limit row on its link."""
    return report.join_incident_details(*Landed(spark, folder).stored)


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents per year with zero, one or multiple matches in the report's join."""
    return report.compute_join_coverage(*Landed(spark, folder).stored)


def unmatched_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find links with incidents but no speed limit, or vice versa."""
    return report.find_unmatched_links(*Landed(spark, folder).stored)


def distinct_incidents_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct incidents per year and category, without overcounting from join fan-out."""
    return report.count_distinct_incidents(*Landed(spark, folder).stored)


def maintenance_by_speed_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Count pairs per year and speed limit, with the share that involved road maintenance."""
    return report.summarize_maintenance_by_limit(*Landed(spark, folder).stored)


def incidents_per_km(spark: SparkSession, folder: str) -> DataFrame:
    """Compute incidents per kilometre of stored geometry for each road category."""
    return report.compute_incidents_per_km(*Landed(spark, folder).stored)


def county_year_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the year-by-category matrix for each county."""
    return regions.build_county_year_matrix(*Landed(spark, folder).stored)


def region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct incidents per year at municipality, county and network level."""
    return regions.build_region_rollup(*Landed(spark, folder).stored)


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly incident counts, growth and running totals for each municipality."""
    return regions.compute_year_over_year(*Landed(spark, folder).stored)


def top_links_per_county(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten links by incident count for each county and year."""
    return regions.get_top_links(*Landed(spark, folder).stored)


def approx_distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct links with incidents per county, by year and across all years."""
    return estimates.estimate_distinct_links(*Landed(spark, folder).stored)


def approx_link_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the incident count per link for each year."""
    return estimates.estimate_link_quantiles(Landed(spark, folder).incidents)


def heavy_hitter_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find links that account for at least 0.5% of a year's incidents."""
    return estimates.find_heavy_hitter_links(Landed(spark, folder).incidents)


def sampled_report(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the main report with error bounds from a deterministic 10% incident sample."""
    return estimates.estimate_report_from_sample(*Landed(spark, folder).stored)


def stratified_incident_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample twenty incidents per county and year for manual review."""
    return estimates.stratified_sample(*Landed(spark, folder).stored)
