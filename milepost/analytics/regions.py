"""Incident reports by county and municipality, taken from the speed-limit rows on each link."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milepost.analytics.report import (
    pivot_by_category,
    count_per_link,
    count_incidents_by_link_year,
    count_pairs,
)
from milepost.functions.literals import is_in, literal
from milepost.operators.grouping import summarize, top_n_per_group
from milepost.schemas import INITIAL_YEARS, LINK_ID_COLUMN


def build_county_year_matrix(
    incidents: DataFrame, speed_limits: DataFrame
) -> DataFrame:
    """Build the yearly report for each county, with a fixed column per category."""
    return pivot_by_category(
        count_pairs(incidents, speed_limits, ["fylke"]), ["fylke", "year"]
    )


def build_region_rollup(incidents: DataFrame, speed_limits: DataFrame) -> DataFrame:
    """Roll up yearly incident and link counts to municipality, county and network level.

    Links are deduplicated within each region to avoid double counting at any level.
    """
    levels_expr = """stack(3,
        'municipality', fylke, kommune,
        'county', fylke, NULL,
        'all', NULL, NULL) AS (region_level, fylke, kommune)"""
    link_regions = speed_limits.select(LINK_ID_COLUMN, "fylke", "kommune").dropna()
    return summarize(
        count_incidents_by_link_year(incidents).join(
            link_regions.selectExpr(LINK_ID_COLUMN, levels_expr).distinct(),
            LINK_ID_COLUMN,
        ),
        ["region_level", "fylke", "kommune", "year"],
        incident_count="sum(incidents)",
        link_count="count(*)",
    )


def compute_year_over_year(
    incidents: DataFrame, speed_limits: DataFrame, years: Sequence[int] = INITIAL_YEARS
) -> DataFrame:
    """Compute yearly incident counts, growth and running totals per municipality.

    ``years`` must be consecutive.
    """
    link_municipalities = (
        speed_limits.filter("kommune IS NOT NULL")
        .select(LINK_ID_COLUMN, "kommune")
        .distinct()
    )
    observed_counts = count_incidents_by_link_year(
        incidents.filter(is_in("year", years))
    ).join(link_municipalities, LINK_ID_COLUMN)
    years_expr = f"explode(array({', '.join(map(literal, years))}))"
    zero_counts = (
        link_municipalities.select("kommune")
        .distinct()
        .selectExpr("kommune", years_expr, "0L")
    )
    yearly_counts = summarize(
        observed_counts.select("kommune", "year", "incidents").union(zero_counts),
        ["kommune", "year"],
        incident_count="sum(incidents)",
    )
    window_clause = "OVER (PARTITION BY kommune ORDER BY year)"
    return yearly_counts.selectExpr(
        "*",
        f"lag(incident_count) {window_clause} AS previous_count",
        "try_divide(incident_count - previous_count, previous_count) AS growth",
        f"sum(incident_count) {window_clause} AS running_count",
    )


def get_top_links(
    incidents: DataFrame, speed_limits: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` links by incidents per county and year, breaking ties by lowest id."""
    link_limits = summarize(
        speed_limits.filter("fylke IS NOT NULL"),
        [LINK_ID_COLUMN, "fylke"],
        highest_limit="max(fartsgrense)",
    )
    link_counts = count_per_link(incidents, "incident_count", ["year"]).join(
        link_limits, LINK_ID_COLUMN
    )
    ranked_links = top_n_per_group(
        link_counts,
        ["fylke", "year"],
        ["incident_count DESC", LINK_ID_COLUMN],
        n,
        "link_rank",
    )
    return ranked_links.select(
        "fylke", "year", "link_rank", LINK_ID_COLUMN, "incident_count", "highest_limit"
    )


def compute_region_coverage(incidents: DataFrame, speed_limits: DataFrame) -> DataFrame:
    """Count speed-limit rows, links and pairs per county and municipality, keeping null regions."""
    object_counts = summarize(
        speed_limits, [LINK_ID_COLUMN, "fylke", "kommune"], objects="count(*)"
    )
    return summarize(
        object_counts.join(
            count_per_link(incidents, "incidents"), LINK_ID_COLUMN, "left"
        ),
        ["fylke", "kommune"],
        limit_rows="sum(objects)",
        link_count=f"count({LINK_ID_COLUMN})",
        pair_count="sum(objects * coalesce(incidents, 0))",
    )
