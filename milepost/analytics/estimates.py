"""Sketch-based estimates and deterministic samples of incidents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milepost.analytics.report import (
    REPORT_KEYS,
    count_objects_by_link_label,
    count_incidents_by_link_year,
)
from milepost.operators.grouping import summarize, top_n_per_group
from milepost.operators.skew import salted_join
from milepost.schemas import LINK_ID_COLUMN

# 2^14 registers give a standard error below 1%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_distinct_links(incidents: DataFrame, speed_limits: DataFrame) -> DataFrame:
    """Estimate the distinct links with incidents per county, for each year and for ``all`` years.

    The yearly HyperLogLog sketches are merged for the total, so the data is read once.
    """
    link_counties = speed_limits.select(LINK_ID_COLUMN, "fylke").dropna().distinct()
    sketches = summarize(
        incidents.select(LINK_ID_COLUMN, "year")
        .distinct()
        .join(link_counties, LINK_ID_COLUMN),
        ["fylke", "year"],
        links=f"hll_sketch_agg({LINK_ID_COLUMN}, {HLL_LG_CONFIG_K})",
    )
    return summarize(
        sketches.selectExpr(
            "fylke", "explode(array(string(year), 'all')) AS period", "links"
        ),
        ["fylke", "period"],
        link_estimate="hll_sketch_estimate(hll_union_agg(links))",
    )


def estimate_link_quantiles(
    incidents: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate yearly percentiles of incidents per link, excluding links with none that year."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    yearly_quantiles = summarize(
        count_incidents_by_link_year(incidents),
        ["year"],
        link_count="count(*)",
        quantiles=f"percentile_approx(incidents, array({fractions_sql}), {QUANTILE_ACCURACY})",
    )
    stack_args = ", ".join(
        f"{p:d}, link_count, quantiles[{i}]" for i, p in enumerate(percentiles)
    )
    return yearly_quantiles.selectExpr(
        "year",
        f"stack({len(percentiles)}, {stack_args}) AS (percentile, link_count, incidents_per_link)",
    )


def find_heavy_hitter_links(
    incidents: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Return links that account for at least ``1 / share_denominator`` of a year's incidents.

    Map-side aggregation makes exact counts only slightly more expensive than a sketch.
    """
    link_counts = count_incidents_by_link_year(incidents)
    yearly_totals = summarize(link_counts, ["year"], year_total="sum(incidents)")
    # At most ``share_denominator`` links per year can qualify, so join only those to the totals.
    candidates = top_n_per_group(
        link_counts,
        ["year"],
        ["incidents DESC", LINK_ID_COLUMN],
        share_denominator,
        "place",
    )
    return (
        candidates.join(yearly_totals, "year")
        .filter(f"incidents * {share_denominator:d} >= year_total")
        .selectExpr(
            "year", LINK_ID_COLUMN, "incidents AS incident_estimate", "year_total"
        )
    )


def estimate_report_from_sample(
    incidents: DataFrame, speed_limits: DataFrame, downsample_factor: int = 10
) -> DataFrame:
    """Estimate the yearly report from incidents with ``rand_float`` in [0, 1 / downsample_factor).

    The standard error is that of the Horvitz-Thompson estimator, with incidents as sampling units.
    """
    sample = incidents.filter(
        f"rand_float >= 0 AND rand_float < {1 / downsample_factor}D"
    )
    return summarize(
        count_incidents_by_link_year(sample).join(
            count_objects_by_link_label(speed_limits), LINK_ID_COLUMN
        ),
        REPORT_KEYS,
        sample_pairs="sum(incidents * objects)",
        estimated_pairs=f"{downsample_factor:d} * sum(incidents * objects)",
        standard_error=f"sqrt({downsample_factor * (downsample_factor - 1)} * sum(incidents * pow(objects, 2)))",
    )


def stratified_sample(
    incidents: DataFrame, speed_limits: DataFrame, sample_size: int = 20
) -> DataFrame:
    """Return the ``sample_size`` incidents with the lowest ``rand_float`` per county and year."""
    order_by = ["rand_float", "id"]
    eligible_incidents = incidents.filter(
        f"{LINK_ID_COLUMN} IS NOT NULL AND rand_float BETWEEN 0 AND 1"
    )
    link_counties = summarize(
        speed_limits.filter("fylke IS NOT NULL"), [LINK_ID_COLUMN], fylke="min(fylke)"
    )
    with_county = salted_join(eligible_incidents, link_counties, [LINK_ID_COLUMN])
    return top_n_per_group(
        with_county, ["fylke", "year"], order_by, sample_size, "sample_no"
    ).select(
        "fylke",
        "year",
        "sample_no",
        "id",
        LINK_ID_COLUMN,
        "relativ_posisjon",
        "vegvedlikehold",
        "rand_float",
    )
