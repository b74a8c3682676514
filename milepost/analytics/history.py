"""Speed-limit history derived from the delivered versions of each road object."""

from __future__ import annotations

from pyspark.sql import DataFrame

from milepost.analytics.report import count_per_link, count_incidents_by_link_year
from milepost.operators.flatten import VERSION_ORDER, flatten
from milepost.operators.grouping import get_latest_records, summarize
from milepost.operators.ordered import OrderedGroups, last_before
from milepost.runtime import checkpoint_reliably
from milepost.schemas import LINK_ID_COLUMN

VERSION_KEY = ("nvdb_id", "sist_modifisert")


def get_versioned_limits(deliveries: DataFrame) -> DataFrame:
    """Return ``record_id``, version key and speed limit, dropping rows with nulls in the key."""
    return flatten(deliveries, ["record_id"], [*VERSION_KEY, "fartsgrense"]).dropna(
        subset=VERSION_KEY
    )


def build_speed_limit_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each object's speed limit.

    The last period is open-ended. If a version is redelivered, the highest ``record_id`` is used.
    """
    versions = checkpoint_reliably(
        summarize(
            get_versioned_limits(deliveries),
            VERSION_KEY,
            fartsgrense="max_by(fartsgrense, record_id)",
        )
    )
    version_groups = OrderedGroups(versions, ["nvdb_id"], ["sist_modifisert"])
    # Scan backwards to tag all versions in a period with the timestamp of the next limit change.
    next_version = last_before("struct(sist_modifisert, fartsgrense)")
    with_changes = version_groups.scan(
        versions, backwards=True, next=next_version
    ).selectExpr(
        "*", "if(next.fartsgrense <=> fartsgrense, NULL, next.sist_modifisert) AS ends"
    )
    with_period_end = version_groups.scan(
        with_changes, backwards=True, later_end=last_before("ends")
    )
    return summarize(
        with_period_end,
        ["nvdb_id", "coalesce(ends, later_end) AS valid_to", "fartsgrense"],
        valid_from="min(sist_modifisert)",
        version_count="count(*)",
    ).select("nvdb_id", "valid_from", "valid_to", "fartsgrense", "version_count")


def count_incidents_by_effective_limit(
    incidents: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count incidents by year and the speed limit in effect that year (a point-in-time join).

    An object's effective version is the latest one to start by year end. Versions are first
    deduplicated to one per start year, which bounds the window used to compute their end years.
    """
    versions = (
        flatten(
            deliveries,
            ["record_id"],
            [*VERSION_KEY, "startdato", LINK_ID_COLUMN, "fartsgrense"],
        )
        .dropna(subset=["nvdb_id", "startdato"])
        .selectExpr("*", "year(startdato) AS from_year")
    )
    validity_periods = get_latest_records(
        versions, ["nvdb_id", "from_year"], ["startdato", *VERSION_ORDER]
    ).selectExpr(
        "*",
        "lead(from_year) OVER (PARTITION BY nvdb_id ORDER BY from_year) AS until_year",
    )
    effective_limits = count_per_link(
        validity_periods.filter("fartsgrense IS NOT NULL"),
        "objects",
        ["fartsgrense", "from_year", "until_year"],
    )
    matched = (
        count_incidents_by_link_year(incidents)
        .join(effective_limits, LINK_ID_COLUMN)
        .filter("from_year <= year AND (year < until_year OR until_year IS NULL)")
    )
    link_counts = summarize(
        matched,
        [LINK_ID_COLUMN, "year", "fartsgrense", "incidents"],
        objects="sum(objects)",
    )
    return summarize(
        link_counts,
        ["year", "fartsgrense"],
        pair_count="sum(incidents * objects)",
        incident_count="sum(incidents)",
    )
