"""Incident report by year and road category, with supporting diagnostics.

The report counts *pairs* of an incident and a speed-limit row on the same road link, so an
incident on a link with three rows is counted three times. Only ``join_incident_details``
materializes the pairs. Elsewhere, both sides are pre-aggregated per link and the counts multiplied.
This avoids join skew: even a link with a third of all incidents is joined as one row per year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milepost.functions.geometry import line_length
from milepost.functions.labels import CATEGORY_LABELS, category_label, maintenance_flag
from milepost.functions.literals import is_in
from milepost.operators.constraints import require_columns
from milepost.operators.grouping import summarize
from milepost.operators.matrix import CountMatrix
from milepost.operators.skew import many_to_many_join
from milepost.schemas import LINK_ID_COLUMN, SPEED_LIMITS

REPORT_KEYS = ("year", "vegkategori")
CATEGORY_LABEL_EXPR = f"{category_label()} AS vegkategori"


def count_per_link(
    df: DataFrame, count_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per non-null link and ``group_by`` expressions, aliased as ``count_column``."""
    return summarize(
        df.filter(f"{LINK_ID_COLUMN} IS NOT NULL"),
        [LINK_ID_COLUMN, *group_by],
        **{count_column: "count(*)"},
    )


def count_incidents_by_link_year(incidents: DataFrame) -> DataFrame:
    """Count ``incidents`` per link and year."""
    return count_per_link(incidents, "incidents", ["year"])


def count_objects_by_link_label(
    speed_limits: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count speed-limit ``objects`` per link, category label and ``group_by``; drop null keys."""
    return count_per_link(
        speed_limits.dropna(subset=["vegkategori", *group_by]),
        "objects",
        [CATEGORY_LABEL_EXPR, *group_by],
    )


def count_pairs(
    incidents: DataFrame, speed_limits: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return non-zero pair counts per year, category label and ``group_by`` speed-limit columns."""
    require_columns(incidents, [LINK_ID_COLUMN, "year"])
    require_columns(speed_limits, [LINK_ID_COLUMN, "vegkategori"])
    return count_pairs_from_labels(
        incidents, count_objects_by_link_label(speed_limits, group_by), group_by
    )


def count_pairs_from_labels(
    incidents: DataFrame, label_counts: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``count_pairs``, but reuse a precomputed ``count_objects_by_link_label`` result."""
    joined = count_incidents_by_link_year(incidents).join(label_counts, LINK_ID_COLUMN)
    return summarize(
        joined, [*group_by, *REPORT_KEYS], pair_count="sum(incidents * objects)"
    )


def build_yearly_report(incidents: DataFrame, speed_limits: DataFrame) -> CountMatrix:
    """Build a matrix of pair counts over the years and category labels present in the data."""
    return CountMatrix(count_pairs(incidents, speed_limits), *REPORT_KEYS, "pair_count")


def pivot_by_category(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Pivot pair counts to one column per official category, plus one for all other values."""
    labels = CATEGORY_LABELS.values()
    predicates = {
        label.lower().replace(" ", "_"): is_in("vegkategori", [label])
        for label in labels
    }
    predicates["other_category"] = f"NOT {is_in('vegkategori', labels)}"
    aggregations = {
        name: f"sum(if({predicate}, pair_count, 0))"
        for name, predicate in predicates.items()
    }
    return summarize(counts, group_by, **aggregations)


def join_incident_details(incidents: DataFrame, speed_limits: DataFrame) -> DataFrame:
    """Join each incident to every speed-limit row on its link, spreading hot keys across tasks."""
    linked_incidents = incidents.filter(f"{LINK_ID_COLUMN} IS NOT NULL").drop(
        "created_at", "updated_at", "rand_float"
    )
    limits = speed_limits.select(
        "nvdb_id", LINK_ID_COLUMN, "vegkategori", "fartsgrense"
    )
    return many_to_many_join(
        linked_incidents,
        limits.filter(f"{LINK_ID_COLUMN} IS NOT NULL"),
        [LINK_ID_COLUMN],
    ).select(*limits.columns, "relativ_posisjon", "vegvedlikehold", "year")


def compute_join_coverage(incidents: DataFrame, speed_limits: DataFrame) -> DataFrame:
    """Count yearly incidents by join outcome: dropped (by reason), counted once or overcounted."""
    incident_counts = summarize(
        incidents, [LINK_ID_COLUMN, "year"], incidents="count(*)"
    )
    object_counts = summarize(
        speed_limits, [LINK_ID_COLUMN], objects="count(vegkategori)"
    )
    outcome_predicates = {
        "no_link": f"{LINK_ID_COLUMN} IS NULL",
        "unmatched": f"{LINK_ID_COLUMN} IS NOT NULL AND objects IS NULL",
        "no_category": "objects = 0",
        "counted_once": "objects = 1",
        "counted_often": "objects > 1",
    }
    return summarize(
        incident_counts.join(object_counts, LINK_ID_COLUMN, "left"),
        ["year"],
        incident_count="sum(incidents)",
        **{
            outcome: f"sum(if({predicate}, incidents, 0))"
            for outcome, predicate in outcome_predicates.items()
        },
        pair_count="sum(incidents * coalesce(objects, 0))",
    )


def find_unmatched_links(incidents: DataFrame, speed_limits: DataFrame) -> DataFrame:
    """Return links that appear in only one of the two tables and are dropped by the join."""
    combined = incidents.selectExpr(
        LINK_ID_COLUMN, "year", "true AS is_incident"
    ).union(speed_limits.selectExpr(LINK_ID_COLUMN, "NULL", "false"))
    only_in_expr = """CASE
        WHEN every(is_incident) THEN 'incidents'
        WHEN NOT any(is_incident) THEN 'speed_limits'
    END"""
    link_stats = summarize(
        combined.filter(f"{LINK_ID_COLUMN} IS NOT NULL"),
        [LINK_ID_COLUMN],
        only_in=only_in_expr,
        row_count="count(*)",
        first_year="min(year)",
        last_year="max(year)",
    )
    return link_stats.filter("only_in IS NOT NULL")


def count_distinct_incidents(
    incidents: DataFrame, speed_limits: DataFrame
) -> DataFrame:
    """Count incidents per year and category, correcting for join fan-out.

    ``incident_count`` counts an incident once under each label on its link. ``apportioned_count``
    splits it across its pairs, so each year's values sum to the incidents included in the report.
    """
    label_counts = count_objects_by_link_label(speed_limits)
    with_link_totals = label_counts.join(
        summarize(label_counts, [LINK_ID_COLUMN], link_objects="sum(objects)"),
        LINK_ID_COLUMN,
    )
    return summarize(
        count_incidents_by_link_year(incidents).join(with_link_totals, LINK_ID_COLUMN),
        REPORT_KEYS,
        pair_count="sum(incidents * objects)",
        incident_count="sum(incidents)",
        apportioned_count="sum(incidents * objects / link_objects)",
    )


def summarize_maintenance_by_limit(
    incidents: DataFrame, speed_limits: DataFrame
) -> DataFrame:
    """Count pairs per year and speed limit, with the share that involved road maintenance."""
    maintenance_counts = summarize(
        incidents.selectExpr(LINK_ID_COLUMN, "year", f"{maintenance_flag()} AS flag"),
        [LINK_ID_COLUMN, "year"],
        incidents="count(*)",
        yeses="count_if(flag = 1)",
        noes="count_if(flag = 0)",
    )
    limit_counts = count_per_link(
        speed_limits.filter("fartsgrense IS NOT NULL"), "objects", ["fartsgrense"]
    )
    return summarize(
        maintenance_counts.join(limit_counts, LINK_ID_COLUMN),
        ["year", "fartsgrense"],
        pair_count="sum(incidents * objects)",
        yes_count="sum(yeses * objects)",
        no_count="sum(noes * objects)",
    ).selectExpr(
        "*",
        "pair_count - yes_count - no_count AS other_count",
        "try_divide(yes_count, yes_count + no_count) AS yes_share",
    )


def compute_road_lengths(speed_limits: DataFrame) -> DataFrame:
    """Deduplicate speed-limit rows and replace the geometry with its length in ``metres``."""
    attribute_columns = [name for name in SPEED_LIMITS.names if name != "geometri_wkt"]
    with_length = speed_limits.selectExpr(
        *attribute_columns,
        "sha2(geometri_wkt, 256) AS shape",
        f"{line_length('geometri_wkt')} AS metres",
    )
    return summarize(
        with_length, [*attribute_columns, "shape"], metres="max(metres)"
    ).drop("shape")


def compute_incidents_per_km(
    incidents: DataFrame, speed_limits: DataFrame
) -> DataFrame:
    """Compute incidents per km by stored category, apportioning each link's count by length."""
    valid_limits = speed_limits.filter(
        f"vegkategori IS NOT NULL AND {LINK_ID_COLUMN} IS NOT NULL"
    )
    road_lengths = summarize(
        compute_road_lengths(valid_limits).filter("metres > 0"),
        [LINK_ID_COLUMN, "vegkategori"],
        metres="sum(metres)",
    )
    link_totals = summarize(
        road_lengths, [LINK_ID_COLUMN], link_metres="sum(metres)"
    ).join(count_per_link(incidents, "incidents"), LINK_ID_COLUMN, "left")
    return summarize(
        road_lengths.join(link_totals, LINK_ID_COLUMN),
        ["vegkategori"],
        road_km="sum(metres) / 1000",
        apportioned_count="sum(coalesce(incidents, 0) * metres / link_metres)",
    ).selectExpr("*", "apportioned_count / road_km AS incidents_per_km")
