"""Linear referencing of incidents and speed limits by relative position (0 to 1) on a road link."""

from __future__ import annotations

from pyspark.sql import DataFrame

from milepost.operators.flatten import get_current_placements
from milepost.operators.grouping import summarize
from milepost.operators.intervals import (
    compute_point_coverage,
    find_conflicting_overlaps,
    find_gaps,
)
from milepost.operators.ordered import OrderedGroups, max_before, sum_before
from milepost.runtime import checkpoint_reliably, stage
from milepost.schemas import LINK_ID_COLUMN


def match_by_position(incidents: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Match each incident to the current object that covers its position, if any.

    If several objects match, use the most recently modified one, breaking ties by lowest id.
    """
    placements = get_current_placements(
        deliveries, ["nvdb_id", "sist_modifisert", "vegkategori", "fartsgrense"]
    )
    priority_expr = "struct(sist_modifisert, ~nvdb_id AS lowness, nvdb_id, vegkategori, fartsgrense)"
    intervals = stage(as_intervals(placements, f"{priority_expr} AS merit"))
    return compute_point_coverage(
        as_points(incidents, "id", "year"), intervals
    ).selectExpr(
        "id",
        "year",
        "owners AS candidate_count",
        "best.nvdb_id",
        "best.vegkategori",
        "best.fartsgrense",
    )


def find_conflicting_placements(deliveries: DataFrame) -> DataFrame:
    """Find pairs of current objects that overlap on a link but have different speed limits."""
    placements = get_current_placements(deliveries, ["nvdb_id", "fartsgrense"])
    overlaps = find_conflicting_overlaps(
        checkpoint_reliably(as_intervals(placements, "fartsgrense AS value"))
    )
    ordered_pairs = overlaps.selectExpr(
        "line",
        "if(one.owner < other.owner, one, other) AS low",
        "if(one.owner < other.owner, other, one) AS high",
    )
    return summarize(
        ordered_pairs,
        [f"line AS {LINK_ID_COLUMN}", "low.owner AS low_id", "high.owner AS high_id"],
        low_id_limit="min(low.value)",
        high_id_limit="min(high.value)",
        overlap_from="min(greatest(low.start, high.start))",
        overlap_to="max(least(low.stop, high.stop))",
    )


def find_coverage_gaps(incidents: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find speed-limit coverage gaps on known links and count incidents strictly inside each."""
    placements = as_intervals(
        get_current_placements(deliveries, ["nvdb_id", "fartsgrense"]), "fartsgrense"
    )
    # Add zero-length sentinels at both ends of each link so every gap lies between two intervals.
    intervals = placements.selectExpr(
        "line",
        """stack(3,
            start, stop, start < stop AND fartsgrense IS NOT NULL,
            0D, 0D, true,
            1D, 1D, true) AS (start, stop, covers)""",
    )
    gaps = stage(find_gaps(checkpoint_reliably(intervals.filter("covers"))))
    gap_intervals = gaps.selectExpr(
        "*", "start AS owner", "struct(start, stop) AS merit"
    )
    point_coverage = compute_point_coverage(
        as_points(incidents).dropna(), gap_intervals
    )
    gap_incidents = point_coverage.filter(
        "best.start < position AND position < best.stop"
    )
    return summarize(
        gaps.selectExpr("*", "0 AS found").union(
            gap_incidents.selectExpr("line", "best.*", "1")
        ),
        [f"line AS {LINK_ID_COLUMN}", "start AS gap_from", "stop AS gap_to"],
        incident_count="sum(found)",
    )


def find_hotspots(
    incidents: DataFrame, width: float = 0.025, min_incidents: int = 20
) -> DataFrame:
    """Find the densest window of ``width`` on each link with at least ``min_incidents`` incidents.

    Uses a sweep line: each incident emits an entry event at its position and an exit event
    ``width`` later. The running count just before an exit is the count for the window starting at
    that incident, so one sort suffices regardless of density. Ties are broken by lowest start.
    """
    # Positions are mostly unique, so pre-aggregating would only add a shuffle. When many rows
    # share a position, the tie-breaker still allows them to be split into blocks.
    events = incidents.filter(
        f"{LINK_ID_COLUMN} IS NOT NULL AND relativ_posisjon BETWEEN 0 AND 1"
    ).selectExpr(
        LINK_ID_COLUMN,
        "relativ_posisjon AS start",
        "hash(id) AS tie",
        f"stack(2, relativ_posisjon, false, relativ_posisjon + {float(width)}D, true)"
        " AS (position, leaves)",
    )
    event_groups = OrderedGroups(
        events, [LINK_ID_COLUMN], ["position", "leaves", "start", "tie"]
    )
    running_counts = event_groups.scan(
        events, held=sum_before("if(leaves, -1, 1)"), last=max_before("start")
    )
    hotspots = summarize(
        running_counts.filter("leaves"),
        [LINK_ID_COLUMN],
        link_incidents="count(*)",
        best="min((-held AS lack, start, last))",
    )
    return hotspots.filter(f"link_incidents >= {min_incidents:d}").selectExpr(
        LINK_ID_COLUMN,
        "link_incidents",
        "best.start AS hotspot_from",
        "best.last AS hotspot_to",
        "-best.lack AS hotspot_incidents",
    )


def as_intervals(placements: DataFrame, extra_expr: str) -> DataFrame:
    """Project placements with a non-null link to the schema the interval operators expect."""
    valid_placements = placements.filter(f"{LINK_ID_COLUMN} IS NOT NULL")
    return valid_placements.selectExpr(
        f"{LINK_ID_COLUMN} AS line", "start", "stop", "nvdb_id AS owner", extra_expr
    )


def as_points(incidents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Project incidents to the point schema the interval operators expect."""
    return incidents.selectExpr(
        *passthrough_columns,
        f"{LINK_ID_COLUMN} AS line",
        "relativ_posisjon AS position",
    )
