"""Graph analytics on the road network formed by current objects, which can span multiple links."""

from __future__ import annotations

from pyspark.sql import DataFrame

from milepost.analytics.report import (
    REPORT_KEYS,
    CATEGORY_LABEL_EXPR,
    count_per_link,
    count_incidents_by_link_year,
)
from milepost.analytics.stretches import as_intervals
from milepost.functions.labels import MAIN_ROAD_LABELS
from milepost.functions.literals import is_in
from milepost.functions.road_objects import parse_distinct_links
from milepost.operators.flatten import get_current_objects, get_current_placements
from milepost.operators.graphs import connected_components, find_nearest_sources
from milepost.operators.grouping import summarize
from milepost.operators.intervals import build_adjacency_edges
from milepost.operators.skew import salted_join
from milepost.runtime import checkpoint_reliably
from milepost.schemas import LINK_ID_COLUMN


def get_object_links(deliveries: DataFrame) -> DataFrame:
    """Return each current object's category label, ``first_link`` and distinct ``links``."""
    raw_links_expr = "lokasjon.stedfestinger.veglenkesekvensid AS link_texts"
    return get_current_objects(
        deliveries, ["vegkategori", LINK_ID_COLUMN], [raw_links_expr]
    ).selectExpr(
        "nvdb_id",
        CATEGORY_LABEL_EXPR,
        f"{LINK_ID_COLUMN} AS first_link",
        f"{parse_distinct_links('link_texts')} AS links",
    )


def report_all_placements(incidents: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare yearly pair counts using all of each object's links against its first link only."""
    objects = get_object_links(deliveries).filter("vegkategori IS NOT NULL")
    object_counts = summarize(
        objects.selectExpr(
            "vegkategori", "first_link", f"explode(links) AS {LINK_ID_COLUMN}"
        ),
        [LINK_ID_COLUMN, "vegkategori"],
        as_first=f"count_if({LINK_ID_COLUMN} = first_link)",
        objects="count(*)",
    )
    return summarize(
        count_incidents_by_link_year(incidents).join(object_counts, LINK_ID_COLUMN),
        REPORT_KEYS,
        first_link_pairs="sum(incidents * as_first)",
        all_link_pairs="sum(incidents * objects)",
    )


def assign_speed_zones(deliveries: DataFrame) -> DataFrame:
    """Group current objects into zones: connected components of adjacent objects with equal limits.

    The zone id is the lowest object id in the component.
    """
    placements = checkpoint_reliably(
        get_current_placements(deliveries, ["nvdb_id", "fartsgrense"]).filter(
            "fartsgrense IS NOT NULL"
        )
    )
    components = connected_components(
        build_adjacency_edges(as_intervals(placements, "fartsgrense AS value"))
    )
    zones = summarize(
        components, ["component"], zone_id="min(node)", zone_size="count(*)"
    )
    zone_members = salted_join(components, zones, ["component"])
    return (
        placements.select("nvdb_id", "fartsgrense")
        .distinct()
        .join(zone_members.withColumnRenamed("node", "nvdb_id"), "nvdb_id", "left")
        .selectExpr(
            "nvdb_id",
            "fartsgrense",
            "coalesce(zone_id, nvdb_id) AS zone_id",
            "coalesce(zone_size, 1) AS zone_size",
        )
    )


def compute_hops_to_main_road(incidents: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each link's incident count, nearest main-road link and hop distance to it.

    Two links are one hop apart if a current object spans both.
    """
    objects = checkpoint_reliably(get_object_links(deliveries).drop("first_link"))

    def get_link_nodes(df: DataFrame) -> DataFrame:
        return df.selectExpr("explode(links) AS node").distinct()

    nearest_main_links = find_nearest_sources(
        objects.selectExpr("nvdb_id AS group", "links AS nodes"),
        get_link_nodes(objects.filter(is_in("vegkategori", MAIN_ROAD_LABELS))),
    )
    return (
        get_link_nodes(objects)
        .join(nearest_main_links, "node", "left")
        .toDF(LINK_ID_COLUMN, "hops", "main_link")
        .join(count_per_link(incidents, "incident_count"), LINK_ID_COLUMN, "left")
        .fillna({"incident_count": 0})
    )
