"""Plans for linear referencing along road links and for road network analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import network, stretches
from milepost.sources.landed import Landed


def match_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Match each incident to a single speed-limit object that covers its position."""
    landing_zone = Landed(spark, folder)
    return stretches.match_by_position(
        landing_zone.incidents, landing_zone.road_objects
    )


def conflicting_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Find segments where two current objects overlap with different speed limits."""
    return stretches.find_conflicting_placements(Landed(spark, folder).road_objects)


def uncovered_stretches(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in speed-limit coverage on known links, and the incidents within them."""
    landing_zone = Landed(spark, folder)
    return stretches.find_coverage_gaps(
        landing_zone.incidents, landing_zone.road_objects
    )


def incident_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the short segment with the most incidents on each high-incident link."""
    return stretches.find_hotspots(Landed(spark, folder).incidents)


def report_all_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Build the yearly report over all object links to show what using only the first misses."""
    landing_zone = Landed(spark, folder)
    return network.report_all_placements(
        landing_zone.incidents, landing_zone.road_objects
    )


def speed_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Group adjacent objects with the same speed limit into contiguous zones."""
    return network.assign_speed_zones(Landed(spark, folder).road_objects)


def hops_to_main_road(spark: SparkSession, folder: str) -> DataFrame:
    """Find each link's nearest main road, to which its incidents can be attributed."""
    landing_zone = Landed(spark, folder)
    return network.compute_hops_to_main_road(
        landing_zone.incidents, landing_zone.road_objects
    )
