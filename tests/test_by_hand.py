"""Tests for tie-breaking and interval boundaries in the analytics, using hand-computed results."""

from datetime import datetime

from milepost.analytics.history import (
    count_incidents_by_effective_limit,
    build_speed_limit_history,
)
from milepost.analytics.regions import build_region_rollup
from milepost.analytics.stretches import find_hotspots, find_coverage_gaps
from milepost.schemas import LINK_ID_COLUMN
from tests.support import make_deliveries_df, make_df, road_object, collect_sorted


def incidents(spark, rows):
    return make_df(
        spark,
        rows,
        f"{LINK_ID_COLUMN} bigint, relativ_posisjon double, year int, id string",
    )


def test_hotspot_bounds_are_inclusive_and_ties_break_by_lowest_start(
    spark, any_group_size
):
    link_positions = {
        1: [0.0, 0.25, 0.25, 0.75, 0.875, 1.0],
        2: [0.0, 0.375, 0.5, 0.625, 0.625, 1.5, None],
        3: [0.5, 0.5, 0.5, 0.5, -0.125],
        None: [0.5] * 5,
    }
    rows = [
        (link, pos) for link, positions in link_positions.items() for pos in positions
    ]
    assert collect_sorted(
        find_hotspots(incidents(spark, rows), width=0.25, min_incidents=5)
    ) == [
        (1, 6, 0.0, 0.25, 3),
        (2, 5, 0.375, 0.625, 4),
    ]


def test_history_applies_corrections_and_starts_new_period_when_limit_recurs(
    spark, any_group_size
):
    versions = [
        (50, 2024),
        (50, 2020),
        (80, 2021),
        (50, 2021),
        (None, 2022),
        ("x", 2023),
    ]
    objects = [
        road_object(1, limit, modified=f"{year}-01-01") for limit, year in versions
    ]
    year_start = {year: datetime(year, 1, 1) for _, year in versions}
    assert collect_sorted(
        build_speed_limit_history(
            make_deliveries_df(spark, [*objects, road_object(1, 30)])
        )
    ) == [
        (1, year_start[2020], year_start[2022], 50, 2),
        (1, year_start[2022], year_start[2024], None, 2),
        (1, year_start[2024], None, 50, 1),
    ]


def test_limit_is_effective_for_entire_start_year(spark):
    def make_version(id, limit, link, start_date):
        return road_object(id, limit, places=[(link, 0, 1)]) | {
            "metadata": {"startdato": start_date}
        }

    versions = [
        make_version(1, 50, 7, "2022-12-31T23:59:59"),
        make_version(1, 60, 7, "2024-01-01T00:30:00+01:00"),
        make_version(1, 70, 8, "2025-01-01"),
        make_version(2, 99, 7, "2024-06-01"),
        make_version(2, 60, 7, "2024-06-01"),
    ]
    incidents_df = incidents(spark, [(7, None, year) for year in range(2021, 2026)])
    assert collect_sorted(
        count_incidents_by_effective_limit(
            incidents_df, make_deliveries_df(spark, versions)
        )
    ) == [
        (2022, 50, 1, 1),
        (2023, 60, 1, 1),
        (2024, 60, 2, 1),
        (2025, 60, 1, 1),
    ]


def test_adjacent_placements_leave_no_gap_and_gap_bounds_are_exclusive(
    spark, any_group_size
):
    objects = [
        road_object(
            1, 50, places=[(1, 0.125, 0.25), (1, 0.25, 0.5), (1, 0.75, 0.75), (3, 0, 1)]
        ),
        road_object(2, None, places=[(1, 0.5, 1), (2, 0, 1)]),
        road_object(3, 50, places=[(1, 1, 0.5), (4, 0.5, 0.25)]),
    ]
    incidents_df = incidents(
        spark, [(1, pos) for pos in (0, 0.125, 0.25, 0.5, 0.75, 0.75, 1)] + [(2, 0.5)]
    )
    assert collect_sorted(
        find_coverage_gaps(incidents_df, make_deliveries_df(spark, objects))
    ) == [
        (1, 0, 0.125, 0),
        (1, 0.5, 1, 2),
        (2, 0, 1, 1),
    ]


def test_rollup_counts_cross_region_link_once_per_level(spark):
    link_regions = [
        (1, 61, 10),
        (1, 61, 10),
        (1, 61, 11),
        (2, 61, 11),
        (2, 62, 20),
        (3, 62, None),
    ]
    limits_df = make_df(
        spark, link_regions, f"{LINK_ID_COLUMN} bigint, fylke int, kommune int"
    )
    incidents_df = incidents(spark, [(link, None, 2024) for link in (1, 1, 2, 3, None)])
    assert collect_sorted(
        build_region_rollup(incidents_df, limits_df).drop("year")
    ) == [
        ("all", None, None, 3, 2),
        ("county", 61, None, 3, 2),
        ("county", 62, None, 1, 1),
        ("municipality", 61, 10, 2, 1),
        ("municipality", 61, 11, 3, 2),
        ("municipality", 62, 20, 1, 1),
    ]
