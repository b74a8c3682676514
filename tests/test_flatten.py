"""Tests for flattening nested road objects."""

from datetime import UTC, datetime, timedelta, timezone

from milepost.operators.flatten import (
    filter_modified_since,
    get_current_objects,
    flatten,
    filter_by_county,
)
from milepost.schemas import SPEED_LIMITS
from tests.support import make_deliveries_df, road_object, collect_sorted


def collect_flat_values(spark, objects, column):
    flat_df = flatten(make_deliveries_df(spark, objects), ["record_id"])
    return [value for _, value in collect_sorted(flat_df, "record_id", column)]


def test_flattens_fully_populated_object(spark):
    obj = road_object(1, 80, places=[(100, 0, 1), (200, 0, 1)], category="E", county=50)
    obj["lokasjon"]["kommuner"] = ["5001", "5002"]
    obj["metadata"] = {"startdato": "2023-01-01", "sist_modifisert": "2023-01-02"}
    obj["geometri"] = {"wkt": "not geometry …"}
    timestamps = datetime(2023, 1, 1), datetime(2023, 1, 2)
    assert collect_sorted(flatten(make_deliveries_df(spark, [obj]))) == [
        (1, "E", 50, 5001, 100, *timestamps, "not geometry …", 80.0)
    ]


def test_missing_fields_at_any_depth_become_null(spark):
    array_fields = ("vegsystemreferanser", "fylker", "kommuner", "stedfestinger")
    locations = [
        None,
        {},
        dict.fromkeys(array_fields, []),
        dict.fromkeys(array_fields, [None]),
    ]
    locations.append(
        {"stedfestinger": [{}, {"veglenkesekvensid": "2"}], "fylker": ["x", "61"]}
    )
    flat_df = flatten(
        make_deliveries_df(spark, [{"lokasjon": location} for location in locations])
    )
    assert collect_sorted(flat_df) == [(None,) * 9] * 5


def test_uses_first_property_with_matching_name(spark):
    cases = [
        [("FARTSGRENSE", "60"), ("Fartsgrense", "80")],
        [("fartsgrense", None), ("Fartsgrense", "80")],
        [(None, "30"), ("Fartsgrense ", "40"), ("Fartsgrense", "80")],
        [("Other", "50")],
    ]
    objects = [
        {"egenskaper": [{"navn": n, "verdi": v} for n, v in props]} for props in cases
    ]
    assert collect_flat_values(spark, objects, "fartsgrense") == [60, None, 80, None]


def test_empty_input_returns_expected_schema(spark):
    assert flatten(make_deliveries_df(spark, [])).schema == SPEED_LIMITS


def test_county_filter_matches_any_array_element(spark):
    cases = [["61"], ["62", " 061.0 "], ["610", None, "x"], [], None]
    objects_df = make_deliveries_df(
        spark, [{"lokasjon": {"fylker": counties}} for counties in cases]
    )
    assert collect_sorted(filter_by_county(objects_df, 61), "record_id") == [(1,), (2,)]


def test_modified_since_cutoff_is_exclusive_and_timezone_aware(spark):
    timestamps = [
        "2025-07-01",
        "2025-07-01T01:00:00+02:00",
        "2025-06-30T23:30:00-01:00",
        "later",
        None,
    ]
    objects_df = make_deliveries_df(
        spark, [road_object(1, modified=ts) for ts in timestamps]
    )
    cutoff = datetime(2025, 7, 1, tzinfo=UTC).astimezone(timezone(timedelta(hours=5)))
    assert collect_sorted(filter_modified_since(objects_df, cutoff), "record_id") == [
        (3,)
    ]


def test_current_objects_apply_corrections_and_ignore_late_arriving_older_versions(
    spark,
):
    versions = [
        (30, "2024-01-01"),
        (40, "2024-01-01T00:00:00Z"),
        (50, "2023-01-01"),
        (60, None),
    ]
    objects = [road_object("1.0", limit, modified=ts) for limit, ts in versions]
    current_df = get_current_objects(
        make_deliveries_df(spark, [*objects, road_object("x", 70)])
    )
    assert collect_sorted(current_df, "nvdb_id", "fartsgrense") == [(1, 40)]
