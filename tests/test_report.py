"""Test the yearly report against hand-computed results, and check physical query plans."""

import csv
from datetime import datetime

import pytest

from milepost.analytics import report
from milepost.errors import ColumnError
from milepost.plans import objects, reports, storage
from tests import odd_tables
from tests.support import make_df, get_physical_plan, collect_sorted, settings


def incidents(spark, *rows):
    return make_df(
        spark, rows, "veglenkesekvensid bigint, year int, created_at timestamp_ntz"
    )


def make_speed_limits_df(spark, *rows):
    return make_df(spark, rows, "veglenkesekvensid bigint, vegkategori string")


def test_missing_year_or_category_column_raises(spark):
    with pytest.raises(ColumnError, match="year"):
        report.count_pairs(
            incidents(spark).withColumnRenamed("year", "Year"),
            make_speed_limits_df(spark),
        )
    with pytest.raises(ColumnError, match="vegkategori"):
        report.count_pairs(
            incidents(spark), make_speed_limits_df(spark).drop("vegkategori")
        )


def test_count_pairs_avoids_join_explosion(spark):
    hot_key_df = spark.range(1_000_000).selectExpr(
        "7L AS veglenkesekvensid", "2022 AS year", "'E' AS vegkategori"
    )
    assert collect_sorted(report.count_pairs(hot_key_df, hot_key_df)) == [
        (2022, "Europaveg", 10**12)
    ]


def test_incremental_refresh_without_new_incidents_reports_zero_added(spark, tmp_path):
    old_incident = {
        "id": "a",
        "created_at": datetime(2023, 1, 1),
        "veglenkesekvensid": 1,
        "year": 2022,
    }
    tables = {
        "incidents": [old_incident],
        "speed_limits": [{"veglenkesekvensid": 1, "vegkategori": "R"}],
    }
    refreshed_df = reports.refresh_report_incrementally(
        spark, odd_tables.write(tmp_path, tables)
    )
    assert collect_sorted(refreshed_df) == [(2022, "Riksveg", 1, 0, 1)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_folder):
    plan = get_physical_plan(reports.sampled_report(spark, sample_folder))
    assert "LessThan(rand_float,0.1)" in plan
    assert "geometri_wkt" not in plan and "vegvedlikehold" not in plan


def test_flatten_avoids_python_udfs_and_shuffles(spark, sample_folder):
    plan = get_physical_plan(objects.flatten_road_objects(spark, sample_folder))
    assert "Python" not in plan and "Exchange" not in plan


def test_top_n_limit_is_applied_before_the_shuffle(spark, sample_folder):
    for plan in (reports.top_links_per_county, reports.stratified_incident_sample):
        assert (
            get_physical_plan(plan(spark, sample_folder)).count(") WindowGroupLimit")
            == 2
        )


def test_bucketed_tables_join_without_a_shuffle(spark, sample_folder):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(storage.bucket_by_link(spark, sample_folder))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_hot_link_is_counted_separately_from_bucketed_join(
    spark, odd_folder, split_groups
):
    plan = get_physical_plan(storage.bucket_by_link(spark, odd_folder))
    assert (plan.count("Bucketed: true"), plan.count("ReadSchema")) == (2, 4)
    assert f"Not(EqualTo(veglenkesekvensid,{odd_tables.HOT_LINK}))" in plan


def test_county_lookup_reads_one_partition_sorted_by_municipality(spark, sample_folder):
    county_df = storage.cluster_by_region(spark, sample_folder)
    assert "PartitionFilters: [isnotnull(fylke" in get_physical_plan(county_df)
    municipalities = [row["kommune"] or 0 for row in county_df.collect()]
    assert municipalities == sorted(municipalities)
