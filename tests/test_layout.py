"""Tests that table layouts are preserved and compaction rewrites files without changing rows."""

import pytest

from milepost.jobs.compact import compact
from milepost.jobs.organize import organize_by_link, write_partitioned_by_region
from milepost.schemas import LINK_ID_COLUMN
from milepost.tables import table as tables
from milepost.tables.table import Table
from tests.support import (
    crash_in,
    deliveries,
    road_object,
    collect_sorted,
    settings,
)
from tests.test_tables import on_disk


def incidents(spark, row_count, year):
    df = spark.range(0, row_count, 1, 3)
    return df.selectExpr(
        "uuid() AS id", f"id % 10 AS {LINK_ID_COLUMN}", f"{year} AS year"
    )


def get_table_files(table):
    return set(table.read().inputFiles())


@pytest.mark.parametrize("method", ["keep_settings", "create"])
def test_interrupted_bucketing_loses_no_data(spark, warehouse, method):
    warehouse.incidents.append(incidents(spark, 10, 2022))
    original_rows = collect_sorted(warehouse.incidents.read())

    def is_late_step(table, *args, **kwargs):
        return "original" in kwargs or table.name == warehouse.incidents.name

    with crash_in(Table, method, is_late_step):
        organize_by_link(warehouse, buckets=2)
    assert collect_sorted(warehouse.create().incidents.read()) == original_rows
    organize_by_link(warehouse, buckets=2)
    assert collect_sorted(warehouse.incidents.read()) == original_rows
    assert (
        warehouse.incidents.layout().buckets == 2
        and len(warehouse.incidents.open_years()) == 5
    )


def test_overwritten_county_partition_stays_sorted_by_municipality(spark, warehouse):
    table = warehouse.table("by_region")
    df = spark.range(50).selectExpr("61 AS fylke", "int(id * 7 % 50) AS kommune")
    write_partitioned_by_region(df.limit(1), table)
    table.replace_where("fylke", [61], df)
    assert [row["kommune"] for row in table.read().collect()] == list(range(50))


@pytest.mark.parametrize("buckets", [None, 2])
def test_compaction_merges_small_files_and_is_idempotent(spark, warehouse, buckets):
    table = warehouse.incidents
    if buckets:
        organize_by_link(warehouse, buckets)
    table.append(incidents(spark, 1, 2023))
    initial_files = get_table_files(table)
    for _ in range(2):
        table.append(incidents(spark, 30, 2022))
    original_rows = collect_sorted(table.read())
    small_files = get_table_files(table) - initial_files

    with crash_in(Table, "_switch_partitions"):
        compact(table)
    file_counts = collect_sorted(compact(table))
    assert file_counts[:3] == [
        (2022, len(small_files), buckets or 1),
        (2023, 1, 1),
        (2024, 0, 0),
    ]
    compacted_files = get_table_files(table)
    compact(table)
    assert (
        initial_files < get_table_files(table) == compacted_files
        and collect_sorted(table.read()) == original_rows
    )
    assert not any(on_disk(file).exists() for file in small_files)


def test_compaction_meets_target_size_and_lists_files_from_earlier_runs_without_deleting(
    spark, warehouse, monkeypatch
):
    table = warehouse.incidents
    table.append(incidents(spark, 20_000, 2022).repartition(12))
    small_files = [on_disk(file) for file in get_table_files(table)]
    monkeypatch.setattr(tables, "_own_folders", {})
    target_bytes = sum(file.stat().st_size for file in small_files) // 3
    assert collect_sorted(compact(table, target_bytes))[0][1:] in [(12, 3), (12, 4)]
    compacted_files = get_table_files(table)
    compact(table, target_bytes)
    assert get_table_files(table) == compacted_files
    assert small_files[0].exists() and small_files[0].parent in map(
        on_disk, table.outdated_folders()
    )
