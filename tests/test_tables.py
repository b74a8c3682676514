"""Table writes must be atomic: existing rows are preserved unless the entire write succeeds."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from milepost.errors import ColumnError, TableExistsError
from milepost.tables.change_log import ChangeLog
from milepost.tables.table import Table
from tests.support import crash_in, make_df, collect_sorted


def make_numbers_df(spark, *values):
    return make_df(spark, [(value, value) for value in values], "part int, value int")


def on_disk(uri):
    return Path(urlparse(uri).path)


def test_append_resolves_columns_by_name(spark, warehouse):
    table = warehouse.speed_limits
    table.append(make_df(spark, [(80.0, 1)], "fartsgrense double, nvdb_id bigint"))
    assert collect_sorted(table.read(), "nvdb_id", "fylke", "fartsgrense") == [
        (1, None, 80)
    ]
    with pytest.raises(ColumnError, match="NVDB_ID"):
        table.append(make_df(spark, [(1,)], "NVDB_ID bigint"))


def test_write_modes(spark):
    table = Table(spark, "made_on_demand.numbers")
    table.write(make_numbers_df(spark, 1), "fail")
    table.write(make_numbers_df(spark, 1), "append")
    assert table.read().count() == 2
    table.write(make_numbers_df(spark, 2), "replace")
    with pytest.raises(TableExistsError):
        table.write(make_numbers_df(spark, 3), "fail")
    with pytest.raises(ValueError, match="write mode"):
        table.write(make_numbers_df(spark, 3), "overwrite")
    assert collect_sorted(table.read()) == [(2, 2)]


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_empty_write_leaves_files_unchanged(spark, warehouse, mode):
    table = warehouse.table("numbers")
    table.write(make_numbers_df(spark, 1))
    files_before = sorted(table.read().inputFiles())
    table.write(make_numbers_df(spark), mode)
    assert sorted(table.read().inputFiles()) == files_before


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_empty_or_failed_replace_leaves_table_unchanged(spark, warehouse, partition_by):
    table = warehouse.table("numbers").create(
        make_numbers_df(spark).schema, partition_by
    )
    table.append(make_numbers_df(spark, 1, None))
    assert not table.replace(make_numbers_df(spark))
    with pytest.raises(Exception, match="midway"):
        table.replace(
            spark.range(9).selectExpr(
                "if(id < 8, int(id), raise_error('midway')) AS part"
            )
        )
    assert collect_sorted(table.read()) == [(None, None), (1, 1)]
    assert table.replace(
        table.read().dropna().selectExpr("part + 1 AS part", "value + 1 AS value")
    )
    assert collect_sorted(table.read()) == [(2, 2)]


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_replace_where_preserves_non_matching_rows(spark, warehouse, partition_by):
    table = warehouse.table("numbers").create(
        make_numbers_df(spark).schema, partition_by
    )
    table.append(make_numbers_df(spark, 1, 2, 2, None))
    files_before = set(table.read().inputFiles())
    table.replace_where("part", [2, 3], make_numbers_df(spark, 2, 3, 4))
    assert collect_sorted(table.read(), "value") == [(None,), (1,), (2,), (3,)]
    if partition_by:
        assert {file for file in files_before if "part=2" not in file} < set(
            table.read().inputFiles()
        )


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_outdated_folders_contain_only_superseded_data(spark, warehouse, partition_by):
    table = warehouse.table("numbers").create(
        make_numbers_df(spark).schema, partition_by
    )
    table.replace(make_numbers_df(spark, 1))
    (old_file,) = table.read().inputFiles()
    table.replace(make_numbers_df(spark, 1))
    (new_file,) = table.read().inputFiles()
    outdated = {on_disk(folder) for folder in table.outdated_folders()}
    assert outdated & set(on_disk(old_file).parents) and not outdated & set(
        on_disk(new_file).parents
    )
    assert on_disk(old_file).exists()


def test_retired_year_partition_is_deleted_and_reopens_empty(spark, warehouse):
    table = warehouse.incidents
    table.append(make_df(spark, [("a", 2022), ("a", 2023)], "id string, year int"))
    files = table.read().inputFiles()
    table.retire(2022)
    assert [on_disk(file).exists() for file in files] == [
        "year=2023" in file for file in files
    ]
    assert table.open_years() == [2023, 2024, 2025, 2026]
    table.open(2022, 2023)
    assert collect_sorted(table.read(), "id", "year") == [("a", 2023)]


def test_dropped_warehouse_is_empty_when_recreated(spark, warehouse):
    warehouse.speed_limits.replace(make_df(spark, [(1,)], "nvdb_id bigint"))
    warehouse.incidents.sibling("journal").append(make_numbers_df(spark, 1))
    warehouse.drop()
    warehouse.drop()
    assert not spark.catalog.databaseExists(warehouse.namespace)
    assert warehouse.create().speed_limits.read().count() == 0


def test_change_log_batch_writes_at_most_one_row_per_key(spark, warehouse):
    log = ChangeLog(
        warehouse.table("keyed"), make_numbers_df(spark).schema, ["part"], ["value"]
    )
    log.add(spark.range(200_000).selectExpr("int(id) AS part", "0 AS value"), 0)
    files_before = set(log.table.read().inputFiles())
    log.add(
        spark.range(6_000).selectExpr(
            "int(id % 2000 * 100) AS part", "int(id) AS value"
        ),
        1,
    )
    files_after = set(log.table.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 2_000
    )
    current_df = spark.sql(log.query())
    assert collect_sorted(
        current_df.selectExpr("count(*)", "count_if(value >= 4000)")
    ) == [(200_000, 2_000)]


def test_change_log_compacts_old_batches_and_recovers_from_failed_compaction(
    spark, warehouse
):
    log = ChangeLog(
        warehouse.table("keyed"),
        make_numbers_df(spark).schema,
        ["part"],
        ["value"],
        fan_in=2,
    )
    log.add(make_numbers_df(spark, 9), 0)
    (oldest_file,) = log.table.read().inputFiles()
    for batch_id in range(1, 7):
        batch_df = make_df(spark, [(batch_id % 3, batch_id)], "part int, value int")
        if batch_id == 4:
            with crash_in(Table, "detach_partitions"):
                log.add(batch_df, batch_id)
            log.add(batch_df, batch_id)
        log.add(batch_df, batch_id)
    assert (
        sorted(log.table.partitions()) == [-2, -1, 6]
        and not on_disk(oldest_file).exists()
    )
    assert collect_sorted(spark.sql(log.query())) == [(0, 6), (1, 4), (2, 5), (9, 9)]
    assert collect_sorted(
        log.lookup(make_numbers_df(spark, 0, 9, 77), "part", before_batch=6)
    ) == [(0, 3), (9, 9)]
