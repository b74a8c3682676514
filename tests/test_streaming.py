"""Streaming jobs must produce correct output after every micro-batch, including retried batches."""

import pytest

from milepost import schemas
from milepost.plans import streams
from milepost.plans.sql import load_expected_sql
from milepost.runtime import make_folder
from milepost.streaming import incidents, objects
from milepost.streaming.inbox import read_parquet_stream
from milepost.streaming.run import StreamRun, await_all
from milepost.tables.table import Table
from tests.support import (
    NOON,
    crash_in,
    make_deliveries_df,
    run_duckdb,
    make_df,
    make_page_body,
    road_object,
    collect_sorted,
)


class Inbox:
    def __init__(self, spark, folder, schema):
        self._source = spark, make_folder(spark, folder), schema

    def land(self, df):
        df.write.parquet(self._source[1], mode="append")

    def stream(self):
        return read_parquet_stream(*self._source)


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "progress"))


@pytest.fixture
def object_inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "objects"), schemas.ROAD_OBJECTS)


@pytest.fixture
def incident_inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "incidents"), schemas.INCIDENTS)


def make_incidents_df(spark, *link_ids):
    rows = [
        {"veglenkesekvensid": link_id, "year": 2024, "created_at": NOON}
        for link_id in link_ids
    ]
    return make_df(spark, rows, schemas.INCIDENTS)


def test_late_arriving_version_does_not_overwrite_newer_version(
    spark, warehouse, object_inbox, run
):
    table = warehouse.table("current")

    def process_available():
        await_all(objects.keep_newest_versions(object_inbox.stream(), table, run))

    object_inbox.land(
        make_deliveries_df(
            spark, [road_object(1, 60, modified="2024-01-01"), road_object("x")]
        )
    )
    with crash_in(Table, "_switch_partitions"):
        process_available()
    object_inbox.land(
        make_deliveries_df(
            spark, [road_object(1, 30, modified="2023-01-01"), road_object(2)], 10
        )
    )
    process_available()
    assert collect_sorted(table.read(), "nvdb_id", "fartsgrense") == [
        (1, 60),
        (2, None),
    ]
    assert collect_sorted(table.sibling("without_id").read(), "id") == [("x",)]


def test_late_arriving_version_updates_and_retracts_changes(
    spark, warehouse, object_inbox, run
):
    changes = warehouse.table("changes")
    batches = [[(50, 2021), (80, 2024)], [(80, 2022)], [(90, 2021)]]
    expected = [(2024, 50, "raised"), (2022, 50, "raised"), (2022, 90, "lowered")]
    for batch_index, (batch, expected_change) in enumerate(zip(batches, expected)):
        versions = [
            road_object(1, limit, modified=f"{year}-01-01") for limit, year in batch
        ]
        object_inbox.land(make_deliveries_df(spark, versions, 10 * batch_index))
        await_all(objects.track_limit_changes(object_inbox.stream(), changes, run))
        assert collect_sorted(
            changes.read().selectExpr("year(changed_at)", "old_limit", "direction")
        ) == [expected_change]


def test_running_monitor_publishes_after_each_batch(
    spark, warehouse, incident_inbox, tmp_path
):
    table = warehouse.table("days")
    run = StreamRun(str(tmp_path / "progress"), "100 milliseconds")
    (query,) = incidents.monitor_daily_loads(incident_inbox.stream(), table, run)
    try:
        for total in (2, 4):
            incident_inbox.land(make_incidents_df(spark, 1, None))
            query.processAllAvailable()
            assert collect_sorted(table.read()) == [
                (NOON.date(), total, total, total // 2, 2024)
            ]
    finally:
        query.stop()


def test_unreadable_pages_are_quarantined(spark, warehouse, tmp_path, run):
    inbox = Inbox(spark, str(tmp_path / "pages"), schemas.API_PAGES)
    table = warehouse.table("flat")
    body = make_page_body([road_object(1)])
    # The second page is intentionally truncated.
    responses = [
        (1, 1, None, NOON, 200, body),
        (2, 1, "b", NOON, 200, body[:-1]),
        (3, 1, "c", NOON, 500, body),
    ]
    inbox.land(make_df(spark, responses, schemas.API_PAGES))
    fetches = make_df(spark, [{"fetch_id": 1, "object_type": 105}], schemas.API_FETCHES)
    await_all(objects.ingest_arriving_pages(inbox.stream(), fetches, table, run))
    assert collect_sorted(table.read(), "page_id", "nvdb_id") == [(1, 1)]
    quarantined_rows = collect_sorted(
        table.sibling("unreadable").read(), "page_id", "reason"
    )
    assert quarantined_rows == [(2, "bad_json"), (3, "request_error")]


def test_deduplication_emits_one_input_record_per_version(spark, odd_folder):
    columns = "nvdb_id", "sist_modifisert", "record_id"
    deduplicated_rows = collect_sorted(
        streams.stream_dedupe_versions(spark, odd_folder), *columns
    )
    input_rows = collect_sorted(
        run_duckdb(odd_folder, load_expected_sql("flatten_road_objects")), *columns
    )
    assert set(deduplicated_rows) <= set(input_rows)
    assert [row[:2] for row in deduplicated_rows] == sorted(
        {row[:2] for row in input_rows if None not in row}
    )
