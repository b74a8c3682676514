"""Tests for fetching, merging and landing road objects. The API and its bad pages are synthetic."""

import io
from datetime import timedelta

import pytest
import requests
from requests.adapters import BaseAdapter
from milepost.jobs import landing
from milepost.runtime import stage
from milepost.schemas import API_FETCHES, API_PAGES
from milepost.sources import recorded_service
from milepost.sources.http_pages import ACCEPT, HttpTransport
from milepost.sources.live_service import LiveService
from milepost.sources.recorded_service import RecordedService
from milepost.sources.service import build_initial_cursors
from milepost.tables.table import Table
from tests.support import (
    NOON,
    crash_in,
    make_df,
    make_page_body,
    get_physical_plan,
    road_object,
    collect_sorted,
)

FIRST_URL = "https://roads.example/vegobjekter/105?inkluder=alle"


def objects(*ids, limit=50, county=None):
    return [road_object(id, limit, county=county) for id in ids]


# Response bodies by fetch ID and href. A None href is the first request; a None body is an error.
PAGINATION_CASES = {
    1: {
        None: make_page_body(objects(1, 2), "b"),
        "b": make_page_body(objects(2), "c"),
        "c": make_page_body(objects(3)),
    },
    2: {
        None: make_page_body(objects(4), "b"),
        "b": make_page_body([], "c"),
        "c": make_page_body(objects(99)),
    },
    3: {
        None: make_page_body(objects(5), "b"),
        "b": make_page_body(objects(6), "c"),
        "c": make_page_body(objects(7), "b"),
    },
    4: {None: make_page_body(objects(8), "b"), "b": None},
    5: {None: make_page_body(objects(99))[:-1]},
}


def make_fetches_df(spark, ids, **overrides):
    defaults = {"base_url": "https://roads.example", "object_type": 105}
    fetches = [{"fetch_id": id, "started_at": NOON - timedelta(days=id)} for id in ids]
    rows = [
        defaults | row | {k: v[i] for k, v in overrides.items()}
        for i, row in enumerate(fetches)
    ]
    return make_df(spark, rows, API_FETCHES)


def recorded(spark, answers):
    responses = [
        (fetch_id, href, body)
        for fetch_id, pages in answers.items()
        for href, body in pages.items()
    ]
    rows = [
        (-i, fetch_id, href, NOON, 200 if body else 503, body)
        for i, (fetch_id, href, body) in enumerate(responses)
    ]
    return RecordedService(make_df(spark, rows, API_PAGES))


def live(spark, answers, log=None):
    def fake_transport(fetch_id, url):
        if log:
            with log.open("a") as log_file:
                log_file.write(f"{fetch_id} {url}\n")
        body = answers[fetch_id][None if url == FIRST_URL else url]
        return (200, body) if body else (503, "busy")

    return LiveService(fake_transport, connections=2)


def collect_speed_limits(table):
    return collect_sorted(table.read(), "nvdb_id", "fartsgrense")


@pytest.fixture
def table(spark, warehouse):
    rows = [(1, 30.0, 61), (1, 30.0, 62), (9, 30.0, 63), (None, 30.0, None)]
    warehouse.speed_limits.append(
        make_df(spark, rows, "nvdb_id bigint, fartsgrense double, fylke int")
    )
    return warehouse.speed_limits


@pytest.mark.parametrize("service", [recorded, live])
def test_pagination_reports_each_end_reason(spark, service):
    result = service(spark, PAGINATION_CASES).follow(
        build_initial_cursors(make_fetches_df(spark, PAGINATION_CASES))
    )
    assert collect_sorted(
        result.outcomes(), "fetch_id", "end_reason", "is_complete", "page_count"
    ) == [
        (1, "last_page", True, 3),
        (2, "empty_page", True, 1),
        (3, "loop", False, 3),
        (4, "request_error", False, 1),
        (5, "bad_json", False, 0),
    ]
    assert (
        "".join(id for (id,) in collect_sorted(result.objects(), "id")) == "122345678"
    )


def test_transport_sets_accept_header_and_timeout():
    class StubAdapter(BaseAdapter):
        def send(self, request, timeout, **kwargs):
            if "slow" in request.url:
                raise requests.Timeout
            response = requests.Response()
            response.status_code, response.request = 200, request
            response.raw = io.BytesIO(
                f"å {request.headers['Accept']} {timeout}".encode()
            )
            return response

    transport = HttpTransport(timeout=5, retries=2)
    assert transport.session.get_adapter(FIRST_URL).max_retries.is_retry("GET", 429)
    transport.session.mount("https://", StubAdapter())
    assert transport(1, FIRST_URL) == (200, f"å {ACCEPT} 5")
    assert transport(1, "https://roads.example/slow") == (None, None)


@pytest.mark.parametrize("service", [recorded, live])
def test_landing_recovers_from_crash_and_detects_loops_across_batches(
    spark, warehouse, service
):
    job_args = (
        make_fetches_df(spark, PAGINATION_CASES),
        service(spark, PAGINATION_CASES),
        warehouse.table("landing"),
    )
    landing.ingest_page_batch(*job_args, max_pages=2)
    with crash_in(Table, "_switch_partitions"):
        landing.ingest_page_batch(*job_args)
    landing.ingest_fetches(*job_args)
    assert (
        "".join(
            id
            for (id,) in collect_sorted(landing.read_landed_objects(job_args[2]), "id")
        )
        == "122345678"
    )
    assert (3, "loop") in collect_sorted(job_args[2].read(), "fetch_id", "end_reason")


def test_landing_parses_only_requested_pages_once_without_shuffling_bodies(
    spark, warehouse, split_groups, monkeypatch
):
    parse_calls = []

    def stage_spy(df):
        staged_df = stage(df)
        if "body" in (plan := get_physical_plan(df)):
            parse_calls.append((plan, staged_df))
        return staged_df

    monkeypatch.setattr(recorded_service, "stage", stage_spy)
    table = warehouse.table("landing")
    landing.ingest_fetches(
        make_fetches_df(spark, [1]),
        recorded(spark, PAGINATION_CASES),
        table,
        pages_per_leg=1,
    )
    assert table.partitions() == [1, 2, 3]
    ((plan, parsed_df),) = parse_calls
    assert (
        collect_sorted(parsed_df, "fetch_id") == [(1,)] * 3
        and "body" not in parsed_df.columns
    )
    assert not any("Exchange" in node and "body" in node for node in plan.split("\n\n"))


def test_landed_pages_are_not_refetched(spark, warehouse, tmp_path):
    log = tmp_path / "requests.txt"
    service = live(spark, PAGINATION_CASES, log)
    landing.ingest_fetches(
        make_fetches_df(spark, PAGINATION_CASES),
        service,
        warehouse.table("landing"),
        pages_per_leg=2,
    )
    sent_requests = log.read_text().splitlines()
    assert len(sent_requests) == len(set(sent_requests)) == 11
