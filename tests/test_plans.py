"""Every plan with a DuckDB reference query must return exactly the same rows as that query."""

import json
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from milepost.plans.listing import get_all_plans
from milepost.plans.sql import load_expected_sql, list_plans_with_sql
from tests.support import (
    SPLIT_GROUPS_CONF,
    assert_results_equal,
    run_duckdb,
    collect_sorted,
    settings,
)

# The live scan requires a running service; test_ingest tests its connector against one.
PLANS = {
    name: plan for name, plan in get_all_plans().items() if name != "scan_live_service"
}
CASES = {
    "sample": ("sample_folder", {}),
    "odd rows in split groups": ("odd_folder", SPLIT_GROUPS_CONF),
    "empty": ("empty_folder", {}),
}


@pytest.fixture(scope="module", params=CASES)
def runs(request, spark):
    """Run the selected plans and return the input folder and their futures, keyed by plan name.

    Plans run concurrently because they spend most of their time waiting.
    """
    fixture_name, conf_overrides = CASES[request.param]
    folder = request.getfixturevalue(fixture_name)
    selected_plans = [
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames and item.callspec.params["runs"] == request.param
    ]
    with settings(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(lambda plan: plan(spark, folder).toArrow(), PLANS[name])
            for name in selected_plans
        }
    return folder, futures


@pytest.mark.parametrize("name", list_plans_with_sql())
def test_plan_matches_reference_query(runs, name):
    folder, futures = runs
    assert_results_equal(
        futures[name].result(), run_duckdb(folder, load_expected_sql(name))
    )


def test_unnested_objects_match_json_module(spark, odd_folder):
    expected = []
    for page_id, body in collect_sorted(
        run_duckdb(odd_folder, "FROM api_pages WHERE status = 200"), "page_id", "body"
    ):
        with suppress(ValueError, AttributeError):
            objects = json.loads(body or "").get("objekter") or []
            expected += [
                (page_id, object_no, value)
                for object_no, value in enumerate(objects, 1)
            ]

    actual = PLANS["unnest_json_pages"](spark, odd_folder).toArrow()
    json_rows = collect_sorted(actual, "page_id", "object_no", "object_json")
    assert [(*key, json.loads(text)) for *key, text in json_rows] == expected
    flattened = run_duckdb(odd_folder, load_expected_sql("union_pages"))
    assert collect_sorted(actual, "fetch_id", "nvdb_id") == collect_sorted(
        flattened, "fetch_id", "nvdb_id"
    )


def test_each_record_gets_a_unique_uuid(spark, odd_folder):
    actual = PLANS["default_uuid"](spark, odd_folder).toArrow()
    expected = run_duckdb(odd_folder, load_expected_sql("default_audit_times"))
    assert collect_sorted(actual, "file_id", "line_no") == collect_sorted(
        expected, "file_id", "line_no"
    )
    assert (
        len({uuid.UUID(record_id) for (record_id,) in collect_sorted(actual, "id")})
        == actual.num_rows
    )


@pytest.mark.parametrize("table", ["incidents", "speed_limits"])
def test_inspect_returns_five_stored_rows_with_total_count(spark, odd_folder, table):
    stored_rows = collect_sorted(
        run_duckdb(odd_folder, f"SELECT count(*) OVER () AS row_count, * FROM {table}")
    )
    preview_rows = collect_sorted(PLANS[f"inspect_{table}"](spark, odd_folder))
    assert len(preview_rows) == 5 and Counter(preview_rows) <= Counter(stored_rows)
