"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost import schemas
from milepost.runtime import GROUP_ROWS_SETTING
from milepost.sources.deliveries import Deliveries

HEADER = ",".join(schemas.INCIDENT_FIELDS.names)
NOON = datetime(2026, 6, 1, 12)
# Simulate large tables by treating small groups as hot keys and disabling automatic broadcast joins.
SPLIT_GROUPS_CONF = {
    GROUP_ROWS_SETTING: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session settings."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples in schema order or dicts that may omit columns."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def evaluate(spark, build_expr, inputs) -> list:
    """Evaluate a SQL expression for each string in ``inputs`` and return the results in order."""
    df = make_df(spark, [(text,) for text in inputs], "given string")
    return (
        df.selectExpr(f"{build_expr('given')} AS value").toArrow()["value"].to_pylist()
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def crash_in(owner, method: str, when=lambda *args, **kwargs: True):
    """Inject a failure into a method and assert that the block raises it."""
    original = getattr(owner, method)

    def failing_method(*args, **kwargs):
        if when(*args, **kwargs):
            raise RuntimeError("staged crash")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, failing_method), pytest.raises(
        Exception, match="staged crash"
    ):
        yield


def deliveries(spark, files: dict[int, list[str]]) -> Deliveries:
    """Build Deliveries from lines keyed by file ID. An empty list represents a missing file."""
    lines = [
        (key, n, text)
        for key, content in files.items()
        for n, text in enumerate(content, 1)
    ]
    files_df = make_df(
        spark, [(key, f"{key}.csv", NOON) for key in files], schemas.INCIDENT_FILES
    )
    return Deliveries(make_df(spark, lines, schemas.INCIDENT_LINES), files_df)


def road_object(
    id, limit=None, *, places=(), category=None, county=None, modified=None
) -> dict:
    """Build a nested road object with string leaf values. ``places`` are (link, start, end)."""

    def str_or_none(value):
        return None if value is None else str(value)

    keys = ("veglenkesekvensid", "startposisjon", "sluttposisjon")
    return {
        "id": str_or_none(id),
        "lokasjon": {
            "vegsystemreferanser": [{"vegsystem": {"vegkategori": category}}],
            "fylker": [str_or_none(county)],
            "stedfestinger": [
                dict(zip(keys, map(str_or_none, placement))) for placement in places
            ],
        },
        "metadata": {"sist_modifisert": modified},
        "egenskaper": [{"navn": "Fartsgrense", "verdi": str_or_none(limit)}],
    }


def make_deliveries_df(spark, objects, first_record_id=1) -> DataFrame:
    """Build a DataFrame of delivered road objects with sequential record IDs."""
    rows = [
        {"record_id": i, "received_at": NOON, **o}
        for i, o in enumerate(objects, first_record_id)
    ]
    return make_df(spark, rows, schemas.ROAD_OBJECTS)


def make_page_body(objects, next_href=None) -> str:
    return json.dumps({"objekter": objects, "metadata": {"neste": {"href": next_href}}})


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [_order(value) for value in row])


def run_duckdb(folder: str, query: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in schemas.LANDED_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, allowing for floating-point rounding."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        assert all(
            map(_approx_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def _order(value):
    if isinstance(value, float) and math.isnan(value):
        return (2, 0)
    return (0, 0) if value is None else (1, value)


def _approx_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
