"""Tests for loading, restoring and repairing incidents. The files and their errors are synthetic."""

import csv
import io
import math
import uuid
from datetime import UTC, datetime
from random import Random

import pytest

from milepost.errors import ColumnError, ValidationError
from milepost.jobs.repair import overwrite_deduplicated
from milepost.jobs.restore import restore_incidents
from milepost.plans import files as plans
from milepost.plans.sql import load_expected_sql
from milepost.schemas import INCIDENTS
from milepost.sources import csv_files
from milepost.sources.deliveries import FIELDS
from milepost.tables.table import Table
from tests.support import HEADER, NOON, deliveries, run_duckdb, make_df, collect_sorted

VALID_LINES = [HEADER, "1,0.1,ja,0.5,2023", "", '2,NA," a ""b"", c",,2024.0']
VALID_ROWS = [(1, 0.1, "ja", 0.5, 2023), (2, None, ' a "b", c', None, 2024)]


def test_load_plan_appends_accepted_records_and_preserves_existing_rows(
    spark, odd_folder
):
    result_df = plans.load_incidents(spark, odd_folder)
    is_new = "created_at = TIMESTAMP_NTZ'2027-01-01' AND updated_at = created_at"
    accepted = run_duckdb(odd_folder, load_expected_sql("stream_incident_files"))
    assert collect_sorted(result_df.filter(is_new), *FIELDS) == collect_sorted(
        accepted, *FIELDS
    )
    assert collect_sorted(result_df.filter(f"NOT ({is_new})")) == collect_sorted(
        run_duckdb(odd_folder, "FROM incidents")
    )
    assert result_df.select("id", "year").distinct().count() == result_df.count()


@pytest.mark.parametrize("split_bytes", [7, 300, 10_000])
def test_records_read_from_disk_match_stdlib_csv_reader(spark, tmp_path, split_bytes):
    rng = Random(1)
    tokens = ["a", "å", ",", ",", '"', '"', "\n", "\r\n", "\r"]
    contents = [
        "".join(rng.choices(tokens, k=size)) + 'z"z' for size in (3000, *[40] * 8, 0)
    ]
    for i, text in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(("\ufeff" * (i % 2) + text).encode())
    result = csv_files.read_deliveries(spark, [str(tmp_path)], split_bytes)
    lines = collect_sorted(
        result.lines.join(result.files, "file_id"), "file_path", "line_no", "line_text"
    )
    records_per_file = (
        filter(None, csv.reader(io.StringIO(text, newline=""))) for text in contents
    )
    expected = [
        numbered for records in records_per_file for numbered in enumerate(records, 1)
    ]
    assert [
        (line_no, next(csv.reader([text]))) for _, line_no, text in lines
    ] == expected


def test_backup_and_restore_round_trip(spark, warehouse, tmp_path):
    strings = [
        " a ",
        '"',
        '""',
        "a\r\nb\r",
        "\n",
        "\\",
        '\\"',
        "#",
        "\ufeffå🚧",
        "\0",
        '\0"',
        "x," * 100_000,
        None,
    ]
    doubles = [math.inf, 1e300, 5e-324, None] * 4
    created_at = datetime(2023, 3, 12, 2, 30, 0, 1)
    rows = [
        (f"{n:02}", created_at, NOON, 2**63 - 1, doubles[n], text, 0.1, 2022)
        for n, text in enumerate(strings)
    ]
    csv_files.write_csv(make_df(spark, rows, INCIDENTS), str(tmp_path / "backup"))
    restore_incidents(
        csv_files.read_csv(spark, str(tmp_path / "backup")), warehouse.incidents
    )
    assert collect_sorted(warehouse.incidents.read()) == rows


def test_restore_preserves_ids_from_external_csv(spark, warehouse, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "\ufeffyear,vegvedlikehold,id\r\n2024.0,NA,a\r\n".encode()
    )
    restore_incidents(
        csv_files.read_csv(spark, str(tmp_path / "a.csv")), warehouse.incidents
    )
    stored_rows = collect_sorted(
        warehouse.incidents.read(), "id", "year", "vegvedlikehold"
    )
    assert stored_rows == [("a", 2024, None)]


@pytest.mark.parametrize(
    "second",
    [
        ("a", "2022"),
        ("b", "2023"),
        (None, "2022"),
        ("c", None),
        ("c", "2021"),
        ("c", "2022.5"),
    ],
)
def test_single_invalid_row_aborts_restore(spark, warehouse, second):
    table = warehouse.incidents
    table.append(make_df(spark, [("a", 2022)], "id string, year int"))
    with pytest.raises(ValidationError):
        restore_incidents(
            make_df(spark, [("b", "2023"), second], "id string, year string"), table
        )
    assert table.read().count() == 1


def test_restore_rejects_invalid_numbers_and_quarantines_all_invalid_rows(
    spark, warehouse
):
    invalid_values = ["70d", "1f", "inf", "0x1p3", "1e20", "+Infinity", "40,5"]
    df = make_df(
        spark,
        [(2022, text) for text in [*invalid_values, "0.5"]],
        "year int, rand_float string",
    )
    with pytest.raises(ValidationError, match="refused_rows"):
        restore_incidents(df, warehouse.incidents)
    rejected_rows = collect_sorted(
        warehouse.incidents.sibling("refused_rows").read(), "invalid"
    )
    assert rejected_rows == sorted((f"rand_float={text}",) for text in invalid_values)


def test_restore_applies_defaults_only_to_missing_columns(spark, warehouse):
    table = warehouse.incidents
    rows = [("a", year, NOON.replace(tzinfo=UTC)) for year in (2022.0, 2023.0)]
    restore_incidents(
        make_df(spark, rows, "id string, year double, created_at timestamp"),
        table,
        datetime(2027, 1, 1),
    )
    stored_rows = collect_sorted(table.read(), "id", "year", "created_at", "updated_at")
    assert stored_rows == [
        ("a", year, NOON, datetime(2027, 1, 1)) for year in (2022, 2023)
    ]
    for invalid_schema in ("id string", "Year int", "year int, kilde string"):
        with pytest.raises(ColumnError):
            restore_incidents(make_df(spark, [], invalid_schema), table)


def test_in_place_deduplication_archives_duplicates_and_is_idempotent(spark, warehouse):
    table = warehouse.incidents
    rows = [
        ("b", NOON, 2022),
        ("a", datetime(2027, 1, 1), 2022),
        ("c", NOON, 2022),
        ("c", NOON, 2023),
    ]
    table.append(make_df(spark, rows, "id string, created_at timestamp_ntz, year int"))
    for removed_count in (2, 0):
        deduplicated_df = overwrite_deduplicated(table.read(), table)
        assert collect_sorted(deduplicated_df, "id", "copies_removed") == [
            ("b", removed_count),
            ("c", 0),
        ]
    assert collect_sorted(table.read(), "id", "year") == [("b", 2022), ("c", 2023)]
    assert collect_sorted(table.sibling("removed_copies").read(), "id", "year") == [
        ("a", 2022),
        ("c", 2022),
    ]
