"""End-to-end CLI tests, from an empty catalog to the report."""

import uuid

import pytest

from milepost import cli
from milepost.sources.live_service import LiveService
from tests.support import (
    make_deliveries_df,
    make_page_body,
    road_object,
    collect_sorted,
)


@pytest.fixture
def milepost(spark, tmp_path):
    """Run commands in an isolated namespace, returning the output if any, else the exit status."""
    common_args = [
        "--namespace",
        f"cli_{uuid.uuid4().hex}",
        "--location",
        str(tmp_path),
    ]

    def run(*args):
        output_path = tmp_path / uuid.uuid4().hex
        status = cli.main([*common_args, "--output", str(output_path), *map(str, args)])
        return spark.read.parquet(str(output_path)) if output_path.exists() else status

    run.namespace = common_args[1]
    return run


def test_ingest_load_report_export_and_restore(milepost, tmp_path, monkeypatch):
    pages = {
        county: make_page_body(
            [road_object(county, 80, places=[(1, 0, 1)], category="E")]
        )
        for county in (61, 62)
    }
    service = LiveService(
        lambda _, url: (200, pages.get(int(url.rpartition("fylke=")[2])))
    )
    monkeypatch.setattr(cli, "LiveService", lambda transport: service)
    csv_path = tmp_path / "hendelser.csv"
    csv_path.write_text(
        "\ufeffyear,veglenkesekvensid\r\n2027,1\r\n2023,1\r\n2023,2\r\n",
        encoding="utf-8",
    )

    assert milepost("ingest", "https://roads.example", "--fylke", 61, 63) == 1
    assert milepost("ingest", "https://roads.example", "--fylke", 61, 62).count() == 2
    assert collect_sorted(milepost("check"), "row_count", "nvdb_id") == [
        (2, 61),
        (2, 62),
    ]
    assert collect_sorted(
        milepost("load", csv_path), "outcome", "speed_limit_rows"
    ) == [("bad_rows", 2)]
    assert milepost("open-year", 2027) == milepost("organize", "--buckets", 2) == 0
    for _ in range(2):
        assert collect_sorted(milepost("load", "--once", csv_path), "outcome") == [
            ("loaded",)
        ]
    assert collect_sorted(milepost("report", tmp_path / "report")) == [
        (2023, "Europaveg", 2),
        (2027, "Europaveg", 2),
    ]

    assert milepost("compact").count() == 6

    url = f"jdbc:derby:memory:{milepost.namespace};create=true"
    count_sql = f"SELECT COUNT(*) AS n FROM {milepost.namespace}.hendelser"
    assert milepost("export-tables", url, "--incidents", "year = 2023") == 0
    assert collect_sorted(milepost("sql", count_sql, "--url", url)) == [(2,)]
    assert milepost("sql", count_sql, "--url", url, "--parameters", '{"y": 2000}') == 1
    jdbc_args = ["--database", url, "--last-year", 2027]
    assert (
        milepost(*jdbc_args, "ingest", "https://roads.example", "--fylke", 61).count()
        == 1
    )
    assert collect_sorted(
        milepost(*jdbc_args, "load", csv_path), "outcome", "speed_limit_rows"
    ) == [("loaded", 1)]
    assert collect_sorted(
        milepost(*jdbc_args, "report", tmp_path / "there"), "pair_count"
    ) == [(1,), (2,)]
    assert milepost(*jdbc_args, "compact") == 1

    backup_path = tmp_path / "backup"
    for command in (
        ["retire-year", 2027],
        ["backup", backup_path],
        ["drop-tables"],
        ["restore", backup_path],
    ):
        assert milepost(*command) == 0
    assert collect_sorted(
        milepost("sql", f"{count_sql} WHERE year > :y", "--parameters", '{"y": 2000}')
    ) == [(2,)]


def test_runs_plan_by_name(milepost, odd_folder):
    assert collect_sorted(milepost("run", "count_rows", odd_folder))[0] == (
        "incidents",
        600,
    )


def test_stream_resumes_from_checkpoint(spark, milepost, tmp_path):
    source_path = str(tmp_path / "landed" / "road_objects.parquet")
    for year, limit in ((2023, 50), (2024, 60)):
        version = road_object(1, limit, modified=f"{year}-01-01")
        make_deliveries_df(spark, [version], year).write.parquet(
            source_path, mode="append"
        )
        current_df = milepost(
            "stream", "current-objects", tmp_path / "landed", tmp_path / "progress"
        )
        assert collect_sorted(current_df, "nvdb_id", "fartsgrense") == [(1, limit)]
