"""The command line: keep a warehouse up to date, report from it, or run a ready-made plan."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from milepost.errors import MilepostError
from milepost.functions.urls import REQUEST_OPTIONS
from milepost.jobs import compact as compaction
from milepost.jobs import end_to_end, export, inspection
from milepost.jobs.ingest import ingest_speed_limits
from milepost.jobs.load import load_once, settled_files
from milepost.jobs.organize import organize_by_link
from milepost.jobs.reporting import publish_report
from milepost.jobs.restore import restore_incidents
from milepost.plans.listing import get_all_plans
from milepost.schemas import API_FETCHES, INITIAL_YEARS, SPEED_LIMIT_OBJECT_TYPE
from milepost.sources.csv_files import read_csv, read_deliveries, write_csv
from milepost.sources.database import Database
from milepost.sources.http_pages import HttpTransport
from milepost.sources.landed import Landed
from milepost.sources.live_service import LiveService
from milepost.streaming import standard_jobs
from milepost.streaming.run import StreamRun, await_all
from milepost.tables.database_tables import DatabaseWarehouse
from milepost.tables.warehouse import DEFAULT_NAMESPACE, Warehouse

MAX_DISPLAY_ROWS = 100
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# JDBC properties, and the environment variables that keep them off the command line.
CREDENTIAL_ENV_VARS = {"user": "MILEPOST_DB_USER", "password": "MILEPOST_DB_PASSWORD"}

logger = logging.getLogger("milepost")


def create_tables(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create the namespace and both tables, unless they exist."""
    warehouse.create()


def drop_tables(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Drop both tables with their logs, and the namespace."""
    warehouse.drop()


def open_year(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Open a year for loading incidents."""
    warehouse.incidents.open(options.year)


def retire_year(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Close a year and drop its incidents."""
    warehouse.incidents.retire(options.year)


def organize(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Organize both tables by road link, and the speed limits by region too, from now on."""
    organize_by_link(warehouse.create(), options.buckets)


def compact(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Merge the small files of the incident table, and name the folders that are left unused."""
    counts = compaction.compact(warehouse.incidents, options.file_megabytes * 2**20)
    for folder in warehouse.incidents.outdated_folders():
        logger.info("No longer in use: %s", folder)
    return counts


def ingest(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Fetch road objects from the live service into the speed-limit table."""
    common = {
        name: getattr(options, name)
        for name in ("base_url", "object_type", *REQUEST_OPTIONS)
    }
    started_at = datetime.now(UTC).replace(tzinfo=None)
    fetches = [
        common | {"fetch_id": number, "started_at": started_at, "fylke": county}
        for number, county in enumerate(options.fylke or [None], start=1)
    ]
    return ingest_speed_limits(
        warehouse.spark.createDataFrame(fetches, API_FETCHES),
        LiveService(HttpTransport(timeout=options.timeout)),
        warehouse.create().speed_limits,
        mode=options.mode,
        allow_partial=options.allow_partial,
    )


def load(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Append the valid ones among incident CSV files, and check the speed limits."""
    deliveries = read_deliveries(warehouse.create().spark, options.paths)
    if not options.once:
        return end_to_end.load_and_inspect(deliveries, warehouse)
    load_once(deliveries, warehouse.incidents, retry_refused=options.retry_refused)
    return settled_files(warehouse.incidents).join(
        deliveries.files, "file_id", "left_semi"
    )


def backup(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write all incidents to a new folder as CSV."""
    write_csv(warehouse.incidents.read(), options.folder)


def restore(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append incidents from CSV files that bring their own ids and load times."""
    restore_incidents(
        read_csv(warehouse.spark, options.folder), warehouse.create().incidents
    )


def check(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Show the size and a few rows of a table, by default the speed limits."""
    if options.table:
        return inspection.inspect_table(warehouse.spark, options.table)
    return inspection.inspect_rows(warehouse.speed_limits.read())


def report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Write the year-by-category report to a new folder as CSV."""
    stored = warehouse.incidents.read(), warehouse.speed_limits.read()
    return publish_report(*stored, options.folder).orderBy("year", "vegkategori")


def sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run a query on the warehouse, or on a relational database."""
    if options.url and options.parameters:
        raise MilepostError("A query that a database runs cannot take --parameters.")
    if options.split_by and not options.url:
        raise MilepostError(
            "--split-by applies only to a query on a database, named by --url."
        )
    if options.url:
        return _create_database(warehouse.spark, options.url).read(
            options.statement, options.split_by
        )
    return inspection.run_sql(warehouse.spark, options.statement, options.parameters)


def export_tables(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Replace the speed limits in a relational database, and append incidents to it."""
    database = _create_database(warehouse.spark, options.url)
    limits = warehouse.speed_limits
    incidents = warehouse.incidents
    export.export_speed_limits(limits.read(), database, limits.name)
    export.export_incidents(
        incidents.read().filter(options.incidents), database, incidents.name
    )


def stream(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Keep a table current from the Parquet files that arrive in a folder of landed tables."""
    warehouse.create_namespace()
    landed = Landed(warehouse.spark, options.folder)
    job = standard_jobs.JOB_FACTORIES[options.job](landed, warehouse)
    await_all(job.watch(landed, StreamRun(options.progress, options.interval)))
    return job.result()


def run(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made plan over a folder of landed tables."""
    return get_all_plans()[options.plan](warehouse.spark, options.folder)


def build_parser() -> argparse.ArgumentParser:
    """All commands and their options."""
    top = argparse.ArgumentParser(prog="milepost", description=__doc__)
    top.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="where the tables are"
    )
    top.add_argument(
        "--location", help="the folder under which a new namespace is stored"
    )
    top.add_argument("--output", help="write the result to this new folder as Parquet")
    top.add_argument(
        "--database", help="a JDBC address: ingest, load, check and report there"
    )
    top.add_argument(
        "--last-year", type=int, default=INITIAL_YEARS[-1], help="open in --database"
    )
    commands = top.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, listing: Mapping[str, Callable] | None = None
    ) -> Callable:
        own = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            epilog=_format_summaries(listing or {}),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        own.set_defaults(action=action)
        return own.add_argument

    for action in (create_tables, drop_tables):
        command(action)
    for action in (open_year, retire_year):
        command(action)("year", type=int)

    command(organize)(
        "--buckets", type=int, help="by default this follows the number of incidents"
    )
    command(compact)(
        "--file-megabytes", type=int, default=compaction.TARGET_FILE_BYTES // 2**20
    )

    argument = command(ingest)
    argument("base_url")
    argument("--object-type", type=int, default=SPEED_LIMIT_OBJECT_TYPE)
    argument(
        "--fylke", nargs="+", help="counties, each fetched in parallel with the others"
    )
    for name in (name for name in REQUEST_OPTIONS if name != "fylke"):
        argument(f"--{name.replace('_', '-')}", help="passed on to the service")
    argument("--mode", choices=["replace", "merge", "append"])
    argument(
        "--allow-partial", action="store_true", help="go on although a fetch has failed"
    )
    argument(
        "--timeout",
        type=float,
        default=HttpTransport.timeout,
        help="seconds per request",
    )

    argument = command(load)
    argument("paths", nargs="+")
    argument(
        "--once",
        action="store_true",
        help="keep a journal, and skip the files that it has",
    )
    argument(
        "--retry-refused",
        action="store_true",
        help="with --once, skip only loaded files",
    )

    for action in (backup, restore, report):
        command(action)("folder")
    command(check)("table", nargs="?")

    argument = command(sql)
    argument("statement")
    argument(
        "--parameters",
        type=json.loads,
        help="values for :name markers, as a JSON object",
    )
    argument("--url", help="the JDBC address of a database to ask instead")
    argument(
        "--split-by",
        help="an integer column by which to read from the database in parallel",
    )

    argument = command(export_tables)
    argument("url", help="the JDBC address")
    argument(
        "--incidents", default="true", help="a SQL condition on the incidents to append"
    )

    argument = command(stream, listing=standard_jobs.JOB_FACTORIES)
    argument("job", choices=standard_jobs.JOB_FACTORIES, metavar="job")
    argument("folder")
    argument(
        "progress", help="the folder for saved progress; give it again to continue"
    )
    argument(
        "--interval",
        help="keep running, with a batch every so often, such as '5 minutes'",
    )

    argument = command(run, listing=get_all_plans())
    argument("plan", choices=get_all_plans(), metavar="plan")
    argument("folder")
    return top


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = options.action(_create_warehouse(options), options)
    except MilepostError as error:
        logger.error("%s", error)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=80)
    return 0


def _format_summaries(listing: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name}: {entry.__doc__.splitlines()[0]}" for name, entry in listing.items()
    )


def _create_warehouse(options: argparse.Namespace) -> Warehouse | DatabaseWarehouse:
    if not options.database:
        return Warehouse(_get_spark_session(), options.namespace, options.location)
    needs_catalog = getattr(options, "once", False) or getattr(options, "table", None)
    if needs_catalog or options.action not in (
        create_tables,
        ingest,
        load,
        check,
        report,
    ):
        raise MilepostError(
            "This command works on Spark's own tables only, not with --database."
        )
    years = range(INITIAL_YEARS[0], options.last_year + 1)
    return DatabaseWarehouse(
        _create_database(_get_spark_session(), options.database),
        options.namespace,
        years,
    )


def _get_spark_session() -> SparkSession:
    """A metastore keeps the tables between commands, and RocksDB keeps state off the heap."""
    builder = SparkSession.builder.appName("milepost").enableHiveSupport()
    builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _create_database(spark: SparkSession, url: str) -> Database:
    given = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, url, given)
