"""A Parquet table in the Spark catalog, with crash-safe writes.

Overwriting in place deletes the old rows before the new ones exist. A replace therefore writes to
a new folder and then points the catalog at it. Previous versions are retained for in-flight readers
and for rollback. A table supports one writer at a time, and every write applies its layout.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterable
from dataclasses import asdict
from datetime import UTC, datetime
from functools import cached_property
from typing import Any, Literal, Self, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.errors import TableExistsError
from milepost.functions.literals import quote_identifier, is_in, literal
from milepost.operators.constraints import require_known_columns
from milepost.runtime import list_folder, get_file_system, folder_exists, make_folder
from milepost.tables.layout import Layout

WriteMode = Literal["append", "replace", "fail"]

# Version folders created by this process, keyed by name. No others are ever deleted.
_own_folders: dict[str, str] = {}


def check_write_mode(mode: str) -> None:
    """Raise ``ValueError`` unless ``mode`` is a supported write mode."""
    if mode not in get_args(WriteMode):
        raise ValueError(
            f"The write mode must be one of {get_args(WriteMode)}, not {mode!r}."
        )


class Table:
    """A handle to the table ``namespace.table``, which need not exist yet."""

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError(f"A table is named namespace.table, not {name!r}.")
        self.spark = spark
        self.name = name
        self.namespace, self.short_name = name.split(".")

    def sibling(self, suffix: str) -> Table:
        """Return an auxiliary table named ``<name>__<suffix>``, such as a log of rejected input."""
        return Table(self.spark, f"{self.name}__{suffix}")

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(
        self,
        schema: StructType,
        partition_by: str | None = None,
        layout: Layout | None = None,
        **properties: Any,
    ) -> Self:
        """Create the namespace and the table if they do not exist.

        ``partition_by`` names an integer column. ``properties`` are stored as table properties.
        """
        if self.exists():
            return self
        if not self.spark.catalog.databaseExists(self.namespace):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace}")
        columns_ddl = ", ".join(
            f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema
        )
        clauses = [f"PARTITIONED BY ({partition_by})"] if partition_by else []
        if layout:
            clauses.append(layout.clause)
            properties["layout"] = asdict(layout)
        if properties:
            clauses.append(_format_table_properties(properties))
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet {' '.join(clauses)}"
        )
        # Use a new location so files left by a previous table with the same name are not read.
        self._move_to(make_folder(self.spark, self._new_folder()))
        return self

    def define_as(self, query: str) -> None:
        """Create or replace a view with this name."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def organize(self, partition_by: str, layout: Layout) -> None:
        """Migrate to the given partitioning and layout if needed, preserving rows and properties.

        The catalog cannot alter a table's bucketing, so this writes a full staging copy and then
        recreates the table over the staged files. Readers must pause during that final swap; if it
        is interrupted, ``finish_organizing`` completes it.
        """
        self.finish_organizing()
        if (self.partition_column(), self.layout()) == (partition_by, layout):
            return
        staging_table = self._organized_copy()
        rows = self.read()
        staging_table._forget()
        staging_table.create(rows.schema, partition_by, layout).append(rows)
        staging_table.keep_settings(
            original={k: v for k, v in self._settings().items() if k != "layout"}
        )
        self.finish_organizing()

    def finish_organizing(self) -> None:
        """Swap in the staging copy from a layout migration, if a complete one exists."""
        staging_table = self._organized_copy()
        properties = (
            staging_table.setting("original") if staging_table.exists() else None
        )
        if properties is not None:
            column = staging_table.partition_column()
            self._forget()
            self.create(
                staging_table.read().schema,
                column,
                staging_table.layout(),
                **properties,
            )
            self._add_partitions(
                column, staging_table.partitions(), staging_table.location()
            )
            staging_table.keep_settings(original=None)
            staging_table._forget()

    def drop(self) -> None:
        """Drop the table if it exists, auxiliary tables first so no journal is left orphaned."""
        siblings_df = self.spark.sql(
            f"SHOW TABLES IN {self.namespace} LIKE '{self.short_name}__*'"
        )
        for name in [
            *(row["tableName"] for row in siblings_df.collect()),
            self.short_name,
        ]:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.namespace}.{name}")

    def read(self) -> DataFrame:
        """Refresh and read the table. Raise if it does not exist."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def columns(self) -> list[str]:
        """Return the column names."""
        return self.spark.table(self.name).columns

    def write(self, rows: DataFrame, mode: WriteMode = "append") -> None:
        """Write ``rows`` using ``mode``: ``append``, ``replace``, or ``fail`` if the table exists.

        A missing table is created. Empty input leaves the table's files untouched in every mode.
        """
        check_write_mode(mode)
        if mode == "fail" and self.exists():
            raise TableExistsError(f"The table {self.name} exists already.")
        self.create(rows.schema)
        if mode == "replace":
            self.replace(rows)
        elif not rows.isEmpty():
            self.append(rows)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, resolving columns by name and filling missing ones with null."""
        self._arranged(rows).write.insertInto(self.name)

    def replace(self, rows: DataFrame) -> bool:
        """Overwrite the table unless ``rows`` is empty, and return whether it was overwritten.

        Partitions are swapped one at a time, after all of them have been written.
        """
        rows = self._arranged(rows)
        column = self.partition_column()
        folder = self._write_version(rows, column)
        if column:
            written_partitions = [
                _parse_partition_value(name)
                for name in list_folder(self.spark, folder)
                if "=" in name
            ]
            if written_partitions:
                self._switch_partitions(
                    column, [*self.partitions(), *written_partitions], folder
                )
            return bool(written_partitions)
        if self.spark.read.schema(rows.schema).parquet(folder).isEmpty():
            return False
        self._move_to(folder)
        return True

    def replace_where(
        self,
        column: str,
        values: Collection[int],
        rows: DataFrame,
        *,
        dealt: bool = False,
    ) -> None:
        """Overwrite the stored rows where ``column`` is in ``values`` with the matching ``rows``.

        If the table is partitioned by that column, other partitions are neither read nor written.
        In that case, ``dealt`` skips the rebalance for input the caller has already repartitioned.
        """
        if not values:
            return
        predicate = f"coalesce({is_in(column, values)}, false)"
        if column == self.partition_column():
            folder = self._write_version(
                self._arranged(rows.filter(predicate), dealt), column
            )
            self._switch_partitions(column, values, folder)
        else:
            retained_df = self.read().filter(f"NOT {predicate}")
            self.replace(retained_df.union(self._bound(rows.filter(predicate))))

    def partition_column(self) -> str | None:
        """Return the partition column, or ``None`` if the table is unpartitioned."""
        col_names = [
            row["col_name"] for row in self.spark.sql(f"DESCRIBE {self.name}").collect()
        ]
        return col_names[-1] if "# Partition Information" in col_names else None

    def layout(self) -> Layout | None:
        """Return the table's bucketing and sort layout, if one is set."""
        layout_config = self.setting("layout")
        return layout_config and Layout(**layout_config)

    def partitions(self, partition_spec: str = "") -> list[int | None]:
        """List partition values, including empty partitions, optionally for one partition spec."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {partition_spec}"
        ).collect()
        return [_parse_partition_value(row["partition"]) for row in partition_rows]

    def add_partitions(self, values: Iterable[int]) -> None:
        """Add an empty partition for each value that has none."""
        # IF NOT EXISTS is unsafe: the built-in catalog would still relocate an existing partition.
        missing_values = set(values) - set(self.partitions())
        self._add_partitions(
            self.partition_column(), missing_values, self._new_folder()
        )

    def drop_partition(self, value: int) -> None:
        """Drop a partition and its data, if it exists, plus earlier versions from this process."""
        column = self.partition_column()
        self._alter(f"DROP IF EXISTS {_format_partition_spec(column, value)}")
        versions = list_folder(self.spark, self._versions_folder)
        self.remove_own(f"{version}/{column}={value:d}" for version in versions)

    def detach_partitions(self, values: Iterable[int | None]) -> None:
        """Drop partitions from the catalog, retaining their files for in-flight readers."""
        column = self.partition_column()
        placeholder_folder = self._new_folder()
        for value in values:
            partition_spec = _format_partition_spec(column, value)
            self._alter(
                f"{partition_spec} SET LOCATION {_format_partition_location(placeholder_folder, column, value)}"
            )
            self._alter(f"DROP {partition_spec}")

    def location(self, partition_spec: str = "") -> str:
        """Return the catalog location of the table, or of the given ``PARTITION (...)`` spec."""
        metadata_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} {partition_spec}"
        ).collect()
        return next(
            row["data_type"] for row in metadata_rows if row["col_name"] == "Location"
        )

    def partition_location(self, value: int | None) -> str:
        """Return the catalog location of the partition for ``value``."""
        return self.location(_format_partition_spec(self.partition_column(), value))

    def filled_folders(self) -> list[str]:
        """Return the locations of partitions that have been written to."""
        folders = map(self.partition_location, self.partitions())
        return [folder for folder in folders if folder_exists(self.spark, folder)]

    def outdated_folders(self) -> list[str]:
        """List unreferenced folders left by previous versions and failed writes.

        Nothing is deleted. Remove them only when no job is writing or reading an old version.
        """
        active_locations = [self.location()]
        if self.partition_column():
            active_locations += map(self.partition_location, self.partitions())

        def is_unreferenced(name: str) -> bool:
            return not any(
                f"/{name}/" in f"{location}/" for location in active_locations
            )

        unreferenced = []
        for version in list_folder(self.spark, self._versions_folder):
            if is_unreferenced(version):
                unreferenced.append(version)
            else:
                entries = list_folder(self.spark, f"{self._versions_folder}/{version}")
                unreferenced += filter(
                    is_unreferenced,
                    (f"{version}/{entry}" for entry in entries if "=" in entry),
                )
        return [f"{self._versions_folder}/{name}" for name in unreferenced]

    def remove_own(self, partition_folders: Iterable[str]) -> None:
        """Delete the given stale partition folders, skipping any not created by this process."""
        for folder in partition_folders:
            version, partition = folder.split("/")[-2:]
            if version in _own_folders and re.fullmatch(r"\w+=-?\d+", partition):
                fs, path = get_file_system(
                    self.spark, f"{_own_folders[version]}/{partition}"
                )
                fs.delete(path, True)

    def setting(self, name: str, default: Any = None) -> Any:
        """Return a ``milepost.*`` table property, or ``default`` if it is not set."""
        return self._settings().get(name, default)

    def keep_settings(self, **properties: Any) -> None:
        """Store values as JSON-encoded table properties in a single catalog update."""
        self._alter(f"SET {_format_table_properties(properties)}")

    def _settings(self) -> dict[str, Any]:
        property_rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        milepost_properties = (
            (key, value) for key, value in property_rows if key.startswith("milepost.")
        )
        return {
            key.removeprefix("milepost."): json.loads(value)
            for key, value in milepost_properties
        }

    def _organized_copy(self) -> Table:
        """Return the staging table. It shares the versions folder, as it becomes a new version."""
        staging_table = self.sibling("organized")
        staging_table._versions_folder = self._versions_folder
        return staging_table

    def _move_to(self, folder: str) -> None:
        self._alter(f"SET LOCATION {literal(folder)}")

    def _forget(self) -> None:
        """Drop the table from the catalog, repointing it first so its files are not deleted."""
        if self.exists():
            if self.partition_column():
                self.detach_partitions(self.partitions())
            self._move_to(self._new_folder())
            self.spark.sql(f"DROP TABLE {self.name}")

    def _alter(self, change: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {change}")

    def _bound(self, rows: DataFrame) -> DataFrame:
        schema = self.create(rows.schema).spark.table(self.name).schema
        require_known_columns(rows, schema)
        return rows.to(schema)

    def _arranged(self, rows: DataFrame, dealt: bool = False) -> DataFrame:
        """Conform ``rows`` to the table's schema and layout. Spark itself sorts within buckets."""
        rows, layout = self._bound(rows), self.layout()
        if not layout:
            return rows
        partition_by = [column] if (column := self.partition_column()) else []
        rows = rows if dealt else layout.deal(rows, partition_by)
        if layout.bucket_by:
            return rows
        return rows.sortWithinPartitions(*partition_by, *layout.sort_by)

    def _write_version(self, rows: DataFrame, partition_by: str | None) -> str:
        """Write a new version folder. Bucketed writes need a table, so a temporary one is used."""
        folder, layout = self._new_folder(), self.layout()
        if not (layout and layout.bucket_by):
            rows.write.parquet(folder, partitionBy=partition_by)
            return folder
        temp_table_name = self.sibling(uuid.uuid4().hex).name
        writer = rows.write.bucketBy(layout.buckets, layout.bucket_by).sortBy(
            *layout.sort_by
        )
        writer.saveAsTable(
            temp_table_name, format="parquet", partitionBy=partition_by, path=folder
        )
        self.spark.sql(f"DROP TABLE {temp_table_name}")
        return folder

    def _add_partitions(
        self, column: str, values: Iterable[int | None], folder: str
    ) -> None:
        partition_clauses = " ".join(
            f"{_format_partition_spec(column, value)} LOCATION {_format_partition_location(folder, column, value)}"
            for value in values
        )
        if partition_clauses:
            self._alter(f"ADD {partition_clauses}")

    def _switch_partitions(
        self, column: str, values: Iterable[int | None], folder: str
    ) -> None:
        values = set(values)
        # Streaming jobs add one partition at a time, so avoid a full partition listing per batch.
        existing_values = set(
            self.partitions(
                _format_partition_spec(column, *values) if len(values) == 1 else ""
            )
        )
        self._add_partitions(column, values - existing_values, folder)
        for value in values & existing_values:
            location = _format_partition_location(folder, column, value)
            self._alter(
                f"{_format_partition_spec(column, value)} SET LOCATION {location}"
            )

    @cached_property
    def _versions_folder(self) -> str:
        database_location = self.spark.catalog.getDatabase(self.namespace).locationUri
        return f"{database_location}/{self.short_name}.versions"

    def _new_folder(self) -> str:
        name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        return _own_folders.setdefault(name, f"{self._versions_folder}/{name}")


def _format_table_properties(properties: dict[str, Any]) -> str:
    entries = (
        f"'milepost.{key}' = {literal(json.dumps(value))}"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(entries)})"


def _parse_partition_value(partition_name: str) -> int | None:
    match = re.search(r"=(-?\d+)$", partition_name)
    return int(match[1]) if match else None


def _format_partition_spec(column: str, value: int | None) -> str:
    return f"PARTITION ({column} = {'NULL' if value is None else literal(value)})"


def _format_partition_location(folder: str, column: str, value: int | None) -> str:
    return literal(
        f"{folder}/{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
    )
