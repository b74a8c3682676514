"""The namespace that holds the speed-limit table and the incident table."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import Self

from pyspark.sql import SparkSession

from milepost.functions.literals import literal
from milepost.runtime import get_shared_folder
from milepost.schemas import INCIDENTS, INITIAL_YEARS, SPEED_LIMITS
from milepost.tables.layout import Layout
from milepost.tables.table import Table

DEFAULT_NAMESPACE = "nvdb"
INCIDENT_TABLE = "hendelser"
SPEED_LIMIT_TABLE = "vegobjekter_fartsgrense"


class YearlyTable(Table):
    """A table partitioned by ``year`` that tracks which years are open for loading.

    Spark would create a partition for any year in the input, so loads check this allowlist first.
    """

    def open_years(self) -> list[int]:
        """Return the years that loads may write to."""
        return self.setting("open_years", [])

    def open(self, *years: int) -> None:
        """Open ``years`` for loading. This is idempotent and leaves existing rows unchanged."""
        self.add_partitions(years)
        self.keep_settings(open_years=sorted({*self.open_years(), *years}))

    def organize(self, partition_by: str, layout: Layout) -> None:
        """Migrate to a new layout, preserving the partitions of open years even if empty."""
        super().organize(partition_by, layout)
        self.add_partitions(self.open_years())

    def retire(self, year: int) -> None:
        """Close ``year`` and drop its partition if it exists. Other years are unaffected."""
        self.keep_settings(
            open_years=[
                open_year for open_year in self.open_years() if open_year != year
            ]
        )
        self.drop_partition(year)


class Warehouse:
    """A namespace in the Spark catalog, under ``location`` or the default warehouse directory."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str = DEFAULT_NAMESPACE,
        location: str | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self.location = location
        self.incidents = YearlyTable(spark, f"{namespace}.{INCIDENT_TABLE}")
        self.speed_limits = self.table(SPEED_LIMIT_TABLE)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty, uniquely named namespace in the shared folder for an isolated run."""
        warehouse = cls(
            spark,
            f"milepost_{uuid.uuid4().hex}",
            f"{get_shared_folder(spark)}/milepost",
        )
        warehouse.create_namespace()
        return warehouse

    def table(self, name: str) -> Table:
        """Return a handle to the named table in this namespace."""
        return Table(self.spark, f"{self.namespace}.{name}")

    def create_namespace(self) -> None:
        """Create the namespace in its own folder if it does not exist."""
        location_clause = (
            self.location
            and f"LOCATION {literal(f'{self.location}/{self.namespace}.db')}"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} {location_clause or ''}"
        )

    def create(self, years: Iterable[int] = INITIAL_YEARS) -> Self:
        """Create the namespace and both tables if missing. A new incident table opens ``years``."""
        self.create_namespace()
        self.speed_limits.finish_organizing()
        self.incidents.finish_organizing()
        self.speed_limits.create(SPEED_LIMITS)
        if not self.incidents.exists():
            years = sorted(years)
            self.incidents.create(INCIDENTS, "year", open_years=years).add_partitions(
                years
            )
        return self

    def drop(self) -> None:
        """Drop both tables and then the namespace, which fails if any other table remains."""
        if self.spark.catalog.databaseExists(self.namespace):
            self.incidents.drop()
            self.speed_limits.drop()
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.namespace} RESTRICT")
