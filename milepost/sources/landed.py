"""Read Parquet tables from the landing zone."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from milepost.schemas import LANDED_TABLES
from milepost.sources.deliveries import Deliveries
from milepost.sources.recorded_service import RecordedService


class Landed:
    """Reads the tables at ``<folder>/<name>.parquet`` with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        """Return the path of the named table, which may be a file or a directory."""
        return f"{self._folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the current contents of the named table."""
        return self.spark.read.schema(LANDED_TABLES[name]).parquet(self.path(name))

    @cached_property
    def incidents(self) -> DataFrame:
        """The stored incidents."""
        return self.read("incidents")

    @cached_property
    def speed_limits(self) -> DataFrame:
        """The stored speed limits."""
        return self.read("speed_limits")

    @cached_property
    def road_objects(self) -> DataFrame:
        """Nested road objects, one row per delivery of a version."""
        return self.read("road_objects")

    @cached_property
    def api_fetches(self) -> DataFrame:
        """The settings of each fetch from the paginated API."""
        return self.read("api_fetches")

    @cached_property
    def api_pages(self) -> DataFrame:
        """The recorded API responses for each fetch."""
        return self.read("api_pages")

    @cached_property
    def incident_files(self) -> DataFrame:
        """The listing of delivered incident files."""
        return self.read("incident_files")

    @cached_property
    def incident_lines(self) -> DataFrame:
        """The raw text of the incident files, one row per CSV record."""
        return self.read("incident_lines")

    @property
    def stored(self) -> tuple[DataFrame, DataFrame]:
        """Incidents and speed limits, in the argument order that the reports expect."""
        return self.incidents, self.speed_limits

    @property
    def service(self) -> RecordedService:
        """A service that replays the recorded API responses."""
        return RecordedService(self.api_pages)

    @property
    def deliveries(self) -> Deliveries:
        """The incident files and their contents."""
        return Deliveries(self.incident_lines, self.incident_files)
