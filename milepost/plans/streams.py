"""Plans that replay entire landed tables through a streaming job, restarting between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs.load import LINEAGE
from milepost.sources.deliveries import FIELDS
from milepost.sources.landed import Landed
from milepost.streaming import standard_jobs
from milepost.streaming.inbox import backfill
from milepost.tables.warehouse import Warehouse


def stream_incident_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the records from valid incident files exactly once as they arrive."""
    return _backfilled(standard_jobs.incident_files, spark, folder).select(
        *LINEAGE, *FIELDS
    )


def stream_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the speed-limit objects from all readable pages as they arrive."""
    return _backfilled(standard_jobs.page_objects, spark, folder)


def stream_upsert_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest version of each object, regardless of arrival order."""
    return _backfilled(standard_jobs.current_objects, spark, folder)


def stream_dedupe_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream to one row per object version."""
    return _backfilled(standard_jobs.object_versions, spark, folder)


def stream_limit_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Track speed-limit increases and decreases, correcting for late-arriving versions."""
    return _backfilled(standard_jobs.limit_changes, spark, folder)


def stream_year_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain pair counts per year and road category from the incident stream."""
    return _backfilled(standard_jobs.pair_counts, spark, folder)


def stream_live_report(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain pair counts per year and road category from both incident and object streams."""
    return _backfilled(standard_jobs.live_report, spark, folder)


def stream_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the incident feed per day: total rows, late rows and rows without a link."""
    return _backfilled(standard_jobs.daily_loads, spark, folder)


def _backfilled(
    make_job: standard_jobs.JobFactory, spark: SparkSession, folder: str
) -> DataFrame:
    landing_zone = Landed(spark, folder)
    job = make_job(landing_zone, Warehouse.scratch(spark))
    backfill([landing_zone.read(name) for name in job.feeds], job.start)
    return job.result()
