"""Plans that process road objects from the landing zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import history, object_checks
from milepost.jobs import merge
from milepost.operators.constraints import find_key_violations
from milepost.operators.flatten import (
    FLAT_COLUMNS,
    filter_modified_since,
    get_current_objects,
    flatten,
    filter_by_county,
    explode_properties,
)
from milepost.plans.rehearsal import expect_refusal, create_scratch_speed_limits
from milepost.runtime import stage
from milepost.schemas import SPEED_LIMIT_KEY
from milepost.sources.landed import Landed
from milepost.tables.warehouse import Warehouse


def flatten_road_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each record into the nine typed speed-limit columns, nulling only invalid fields."""
    return flatten(Landed(spark, folder).road_objects, ["record_id"])


def filter_county(spark: SparkSession, folder: str, county: int = 61) -> DataFrame:
    """Return the flattened records located fully or partly in ``county``."""
    return flatten(
        filter_by_county(Landed(spark, folder).road_objects, county), ["record_id"]
    )


def filter_changed_since(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Return the flattened records modified after ``cutoff``."""
    return flatten(
        filter_modified_since(Landed(spark, folder).road_objects, cutoff), ["record_id"]
    )


def property_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each record's named properties, keeping the first entry per case-insensitive name."""
    return explode_properties(Landed(spark, folder).road_objects, ["record_id"])


def coercion_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each column that are coerced to null during flattening."""
    return object_checks.count_coercion_outcomes(Landed(spark, folder).road_objects)


def check_object_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate ids in the incoming batch, in the existing table and across both."""
    landing_zone = Landed(spark, folder)
    batch = flatten(landing_zone.road_objects, columns=SPEED_LIMIT_KEY)
    return find_key_violations(batch, SPEED_LIMIT_KEY, landing_zone.speed_limits)


def upsert_speed_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newer versions and return the speed-limit table with each row's merge outcome."""
    landing_zone = Landed(spark, folder)
    return merge.upsert_speed_limits(
        landing_zone.road_objects,
        create_scratch_speed_limits(landing_zone.speed_limits),
    )


def append_speed_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Append new objects to the speed-limit table and return the updated table.

    Reverses the batch's column order to exercise column resolution by name, and verifies that
    appending the same batch again is rejected.
    """
    landing_zone = Landed(spark, folder)
    table = create_scratch_speed_limits(landing_zone.speed_limits)
    existing_ids = table.read().select("nvdb_id").distinct()
    new_objects = get_current_objects(landing_zone.road_objects).join(
        existing_ids, "nvdb_id", "left_anti"
    )
    batch = stage(new_objects.select(*reversed(FLAT_COLUMNS)))
    merge.append_speed_limits(batch, table)
    with expect_refusal(batch):
        merge.append_speed_limits(batch, table)
    return table.read()


def speed_limit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each object's speed limits as consecutive validity periods and read the table back."""
    table = Warehouse.scratch(spark).table("speed_limit_history")
    table.replace(history.build_speed_limit_history(Landed(spark, folder).road_objects))
    return table.read()


def limit_valid_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents by the speed limit in effect in their year, rather than the current limit."""
    landing_zone = Landed(spark, folder)
    return history.count_incidents_by_effective_limit(
        landing_zone.incidents, landing_zone.road_objects
    )
