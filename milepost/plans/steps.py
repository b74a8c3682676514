"""Plans that run a single job step in isolation to inspect its output on the landed data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from milepost.analytics import file_checks, report
from milepost.functions.coercion import coerce
from milepost.functions.defaults import incident_defaults
from milepost.functions.labels import category_label
from milepost.functions.urls import REQUEST_OPTIONS
from milepost.jobs.inspection import PREVIEW_ROWS
from milepost.jobs.load import LINEAGE
from milepost.operators import constraints
from milepost.operators.flatten import (
    FLAT_COLUMNS,
    filter_modified_since,
    get_current_objects,
    flatten,
    extract_raw_fields,
)
from milepost.operators.grouping import summarize
from milepost.plans.rehearsal import (
    create_scratch_incidents,
    create_scratch_speed_limits,
)
from milepost.schemas import LINK_ID_COLUMN, SPEED_LIMIT_KEY, SPEED_LIMITS
from milepost.sources import pages
from milepost.sources.deliveries import HAS_VALID_HEADER
from milepost.sources.landed import Landed


def scan_request_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per request option that a fetch sends, with its unencoded value."""
    stack_args = ", ".join(
        f"'{name}', {value}" for name, value in REQUEST_OPTIONS.items()
    )
    stack_expr = (
        f"stack({len(REQUEST_OPTIONS)}, {stack_args}) AS (option_name, option_value)"
    )
    fetches_df = Landed(spark, folder).api_fetches
    return fetches_df.selectExpr("fetch_id", "object_type", stack_expr).filter(
        "option_value <> ''"
    )


def union_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the objects from all readable pages into one DataFrame, keeping duplicates."""
    parsed_df = pages.with_objects(pages.parse_pages(Landed(spark, folder).api_pages))
    return flatten(pages.road_objects(parsed_df, ["fetch_id"]), ["fetch_id"])


def nested_field(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each object record's raw ID, timestamps and geometry. Missing fields are null."""
    columns = ["nvdb_id", "startdato", "sist_modifisert", "geometri_wkt"]
    return extract_raw_fields(
        Landed(spark, folder).road_objects, ["record_id"], columns
    )


def first_element(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the first category, county and municipality from each object record."""
    columns = ["vegkategori", "fylke", "kommune"]
    return flatten(Landed(spark, folder).road_objects, ["record_id"], columns)


def primary_link_id(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the link ID from each record's first placement, with no fallback to later ones."""
    return flatten(Landed(spark, folder).road_objects, ["record_id"], [LINK_ID_COLUMN])


def coerce_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct timestamp string in the road objects with its parsed UTC value."""
    return _summarize_conversions(
        Landed(spark, folder).road_objects, ["startdato", "sist_modifisert"]
    )


def coerce_number(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct speed-limit string in the road objects with its numeric value."""
    return _summarize_conversions(Landed(spark, folder).road_objects, ["fartsgrense"])


def coerce_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct object ID or link ID string with its integer value."""
    return _summarize_conversions(
        Landed(spark, folder).road_objects, ["nvdb_id", LINK_ID_COLUMN]
    )


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the road objects to the speed-limit schema, flagging each nonconforming value."""
    return constraints.conform(
        extract_raw_fields(Landed(spark, folder).road_objects), SPEED_LIMITS
    )


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find incident files that cannot be loaded because they lack the ``year`` column."""
    landing_zone = Landed(spark, folder)
    findings_df = file_checks.check_headers(
        landing_zone.incident_files, landing_zone.incident_lines
    )
    return findings_df.filter("finding = 'absent_required'").select(
        "file_id", "column_name"
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored speed limits with a null ID."""
    return constraints.find_null_violations(
        Landed(spark, folder).speed_limits, SPEED_LIMIT_KEY
    )


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate IDs in the speed-limit table with their row counts."""
    violations_df = constraints.find_key_violations(
        Landed(spark, folder).speed_limits, SPEED_LIMIT_KEY
    )
    return violations_df.filter("finding <> 'null_key'").selectExpr(
        "nvdb_id", "batch_rows AS row_count"
    )


def default_uuid(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a random UUID for each record in files with a valid header, as a load would."""
    records_df = Landed(spark, folder).deliveries.records(HAS_VALID_HEADER)
    return records_df.selectExpr(*LINEAGE, f"{incident_defaults()['id']} AS id")


def default_audit_times(
    spark: SparkSession, folder: str, load_time: datetime = datetime(2027, 1, 1)
) -> DataFrame:
    """Return default audit timestamps at ``load_time`` for records in files with a valid header."""
    defaults = incident_defaults(load_time)
    audit_exprs = (
        f"{defaults[name]} AS {name}" for name in ("created_at", "updated_at")
    )
    return (
        Landed(spark, folder)
        .deliveries.records(HAS_VALID_HEADER)
        .selectExpr(*LINEAGE, *audit_exprs)
    )


def write_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the speed-limit table with the current objects and return it."""
    landing_zone = Landed(spark, folder)
    table = create_scratch_speed_limits(landing_zone.speed_limits)
    table.write(
        get_current_objects(landing_zone.road_objects).select(*FLAT_COLUMNS), "replace"
    )
    return table.read()


def write_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the current objects to the speed-limit table without a key check and return it."""
    landing_zone = Landed(spark, folder)
    table = create_scratch_speed_limits(landing_zone.speed_limits)
    table.write(
        get_current_objects(landing_zone.road_objects).select(*FLAT_COLUMNS), "append"
    )
    return table.read()


def write_skip_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Return the speed-limit table, unchanged after an overwrite with an empty change set."""
    landing_zone = Landed(spark, folder)
    table = create_scratch_speed_limits(landing_zone.speed_limits)
    (last_modified,) = summarize(
        flatten(landing_zone.road_objects), [], newest="max(sist_modifisert)"
    ).first()
    table.write(
        flatten(
            filter_modified_since(
                landing_zone.road_objects, last_modified or datetime.min
            )
        ),
        "replace",
    )
    return table.read()


def write_year_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write incidents partitioned by year and return each partition's folder and row count."""
    incidents_df = create_scratch_incidents(Landed(spark, folder).incidents).read()
    partitions_df = incidents_df.selectExpr(
        "split_part(_metadata.file_path, '/', -2) AS folder_name", "year"
    )
    return summarize(partitions_df, partitions_df.columns, row_count="count(*)")


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the incident and speed-limit tables."""
    incidents_df, speed_limits_df = Landed(spark, folder).stored
    return summarize(
        incidents_df, [], table_name="'incidents'", row_count="count(*)"
    ).union(
        summarize(
            speed_limits_df, [], table_name="'speed_limits'", row_count="count(*)"
        )
    )


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the speed limits with the lowest IDs as a deterministic preview."""
    speed_limits_df = Landed(spark, folder).speed_limits
    return speed_limits_df.orderBy(*map(asc_nulls_last, FLAT_COLUMNS)).limit(
        PREVIEW_ROWS
    )


def label_road_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored road category with its report label and row count."""
    group_keys = ["vegkategori", f"{category_label()} AS label"]
    return summarize(
        Landed(spark, folder).speed_limits, group_keys, row_count="count(*)"
    )


def project_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seven joined columns that feed the report, with category labels applied."""
    joined_df = report.join_incident_details(*Landed(spark, folder).stored)
    return joined_df.withColumn("vegkategori", expr(category_label()))


def count_by_year_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count pairs per year and category label, omitting empty combinations."""
    return report.count_pairs(*Landed(spark, folder).stored)


def pivot_year_category(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot pair counts to one row per year with fixed category columns, for a bar chart."""
    return report.pivot_by_category(
        count_by_year_category(spark, folder), ["year"]
    ).orderBy("year")


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return all report cells sorted by year, then by label."""
    return (
        report.build_yearly_report(*Landed(spark, folder).stored)
        .cells()
        .orderBy(*report.REPORT_KEYS)
    )


def _summarize_conversions(objects: DataFrame, columns: Sequence[str]) -> DataFrame:
    raw_df = extract_raw_fields(objects, columns=columns).unpivot(
        [], list(columns), "column_name", "raw_text"
    )
    return summarize(raw_df.dropna(), raw_df.columns, row_count="count(*)").selectExpr(
        "*", f"{coerce('raw_text', SPEED_LIMITS[columns[0]].dataType)} AS typed_value"
    )
