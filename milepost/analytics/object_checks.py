"""Data quality checks and profiling for road objects and stored tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from milepost.functions.coercion import coerce
from milepost.functions.json_pages import extract_key_paths
from milepost.functions.literals import quote_identifier, is_in, literal
from milepost.operators.flatten import extract_raw_fields
from milepost.operators.grouping import summarize
from milepost.runtime import checkpoint_reliably
from milepost.schemas import SPEED_LIMITS, TEXT
from milepost.sources.pages import parse_pages


def count_coercion_outcomes(objects: DataFrame) -> DataFrame:
    """Count missing, invalid and valid raw values for each flattened non-string column."""
    typed_fields = [field for field in SPEED_LIMITS if field.dataType != TEXT]
    counts = summarize(
        extract_raw_fields(objects, columns=[field.name for field in typed_fields]),
        [],
        objects="count(*)",
        **{f"{f.name}_given": f"count({f.name})" for f in typed_fields},
        **{
            f"{f.name}_valid": f"count({coerce(f.name, f.dataType)})"
            for f in typed_fields
        },
    )
    stack_args = ", ".join(
        f"'{name}', objects - {name}_given, {name}_given - {name}_valid, {name}_valid"
        for name in (field.name for field in typed_fields)
    )
    aliases = "column_name, missing_count, invalid_count, valid_count"
    return counts.selectExpr(f"stack({len(typed_fields)}, {stack_args}) AS ({aliases})")


def describe(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's name, ordinal position and data type, with the table's row count."""
    stack_args = ", ".join(
        f"{literal(field.name)}, {position}, '{field.dataType.simpleString().removesuffix('_ntz')}'"
        for position, field in enumerate(df.schema, start=1)
    )
    return summarize(df, [], row_count="count(*)").selectExpr(
        f"{literal(table_name)} AS table_name",
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, column_no, data_type)",
        "row_count",
    )


def profile(
    df: DataFrame, table_name: str, required_columns: Collection[str] = ()
) -> DataFrame:
    """Count nulls and exact distinct values per column, flagging nulls in ``required_columns``."""
    column_stats = summarize(
        _value_counts(df),
        ["place"],
        rows="sum(rows)",
        nulls="sum(if(is_null, rows, 0))",
        kinds="count_if(NOT is_null)",
    )
    # A global aggregate collects all column stats into one row, even for an empty table.
    stats_map_expr = "map_from_entries(collect_list((place, (rows, nulls, kinds))))"
    table_stats = summarize(column_stats, [], counts=stats_map_expr)
    column_names_expr = f"posexplode(array({', '.join(map(literal, df.columns))})) AS (place, column_name)"
    return table_stats.selectExpr("counts", column_names_expr).selectExpr(
        f"{literal(table_name)} AS table_name",
        "column_name",
        "coalesce(counts[place].rows, 0) AS row_count",
        "coalesce(counts[place].nulls, 0) AS null_count",
        "coalesce(counts[place].kinds, 0) AS distinct_count",
        f"{is_in('column_name', required_columns)} AND null_count > 0 AS breaks_not_null",
    )


def profile_schema_drift(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Count present, null and absent JSON keys per object type, up to two levels deep."""
    objects = parse_pages(pages).selectExpr("fetch_id", "explode(elements) AS object")
    # Deduplicate paths, since a key containing a dot can collide with a nested key. Append one null
    # sentinel path per object to count the total number of objects.
    key_paths = objects.selectExpr(
        "fetch_id", f"{extract_key_paths('object')} AS keys"
    ).selectExpr(
        "fetch_id",
        "filter(keys, key -> key.is_null).path AS null_paths",
        "array_append(array_distinct(keys.path), NULL) AS paths",
    )
    counts_by_fetch = summarize(
        key_paths.selectExpr(
            "fetch_id", "null_paths", "explode_outer(paths) AS key_path"
        ),
        ["fetch_id", "key_path"],
        objects="count(*)",
        nulls="count_if(array_contains(null_paths, key_path))",
    )
    counts_by_type = checkpoint_reliably(
        summarize(
            counts_by_fetch.join(fetches, "fetch_id"),
            ["object_type", "key_path"],
            object_count="sum(objects)",
            null_count="sum(nulls)",
        )
    )
    totals = counts_by_type.filter("key_path IS NULL").selectExpr(
        "object_type", "object_count AS total"
    )
    return (
        counts_by_type.filter("key_path IS NOT NULL")
        .join(totals, "object_type")
        .selectExpr(*counts_by_type.columns, "total - object_count AS absent_count")
    )


def diff_snapshots(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Classify each object as added, removed, changed or unchanged from ``stored`` to ``fetched``.

    An object is unchanged if both sides have the same set of rows for it. Geometry is compared by
    its SHA-256 digest, which keeps it out of the shuffle.
    """
    comparison_exprs = [
        f"sha2({name}, 256) AS {name}" if name == "geometri_wkt" else name
        for name in SPEED_LIMITS.names
    ]
    combined = stored.selectExpr(*comparison_exprs, "true AS is_stored").union(
        fetched.selectExpr(*comparison_exprs, "false")
    )
    row_counts = summarize(
        combined.filter("nvdb_id IS NOT NULL"),
        SPEED_LIMITS.names,
        stored="count_if(is_stored)",
        fetched="count_if(NOT is_stored)",
    )
    change_kind_expr = """CASE
        WHEN sum(stored) = 0 THEN 'added'
        WHEN sum(fetched) = 0 THEN 'removed'
        WHEN every(stored > 0 AND fetched > 0) THEN 'unchanged'
        ELSE 'changed'
    END"""
    return summarize(
        row_counts,
        ["nvdb_id"],
        change_kind=change_kind_expr,
        stored_rows="sum(stored)",
        fetched_rows="sum(fetched)",
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count ``rows`` per distinct value of each column, keyed by column index (``place``).

    Columns of the same type are unpivoted into a shared slot column, so all are counted in one scan
    and one shuffle of narrow rows.
    """
    slots_by_type = {
        dtype: f"slot_{index}" for index, (_, dtype) in enumerate(df.dtypes)
    }
    stack_args = []
    for index, (name, column_type) in enumerate(df.dtypes):
        stack_args += [str(index), f"{quote_identifier(name)} IS NULL"]
        stack_args += [
            quote_identifier(name) if dtype == column_type else "NULL"
            for dtype in slots_by_type
        ]
    columns = ["place", "is_null", *slots_by_type.values()]
    unpivoted = df.selectExpr(
        f"stack({len(df.columns)}, {', '.join(stack_args)})"
    ).toDF(*columns)
    return summarize(unpivoted, columns, rows="count(*)")
