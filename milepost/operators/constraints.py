"""Relational constraint checks that return the violating rows.

Parquet does not enforce constraints, so loads run these checks before writing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType, TimestampType

from milepost.errors import ColumnError
from milepost.functions.coercion import coerce
from milepost.functions.literals import is_in
from milepost.operators.grouping import summarize


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise if ``df`` is missing any ``required`` column. Names are case-sensitive."""
    if missing := [name for name in required if name not in df.columns]:
        raise ColumnError(f"The input lacks the required columns {missing}.")


def require_known_columns(df: DataFrame, schema: StructType) -> None:
    """Raise if ``df`` has columns not in ``schema``, which would otherwise be silently dropped."""
    if unknown := [name for name in df.columns if name not in schema.names]:
        raise ColumnError(f"The target has no columns named {unknown}.")


def conform(
    df: DataFrame,
    schema: StructType,
    defaults: Mapping[str, str] | None = None,
    parse: Callable[[str, DataType], str] = coerce,
) -> DataFrame:
    """Align ``df`` to ``schema`` by column name, applying ``parse`` where the types differ.

    Missing columns use their SQL expression in ``defaults``, or null; nulls in existing columns
    are preserved. Values that fail conversion become null, and the added ``invalid`` column lists
    their column names and raw values.
    """
    require_known_columns(df, schema)
    select_exprs, string_exprs = [], {}
    for field in schema:
        name = field.name
        if name not in df.columns:
            value_expr = f"cast({(defaults or {}).get(name, 'NULL')} AS {field.dataType.simpleString()})"
        elif df.schema[name].dataType == field.dataType:
            value_expr = name
        else:
            string_exprs[name] = _cast_to_string(name, df.schema[name].dataType)
            value_expr = parse(string_exprs[name], field.dataType)
        select_exprs.append(f"{value_expr} AS {name}")
    error_exprs = (
        f"if({name} IS NULL, '{name}=' || _text_{name}, NULL)" for name in string_exprs
    )
    invalid_expr = f"nullif(concat_ws('; ', array({', '.join(error_exprs)})), '')"
    typed_df = df.selectExpr(
        *(f"{expr} AS _text_{name}" for name, expr in string_exprs.items()),
        *select_exprs,
    )
    return typed_df.selectExpr(*schema.names, f"{invalid_expr} AS invalid")


def find_null_violations(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return rows with a null in any ``required`` column."""
    return df.filter(" OR ".join(f"{name} IS NULL" for name in required))


def find_disallowed_values(
    df: DataFrame, column: str, allowed: Iterable[int]
) -> DataFrame:
    """Return rows whose ``column`` value is not in ``allowed``."""
    return df.filter(f"NOT {is_in(column, allowed)}")


def find_key_violations(
    batch_df: DataFrame, key_columns: Sequence[str], stored_df: DataFrame | None = None
) -> DataFrame:
    """Return null or duplicate keys across ``batch_df`` and ``stored_df``, with their row counts.

    ``finding`` is the first applicable of ``null_key``, ``already_stored``,
    ``repeated_in_batch`` and ``repeated_in_table``. All are detected in a single aggregation.
    """
    keys = batch_df.selectExpr(*key_columns, "true AS _in_batch")
    if stored_df is not None:
        keys = keys.union(stored_df.selectExpr(*key_columns, "false"))
    counts = summarize(
        keys,
        key_columns,
        batch_rows="count_if(_in_batch)",
        stored_rows="count_if(NOT _in_batch)",
    )
    has_null = " OR ".join(f"{name} IS NULL" for name in key_columns)
    finding_expr = f"""CASE
        WHEN {has_null} THEN 'null_key'
        WHEN batch_rows > 0 AND stored_rows > 0 THEN 'already_stored'
        WHEN batch_rows > 1 THEN 'repeated_in_batch'
        ELSE 'repeated_in_table'
    END"""
    return counts.filter(f"{has_null} OR batch_rows + stored_rows > 1").selectExpr(
        "*", f"{finding_expr} AS finding"
    )


def _cast_to_string(column: str, data_type: DataType) -> str:
    """Build a SQL cast to string. Timestamps use UTC regardless of the session time zone."""
    if isinstance(data_type, TimestampType):
        column = f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ'1970-01-01')"
    return f"string({column})"
