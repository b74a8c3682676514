"""Aggregations that combine rows on the map side, before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def summarize(
    rows: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by ``keys`` and compute the named ``aggregations``, both given as SQL expressions."""
    return rows.groupBy(*map(expr, keys)).agg(
        *(expr(f"{agg_expr} AS {name}") for name, agg_expr in aggregations.items())
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order``; nulls sort first.

    Uses an aggregate instead of a window, so each task shuffles at most one row per key.
    """
    value_columns = ", ".join(name for name in rows.columns if name not in keys)
    latest = summarize(
        rows, keys, _row=f"max_by(struct({value_columns}), struct({', '.join(order)}))"
    )
    return latest.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def deduplicate_within_batches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on non-null ``keys`` within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so it sends all copies of a key to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, numbered from 1 in ``rank_column``.

    Spark limits each task to ``n`` rows per group before the shuffle, as long as ``n`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    rank_expr = f"row_number() OVER ({partition_clause} ORDER BY {', '.join(order)})"
    return rows.withColumn(rank_column, expr(rank_expr)).where(
        f"{rank_column} <= {n:d}"
    )
