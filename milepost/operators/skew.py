"""Skew handling: detection of hot keys (too many rows for one task) and skew-aware joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import AtomicType

from milepost.functions.literals import quote_identifier
from milepost.operators.grouping import summarize
from milepost.runtime import (
    run_concurrently,
    get_max_group_rows,
    get_parallelism,
    stage,
    within_broadcast_limit,
)

PIECES_PER_TASK_SLOT = 4
SAMPLES_PER_HOT_GROUP = 1_000
FILTER_SLOTS = 1 << 22


@dataclass(frozen=True)
class HotGroups:
    """The oversized groups of a DataFrame and the number of salt buckets (``_pieces``) for each."""

    keys: list[str]
    pieces: DataFrame | None = None
    most_pieces: int = 1
    piece_rows: float = math.inf

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str], least: int = 0) -> HotGroups:
        """Detect hot groups by sampling ``rows``. Sampling affects partitioning, not results."""
        fraction = min(
            1.0, SAMPLES_PER_HOT_GROUP / get_max_group_rows(rows.sparkSession)
        )
        sample = rows.select(*keys).sample(fraction, seed=1)
        return cls.of(
            summarize(sample, keys, _size=f"bigint(count(*) / {fraction})"), least
        )

    @classmethod
    def of(cls, group_sizes: DataFrame, least: int = 0) -> HotGroups:
        """Detect hot groups in ``group_sizes``, which has the key columns followed by a row count.

        Only the n largest groups are considered, where n depends on the cluster's parallelism, so
        they are safe to collect and broadcast. The bucket size is their total row count divided by
        n, with a minimum of ``least`` rows. No group outside the top n can exceed that size.
        """
        spark = group_sizes.sparkSession
        keys = group_sizes.columns[:-1]
        least = max(least, get_max_group_rows(spark))
        target_buckets = PIECES_PER_TASK_SLOT * get_parallelism(spark)
        group_sizes = group_sizes.toDF(*keys, "_size").filter(f"_size > {least}")
        largest_groups = (
            group_sizes.orderBy(desc("_size")).limit(target_buckets).collect()
        )
        rows_per_bucket = max(
            least, sum(group["_size"] for group in largest_groups) / target_buckets
        )
        hot_groups = [
            group for group in largest_groups if group["_size"] > rows_per_bucket
        ]
        if not hot_groups:
            return cls(keys)
        bucket_counts = [
            math.ceil(group["_size"] / rows_per_bucket) for group in hot_groups
        ]
        arrow_table = pa.table(
            {key: [group[key] for group in hot_groups] for key in keys}
            | {"_size": bucket_counts}
        )
        bucket_counts_df = spark.createDataFrame(arrow_table, group_sizes.schema).toDF(
            *keys, "_pieces"
        )
        return cls(keys, bucket_counts_df, max(bucket_counts), rows_per_bucket)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join on the keys, salting the hot groups of ``rows``."""
        rows, lookup, salt_columns = self.salted(rows, lookup, "_salt")
        return rows.join(lookup, [*self.keys, *salt_columns], how).drop(*salt_columns)

    def salted(
        self, rows: DataFrame, lookup: DataFrame, salt_column: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Add ``salt_column`` to both sides of a join and return them with the extra join keys.

        The salt is a hash of the row's atomic columns and its input partition id. This spreads a
        hot key however its rows are distributed and, unlike a random salt, is stable across task
        retries. Only the ``lookup`` rows for hot keys are replicated, once per salt bucket.
        """
        if self.pieces is None:
            return rows, lookup, []

        def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            with_bucket_counts = broadcast_join(df, self.pieces, self.keys)
            return with_bucket_counts.withColumn(salt_column, expr(salt_expr)).drop(
                "_pieces"
            )

        atomic_columns = (
            quote_identifier(field.name)
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        )
        bucket_expr = f"int(pmod(xxhash64(spark_partition_id(), {', '.join(atomic_columns)}), _pieces))"
        return (
            with_salt(rows, f"if(_pieces IS NULL, 0, {bucket_expr})"),
            with_salt(lookup, "explode(sequence(0, coalesce(_pieces, 1) - 1))"),
            [salt_column],
        )


def broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a null-safe broadcast join. The size of ``lookup`` must not grow with the data volume."""
    key_aliases = {key: f"_bounded_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    broadcast_lookup = lookup.withColumnsRenamed(key_aliases).hint("broadcast")
    return rows.join(broadcast_lookup, expr(join_condition), how).drop(
        *key_aliases.values()
    )


def prefilter_by_key_hash(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose integer ``key`` may be in ``lookup``, without shuffling them.

    All matching rows are kept, along with a few false positives. Keys are hashed into a fixed
    number of slots, so the occupied slots can always be broadcast.
    """
    slot_expr = f"pmod(xxhash64(bigint({key})), {FILTER_SLOTS}) AS _slot"
    occupied_slots = lookup.selectExpr(slot_expr)
    occupied_slots = (
        occupied_slots
        if within_broadcast_limit(occupied_slots)
        else occupied_slots.distinct()
    ).hint("broadcast")
    return (
        rows.selectExpr("*", slot_expr)
        .join(occupied_slots, "_slot", "left_semi")
        .drop("_slot")
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting hot keys to spread them across tasks.

    Salting is skipped if Spark will broadcast ``lookup``, since ``rows`` is then not shuffled.
    """
    if within_broadcast_limit(lookup):
        return rows.join(lookup, list(keys), how)
    return HotGroups.find(rows, keys).join(rows, lookup, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner join that handles hot keys on either or both sides."""
    if within_broadcast_limit(right):
        return left.join(right, list(keys))
    hot_left, hot_right = run_concurrently(
        left.sparkSession,
        lambda: HotGroups.find(left, keys),
        lambda: HotGroups.find(right, keys),
    )
    left, right, left_salt = hot_left.salted(left, right, "_left_salt")
    right, left, right_salt = hot_right.salted(right, left, "_right_salt")
    return left.join(right, [*keys, *left_salt, *right_salt]).drop(
        *left_salt, *right_salt
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str], most: int) -> DataFrame | None:
    """Return the keys with more than ``most`` rows, or None if there are none.

    ``most`` is capped at the per-group row limit. Operators call this before collecting each group
    into an array, so that hot keys can be handled separately.
    """
    most = min(most, get_max_group_rows(rows.sparkSession))
    hot_keys = (
        summarize(rows, keys, _size="count(*)").filter(f"_size > {most}").drop("_size")
    )
    return None if hot_keys.isEmpty() else stage(hot_keys)


def split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that match a key in ``keys_df`` and those that do not."""
    can_broadcast = within_broadcast_limit(keys_df)
    hot_groups = (
        HotGroups(keys_df.columns)
        if can_broadcast
        else HotGroups.find(rows, keys_df.columns)
    )
    return hot_groups.join(rows, keys_df, "left_semi"), hot_groups.join(
        rows, keys_df, "left_anti"
    )
