"""Bucketing and sort order for Parquet tables, to speed up joins and lookups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Layout:
    """Bucketing and sort order within partitions, stored with the table and used on every write.

    Tables with the same bucket column and number of ``buckets`` join on it without a shuffle. Files
    are sorted by ``sort_by``, so that a lookup by its first column skips most row groups.
    """

    sort_by: Sequence[str]
    bucket_by: str | None = None
    buckets: int = 1

    def __post_init__(self) -> None:
        object.__setattr__(self, "sort_by", tuple(self.sort_by))

    @property
    def bucket(self) -> str:
        """The SQL expression for the bucket ID that Spark assigns to a row."""
        return (
            f"pmod(hash({self.bucket_by}), {self.buckets})" if self.bucket_by else "0"
        )

    @property
    def clause(self) -> str:
        """The bucketing clause for ``CREATE TABLE``, or an empty string if not bucketed."""
        if not self.bucket_by:
            return ""
        sort_columns = ", ".join(self.sort_by)
        return f"CLUSTERED BY ({self.bucket_by}) SORTED BY ({sort_columns}) INTO {self.buckets} BUCKETS"

    def deal(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Rebalance by partition and bucket to limit file counts. Large buckets span tasks."""
        with_bucket_df = df.selectExpr("*", f"{self.bucket} AS _bucket")
        return with_bucket_df.hint("rebalance", *partition_by, "_bucket").drop(
            "_bucket"
        )
