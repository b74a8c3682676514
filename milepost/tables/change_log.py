"""A keyed, merge-on-read change log in which each batch writes only its changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from milepost.functions.literals import is_in
from milepost.operators.grouping import get_latest_records
from milepost.operators.skew import prefilter_by_key_hash
from milepost.schemas import INT, make_struct
from milepost.tables.table import Table


class ChangeLog:
    """Stores one partition per batch. Reads return the latest record per ``key`` by ``order``.

    Compaction is tiered: every ``fan_in`` batches are compacted into partition -1, every ``fan_in``
    such compactions into partition -2, and so on. This keeps the partition count low and rewrites
    older rows less and less often. Reads deduplicate, so every step is safe to retry.
    """

    def __init__(
        self,
        table: Table,
        schema: StructType,
        key: Sequence[str],
        order: Sequence[str],
        fan_in: int = 16,
    ):
        self.table = table.create(make_struct(*schema, batch=INT), "batch")
        self._columns = schema.names
        self._key = key
        self._order = order
        self._fan_in = fan_in
        self._merged_folders: list[str] = []

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt. All earlier batches must be final."""
        self._merge_before(batch_id)
        latest_df = self._resolve(df).selectExpr("*", f"{batch_id} AS batch")
        self.table.replace_where("batch", [batch_id], latest_df)

    def lookup(self, keys_df: DataFrame, column: str, before_batch: int) -> DataFrame:
        """Return the latest records before a batch whose key ``column`` matches ``keys_df``."""
        history_df = self.table.read().filter(f"batch < {before_batch}")
        latest_df = self._resolve(prefilter_by_key_hash(history_df, keys_df, column))
        return latest_df.join(keys_df.select(column).distinct(), column, "left_semi")

    def query(self) -> str:
        """Return SQL that selects the latest record per key, for use as a view definition."""
        latest_expr = f"max_by(struct({', '.join(self._columns)}), struct({', '.join(self._order)}))"
        subquery = f"SELECT {latest_expr} AS winner FROM {self.table.name} GROUP BY {', '.join(self._key)}"
        return f"SELECT winner.* FROM ({subquery})"

    def _resolve(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df.select(*self._columns), self._key, self._order)

    def _merge_before(self, batch_id: int) -> None:
        """Compact when due. Source files stay until the next compaction for in-flight readers."""
        level = 0
        while batch_id > 0 and batch_id % self._fan_in ** (level + 1) == 0:
            level += 1
        if level == 0:
            return
        partitions = [
            partition
            for partition in self.table.partitions()
            if -level <= partition < batch_id
        ]
        self.table.remove_own(self._merged_folders)
        self._merged_folders = []
        source_folders = [
            self.table.partition_location(partition) for partition in partitions
        ]
        compacted_df = self._resolve(
            self.table.read().filter(is_in("batch", partitions))
        )
        self.table.replace_where(
            "batch", [-level], compacted_df.selectExpr("*", f"{-level} AS batch")
        )
        self.table.detach_partitions(
            partition for partition in partitions if partition != -level
        )
        self._merged_folders = source_folders
