"""Checkpoint, trigger and lifecycle handling for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milepost.tables.table import Table


@dataclass(frozen=True)
class StreamRun:
    """Starts queries that checkpoint under ``progress_folder``. Restarts must use the same path.

    With a trigger ``interval`` such as ``"1 minute"`` the job runs indefinitely. Without one it
    processes the available data and then stops.
    """

    progress_folder: str
    interval: str | None = None

    def each_batch(
        self,
        df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch. It must tolerate a replay of the last one."""
        return (
            self._writer(df, name).outputMode(mode).foreachBatch(process_batch).start()
        )

    def append_to(self, df: DataFrame, target: Table) -> StreamingQuery:
        """Append to a table with no other writer. The file sink commits each batch exactly once."""
        target.create(df.schema)
        return self._writer(df, target.short_name).toTable(
            target.name, format="parquet"
        )

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.progress_folder}/{name}"
        return df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
            **trigger
        )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
