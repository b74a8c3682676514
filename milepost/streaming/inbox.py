"""Read Parquet files as streams and backfill streaming jobs from stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from milepost.runtime import run_concurrently, new_scratch_path, get_parallelism
from milepost.streaming.run import StreamRun, await_all

# Limits the micro-batch size per task slot when processing a backlog.
BATCH_BYTES_PER_TASK = 256 * 2**20


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files arriving in ``path`` using the given ``schema``."""
    batch_bytes = BATCH_BYTES_PER_TASK * get_parallelism(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def backfill(
    tables: Sequence[DataFrame],
    job: Callable[..., list[StreamingQuery]],
    num_chunks: int = 3,
) -> None:
    """Replay all rows of ``tables`` through ``job(*streams, run=...)`` in ``num_chunks`` chunks.

    Rows are hash-partitioned on their first column, so they arrive in no particular order. The job
    stops after each chunk, then restarts from its checkpoint with the next chunk available.
    """
    spark = tables[0].sparkSession
    scratch_dir = new_scratch_path(spark, "backfill")
    sources = {f"{scratch_dir}/inbox-{index}": df for index, df in enumerate(tables)}

    def write_chunks(path: str, df: DataFrame) -> None:
        chunked = df.selectExpr(
            "*", f"pmod(hash({df.columns[0]}), {num_chunks:d}) AS wave"
        )
        chunked.write.parquet(path, partitionBy="wave")

    run_concurrently(
        spark, *(partial(write_chunks, *source) for source in sources.items())
    )
    for chunk in range(num_chunks):
        partition_glob = "wave={" + ",".join(map(str, range(chunk + 1))) + "}"
        streams = (
            read_parquet_stream(spark, f"{path}/{partition_glob}", df.schema)
            for path, df in sources.items()
        )
        await_all(job(*streams, run=StreamRun(f"{scratch_dir}/progress")))
