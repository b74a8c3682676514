"""Spark session utilities for shared storage, lineage truncation and task sizing."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

GROUP_ROWS_SETTING = "spark.milepost.groupRows"
DEFAULT_GROUP_ROWS = 25_000

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def within_broadcast_limit(rows: DataFrame) -> bool:
    """Whether Spark's estimate of the size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def is_local_session(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share this machine's files and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_session(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="milepost-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/milepost/{prefix}-{uuid.uuid4().hex}"


def get_file_system(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it does not exist, and return it."""
    fs, path = get_file_system(spark, folder)
    fs.mkdirs(path)
    return folder


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, path = get_file_system(spark, folder)
    return fs.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``."""
    fs, path = get_file_system(spark, folder)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path))


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame as a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder.

    This costs slightly more than ``checkpoint_reliably``, but enables column pruning and gives
    Spark accurate size statistics for broadcast join decisions. Iterative jobs must use it: a
    checkpoint retains its size estimate, which each iteration squares until query planning stalls.
    """
    folder = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(folder, compression=compression)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _staged_folders[staged_df] = folder
    return staged_df


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files that ``stage`` wrote for ``dfs``. The DataFrames must not be read again."""
    for df in dfs:
        if folder := _staged_folders.pop(df, None):
            fs, path = get_file_system(df.sparkSession, folder)
            fs.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a deterministic DataFrame for a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def alongside(spark: SparkSession, action: Callable[[], Any]) -> Iterator[None]:
    """Run an independent Spark action in the background and wait for it when the block exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
