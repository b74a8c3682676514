"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    input_file_block_start,
    input_file_name,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from milepost.functions.literals import quote_identifier
from milepost.operators.graphs import connected_components
from milepost.operators.skew import FILTER_SLOTS, salted_join
from milepost.runtime import get_parallelism, release_staged, stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# A non-null key for the source column. Sorts by code point, with null sources last.
SOURCE_KEY = "coalesce(concat('0', source), '1') AS source_key"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()
_intermediate_results: ContextVar[list[DataFrame]] = ContextVar("settled_on_the_way")


def source_key(source: str | None) -> str:
    """Return the value of ``SOURCE_KEY`` for a single source."""
    return "1" if source is None else f"0{source}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared staging directory and let Spark delete upstream shuffle files.

    A multi-step job then only needs disk space for its largest step, not for all steps combined.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        staged = stage(rows, compression="zstd")
    _intermediate_results.get([]).append(staged)
    return staged


def materialize_and_clean_up(job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and delete the intermediate results it materialized."""
    intermediates: list[DataFrame] = []
    token = _intermediate_results.set(intermediates)
    try:
        materialize(job())
        return intermediates.pop()
    finally:
        _intermediate_results.reset(token)
        release_staged(*intermediates)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. It is session-wide, so the last thread to exit restores it."""
    with _cleanup_lock:
        overridden = (
            _cleanup_ref_counts[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP) == "false"
        )
        _cleanup_ref_counts[spark] += overridden
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= overridden
            if overridden and not _cleanup_ref_counts[spark]:
                spark.conf.set(_SHUFFLE_CLEANUP, "false")


def deduplicate_by_key(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per non-null ``key``, avoiding a full shuffle when duplicates are rare.

    Duplicate keys are hashed into a fixed number of slots, so the occupied slots can always be
    broadcast. Only rows in those slots are aggregated; all others pass through unshuffled.
    """
    rows = rows.filter(f"{key} IS NOT NULL")
    duplicate_keys = rows.groupBy(key).count().filter("count > 1")
    if duplicate_keys.isEmpty():
        return rows
    slot = pmod(xxhash64(key), lit(FILTER_SLOTS))
    dup_slots = broadcast(
        materialize(duplicate_keys.select(slot.alias("slot")).distinct())
    )
    candidates, unique = (
        rows.join(dup_slots, slot == dup_slots["slot"], how) for how in ("semi", "anti")
    )
    record = struct("*")
    order = struct(
        *(c for c in ("text", "source") if c in rows.columns), record.cast("string")
    )
    deduplicated = candidates.groupBy(key).agg(max_by(record, order).alias("chosen"))
    return unique.union(deduplicated.select("chosen.*"))


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols``, one row per document."""
    rows = deduplicate_by_key(docs.select("doc_id", "text", *extra_cols))
    return rows.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text", *extra_cols
    )


def join_attributes(
    docs: DataFrame, attrs: DataFrame, how: str = "left", key: str = "doc_id"
) -> DataFrame:
    """Shuffle hash join narrow, corpus-sized ``attrs``, avoiding a broadcast or a sort of texts."""
    return docs.join(attrs.hint("shuffle_hash"), key, how)


def join_attributes_as_struct(
    docs: DataFrame, attrs: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join ``attrs`` as one uniquely named struct column, and return the result and that name."""
    name = "_facts"
    while name in (column.lower() for column in docs.columns):
        name += "_"
    return (
        join_attributes(docs, attrs.select("doc_id", struct("*").alias(name)), how),
        name,
    )


def get_column_refs(docs: DataFrame) -> list[Column]:
    """Return references to all columns of ``docs``, quoted to allow special characters."""
    return [col(quote_identifier(name)) for name in docs.columns]


def replace_text(docs: DataFrame, text: str, where: str) -> DataFrame:
    """Replace the text of rows matching ``where``, updating ``n_chars`` if that column exists."""
    docs = docs.withColumn("text", expr(f"if({where}, {text}, text)"))
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", when(expr(where), length).otherwise(col("n_chars"))
    )


def stored_order() -> Column:
    """Return a sort key for the write order of one stored table, which reads do not preserve."""
    file = input_file_name()
    return struct(
        F.length(file).alias("digits"),
        file.alias("file"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("row"),
    )


def bind_once(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once. Spark may recompute columns inlined into lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_offsets(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over preceding rows with the same ``keys``.

    Rows are range-partitioned into evenly sized blocks, regardless of group size. Each block adds
    its own running sum to the total of the preceding blocks. Keys must not be null, and the order
    must have no ties. ``rows`` is read twice, so materialize it if it is expensive to compute.
    """
    partitioned = rows.repartitionByRange(
        get_parallelism(rows.sparkSession), *keys, *order
    )
    blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))
    block_keys = [*keys, "_block"]

    def sum_preceding(
        value: str, group_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*group_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(expr(value)).over(window) - expr(value)

    totals = blocks.groupBy(*block_keys).agg(expr(f"sum({amount}) AS _total"))
    block_offsets = totals.select(
        *block_keys, sum_preceding("_total", keys, ["_block"]).alias("_carried")
    )
    offset = col("_carried") + sum_preceding(amount, block_keys, order)
    return (
        blocks.join(block_offsets, block_keys)
        .withColumn(output_col, offset)
        .drop("_block", "_carried")
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of edges (``a``, ``b``) with ``component_id``, its min reachable node."""
    members = connected_components(links)
    labels = materialize(
        members.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return salted_join(members, labels, ["component"]).select("node", "component_id")
