"""Shuffle large numbers of small records by batching them into a few large rows.

One row per text window would shuffle many times the size of the corpus. Instead, each task sends
each shard one compressed payload (the ``parcel`` column), at about six bytes per record.

With a very large shard count, a task would have only a record or two per shard. In that case,
payloads are first routed to blocks of adjacent shards and repartitioned from there, which keeps
them large at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from milepost.llm.arrays import is_group_start, slice_batches

PARTITION_ITEMS = 1 << 19
# Maximum number of payloads that PARTITION_ITEMS records are split into in one shuffle stage.
FAN_OUT = 1 << 13
PAYLOAD_SCHEMA = "address int, parcel binary"

Columns = tuple[np.ndarray, ...]


class ShardExchange:
    """Shuffles records of type ``record_dtype`` across ``num_shards`` shards."""

    def __init__(self, record_dtype: np.dtype, num_shards: int):
        self._layout = record_dtype
        self._in_transit = np.dtype([("shard", "<u4"), *record_dtype.descr])
        num_stages = next(n for n in count(1) if FAN_OUT**n >= num_shards)
        fan_out = math.ceil(num_shards ** (1 / num_stages))
        self._block_sizes = [
            fan_out**remaining_stages
            for remaining_stages in reversed(range(num_stages))
        ]

    def pack(self, shard_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Serialize the records in ``columns`` to ``PAYLOAD_SCHEMA`` rows, routed by shard id."""
        return self._to_blocks(self._block_sizes[0], shard_ids, *columns)

    def deliver(self, payloads: DataFrame) -> GroupedData:
        """Shuffle the payloads and return them grouped by shard.

        Each block is spread across tasks by salting with the upstream partition id, which is stable
        across task retries.
        """
        for block_size, next_block_size in pairwise(self._block_sizes):
            salted = payloads.selectExpr(
                "*", f"spark_partition_id() % {block_size} AS lane"
            )
            shuffled = salted.repartition("address", "lane").sortWithinPartitions(
                "address"
            )
            payloads = shuffled.mapInArrow(
                partial(self._forward, next_block_size), PAYLOAD_SCHEMA
            )
        return payloads.groupBy("address")

    def unpack(self, payloads: pa.Table) -> Columns:
        """Deserialize delivered ``payloads`` into one array per column."""
        return _deserialize_payloads(payloads, self._layout)

    def _to_blocks(
        self, size: int, shard_ids: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        if size == 1:
            return _serialize_payloads(shard_ids, self._layout, *columns)
        return _serialize_payloads(
            shard_ids // size, self._in_transit, shard_ids, *columns
        )

    def _forward(
        self, size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        deserialized = (
            _deserialize_payloads(batch, self._in_transit)
            for batch in slice_batches(batches, column="parcel")
        )
        return (self._to_blocks(size, *records) for records in partitions(deserialized))


def partitions(parts: Iterable[Columns]) -> Iterator[Columns]:
    """Concatenate small column batches into batches of about ``PARTITION_ITEMS`` rows."""
    buffer, num_rows = [], 0
    for part in parts:
        buffer.append(part)
        num_rows += len(part[0])
        if num_rows >= PARTITION_ITEMS:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, num_rows = [], 0
    if num_rows:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _serialize_payloads(
    address: np.ndarray, record_dtype: np.dtype, *columns: np.ndarray
) -> pa.RecordBatch:
    """Build one payload per address, transposing records into byte planes to compress better."""
    address = address.astype(np.min_scalar_type(address.max(initial=0)))
    order = np.argsort(address, kind="stable")
    address = address[order]
    records = np.empty(len(order), record_dtype)
    for name, column in zip(record_dtype.names, columns, strict=True):
        records[name] = column[order]
    record_bytes = records.view(np.uint8).reshape(-1, record_dtype.itemsize)
    group_starts = np.flatnonzero(is_group_start(address))
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(record_bytes[start:end].T.copy())
        for start, end in pairwise([*group_starts, len(record_bytes)])
    ]
    return pa.record_batch(
        {
            "address": address[group_starts].astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_payloads(
    payloads: pa.Table | pa.RecordBatch, record_dtype: np.dtype
) -> Columns:
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = (
        np.frombuffer(decompress(payload), np.uint8)
        for payload in payloads["parcel"].to_pylist()
    )
    record_bytes = np.concatenate(
        [buffer.reshape(record_dtype.itemsize, -1).T.ravel() for buffer in buffers]
    )
    return tuple(
        record_bytes.view(record_dtype)[name].copy() for name in record_dtype.names
    )
