"""Find items, such as windows, that occur more than once across a corpus.

Items are shuffled to shards as packed payloads (see ``parcels``). The shard count scales with the
corpus size, so each shard holds about ``SHARD_ITEMS`` items.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from milepost.llm.arrays import (
    ranges_to_mask,
    is_group_end,
    is_group_start,
    to_list_array,
    mix64,
    slice_batches,
)
from milepost.llm.parcels import PAYLOAD_SCHEMA, Columns, ShardExchange, partitions
from milepost.runtime import get_parallelism

SHARD_ITEMS = 1 << 20

_POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("place", "<i4")])
_ITEM_DTYPE = np.dtype([("code", "<u4"), ("count", "u1"), *_POSITION_DTYPE.descr])


def estimate_shard_count(texts: DataFrame, bytes_per_item: float) -> int:
    """Estimate the shards needed to load the cluster evenly and keep each near ``SHARD_ITEMS``."""
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    return max(
        2 * get_parallelism(texts.sparkSession),
        math.ceil(total_bytes / bytes_per_item / SHARD_ITEMS),
    )


def code_totals(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each item, the total count of all items with the same code."""
    group_ids = np.unique(codes, return_inverse=True)[1]
    return np.bincount(group_ids, counts)[group_ids]


def find_duplicate_candidates(
    texts: DataFrame,
    extract_items: Callable[[pa.Array], Columns],
    num_shards: int,
    estimate_totals: Callable[[np.ndarray, np.ndarray], np.ndarray] = code_totals,
) -> DataFrame:
    """Return the position ``ranges`` of possible duplicates per ``doc_id``, with no false negatives.

    ``extract_items`` returns the hash, row index and position of each item in an array of texts.
    The hash determines a shard and a 32-bit code within it. ``estimate_totals`` maps a shard's
    codes and counts to totals; it may overestimate but must never underestimate.

    Each partition pre-aggregates its items before the shuffle, and only one item per hash carries
    the count to that hash's shard. The rest are known duplicates and are distributed round-robin
    with a count of 0, so a hot item does not cause skew.
    """
    exchange = ShardExchange(_ITEM_DTYPE, num_shards)

    def iter_items(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            hashes, row_indices, positions = extract_items(batch["text"])
            yield hashes, batch["doc_id"].to_numpy()[row_indices], positions

    def pack_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, doc_ids, positions in partitions(iter_items(batches)):
            order = np.argsort(hashes)
            is_first = is_group_start(hashes[order])
            counts = np.empty(len(order), np.uint8)
            counts[order] = is_first * (2 - is_group_end(is_first))
            shard_ids = (
                np.where(counts, hashes >> 32, np.arange(len(order), dtype=np.uint64))
                % num_shards
            )
            yield exchange.pack(shard_ids, hashes, counts, doc_ids, positions)

    def select_candidates(payloads: pa.Table) -> pa.Table:
        codes, counts, doc_ids, positions = exchange.unpack(payloads)
        is_candidate = (counts == 0) | (estimate_totals(codes, counts) > 1)
        return route_to_documents(
            doc_ids[is_candidate], positions[is_candidate], num_shards
        )

    # A duplicate's shard depends on row order, so sort to keep task retries deterministic.
    sorted_texts = texts.select("doc_id", "text").sortWithinPartitions("doc_id")
    item_payloads = sorted_texts.mapInArrow(pack_items, PAYLOAD_SCHEMA)
    return group_ranges_by_document(
        exchange.deliver(item_payloads).applyInArrow(select_candidates, PAYLOAD_SCHEMA),
        num_shards,
    )


def route_to_documents(
    doc_ids: np.ndarray, positions: np.ndarray, num_shards: int
) -> pa.Table:
    """Pack positions into payloads sharded by ``doc_id``, for ``group_ranges_by_document``."""
    return pa.table(
        ShardExchange(_POSITION_DTYPE, num_shards).pack(
            mix64(doc_ids) % num_shards, doc_ids, positions
        )
    )


def group_ranges_by_document(payloads: DataFrame, num_shards: int) -> DataFrame:
    """Merge each document's ``n_places`` positions into ``ranges``.

    Ranges are stored as a flat array of alternating starts and exclusive ends.
    """
    exchange = ShardExchange(_POSITION_DTYPE, num_shards)

    def merge_positions(shard: pa.Table) -> pa.Table:
        doc_ids, positions = exchange.unpack(shard)
        doc_ids, doc_indices, counts = np.unique(
            doc_ids, return_inverse=True, return_counts=True
        )
        keys = np.sort(doc_indices << 32 | positions)
        is_range_start = is_group_start(keys - np.arange(len(keys)))
        endpoints = np.column_stack(
            [keys[is_range_start], keys[is_group_end(is_range_start)] + 1]
        ).ravel()
        offsets = np.searchsorted(endpoints >> 32, np.arange(len(doc_ids) + 1))
        ranges = to_list_array(offsets, endpoints.astype(np.int32))
        return pa.table({"doc_id": doc_ids, "n_places": counts, "ranges": ranges})

    schema = "doc_id bigint, n_places bigint, ranges array<int>"
    return exchange.deliver(payloads).applyInArrow(merge_positions, schema)


def in_ranges(ranges: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of batch positions within their text's ``ranges``. Texts start at ``offsets``."""
    counts = ranges.value_lengths().fill_null(0).to_numpy()
    endpoints = ranges.flatten().to_numpy() + np.repeat(offsets[:-1], counts)
    return ranges_to_mask(endpoints[::2], endpoints[1::2], offsets[-1])
