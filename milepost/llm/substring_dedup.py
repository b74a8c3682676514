"""Deduplicate passages of words, using a count-min sketch as a prefilter for exact grouping.

1. Each partition builds a sparse sketch of its window counts and splits it into shards. The sketch
   is a list of the 32-bit codes that determine each window's counters.
2. Each shard merges the partition sketches into ``depth`` rows of counters. The minimum of a
   window's counters is never below its true count, so there are no false negatives. The sketch
   width scales with the corpus and it is never collected or broadcast, so it does not saturate.
3. A second pass groups only the candidate windows by a 128-bit fingerprint of their words and
   finds the first occurrence in each group. All later occurrences are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from milepost.llm.arrays import (
    WordBatch,
    ranges_to_mask,
    hash_windows,
    is_group_end,
    is_group_start,
    mix64,
    ragged_indices,
    slice_batches,
    to_span_lists,
)
from milepost.llm.corpus import join_attributes, materialize, select_texts
from milepost.llm.parcels import PAYLOAD_SCHEMA, Columns, ShardExchange, partitions
from milepost.llm.repeats import (
    in_ranges,
    group_ranges_by_document,
    find_duplicate_candidates,
    estimate_shard_count,
    route_to_documents,
)

BYTES_PER_WORD = 6

_WINDOW_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8"), ("place", "<i4")]
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, depth: int = 3, counters_per_window: float = 4
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position. Windows are compared on the
    original input and never span documents, so nothing is removed from null, empty or short texts.
    The sketch's ``depth`` and width affect only how many candidates the second pass must group.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word indices with
    exclusive ends, and the ``text`` without those words and their trailing whitespace.
    """
    texts = select_texts(docs)
    num_shards = estimate_shard_count(texts, BYTES_PER_WORD)
    estimate_totals = partial(
        count_min_estimates, depth=depth, counters_per_code=counters_per_window
    )
    candidate_ranges = find_duplicate_candidates(
        texts, partial(_hash_word_windows, width=window), num_shards, estimate_totals
    )
    candidates = materialize(
        candidate_ranges.selectExpr("doc_id", "ranges AS suspects")
    )
    first_occurrences = materialize(
        _find_first_occurrences(
            join_attributes(texts, candidates, "inner"), window, num_shards
        )
    )
    return join_attributes(
        join_attributes(texts, candidates), first_occurrences
    ).mapInArrow(
        partial(_remove_duplicate_spans, width=window),
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "spans array<struct<start: bigint, end: bigint>>, text string",
    )


def count_min_estimates(
    codes: np.ndarray, counts: np.ndarray, depth: int, counters_per_code: float
) -> np.ndarray:
    """Merge a shard's sparse sketches and estimate the total count of each code."""
    width = int(counters_per_code * len(codes)) + 1
    codes = codes.astype(np.int64)
    counts = counts.astype(np.uint32)
    estimates = np.full(len(codes), np.iinfo(np.uint32).max, np.uint32)
    for row in range(depth):
        cells = (mix64(codes + (row << 32)) % width).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, cells, counts)
        np.minimum(estimates, counters[cells], out=estimates)
    return estimates


def _hash_word_windows(texts: pa.Array, width: int) -> Columns:
    words = WordBatch(texts)
    row_indices, positions = ragged_indices(np.maximum(words.counts - width + 1, 0))
    return (
        hash_windows(words.hashes(), width)[words.bounds[row_indices] + positions],
        row_indices,
        positions,
    )


def _find_first_occurrences(
    candidate_docs: DataFrame, width: int, num_shards: int
) -> DataFrame:
    """Return the ranges of candidate windows that are first occurrences, as ``firsts``.

    Each partition deduplicates its windows before the shuffle.
    """
    exchange = ShardExchange(_WINDOW_DTYPE, num_shards)

    def compute_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = WordBatch(batch["text"])
            starts = np.flatnonzero(in_ranges(batch["suspects"], words.bounds))
            row_indices = np.searchsorted(words.bounds, starts, "right") - 1
            hash_high, hash_low = (
                hash_windows(words.hashes(seed), width)[starts] for seed in (1, 2)
            )
            yield hash_high, hash_low, batch["doc_id"].to_numpy()[
                row_indices
            ], starts - words.bounds[row_indices]

    def deduplicate_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in partitions(compute_fingerprints(batches)):
            first_occurrences = _keep_earliest(*windows)
            yield exchange.pack(first_occurrences[0] % num_shards, *first_occurrences)

    def deduplicate_shard(payloads: pa.Table) -> pa.Table:
        _, _, doc_ids, positions = _keep_earliest(*exchange.unpack(payloads))
        return route_to_documents(doc_ids, positions, num_shards)

    window_payloads = candidate_docs.mapInArrow(deduplicate_and_pack, PAYLOAD_SCHEMA)
    first_occurrences = exchange.deliver(window_payloads).applyInArrow(
        deduplicate_shard, PAYLOAD_SCHEMA
    )
    return group_ranges_by_document(first_occurrences, num_shards).selectExpr(
        "doc_id", "ranges AS firsts"
    )


def _keep_earliest(
    hash_high: np.ndarray,
    hash_low: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
) -> Columns:
    order = np.lexsort((positions, doc_ids, hash_low, hash_high))
    first_indices = np.sort(order[is_group_start(hash_high[order], hash_low[order])])
    return (
        hash_high[first_indices],
        hash_low[first_indices],
        doc_ids[first_indices],
        positions[first_indices],
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = WordBatch(batch["text"])
        is_candidate, is_first = (
            in_ranges(batch[column], words.bounds) for column in ("suspects", "firsts")
        )
        duplicate_starts = np.flatnonzero(is_candidate & ~is_first)
        removed_indices = np.flatnonzero(
            ranges_to_mask(
                duplicate_starts, duplicate_starts + width, len(is_candidate)
            )
        )
        row_indices = np.searchsorted(words.bounds, removed_indices, "right") - 1
        is_span_start = is_group_start(
            removed_indices - np.arange(len(removed_indices)), row_indices
        )
        starts = removed_indices[is_span_start]
        ends = removed_indices[is_group_end(is_span_start)] + 1

        num_bytes = len(words.bytes.values)
        next_word_starts = np.append(words.starts, num_bytes)[ends]
        byte_ends = np.minimum(
            next_word_starts, words.bytes.bounds[row_indices[is_span_start] + 1]
        )
        deduplicated = words.bytes.without(
            ranges_to_mask(words.starts[starts], byte_ends, num_bytes)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(row_indices, minlength=len(batch)),
                "spans": to_span_lists(starts, ends, words.bounds),
                "text": deduplicated.view(pa.string()),
            }
        )
