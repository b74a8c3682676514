"""Deduplicate byte strings using a depth-limited radix sort of suffixes.

Suffixes are sorted most significant digit (MSD) first, on only their first ``depth`` bytes, called
the *window*. After each pass, a suffix in a singleton group is resolved as unique. The groups that
remain at the end are exactly the duplicate windows.

The leading digit is the window's *anchor* (its minimizer): the minimum hash over its substrings of
one third the window length. Like any digit, it depends only on the window. Unlike the leading
bytes, it is shared by dozens of adjacent suffixes, so they can be shuffled as one text *segment*.

1. A corpus-wide histogram of anchors resolves most suffixes before any text is shuffled.
2. The remaining segments are shuffled and deduplicated, keeping the earliest occurrence.
3. Tasks sort the suffixes within each anchor by their bytes, four bytes per pass.

Hashes are used only for partitioning. Two windows are equal only if all their bytes match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from milepost.llm.arrays import (
    ByteBatch,
    ranges_to_mask,
    hash_windows,
    is_group_end,
    is_group_start,
    mix64,
    sliding_number_view,
    ragged_indices,
    find_runs,
    slice_batches,
    to_span_lists,
)
from milepost.llm.corpus import join_attributes, materialize, select_texts
from milepost.llm.parcels import Columns
from milepost.llm.repeats import (
    in_ranges,
    find_duplicate_candidates,
    estimate_shard_count,
)
from milepost.operators.skew import find_hot_keys, split_by_keys
from milepost.runtime import get_parallelism

# Lower and upper bounds on the target number of segments per sort bucket.
BUCKET_SEGMENTS = (1_000, 20_000)
CHUNK_BYTES = 1 << 15
DIGIT_BYTES = 4


def remove_repeated_bytes(docs: DataFrame, depth: int = 100) -> DataFrame:
    """Remove every sequence of ``depth`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position, and may overlap. Windows are
    compared on the original input and never span documents, so nothing is removed from null, empty
    or short texts.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets with exclusive
    ends, and the remaining bytes as ``kept``, which is binary because a span may split a character.
    """
    texts = select_texts(docs)
    num_shards = estimate_shard_count(texts, bytes_per_item=depth / 10)
    candidate_ranges = find_duplicate_candidates(
        texts, partial(_extract_anchors, depth=depth), num_shards
    )
    unresolved = materialize(
        candidate_ranges.selectExpr("doc_id", "ranges AS unfinished")
    )
    segments = join_attributes(texts, unresolved, "inner").mapInArrow(
        partial(_extract_unresolved_segments, depth=depth),
        "anchor bigint, bytes binary, doc_id bigint, start bigint",
    )
    first_occurrences = materialize(
        _find_first_windows(materialize(_deduplicate_segments(segments)), depth)
    )
    return join_attributes(
        join_attributes(texts, unresolved), first_occurrences
    ).mapInArrow(
        partial(_remove_duplicate_spans, depth=depth),
        "doc_id bigint, n_bytes bigint, "
        "spans array<struct<start: bigint, end: bigint>>, kept binary",
    )


def _find_segments(data: ByteBatch, depth: int) -> Columns:
    """Return the anchor, start and window count of each run of windows sharing an anchor position."""
    ngram_size = math.ceil(depth / 3)
    limb_bytes = min(ngram_size, 8)
    text_starts = data.bounds[:-1]
    window_start_limits = text_starts + np.maximum(data.lengths - depth + 1, 0)
    is_window_start = ranges_to_mask(text_starts, window_start_limits, len(data.values))
    limbs = sliding_number_view(data.raw, "<u8")
    chunk_segments = []
    for chunk_start in range(0, len(is_window_start), CHUNK_BYTES):
        window_starts = np.flatnonzero(
            is_window_start[chunk_start : chunk_start + CHUNK_BYTES]
        )
        chunk = limbs[chunk_start : chunk_start + CHUNK_BYTES + depth] << 8 * (
            8 - limb_bytes
        )
        hashes = hash_windows(mix64(chunk), ngram_size, limb_bytes)
        min_positions = _sliding_argmin(hashes, depth - ngram_size + 1)[window_starts]
        run_starts = np.flatnonzero(is_group_start(min_positions))
        min_positions = min_positions[run_starts].astype(np.int64)
        counts = np.diff(run_starts, append=len(window_starts))
        chunk_segments.append(
            (
                min_positions + chunk_start,
                hashes[min_positions],
                window_starts[run_starts] + chunk_start,
                counts,
            )
        )

    anchor_positions, anchors, starts, counts = map(
        np.concatenate, zip(*chunk_segments)
    )
    run_starts = np.flatnonzero(is_group_start(anchor_positions))
    return (
        mix64(anchors[run_starts]),
        starts[run_starts],
        np.add.reduceat(counts, run_starts),
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing the upper 32 bits."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return keys.astype(np.uint32)


def _extract_anchors(texts: pa.Array, depth: int) -> Columns:
    data = ByteBatch(texts)
    anchors, starts, _ = _find_segments(data, depth)
    return anchors, *ragged_indices(np.diff(np.searchsorted(starts, data.bounds)))


def _select_unresolved_segments(
    data: ByteBatch, ranges: pa.ListArray, depth: int
) -> Columns:
    anchors, starts, counts = _find_segments(data, depth)
    is_unresolved = in_ranges(ranges, np.searchsorted(starts, data.bounds))
    return anchors[is_unresolved], starts[is_unresolved], counts[is_unresolved]


def _extract_unresolved_segments(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Extract the unresolved segments of each batch.

    Duplicates are dropped early because periodic text produces one segment per period.
    """
    for batch in slice_batches(batches):
        batch = batch.sort_by("doc_id")
        data = ByteBatch(batch["text"])
        anchors, starts, counts = _select_unresolved_segments(
            data, batch["unfinished"], depth
        )
        first_index_by_segment: dict[bytes, int] = {}
        for index, (start, end) in enumerate(zip(starts, starts + counts + depth - 1)):
            first_index_by_segment.setdefault(data.raw[start:end], index)
        first_indices = np.fromiter(first_index_by_segment.values(), np.int64)
        row_indices = np.searchsorted(data.bounds, starts[first_indices], "right") - 1
        yield pa.record_batch(
            {
                "anchor": anchors[first_indices].view(np.int64),
                "bytes": pa.array(list(first_index_by_segment), pa.binary()),
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts[first_indices] - data.bounds[row_indices],
            }
        )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_occurrences = segments.groupBy("anchor", "bytes").agg(
        expr("min((doc_id, start)) AS first")
    )
    return first_occurrences.select("anchor", "bytes", "first.*")


def _find_first_windows(segments: DataFrame, depth: int) -> DataFrame:
    """Return each document's ranges of unresolved windows that are first occurrences, as ``firsts``.

    A hot anchor that appears in many different contexts, such as in a boilerplate line, would skew
    its bucket. Its segments are exploded into single windows and partitioned by full-window hash.
    """
    num_segments = segments.count()
    segments_per_task = num_segments // (4 * get_parallelism(segments.sparkSession))
    bucket_size = int(np.clip(segments_per_task, *BUCKET_SEGMENTS))
    if (
        hot_anchors := find_hot_keys(segments, ["anchor"], 4 * bucket_size)
    ) is not None:
        hot_segments, segments = split_by_keys(segments, hot_anchors)
        windows = (
            hot_segments.selectExpr(
                "*", f"explode(sequence(0, length(bytes) - {depth})) AS at"
            )
            .selectExpr(
                f"substr(bytes, at + 1, {depth}) AS bytes",
                "doc_id",
                "start + at AS start",
            )
            .withColumn("anchor", xxhash64("bytes"))
        )
        segments = segments.unionByName(_deduplicate_segments(windows))

    def sort_bucket(bucket: pa.Table) -> pa.Table:
        return _sort_bucket(bucket, depth)

    ranges = (
        segments.withColumn(
            "bucket", pmod("anchor", lit(num_segments // bucket_size + 1))
        )
        .groupBy("bucket")
        .applyInArrow(sort_bucket, "doc_id bigint, start bigint, end bigint")
    )
    ranges_expr = "flatten(collect_list(array(int(start), int(end)))) AS firsts"
    return ranges.groupBy("doc_id").agg(expr(ranges_expr))


def _sort_bucket(bucket: pa.Table, depth: int) -> pa.Table:
    """Radix-sort a bucket's suffixes and return the ranges of the first occurrences."""
    bucket = bucket.sort_by(
        [(name, "ascending") for name in ("anchor", "doc_id", "start")]
    )
    data = ByteBatch(bucket["bytes"])
    segment_indices, offsets = ragged_indices(data.lengths - depth + 1)
    suffixes = data.bounds[segment_indices] + offsets
    digits = sliding_number_view(data.raw, ">u4")

    # Windows within a segment contain the anchor at different offsets, so they are all distinct.
    starts_group = is_group_start(bucket["anchor"].to_numpy())
    tied_indices = np.flatnonzero(
        ~(starts_group & is_group_end(starts_group))[segment_indices]
    )
    group_ids = np.cumsum(starts_group)[segment_indices[tied_indices]]
    for byte_offset in range(0, depth, DIGIT_BYTES):
        excess_bits = 8 * max(byte_offset + DIGIT_BYTES - depth, 0)
        keys = (
            group_ids << 32
            | digits[suffixes[tied_indices] + byte_offset] >> excess_bits
        )
        order = np.argsort(keys, kind="stable")
        starts_group = is_group_start(keys[order])
        is_tied = ~(starts_group & is_group_end(starts_group))
        tied_indices = tied_indices[order][is_tied]
        group_ids = np.cumsum(starts_group)[is_tied]

    first_indices = np.delete(
        np.arange(len(suffixes)), tied_indices[~is_group_start(group_ids)]
    )
    segment_indices, positions = (
        segment_indices[first_indices],
        bucket["start"].to_numpy()[segment_indices[first_indices]]
        + offsets[first_indices],
    )
    is_range_start = is_group_start(
        first_indices - np.arange(len(first_indices)), segment_indices
    )
    doc_ids = bucket["doc_id"].take(segment_indices[is_range_start])
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": positions[is_range_start],
            "end": positions[is_group_end(is_range_start)] + 1,
        }
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data = ByteBatch(batch["text"])
        num_bytes = len(data.values)
        _, starts, counts = _select_unresolved_segments(
            data, batch["unfinished"], depth
        )
        is_first = in_ranges(batch["firsts"], data.bounds)
        starts, ends = find_runs(
            ranges_to_mask(starts, starts + counts, num_bytes) & ~is_first
        )
        is_duplicate = ranges_to_mask(starts, ends + depth - 1, num_bytes)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": data.lengths,
                "spans": to_span_lists(*find_runs(is_duplicate), data.bounds),
                "kept": data.without(is_duplicate),
            }
        )
