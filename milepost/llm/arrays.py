"""Whole-batch views of texts and 64-bit hashing, for the steps that tasks take in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays of one slice to stay in the processor's cache.
SLICE_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that ``column`` has about ``size`` bytes in each part."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        cuts = np.flatnonzero(is_group_start(counts_to_offsets(lengths)[:-1] // size))
        for start, end in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, end - start)


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return new


def is_group_end(new: np.ndarray) -> np.ndarray:
    """Whether each row ends its group, given which rows begin one."""
    return np.roll(new, -1)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different ``values`` in ascending order."""
    values = np.sort(values)
    return values[is_group_start(values)]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where groups of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of groups of these sizes, its group and its place in the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, np.int32(1))
    np.add.at(steps, ends, np.int32(-1))
    return np.cumsum(steps, out=steps)[:-1] > 0


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """``values`` cut into one list for each pair of neighbouring ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Ascending spans of a whole batch as one list per text, counted from that text's start."""
    firsts = np.searchsorted(starts, bounds)
    origins = np.repeat(bounds[:-1], np.diff(firsts))
    spans = pa.StructArray.from_arrays(
        [starts - origins, ends - origins], ["start", "end"]
    )
    return to_list_array(firsts, spans)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one-to-one, with the constants of the SplitMix64 generator."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_number_view(raw: bytes, dtype: str) -> np.ndarray:
    """A view of the number that starts at each byte."""
    return np.ndarray(len(raw) - np.dtype(dtype).itemsize + 1, dtype, raw, strides=(1,))


def hash_spans(
    raw: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """A hash of all bytes of each span. ``raw`` must go on for seven bytes after the last."""
    limbs = sliding_number_view(raw, "<u8")
    lengths = ends - starts
    salts = mix64(np.arange(lengths.max(initial=0) // 8 + 1) + (seed + 1 << 32))
    hashes = mix64(limbs[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)] ^ salts[0])

    longer = np.flatnonzero(lengths > 8)
    span, limb = ragged_indices((lengths[longer] - 1) // 8)
    span, limb = longer[span], limb + 1
    at = starts[span] + 8 * limb
    values = limbs[at] & _LOW_BYTE_MASKS[np.minimum(ends[span] - at, 8)]
    np.add.at(hashes, span, mix64(values ^ salts[limb]))
    return mix64(hashes + lengths.astype(np.uint64) * _HASH_MULTIPLIER)


def hash_windows(hashes: np.ndarray, width: int, reach: int = 1) -> np.ndarray:
    """From hashes of the ``reach`` items at each place, hashes of the ``width`` items there."""
    while reach < width:
        step = min(reach, width - reach)
        hashes = mix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        reach += step
    return hashes


class ByteBatch:
    """The UTF-8 bytes of several texts, each followed by a line break."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        parts = texts.cast(pa.large_binary()).to_pylist()
        self.raw = b"\n".join([*parts, b"\n" * 8])
        self.lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.bounds = counts_to_offsets(self.lengths + 1)
        self.values = np.frombuffer(self.raw, np.uint8, self.bounds[-1])

    def without(self, removed: np.ndarray) -> pa.BinaryArray:
        """Each text without the bytes that the mask marks."""
        kept = ~removed
        kept[self.bounds[1:] - 1] = False
        parts = (
            self.values[a:b][kept[a:b]].tobytes() for a, b in pairwise(self.bounds)
        )
        return pa.array(parts, pa.binary())


class WordBatch:
    """The words of several texts, numbered through. Only ASCII white space separates words."""

    def __init__(self, texts: pa.Array):
        self.bytes = ByteBatch(texts)
        values = self.bytes.values
        self.starts, self.ends = find_runs(
            (values != 0x20) & ((values < 0x09) | (values > 0x0D))
        )
        self.bounds = np.searchsorted(self.starts, self.bytes.bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A hash of each word. Different seeds give independent hashes."""
        return hash_spans(self.bytes.raw, self.starts, self.ends, seed)
