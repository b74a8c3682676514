"""Many texts as one array of code points, and counts of what tasks find in them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from milepost.llm.arrays import counts_to_offsets, hash_spans, is_group_start

# Tables by code point. Characters beyond them count as the last, which is no letter.
_BMP_CHARS = [chr(code) for code in range(1 << 16)]
_LOWER = np.array([ord(character.lower()[0]) for character in _BMP_CHARS], np.uint16)
IS_LETTER = np.array([character.isalpha() for character in _BMP_CHARS])
IS_ALPHANUMERIC = np.array([character.isalnum() for character in _BMP_CHARS])

MAX_BUFFERED_VALUES = 1 << 20


class CharacterBatch:
    """The ``codes`` of texts that begin at the ``bounds``, each followed by a line break."""

    def __init__(self, codes: np.ndarray, bounds: np.ndarray):
        self.codes = codes
        self.bounds = bounds
        self.lower = _LOWER.take(codes, mode="clip")

    @classmethod
    def of(cls, texts: pa.Array) -> CharacterBatch:
        """The characters of texts that are not null."""
        listed = texts.to_pylist()
        codes = np.frombuffer("\n".join([*listed, ""]).encode("utf-32-le"), "<u4")
        return cls(
            codes, counts_to_offsets(np.fromiter(map(len, listed), np.int64) + 1)
        )

    def texts(self) -> pa.Array:
        """The texts again."""
        whole = self.codes.tobytes().decode("utf-32-le")
        each = [whole[start : end - 1] for start, end in pairwise(self.bounds)]
        return pa.array(each, pa.string())

    def rows(self, places: np.ndarray) -> np.ndarray:
        """The text that each of the ascending ``places`` lies in."""
        counts = np.diff(np.searchsorted(places, self.bounds))
        return np.repeat(np.arange(len(counts)), counts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """A signed hash of each span in lower case."""
        raw = self.lower.tobytes() + bytes(8)
        return hash_spans(raw, 2 * starts, 2 * ends, seed).view(np.int64)


def unique_indices_per_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The places of the hash ``values`` that are left when each row keeps one of every kind."""
    order = np.argsort(values + rows)
    return order[is_group_start((values + rows)[order])]


def aggregate_partial_counts(parts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Partial counts, ``value`` and ``count``, merged for as long as they fit in bounded memory."""
    held, size = [], 0
    for part in parts:
        held.append(np.unique(part, return_counts=True))
        size += len(held[-1][0])
        if size > 2 * MAX_BUFFERED_VALUES:
            held = [_merge_counts(held)]
            size = len(held[0][0])
            if size > MAX_BUFFERED_VALUES:
                yield pa.record_batch(list(held.pop()), ["value", "count"])
                size = 0
    if size:
        yield pa.record_batch(list(_merge_counts(held)), ["value", "count"])


def _merge_counts(
    held: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    values, counts = map(np.concatenate, zip(*held))
    order = np.argsort(values, kind="stable")
    firsts = np.flatnonzero(is_group_start(values[order]))
    return values[order[firsts]].astype(np.int64), np.add.reduceat(
        counts[order], firsts
    )
