"""Restore words obfuscated by leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each character has up to four candidates, each with a
cost: keep it, delete it, or substitute one of two letters. The Viterbi algorithm finds the path
through this lattice that minimizes the combined cost of the channel model and a character-level
language model trained on the corpus.

The model uses four letters of context and never crosses a word boundary. All paths therefore
converge soon after an ambiguous character, and the ambiguous spans of many texts are decoded in one
batch. The model keeps every n-gram in the corpus; its size is bounded only by its alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from milepost.llm.arrays import (
    ranges_to_mask,
    distinct,
    is_group_start,
    ragged_indices,
    find_runs,
    slice_batches,
)
from milepost.llm.characters import IS_LETTER, CharacterBatch, aggregate_partial_counts
from milepost.llm.corpus import select_texts
from milepost.operators.grouping import summarize

# Leetspeak digits and symbols, mapped to the letters they commonly replace.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "€": "e",
    "!": "il",
    "|": "il",
}
SEPARATORS = " .-_*"

# Channel model costs: the negative log odds of each candidate.
SUBSTITUTION_COST = 1.0
LITERAL_BEFORE_LETTER_COST = 3.0
GAP_IS_NOTHING, GAP_IS_ITSELF = 0.3, 1.5
STRETCH_IS_NOTHING = 0.3
THIRD_LETTER_IS_ITSELF = 4.0
REPEATED_LETTER_COST = 6.0

ORDER = 5
SYMBOL_BITS = 5
SMOOTHING = 4.0
# Long ambiguous spans are decoded in chunks. Each overlaps its neighbours by a margin in which the
# paths converge, so a word that crosses a chunk boundary is restored like any other.
PART_LENGTH, MARGIN = 256, 48
DECODE_BATCH_BYTES = 1 << 20

_NUM_SYMBOLS = 1 << SYMBOL_BITS
_CONTEXT_BITS = SYMBOL_BITS * (ORDER - 1)
_ITSELF, _NOTHING = 0, 1


def _build_lookup_table(mapping: dict[str, int], dtype: type) -> np.ndarray:
    table = np.zeros(len(IS_LETTER), dtype)
    table[[*map(ord, mapping)]] = [*mapping.values()]
    return table


def _build_symbol_table() -> np.ndarray:
    """Map code points to symbols: 0 is a word boundary, 1-26 a-z; other letters share the rest."""
    table = IS_LETTER * (27 + np.arange(len(IS_LETTER)) % (_NUM_SYMBOLS - 27))
    table[ord("a") : ord("z") + 1] = range(1, 27)
    return table.astype(np.uint8)


_SYMBOL_TABLE = _build_symbol_table()
_IS_SEPARATOR = _build_lookup_table(dict.fromkeys(SEPARATORS, 1), bool)
_SUBSTITUTION_TABLES = [
    _build_lookup_table(
        {
            char: ord(subs[n])
            for char, subs in CHAR_SUBSTITUTIONS.items()
            if n < len(subs)
        },
        np.uint8,
    )
    for n in range(2)
]


class SpellingModel:
    """A within-word character 5-gram model, smoothed with trigram, bigram and unigram estimates.

    ``times`` holds the occurrence count of each of the ``ngrams``. The model uses 128 bytes per
    observed four-letter context, and the alphabet allows fewer than 2^20 contexts.
    """

    def __init__(self, ngrams: np.ndarray, times: np.ndarray):
        contexts = distinct(ngrams >> SYMBOL_BITS)
        counts = np.zeros((len(contexts), _NUM_SYMBOLS), np.float32)
        counts[
            np.searchsorted(contexts, ngrams >> SYMBOL_BITS), ngrams % _NUM_SYMBOLS
        ] = times
        backoff = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
        for context_length in range(3):
            backoff_counts = np.zeros((_NUM_SYMBOLS**context_length, _NUM_SYMBOLS))
            np.add.at(backoff_counts, contexts % len(backoff_counts), counts)
            backoff = _smooth_counts(
                backoff_counts, backoff[np.arange(len(backoff_counts)) % len(backoff)]
            )
        self._chances = np.concatenate(
            [backoff, _smooth_counts(counts, backoff[contexts % len(backoff)])]
        )
        self._rows = np.arange(1 << _CONTEXT_BITS, dtype=np.int32) % len(backoff)
        self._rows[contexts] = len(backoff) + np.arange(len(contexts))

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each n-gram's last symbol, or 0 between words."""
        probs = self._chances[self._rows[ngrams >> SYMBOL_BITS], ngrams % _NUM_SYMBOLS]
        return -np.log(probs, dtype=np.float64) * (ngrams > 0)


def _smooth_counts(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    probs = (counts + SMOOTHING * prior) / (
        counts.sum(axis=1, keepdims=True) + SMOOTHING
    )
    return probs.astype(np.float32, copy=False)


def fit_spelling(docs: DataFrame) -> SpellingModel:
    """Fit a model on the character n-grams of all documents. With no n-grams, it is uniform."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return aggregate_partial_counts(
            _encode_ngrams(CharacterBatch.of(batch["text"]))
            for batch in slice_batches(batches)
        )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_ngrams, "value bigint, count bigint")
    )
    ngrams = partial_counts.filter("value > 0").selectExpr(
        "int(value) AS gram", "count"
    )
    ngram_counts = summarize(ngrams, ["gram"], times="float(sum(count))").toArrow()
    return SpellingModel(
        ngram_counts["gram"].to_numpy(), ngram_counts["times"].to_numpy()
    )


def deobfuscate_texts(docs: DataFrame, model: SpellingModel) -> DataFrame:
    """Return each ``doc_id`` with its most likely deobfuscated ``text``. Null becomes empty."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, DECODE_BATCH_BYTES):
            restored = restore(CharacterBatch.of(batch["text"]), model)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": restored.texts()})

    return select_texts(docs).mapInArrow(decode, "doc_id bigint, text string")


def restore(observed: CharacterBatch, model: SpellingModel) -> CharacterBatch:
    """Return the most likely deobfuscated form of a batch of texts."""
    positions, costs = _build_lattice(observed.lower)
    substitutes = [table[observed.lower[positions]] for table in _SUBSTITUTION_TABLES]
    candidates = np.column_stack(
        [observed.lower[positions], observed.lower[positions], *substitutes]
    )

    rows, starts, is_core = _split_lattice(positions)
    contexts = _next_context(
        _encode_ngrams(observed)[positions[rows[starts]] - 1].astype(np.int64)
    )
    best_path = viterbi(
        _SYMBOL_TABLE[candidates[rows]], costs[rows], starts, contexts, model
    )[is_core]

    codes = observed.codes.copy()
    is_substituted = best_path > _NOTHING
    codes[positions[is_substituted]] = candidates[
        is_substituted, best_path[is_substituted]
    ]
    deleted = positions[best_path == _NOTHING]
    bounds = observed.bounds - np.searchsorted(deleted, observed.bounds)
    return CharacterBatch(np.delete(codes, deleted), bounds)


def viterbi(
    symbols: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    contexts: np.ndarray,
    model: SpellingModel,
) -> np.ndarray:
    """Return the best candidate index for each row of the lattices that begin at ``starts``.

    Each row holds the ``symbols`` and channel ``costs`` of its candidates; the second is deletion.
    All lattices advance in lockstep, and each keeps its lowest-cost path for every context.
    """
    is_start = np.zeros(len(costs) + 1, bool)
    is_start[starts] = is_start[-1] = True
    row = starts
    context = contexts
    path_cost = np.zeros(len(starts))
    active, history = np.arange(len(starts)), []
    while len(row):
        path, candidate = np.nonzero(costs[row] < np.inf)
        row = row[path]
        context = context[path]
        is_deletion = candidate == _NOTHING
        ngrams = context << SYMBOL_BITS | symbols[row, candidate]
        path_cost = (
            path_cost[path]
            + costs[row, candidate]
            + np.where(is_deletion, 0, model.costs(ngrams))
        )
        context = np.where(is_deletion, context, _next_context(ngrams))

        is_end = is_start[row + 1]
        best = _argmin_per_group(
            row << _CONTEXT_BITS | np.where(is_end, 0, context), path_cost
        )
        history.append((row[best], candidate[best], active[path[best]], is_end[best]))
        active = np.flatnonzero(~is_end[best])
        row = row[best[active]] + 1
        context = context[best[active]]
        path_cost = path_cost[best[active]]

    best_path = np.zeros(len(costs), np.int64)
    on_path = active
    for row, candidate, backpointers, is_end in reversed(history):
        on_path = np.concatenate([on_path, np.flatnonzero(is_end)])
        best_path[row[on_path]] = candidate[on_path]
        on_path = backpointers[on_path]
    return best_path


def _split_lattice(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the lattice into overlapping chunks; return rows, chunk starts and a non-margin mask."""
    bounds = np.append(
        np.flatnonzero(is_group_start(places - np.arange(len(places)))), len(places)
    )
    span, chunk_in_span = ragged_indices((np.diff(bounds) - 1) // PART_LENGTH + 1)
    core_starts = bounds[span] + chunk_in_span * PART_LENGTH
    starts = np.maximum(core_starts - MARGIN, bounds[span])
    chunk, offset = ragged_indices(
        np.minimum(core_starts + PART_LENGTH + MARGIN, bounds[span + 1]) - starts
    )
    rows = starts[chunk] + offset
    return (
        rows,
        np.flatnonzero(offset == 0),
        (rows - core_starts[chunk]) // PART_LENGTH == 0,
    )


def _argmin_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the minimum value in each group, taking the first on ties."""
    order = np.argsort(groups, kind="stable")
    is_start = is_group_start(groups[order])
    minima = np.minimum.reduceat(values[order], np.flatnonzero(is_start))
    min_indices = order[values[order] == minima[np.cumsum(is_start) - 1]]
    return min_indices[is_group_start(groups[min_indices])]


def _encode_ngrams(characters: CharacterBatch) -> np.ndarray:
    """Pack each symbol and up to four preceding letters of the same word into an integer."""
    symbols = _SYMBOL_TABLE[characters.lower]
    ngrams = symbols.astype(np.int32)
    for _ in range(ORDER - 1):
        ngrams[1:] = (ngrams[:-1] * (symbols[:-1] > 0)) << SYMBOL_BITS | symbols[1:]
    return ngrams


def _next_context(ngrams: np.ndarray) -> np.ndarray:
    return ngrams % (1 << _CONTEXT_BITS) * (ngrams % _NUM_SYMBOLS > 0)


def _build_lattice(lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where paths can differ and their candidate costs (inf if impossible)."""

    def lag(mask: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(mask, offset)

    def lead(mask: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(mask, -offset)

    is_letter = IS_LETTER[lower]
    is_leet = _SUBSTITUTION_TABLES[0][lower] > 0
    is_bang_or_pipe = (lower == ord("!")) | (lower == ord("|"))
    is_leet &= ~is_bang_or_pipe | lead(is_letter | is_leet & ~is_bang_or_pipe)
    is_word_char = is_letter | is_leet
    is_isolated = is_word_char & ~lag(is_word_char) & ~lead(is_word_char)
    is_gap = _IS_SEPARATOR[lower] & lag(is_isolated) & lead(is_isolated)
    is_gap &= lag(is_gap, 2) | lead(is_gap, 2)

    # Tokens with no letters, such as numbers, are not treated as obfuscated words.
    starts, ends = find_runs(is_word_char | is_gap)
    has_letter = np.logical_or.reduceat(is_letter, starts)
    in_word = (is_word_char | is_gap) & ~ranges_to_mask(
        starts[~has_letter], ends[~has_letter], len(lower)
    )
    is_repeat = is_word_char & (lower == lag(lower))
    is_ambiguous = in_word & (is_leet | is_gap | is_repeat)
    for _ in range(ORDER - 1):
        is_ambiguous |= lag(is_ambiguous & in_word)

    positions = np.flatnonzero(is_ambiguous)
    costs = np.full((len(positions), 4), np.inf, np.float32)
    costs[:, _ITSELF] = 0
    for mask, candidate, cost in (
        (is_leet, 2, SUBSTITUTION_COST),
        (is_leet & (_SUBSTITUTION_TABLES[1][lower] > 0), 3, SUBSTITUTION_COST),
        (is_leet & lead(is_letter | is_gap), _ITSELF, LITERAL_BEFORE_LETTER_COST),
        (is_gap, _NOTHING, GAP_IS_NOTHING),
        (is_gap, _ITSELF, GAP_IS_ITSELF),
        (is_repeat, _NOTHING, REPEATED_LETTER_COST),
        (is_repeat & (lag(is_repeat) | lead(is_repeat)), _NOTHING, STRETCH_IS_NOTHING),
        (is_repeat & lag(is_repeat) & is_letter, _ITSELF, THIRD_LETTER_IS_ITSELF),
    ):
        costs[mask[positions], candidate] = cost
    return positions, costs
