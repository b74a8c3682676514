"""Tests for Viterbi decoding against exhaustive search and for toxicity scoring on held-out data.

All abusive text is synthetic.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import deobfuscation, plans
from milepost.llm.characters import CharacterBatch
from milepost.llm.deobfuscation import (
    SYMBOL_BITS,
    fit_spelling,
    restore,
    deobfuscate_texts,
    viterbi,
)
from milepost.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    stored,
)
from tests.support import make_df

SYMBOLS = 1 << SYMBOL_BITS
INSULTS = ["nitwit", "blockhead", "buffoon", "simpleton"]
OBFUSCATIONS = {
    "n1tw1t": "nitwit",
    "n!tw!t!!": "nitwit!!",
    "b10ckh3@d": "blockhead",
    "B U F F O O N": "BUFFOON",
    "5.1.m.p.l.3.7.0.n": "simpleton",
    "buuuuffffooooon": "buffoon",
    "n111tw-- 1000 3.5": "nitw-- 1000 3.5",
    "n i t w i t b u f f o o n": "nitwit buffoon",
}


def make_labels_df(spark, labels):
    return make_df(spark, list(labels), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(5, 120)) for _ in range(600)]
    for n in range(0, 600, 6):
        texts[n] += " " + " ".join(rng.choices(INSULTS, k=2))
    labels_df = make_labels_df(
        spark, [(n, int(n % 6 == 0)) for n in range(600)] + [(None, 1), (1, None)]
    )
    return fit_toxicity_model(documents(spark, texts), labels_df)


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    plain_texts = [generate_text(random.Random(2), 3000), "", "😀 \x00 2024, 555-0100"]
    rows = collect_by_id(
        deobfuscate_texts(
            documents(spark, [*OBFUSCATIONS, *plain_texts]), model.spelling
        )
    )
    assert [row.text for _, row in sorted(rows.items())] == [
        *OBFUSCATIONS.values(),
        *plain_texts,
    ]


def test_viterbi_finds_minimum_cost_path_of_every_lattice(model):
    rng = np.random.default_rng(1)
    bounds = np.cumsum([0, *rng.integers(1, 7, 40)])
    symbols = rng.choice([0, 1, 2, 5, 9, 11, 12], (bounds[-1], 4))
    costs = np.where(
        rng.random(symbols.shape) < 0.6, 4 * rng.random(symbols.shape), np.inf
    )
    costs[:, 0] = 1
    best_paths = viterbi(
        symbols, costs, bounds[:-1], np.zeros(40, np.int64), model.spelling
    )

    def compute_path_cost(start, path):
        context, ngrams = 0, [0]
        for row, candidate in enumerate(path, start):
            if candidate != 1:
                ngrams.append(context * SYMBOLS + symbols[row, candidate])
                context = ngrams[-1] % SYMBOLS**4 if symbols[row, candidate] else 0
        channel_cost = costs[np.arange(len(path)) + start, path].sum()
        return channel_cost + model.spelling.costs(np.array(ngrams)).sum()

    for start, end in zip(bounds, bounds[1:]):
        paths = product(*(np.flatnonzero(row < np.inf) for row in costs[start:end]))
        assert compute_path_cost(start, best_paths[start:end]) == pytest.approx(
            min(compute_path_cost(start, p) for p in paths)
        )


def test_spelling_costs_match_reference_ngram_model(spark):
    rng = random.Random(4)
    words = [rng.choices(range(1, 27), k=rng.randrange(1, 9)) for _ in range(3000)]
    texts = ["".join(chr(ord("a") + symbol - 1) for symbol in word) for word in words]
    ngrams = []
    for word in words:
        ngram = 0
        for symbol in [*word, 0]:
            ngram = (ngram * SYMBOLS + symbol) % SYMBOLS**5
            ngrams.append(ngram)
    query_ngrams = [*ngrams, *(rng.randrange(1, SYMBOLS**5) for _ in range(1000))]
    expected_probs = [1 / SYMBOLS] * len(query_ngrams)
    for size in (SYMBOLS**order for order in (1, 2, 3, 5)):
        ngram_counts = Counter(ngram % size for ngram in ngrams)
        context_counts = Counter(ngram % size // SYMBOLS for ngram in ngrams)
        expected_probs = [
            (ngram_counts[ngram % size] + 4 * lower_order_prob)
            / (context_counts[ngram % size // SYMBOLS] + 4)
            for ngram, lower_order_prob in zip(query_ngrams, expected_probs)
        ]
    costs = fit_spelling(documents(spark, texts)).costs(np.array(query_ngrams))
    assert costs == pytest.approx(
        [-math.log(prob) for prob in expected_probs], abs=1e-5
    )


def test_chunked_decoding_matches_unchunked_across_chunk_boundaries(model, monkeypatch):
    filler = generate_text(random.Random(5), 200).replace(" ", "")
    texts = pa.array(
        " ".join(f"{filler[:n]}b10ckh3@d{filler[:200]}") for n in range(110, 140)
    )
    chunked_result = (
        restore(CharacterBatch.of(texts), model.spelling).texts().to_pylist()
    )
    monkeypatch.setattr(deobfuscation, "PART_LENGTH", 10_000)
    assert (
        chunked_result
        == restore(CharacterBatch.of(texts), model.spelling).texts().to_pylist()
    )
    assert all("blockhead" in text for text in chunked_result)


def test_long_ambiguous_span_is_fully_decoded(model):
    text = "x " * 100_000 + "ba " + "o" * 100_000 + " n1tw1t"
    (restored,) = (
        restore(CharacterBatch.of(pa.array([text])), model.spelling).texts().to_pylist()
    )
    assert restored.endswith(" nitwit")


def test_obfuscated_abuse_scores_as_toxic(spark, model):
    filler = generate_text(random.Random(3), 60)
    toxic_texts = [
        f"{word}, {filler}, {word}" for word in OBFUSCATIONS if "--" not in word
    ]
    rows = collect_by_id(
        score_toxicity(
            documents(spark, [*toxic_texts, filler, *EDGE_CASE_TEXTS]), model
        )
    )
    scores = [row.score for _, row in sorted(rows.items())]
    assert min(scores[: len(toxic_texts)]) > 0.9
    assert 0 <= min(scores) <= max(scores[len(toxic_texts) :]) < 0.3


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(3, 0), (4, 0)], 0, 0.3)]
)
def test_insufficient_labels_give_baseline_scores(spark, labels, low, high):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scores = score_toxicity(
        docs, fit_toxicity_model(docs, make_labels_df(spark, labels))
    ).collect()
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        low <= row.score <= high for row in scores
    )


def test_held_out_precision_and_recall_on_sample(spark, sample_folder):
    rows = collect_by_id(plans.toxicity_scores(spark, sample_folder))
    outcomes = [
        (label["toxic"], rows[label["doc_id"]].predicted)
        for label in stored(sample_folder, "labels")
        if rows[label["doc_id"]].held_out
    ]
    tp, fn, fp = (outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) >= 0.7 and tp / (tp + fp) >= 0.9
