"""Toxicity scoring on deobfuscated text.

Texts are normalized by ``deobfuscation`` for both training and inference. The labels identify
*markers*: words and word prefixes that indicate toxicity. A logistic regression then scores each
text from its marker count, length and marker density. A score depends only on the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, log, xxhash64

from milepost.llm.arrays import find_runs, slice_batches
from milepost.llm.characters import IS_LETTER, CharacterBatch, unique_indices_per_row
from milepost.llm.corpus import materialize, select_texts
from milepost.llm.deobfuscation import (
    DECODE_BATCH_BYTES,
    SpellingModel,
    fit_spelling,
    restore,
    deobfuscate_texts,
)
from milepost.operators.grouping import summarize

# Prefix lengths used as stems to group the inflected forms of a word.
STEM_LETTERS = (3, 5, 7)
# Prior probability that a term is a marker, and the assumed toxic rate of texts containing one.
MARKER_PRIOR = 1e-3
MARKER_SHARE = 0.9
RIDGE = 0.01
NEWTON_STEPS = 50


@dataclass(frozen=True)
class Lexicon:
    """Terms, their marker log odds, and the log-likelihood ratio per clean or toxic text."""

    terms: pd.Index
    log_odds: np.ndarray
    evidence: np.ndarray

    def features(
        self, texts: CharacterBatch, train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one feature row per text. Pass ``train_labels`` for leave-one-out features."""
        rows, forms = _extract_terms(texts)
        log_odds = np.full(len(rows), -np.inf)
        for word_idx, terms in forms:
            log_odds[word_idx] = np.maximum(
                log_odds[word_idx], self.log_odds[self.terms.get_indexer(terms)]
            )
        if train_labels is not None:
            log_odds -= self.evidence[train_labels[rows]]
        known_idx = np.flatnonzero(log_odds > -np.inf)
        num_texts = len(texts.bounds) - 1
        marker_counts = np.bincount(
            rows[known_idx], _sigmoid(log_odds[known_idx]), num_texts
        )
        word_counts = np.bincount(rows, minlength=num_texts)
        density = np.log1p(100 * marker_counts / (word_counts + 100))
        return np.column_stack(
            [
                np.ones(num_texts),
                np.log1p(marker_counts),
                np.log1p(word_counts / 100),
                density,
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Its size is bounded by the parameters of ``fit_toxicity_model``."""

    spelling: SpellingModel
    lexicon: Lexicon
    coefficients: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        deobfuscated = restore(CharacterBatch.of(texts), self.spelling)
        return _sigmoid(self.lexicon.features(deobfuscated) @ self.coefficients)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 12_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Fit a spelling model on all ``docs`` and a classifier on ``labels`` (``doc_id``, ``toxic``).

    The classifier is fitted on at most ``max_labels`` labelled documents, sampled by a hash of the
    id, and keeps the top ``max_terms`` markers. Labels other than 0 and 1 are ignored, and
    conflicting labels resolve to 1. Without any labels, every score is 0.5.
    """
    spelling = fit_spelling(docs)
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    train_labels = summarize(valid_labels, ["doc_id"], toxic="int(max(toxic))")
    train_labels = broadcast(
        materialize(train_labels.orderBy(xxhash64("doc_id")).limit(max_labels))
    )
    labelled_docs = docs.select("doc_id", "text").join(
        train_labels, "doc_id", "left_semi"
    )
    examples = deobfuscate_texts(labelled_docs, spelling).join(train_labels, "doc_id")
    examples = materialize(examples.select("text", "toxic").distinct())
    lexicon = _fit_lexicon(examples, max_terms)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features = lexicon.features(
                CharacterBatch.of(batch["text"]), batch["toxic"].to_numpy()
            )
            yield pa.record_batch({"features": list(features), "toxic": batch["toxic"]})

    rows = examples.mapInArrow(
        extract_features, "features array<double>, toxic int"
    ).collect()
    train_data = np.array(sorted([*row.features, row.toxic] for row in rows)).reshape(
        -1, 5
    )
    return ToxicityModel(
        spelling, lexicon, _fit_logistic(train_data[:, :-1], train_data[:, -1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with its ``score``. Null or empty text counts as having no words."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, DECODE_BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    return select_texts(docs).mapInArrow(score_batches, "doc_id bigint, score double")


def _extract_terms(
    texts: CharacterBatch,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each word's row, and (word indices, hashes) for whole words and each stem length."""
    starts, ends = find_runs(IS_LETTER[texts.lower])
    forms = [(np.arange(len(starts)), texts.hashes(starts, ends))]
    for stem_length in STEM_LETTERS:
        word_idx = np.flatnonzero(ends - starts > stem_length)
        forms.append(
            (
                word_idx,
                texts.hashes(starts[word_idx], starts[word_idx] + stem_length, seed=1),
            )
        )
    return texts.rows(starts), forms


def _fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Select terms by the log odds that their toxic rate is ``MARKER_SHARE``, not the base rate."""

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, forms = _extract_terms(CharacterBatch.of(batch["text"]))
            word_idx, terms = map(np.concatenate, zip(*forms))
            unique_idx = unique_indices_per_row(terms, rows[word_idx])
            toxic = batch["toxic"].take(rows[word_idx[unique_idx]])
            yield pa.record_batch({"term": terms[unique_idx], "toxic": toxic})

    term_labels = examples.mapInArrow(explode_terms, "term bigint, toxic int")
    counts = materialize(
        summarize(term_labels, ["term"], clean="sum(1 - toxic)", toxic="sum(toxic)")
    )
    base_rate = (
        counts.selectExpr("(sum(toxic) + 1) / (sum(toxic + clean) + 2)").first()[0]
        or 0.5
    )
    marker_rate = max(MARKER_SHARE, (1 + base_rate) / 2)
    clean_llr, toxic_llr = np.log(
        [(1 - marker_rate) / (1 - base_rate), marker_rate / base_rate]
    ).tolist()
    log_odds = (
        col("clean") * clean_llr + col("toxic") * toxic_llr + log(lit(MARKER_PRIOR))
    )
    markers = counts.where("toxic > 1").select("term", log_odds.alias("log_odds"))
    markers = markers.orderBy(desc("log_odds"), "term").limit(max_terms).toArrow()
    return Lexicon(
        pd.Index(markers["term"].to_numpy()),
        np.append(markers["log_odds"].to_numpy(), -np.inf),
        np.array([clean_llr, toxic_llr]),
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    coefficients = np.zeros(features.shape[1])
    ridge = RIDGE * np.eye(features.shape[1])
    for _ in range(NEWTON_STEPS):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (scores - labels) + ridge @ coefficients
        hessian = (features.T * scores * (1 - scores)) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
