"""Tests for the quality rules against a pure-Python reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from milepost.llm import plans
from milepost.llm.quality_rules import (
    QualityThresholds,
    filter_quality,
    evaluate_quality,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    generate_repetitive_texts,
    stored,
    make_documents_df,
    split_words,
)
from tests.support import get_physical_plan


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def compute_expected_verdicts(docs, thresholds=QualityThresholds()):
    def normalize_lines(doc):
        lines = (doc["text"] or "").lower().split("\n")
        return [
            tuple(split_words(re.sub("[0-9]+", "0", line)))
            for line in lines
            if split_words(line)
        ]

    texts_by_line = defaultdict(set)
    texts_by_source = defaultdict(set)
    for doc in docs:
        for line in normalize_lines(doc):
            texts_by_line[doc["source"], line].add(doc["text"])
            texts_by_source[doc["source"]].add(doc["text"])
    for doc in docs:
        limit = max(
            thresholds.max_line_documents,
            thresholds.max_line_share * len(texts_by_source[doc["source"]]),
        )
        retained_lines = [
            line
            for line in normalize_lines(doc)
            if len(texts_by_line[doc["source"], line]) <= limit
        ]
        retained_words = sum(map(len, retained_lines))
        metrics = compute_expected_metrics(doc["text"])
        has_enough_words = retained_words >= max(
            thresholds.min_words_left, thresholds.min_share_left * metrics[0]
        )
        yield doc["doc_id"], *metrics, has_enough_words and not metrics[
            -1
        ], retained_words


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = generate_repetitive_texts(1) | {
        9001: generate_text(rng, 80_000, 60),
        9002: "a\x01 b\na\x01 b <|>\r",
    }
    rows = collect_by_id(evaluate_quality(documents(spark, texts)))
    assert {doc_id: tuple(row)[1:7] for doc_id, row in rows.items()} == {
        doc_id: compute_expected_metrics(text) for doc_id, text in texts.items()
    }


def test_removes_boilerplate_per_source_and_drops_documents_left_too_short(
    spark, any_group_size
):
    rng = random.Random(2)
    bodies = [generate_text(rng, 60) for _ in range(20)]
    banner = generate_text(rng, 70)
    rows = [
        (n, f"Page {n}  of 9\n{bodies[n]}\n\n{banner}", "en", "shop", 0)
        for n in range(8)
    ]
    rows += [(8, f"PAGE 10 OF 12\n{banner}\njust these words", "en", "shop", 0)]
    rows += [(9, f"{bodies[9]}\n{banner}", "en", None, 0)]
    rows += [(n, bodies[10], "en", "shop", 0) for n in range(10, 30)]
    rows = [(*row[:4], len(row[1])) for row in rows]
    retained_rows = collect_by_id(filter_quality(make_documents_df(spark, rows)))
    assert {doc_id: row.text for doc_id, row in retained_rows.items()} == {
        **{n: f"{bodies[n]}\n" for n in range(8)},
        **{row[0]: row[1] for row in rows[9:]},
    }
    assert all(row.n_chars == len(row.text) for row in retained_rows.values())


def test_removes_rare_footer_but_keeps_near_duplicates_in_large_source(spark):
    rng = random.Random(3)
    footer = generate_text(rng, 55)
    quote = generate_text(rng, 9)
    article = "\n".join(generate_text(rng, 20) for _ in range(6))
    bodies = [generate_text(rng, 60) for _ in range(21)]
    clean_texts = [f"{generate_text(rng, 60)}\n{quote}" for _ in range(20)] * 2
    clean_texts += [f"{article}\n{generate_text(rng, 4)}" for _ in range(35)]
    clean_texts += [generate_text(rng, 50) for _ in range(4000)]
    texts = [
        *(f"{body}\n{footer}" for body in bodies),
        *clean_texts,
        f"just these words\n{footer}",
    ]
    retained_rows = collect_by_id(filter_quality(documents(spark, texts)))
    assert {doc_id: row.text for doc_id, row in retained_rows.items()} == dict(
        enumerate([*bodies, *clean_texts])
    )


def test_plan_matches_reference_on_sample_without_python_udfs(spark, sample_folder):
    result_df = plans.quality_rules(spark, sample_folder)
    actual = sorted(tuple(row)[:9] for row in result_df.collect())
    assert actual == sorted(compute_expected_verdicts(stored(sample_folder)))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
