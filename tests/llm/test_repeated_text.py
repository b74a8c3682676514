"""Tests for byte- and word-level deduplication against a brute-force sliding-window scan."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest

from milepost.llm import parcels, plans
from milepost.llm.substring_dedup import count_min_estimates, remove_repeated_passages
from milepost.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    generate_repetitive_texts,
    read_texts,
    split_words,
)


def brute_force(sequences, width):
    """Return the removed spans and retained items for each document ID."""
    seen, results = set(), {}
    for doc_id, items in sorted(sequences.items()):
        removed = [False] * len(items)
        for start in range(len(items) - width + 1):
            window = items[start : start + width]
            if window in seen:
                removed[start : start + width] = [True] * width
            seen.add(window)
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(items)), removed.__getitem__)
            if is_removed
        )
        retained = [item for item, is_removed in zip(items, removed) if not is_removed]
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], retained
    return results


def as_bytes(texts):
    return {doc_id: (text or "").encode() for doc_id, text in texts.items()}


def as_words(texts):
    return {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}


def check_bytes(spark, texts, depth):
    rows = collect_by_id(remove_repeated_bytes(documents(spark, texts), depth))
    actual = {
        doc_id: (list(map(tuple, row.spans)), list(row.kept))
        for doc_id, row in rows.items()
    }
    assert actual == brute_force(as_bytes(texts), depth)


def check_words(spark, texts, window, **sketch_options):
    rows = collect_by_id(
        remove_repeated_passages(documents(spark, texts), window, **sketch_options)
    )
    actual = {
        doc_id: (list(map(tuple, row.spans)), split_words(row.text))
        for doc_id, row in rows.items()
    }
    assert actual == brute_force(as_words(texts), window)


@pytest.mark.parametrize("depth", [1, 7, 30, 100])
def test_repeated_bytes_match_brute_force(spark, depth):
    check_bytes(spark, generate_repetitive_texts(depth), depth)


def test_splitting_skewed_suffix_groups_preserves_results(spark, split_groups):
    rng = random.Random(1)
    line = generate_text(rng, 16)
    texts = {
        n: f"{generate_text(rng, 9, 4)} {line} {generate_text(rng, 9, 4)}"
        for n in range(300)
    }
    check_bytes(spark, texts, 100)


@pytest.mark.parametrize("window", [1, 3, 20])
def test_repeated_passages_match_brute_force(spark, window):
    check_words(spark, generate_repetitive_texts(window), window)


def test_multi_stage_shuffle_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    check_words(spark, generate_repetitive_texts(5), 20)
    check_bytes(spark, generate_repetitive_texts(5), 100)


def test_shuffle_batches_stay_large_with_millions_of_shards():
    num_shards = 16_000_000
    shard_ids = np.random.default_rng(1).integers(
        num_shards, size=parcels.PARTITION_ITEMS
    )
    batches = parcels.ShardExchange(np.dtype([("code", "<u4")]), num_shards).pack(
        shard_ids, shard_ids
    )
    assert len(shard_ids) / len(batches) > 100


def test_saturated_sketch_preserves_results(spark):
    check_words(
        spark, generate_repetitive_texts(4), 20, depth=1, counters_per_window=0.05
    )


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    codes = np.random.default_rng(1).permutation(50_000).astype(np.uint32)
    codes = np.concatenate([codes, codes[:1000]])
    estimates = count_min_estimates(
        codes, np.ones(len(codes)), depth=3, counters_per_code=4
    )
    assert (estimates >= np.bincount(codes)[codes]).all()
    assert (estimates[1000:50_000] > 1).mean() < 0.02


def test_detects_duplicate_at_end_of_long_text(spark):
    long_text = generate_text(random.Random(2), 70_000)
    texts = {
        1: long_text,
        2: long_text[-400:],
        3: f"{long_text[:200_000]} new {long_text[-300:]}",
    }
    check_bytes(spark, texts, 100)
    check_words(spark, texts, 20)


def test_preserves_whitespace_of_retained_words(spark):
    rows = collect_by_id(
        remove_repeated_passages(documents(spark, ["a b c", " x\ty\na  b c\n\nz\n"]), 3)
    )
    assert (rows[0].text, rows[1].text) == ("a b c", " x\ty\nz\n")


def test_suffix_dedup_plan_matches_brute_force_on_sample(spark, sample_folder):
    texts = as_bytes(read_texts(sample_folder))
    expected = {
        (
            doc_id,
            len(texts[doc_id]),
            len(texts[doc_id]) - len(retained),
            len(spans),
            digest(bytes(retained)),
        )
        for doc_id, (spans, retained) in brute_force(texts, 100).items()
    }
    assert (
        set(map(tuple, plans.suffix_dedup(spark, sample_folder).collect())) == expected
    )


def test_substring_dedup_plan_matches_brute_force_on_sample(spark, sample_folder):
    texts = as_words(read_texts(sample_folder))
    expected = {
        (
            doc_id,
            len(texts[doc_id]),
            len(texts[doc_id]) - len(retained),
            digest(" ".join(retained).encode()),
        )
        for doc_id, (_, retained) in brute_force(texts, 20).items()
    }
    assert (
        set(map(tuple, plans.substring_dedup(spark, sample_folder).collect()))
        == expected
    )


def digest(data):
    return hashlib.sha256(data).hexdigest()
