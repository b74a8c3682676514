"""Tests for curriculum mixing against hand-computed targets and schedule integrals."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest

from milepost.llm import plans
from milepost.llm.mixing import assign_cyclic_schedules, apply_training_order, plan_mix
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    stored,
    make_documents_df,
    split_words,
)
from tests.support import make_df, settings


def make_schedules_df(spark, **weights):
    return make_df(spark, list(weights.items()), "source string, weights array<double>")


def make_sized_documents(spark, sizes):
    """Create one document for each (source, word count) pair."""
    rows = [(n, "w " * size, "en", source, 0) for n, (source, size) in enumerate(sizes)]
    return make_documents_df(spark, rows)


def test_assigns_cyclic_schedules_in_code_point_order_with_nulls_last(spark):
    docs = make_sized_documents(
        spark,
        [(source, 1) for source in ["é", None, "b", "Z", "", "a", "😀", "\uffff"]],
    )
    schedules = dict(assign_cyclic_schedules(docs, [[5], [2], [1]]).collect())
    order = ["", "Z", "a", "b", "é", "\uffff", "😀", None]
    assert [schedules[source][0] for source in order] == [5, 2, 1, 5, 2, 1, 5, 2]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, any_group_size):
    docs = make_sized_documents(spark, [("a", 10), ("b", 100), ("c", 890), ("d", 0)])
    mix = plan_mix(docs, make_schedules_df(spark, a=[5], b=[2, 2], c=[0, 6, 0], d=[9]))
    assert {row.doc_id: row.target for row in mix.documents.collect()} == pytest.approx(
        {0: 30, 1: 300, 2: 670, 3: 0}
    )
    draws = sorted((row.doc_id, row.epoch, row.words) for row in mix.draws.collect())
    assert draws == [
        *((0, n, 10) for n in range(3)),
        *((1, n, 100) for n in range(3)),
        (2, 0, 670),
    ]


def test_sources_with_zero_or_missing_weight_are_not_sampled(spark):
    docs = make_sized_documents(spark, [("a", 10), ("b", 50), ("c", 50)])
    mix = plan_mix(docs, make_schedules_df(spark, a=[1], b=[0, 0]))
    assert Counter(row.doc_id for row in mix.draws.collect()) == {0: 3}


def test_training_order_follows_schedules(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(5, 15)) for _ in range(1200)]
    docs = documents(spark, texts, sources=("early", "late"))
    mix = plan_mix(docs, make_schedules_df(spark, early=[2, 1, 0], late=[0, 2]))
    draws = sorted(mix.draws.collect(), key=lambda row: row.position)
    assert [row.position for row in draws] == [
        0,
        *accumulate(row.words for row in draws[:-1]),
    ]

    total_words = sum(row.words for row in draws)
    for progress in (0.1, 0.25, 0.5, 0.75, 1):
        late_words = sum(
            row.words
            for row in draws
            if row.doc_id % 2 and row.position < progress * total_words
        )
        assert late_words / total_words == pytest.approx(progress**2 / 2, abs=0.003)
    expected_ids = [row.doc_id for row in draws if 2 * row.words >= row.size]
    assert [
        row.doc_id for row in apply_training_order(docs, mix).collect()
    ] == expected_ids


def test_plan_meets_targets_and_is_independent_of_partition_count(spark, sample_folder):
    rows = collect_by_id(plans.curriculum_mix(spark, sample_folder))
    sampled_words, targets = Counter(), {}
    for doc in stored(sample_folder):
        row = rows[doc["doc_id"]]
        assert row.taken <= 3 * row.size == 3 * len(split_words(doc["text"]))
        sampled_words[doc["source"]] += row.taken
        targets[doc["source"]] = row.target
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(
        sum(row.size for row in rows.values())
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        assert collect_by_id(plans.curriculum_mix(spark, sample_folder)) == rows
