"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from milepost.llm import jaccard_join, plans
from milepost.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    generate_repetitive_texts,
    read_texts,
    split_words,
)


def build_shingle_sets(texts, width):
    shingle_sets = {}
    for doc_id, text in sorted(texts.items()):
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = frozenset(
            b" ".join(words[start : start + width]) for start in starts
        )
    return shingle_sets


def find_similar_pairs(shingle_sets, percent):
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= percent * max(
            len(set_a), len(set_b)
        ):
            if 100 * len(set_a & set_b) >= percent * len(set_a | set_b):
                yield id_a, id_b


def brute_force(texts, width, percent):
    shingle_sets, component_ids = build_shingle_sets(texts, width), {
        doc_id: doc_id for doc_id in texts
    }
    for id_a, id_b in find_similar_pairs(shingle_sets, percent):
        low, high = sorted((component_ids[id_a], component_ids[id_b]))
        component_ids = {
            key: low if label == high else label for key, label in component_ids.items()
        }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id in texts
    )


def assert_matches_brute_force(spark, texts, width, percent):
    join = JaccardJoin(documents(spark, texts), width, percent)
    assert sorted(map(tuple, join.groups().collect())) == brute_force(
        texts, width, percent
    )
    return join


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (2, 100)])
def test_groups_match_brute_force(spark, width, percent):
    assert_matches_brute_force(
        spark, generate_repetitive_texts(width, originals=40), width, percent
    )


def test_dense_overlaps_match_brute_force_when_posting_lists_are_split(
    spark, split_groups
):
    rng = random.Random(1)
    texts = {n: generate_text(rng, rng.randrange(1, 16), 25) for n in range(250)}
    join = assert_matches_brute_force(spark, texts, 1, 65)
    shingle_sets = build_shingle_sets(texts, 1)

    representative_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    members = join.representatives().select("doc_id", "representative").collect()
    assert dict(members) == {
        doc_id: representative_ids[shingles]
        for doc_id, shingles in shingle_sets.items()
    }
    expected_pairs = find_similar_pairs(
        {doc_id: shingles for shingles, doc_id in representative_ids.items()}, 65
    )
    assert sorted(map(sorted, join.pairs().collect())) == sorted(
        map(sorted, expected_pairs)
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    ten_words = "a b c d e f g h i j"
    texts = [
        ten_words,
        ten_words[:-2].upper(),
        "k l m n o p q r s",
        "k l m n o p q r",
        "é",
        "É",
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts), shingle_words=1, percent=90
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3, 4, 5]


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 60_000)
    assert_matches_brute_force(
        spark,
        {
            1: long_text,
            2: apply_random_edits(rng, long_text, 50),
            3: long_text + generate_text(rng, 20_000),
        },
        3,
        90,
    )


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    original = generate_text(rng, 200)
    texts = [original, *(apply_random_edits(rng, original, 2) for _ in range(600))]
    comparison_counts = []
    verify_pairs = jaccard_join._verified

    def count_and_verify_pairs(pairs_df, *args):
        comparison_counts.append(pairs_df.distinct().count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify_pairs)
    groups_df = JaccardJoin(documents(spark, texts), 3, 90).groups()
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert sum(comparison_counts) < 15 * len(texts)


def test_plan_matches_brute_force_on_sample_data(spark, sample_folder):
    actual = plans.jaccard_join(spark, sample_folder).collect()
    assert sorted(map(tuple, actual)) == brute_force(read_texts(sample_folder), 3, 90)
