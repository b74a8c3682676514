"""Test the shared corpus transformations against plain Python reference results."""

from __future__ import annotations

import random
from collections import Counter

from milepost.llm import corpus
from tests.support import make_df, get_physical_plan


def test_deduplicate_keeps_max_text_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(corpus, "FILTER_SLOTS", 8)
    rows = [(n, f"text {n}", -n) for n in range(50)]
    rows += [(3, "a", 0), (3, None, 0), (4, "z", 0), rows[5], (None, "no id", 0)]
    deduplicated_df = corpus.deduplicate_by_key(
        make_df(spark, rows, "doc_id bigint, text string, slot int")
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        *rows[:4],
        (4, "z", 0),
        *rows[5:50],
    ]


def test_deduplicate_does_not_shuffle_documents_with_unique_ids(spark):
    docs_df = spark.range(0, 1000, 1, 4).selectExpr(
        "greatest(id, 1) AS doc_id", "string(id) AS text"
    )
    deduplicated_df = corpus.deduplicate_by_key(docs_df)
    assert [row.doc_id for row in deduplicated_df.collect()] == [*range(2, 1000), 1]
    assert "SortMergeJoin" not in get_physical_plan(deduplicated_df)


def test_offsets_accumulate_across_blocks_of_skewed_group(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaaabc"), n, rng.randrange(5)) for n in range(500)]
    df = make_df(spark, rows, "group string, number int, size int")
    offsets_df = corpus.with_offsets(df, ["group"], ["number"], "size", "ahead")
    expected, totals = {}, Counter()
    for group, number, size in rows:
        expected[number] = totals[group]
        totals[group] += size
    assert {row.number: row.ahead for row in offsets_df.collect()} == expected
