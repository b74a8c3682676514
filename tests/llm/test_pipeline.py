"""End-to-end pipeline tests on the packed token output. The corpus and its secret are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from milepost.llm.corpus import materialize
from milepost.llm.plans import get_default_tokenizer
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    make_documents_df,
    split_words,
)


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    rng = random.Random(1)
    bodies = [generate_text(rng, 100) for _ in range(90)]
    rows = [
        (n, f"Home | About\n{body}", "en", "abc"[n % 3], 0)
        for n, body in enumerate(bodies)
    ]
    rows += [
        (100, "too short", "en", "a", 0),
        (101, apply_random_edits(rng, bodies[0], 1), "en", "a", 0),
        (102, f"{generate_text(rng, 99)} password=made-up-value", "en", "a", 0),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    tokens_by_copy = defaultdict(list)
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_copy[segment.doc_id, segment.copy, segment.source] += np.frombuffer(
            segment.ids, "<u4"
        ).tolist()
    tokenizer = Tokenizer.from_file(get_default_tokenizer())
    word_counts = Counter()
    for (doc_id, _, source), token_ids in tokens_by_copy.items():
        text = tokenizer.decode(token_ids[:-1])
        assert text.endswith(" [REDACTED]") if doc_id == 102 else text == bodies[doc_id]
        word_counts[source] += len(split_words(text))
    assert {0, 102} <= {doc_id for doc_id, _, _ in tokens_by_copy}
    assert word_counts == pytest.approx(
        {"a": 9100 * 5 / 8, "b": 9100 * 2 / 8, "c": 9100 / 8}, abs=51
    )


def test_curriculum_shifts_source_proportions_across_sequences(spark):
    rng = random.Random(2)
    docs = make_documents_df(
        spark, [(n, generate_text(rng, 30), "en", "abc"[n % 3], 0) for n in range(900)]
    )
    mixed_df = materialize(corpus_pipeline.mix_sources(spark, docs, ""))
    packed_df = corpus_pipeline.pack_sequences(spark, mixed_df, "").orderBy(
        "sequence_id", "offset"
    )
    is_source_a = [
        segment.source == "a"
        for segment in packed_df.collect()
        for _ in range(segment.length)
    ]
    proportions = [
        quarter.mean() for quarter in np.array_split(np.array(is_source_a), 4)
    ]
    assert proportions == pytest.approx(
        [5.75 / 8, 5.25 / 8, 4.75 / 8, 4.25 / 8], abs=0.02
    )


def test_run_deletes_only_intermediate_files(spark, tmp_path, monkeypatch):
    input_files = []

    def copy_stage(spark, docs, folder):
        copied_df = materialize(docs)
        input_files.extend(
            Path(urlparse(uri).path)
            for uri in docs.inputFiles() + copied_df.inputFiles()
        )
        return copied_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", copy_stage), ("second", copy_stage)]
    )
    make_documents_df(spark, [(1, "text", "en", "a", 4)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert len({file.parent for file in input_files}) == 4
    assert all(file.exists() == file.is_relative_to(tmp_path) for file in input_files)
