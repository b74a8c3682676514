"""Tests for sequence packing using exact token ID round trips and a round-robin simulation."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm import plans
from milepost.llm.corpus import stored_order
from milepost.llm.packing import (
    CREDIT_SCALE,
    RoundRobinScheduler,
    pack,
    assemble_sequences,
)
from milepost.llm.tokens import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    make_documents_df,
)

FRAGMENTS = [
    *" \n\t.,'ab1é\x85\xa0\u2003\u3000漢😀",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(plans.get_default_tokenizer())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_gapless(segments, sequence_length):
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(
            position, sequence_length
        )
        assert 0 < segment.length <= sequence_length - segment.offset
        position += segment.length


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_chunked_encoding_matches_tokenizer(tokenizer, encoder, texts):
    encoded = encoder.encode([pa.array(texts), pa.array(texts[:1])])
    assert [ids.tolist() for ids in encoded] == [
        encode_token_ids(tokenizer, t) for t in [*texts, texts[0]]
    ]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = Path(plans.get_default_tokenizer()).with_name("word_bpe_49k.json")
    word_tokenizer = Tokenizer.from_file(str(path))
    texts = ["Two  Words, Twice.", ""]
    encoded = Encoder(word_tokenizer.to_str()).encode([pa.array(texts)])
    assert [ids.tolist() for ids in encoded] == [
        encode_token_ids(word_tokenizer, text) for text in texts
    ]


@given(
    st.lists(
        st.tuples(st.integers(1, 60), st.integers(CREDIT_SCALE // 9, 9 * CREDIT_SCALE)),
        min_size=1,
    )
)
def test_closed_form_schedule_matches_deficit_round_robin(queues):
    token_counts, quanta = map(np.array, zip(*queues))
    stream = []
    credit = [0] * len(queues)
    served = [0] * len(queues)
    while len(stream) < token_counts.sum():
        for queue, (size, quantum) in enumerate(queues):
            credit[queue] += quantum
            while credit[queue] >= CREDIT_SCALE and served[queue] < size:
                stream.append((queue, served[queue]))
                credit[queue] -= CREDIT_SCALE
                served[queue] += 1

    turns = RoundRobinScheduler(token_counts, quanta).turns(
        np.arange(len(queues)), 0 * token_counts, token_counts
    )
    scheduled = [
        (position + token - start, (queue, token))
        for queue, start, end, position in zip(*turns)
        for token in range(start, end)
    ]
    assert sorted(scheduled) == list(enumerate(stream))


def test_packs_every_token_of_every_copy_exactly_once(spark, tokenizer):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        *(generate_text(rng, n) for n in range(60)),
    ]
    sources = [None, *"abcdef"]
    rows = [(n, text, None, sources[n % 7], None) for n, text in enumerate(texts)]
    docs = make_documents_df(spark, rows + rows[:12] + rows[:3]).repartition(3)
    packed_df = pack(docs, plans.get_default_tokenizer(), length=128, most_queues=4)
    segments = packed_df.collect()
    assert_gapless(segments, 128)

    reconstructed = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == len(reconstructed[segment.doc_id, segment.copy])
        reconstructed[segment.doc_id, segment.copy] += np.frombuffer(
            segment.ids, "<u4"
        ).tolist()
    assert reconstructed == {
        (n, copy): [*encode_token_ids(tokenizer, text), 0]
        for n, text in enumerate(texts)
        for copy in range(1 + (n < 12) + (n < 3))
    }

    stream = b"".join(
        s.ids for s in sorted(segments, key=lambda s: (s.sequence_id, s.offset))
    )
    assembled = b"".join(
        row.ids
        for row in sorted(assemble_sequences(packed_df, 128, pad_id=7).collect())
    )
    assert assembled == stream + (7).to_bytes(4, "little") * (-len(stream) // 4 % 128)


def test_sequences_match_source_weights_until_a_queue_is_exhausted(spark):
    rng = random.Random(2)
    docs = documents(
        spark, [generate_text(rng, 80) for _ in range(150)], sources=("a", "b", None)
    )
    weights = {"a": 4, "b": 2, None: 1}
    segments = pack(
        docs, plans.get_default_tokenizer(), length=100, weights=weights
    ).collect()
    assert_gapless(segments, 100)
    last_mixed_id = max(
        segment.sequence_id for segment in segments if segment.source == "a"
    )
    assert last_mixed_id > 100
    token_counts = Counter()
    for segment in segments:
        token_counts[segment.sequence_id, segment.source] += segment.length
    for source, weight in weights.items():
        source_counts = np.array(
            [token_counts[sequence_id, source] for sequence_id in range(last_mixed_id)]
        )
        assert np.abs(np.cumsum(source_counts - 100 * weight / 7)).max() < 2


@pytest.mark.parametrize("length, weights", [(1024, None), (128, {"s0": 1})])
def test_preserves_proportions_with_many_sources(spark, length, weights):
    rng = random.Random(4)
    sources = [f"s{n}" for n in range(200)]
    docs = documents(spark, [generate_text(rng, 60) for _ in range(400)], sources)
    segments = pack(docs, plans.get_default_tokenizer(), length, weights).collect()
    assert_gapless(segments, length)
    token_counts = np.zeros(
        (max(segment.sequence_id for segment in segments) + 1, len(sources))
    )
    for segment in segments:
        token_counts[segment.sequence_id, int(segment.source[1:])] += segment.length
    quanta = length * token_counts.sum(axis=0) / token_counts.sum()
    drift = np.abs(np.cumsum(token_counts[:-1] - quanta, axis=0))
    assert (drift < quanta + 2).all(), drift.max()


def test_preserves_stored_curriculum_order_and_phase_proportions(
    spark, tokenizer, tmp_path
):
    text = generate_text(random.Random(3), 40)
    sources = "aaab" * 20 + "abbb" * 20
    doc_ids = random.Random(3).sample(range(1000), len(sources))
    rows = [
        (doc_id, text, None, source, n)
        for n, (doc_id, source) in enumerate(zip(doc_ids, sources))
    ]
    sorted_df = (
        make_documents_df(spark, rows)
        .repartitionByRange(5, "n_chars")
        .sortWithinPartitions("n_chars")
    )
    sorted_df.write.parquet(f"{tmp_path}/mixed")
    docs = spark.read.parquet(f"{tmp_path}/mixed")
    segments = pack(
        docs, plans.get_default_tokenizer(), 80, order=stored_order(), phases=2
    ).collect()
    assert_gapless(segments, 80)

    stream = sorted(segments, key=lambda segment: (segment.sequence_id, segment.offset))
    packed_order = [
        segment.doc_id
        for segment in stream
        if segment.start == 0 and segment.source == "a"
    ]
    assert packed_order == [
        doc_id for doc_id, source in zip(doc_ids, sources) if source == "a"
    ]
    token_counts = Counter()
    for segment in stream:
        token_counts[segment.sequence_id] += segment.length * (segment.source == "a")
    sequences_per_phase = len(encode_token_ids(tokenizer, text)) + 1
    assert (
        list(token_counts.values())
        == [60] * sequences_per_phase + [20] * sequences_per_phase
    )


def test_ordering_handles_nulls_ties_and_more_phases_than_rows(spark):
    positions = {5: 2, 4: None, 3: 2, 2: 7, 1: None}
    rows = [
        (doc_id, None if doc_id == 3 else "some words", None, None, pos)
        for doc_id, pos in positions.items()
    ]
    docs = make_documents_df(spark, rows + rows[:1])
    packed_df = pack(
        docs, plans.get_default_tokenizer(), order=docs["n_chars"], phases=100
    )
    segments = packed_df.orderBy("offset").collect()
    assert_gapless(segments, 1024)
    assert [(s.doc_id, s.copy) for s in segments] == [
        (1, 0),
        (4, 0),
        (3, 0),
        (5, 0),
        (5, 1),
        (2, 0),
    ]


def test_plan_preserves_token_ids_on_sample(spark, tokenizer, sample_folder):
    token_ids = {
        doc_id: [*encode_token_ids(tokenizer, text), 0]
        for doc_id, text in read_texts(sample_folder).items()
    }
    segments = plans.mixture_packing(spark, sample_folder).collect()
    assert_gapless(segments, 1024)
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids.values())
    )
    for segment in segments:
        expected_ids = np.array(
            token_ids[segment.doc_id][segment.start : segment.start + segment.length],
            "<u4",
        )
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(token_ids[segment.doc_id]),
        )
