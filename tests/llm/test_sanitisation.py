"""Tests for PII and quasi-identifier sanitisation against a brute-force reference. All PII is synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import plans, sanitisation
from milepost.llm.sanitisation import DETECTORS, Detector, find_disclosures, sanitise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_texts,
)

FRAGMENTS = [
    *"a_.@-+ ()019é٣",
    "255",
    "256",
    "x@y.z",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "555 0100",
]
KINDS = ["email", "ip", "card", "phone", "generalised", "removed"]


def find_expected_entities(text):
    """Find entity spans by running the unoptimised patterns and validating each match."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value):
        doubled = "".join(str(2 * digit) for digit in extract_digits(value)[-2::-2])
        return (
            sum(extract_digits(value)[::-2]) + sum(extract_digits(doubled))
        ) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) < 256),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(KINDS, rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def brute_force(texts):
    texts = {doc_id: text or "" for doc_id, text in texts.items()}
    postings = defaultdict(set)
    entities = defaultdict(set)
    for doc_id, text in texts.items():
        for term in re.findall(r"[^\W_]+", text.lower()):
            postings[term].add(doc_id)
            postings[term[:3] + "*"].add(doc_id)
        for kind, _, _, identity in (
            detection for detector in DETECTORS for detection in detector.find(text)
        ):
            postings[kind, identity].add(doc_id)
            entities[doc_id].add((kind, identity))

    def discloses_entity(term, entity):
        shared_docs = postings[term] & postings[entity]
        information_content = math.log(len(texts) / len(postings[entity]))
        pmi = math.log(len(shared_docs) / len(postings[term])) + information_content
        return 0 < pmi >= 0.8 * information_content

    for doc_id, text in texts.items():
        entity_spans = find_expected_entities(text)
        yield from ((doc_id, *span) for span in entity_spans)
        for match in re.finditer(r"[^\W_]+", text if entity_spans else ""):
            term, (start, end) = match[0].lower(), match.span()
            is_masked = any(a <= start and end <= b for _, a, b in entity_spans)
            if not is_masked and any(
                discloses_entity(term, entity) for entity in entities[doc_id]
            ):
                must_remove = len(term) < 4 or any(
                    discloses_entity(term[:3] + "*", e) for e in entities[doc_id]
                )
                yield doc_id, "removed" if must_remove else "generalised", start, end


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_detectors_match_reference_patterns(text):
    assert [
        detection[:3] for detector in DETECTORS for detection in detector.find(text)
    ] == find_expected_entities(text)


def test_detectors_scan_long_character_runs_in_linear_time():
    text = (
        "a" * 500_000
        + " @ "
        + "1" * 500_000
        + " x "
        + "0" * 5000
        + "1.2.3.4 me@example.com"
    )
    assert [
        detection[0] for detector in DETECTORS for detection in detector.find(text)
    ] == ["email", "ip"]


def test_spans_match_brute_force(spark, any_group_size, monkeypatch):
    monkeypatch.setattr(sanitisation, "FORMS_PER_LIST", 2)
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS[:4], *(generate_text(rng, 40) for _ in range(150))]
    for person in range(8):
        for _ in range(person + 1):
            quasi_identifiers = " ".join(
                rng.sample([f"Quix{person}", f"{person}zyx", f"bake{person}x"], 2)
            )
            contact = f"P{person}@example.com or 192.0.2.{person // 2}"
            texts.append(
                f"{generate_text(rng, 20)} 😀 {quasi_identifiers}, {contact} {generate_text(rng, 9)}"
            )
    texts = dict(enumerate(texts + texts[-40:-30]))
    spans_df = find_disclosures(documents(spark, texts)).selectExpr(
        "doc_id", "inline(spans)"
    )
    actual = spans_df.drop("replacement").collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force(texts))
    assert {row.kind for row in actual} >= {"generalised", "removed"}


def test_generalises_or_removes_quasi_identifiers_and_preserves_clean_texts(spark):
    clean_texts = [f"the king wrote note{n}" for n in range(40)]
    pii_texts = [
        f"Zoltan wrote note{n} on Kinsarvik: gout, z@example.com" for n in range(3)
    ]
    clean_texts += ["on and on"] * 30
    detectors = [*DETECTORS, Detector.of_terms("diagnosis", ["Gout"])]
    rows = collect_by_id(
        sanitise(documents(spark, [*pii_texts, *clean_texts]), detectors=detectors)
    )
    assert rows[1].text == " wrote note1 on Kin*: [DIAGNOSIS], [EMAIL]"
    assert [rows[n].text for n in range(3, 73)] == clean_texts


@pytest.mark.parametrize("texts, copies", [(1, 1), (2, 1), (1, 50)])
def test_generalises_quasi_identifier_of_rare_entity(spark, texts, copies):
    """The name and email address are synthetic."""
    pii_texts = [
        f"Kinsarvik {verb} to k@example.com" for verb in ("wrote", "spoke")[:texts]
    ] * copies
    clean_texts = [f"the king wrote and spoke to guest{n}" for n in range(60)]
    rows = collect_by_id(sanitise(documents(spark, [*pii_texts, *clean_texts])))
    redacted_texts = [f"Kin* {text.split()[1]} to [EMAIL]" for text in pii_texts]
    assert [rows[n].text for n in sorted(rows)] == [*redacted_texts, *clean_texts]


def test_plan_matches_brute_force_on_sample(spark, sample_folder):
    texts = read_texts(sample_folder)
    spans = defaultdict(list)
    for doc_id, kind, start, end in brute_force(texts):
        spans[doc_id].append((KINDS.index(kind), start, f"{kind}:{start}:{end}"))
    expected = set()
    for doc_id in texts:
        doc_spans = sorted(spans[doc_id])
        entity_labels = ",".join(
            label for rank, _, label in doc_spans if rank < 4
        ).encode()
        counts = (sum(span[0] == rank for span in doc_spans) for rank in range(4))
        span_labels = ",".join(label for _, _, label in doc_spans)
        expected.add(
            (doc_id, *counts, hashlib.sha256(entity_labels).hexdigest(), span_labels)
        )
    assert (
        set(map(tuple, plans.personal_data(spark, sample_folder).collect())) == expected
    )
