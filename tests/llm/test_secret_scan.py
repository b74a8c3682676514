"""Tests for the trigram-indexed secret scan against a full regex scan. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import plans
from milepost.llm.corpus import materialize
from milepost.llm.redaction import redact
from milepost.llm.secret_scan import (
    RULES,
    CHUNK_BYTES,
    Rule,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from milepost.llm.trigram_queries import MATCH_ALL, build_trigram_query
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, read_texts
from tests.support import make_df, get_physical_plan

FRAGMENTS = [
    *[
        "Token",
        "PASSWD",
        "api_key",
        "ApiKey",
        "secret",
        "ſecret",
        "to\u212aen",
        "İ",
        "😀",
    ],
    *[" ", "=", ": ", '"', "'", "\n", "short", "long-enough"],
    *["0123456789abcdef", "AKIA", "ABCDEF12"],
    *[
        "ghp_" + "x" * 36,
        "xoxb-0000000000",
        "ftp://me:pass@host",
        "-----BEGIN PRIVATE KEY-----",
    ],
]
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "C", "ab", "bCa", "[ab]", "[a-c]", "[^a]", ".", "é", r"\b"]
    ),
    lambda part: st.builds("{}{}".format, part, part)
    | st.builds("(?:{}|{})".format, part, part)
    | st.builds(
        "({}){}".format, part, st.sampled_from(["?", "*", "+", "{2}", "{4,5}"])
    ),
    max_leaves=7,
)


def brute_force(text):
    return sorted(
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def matches_query(query, text):
    term_matches = (
        t in text.lower() if isinstance(t, str) else matches_query(t, text)
        for t in query.terms
    )
    return all(term_matches) if query.operator == "AND" else any(term_matches)


@settings(deadline=None, max_examples=400)
@given(PATTERNS, st.randoms())
def test_trigram_query_has_no_false_negatives(pattern, rng):
    query = build_trigram_query(pattern)
    rng = random.Random(rng.random())
    for _ in range(200):
        text = "".join(rng.choices(["a", "b", "C", "ab", "bCa", "é", " "], k=6))
        assert matches_query(query, text) or not re.search(pattern, text)


def test_trigram_queries_are_as_selective_as_patterns_allow():
    assert build_trigram_query("Hello.*wor").sql(str) == "(ell AND hel AND llo AND wor)"
    assert build_trigram_query("gh[op]_").sql(str) == "((gho AND ho_) OR (ghp AND hp_))"
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    with pytest.raises(ValueError, match="empty"):
        Rule("vague", "a*")


def test_spans_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: long-enough",
        "é" * 300_000 + "passwd=long-enough " * 20_000,
    ]
    texts += [" " * (CHUNK_BYTES - n) + "AKIA" + "Z" * 12 for n in range(5)]
    texts += ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(600)]
    spans_df = find_secrets(documents(spark, texts)).select(
        "doc_id", "start", "rule", "kind", "end"
    )
    expected = [
        (n, *span) for n, text in enumerate(texts) for span in brute_force(text)
    ]
    assert sorted(map(tuple, spans_df.collect())) == expected


def test_stored_index_selects_candidates_for_indexed_rules(spark):
    docs = documents(spark, ["token=" + "a" * 32] * 2)
    index_df = materialize(build_trigram_index(docs.where("doc_id = 0")))
    actual = find_secrets(docs, index=index_df).select("doc_id", "kind").collect()
    assert sorted(map(tuple, actual)) == [(0, "assign"), (0, "hex"), (1, "hex")]


def test_redacts_secrets_and_preserves_clean_texts(spark):
    texts = [None, "plain", f'😀 token = "{"a" * 40}" and\ufeff AKIA{"B" * 16}\ufeff.']
    rows = collect_by_id(redact_secrets(documents(spark, texts)))
    redacted_text = '😀 [REDACTED]" and\ufeff [REDACTED]\ufeff.'
    assert [rows[n].text for n in range(3)] == [None, "plain", redacted_text]
    assert rows[2].n_chars == len(redacted_text)


def test_redacts_url_credentials_of_any_length(spark):
    """The usernames and passwords are synthetic."""
    logins = [
        f"{'u' * 65}:pass",
        f"me:{'p' * 129}",
        f"{'u' * 100_000}:{'p:' * 100_000}",
    ]
    incomplete_urls = f"https://{logins[-1]} " * 3
    texts = [*(f"https://{login}@host" for login in logins), incomplete_urls]
    rows = collect_by_id(redact_secrets(documents(spark, texts)))
    assert [rows[n].text[:99] for n in range(3)] == ["https[REDACTED]host"] * 3
    assert rows[3].text == incomplete_urls


def test_merges_overlapping_spans(spark):
    spans = [
        (0, 1, 3, "A"),
        (0, 1, 4, "B"),
        (0, 3, 6, "C"),
        (0, 6, 7, "D"),
        (0, 9, 10, ""),
    ]
    spans = make_df(
        spark, spans, "doc_id bigint, start bigint, end bigint, replacement string"
    )
    assert redact(documents(spark, ["0123456789"]), spans).first().text == "0BD78"


def test_plan_matches_brute_force_on_sample_without_python_udfs(spark, sample_folder):
    result_df = plans.secret_scan(spark, sample_folder)
    expected = set()
    for doc_id, text in read_texts(sample_folder).items():
        spans = brute_force(text)
        span_labels = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        counts = (
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        )
        expected.add(
            (
                doc_id,
                *counts,
                hashlib.sha256(span_labels.encode()).hexdigest(),
                span_labels,
            )
        )
    assert set(map(tuple, result_df.collect())) == expected
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
