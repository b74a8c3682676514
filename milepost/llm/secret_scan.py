"""Scan texts for credentials using a trigram index in Spark SQL.

Each rule's pattern is compiled to a Boolean trigram query. The query is evaluated against each
document's postings, and the pattern runs only on documents that satisfy it. A rule with no
required trigrams runs on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from milepost.functions.literals import literal
from milepost.llm.corpus import join_attributes, materialize, select_texts
from milepost.llm.redaction import redact
from milepost.llm.trigram_queries import MATCH_ALL, can_match_empty, build_trigram_query

CHUNK_BYTES = 1024


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` is a secret if its ``group`` has at least ``min_length`` characters.

    Patterns must use regex syntax supported by both Java and Python.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self) -> None:
        if can_match_empty(self.pattern):
            raise ValueError(f"The pattern of rule {self.kind} matches the empty text.")


# Generic secret patterns, followed by the published formats of common credentials.
RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return the (``trigram``, ``doc_id``) postings of the lowercased texts, using byte trigrams.

    Store the index sorted by trigram to rescan the same corpus with new rules later. If it is used
    directly, only the postings required by the rules are shuffled.
    """
    return _postings(select_texts(docs))


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``rule`` index, ``kind``, ``start`` and ``end``.

    Offsets are zero-based code points, and ``end`` is exclusive. Each rule's matches are leftmost
    and non-overlapping; a match that is too short is dropped and not rescanned. Matches from
    different rules may overlap. Null and empty texts produce no rows. ``index`` is an optional
    stored result of ``build_trigram_index``.
    """
    texts = select_texts(docs)
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = (_postings(texts) if index is None else index).filter(
        col("trigram").isin(query_trigrams)
    )
    predicates = (
        query.sql(lambda trigram: f"array_contains(present, {literal(trigram)})")
        for query in queries
    )
    doc_trigrams = postings.groupBy("doc_id").agg(
        collect_set("trigram").alias("present")
    )
    candidates = doc_trigrams.selectExpr(
        "doc_id", f"array({', '.join(predicates)}) AS meets"
    )

    match_exprs = (
        _extract_matches(
            rule,
            "true" if query == MATCH_ALL else f"coalesce(meets[{rule_index}], false)",
        )
        for rule_index, (rule, query) in enumerate(zip(rules, queries))
    )
    kinds = ", ".join(literal(rule.kind) for rule in rules)
    min_lengths = ", ".join(str(rule.min_length) for rule in rules)
    return (
        join_attributes(texts, candidates)
        .selectExpr(
            "doc_id", f"posexplode(array({', '.join(match_exprs)})) AS (rule, parts)"
        )
        .selectExpr("doc_id", "rule", "posexplode(parts) AS (number, part)")
        .selectExpr(
            "* EXCEPT (part)",
            "length(part.`0`) AS gap",
            "length(part.`1`) AS size",
            f"length(part.`2`) >= array({min_lengths})[rule] AS is_secret",
        )
        .selectExpr(
            "*",
            "sum(gap + size) OVER (PARTITION BY doc_id, rule ORDER BY number) AS end",
        )
        .filter("is_secret")
        .selectExpr(
            "doc_id",
            "rule",
            f"array({kinds})[rule] AS kind",
            "end - size AS start",
            "end",
        )
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, replacement: str = "[REDACTED]"
) -> DataFrame:
    """Replace every secret with ``replacement``, preserving all rows and columns."""
    secrets = materialize(find_secrets(docs, rules))
    return redact(docs, secrets.withColumn("replacement", lit(replacement)))


def _postings(texts: DataFrame) -> DataFrame:
    """Build trigram postings, splitting texts into overlapping chunks to keep arrays small."""
    chunk_starts_expr = (
        f"explode(sequence(1, greatest(length(bytes) - 2, 1), {CHUNK_BYTES})) AS at"
    )
    return (
        texts.filter("octet_length(text) > 2")
        .selectExpr("doc_id", "binary(lower(text)) AS bytes")
        .selectExpr("*", chunk_starts_expr)
        .selectExpr("doc_id", f"substr(bytes, at, {CHUNK_BYTES + 2}) AS strip")
        .selectExpr("*", "explode(sequence(1, greatest(length(strip) - 2, 1))) AS at")
        .selectExpr("string(substr(strip, at, 3)) AS trigram", "doc_id")
        .distinct()
    )


def _extract_matches(rule: Rule, candidate_predicate: str) -> str:
    """Build a SQL expression for an array of (preceding gap, match, capture group) structs.

    The running sum of gap and match lengths gives each match's end offset.
    """
    pattern = literal(rule.pattern)
    extract_exprs = (
        f"regexp_extract_all(text, {pattern}, {group})" for group in (0, rule.group)
    )
    zipped_expr = f"arrays_zip(split(text, {pattern}), {', '.join(extract_exprs)})"
    return f"if({candidate_predicate} AND text RLIKE {pattern}, {zipped_expr}, NULL)"
