"""Redact personal data (PII) and the terms that could re-identify it.

Masking an address is of little use if the words around it occur only in texts about that person.
Following Sánchez and Batet, "C-sanitized" (2016), an *entity* that occurs in a fraction p of all
documents has information content ``-log p``. The amount a term discloses is its pointwise mutual
information (PMI) with the entity in the corpus. A term that reaches the disclosure threshold is
generalised to a prefix, or removed if the prefix also reaches it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.arrays import (
    ranges_to_mask,
    distinct,
    is_group_start,
    to_list_array,
    find_runs,
    slice_batches,
)
from milepost.llm.characters import (
    IS_ALPHANUMERIC,
    CharacterBatch,
    unique_indices_per_row,
    aggregate_partial_counts,
)
from milepost.llm.corpus import join_attributes, materialize, select_texts
from milepost.llm.redaction import redact
from milepost.operators.grouping import summarize
from milepost.operators.skew import salted_join

GENERALISED_PREFIX_LENGTH = 3
FORMS_PER_LIST = 256

_ENTITY_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "identity": pa.string(),
    }
)
_ENTITY_DOCS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "entities": pa.list_(_ENTITY_TYPE)}
)
_SPAN_TYPE = pa.struct([*list(_ENTITY_TYPE)[:3], ("replacement", pa.string())])
_DISCLOSURES_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class Detector:
    """Detects entities of one ``kind``. ``identity`` normalises a match, or returns None to drop it."""

    kind: str
    pattern: str
    identity: Callable[[str], str | None] = str.lower
    needs_one_of: str = ""

    @classmethod
    def of_terms(cls, kind: str, terms: Sequence[str]) -> Detector:
        """Build a case-insensitive detector for the given words or phrases, such as diagnoses."""
        longest_first = sorted(terms, key=len, reverse=True)
        return cls(kind, rf"(?i)\b(?:{'|'.join(map(regex.escape, longest_first))})\b")

    def find(self, text: str) -> Iterator[tuple[str, int, int, str]]:
        """Yield the leftmost non-overlapping matches, skipping those rejected by ``identity``."""
        if not self.needs_one_of or any(char in text for char in self.needs_one_of):
            for match in regex.finditer(self.pattern, text):
                if identity := self.identity(match[0]):
                    yield self.kind, *match.span(), identity


def _normalise_ip_address(text: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) < 4 and int(octet) < 256 for octet in octets)
        else None
    )


def _normalise_digits(text: str, least: int, most: int) -> str | None:
    digits = "".join(filter(str.isdigit, text))
    return digits if least <= len(digits) <= most else None


def _normalise_card_number(text: str) -> str | None:
    digits = _normalise_digits(text, 13, 19) or ""
    luhn_values = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return (
        None if sum(value // 10 + value % 10 for value in luhn_values) % 10 else digits
    )


# The lookbehinds do not affect the matches. They avoid retrying at every position of a long run.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        needs_one_of="@",
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _normalise_ip_address, "0123456789"
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])+", _normalise_card_number, "0123456789"),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        partial(_normalise_digits, least=9, most=15),
        "+",
    ),
)


def find_disclosures(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    tolerated_share: float = 0.8,
) -> DataFrame:
    """Return the ``spans`` to redact for each ``doc_id`` that contains personal data.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``replacement``. Every detected entity produces a span, as does every term (an alphanumeric
    run) that discloses at least ``tolerated_share`` of the information content of an entity in the
    same document. Spans are ordered by kind (detector order, then ``generalised``, then
    ``removed``) and then by start.

    Every entity is evaluated, even if it occurs in only one text. A term's document frequency
    limits false positives from chance co-occurrence: in a corpus of n documents, a term discloses
    such an entity only if it occurs in at most ``n ** (1 - tolerated_share)`` of them. Texts with
    no entities, including null and empty texts, produce no row.
    """
    texts = select_texts(docs)
    entity_docs = materialize(
        texts.mapInArrow(
            partial(_detect_entities, detectors), from_arrow_schema(_ENTITY_DOCS_SCHEMA)
        )
    )
    subjects = _group_into_subjects(entity_docs)
    doc_forms = join_attributes(entity_docs, subjects, "left_semi").select(
        "doc_id", "text"
    )
    doc_forms = doc_forms.mapInArrow(
        _extract_distinct_forms, "doc_id bigint, forms binary"
    )
    subject_doc_forms = materialize(join_attributes(doc_forms, subjects, "inner"))
    risky = _find_risky_forms(texts, subject_doc_forms, tolerated_share)
    annotated_docs = join_attributes(
        entity_docs, _match_forms_to_documents(risky, subject_doc_forms)
    )
    return annotated_docs.mapInArrow(
        _build_redaction_spans, from_arrow_schema(_DISCLOSURES_SCHEMA)
    )


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """Redact the spans found by ``find_disclosures``, preserving all rows and columns."""
    disclosures = materialize(find_disclosures(docs, **options))
    return redact(docs, disclosures.selectExpr("doc_id", "inline(spans)"))


def _detect_entities(
    detectors: Sequence[Detector], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 1 << 22):
        rows = batch.to_pylist()
        for row in rows:
            row["entities"] = [
                entity
                for detector in detectors
                for entity in detector.find(row["text"])
            ]
        yield pa.RecordBatch.from_pylist(
            [row for row in rows if row["entities"]], _ENTITY_DOCS_SCHEMA
        )


def _group_into_subjects(entity_docs: DataFrame) -> DataFrame:
    """Group entities into subjects and return one row per document and subject.

    Entities that occur in exactly the same documents have identical counts and form one
    ``subject``. For a heavily duplicated address list, term co-occurrences are therefore counted
    once rather than once per address.
    """
    detections = entity_docs.selectExpr(
        "doc_id", "xxhash64(text) AS content", "entities"
    )
    detections = detections.selectExpr("doc_id", "content", "inline(entities)")
    mentions = detections.selectExpr(
        "doc_id", "content", "xxhash64(kind, identity) AS entity"
    )
    mentions = materialize(mentions.distinct())
    entities = summarize(
        mentions,
        ["entity"],
        subject="bit_xor(xxhash64(doc_id))",
        subject_docs="count(*)",
    )
    subject_mentions = salted_join(mentions, materialize(entities), ["entity"])
    return materialize(
        subject_mentions.select(
            "doc_id", "content", "subject", "subject_docs"
        ).distinct()
    )


def _find_risky_forms(
    texts: DataFrame, subject_doc_forms: DataFrame, share: float
) -> DataFrame:
    """Return each ``subject`` with every ``form`` (a term or its prefix) that discloses it."""
    subject_cols = ["subject", "subject_docs"]

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 22, "forms"):
            row_indices, forms = _unpack_forms(batch["forms"])
            exploded = pa.table(
                batch.drop_columns("forms").take(row_indices)
            ).append_column("form", [forms])
            grouped = exploded.group_by([*subject_cols, "form"], use_threads=False)
            yield from grouped.aggregate([("copies", "sum")]).to_batches()

    deduplicated = summarize(
        subject_doc_forms,
        [*subject_cols, "content"],
        copies="count(*)",
        forms="first(forms)",
    )
    partial_counts = deduplicated.mapInArrow(
        count_cooccurrences,
        "subject bigint, subject_docs bigint, form bigint, copies_sum bigint",
    )
    cooccurrences = materialize(
        summarize(partial_counts, [*subject_cols, "form"], together="sum(copies_sum)")
    )
    doc_frequencies = texts.select("text").mapInArrow(
        _count_forms, "value bigint, count bigint"
    )
    doc_frequencies = summarize(
        doc_frequencies.toDF("form", "count"), ["form"], form_docs="sum(count)"
    )

    information_content = log(lit(texts.count()) / col("subject_docs"))
    pmi = log(col("together") / col("form_docs")) + information_content
    is_risky = (pmi > 0) & (pmi >= share * information_content)
    return materialize(
        salted_join(cooccurrences, doc_frequencies, ["form"])
        .where(is_risky)
        .select("subject", "form")
    )


def _match_forms_to_documents(
    risky: DataFrame, subject_doc_forms: DataFrame
) -> DataFrame:
    """Collect the risky forms present in each document into a ``revealing`` column.

    Each subject's risky forms are hash-partitioned into as many small buckets as needed. Document
    forms are bucketed the same way, so the join produces one row per bucket instead of per form.
    """

    def bucket_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 22, "forms"):
            row_indices, forms = _unpack_forms(batch["forms"])
            bucket_ids = forms % batch["parts"].to_numpy()[row_indices]
            order = np.lexsort((bucket_ids, row_indices))
            bucket_starts = np.flatnonzero(
                is_group_start(row_indices, bucket_ids[order])
            )
            yield (
                batch.select(["doc_id", "subject"])
                .take(row_indices[bucket_starts])
                .append_column("part", pa.array(bucket_ids[order[bucket_starts]]))
                .append_column(
                    "own",
                    to_list_array(
                        np.append(bucket_starts, len(row_indices)), forms[order]
                    ),
                )
            )

    bucket_counts = materialize(
        summarize(risky, ["subject"], parts=f"ceil(count(*) / {FORMS_PER_LIST})")
    )
    risky_buckets = salted_join(risky, bucket_counts, ["subject"])
    risky_buckets = summarize(
        risky_buckets,
        ["subject", "pmod(form, parts) AS part"],
        risky="collect_list(form)",
    )
    doc_buckets = salted_join(subject_doc_forms, bucket_counts, ["subject"]).mapInArrow(
        bucket_forms, "doc_id bigint, subject bigint, part bigint, own array<bigint>"
    )
    joined = salted_join(
        materialize(doc_buckets), materialize(risky_buckets), ["subject", "part"]
    )
    intersection_expr = "flatten(collect_list(array_intersect(risky, own)))"
    return summarize(joined, ["doc_id"], revealing=intersection_expr)


def _extract_forms(texts: CharacterBatch) -> tuple[np.ndarray, ...]:
    """Return the start, end, hash and prefix hash of each term."""
    starts, ends = find_runs(IS_ALPHANUMERIC[texts.lower])
    prefix_hashes = texts.hashes(
        starts, np.minimum(starts + GENERALISED_PREFIX_LENGTH, ends), seed=1
    )
    return starts, ends, texts.hashes(starts, ends), prefix_hashes


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def get_unique_forms_per_text(batch: pa.RecordBatch) -> np.ndarray:
        texts = CharacterBatch.of(batch["text"])
        starts, _, term_hashes, prefix_hashes = _extract_forms(texts)
        row_indices = texts.rows(starts)
        return np.concatenate(
            [
                forms[unique_indices_per_row(forms, row_indices)]
                for forms in (term_hashes, prefix_hashes)
            ]
        )

    return aggregate_partial_counts(
        map(get_unique_forms_per_text, slice_batches(batches))
    )


def _extract_distinct_forms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = CharacterBatch.of(batch["text"])
        starts, _, *forms = _extract_forms(texts)
        forms_by_doc = np.split(
            np.column_stack(forms), np.searchsorted(starts, texts.bounds[1:-1])
        )
        packed = pa.array(
            [distinct(doc_forms.ravel()).tobytes() for doc_forms in forms_by_doc],
            pa.binary(),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "forms": packed})


def _unpack_forms(forms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    forms_by_row = [np.frombuffer(packed, np.int64) for packed in forms.to_pylist()]
    return np.repeat(
        np.arange(len(forms_by_row)), [*map(len, forms_by_row)]
    ), np.concatenate(forms_by_row)


def _build_redaction_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows = batch.to_pylist()
        for row in rows:
            entity_spans = [
                entity | {"replacement": f"[{entity['kind'].upper()}]"}
                for entity in row["entities"]
            ]
            row["spans"] = entity_spans + (
                _find_revealing_terms(row) if row["revealing"] else []
            )
        yield pa.RecordBatch.from_pylist(rows, _DISCLOSURES_SCHEMA)


def _find_revealing_terms(row: dict) -> list[dict]:
    """Return spans for revealing terms outside entities. Terms too short to generalise are removed."""
    text = row["text"]
    revealing_forms = row["revealing"]
    starts, ends, term_hashes, prefix_hashes = _extract_forms(
        CharacterBatch.of(pa.array([text]))
    )
    entity_bounds = (
        np.array([entity[field] for entity in row["entities"]])
        for field in ("start", "end")
    )
    entity_mask = ranges_to_mask(*entity_bounds, len(text))
    needs_redaction = np.isin(term_hashes, revealing_forms) & ~(
        entity_mask[starts] & entity_mask[ends - 1]
    )
    can_generalise = (ends - starts > GENERALISED_PREFIX_LENGTH) & ~np.isin(
        prefix_hashes, revealing_forms
    )
    spans = []
    for kind, is_selected in (
        ("generalised", needs_redaction & can_generalise),
        ("removed", needs_redaction & ~can_generalise),
    ):
        for start, end in zip(starts[is_selected], ends[is_selected]):
            replacement = (
                ""
                if kind == "removed"
                else text[start : start + GENERALISED_PREFIX_LENGTH] + "*"
            )
            spans.append(
                {"kind": kind, "start": start, "end": end, "replacement": replacement}
            )
    return spans
