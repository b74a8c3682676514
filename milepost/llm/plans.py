"""Predefined jobs that run the corpus operators on a folder of Parquet tables.

Each job applies one operator to a full table and summarizes texts and spans as counts and digests,
so that two runs are cheap to compare.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from milepost.functions.literals import is_in
from milepost.llm.corpus import WHITESPACE_PATTERN
from milepost.llm.embedding_dedup import group_similar_embeddings
from milepost.llm.jaccard_join import JaccardJoin
from milepost.llm.mixing import assign_cyclic_schedules, plan_mix
from milepost.llm.packing import pack
from milepost.llm.quality_rules import evaluate_quality
from milepost.llm.sanitisation import find_disclosures
from milepost.llm.secret_scan import find_secrets
from milepost.llm.substring_dedup import remove_repeated_passages
from milepost.llm.suffix_dedup import remove_repeated_bytes
from milepost.llm.toxicity import fit_toxicity_model, score_toxicity
from milepost.operators.grouping import summarize

# Weights at the start, middle and end of training, averaging 5, 2 and 1. The bulk sources
# dominate early on, and weight then shifts towards the scarcer ones.
CURRICULUM = ((6, 5, 4), (1.5, 2, 2.5), (0.5, 1, 1.5))
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 3 = 1"
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_default_tokenizer(folder: str | None = None) -> str:
    """Return the path of the byte-level tokenizer in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and its positions in the curriculum."""
    docs = read_table(spark, folder)
    mix = plan_mix(
        docs, assign_cyclic_schedules(docs, CURRICULUM), share=1.0, max_epochs=3
    )
    draw_stats = summarize(
        mix.draws,
        ["doc_id"],
        taken="sum(words)",
        positions="sort_array(collect_list(position))",
    )
    return mix.documents.join(draw_stats, "doc_id", "left").withColumns(
        {
            "taken": expr("coalesce(taken, 0)"),
            "positions": expr("coalesce(positions, array())"),
        }
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity of their three-word shingles."""
    return JaccardJoin(read_table(spark, folder), shingle_words=3, percent=90).groups()


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return removal statistics per document."""
    return remove_repeated_bytes(read_table(spark, folder), depth=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels to measure accuracy."""
    docs = read_table(spark, folder)
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word passages and return removal statistics per document."""
    return remove_repeated_passages(read_table(spark, folder), window=20).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(trim(regexp_replace(text, r'{WHITESPACE_PATTERN}', ' ')), 256) AS kept_sha256",
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report secret spans per document, with counts and a digest for the three generic kinds."""
    docs = read_table(spark, folder)
    spans_expr = "sort_array(collect_list((start, rule, kind, end)))"
    secrets = summarize(find_secrets(docs), ["doc_id"], spans=spans_expr)
    return _build_span_report(docs, secrets, ["assign", "access", "hex"])


def mixture_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return document pieces packed into 1,024-token sequences that match the corpus source mix."""
    return pack(
        read_table(spark, folder), get_default_tokenizer(), length=1024
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9."""
    return group_similar_embeddings(
        read_table(spark, folder, "embeddings"), threshold=0.9
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes after boilerplate removal."""
    return evaluate_quality(read_table(spark, folder)).selectExpr(
        "* EXCEPT (removed_lines)", "bigint(size(removed_lines)) AS n_removed_lines"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII and the terms that disclose it, by kind and position."""
    docs = read_table(spark, folder)
    return _build_span_report(
        docs, find_disclosures(docs), ["email", "ip", "card", "phone"]
    )


PLANS = (
    curriculum_mix,
    jaccard_join,
    suffix_dedup,
    toxicity_scores,
    substring_dedup,
    secret_scan,
    mixture_packing,
    embedding_dedup,
    quality_rules,
    personal_data,
)


def _build_span_report(
    docs: DataFrame, doc_spans: DataFrame, base_kinds: Sequence[str]
) -> DataFrame:
    """Format every document's spans as text, with counts and a digest for ``base_kinds``."""

    def filter_spans(kinds: Sequence[str]) -> str:
        return f"filter(spans, span -> {is_in('span.kind', kinds)})"

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return (
        docs.selectExpr("bigint(doc_id) AS doc_id")
        .dropna()
        .distinct()
        .join(doc_spans, "doc_id", "left")
        .withColumn("spans", expr("coalesce(spans, array())"))
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size({filter_spans([kind])})) AS n_{kind}"
                for kind in base_kinds
            ),
            f"sha2({format_spans(filter_spans(base_kinds))}, 256) AS base_sha256",
            f"{format_spans('spans')} AS spans",
        )
    )
