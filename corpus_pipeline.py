"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
result is materialized as Parquet in the shared directory. Every stage except the last preserves
its input columns. See ``milepost.llm`` for how edge-case rows are handled.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from milepost.llm.corpus import materialize_and_clean_up, stored_order
from milepost.llm.jaccard_join import drop_near_duplicates
from milepost.llm.mixing import assign_cyclic_schedules, apply_training_order, plan_mix
from milepost.llm.packing import pack
from milepost.llm.plans import CURRICULUM, read_table, get_default_tokenizer
from milepost.llm.quality_rules import filter_quality
from milepost.llm.secret_scan import redact_secrets
from milepost.runtime import release_staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are short, repetitive or lose too much text."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents, up to three times each, to per-source targets and apply training order."""
    return apply_training_order(
        docs, plan_mix(docs, assign_cyclic_schedules(docs, CURRICULUM))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split sampled rows into chunks and pack them into 1,024-token sequences in curriculum order.

    The input is stored in training order. Each sequence follows the mixture of its training phase.
    """
    return pack(docs, get_default_tokenizer(), length=1024, order=stored_order())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("curriculum_mix", mix_sources),
    ("mixture_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, releasing intermediate results."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
        release_staged(stage_input)
    return docs


def main() -> None:
    """Run the pipeline on the directory given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
