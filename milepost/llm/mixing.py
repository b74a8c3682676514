"""Mix data sources according to target weights that change during training.

A source's *schedule* lists its weights at evenly spaced points from the start of training to the
end, with linear interpolation between them. The schedule's integral is the source's overall weight
and determines its target word count. The integral up to a given point is its cumulative *demand*.
Each source's documents are shuffled, and each document is scheduled at the point where the demand
reaches its middle word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, least, lit, when, xxhash64

from milepost.llm.corpus import (
    SOURCE_KEY,
    WORD_PATTERN,
    join_attributes_as_struct,
    get_column_refs,
    deduplicate_by_key,
    materialize,
    select_texts,
    with_offsets,
)
from milepost.operators.skew import salted_join


@dataclass(frozen=True)
class MixPlan:
    """The documents sampled for training and their order.

    ``documents`` has one row per ``doc_id``, with its ``size`` in words and its source's
    ``source_size`` and ``target``. ``draws`` has one row per use of a document: ``doc_id``,
    ``epoch``, the number of ``words`` sampled, training ``progress`` from 0 to 1, and ``position``
    (the number of preceding words). Only a source's last draw may be a partial document.
    """

    documents: DataFrame
    draws: DataFrame


def assign_cyclic_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``weights`` to each ``source`` by cycling through ``schedules``.

    Sources are ordered by code point, with nulls last.
    """
    sources = docs.selectExpr("source", SOURCE_KEY).distinct()
    ranked = with_offsets(sources, [], ["source_key"], "1", "rank")
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return ranked.select(
        "source", get(schedule_array, col("rank") % len(schedules)).alias("weights")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a word budget of ``share`` times the corpus size.

    ``schedules`` has one row per ``source``, with non-negative ``weights``. Sources with no
    schedule or zero weight are not sampled. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed to the other sources by weight. Documents with no
    words are never sampled. The plan is deterministic for the given rows and ``seed``, with ties
    broken by ``doc_id``.
    """
    size_expr = f"bigint(regexp_count(text, r'{WORD_PATTERN}')) AS size"
    doc_sizes = materialize(
        select_texts(docs, "source").selectExpr("doc_id", SOURCE_KEY, size_expr)
    )
    sources = _with_targets(
        _build_source_stats(doc_sizes, schedules), share, max_epochs
    )
    shuffled = doc_sizes.withColumn("lot", xxhash64("doc_id", lit(seed)))
    doc_offsets = with_offsets(
        shuffled, ["source_key"], ["lot", "doc_id"], "size", "ahead"
    )
    documents = salted_join(materialize(doc_offsets), sources, ["source_key"])

    draws = (
        documents.selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr(
            "*",
            "epoch * source_size + ahead AS served",
            "bigint(round(target)) AS quota",
        )
        .selectExpr("*", "least(size, quota - served) AS words")
        .filter("words > 0")
    )
    scheduled = _with_progress(draws, "(served + words / 2) / quota")
    scheduled = materialize(
        scheduled.select("doc_id", "epoch", "size", "words", "progress")
    )
    return MixPlan(
        documents.select("doc_id", "size", "source_size", "target"),
        with_offsets(
            scheduled, [], ["progress", "doc_id", "epoch"], "words", "position"
        ),
    )


def apply_training_order(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return one row of ``docs`` per draw, range-partitioned and sorted by position.

    Texts are never truncated: a source's last draw is included only if it covers at least half of
    the document.
    """
    draws = mix.draws.filter("2 * words >= size").select("doc_id", "position")
    joined, draw_col = join_attributes_as_struct(
        deduplicate_by_key(docs), draws, "inner"
    )
    return joined.orderBy(f"{draw_col}.position").select(*get_column_refs(docs))


def _build_source_stats(doc_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's size, schedule, cumulative ``demand`` per point and overall weight."""
    weights_expr = (
        "if(size(weights) > 1, weights, array_repeat(coalesce(get(weights, 0), 0), 2))"
    )
    demand_expr = (
        "aggregate(sequence(1, size(weights) - 1), array(0D), "
        "(sums, i) -> array_append(sums, sums[i - 1] + (weights[i - 1] + weights[i]) / 2))"
    )
    return materialize(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(schedules.selectExpr(SOURCE_KEY, "weights"), "source_key", "left")
        .withColumn("weights", expr(weights_expr).cast("array<double>"))
        .withColumn("demand", expr(demand_expr))
        .withColumn("weight", expr("element_at(demand, -1) / (size(demand) - 1)"))
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The words per unit of weight increase until the uncapped sources cover the remaining budget.
    """
    max_words = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= col("weight") * words_per_weight
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * share
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words, col("weight") * words_per_weight)
            )
        words_per_weight = remaining_words / uncapped_weight


def _with_progress(draws: DataFrame, fraction_expr: str) -> DataFrame:
    """Add training ``progress`` by inverting the cumulative demand.

    Finds the schedule segment where demand reaches ``fraction_expr`` of its total, then solves that
    segment's quadratic equation.
    """
    return (
        draws.selectExpr("*", f"{fraction_expr} * element_at(demand, -1) AS wanted")
        .selectExpr(
            "*", "size(filter(demand, reached -> reached < wanted)) - 1 AS stretch"
        )
        .selectExpr(
            "*",
            "wanted - demand[stretch] AS area",
            "weights[stretch] AS height",
            "weights[stretch + 1] - weights[stretch] AS slope",
        )
        .selectExpr(
            "*", "sqrt(greatest(height * height + 2 * slope * area, 0)) AS height_then"
        )
        .selectExpr(
            "*",
            "(stretch + 2 * area / (height + height_then)) / (size(weights) - 1) AS progress",
        )
    )
