"""Impute missing speed limits from similar roads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from milepost.functions.labels import category_label
from milepost.operators.grouping import summarize
from milepost.operators.skew import salted_join
from milepost.runtime import checkpoint_reliably
from milepost.schemas import LINK_ID_COLUMN

# The grouping columns that define each peer group, mapped to its vote weight.
PEER_GROUP_WEIGHTS = {
    ("kommune", "category"): 4.0,
    (LINK_ID_COLUMN,): 3.0,
    ("kommune",): 1.0,
    ("fylke", "category"): 0.5,
    ("category",): 0.5,
    (): 0.1,
}
# Pseudocount added to each group's size to down-weight small groups.
VOTE_SMOOTHING = 1.0
HOLDOUT_CONDITION = "nvdb_id % 5 = 0"


def impute_speed_limits(
    speed_limits: DataFrame, holdout_condition: str = HOLDOUT_CONDITION
) -> DataFrame:
    """Return a ``predicted_limit`` for each object that lacks a limit or is in the holdout set.

    Each of an object's peer groups votes for its members' limits in proportion to their frequency.
    Objects matching ``holdout_condition`` are excluded from the training data.
    """
    roads = speed_limits.filter("nvdb_id IS NOT NULL")
    memberships = (
        roads.selectExpr("*", f"{category_label()} AS category")
        .selectExpr("nvdb_id", "fartsgrense", _explode_peer_groups())
        .filter("peers IS NOT NULL")
    )
    votes = _compute_vote_shares(
        memberships.filter(f"fartsgrense IS NOT NULL AND NOT ({holdout_condition})")
    )
    targets = (
        summarize(roads, ["nvdb_id"], has_limit="count(fartsgrense) > 0")
        .filter(f"NOT has_limit OR ({holdout_condition})")
        .withColumnRenamed("has_limit", "held_out")
    )
    target_memberships = checkpoint_reliably(
        memberships.drop("fartsgrense").distinct().join(targets, "nvdb_id")
    )
    scores = summarize(
        salted_join(target_memberships, votes, ["peers"], "left"),
        ["nvdb_id", "held_out", "candidate"],
        score="round(sum(weight * share), 9)",
    )
    top_candidate_expr = "max((score, candidate)).candidate"
    return checkpoint_reliably(
        summarize(scores, ["nvdb_id", "held_out"], predicted_limit=top_candidate_expr)
    )


def evaluate_imputation(
    predictions: DataFrame,
    speed_limits: DataFrame,
    holdout_condition: str = HOLDOUT_CONDITION,
) -> Row:
    """Return the ``accuracy`` on held-out ``objects``, and a most-frequent-limit ``baseline``."""
    labelled = speed_limits.select("nvdb_id", "fartsgrense").dropna()
    limit_counts = summarize(
        labelled.filter(f"NOT ({holdout_condition})"), ["fartsgrense"], roads="count(*)"
    )
    mode_limit = summarize(
        limit_counts, [], commonest="max((roads, fartsgrense)).fartsgrense"
    ).scalar()
    holdout = labelled.filter(holdout_condition).distinct().join(predictions, "nvdb_id")
    hits = summarize(
        holdout.withColumn("commonest", mode_limit),
        ["nvdb_id"],
        model="int(any(fartsgrense <=> predicted_limit))",
        guess="int(any(fartsgrense <=> commonest))",
    )
    metrics = summarize(
        hits, [], objects="count(*)", accuracy="avg(model)", baseline="avg(guess)"
    )
    return metrics.first()


def _compute_vote_shares(train_df: DataFrame) -> DataFrame:
    """Compute the smoothed vote ``share`` of each ``candidate`` limit within each peer group."""
    limit_counts = summarize(
        train_df, ["peers", "fartsgrense AS candidate"], roads="count(*)"
    )
    group_sizes = summarize(limit_counts, ["peers"], voters="sum(roads)")
    share_expr = f"roads / (voters + {VOTE_SMOOTHING}D) AS share"
    return limit_counts.join(group_sizes, "peers").selectExpr(
        "peers", "candidate", share_expr
    )


def _explode_peer_groups() -> str:
    """Build SQL that emits one row per peer group. The key is null if any grouping column is."""
    entries = []
    for index, (columns, weight) in enumerate(PEER_GROUP_WEIGHTS.items()):
        key_expr = " || '/' || ".join(
            [f"'{index}'", *(f"string({column})" for column in columns)]
        )
        entries.append(f"{key_expr}, {weight}D")
    return f"stack({len(entries)}, {', '.join(entries)}) AS (peers, weight)"
