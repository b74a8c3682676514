"""Connected components and shortest paths for high-diameter graphs, such as road networks.

Shuffling once per hop would take as many iterations as the longest road has links. Instead, the
graph is partitioned into blocks of bounded size, each block is processed locally, and only
cross-block work is left for the next iteration. Each iteration is staged to shared storage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.literals import is_in
from milepost.operators.graph_blocks import block_improvements, block_roots
from milepost.operators.grouping import summarize
from milepost.operators.skew import HotGroups, broadcast_join, salted_join
from milepost.runtime import get_max_group_rows, get_parallelism, release_staged, stage

# Maximum number of edges or memberships that a task holds in memory.
MAX_BLOCK_SIZE = 2_000_000
# Minimum block size, as a multiple of the per-group row limit. More blocks mean more iterations.
MIN_BLOCK_SIZE_IN_GROUPS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, a member's id."""
    return _compute_merge_paths(edges).selectExpr("node", "trail[0] AS component")


def find_nearest_sources(groups: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Ties go to the lowest source id. ``groups`` has a ``group`` id and its distinct ``nodes``, which
    are all one hop apart; the pairwise edges are never materialized. ``sources`` holds distinct
    ``node`` values. ``groups`` is read more than once, so stage it if it is expensive to compute.
    """
    groups = groups.filter("size(nodes) > 1")
    num_memberships = summarize(
        groups, [], size="coalesce(sum(size(nodes)), 0)"
    ).first()["size"]
    num_blocks = _choose_block_count(groups.sparkSession, num_memberships)
    labels = sources.selectExpr("node", "0 AS hops", "node AS source")
    memberships = stage(
        _assign_blocks_by_component(groups, num_blocks, num_memberships // num_blocks)
    )
    hot_nodes = HotGroups.find(memberships, ["node"])
    node_blocks = stage(memberships.select("node", "block").distinct())
    active_memberships = memberships
    while True:
        candidates = _relax_labels(hot_nodes.join(active_memberships, labels, "left"))
        best_candidates = summarize(
            candidates, ["node"], best="min((hops, source, finder))"
        )
        updates = stage(best_candidates.select("node", "best.*"))
        previous_labels = labels
        labels = stage(
            previous_labels.join(updates, "node", "left_anti").union(
                updates.drop("finder")
            )
        )
        cross_block_updates = node_blocks.join(updates, "node").filter(
            "block <> finder"
        )
        stale_blocks = [
            row["block"]
            for row in cross_block_updates.select("block").distinct().collect()
        ]
        release_staged(previous_labels, updates)
        if not stale_blocks:
            return labels
        active_memberships = memberships.filter(is_in("block", stale_blocks))


def _compute_merge_paths(edges: DataFrame) -> DataFrame:
    """Return the merge path of each ``node`` in the ``trail`` column.

    A path holds the node's component, followed by its position in each merge, latest first.

    Each iteration contracts the connected nodes within every block. Nodes shared by several blocks
    add edges between their roots, and these edges form the next, smaller graph. Roots are chosen by
    a random rank that is reseeded on every iteration, so a constant fraction of the nodes is
    expected to be eliminated each time, regardless of the id distribution.
    """
    merge_history = []
    edges = stage(edges)
    while True:
        seed = len(merge_history)
        num_blocks = _choose_block_count(edges.sparkSession, edges.count())
        partitioned = (
            edges.repartitionByRange(num_blocks, "a", "b")
            if num_blocks > 1
            else edges.coalesce(1)
        )
        ranked = partitioned.selectExpr(
            "a",
            "b",
            *(f"xxhash64({endpoint}, {seed}) AS {endpoint}_rank" for endpoint in "ab"),
        )
        roots = stage(
            ranked.mapInArrow(block_roots, "node bigint, root bigint, place bigint")
        )
        release_staged(edges)
        if num_blocks == 1:
            break
        best_roots = summarize(
            roots, ["node"], best=f"min((xxhash64(root, {seed}), root, place))"
        )
        leaders = stage(
            best_roots.selectExpr("node", "best.root AS leader", "best.place")
        )
        merge_history.append(leaders)
        cross_block_edges = roots.join(leaders, "node").filter("root <> leader")
        edges = stage(
            cross_block_edges.selectExpr("leader AS a", "root AS b").distinct()
        )
        release_staged(roots)

    paths = roots.selectExpr("node", "array(root, place) AS trail")
    for leaders in reversed(merge_history):
        joined = salted_join(leaders, paths.toDF("leader", "trail"), ["leader"], "left")
        extended_path_expr = (
            "array_append(coalesce(trail, array(leader)), place) AS trail"
        )
        previous_paths = paths
        paths = stage(joined.selectExpr("node", extended_path_expr))
        release_staged(previous_paths, leaders)
    return paths


def _choose_block_count(spark: SparkSession, num_rows: int) -> int:
    """Choose a block count that uses the cluster's parallelism without tiny or oversized blocks."""
    target_parallelism = min(
        get_parallelism(spark),
        math.ceil(num_rows / (MIN_BLOCK_SIZE_IN_GROUPS * get_max_group_rows(spark))),
    )
    return max(target_parallelism, math.ceil(num_rows / MAX_BLOCK_SIZE), 1)


def _assign_blocks_by_component(
    groups: DataFrame, num_blocks: int, block_size: int
) -> DataFrame:
    """Assign memberships to blocks, splitting only the components larger than ``block_size``.

    Those are range-partitioned by merge path, which colocates neighbours regardless of their ids.
    """
    keyed_groups = groups.selectExpr("group", "nodes", "array_min(nodes) AS node")
    star_edges = keyed_groups.selectExpr(
        "node AS a", "explode(array_remove(nodes, node)) AS b"
    )
    paths = _compute_merge_paths(star_edges).selectExpr("*", "trail[0] AS component")
    groups_with_paths = stage(salted_join(keyed_groups, paths, ["node"]))
    component_sizes = summarize(
        groups_with_paths, ["component"], size="sum(size(nodes))"
    )
    # Safe to broadcast: at most num_blocks components can exceed the block size.
    oversized = component_sizes.filter(f"size > {block_size}")
    return (
        broadcast_join(groups_with_paths, oversized, ["component"])
        .selectExpr("*", "if(size IS NULL, NULL, (trail, node, group)) AS cut")
        .repartitionByRange(num_blocks, "component", "cut")
        .selectExpr("spark_partition_id() AS block", "group", "explode(nodes) AS node")
    )


def _relax_labels(labelled_memberships: DataFrame) -> DataFrame:
    return labelled_memberships.groupBy("block").applyInArrow(
        block_improvements, "node bigint, hops int, source bigint, finder int"
    )
