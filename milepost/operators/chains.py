"""Linked-list traversal, such as following pagination links."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from milepost.operators.grouping import summarize
from milepost.operators.skew import find_hot_keys, split_by_keys
from milepost.runtime import run_concurrently, release_staged, stage

# Chains with at most this many links are traversed as an array within a single row.
SHORT_CHAIN_LINKS = 256

_NODE_KEYS = ["chain", "node"]


def follow_chains(
    starts: DataFrame, links: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """Traverse each chain from start to end, stopping after ``max_steps`` if given.

    ``starts`` has one row per ``chain``, with its first ``node`` and initial ``step`` number.
    ``links`` has ``chain``, ``node``, a nullable ``next`` node and a ``detail`` struct, and is read
    more than once. Duplicate nodes resolve to the row with the lowest ``detail``.

    Returns one row per visited node. A node without a link ends the traversal with null ``next``
    and ``detail``. ``closes_loop`` flags a cycle: a final node whose ``next`` was already visited.
    """
    long_chains = find_hot_keys(links, ["chain"], SHORT_CHAIN_LINKS)
    if long_chains is None:
        paths = _follow_chains_in_arrays(starts, links)
    else:
        long_links, short_links = split_by_keys(links, long_chains)
        short_paths = _follow_chains_in_arrays(
            starts.join(long_chains, "chain", "left_anti"), short_links
        )
        long_starts = starts.join(long_chains, "chain", "left_semi")
        paths = short_paths.union(
            _follow_chains_by_pointer_doubling(long_starts, long_links, max_steps)
        )
    if max_steps is not None:
        paths = paths.filter(f"distance < {max_steps:d}")
    return paths.selectExpr(
        *_NODE_KEYS,
        "step + distance AS step",
        "link.next",
        "link.detail",
        "is_last AND link.next IS NOT NULL AS closes_loop",
    )


def _follow_chains_in_arrays(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Collect each short chain into an array and traverse it, using a single shuffle."""

    def lookup_link(node: str) -> str:
        return f"get(links, int(array_position(nodes, {node})) - 1)"

    link_arrays = summarize(
        links, ["chain"], links="sort_array(collect_list((detail, node, next)))"
    )
    extend_expr = f"array_compact(array_union(path, array({lookup_link('element_at(path, -1)')}.next)))"
    node_expr = f"(at AS node, i AS distance, {lookup_link('at')} AS link, i + 1 = size(path) AS is_last)"
    path_expr = f"""aggregate(
        coalesce(nodes, array()),
        array(node),
        (path, turn) -> {extend_expr},
        path -> transform(path, (at, i) -> {node_expr}))"""
    return (
        starts.join(link_arrays.selectExpr("*", "links.node AS nodes"), "chain", "left")
        .selectExpr("chain", "step", f"inline({path_expr})")
        .select(*_NODE_KEYS, "step", "distance", "link", "is_last")
    )


def _follow_chains_by_pointer_doubling(
    starts: DataFrame, links: DataFrame, max_steps: int | None
) -> DataFrame:
    """Traverse chains by pointer doubling, which covers n links in log2(n) iterations."""
    links = stage(summarize(links, _NODE_KEYS, link="min((detail, node, next))"))
    jumps = links.selectExpr(*_NODE_KEYS, "link.next AS target").filter(
        "target IS NOT NULL"
    )
    visited = starts.selectExpr(*_NODE_KEYS, "step", "0 AS distance")
    stride = 1
    while True:
        jump_targets = visited.join(jumps, _NODE_KEYS).selectExpr(
            "chain", "target", "step", f"distance + {stride}"
        )
        next_visited = summarize(
            visited.union(jump_targets), [*_NODE_KEYS, "step"], distance="min(distance)"
        )
        next_jumps = jumps.toDF("chain", "origin", "node").join(jumps, _NODE_KEYS)
        previous_dfs = visited, jumps
        visited, jumps = run_concurrently(
            links.sparkSession,
            partial(stage, next_visited),
            partial(stage, next_jumps.selectExpr("chain", "origin AS node", "target")),
        )
        release_staged(*previous_dfs)
        stride *= 2
        reached_max_steps = max_steps is not None and stride > max_steps
        if reached_max_steps or visited.filter(f"distance = {stride - 1}").count() == 0:
            break
    last_nodes = summarize(
        visited, ["chain"], node="max_by(node, distance)", is_last="true"
    )
    return (
        visited.join(links, _NODE_KEYS, "left")
        .join(last_nodes, _NODE_KEYS, "left")
        .selectExpr(
            *_NODE_KEYS, "step", "distance", "link", "is_last IS NOT NULL AS is_last"
        )
    )
