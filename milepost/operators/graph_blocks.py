"""Graph algorithms that each task runs locally on one bounded-size block of a graph."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from milepost.runtime import register_module_by_value

register_module_by_value(__name__)

_UNREACHED = np.iinfo(np.int64).max


def block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find connected components in an edge block, using each one's lowest-ranked node as ``root``.

    Components merge iteratively. ``place`` is a node's index in an order that keeps each component
    contiguous.
    """
    edge_batches = list(batches)
    if not edge_batches:
        return
    edges = pa.Table.from_batches(edge_batches)
    a, b, a_rank, b_rank = (
        edges[name].to_numpy() for name in ("a", "b", "a_rank", "b_rank")
    )
    nodes, first_idx, endpoints = np.unique(
        np.r_[a, b], return_index=True, return_inverse=True
    )
    rank_order = np.argsort(np.r_[a_rank, b_rank][first_idx], kind="stable")
    nodes = nodes[rank_order]
    endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

    parent = np.arange(len(nodes))
    order = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        order = order[np.argsort(parent[order], kind="stable")]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[parent], "place": np.argsort(order)}
    )


def block_improvements(block: pa.Table) -> pa.Table:
    """Propagate distance labels through a block of memberships and return those that improved."""
    nodes, node_idx = np.unique(block["node"].to_numpy(), return_inverse=True)
    groups, group_idx = np.unique(block["group"].to_numpy(), return_inverse=True)
    is_labelled = block["hops"].is_valid()
    labelled = block.filter(is_labelled)
    frontier = node_idx[is_labelled.to_numpy()]
    sources, source_idx = np.unique(labelled["source"].to_numpy(), return_inverse=True)

    # Encode each label as a single integer that sorts by hops, then by source.
    hop_cost = max(len(sources), 1)
    initial_labels = np.full(len(nodes), _UNREACHED)
    initial_labels[frontier] = (
        labelled["hops"].to_numpy().astype(np.int64) * hop_cost + source_idx
    )
    node_labels = initial_labels.copy()
    group_labels = np.full(len(groups), _UNREACHED)
    relax_to_groups = _make_relaxation_step(
        node_idx, node_labels, group_idx, group_labels, cost=hop_cost
    )
    relax_to_nodes = _make_relaxation_step(
        group_idx, group_labels, node_idx, node_labels, cost=0
    )
    frontier = np.unique(frontier)
    while frontier.size:
        frontier = relax_to_nodes(relax_to_groups(frontier))

    is_improved = node_labels < initial_labels
    hops, best_source_idx = np.divmod(node_labels[is_improved], hop_cost)
    return pa.table(
        {
            "node": nodes[is_improved],
            "hops": hops.astype(np.int32),
            "source": sources[best_source_idx],
            "finder": pa.repeat(block["block"][0], len(hops)),
        }
    )


def _make_relaxation_step(
    src: np.ndarray,
    src_labels: np.ndarray,
    dst: np.ndarray,
    dst_labels: np.ndarray,
    cost: int,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that relaxes a frontier's outgoing edges and returns the updated nodes."""
    dst = dst[np.argsort(src)]
    degrees = np.bincount(src)
    end_offsets = np.cumsum(degrees)

    def relax(frontier: np.ndarray) -> np.ndarray:
        counts = degrees[frontier]
        edge_idx = np.repeat(
            end_offsets[frontier] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        targets = dst[edge_idx]
        candidate_labels = np.repeat(src_labels[frontier] + cost, counts)
        updated = np.unique(targets[candidate_labels < dst_labels[targets]])
        np.minimum.at(dst_labels, targets, candidate_labels)
        return updated

    return relax
