"""Find near-duplicate embeddings with lattice-based locality-sensitive hashing (LSH).

Vectors that collide in the ``lattice`` hash tables form candidate pairs, which are verified by
cosine similarity. Pairs are never shuffled. Each task emits a match count per vector, counting a
pair only in the first table that finds it, and one edge per vector to keep components connected.

Routes are hashed into buckets. An oversized bucket, such as one with a large cluster of near
duplicates, is split into chunks. Each pair of chunks is processed as a separate *tile*, which keeps
tasks small without missing any pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from milepost.llm.arrays import to_list_array, mix64, ragged_indices
from milepost.llm.corpus import (
    deduplicate_by_key,
    materialize,
    find_connected_components,
)
from milepost.llm.lattice import HashTables
from milepost.operators.grouping import summarize
from milepost.operators.skew import salted_join

MIN_ROWS_TO_PROBE = 128

_BUCKET_KEYS = ["table", "length", "bucket"]
_DIGEST = "concat(xxhash64(embedding), ':', xxhash64(1, embedding))"
_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) "
    "AND exists(embedding, x -> x <> 0)"
)


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.97,
    chunk_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows by cosine similarity, computed in double precision.

    A pair exactly at ``threshold`` is found with probability ``recall``, more similar pairs with
    higher probability, and identical vectors always. Pairs below the threshold never match. A
    vector has no matches if it is null, empty or zero, or has a null or non-finite element. Vectors
    of different dimensions never match.

    Returns ``vec_id``, ``n_links`` (the number of other rows it matches), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (true for the row with that id).
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    rows = deduplicate_by_key(
        vectors.select("vec_id", "embedding"), "vec_id"
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"if({_IS_VALID_EMBEDDING}, {_DIGEST}, NULL) AS digest",
    )
    unique_vectors = materialize(
        summarize(
            rows.filter("digest IS NOT NULL"),
            ["digest"],
            node="min(vec_id)",
            copies="count(*)",
            embedding="first(embedding)",
        )
    )
    num_chunks = unique_vectors.count() / chunk_rows
    tables = HashTables.tuned(threshold, recall, num_chunks, seed)

    def process_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, tables, threshold)

    tiles = _assign_tiles(
        unique_vectors.drop("digest"), tables, int(4 * num_chunks) + 1, chunk_rows
    )
    tiles = tiles.groupBy(*_BUCKET_KEYS, "first_chunk", "second_chunk")
    matches = materialize(
        tiles.applyInArrow(process_tile, "node bigint, links bigint, root bigint")
    )
    edges = (
        matches.filter("node <> root").selectExpr("node AS a", "root AS b").distinct()
    )
    results = (
        unique_vectors.join(
            summarize(matches, ["node"], links="sum(links)"), "node", "left"
        )
        .join(find_connected_components(edges), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component_id, node) AS component_id",
        )
    )
    members = materialize(
        rows.selectExpr("vec_id", "coalesce(digest, string(vec_id)) AS digest")
    )
    return salted_join(members, materialize(results), ["digest"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) = vec_id AS kept",
    )


def _assign_tiles(
    vectors: DataFrame, tables: HashTables, num_buckets: int, chunk_rows: int
) -> DataFrame:
    """Replicate each vector once per hash table and, in oversized buckets, once per chunk."""
    schema = vectors.selectExpr("*", "array(bigint(NULL)) AS routes").schema
    routed = materialize(vectors.mapInArrow(partial(_with_routes, tables), schema))
    routed = routed.selectExpr(
        "* EXCEPT (routes)", "posexplode(routes) AS (table, route)"
    )
    routed = routed.selectExpr(
        "*",
        "size(embedding) AS length",
        f"pmod(xxhash64(route), {num_buckets}) AS bucket",
    )
    chunk_counts = summarize(
        routed, _BUCKET_KEYS, chunks=f"ceil(count(*) / {chunk_rows})"
    )
    return (
        salted_join(
            routed, materialize(chunk_counts.filter("chunks > 1")), _BUCKET_KEYS, "left"
        )
        .fillna(1, "chunks")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), chunks) AS chunk",
            "explode(sequence(0, chunks - 1)) AS other",
        )
        .selectExpr(
            "* EXCEPT (chunks, other)",
            "least(chunk, other) AS first_chunk",
            "greatest(chunk, other) AS second_chunk",
        )
    )


def _with_routes(
    tables: HashTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["embedding"].value_lengths()
        for dim in pc.unique(dims):
            dim_batch = batch.filter(pc.equal(dims, dim))
            unit_vectors = _normalize_embeddings(dim_batch["embedding"])
            routes = np.column_stack(
                [tables.routes(unit_vectors, n) for n in range(tables.count)]
            )
            offsets = tables.count * np.arange(len(dim_batch) + 1)
            yield dim_batch.append_column(
                "routes", to_list_array(offsets, routes.ravel())
            )


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _link_tile(tile: pa.Table, tables: HashTables, threshold: float) -> pa.Table:
    """Return the match count and component ``root`` of each vector with new matches in the tile."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    is_single_chunk = tile["first_chunk"][0] == tile["second_chunk"][0]
    sides = nodes if is_single_chunk else tile["chunk"].to_numpy()
    unit_vectors = _normalize_embeddings(tile["embedding"])
    table_idx = tile["table"][0].as_py()
    cells = _compute_cell_keys(
        tile["route"].to_numpy(), tables.probes(unit_vectors, table_idx)
    )
    a, b = _find_similar_pairs(unit_vectors, cells, sides, threshold)
    for earlier_idx in range(table_idx):
        if len(a):
            is_new = ~_found_in_other_table(unit_vectors, a, b, tables, earlier_idx)
            a, b = a[is_new], b[is_new]

    match_counts = np.zeros(len(nodes), np.int64)
    np.add.at(match_counts, a, copies[b])
    np.add.at(match_counts, b, copies[a])
    matched = np.flatnonzero(match_counts)
    roots = _find_roots(a, b, len(nodes))[matched]
    return pa.table(
        {"node": nodes[matched], "links": match_counts[matched], "root": nodes[roots]}
    )


def _compute_cell_keys(routes: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Hash each vector's route with every combination of its probes. Its own cell comes first."""
    cells = mix64(routes)[:, None]
    for block in probes.transpose(1, 0, 2):
        cells = mix64(cells[:, :, None] + block[:, None, :].view(np.uint64)).reshape(
            len(routes), -1
        )
    return cells


def _find_similar_pairs(
    unit_vectors: np.ndarray, cells: np.ndarray, sides: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs a < b from different ``sides`` where a probes b's cell and cosine >= threshold."""
    cell_order = np.argsort(cells[:, 0])
    low, high = (
        np.searchsorted(cells[cell_order, 0], cells, side) for side in ("left", "right")
    )

    pairs = []
    for start in range(0, len(unit_vectors), MIN_ROWS_TO_PROBE):
        rows = slice(start, start + MIN_ROWS_TO_PROBE)
        probe, offset = ragged_indices((high[rows] - low[rows]).ravel())
        a = start + probe // cells.shape[1]
        b = cell_order[low[rows].ravel()[probe] + offset]
        is_candidate = (a < b) & (sides[a] != sides[b])
        a, b = a[is_candidate], b[is_candidate]
        unique_b, inverse = np.unique(b, return_inverse=True)
        is_similar = (unit_vectors[rows] @ unit_vectors[unique_b].T)[
            a - start, inverse
        ] >= threshold
        pairs.append((a[is_similar].astype(np.int32), b[is_similar].astype(np.int32)))
    return tuple(map(np.concatenate, zip(*pairs)))


def _found_in_other_table(
    unit_vectors: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    tables: HashTables,
    table_idx: int,
) -> np.ndarray:
    """Return a mask of the pairs that also collide in hash table ``table_idx``."""
    in_pair = np.zeros(len(unit_vectors), bool)
    in_pair[a] = in_pair[b] = True
    compact_idx = (np.cumsum(in_pair) - 1).astype(np.int32)
    unit_vectors, a, b = unit_vectors[in_pair], compact_idx[a], compact_idx[b]
    routes = tables.routes(unit_vectors, table_idx)
    collides = routes[a] == routes[b]
    for block in tables.probes(unit_vectors, table_idx).transpose(1, 2, 0):
        primary_cells = block[0][b]
        collides &= np.logical_or.reduce([cell[a] == primary_cells for cell in block])
    return collides


def _find_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest index in each vector's connected component, using union-find."""
    parent = np.arange(num_nodes, dtype=np.int32)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return parent
