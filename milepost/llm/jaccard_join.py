"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Under any global ordering of shingles, two similar sets share a shingle in their *prefixes*: all but
the last ``ceil(threshold * size) - 1`` elements of each. Candidates come from an inverted index of
prefixes ordered by ascending document frequency. They must also share a prefix shingle under each
of several independent hash orderings, and only pairs that pass every filter are compared in full.

Large clusters are not expanded into all their pairs. Identical sets are deduplicated first. Each
set is then compared with the most central set of each of its posting lists, which connects near
duplicates with one edge each. A final exhaustive join checks only pairs that are not yet connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.arrays import (
    WordBatch,
    distinct,
    hash_windows,
    mix64,
    ragged_indices,
    slice_batches,
)
from milepost.llm.corpus import (
    join_attributes,
    get_column_refs,
    deduplicate_by_key,
    materialize,
    find_connected_components,
    select_texts,
)
from milepost.llm.parcels import Columns
from milepost.llm.repeats import find_duplicate_candidates, estimate_shard_count
from milepost.operators.graphs import connected_components
from milepost.operators.skew import many_to_many_join, salted_join

BYTES_PER_SHINGLE = 6

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.list_(pa.int64()),
        "prefixes": pa.list_(pa.list_(pa.int64())),
    }
)


class JaccardJoin:
    """A corpus index for finding near-duplicate clusters or individual similar pairs.

    Each document is represented as a set of shingles of ``shingle_words`` words, ASCII-lowercased
    and hashed to 64 bits. A shorter text yields one shingle. A text with no words has an empty set,
    which matches nothing. Two sets match if their Jaccard similarity is at least ``percent`` / 100.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        hash_orders: int = 2,
    ):
        if not 0 < percent <= 100:
            raise ValueError("percent must be above 0 and at most 100.")
        self._percent = percent
        self._sets = _sets(select_texts(docs), shingle_words, percent, hash_orders)
        self._linkable = self._sets.where("digest IS NOT NULL")
        self._leaders = materialize(
            self._linkable.groupBy("digest").agg(F.min("doc_id").alias("node"))
        )
        unique_sets = join_attributes(
            self._linkable, self._leaders.selectExpr("node AS doc_id"), "left_semi"
        )
        self._postings = _build_prefix_postings(unique_sets, percent)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the cluster's smallest id)."""
        centre_edges = materialize(self._links(_pair_with_centres(self._postings)))
        initial_components = connected_components(centre_edges).toDF(
            "doc_id", "component"
        )
        labelled = self._postings.join(initial_components, "doc_id", "left")
        labelled = materialize(
            labelled.withColumn("component", coalesce("component", "doc_id"))
        )
        edges = centre_edges.union(self._links(_pair_across_components(labelled)))
        components = self._leaders.join(
            find_connected_components(edges), "node", "left"
        )
        components = components.selectExpr(
            "digest", "coalesce(component_id, node) AS node"
        )
        return self._per_document(materialize(components), "component_id")

    def representatives(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative`` (min id with the same set)."""
        return self._per_document(self._leaders, "representative")

    def pairs(self) -> DataFrame:
        """Return each similar pair of representatives once, as columns ``a`` and ``b``.

        Output can grow quadratically with cluster size. ``groups`` skips most of these pairs.
        """
        singletons = self._postings.withColumn("component", col("doc_id"))
        return self._links(_pair_across_components(singletons))

    def _links(self, candidates: DataFrame) -> DataFrame:
        return _verified(candidates, self._linkable, self._percent)

    def _per_document(self, by_digest: DataFrame, output_col: str) -> DataFrame:
        members = salted_join(
            self._linkable.select("doc_id", "digest"), by_digest, ["digest"]
        )
        return self._sets.join(members.drop("digest"), "doc_id", "left").selectExpr(
            "doc_id", "n_shingles", f"coalesce(node, doc_id) AS {output_col}"
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    groups = JaccardJoin(docs, shingle_words, percent).groups()
    canonical_ids = materialize(groups.where("doc_id = component_id").select("doc_id"))
    return join_attributes(deduplicate_by_key(docs), canonical_ids, "left_semi").select(
        *get_column_refs(docs)
    )


def _hash_shingles(texts: pa.Array, width: int) -> Columns:
    """Hash word shingles, zero-padding texts shorter than ``width`` words to form one shingle."""
    words = WordBatch(pc.ascii_lower(texts))
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    row, position = ragged_indices(
        np.maximum(words.counts - width + 1, words.counts > 0)
    )
    return (
        hash_windows(padded, width)[words.bounds[row] + row * (width - 1) + position],
        row,
        position,
    )


def _sets(texts: DataFrame, width: int, percent: int, hash_orders: int) -> DataFrame:
    """Compute each set's size and, if it could have a match, its shingles and hash-order prefixes.

    Shingles that occur once in the corpus sort first by frequency. In most documents they fill the
    entire prefix, which then cannot overlap any other, so those sets need not be stored.
    """
    num_shards = estimate_shard_count(texts, BYTES_PER_SHINGLE)
    candidates = find_duplicate_candidates(
        texts, partial(_hash_shingles, width=width), num_shards
    )
    with_counts = join_attributes(
        texts, materialize(candidates.select("doc_id", "n_places"))
    ).fillna(0, "n_places")

    def build_row(doc_id: int, hashes: np.ndarray, num_repeated: int) -> dict:
        shingles = distinct(hashes.view(np.int64))
        prefix_length = len(shingles) * (100 - percent) // 100 + 1
        row = {"doc_id": doc_id, "n_shingles": len(shingles)}
        if len(shingles) and len(hashes) - num_repeated < prefix_length:
            orders = (np.argsort(mix64(shingles ^ seed)) for seed in range(hash_orders))
            row["digest"] = hashlib.blake2b(shingles, digest_size=16).digest()
            row["shingles"] = shingles
            row["prefixes"] = [shingles[order[:prefix_length]] for order in orders]
        return row

    def build_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, row, _ = _hash_shingles(batch["text"], width)
            doc_hashes = np.split(
                hashes, np.searchsorted(row, np.arange(1, len(batch)))
            )
            rows = map(
                build_row,
                batch["doc_id"].to_pylist(),
                doc_hashes,
                batch["n_places"].to_pylist(),
            )
            yield pa.RecordBatch.from_pylist(list(rows), _SHINGLE_SET_SCHEMA)

    return materialize(
        with_counts.mapInArrow(build_batches, from_arrow_schema(_SHINGLE_SET_SCHEMA))
    )


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index of shared prefix shingles under the document frequency ordering.

    If a shingle is the first that two sets share, their overlap is at most ``rest``, the number of
    shingles from that one onward. This gives ``reach``, the maximum size of a matching set.
    """
    exploded = sets.selectExpr(
        "doc_id", "n_shingles AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = materialize(
        exploded.groupBy("shingle").count().where("count > 1")
    )
    suffix_length = (
        "row_number() OVER (PARTITION BY doc_id ORDER BY count DESC, shingle DESC)"
    )
    max_match_size = (
        f"({100 + percent} * rest - {percent} * size) DIV {percent} AS reach"
    )
    return materialize(
        salted_join(exploded, shared_shingles, ["shingle"])
        .selectExpr("*", f"bigint({suffix_length}) AS rest")
        .where(f"100 * rest >= {percent} * size")
        .selectExpr("shingle", "doc_id", "size", "rest", max_match_size)
    )


def _pair_with_centres(postings: DataFrame) -> DataFrame:
    """Pair each posting with its posting list's centre: the set with the fewest rarer shingles."""
    centre = expr("min((size - rest AS rarer, doc_id, size, reach)) AS centre")
    centres = materialize(postings.groupBy("shingle").agg(centre))
    return (
        salted_join(postings, centres, ["shingle"])
        .where(
            "doc_id <> centre.doc_id AND size <= centre.reach AND centre.size <= reach"
        )
        .selectExpr("doc_id AS a", "centre.doc_id AS b")
    )


def _pair_across_components(postings: DataFrame) -> DataFrame:
    """Generate all candidate pairs whose sets have different ``component`` values.

    The larger set of a pair probes for the smaller. It is joined to a posting list's components
    before their members, so its own component is skipped in a single step.
    """
    smaller = postings.where("size <= reach").selectExpr(
        "shingle",
        "component AS other",
        "doc_id AS b",
        "size AS b_size",
        "reach AS b_reach",
    )
    size_bounds = F.min("b_size").alias("least"), F.max("b_reach").alias("most")
    component_bounds = materialize(
        smaller.groupBy("shingle", "other").agg(*size_bounds)
    )
    probes = many_to_many_join(postings, component_bounds, ["shingle"]).where(
        "component <> other AND least <= least(size, reach) AND size <= most"
    )
    return (
        many_to_many_join(materialize(probes), smaller, ["shingle", "other"])
        .where("b_size < size OR b_size = size AND b < doc_id")
        .where("b_size <= reach AND size <= b_reach")
        .selectExpr("doc_id AS a", "b")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that pass every hash-order prefix filter and meet the Jaccard threshold."""

    def filter_pairs(pairs: DataFrame, column: str, condition: str) -> DataFrame:
        pairs = materialize(pairs)
        if pairs.isEmpty():
            return pairs
        for side in "ab":
            side_sets = sets.selectExpr(f"doc_id AS {side}", f"{column} AS of_{side}")
            pairs = salted_join(pairs, side_sets.hint("merge"), [side])
        return pairs.where(condition).select("a", "b")

    prefixes_overlap = (
        "forall(zip_with(of_a, of_b, (x, y) -> arrays_overlap(x, y)), met -> met)"
    )
    overlap_size = "bigint(size(array_intersect(of_a, of_b)))"
    is_similar = f"{100 + percent} * {overlap_size} >= {percent} * bigint(size(of_a) + size(of_b))"
    return filter_pairs(
        filter_pairs(pairs.distinct(), "prefixes", prefixes_overlap),
        "shingles",
        is_similar,
    )
