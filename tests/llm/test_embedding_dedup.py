"""Test lattice hashing against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from milepost.llm import plans
from milepost.llm.embedding_dedup import group_similar_embeddings
from milepost.llm.lattice import NEIGHBOUR_OFFSETS, find_nearest_points
from tests.llm.corpora import collect_by_id, stored
from tests.support import make_df


def make_embeddings_df(spark, vectors, element_type="double"):
    rows = [(n, None if v is None else list(v)) for n, v in enumerate(vectors)]
    return make_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    ).repartition(3)


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_to_cosine(rng, unit_vectors, cosine):
    """Return a random vector with exactly the given cosine similarity to each unit vector."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def count_exact_neighbours(matrix):
    return (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9).sum(axis=1) - 1


def collect_column(df, column):
    return np.array(
        [row[column] for _, row in sorted(collect_by_id(df, "vec_id").items())]
    )


def test_decoding_returns_nearest_lattice_point():
    points = 3 * np.random.default_rng(1).standard_normal((2000, 8))
    nearest = find_nearest_points(points)
    assert (
        NEIGHBOUR_OFFSETS.shape == (240, 8)
        and (np.square(NEIGHBOUR_OFFSETS).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        (nearest - nearest[:, :1]) % 1 == 0
    ).all()
    assert ((points - nearest) @ NEIGHBOUR_OFFSETS.T <= 1).all()


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.standard_normal((1000, 64)))
    above_threshold = rotate_to_cosine(rng, originals[:700], 0.90001)
    below_threshold = rotate_to_cosine(rng, originals[700:], 0.89999)
    matrix = np.vstack([originals, above_threshold, below_threshold]) * rng.uniform(
        0.1, 9, (2000, 1)
    )
    link_counts = collect_column(
        group_similar_embeddings(make_embeddings_df(spark, matrix)), "n_links"
    )
    assert (link_counts <= count_exact_neighbours(matrix)).all()
    assert link_counts.sum() >= 0.94 * count_exact_neighbours(matrix).sum()


def test_chunked_cluster_counts_each_link_once(spark, split_groups):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.standard_normal((300, 32)))
    cluster = rotate_to_cosine(rng, base_vectors[[7] * 250], 0.995)
    matrix = np.vstack([base_vectors, cluster, cluster[:40], cluster[[0] * 60]])
    result_df = group_similar_embeddings(
        make_embeddings_df(spark, matrix), chunk_rows=64
    )
    assert (
        collect_column(result_df, "n_links").tolist()
        == count_exact_neighbours(matrix).tolist()
    )
    assert collect_column(result_df, "component_id").tolist() == [
        *range(300),
        *[7] * 350,
    ]


def test_grouping_is_transitive_and_invalid_vectors_have_no_links(spark):
    chain = [[np.cos(angle), np.sin(angle)] for angle in np.arange(6) * 0.25]
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 0.0]] * 2
    extreme = [[0.0, 0.0, 1e300], [0.0, 0.0, 1e-300], [1.0, 0.0, 0.0]]
    result_df = group_similar_embeddings(
        make_embeddings_df(spark, [*chain, *invalid, *extreme])
    )
    assert collect_column(result_df, "n_links").tolist() == [
        1,
        2,
        2,
        2,
        2,
        1,
        *[0] * 12,
        1,
        1,
        0,
    ]
    assert collect_column(result_df, "component_id").tolist() == [
        *[0] * 6,
        *range(6, 18),
        18,
        18,
        20,
    ]
    assert collect_column(result_df, "kept").tolist() == [
        True,
        *[False] * 5,
        *[True] * 13,
        False,
        True,
    ]


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        group_similar_embeddings(make_embeddings_df(spark, []), threshold=0)


def test_plan_matches_brute_force_on_sample_data(spark, sample_folder):
    rows = sorted(stored(sample_folder, "embeddings"), key=lambda row: row["vec_id"])
    expected = count_exact_neighbours(np.array([row["embedding"] for row in rows]))
    actual = collect_column(plans.embedding_dedup(spark, sample_folder), "n_links")
    assert actual.tolist() == expected.tolist()
