"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

Each hash table randomly projects a vector into several 8-dimensional blocks, applies a random shift
to each block, and quantizes it to the nearest lattice point. The routing blocks assign the vector
to a task. The remaining blocks use multi-probe lookup, which also checks the nearest neighbouring
cells. Vector b is a candidate for vector a if their routing keys match and a probes b's cell in
every remaining block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

# Per-coordinate standard deviation of the difference between two projected vectors at the
# similarity threshold.
NOISE = 0.15
PROBED_BLOCKS = 2
NEIGHBOURS = 4
CALIBRATION_PAIRS = 20_000
# Period of the lattice along each axis.
PERIOD = 2


def _shortest_vectors() -> np.ndarray:
    """Return the 240 offsets from a lattice point to its nearest neighbours."""
    integers = np.array([*product((-1, 0, 1), repeat=8)])
    half_integers = np.array([*product((-0.5, 0.5), repeat=8)])
    return np.vstack(
        [
            integers[np.abs(integers).sum(axis=1) == 2],
            half_integers[half_integers.sum(axis=1) % 2 == 0],
        ]
    )


NEIGHBOUR_OFFSETS = _shortest_vectors()


def find_nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point for each 8-dimensional row.

    E8 consists of the integer points with an even sum (D8) and the same points shifted by 0.5.
    """

    def round_to_even_sum(points: np.ndarray) -> np.ndarray:
        rounded = np.rint(points)
        odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
        max_error_dim = np.abs(points - rounded)[odd_rows].argmax(axis=1)
        rounded[odd_rows, max_error_dim] += np.where(
            points[odd_rows, max_error_dim] < rounded[odd_rows, max_error_dim], -1, 1
        )
        return rounded

    integer_points = round_to_even_sum(points)
    shifted_points = round_to_even_sum(points - 0.5) + 0.5
    errors = [
        np.square(points - candidate).sum(axis=1, keepdims=True)
        for candidate in (integer_points, shifted_points)
    ]
    return np.where(errors[0] <= errors[1], integer_points, shifted_points)


def get_probe_cells(points: np.ndarray) -> np.ndarray:
    """Return each 8-dimensional row's cell hash, followed by the hashes of the nearest cells."""
    cells = find_nearest_points(points)
    scores = (points - cells) @ NEIGHBOUR_OFFSETS.T
    hashes = [_encode_cells(cells)]
    for _ in range(NEIGHBOURS):
        nearest_idx = scores.argmax(axis=1)
        scores[np.arange(len(points)), nearest_idx] = -np.inf
        hashes.append(_encode_cells(cells + NEIGHBOUR_OFFSETS[nearest_idx]))
    return np.column_stack(hashes)


def _encode_cells(cells: np.ndarray) -> np.ndarray:
    factors = np.cumprod(np.full(cells.shape[1], 0x5851F42D4C957F2D))
    return (2 * cells).astype(np.int64) @ factors


@dataclass(frozen=True)
class HashTables:
    """A family of LSH tables. Projections are derived from ``seed`` rather than stored."""

    count: int
    routing_blocks: int
    scale: float
    seed: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, num_routes: float, seed: int
    ) -> HashTables:
        """Choose enough blocks for ``num_routes`` and enough tables for ``recall`` at ``threshold``.

        Under a Gaussian projection, the collision probability of two vectors depends only on their
        cosine similarity, so an estimate from random pairs holds for any dataset.
        """
        cosine = min(threshold, 0.999)
        scale = NOISE / math.sqrt(2 - 2 * cosine)
        rng = np.random.default_rng(seed)
        query, unrelated = scale * rng.standard_normal((2, CALIBRATION_PAIRS, 8))
        similar = cosine * query + math.sqrt(1 - cosine**2) * unrelated
        shift = rng.uniform(0, PERIOD, query.shape)
        query, similar, unrelated = (
            get_probe_cells(points + shift) for points in (query, similar, unrelated)
        )
        random_collision_prob = np.clip(
            np.mean(query[:, 0] == unrelated[:, 0]), 1 / CALIBRATION_PAIRS, 0.9
        )
        blocks = max(
            1,
            math.ceil(math.log(max(num_routes, 1)) / -math.log(random_collision_prob)),
        )
        route_hit_prob = np.mean(query[:, 0] == similar[:, 0])
        probe_hit_prob = np.mean((query == similar[:, :1]).any(axis=1))
        table_recall = route_hit_prob**blocks * probe_hit_prob**PROBED_BLOCKS
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-table_recall)),
            blocks,
            scale,
            seed,
        )

    def routes(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return one routing key per vector, hashed from all of its routing blocks."""
        points = self._project(unit_vectors, table, part=0, blocks=self.routing_blocks)
        return _encode_cells(find_nearest_points(points).reshape(len(unit_vectors), -1))

    def probes(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the cell hashes to probe per vector and block, with the vector's own cell first."""
        points = self._project(unit_vectors, table, part=1, blocks=PROBED_BLOCKS)
        return get_probe_cells(points).reshape(len(unit_vectors), PROBED_BLOCKS, -1)

    def _project(
        self, unit_vectors: np.ndarray, table: int, part: int, blocks: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table, part])
        projection = rng.standard_normal((unit_vectors.shape[1], 8 * blocks))
        shift = rng.uniform(0, PERIOD, 8 * blocks)
        return (unit_vectors @ projection * self.scale + shift).reshape(-1, 8)
