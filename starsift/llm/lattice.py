"""Locality-sensitive hashing of unit vectors with the E8 lattice.

Each hash table projects a vector onto several blocks of eight random directions and decodes each
block to its nearest lattice point (Conway and Sloane, 1982). Together these points identify the
vector's base cell. For each block, the neighbouring cell with the closest boundary is also probed.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np

from starsift.llm.arrays import mix64

# The E8 root vectors: offsets from a lattice point to its 240 nearest neighbours.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Projections are scaled so that a pair at the threshold differs by this much (RMS) per coordinate.
_SPREAD = 0.15
_MIN_DISTANCE = 1e-3
_MAX_BLOCKS = 10
_FALSE_POSITIVES_PER_TABLE = 0.1
_TRIALS = 20_000


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point for each row of eight coordinates."""
    integer = _nearest_even(points)
    half_integer = _nearest_even(points - 0.5) + 0.5
    use_integer = np.square(points - integer).sum(axis=1) <= np.square(
        points - half_integer
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


class LatticeTables:
    """LSH tables sized so that a pair at ``min_cosine`` collides with probability ``recall``.

    Larger datasets need more blocks per table to limit false positives, and more tables to
    compensate. Recall is therefore independent of the number of vectors.
    """

    def __init__(self, min_cosine: float, recall: float, n_vectors: int, seed: int = 0):
        self.seed = seed
        self.scale = _SPREAD / max(math.sqrt(2 - 2 * min_cosine), _MIN_DISTANCE)
        near_probs = _block_collision_probabilities(_SPREAD)
        unrelated_probs = _block_collision_probabilities(self.scale * math.sqrt(2))
        self.n_blocks = 1
        while self.n_blocks < _MAX_BLOCKS:
            if (
                n_vectors * self._meeting_chance(*unrelated_probs)
                <= _FALSE_POSITIVES_PER_TABLE
            ):
                break
            self.n_blocks += 1
        self.n_tables = math.ceil(
            math.log(1 - recall, 1 - self._meeting_chance(*near_probs))
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit hashes of the base and probed cells for each unit vector."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        cell_hashes = []
        for _ in range(self.n_tables):
            directions = rng.normal(
                0, self.scale, (unit_vectors.shape[1], self.n_blocks * 8)
            )
            shifted = unit_vectors @ directions + rng.uniform(0, 2, self.n_blocks * 8)
            weights = rng.integers(0, 2**64, (self.n_blocks, 9), np.uint64)
            base, probe = (
                _hash_points(cell, weights)
                for cell in _nearest_and_probe_points(shifted.reshape(-1, 8))
            )
            base_cell_hash = base.sum(axis=1, keepdims=True)
            cell_hashes += [base_cell_hash, base_cell_hash - base + probe]
        return np.hstack(cell_hashes)

    def _meeting_chance(self, base_prob: float, probe_prob: float) -> float:
        """Lower-bound a table's collision probability: all blocks match, at most one via a probe."""
        return base_prob ** (self.n_blocks - 1) * (
            base_prob + self.n_blocks * probe_prob
        )


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer point with an even coordinate sum for each row."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dims = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        points[odd_rows, max_error_dims] >= rounded[odd_rows, max_error_dims], 1, -1
    )
    return rounded


def _nearest_and_probe_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nearest = nearest_points(points)
    return nearest, nearest + ROOTS[((points - nearest) @ ROOTS.T).argmax(axis=1)]


def _hash_points(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    doubled = (2 * points).astype(np.int64).view(np.uint64).reshape(-1, len(weights), 8)
    return mix64((doubled * weights[:, :8]).sum(axis=2) + weights[:, 8])


def _block_collision_probabilities(spread: float) -> tuple[float, float]:
    """Estimate the base-cell and probe-only collision probabilities at ``spread`` by simulation."""
    rng = np.random.default_rng(0)
    points = rng.uniform(0, 2, (_TRIALS, 8))
    left_cells = _nearest_and_probe_points(points)
    right_cells = _nearest_and_probe_points(rng.normal(points, spread))
    collisions = [
        (left == right).all(axis=1) for left, right in product(left_cells, right_cells)
    ]
    return (
        max(collisions[0].mean(), 1 / _TRIALS),
        (np.any(collisions, axis=0) & ~collisions[0]).mean(),
    )
