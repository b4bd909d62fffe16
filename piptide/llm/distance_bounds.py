"""Nearest-centroid search using ns-bounds (Newling and Fleuret, 2016), exact for integers of any size.

Each vector stores its distance to every centroid and the round in which it was computed. Since that round, the
distance can have changed by at most the norm of the centroid's net displacement. This never exceeds the sum of its
per-round moves, and is far smaller for a centroid that oscillates. Only distances that these bounds can't prune are
recomputed.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

# Bounds are stored as float32 and widened by this relative margin, so rounding never prunes a nearest or tied centroid.
_ROUNDING_MARGIN = 2.0**-20
_FLOAT32_MAX = float(np.finfo(np.float32).max)


def to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert values to arbitrary-precision Python ints to avoid overflow."""
    return np.frompyfunc(int, 1, 1)(values)


def _sqrt_float32(squares: np.ndarray) -> np.ndarray:
    """Return square roots as float32, with infinity on overflow."""
    roots = np.sqrt(np.minimum(squares, _FLOAT32_MAX**2).astype(np.float64))
    return np.where(roots < _FLOAT32_MAX, roots, math.inf).astype(np.float32)


@dataclass(frozen=True)
class CentroidState:
    """The current `centroids` and their net `displacements` since each round, indexed by round and centroid."""

    centroids: np.ndarray
    displacements: np.ndarray

    @classmethod
    def after(cls, history: list[np.ndarray]) -> Self:
        return cls(
            history[-1],
            np.array(
                [
                    _sqrt_float32(((history[-1] - previous) ** 2).sum(axis=1))
                    for previous in history
                ]
            ),
        )

    def alongside(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return points and centroids as float64 if that keeps all squared distances exact, otherwise as Python ints."""
        max_abs = max(np.abs(points).max(), np.abs(self.centroids).max())
        if max_abs < math.sqrt(2**51 / points.shape[1]):
            return points, self.centroids.astype(np.float64)
        return to_python_ints(points), self.centroids


class DistanceBounds(NamedTuple):
    """Each vector's `cluster`, its last computed `distance` to every centroid, and the `round` of that computation.

    An infinite distance is either unknown or too large to store, and provides no bound.
    """

    cluster: np.ndarray
    distance: np.ndarray
    round: np.ndarray

    @classmethod
    def unknown(cls, num_vectors: int, num_centroids: int) -> Self:
        shape = num_vectors, num_centroids
        return cls(
            np.zeros(num_vectors, np.int32),
            np.full(shape, np.inf, np.float32),
            np.zeros(shape, np.uint16),
        )


def assigned_centroid_distances(
    points: np.ndarray, cluster: np.ndarray, positions: CentroidState
) -> np.ndarray:
    """Return the exact squared distance from each point to its assigned centroid."""
    points, centroids = positions.alongside(points)
    return ((points - centroids[cluster]) ** 2).sum(axis=1)


def reassign_clusters(
    points: np.ndarray, bounds: DistanceBounds, positions: CentroidState
) -> tuple[DistanceBounds, np.ndarray]:
    """Assign each point to its nearest centroid, breaking ties by lowest index.

    Returns the updated bounds and the number of distances computed per point.
    """
    cluster, distance, computed_round = (array.copy() for array in bounds)
    all_rows = np.arange(len(points))
    current_round = len(positions.displacements) - 1
    drift = np.take_along_axis(positions.displacements, computed_round, axis=0).astype(
        np.float64
    ) * (1 + _ROUNDING_MARGIN)
    lower = np.where(np.isinf(distance), 0, distance) * (1 - _ROUNDING_MARGIN) - drift
    upper = (
        distance[all_rows, cluster].astype(np.float64) * (1 + _ROUNDING_MARGIN)
        + drift[all_rows, cluster]
    )
    # Comparisons with NaN are false, which excludes a point's assigned centroid from its candidates.
    lower[all_rows, cluster] = np.nan

    unpruned = np.flatnonzero((lower <= upper[:, None]).any(axis=1))
    distance_counts = np.zeros(len(points), np.int32)
    if len(unpruned):
        best_sq_distances = assigned_centroid_distances(
            points[unpruned], cluster[unpruned], positions
        )
        (unpruned_points, centroids), best_distances, lower = (
            positions.alongside(points[unpruned]),
            _sqrt_float32(best_sq_distances),
            lower[unpruned],
        )
        (
            distance[unpruned, cluster[unpruned]],
            computed_round[unpruned, cluster[unpruned]],
            distance_counts[unpruned],
        ) = (best_distances, current_round, 1)
        sq_norms = (unpruned_points**2).sum(axis=1)
        for candidate, centroid in enumerate(centroids):
            to_check = np.flatnonzero(
                lower[:, candidate]
                <= best_distances.astype(np.float64) * (1 + _ROUNDING_MARGIN)
            )
            sq_distances = (
                sq_norms[to_check]
                - 2 * (unpruned_points[to_check] @ centroid)
                + centroid @ centroid
            )
            rows = unpruned[to_check]
            (
                distance[rows, candidate],
                computed_round[rows, candidate],
                distance_counts[rows],
            ) = (_sqrt_float32(sq_distances), current_round, distance_counts[rows] + 1)
            is_better = (sq_distances < best_sq_distances[to_check]) | (
                (sq_distances == best_sq_distances[to_check])
                & (candidate < cluster[rows])
            )
            cluster[rows[is_better]], best_sq_distances[to_check[is_better]] = (
                candidate,
                sq_distances[is_better],
            )
            best_distances[to_check[is_better]] = distance[rows[is_better], candidate]
    return DistanceBounds(cluster, distance, computed_round), distance_counts
