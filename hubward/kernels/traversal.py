"""Farthest-first traversal (Gonzalez, 1985) of the points in one task."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from hubward.kernels.geometry import BLOCK_SIZE, distances

# With at least this many points, centers are selected in batches, and one matrix product filters
# out the points that cannot be reassigned to a center in the batch.
SCREENING_MIN_POINTS = 4096
_SHORTLIST = 1024
_MAX_RUN_LENGTH = 32
_SQUARED_NORM_EPSILON = 1e-300
_PRUNING_THRESHOLD = 0.8


class Traversal(NamedTuple):
    """Traversal result, with one entry per selected center in each array."""

    farthest: (
        np.ndarray
    )  # index of the point farthest from the centers up to and including this one
    radius: np.ndarray  # that point's distance to the nearest of those centers
    total: np.ndarray  # sum of every point's distance to the nearest of those centers
    weight: (
        np.ndarray
    )  # total weight assigned to this center at the end of the traversal

    @property
    def picks(self) -> np.ndarray:
        return np.concatenate([[0], self.farthest[:-1]])

    @property
    def gaps(self) -> np.ndarray:
        """Each center's distance to the nearest earlier center; NaN for the first."""
        return np.concatenate([[np.nan], self.radius[:-1]])


def _squared_norm_bounds(points: np.ndarray, sign: int) -> np.ndarray:
    """Return upper (+1) or lower (-1) bounds on squared norms, allowing for dot product rounding."""
    return (
        np.einsum("ij,ij->j", points, points) * (1 + sign * 1e-11)
        + sign * _SQUARED_NORM_EPSILON
    )


def _is_overflow_safe(points: np.ndarray) -> bool:
    """Return whether dot products are safe from overflow."""
    return max(points.max(), -points.min()) < 1e100


class _TraversalState:
    """Tracks each point's nearest center so far (``owner``) and the distance to it."""

    def __init__(self, points: np.ndarray, first_center: np.ndarray):
        self.points = points
        self.dist = distances(first_center, points)
        self.owner = np.zeros(len(self.dist), dtype=np.int64)
        self._farthest = []
        self._radius = []
        self._savings = []
        self._note_farthest()
        self._lifted = None
        if len(self.dist) >= SCREENING_MIN_POINTS and _is_overflow_safe(points):
            self._squares = _squared_norm_bounds(points, -1)
            slack = self._squares - self.dist**2
            self._lifted = np.vstack([points, np.ones_like(slack), slack])

    def run(self, count: int, stop: float, follow: np.ndarray | None) -> None:
        while (n_selected := len(self._radius)) < count and self._radius[-1] > stop:
            batch_size = min(count - n_selected, n_selected // 2 + 1, _MAX_RUN_LENGTH)
            if follow is None:
                centers = self._certain_picks(batch_size, stop)
            else:
                centers = follow[:, n_selected : n_selected + batch_size]
            for center, rows in zip(
                centers.T, self._maybe_attracted(centers), strict=True
            ):
                self._add(center, rows)

    def result(self, weights: np.ndarray | int) -> Traversal:
        total = np.cumsum([self.dist.sum(), *reversed(self._savings)])[::-1]
        weight = np.zeros(len(total), dtype=np.int64)
        np.add.at(weight, self.owner, weights)
        return Traversal(
            np.array(self._farthest), np.array(self._radius), total, weight
        )

    def _note_farthest(self) -> None:
        self._farthest.append(self.dist.argmax())
        self._radius.append(self.dist[self._farthest[-1]])

    def _certain_picks(self, max_centers: int, stop: float) -> np.ndarray:
        """Return the next center, plus later ones determined by the farthest few points alone."""
        center_indices = self._farthest[-1:]
        if self._lifted is not None and max_centers > 1:
            threshold = max(stop, np.partition(self.dist, -_SHORTLIST)[-_SHORTLIST])
            rows = np.flatnonzero(self.dist > threshold)
            shortlist = self.points.take(rows, axis=1)
            dist = self.dist[rows]
            while len(center_indices) < max_centers:
                np.minimum(
                    dist,
                    distances(self.points[:, center_indices[-1]], shortlist),
                    out=dist,
                )
                if dist.max(initial=0) <= threshold:
                    break
                center_indices.append(rows[dist.argmax()])
        return self.points.take(center_indices, axis=1)

    def _maybe_attracted(self, centers: np.ndarray) -> Iterable[np.ndarray | None]:
        """Return, per center, the indices of points it may be nearest to, or None to check all.

        |x - c|^2 < dist^2 is equivalent to -2<x, c> + |c|^2 + (|x|^2 - dist^2) < 0, whose left side
        is a single dot product.
        """
        n_centers = centers.shape[1]
        n_points = len(self.dist)
        if self._lifted is None:
            return [None] * n_centers
        lifted_centers = np.column_stack(
            [-2 * centers.T, _squared_norm_bounds(centers, -1), np.ones(n_centers)]
        )
        is_pruned = np.empty((n_centers, n_points), dtype=bool)
        step = BLOCK_SIZE // n_centers
        for start in range(0, n_points, step):
            chunk = slice(start, start + step)
            np.greater(
                lifted_centers @ self._lifted[:, chunk], 0, out=is_pruned[:, chunk]
            )
        return (np.flatnonzero(~row) for row in is_pruned)

    def _add(self, center: np.ndarray, rows: np.ndarray | None) -> None:
        if rows is None:
            dist = distances(center, self.points)
            (rows,) = (dist < self.dist).nonzero()
            dist = dist[rows]
        else:
            dist = distances(center, self.points.take(rows, axis=1))
            is_closer = dist < self.dist[rows]
            rows, dist = rows[is_closer], dist[is_closer]
            self._lifted[-1][rows] = self._squares[rows] - dist**2
        self._savings.append((self.dist[rows] - dist).sum())
        self.dist[rows], self.owner[rows] = dist, len(self._savings)
        self._note_farthest()


def farthest_first_traversal(
    points: np.ndarray, weights: np.ndarray | int, count: int, stop: float = 0.0
) -> Traversal:
    """Select the first point, then the farthest each time, until ``count`` or radius ``stop``."""
    state = _TraversalState(points, points[:, 0])
    state.run(count, stop, follow=None)
    return state.result(weights)


def replay_traversal(
    points: np.ndarray, weights: np.ndarray | int, centers: np.ndarray
) -> Traversal:
    """Add the given centers in order, recording the farthest of ``points`` after each one."""
    state = _TraversalState(points, centers[:, 0])
    state.run(centers.shape[1], stop=-1, follow=centers)
    return state.result(weights)


def estimate_violation_ratios(
    points: np.ndarray, centers: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Estimate each point's maximum squared ratio of distance to radius, using dot products.

    For each ``i``, the distance to the nearest of centers 0 to ``i`` is compared with ``radii[i]``.
    A ratio below 1 means the point is within every radius. Points closer to a center than even the
    smallest radius, by a margin, are not compared with later centers.
    """
    ratios = np.zeros(points.shape[1])
    if not (_is_overflow_safe(points) and _is_overflow_safe(centers)):
        return ratios + np.inf
    lifted_centers = np.column_stack(
        [-2 * centers.T, _squared_norm_bounds(centers, +1), np.ones(len(radii))]
    )
    lifted_points = np.vstack(
        [points, np.ones(len(ratios)), _squared_norm_bounds(points, +1)]
    )
    sq_radii = np.maximum(radii**2, _SQUARED_NORM_EPSILON / 2)
    batches = np.split(np.arange(len(sq_radii)), range(1, len(sq_radii), 8))
    for rows in np.split(
        np.arange(len(ratios)), range(BLOCK_SIZE // 2, len(ratios), BLOCK_SIZE // 2)
    ):
        min_sq_dist = np.full(len(rows), np.inf)
        for batch in batches:
            max_ratio = ratios[rows]
            sq_dists = lifted_centers[batch] @ lifted_points.take(rows, axis=1)
            for sq_dist, sq_radius in zip(sq_dists, sq_radii[batch], strict=True):
                np.minimum(min_sq_dist, sq_dist, out=min_sq_dist)
                np.maximum(
                    max_ratio,
                    np.multiply(min_sq_dist, 1 / sq_radius, out=sq_dist),
                    out=max_ratio,
                )
            ratios[rows] = max_ratio
            is_active = min_sq_dist >= _PRUNING_THRESHOLD * sq_radii.min()
            rows = rows[is_active]
            min_sq_dist = min_sq_dist[is_active]
    return ratios
