"""Brute-force, in-memory reference implementations based on all pairwise distances."""

from dataclasses import dataclass

import numpy as np


@dataclass
class Points:
    """Weighted points, stored in tie-breaking order."""

    ids: np.ndarray
    xs: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, rows):
        rows = sorted(rows, key=lambda row: row[0])
        coords = (
            np.array([row[1] for row in rows], dtype=float)
            if rows
            else np.empty((0, 1))
        )
        weights = np.array(
            [row[2] if len(row) > 2 else 1 for row in rows], dtype=np.int64
        )
        return cls(np.array([row[0] for row in rows], dtype=np.int64), coords, weights)

    @classmethod
    def join(cls, parts):
        parts = [(part.ids, part.xs, part.weights) for part in parts if len(part)]
        return (
            cls(*map(np.concatenate, zip(*parts, strict=True))) if parts else cls.of([])
        )

    def __len__(self):
        return len(self.ids)

    def __getitem__(self, index):
        return Points(self.ids[index], self.xs[index], self.weights[index])

    def by_id(self):
        return self[np.argsort(self.ids)]

    def with_ids(self, ids):
        return self[np.isin(self.ids, list(ids))]

    def unweighted(self):
        return Points(self.ids, self.xs, np.ones(len(self), dtype=np.int64))


def pairwise_distances(a, b):
    squared_dist = np.zeros((len(a), len(b)))
    with np.errstate(over="ignore"):
        for axis in range(a.shape[1] if squared_dist.size else 0):
            squared_dist += (a[:, None, axis] - b[None, :, axis]) ** 2
    return np.sqrt(squared_dist)


def nearest(coords, centers):
    if not len(coords):
        return np.empty(0, dtype=int), np.empty(0)
    dist_matrix = pairwise_distances(coords, centers)
    return dist_matrix.argmin(axis=1), dist_matrix.min(axis=1)


def objective(coords, centers, z):
    return (
        float(np.sort(nearest(coords, centers)[1])[-z - 1]) if len(coords) > z else 0.0
    )


def outlier_mask(points, dist, z):
    mask = np.zeros(len(points), dtype=bool)
    mask[np.lexsort([points.ids, -dist])[:z]] = True
    return mask


def traverse(points, count):
    """Run a farthest-first traversal.

    Return the selected points, each with the total weight of the points nearest to it, and each
    one's distance to the nearest previously selected point.
    """
    if not len(points):
        return points, []
    selected = [0]
    gaps = [None]
    dist = np.full(len(points), np.inf)
    while len(selected) < count:
        dist = np.minimum(
            dist, pairwise_distances(points.xs, points.xs[selected[-1:]])[:, 0]
        )
        if dist.max() == 0:
            break
        selected.append(int(dist.argmax()))
        gaps.append(float(dist.max()))
    labels = nearest(points.xs, points.xs[selected])[0]
    weights = [points.weights[labels == pos].sum() for pos in range(len(selected))]
    return Points(points.ids[selected], points.xs[selected], np.array(weights)), gaps


def coreset(points, size, n_shards):
    """Return the weighted coreset of each shard, keyed by shard id."""
    shard_ids = points.ids % n_shards
    return {
        int(s): traverse(points[shard_ids == s].by_id(), size)[0]
        for s in np.unique(shard_ids)
    }


def greedy_cover(dist_matrix, weights, k, ball_radius, cover_radius):
    """Return (center index, ball weight, newly covered weight, uncovered weight) for each step."""
    uncovered, steps = weights.astype(float), []
    in_ball = (dist_matrix <= ball_radius).astype(float)
    while len(steps) < k and (gains := in_ball @ uncovered).any():
        best = int(gains.argmax())
        covered = uncovered[dist_matrix[best] <= cover_radius].sum()
        uncovered[dist_matrix[best] <= cover_radius] = 0
        steps.append((best, int(gains[best]), int(covered), int(uncovered.sum())))
    return steps


def half_min_distance(coords):
    return (
        pairwise_distances(coords, coords)[np.triu_indices(len(coords), 1)].min() / 2
        if len(coords) > 1
        else 0.0
    )


def solve(points, k, z, alpha=0):
    """Return the centers and (initial radius guess, final radius guess, number of guesses)."""
    dist_matrix = pairwise_distances(points.xs, points.xs)
    guesses = [float(half_min_distance(points.xs[: k + z + 1]))]
    while True:
        r = guesses[-1]
        steps = greedy_cover(
            dist_matrix, points.weights, k, (1 + 2 * alpha) * r, (3 + 4 * alpha) * r
        )
        if not steps or steps[-1][3] <= z:
            return points[[step[0] for step in steps]], (guesses[0], r, len(guesses))
        distinct_coords = np.array(list(dict.fromkeys(map(tuple, points.xs))))
        guesses.append(2 * r or float(half_min_distance(distinct_coords[: k + z + 1])))


def two_round(points, k, z, n_shards, alpha=2):
    return solve(
        Points.join(coreset(points, k + z + 1, n_shards).values()), k, z, alpha
    )


def center_rows(centers, guess_stats):
    """Convert a solution to rows matching the k-center operator's output schema."""
    id_center_pairs = zip(centers.ids.tolist(), centers.xs.tolist(), strict=True)
    return [
        (pos, center_id, center, *guess_stats)
        for pos, (center_id, center) in enumerate(id_center_pairs)
    ]
