"""Approximate minimum enclosing ball of a small point set, using Frank-Wolfe (Yildirim, 2008)."""

import math

import numpy as np

from hubward.functions.grid import RELATIVE_TOLERANCE


def enclosing_ball(points: np.ndarray, tolerance: float) -> tuple[np.ndarray, float]:
    """Return a ``(1 + tolerance)``-approximate center and a lower bound on the optimal radius."""
    origin = points[:, 0]
    offsets = points - origin[:, None]
    scale = np.abs(offsets).max()
    if not 0 < scale < math.inf:
        return origin, float(scale)
    offsets /= scale
    weights = np.zeros(points.shape[1])
    weights[0] = 1
    while True:
        center = offsets @ weights
        sq_dists = ((offsets - center[:, None]) ** 2).sum(axis=0)
        variance = weights @ sq_dists
        farthest = sq_dists.argmax()
        if sq_dists[farthest] <= variance * (1 + tolerance) ** 2:
            return origin + center * scale, math.sqrt(variance) * scale * (
                1 - RELATIVE_TOLERANCE
            )
        step = (1 - variance / sq_dists[farthest]) / 2
        weights *= 1 - step
        weights[farthest] += step
