"""Greedy ball cover with outliers (Charikar et al., 2001) for the points in one task."""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np

from hubward.functions.grid import add_tolerance
from hubward.kernels.geometry import (
    BLOCK_SIZE,
    ball_sums,
    distances,
    distinct_point_indices,
    find_max_weight_query,
    nearest,
)
from hubward.kernels.traversal import farthest_first_traversal

_MAX_DISTANCE_MATRIX_POINTS = 800
# Up to this many points, trying an infeasible radius is cheaper than computing a lower bound.
_SMALL_INPUT_POINTS = 100


class GreedyStep(NamedTuple):
    choice: int
    gain: int  # previously uncovered weight in the chosen center's ball
    uncovered: int  # weight still uncovered after this step


def ball_and_cover_radius(guess: float, alpha: float) -> tuple[float, float]:
    """Return the ball radius used to score a center and the radius that the center covers."""
    return (1 + 2 * alpha) * guess, (3 + 4 * alpha) * guess


def find_covering_center(
    points: np.ndarray, centers: Sequence[Sequence], radius: float
) -> np.ndarray:
    """Return each point's first center index within ``radius``, or ``len(centers)`` if none."""
    labels = np.full(points.shape[1], len(centers))
    for center_idx, center in reversed(list(enumerate(centers))):
        labels[distances(np.array(center), points) <= radius] = center_idx
    return labels


def radius_guesses(
    initial: float, get_fallback: Callable[[], float]
) -> Iterator[float]:
    """Yield doubling radii. If ``initial`` is zero, ``get_fallback`` supplies the second guess."""
    yield initial
    guess = 2 * initial or get_fallback() or math.ulp(0.0)
    while True:
        yield guess
        guess *= 2


def cover_radius_lower_bound(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    z: int,
    halos: Sequence[float] = (0,),
) -> float:
    """Return a radius below which ``k`` balls must leave more than ``z`` weight uncovered.

    Each center of a farthest-first traversal is assigned the weight in its neighborhood. A ball
    narrower than the gap between neighborhoods intersects at most one, so all but the ``k``
    heaviest stay uncovered. ``halos`` lists the neighborhood radii to try, as fractions of the best
    bound so far. The bound also holds for any superset of the points.
    """
    rows = np.flatnonzero(weights)
    if len(rows) <= k:
        return 0.0
    points = points.take(rows, axis=1)
    weights = weights[rows]
    traversal = farthest_first_traversal(points, weights, k + z + 1)
    centers = points.take(traversal.picks, axis=1)
    gaps = np.minimum(traversal.gaps, 1e150)
    bound = 0.0
    for fraction in halos:
        radius = fraction * bound
        ball_weights = (
            ball_sums(centers, points, weights, radius)
            if radius
            else weights[traversal.picks]
        )
        top_k_heap = sorted(ball_weights[:k].tolist())
        uncovered = 0
        for pos in range(k, len(ball_weights)):
            uncovered += heapq.heappushpop(top_k_heap, ball_weights[pos])
            if uncovered > z:
                bound = max(bound, gaps[pos] / 2 - radius)
                break
    return bound


def _half_min_distance(points: np.ndarray) -> float:
    count = points.shape[1]
    min_dist = math.inf
    step = max(1, BLOCK_SIZE // count)
    for start in range(0, count, step):
        dist_matrix = distances(points[:, start : start + step], points[:, start:])
        np.fill_diagonal(dist_matrix, math.inf)
        min_dist = min(min_dist, dist_matrix.min())
    return min_dist / 2 if count > 1 else 0.0


def greedy_steps(
    candidates: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
    ball: float,
    cover: float,
) -> Iterator[GreedyStep]:
    """Yield greedy steps, each found by branch and bound, until no candidate gains any weight."""
    upper_bounds = np.full(candidates.shape[1], weights.sum())
    while len(weights):
        choice, gain = find_max_weight_query(
            candidates, points, weights, ball, upper_bounds
        )
        if not gain:
            return
        uncovered_rows = np.flatnonzero(
            distances(candidates[:, choice], points) > cover
        )
        points = points.take(uncovered_rows, axis=1)
        weights = weights[uncovered_rows]
        yield GreedyStep(choice, gain, weights.sum())


def _greedy_steps_from_matrix(
    between: np.ndarray, weights: np.ndarray, ball: float, cover: float
) -> Iterator[GreedyStep]:
    """Variant of :func:`greedy_steps` for small inputs, using the distance matrix ``between``."""
    in_ball = (between <= ball).astype(weights.dtype)
    while (gains := in_ball @ weights)[choice := int(gains.argmax())]:
        weights = weights * (between[choice] > cover)
        yield GreedyStep(choice, gains[choice], weights.sum())


def _make_cover_solver(
    points: np.ndarray, weights: np.ndarray, k: int
) -> Callable[[float, float], tuple[list[int], int]]:
    """Build a solver mapping ball and cover radii to up to ``k`` centers and uncovered weight."""
    if len(weights) <= _MAX_DISTANCE_MATRIX_POINTS:
        iter_steps = partial(
            _greedy_steps_from_matrix, distances(points, points), weights
        )
    else:
        iter_steps = partial(greedy_steps, points, points, weights)

    def solve_cover(ball: float, cover: float) -> tuple[list[int], int]:
        steps = list(islice(iter_steps(ball, cover), k))
        return [step.choice for step in steps], steps[-1].uncovered if steps else 0

    return solve_cover


def solve_kcenter(
    points: np.ndarray, weights: np.ndarray, k: int, z: int, alpha: float
) -> tuple[list[int], list[float]]:
    """Return the centers for the first feasible radius guess, and all guesses made.

    A guess is feasible if it leaves at most ``z`` weight uncovered.
    """
    sample_size = k + z + 1
    solve_cover = _make_cover_solver(points, weights, k)
    lower_bound = (
        cover_radius_lower_bound(points, weights, k, z)
        if len(weights) > _SMALL_INPUT_POINTS
        else 0
    )
    guesses = radius_guesses(
        _half_min_distance(points[:, :sample_size]),
        lambda: _half_min_distance(
            points[:, distinct_point_indices(points)[:sample_size]]
        ),
    )
    tried_radii = []
    while True:
        tried_radii.append(next(guesses))
        ball, cover = ball_and_cover_radius(tried_radii[-1], alpha)
        if add_tolerance(cover) >= lower_bound:
            centers, uncovered = solve_cover(ball, cover)
            if uncovered <= z:
                return centers, tried_radii


def _compute_objective(
    points: np.ndarray, weights: np.ndarray, centers: list[int], z: int
) -> float:
    dist = nearest(points, points[:, centers])[1]
    order = np.argsort(-dist)
    inliers = order[np.cumsum(weights[order]) > z]
    return dist[inliers[0]] if len(inliers) else 0.0


def find_best_cover(
    points: np.ndarray, weights: np.ndarray, k: int, z: int
) -> list[int]:
    """Return the greedy centers with the lowest objective over a fine sweep of decreasing radii.

    The sweep stops when a cover at three times the radius is infeasible, which proves that no
    ``k`` of the points achieve that radius.
    """
    solve_cover = _make_cover_solver(points, weights, k)
    best_centers, _ = solve_cover(0.0, 0.0)
    best_objective = _compute_objective(points, weights, best_centers, z)
    radius, uncovered = min(best_objective, 1e150), 0
    while best_objective > 0 and uncovered <= z:
        radius = min(radius, best_objective) / 1.3
        for cover in (1.5 * radius, 3 * radius):
            centers, uncovered = solve_cover(radius, cover)
            if (
                objective := _compute_objective(points, weights, centers, z)
            ) < best_objective:
                best_centers, best_objective = centers, objective
    return best_centers
