"""Nearest-neighbor search and range sums within one task.

Each search recursively splits the queries until a block is small enough for brute force. Along the
way, the block's bounding box prunes most candidate points. Box bounds are rounded the same way as
the distances they bound, so no tolerance is needed.
"""

from collections.abc import Iterable, Iterator

import numpy as np

# Distances computed per block: enough to amortize Python overhead, few enough to stay in cache.
BLOCK_SIZE = 1 << 15
SMALL_SITE_COUNT = 16


def _euclidean_norm(differences: Iterable[np.ndarray]) -> np.ndarray:
    total = None
    for difference in differences:
        difference *= difference
        total = difference if total is None else np.add(total, difference, out=total)
    return np.sqrt(total, out=total)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances from ``a``, which may be a single point, to ``b``."""
    if a.size * b.shape[1] > BLOCK_SIZE // 2:
        return _euclidean_norm(
            np.subtract.outer(x, y) for x, y in zip(a, b, strict=True)
        )
    squares = a[..., None] - (b if a.ndim == 1 else b[:, None])
    total, *rest = np.square(squares, out=squares)
    for square in rest:
        total += square
    return np.sqrt(total)


def _point_to_box_distances(
    block: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's minimum and maximum distance to the bounding box of ``block``."""
    below = block.min(axis=1, keepdims=True) - points
    above = points - block.max(axis=1, keepdims=True)
    return _euclidean_norm(np.maximum(np.maximum(below, above), 0)), _euclidean_norm(
        np.minimum(below, above)
    )


def box_to_box_distances(
    low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum distance from the box ``[low, high]`` to each other box."""
    gaps = np.maximum(np.maximum(low - highs, lows - high), 0)
    return _euclidean_norm(gaps), _euclidean_norm(np.maximum(high - lows, highs - low))


def _can_brute_force(rows: np.ndarray, candidates: np.ndarray) -> bool:
    return len(rows) == 1 or len(rows) * len(candidates) <= BLOCK_SIZE


def _split_longest_axis(
    block: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split ``rows`` at the midpoint of the block's longest axis."""
    half_min = block.min(axis=1) / 2
    half_max = block.max(axis=1) / 2
    axis = (half_max - half_min).argmax()
    is_low = block[axis] < half_min[axis] + half_max[axis]
    if is_low.all() or not is_low.any():
        is_low = np.arange(len(rows)) < len(rows) // 2
    return rows[is_low], rows[~is_low]


def largest(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` largest values, in no particular order."""
    if len(values) <= count:
        return np.arange(len(values))
    threshold = np.partition(values, -count)[-count]
    return np.append(
        np.flatnonzero(values > threshold), np.flatnonzero(values == threshold)
    )[:count]


def distinct_point_indices(points: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct point, in ascending order."""
    order = np.lexsort(points)
    sorted_points = points.take(order, axis=1)
    is_first = np.ones(len(order), dtype=bool)
    is_first[1:] = (sorted_points[:, 1:] != sorted_points[:, :-1]).any(axis=0)
    return np.sort(order[is_first])


def _prune_candidate_sites(
    block: np.ndarray, sites: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the ``candidates`` that could be nearest to a point in ``block``, checked in chunks."""
    corners = np.column_stack([block.min(axis=1), block.max(axis=1)])
    min_dist = np.empty(len(candidates))
    upper_bound = np.inf
    for start in range(0, len(candidates), BLOCK_SIZE):
        chunk = slice(start, start + BLOCK_SIZE)
        min_dist[chunk], max_dist = _point_to_box_distances(
            corners, sites.take(candidates[chunk], axis=1)
        )
        upper_bound = min(upper_bound, max_dist.min())
    return candidates[min_dist <= upper_bound]


def nearest(queries: np.ndarray, sites: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each query's nearest site, and the distance to it."""
    count = queries.shape[1]
    index = np.empty(count, dtype=np.int64)
    dist = np.empty(count)
    stack = [(np.arange(count), np.arange(sites.shape[1]))]
    while stack:
        rows, candidates = stack.pop()
        block = queries.take(rows, axis=1)
        if len(candidates) > SMALL_SITE_COUNT and not _can_brute_force(
            rows, candidates
        ):
            candidates = _prune_candidate_sites(block, sites, candidates)
        if len(candidates) > SMALL_SITE_COUNT and not _can_brute_force(
            rows, candidates
        ):
            stack += [(half, candidates) for half in _split_longest_axis(block, rows)]
            continue
        candidate_sites = sites.take(candidates, axis=1)
        step = max(1, BLOCK_SIZE // len(candidates))
        for start in range(0, len(rows), step):
            chunk = slice(start, start + step)
            dist_matrix = distances(candidate_sites, block[:, chunk])
            index[rows[chunk]] = candidates[dist_matrix.argmin(axis=0)]
            dist[rows[chunk]] = dist_matrix.min(axis=0)
    return index, dist


def find_boxes_within_radius(
    queries: np.ndarray, radii: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired query and box indices for each box ``[low, high]`` within a query's radius."""

    def min_distances(
        query_low: np.ndarray, query_high: np.ndarray, boxes: np.ndarray
    ) -> np.ndarray:
        below = low[:, None, boxes] - query_high[..., None]
        return _euclidean_norm(
            np.maximum(
                np.maximum(below, query_low[..., None] - high[:, None, boxes]), 0
            )
        )

    matches = []
    stack = [(np.arange(len(radii)), np.arange(low.shape[1]))]
    while stack:
        rows, boxes = stack.pop()
        block = queries.take(rows, axis=1)
        if _can_brute_force(rows, boxes):
            query_idx, box_idx = np.nonzero(
                min_distances(block, block, boxes) <= radii[rows, None]
            )
            matches.append((rows[query_idx], boxes[box_idx]))
        else:
            extent = block.min(axis=1, keepdims=True), block.max(axis=1, keepdims=True)
            boxes = boxes[min_distances(*extent, boxes)[0] <= radii[rows].max()]
            stack += [(half, boxes) for half in _split_longest_axis(block, rows)]
    return tuple(np.concatenate(indices) for indices in zip(*matches, strict=True))


def ball_sums(
    queries: np.ndarray, points: np.ndarray, values: np.ndarray, radius: float
) -> np.ndarray:
    """Sum ``values`` (one entry or row per point) within ``radius`` of each query."""
    sums = np.zeros((queries.shape[1], *values.shape[1:]), dtype=values.dtype)
    stack = [(np.arange(len(sums)), points, values, 0)]
    while stack:
        rows, candidates, values, base_sum = stack.pop()
        block = queries.take(rows, axis=1)
        if _can_brute_force(rows, values):
            sums[rows] = base_sum + (distances(block, candidates) <= radius) @ values
        else:
            stack += _prune_partitions(
                queries,
                _split_longest_axis(block, rows),
                candidates,
                values,
                base_sum,
                radius,
            )
    return sums


def _prune_partitions(
    queries: np.ndarray,
    partitions: Iterable[np.ndarray],
    candidates: np.ndarray,
    values: np.ndarray,
    base_sum: np.ndarray | int,
    radius: float,
) -> Iterator[tuple]:
    """Yield each query partition's rows, boundary points, boundary values and updated base sum.

    Points within ``radius`` of the partition's entire bounding box are added to the base sum.
    Boundary points are within ``radius`` of only part of it and still need to be checked.
    """
    for rows in partitions:
        min_dist, max_dist = _point_to_box_distances(
            queries.take(rows, axis=1), candidates
        )
        in_all_balls = max_dist <= radius
        boundary = np.flatnonzero((min_dist <= radius) & ~in_all_balls)
        yield rows, candidates.take(boundary, axis=1), values.take(
            boundary, axis=0
        ), base_sum + in_all_balls @ values


def find_max_weight_query(
    queries: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
    radius: float,
    limits: np.ndarray,
) -> tuple[int, int]:
    """Return the index of the query with the most weight within ``radius``, and that weight.

    Uses branch and bound. ``limits`` holds an upper bound per query and is tightened in place for
    later searches.
    """
    best = (-1, 0)  # (weight, negated index)
    stack = [(np.arange(len(limits)), points, weights, 0)]
    while stack:
        rows, candidates, values, base_sum = stack.pop()
        rows = rows[limits[rows] + (-rows > best[1]) > best[0]]
        if not len(rows):
            continue
        block = queries.take(rows, axis=1)
        if _can_brute_force(rows, values):
            limits[rows] = sums = (
                base_sum + (distances(block, candidates) <= radius) @ values
            )
            best = max(best, (sums.max(), -rows[sums.argmax()]))
            continue
        children = list(
            _prune_partitions(
                queries,
                _split_longest_axis(block, rows),
                candidates,
                values,
                base_sum,
                radius,
            )
        )
        for child_rows, _, boundary_weights, child_base_sum in children:
            limits[child_rows] = np.minimum(
                limits[child_rows], child_base_sum + boundary_weights.sum()
            )
        stack += sorted(children, key=lambda child: limits[child[0]].max())
    return int(-best[1]), int(best[0])


def separated_subset(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily select points with no earlier selection within ``radius``; return their indices."""
    count = points.shape[1]
    if count * count <= BLOCK_SIZE:
        is_neighbor = distances(points, points) <= radius
        is_selected = np.ones(count, dtype=bool)
        for row in range(count):
            if is_selected[row]:
                is_selected[row + 1 :] &= ~is_neighbor[row, row + 1 :]
        return np.flatnonzero(is_selected)
    middle = count // 2
    selected = separated_subset(points[:, :middle], radius)
    remaining = middle + np.flatnonzero(
        nearest(points[:, middle:], points[:, selected])[1] > radius
    )
    return np.concatenate(
        [selected, remaining[separated_subset(points.take(remaining, axis=1), radius)]]
    )


def has_site_within_radius(
    queries: np.ndarray, sites: np.ndarray, radius: float
) -> np.ndarray:
    """Return whether each query has a site within ``radius``.

    A single site often covers a whole block of queries, which short-circuits that block's search.
    """
    found = np.zeros(queries.shape[1], bool)
    stack = [
        (np.flatnonzero(_point_to_box_distances(sites, queries)[0] <= radius), sites)
    ]
    while stack:
        rows, candidates = stack.pop()
        if not len(rows) or not candidates.size:
            continue
        block = queries.take(rows, axis=1)
        if _can_brute_force(rows, candidates.T):
            found[rows] = (distances(block, candidates) <= radius).any(axis=1)
            continue
        min_dist, max_dist = _point_to_box_distances(block, candidates)
        if max_dist.min() <= radius:
            found[rows] = True
        else:
            candidates = candidates.compress(min_dist <= radius, axis=1)
            stack += [(half, candidates) for half in _split_longest_axis(block, rows)]
    return found


def label_connected_components(points: np.ndarray, radius: float) -> np.ndarray:
    """Label each point with the lowest index in its component, linking points within ``radius``."""
    labels = np.arange(points.shape[1])
    unvisited = np.arange(points.shape[1])
    while len(unvisited):
        seed = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            queries_and_sites = points.take(unvisited, axis=1), points.take(
                frontier, axis=1
            )
            is_reached = has_site_within_radius(*queries_and_sites, radius)
            frontier = unvisited[is_reached]
            unvisited = unvisited[~is_reached]
            labels[frontier] = seed
    return labels
