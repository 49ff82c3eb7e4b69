"""Assignment of point groups to a few capacitated centers, solved as a minimum-cost flow."""

import itertools

import numpy as np


def solve_transport(counts: np.ndarray, ranks: np.ndarray, capacity: int) -> np.ndarray:
    """Return point counts per group and center, with a last column for unassigned points.

    ``ranks[group, center]`` is an integer cost below the number of centers, or infinity if the
    center is unreachable. The solution minimizes the number of unassigned points, then the total
    cost, so no point can lower its cost by moving to a center with spare capacity.

    All points start at their cheapest center. Excess flow is then pushed along the cheapest
    augmenting path, from center to center, to a node with spare capacity.
    """
    n_groups, n_centers = ranks.shape
    costs = np.column_stack([ranks, np.full(n_groups, (n_centers + 1) ** 2)])
    flow = np.zeros(costs.shape, np.int64)
    flow[np.arange(n_groups), costs.argmin(axis=1)] = counts
    residual = np.append(np.full(n_centers, capacity), counts.sum()) - flow.sum(axis=0)
    while (residual < 0).any():
        members = [np.flatnonzero(column) for column in flow.T]
        cost_deltas = [
            costs[rows] - costs[rows, center, None]
            for center, rows in enumerate(members)
        ]
        edge_costs = np.array(
            [deltas.min(axis=0, initial=np.inf) for deltas in cost_deltas]
        )
        path = _find_augmenting_path(edge_costs, residual)
        moves = [
            (a, b, members[a][cost_deltas[a][:, b] == edge_costs[a, b]])
            for a, b in itertools.pairwise(path)
        ]
        bottleneck = min(
            -residual[path[0]],
            residual[path[-1]],
            *(flow[rows, a].sum() for a, _, rows in moves),
        )
        for source, target, rows in reversed(moves):
            moved = np.diff(
                np.minimum(np.cumsum(flow[rows, source]), bottleneck), prepend=0
            )
            flow[rows, source] -= moved
            flow[rows, target] += moved
        residual[path[0]] += bottleneck
        residual[path[-1]] -= bottleneck
    return flow


def _find_augmenting_path(edge_costs: np.ndarray, residual: np.ndarray) -> list[int]:
    """Find the cheapest path from an overloaded node to one with spare capacity (Bellman-Ford)."""
    cost = np.where(residual < 0, 0, np.inf)
    predecessor = np.full(len(residual), -1)
    while (
        is_better := (path_costs := cost[:, None] + edge_costs).min(axis=0) < cost
    ).any():
        predecessor[is_better] = path_costs.argmin(axis=0)[is_better]
        cost = np.minimum(cost, path_costs.min(axis=0))
    path = [int(np.where(residual > 0, cost, np.inf).argmin())]
    while predecessor[path[-1]] >= 0:
        path.append(int(predecessor[path[-1]]))
    return path[::-1]
