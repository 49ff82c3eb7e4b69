"""Tests for capacitated assignment, checked against Hall's condition over all center subsets."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubward.kernels.transport import solve_transport
from hubward.operators.balancing import balanced_assignment
from hubward.plans import scoring
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    center_table,
    point_table,
    generate_clustered_points,
)
from tests.test_queries_against_brute_force import load_live_centers, load_readings


def min_unassigned_points(reachable, counts, capacity):
    """Return the minimum number of points left unassigned, using Hall's deficiency formula.

    This is the maximum, over all subsets of centers, of the number of points that can reach only
    centers in the subset minus the subset's total capacity.
    """
    masks = reachable @ 2 ** np.arange(reachable.shape[1])
    subsets = np.arange(2 ** reachable.shape[1])
    subset_demand = np.bincount(masks, counts, len(subsets))
    for bit in 2 ** np.arange(reachable.shape[1]):
        subset_demand[subsets & bit > 0] += subset_demand[subsets & bit == 0]
    return (subset_demand - capacity * np.bitwise_count(subsets).astype(int)).max()


def assert_balanced(rows, points, centers, capacity, z):
    assert [row[0] for row in rows] == (points.ids.tolist() if len(centers) else [])
    if not rows:
        return
    assignments = [
        (i, centers.ids.tolist().index(c), d)
        for i, (_, c, d) in enumerate(rows)
        if d is not None
    ]
    distances = brute.pairwise_distances(points.xs, centers.xs)
    loads = np.bincount(
        [center_idx for _, center_idx, _ in assignments], minlength=len(centers)
    )
    assert len(rows) - len(assignments) <= z and loads.max() <= capacity
    for point_idx, center_idx, dist in assignments:
        assert (
            dist
            == distances[point_idx, center_idx]
            <= distances[point_idx, loads < capacity].min(initial=np.inf)
        )
    within_smaller_radius = (
        distances < max((dist for *_, dist in assignments), default=0) / 1.01
    )
    assert (
        not within_smaller_radius.any()
        or min_unassigned_points(within_smaller_radius, np.ones(len(rows)), capacity)
        > z
    )


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 6), st.integers(0, 60))
def test_solve_transport_maximizes_flow_and_fills_preferred_centers(
    seed, num_centers, capacity
):
    rng = np.random.default_rng(seed)
    ranks = rng.random((12, num_centers)).argsort().astype(float)
    ranks[ranks >= rng.integers(0, num_centers + 1, (12, 1))] = np.inf
    counts = rng.integers(1, 25, 12)
    flow = solve_transport(counts, ranks, capacity)
    loads = flow[:, :-1].sum(axis=0)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == counts).all()
        and loads.max() <= capacity
    )
    assert flow[:, -1].sum() == min_unassigned_points(
        np.isfinite(ranks), counts, capacity
    )
    best_available_rank = ranks[:, loads < capacity].min(
        axis=1, initial=np.inf, keepdims=True
    )
    assert not (flow[:, :-1] * (ranks > best_available_rank)).any()


def test_query_returns_balanced_assignment(tables):
    points = load_readings(tables)
    centers = load_live_centers(tables)
    capacity = math.ceil(2 * len(points) / max(len(centers), 1))
    rows = sorted(tables.run(scoring.balanced_clusters).collect())
    assert_balanced(rows, points, centers, capacity, 150)


@pytest.mark.parametrize(("capacity", "z"), [(100, 0), (130, 9), (5, 600)])
def test_tight_capacity_assignment_is_independent_of_partitioning(spark, capacity, z):
    points = generate_clustered_points(1, 600)
    centers = generate_clustered_points(2, 6)
    points_df = point_table(spark, points)
    centers_df = center_table(spark, centers)
    rows = sorted(balanced_assignment(points_df, centers_df, capacity, z).collect())
    assert_balanced(rows, points, centers, capacity, z)
    assert_rows_equal(
        balanced_assignment(points_df.repartition(5), centers_df, capacity, z), rows
    )


def test_rejects_insufficient_capacity(spark):
    with pytest.raises(ValueError, match="cannot take"):
        balanced_assignment(
            point_table(spark, generate_clustered_points(1, 60)),
            center_table(spark, generate_clustered_points(2, 3)),
            9,
            5,
        )
