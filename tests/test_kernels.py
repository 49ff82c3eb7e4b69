"""Tests that the NumPy kernels exactly match a brute-force pairwise reference."""

import tracemalloc
from itertools import combinations, islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubward.kernels.cover import (
    find_best_cover,
    greedy_steps,
    cover_radius_lower_bound,
    solve_kcenter,
)
from hubward.kernels.enclosing import enclosing_ball
from hubward.kernels.geometry import (
    ball_sums,
    find_boxes_within_radius,
    largest,
    nearest,
    separated_subset,
)
from hubward.kernels.traversal import (
    replay_traversal,
    estimate_violation_ratios,
    farthest_first_traversal,
)
from tests import brute_force as brute
from tests.brute_force import Points
from tests.support import generate_clustered_points

DIMS = [1, 2, 7, 20]
coordinates = st.one_of(
    st.integers(-6, 6).map(float), st.sampled_from([0.1, 0.3, 1e9, -1e120])
)
weighted_points = st.lists(
    st.tuples(st.tuples(coordinates, coordinates), st.integers(0, 4)),
    min_size=1,
    max_size=25,
).map(lambda rows: Points.of((i, *row) for i, row in enumerate(rows)))


@pytest.mark.parametrize("dim", DIMS)
def test_nearest(dim):
    queries = generate_clustered_points(1, 3000, dim, 0.1).xs
    sites = generate_clustered_points(2, 900, dim, 0.1).xs
    np.testing.assert_array_equal(
        nearest(queries.T, sites.T), brute.nearest(queries, sites)
    )


@pytest.mark.parametrize("dim", DIMS)
@pytest.mark.parametrize("radius", [0, 0.5, 5, 1000])
def test_ball_sums(dim, radius):
    queries = generate_clustered_points(1, 1500, dim, 0.1)
    points = generate_clustered_points(2, 2000, dim, 0.1)
    expected = (
        brute.pairwise_distances(queries.xs, points.xs) <= radius
    ) @ points.weights
    actual = ball_sums(queries.xs.T, points.xs.T, points.weights, radius)
    np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("dim", DIMS)
@pytest.mark.parametrize("offset", [0, 1e7])
def test_traversal_matches_brute_force_on_large_input(dim, offset):
    points = generate_clustered_points(3, 6000, dim, 0.1)
    points.xs += offset
    traversal = farthest_first_traversal(points.xs.T, points.weights, 60)
    expected_centers, expected_gaps = brute.traverse(points, 60)
    assert points.ids[traversal.picks].tolist() == expected_centers.ids.tolist()
    assert traversal.weight.tolist() == expected_centers.weights.tolist()
    assert traversal.gaps[1:].tolist() == expected_gaps[1:]


@pytest.mark.parametrize("dim", DIMS)
@pytest.mark.parametrize(
    ("offset", "scale"), [(0, 1), (1e7, 1), (0, 1e-155), (0, 1e120)]
)
def test_violation_estimate_has_no_false_negatives(dim, offset, scale):
    xs = generate_clustered_points(3, 20_000, dim, 0.1).xs * scale + offset
    sample_traversal = farthest_first_traversal(xs[:500].T, 1, 30)
    centers = xs[sample_traversal.picks]
    running_min_dist = np.minimum.accumulate(
        brute.pairwise_distances(xs, centers), axis=1
    )
    is_violation = (running_min_dist >= sample_traversal.radius).any(axis=1)
    assert (
        is_violation.any()
        and (
            estimate_violation_ratios(xs.T, centers.T, sample_traversal.radius)[
                is_violation
            ]
            >= 1
        ).all()
    )
    replayed = replay_traversal(xs.T, 1, centers.T)
    assert replayed.farthest.tolist() == running_min_dist.argmax(axis=0).tolist()
    np.testing.assert_allclose(replayed.total, running_min_dist.sum(axis=0))


@pytest.mark.parametrize("dim", DIMS)
@pytest.mark.parametrize("radius", [0, 0.5, 5, 1000])
def test_pruned_greedy_search_matches_brute_force(dim, radius):
    sites = generate_clustered_points(1, 1500, dim)
    points = generate_clustered_points(2, 2500, dim)
    distances = brute.pairwise_distances(sites.xs, points.xs)
    steps = greedy_steps(sites.xs.T, points.xs.T, points.weights, radius, 3 * radius)
    expected = brute.greedy_cover(distances, points.weights, 12, radius, 3 * radius)
    assert list(islice(steps, 12)) == [
        (site, gain, uncovered_weight) for site, gain, _, uncovered_weight in expected
    ]


@pytest.mark.parametrize("count", [90, 400, 1500])
@pytest.mark.parametrize(("dim", "alpha"), [(2, 0), (7, 2)])
def test_solver_matches_brute_force_across_group_sizes(count, dim, alpha):
    points = generate_clustered_points(count, count, dim, 0.01)
    centers, radius_guesses = solve_kcenter(points.xs.T, points.weights, 4, 15, alpha)
    expected, expected_guess_stats = brute.solve(points, 4, 15, alpha)
    assert points.ids[centers].tolist() == expected.ids.tolist()
    assert (
        radius_guesses[0],
        radius_guesses[-1],
        len(radius_guesses),
    ) == expected_guess_stats


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(weighted_points, st.integers(1, 3), st.integers(0, 6))
def test_cover_is_infeasible_below_radius_lower_bound(points, k, z):
    if radius := cover_radius_lower_bound(
        points.xs.T, points.weights, k, z, halos=(0, 2, 1, 0.5)
    ):
        outside_radius = (
            brute.pairwise_distances(points.xs, points.xs) > (1 - 1e-9) * radius
        )
        for uncovered_masks in combinations(outside_radius, k):
            assert np.all(uncovered_masks, axis=0) @ points.weights > z


def test_halos_tighten_lower_bound_on_dense_points():
    xs = np.random.default_rng(0).random((2, 50_000))
    weights = np.ones(50_000, dtype=int)
    baseline_bound, halo_bound = (
        cover_radius_lower_bound(xs, weights, 4, 100, h) for h in [(0,), (0, 1, 0.5)]
    )
    quadrant_cover_radius = np.sqrt(2) / 4
    assert 2 * baseline_bound < halo_bound < quadrant_cover_radius


@pytest.mark.parametrize("dim", DIMS)
def test_find_boxes_within_radius(dim):
    queries = generate_clustered_points(1, 2000, dim).xs
    box_min = generate_clustered_points(2, 150, dim).xs
    box_max = box_min + 0.5
    radii = np.arange(len(queries)) % 5 * 0.75
    distances = np.linalg.norm(
        queries[:, None] - np.clip(queries[:, None], box_min, box_max), axis=2
    )
    actual = zip(
        *find_boxes_within_radius(queries.T, radii, box_min.T, box_max.T), strict=True
    )
    assert sorted(actual) == list(
        zip(*np.nonzero(distances <= radii[:, None]), strict=True)
    )


def test_largest_breaks_ties_by_lowest_index():
    values = np.array([1.0, 5.0, 3.0, 3.0, np.inf, 3.0])
    assert sorted(largest(values, 4)) == [1, 2, 3, 4]
    assert sorted(largest(values, 9)) == list(range(6))


def test_separated_subset_is_radius_net():
    xs = generate_clustered_points(4, 3000, 3).xs
    net_points = xs[separated_subset(xs.T, 1.0)]
    assert (brute.pairwise_distances(net_points, net_points) <= 1).sum() == len(
        net_points
    )
    assert brute.objective(xs, net_points, 0) <= 1


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    weighted_points, st.integers(1, 4), st.integers(0, 6), st.sampled_from([0, 0.5, 2])
)
def test_solver_matches_brute_force_on_edge_cases(points, k, z, alpha):
    centers, radius_guesses = solve_kcenter(points.xs.T, points.weights, k, z, alpha)
    expected, expected_guess_stats = brute.solve(points, k, z, alpha)
    assert centers == expected.ids.tolist()
    assert (
        radius_guesses[0],
        radius_guesses[-1],
        len(radius_guesses),
    ) == expected_guess_stats


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(weighted_points, st.integers(1, 4), st.integers(0, 6))
def test_best_cover_is_within_3x_of_reference_objective(points, k, z):
    points = points.unweighted()
    centers = find_best_cover(points.xs.T, points.weights, k, z)
    assert 1 <= len(set(centers)) == len(centers) <= k
    reference_objective = brute.objective(points.xs, brute.solve(points, k, z)[0].xs, z)
    assert brute.objective(points.xs, points.xs[centers], z) <= 3 * reference_objective


def test_solver_terminates_when_distances_underflow_or_overflow():
    xs = np.array([[0, 1e-200, 2e-200, 5, 1e308, -1e308]])
    with np.errstate(over="ignore"):
        centers, radius_guesses = solve_kcenter(
            xs, np.ones(6, dtype=int), k=1, z=1, alpha=0
        )
    assert centers == [0] and radius_guesses[0] == 0 and radius_guesses[-1] > 1e300


def test_enclosing_ball_of_simplex():
    center, radius_lower_bound = enclosing_ball(np.eye(5) + 100, tolerance=0.01)
    optimal_radius = np.sqrt(1 - 1 / 5)
    assert (
        radius_lower_bound
        <= optimal_radius
        <= brute.objective(np.eye(5) + 100, center[None], 0)
        <= 1.01 * optimal_radius
    )


def test_nearest_has_bounded_peak_memory_with_many_sites():
    rng = np.random.default_rng(0)
    queries = rng.random((2, 12))
    sites = rng.random((2, 500_000))
    tracemalloc.start()
    try:
        actual = nearest(queries, sites)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array_equal(actual, brute.nearest(queries.T, sites.T))
    assert peak_bytes < 3 * sites.nbytes
