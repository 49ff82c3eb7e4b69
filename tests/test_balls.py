"""Tests for radius operators on the default path, with oversized tiles, and without broadcasts."""

import numpy as np
import pytest

from hubward.operators import balls
from hubward.operators.cover import greedy_cover
from hubward.operators.heaviest import find_max_weight_ball
from hubward.operators.net import radius_net
from tests import brute_force as brute
from tests.brute_force import Points
from tests.support import (
    assert_rows_equal,
    center_table,
    physical_plan,
    point_table,
    generate_clustered_points,
)

POINTS = generate_clustered_points(1, 600)
SITES = generate_clustered_points(2, 150)
SITE_POINT_DISTANCES = brute.pairwise_distances(SITES.xs, POINTS.xs)


@pytest.fixture(params=["roomy", "crowded", "shuffled"])
def any_density(request, limits):
    if request.param == "crowded":
        limits(TILE_ROWS=25, SEARCH_ROWS=25, HOT_KEY_ROWS=25, TASK_VALUES=600)
    if request.param == "shuffled":
        limits(HOT_KEY_ROWS=25, COLLECT_VALUES=400)


@pytest.mark.usefixtures("any_density")
@pytest.mark.parametrize("radius", [0, 1.25])
class TestAtRadius:
    def test_ball_join(self, spark, radius):
        pairs_df = balls.ball_join(
            point_table(spark, POINTS), center_table(spark, SITES), radius
        )
        site_idx, point_idx = np.nonzero(SITE_POINT_DISTANCES <= radius)
        expected = zip(
            SITES.ids[site_idx],
            POINTS.ids[point_idx],
            SITE_POINT_DISTANCES[site_idx, point_idx],
            strict=True,
        )
        assert_rows_equal(pairs_df.select("center_id", "id", "dist"), expected)
        assert "NestedLoop" not in physical_plan(
            pairs_df
        ) and "Cartesian" not in physical_plan(pairs_df)

    def test_uncovered(self, spark, radius):
        uncovered_df = balls.uncovered(
            point_table(spark, POINTS), center_table(spark, SITES), radius
        )
        assert_rows_equal(
            uncovered_df.select("id"),
            zip(POINTS.ids[(SITE_POINT_DISTANCES > radius).all(axis=0)]),
        )

    def test_ball_weights(self, spark, radius):
        weights_df = balls.ball_weights(
            point_table(spark, SITES), point_table(spark, POINTS), radius
        )
        within_radius = SITE_POINT_DISTANCES <= radius
        expected = zip(
            SITES.ids,
            within_radius.sum(axis=1),
            within_radius @ POINTS.weights,
            strict=True,
        )
        assert_rows_equal(weights_df.select("id", "n_points", "ball_weight"), expected)

    def test_isolated_points(self, spark, radius):
        neighbor_counts = (
            brute.pairwise_distances(POINTS.xs, POINTS.xs) <= radius
        ).sum(axis=1) - 1
        expected = zip(
            POINTS.ids[neighbor_counts < 4],
            neighbor_counts[neighbor_counts < 4],
            strict=True,
        )
        assert_rows_equal(
            balls.isolated_points(point_table(spark, POINTS), radius, 4), expected
        )


@pytest.mark.usefixtures("any_density")
@pytest.mark.parametrize("radius", [1.25, 12])
def test_find_max_weight_ball(spark, radius):
    points_df = point_table(spark, POINTS, city=POINTS.ids % 2)
    expected = []
    for city in (0, 1):
        city_points = POINTS[POINTS.ids % 2 == city]
        within_radius = (
            brute.pairwise_distances(city_points.xs, city_points.xs) <= radius
        )
        best_idx = (within_radius @ city_points.weights).argmax()
        expected.append(
            (
                city,
                city_points.ids[best_idx],
                within_radius[best_idx] @ city_points.weights,
                within_radius[best_idx].sum(),
            )
        )
    assert_rows_equal(
        find_max_weight_ball(points_df, points_df, radius, ["city"]).drop("center"),
        expected,
    )


@pytest.mark.usefixtures("any_density")
def test_greedy_cover(spark):
    steps = brute.greedy_cover(SITE_POINT_DISTANCES, POINTS.weights, 3, 0.5, 1.5)
    centers_df = greedy_cover(
        point_table(spark, SITES), point_table(spark, POINTS), 3, 0.5
    )
    assert_rows_equal(
        centers_df,
        [(pos, SITES.ids[i], *weights) for pos, (i, *weights) in enumerate(steps)],
    )


@pytest.mark.parametrize("radius", [0.05, 0.25])
def test_greedy_cover_matches_brute_force_across_adjacent_tiles(spark, radius):
    points = generate_clustered_points(5, 1500, step=0.0625)
    distances = brute.pairwise_distances(points.xs, points.xs)
    steps = brute.greedy_cover(distances, points.weights, 16, radius, 3 * radius)
    centers_df = greedy_cover(
        point_table(spark, points), point_table(spark, points), 16, radius
    )
    assert_rows_equal(
        centers_df,
        [(pos, points.ids[i], *weights) for pos, (i, *weights) in enumerate(steps)],
    )


def test_greedy_cover_stops_when_no_candidate_adds_coverage(spark):
    points = Points.of([(0, [0.0], 2), (1, [2.0], 3), (2, [50.0], 7)])
    candidates = Points.of([(8, [0.5]), (9, [20.0])])
    centers_df = greedy_cover(
        point_table(spark, candidates), point_table(spark, points), 5, radius=1
    )
    assert_rows_equal(centers_df, [(0, 8, 2, 5, 7)])


@pytest.mark.usefixtures("any_density")
def test_radius_net(spark):
    rows = radius_net(point_table(spark, POINTS), 2.0).collect()
    centers = POINTS.with_ids(row.center_id for row in rows)
    assert (brute.pairwise_distances(centers.xs, centers.xs) <= 2).sum() == len(rows)
    assert brute.objective(POINTS.xs, centers.xs, 0) <= 2


@pytest.mark.parametrize("radius", [1e-200, 0.1, 1e200, float("inf")])
def test_extreme_coordinates_and_radii(spark, radius):
    xs = [0.0, 1e-170, 0.1, 0.2, 0.30000000000000004, 2.0**53, 2.0**53 + 2]
    xs += [1e300, 1.7e308, -1.7e308]
    points = Points.of((i, [x, -0.0, 1.0]) for i, x in enumerate(xs * 2))
    within_radius = brute.pairwise_distances(points.xs, points.xs) <= radius
    points_df = point_table(spark, points)
    pairs_df = balls.ball_join(points_df, center_table(spark, points), radius)
    assert_rows_equal(
        pairs_df.select("center_id", "id"), zip(*np.nonzero(within_radius), strict=True)
    )
    weights_df = balls.ball_weights(points_df, points_df, radius)
    assert_rows_equal(
        weights_df.select("id", "n_points"), enumerate(within_radius.sum(axis=1))
    )
