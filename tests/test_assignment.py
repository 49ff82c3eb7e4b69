"""Tests for nearest-center assignment and scoring under each strategy selected by center count."""

import numpy as np
import pytest

from hubward.functions.geometry import distance
from hubward.kernels.geometry import nearest
from hubward.operators import scoring
from hubward.operators.assign import assign, distances_to_centers
from hubward.operators.comparison import plan_objectives
from hubward.operators.nearest import nearest_join
from hubward.operators.points import invalid_points, valid_points
from hubward.operators.sizing import local_table
from hubward.operators.tiles import Tiles
from tests import brute_force as brute
from tests.brute_force import Points
from tests.support import (
    assert_rows_equal,
    center_table,
    physical_plan,
    point_table,
    generate_clustered_points,
)

POINTS = generate_clustered_points(1, 500, dim=3)
ASSIGNMENT_STRATEGIES = {
    "expression": (6, {}),
    "broadcast": (90, {}),
    "tiles": (90, {"COLLECT_VALUES": 100, "TASK_VALUES": 400}),
}


@pytest.fixture(params=ASSIGNMENT_STRATEGIES)
def centers(request, limits):
    num_centers, limit_overrides = ASSIGNMENT_STRATEGIES[request.param]
    limits(**limit_overrides)
    return generate_clustered_points(2, num_centers, dim=3)


def test_assign(spark, centers):
    nearest_idx, dist = brute.nearest(POINTS.xs, centers.xs)
    assigned_df = assign(point_table(spark, POINTS), center_table(spark, centers))
    expected = zip(
        POINTS.ids,
        POINTS.weights,
        nearest_idx,
        centers.ids[nearest_idx],
        dist,
        strict=True,
    )
    assert_rows_equal(assigned_df.drop("point"), expected)


@pytest.mark.parametrize("z", [4, 80])
def test_removal_impact(spark, centers, z):
    nearest_idx, _ = brute.nearest(POINTS.xs, centers.xs)
    expected = [
        (
            i,
            (nearest_idx == pos).sum(),
            brute.objective(POINTS.xs, np.delete(centers.xs, pos, 0), z),
        )
        for pos, i in enumerate(centers.ids)
    ]
    input_dfs = point_table(spark, POINTS), center_table(spark, centers)
    assert_rows_equal(scoring.removal_impact(*input_dfs, z), expected)


def test_distances_to_centers(spark, centers):
    distances = brute.pairwise_distances(POINTS.xs[:20], centers.xs)
    pairs_df = distances_to_centers(
        point_table(spark, POINTS[:20]), center_table(spark, centers)
    )
    expected = [
        (POINTS.ids[i], centers.ids[j], dist)
        for (i, j), dist in np.ndenumerate(distances)
    ]
    assert_rows_equal(pairs_df.select("id", "center_id", "dist"), expected)


def test_plan_objectives(spark, centers):
    plan_ids = np.arange(len(centers)) % 5 // 4
    input_dfs = point_table(spark, POINTS), center_table(
        spark, centers, plan=plan_ids.tolist()
    )
    expected = [
        (plan, z, len(plan_centers), brute.objective(POINTS.xs, plan_centers.xs, z))
        for plan, plan_centers in enumerate(
            [centers[plan_ids == 0], centers[plan_ids == 1]]
        )
        for z in (0, 7, 499, 500)
    ]
    assert_rows_equal(plan_objectives(*input_dfs, ["plan"], [0, 7, 499, 500]), expected)


@pytest.mark.parametrize("count", [6, 90])
def test_assign_avoids_shuffle_when_centers_fit_in_memory(spark, count):
    assigned_df = assign(
        point_table(spark, POINTS),
        center_table(spark, generate_clustered_points(2, count, dim=3)),
    )
    assert "Exchange" not in physical_plan(assigned_df)


@pytest.mark.parametrize("task_values", [10**6, 300])
def test_nearest_join_matches_only_within_join_key(spark, limits, task_values):
    limits(TASK_VALUES=task_values)
    centers = generate_clustered_points(3, 200, dim=3)
    points_df = point_table(spark, POINTS, city=(POINTS.ids % 3).tolist())
    result = nearest_join(
        points_df, center_table(spark, centers, city=centers.ids % 2), ["city"]
    )
    expected = [(i, None, None) for i in POINTS.ids[POINTS.ids % 3 == 2]]
    for city in (0, 1):
        city_points = POINTS[POINTS.ids % 3 == city]
        city_centers = centers[centers.ids % 2 == city]
        nearest_idx, dist = brute.nearest(city_points.xs, city_centers.xs)
        expected += zip(
            city_points.ids, city_centers.ids[nearest_idx], dist, strict=True
        )
    assert_rows_equal(result.select("id", "center_id", "dist"), expected)


@pytest.mark.parametrize("dim", [1, 2])
def test_nearest_join_probes_few_regions_for_distant_points(
    spark, limits, monkeypatch, dim
):
    limits(SEARCH_ROWS=50, COLLECT_VALUES=12_000)
    rng, probe_counts = np.random.default_rng(0), []
    centers = Points.of(enumerate(rng.random((3000, dim))))
    points = Points.of(enumerate(rng.normal(0.5, 3, (400, dim))))

    def spy_tiles(queries_df, *args):
        probe_counts.append(queries_df.count())
        return Tiles(queries_df, *args)

    monkeypatch.setattr("hubward.operators.nearest.Tiles", spy_tiles)
    result = nearest_join(point_table(spark, points), center_table(spark, centers))
    expected = zip(points.ids, *brute.nearest(points.xs, centers.xs), strict=True)
    assert_rows_equal(result.select("id", "center_id", "dist"), expected)
    assert len(points) <= probe_counts[0] <= 2 * len(points)


@pytest.mark.parametrize("top_limit", [1000, 3])
@pytest.mark.parametrize("z", [0, 420, 500])
def test_objective_and_outliers_for_any_outlier_budget(spark, limits, top_limit, z):
    limits(TOP_ROWS=top_limit)
    centers = generate_clustered_points(2, 6, dim=3)
    input_dfs = point_table(spark, POINTS), center_table(spark, centers)
    is_outlier = brute.outlier_mask(POINTS, brute.nearest(POINTS.xs, centers.xs)[1], z)
    assert scoring.objective(*input_dfs, z) == brute.objective(POINTS.xs, centers.xs, z)
    labeled_df = scoring.label_points(*input_dfs, z).select("id", "is_outlier")
    assert_rows_equal(labeled_df, zip(POINTS.ids, is_outlier, strict=True))


def test_assign_with_no_centers(spark):
    points_df = point_table(spark, POINTS)
    empty_centers_df = center_table(spark, POINTS).limit(0)
    assert assign(points_df, empty_centers_df).isEmpty()
    assert assign(points_df, empty_centers_df, keep_unassigned=True).filter(
        "dist IS NULL"
    ).count() == len(POINTS)


@pytest.mark.parametrize("dim", [2, 7, 64])
def test_distance_is_bitwise_identical_with_and_without_known_dimension(spark, dim):
    a, b = np.random.default_rng(0).normal(size=(2, 200, dim))
    rows = zip(range(200), a.tolist(), b.tolist(), strict=True)
    pairs_df = local_table(spark, rows, "id INT, a ARRAY<DOUBLE>, b ARRAY<DOUBLE>")
    expected = brute.pairwise_distances(a, b).diagonal()
    result = pairs_df.select("id", distance("a", "b"), distance("a", "b", dim))
    assert_rows_equal(result, zip(range(200), expected, expected, strict=True))


def test_invalid_points_include_rejection_reason(spark):
    values = [
        [1.0, 2.0],
        None,
        [],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [np.nan, 1.0],
        [0.0, -np.inf],
    ]
    df = local_table(spark, enumerate(values), "id INT, point ARRAY<DOUBLE>")
    reasons = [
        "missing",
        "wrong_dim",
        "wrong_dim",
        "null_coordinate",
        "not_finite",
        "not_finite",
    ]
    assert_rows_equal(valid_points(df, 2), [(0, [1.0, 2.0])])
    assert_rows_equal(
        invalid_points(df, 2).select("id", "reason"), enumerate(reasons, start=1)
    )


def test_assign_respects_chunk_size_limit(spark, limits, monkeypatch):
    def nearest_with_size_check(queries, sites):
        assert queries.size <= 60
        return nearest(queries, sites)

    monkeypatch.setattr("hubward.operators.assign.nearest", nearest_with_size_check)
    limits(CHUNK_VALUES=60)
    centers = generate_clustered_points(2, 90, dim=3)
    nearest_idx, dist = brute.nearest(POINTS.xs, centers.xs)
    result = assign(
        point_table(spark, POINTS).coalesce(1), center_table(spark, centers)
    )
    expected = zip(POINTS.ids, centers.ids[nearest_idx], dist, strict=True)
    assert_rows_equal(result.select("id", "center_id", "dist"), expected)
