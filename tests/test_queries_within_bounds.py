"""Approximate queries and queries with multiple valid results stay within their error bounds."""

import math

import numpy as np
import pytest

from hubward.plans import clustering, coverage, retail, scoring, streams
from hubward.plans.inputs_sql import (
    NON_NULL_ID_ROWS,
    PURCHASES,
    READINGS,
    WEIGHTED_PICKUPS,
)
from hubward.plans.retail_sql import POPULARITY_BY_COUNTRY
from tests import brute_force as brute
from tests.brute_force import Points
from tests.support import Tables, assert_rows_equal, point_table
from tests.test_queries_against_brute_force import load_live_centers, load_readings


def assert_estimates_close(result_df, expected, n_exact_cols):
    """Assert that the leading columns match exactly and the rest are within 5% or 2 (absolute)."""
    expected_by_key = {row[:n_exact_cols]: row[n_exact_cols:] for row in expected}
    rows = result_df.collect()
    assert_rows_equal([row[:n_exact_cols] for row in rows], expected_by_key)
    for row in rows:
        assert row[n_exact_cols:] == pytest.approx(
            expected_by_key[row[:n_exact_cols]], rel=0.05, abs=2
        )


def test_approx_popularity(tables):
    exact_sql = f"SELECT product_id, count(*), count(DISTINCT customer_id) FROM {NON_NULL_ID_ROWS}"
    assert_estimates_close(
        tables.run(retail.approx_popularity), tables.sql(f"{exact_sql} GROUP BY 1"), 2
    )


def test_approx_pair_count(tables):
    exact = tables.sql(
        f"""SELECT country, count(*), count(DISTINCT (product_id, customer_id)),
                   count(DISTINCT product_id), count(DISTINCT customer_id)
            FROM {PURCHASES} GROUP BY 1"""
    )
    assert_estimates_close(tables.run(retail.approx_pair_count), exact, 2)


def test_approx_popularity_rollup(tables):
    exact = tables.sql(f"""SELECT date_trunc('quarter', sold_at)::DATE, product_id,
                   count(DISTINCT month(sold_at)), count(DISTINCT customer_id)
            FROM {NON_NULL_ID_ROWS} WHERE sold_at IS NOT NULL GROUP BY 1, 2""")
    assert_estimates_close(tables.run(retail.approx_popularity_rollup), exact, 3)


def test_approx_top_products(tables):
    exact_by_country = {}
    rows = sorted(tables.run(retail.approx_top_products).collect())
    for country, product, popularity in tables.sql(POPULARITY_BY_COUNTRY):
        exact_by_country.setdefault(country, {})[product] = popularity
    assert {row.country for row in rows} == set(exact_by_country)
    for country, products in exact_by_country.items():
        top = [row for row in rows if row.country == country]
        assert [row.place for row in top] == list(range(1, min(10, len(products)) + 1))
        assert top == sorted(top, key=lambda row: (-row.popularity, row.product_id))
        exact = [products.pop(row.product_id) for row in top]
        assert [row.popularity for row in top] == pytest.approx(exact, rel=0.05, abs=2)
        assert max(products.values(), default=0) <= 1.1 * min(exact) + 2


def test_approx_distance_quantiles(tables):
    points = load_readings(tables)
    centers = load_live_centers(tables)
    rows = tables.run(scoring.approx_distance_quantiles).collect()
    assignments, dist = brute.nearest(points.xs, centers.xs)
    keys = [
        (center_id, pct)
        for center_id in {*centers.ids[assignments]}
        for pct in (50, 90, 99)
    ]
    assert_rows_equal([row[:2] for row in rows], keys)
    for center_id, pct, n_points, estimate in rows:
        sorted_dist = np.sort(dist[centers.ids[assignments] == center_id])
        min_rank = max(1, math.floor(n_points * (pct - 0.5) / 100))
        assert n_points == len(sorted_dist)
        assert (
            sorted_dist[min_rank - 1]
            <= estimate
            <= sorted_dist[math.ceil(n_points * (pct + 0.5) / 100) - 1]
        )


def test_approx_ball_weights(tables):
    points = tables.points(f"SELECT pickup_id, point, weight FROM {WEIGHTED_PICKUPS}")
    rows = sorted(tables.run(coverage.approx_ball_weights).collect())
    assert [row.pickup_id for row in rows] == points.ids.tolist()
    estimate_by_coords = {}
    for x, (_, estimate) in zip(points.xs, rows, strict=True):
        scaled_dist = brute.pairwise_distances(x[None], points.xs)[0] * 128
        assert (
            points.weights[scaled_dist <= 0.9].sum()
            <= estimate
            <= points.weights[scaled_dist <= 1.1].sum()
        )
        assert estimate_by_coords.setdefault(tuple(x), estimate) == estimate


def test_radius_cover(tables):
    points = load_readings(tables)
    rows = tables.run(clustering.radius_cover).collect()
    centers = points.with_ids(row.center_id for row in rows)
    assignments, dist = brute.nearest(points.xs, centers.xs)
    assert (brute.pairwise_distances(centers.xs, centers.xs) <= 25).sum() == len(
        centers
    )
    assert (dist <= 25).all()
    cluster_stats = [
        ((assignments == pos).sum(), dist[assignments == pos].max())
        for pos in range(len(centers))
    ]
    assert_rows_equal(
        rows, [(i, *stats) for i, stats in zip(centers.ids, cluster_stats, strict=True)]
    )


def test_best_of_random_splits(tables):
    points = load_readings(tables)
    rows = sorted(tables.run(clustering.kcenter_best_of_random_splits).collect())
    assert [row.trial for row in rows] == ([1, 2, 3, 4, 5] if len(points) else [])
    baseline = brute.objective(
        points.xs, brute.two_round(points, 10, 150, 16)[0].xs, 150
    )
    for row in rows:
        centers = points.with_ids(row.center_ids)
        assert 1 <= len(centers) == len(row.center_ids) <= 10
        assert row.objective == brute.objective(points.xs, centers.xs, 150)
        assert row.is_best == (row == min(rows, key=lambda other: other.objective))
        assert not row.is_best or row.objective <= 2 * baseline


def test_kmeans_baseline(tables):
    points = load_readings(tables)
    live_centers = load_live_centers(tables)
    rows = sorted(tables.run(scoring.kmeans_baseline).collect())
    centers = np.array([row.center for row in rows])
    assignments, dist = brute.nearest(points.xs, centers)
    assert [row.cluster_no for row in rows] == list(range(len(rows)))
    assert len(rows) <= len(live_centers)
    next_iteration_sse = 0
    for row in rows:
        members = points.xs[assignments == row.cluster_no]
        next_iteration_sse += ((members - members.mean(axis=0)) ** 2).sum()
        assert row.n_points == len(members)
        assert row.sse == pytest.approx(
            (dist[assignments == row.cluster_no] ** 2).sum()
        )
        assert row.objective == brute.objective(points.xs, centers, 150)
    assert (dist**2).sum() <= (brute.nearest(points.xs, live_centers.xs)[1] ** 2).sum()
    assert next_iteration_sse >= 0.99 * (dist**2).sum()


def enclosing_radius_lower_bound(xs):
    """Return a lower bound on the radius of the minimum enclosing ball.

    For any weighting of the points, the radius is at least their weighted RMS distance
    from the weighted mean.
    """
    weights = np.full(len(xs), 1 / len(xs))
    for _ in range(500):
        weighted_sq_dist = weights * ((xs - weights @ xs) ** 2).sum(axis=1)
        weights = weighted_sq_dist / (weighted_sq_dist.sum() or 1)
    return math.sqrt(weighted_sq_dist.sum())


def test_tighten_centers(tables):
    points = load_readings(tables)
    centers = load_live_centers(tables)
    assignments, dist = brute.nearest(points.xs, centers.xs)
    is_inlier = ~brute.outlier_mask(points, dist, 150)
    rows = tables.run(scoring.tighten_centers).collect()
    assert sorted(row.center_id for row in rows) == sorted(
        {*centers.ids[assignments[is_inlier]]}
    )
    for row in rows:
        is_member = is_inlier & (centers.ids[assignments] == row.center_id)
        assert (row.n_members, row.old_radius) == (
            is_member.sum(),
            dist[is_member].max(),
        )
        assert row.new_radius == brute.objective(
            points.xs[is_member], np.array([row.new_center]), 0
        )
        assert row.new_radius <= min(
            row.old_radius, 1.05 * enclosing_radius_lower_bound(points.xs[is_member])
        )


def test_approx_kcenter_sampled(tables):
    points = load_readings(tables)
    live_centers = load_live_centers(tables)
    rows = tables.run(clustering.approx_kcenter_sampled).collect()
    centers = points.with_ids(row.center_id for row in rows)
    assignments, _ = brute.nearest(points.xs, centers.xs)
    objective = brute.objective(points.xs, centers.xs, len(points) // 50)
    assert_rows_equal(
        rows,
        [
            (i, (assignments == pos).sum(), objective)
            for pos, i in enumerate(centers.ids)
        ],
    )
    assert len(centers) <= len(live_centers)
    assert objective <= 3 * brute.objective(
        points.xs, live_centers.xs, len(points) // 100
    )


def test_stream_coreset(tables):
    points = load_readings(tables)
    rows = sorted(tables.run(streams.stream_coreset).collect())
    coreset = points.with_ids(row.point_id for row in rows)
    weights = np.array([row.weight for row in rows])
    assert len(rows) <= 2576 and [row.point for row in rows] == coreset.xs.tolist()
    assert (weights > 0).all() and weights.sum() == len(points)
    max_radius = 8 * brute.objective(points.xs, brute.traverse(points, 161)[0].xs, 0)
    within_radius = brute.pairwise_distances(points.xs, coreset.xs) <= max_radius
    assert (
        within_radius.any(axis=1).all() and (within_radius.sum(axis=0) >= weights).all()
    )


def assert_objective_within_bound(result_df, points):
    rows = sorted(result_df.collect())
    centers = points.with_ids(row.center_id for row in rows)
    assert len(rows) <= 10 and [row.center for row in rows] == centers.xs.tolist()
    assert bool(rows) == bool(len(points))
    baseline = brute.objective(
        points.xs, brute.two_round(points, 10, 150, 16)[0].xs, 150
    )
    assert brute.objective(points.xs, centers.xs, 150) <= 2 * baseline


def test_stream_kcenter(tables):
    assert_objective_within_bound(
        tables.run(streams.stream_kcenter), load_readings(tables)
    )


def test_stream_kcenter_recent(tables):
    is_recent = (
        f"measured_at::DATE > (SELECT max(measured_at)::DATE - 30 FROM {READINGS})"
    )
    assert_objective_within_bound(
        tables.run(streams.stream_kcenter_recent), load_readings(tables, is_recent)
    )


def test_sketches_handle_high_customer_cardinality(spark, tmp_path):
    spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 'rare', 'common') AS product_id",
        "if(id % 3 = 0, id % 90, id DIV 2) AS customer_id",
        "1 AS quantity",
        "'Peru' AS country",
        "make_timestamp_ntz(2025, int(1 + id % 5), 1, 0, 0, 0) AS sold_at",
    ).toPandas().to_parquet(tmp_path / "retail_rows.parquet", coerce_timestamps="us")
    large_tables = Tables(spark, str(tmp_path))
    test_approx_popularity(large_tables)
    test_approx_pair_count(large_tables)
    test_approx_popularity_rollup(large_tables)
    test_approx_top_products(large_tables)


@pytest.mark.parametrize(
    "query",
    [
        clustering.radius_cover,
        streams.stream_coreset,
        streams.stream_kcenter,
        streams.stream_kcenter_recent,
    ],
)
def test_results_are_independent_of_limits_and_file_count(
    spark, limits, tmp_path, query
):
    rng = np.random.default_rng(0)
    xs = rng.standard_t(3, (2400, 7)) * 4 + rng.integers(0, 5, (2400, 1)) * 100
    timestamp_expr = (
        "make_timestamp_ntz(2025, 1, 1, 0, 0, 0) + make_dt_interval(int(id % 360))"
    )
    points_df = point_table(spark, Points.of(enumerate(xs))).selectExpr(
        "id AS point_id",
        "point",
        f"{timestamp_expr} AS received_at",
        f"{timestamp_expr} AS measured_at",
    )
    for n_files in (1, 5):
        points_df.repartition(n_files).write.parquet(
            f"{tmp_path}/{n_files}/feature_points.parquet"
        )
    expected = query(spark, f"{tmp_path}/1").collect()
    limits(TASK_VALUES=480)
    assert_rows_equal(query(spark, f"{tmp_path}/5"), expected)
