"""Compare the iterative queries with brute-force reference implementations."""

import itertools

import numpy as np

from hubward.plans import clustering, coverage, files, retail, scoring
from hubward.plans.files_sql import POINT_LINES
from hubward.plans.inputs_sql import (
    NON_NULL_ID_ROWS,
    LIVE_CENTERS,
    PICKUPS,
    READINGS,
    SITES,
    WEIGHTED_PICKUPS,
    valid_point_sql,
)
from tests import brute_force as brute
from tests.brute_force import Points
from tests.support import assert_rows_equal


def load_readings(tables, condition="true"):
    return tables.points(f"SELECT point_id, point FROM {READINGS} WHERE {condition}")


def load_live_centers(tables):
    return tables.points(f"SELECT center_id, center FROM {LIVE_CENTERS}")


def load_text_points(tables, source, dim):
    return tables.points(
        f"""SELECT row_number() OVER (ORDER BY line_id) - 1, point FROM {POINT_LINES}
            WHERE source = '{source}' AND kind = 'parsed' AND len(point) = {dim}"""
    )


def expected_job_rows(points, solution, z):
    centers, guesses = solution
    objective = brute.objective(points.xs, centers.xs, z)
    return [
        (i, xs, len(points), *guesses, objective)
        for i, xs in enumerate(centers.xs.tolist())
    ]


def labels(points, centers, z):
    """Return each point's id, center position, center id, distance and outlier flag."""
    if not len(centers):
        return []
    assignments, dist = brute.nearest(points.xs, centers.xs)
    columns = (
        points.ids,
        assignments,
        centers.ids[assignments],
        dist,
        brute.outlier_mask(points, dist, z),
    )
    return list(zip(*(column.tolist() for column in columns), strict=True))


def flatten_group_picks(points_by_group):
    return [
        (group, pos, *point)
        for group, points in points_by_group.items()
        for pos, point in enumerate(
            zip(points.ids, points.xs.tolist(), points.weights, strict=True)
        )
    ]


def test_direct_job(tables):
    points = load_text_points(tables, "location_text", 2)
    expected = expected_job_rows(points, brute.solve(points, 5, 10), 10)
    assert_rows_equal(tables.run(files.kcenter_direct_job), expected)


def test_two_round_job(tables):
    points = load_text_points(tables, "feature_text", 7)
    expected = expected_job_rows(points, brute.two_round(points, 10, 150, 16), 150)
    assert_rows_equal(tables.run(files.kcenter_two_round_job), expected)


def test_shard_sweep(tables):
    points = load_text_points(tables, "feature_text", 7)
    expected = []
    for n_shards in (2, 4, 8, 16):
        coreset = Points.join(brute.coreset(points, 161, n_shards).values())
        centers, guesses = brute.solve(coreset, 10, 150, alpha=2)
        objective = brute.objective(points.xs, centers.xs, 150)
        expected.append(
            (n_shards, len(points), len(coreset), len(centers), *guesses, objective)
        )
    assert_rows_equal(tables.run(files.kcenter_shard_sweep), expected)


def test_greedy_product_reach(tables):
    rows = tables.sql(
        f"SELECT product_id, list(customer_id) FROM {NON_NULL_ID_ROWS} GROUP BY ALL"
    )
    customers = {product: set(ids) for product, ids in sorted(rows)}
    reached, expected = set(), []
    while len(expected) < 10 and any(ids - reached for ids in customers.values()):
        best = max(customers, key=lambda product: len(customers[product] - reached))
        new_customers = customers[best] - reached
        reached |= new_customers
        expected.append(
            (
                len(expected) + 1,
                best,
                len(customers[best]),
                len(new_customers),
                len(reached),
            )
        )
    assert_rows_equal(tables.run(retail.greedy_product_reach), expected)


def test_customer_segments(tables):
    points = tables.points(
        f"""SELECT customer_id, [count(DISTINCT product_id), count(DISTINCT sold_at::DATE),
                                 max(max(sold_at::DATE)) OVER () - max(sold_at::DATE)]
            FROM {NON_NULL_ID_ROWS} WHERE quantity > 0 AND sold_at IS NOT NULL GROUP BY 1"""
    )
    labeled = labels(points, brute.two_round(points, 5, 10, 16)[0], 10)
    expected = [
        (customer, *xs, segment, dist, is_outlier)
        for xs, (customer, segment, _, dist, is_outlier) in zip(
            points.xs, labeled, strict=True
        )
    ]
    assert_rows_equal(tables.run(retail.customer_segments), expected)


def test_trimmed_kmeans(tables):
    points = load_readings(tables)
    centers = load_live_centers(tables)
    clusters = []
    for _ in range(10 if len(centers) else 0):
        assignments, dist = brute.nearest(points.xs, centers.xs)
        is_inlier = ~brute.outlier_mask(points, dist, 150)
        clusters = [
            points.xs[is_inlier & (assignments == pos)] for pos in range(len(centers))
        ]
        for pos, members in enumerate(clusters):
            if len(members):
                centers.xs[pos] = members.mean(axis=0)
    expected = [
        (int(centers.ids[pos]), axis, float(centers.xs[pos, axis]), len(members))
        for pos, members in enumerate(clusters)
        for axis in range(7)
    ]
    assert_rows_equal(tables.run(scoring.trimmed_kmeans), expected, tolerance=1e-9)


def test_greedy_site_cover(tables):
    sites = tables.points(f"SELECT site_id, point FROM {SITES}")
    points = tables.points(f"SELECT pickup_id, point, weight FROM {WEIGHTED_PICKUPS}")
    distances = brute.pairwise_distances(sites.xs, points.xs)
    steps = brute.greedy_cover(distances, points.weights, 10, 1 / 128, 3 / 128)
    expected = [
        (pos, sites.ids[site], *weights) for pos, (site, *weights) in enumerate(steps)
    ]
    assert_rows_equal(tables.run(coverage.greedy_site_cover), expected)


def test_farthest_first_by_city(tables):
    expected = []
    for city, points in tables.groups(
        f"SELECT city_id, pickup_id, point FROM {PICKUPS}"
    ).items():
        centers, distances = brute.traverse(points, 16)
        expected += zip(
            itertools.repeat(city), itertools.count(), centers.ids, distances
        )
    assert_rows_equal(tables.run(clustering.farthest_first), expected)


def test_farthest_first_global(tables):
    centers, distances = brute.traverse(load_readings(tables), 161)
    expected = zip(itertools.count(), centers.ids, distances)
    assert_rows_equal(tables.run(clustering.farthest_first_global), expected)


def test_farthest_first_embeddings(tables):
    groups = tables.groups(
        f"SELECT label, vec_id, embedding FROM embeddings WHERE {valid_point_sql('embedding', 64)}"
    )
    centers = flatten_group_picks(
        {label: brute.traverse(points, 16)[0] for label, points in groups.items()}
    )
    expected = [
        (label, pos, vec_id, weight) for label, pos, vec_id, _, weight in centers
    ]
    assert_rows_equal(tables.run(clustering.farthest_first_embeddings), expected)


def test_weighted_coreset(tables):
    expected = flatten_group_picks(brute.coreset(load_readings(tables), 161, 16))
    assert_rows_equal(tables.run(clustering.weighted_coreset), expected)


def test_coreset_error_by_size(tables):
    points, expected = load_readings(tables), []
    for size in (10, 20, 40, 80, 161) if len(points) else ():
        shards = brute.coreset(points, size, 16)
        errors = np.concatenate(
            [
                brute.nearest(points.xs[points.ids % 16 == s], coreset.xs)[1]
                for s, coreset in shards.items()
            ]
        )
        total_size = sum(map(len, shards.values()))
        expected.append((size, total_size, float(errors.max()), float(errors.mean())))
    assert_rows_equal(
        tables.run(clustering.coreset_error_by_size), expected, tolerance=1e-9
    )


def test_coreset_upsert(tables):
    shards = {}
    for (batch_no,) in tables.sql(
        f"SELECT DISTINCT batch_no FROM {READINGS} ORDER BY 1"
    ):
        merged = Points.join(
            [*shards.values(), load_readings(tables, f"batch_no = {batch_no}")]
        )
        shards = brute.coreset(merged, 161, 16)
    expected = [
        (shard, pos, i, weight)
        for shard, pos, i, _, weight in flatten_group_picks(shards)
    ]
    assert_rows_equal(tables.run(clustering.coreset_upsert), expected)


def test_kcenter_weighted(tables):
    points = tables.points(
        f"""SELECT point_id, point, coalesce(weight, 1) AS counted FROM demand_points
            WHERE {valid_point_sql("point", 2)} AND counted >= 0"""
    )
    centers, guesses = brute.solve(points, 9, 200)
    expected = [(pos, center_id, *guesses) for pos, center_id in enumerate(centers.ids)]
    assert_rows_equal(tables.run(clustering.kcenter_weighted), expected)


def test_kcenter_by_group(tables):
    groups = tables.groups(
        f"SELECT driver_id, pickup_id, point, weight FROM {WEIGHTED_PICKUPS}"
    )
    expected = []
    for key, points in groups.items():
        centers, guesses = brute.solve(points, 3, 2)
        expected += [
            (key, pos, center_id, *guesses) for pos, center_id in enumerate(centers.ids)
        ]
    assert_rows_equal(tables.run(clustering.kcenter_by_group), expected)


def test_outliers_by_group(tables):
    expected = []
    for key, points in tables.groups(
        f"SELECT driver_id, pickup_id, point FROM {PICKUPS}"
    ).items():
        if len(points) >= 3:
            dist = brute.nearest(points.xs, brute.solve(points, 3, 2)[0].xs)[1]
            first, second, third = np.lexsort([points.ids, -dist])[:3]
            expected.append((key, 1, points.ids[first], dist[first], dist[third]))
            expected.append((key, 2, points.ids[second], dist[second], dist[third]))
    assert_rows_equal(tables.run(clustering.outliers_by_group), expected)


def test_kcenter_outliers(tables):
    expected = brute.center_rows(*brute.two_round(load_readings(tables), 10, 150, 16))
    assert_rows_equal(tables.run(clustering.kcenter_outliers), expected)


def test_kcenter_summary(tables):
    points = load_readings(tables)
    centers, guesses = brute.two_round(points, 10, 150, 16)
    objective = brute.objective(points.xs, centers.xs, 150)
    expected = [(len(points), 10, 150, 16, len(centers), *guesses, objective)]
    assert_rows_equal(tables.run(clustering.kcenter_summary), expected)


def test_cluster_labels(tables):
    points = load_readings(tables)
    expected = labels(points, brute.two_round(points, 10, 150, 16)[0], 150)
    assert_rows_equal(tables.run(clustering.cluster_labels), expected)


def test_parameter_sweep(tables):
    points, expected = load_readings(tables), []
    coreset = Points.join(brute.coreset(points, 161, 16).values())
    for k, z, alpha in itertools.product([2, 5, 10], [50, 150], [0, 2]):
        centers, (_, final_guess, _) = brute.solve(coreset, k, z, alpha)
        objective = brute.objective(points.xs, centers.xs, z)
        expected.append((k, z, alpha, len(centers), final_guess, objective))
    assert_rows_equal(tables.run(clustering.kcenter_parameter_sweep), expected)


def test_two_round_by_city(tables):
    expected = []
    for city, points in tables.groups(
        f"SELECT city_id, pickup_id, point FROM {PICKUPS}"
    ).items():
        centers, (_, final_guess, _) = brute.two_round(points, 5, 10, 16)
        objective = brute.objective(points.xs, centers.xs, 10)
        expected += [
            (city, pos, i, final_guess, objective) for pos, i in enumerate(centers.ids)
        ]
    assert_rows_equal(tables.run(clustering.kcenter_two_round_by_city), expected)


def test_three_round(tables):
    first_coreset = Points.join(brute.coreset(load_readings(tables), 161, 256).values())
    centers, (_, final_guess, _) = brute.two_round(first_coreset, 10, 150, 4)
    expected = [
        (pos, center_id, final_guess) for pos, center_id in enumerate(centers.ids)
    ]
    assert_rows_equal(tables.run(clustering.kcenter_three_round), expected)


def test_cluster_uncovered_points(tables):
    points = load_readings(tables)
    uncovered = points[
        (brute.pairwise_distances(points.xs, load_live_centers(tables).xs) > 64).all(
            axis=1
        )
    ]
    centers, _ = brute.two_round(uncovered, 3, 150, 16)
    assignments = [row[1] for row in labels(uncovered, centers, 0)]
    expected = [
        (pos, center_id, assignments.count(pos))
        for pos, center_id in enumerate(centers.ids)
    ]
    assert_rows_equal(tables.run(clustering.cluster_uncovered_points), expected)


def test_fit_and_score(tables):
    training = load_readings(tables, "batch_no <= 9")
    centers, _ = brute.two_round(training, 10, 150, 16)
    threshold = brute.objective(training.xs, centers.xs, 150)
    expected = [
        (point_id, center_id, dist, threshold, dist > threshold)
        for point_id, _, center_id, dist, _ in labels(
            load_readings(tables, "batch_no > 9"), centers, 0
        )
    ]
    assert_rows_equal(tables.run(clustering.kcenter_fit_and_score), expected)
