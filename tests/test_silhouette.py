"""Compare estimated silhouette scores with exact scores computed from all pairwise distances."""

import numpy as np
import pytest

from hubward.operators.silhouette import cluster_silhouettes
from hubward.plans import scoring
from hubward.plans.inputs_sql import PLAN_CENTERS
from tests import brute_force as brute
from tests.support import center_table, point_table, generate_clustered_points
from tests.test_queries_against_brute_force import load_readings


def brute_force_silhouettes(points, plans):
    assignments_by_plan = {
        name: brute.nearest(points.xs, centers.xs)[0] for name, centers in plans.items()
    }
    distances = brute.pairwise_distances(points.xs, points.xs)
    for name, assignments in assignments_by_plan.items():
        non_empty, assignments, sizes = np.unique(
            assignments, return_inverse=True, return_counts=True
        )
        is_member = assignments[:, None] == np.arange(len(non_empty))
        distance_sums = distances @ is_member
        a = distance_sums[is_member] / np.maximum(sizes[assignments] - 1, 1)
        b = np.where(is_member, 1e300, distance_sums / sizes).min(axis=1, initial=1e300)
        scores = (
            (sizes[assignments] > 1) * (b - a) / np.maximum(np.maximum(a, b), 1e-300)
        )
        for cluster_idx, center_id in enumerate(plans[name].ids[non_empty]):
            mean = (
                scores[assignments == cluster_idx].mean()
                if len(non_empty) > 1
                else None
            )
            yield (name, center_id, sizes[cluster_idx]), mean


def assert_silhouettes_close(result_df, points, plans, tolerance):
    actual = {tuple(row[:3]): row.silhouette for row in result_df.collect()}
    assert actual == pytest.approx(
        dict(brute_force_silhouettes(points, plans)), abs=tolerance
    )


def test_silhouette_query_approximates_brute_force(tables):
    plans = tables.groups(f"SELECT plan_name, center_id, center FROM {PLAN_CENTERS}")
    assert_silhouettes_close(
        tables.run(scoring.cluster_silhouette), load_readings(tables), plans, 0.02
    )


@pytest.mark.parametrize("collect_values", [4_000_000, 30], ids=["pruned", "joined"])
def test_sampled_silhouettes_handle_heavy_tailed_clusters(
    spark, limits, collect_values
):
    limits(COLLECT_VALUES=collect_values)
    points = generate_clustered_points(1, 5000, dim=3)
    centers = generate_clustered_points(2, 9, dim=3)
    points.xs[::700] *= 40
    plan_ids = np.array([0, 0, 0, 0, 0, 0, 1, 1, 2])
    input_dfs = point_table(spark, points), center_table(
        spark, centers, plan=plan_ids.tolist()
    )
    result_df = cluster_silhouettes(
        *input_dfs, ["plan"], scored_points=1200, stand_in_points=200
    )
    assert_silhouettes_close(
        result_df, points, {plan: centers[plan_ids == plan] for plan in range(3)}, 0.02
    )
