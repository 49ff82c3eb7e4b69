"""Test center refinement with center counts below and above the collect limit."""

import numpy as np
import pytest

from hubward.operators.refine import kmeans, tighten_centers, trimmed_kmeans
from tests.brute_force import Points
from tests.support import (
    assert_rows_equal,
    center_table,
    point_table,
    generate_clustered_points,
)

POINTS = generate_clustered_points(1, 300, step=1e-6)
# The last center is far from every point, so its cluster is empty.
CENTERS = Points.of(
    zip(range(4), np.array([*POINTS.xs[:3], [900.0, 900.0]]), strict=True)
)
REFINEMENT_METHODS = {
    "trimmed": lambda points_df, centers_df: trimmed_kmeans(
        points_df, centers_df, z=7, iterations=2
    ),
    "plain": lambda points_df, centers_df: kmeans(points_df, centers_df, tolerance=0.5),
    "tightened": lambda points_df, centers_df: tighten_centers(
        points_df, centers_df, z=7
    ),
}


def collect_flattened_rows(df):
    return [tuple(np.hstack(row).tolist()) for row in df.collect()]


@pytest.mark.parametrize("move", REFINEMENT_METHODS.values(), ids=REFINEMENT_METHODS)
def test_results_match_when_centers_exceed_collect_limit(spark, limits, move):
    points_df = point_table(spark, POINTS)
    centers_df = center_table(spark, CENTERS)
    expected = collect_flattened_rows(move(points_df, centers_df))
    assert len(expected) >= 2
    limits(COLLECT_VALUES=5)
    assert_rows_equal(
        collect_flattened_rows(move(points_df, centers_df)), expected, tolerance=1e-9
    )


@pytest.mark.parametrize("move", REFINEMENT_METHODS.values(), ids=REFINEMENT_METHODS)
def test_empty_centers_return_no_rows(spark, move):
    assert (
        move(
            point_table(spark, POINTS), center_table(spark, CENTERS).limit(0)
        ).collect()
        == []
    )


def test_empty_points_leave_all_clusters_empty(spark):
    points_df = point_table(spark, POINTS).limit(0)
    centers_df = center_table(spark, CENTERS)
    unchanged_centers = [
        (pos, center, 0) for pos, center in enumerate(CENTERS.xs.tolist())
    ]
    assert_rows_equal(
        REFINEMENT_METHODS["trimmed"](points_df, centers_df), unchanged_centers
    )
    assert REFINEMENT_METHODS["plain"](points_df, centers_df).collect() == []
    assert REFINEMENT_METHODS["tightened"](points_df, centers_df).collect() == []
