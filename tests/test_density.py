"""Tests for density-based clustering against a brute-force pairwise reference."""

import numpy as np
import pytest

from hubward.operators import density, tiles
from hubward.operators.components import component_roots
from hubward.operators.density import density_clusters
from hubward.operators.points import valid_points
from hubward.operators.sizing import local_table
from hubward.plans import coverage
from hubward.plans.inputs_sql import WEIGHTED_PICKUPS
from tests import brute_force as brute
from tests.brute_force import Points
from tests.support import (
    assert_rows_equal,
    point_table,
    record_calls,
    generate_clustered_points,
)


def labels(points, radius, min_weight):
    distances = brute.pairwise_distances(points.xs, points.xs)
    is_core = (distances <= radius) @ points.weights >= min_weight
    is_core_neighbor = (distances <= radius) & is_core
    cluster_ids = {}
    for seed in np.flatnonzero(is_core):
        frontier = [seed] if seed not in cluster_ids else []
        while len(frontier):
            cluster_ids.update(dict.fromkeys(frontier, points.ids[seed]))
            frontier = [
                i
                for i in np.flatnonzero(is_core_neighbor[frontier].any(axis=0))
                if i not in cluster_ids
            ]
    for row, point_id in enumerate(points.ids):
        if not is_core_neighbor[row].any():
            yield point_id, "outlier", None
        else:
            nearest_core = np.where(is_core, distances[row], np.inf).argmin()
            yield point_id, "core" if is_core[row] else "border", cluster_ids[
                nearest_core
            ]


def test_query_matches_brute_force(tables):
    points = tables.points(f"SELECT pickup_id, point, weight FROM {WEIGHTED_PICKUPS}")
    assert_rows_equal(
        tables.run(coverage.density_clusters), labels(points, 1 / 512, 10)
    )


@pytest.mark.parametrize(
    ("radius", "tile_rows"), [(0.25, 10_000), (0.5, 60), (0, 10_000)]
)
def test_handles_ties_oversized_tiles_and_multi_tile_chain(
    spark, limits, radius, tile_rows
):
    limits(TILE_ROWS=tile_rows, SEARCH_ROWS=tile_rows)
    ids = np.random.default_rng(0).permutation(150) + 100_000
    chain = Points.of((i, [40 + 0.25 * step, 40.0], 4) for step, i in enumerate(ids))
    points = Points.join([generate_clustered_points(3, 1500, step=0.125), chain])
    expected = list(labels(points, radius, 9))
    assert_rows_equal(density_clusters(point_table(spark, points), radius, 9), expected)


def test_positions_are_unique_per_tile_and_only_local_clusters_are_linked(
    spark, monkeypatch
):
    shuffle_calls = record_calls(monkeypatch, tiles, "apply_to_groups")
    component_calls = record_calls(monkeypatch, density, "component_roots")
    three_tile_chain = Points.of((step, [2 + step / 4, 8.0], 1) for step in range(160))
    clusters_df = density_clusters(point_table(spark, three_tile_chain), 1, 3)
    assert_rows_equal(clusters_df, [(step, "core", 0) for step in range(160)])
    assert len(shuffle_calls) == 2
    for shuffled_df, tile_keys, _ in shuffle_calls:
        assert (
            shuffled_df.count()
            == shuffled_df.select(*tile_keys, "id").distinct().count()
        )
    assert component_calls[0][0].count() == 2


def test_positions_are_sorted_by_tile_within_partitions(spark, monkeypatch):
    weight_calls = record_calls(monkeypatch, density, "weight_tiles")
    interleaved_points = Points.of(
        (i, [i % 5 * tiles.TILE_WIDTH + i / 16, 8.0], 1) for i in range(100)
    )
    clusters_df = density_clusters(point_table(spark, interleaved_points), 1, 3)
    assert_rows_equal(clusters_df, labels(interleaved_points, 1, 3))
    ((_, neighbors_df, *_),) = weight_calls
    partition_tiles_df = neighbors_df.selectExpr(
        "spark_partition_id()", f"floor(point[0] / {tiles.TILE_WIDTH})"
    )
    rows = partition_tiles_df.collect()
    assert len(rows) == 100
    assert rows == sorted(rows)


@pytest.mark.parametrize("is_crowded", [False, True])
def test_handles_nulls_duplicate_ids_and_empty_input(spark, limits, is_crowded):
    if is_crowded:
        limits(TILE_ROWS=2, SEARCH_ROWS=2, COLLECT_VALUES=1, HOT_KEY_ROWS=2)
    rows = [
        (1, [0.0, 0.0], 1),
        (1, [-0.0, 0.0], None),
        (2, [1.0, 0.0], 1),
        (3, [2.0, 0.0], 0),
    ]
    rows += [
        (4, None, 9),
        (5, [None, 1.0], 9),
        (6, [2.0, 0.0], -1),
        (7, [50.0, 50.0], 2),
    ]
    rows += [(8, [70.0, 70.0], 3), (9, [70.5, 70.0], 0), (9, [90.0, 90.0], 3)]
    rows += [
        (None, [120.0, 120.0], 3),
        (10, [200.0, 200.0], 1),
        (11, [200.0, 200.0], 1),
    ]
    points_df = valid_points(
        local_table(spark, rows, "id LONG, point ARRAY<DOUBLE>, weight LONG"), 2
    )
    expected = [(1, "core", 1), (1, "core", 1), (2, "core", 1), (3, "border", 1)]
    expected += [(8, "core", 8), (9, "core", 8), (9, "core", 8), (None, "core", None)]
    expected += [(outlier_id, "outlier", None) for outlier_id in (7, 10, 11)]
    assert_rows_equal(density_clusters(points_df, 1, 3), expected)
    assert density_clusters(points_df.limit(0), 1, 3).isEmpty()


def test_connected_components_of_path_and_star_graphs_without_broadcasts(spark, limits):
    limits(COLLECT_VALUES=2, HOT_KEY_ROWS=30)
    path = np.random.default_rng(1).permutation(40).tolist()
    edges = [sorted(pair, reverse=True) for pair in zip(path, path[1:], strict=False)]
    edges += [(1000, leaf) for leaf in range(500, 700)]
    roots_df = component_roots(local_table(spark, edges, "high BIGINT, low BIGINT"))
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 500) for n in [*range(501, 700), 1000]
    ]
    assert_rows_equal(roots_df, expected)
