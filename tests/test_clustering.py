"""Tests for traversals and the k-center solver: worked examples, edge cases, and oversized groups."""

import math

import numpy as np
import pytest

from hubward.operators import cover, summaries, traversal
from hubward.operators.grouped import CachedChunks
from hubward.operators.kcenter import initial_radius, kcenter
from hubward.operators.regions import Members
from hubward.operators.scoring import farthest_points, objective
from hubward.operators.sizing import local_table, materialize_small
from hubward.operators.summaries import (
    SUMMARY_COLUMNS,
    extend_summary,
    kcenter_from_sample,
)
from hubward.operators.traversal import coreset, farthest_first
from hubward.operators.two_round import kcenter_two_round, random_split_trials
from tests import brute_force as brute
from tests.brute_force import Points
from tests.support import (
    assert_rows_equal,
    with_read_counter,
    evict_cached_blocks,
    point_table,
    record_calls,
    collect_rows,
    generate_clustered_points,
)


def make_clusters_with_outliers(centers, outliers):
    offsets = [(0, 0), (0.1, 0.1), (-0.1, -0.1), (0, -0.1)]
    members = [
        (round(x + dx, 1), round(y + dy, 1)) for x, y in centers for dx, dy in offsets
    ]
    return Points.of(enumerate(members + outliers))


COMPACT_POINTS = make_clusters_with_outliers(
    [(1, 1), (4, 1), (1, 4)], [(2, 2), (2.2, 2), (4, 4)]
)
SPREAD_POINTS = make_clusters_with_outliers(
    [(1, 1), (10, 1), (1, 10)], [(2, 2), (2.2, 2), (50, 50), (-50, -50)]
)


def assign_skewed_groups(points):
    """Return skewed group IDs: half the points in group 0, a quarter in 1, the rest in small groups."""
    return np.where(
        points.ids % 2 == 0, 0, np.where(points.ids % 4 == 1, 1, points.ids % 20)
    )


@pytest.mark.parametrize("known_rows", [None, 15], ids=["across tasks", "in one task"])
@pytest.mark.parametrize(
    ("z", "final_guess", "num_guesses", "ids", "squared_objective"),
    [(3, 0.05, 1, [0, 4, 8], 0.02), (1, 0.8, 5, [0, 4, 8], 2.44), (0, 1.6, 6, [0], 18)],
)
def test_kcenter_on_compact_clusters(
    spark, known_rows, z, final_guess, num_guesses, ids, squared_objective
):
    points_df = point_table(spark, COMPACT_POINTS)
    centers_df = kcenter(points_df, 3, z, known_rows=known_rows)
    expected = [(pos, i, 0.05, final_guess, num_guesses) for pos, i in enumerate(ids)]
    assert_rows_equal(centers_df.drop("center"), expected, tolerance=1e-9)
    assert objective(points_df, centers_df, z) == pytest.approx(
        math.sqrt(squared_objective)
    )


def test_two_round_on_well_separated_clusters(spark):
    points_df = point_table(spark, SPREAD_POINTS)
    half_gap = math.sqrt(2.44) / 2
    coreset_df = (
        coreset(points_df, 6, num_shards=1).orderBy("pos").select("id", "weight")
    )
    assert collect_rows(coreset_df) == [
        (0, 4),
        (15, 1),
        (14, 1),
        (5, 4),
        (9, 4),
        (13, 2),
    ]
    centers_df, _ = materialize_small(
        kcenter_two_round(points_df, k=3, z=2, num_shards=1)
    )
    expected = [(pos, i, half_gap, half_gap, 1) for pos, i in enumerate([0, 5, 9])]
    assert_rows_equal(centers_df.drop("center"), expected, tolerance=1e-9)
    assert_rows_equal(
        farthest_points(points_df, centers_df, 2).select("place", "id"),
        [(1, 15), (2, 14)],
    )
    assert objective(points_df, centers_df, 2) == pytest.approx(2 * half_gap)


def test_kcenter_handles_degenerate_groups(spark):
    groups = {
        "one point": [([5.0], 3)],
        "no weight": [([0.0], 0), ([1.0], 0)],
        "zero is feasible": [([1.0], 1), ([1.0], 1), ([9.0], 0)],
        "zero fails": [([0.0], 1), ([0.0], 1), ([4.0], 1)],
    }
    rows = [
        (case_id, *row)
        for case_id, members in enumerate(groups.values())
        for row in members
    ]
    points = Points.of((i, point, weight) for i, (_, point, weight) in enumerate(rows))
    centers_df = kcenter(
        point_table(spark, points, case=[row[0] for row in rows]), 1, 0, by=["case"]
    )
    expected = [(0, 0, 0, 0.0, 0.0, 1), (2, 0, 3, 0.0, 0.0, 1), (3, 0, 6, 0.0, 2.0, 2)]
    assert_rows_equal(centers_df.drop("center"), expected)


def test_empty_input_returns_no_centers(spark):
    empty_df = point_table(spark, COMPACT_POINTS).limit(0)
    assert (
        kcenter(empty_df, 2, 1).isEmpty()
        and kcenter_two_round(empty_df, 2, 1, 4).isEmpty()
    )
    assert farthest_first(empty_df, 3).isEmpty()


@pytest.mark.parametrize(
    "bad", [{"k": 0}, {"z": -1}, {"num_shards": 0}, {"alpha": -0.5}]
)
def test_rejects_invalid_parameters(spark, bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        kcenter_two_round(
            point_table(spark, COMPACT_POINTS),
            **({"k": 1, "z": 0, "num_shards": 1} | bad),
        )


@pytest.mark.parametrize("count", [1, 25, 400])
def test_traversal_matches_brute_force_on_large_groups(spark, limits, count):
    limits(TASK_VALUES=500, COLLECT_VALUES=2000)
    points = generate_clustered_points(
        5, 900, dim=2, step=4.0 if count == 400 else 0.25
    )
    expected = []
    for group in np.unique(assign_skewed_groups(points)):
        group_points = points[assign_skewed_groups(points) == group]
        centers, gaps = brute.traverse(group_points, count)
        for pos, gap in enumerate(gaps):
            dist = brute.nearest(group_points.xs, centers.xs[: pos + 1])[1]
            metrics = centers.weights[pos], float(dist.max()), float(dist.sum())
            expected.append((group, pos, centers.ids[pos], gap, *metrics))
    centers = farthest_first(
        point_table(spark, points, g=assign_skewed_groups(points)), count, ["g"]
    )
    assert_rows_equal(centers.drop("point"), expected, tolerance=1e-12)


def test_traversal_recovers_from_cache_eviction_between_passes(spark, monkeypatch):
    points = generate_clustered_points(4, 900, dim=3)
    original_apply = CachedChunks.apply
    evictions = []

    def evict_then_apply(*args):
        evictions.append(evict_cached_blocks(spark))
        return original_apply(*args)

    monkeypatch.setattr(CachedChunks, "apply", evict_then_apply)
    centers_df = farthest_first(point_table(spark, points), 20)
    expected = brute.traverse(points, 20)[0]
    assert any(evictions)
    assert_rows_equal(
        centers_df.select("pos", "id", "weight"),
        zip(range(20), expected.ids, expected.weights),
    )


@pytest.mark.parametrize(("dim", "alpha"), [(2, 0), (7, 2)])
def test_kcenter_matches_brute_force_on_large_groups(spark, limits, dim, alpha):
    limits(SOLVER_ROWS=100)
    points = generate_clustered_points(6, 700, dim)
    expected = []
    for group in np.unique(assign_skewed_groups(points)):
        solution = brute.solve(
            points[assign_skewed_groups(points) == group], 5, 12, alpha
        )
        expected += [(group, *row) for row in brute.center_rows(*solution)]
    points_df = point_table(spark, points, g=assign_skewed_groups(points))
    assert_rows_equal(kcenter(points_df, 5, 12, alpha, ["g"]), expected)


def test_kcenter_matches_brute_force_with_oversized_tiles(spark, limits):
    limits(TILE_ROWS=150, SEARCH_ROWS=150)
    points = generate_clustered_points(7, 800, step=0.125)
    expected = brute.center_rows(*brute.solve(points, 2, 30))
    assert_rows_equal(kcenter(point_table(spark, points), 2, 30), expected)


def test_large_coreset_is_solved_in_traversal_order(spark, limits):
    limits(SOLVER_ROWS=20)
    points = generate_clustered_points(8, 600, dim=3).unweighted()
    expected = brute.center_rows(*brute.two_round(points, 4, 6, 5))
    assert_rows_equal(kcenter_two_round(point_table(spark, points), 4, 6, 5), expected)


def test_centers_are_independent_of_partitioning_and_row_order(spark):
    points_df = point_table(spark, generate_clustered_points(9, 500, dim=4))
    expected = collect_rows(kcenter_two_round(points_df, 3, 5, 4))
    reordered_df = points_df.repartition(7).sortWithinPartitions("point")
    assert_rows_equal(kcenter_two_round(reordered_df, 3, 5, 4), expected)


def test_summary_size_and_error_stay_bounded_under_data_drift(spark, limits):
    limits(TASK_VALUES=400)
    rng, batches = np.random.default_rng(0), []
    summary_df = local_table(spark, [], SUMMARY_COLUMNS)
    for step in range(8):
        xs = rng.uniform(0, 1, (300, 2)) + [1.5**step, 0]
        batches.append(Points.of(enumerate(xs, start=300 * step)))
        summary_df, size = materialize_small(
            extend_summary(summary_df, point_table(spark, batches[-1]), capacity=32)
        )
        summary_points = Points.of(collect_rows(summary_df))
        points = Points.join(batches)
        assert size <= 32 and summary_points.weights.sum() == len(points)
        radius_lower_bound = (
            brute.objective(points.xs, brute.traverse(points, 4)[0].xs, 0) / 2
        )
        assert (
            brute.objective(points.xs, summary_points.xs, 0) <= 8 * radius_lower_bound
        )


def test_rejects_summary_merge_exceeding_task_limit(spark):
    with pytest.raises(ValueError, match="merge"):
        extend_summary(
            local_table(spark, [], SUMMARY_COLUMNS),
            point_table(spark, SPREAD_POINTS),
            10**6,
        )


@pytest.mark.parametrize(
    "task_values", [16_000_000, 1000], ids=["rim at once", "rim in parts"]
)
def test_solver_distributes_candidates_without_per_center_checkpoints(
    spark, limits, monkeypatch, task_values
):
    limits(TASK_VALUES=task_values)
    search_calls = record_calls(monkeypatch, cover, "_run_searches")
    checkpoint_calls = record_calls(monkeypatch, type(spark.range(0)), "checkpoint")
    points = generate_clustered_points(10, 1500, step=0.01)
    expected = brute.center_rows(*brute.solve(points, 7, 15))
    assert_rows_equal(kcenter(point_table(spark, points), 7, 15), expected)
    regions = search_calls[-1][0].table.collect()
    max_region_size = len(points) / (3 * spark.sparkContext.defaultParallelism)
    assert (
        max(len(Members.unpacked(row.members, 2).ids) for row in regions)
        <= max_region_size
    )
    assert len(checkpoint_calls) == 2


def test_initial_radius_is_unchanged_above_top_rows_limit(spark, limits):
    points = generate_clustered_points(11, 300, step=0.01)
    points_df = point_table(spark, points, g=np.minimum(np.arange(300), 2).tolist())
    expected = collect_rows(initial_radius(points_df, 3, 40, ["g"]))
    limits(TOP_ROWS=5)
    assert_rows_equal(initial_radius(points_df, 3, 40, ["g"]), expected)


def test_source_scan_count_is_independent_of_large_shard_count(
    spark, limits, monkeypatch
):
    points = generate_clustered_points(12, 900)
    points_df, rows_read = with_read_counter(point_table(spark, points))
    expected = collect_rows(
        coreset(point_table(spark, points), 3, 9).select("shard", "id", "weight")
    )
    limits(TASK_VALUES=200, COLLECT_VALUES=120)
    distributed_calls = record_calls(monkeypatch, traversal, "_traverse_across_tasks")
    assert_rows_equal(
        coreset(points_df, 3, 9).select("shard", "id", "weight"), expected
    )
    assert len(distributed_calls) == 3 and rows_read.value == 2 * len(points)


def test_random_split_trials_scan_source_once(spark):
    points_df, rows_read = with_read_counter(
        point_table(spark, generate_clustered_points(13, 400))
    )
    assert random_split_trials(points_df, 3, 5, 4, trials=4).count() == 4
    assert rows_read.value == 400


def test_large_input_is_sampled_and_meets_approximation_bound(spark, monkeypatch):
    rng, count = np.random.default_rng(0), 150_000
    true_centers = rng.uniform(0, 400, (8, 3))
    xs = true_centers[
        rng.choice(8, count, p=[0.02, 0.03, *[0.1] * 5, 0.45])
    ] + rng.standard_t(3, (count, 3))
    points_df = point_table(
        spark, Points(np.arange(count), xs, np.ones(count, np.int64))
    )
    traversal_calls = record_calls(monkeypatch, summaries, "farthest_first")
    centers = np.array(
        [row.center for row in kcenter_from_sample(points_df, 8, 0.015).collect()]
    )
    assert traversal_calls[0][0].count() == pytest.approx(
        8 * math.log(count) / 0.015, rel=0.1
    )
    assert brute.objective(xs, centers, count // 50) <= 3 * brute.objective(
        xs, true_centers, count // 100
    )


def test_shard_traversal_is_distributed_when_working_set_exceeds_task_limit(
    spark, limits, monkeypatch
):
    points_df = point_table(spark, generate_clustered_points(14, 900))
    columns = ["shard", "pos", "id", "gap", "weight"]
    expected = collect_rows(coreset(points_df, 3, 2, known_rows=900).select(columns))
    limits(TASK_VALUES=4000)
    distributed_calls = record_calls(monkeypatch, traversal, "_traverse_across_tasks")
    assert_rows_equal(
        coreset(points_df, 3, 2, known_rows=900).select(columns), expected
    )
    assert len(distributed_calls) == 1


def test_traversal_caps_chunk_size_regardless_of_task_limit(spark, limits, monkeypatch):
    points_df = point_table(spark, generate_clustered_points(15, 900))
    columns = ["pos", "id", "gap", "weight"]
    expected = collect_rows(
        farthest_first(points_df, 4, known_rows=900).select(columns)
    )
    chunk_calls = record_calls(monkeypatch, traversal, "CachedChunks")
    limits(CHUNK_VALUES=200)
    assert_rows_equal(farthest_first(points_df, 4).select(columns), expected)
    assert [max_rows for _, _, max_rows in chunk_calls] == [50]
