"""Weighted k-center with outliers, using every point as a candidate center.

Each radius guess ``r`` is tested by greedy ball cover: up to ``k`` times, choose the point with the
most uncovered weight within ``(1 + 2 * alpha) * r``, and cover all points within
``(3 + 4 * alpha) * r`` of it. The guess doubles until the uncovered weight is at most ``z``.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.functions.geometry import distance_sql
from hubward.functions.grid import add_tolerance
from hubward.kernels.cover import (
    ball_and_cover_radius,
    cover_radius_lower_bound,
    radius_guesses,
    solve_kcenter,
)
from hubward.operators.cover import CoverState, run_covers
from hubward.operators.grouped import Kernel, apply_to_chunks, apply_to_groups
from hubward.operators.nearest import nearest_join
from hubward.operators.points import (
    as_centers,
    as_point_column,
    dimension,
    merge_positions,
    ensure_weights,
)
from hubward.operators.ranking import top_rows
from hubward.operators.regions import Regions
from hubward.operators.sizing import (
    GROUP,
    local_table,
    route_by_size,
    union_all,
    drop_null_keys,
)
from hubward.settings import (
    COLLECT_VALUES,
    SEARCH_ROWS,
    SOLVER_ROWS,
    TASK_VALUES,
    TOP_ROWS,
)
from hubward.sources.folders import materialize_and_count

# Guess statistics of a run. The defaults apply to empty input, where a first guess of zero succeeds.
DEFAULT_GUESS_STATS = {"initial_guess": 0.0, "final_guess": 0.0, "num_guesses": 1}
_STATS_SCHEMA = (
    "center_pos INT, initial_guess DOUBLE, final_guess DOUBLE, num_guesses INT"
)
# Consecutive guesses evaluated in the same passes, unless per-row cost outweighs per-pass overhead.
_GUESS_BATCH_SIZE = 4
_GROUP_BATCH_SIZE = 256
_HALO_FACTORS = (0, 2, 1, 1 / 2, 1 / 4, 1 / 16)


def _half_min_distance(points: DataFrame, count: int, by: Sequence[str]) -> DataFrame:
    """Return half the minimum distance among each group's first ``count`` points, as ``radius``."""
    first_points = top_rows(points.select(*by, "id", "point"), ["id"], count, by)
    if count > TOP_ROWS.of(points):
        return _half_min_distance_distributed(first_points, count, by)
    pair_dist_sql = distance_sql("_a", "_b", dimension(points))
    nearest_previous_sql = (
        f"array_min(transform(slice(_first, 1, _i), _b -> {pair_dist_sql}))"
    )
    min_dist = F.expr(
        f"array_min(transform(_first, (_a, _i) -> {nearest_previous_sql}))"
    )
    collected = first_points.groupBy(*by).agg(F.collect_list("point").alias("_first"))
    return collected.select(*by, F.coalesce(min_dist / 2, F.lit(0.0)).alias("radius"))


def _half_min_distance_distributed(
    first_points: DataFrame, count: int, by: Sequence[str]
) -> DataFrame:
    """Compute half the closest-pair distance with a nearest-neighbor join per row number bit.

    Any two row numbers differ in some bit, so joining the rows that have each bit set to those
    that do not covers every pair.
    """
    exploded = first_points.selectExpr(
        "*", f"explode(sequence(0, {count.bit_length() - 1})) AS _bit"
    )
    is_set = F.expr("getbit(place, _bit) = 1")
    matches = nearest_join(
        exploded.filter(is_set), as_centers(exploded.filter(~is_set)), [*by, "_bit"]
    )
    return matches.groupBy(*by).agg(F.expr("coalesce(min(dist) / 2, 0D) AS radius"))


def _merge_group_stats(stats: dict[str, DataFrame], by: Sequence[str]) -> DataFrame:
    """Merge single-statistic DataFrames into one row per group, with the maximum of each."""
    combined = union_all((df.toDF(*by, name) for name, df in stats.items()), fill=True)
    return combined.groupBy(*by).agg(
        *(F.expr(f"max({name}) AS {name}") for name in stats)
    )


def initial_radius(
    points: DataFrame, k: int, z: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``n_points`` and the solver's starting radii.

    ``initial_radius`` is half the minimum distance among the first ``k + z + 1`` points. If that is
    zero and fails, the solver falls back to ``distinct_radius``, computed over distinct positions.
    """
    points = drop_null_keys(points, by).select(*by, "id", "point")
    stats = {
        "n_points": points.groupBy(*by).count(),
        "initial_radius": _half_min_distance(points, k + z + 1, by),
        "distinct_radius": _half_min_distance(
            merge_positions(points, by), k + z + 1, by
        ),
    }
    return _merge_group_stats(stats, by)


def _solve_group(points: np.ndarray, weights: np.ndarray, k: int, z: int, alpha: float):
    centers, guesses = solve_kcenter(points, weights, k, z, alpha)
    rows = np.array(centers, dtype=np.int64)
    return rows, np.arange(len(rows)), guesses[0], guesses[-1], len(guesses)


def kcenter(
    points: DataFrame,
    k: int,
    z: int,
    alpha: float = 0,
    by: Sequence[str] = (),
    order_by: str = "id",
    known_rows: int | None = None,
) -> DataFrame:
    """Select up to ``k`` centers per group, or overall, allowing outliers of total weight ``z``.

    Returns one row per center: ``center_pos`` in selection order, ``center_id``, ``center``, and
    the run's ``initial_guess``, ``final_guess`` and ``num_guesses``. The unique BIGINT column
    ``order_by`` determines which points come first and breaks ties. ``known_rows`` is an optional
    upper bound on group size that avoids counting the rows.
    """
    require_at_least(1, k=k)
    require_at_least(0, z=z, alpha=alpha)
    dim = dimension(points)
    solver = partial(_solve_group, k=k, z=z, alpha=alpha)
    passthrough_cols = [*by, "center_id", "point"]
    kernel = Kernel(
        solver, ["point", "weight"], passthrough_cols, _STATS_SCHEMA, in_id_order=True
    )
    id_cols = F.col("id").alias("center_id"), F.col(order_by).alias("id")

    def solve_large_groups(df: DataFrame) -> DataFrame:
        centers = _solve_distributed(df.drop("center_id"), k, z, alpha)
        if order_by == "id":
            return centers.withColumnRenamed("id", "center_id")
        id_mapping = df.select(GROUP, "id", "center_id")
        return id_mapping.join(F.broadcast(centers), [GROUP, "id"]).drop("id")

    centers = route_by_size(
        ensure_weights(points).select(
            *by, *id_cols, as_point_column(F.col("point"), dim), "weight"
        ),
        by,
        in_tasks=lambda df: apply_to_groups(df, by, kernel),
        across_tasks=solve_large_groups,
        max_rows=SOLVER_ROWS.of(points),
        batch_size=min(
            _GROUP_BATCH_SIZE, COLLECT_VALUES.rows(points, _GUESS_BATCH_SIZE * k * dim)
        ),
        known_rows=known_rows,
    )
    center = as_point_column(F.col("point"), dim, "center")
    return centers.select(*by, "center_pos", "center_id", center, *DEFAULT_GUESS_STATS)


def _radius_lower_bounds(positions: DataFrame, k: int, z: int) -> DataFrame:
    """Compute a lower bound on each group's cover radius from each task's local points."""

    def compute_lower_bound(points: np.ndarray, weights: np.ndarray):
        return np.zeros(1, dtype=np.int64), cover_radius_lower_bound(
            points, weights, k, z, _HALO_FACTORS
        )

    kernel = Kernel(compute_lower_bound, ["point", "weight"], [GROUP], "radius DOUBLE")
    max_rows = TASK_VALUES.rows(positions, dimension(positions) + 2)
    return apply_to_chunks(positions, [GROUP], kernel, max_rows)


def _candidate_guesses(
    stats: Row, alpha: float
) -> Iterator[tuple[int, float, CoverState]]:
    """Yield a group's numbered radius guesses, skipping those ruled out by the lower bound."""
    guesses = radius_guesses(stats.initial, lambda: stats.after_zero)
    for attempt, guess in enumerate(guesses, start=1):
        cover = CoverState(stats[GROUP], *ball_and_cover_radius(guess, alpha))
        if add_tolerance(cover.reach) >= stats.hopeless_below:
            yield attempt, guess, cover


def _solve_distributed(points: DataFrame, k: int, z: int, alpha: float) -> DataFrame:
    positions, count = materialize_and_count(merge_positions(points, [GROUP]))
    radii = {
        "initial": _half_min_distance(points, k + z + 1, [GROUP]),
        "after_zero": _half_min_distance(positions, k + z + 1, [GROUP]),
        "hopeless_below": _radius_lower_bounds(positions, k, z),
    }
    group_stats = {
        stats[GROUP]: stats for stats in _merge_group_stats(radii, [GROUP]).collect()
    }
    unsolved = {
        group: _candidate_guesses(stats, alpha) for group, stats in group_stats.items()
    }
    rows = []
    regions = Regions(positions, count)
    batch_size = 1 if count > SEARCH_ROWS.of(points) else _GUESS_BATCH_SIZE
    while unsolved:
        batch = [
            trial
            for trials in unsolved.values()
            for trial in islice(trials, batch_size)
        ]
        results = run_covers(regions, regions, [cover for _, _, cover in batch], k)
        for (attempt, guess, cover), weights in zip(batch, results, strict=True):
            if weights[-1] <= z and unsolved.pop(cover.group, None):
                guess_stats = group_stats[cover.group].initial, guess, attempt
                rows += [
                    (cover.group, c.id, c.point, i, *guess_stats)
                    for i, c in enumerate(cover.centers)
                ]
    schema = f"{GROUP} INT, id BIGINT, point ARRAY<DOUBLE>, {_STATS_SCHEMA}"
    return local_table(points.sparkSession, rows, schema)
