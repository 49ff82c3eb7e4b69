"""Find maximum-weight balls without computing the weight of every ball.

Each tile is searched by branch and bound in its own task. If a tile has too many points for that,
candidates are pruned with bounds from successively finer lattices until few enough remain to
compute exact weights.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.functions.grid import (
    lattice_columns,
    lattice_column_names,
    with_lattice_position,
)
from hubward.kernels.geometry import ball_sums, distances, find_max_weight_query
from hubward.operators.balls import (
    aggregate_on_lattice,
    aggregate_ball_weights,
    weight_tiles,
)
from hubward.operators.grouped import (
    Kernel,
    apply_to_chunks,
    broadcast_groups,
    get_group_key,
)
from hubward.operators.points import dimension, merge_positions, aggregate_by_position
from hubward.operators.ranking import SortOrder, top_rows
from hubward.operators.sizing import is_small, drop_null_keys
from hubward.operators.skew import lookup_join
from hubward.operators.tiles import Tiles
from hubward.settings import SEARCH_ROWS, TASK_VALUES
from hubward.sources.folders import materialize, materialize_and_count

RADIUS_COLUMN = "_radius"
# Lattice resolutions used to bound ball weights, as fractions of the radius, from coarse to fine.
_LATTICE_RESOLUTIONS = (1 / 8, 1 / 64, 1 / 512, 1 / 4096, 1 / 32768)


def order_by_weight_desc() -> SortOrder:
    return [F.desc("ball_weight"), "id"]


def _max_weight_ball_kernel(
    candidates: np.ndarray,
    points: np.ndarray,
    radius: float,
    weights: np.ndarray,
    rows: np.ndarray,
):
    upper_bounds = np.full(candidates.shape[1], weights.sum())
    best, weight = find_max_weight_query(
        candidates, points, weights, radius, upper_bounds
    )
    return (
        np.array([best]),
        weight,
        rows[distances(candidates[:, best], points) <= radius].sum(),
    )


def find_max_weight_ball(
    candidates: DataFrame, points: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find each group's candidate with the most weight within ``radius``.

    Ties are broken by lowest id. Returns ``center_id``, ``center``, ``ball_weight`` and
    ``n_points``.
    """
    require_at_least(0, radius=radius)
    keys = [*by, RADIUS_COLUMN]

    def prepare_positions(df: DataFrame) -> tuple[DataFrame, int]:
        merged, count = materialize_and_count(
            merge_positions(drop_null_keys(df, by), by)
        )
        return merged.withColumn(RADIUS_COLUMN, F.lit(float(radius))), count

    positions, n_positions = prepare_positions(points)
    queries, n_queries = (
        (positions, n_positions)
        if candidates is points
        else prepare_positions(candidates)
    )
    queries = queries.select(*keys, "id", "point")
    tiles = Tiles(
        queries,
        positions,
        radius,
        by,
        SEARCH_ROWS.of(points),
        max(n_positions, n_queries),
    )
    if tiles.points_are_crowded:
        balls = compute_top_ball_weights(queries, positions, keys)
    else:
        added_schema = "ball_weight BIGINT, n_points BIGINT"
        balls = tiles.answer(
            _max_weight_ball_kernel, ["weight", "n_rows"], added_schema
        )
    best = top_rows(balls, order_by_weight_desc(), 1, by)
    center_cols = F.col("id").alias("center_id"), F.col("point").alias("center")
    return best.select(*by, *center_cols, "ball_weight", "n_points")


def compute_top_ball_weights(
    candidates: DataFrame, points: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute exact ball weights for a subset of candidates that includes each group's maximum.

    Works at any point density. ``points`` must already be merged by position, and the last key in
    ``by`` must be the radius column, ``_radius``.
    """
    by = list(by)
    for resolution in _LATTICE_RESOLUTIONS:
        candidates, count = materialize_and_count(
            _prune_candidates(candidates, points, by, resolution)
        )
        if count <= SEARCH_ROWS.of(points) and is_small(candidates, count):
            return _broadcast_ball_weights(candidates, points, by)
        tiles = weight_tiles(candidates, points, RADIUS_COLUMN, by)
        if not tiles.queries_are_crowded:
            break
    return aggregate_ball_weights(tiles)


def _broadcast_ball_weights(
    candidates: DataFrame, points: DataFrame, by: list[str]
) -> DataFrame:
    """Compute ball weights by broadcasting a small candidate set, to avoid shuffling the points."""
    candidates_bc = broadcast_groups(candidates.select(*by, "id", "point"), by)

    def compute_partial_sums(
        chunk: np.ndarray, n_rows: np.ndarray, weights: np.ndarray, *keys: np.ndarray
    ):
        if not (group_candidates := candidates_bc.value.get(get_group_key(keys))):
            return None
        ids, queries = group_candidates
        sums = ball_sums(
            queries, chunk, np.column_stack([n_rows, weights]), radius=keys[-1][0]
        )
        return np.zeros_like(ids), ids, *sums.T

    added_schema = "id BIGINT, n_points BIGINT, ball_weight BIGINT"
    kernel = Kernel(
        compute_partial_sums, ["point", "n_rows", "weight", *by], by, added_schema
    )
    totals = (
        apply_to_chunks(
            points, by, kernel, TASK_VALUES.rows(points, 4 * (dimension(points) + 2))
        )
        .groupBy(*by, "id")
        .agg(*(F.sum(name).alias(name) for name in ("n_points", "ball_weight")))
    )
    return candidates.join(totals, [*by, "id"], "left").fillna(
        0, ["n_points", "ball_weight"]
    )


def _weight_bounds(
    cells: DataFrame, count: int, by: list[str], resolution: float
) -> DataFrame:
    """Return each lattice cell's ``_first`` candidate and its lower and upper ball weight bounds."""

    def compute_bounds(
        queries: np.ndarray,
        positions: np.ndarray,
        outer_radius: float,
        weights: np.ndarray,
    ):
        radii = outer_radius / (1 + resolution) * (1 - resolution), outer_radius
        return np.arange(queries.shape[1]), *(
            ball_sums(queries, positions, weights, r) for r in radii
        )

    queries = cells.filter("id IS NOT NULL").select(*by, "id", "point")
    outer_radius_sql = f"({RADIUS_COLUMN} * {1 + resolution}D)"
    tiles = weight_tiles(
        queries, cells.filter("weight > 0"), outer_radius_sql, by, count
    )
    totals = tiles.add_up(compute_bounds, ["weight"], ["_least", "_most"])
    cell_cols = lattice_columns("point", dimension(cells))
    return totals.select(
        *by, *cell_cols, F.col("id").alias("_first"), "_least", "_most"
    )


def _prune_candidates(
    candidates: DataFrame, points: DataFrame, by: list[str], resolution: float
) -> DataFrame:
    """Drop candidates whose upper bound is below their group's best lower bound.

    If a cell's bounds are equal, its candidates all tie, so only the first is kept.
    """
    combined = candidates.select(*by, "point", "id", F.expr("0L AS weight")).union(
        points.select(*by, "point", F.lit(None), "weight")
    )
    cells, n_cells = materialize_and_count(
        aggregate_on_lattice(combined, RADIUS_COLUMN, resolution, by)
    )
    bounds = materialize(_weight_bounds(cells, n_cells, by, resolution))
    best_lower_bounds = bounds.groupBy(*by).agg(F.max("_least").alias("_assured"))
    viable_cells = lookup_join(
        bounds, best_lower_bounds, by, lookup_rows=n_cells
    ).filter("_most >= _assured")
    dim = dimension(candidates)
    binned = with_lattice_position(
        candidates.select(*by, "id", "point"), dim, RADIUS_COLUMN, resolution
    )
    viable_candidates = lookup_join(
        binned, viable_cells, [*by, *lattice_column_names(dim)], lookup_rows=n_cells
    )
    return aggregate_by_position(
        viable_candidates.filter("_least < _most OR id = _first"), ["min(id) AS id"], by
    )
