"""Fixed-radius joins and aggregations. Balls are closed, so the radius is always inclusive."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.functions.geometry import MAX_UNROLLED_TERMS, distance, number_sql
from hubward.functions.grid import (
    Radius,
    cell_column_names,
    lattice_columns,
    lattice_column_names,
    explode_neighbor_cells,
    with_lattice_position,
    with_grid_cell,
)
from hubward.kernels.geometry import ball_sums
from hubward.operators.assign import Centers, assign, try_collect_centers
from hubward.operators.points import (
    as_centers,
    as_point_column,
    dimension,
    merge_positions,
    aggregate_by_position,
    ensure_weights,
)
from hubward.operators.ranking import top_rows
from hubward.operators.sizing import is_small, drop_null_keys
from hubward.operators.skew import SaltedTables, lookup_join, salt_hot_keys
from hubward.operators.tiles import ALSO_ASKS, Tiles
from hubward.settings import HOT_KEY_ROWS, TILE_ROWS
from hubward.sources.folders import materialize_and_count

# In multiples of the radius. At this width a ball overlaps at most two cells along each axis.
_CELL_WIDTH = 2.01


class BallIndex:
    """A spatial index that maps grid cells to the centers whose balls overlap them.

    Points are matched by an equi-join on the cell and an exact distance check. A small index is
    broadcast; otherwise skewed cells are salted.
    """

    def __init__(self, centers: DataFrame, radius: float):
        require_at_least(0, radius=radius)
        self._radius = radius
        self._dim = dimension(centers, "center")
        self._columns = centers.columns
        centers, self.count = materialize_and_count(centers)
        self._filed = explode_neighbor_cells(
            centers, "center", self._dim, radius, _CELL_WIDTH
        )
        self._rows = self.count * 2 ** len(cell_column_names(self._dim))

    def pairs(self, points: DataFrame) -> DataFrame:
        """Return point-center pairs within the radius, with both sides' columns and ``dist``."""
        dist = distance("point", "center", self._dim).alias("dist")
        return self._join(points, "inner").select(*self._columns, *points.columns, dist)

    def outside(self, points: DataFrame) -> DataFrame:
        """Return the points that lie outside every ball."""
        return self._join(points, "left_anti").select(*points.columns)

    def _join(self, points: DataFrame, how: str) -> DataFrame:
        join_inputs = (
            with_grid_cell(points, "point", self._dim, self._radius, _CELL_WIDTH),
            self._filed,
        )
        cell_keys = cell_column_names(self._dim)
        is_broadcast = is_small(self._filed, self._rows)
        if is_broadcast:
            tables = SaltedTables(*join_inputs, cell_keys)
        else:
            tables = salt_hot_keys(
                *join_inputs, cell_keys, HOT_KEY_ROWS.of(points), how == "inner"
            )
        balls = tables.right.withColumnsRenamed(
            {key: f"{key}_touched" for key in tables.keys}
        )
        same_cell = [F.expr(f"{key} = {key}_touched") for key in tables.keys]
        within_radius = distance("point", "center", self._dim) <= self._radius
        balls = F.broadcast(balls) if is_broadcast else balls.hint("merge")
        return tables.left.join(balls, [*same_cell, within_radius], how)


def distinct_centers(centers: DataFrame) -> DataFrame:
    """Deduplicate centers by position, keeping the smallest ``center_id``."""
    return aggregate_by_position(
        centers, ["min(center_id) AS center_id"], column="center"
    )


def ball_join(points: DataFrame, centers: DataFrame, radius: float) -> DataFrame:
    """Join points to centers within ``radius``, returning both sides' columns and ``dist``."""
    return BallIndex(centers, radius).pairs(points)


def uncovered(points: DataFrame, centers: DataFrame, radius: float) -> DataFrame:
    """Return the points that have no center within ``radius``."""
    if (local_centers := try_collect_centers(centers, MAX_UNROLLED_TERMS)) is not None:
        assigned = assign(points, local_centers, keep_unassigned=True)
        return assigned.filter(_outside_radius_sql(radius)).select(*points.columns)
    return BallIndex(distinct_centers(centers), radius).outside(points)


def _outside_radius_sql(radius: float) -> str:
    return f"coalesce(dist > {number_sql(radius)}, true)"


def uncovered_weight(
    points: DataFrame, centers: Centers, radii: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_uncovered`` and ``uncovered_weight`` for each group and ``radius``.

    ``step`` is the index into ``radii``. A single nearest-center search is reused for all radii.
    Centers are shared across all groups.
    """
    points = ensure_weights(drop_null_keys(points, by)).select(
        *by, "id", "point", "weight"
    )
    metric_exprs = (
        f"""struct(
            {step} AS step,
            {number_sql(radius)} AS radius,
            count_if({_outside_radius_sql(radius)}) AS n_uncovered,
            coalesce(sum(if({_outside_radius_sql(radius)}, weight, 0)), 0) AS uncovered_weight)"""
        for step, radius in enumerate(radii)
    )
    assigned = assign(points, centers, keep_unassigned=True)
    totals = assigned.groupBy(*by).agg(
        F.expr(f"array({', '.join(metric_exprs)}) AS figures")
    )
    return totals.select(*by, F.inline("figures"))


def weight_tiles(
    candidates: DataFrame,
    points: DataFrame,
    radius: Radius,
    by: Sequence[str],
    known_rows: int | None = None,
) -> Tiles:
    """Partition candidates and weighted points into tiles for :func:`aggregate_ball_weights`."""
    count_col = F.expr("n_rows" if "n_rows" in points.columns else "1L AS n_rows")
    passthrough_cols = [*by, "id", "point"]
    if ALSO_ASKS in points.columns:
        passthrough_cols = [*candidates.columns, ALSO_ASKS]
    points = ensure_weights(drop_null_keys(points, by)).select(
        *passthrough_cols, "weight", count_col
    )
    return Tiles(
        drop_null_keys(candidates, by),
        points,
        radius,
        by,
        TILE_ROWS.of(points),
        known_rows,
    )


def _ball_sums_kernel(
    queries: np.ndarray, points: np.ndarray, radius: float, *values: np.ndarray
):
    sums = ball_sums(queries, points, np.column_stack(values), radius)
    return np.arange(len(sums)), *sums.T


def aggregate_ball_weights(tiles: Tiles) -> DataFrame:
    return tiles.add_up(
        _ball_sums_kernel, ["n_rows", "weight"], ["n_points", "ball_weight"]
    )


def ball_weights(
    candidates: DataFrame, points: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_points`` and ``ball_weight`` per candidate, over its group's points in ``radius``.

    Both inputs are point tables. If ``n_rows`` is present, each row counts as that many points.
    """
    require_at_least(0, radius=radius)
    tiles = weight_tiles(candidates, points, radius, by)
    if (
        tiles.queries_are_crowded
        and tiles.points_are_crowded
        and "n_rows" not in points.columns
    ):
        merged_points, _ = materialize_and_count(merge_positions(points, by))
        tiles = weight_tiles(candidates, merged_points, radius, by)
    return aggregate_ball_weights(tiles)


def aggregate_on_lattice(
    points: DataFrame, radius: Radius, tolerance: float, by: Sequence[str] = ()
) -> DataFrame:
    """Snap points to a lattice and merge them, with distance error below ``tolerance * radius``."""
    dim = dimension(points)
    position = as_point_column(
        F.expr(f"array({', '.join(lattice_column_names(dim))})"), dim
    )
    snapped_df = (
        with_lattice_position(points, dim, radius, tolerance)
        .drop("point")
        .select("*", position)
    )
    return merge_positions(snapped_df, by)


def approx_ball_weights(
    points: DataFrame, radius: float, error: float = 0.1
) -> DataFrame:
    """Add an approximate ``ball_weight`` to each point.

    The estimate lies between the exact weights at ``1 - error`` and ``1 + error`` times the
    radius. The cost scales with the occupied area rather than the number of points in it.
    """
    require_at_least(0, radius=radius)
    dim = dimension(points)
    cells, num_cells = materialize_and_count(
        aggregate_on_lattice(points, radius, error)
    )
    sums = aggregate_ball_weights(
        weight_tiles(cells.select("id", "point"), cells, radius, (), num_cells)
    )
    estimates = sums.select(*lattice_columns("point", dim), "ball_weight")
    keyed_points = with_lattice_position(ensure_weights(points), dim, radius, error)
    join_keys = lattice_column_names(dim)
    return lookup_join(keyed_points, estimates, join_keys, lookup_rows=num_cells).drop(
        *join_keys
    )


def isolated_points(points: DataFrame, radius: float, min_neighbors: int) -> DataFrame:
    """Return ``id`` and ``n_neighbors`` for points with fewer than ``min_neighbors`` in ``radius``.

    Points that share a cell narrower than the radius are neighbors, so cells with more than
    ``min_neighbors`` points are pruned. Each remaining cell holds few candidates, which keeps the
    exact join linear.
    """
    points, dim = points.select("id", "point"), dimension(points)
    cell_keys = lattice_column_names(dim)
    capped_df = top_rows(
        with_lattice_position(points, dim, radius, 1),
        ["id"],
        min_neighbors + 1,
        cell_keys,
    )
    candidates = (
        capped_df.withColumn(
            "_rows", F.expr(f"count(*) OVER (PARTITION BY {', '.join(cell_keys)})")
        )
        .filter(f"_rows <= {min_neighbors}")
        .select("id", "point")
    )
    return (
        ball_join(points, as_centers(candidates), radius)
        .groupBy("center_id")
        .agg(F.expr("count(*) - 1 AS n_neighbors"))
        .filter(f"n_neighbors < {min_neighbors}")
        .selectExpr("center_id AS id", "int(n_neighbors) AS n_neighbors")
    )
