"""Spatial partitioning that co-locates queries with nearby points in groups of bounded size.

Space is divided into tiles several radii wide. Each query is assigned to its own tile, and each
point is replicated to every tile within the radius. Dense tiles are salted, so their queries get
one partial result per salt bucket of points, which the caller combines. Point pairs are never
materialized.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.functions.grid import (
    Radius,
    cell_column_names,
    radius_sql,
    explode_neighbor_cells,
    with_grid_cell,
)
from hubward.operators.grouped import Kernel, apply_to_groups
from hubward.operators.points import dimension
from hubward.operators.sizing import materialize_small
from hubward.operators.skew import lookup_join, salt_hot_keys

# In multiples of the radius. Wider tiles replicate fewer border points but hit the row limit sooner.
TILE_WIDTH = 16
# Optional boolean column that marks points which are also queries.
ALSO_ASKS = "_also_asks"
_POINT, _QUERY, _BOTH = range(3)


def flag_dense_tiles(
    points: DataFrame, radius: Radius, max_rows: int, known_rows: int
) -> tuple[DataFrame, int]:
    """Add ``in_crowd``, true if a point's tile has over ``max_rows`` points, including replicas.

    Also returns ``known_rows``, an upper bound on rows per tile, tightened if no tile is dense.
    """
    if known_rows > max_rows:
        dim = dimension(points)
        tile_columns = cell_column_names(dim)
        grid_args = ("point", dim, radius, TILE_WIDTH)
        tile_sizes = (
            explode_neighbor_cells(points, *grid_args).groupBy(*tile_columns).count()
        )
        dense_tiles, n_dense = materialize_small(
            tile_sizes.filter(F.col("count") > max_rows).toDF(*tile_columns, "_rows")
        )
        if n_dense:
            joined = lookup_join(
                with_grid_cell(points, *grid_args),
                dense_tiles,
                tile_columns,
                "left",
                n_dense,
            )
            in_dense_tile = F.isnotnull("_rows").alias("in_crowd")
            return joined.select(*points.columns, in_dense_tile), known_rows
    return points.withColumn("in_crowd", F.lit(False)), min(known_rows, max_rows)


def sort_by_tile(points: DataFrame, radius: Radius) -> DataFrame:
    """Sort each partition by tile. Nearby points have similar values, so shuffles compress better."""
    dim = dimension(points)
    tiled = with_grid_cell(points, "point", dim, radius, TILE_WIDTH)
    return tiled.sortWithinPartitions(*cell_column_names(dim), "point").select(
        *points.columns
    )


def _replicate_to_nearby_tiles(
    points: DataFrame, dim: int, radius: Radius
) -> DataFrame:
    """Replicate each point to all tiles within the radius. Only its home tile copy can be a query."""
    grid_args = "point", dim, radius, TILE_WIDTH
    if ALSO_ASKS not in points.columns:
        return explode_neighbor_cells(points, *grid_args)
    home_columns = {name: f"{name}_own" for name in cell_column_names(dim)}
    replicas = explode_neighbor_cells(
        with_grid_cell(points, *grid_args).withColumnsRenamed(home_columns), *grid_args
    )
    is_query_sql = " AND ".join(
        [ALSO_ASKS, *(f"{name} = {home_columns[name]}" for name in home_columns)]
    )
    return replicas.withColumn(ALSO_ASKS, F.expr(is_query_sql)).drop(
        *home_columns.values()
    )


class Tiles:
    """Query and point tables co-partitioned for a radius search. A radius column must be in ``by``.

    A tile is dense when it has more than ``max_rows`` rows from either table. ``known_rows`` is an
    upper bound on rows per tile, such as the size of the larger table.

    To shuffle one fewer copy of a row present in both tables, omit it from the queries and flag it
    with ``ALSO_ASKS`` in the points. Its home tile must not be dense; see :func:`flag_dense_tiles`.
    """

    def __init__(
        self,
        queries: DataFrame,
        points: DataFrame,
        radius: Radius,
        by: Sequence[str],
        max_rows: int,
        known_rows: int | None = None,
    ):
        dim = dimension(queries)
        self._radius = radius
        self._query_columns = queries.columns
        self._spread = salt_hot_keys(
            with_grid_cell(queries, "point", dim, radius, TILE_WIDTH),
            _replicate_to_nearby_tiles(points, dim, radius),
            [*by, *cell_column_names(dim)],
            max_rows,
            known_rows=known_rows,
        )
        self.tile_columns = [key for key in self._spread.keys if key not in by]
        self.queries_are_crowded = self._spread.left_is_split
        self.points_are_crowded = self._spread.right_is_split

    def answer(
        self,
        search: Callable[..., tuple | None],
        values: Sequence[str],
        adds: str,
        extra_columns: Sequence[str] = (),
        query_values: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``search(queries, points, radius, *values)`` per tile as a kernel that selects queries.

        Both sides are sorted by id, and there is at least one query. ``values`` names numeric
        columns of the points, and ``extra_columns`` any ``tile_columns`` to include in the output.
        The query columns named in ``query_values`` are passed last.
        """
        keys = self._spread.keys
        queries = self._spread.left
        points = self._spread.right
        aliases = [f"_value{i}" for i in range(len(values))]
        value_exprs = (
            F.expr(f"`{name}` AS {alias}")
            for name, alias in zip(values, aliases, strict=True)
        )
        point_columns, role = ["id", "point"], _POINT
        if ALSO_ASKS in points.columns:
            point_columns, role = (
                self._query_columns,
                f"if({ALSO_ASKS}, {_BOTH}, {_POINT})",
            )
        points = points.select(
            *keys, *point_columns, *value_exprs, F.expr(f"{role} AS _role")
        )
        queries = queries.selectExpr(
            "*", *(f"0 AS {alias}" for alias in aliases), f"{_QUERY} AS _role"
        )
        combined = queries.unionByName(points, allowMissingColumns=True)

        def search_tile(role, point, radius, *columns):
            query_idx = (role != _POINT).nonzero()[0]
            point_idx = (role != _QUERY).nonzero()[0]
            if not len(query_idx):
                return None
            coordinates = point.take(query_idx, axis=1), point.take(point_idx, axis=1)
            point_arrays = (column[point_idx] for column in columns[: len(aliases)])
            query_arrays = (column[query_idx] for column in columns[len(aliases) :])
            result = search(*coordinates, radius[0], *point_arrays, *query_arrays)
            return (query_idx[result[0]], *result[1:]) if result else None

        inputs = ["_role", "point", "_reach", *aliases, *query_values]
        passthrough_columns = [*self._query_columns, *extra_columns]
        kernel = Kernel(
            search_tile, inputs, passthrough_columns, adds, in_id_order=True
        )
        radius_expr = f"{radius_sql(self._radius)} AS _reach"
        return apply_to_groups(combined.selectExpr("*", radius_expr), keys, kernel)

    def add_up(
        self,
        search: Callable[..., tuple],
        values: Sequence[str],
        sum_columns: Sequence[str],
    ) -> DataFrame:
        """Run :meth:`answer` and sum the BIGINT ``sum_columns`` across a dense tile's salt buckets."""
        partial_sums = self.answer(
            search, values, ", ".join(f"{name} BIGINT" for name in sum_columns)
        )
        if not self.points_are_crowded:
            return partial_sums
        return partial_sums.groupBy(*self._query_columns).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )
