"""Assign points to their nearest center, choosing a strategy based on the number of centers.

A few centers are inlined into one generated expression. Larger sets are broadcast and searched
within each task. Neither strategy shuffles the points. Centers that exceed the collect limit are
joined by region.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubward.functions.expressions import case_sql, pushdown_barrier_sql, least_sql
from hubward.functions.geometry import (
    MAX_UNROLLED_TERMS,
    coordinates_sql,
    distance,
    distances_to,
    number_sql,
    unrolled_distance_sql,
)
from hubward.kernels.geometry import distinct_point_indices, nearest
from hubward.operators.grouped import Kernel, apply_to_chunks, to_numpy
from hubward.operators.nearest import nearest_join
from hubward.operators.points import center_order_column, dimension
from hubward.operators.ranking import add_row_numbers
from hubward.operators.sizing import (
    rows_per_chunk,
    collect_if_small,
    local_table,
    materialize_small,
    drop_null_keys,
)
from hubward.operators.skew import partitioned_cross_join, lookup_join
from hubward.settings import COLLECT_VALUES
from hubward.sources.folders import materialize


@dataclass(frozen=True)
class HeldCenters:
    """Centers that fit in driver memory, sorted in tie-breaking order."""

    ids: np.ndarray
    points: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "HeldCenters":
        if not len(table):
            return cls(np.empty(0, dtype=np.int64), np.empty((0, 0)))
        table = table.sort_by(center_order_column(table.column_names))
        return cls(to_numpy(table["center_id"]), to_numpy(table["center"]))

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def fit_one_expression(self) -> bool:
        return self.points.size <= MAX_UNROLLED_TERMS

    def table(self, spark: SparkSession) -> DataFrame:
        rows = zip(itertools.count(), self.ids.tolist(), self.points.T.tolist())
        return local_table(
            spark, rows, "center_pos INT, center_id BIGINT, center ARRAY<DOUBLE>"
        )

    def assign(self, points: DataFrame) -> DataFrame:
        if self.fit_one_expression:
            return self.assign_with_distances(points).drop("_distances")
        distinct_indices = distinct_point_indices(self.points)
        broadcast_centers = points.sparkSession.sparkContext.broadcast(
            (
                distinct_indices,
                self.ids[distinct_indices],
                self.points.take(distinct_indices, axis=1),
            )
        )

        def find_nearest(queries: np.ndarray):
            positions, ids, center_points = broadcast_centers.value
            index, dist = nearest(queries, center_points)
            return np.arange(len(dist)), positions[index], ids[index], dist

        added_schema = "center_pos INT, center_id BIGINT, dist DOUBLE"
        max_rows = rows_per_chunk(points, len(self.points) + len(points.columns))
        kernel = Kernel(find_nearest, ["point"], points.columns, added_schema)
        return apply_to_chunks(points, (), kernel, max_rows)

    def assign_with_distances(self, points: DataFrame) -> DataFrame:
        """Assign points with a generated expression, keeping all distances in ``_distances``."""
        # Non-nullable coordinates let the generated code skip a null check in every term.
        coordinates = coordinates_sql("point", len(self.points))
        coordinate_exprs = {
            f"_x{i}": f"coalesce({x}, 0D)" for i, x in enumerate(coordinates)
        }
        distance_exprs = {
            f"_to{position}": unrolled_distance_sql(
                coordinate_exprs, map(number_sql, center)
            )
            for position, center in enumerate(self.points.T)
        }
        position = case_sql("_least", zip(distance_exprs, itertools.count()), "INT")
        center_id = case_sql(
            "_least", zip(distance_exprs, self.ids, strict=True), "BIGINT"
        )
        return (
            points.selectExpr(
                "*", *(f"{expr} AS {name}" for name, expr in coordinate_exprs.items())
            )
            .selectExpr(
                "*", *(f"{expr} AS {name}" for name, expr in distance_exprs.items())
            )
            .selectExpr(
                "*",
                f"{pushdown_barrier_sql(least_sql(list(distance_exprs)))} AS _least",
            )
            .selectExpr(
                *(f"`{name}`" for name in points.columns),
                f"{position} AS center_pos",
                f"{center_id} AS center_id",
                "_least AS dist",
                f"CAST(array({', '.join(distance_exprs)}) AS ARRAY<DOUBLE>) AS _distances",
            )
        )


class DistributedCenters:
    """Centers kept in a DataFrame because they exceed the collect limit."""

    fit_one_expression = False

    def __init__(self, centers: DataFrame):
        self._numbered = add_row_numbers(
            centers, [center_order_column(centers.columns)]
        ).select((F.col("place") - 1).alias("center_pos"), "center_id", "center")

    @cached_property
    def _count(self) -> int:
        return self._numbered.count()

    def __len__(self) -> int:
        return self._count

    def table(self, spark: SparkSession) -> DataFrame:
        position = F.col("center_pos").cast("int" if len(self) < 2**31 else "long")
        return self._numbered.withColumn("center_pos", position)

    def assign(self, points: DataFrame) -> DataFrame:
        queries = points
        if "id" not in points.columns:
            queries = materialize(
                points.withColumn("id", F.monotonically_increasing_id())
            )
        assigned = nearest_join(queries, self.table(points.sparkSession))
        return assigned.select(*points.columns, "center_pos", "center_id", "dist")


PreparedCenters = HeldCenters | DistributedCenters
Centers = DataFrame | PreparedCenters


def _select_center_columns(centers: DataFrame) -> DataFrame:
    return centers.select(
        *dict.fromkeys([center_order_column(centers.columns), "center_id", "center"])
    )


def try_collect_centers(
    centers: DataFrame, max_values: int | None = None
) -> HeldCenters | None:
    """Collect the centers, or return None if they exceed ``max_values`` or the collect limit."""
    n_dims = dimension(centers, "center")
    max_rows = COLLECT_VALUES.rows(centers, n_dims + 1)
    if max_values is not None:
        max_rows = min(max_rows, max_values // n_dims)
    table = collect_if_small(_select_center_columns(centers), max_rows)
    return None if table is None else HeldCenters.from_arrow(table)


def prepare_centers(centers: Centers) -> PreparedCenters:
    """Choose in-memory or distributed centers once, for reuse across several assignments."""
    if not isinstance(centers, DataFrame):
        return centers
    collected = try_collect_centers(centers)
    return (
        DistributedCenters(_select_center_columns(centers))
        if collected is None
        else collected
    )


def assign(
    points: DataFrame, centers: Centers, keep_unassigned: bool = False
) -> DataFrame:
    """Add the ``center_pos``, ``center_id`` and ``dist`` of each point's nearest center.

    Ties are broken by the lowest ``center_pos`` if the centers have that column, and otherwise by
    the lowest ``center_id``. With no centers the result is empty, unless ``keep_unassigned`` is
    set, in which case the points are returned with null assignments.
    """
    centers = prepare_centers(centers)
    assigned = centers.assign(points)
    return (
        assigned
        if len(centers) or keep_unassigned
        else assigned.filter("dist IS NOT NULL")
    )


def assign_with_second_nearest(points: DataFrame, centers: Centers) -> DataFrame:
    """Return ``id``, ``center_id``, ``dist`` and ``runner_up`` (the second-nearest distance).

    Large center sets are searched once per bit of ``center_pos``, among the centers that differ
    from the nearest center in that bit. Every other center differs in at least one bit, so the
    minimum over these searches is the second-nearest distance.
    """
    centers = prepare_centers(centers)
    columns = ["id", "center_id", "dist"]
    if centers.fit_one_expression:
        second_distance = F.get(F.sort_array("_distances"), 1)
        assigned = centers.assign_with_distances(points).filter("dist IS NOT NULL")
        return assigned.select(*columns, second_distance.alias("runner_up"))

    bit_index = F.explode(F.sequence(F.lit(0), F.lit(len(centers).bit_length() - 1)))
    bit_value = F.getbit("center_pos", F.col("_bit")).cast("int")
    candidates = (
        centers.table(points.sparkSession)
        .withColumn("_bit", bit_index)
        .withColumn("_is", bit_value)
    )
    queries = (
        materialize(centers.assign(points.select("id", "point")))
        .withColumn("_bit", bit_index)
        .withColumns({"_is": 1 - bit_value, "_own": F.struct(columns)})
        .select("id", "point", "_bit", "_is", "_own")
    )
    return (
        nearest_join(queries, candidates, ["_bit", "_is"])
        .groupBy(*(F.col(f"_own.{name}") for name in columns))
        .agg(F.min("dist").alias("runner_up"))
    )


def assign_within_groups(
    points: DataFrame, centers: DataFrame, by: Sequence[str], k: int
) -> DataFrame:
    """Like :func:`assign`, but each group has its own set of at most ``k`` centers."""
    sorted_centers = F.sort_array(
        F.collect_list(F.struct("center_pos", "center_id", "center"))
    )
    centers_by_group = (
        centers.groupBy(*by)
        .agg(sorted_centers.alias("_all"))
        .select(
            *by,
            F.col("_all.center_id").alias("_ids"),
            F.col("_all.center").alias("_centers"),
        )
    )
    position = F.array_position("_distances", F.col("dist")).cast("int") - 1
    return (
        lookup_join(drop_null_keys(points, by), centers_by_group, by)
        .withColumn(
            "_distances", distances_to("point", "_centers", k, dimension(points))
        )
        .withColumn("dist", F.expr(pushdown_barrier_sql("array_min(_distances)")))
        .withColumns({"center_pos": position, "center_id": F.get("_ids", position)})
        .select(*points.columns, "center_pos", "center_id", "dist")
    )


def distances_to_centers(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return one row per point-center pair, with ``center_id`` and ``dist``."""
    pairs = partitioned_cross_join(
        points, *materialize_small(centers.select("center_id", "center"))
    )
    return pairs.withColumn(
        "dist", distance("point", "center", dimension(points))
    ).drop("center")
