"""Helpers for point tables, the input of every geometric operator.

A point table has a unique BIGINT ``id``, which also defines row order and breaks ties, a valid
``point`` and, for weighted operators, a non-negative BIGINT ``weight``. A center table has
``center_id`` and ``center``. Other columns are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.functions.geometry import (
    coordinates_sql,
    is_valid_point,
    point_error_reason,
)


def as_point_column(value: Column, dim: int, name: str = "point") -> Column:
    """Alias a point column and record its dimension in the column metadata."""
    return value.alias(name, metadata={"dim": dim})


def dimension(df: DataFrame, column: str = "point") -> int:
    """Return the dimension from the column metadata, falling back to the first row."""
    if dim := df.schema[column].metadata.get("dim"):
        return dim
    row = df.select(F.size(column)).first()
    return row[0] if row else 1


def valid_points(
    df: DataFrame, dim: int, id_column: str = "id", point_column: str = "point"
) -> DataFrame:
    """Return the rows with exactly ``dim`` finite coordinates as a point table."""
    require_at_least(1, dim=dim)
    other_columns = [
        name for name in df.columns if name not in (id_column, point_column)
    ]
    return df.filter(is_valid_point(point_column, dim)).select(
        F.col(id_column).cast("long").alias("id"),
        as_point_column(F.col(point_column).cast("array<double>"), dim),
        *other_columns,
    )


def invalid_points(df: DataFrame, dim: int, point_column: str = "point") -> DataFrame:
    """Return the rows rejected by :func:`valid_points`, with a ``reason`` column."""
    return df.withColumn("reason", point_error_reason(point_column, dim)).filter(
        "reason IS NOT NULL"
    )


def as_centers(points: DataFrame) -> DataFrame:
    return points.withColumnsRenamed({"id": "center_id", "point": "center"})


def center_order_column(columns: Sequence[str]) -> str:
    """Return the name of a center table's tie-breaker column."""
    return "center_pos" if "center_pos" in columns else "center_id"


def with_weights(points: DataFrame, weight: str | None = None) -> DataFrame:
    """Add ``weight`` from the given column, or a constant 1 if no column is given.

    Null weights default to 1. Rows with a negative weight are dropped.
    """
    if weight is None:
        return points.withColumn("weight", F.expr("1L"))
    valid_rows = points.filter(f"`{weight}` IS NULL OR `{weight}` >= 0")
    return valid_rows.withColumn("weight", F.expr(f"bigint(coalesce(`{weight}`, 1))"))


def ensure_weights(points: DataFrame) -> DataFrame:
    """Use the existing ``weight`` column if present, otherwise give every point weight 1."""
    return with_weights(points, "weight" if "weight" in points.columns else None)


def aggregate_by_position(
    df: DataFrame,
    aggregates: Sequence[str],
    by: Sequence[str] = (),
    column: str = "point",
) -> DataFrame:
    """Group rows by position and apply the SQL ``aggregates``. Negative zero is treated as zero."""
    dim = dimension(df, column)
    axes = [f"_x{axis}" for axis in range(dim)]
    keys = (
        f"{x} + 0D AS {axes[axis]}"
        for axis, x in enumerate(coordinates_sql(column, dim))
    )
    aggregated = (
        df.selectExpr("*", *keys).groupBy(*by, *axes).agg(*map(F.expr, aggregates))
    )
    position = as_point_column(F.expr(f"array({', '.join(axes)})"), dim, column)
    return aggregated.select("*", position).drop(*axes)


def merge_positions(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by position, returning the lowest ``id``, ``n_rows`` and total ``weight``."""
    count_sql = "sum(n_rows)" if "n_rows" in points.columns else "count(*)"
    aggregates = ["min(id) AS id", f"{count_sql} AS n_rows", "sum(weight) AS weight"]
    return aggregate_by_position(ensure_weights(points), aggregates, by)


def with_shards(
    points: DataFrame, num_shards: int, key: Column | None = None
) -> DataFrame:
    """Add ``shard``, computed as ``key`` (``id`` by default) modulo ``num_shards``.

    Sharding affects the clustering result, so shards are stored as a column rather than taken from
    physical partitions. Pass a hash as ``key`` when the id stride shares a factor with the number
    of shards.
    """
    require_at_least(1, num_shards=num_shards)
    key = F.col("id") if key is None else key
    return points.withColumn("shard", F.pmod(key, num_shards).cast("int"))
