"""Euclidean distance and validation for ``ARRAY<DOUBLE>`` points.

Squared differences are always summed in coordinate order, here and in the kernels, so distances
are bit-identical and ties break the same way on every code path.

Points are passed as SQL expressions: a sum unrolled into a SQL string supports whole-stage code
generation, whereas higher-order functions do not.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Beyond this many squared terms a generated method grows too large for the JVM to compile.
MAX_UNROLLED_TERMS = 100
MAX_UNROLLED_DIM = 16


def number_sql(value: float) -> str:
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)!r}')"
    )


def coordinates_sql(point: str, dim: int) -> list[str]:
    return [f"get({point}, {axis})" for axis in range(dim)]


def unrolled_distance_sql(a: Iterable[str], b: Iterable[str]) -> str:
    squares = (f"({x} - {y}) * ({x} - {y})" for x, y in zip(a, b, strict=True))
    return f"sqrt({' + '.join(squares)})"


def distance_sql(a: str, b: str, dim: int | None = None) -> str:
    if dim is None or dim > MAX_UNROLLED_DIM:
        squares = f"zip_with({a}, {b}, (_x, _y) -> pow(double(_x) - _y, 2D))"
        return f"sqrt(aggregate({squares}, 0D, (_sum, _square) -> _sum + _square))"
    return unrolled_distance_sql(coordinates_sql(a, dim), coordinates_sql(b, dim))


def distance(a: str, b: str, dim: int | None = None) -> Column:
    """Return the distance between two point columns. Pass ``dim`` to allow faster, unrolled SQL."""
    return F.expr(distance_sql(a, b, dim))


def distances_to(
    point: str, centers: str, count: int, dim: int, template: str = "{}"
) -> Column:
    """Return the distances from ``point`` to an array of at most ``count`` centers.

    The result may be padded with nulls. ``template`` is a SQL template applied to each distance.
    """
    if count * dim > MAX_UNROLLED_TERMS // 4:
        distance_expr = template.format(distance_sql(point, "_center", dim))
        return F.expr(f"transform({centers}, _center -> {distance_expr})")
    center_exprs = (f"get({centers}, {i})" for i in range(count))
    distance_exprs = (
        template.format(distance_sql(point, center, dim)) for center in center_exprs
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def is_valid_point(point: str, dim: int) -> Column:
    """Return true if the point has exactly ``dim`` finite coordinates, otherwise false or null."""
    if dim > MAX_UNROLLED_DIM:
        finite_checks = [f"forall({point}, _x -> abs(_x) < double('inf'))"]
    else:
        finite_checks = [
            f"abs({x}) < double('inf')" for x in coordinates_sql(point, dim)
        ]
    return F.expr(" AND ".join([f"size({point}) = {dim}", *finite_checks]))


def point_error_reason(point: str, dim: int) -> Column:
    """Return the reason a point is invalid, or null if it is valid."""
    return (
        F.when(is_valid_point(point, dim), F.lit(None))
        .when(F.col(point).isNull(), "missing")
        .when(F.size(point) != dim, "wrong_dim")
        .when(F.get(F.sort_array(point), 0).isNull(), "null_coordinate")
        .otherwise("not_finite")
    )
