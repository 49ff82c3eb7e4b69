"""Grid cells that turn distance predicates into equi-join keys.

A radius is either a number or a SQL expression. Every step that maps a coordinate to its cell is
monotonic, so rounding can never put a point within the radius outside the searched cells.
"""

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubward.functions.geometry import coordinates_sql, number_sql

Radius = float | str

# Only the leading axes are gridded, so a ball intersects few cells in any dimension.
GRID_AXES = 2
# Tolerances for rounding error and underflow in a computed distance.
RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-150
ZERO_RADIUS_CELL_SIZE = 2.0**-30


def radius_sql(radius: Radius) -> str:
    return radius if isinstance(radius, str) else number_sql(radius)


def add_tolerance(length: float) -> float:
    """Return ``length`` increased by more than any rounding error."""
    return length * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE


def cell_column_names(dim: int) -> list[str]:
    return [f"_cell{axis}" for axis in range(min(dim, GRID_AXES))]


def _cell_sql(coordinate: str, radius: Radius, width: float) -> str:
    r = radius_sql(radius)
    max_double = number_sql(sys.float_info.max)
    cell_size = (
        f"if({r} > {ABSOLUTE_TOLERANCE}D, {r} * {width}D, {ZERO_RADIUS_CELL_SIZE}D)"
    )
    return f"floor(greatest(least({coordinate}, {max_double}), -{max_double}) / {cell_size})"


def with_grid_cell(
    df: DataFrame, point: str, dim: int, radius: Radius, width: float
) -> DataFrame:
    """Add each point's grid cell columns, using a cell size of ``width * radius``."""
    axes = zip(cell_column_names(dim), coordinates_sql(point, dim), strict=False)
    return df.withColumns(
        {name: F.expr(_cell_sql(x, radius, width)) for name, x in axes}
    )


def explode_neighbor_cells(
    df: DataFrame, point: str, dim: int, radius: Radius, width: float
) -> DataFrame:
    """Explode each row into one row per cell that the ball around its point may intersect."""
    search_radius = (
        f"({radius_sql(radius)} * {1 + RELATIVE_TOLERANCE}D + {ABSOLUTE_TOLERANCE}D)"
    )
    for name, x in zip(
        cell_column_names(dim), coordinates_sql(point, dim), strict=False
    ):
        min_cell, max_cell = (
            _cell_sql(f"{x} {sign} {search_radius}", radius, width) for sign in "-+"
        )
        df = df.withColumn(name, F.expr(f"explode(sequence({min_cell}, {max_cell}))"))
    return df


def lattice_column_names(dim: int) -> list[str]:
    return [f"_at{axis}" for axis in range(dim)]


def with_lattice_position(
    df: DataFrame, dim: int, radius: Radius, epsilon: float
) -> DataFrame:
    """Add the coordinates of ``point`` snapped to a lattice, under ``epsilon * radius / 2`` away.

    Snapping changes a distance by less than ``epsilon * radius``, and points that snap to the same
    position were less than that apart. The step is a power of two, which makes the arithmetic
    exact. Where double precision cannot resolve the lattice, the point is left unchanged.
    """
    r = radius_sql(radius)
    factor = epsilon / math.sqrt(dim) / 1.001
    step = f"if({r} > 1e-140D AND {r} < 1e140D, pow(2D, floor(log2({r} * {factor}D))), NULL)"
    # Non-nullable join keys avoid being evaluated a second time for the join's null check.
    snapped = (
        f"nvl(if(abs({x}) < _step * 1e17D, rint({x} / _step) * _step, {x}), 0D) + 0D AS {name}"
        for name, x in zip(
            lattice_column_names(dim), coordinates_sql("point", dim), strict=True
        )
    )
    return (
        df.selectExpr("*", f"{step} AS _step").selectExpr("*", *snapped).drop("_step")
    )


def lattice_columns(point: str, dim: int) -> list[Column]:
    """Return the :func:`with_lattice_position` columns for a point already on the lattice."""
    axes = zip(lattice_column_names(dim), coordinates_sql(point, dim), strict=True)
    return [F.expr(f"{x} AS {name}") for name, x in axes]
