"""Assigning points to a few centers of limited capacity, so that the longest way is short.

Points that reach the same centers, in the same order, are of one kind and interchangeable. The
cluster counts the kinds, a small flow problem shares each kind out, and the points of a kind that
is split take their turns by id.
"""

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.functions.expressions import typed_literal
from hubward.functions.geometry import distance
from hubward.kernels.geometry import distances
from hubward.kernels.transport import solve_transport
from hubward.operators.assign import HeldCenters, try_collect_centers
from hubward.operators.grouped import Kernel, apply_to_chunks
from hubward.operators.ranking import add_row_numbers
from hubward.operators.sizing import collect_if_small, local_table
from hubward.settings import COLLECT_VALUES, TASK_VALUES

# Radii that one pass over the points tries.
_RADII_PER_PASS = 10
_MAX_RADIUS = 1e300
# A kind lists the places of the centers in reach, nearest first, in this type.
_RANK_DTYPE = np.dtype("<u4")


def balanced_assignment(
    points: DataFrame, centers: DataFrame, capacity: int, z: int, error: float = 0.01
) -> DataFrame:
    """Each point's ``id``, ``center_id`` and ``dist``; both are null for at most ``z`` left out.

    No center gets more than ``capacity`` points, no point has a nearer center with room, and the
    largest distance is within ``1 + error`` of the least possible. Without centers there are no
    rows. The centers and the kinds of points must fit the collect limit.
    """
    require_at_least(0, capacity=capacity, z=z)
    require_at_least(1e-9, error=error)
    if (held := try_collect_centers(centers)) is None:
        raise ValueError(
            f"centers that share out points must fit within {COLLECT_VALUES.key}"
        )
    points = points.select("id", "point")
    if not len(held):
        return local_table(
            points.sparkSession, [], "id BIGINT, center_id BIGINT, dist DOUBLE"
        )
    radius = _find_min_feasible_radius(points, held, capacity, z, error)
    kinds = _with_point_kinds(points, held, radius)
    counts = dict(_collect_counts(kinds.groupBy("kind").count(), held))
    shares = _allocate_counts(counts, len(held), capacity)

    rows = (
        (kind, np.cumsum(own).tolist())
        for kind, own in zip(sorted(counts), shares, strict=True)
    )
    ends = local_table(points.sparkSession, rows, "kind BINARY, ends ARRAY<BIGINT>")
    ends = ends.selectExpr(
        "*", "size(array_distinct(array_remove(ends, 0))) > 1 AS is_split"
    )
    waiting = kinds.join(F.broadcast(ends), "kind")
    in_turn = add_row_numbers(waiting.filter("is_split"), ["id"], ["kind"]).unionByName(
        waiting.filter("NOT is_split").withColumn("place", F.lit(1))
    )
    own = F.expr("size(filter(ends, last -> last < place))")
    return in_turn.withColumns(
        {
            "center_id": F.get(typed_literal(held.ids.tolist(), "array<bigint>"), own),
            "center": F.get(
                typed_literal(held.points.T.tolist(), "array<array<double>>"), own
            ),
        }
    ).select(
        "id", "center_id", distance("point", "center", len(held.points)).alias("dist")
    )


def _find_min_feasible_radius(
    points: DataFrame, held: HeldCenters, capacity: int, z: int, error: float
) -> float:
    """Narrow the least radius that serves all but ``z`` points down between geometric steps."""
    shortest, longest = _distance_range(points, held)
    steps = np.geomspace(shortest, min(longest, _MAX_RADIUS), _RADII_PER_PASS)
    radii = [0.0, *steps.tolist(), longest]
    failing = 0.0
    working = None
    while True:
        for radius, counts in zip(
            radii, _count_reachable_sets(points, held, radii), strict=True
        ):
            if _allocate_counts(counts, len(held), capacity)[:, -1].sum() <= z:
                working = radius
                break
            failing = radius
        if working is None:
            raise ValueError(
                f"{len(held)} centers of capacity {capacity} cannot take the points"
            )
        if working <= (1 + error) * max(failing, shortest) or math.isinf(working):
            return working
        radii = np.geomspace(failing, working, _RADII_PER_PASS + 2)[1:-1].tolist()


def _allocate_counts(
    counts: dict[bytes, int], n_centers: int, capacity: int
) -> np.ndarray:
    """:func:`share_out` for these kinds, taken in sorted order."""
    kinds = sorted(counts)
    ranks = np.full((len(counts), n_centers), np.inf)
    for row, kind in zip(ranks, kinds, strict=True):
        row[np.frombuffer(kind, _RANK_DTYPE)] = range(len(kind) // _RANK_DTYPE.itemsize)
    return solve_transport(
        np.array([counts[kind] for kind in kinds], np.int64), ranks, capacity
    )


def _apply_distance_kernel(
    points: DataFrame, held: HeldCenters, kernel: Kernel
) -> DataFrame:
    return apply_to_chunks(points, (), kernel, TASK_VALUES.rows(points, 8 * len(held)))


def _collect_counts(counts: DataFrame, held: HeldCenters) -> list[tuple]:
    if (
        rows := collect_if_small(
            counts, COLLECT_VALUES.rows(counts, len(held) // 4 + 1)
        )
    ) is None:
        raise ValueError(
            f"the points reach these centers in more ways than {COLLECT_VALUES.key}"
        )
    return list(zip(*rows.to_pydict().values(), strict=True))


def _distance_range(points: DataFrame, held: HeldCenters) -> tuple[float, float]:
    """The shortest and the longest way, other than 0, from any point to any center."""

    def extremes(chunk: np.ndarray):
        ways = (between := distances(chunk, held.points))[between > 0]
        return (np.zeros(1, np.int64), ways.min(), ways.max()) if len(ways) else None

    found = _apply_distance_kernel(
        points, held, Kernel(extremes, ["point"], [], "low DOUBLE, high DOUBLE")
    )
    shortest, longest = found.agg(F.min("low"), F.max("high")).first()
    return min(shortest or 1.0, _MAX_RADIUS), longest or 1.0


def _count_reachable_sets(
    points: DataFrame, held: HeldCenters, radii: Sequence[float]
) -> list[dict]:
    """Per radius, how many points reach each set of centers. Their order does not matter yet."""

    def count(chunk: np.ndarray):
        between, found = distances(chunk, held.points), []
        for number, radius in enumerate(radii):
            masks = np.packbits(in_reach := between <= radius, axis=1)
            _, firsts, sizes = np.unique(
                masks.view(f"V{masks.shape[1]}"), True, return_counts=True
            )
            kinds = (
                np.flatnonzero(row).astype(_RANK_DTYPE).tobytes()
                for row in in_reach[firsts]
            )
            found += zip(itertools.repeat(number), kinds, sizes)
        return np.zeros(len(found), np.int64), *np.array(found, object).T

    kernel = Kernel(count, ["point"], [], "number INT, kind BINARY, size BIGINT")
    totals = (
        _apply_distance_kernel(points, held, kernel)
        .groupBy("number", "kind")
        .sum("size")
    )
    counts: list[dict] = [{} for _ in radii]
    for number, kind, size in _collect_counts(totals, held):
        counts[number][kind] = size
    return counts


def _with_point_kinds(points: DataFrame, held: HeldCenters, radius: float) -> DataFrame:
    def describe(chunk: np.ndarray):
        between = distances(chunk, held.points)
        orders = between.argsort(kind="stable").astype(_RANK_DTYPE)
        lengths = (between <= radius).sum(1)
        kinds = [
            order[:length].tobytes()
            for order, length in zip(orders, lengths, strict=True)
        ]
        return np.arange(len(kinds)), np.array(kinds, object)

    return _apply_distance_kernel(
        points, held, Kernel(describe, ["point"], points.columns, "kind BINARY")
    )
