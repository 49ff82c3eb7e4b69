"""Greedy radius net: well-separated centers that cover every point within a radius."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.kernels.geometry import separated_subset
from hubward.operators.assign import assign
from hubward.operators.balls import ball_join
from hubward.operators.grouped import Kernel, apply_to_groups
from hubward.operators.points import as_centers, dimension
from hubward.operators.sizing import materialize_small, union_all
from hubward.settings import TASK_VALUES
from hubward.sources.folders import materialize_and_count

_FIRST_LOT, _LAST_LOT = -(2**63), 2**63 - 1
_INITIAL_BATCH_SIZE = 2048


def radius_net(points: DataFrame, radius: float) -> DataFrame:
    """Select centers more than ``radius`` apart, with every point within ``radius`` of one.

    Points are visited in order of their id hash, and a point becomes a center unless an earlier
    center covers it. The result depends only on this rule, not on batching. Each pass selects
    centers from the next batch and drops all points they cover. The pseudorandom order thins dense
    areas quickly, and the batch size grows only while at least half of a batch become centers, so
    a batch contains few close pairs.
    """
    require_at_least(0, radius=radius)
    pending = points.select("id", "point")
    centers = [as_centers(pending.limit(0))]
    batch_size = _INITIAL_BATCH_SIZE
    n_pending, min_hash = pending.count(), _FIRST_LOT
    while n_pending:
        max_hash = min(
            min_hash + (_LAST_LOT - min_hash) * batch_size // n_pending, _LAST_LOT
        )
        batch, count = materialize_small(pending.filter(F.xxhash64("id") <= max_hash))
        new_centers, n_new = materialize_small(
            as_centers(_select_batch_centers(batch, count, radius))
        )
        centers.append(new_centers)
        batch_size = (
            4 * batch_size
            if 2 * n_new >= count
            else max(batch_size // 2, _INITIAL_BATCH_SIZE)
        )
        if n_new:
            uncovered = assign(pending, new_centers).filter(F.col("dist") > radius)
            pending, n_pending = materialize_and_count(uncovered.select("id", "point"))
            (min_hash,) = pending.agg(F.min(F.xxhash64("id"))).first()
    return union_all(centers)


def radius_cover(points: DataFrame, radius: float) -> DataFrame:
    """Return each :func:`radius_net` center's point count (``weight``) and radius (``reach``)."""
    return (
        assign(points.select("id", "point"), radius_net(points, radius))
        .groupBy("center_id")
        .agg(F.count("*").alias("weight"), F.max("dist").alias("reach"))
    )


def _turn(id_column: str) -> Column:
    return F.struct(F.xxhash64(id_column).alias("lot"), F.col(id_column).alias("id"))


def _select_batch_centers(batch: DataFrame, count: int, radius: float) -> DataFrame:
    """Return the points that are guaranteed to be centers in a batch of ``count`` uncovered points.

    A small batch is fully resolved in a single task. In a larger batch, only points with no earlier
    point within ``radius`` are selected, and the rest are deferred to the next pass.
    """
    if count > TASK_VALUES.rows(batch, 8 * (dimension(batch) + 1)):
        neighbors = ball_join(batch, as_centers(batch), radius)
        deferred = (
            neighbors.filter(_turn("center_id") < _turn("id")).select("id").distinct()
        )
        return batch.join(deferred, "id", "left_anti")

    def select_centers(points: np.ndarray, hashes: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        return (order[separated_subset(points.take(order, axis=1), radius)],)

    kernel = Kernel(select_centers, ["point", "lot"], ["id", "point"], in_id_order=True)
    return apply_to_groups(batch.withColumn("lot", F.xxhash64("id")), (), kernel)
