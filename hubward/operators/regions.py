"""Spatial partitioning of weighted positions into equal-count regions, each stored as one row.

The regions' bounding boxes and weights are kept on the driver. They let a ball query resolve most
regions without reading their members, as most lie entirely inside or entirely outside the ball.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.functions.geometry import coordinates_sql
from hubward.operators.grouped import Kernel, apply_to_chunks
from hubward.operators.points import dimension
from hubward.operators.sizing import GROUP
from hubward.settings import TILE_ROWS
from hubward.sources.folders import materialize_measured

_REGIONS_PER_CORE = 4
_REGION_SCHEMA = "weight BIGINT, low ARRAY<DOUBLE>, high ARRAY<DOUBLE>, members BINARY"


class Members(NamedTuple):
    """The positions in one region, sorted by id."""

    ids: np.ndarray
    weights: np.ndarray
    points: np.ndarray

    def packed(self) -> bytes:
        return np.vstack([self.ids, self.weights, self.points.view(np.int64)]).tobytes()

    @classmethod
    def unpacked(cls, data: bytes, dim: int) -> "Members":
        matrix = np.frombuffer(data, np.int64).reshape(dim + 2, -1)
        return cls(matrix[0], matrix[1], matrix[2:].view(np.float64))


def _summarize_region(ids: np.ndarray, weights: np.ndarray, points: np.ndarray):
    bounding_box = points.min(axis=1, keepdims=True), points.max(axis=1, keepdims=True)
    members = np.array([Members(ids, weights, points).packed()], object)
    return np.zeros(1, np.int64), weights.sum(), *bounding_box, members


class Regions:
    """A spatial index of ``count`` positions with a ``_group`` column. No region spans two groups.

    ``table`` holds each ``region`` id and its packed ``members``. The arrays ``numbers`` (region
    ids), ``groups`` and ``weights``, and the bounding box corners ``low`` and ``high``, all list
    the regions in the same order.
    """

    def __init__(self, positions: DataFrame, count: int):
        self.dim = dimension(positions)
        num_cores = positions.sparkSession.sparkContext.defaultParallelism
        rows_per_region = min(
            TILE_ROWS.of(positions) // 4 + 1,
            count // (_REGIONS_PER_CORE * num_cores) + 1,
        )
        x, y = map(F.expr, (coordinates_sql("point", self.dim) * 2)[:2])
        strips = positions.repartitionByRange(
            math.isqrt(count // rows_per_region) + 1, GROUP, x, y
        )
        kernel = Kernel(
            _summarize_region,
            ["id", "weight", "point"],
            [GROUP],
            _REGION_SCHEMA,
            in_id_order=True,
        )
        strips = strips.sortWithinPartitions(GROUP, y, x, "id")
        regions = apply_to_chunks(strips, [GROUP], kernel, rows_per_region)
        self.table, summaries = materialize_measured(
            regions.withColumn("region", F.monotonically_increasing_id()),
            f"collect_set(struct(region, {GROUP}, weight, low, high))",
        )
        self.numbers, self.groups, self.weights = (
            np.array([row[name] for row in summaries], np.int64)
            for name in (
                "region",
                GROUP,
                "weight",
            )
        )
        self.low, self.high = (
            np.array([row[name] for row in summaries]).reshape(-1, self.dim).T
            for name in ("low", "high")
        )
