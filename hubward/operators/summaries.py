"""Select centers from a small representative subset: a one-pass summary or a random sample."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.kernels.cover import find_best_cover
from hubward.kernels.geometry import nearest
from hubward.kernels.traversal import farthest_first_traversal
from hubward.operators.grouped import Kernel, apply_to_groups
from hubward.operators.points import as_centers, with_shards
from hubward.operators.traversal import coreset, farthest_first
from hubward.operators.two_round import coreset_size
from hubward.sources.folders import materialize_and_count

SUMMARY_COLUMNS = "id BIGINT, point ARRAY<DOUBLE>, weight BIGINT, scale DOUBLE"
# Maximum rows merged in a single task. Parameters that would exceed it are rejected.
MAX_MERGED_ROWS = 1_000_000
# Number of candidate centers, as a multiple of the standard coreset size.
_PICKS_PER_CORESET = 4


def _merge_into_summary(
    points: np.ndarray, weights: np.ndarray, scales: np.ndarray, capacity: int
):
    """Merge new coreset points (those with a NaN scale) into a summary of at most ``capacity`` points.

    Existing points are retained and absorb the weight of new points within ``scale``. The summary
    is only compacted on overflow, which at least doubles the scale. Each point's displacements
    therefore form a geometric series, regardless of the number of batches (Charikar et al., 1997).
    """
    is_new = np.isnan(scales)
    existing_idx = np.flatnonzero(~is_new)
    new_idx = np.flatnonzero(is_new)
    scale, merged_weights = 0.0, weights[existing_idx]
    if len(existing_idx):
        scale = scales[existing_idx[0]]
        nearest_idx, dist = nearest(
            points.take(new_idx, axis=1), points.take(existing_idx, axis=1)
        )
        np.add.at(
            merged_weights, nearest_idx[dist <= scale], weights[new_idx[dist <= scale]]
        )
        new_idx = new_idx[dist > scale]
    if not len(new_idx):
        return existing_idx, merged_weights, scale
    if len(existing_idx) < capacity:
        traversal = farthest_first_traversal(
            points.take(new_idx, axis=1),
            weights[new_idx],
            capacity - len(existing_idx),
            stop=scale,
        )
        if traversal.radius[-1] <= scale:
            return (
                np.append(existing_idx, new_idx[traversal.picks]),
                np.append(merged_weights, traversal.weight),
                scale,
            )
    traversal = farthest_first_traversal(points, weights, capacity // 2)
    return traversal.picks, traversal.weight, 2 * max(scale, traversal.radius[-1])


def extend_summary(
    summary: DataFrame,
    points: DataFrame,
    capacity: int,
    by: Sequence[str] = (),
    num_shards: int = 16,
    known_rows: int | None = None,
) -> DataFrame:
    """Add points to a weighted summary of at most ``capacity`` rows per group.

    Points are hashed by id into ``num_shards`` shards, whose exact coresets are merged into the
    summary. The result thus depends only on the points and parameters, not on partitioning or
    memory limits. Each point's distance to its representative is at most eight times the optimal
    radius for ``capacity // 8`` centers. ``known_rows`` is an upper bound on the number of points.
    """
    require_at_least(8, capacity=capacity)
    if capacity + num_shards * (capacity // 8) > MAX_MERGED_ROWS:
        raise ValueError(
            f"capacity and num_shards would merge over {MAX_MERGED_ROWS} rows at once"
        )
    sharded = with_shards(points, num_shards, F.xxhash64("id"))
    coreset_points = coreset(sharded, capacity // 8, num_shards, by, known_rows)
    coreset_points = coreset_points.select(*by, "id", "point", "weight")
    merge_kernel = Kernel(
        partial(_merge_into_summary, capacity=capacity),
        inputs=["point", "weight", "scale"],
        keeps=[*by, "id", "point"],
        adds="weight BIGINT, scale DOUBLE",
        in_id_order=True,
    )
    return apply_to_groups(
        coreset_points.unionByName(summary, allowMissingColumns=True), by, merge_kernel
    )


def _choose_centers(points: np.ndarray, weights: np.ndarray, k: int, z: int, size: int):
    traversal = farthest_first_traversal(points, weights, size)
    return (
        traversal.picks[
            find_best_cover(
                points.take(traversal.picks, axis=1), traversal.weight, k, z
            )
        ],
    )


def kcenter_from_summary(summary: DataFrame, k: int, z: int) -> DataFrame:
    """Select at most ``k`` centers from a weighted point table. The caller must bound its size."""
    choose_centers = partial(
        _choose_centers, k=k, z=z, size=_PICKS_PER_CORESET * coreset_size(k, z)
    )
    kernel = Kernel(
        choose_centers, ["point", "weight"], ["id", "point"], in_id_order=True
    )
    return as_centers(apply_to_groups(summary, (), kernel))


def sampling_rate(n_points: int, k: int, outlier_share: float) -> float:
    """Return the sampling fraction that yields an expected ``k ln n`` outliers in the sample.

    There are about ``n ** k`` possible center sets. With that many expected outliers, it is unlikely
    that any set leaves a much larger fraction uncovered in the table than in the sample (Charikar,
    O'Callaghan and Panigrahy, 2003).
    """
    return min(1.0, k * math.log(n_points + 2) / max(outlier_share * n_points, 1e-9))


def kcenter_from_sample(
    points: DataFrame, k: int, outlier_share: float, seed: int = 0
) -> DataFrame:
    """Select centers from a uniform sample, treating about ``outlier_share`` of points as outliers.

    Rows are sampled by a seeded hash at the :func:`sampling_rate`, so the sample is deterministic
    and only sampled rows are shuffled. The sample has few enough outliers for a coreset even when
    the full table does not.
    """
    rate = sampling_rate(points.count(), k, outlier_share)
    uniform_hash = F.xxhash64("id", F.lit(seed)) / 2.0**64 + 0.5
    sample, sample_size = materialize_and_count(
        points.select("id", "point").filter(uniform_hash <= rate)
    )
    z = int(outlier_share * sample_size)
    candidates = farthest_first(
        sample, _PICKS_PER_CORESET * coreset_size(k, z), known_rows=sample_size
    )
    return kcenter_from_summary(candidates, k, z)
