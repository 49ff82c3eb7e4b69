"""Estimate silhouette scores (Rousseeuw, 1987) to measure cluster separation across many plans.

The exact score requires all pairwise distances. Instead, a uniform sample of each cluster is scored
against a weighted reference sample of each cluster. The reference sample favors distant members,
which contribute most to a mean distance (Altieri, Pietracaprina, Pucci and Vandin, 2021).
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.functions.geometry import coordinates_sql, distance
from hubward.kernels.geometry import BLOCK_SIZE, distances
from hubward.operators.comparison import PLAN_COLUMN, CenterPlans
from hubward.operators.grouped import (
    Kernel,
    apply_to_chunks,
    apply_to_groups,
    broadcast_groups,
)
from hubward.operators.points import as_point_column, dimension
from hubward.operators.sizing import cached, is_small, materialize_small
from hubward.operators.skew import lookup_join
from hubward.operators.tiles import Tiles
from hubward.settings import TILE_ROWS
from hubward.sources.folders import materialize

_CLUSTER_KEYS = [PLAN_COLUMN, "center_id"]


def cluster_silhouettes(
    points: DataFrame,
    centers: DataFrame,
    by: Sequence[str],
    scored_points: int = 10_000,
    stand_in_points: int = 500,
) -> DataFrame:
    """Return ``n_points`` and mean ``silhouette`` per plan (``by``) and non-empty ``center_id``.

    The score is null for a single-cluster plan. About ``scored_points`` points per cluster are
    scored, for a standard error of at most ``1 / sqrt(scored_points)``, and at least
    ``stand_in_points`` form its reference sample. Smaller clusters are used in full. Sampling
    hashes the ids, so results are deterministic.
    """
    require_at_least(100, scored_points=scored_points, stand_in_points=stand_in_points)
    plans = CenterPlans(centers, by)
    dim = dimension(points)
    with cached(plans.assign(points).select(*_CLUSTER_KEYS, "id", "point")) as members:
        clusters, n_clusters = _cluster_stats(members, dim)
        members = lookup_join(members, clusters, _CLUSTER_KEYS, lookup_rows=n_clusters)
        relative_dist = F.try_divide(distance("point", "mean", dim), F.col("spread"))
        inclusion_prob = (
            stand_in_points * (1 + F.zeroifnull(relative_dist)) / F.col("n_points")
        )
        sampled = members.withColumn(
            "chance", F.least(inclusion_prob, F.lit(1.0))
        ).withColumns(
            {
                "is_scored": _uniform_hash(1) <= scored_points / F.col("n_points"),
                "stands_in": _uniform_hash(2) <= F.col("chance"),
            }
        )
        sampled = materialize(sampled.filter("is_scored OR stands_in"))

    inputs = ["point", "chance", "mean", "spread", "n_points"]
    weight_kernel = Kernel(
        _calibrate_sample_weights,
        inputs,
        [*_CLUSTER_KEYS, "id", "point"],
        "share DOUBLE",
        in_id_order=True,
    )
    reference_sample = apply_to_groups(
        sampled.filter("stands_in"), _CLUSTER_KEYS, weight_kernel
    )
    scored = sampled.filter("is_scored").selectExpr(
        PLAN_COLUMN, "center_id AS own", "n_points", "id", "point"
    )
    candidate_pairs = materialize(_visits(scored, clusters, n_clusters))
    mean_dists = Tiles(
        candidate_pairs,
        materialize(reference_sample),
        math.inf,
        _CLUSTER_KEYS,
        TILE_ROWS.of(points),
    ).answer(_mean_distances, ["share"], "dist DOUBLE")
    per_point = mean_dists.groupBy(PLAN_COLUMN, "own", "n_points", "id").agg(
        F.expr(
            "try_divide(max(dist) FILTER (WHERE center_id = own) * n_points, n_points - 1) AS a"
        ),
        F.expr("min(dist) FILTER (WHERE center_id <> own) AS b"),
    )
    score = F.expr(
        "avg(if(b IS NULL, NULL, nvl(try_divide(b - a, greatest(a, b)), 0D)))"
    )
    return (
        per_point.groupBy(PLAN_COLUMN, F.col("own").alias("center_id"), "n_points")
        .agg(score.alias("silhouette"))
        .join(plans.table, PLAN_COLUMN)
        .select(*by, "center_id", "n_points", "silhouette")
    )


def _uniform_hash(seed: int) -> Column:
    return F.xxhash64("id", F.lit(seed)) / 2.0**64 + 0.5


def _cluster_stats(members: DataFrame, dim: int) -> tuple[DataFrame, int]:
    """Compute each cluster's ``n_points``, centroid (``mean``) and mean distance to it (``spread``)."""
    centroid = as_point_column(
        F.array(*(F.expr(f"avg({x})") for x in coordinates_sql("point", dim))),
        dim,
        "mean",
    )
    centroids, n_clusters = materialize_small(
        members.groupBy(*_CLUSTER_KEYS).agg(F.count("*").alias("n_points"), centroid)
    )
    spreads = lookup_join(
        members, centroids, _CLUSTER_KEYS, lookup_rows=n_clusters
    ).groupBy(*_CLUSTER_KEYS)
    spreads = spreads.agg(F.avg(distance("point", "mean", dim)).alias("spread"))
    return materialize_small(centroids.join(spreads, _CLUSTER_KEYS))


def _calibrate_sample_weights(
    points: np.ndarray, chance: np.ndarray, mean: np.ndarray, spread, n_points
):
    """Compute the fraction of its cluster that each reference point represents.

    Weights start as inverse inclusion probabilities and are minimally adjusted so that the sample
    matches the cluster's exact size, mean and spread. This removes most of the sampling error.
    """
    weights = 1 / (chance * n_points)
    offsets = (points - mean) / (spread[0] or 1)
    features = np.vstack(
        [np.ones(len(weights)), np.linalg.norm(offsets, axis=0), offsets]
    )
    targets = np.append([1, spread[0] > 0], np.zeros(len(points)))
    if (chance < 1).any() and np.isfinite(features).all():
        adjustment_scale = weights * (1 - chance)
        multipliers = np.linalg.lstsq(
            (features * adjustment_scale) @ features.T,
            targets - features @ weights,
            rcond=1e-10,
        )[0]
        weights = weights + adjustment_scale * (multipliers @ features)
    return np.arange(len(weights)), weights


def _visits(scored: DataFrame, clusters: DataFrame, count: int) -> DataFrame:
    """Pair each scored point with its own cluster and the candidates for its nearest other cluster.

    The mean distance to a cluster is at least the distance to its centroid, and at most that plus
    its spread. These bounds prune most clusters when ``clusters`` is small enough to broadcast.
    """
    if not is_small(clusters, count):
        return lookup_join(scored, clusters.select(*_CLUSTER_KEYS), [PLAN_COLUMN])
    broadcast_clusters = broadcast_groups(
        clusters.select(*_CLUSTER_KEYS, "mean", "spread"), [PLAN_COLUMN]
    )

    def select_candidates(
        chunk: np.ndarray, plan_ids: np.ndarray, assigned_ids: np.ndarray
    ):
        center_ids, centroids, spreads = broadcast_clusters.value[(plan_ids[0],)]
        lower_bounds = distances(chunk, centroids)
        is_assigned = center_ids == assigned_ids[:, None]
        upper_bound = np.where(is_assigned, np.inf, lower_bounds + spreads).min(
            axis=1, keepdims=True
        )
        point_idx, cluster_idx = np.nonzero(is_assigned | (lower_bounds <= upper_bound))
        return point_idx, center_ids[cluster_idx]

    kernel = Kernel(
        select_candidates,
        ["point", PLAN_COLUMN, "own"],
        scored.columns,
        "center_id BIGINT",
    )
    return apply_to_chunks(
        scored, [PLAN_COLUMN], kernel, max(1, 64 * BLOCK_SIZE // (count + 1))
    )


def _mean_distances(
    queries: np.ndarray, stand_ins: np.ndarray, _radius: float, shares: np.ndarray
):
    blocks = np.array_split(
        queries, queries.shape[1] * len(shares) // BLOCK_SIZE + 1, axis=1
    )
    means = np.concatenate([distances(block, stand_ins) @ shares for block in blocks])
    return np.arange(len(means)), np.maximum(means, 0)
