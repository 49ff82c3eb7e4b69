"""Refine centers by moving them to their cluster's mean or minimum enclosing ball center.

Each iteration is an aggregation over the points. For k-means, centers are held in memory if they
fit within the collect limit and in a DataFrame otherwise. The enclosing ball search always keeps
them in a DataFrame.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.functions.geometry import coordinates_sql, distance
from hubward.kernels.enclosing import enclosing_ball
from hubward.kernels.geometry import largest, nearest
from hubward.operators import lloyd
from hubward.operators.assign import (
    HeldCenters,
    assign,
    try_collect_centers,
    prepare_centers,
)
from hubward.operators.grouped import CachedChunks, Kernel
from hubward.operators.points import as_point_column, dimension
from hubward.operators.ranking import get_row_at_rank
from hubward.operators.scoring import label_points
from hubward.operators.sizing import cached, local_table
from hubward.operators.skew import lookup_join
from hubward.settings import TASK_VALUES
from hubward.sources.folders import materialize_measured

# Each pass finds a cluster's farthest member in each orthant, using at most this many axes.
_ORTHANT_AXES = 7


def _coordinate_columns(column: str, dim: int) -> list[Column]:
    return [F.expr(x) for x in coordinates_sql(column, dim)]


def _cache_chunks(points: DataFrame) -> CachedChunks:
    max_rows = TASK_VALUES.rows(points, 4 * (dimension(points) + 1))
    return CachedChunks(points.select("id", "point"), (), max_rows)


def _farthest_inlier(
    chunks: CachedChunks, centers: np.ndarray, z: int
) -> tuple[float, int]:
    """Return the distance and id of the farthest point after excluding the ``z`` farthest."""

    def find_farthest(points: np.ndarray):
        dist = nearest(points, centers)[1]
        indices = largest(dist, z + 1)
        return indices, dist[indices]

    candidates = chunks.apply(
        Kernel(find_farthest, ["point"], ["id"], "dist DOUBLE", in_id_order=True)
    )
    cutoff = get_row_at_rank(candidates, [F.desc("dist"), "id"], z + 1)
    return (cutoff.dist, cutoff.id) if cutoff else (-1.0, 0)


def _cluster_moments(
    chunks: CachedChunks, centers: np.ndarray, cutoff: tuple[float, int] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each cluster's point count, mean and sum of squared distances to its center.

    The mean of an empty cluster is its current center. ``cutoff`` is the (distance, id) of the
    farthest inlier, and points that rank ahead of it are excluded as outliers.
    """

    def compute_partial_sums(points: np.ndarray, ids: np.ndarray):
        labels, dist = nearest(points, centers)
        if cutoff:
            inliers = np.flatnonzero(
                (dist < cutoff[0]) | ((dist == cutoff[0]) & (ids >= cutoff[1]))
            )
            points, labels, dist = (
                points.take(inliers, axis=1),
                labels[inliers],
                dist[inliers],
            )
        counts = np.bincount(labels)
        nonempty = np.flatnonzero(counts)
        sums = np.array(
            [np.bincount(labels, values)[nonempty] for values in (*points, dist**2)]
        )
        return np.zeros_like(nonempty), nonempty, counts[nonempty], sums

    output_schema = "center_pos INT, n_points BIGINT, sums ARRAY<DOUBLE>"
    sums = (F.expr(f"sum({x})") for x in coordinates_sql("sums", len(centers) + 1))
    by_center = chunks.apply(
        Kernel(compute_partial_sums, ["point", "id"], [], output_schema)
    ).groupBy("center_pos")
    counts = np.zeros(centers.shape[1], int)
    means = centers.copy()
    sse = np.zeros(centers.shape[1])
    for pos, count, *coord_sums, cluster_sse in by_center.agg(
        F.sum("n_points"), *sums
    ).collect():
        counts[pos], means[:, pos], sse[pos] = (
            count,
            np.divide(coord_sums, count),
            cluster_sse,
        )
    return counts, means, sse


def trimmed_kmeans(
    points: DataFrame, centers: DataFrame, z: int, iterations: int
) -> DataFrame:
    """Run Lloyd's algorithm, ignoring the ``z`` farthest points in each iteration.

    The center of an empty cluster is left unchanged. Returns ``center_id``, the updated ``center``
    and ``n_points``, the number of points in its last mean.
    """
    require_at_least(1, iterations=iterations)
    require_at_least(0, z=z)
    if (model := try_collect_centers(centers)) is None:
        return lloyd.trimmed_kmeans(points, centers, z, iterations)
    means, counts = model.points, np.zeros(0)
    with _cache_chunks(points) as chunks:
        for _ in range(iterations if len(model) else 0):
            prev_means = means
            counts, means, _ = _cluster_moments(
                chunks, prev_means, _farthest_inlier(chunks, prev_means, z)
            )
            if np.array_equal(means, prev_means):
                break
    rows = zip(model.ids.tolist(), means.T.tolist(), counts.tolist(), strict=True)
    schema = "center_id BIGINT, center ARRAY<DOUBLE>, n_points BIGINT"
    return local_table(points.sparkSession, rows, schema)


def kmeans(
    points: DataFrame, centers: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Run Lloyd's algorithm from ``centers`` until the relative gain is within ``tolerance``.

    Empty clusters are reseeded by k-means++ sampling, so the error never increases. Returns a
    0-based ``center_id``, ``center``, ``n_points`` and ``sse`` for each non-empty cluster.
    """
    if (model := try_collect_centers(centers)) is None:
        return lloyd.kmeans(points, centers, tolerance)
    counts, n_reseeds, prev_error = [], 0, math.inf
    with _cache_chunks(points) as chunks:
        while len(model):
            counts, means, sse = _cluster_moments(chunks, model.points)
            gain = counts @ ((means - model.points) ** 2).sum(axis=0)
            empty_clusters = (
                np.flatnonzero(counts == 0) if n_reseeds < lloyd.MAX_RESEEDS else []
            )
            error = sse.sum()
            if not 0 < error < prev_error or (
                gain <= tolerance * error and not len(empty_clusters)
            ):
                break
            if len(empty_clusters):
                n_reseeds += 1
                assigned = assign(points.select("id", "point"), model)
                sampled = lloyd.sample_by_squared_distance(
                    assigned, len(empty_clusters), n_reseeds
                )
                seeds = [point for _, point in sorted(sampled.collect())]
                means[:, empty_clusters[: len(seeds)]] = np.array(seeds).T
            model, prev_error = HeldCenters(model.ids, means), error
    rows = (
        (center_id, model.points[:, pos].tolist(), int(counts[pos]), float(sse[pos]))
        for center_id, pos in enumerate(np.flatnonzero(counts))
    )
    schema = "center_id BIGINT, center ARRAY<DOUBLE>, n_points BIGINT, sse DOUBLE"
    return local_table(points.sparkSession, rows, schema)


def _extreme_points(
    members: DataFrame, balls: DataFrame, n_trials: int, dim: int
) -> DataFrame:
    """Collect the farthest member per orthant into ``rim`` for each ball with a ``trial`` center."""
    coords = _coordinate_columns("point", dim)
    orthant_flags = [
        x > c
        for x, c in zip(
            coords[:_ORTHANT_AXES], _coordinate_columns("trial", dim), strict=False
        )
    ]
    trials = balls.filter("trial IS NOT NULL").select(
        "center_pos", as_point_column(F.col("trial"), dim, "trial")
    )
    return (
        lookup_join(members, trials, ["center_pos"], lookup_rows=n_trials)
        .withColumn("dist", distance("point", "trial", dim))
        .groupBy(
            "center_pos",
            *(flag.alias(f"_side{i}") for i, flag in enumerate(orthant_flags)),
        )
        .agg(
            F.count("*").alias("n_members"),
            F.max("dist").alias("dist"),
            F.array(*(F.max_by(x, "dist") for x in coords)).alias("point"),
        )
        .groupBy("center_pos")
        .agg(F.expr("sort_array(collect_list(struct(dist, point, n_members))) AS rim"))
    )


def _update_ball_after_trial(ball: dict, error: float) -> dict:
    """Record the result of a trial center and propose another unless the search has converged."""
    if not (farthest := ball["rim"]):
        return ball | {"trial": None}
    radius = farthest[-1]["dist"]
    if not ball["n_members"]:
        ball |= {
            "n_members": sum(row["n_members"] for row in farthest),
            "old_radius": radius,
        }
    if radius <= ball["new_radius"]:
        ball |= {"new_center": ball["trial"], "new_radius": radius}
    new_extremes = [
        row["point"] for row in farthest if row["point"] not in ball["extremes"]
    ]
    extremes = ball["extremes"] + new_extremes
    center, lower_bound = enclosing_ball(np.array(extremes).T, error / 5)
    if new_extremes and ball["new_radius"] > (1 + error) * lower_bound:
        return ball | {"trial": center.tolist(), "extremes": extremes}
    return ball | {"trial": None, "extremes": []}


def tighten_centers(
    points: DataFrame, centers: DataFrame, z: int, error: float = 0.04
) -> DataFrame:
    """Move each center until its cluster radius is within a factor ``1 + error`` of the minimum.

    The minimum enclosing ball of a few extreme members gives a trial center and a lower bound on
    the radius. A pass over all members then measures the actual radius and finds more extreme
    points. Returns ``center_id``, ``n_members``, ``old_radius``, ``new_center`` and ``new_radius``.
    """

    def update_balls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            updated = [
                _update_ball_after_trial(ball, error) for ball in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(updated, batch.schema)

    dim = dimension(points)
    model = prepare_centers(centers)
    labeled = label_points(points.select("id", "point"), model, z)
    n_trials = len(model)
    balls = model.table(points.sparkSession).selectExpr(
        "center_pos",
        "center_id",
        "0L AS n_members",
        "0D AS old_radius",
        "center AS new_center",
        "double('Infinity') AS new_radius",
        "center AS trial",
        "CAST(array() AS ARRAY<ARRAY<DOUBLE>>) AS extremes",
    )
    with cached(
        labeled.filter("NOT is_outlier").select("id", "center_pos", "point")
    ) as members:
        while n_trials:
            evaluated = balls.join(
                _extreme_points(members, balls, n_trials, dim), "center_pos", "left"
            )
            updated = evaluated.mapInArrow(
                update_balls, evaluated.schema.toNullable()
            ).drop("rim")
            balls, n_trials = materialize_measured(updated, "count(trial)")
    return balls.filter("n_members > 0").drop("center_pos", "trial", "extremes")
