"""Variants of the k-means in :mod:`hubward.operators.refine` for too many centers to collect.

The algorithm is the same, but the centers stay in a DataFrame that is materialized after each
iteration.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.functions.geometry import coordinates_sql, distance
from hubward.operators.assign import PreparedCenters, assign, prepare_centers
from hubward.operators.points import as_point_column, dimension
from hubward.operators.ranking import add_row_numbers, top_rows
from hubward.operators.scoring import mark_outliers
from hubward.operators.sizing import cached
from hubward.sources.folders import materialize, materialize_measured

MAX_RESEEDS = 3


def sample_by_squared_distance(assigned: DataFrame, count: int, seed: int) -> DataFrame:
    """Sample up to ``count`` points without replacement, weighted by squared distance.

    Sampling is hash-based and deterministic. Returns ``place`` (the draw order) and ``point``.
    """
    uniform_sql = f"(shiftrightunsigned(xxhash64(id, {seed}), 12) + 0.5D) / pow(2, 52)"
    sampling_key = F.expr(f"-ln({uniform_sql}) / dist / dist")
    return top_rows(assigned.filter("dist > 0"), [sampling_key, "id"], count).select(
        "place", "point"
    )


def _cluster_moments(
    members: DataFrame, centers: PreparedCenters, dim: int
) -> DataFrame:
    """Compute each cluster's ``n_points``, ``mean`` (the current center if empty) and ``sse``."""
    totals = members.groupBy("center_pos").agg(
        F.count("*").alias("n_points"),
        F.array(*(F.expr(f"avg({x})") for x in coordinates_sql("point", dim))).alias(
            "mean"
        ),
        F.expr("sum(dist * dist) AS sse"),
    )
    joined = centers.table(members.sparkSession).join(totals, "center_pos", "left")
    return joined.fillna(0, ["n_points", "sse"]).withColumn(
        "mean", F.coalesce("mean", "center")
    )


def _centers_from_means(moments: DataFrame, dim: int) -> PreparedCenters:
    center = as_point_column(F.col("mean"), dim, "center")
    return prepare_centers(moments.select("center_pos", "center_id", center))


def trimmed_kmeans(
    points: DataFrame, centers: DataFrame, z: int, iterations: int
) -> DataFrame:
    """Run Lloyd iterations that each exclude the ``z`` farthest points.

    The center of an empty cluster is left unchanged.
    """
    dim = dimension(points)
    model = prepare_centers(centers)
    with cached(points.select("id", "point")) as points:
        for iterations_left in reversed(range(iterations)):
            with cached(assign(points, model)) as assigned:
                inlier_moments = _cluster_moments(
                    mark_outliers(assigned, z).filter("NOT is_outlier"), model, dim
                )
                moments, has_moved = materialize_measured(
                    inlier_moments, "bool_or(mean <> center)"
                )
            if not has_moved or not iterations_left:
                break
            model = _centers_from_means(moments, dim)
    return moments.select("center_id", F.col("mean").alias("center"), "n_points")


def _reseed_empty_clusters(
    moments: DataFrame, assigned: DataFrame, n_empty: int, seed: int
) -> DataFrame:
    """Set the ``mean`` of each empty cluster to a point sampled by squared distance."""
    samples = sample_by_squared_distance(assigned, n_empty, seed)
    empty_clusters = top_rows(
        moments.filter("n_points = 0").select("center_pos"), ["center_pos"], n_empty
    )
    reseeded = moments.join(empty_clusters.join(samples, "place"), "center_pos", "left")
    return materialize(reseeded.withColumn("mean", F.coalesce("point", "mean")))


def kmeans(
    points: DataFrame, centers: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Run Lloyd iterations from ``centers`` until the relative SSE gain is within ``tolerance``."""
    dim = dimension(points)
    model = prepare_centers(centers)
    n_reseeds = 0
    previous_sse = math.inf
    cluster_gain = F.col("n_points") * distance("mean", "center", dim) ** 2
    with cached(points.select("id", "point")) as points:
        while True:
            assigned = assign(points, model)
            moments, (sse, gain, n_empty) = materialize_measured(
                _cluster_moments(assigned, model, dim).withColumn("gain", cluster_gain),
                "struct(nvl(sum(sse), 0), sum(gain), count_if(n_points = 0))",
            )
            should_reseed = n_empty > 0 and n_reseeds < MAX_RESEEDS
            if not 0 < sse < previous_sse or (
                gain <= tolerance * sse and not should_reseed
            ):
                break
            if should_reseed:
                n_reseeds += 1
                moments = _reseed_empty_clusters(moments, assigned, n_empty, n_reseeds)
            model, previous_sse = _centers_from_means(moments, dim), sse
    non_empty = add_row_numbers(moments.filter("n_points > 0"), ["center_pos"])
    return non_empty.selectExpr("place - 1 AS center_id", "center", "n_points", "sse")
