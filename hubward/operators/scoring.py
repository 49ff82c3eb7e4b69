"""Evaluate a set of centers and identify outliers.

The objective with ``z`` outliers is the ``(z + 1)``-th largest distance from a point to its
nearest center. Ties count separately, and the objective is 0 with ``z`` points or fewer.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.operators.assign import (
    Centers,
    assign,
    assign_with_second_nearest,
    assign_within_groups,
    prepare_centers,
)
from hubward.operators.nearest import nearest_join
from hubward.operators.points import ensure_weights
from hubward.operators.ranking import OrderStatistics, get_row_at_rank, top_rows
from hubward.operators.sizing import (
    cached,
    local_table,
    materialize_small,
    union_all,
    drop_null_keys,
)
from hubward.operators.skew import partitioned_cross_join
from hubward.settings import TOP_ROWS
from hubward.sources.folders import materialize


def _farthest_first_order() -> list[Column]:
    return [F.desc("dist"), F.asc("id")]


def _with_center_placeholders(assigned: DataFrame, centers: Centers) -> DataFrame:
    """Append a placeholder row per center so that aggregations include empty clusters."""
    placeholders = (
        prepare_centers(centers)
        .table(assigned.sparkSession)
        .select("center_pos", "center_id")
    )
    return union_all([assigned, placeholders], fill=True)


def center_weights(points: DataFrame, centers: Centers) -> DataFrame:
    """Return the total ``weight`` of the points assigned to each center, or 0 if it has none."""
    centers = prepare_centers(centers)
    assigned = assign(ensure_weights(points).select("id", "point", "weight"), centers)
    return (
        _with_center_placeholders(assigned, centers)
        .groupBy("center_id", "center_pos")
        .agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("weight"))
    )


def farthest_points(points: DataFrame, centers: Centers, count: int) -> DataFrame:
    """Return the ``count`` points farthest from their centers, with their rank in ``place``."""
    return top_rows(assign(points, centers), _farthest_first_order(), count)


def objective(points: DataFrame, centers: Centers, z: int) -> float:
    """Compute the exact objective. ``z`` is a row count and may be arbitrarily large."""
    require_at_least(0, z=z)
    distances = assign(points.select("point"), centers).select("dist")
    if z < TOP_ROWS.of(points):
        row = get_row_at_rank(distances, [F.desc("dist")], z + 1)
        return row.dist if row else 0.0
    with cached(distances):
        return OrderStatistics(distances, "dist").largest([z + 1])[0]


def objective_by_outlier_fraction(
    points: DataFrame, centers: Centers, per_mille: Sequence[int]
) -> DataFrame:
    """Compute the exact ``objective`` for each ``z = n_points * per_mille // 1000``."""
    with cached(assign(points.select("point"), centers).select("dist")) as distances:
        order_stats = OrderStatistics(distances, "dist")
        outlier_counts = {
            rate: order_stats.count * rate // 1000
            for rate in per_mille
            if order_stats.count
        }
        objectives = order_stats.largest([z + 1 for z in outlier_counts.values()])
    rows = zip(
        outlier_counts,
        itertools.repeat(order_stats.count),
        outlier_counts.values(),
        objectives,
    )
    schema = "per_mille INT, n_points BIGINT, z BIGINT, objective DOUBLE"
    return local_table(points.sparkSession, rows, schema)


def label_points(points: DataFrame, centers: Centers, z: int) -> DataFrame:
    """Assign points to centers with :func:`assign`, then apply :func:`mark_outliers`."""
    return mark_outliers(assign(points, centers), z)


def mark_outliers(assigned: DataFrame, z: int) -> DataFrame:
    """Add ``is_outlier`` for the ``z`` points with the largest ``dist``, breaking ties by lowest id.

    Only the farthest inlier is collected; it serves as the cutoff for all other rows.
    """
    require_at_least(0, z=z)
    cutoff = get_row_at_rank(
        assigned.select("id", "dist"), _farthest_first_order(), z + 1
    )
    if cutoff is None:
        return assigned.withColumn("is_outlier", F.lit(True))
    tied_with_lower_id = (F.col("dist") == cutoff.dist) & (F.col("id") < cutoff.id)
    return assigned.withColumn(
        "is_outlier", (F.col("dist") > cutoff.dist) | tied_with_lower_id
    )


def cluster_profile(points: DataFrame, centers: Centers, z: int) -> DataFrame:
    """Return ``n_members``, ``n_outliers``, and inlier ``radius`` and ``mean_dist`` per center."""
    centers = prepare_centers(centers)
    labeled = label_points(points.select("id", "point"), centers, z)
    member_dist = F.when(~F.col("is_outlier"), F.col("dist"))
    return (
        _with_center_placeholders(labeled, centers)
        .groupBy("center_id")
        .agg(
            F.count(member_dist).alias("n_members"),
            F.count_if("is_outlier").alias("n_outliers"),
            F.max(member_dist).alias("radius"),
            F.avg(member_dist).alias("mean_dist"),
        )
    )


def distance_quantiles(
    points: DataFrame, centers: Centers, percents: Sequence[int], accuracy: int = 2000
) -> DataFrame:
    """Estimate ``dist`` per cluster and ``pct``, with relative rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx("dist", [pct / 100 for pct in percents], accuracy)
    return (
        assign(points.select("id", "point"), centers)
        .groupBy("center_id")
        .agg(F.count("*").alias("n_points"), quantiles.alias("dist"))
        .withColumn("pct", F.lit(list(percents)))
        .select("center_id", "n_points", F.inline(F.arrays_zip("pct", "dist")))
        .select("center_id", "pct", "n_points", "dist")
    )


def removal_impact(points: DataFrame, centers: Centers, z: int) -> DataFrame:
    """Return the reassigned point count (``n_moved``) and ``objective_without`` for each center.

    Removing a center only increases the distances of its own points. The new top ``z + 1`` therefore
    comes from the current top ``z + 1`` and those points' distances to their second-nearest center.
    """
    require_at_least(0, z=z)
    centers = prepare_centers(centers)
    assigned = materialize(assign_with_second_nearest(points, centers))
    counts = _with_center_placeholders(assigned, centers).groupBy("center_id")
    counts, _ = materialize_small(counts.agg(F.count("id").alias("n_moved")))

    farthest = top_rows(assigned, _farthest_first_order(), z + 1).selectExpr(
        "id", "dist", "center_id AS own"
    )
    farthest_per_removal = partitioned_cross_join(
        farthest, counts.select("center_id"), len(centers)
    )
    reassigned = assigned.select("id", F.col("runner_up").alias("dist"), "center_id")
    candidates = (
        farthest_per_removal.filter("own <> center_id").drop("own").union(reassigned)
    )
    cutoffs = top_rows(
        candidates, _farthest_first_order(), z + 1, ["center_id"]
    ).filter(F.col("place") == z + 1)
    objective_without = F.when(F.lit(len(centers) > 1), F.coalesce("dist", F.lit(0.0)))
    return counts.join(cutoffs, "center_id", "left").select(
        "center_id", "n_moved", objective_without.alias("objective_without")
    )


def cluster_migration(
    points: DataFrame, old_centers: Centers, new_centers: Centers
) -> DataFrame:
    """Return ``n_points``, ``n_closer`` and ``max_new_dist`` per pair of old and new centers."""
    old_assignments = assign(points.select("id", "point"), old_centers).select(
        "id",
        "point",
        F.col("center_id").alias("old_center_id"),
        F.col("dist").alias("old_dist"),
    )
    return (
        assign(old_assignments, new_centers)
        .groupBy("old_center_id", F.col("center_id").alias("new_center_id"))
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(F.col("dist") < F.col("old_dist")).alias("n_closer"),
            F.max("dist").alias("max_new_dist"),
        )
    )


def farthest_in_groups(
    points: DataFrame, centers: DataFrame, by: Sequence[str], k: int, z: int
) -> DataFrame:
    """Return each group's ``z + 1`` points farthest from its ``k`` centers, and its ``objective``.

    The objective is null for a group of ``z`` points or fewer.
    """
    assigned = assign_within_groups(points.select(*by, "id", "point"), centers, by, k)
    farthest = top_rows(
        assigned.select(*by, "id", "dist"), _farthest_first_order(), z + 1, by
    )
    cutoff_dist = F.max(F.when(F.col("place") == z + 1, F.col("dist")))
    return farthest.withColumn("objective", cutoff_dist.over(Window.partitionBy(*by)))


def weighted_objective(
    points: DataFrame, centers: DataFrame, z: int, by: Sequence[str]
) -> DataFrame:
    """Score each group against any number of its own centers, with ``z`` as an outlier weight budget.

    Returns ``total_weight``, ``n_centers`` and ``objective``, which is null without centers.
    Weights are integers, so only the ``z + 1`` farthest points with positive weight are needed.
    """
    require_at_least(0, z=z)
    points = ensure_weights(drop_null_keys(points, by)).select(
        *by, "id", "point", "weight"
    )
    assigned = nearest_join(points.filter("weight > 0"), centers, by).drop("point")
    cumulative_weight = F.sum("weight").over(Window.partitionBy(*by).orderBy("place"))
    over_budget = (
        top_rows(assigned, _farthest_first_order(), z + 1, by)
        .withColumn("_so_far", cumulative_weight)
        .filter(F.col("_so_far") > z)
    )
    agg_inputs = (
        points.select(*by, "weight"),
        centers.select(*by, "center_id"),
        over_budget.select(*by, "dist"),
    )
    objective_col = F.when(
        F.count("center_id") > 0, F.coalesce(F.max("dist"), F.lit(0.0))
    )
    return (
        union_all(agg_inputs, fill=True)
        .groupBy(*by)
        .agg(
            F.sum("weight").alias("total_weight"),
            F.count("center_id").alias("n_centers"),
            objective_col.alias("objective"),
        )
        .filter("total_weight IS NOT NULL")
    )
