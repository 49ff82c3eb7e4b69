"""Queries that evaluate or refine the manually defined center plans for the readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubward.operators import refine, scoring
from hubward.operators.assign import assign, distances_to_centers
from hubward.operators.balancing import balanced_assignment
from hubward.operators.comparison import plan_objectives
from hubward.operators.silhouette import cluster_silhouettes
from hubward.plans.inputs import Z, plan, plan_centers, load_readings


def point_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distance from each reading to each live center."""
    distances = distances_to_centers(load_readings(spark, sf_dir), plan(spark, sf_dir))
    return distances.select(F.col("id").alias("point_id"), "center_id", "dist")


def nearest_center(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each reading to its nearest live center."""
    assigned = assign(load_readings(spark, sf_dir), plan(spark, sf_dir))
    return assigned.select(
        F.col("id").alias("point_id"), "center_pos", "center_id", "dist"
    )


def center_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the readings assigned to each live center."""
    return scoring.center_weights(load_readings(spark, sf_dir), plan(spark, sf_dir))


def farthest_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outliers of the live plan."""
    outliers = scoring.farthest_points(
        load_readings(spark, sf_dir), plan(spark, sf_dir), Z
    )
    return outliers.select("place", F.col("id").alias("point_id"), "center_id", "dist")


def kcenter_objective(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each plan's objective and rank for four outlier budgets."""
    points = load_readings(spark, sf_dir)
    centers = plan_centers(spark, sf_dir)
    scores = plan_objectives(points, centers, ["plan_name"], budgets=[0, 10, 150, 200])
    rank_window = Window.partitionBy("z").orderBy("objective", "plan_name")
    return scores.withColumn("place", F.row_number().over(rank_window))


def objective_by_outlier_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the live plan's objective for outlier fractions from 0.1% to 10%."""
    per_mille = [1, 10, 50, 100]
    return scoring.objective_by_outlier_fraction(
        load_readings(spark, sf_dir), plan(spark, sf_dir), per_mille
    )


def cluster_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the size and spread of each live cluster, excluding outliers."""
    return scoring.cluster_profile(load_readings(spark, sf_dir), plan(spark, sf_dir), Z)


def approx_distance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distance percentiles for each live cluster."""
    return scoring.distance_quantiles(
        load_readings(spark, sf_dir), plan(spark, sf_dir), [50, 90, 99]
    )


def center_removal_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the leave-one-out objective for each live center."""
    return scoring.removal_impact(load_readings(spark, sf_dir), plan(spark, sf_dir), Z)


def plan_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize how readings would be reassigned from the live centers to the proposed ones."""
    live_centers = plan(spark, sf_dir)
    proposed_centers = plan(spark, sf_dir, "proposed")
    return scoring.cluster_migration(
        load_readings(spark, sf_dir), live_centers, proposed_centers
    )


def trimmed_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live centers after ten trimmed k-means iterations, one row per coordinate."""
    refined = refine.trimmed_kmeans(
        load_readings(spark, sf_dir), plan(spark, sf_dir), Z, iterations=10
    )
    return refined.select(
        "center_id", F.posexplode("center").alias("axis", "coordinate"), "n_points"
    )


def kmeans_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run standard k-means with the live plan's k and score it by the k-center objective."""
    points = load_readings(spark, sf_dir)
    centers = refine.kmeans(points, plan(spark, sf_dir))
    scored = centers.withColumn(
        "objective", F.lit(scoring.objective(points, centers, Z))
    )
    return scored.select(
        F.col("center_id").cast("int").alias("cluster_no"), *scored.columns[1:]
    )


def tighten_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move each live center to the approximate center of its cluster's minimum enclosing ball."""
    return refine.tighten_centers(load_readings(spark, sf_dir), plan(spark, sf_dir), Z)


def balanced_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign readings to the live centers, capping each at twice the average cluster size."""
    points = load_readings(spark, sf_dir)
    centers = plan(spark, sf_dir)
    capacity = -(-2 * points.count() // max(centers.count(), 1))
    return balanced_assignment(points, centers, capacity, Z).withColumnRenamed(
        "id", "point_id"
    )


def cluster_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the silhouette score per plan and cluster. Near 0 indicates an unnecessary split."""
    return cluster_silhouettes(
        load_readings(spark, sf_dir), plan_centers(spark, sf_dir), ["plan_name"]
    )
