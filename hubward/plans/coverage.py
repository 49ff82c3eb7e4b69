"""Queries on pickup locations and their coverage by the candidate sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubward.operators import balls, density, heaviest, kcenter
from hubward.operators.assign import assign
from hubward.operators.cover import greedy_cover
from hubward.operators.points import as_centers, merge_positions, with_weights
from hubward.operators.scoring import weighted_objective
from hubward.plans.inputs import SITE_RADIUS, pickups, sites, load_weighted_pickups
from hubward.sources.folders import scratch_folder
from hubward.sources.stored import publish

# Maximum number of passengers per city that may remain uncovered.
_SPARE_WEIGHT = 150


def unit_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign weight 1 to every pickup, for runs that count rides rather than passengers."""
    return with_weights(pickups(spark, sf_dir)).withColumnRenamed("id", "pickup_id")


def weighted_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the pickups into one weighted point per position."""
    return merge_positions(load_weighted_pickups(spark, sf_dir)).select(
        F.col("id").alias("first_id"),
        F.get("point", 0).alias("latitude"),
        F.get("point", 1).alias("longitude"),
        "n_rows",
        "weight",
    )


def nearest_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each pickup to its nearest site, with no distance limit."""
    assigned = assign(pickups(spark, sf_dir), as_centers(sites(spark, sf_dir)))
    return assigned.selectExpr("id AS pickup_id", "center_id AS site_id", "dist")


def weighted_objective_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each city's maximum passenger distance to its own sites, excluding outliers."""
    points = load_weighted_pickups(spark, sf_dir, "city_id")
    centers = as_centers(sites(spark, sf_dir, "city_id"))
    scores = weighted_objective(points, centers, _SPARE_WEIGHT, ["city_id"])
    return scores.withColumnRenamed("n_centers", "n_sites")


def ball_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each site to every pickup within walking distance."""
    pairs = balls.ball_join(
        pickups(spark, sf_dir), as_centers(sites(spark, sf_dir)), SITE_RADIUS
    )
    return pairs.selectExpr("center_id AS site_id", "id AS pickup_id", "dist")


def ball_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rides and passengers within walking distance of each site."""
    totals = balls.ball_weights(
        sites(spark, sf_dir), load_weighted_pickups(spark, sf_dir), SITE_RADIUS
    )
    return totals.selectExpr("id AS site_id", "n_points", "ball_weight")


def approx_ball_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of passengers within walking distance of each pickup."""
    estimates = balls.approx_ball_weights(
        load_weighted_pickups(spark, sf_dir), SITE_RADIUS
    )
    return estimates.selectExpr("id AS pickup_id", "ball_weight")


def heaviest_ball(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the pickup in each city with the most passengers within a fixed radius."""
    points = load_weighted_pickups(spark, sf_dir, "city_id")
    return heaviest.find_max_weight_ball(points, points, 1 / 1024, ["city_id"]).drop(
        "center"
    )


def uncovered_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pickups that are more than three times the walking distance from every site."""
    points = load_weighted_pickups(spark, sf_dir, "city_id")
    centers = as_centers(sites(spark, sf_dir))
    uncovered_df = balls.uncovered(points, centers, 3 * SITE_RADIUS)
    return uncovered_df.selectExpr("id AS pickup_id", "city_id", "weight")


def uncovered_weight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each city's uncovered passengers at eight doubling radii and flag feasible radii."""
    points = load_weighted_pickups(spark, sf_dir, "city_id")
    centers = as_centers(sites(spark, sf_dir))
    radii = [2**step / 512 for step in range(8)]
    totals = balls.uncovered_weight(points, centers, radii, ["city_id"])
    return totals.withColumn("feasible", F.col("uncovered_weight") <= _SPARE_WEIGHT)


def initial_radius(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each city's initial search radius for five centers and ten outliers."""
    return kcenter.initial_radius(
        pickups(spark, sf_dir, "city_id"), k=5, z=10, by=["city_id"]
    )


def isolated_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pickups with fewer than five neighbors within walking distance."""
    isolated = balls.isolated_points(
        pickups(spark, sf_dir), SITE_RADIUS, min_neighbors=5
    )
    return isolated.withColumnRenamed("id", "pickup_id")


def greedy_site_cover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greedily select ten sites, each covering the most passengers not yet covered."""
    selected_sites = greedy_cover(
        sites(spark, sf_dir), load_weighted_pickups(spark, sf_dir), 10, SITE_RADIUS
    )
    return selected_sites.withColumnRenamed("center_id", "site_id")


def density_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return each pickup's density cluster (connected balls of 10+ passengers each)."""
    labeled = density.density_clusters(
        load_weighted_pickups(spark, sf_dir), 1 / 512, min_weight=10
    )
    return publish(
        labeled.withColumnRenamed("id", "pickup_id"), scratch_folder(spark, "areas")
    )
