"""Queries that select representative points and cluster centers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubward.jobs.clustering import (
    NoveltyModel,
    write_centers,
    load_or_build_coreset,
    write_cluster_assignments,
)
from hubward.jobs.incremental import IncrementalCoresetTable
from hubward.jobs.ingest import write_point_shards
from hubward.operators import net, scoring, traversal, two_round
from hubward.operators.assign import prepare_centers
from hubward.operators.balls import uncovered
from hubward.operators.kcenter import kcenter
from hubward.operators.points import valid_points, with_weights
from hubward.operators.summaries import kcenter_from_sample
from hubward.plans.inputs import (
    COVER_RADIUS,
    FEATURE_DIM,
    POSITION_DIM,
    SHARDS,
    K,
    Z,
    pickups,
    plan,
    load_readings,
    load_weighted_pickups,
)
from hubward.sources.folders import materialize, scratch_folder
from hubward.sources.tables import load_table

_EMBEDDING_DIM = 64
_LAST_TRAINING_BATCH = 9


def shard_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the valid readings by shard and return each shard's row count and id range."""
    readings = load_table(spark, sf_dir, "feature_points").withColumnRenamed(
        "point_id", "id"
    )
    return write_point_shards(
        readings, FEATURE_DIM, SHARDS, scratch_folder(spark, "shards")
    )


def farthest_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 16 pickups per city by farthest-first traversal."""
    selected = traversal.farthest_first(
        pickups(spark, sf_dir, "city_id"), 16, ["city_id"]
    )
    return selected.selectExpr("city_id", "pos", "id AS pickup_id", "gap")


def farthest_first_global(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one traversal over all readings. Half its last gap is a lower bound on any objective."""
    selected = traversal.farthest_first(
        load_readings(spark, sf_dir), two_round.coreset_size(K, Z)
    )
    return selected.selectExpr("pos", "id AS point_id", "gap")


def farthest_first_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 16 weighted representative embeddings per label."""
    embeddings = load_table(spark, sf_dir, "embeddings")
    vectors = valid_points(embeddings, _EMBEDDING_DIM, "vec_id", "embedding")
    selected = traversal.farthest_first(
        vectors.select("label", "id", "point"), 16, ["label"]
    )
    return selected.selectExpr("label", "pos", "id AS vec_id", "weight")


def weighted_coreset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build, persist and return the weighted coreset of each shard of the readings."""
    coreset_df = load_or_build_coreset(
        load_readings(spark, sf_dir), K, Z, SHARDS, scratch_folder(spark, "coreset")
    )
    return coreset_df.withColumnRenamed("id", "point_id")


def coreset_error_by_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the distance from the readings to their coreset for increasing per-shard sizes."""
    return traversal.coreset_errors(
        load_readings(spark, sf_dir), [10, 20, 40, 80, 161], SHARDS
    )


def coreset_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the monthly batches into the coreset table one at a time and return the result."""
    size = two_round.coreset_size(K, Z)
    coreset_table = IncrementalCoresetTable(
        spark, scratch_folder(spark, "coreset"), size, SHARDS
    )
    coreset_df = coreset_table.merge_all(load_readings(spark, sf_dir, "batch_no"))
    return coreset_df.selectExpr("shard", "pos", "id AS point_id", "weight")


def radius_cover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select weighted representatives more than 25 apart that cover every reading within 25."""
    return net.radius_cover(load_readings(spark, sf_dir), radius=25)


def kcenter_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select nine depots among the delivery addresses, excluding at most 200 parcels a year."""
    points = valid_points(
        load_table(spark, sf_dir, "demand_points"), POSITION_DIM, "point_id"
    )
    return kcenter(with_weights(points, "weight"), k=9, z=200).drop("center")


def kcenter_by_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find up to three pickup centers per ``driver_id``, allowing two passengers as outliers."""
    points = load_weighted_pickups(spark, sf_dir, "driver_id")
    return kcenter(points, k=3, z=2, by=["driver_id"]).drop("center")


def outliers_by_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the two pickups per ``driver_id`` that are farthest from its three centers."""
    points = pickups(spark, sf_dir, "driver_id")
    by = ["driver_id"]
    k = 3
    z = 2
    farthest = scoring.farthest_in_groups(
        points, kcenter(points, k, z, by=by), by, k, z
    )
    outliers = farthest.filter((F.col("place") <= z) & F.col("objective").isNotNull())
    return outliers.selectExpr(
        "driver_id", "place", "id AS pickup_id", "dist", "objective"
    )


def kcenter_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the readings using a persisted coreset, then write and return the centers."""
    return write_centers(
        load_readings(spark, sf_dir), K, Z, SHARDS, scratch_folder(spark, "centers")
    )


def kcenter_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize clustering the readings in one row: size, parameters, guesses and objective."""
    return two_round.summary(load_readings(spark, sf_dir), K, Z, SHARDS)


def cluster_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return each reading's cluster assignment, distance and outlier flag."""
    labels = write_cluster_assignments(
        load_readings(spark, sf_dir), K, Z, SHARDS, scratch_folder(spark, "labels")
    )
    return labels.selectExpr(
        "id AS point_id", "center_pos", "center_id", "dist", "is_outlier"
    )


def kcenter_parameter_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Solve 12 combinations of k, z and alpha on one coreset and score them on all readings."""
    runs = two_round.parameter_sweep(
        load_readings(spark, sf_dir), [2, 5, 10], [50, 150], [0, 2], SHARDS
    )
    return runs.withColumn("alpha", F.col("alpha").cast("int"))


def kcenter_two_round_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find up to five pickup centers per city, allowing ten outliers, with the city's objective."""
    points = pickups(spark, sf_dir, "city_id")
    by = ["city_id"]
    k = 5
    z = 10
    centers = two_round.kcenter_two_round(points, k, z, SHARDS, by=by)
    scored = two_round.with_group_objectives(points, centers, by, k, z)
    return scored.select(
        "city_id", "center_pos", "center_id", "final_guess", "objective"
    )


def kcenter_three_round(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find centers by building coresets on 256 shards, reducing them on four, and then solving."""
    centers = two_round.kcenter_multi_round(
        load_readings(spark, sf_dir), K, Z, [256, 4]
    )
    return centers.select("center_pos", "center_id", "final_guess")


def cluster_uncovered_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find up to three new centers for the readings that the current plan does not cover."""
    uncovered_df = materialize(
        uncovered(load_readings(spark, sf_dir), plan(spark, sf_dir), COVER_RADIUS)
    )
    cluster_sizes = scoring.center_weights(
        uncovered_df, two_round.kcenter_two_round(uncovered_df, 3, Z, SHARDS)
    )
    return cluster_sizes.selectExpr("center_pos", "center_id", "weight AS n_points")


def kcenter_best_of_random_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the objective across five random shard assignments and flag the best one."""
    return two_round.random_split_trials(
        load_readings(spark, sf_dir), K, Z, SHARDS, trials=5
    )


def kcenter_fit_and_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a novelty model on the first nine batches, then score the later readings."""
    points = load_readings(spark, sf_dir, "batch_no")
    path = scratch_folder(spark, "model")
    is_training = F.col("batch_no") <= _LAST_TRAINING_BATCH
    NoveltyModel.fit(points.filter(is_training), K, Z, SHARDS).save(path)
    scored = NoveltyModel.load(spark, path).score(points.filter(~is_training))
    return scored.selectExpr(
        "id AS point_id", "center_id", "dist", "threshold", "is_novel"
    )


def approx_kcenter_sampled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit as many centers as the current plan has on a sample, and score them with 2% outliers.

    The sample uses a lower outlier fraction than the full table to allow for sampling error.
    """
    points = load_readings(spark, sf_dir)
    k = plan(spark, sf_dir).count()
    sample_centers = (
        kcenter_from_sample(points, k, outlier_share=0.015)
        if k
        else plan(spark, sf_dir)
    )
    centers = prepare_centers(sample_centers)
    score = scoring.objective_by_outlier_fraction(
        points, centers, per_mille=[20]
    ).first()
    return scoring.center_weights(points, centers).select(
        "center_id",
        F.col("weight").alias("n_points"),
        F.lit(score and score.objective).cast("double").alias("objective"),
    )
