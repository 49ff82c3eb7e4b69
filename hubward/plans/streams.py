"""Queries that replay a table through a streaming job and return the job's stored output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hubward.operators.points import as_centers, valid_points
from hubward.operators.sizing import estimate_partitions
from hubward.operators.two_round import coreset_size
from hubward.plans.inputs import (
    COVER_RADIUS,
    FEATURE_DIM,
    HOME_COUNTRY,
    LINE_SEP,
    POSITION_DIM,
    SHARDS,
    SITE_RADIUS,
    TOP_H,
    K,
    Z,
    plan,
    plan_centers,
    sites,
)
from hubward.sources.folders import scratch_folder
from hubward.sources.tables import load_table
from hubward.streaming import clustering, monitoring, retail
from hubward.streaming.replay import replay_lines, replay_seasons, replay_table
from hubward.streaming.runner import StreamJob

_DELIVERIES = 3
# Rows that arrive more than this many hours after their event time are excluded as late data.
_MAX_HOURS = 72

Replay = tuple[StreamJob, DataFrame]


def _create_job(df: DataFrame) -> StreamJob:
    spark = df.sparkSession
    return StreamJob(spark, scratch_folder(spark, "stream"), estimate_partitions(df))


def _replay_source(
    spark: SparkSession, sf_dir: str, name: str, *columns: str
) -> Replay:
    """Return a new job and an input stream that replays the given columns of a table."""
    job = _create_job(load_table(spark, sf_dir, name))
    return job, replay_table(spark, sf_dir, name, columns, _DELIVERIES)


def _replay_sales(spark: SparkSession, sf_dir: str, *extra: str) -> Replay:
    return _replay_source(
        spark, sf_dir, "retail_rows", "product_id", "customer_id", *extra
    )


def _replay_readings(spark: SparkSession, sf_dir: str, *extra: str) -> Replay:
    job, stream = _replay_source(
        spark, sf_dir, "feature_points", "point_id", "point", *extra
    )
    return job, valid_points(stream, FEATURE_DIM, "point_id")


def stream_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update home-country popularity incrementally as transaction files arrive."""
    df = load_table(spark, sf_dir, "retail_text")
    job = _create_job(df)
    lines = replay_lines(df, _DELIVERIES, LINE_SEP)
    return retail.track_popularity(job, lines, HOME_COUNTRY).wait().read("popularity")


def stream_new_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each product-customer pair on its first occurrence."""
    job, stream = _replay_sales(spark, sf_dir)
    return retail.emit_new_pairs(job, stream).wait().read("pairs")


def stream_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a leaderboard of the top ten products per country."""
    job, stream = _replay_sales(spark, sf_dir, "quantity", "country")
    return retail.track_top_products(job, stream, TOP_H).wait().read("board")


def stream_daily_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute popularity per sale date, excluding rows that arrive over three days late."""
    job, stream = _replay_sales(spark, sf_dir, "invoice_no", "sold_at", "received_at")
    return (
        retail.track_daily_popularity(job, stream, _MAX_HOURS)
        .wait()
        .read("daily_popularity")
    )


def stream_center_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each live center's daily load and spread to detect drift."""
    job, points = _replay_readings(spark, sf_dir, "measured_at", "received_at")
    monitoring.track_center_load(
        job, points, plan(spark, sf_dir), COVER_RADIUS, _MAX_HOURS
    )
    return job.wait().read("daily_load")


def stream_outlier_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one alert for each incoming reading that no live center covers."""
    job, stream = _replay_source(spark, sf_dir, "feature_points", "point_id", "point")
    stream = stream.withColumnRenamed("point_id", "id")
    centers = plan(spark, sf_dir)
    monitoring.emit_outlier_alerts(job, stream, FEATURE_DIM, centers, COVER_RADIUS)
    return job.wait().read("alerts").withColumnRenamed("id", "point_id")


def stream_ball_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the demand within walking distance of each site as pickups arrive."""
    job, stream = _replay_source(
        spark, sf_dir, "pickups", "pickup_id", "point", "weight", "picked_at"
    )
    points = valid_points(stream, POSITION_DIM, "pickup_id")
    centers = as_centers(sites(spark, sf_dir))
    monitoring.track_ball_weights(job, points, centers, SITE_RADIUS, "picked_at")
    column_mapping = {"center_id": "site_id", "last_seen": "last_picked_at"}
    return job.wait().read("ball_weights").withColumnsRenamed(column_mapping)


def stream_objective(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each plan's exact objective as readings arrive."""
    job, points = _replay_readings(spark, sf_dir)
    monitoring.track_objectives(
        job, points, plan_centers(spark, sf_dir), ["plan_name"], Z
    )
    return job.wait().read("objectives")


def _run_by_season(
    spark: SparkSession, sf_dir: str, track: Callable, *extra: str
) -> StreamJob:
    """Run a job whose result depends on input batching, resuming it for each season's readings."""
    df = load_table(spark, sf_dir, "feature_points")
    job = _create_job(df)
    for stream in replay_seasons(df, ["point_id", "point", *extra], _DELIVERIES):
        track(job, valid_points(stream, FEATURE_DIM, "point_id")).wait()
    return job


def stream_coreset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a weighted coreset of the streamed readings, no larger than their batch coreset."""
    track = partial(clustering.track_summary, capacity=SHARDS * coreset_size(K, Z))
    coreset = _run_by_season(spark, sf_dir, track).read("summary")
    return coreset.selectExpr("id AS point_id", "point", "weight")


def stream_kcenter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute outlier-tolerant centers for all readings received so far."""
    return _run_by_season(
        spark, sf_dir, partial(clustering.track_centers, k=K, z=Z)
    ).read("centers")


def stream_kcenter_recent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute outlier-tolerant centers for the last 30 days of readings."""
    track = partial(clustering.track_recent_centers, k=K, z=Z, days=30)
    return _run_by_season(spark, sf_dir, track, "measured_at").read("centers")
