"""Queries on raw text files: validation, ingestion and end-to-end jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubward.jobs import ingest
from hubward.jobs.kcenter import PointInput, run_direct, run_shard_sweep, run_two_round
from hubward.jobs.popularity import run_popularity
from hubward.operators import file_checks
from hubward.operators.kcenter import DEFAULT_GUESS_STATS
from hubward.operators.sizing import union_all
from hubward.plans.inputs import (
    FEATURE_DIM,
    HOME_COUNTRY,
    LINE_SEP,
    POSITION_DIM,
    SHARDS,
    TOP_H,
    K,
    Z,
    export_text_files,
)
from hubward.sources.folders import scratch_folder
from hubward.sources.tables import load_table


def check_transaction_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which transaction files would fail a strict read, at which line and why."""
    return file_checks.check_transaction_files(load_table(spark, sf_dir, "retail_text"))


def check_point_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the dimension of both point datasets and each file's line counts by error type."""
    return union_all(
        file_checks.check_point_files(load_table(spark, sf_dir, source)).select(
            F.lit(source).alias("source"), "*"
        )
        for source in ("feature_text", "location_text")
    )


def _write_transaction_files(spark: SparkSession, sf_dir: str) -> str:
    return export_text_files(load_table(spark, sf_dir, "retail_text"), in_order=False)


def scan_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the transaction files into a typed table."""
    path = _write_transaction_files(spark, sf_dir)
    return ingest.load_transactions(
        spark, path, scratch_folder(spark, "load"), line_sep=LINE_SEP
    )


def scan_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the files of readings into a typed table, assigning ids in line order."""
    path = export_text_files(load_table(spark, sf_dir, "feature_text"))
    points = ingest.load_points(
        spark, path, scratch_folder(spark, "load"), line_sep=LINE_SEP
    )
    return points.select(
        F.col("id").alias("point_id"), "file_name", "line_no", "dim", "point"
    )


def _run_popularity_job(
    spark: SparkSession, sf_dir: str, h: int, country: str
) -> DataFrame:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    input_path = _write_transaction_files(spark, sf_dir)
    output_path = scratch_folder(spark, "popularity")
    return run_popularity(
        spark, num_partitions, h, country, input_path, output_path, line_sep=LINE_SEP
    ).table()


def popularity_top_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the home country's top ten products from the transaction files."""
    return _run_popularity_job(spark, sf_dir, TOP_H, HOME_COUNTRY)


def popularity_listing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute every product's popularity across all countries from the transaction files."""
    return _run_popularity_job(spark, sf_dir, 0, "all")


def _point_input(spark: SparkSession, sf_dir: str, name: str, dim: int) -> PointInput:
    """Export the lines under their original file names, to be read in order of first line id."""
    lines = load_table(spark, sf_dir, name)
    first_line_ids = dict(lines.groupBy("file_name").agg(F.min("line_id")).collect())
    file_order = tuple(sorted(first_line_ids, key=first_line_ids.get))
    return PointInput(
        export_text_files(lines), dim, line_sep=LINE_SEP, file_order=file_order
    )


def kcenter_direct_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find five centers with ten outliers in the location files, with every point a candidate."""
    source = _point_input(spark, sf_dir, "location_text", POSITION_DIM)
    return run_direct(
        spark, source, k=5, z=10, output=scratch_folder(spark, "direct")
    ).table()


def kcenter_two_round_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute centers and their objective from the files of readings, using per-shard coresets."""
    source = _point_input(spark, sf_dir, "feature_text", FEATURE_DIM)
    return run_two_round(
        spark, source, K, Z, SHARDS, scratch_folder(spark, "two-round")
    ).table()


def kcenter_shard_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the coreset size and the objective across 2, 4, 8 and 16 shards."""
    source = _point_input(spark, sf_dir, "feature_text", FEATURE_DIM)
    runs = run_shard_sweep(
        spark, source, K, Z, [2, 4, 8, 16], scratch_folder(spark, "sweep")
    )
    return runs.select(
        "shards",
        "n_points",
        "coreset_size",
        "num_centers",
        *DEFAULT_GUESS_STATS,
        "objective"
    )
