"""Input loaders that prepare tables for the operators, and parameters shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubward.operators.points import as_centers, valid_points, with_weights
from hubward.sources.folders import scratch_folder
from hubward.sources.tables import load_table
from hubward.sources.text import write_text_files

HOME_COUNTRY = "veldoria"
TOP_H = 10

FEATURE_DIM = 7
POSITION_DIM = 2
# Number of centers, outliers and shards for clustering the instrument readings.
K, Z, SHARDS = 10, 150, 16
# A reading beyond this distance from every live center is not covered.
COVER_RADIUS = 64
# Walking distance around a site, in degrees.
SITE_RADIUS = 1 / 128

# The only line separator in text files exported from a table; any other character is data.
LINE_SEP = "\n"


def load_readings(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    """Load the valid instrument readings, including any ``extra_columns``."""
    df = load_table(spark, sf_dir, "feature_points")
    return valid_points(df, FEATURE_DIM, "point_id").select(
        "id", "point", *extra_columns
    )


def plan_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid centers of all plans."""
    df = load_table(spark, sf_dir, "plan_centers")
    return as_centers(valid_points(df, FEATURE_DIM, "center_id", "center"))


def plan(spark: SparkSession, sf_dir: str, plan_name: str = "live") -> DataFrame:
    return (
        plan_centers(spark, sf_dir)
        .filter(F.col("plan_name") == plan_name)
        .drop("plan_name")
    )


def pickups(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    """Load the pickups with a valid position, regardless of weight."""
    df = load_table(spark, sf_dir, "pickups")
    return valid_points(df, POSITION_DIM, "pickup_id").select(
        "id", "point", *extra_columns
    )


def load_weighted_pickups(
    spark: SparkSession, sf_dir: str, *extra_columns: str
) -> DataFrame:
    return with_weights(pickups(spark, sf_dir, "weight", *extra_columns), "weight")


def sites(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    """Load the candidate sites with a valid position as a point table."""
    df = load_table(spark, sf_dir, "sites")
    return valid_points(df, POSITION_DIM, "site_id").select(
        "id", "point", *extra_columns
    )


def export_text_files(lines: DataFrame, in_order: bool = True) -> str:
    """Write a DataFrame of lines to text files and return the output directory."""
    return write_text_files(
        lines, f"{scratch_folder(lines.sparkSession, 'text')}/files", in_order
    )
