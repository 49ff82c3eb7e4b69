"""Load raw input into typed tables. Invalid records are written to ``output/quarantine``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubward.functions.parsing import parse_transactions
from hubward.operators.file_checks import check_point_files, check_transaction_files
from hubward.operators.points import invalid_points, valid_points, with_shards
from hubward.sources.points import ANY_DIM, open_points
from hubward.sources.stored import StoredTable, publish
from hubward.sources.text import read_lines
from hubward.sources.transactions import COLUMNS, invalid_lines, raise_if_rejected

FILE_VALIDATORS = {"transactions": check_transaction_files, "points": check_point_files}


def validate_files(spark: SparkSession, kind: str, path: str, output: str) -> DataFrame:
    """Validate plain text files and write a per-file report to ``output/checks``.

    ``kind`` is a key of :data:`FILE_VALIDATORS`.
    """
    line_id = F.struct("block_start", F.monotonically_increasing_id())
    lines = read_lines(spark, path).withColumn("line_id", line_id)
    return publish(FILE_VALIDATORS[kind](lines), f"{output}/checks")


def load_transactions(
    spark: SparkSession,
    path: str,
    output: str,
    strict: bool = False,
    line_sep: str | None = None,
) -> DataFrame:
    """Overwrite ``output/transactions`` from transaction text files and return the valid rows.

    Valid and invalid rows are written in a single pass, partitioned by ``status``.
    """
    parsed = parse_transactions(read_lines(spark, path, line_sep))
    if strict:
        raise_if_rejected(invalid_lines(parsed))
    error_cols = "if(reason IS NULL, NULL, line) AS line", "reason"
    records = parsed.selectExpr(
        *COLUMNS, *error_cols, "if(reason IS NULL, 'good', 'bad') AS status"
    )
    published = publish(records, f"{output}/transactions", partition_by=["status"])
    StoredTable(spark, f"{output}/quarantine").replace(
        invalid_lines(published.filter("status = 'bad'"))
    )
    return published.filter("status = 'good'").select(*COLUMNS)


def load_points(
    spark: SparkSession,
    path: str,
    output: str,
    strict: bool = False,
    line_sep: str | None = None,
) -> DataFrame:
    """Overwrite ``output/points`` with the valid points, of any dimension, from text files."""
    with open_points(spark, path, ANY_DIM, strict, line_sep) as files:
        StoredTable(spark, f"{output}/quarantine").replace(files.rejected)
        return publish(files.points, f"{output}/points")


def write_point_shards(
    df: DataFrame, dim: int, num_shards: int, output: str
) -> DataFrame:
    """Write the valid ``id`` and ``point`` rows to ``output/shards``, partitioned by shard.

    Returns each written shard's ``n_points``, ``first_id`` and ``last_id``.
    """
    StoredTable(df.sparkSession, f"{output}/quarantine").replace(
        invalid_points(df, dim)
    )
    sharded = with_shards(valid_points(df, dim), num_shards)
    return (
        publish(sharded, f"{output}/shards", partition_by=["shard"])
        .groupBy("shard")
        .agg(
            F.count("*").alias("n_points"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
