"""Data quality reports for validating raw text files before a run.

Input DataFrames have the columns ``line_id``, ``file_name`` and ``line``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubward.functions.parsing import (
    POINT_ERROR_REASONS,
    TRANSACTION_ERROR_REASONS,
    parse_points,
    parse_transactions,
)
from hubward.operators.sizing import materialize_small
from hubward.operators.skew import lookup_join


def check_transaction_files(lines: DataFrame) -> DataFrame:
    """Report each file's error counts, first invalid line and whether it is ``readable``.

    The first invalid line is located by counting the lines before it, which avoids a sort.
    """
    error_counts = [
        F.count_if(F.col("reason") == name).alias(f"n_{name}")
        for name in TRANSACTION_ERROR_REASONS
    ]
    first_bad_id = F.min(F.when(F.col("reason").isNotNull(), F.col("line_id"))).alias(
        "first_bad_id"
    )
    file_stats, n_files = materialize_small(
        parse_transactions(lines)
        .groupBy("file_name")
        .agg(F.count("*").alias("n_lines"), *error_counts, first_bad_id)
    )
    invalid_files = file_stats.filter("first_bad_id IS NOT NULL").select(
        "file_name", "first_bad_id"
    )
    first_bad_lines = (
        lookup_join(
            lines.select("file_name", "line_id"),
            invalid_files,
            ["file_name"],
            "inner",
            n_files,
        )
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("line_id") < F.col("first_bad_id")).alias("first_bad_line")
        )
    )
    return (
        file_stats.join(first_bad_lines, "file_name", "left")
        .withColumn("readable", F.col("first_bad_id").isNull())
        .drop("first_bad_id")
    )


def check_point_files(lines: DataFrame) -> DataFrame:
    """Report each file's error counts. ``dim`` is the most common dimension across all files."""
    line_counts, _ = materialize_small(
        parse_points(lines).groupBy("file_name", "reason", "dim").count()
    )
    dim_counts = (
        line_counts.filter("reason IS NULL")
        .groupBy("dim")
        .agg(F.sum("count").alias("count"))
    )
    most_common = dim_counts.orderBy(F.desc("count"), "dim").first()
    dim = F.lit(most_common and most_common.dim).cast("int")

    def count_lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return line_counts.groupBy("file_name").agg(
        dim.alias("dim"),
        F.sum("count").alias("n_lines"),
        *(
            count_lines(F.col("reason") == name).alias(f"n_{name}")
            for name in POINT_ERROR_REASONS
        ),
        count_lines(F.col("dim") != dim).alias("n_wrong_dim"),
        count_lines(F.col("dim") == dim).alias("n_good"),
    )
