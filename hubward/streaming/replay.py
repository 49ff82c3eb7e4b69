"""Replay historical data through a streaming job in several micro-batches, as in a backfill."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubward.sources.folders import Folder, scratch_folder
from hubward.sources.tables import load_table, table_path
from hubward.sources.text import stream_lines, write_text_files


def _files_per_trigger(df: DataFrame, deliveries: int) -> int:
    return max(1, math.ceil(len(df.inputFiles()) / deliveries))


def _copy_by_season(df: DataFrame, columns: Sequence[str], n_seasons: int) -> str:
    """Write a copy partitioned by season (a range of ``received_at`` months), without a shuffle."""
    path = f"{scratch_folder(df.sparkSession, 'seasons')}/files"
    season_col = F.expr(f"(month(received_at) - 1) * {n_seasons} DIV 12 AS season")
    df.select(*columns, season_col).write.partitionBy("season").parquet(path)
    return path


def replay_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str], deliveries: int
) -> DataFrame:
    """Stream ``columns`` of a table, a subset of its files per micro-batch, in no guaranteed order.

    A table with too few files is first copied and partitioned by season. Use this for jobs whose
    result does not depend on batch boundaries; otherwise use :func:`replay_seasons`.
    """
    df = load_table(spark, folder, name)
    path = table_path(folder, name)
    if len(df.inputFiles()) < deliveries:
        path = _copy_by_season(df, columns, deliveries)
        df = spark.read.schema(
            df.select(*columns).schema.add("season", "long")
        ).parquet(path)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", _files_per_trigger(df, deliveries))
        .parquet(path)
        .select(*columns)
    )


def replay_seasons(
    df: DataFrame, columns: Sequence[str], n_seasons: int
) -> Iterator[DataFrame]:
    """Move each ``received_at`` season into a landing directory in turn and yield its stream.

    A job run to completion on each yielded stream gets the same micro-batches in the same order,
    regardless of the table's file layout.
    """
    spark = df.sparkSession
    staging_dir = Folder(spark, _copy_by_season(df, columns, n_seasons))
    landing_path = scratch_folder(spark, "inbox")
    reader = spark.readStream.schema(df.select(*columns).schema)
    for partition in (f"season={season}" for season in range(n_seasons)):
        if partition in staging_dir.names():
            staging_dir.move(partition, f"{landing_path}/{partition}")
        yield reader.option("recursiveFileLookup", True).parquet(landing_path)


def replay_lines(lines_df: DataFrame, deliveries: int, line_sep: str) -> DataFrame:
    """Write a DataFrame of lines to text files, without a shuffle, and stream them back."""
    spark = lines_df.sparkSession
    path = f"{scratch_folder(spark, 'inbox')}/files"
    write_text_files(
        lines_df, path, in_order=False, max_lines=lines_df.count() // deliveries + 1
    )
    max_files_per_trigger = _files_per_trigger(spark.read.text(path), deliveries)
    return stream_lines(spark, path, max_files_per_trigger, line_sep)
