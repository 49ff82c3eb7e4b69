"""Size checks that guard every collect, broadcast and single-task step."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubward.settings import CHUNK_VALUES, COLLECT_VALUES, TASK_VALUES
from hubward.sources.folders import materialize_by_column, materialize_and_count

GROUP = "_group"
# Tables up to this many rows are collected by the same job that checks their size.
_PROBE_ROWS = 5_000
_MIN_PARTITION_BYTES = 4 << 20
# Above this many large groups, shuffle once so that tasks don't hold tiny fragments of each group.
_INTERLEAVED_GROUPS = 4


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, with an exact size known to the optimizer."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = [list(column) for column in zip(*rows, strict=True)] or [[]] * len(schema)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )


def _probe_rows(table: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect all rows, or return None above ``max_rows``. Unlike ``take``, scan all partitions at once."""
    rows = table.limit(max_rows + 1).toArrow()
    return rows if len(rows) <= max_rows else None


def collect_if_small(table: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect all rows, or return None if there are more than ``max_rows``."""
    if (rows := _probe_rows(table, min(max_rows, _PROBE_ROWS))) is not None:
        return rows
    return (
        table.toArrow()
        if _PROBE_ROWS < max_rows and table.count() <= max_rows
        else None
    )


def is_small(table: DataFrame, row_count: int) -> bool:
    width = sum(field.metadata.get("dim", 1) for field in table.schema)
    return row_count <= COLLECT_VALUES.rows(table, width)


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the table's known row count is small enough."""
    return F.broadcast(table) if is_small(table, row_count) else table


def rows_per_chunk(table: DataFrame, width: int) -> int:
    """Return the kernel chunk size for rows of ``width`` values, leaving room for working copies."""
    return min(CHUNK_VALUES.rows(table, width), TASK_VALUES.rows(table, 4 * width))


def estimate_partitions(table: DataFrame) -> int:
    """Choose a partition count for shuffles Spark does not coalesce, such as Python or stateful ones.

    Uses ``spark.sql.shuffle.partitions`` unless the estimated size would leave most of them empty.
    """
    spark = table.sparkSession
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if max_partitions <= (cores := spark.sparkContext.defaultParallelism):
        return max_partitions
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return min(max_partitions, max(cores, int(str(size_bytes)) // _MIN_PARTITION_BYTES))


def materialize_small(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a table that is expected to be small, and return it with its row count."""
    if (rows := _probe_rows(table, _PROBE_ROWS)) is not None:
        return table.sparkSession.createDataFrame(rows, table.schema), len(rows)
    return materialize_and_count(table)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a table within a ``with`` block. A table that is already cached stays cached."""
    if table.storageLevel != StorageLevel.NONE:
        yield table
        return
    try:
        yield table.persist()
    finally:
        table.unpersist()


def union_all(tables: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union tables by column name. With ``fill``, missing columns are filled with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=fill), tables)


def drop_null_keys(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any grouping key, since they belong to no group."""
    return (
        table.where(" AND ".join(f"`{key}` IS NOT NULL" for key in by)) if by else table
    )


def route_by_size(
    table: DataFrame,
    by: Sequence[str],
    in_tasks: Callable[[DataFrame], DataFrame],
    across_tasks: Callable[[DataFrame], DataFrame],
    max_rows: int,
    batch_size: int,
    known_rows: int | None = None,
) -> DataFrame:
    """Route each group to a single-task or distributed implementation based on its row count.

    ``in_tasks`` receives the groups with at most ``max_rows`` rows. ``across_tasks`` receives the
    rest in batches of ``batch_size`` groups, numbered from 0 in the ``_group`` column.
    Counting is skipped if the upper bound ``known_rows`` is within ``max_rows``. Without ``by`` or
    such a bound, the table is always treated as large.
    """
    by = list(by)
    table = drop_null_keys(table, by)
    if known_rows is not None and known_rows <= max_rows:
        return in_tasks(table)
    if not by:
        return across_tasks(table.withColumn(GROUP, F.lit(0))).drop(GROUP)
    group_sizes = table.groupBy(*by).agg(F.count("*").alias("_rows"))
    observation = Observation()
    group_sizes = group_sizes.observe(observation, F.expr("count(*) AS n"))
    large_keys, n_large = materialize_and_count(
        group_sizes.where(F.col("_rows") > max_rows).select(*by)
    )
    if not n_large:
        return in_tasks(table)
    results = []
    if n_large < observation.get["n"]:
        results.append(
            in_tasks(
                table.join(broadcast_if_small(large_keys, n_large), by, "left_anti")
            )
        )
    for batch_rows, batch_keys in _iter_group_batches(
        table, large_keys, n_large, batch_size
    ):
        results.append(
            across_tasks(batch_rows).join(F.broadcast(batch_keys), GROUP).drop(GROUP)
        )
    return union_all(results)


def _iter_group_batches(
    table: DataFrame, large_keys: DataFrame, count: int, batch_size: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the numbered rows and keys of each batch of large groups, scanning the table once.

    Each large group fills a task, so there are few enough to number in a single partition.
    """
    by = large_keys.columns
    group_index = (
        F.row_number().over(Window.partitionBy(F.spark_partition_id()).orderBy(*by)) - 1
    )
    index_columns = {
        "_batch": F.floor(group_index / batch_size),
        GROUP: (group_index % batch_size).cast("int"),
    }
    keys, _ = materialize_small(large_keys.coalesce(1).withColumns(index_columns))
    rows = table.join(broadcast_if_small(keys, count), by).drop(*by)
    if count > batch_size:
        rows = materialize_by_column(rows, "_batch")
    for batch in range(math.ceil(count / batch_size)):
        batch_rows, batch_keys = (
            df.where(F.col("_batch") == batch).drop("_batch") for df in (rows, keys)
        )
        if min(count, batch_size) > _INTERLEAVED_GROUPS:
            batch_rows = batch_rows.hint("rebalance", GROUP).sortWithinPartitions(GROUP)
        yield batch_rows, batch_keys
