"""Split rows into contiguous, size-balanced shards using a cumulative sum of bytes."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.functions.expressions import typed_literal
from hubward.llm.columns import columns_except
from hubward.sources.folders import materialize


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive index within its shard.

    Rows are sorted by ``order_by``, their cumulative size is divided into ``num_shards`` equal
    intervals, and each row is assigned to the interval containing its midpoint. A shard's size
    therefore differs from the mean by at most the size of the largest row. A row larger than an
    interval may leave adjacent shards empty.

    Rows are range-partitioned, and only per-partition totals are collected to the driver. Each
    partition offsets its cumulative sum by the totals of the preceding partitions. Rows with equal
    sort keys can be split across partitions like any others.

    Null sort keys come first. Ties are broken by size and then by storage order, and duplicate rows
    each get their own slot. A null or negative size is treated as 0. Existing ``shard`` and
    ``slot`` columns are replaced, and empty input gives empty output.
    """
    require_at_least(1, num_shards=num_shards)
    sort_keys = ["position", "size", "serial"]
    rows = materialize(
        df.select(
            F.struct(*columns_except(df, ["shard", "slot"])).alias("row"),
            F.struct(*(key.alias(f"key{i}") for i, key in enumerate(order_by))).alias(
                "position"
            ),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    # Range bounds are resampled for every job, so materialize the partitions before summing them.
    ranges = materialize(
        rows.repartitionByRange(*sort_keys).withColumn("part", F.spark_partition_id())
    )
    byte_offsets, row_offsets = _totals_before(ranges)

    window = (
        Window.partitionBy("part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = _lookup_by_partition(byte_offsets) + F.sum("size").over(window)
    indexed = ranges.select(
        "row",
        (2 * end_offset - F.col("size")).cast("decimal(20, 0)").alias("twice_middle"),
        (_lookup_by_partition(row_offsets) + F.row_number().over(window)).alias(
            "number"
        ),
    )
    shard_id = F.expr(f"twice_middle * {num_shards} DIV {max(2 * byte_offsets[-1], 1)}")
    indexed = indexed.withColumn(
        "shard", F.least(shard_id, F.lit(num_shards - 1)).cast("int")
    )
    shard_starts = indexed.groupBy("shard").agg(F.min("number").alias("first"))
    return indexed.join(F.broadcast(shard_starts), "shard").select(
        "row.*", "shard", (F.col("number") - F.col("first")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, so reading files in name order preserves slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _totals_before(ranges: DataFrame) -> tuple[list[int], list[int]]:
    """Return each partition's starting byte and row offsets; both lists end with the total."""
    partition_stats = ranges.groupBy("part").agg(F.sum("size"), F.count("*")).collect()
    by_partition = {part: (size, n_rows) for part, size, n_rows in partition_stats}
    totals = [
        by_partition.get(part, (0, 0))
        for part in range(max(by_partition, default=0) + 1)
    ]
    sizes, row_counts = zip(*totals, strict=True)
    return [0, *itertools.accumulate(sizes)], [0, *itertools.accumulate(row_counts)]


def _lookup_by_partition(values: list[int]) -> Column:
    return F.get(typed_literal(values, "array<bigint>"), F.col("part"))
