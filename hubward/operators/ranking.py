"""Top-N queries, row numbers and order statistics that avoid sorting a group in a single task."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hubward.functions.expressions import typed_literal
from hubward.operators.sizing import materialize_small
from hubward.operators.skew import lookup_join
from hubward.settings import TOP_ROWS
from hubward.sources.folders import materialize_measured

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
ROW_BITS = 33
_BUCKETS_PER_DOUBLING = 16
_BUCKETS = 4096

SortOrder = Sequence[Column | str]


def _partition_offset_expr(ordered: DataFrame) -> Column:
    """Use per-partition row counts to build the offset that makes ``place`` consecutive from 1."""
    partition_id = F.expr(f"int(shiftright(place, {ROW_BITS}))")
    counts = dict(ordered.groupBy(partition_id).count().collect())
    starts = itertools.accumulate(
        (counts.get(i, 0) for i in range(max(counts))), initial=1
    )
    offsets = [start - (i << ROW_BITS) for i, start in enumerate(starts)]
    return F.get(typed_literal(offsets, "array<bigint>"), partition_id)


def add_row_numbers(
    df: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based row number in ``order`` within each group.

    Scales to groups of any size: rows are sorted across many partitions, and each partition's row
    numbers are offset by the number of preceding rows.
    """
    with_ids = df.orderBy(*by, *order).withColumn(
        "place", F.monotonically_increasing_id()
    )
    ordered, has_gaps = materialize_measured(with_ids, "max(place) >= count(*)")
    offset = _partition_offset_expr(ordered) if has_gaps else 1
    numbered = ordered.withColumn("place", F.col("place") + offset)
    if not by:
        return numbered
    group_offsets, n_groups = materialize_small(
        numbered.groupBy(*by).agg((F.min("place") - 1).alias("_before"))
    )
    return lookup_join(numbered, group_offsets, by, lookup_rows=n_groups).select(
        *df.columns, (F.col("place") - F.col("_before")).alias("place")
    )


def top_rows(
    df: DataFrame, order: SortOrder, count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``count`` rows of each group in ``order``, with a 1-based ``place``.

    For a small ``count``, Spark applies the per-group limit in each task before the shuffle, so a
    skewed group costs no more than any other.
    """
    if count > TOP_ROWS.of(df):
        ranked = add_row_numbers(df, order, by)
    else:
        if not by:
            df = df.orderBy(*order).limit(count)
        window = Window.partitionBy(*by).orderBy(*order)
        ranked = df.withColumn("place", F.row_number().over(window))
    return ranked.filter(F.col("place") <= count).withColumn(
        "place", F.col("place").cast("int")
    )


def get_row_at_rank(df: DataFrame, order: SortOrder, place: int) -> Row | None:
    """Return the row at 1-based rank ``place`` in ``order``, if any, collecting only that row."""
    return (
        top_rows(df, order, place).filter(F.col("place") == place).drop("place").first()
    )


class OrderStatistics:
    """Exact order statistics of a non-negative column, found by iterative histogram refinement.

    Each pass is a map-side aggregation into a few thousand buckets, regardless of row count or
    duplicate values. The input is scanned several times and should be cached.
    """

    def __init__(self, df: DataFrame, column: str):
        self._values = df.select(F.col(column).alias("value"))
        log_bucket = F.floor(F.log2("value") * _BUCKETS_PER_DOUBLING)
        self._overview = self._histograms([F.coalesce(log_bucket, F.lit(-(2**31)))])[0]
        self.count = sum(n_rows for _, _, n_rows in self._overview)

    def largest(self, ranks: Sequence[int]) -> list[float]:
        """Return the value at each 1-based descending rank, or 0 for a rank past the last row."""
        searches = [self._locate(self._overview, rank) for rank in ranks]
        while pending := [i for i, (low, high, _) in enumerate(searches) if low < high]:
            histograms = self._histograms(
                [self._bucket(*searches[i][:2]) for i in pending]
            )
            for i, histogram in zip(pending, histograms, strict=True):
                searches[i] = self._locate(histogram, searches[i][2])
        return [low for low, _, _ in searches]

    @staticmethod
    def _bucket(low: float, high: float) -> Column:
        value = F.col("value")
        return F.when(
            value.between(low, high), F.floor((value - low) / (high - low) * _BUCKETS)
        )

    @staticmethod
    def _locate(histogram: list[tuple], rank: int) -> tuple[float, float, int]:
        """Return the bounds of the bucket containing ``rank`` and the rank within that bucket."""
        for low, high, n_rows in histogram:
            if rank <= n_rows:
                return low, high, rank
            rank -= n_rows
        return 0.0, 0.0, 0

    def _histograms(self, buckets: list[Column]) -> list[list[tuple]]:
        """Compute a histogram per bucket expression, as (min, max, count) in descending order."""
        rows = (
            self._values.select(
                "value", F.posexplode(F.array(*buckets)).alias("slot", "bucket")
            )
            .filter("bucket IS NOT NULL")
            .groupBy("slot", "bucket")
            .agg(F.min("value"), F.max("value"), F.count("*"))
            .collect()
        )
        return [
            sorted((row[2:] for row in rows if row.slot == slot), reverse=True)
            for slot in range(len(buckets))
        ]
