"""Product popularity over time, based on ``sold_at``. Rows with a null ``sold_at`` are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.operators.popularity import (
    PAIR_COLUMNS,
    drop_null_ids,
    popularity,
    top_products,
)
from hubward.operators.sizing import broadcast_if_small, materialize_small
from hubward.operators.skew import lookup_join
from hubward.sources.folders import materialize

_REFERENCE_MONDAY = "DATE '1970-01-05'"
_MONTHLY_KEYS = ["month_start", "product_id"]


def with_period(transactions: DataFrame, unit: str) -> DataFrame:
    """Drop undated rows and add ``<unit>_start``, the first day of the week, month or quarter."""
    period_start = F.trunc(F.to_date("sold_at"), unit)
    return transactions.filter("sold_at IS NOT NULL").withColumn(
        f"{unit}_start", period_start
    )


def monthly_top_products(transactions: DataFrame, h: int) -> DataFrame:
    """Return each month's top ``h`` products with their previous month's rank and popularity."""
    require_at_least(1, h=h)
    counts = materialize(
        popularity(with_period(transactions, "month"), ["month_start"])
    )
    top, num_top_rows = materialize_small(top_products(counts, h, ["month_start"]))
    lookup_keys = top.select(
        F.add_months("month_start", -1).alias("month_start"), "product_id"
    )
    previous_counts = counts.join(
        broadcast_if_small(lookup_keys, num_top_rows), _MONTHLY_KEYS, "left_semi"
    )
    previous_ranks = _with_monthly_ranks(previous_counts, num_top_rows, counts).select(
        F.add_months("month_start", 1).alias("month_start"),
        "product_id",
        F.col("place").alias("previous_place"),
        F.col("popularity").alias("previous_popularity"),
    )
    return top.join(previous_ranks, _MONTHLY_KEYS, "left").select(
        "month_start",
        "place",
        "product_id",
        "popularity",
        "previous_place",
        "previous_popularity",
    )


def _with_monthly_ranks(
    subset: DataFrame, max_subset_rows: int, counts: DataFrame
) -> DataFrame:
    """Add the monthly rank (``place``) to a subset of ``counts`` without sorting all of them.

    The number of more popular products is a cumulative sum over a histogram. The histogram is small
    because a month with ``n`` customer-product pairs has fewer than ``sqrt(2 * n)`` distinct
    counts. Only tied products are compared individually.
    """
    histogram_keys = ["month_start", "popularity"]
    popularity_window = Window.partitionBy("month_start").orderBy(F.desc("popularity"))
    num_more_popular = F.sum("count").over(popularity_window) - F.col("count")
    rank_offsets = (
        counts.groupBy(*histogram_keys)
        .count()
        .select(*histogram_keys, num_more_popular.alias("ahead"))
    )
    tie_candidates = counts.withColumnRenamed("product_id", "rival")
    return (
        lookup_join(tie_candidates, subset, histogram_keys, lookup_rows=max_subset_rows)
        .filter("rival <= product_id")
        .groupBy(*histogram_keys, "product_id")
        .count()
        .join(rank_offsets, histogram_keys)
        .withColumn("place", F.col("ahead") + F.col("count"))
    )


def rolling_popularity(transactions: DataFrame, weeks: int) -> DataFrame:
    """Compute popularity over sliding windows of ``weeks`` weeks, starting every Monday.

    To avoid duplicating rows per window before the shuffle, windows are indexed by their first week
    and each customer-product pair aggregates its windows into bitmasks, 64 windows per ``span``.
    """
    require_at_least(1, weeks=weeks)
    first_bit = f"greatest(last - {weeks - 1} - 64 * span, 0)"
    last_bit = "least(last - 64 * span, 63)"
    window_mask = (
        f"shiftleft(-1L, {first_bit}) & shiftrightunsigned(-1L, 63 - {last_bit})"
    )
    return (
        drop_null_ids(transactions)
        .filter("sold_at IS NOT NULL")
        .selectExpr(
            *PAIR_COLUMNS,
            f"int(floor(datediff(date(sold_at), {_REFERENCE_MONDAY}) / 7)) AS last",
        )
        .selectExpr(
            "*", f"explode(sequence((last - {weeks - 1}) >> 6, last >> 6)) AS span"
        )
        .groupBy(*PAIR_COLUMNS, "span")
        .agg(F.expr(f"bit_or({window_mask}) AS windows"))
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(windows, bit) = 1")
        .withColumn(
            "window_start",
            F.expr(f"date_add({_REFERENCE_MONDAY}, 7 * (64 * span + bit))"),
        )
        .groupBy("window_start", "product_id")
        .agg(F.count("*").alias("popularity"))
    )
