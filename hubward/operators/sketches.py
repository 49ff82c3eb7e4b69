"""Estimate popularity with HyperLogLog sketches, in one shuffle and without materializing pairs.

A sketch stays sparse at low cardinality and never exceeds about 8 KB, so estimates are nearly
exact for long-tail products and within about one percent for best sellers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubward.operators.popularity import PAIR_COLUMNS, drop_null_ids
from hubward.operators.trends import with_period

_LOG2_BUCKETS = 14


def _hll_sketch(*columns: str) -> Column:
    # Hash first so that the sketch supports multiple columns, any data type, and empty strings.
    return F.hll_sketch_agg(F.xxhash64(*columns), _LOG2_BUCKETS)


def _approx_distinct(*columns: str) -> Column:
    return F.hll_sketch_estimate(_hll_sketch(*columns))


def approx_popularity(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each product's exact ``n_rows`` and estimated distinct customers (``popularity``)."""
    by_product = drop_null_ids(transactions).groupBy(*by, "product_id")
    return by_product.agg(
        F.count("*").alias("n_rows"),
        _approx_distinct("customer_id").alias("popularity"),
    )


def approx_sizes(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact ``n_rows`` and estimated ``n_pairs``, ``n_products``, ``n_customers`` per group."""
    return (
        drop_null_ids(transactions)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            _approx_distinct(*PAIR_COLUMNS).alias("n_pairs"),
            _approx_distinct("product_id").alias("n_products"),
            _approx_distinct("customer_id").alias("n_customers"),
        )
    )


def monthly_sketches(transactions: DataFrame) -> DataFrame:
    """Build one ``customers`` sketch per ``month_start`` and product."""
    by_month = drop_null_ids(with_period(transactions, "month")).groupBy(
        "month_start", "product_id"
    )
    return by_month.agg(_hll_sketch("customer_id").alias("customers"))


def quarterly_popularity(sketches: DataFrame) -> DataFrame:
    """Merge :func:`monthly_sketches` by quarter, deduplicating customers across months."""
    quarter = F.trunc("month_start", "quarter").alias("quarter_start")
    return sketches.groupBy(quarter, "product_id").agg(
        F.count("*").cast("int").alias("n_months"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("popularity"),
    )
