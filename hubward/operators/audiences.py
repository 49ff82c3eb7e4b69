"""Customer overlap between products, product reach, and customer segmentation."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.functions.expressions import typed_literal
from hubward.operators.points import as_point_column
from hubward.operators.popularity import (
    filter_sales,
    drop_null_ids,
    popularity,
    popularity_from_pairs,
    distinct_product_customers,
    top_products,
)
from hubward.operators.scoring import label_points
from hubward.operators.sizing import cached, local_table
from hubward.operators.skew import lookup_join
from hubward.operators.two_round import kcenter_two_round
from hubward.sources.folders import materialize

# Number of top products tracked between greedy selections to avoid a full recount.
_SHORTLIST = 128


def _count_baskets(pairs: DataFrame, products: list) -> DataFrame:
    """Count ``customers`` per ``basket``, a sorted array of 0-based indices into ``products``."""
    product_array = typed_literal(
        products, f"array<{pairs.schema['product_id'].dataType.simpleString()}>"
    )
    product_index = F.array_position(product_array, F.col("product_id")).cast("int") - 1
    return (
        pairs.filter(F.col("product_id").isin(products))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set(product_index)).alias("basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("customers"))
    )


def top_product_overlap(transactions: DataFrame, h: int) -> DataFrame:
    """Return ``shared_customers`` and Jaccard ``overlap`` for each pair of the top ``h`` products.

    Customers with identical baskets are aggregated before the baskets are exploded into pairs.
    """
    require_at_least(1, h=h)
    top_rows = sorted(top_products(popularity(transactions), h).drop("place").collect())
    product_ids = [row.product_id for row in top_rows]
    product_type = transactions.schema["product_id"].dataType.simpleString()
    product_array = F.lit(product_ids).cast(f"array<{product_type}>")
    customer_counts = F.lit([row.popularity for row in top_rows]).cast("array<bigint>")

    baskets = _count_baskets(drop_null_ids(transactions), product_ids)
    # A placeholder basket with all products and zero customers ensures every pair gets a row.
    full_basket = local_table(
        baskets.sparkSession, [(list(range(len(top_rows))), 0)], baskets.schema
    )
    union_size = (
        F.get(customer_counts, "a")
        + F.get(customer_counts, "b")
        - F.col("shared_customers")
    )
    return (
        baskets.union(full_basket)
        .withColumn("a", F.explode("basket"))
        .withColumn("b", F.explode("basket"))
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.sum("customers").alias("shared_customers"))
        .select(
            F.get(product_array, "a").alias("product_a"),
            F.get(product_array, "b").alias("product_b"),
            "shared_customers",
            (F.col("shared_customers") / union_size).alias("overlap"),
        )
    )


def _select_greedy_batch(uncovered_pairs: DataFrame, max_products: int) -> dict:
    """Return the next greedy selections, at least one if any remain, with their marginal gains.

    A product's gain is the number of new customers it adds, and never increases. Selection can
    therefore use the shortlist's baskets alone while the best gain exceeds the initial gain of
    the best product outside the shortlist.
    """
    top_rows = sorted(
        top_products(popularity_from_pairs(uncovered_pairs), _SHORTLIST + 1).collect()
    )
    gain_threshold = top_rows.pop().popularity if len(top_rows) > _SHORTLIST else 0
    shortlist = sorted(row.product_id for row in top_rows)
    gains = {row.product_id: row.popularity for row in top_rows[:1]}
    with cached(_count_baskets(uncovered_pairs, shortlist)) as baskets:
        while 0 < len(gains) < max_products:
            selected_indices = typed_literal(
                [shortlist.index(product) for product in gains], "array<int>"
            )
            uncovered_baskets = baskets.filter(
                ~F.arrays_overlap("basket", selected_indices)
            )
            by_product = uncovered_baskets.withColumn(
                "place", F.explode("basket")
            ).groupBy("place")
            remaining_gains = dict(by_product.sum("customers").collect())
            best_index = min(
                remaining_gains, key=lambda i: (-remaining_gains[i], i), default=None
            )
            if remaining_gains.get(best_index, 0) <= gain_threshold:
                break
            gains[shortlist[best_index]] = remaining_gains[best_index]
    return gains


def greedy_product_reach(transactions: DataFrame, k: int) -> DataFrame:
    """Greedily select up to ``k`` products, each adding the most customers not yet reached.

    Returns ``place``, ``product_id``, ``popularity``, ``new_customers`` and the running total
    ``reached``. The product-customer pairs are materialized once and recounted only when a
    shortlist is exhausted.
    """
    require_at_least(1, k=k)
    pairs = uncovered_pairs = materialize(distinct_product_customers(transactions))
    gains = {}
    while len(gains) < k and (
        batch_gains := _select_greedy_batch(uncovered_pairs, k - len(gains))
    ):
        gains |= batch_gains
        reached_customers = (
            pairs.filter(F.col("product_id").isin(list(gains)))
            .select("customer_id")
            .distinct()
        )
        uncovered_pairs = lookup_join(
            pairs, reached_customers, ["customer_id"], "left_anti", sum(gains.values())
        )

    product_type = pairs.schema["product_id"].dataType.simpleString()
    selected_df = local_table(
        pairs.sparkSession,
        zip(
            itertools.count(1),
            gains,
            gains.values(),
            itertools.accumulate(gains.values()),
        ),
        f"place INT, product_id {product_type}, new_customers BIGINT, reached BIGINT",
    )
    popularity_df = popularity_from_pairs(
        pairs.filter(F.col("product_id").isin(list(gains)))
    )
    return popularity_df.join(F.broadcast(selected_df), "product_id").select(
        "place", "product_id", "popularity", "new_customers", "reached"
    )


def customer_behavior(transactions: DataFrame) -> DataFrame:
    """Return each customer's distinct product count, distinct purchase day count and recency.

    Recency (``days_since``) is measured from the latest purchase date in the data.
    """
    purchases = drop_null_ids(
        filter_sales(transactions, "all", all_keeps_returns=False)
    )
    customers = materialize(
        purchases.filter("sold_at IS NOT NULL")
        .withColumn("day", F.to_date("sold_at"))
        .groupBy("customer_id")
        .agg(
            F.count_distinct("product_id").alias("n_products"),
            F.count_distinct("day").cast("int").alias("n_days"),
            F.max("day").alias("last_day"),
        )
    )
    (latest_day,) = customers.agg(F.max(F.unix_date("last_day"))).first()
    days_since = F.lit(latest_day).cast("int") - F.unix_date("last_day")
    return customers.withColumn("days_since", days_since).drop("last_day")


def customer_segments(
    transactions: DataFrame, k: int, z: int, num_shards: int
) -> DataFrame:
    """Add a k-center ``segment`` to :func:`customer_behavior`, allowing for ``z`` outliers."""
    features = ["n_products", "n_days", "days_since"]
    customers = customer_behavior(transactions)
    point = as_point_column(F.array(*features).cast("array<double>"), len(features))
    points = customers.select("*", F.col("customer_id").cast("long").alias("id"), point)
    return label_points(points, kcenter_two_round(points, k, z, num_shards), z).select(
        *customers.columns, F.col("center_pos").alias("segment"), "dist", "is_outlier"
    )
