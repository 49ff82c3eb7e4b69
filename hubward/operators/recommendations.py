"""Item-based product recommendations from co-purchase counts."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.operators.popularity import popularity_from_pairs, top_products
from hubward.operators.ranking import add_row_numbers, get_row_at_rank, top_rows
from hubward.operators.sizing import (
    broadcast_if_small,
    is_small,
    materialize_small,
    union_all,
)
from hubward.operators.skew import lookup_join
from hubward.settings import COLLECT_VALUES, HOT_KEY_ROWS, TOP_ROWS
from hubward.sources.folders import (
    materialize,
    materialize_and_count,
    materialize_measured,
    materialize_partitioned,
)

# Minimum support: product pairs with fewer shared customers are treated as noise.
MIN_SHARED = 2
# Large baskets are split into parts of about this many products, which are paired in separate tasks.
_PART_PRODUCTS = 512
# Target number of pairs per task, so that the aggregation fits in memory.
_TASK_PAIRS = 4_000_000
# Key of a pair of basket parts. A small basket has a single part, which is paired with itself.
_MEETING = ["customer_id", "low", "high"]


@dataclass(frozen=True)
class _ItemEncoding:
    """SQL expressions to encode and decode an item, a product packed into a single integer.

    An item holds the product's popularity, its row number in id order (``place``) and a flag for
    whether it is in the largest basket (``mark``).
    """

    products: int

    def item(self) -> str:
        return f"(popularity * {self.products + 1} + place) * 2 + int(is_marked)"

    def popularity(self, item: str) -> str:
        return f"({item} DIV {2 * (self.products + 1)})"

    def place(self, item: str) -> str:
        return f"({item} DIV 2 % {self.products + 1})"

    def mark(self, item: str) -> str:
        return f"({item} % 2)"


def companions(pairs: DataFrame, per_product: int) -> DataFrame:
    """Find the most similar products for each ``product_id`` in distinct product-customer pairs.

    Returns each ``companion`` and the number of ``shared`` customers, which is at least two.
    Products are ranked by the Jaccard similarity of their customers, with ties broken by lowest id.

    Any two products with enough shared customers also co-occur outside the largest basket. That
    basket, often a house account that has bought nearly everything, is therefore excluded from pair
    generation. Its products are flagged instead, so the counts can be corrected afterward.
    """
    require_at_least(1, per_product=per_product)
    basket_sizes = materialize(pairs.groupBy("customer_id").count())
    largest = get_row_at_rank(basket_sizes, [F.desc("count"), "customer_id"], 1)
    in_largest = (
        F.col("customer_id") == largest.customer_id if largest else F.lit(False)
    )
    products = pairs.groupBy("product_id").agg(
        F.count("*").alias("popularity"), F.bool_or(in_largest).alias("is_marked")
    )
    products = add_row_numbers(
        products.filter(F.col("popularity") >= MIN_SHARED), ["product_id"]
    )
    encoding = _ItemEncoding(n_products := products.count())
    products = products.selectExpr("product_id", f"{encoding.item()} AS item")
    pairs = pairs.filter(~in_largest)
    basket_sizes = basket_sizes.filter(~in_largest)
    items = lookup_join(
        _with_basket_parts(pairs, basket_sizes),
        products,
        ["product_id"],
        lookup_rows=n_products,
    )
    items = items.select("customer_id", "last_part", "item")
    counts = _shared_counts(items, basket_sizes, products, encoding)
    jaccard_sql = f"shared / ({encoding.popularity('a')} + {encoding.popularity('b')} - shared) AS overlap"
    scored = counts.selectExpr(
        "stack(2, a, b, b, a) AS (item, partner)", "shared", jaccard_sql
    )
    order = [F.desc("overlap"), F.expr(encoding.place("partner"))]
    top = materialize(
        top_rows(scored, order, per_product, ["item"]).drop("overlap", "place")
    )
    decoded = lookup_join(
        top, products.toDF("companion", "partner"), ["partner"], lookup_rows=n_products
    )
    decoded = decoded.join(broadcast_if_small(products, n_products), "item")
    return decoded.select("product_id", "companion", "shared")


def recommend_products(
    pairs: DataFrame, per_customer: int, per_product: int
) -> DataFrame:
    """Recommend the top :func:`companions` of each customer's purchases that they have not bought.

    A candidate's ``score`` is the sum of its shared customer counts over the purchased products
    that list it as a companion. Returns ``customer_id``, ``place``, ``product_id`` and ``score``.

    Purchases are shuffled by customer once. Baskets, scores and ranks reuse that partitioning.
    """
    require_at_least(1, per_customer=per_customer)
    pairs, n_pairs = materialize_and_count(pairs)
    expected_candidates = n_pairs * (min(per_product, TOP_ROWS.of(pairs)) + 1)
    # Each candidate uses task memory twice: once for aggregation and once for ranking.
    num_tasks = _num_tasks_for(pairs, 2 * expected_candidates)
    # Sorting by product improves shuffle compression.
    sorted_pairs = pairs.sortWithinPartitions("product_id", "customer_id")
    pairs = materialize_partitioned(sorted_pairs, num_tasks, "customer_id")
    scores = (
        _generate_candidates(pairs, num_tasks, companions(pairs, per_product))
        .groupBy("customer_id", F.col("companion").alias("product_id"))
        .agg(F.sum("shared").alias("score"), F.expr("bool_or(shared = 0) AS is_bought"))
        .filter("NOT is_bought")
    )
    top = top_rows(
        scores, [F.desc("score"), "product_id"], per_customer, ["customer_id"]
    )
    return top.select("customer_id", "place", "product_id", "score")


def _num_tasks_for(df: DataFrame, n_pairs: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism, n_pairs // _TASK_PAIRS + 1
    )


def _generate_candidates(
    pairs: DataFrame, num_tasks: int, top_companions: DataFrame
) -> DataFrame:
    """Emit each ``companion`` of each purchase, plus the purchase itself with ``shared`` set to 0.

    Both input and output are partitioned by customer into ``num_tasks`` partitions. The companion
    lists of the most popular products are broadcast, up to the collect limit. Purchases of other
    products are joined separately and repartitioned by customer. A product without companions is
    never a companion of another product, so it is dropped.
    """
    companion_lists = top_companions.groupBy("product_id").agg(
        F.collect_list(F.struct("companion", "shared")).alias("offers")
    )
    sizes_sql = "struct(nvl(sum(size(offers)), 0), nvl(max(size(offers)), 0))"
    companion_lists, (total_size, max_size) = materialize_measured(
        companion_lists, sizes_sql
    )
    broadcast_limit = COLLECT_VALUES.rows(top_companions, len(top_companions.columns))
    if total_size <= broadcast_limit:
        joined = pairs.join(F.broadcast(companion_lists), "product_id")
    else:
        popular = top_products(
            popularity_from_pairs(pairs), max(1, broadcast_limit // max_size)
        )
        popular = F.broadcast(materialize(popular.select("product_id")))
        popular_lists = F.broadcast(
            companion_lists.join(popular, "product_id", "left_semi")
        )
        long_tail = lookup_join(
            pairs.join(popular, "product_id", "left_anti"),
            companion_lists,
            ["product_id"],
        )
        joined = pairs.join(popular_lists, "product_id").unionByName(
            long_tail.repartition(num_tasks, "customer_id")
        )
    purchase_sql = "struct(product_id AS companion, 0L AS shared)"
    return joined.selectExpr(
        "customer_id", f"inline(array_append(offers, {purchase_sql}))"
    )


def _shared_counts(
    items: DataFrame,
    basket_sizes: DataFrame,
    products: DataFrame,
    encoding: _ItemEncoding,
) -> DataFrame:
    """Return the item pairs ``a < b`` with at least ``MIN_SHARED`` ``shared`` customers.

    Each pair is counted in the task of its less popular item, so the many pairs that co-occur only
    once are filtered out without another shuffle. Pairs of best sellers are counted separately.
    These items are hot keys, or so popular that any two co-occur repeatedly within one task.
    Two flagged products share one more customer than ``items`` shows: the excluded largest basket.
    """
    totals_sql = "nvl(sum(count), 0)", "nvl(sum(count * count DIV 2), 0)"
    n_purchases, n_pairs = basket_sizes.selectExpr(*totals_sql).first()
    # Pairs that reach the minimum support need additional memory for ranking.
    num_tasks = _num_tasks_for(items, n_pairs + n_pairs // MIN_SHARED)
    pairs_per_task = n_pairs // _num_tasks_for(items, n_pairs) + 1
    threshold = min(n_purchases // math.isqrt(pairs_per_task), HOT_KEY_ROWS.of(items))
    is_best_seller = f"{encoding.popularity('a')} >= {threshold}"
    part_pairs = materialize(_pair_basket_parts(items, num_tasks))
    long_tail_counts = _cooccurrence_counts(
        part_pairs, f"NOT {is_best_seller}", num_tasks, products, encoding
    )
    return (
        long_tail_counts.unionByName(
            _best_seller_pair_counts(part_pairs, is_best_seller)
        )
        .selectExpr(
            "a", "b", f"count + {encoding.mark('a')} * {encoding.mark('b')} AS shared"
        )
        .filter(F.col("shared") >= MIN_SHARED)
    )


def _cooccurrence_counts(
    part_pairs: DataFrame,
    condition: str,
    num_tasks: int,
    products: DataFrame,
    encoding: _ItemEncoding,
) -> DataFrame:
    """Count co-occurrences with each partner ``b`` for the items ``a`` matching a SQL condition.

    If the products fit within the collect limit, partners are shuffled as their ``place`` alone,
    which is half the width of the encoded item. The item is joined back after counting.
    """

    def count_pairs(partner: str) -> DataFrame:
        shuffled = (
            _partner_lists(part_pairs, partner=partner)
            .filter(condition)
            .repartition(num_tasks, "a")
        )
        return (
            shuffled.select("a", F.explode("partners").alias("b"))
            .groupBy("a", "b")
            .count()
        )

    if not is_small(products, encoding.products):
        return count_pairs("b")
    counts = count_pairs(f"int({encoding.place('b')})")
    item_lookup = products.selectExpr(f"int({encoding.place('item')}) AS b", "item")
    return counts.join(F.broadcast(item_lookup), "b").selectExpr(
        "a", "item AS b", "count"
    )


def _best_seller_pair_counts(part_pairs: DataFrame, is_best_seller: str) -> DataFrame:
    """Count co-occurrences between best sellers, defined by a SQL condition on an item ``a``.

    Uses a salted two-stage aggregation: each pair of basket parts is shuffled as a single row, each
    task computes partial counts, and the partial counts are summed.
    """
    filtered_sides = (
        f"filter({side}, a -> {is_best_seller}) AS {side}"
        for side in ("ones", "others")
    )
    part_pairs = part_pairs.selectExpr(*_MEETING, *filtered_sides)
    n_pairs_sql = "size(ones) * if(low < high, size(others), size(ones) DIV 2)"
    num_tasks = _num_tasks_for(
        part_pairs, part_pairs.selectExpr(f"nvl(sum({n_pairs_sql}), 0)").first()[0]
    )
    salted = part_pairs.withColumn(
        "salt", F.pmod(F.xxhash64(*_MEETING), num_tasks).cast("int")
    )
    return (
        _partner_lists(salted.repartitionById(num_tasks, "salt"), "salt")
        .select("salt", "a", F.explode("partners").alias("b"))
        .groupBy("salt", "a", "b")
        .count()
        .repartition("a")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("count"))
    )


def _with_basket_parts(pairs: DataFrame, basket_sizes: DataFrame) -> DataFrame:
    """Add ``last_part``, the index of each basket's last part (0 unless the basket is large)."""
    parts = basket_sizes.selectExpr(
        "customer_id", f"count DIV {_PART_PRODUCTS} AS last_part"
    )
    large_baskets, n_large = materialize_small(parts.filter("last_part > 0"))
    return lookup_join(pairs, large_baskets, ["customer_id"], "left", n_large).fillna(
        0, ["last_part"]
    )


def _pair_basket_parts(items: DataFrame, num_tasks: int) -> DataFrame:
    """Return one row for each pair of parts of a basket.

    ``ones`` holds the items of the lower part and ``others`` those of the higher part. Only large
    baskets are redistributed across tasks. Small baskets stay in their customer's partition.
    """
    with_part = items.selectExpr("*", "pmod(xxhash64(item), last_part + 1) AS part")
    small_baskets = with_part.filter("last_part = 0").selectExpr(
        "*", "part AS low", "part AS high"
    )
    large_baskets = (
        with_part.filter("last_part > 0")
        .repartition(num_tasks, "customer_id", "part")
        .selectExpr("*", "explode(sequence(0, last_part)) AS other")
        .selectExpr("*", "least(part, other) AS low", "greatest(part, other) AS high")
        .repartition(num_tasks, *_MEETING)
    )
    low_items = F.expr(
        "sort_array(collect_list(item) FILTER (WHERE part = low), false) AS ones"
    )
    high_items = F.expr("collect_list(item) FILTER (WHERE part > low) AS others")
    return union_all(
        df.groupBy(*_MEETING).agg(low_items, high_items)
        for df in (small_baskets, large_baskets)
    )


def _partner_lists(
    part_pairs: DataFrame, *extra_columns: str, partner: str = "b"
) -> DataFrame:
    """List the greater items in each item ``a``'s basket as ``partners``, one row per basket part.

    ``partner`` is the SQL expression to emit for each such item ``b``.
    """
    partners_sql = (
        "if(is_across, filter(listed, (b, i) -> others[i] > a), slice(listed, 1, pos))"
    )
    listed_sql = f"transform(if(is_across, others, ones), b -> {partner}) AS listed"
    both_directions_sql = "stack(2, ones, others, others, ones) AS (ones, others)"
    return (
        part_pairs.selectExpr(
            *extra_columns, "low < high AS is_across", both_directions_sql
        )
        .selectExpr("*", listed_sql)
        .selectExpr("*", "posexplode(ones) AS (pos, a)")
        .selectExpr(*extra_columns, "a", f"{partners_sql} AS partners")
    )
