"""Product popularity: the number of distinct customers per product.

A transaction table has ``product_id``, ``quantity``, ``customer_id`` and ``country``. Rows with a
null product or customer never count toward popularity. Distinct counts shuffle on both product and
customer, after a map-side combine, so a best seller is spread across all tasks and causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.operators.ranking import add_row_numbers, top_rows
from hubward.operators.sizing import is_small, materialize_small
from hubward.operators.skew import lookup_join

ALL_COUNTRIES = "all"
PAIR_COLUMNS = ["product_id", "customer_id"]
# Format of one product's entry in a report.
LABEL_FORMAT = "Product %s Popularity %d; "
_COUNT_COLUMNS = ("n_rows", "n_kept", "n_pairs")


def _is_purchase() -> Column:
    return F.col("quantity") > 0


def _has_pair() -> Column:
    return F.col("product_id").isNotNull() & F.col("customer_id").isNotNull()


def popularity_order() -> list[Column]:
    return [F.desc("popularity"), F.asc("product_id")]


def sales_filter_condition(country: str, all_keeps_returns: bool = True) -> Column:
    """Build the predicate used by :func:`filter_sales`."""
    if country.lower() == ALL_COUNTRIES:
        return F.lit(True) if all_keeps_returns else _is_purchase()
    return _is_purchase() & (F.lower("country") == F.lower(F.lit(country)))


def filter_sales(
    transactions: DataFrame, country: str, all_keeps_returns: bool = True
) -> DataFrame:
    """Filter to the purchases made in one country, matched case-insensitively.

    The country ``all`` keeps every row, including returns, unless ``all_keeps_returns`` is false.
    """
    return transactions.filter(sales_filter_condition(country, all_keeps_returns))


def purchases_by_country(transactions: DataFrame) -> DataFrame:
    """Return the purchases with a non-null ``country``, normalized to lowercase."""
    purchases = transactions.filter(_is_purchase() & F.col("country").isNotNull())
    return purchases.withColumn("country", F.lower("country"))


def drop_null_ids(transactions: DataFrame) -> DataFrame:
    """Drop rows with a null ``product_id`` or ``customer_id``."""
    return transactions.filter(_has_pair())


def project_pairs(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return drop_null_ids(transactions).select(*by, *PAIR_COLUMNS)


def distinct_product_customers(
    transactions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct product-customer pairs."""
    return project_pairs(transactions, by).distinct()


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("n_rows"))


def pair_count(transactions: DataFrame) -> DataFrame:
    return distinct_product_customers(transactions).agg(F.count("*").alias("n_pairs"))


def popularity_from_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute popularity from already deduplicated product-customer pairs."""
    return pairs.groupBy(*by, "product_id").agg(F.count("*").alias("popularity"))


def popularity(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    by_product = drop_null_ids(transactions).groupBy(*by, "product_id")
    return by_product.agg(F.count_distinct("customer_id").alias("popularity"))


def top_products(counts: DataFrame, h: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``h`` most popular products per group, breaking ties by lowest ``product_id``."""
    require_at_least(1, h=h)
    top = top_rows(counts, popularity_order(), h, by)
    return top.select(*by, "place", "product_id", "popularity")


def list_products(counts: DataFrame) -> DataFrame:
    """Return all products, with ``place`` as the row number in ``product_id`` order."""
    return add_row_numbers(counts, ["product_id"]).select(
        "place", "product_id", "popularity"
    )


def popularity_report(counts: DataFrame, h: int) -> DataFrame:
    """Return the top ``h`` products, or all products if ``h`` is 0, with a formatted ``label``."""
    require_at_least(0, h=h)
    rows = top_products(counts, h) if h else list_products(counts)
    return rows.withColumn(
        "label", F.format_string(LABEL_FORMAT, "product_id", "popularity")
    )


def popularity_and_buyers(transactions: DataFrame) -> DataFrame:
    """Count each product's customers over all rows (``popularity``) and purchases (``buyers``)."""
    pairs = (
        drop_null_ids(transactions)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.bool_or(_is_purchase()).alias("bought"))
    )
    return pairs.groupBy("product_id").agg(
        F.count("*").alias("popularity"), F.count_if("bought").alias("buyers")
    )


def country_counts(transactions: DataFrame) -> DataFrame:
    """Compute :func:`filter_sales` statistics per country and overall.

    Returns the number of input rows (``n_rows``), rows that pass the filter (``n_kept``) and
    distinct product-customer pairs among those (``n_pairs``).
    """
    by_country = transactions.groupBy(
        F.lower("country").alias("country"), *PAIR_COLUMNS
    ).agg(F.count("*").alias("n_rows"), F.count_if(_is_purchase()).alias("n_kept"))
    # Pairs are already distinct per country. Only the total needs to deduplicate them again.
    is_total = F.col("is_total")
    expanded = by_country.withColumn(
        "is_total", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    partial_counts = (
        expanded.filter("is_total OR country IS NOT NULL")
        .groupBy(
            is_total,
            F.when(is_total, ALL_COUNTRIES)
            .otherwise(F.col("country"))
            .alias("country"),
            *(F.when(is_total, F.col(name)) for name in PAIR_COLUMNS),
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("sum(if(is_total, n_rows, n_kept)) AS n_kept"),
            F.count_if(_has_pair() & (is_total | (F.col("n_kept") > 0))).alias(
                "n_pairs"
            ),
        )
        .withColumn("n_pairs", F.expr("if(is_total, least(n_pairs, 1), n_pairs)"))
        .select("is_total", "country", *_COUNT_COLUMNS)
    )
    zero_total = transactions.sparkSession.sql(
        f"SELECT true, '{ALL_COUNTRIES}', 0, 0, 0"
    )
    totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return partial_counts.union(zero_total).groupBy("is_total", "country").agg(*totals)


def _rejection_reason() -> Column:
    return (
        F.when(F.col("country").isNull(), "no_country")
        .when(F.col("top_h").isNull(), "no_top_h")
        .when(F.col("top_h") < 0, "negative_top_h")
    )


def refused_requests(requests: DataFrame) -> DataFrame:
    """Return the requests rejected by :func:`build_requested_reports`, with a ``reason`` column."""
    return requests.withColumn("reason", _rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def build_requested_reports(transactions: DataFrame, requests: DataFrame) -> DataFrame:
    """Build a report for each request (``request_id``, ``country``, ``top_h``) in a single scan.

    Requests with the same country and report type share one ranking. The counts are fully sorted
    only if a request asks for a full listing or a large ``top_h``.
    """
    report_keys = ["scope", "is_listing"]
    columns = (
        "request_id",
        "top_h",
        "lower(country) AS scope",
        "top_h = 0 AS is_listing",
    )
    valid_requests, n_requests = materialize_small(
        requests.filter(_rejection_reason().isNull()).selectExpr(*columns)
    )
    country_scope = F.when(
        _is_purchase(), F.nullif(F.lower("country"), F.lit(ALL_COUNTRIES))
    )
    scoped = transactions.withColumn(
        "scope", F.explode(F.array(F.lit(ALL_COUNTRIES), country_scope))
    )
    if is_small(valid_requests, n_requests):
        scoped = scoped.join(F.broadcast(valid_requests), "scope", "left_semi")
    distinct_reports = valid_requests.select(*report_keys).distinct()
    counts = lookup_join(
        popularity(scoped, ["scope"]),
        distinct_reports,
        ["scope"],
        lookup_rows=n_requests,
    )
    order = [F.expr("if(is_listing, NULL, popularity)").desc(), "product_id"]
    has_listing, max_h = valid_requests.agg(
        F.bool_or("is_listing"), F.max("top_h")
    ).first()
    ranked = (
        add_row_numbers(counts, order, report_keys)
        if has_listing
        else top_rows(counts, order, max_h or 1, report_keys)
    )
    return (
        lookup_join(ranked, valid_requests, report_keys, lookup_rows=n_requests)
        .filter("is_listing OR place <= top_h")
        .select("request_id", F.col("place").cast("long"), "product_id", "popularity")
    )
