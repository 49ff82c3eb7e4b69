"""Popularity queries over the typed retail rows."""

from pyspark.sql import DataFrame, SparkSession

from hubward.jobs.country_tables import CountryPopularityTable
from hubward.jobs.incremental import IncrementalPopularityTable
from hubward.operators import audiences, recommendations, sketches, trends
from hubward.operators import popularity as counting
from hubward.operators.sizing import estimate_partitions
from hubward.plans.inputs import HOME_COUNTRY, SHARDS, TOP_H
from hubward.sources.folders import scratch_folder
from hubward.sources.orders import transactions_from_orders
from hubward.sources.stored import publish
from hubward.sources.tables import load_table

_EXTRACT = ["invoice_no", "product_id", "quantity", "customer_id", "country"]


def _rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "retail_rows")


def _load_home_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return counting.filter_sales(_rows(spark, sf_dir), HOME_COUNTRY)


def _load_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    return counting.purchases_by_country(_rows(spark, sf_dir))


def filter_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the purchases made in Élmarra, matching the country case-insensitively."""
    return counting.filter_sales(_rows(spark, sf_dir), "ÉLMARRA").select(*_EXTRACT)


def filter_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all rows, including returns, as counted by a worldwide report."""
    return counting.filter_sales(_rows(spark, sf_dir), "all").select(*_EXTRACT)


def filter_all_positive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the purchases from all countries, for a worldwide report that excludes returns."""
    purchases = counting.filter_sales(
        _rows(spark, sf_dir), "all", all_keeps_returns=False
    )
    return purchases.select(*_EXTRACT)


def project_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the product and customer of each home-country purchase, keeping duplicates."""
    return counting.project_pairs(_load_home_sales(spark, sf_dir))


def row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows before any filtering."""
    return counting.row_count(_rows(spark, sf_dir))


def distinct_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the distinct product-customer pairs across all countries."""
    pairs = counting.distinct_product_customers(
        counting.filter_sales(_rows(spark, sf_dir), "ALL")
    )
    return publish(pairs, scratch_folder(spark, "pairs"))


def pair_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct product-customer pairs in the home country."""
    return counting.pair_count(_load_home_sales(spark, sf_dir))


def country_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count input rows, retained rows and distinct pairs per country and worldwide."""
    return counting.country_counts(_rows(spark, sf_dir))


def popularity_from_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute home-country popularity from the deduplicated product-customer pairs."""
    return counting.popularity_from_pairs(
        counting.distinct_product_customers(_load_home_sales(spark, sf_dir))
    )


def popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute home-country popularity directly from the sales rows."""
    return counting.popularity(_load_home_sales(spark, sf_dir))


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten products with the most customers in the home country."""
    return counting.top_products(popularity(spark, sf_dir), TOP_H)


def list_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each product's home-country popularity, numbered in product ID order."""
    return counting.list_products(popularity(spark, sf_dir))


def popularity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products worldwide with their report labels."""
    return counting.popularity_report(counting.popularity(_rows(spark, sf_dir)), TOP_H)


def popularity_with_and_without_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct customers per product, both including and excluding returns."""
    return counting.popularity_and_buyers(_rows(spark, sf_dir))


def popularity_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write per-country popularity, partitioned by country, and read it back."""
    table = CountryPopularityTable(spark, scratch_folder(spark, "countries"))
    table.publish(_rows(spark, sf_dir))
    return table.read()


def top_products_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products per country."""
    counts = counting.popularity(_load_purchases(spark, sf_dir), ["country"])
    return counting.top_products(counts, TOP_H, ["country"])


def popularity_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each requested report. Invalid requests are written separately with a reason."""
    requests = load_table(spark, sf_dir, "report_requests")
    publish(
        counting.refused_requests(requests), scratch_folder(spark, "refused-requests")
    )
    return counting.build_requested_reports(_rows(spark, sf_dir), requests)


def popularity_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the monthly batches one at a time and return the stored worldwide popularity."""
    sales = _rows(spark, sf_dir)
    table = IncrementalPopularityTable(
        spark, scratch_folder(spark, "popularity"), estimate_partitions(sales)
    )
    return table.merge_all(sales)


def top_products_from_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products for one nation from the warehouse order tables."""
    tables = (
        load_table(spark, sf_dir, t)
        for t in ("lineitem", "orders", "customer", "nation")
    )
    sales = counting.filter_sales(transactions_from_orders(*tables), "nation_7")
    return counting.top_products(counting.popularity(sales), TOP_H)


def monthly_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each month's top ten products with their previous month's rank and popularity."""
    return trends.monthly_top_products(_rows(spark, sf_dir), TOP_H)


def rolling_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute popularity over four-week sliding windows that start every Monday."""
    return trends.rolling_popularity(_rows(spark, sf_dir), weeks=4)


def top_product_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pairwise customer overlap of the twenty most popular products."""
    return audiences.top_product_overlap(_rows(spark, sf_dir), h=20)


def greedy_product_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greedily select ten products to maximize their combined customer reach."""
    return audiences.greedy_product_reach(_rows(spark, sf_dir), k=10)


def recommend_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish up to five new product recommendations per buyer, based on co-purchases."""
    purchases = counting.filter_sales(
        _rows(spark, sf_dir), "all", all_keeps_returns=False
    )
    pairs = counting.distinct_product_customers(purchases)
    recommended = recommendations.recommend_products(
        pairs, per_customer=5, per_product=10
    )
    return publish(recommended, scratch_folder(spark, "offers"))


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into up to five segments by buying behavior, allowing ten outliers."""
    return audiences.customer_segments(
        _rows(spark, sf_dir), k=5, z=10, num_shards=SHARDS
    )


def approx_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each product's worldwide popularity."""
    return sketches.approx_popularity(_rows(spark, sf_dir))


def approx_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products per country by estimated popularity."""
    estimates = sketches.approx_popularity(_load_purchases(spark, sf_dir), ["country"])
    return counting.top_products(estimates, TOP_H, ["country"])


def approx_pair_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct pairs, products and customers per country, to size a run in advance."""
    return sketches.approx_sizes(_load_purchases(spark, sf_dir), ["country"])


def approx_popularity_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quarterly popularity using only the stored monthly sketches."""
    monthly = sketches.monthly_sketches(_rows(spark, sf_dir))
    return sketches.quarterly_popularity(
        publish(monthly, scratch_folder(spark, "sketches"))
    )
