"""Compute product popularity over a stream of transactions.

A product-customer pair can recur at any time, so deduplication state is kept in Spark's state store
indefinitely. The state key includes the customer, which spreads hot products across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.functions.parsing import parse_transactions
from hubward.operators.grouped import deduplicate_within_chunks
from hubward.operators.popularity import (
    filter_sales,
    drop_null_ids,
    popularity_from_pairs,
    project_pairs,
    purchases_by_country,
    top_products,
)
from hubward.settings import HOT_KEY_ROWS
from hubward.sources.transactions import invalid_lines, valid_transactions
from hubward.streaming.lateness import split_late_rows
from hubward.streaming.runner import StreamJob


def _deduplicate_pairs(
    transactions: DataFrame, by: Sequence[str] = (), sort: bool = False
) -> DataFrame:
    """Return distinct pairs, deduplicating map-side first because streaming distinct does not."""
    pairs_df = project_pairs(transactions, by)
    return deduplicate_within_chunks(
        pairs_df, HOT_KEY_ROWS.of(pairs_df), sort
    ).distinct()


def emit_new_pairs(job: StreamJob, transactions: DataFrame) -> StreamJob:
    """Append each product-customer pair to ``pairs`` on its first occurrence."""
    job.append("pairs", _deduplicate_pairs(transactions))
    return job


def track_popularity(job: StreamJob, lines_df: DataFrame, country: str) -> StreamJob:
    """Maintain one country's ``popularity`` from raw lines. Invalid lines go to ``quarantine``."""
    parsed_df = parse_transactions(lines_df)
    pairs_df = _deduplicate_pairs(filter_sales(valid_transactions(parsed_df), country))
    job.append("quarantine", invalid_lines(parsed_df))
    job.upsert("popularity", popularity_from_pairs(pairs_df), key=["product_id"])
    return job


def track_daily_popularity(
    job: StreamJob, transactions: DataFrame, max_hours: int
) -> StreamJob:
    """Maintain ``daily_popularity`` by ``sale_date``. Late and undated rows go to ``set_aside``."""
    on_time_df, rejected_df = split_late_rows(
        drop_null_ids(transactions), "sold_at", max_hours
    )
    pairs_df = _deduplicate_pairs(
        on_time_df.withColumn("sale_date", F.to_date("sold_at")), ["sale_date"]
    )
    counts_df = popularity_from_pairs(pairs_df, ["sale_date"])
    job.append("set_aside", rejected_df)
    job.upsert("daily_popularity", counts_df, key=["sale_date", "product_id"])
    return job


def track_top_products(job: StreamJob, transactions: DataFrame, h: int) -> StreamJob:
    """Maintain each country's top ``h`` products in the ``board`` table.

    Counts only increase, so the new leaderboard is drawn from the previous one and the top ``h``
    updated products. Each task selects its top ``h`` locally, so the rest are never shuffled.
    """
    pairs_df = _deduplicate_pairs(
        purchases_by_country(transactions), ["country"], sort=True
    )
    counts_df = popularity_from_pairs(pairs_df, ["country"])
    schema = counts_df.select(
        "country", F.lit(1).alias("place"), "product_id", "popularity"
    ).schema
    leaderboard = job.table("board", schema)

    def update_leaderboard(updates_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            top_products(updates_df, h, ["country"])
            .unionByName(leaderboard.read(before=batch_id, schema=schema))
            .groupBy("country", "product_id")
            .agg(F.max("popularity").alias("popularity"))
        )
        leaderboard.replace(top_products(candidates_df, h, ["country"]), batch_id)

    job.for_each_delivery(
        "board", counts_df, update_leaderboard, [leaderboard], mode="update"
    )
    return job
