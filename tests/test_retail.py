"""Test the popularity operators with parameters the predefined queries do not use."""

import itertools
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from hubward.operators import audiences, ranking, recommendations
from hubward.operators.audiences import greedy_product_reach, top_product_overlap
from hubward.operators.popularity import (
    build_requested_reports,
    country_counts,
    filter_sales,
    popularity,
    distinct_product_customers,
    top_products,
)
from hubward.operators.sizing import local_table
from hubward.operators.trends import monthly_top_products, rolling_popularity
from tests.support import assert_rows_equal, physical_plan, record_calls

SALES_SCHEMA = "product_id STRING, customer_id LONG, quantity INT, country STRING, sold_at TIMESTAMP_NTZ"


def generate_sales(count):
    rng = random.Random(0)
    for _ in range(count):
        product = str(int(rng.paretovariate(0.5)) % 90)
        customer = rng.choice([0, *range(60)])
        sold_at = datetime(1970, 1, 1) + timedelta(hours=rng.randint(-20_000, 20_000))
        yield product, customer, rng.randint(-1, 3), rng.choice(
            ["Italy", "ITALY", "Peru"]
        ), sold_at


SALES = list(generate_sales(900))
CUSTOMERS_BY_PRODUCT = {
    row[0]: {other[1] for other in SALES if other[0] == row[0]} for row in sorted(SALES)
}


@pytest.fixture
def sales(spark):
    return local_table(spark, SALES, SALES_SCHEMA)


@pytest.mark.parametrize("weeks", [1, 4, 64, 130])
def test_rolling_windows_of_any_length(sales, weeks):
    windows = defaultdict(set)
    for product, customer, _, _, sold_at in SALES:
        week_start = sold_at.date() - timedelta(days=sold_at.weekday())
        for offset in range(weeks):
            windows[week_start - timedelta(weeks=offset), product].add(customer)
    expected = [(*key, len(customers)) for key, customers in windows.items()]
    assert_rows_equal(rolling_popularity(sales, weeks), expected)


@pytest.mark.parametrize(
    "collect_values", [4_000_000, 1], ids=["broadcast", "shuffled"]
)
def test_previous_month_ranks_avoid_full_ranking(
    sales, limits, monkeypatch, collect_values
):
    limits(COLLECT_VALUES=collect_values, HOT_KEY_ROWS=3)
    buyers_by_month = defaultdict(lambda: defaultdict(set))
    for product, customer, _, _, sold_at in SALES:
        buyers_by_month[sold_at.date().replace(day=1)][product].add(customer)
    rankings = {
        (month, product): (rank, len(buyers[product]))
        for month, buyers in buyers_by_month.items()
        for rank, product in enumerate(
            sorted(buyers, key=lambda p: (-len(buyers[p]), p)), 1
        )
    }
    expected = [
        (
            month,
            rank,
            product,
            n_buyers,
            *rankings.get((prev_month, product), (None, None)),
        )
        for (month, product), (rank, n_buyers) in rankings.items()
        for prev_month in [(month - timedelta(days=1)).replace(day=1)]
        if rank <= 3
    ]
    materialize_calls = record_calls(monkeypatch, ranking, "materialize_measured")
    assert_rows_equal(monthly_top_products(sales, 3), expected)
    assert not materialize_calls


def test_buyer_of_nearly_all_products_is_counted_without_pair_expansion(
    spark, monkeypatch
):
    buyers = {
        product: customers | {-1} for product, customers in CUSTOMERS_BY_PRODUCT.items()
    }
    buyers["only elsewhere"] = {1, 2, 3}
    rows = [
        (product, customer)
        for product, customers in buyers.items()
        for customer in customers
    ]
    pairs_df = local_table(spark, rows, "product_id STRING, customer_id LONG")
    cooccurrences = [
        (a, b, len(buyers[a] & buyers[b])) for a, b in itertools.permutations(buyers, 2)
    ]
    shared_count_calls = record_calls(monkeypatch, recommendations, "_shared_counts")
    assert_rows_equal(
        recommendations.companions(pairs_df, 100),
        [row for row in cooccurrences if row[2] >= 2],
    )
    assert shared_count_calls[0][0].filter("customer_id = -1").isEmpty()
    assert recommendations.companions(pairs_df.limit(0), 100).isEmpty()


@pytest.mark.parametrize("h", [1, 64, 80])
def test_top_product_overlap_for_small_and_large_top_n(sales, h):
    top = sorted(
        sorted(
            CUSTOMERS_BY_PRODUCT,
            key=lambda product: -len(CUSTOMERS_BY_PRODUCT[product]),
        )[:h]
    )
    expected = []
    for a, b in itertools.combinations(top, 2):
        n_shared = len(CUSTOMERS_BY_PRODUCT[a] & CUSTOMERS_BY_PRODUCT[b])
        expected.append(
            (
                a,
                b,
                n_shared,
                n_shared / len(CUSTOMERS_BY_PRODUCT[a] | CUSTOMERS_BY_PRODUCT[b]),
            )
        )
    assert_rows_equal(top_product_overlap(sales, h), expected)


@pytest.mark.parametrize("shortlist", [2, 128])
def test_reach_materializes_pairs_once_for_any_shortlist_size(
    sales, monkeypatch, shortlist
):
    monkeypatch.setattr(audiences, "_SHORTLIST", shortlist)
    materialize_calls, reached, expected = (
        record_calls(monkeypatch, audiences, "materialize"),
        set(),
        [],
    )
    for rank in range(1, 7):
        best = max(
            (p for p in CUSTOMERS_BY_PRODUCT if p > "3"),
            key=lambda p: len(CUSTOMERS_BY_PRODUCT[p] - reached),
        )
        gain, reached = (
            len(CUSTOMERS_BY_PRODUCT[best] - reached),
            reached | CUSTOMERS_BY_PRODUCT[best],
        )
        expected.append(
            (rank, best, len(CUSTOMERS_BY_PRODUCT[best]), gain, len(reached))
        )
    assert_rows_equal(
        greedy_product_reach(sales.filter("product_id > '3'"), 6), expected
    )
    assert len(materialize_calls) == 1


def test_country_counts_scan_once(spark, sales, tmp_path):
    sales.write.parquet(str(tmp_path / "sales"))
    counts_df = country_counts(spark.read.parquet(str(tmp_path / "sales")))
    assert physical_plan(counts_df).count("FileScan") == 1


def test_results_match_without_broadcasts(spark, sales, limits):
    rows = [(1, 3, "aLl"), (2, 0, "italy"), (3, 2, "ITALY"), (4, 2, "Spain")]
    requests_df = local_table(spark, rows, "request_id LONG, top_h INT, country STRING")
    expected_reports = build_requested_reports(sales, requests_df).collect()
    expected_reach = greedy_product_reach(sales.filter("product_id > '3'"), 3).collect()
    limits(COLLECT_VALUES=1, HOT_KEY_ROWS=5)
    assert_rows_equal(build_requested_reports(sales, requests_df), expected_reports)
    assert_rows_equal(
        greedy_product_reach(sales.filter("product_id > '3'"), 3), expected_reach
    )


def test_small_top_n_reports_avoid_full_ranking(spark, sales, monkeypatch):
    rows = [(1, 3, "all"), (2, 5, "italy"), (3, 2, "ITALY"), (4, 0, "peru")]
    requests_df = local_table(spark, rows, "request_id LONG, top_h INT, country STRING")
    expected_df = build_requested_reports(sales, requests_df).filter("request_id < 4")
    materialize_calls = record_calls(monkeypatch, ranking, "materialize_measured")
    reports_df = build_requested_reports(sales, requests_df.filter("request_id < 4"))
    assert_rows_equal(reports_df, expected_df.collect())
    assert reports_df.dtypes == expected_df.dtypes and not materialize_calls
    assert build_requested_reports(sales, requests_df.limit(0)).isEmpty()


def test_top_products_use_predicate_pushdown_and_column_pruning(spark, sales, tmp_path):
    sales.write.parquet(str(tmp_path / "sales"))
    parquet_df = spark.read.parquet(str(tmp_path / "sales"))
    plan = physical_plan(top_products(popularity(filter_sales(parquet_df, "italy")), 5))
    assert "GreaterThan(quantity,0)" in plan and "TakeOrderedAndProject" in plan
    assert "sold_at" not in plan and plan.count("Exchange") == 2


def brute_force_offers(per_customer, per_product):
    scores = {
        customer: Counter()
        for buyers in CUSTOMERS_BY_PRODUCT.values()
        for customer in buyers
    }
    for product, buyers in CUSTOMERS_BY_PRODUCT.items():
        neighbors = sorted(
            (
                -len(buyers & other_buyers) / len(buyers | other_buyers),
                other,
                len(buyers & other_buyers),
            )
            for other, other_buyers in CUSTOMERS_BY_PRODUCT.items()
            if other != product and len(buyers & other_buyers) >= 2
        )
        for _, other, n_shared in neighbors[:per_product]:
            for customer in buyers - CUSTOMERS_BY_PRODUCT[other]:
                scores[customer][other] += n_shared
    for customer, candidates in scores.items():
        top_items = sorted(candidates.items(), key=lambda item: (-item[1], item[0]))[
            :per_customer
        ]
        yield from (
            (customer, rank, *item) for rank, item in enumerate(top_items, start=1)
        )


@pytest.mark.parametrize("is_crowded", [False, True])
def test_recommendations_avoid_shuffling_by_pair_key(
    sales, limits, monkeypatch, is_crowded
):
    if is_crowded:
        limits(HOT_KEY_ROWS=4, COLLECT_VALUES=1)
        monkeypatch.setattr(recommendations, "_PART_PRODUCTS", 3)
    top_rows_calls = record_calls(monkeypatch, recommendations, "top_rows")
    pairs_df = sales.select("product_id", "customer_id").distinct()
    assert_rows_equal(
        recommendations.recommend_products(pairs_df, 3, 4), brute_force_offers(3, 4)
    )
    (similarity_df, *_), (scores_df, *_) = top_rows_calls
    assert not re.search(r"hashpartitioning\(a#[^)]* b#", physical_plan(similarity_df))
    assert not re.search(
        r"hashpartitioning\([^)]*product_id#[^)]*customer", physical_plan(scores_df)
    )
    assert "Generate" in physical_plan(scores_df).split("Exchange")[0]


@pytest.mark.parametrize("part_products", [512, 3])
def test_hot_products_are_paired_separately(sales, limits, monkeypatch, part_products):
    threshold = 6
    limits(HOT_KEY_ROWS=threshold)
    monkeypatch.setattr(recommendations, "_PART_PRODUCTS", part_products)
    partner_list_calls = record_calls(monkeypatch, recommendations, "_partner_lists")
    pairs_df = sales.select("product_id", "customer_id").distinct()
    assert_rows_equal(
        recommendations.recommend_products(pairs_df, 3, 4), brute_force_offers(3, 4)
    )
    _, (hot_products_df, _) = partner_list_calls
    n_hot = hot_products_df.selectExpr("explode(ones)").distinct().count()
    assert (
        n_hot
        == sum(len(buyers) >= threshold for buyers in CUSTOMERS_BY_PRODUCT.values())
        < len(CUSTOMERS_BY_PRODUCT)
    )


@pytest.mark.parametrize(
    ("collect_values", "is_narrow"), [(1_000_000, True), (1, False)]
)
def test_cooccurrence_counts_use_int_keys_when_products_fit_broadcast(
    spark, limits, collect_values, is_narrow
):
    limits(COLLECT_VALUES=collect_values)
    encoding = recommendations._ItemEncoding(3)
    rows = [(2, 3, False), (2**40, 1, True), (2**41, 2, False)]
    products_df = local_table(
        spark, rows, "popularity LONG, place LONG, is_marked BOOLEAN"
    )
    products_df = products_df.selectExpr(f"{encoding.item()} AS item")
    a, b, c = sorted(row.item for row in products_df.collect())
    rows = [(0, 0, [c, b, a], []), (0, 1, [b], [a]), (0, 0, [c], []), (1, 1, [], [])]
    block_pairs_df = local_table(
        spark, rows, "low INT, high INT, ones ARRAY<LONG>, others ARRAY<LONG>"
    )
    counts_df = recommendations._cooccurrence_counts(
        block_pairs_df, "true", 2, products_df, encoding
    )
    assert (
        bool(re.search(r"keys=\[a#\d+L, b#\d+\]", physical_plan(counts_df)))
        == is_narrow
    )
    assert ("BroadcastExchange" in physical_plan(counts_df)) == is_narrow
    assert_rows_equal(counts_df, [(a, b, 2), (a, c, 1), (b, c, 1)])


@pytest.mark.parametrize(("collect_values", "shuffles"), [(1_000_000, 0), (60, 1)])
def test_only_purchases_missing_from_broadcast_lookup_are_reshuffled(
    sales, limits, collect_values, shuffles
):
    limits(COLLECT_VALUES=collect_values)
    pairs_df = sales.select("product_id", "customer_id").distinct()
    recommendations_df = recommendations.recommend_products(pairs_df, 3, 4)
    plan = physical_plan(recommendations_df)
    assert (
        plan.count("Exchange hashpartitioning(customer_id")
        == shuffles
        == plan.count("LeftAnti")
    )
    assert_rows_equal(recommendations_df, brute_force_offers(3, 4))


def test_purchases_are_sorted_by_product_within_customer_partitions(sales, monkeypatch):
    companions_calls = record_calls(monkeypatch, recommendations, "companions")
    pairs_df = sales.select("product_id", "customer_id").distinct().repartition(1)
    assert_rows_equal(
        recommendations.recommend_products(pairs_df, 3, 4), brute_force_offers(3, 4)
    )
    ((shuffled_df, _),) = companions_calls
    rows = shuffled_df.selectExpr(
        "spark_partition_id()", "product_id", "customer_id"
    ).collect()
    assert rows == sorted(rows)


@pytest.mark.parametrize("is_crowded", [False, True])
def test_recommendations_handle_nulls_duplicates_and_empty_input(
    spark, limits, is_crowded
):
    if is_crowded:
        limits(HOT_KEY_ROWS=3, COLLECT_VALUES=3)
    rows = [
        ("", 1),
        ("", 2),
        ("a", 1),
        ("a", 2),
        ("a", 3),
        ("A", 3),
        ("", None),
        ("a", None),
    ]
    rows += [(None, 1), (None, 2), (None, 4)]
    sales_df = local_table(spark, rows * 2, "product_id STRING, customer_id LONG")
    pairs_df = distinct_product_customers(sales_df)
    assert_rows_equal(
        recommendations.recommend_products(pairs_df, 5, 10), [(3, 1, "", 2)]
    )
    assert recommendations.recommend_products(pairs_df.limit(0), 5, 10).isEmpty()
