"""DuckDB SQL equivalents of the popularity queries."""

from hubward.plans.inputs_sql import NON_NULL_ID_ROWS, PURCHASES

FILTER_ALL = (
    "SELECT invoice_no, product_id, quantity, customer_id, country FROM retail_rows"
)

FILTER_ALL_POSITIVE = f"{FILTER_ALL} WHERE quantity > 0"

FILTER_COUNTRY = f"{FILTER_ALL_POSITIVE} AND lower(country) = lower('ÉLMARRA')"

PROJECT_PAIRS = (
    f"SELECT product_id, customer_id FROM {PURCHASES} WHERE country = 'veldoria'"
)

ROW_COUNT = "SELECT count(*) AS n_rows FROM retail_rows"

DISTINCT_PAIRS = f"SELECT DISTINCT product_id, customer_id FROM {NON_NULL_ID_ROWS}"

PAIR_COUNT = (
    f"SELECT count(*) AS n_pairs FROM (SELECT DISTINCT * FROM ({PROJECT_PAIRS}))"
)

COUNTRY_COUNTS = f"""
SELECT false AS is_total, lower(country) AS country, count(*) AS n_rows,
       count(*) FILTER (quantity > 0) AS n_kept,
       count(DISTINCT (product_id, customer_id))
           FILTER (quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL) AS n_pairs
FROM retail_rows WHERE country IS NOT NULL GROUP BY lower(country)
UNION ALL
SELECT true, 'all', count(*), count(*), (SELECT count(*) FROM ({DISTINCT_PAIRS})) FROM retail_rows
"""

POPULARITY = f"""
SELECT product_id, count(DISTINCT customer_id) AS popularity FROM ({PROJECT_PAIRS}) GROUP BY ALL
"""

POPULARITY_FROM_PAIRS = POPULARITY

TOP_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY popularity DESC, product_id))::INT AS place, *
FROM ({POPULARITY}) QUALIFY place <= 10
"""

LIST_PRODUCTS = (
    f"SELECT row_number() OVER (ORDER BY product_id) AS place, * FROM ({POPULARITY})"
)

POPULARITY_WITH_AND_WITHOUT_RETURNS = f"""
SELECT product_id, count(DISTINCT customer_id) AS popularity,
       count(DISTINCT customer_id) FILTER (quantity > 0) AS buyers
FROM {NON_NULL_ID_ROWS} GROUP BY ALL
"""

POPULARITY_REPORT = f"""
SELECT (row_number() OVER (ORDER BY popularity DESC, product_id))::INT AS place,
       product_id, popularity,
       'Product ' || product_id || ' Popularity ' || popularity || '; ' AS label
FROM ({POPULARITY_WITH_AND_WITHOUT_RETURNS}) QUALIFY place <= 10
"""

POPULARITY_BY_COUNTRY = f"""
SELECT country, product_id, count(DISTINCT customer_id) AS popularity FROM {PURCHASES} GROUP BY ALL
"""

TOP_PRODUCTS_PER_COUNTRY = f"""
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id)::INT AS place,
       product_id, popularity
FROM ({POPULARITY_BY_COUNTRY}) QUALIFY place <= 10
"""

POPULARITY_REQUESTS = f"""
WITH counts AS (
    SELECT request_id, top_h, product_id, count(DISTINCT customer_id) AS popularity
    FROM report_requests q JOIN {NON_NULL_ID_ROWS} r
      ON lower(q.country) = 'all' OR (quantity > 0 AND lower(q.country) = lower(r.country))
    WHERE top_h >= 0 GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY if(top_h = 0, 0, popularity) DESC, product_id
       ) AS place,
       product_id, popularity
FROM counts QUALIFY top_h = 0 OR place <= top_h
"""

POPULARITY_UPSERT = f"""
SELECT product_id, count(*) AS popularity, min(seen) AS first_batch, max(seen) AS last_gain_batch
FROM (SELECT product_id, customer_id, min(batch_no) AS seen FROM {NON_NULL_ID_ROWS} GROUP BY ALL)
GROUP BY ALL
"""

TOP_PRODUCTS_FROM_ORDERS = """
WITH counts AS (
    SELECT l_partkey::VARCHAR AS product_id, count(DISTINCT c_custkey) AS popularity
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    WHERE l_partkey IS NOT NULL AND lower(n_name) = 'nation_7'
      AND if(l_returnflag = 'R', -l_quantity, l_quantity) > 0
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY popularity DESC, product_id))::INT AS place, *
FROM counts QUALIFY place <= 10
"""

MONTHLY_TOP_PRODUCTS = f"""
WITH counts AS (
    SELECT date_trunc('month', sold_at)::DATE AS month_start, product_id,
           count(DISTINCT customer_id) AS popularity
    FROM {NON_NULL_ID_ROWS} WHERE sold_at IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY month_start
                              ORDER BY popularity DESC, product_id) AS place
    FROM counts
)
SELECT m.month_start, m.place::INT AS place, m.product_id, m.popularity,
       p.place AS previous_place, p.popularity AS previous_popularity
FROM ranked m LEFT JOIN ranked p
  ON p.product_id = m.product_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
WHERE m.place <= 10
"""

ROLLING_POPULARITY = f"""
SELECT date_trunc('week', sold_at)::DATE - back AS window_start, product_id,
       count(DISTINCT customer_id) AS popularity
FROM {NON_NULL_ID_ROWS}, (VALUES (0), (7), (14), (21)) days(back)
WHERE sold_at IS NOT NULL GROUP BY ALL
"""

TOP_PRODUCT_OVERLAP = f"""
WITH top AS (
    SELECT product_id, list(customer_id) AS customers FROM ({DISTINCT_PAIRS})
    GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 20
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       len(list_intersect(a.customers, b.customers)) AS shared_customers,
       shared_customers / (len(a.customers) + len(b.customers) - shared_customers) AS overlap
FROM top a JOIN top b ON a.product_id < b.product_id
"""

RECOMMEND_PRODUCTS = """
    WITH pairs AS (
        SELECT DISTINCT product_id, customer_id FROM retail_rows
        WHERE quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL),
    sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers FROM pairs),
    companions AS (
        SELECT a.product_id, b.product_id AS companion, count(*) AS shared
        FROM sized a JOIN sized b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
        GROUP BY a.product_id, b.product_id, a.buyers, b.buyers HAVING shared >= 2
        QUALIFY row_number() OVER (
            PARTITION BY a.product_id
            ORDER BY shared / (a.buyers + b.buyers - shared) DESC, companion) <= 10),
    candidates AS (
        SELECT customer_id, companion AS product_id, sum(shared)::BIGINT AS score
        FROM pairs JOIN companions USING (product_id) GROUP BY customer_id, companion)
    SELECT customer_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)::INT
               AS place,
           product_id, score
    FROM candidates ANTI JOIN pairs USING (product_id, customer_id) QUALIFY place <= 5"""
