"""DuckDB SQL equivalents of the queries on raw text files."""

from hubward.plans.inputs_sql import TRANSACTION_LINES

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

POINT_LINES = f"""(
    SELECT *, list_transform(f, lambda x: TRY_CAST(x AS DOUBLE)) AS point,
           CASE WHEN f = [''] THEN 'blank'
                WHEN NOT list_bool_and(list_transform(
                    f, lambda x: x SIMILAR TO '{_DECIMAL_PATTERN}|[+-]?(NaN|Infinity)')) THEN 'not_numeric'
                WHEN NOT list_bool_and(list_transform(
                    point, lambda x: coalesce(isfinite(x), false))) THEN 'not_finite'
                ELSE 'parsed' END AS kind
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY source, file_name ORDER BY line_id) - 1 AS line_no,
               list_transform(
                   string_split(rtrim(line, ','), ','), lambda x: trim(x, ' ' || chr(9))) AS f
        FROM (SELECT 'feature_text' AS source, * FROM feature_text
              UNION ALL SELECT 'location_text', * FROM location_text)
    )
)"""

CHECK_TRANSACTION_FILES = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (n_fields < 8) AS n_short,
       count(*) FILTER (n_fields >= 8 AND quantity IS NULL) AS n_bad_quantity,
       count(*) FILTER (n_fields >= 8 AND quantity IS NOT NULL AND customer_id IS NULL)
           AS n_bad_customer,
       min(line_no) FILTER (NOT is_good) AS first_bad_line, bool_and(is_good) AS readable
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1 AS line_no
      FROM {TRANSACTION_LINES})
GROUP BY file_name
"""

CHECK_POINT_FILES = f"""
WITH lines AS {POINT_LINES}, dims AS (
    SELECT source, len(f)::INT AS dim FROM lines WHERE kind = 'parsed' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, dim) = 1
)
SELECT source, file_name, dim, count(*) AS n_lines,
       count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'not_numeric') AS n_not_numeric,
       count(*) FILTER (kind = 'not_finite') AS n_not_finite,
       count(*) FILTER (kind = 'parsed' AND len(f) <> dim) AS n_wrong_dim,
       count(*) FILTER (kind = 'parsed' AND len(f) = dim) AS n_good
FROM lines LEFT JOIN dims USING (source) GROUP BY ALL
"""

SCAN_TRANSACTIONS = f"""
SELECT file_name, product_id, quantity, customer_id, country FROM {TRANSACTION_LINES} WHERE is_good
"""

SCAN_POINTS = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS point_id,
       file_name, line_no, len(point)::INT AS dim, point
FROM {POINT_LINES} WHERE source = 'feature_text' AND kind = 'parsed'
"""

_REPORT_COLUMNS = """
    product_id, popularity,
    'Product ' || product_id || ' Popularity ' || popularity || '; ' AS label,
    (SELECT count(*) FROM retail_text) AS n_rows, (sum(popularity) OVER ())::BIGINT AS n_pairs
"""

HOME_POPULARITY_FROM_TEXT = f"""
SELECT product_id, count(DISTINCT customer_id) AS popularity FROM ({SCAN_TRANSACTIONS})
WHERE quantity > 0 AND lower(country) = 'veldoria' GROUP BY ALL
"""

POPULARITY_TOP_JOB = f"""
SELECT (row_number() OVER (ORDER BY popularity DESC, product_id))::INT AS place, {_REPORT_COLUMNS}
FROM ({HOME_POPULARITY_FROM_TEXT}) QUALIFY place <= 10
"""

POPULARITY_LISTING_JOB = f"""
SELECT row_number() OVER (ORDER BY product_id) AS place, {_REPORT_COLUMNS}
FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity
      FROM ({SCAN_TRANSACTIONS}) GROUP BY ALL)
"""
