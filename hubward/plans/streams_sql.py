"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from hubward.plans.coverage_sql import SITE_DEMAND
from hubward.plans.files_sql import HOME_POPULARITY_FROM_TEXT
from hubward.plans.inputs_sql import NON_NULL_ID_ROWS, NEAREST_LIVE, READINGS
from hubward.plans.retail_sql import DISTINCT_PAIRS, TOP_PRODUCTS_PER_COUNTRY
from hubward.plans.scoring_sql import KCENTER_OBJECTIVE

STREAM_POPULARITY = HOME_POPULARITY_FROM_TEXT

STREAM_NEW_PAIRS = DISTINCT_PAIRS

STREAM_TOP_PRODUCTS = TOP_PRODUCTS_PER_COUNTRY

STREAM_BALL_WEIGHTS = SITE_DEMAND

STREAM_DAILY_POPULARITY = f"""
SELECT sold_at::DATE AS sale_date, product_id, count(DISTINCT customer_id) AS popularity
FROM {NON_NULL_ID_ROWS} WHERE received_at <= sold_at + INTERVAL 72 HOURS GROUP BY ALL
"""

STREAM_CENTER_LOAD = f"""
SELECT measured_at::DATE AS measured_date, center_id, count(*) AS n_points,
       count(*) FILTER (dist > 64) AS n_far, max(dist) AS max_dist
FROM {NEAREST_LIVE} WHERE received_at <= measured_at + INTERVAL 72 HOURS GROUP BY ALL
"""

STREAM_OUTLIER_ALERTS = (
    f"SELECT point_id, center_id, dist FROM {NEAREST_LIVE} WHERE dist > 64"
)

STREAM_OBJECTIVE = f"""
SELECT plan_name, (SELECT count(*) FROM {READINGS}) AS n_points, objective
FROM ({KCENTER_OBJECTIVE}) WHERE z = 150
"""
