"""DuckDB subqueries that define the inputs of the built-in queries."""


def valid_point_sql(column: str, dim: int) -> str:
    all_finite = " AND ".join(f"isfinite({column}[{i}])" for i in range(1, dim + 1))
    return f"len({column}) = {dim} AND {all_finite}"


def distance_sql(a: str, b: str, dim: int) -> str:
    differences = (f"({a}[{i}] - {b}[{i}])" for i in range(1, dim + 1))
    return "sqrt(" + " + ".join(f"{d} * {d}" for d in differences) + ")"


NON_NULL_ID_ROWS = """(
    SELECT * FROM retail_rows WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
)"""

PURCHASES = f"""(
    SELECT * REPLACE (lower(country) AS country) FROM {NON_NULL_ID_ROWS}
    WHERE quantity > 0 AND country IS NOT NULL
)"""

TRANSACTION_LINES = """(
    SELECT line_id, file_name, len(f) AS n_fields, f[2] AS product_id, f[8] AS country,
           if(f[4] SIMILAR TO '[+-]?[0-9]+', TRY_CAST(f[4] AS INT), NULL) AS quantity,
           if(f[7] SIMILAR TO '[+-]?[0-9]+', TRY_CAST(f[7] AS INT), NULL) AS customer_id,
           n_fields >= 8 AND quantity IS NOT NULL AND customer_id IS NOT NULL AS is_good
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM retail_text)
)"""

READINGS = f"(SELECT * FROM feature_points WHERE {valid_point_sql('point', 7)})"

PLAN_CENTERS = f"""(
    SELECT *, (row_number() OVER (PARTITION BY plan_name ORDER BY center_id) - 1)::INT AS center_pos
    FROM plan_centers WHERE plan_name IS NOT NULL AND {valid_point_sql("center", 7)}
)"""

LIVE_CENTERS = f"(SELECT * FROM {PLAN_CENTERS} WHERE plan_name = 'live')"

PLAN_DISTANCES = f"""(
    SELECT *, {distance_sql("point", "center", 7)} AS dist FROM {READINGS}, {PLAN_CENTERS}
)"""

NEAREST_IN_PLANS = f"""(
    SELECT * EXCLUDE (point, center) FROM {PLAN_DISTANCES}
    QUALIFY row_number() OVER (PARTITION BY plan_name, point_id ORDER BY dist, center_id) = 1
)"""

NEAREST_LIVE = f"(SELECT * FROM {NEAREST_IN_PLANS} WHERE plan_name = 'live')"

PICKUPS = f"(SELECT * FROM pickups WHERE {valid_point_sql('point', 2)})"

WEIGHTED_PICKUPS = f"""(
    SELECT * REPLACE (coalesce(weight, 1) AS weight) FROM {PICKUPS} WHERE coalesce(weight, 1) >= 0
)"""

SITES = f"(SELECT * FROM sites WHERE {valid_point_sql('point', 2)})"
