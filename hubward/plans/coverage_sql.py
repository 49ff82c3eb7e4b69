"""DuckDB SQL equivalents of the coverage queries, using brute-force pairwise comparison."""

from hubward.plans.inputs_sql import PICKUPS, SITES, WEIGHTED_PICKUPS, distance_sql

_DISTANCE_SQL = distance_sql("p.point", "s.point", 2)

UNIT_WEIGHTS = f"SELECT pickup_id, point, 1::BIGINT AS weight FROM {PICKUPS}"

WEIGHTED_LOCATIONS = f"""
SELECT min(pickup_id) AS first_id, point[1] + 0.0 AS latitude, point[2] + 0.0 AS longitude,
       count(*) AS n_rows, sum(weight)::BIGINT AS weight
FROM {WEIGHTED_PICKUPS} GROUP BY latitude, longitude
"""

NEAREST_SITE = f"""
WITH pairs AS (SELECT pickup_id, site_id, {_DISTANCE_SQL} AS dist FROM {PICKUPS} p, {SITES} s)
SELECT pickup_id, min(site_id) AS site_id, dist
FROM pairs
JOIN (SELECT pickup_id, min(dist) AS dist FROM pairs GROUP BY ALL) USING (pickup_id, dist)
GROUP BY ALL
"""

WEIGHTED_OBJECTIVE_BY_CITY = f"""
WITH nearest AS (
    SELECT city_id, pickup_id, weight, min({_DISTANCE_SQL}) AS dist, count(site_id) AS n_sites
    FROM {WEIGHTED_PICKUPS} p LEFT JOIN {SITES} s USING (city_id)
    WHERE city_id IS NOT NULL GROUP BY ALL
)
SELECT city_id, sum(weight)::BIGINT AS total_weight, n_sites,
       if(n_sites > 0, coalesce(max(dist) FILTER (at_least_as_far > 150), 0), NULL) AS objective
FROM (SELECT *, sum(weight) OVER (PARTITION BY city_id ORDER BY dist DESC) AS at_least_as_far
      FROM nearest)
GROUP BY city_id, n_sites
"""

BALL_JOIN = f"""
SELECT site_id, pickup_id, {_DISTANCE_SQL} AS dist FROM {PICKUPS} p, {SITES} s WHERE dist <= 1 / 128
"""

SITE_DEMAND = f"""
SELECT site_id, count(pickup_id) AS n_points, coalesce(sum(weight), 0)::BIGINT AS ball_weight,
       max(picked_at) AS last_picked_at
FROM {SITES}
LEFT JOIN (FROM ({BALL_JOIN}) JOIN {WEIGHTED_PICKUPS} USING (pickup_id)) USING (site_id)
GROUP BY site_id
"""

BALL_WEIGHTS = f"SELECT site_id, n_points, ball_weight FROM ({SITE_DEMAND})"

HEAVIEST_BALL = f"""
SELECT city_id, s.pickup_id AS center_id, sum(p.weight)::BIGINT AS ball_weight, count(*) AS n_points
FROM {WEIGHTED_PICKUPS} s JOIN {WEIGHTED_PICKUPS} p USING (city_id)
WHERE {_DISTANCE_SQL} <= 1 / 1024 GROUP BY city_id, center_id
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY ball_weight DESC, center_id) = 1
"""

UNCOVERED_POINTS = f"""
SELECT pickup_id, city_id, weight
FROM {WEIGHTED_PICKUPS} LEFT JOIN ({NEAREST_SITE}) USING (pickup_id)
WHERE dist IS NULL OR dist > 3 / 128
"""

UNCOVERED_WEIGHT = f"""
SELECT city_id, step::INT AS step, pow(2, step) / 512 AS radius,
       count(*) FILTER (is_uncovered) AS n_uncovered,
       sum(if(is_uncovered, weight, 0))::BIGINT AS uncovered_weight,
       uncovered_weight <= 150 AS feasible
FROM (
    SELECT *, dist IS NULL OR dist > pow(2, step) / 512 AS is_uncovered
    FROM (FROM {WEIGHTED_PICKUPS} LEFT JOIN ({NEAREST_SITE}) USING (pickup_id)), range(8) r(step)
) WHERE city_id IS NOT NULL GROUP BY city_id, step
"""


def _half_min_distance_sql(points: str) -> str:
    return f"""(
        WITH first AS (
            FROM {points} QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY pickup_id) <= 16
        )
        SELECT city_id, min({_DISTANCE_SQL}) / 2 AS radius FROM first p JOIN first s USING (city_id)
        WHERE p.pickup_id < s.pickup_id GROUP BY city_id
    )"""


INITIAL_RADIUS = f"""
WITH positions AS (SELECT city_id, point, min(pickup_id) AS pickup_id FROM {PICKUPS} GROUP BY ALL)
SELECT city_id, n_points,
       coalesce(a.radius, 0) AS initial_radius, coalesce(b.radius, 0) AS distinct_radius
FROM (SELECT city_id, count(*) AS n_points FROM {PICKUPS} WHERE city_id IS NOT NULL GROUP BY ALL)
LEFT JOIN {_half_min_distance_sql(PICKUPS)} a USING (city_id)
LEFT JOIN {_half_min_distance_sql("positions")} b USING (city_id)
"""

ISOLATED_POINTS = f"""
SELECT s.pickup_id, (count(*) - 1)::INT AS n_neighbors FROM {PICKUPS} s, {PICKUPS} p
WHERE {_DISTANCE_SQL} <= 1 / 128 GROUP BY s.pickup_id HAVING n_neighbors < 5
"""
