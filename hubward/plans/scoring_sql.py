"""DuckDB SQL equivalents of the plan scoring queries."""

from hubward.plans.inputs_sql import (
    LIVE_CENTERS,
    NEAREST_IN_PLANS,
    NEAREST_LIVE,
    PLAN_CENTERS,
    PLAN_DISTANCES,
)

_RANKED_IN_PLANS = f"""(
    SELECT *, row_number() OVER (PARTITION BY plan_name ORDER BY dist DESC, point_id) AS place,
           count(*) OVER (PARTITION BY plan_name) AS n_points
    FROM {NEAREST_IN_PLANS}
)"""

_RANKED_LIVE = f"(SELECT * FROM {_RANKED_IN_PLANS} WHERE plan_name = 'live')"

POINT_DISTANCES = (
    f"SELECT point_id, center_id, dist FROM {PLAN_DISTANCES} WHERE plan_name = 'live'"
)

NEAREST_CENTER = f"SELECT point_id, center_pos, center_id, dist FROM {NEAREST_LIVE}"

CENTER_WEIGHTS = f"""
SELECT center_id, center_pos, count(point_id) AS weight
FROM {LIVE_CENTERS} LEFT JOIN {NEAREST_LIVE} USING (center_id, center_pos) GROUP BY ALL
"""

FARTHEST_POINTS = f"""
SELECT place::INT AS place, point_id, center_id, dist FROM {_RANKED_LIVE} WHERE place <= 150
"""

KCENTER_OBJECTIVE = f"""
WITH wanted AS (
    SELECT plan_name, z, count(*)::INT AS num_centers
    FROM {PLAN_CENTERS}, (VALUES (0), (10), (150), (200)) budgets(z) GROUP BY ALL
), scored AS (
    SELECT w.*, coalesce(dist, 0) AS objective
    FROM wanted w LEFT JOIN {_RANKED_IN_PLANS} r ON r.plan_name = w.plan_name AND r.place = w.z + 1
)
SELECT *, (row_number() OVER (PARTITION BY z ORDER BY objective, plan_name))::INT AS place
FROM scored
"""

OBJECTIVE_BY_OUTLIER_SHARE = f"""
SELECT per_mille, n_points, n_points * per_mille // 1000 AS z, dist AS objective
FROM {_RANKED_LIVE}, (VALUES (1), (10), (50), (100)) shares(per_mille) WHERE place = z + 1
"""

CLUSTER_PROFILE = f"""
SELECT center_id,
       count(*) FILTER (place > 150) AS n_members, count(*) FILTER (place <= 150) AS n_outliers,
       max(dist) FILTER (place > 150) AS radius, avg(dist) FILTER (place > 150) AS mean_dist
FROM {LIVE_CENTERS} LEFT JOIN {_RANKED_LIVE} USING (center_id) GROUP BY ALL
"""

CENTER_REMOVAL_IMPACT = f"""
WITH others AS (
    SELECT c.center_id, min(dist) AS dist
    FROM {LIVE_CENTERS} c JOIN ({POINT_DISTANCES}) d ON d.center_id <> c.center_id
    GROUP BY c.center_id, point_id
), cuts AS (
    SELECT * FROM others QUALIFY row_number() OVER (PARTITION BY center_id ORDER BY dist DESC) = 151
)
SELECT center_id, weight AS n_moved,
       if(count(*) OVER () > 1, coalesce(dist, 0), NULL) AS objective_without
FROM ({CENTER_WEIGHTS}) LEFT JOIN cuts USING (center_id)
"""

PLAN_MIGRATION = f"""
SELECT a.center_id AS old_center_id, b.center_id AS new_center_id, count(*) AS n_points,
       count(*) FILTER (b.dist < a.dist) AS n_closer, max(b.dist) AS max_new_dist
FROM {NEAREST_LIVE} a JOIN {NEAREST_IN_PLANS} b USING (point_id)
WHERE b.plan_name = 'proposed' GROUP BY ALL
"""
