"""DuckDB SQL equivalents of the non-iterative clustering queries."""

from hubward.plans.inputs_sql import READINGS

SHARD_POINTS = f"""
SELECT ((point_id % 16 + 16) % 16)::INT AS shard, count(*) AS n_points,
       min(point_id) AS first_id, max(point_id) AS last_id
FROM {READINGS} GROUP BY shard
"""
