"""Monitor a stream of points against a static set of centers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.operators.assign import Centers, assign, prepare_centers
from hubward.operators.balls import BallIndex, distinct_centers
from hubward.operators.comparison import PLAN_COLUMN, CenterPlans
from hubward.operators.points import (
    invalid_points,
    aggregate_by_position,
    valid_points,
    ensure_weights,
)
from hubward.operators.skew import lookup_join
from hubward.streaming.lateness import split_late_rows
from hubward.streaming.runner import StreamJob


def emit_outlier_alerts(
    job: StreamJob, raw_df: DataFrame, dim: int, centers: Centers, radius: float
) -> StreamJob:
    """Append each point farther than ``radius`` from every center to ``alerts``.

    ``raw_df`` has an ``id`` and an unvalidated ``point``; invalid rows go to ``quarantine``.
    """
    centers = prepare_centers(centers)
    alerts = job.table("alerts", "id BIGINT, center_id BIGINT, dist DOUBLE")

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        outliers_df = assign(batch_df, centers).filter(F.col("dist") > radius)
        alerts.append(outliers_df.select("id", "center_id", "dist"), batch_id)

    job.append("quarantine", invalid_points(raw_df, dim))
    job.for_each_delivery(
        "alerts",
        valid_points(raw_df, dim).select("id", "point"),
        write_alerts,
        [alerts],
    )
    return job


def track_center_load(
    job: StreamJob, points: DataFrame, centers: Centers, radius: float, max_hours: int
) -> StreamJob:
    """Maintain each center's point count, outlier count and maximum distance in ``daily_load``.

    Points are grouped by the date of ``measured_at``. Late and undated points go to ``set_aside``.
    """
    centers = prepare_centers(centers)
    on_time_df, rejected_df = split_late_rows(points, "measured_at", max_hours)
    dated_df = on_time_df.select(
        "id", "point", F.to_date("measured_at").alias("measured_date")
    )

    def compute_load_metrics(batch_df: DataFrame) -> DataFrame:
        return assign(batch_df, centers).select(
            "measured_date",
            "center_id",
            F.lit(1).alias("n_points"),
            (F.col("dist") > radius).cast("long").alias("n_far"),
            F.col("dist").alias("max_dist"),
        )

    job.append("set_aside", rejected_df)
    job.accumulate(
        "daily_load",
        dated_df,
        compute_load_metrics,
        "measured_date DATE, center_id BIGINT, n_points BIGINT, n_far BIGINT, max_dist DOUBLE",
        {"n_points": "sum", "n_far": "sum", "max_dist": "max"},
    )
    return job


def track_ball_weights(
    job: StreamJob,
    points: DataFrame,
    centers: DataFrame,
    radius: float,
    event_time: str,
) -> StreamJob:
    """Maintain each center's ``n_points``, ``ball_weight`` and ``last_seen`` in ``ball_weights``.

    Both sides are grouped by position before the join, so duplicates do not multiply the work.
    """
    centers = centers.select("center_id", "center")
    ball_index = BallIndex(distinct_centers(centers), radius)
    point_aggs = (
        "count(*) AS n_points",
        "sum(weight) AS ball_weight",
        "max(seen) AS last_seen",
    )
    aggregations = {"n_points": "sum", "ball_weight": "sum", "last_seen": "max"}
    center_aggs = [
        f"{agg_func}({name}) AS {name}" for name, agg_func in aggregations.items()
    ]

    def compute_ball_weights(batch_df: DataFrame) -> DataFrame:
        pairs_df = ball_index.pairs(aggregate_by_position(batch_df, point_aggs))
        totals_df = aggregate_by_position(pairs_df, center_aggs, column="center")
        return lookup_join(centers, totals_df, ["center"], lookup_rows=ball_index.count)

    zero = F.lit(0).cast("long")
    null_timestamp = F.lit(None).cast(points.schema[event_time].dataType)
    initial_df = centers.select("center_id").withColumns(
        {"n_points": zero, "ball_weight": zero, "last_seen": null_timestamp}
    )
    job.accumulate(
        "ball_weights",
        ensure_weights(points).select(
            "point", "weight", F.col(event_time).alias("seen")
        ),
        compute_ball_weights,
        initial_df.schema,
        aggregations,
        start=initial_df,
    )
    return job


def track_objectives(
    job: StreamJob, points: DataFrame, centers: DataFrame, by: Sequence[str], z: int
) -> StreamJob:
    """Maintain exact ``objectives`` by keeping each plan's ``z + 1`` largest distances as state."""
    plans = CenterPlans(centers, by)
    requests_df = plans.table.withColumn("z", F.lit(z))
    state_schema = f"id BIGINT, {PLAN_COLUMN} INT, dist DOUBLE, place INT"
    top_distances = job.table("longest_distances", state_schema)

    def compute_objectives(n_points: int) -> DataFrame:
        scored_df = plans.read_objectives(
            top_distances.read(schema=state_schema), requests_df
        )
        return scored_df.select(
            *by, F.lit(n_points).cast("long").alias("n_points"), "objective"
        )

    objectives = job.table(
        "objectives",
        compute_objectives(0).schema,
        start=compute_objectives(0).coalesce(1),
    )

    def update_objectives(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = top_distances.read(before=batch_id, schema=state_schema).drop(
            "place"
        )
        candidates_df = plans.far_distances(batch_df, z + 1).unionByName(previous_df)
        top_distances.replace(plans.ranked(candidates_df, z + 1), batch_id)
        previous_row = objectives.read(before=batch_id).first()
        n_points = batch_df.count() + (previous_row.n_points if previous_row else 0)
        objectives.replace(compute_objectives(n_points).coalesce(1), batch_id)

    stream_df = points.select("id", "point")
    job.for_each_delivery(
        "objectives", stream_df, update_objectives, [top_distances, objectives]
    )
    return job
