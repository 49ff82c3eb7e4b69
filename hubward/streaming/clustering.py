"""Maintain summaries and centers of an unbounded point stream with bounded state."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.operators.sizing import cached
from hubward.operators.summaries import (
    SUMMARY_COLUMNS,
    kcenter_from_summary,
    extend_summary,
)
from hubward.operators.two_round import coreset_size
from hubward.sources.stored import StoredTable
from hubward.streaming.runner import StreamJob

_CENTER_SCHEMA = "center_id BIGINT, center ARRAY<DOUBLE>"
# Summary capacity, as a multiple of the coreset size (k + z + 1) whose accuracy it must match.
_STREAM_CAPACITY_FACTOR = 16
_DAILY_CAPACITY_FACTOR = 8


def _update_summary(
    summary: StoredTable, capacity: int, delivered: DataFrame, number: int
) -> None:
    previous_df = summary.read(before=number, schema=SUMMARY_COLUMNS)
    with cached(delivered):
        updated_df = extend_summary(
            previous_df, delivered, capacity, known_rows=delivered.count()
        )
        summary.replace(updated_df, number)


def track_summary(job: StreamJob, points: DataFrame, capacity: int) -> StreamJob:
    """Maintain a ``summary`` of all points seen so far, as at most ``capacity`` weighted points."""
    summary = job.table("summary", SUMMARY_COLUMNS)
    update_summary = partial(_update_summary, summary, capacity)
    job.for_each_delivery(
        "summary", points.select("id", "point"), update_summary, [summary]
    )
    return job


def track_centers(job: StreamJob, points: DataFrame, k: int, z: int) -> StreamJob:
    """Maintain up to ``k`` ``centers`` for all points seen so far, allowing ``z`` outliers."""
    capacity = _STREAM_CAPACITY_FACTOR * coreset_size(k, z)
    summary = job.table("summary", SUMMARY_COLUMNS)
    centers = job.table("centers", _CENTER_SCHEMA)

    def recluster(delivered: DataFrame, number: int) -> None:
        _update_summary(summary, capacity, delivered, number)
        centers.replace(kcenter_from_summary(summary.read(), k, z), number)

    job.for_each_delivery(
        "centers", points.select("id", "point"), recluster, [summary, centers]
    )
    return job


def track_recent_centers(
    job: StreamJob, points: DataFrame, k: int, z: int, days: int
) -> StreamJob:
    """Maintain ``centers`` over a sliding window of the latest ``days`` days of ``measured_at``.

    Each date has its own summary, which is evicted when the date leaves the window.
    """
    require_at_least(1, days=days)
    capacity = _DAILY_CAPACITY_FACTOR * coreset_size(k, z)
    schema = f"day DATE, {SUMMARY_COLUMNS}"
    summaries = job.table("daily_summaries", schema)
    centers = job.table("centers", _CENTER_SCHEMA)

    def recluster(delivered: DataFrame, number: int) -> None:
        previous_df = summaries.read(before=number, schema=schema)
        with cached(delivered):
            days_df = delivered.select("day").union(previous_df.select("day"))
            latest_day, n_rows = days_df.agg(
                F.max(F.unix_date("day")), F.count("*")
            ).first()
            in_window = F.unix_date("day") > (latest_day or 0) - days
            recent_dfs = previous_df.filter(in_window), delivered.filter(in_window)
            summaries.replace(
                extend_summary(*recent_dfs, capacity, ["day"], known_rows=n_rows),
                number,
            )
        centers.replace(kcenter_from_summary(summaries.read(), k, z), number)

    dated_df = points.select("id", "point", F.to_date("measured_at").alias("day"))
    job.for_each_delivery("centers", dated_df, recluster, [summaries, centers])
    return job
