"""Detect late data from each row's own event and ingestion timestamps.

Unlike a watermark, this does not depend on which rows arrived earlier, so a replay gives the same
result regardless of batch boundaries or ordering.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_late_rows(
    df: DataFrame, event_time: str, max_hours: int
) -> tuple[DataFrame, DataFrame]:
    """Split into rows received within ``max_hours`` of the event and the rest, with a ``reason``."""
    reason_expr = f"""
        CASE WHEN `{event_time}` IS NULL THEN 'undated'
             WHEN received_at > `{event_time}` + INTERVAL {max_hours} HOURS THEN 'late' END"""
    flagged_df = df.withColumn("reason", F.expr(reason_expr))
    return flagged_df.filter("reason IS NULL").drop("reason"), flagged_df.filter(
        "reason IS NOT NULL"
    )
