"""Size thresholds that select an execution strategy. They never affect results.

Each is read from the Spark session, so ``--conf spark.hubward.tileRows=50000`` overrides it.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.key, str(self.default)))

    def rows(self, df: DataFrame, width: int) -> int:
        """Convert a limit on values to a row limit, given ``width`` values per row."""
        return max(1, self.of(df) // width)


# Maximum number of coordinates a task may hold in memory at a time.
TASK_VALUES = Limit("spark.hubward.taskValues", 16_000_000)
# Number of values per chunk when a task does not need all of its rows at once.
CHUNK_VALUES = Limit("spark.hubward.chunkValues", 1_000_000)
# Maximum number of values to collect or broadcast.
COLLECT_VALUES = Limit("spark.hubward.collectValues", 4_000_000)
# Maximum number of points per group that a single task may cluster.
SOLVER_ROWS = Limit("spark.hubward.solverRows", 20_000)
# Maximum rows per side before a spatial tile is split, when computing every ball's weight.
TILE_ROWS = Limit("spark.hubward.tileRows", 40_000)
# The same limit for tiles that are only searched for nearest centers or the max-weight ball.
SEARCH_ROWS = Limit("spark.hubward.searchRows", 250_000)
# Maximum rows per join key before the key is salted.
HOT_KEY_ROWS = Limit("spark.hubward.hotKeyRows", 250_000)
# Largest N for a per-task top-N; larger results are ranked by a distributed sort.
TOP_ROWS = Limit("spark.hubward.topRows", 1_000)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
