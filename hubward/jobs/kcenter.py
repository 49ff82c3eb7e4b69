"""Run k-center on point text files and report the centers, objective and per-phase timings."""

import hashlib
import logging
import math
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.operators.kcenter import DEFAULT_GUESS_STATS, kcenter
from hubward.operators.scoring import objective
from hubward.operators.sizing import local_table, materialize_small
from hubward.operators.traversal import coreset
from hubward.operators.two_round import coreset_size, solve_coreset
from hubward.sources.folders import materialize_and_count
from hubward.sources.points import COMMONEST_DIM, PointFiles, open_points
from hubward.sources.stored import StoredTable, publish
from hubward.sources.text import fingerprint_files

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = """
    path STRING, input_id STRING, k INT, z INT, shards INT, n_points BIGINT, coreset_size INT,
    num_centers INT, initial_guess DOUBLE, final_guess DOUBLE, num_guesses INT, objective DOUBLE,
    reading_seconds DOUBLE, coreset_seconds DOUBLE, solving_seconds DOUBLE, scoring_seconds DOUBLE
"""


@dataclass(frozen=True)
class PointInput:
    """Input path and read options for point files; see :func:`open_points`."""

    path: str
    dim: int | str = COMMONEST_DIM
    strict: bool = False
    line_sep: str | None = None
    file_order: tuple[str, ...] = ()

    def identity(self, spark: SparkSession) -> str:
        """Return a fingerprint that changes whenever the files or the read options change."""
        hash_input = f"{self!r} {fingerprint_files(spark, self.path)}"
        return hashlib.sha256(hash_input.encode()).hexdigest()[:16]


@dataclass(frozen=True)
class ClusteringReport:
    centers: DataFrame
    facts: dict[
        str, object
    ]  # parameters, metrics and phase timings, keyed by run log column

    def table(self) -> DataFrame:
        """Return the centers with the run's point count, radius guess statistics and objective."""
        n_points = F.lit(self.facts["n_points"]).cast("long").alias("n_points")
        objective_col = F.lit(self.facts["objective"]).alias("objective")
        return self.centers.select(
            "center_pos", "center", n_points, *DEFAULT_GUESS_STATS, objective_col
        )

    def lines(self) -> Iterator[str]:
        for name, value in self.facts.items():
            yield f"{name.replace('_', ' ')}: {value}"
        for row in sorted(self.centers.select("center_pos", "center").collect()):
            yield f"center {row.center_pos}: {row.center}"


@contextmanager
def _time_phase(facts: dict, phase: str) -> Iterator[None]:
    start = time.perf_counter()
    yield
    facts[f"{phase}_seconds"] = round(time.perf_counter() - start, 3)


@contextmanager
def _open_run_input(
    spark: SparkSession, source: PointInput, k: int, z: int, output: str
) -> Iterator[tuple[PointFiles, dict]]:
    """Yield the cached points and initial run metadata. Invalid lines go to ``output/quarantine``."""
    require_at_least(1, k=k)
    require_at_least(0, z=z)
    start = time.perf_counter()
    with open_points(spark, **asdict(source)) as files:
        quarantine = StoredTable(spark, f"{output}/quarantine")
        if files.n_rejected or quarantine.versions():
            quarantine.replace(files.rejected)
        facts = {"path": source.path, "n_points": files.n_points, "k": k, "z": z}
        facts["reading_seconds"] = round(time.perf_counter() - start, 3)
        yield files, facts


def _evaluate_centers(
    files: PointFiles, centers: DataFrame, facts: dict
) -> ClusteringReport:
    guess_stats = centers.select(*DEFAULT_GUESS_STATS).collect()
    facts |= {"num_centers": len(guess_stats)} | (
        guess_stats[0].asDict() if guess_stats else DEFAULT_GUESS_STATS
    )
    with _time_phase(facts, "scoring"):
        facts["objective"] = objective(files.coordinates, centers, facts["z"])
    log.info("clustered: %s", facts)
    return ClusteringReport(centers, facts)


def _cluster_two_round(
    files: PointFiles, facts: dict, num_shards: int
) -> ClusteringReport:
    facts = facts | {"shards": num_shards}
    k, z = facts["k"], facts["z"]
    rows_per_shard = math.ceil(files.n_points / num_shards)
    with _time_phase(facts, "coreset"):
        coreset_df = coreset(
            files.points, coreset_size(k, z), num_shards, known_rows=rows_per_shard
        )
        coreset_df, facts["coreset_size"] = materialize_and_count(coreset_df)
    with _time_phase(facts, "solving"):
        centers, _ = materialize_small(
            solve_coreset(coreset_df, k, z, facts["coreset_size"])
        )
    return _evaluate_centers(files, centers, facts)


def _publish_centers(report: ClusteringReport, output: str) -> ClusteringReport:
    return ClusteringReport(
        publish(report.centers.coalesce(1), f"{output}/centers"), report.facts
    )


def run_direct(
    spark: SparkSession, source: PointInput, k: int, z: int, output: str
) -> ClusteringReport:
    """Cluster with every point as a candidate center, and write ``output/centers``."""
    with _open_run_input(spark, source, k, z, output) as (files, facts):
        with _time_phase(facts, "solving"):
            centers = kcenter(files.points, k, z)
        return _publish_centers(_evaluate_centers(files, centers, facts), output)


def run_two_round(
    spark: SparkSession,
    source: PointInput,
    k: int,
    z: int,
    num_shards: int,
    output: str,
) -> ClusteringReport:
    """Partition the points into shards, cluster their coresets, and write ``output/centers``."""
    require_at_least(1, num_shards=num_shards)
    with _open_run_input(spark, source, k, z, output) as (files, facts):
        return _publish_centers(_cluster_two_round(files, facts, num_shards), output)


def run_shard_sweep(
    spark: SparkSession,
    source: PointInput,
    k: int,
    z: int,
    shard_counts: Sequence[int],
    output: str,
) -> DataFrame:
    """Cluster once per shard count, and return the matching rows of ``output/run_log``.

    Each run is logged as soon as it ends, and runs already logged for this input are skipped.
    """
    require_at_least(1, num_shards=min(shard_counts))
    run_log = StoredTable(spark, f"{output}/run_log")
    input_id = source.identity(spark)

    def read_logged_runs() -> DataFrame:
        same_config = (
            (F.col("input_id") == input_id) & (F.col("k") == k) & (F.col("z") == z)
        )
        runs = run_log.read(schema=RUN_LOG_SCHEMA)
        return runs.filter(same_config & F.col("shards").isin(list(shard_counts)))

    previous_runs = read_logged_runs()
    completed = {row.shards for row in previous_runs.select("shards").collect()}
    if pending := [
        count for count in dict.fromkeys(shard_counts) if count not in completed
    ]:
        with _open_run_input(spark, source, k, z, output) as (files, facts):
            for num_shards in pending:
                log_entry = _cluster_two_round(files, facts, num_shards).facts | {
                    "input_id": input_id
                }
                row = [log_entry.get(name) for name in previous_runs.columns]
                run_log.append(local_table(spark, [row], RUN_LOG_SCHEMA))
    return read_logged_runs()
