"""Coreset-based k-center with outliers (Ceccarello, Pietracaprina and Pucci, 2019).

Each shard is first reduced to a coreset of ``k + z + 1`` weighted points. The solver then runs on
the union of the coresets, whose size depends on the parameters and not on the size of the table.
"""

import itertools
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.operators.comparison import plan_objectives
from hubward.operators.kcenter import DEFAULT_GUESS_STATS, kcenter
from hubward.operators.points import ensure_weights, with_shards
from hubward.operators.ranking import top_rows
from hubward.operators.scoring import farthest_in_groups, objective
from hubward.operators.sizing import local_table, materialize_small, union_all
from hubward.operators.traversal import coreset
from hubward.sources.folders import materialize, materialize_and_count

# Slack factor that compensates for the distance between a point and its coreset representative.
CORESET_ALPHA = 2
_SWEEP_BATCH_SIZE = 8


def coreset_size(k: int, z: int) -> int:
    """Return the per-shard coreset size that suffices for ``k`` centers and ``z`` outliers."""
    require_at_least(1, k=k)
    require_at_least(0, z=z)
    return k + z + 1


def solve_coreset(
    coreset_df: DataFrame,
    k: int,
    z: int,
    max_coreset_rows: int,
    alpha: float = CORESET_ALPHA,
    by: Sequence[str] = (),
) -> DataFrame:
    """Cluster a coreset of at most ``max_coreset_rows`` per group, ordered by shard and ``pos``."""
    ordered = coreset_df.withColumn(
        "_turn", F.shiftleft(F.col("shard").cast("long"), 32) + F.col("pos")
    )
    return kcenter(
        ordered, k, z, alpha, by, order_by="_turn", known_rows=max_coreset_rows
    )


def kcenter_two_round(
    points: DataFrame,
    k: int,
    z: int,
    num_shards: int,
    alpha: float = CORESET_ALPHA,
    by: Sequence[str] = (),
) -> DataFrame:
    """Find centers for the whole table or for each group, in the schema of :func:`kcenter`."""
    size = coreset_size(k, z)
    return solve_coreset(
        coreset(points, size, num_shards, by), k, z, size * num_shards, alpha, by
    )


def kcenter_multi_round(
    points: DataFrame,
    k: int,
    z: int,
    shard_counts: Sequence[int],
    alpha: float = CORESET_ALPHA,
) -> DataFrame:
    """Reshard and reduce the points to a coreset once per entry of ``shard_counts``, then solve.

    This lets the first pass use many shards without passing all their coresets to the solver.
    """
    size, max_coreset_rows = coreset_size(k, z), None
    for num_shards in shard_counts:
        points = coreset(
            with_shards(points, num_shards),
            size,
            num_shards,
            known_rows=max_coreset_rows,
        )
        max_coreset_rows = size * num_shards
    return solve_coreset(points, k, z, max_coreset_rows, alpha)


def with_group_objectives(
    points: DataFrame, centers: DataFrame, by: Sequence[str], k: int, z: int
) -> DataFrame:
    """Add each group's ``objective``, evaluated on its own points, to the group's centers."""
    centers = materialize(centers)
    scores = farthest_in_groups(points, centers, by, k, z).filter("place = 1")
    scores = scores.select(*by, F.coalesce("objective", F.lit(0.0)).alias("objective"))
    return centers.join(scores, list(by))


def summary(points: DataFrame, k: int, z: int, num_shards: int) -> DataFrame:
    """Cluster and score a table, and return a one-row summary of the run."""
    centers = materialize(kcenter_two_round(points, k, z, num_shards))
    return centers.agg(
        F.lit(points.count()).cast("long").alias("n_points"),
        F.lit(k).alias("k"),
        F.lit(z).alias("z"),
        F.lit(num_shards).alias("shards"),
        F.count("*").cast("int").alias("num_centers"),
        *(
            F.coalesce(F.max(name), F.lit(default)).alias(name)
            for name, default in DEFAULT_GUESS_STATS.items()
        ),
        F.lit(objective(points, centers, z)).alias("objective"),
    )


def parameter_sweep(
    points: DataFrame,
    ks: Sequence[int],
    zs: Sequence[int],
    alphas: Sequence[float],
    num_shards: int,
) -> DataFrame:
    """Compute ``num_centers``, ``final_guess`` and ``objective`` for each ``(k, z, alpha)``.

    All combinations share one coreset, sized for the largest ``k`` and ``z``, and are scored in a
    single scan.
    """
    size = coreset_size(max(ks), max(zs))
    coreset_df, num_coreset_rows = materialize_and_count(
        coreset(points, size, num_shards)
    )

    @inheritable_thread_target(points.sparkSession)
    def solve(params: tuple[int, int, float]) -> DataFrame:
        k, z, alpha = params
        param_columns = {"k": F.lit(k), "_z": F.lit(z), "alpha": F.lit(alpha)}
        return materialize_small(
            solve_coreset(coreset_df, k, z, num_coreset_rows, alpha).withColumns(
                param_columns
            )
        )[0]

    param_grid = list(itertools.product(ks, zs, map(float, alphas)))
    with ThreadPoolExecutor(_SWEEP_BATCH_SIZE) as pool:
        solutions = union_all(pool.map(solve, param_grid))
    scores = plan_objectives(points, solutions, ["k", "_z", "alpha", "final_guess"], zs)
    return (
        local_table(points.sparkSession, param_grid, "k INT, z INT, alpha DOUBLE")
        .join(scores.filter("z = _z"), ["k", "z", "alpha"], "left")
        .select("k", "z", "alpha", "num_centers", "final_guess", "objective")
        .fillna(0)
    )


def random_split_trials(
    points: DataFrame, k: int, z: int, num_shards: int, trials: int, seed: int = 0
) -> DataFrame:
    """Cluster the points once for each of ``trials`` random shard assignments.

    Returns ``trial``, ``center_ids``, ``objective`` and ``is_best``. Shards are assigned by a
    seeded hash of the ids, so they are deterministic across reruns and task retries. The source is
    read once, and all trials share the materialized copy.
    """
    require_at_least(1, trials=trials)
    points, num_points = materialize_and_count(
        ensure_weights(points).select("id", "point", "weight")
    )
    size = coreset_size(k, z)

    def build_trial_coreset(trial: int) -> DataFrame:
        sharded = with_shards(
            points, num_shards, F.xxhash64("id", F.lit(trial), F.lit(seed))
        )
        return coreset(sharded, size, num_shards, known_rows=num_points).withColumn(
            "trial", F.lit(trial)
        )

    coresets = union_all(map(build_trial_coreset, range(1, trials + 1)))
    centers = materialize(
        solve_coreset(coresets, k, z, size * num_shards, by=["trial"])
    )
    ordered_center_ids = F.sort_array(
        F.collect_list(F.struct("center_pos", "center_id"))
    )["center_id"]
    centers_by_trial = centers.groupBy("trial").agg(
        ordered_center_ids.alias("center_ids")
    )
    scored = centers_by_trial.join(
        plan_objectives(points, centers, ["trial"], [z]), "trial"
    )
    return top_rows(scored, ["objective", "trial"], trials).select(
        "trial", "center_ids", "objective", (F.col("place") == 1).alias("is_best")
    )
