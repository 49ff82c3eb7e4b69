"""Exact farthest-first traversal and weighted coresets, for groups of any size.

A group that fits in one task is traversed within that task. A larger group stays distributed: its
tasks propose candidate points, a traversal of the candidates becomes the provisional result, and
each further pass finds the points that violate or nearly violate it, meaning that they would have
been selected first. A provisional result with no violations is exact. Every pass finalizes at
least one more selected point and usually many.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.kernels.traversal import (
    replay_traversal,
    estimate_violation_ratios,
    farthest_first_traversal,
)
from hubward.operators.grouped import (
    SHARD_COLUMN,
    CachedChunks,
    Kernel,
    apply_to_groups,
    to_numpy,
)
from hubward.operators.points import (
    as_point_column,
    dimension,
    ensure_weights,
    with_shards,
    with_weights,
)
from hubward.operators.sizing import GROUP, rows_per_chunk, local_table, route_by_size
from hubward.settings import COLLECT_VALUES, TASK_VALUES

_FIGURES = "pos INT, gap DOUBLE, weight BIGINT, radius DOUBLE, total_dist DOUBLE"
# Candidates are keyed by ``contest``, with two keys per point to select. Each key is hash-bucketed
# by id and only the top candidate per bucket is kept, which bounds the output for any task count.
_PROPOSAL = "contest INT, score DOUBLE"
_LANES = 32
# Near-violation candidates that each chunk proposes, per point to select.
_NEAR_MISSES = 2
# Candidates retained between passes, per point to select. Only these are collected to the driver.
_MEMORY = 3
# Peak task memory as a multiple of the group size. A task holds the input, its array form, a copy
# sorted by id and a copy augmented for dot products, plus traversal statistics and scratch arrays.
_COPIES = 8


def _select_coreset(points: np.ndarray, weights: np.ndarray, count: int):
    result = farthest_first_traversal(points, weights, count)
    return (
        result.picks,
        np.arange(len(result.radius)),
        result.gaps,
        result.weight,
        result.radius,
        result.total,
    )


def coreset_kernel(count: int, by: Sequence[str]) -> Kernel:
    function = partial(_select_coreset, count=count)
    return Kernel(
        function, ["point", "weight"], [*by, "id", "point"], _FIGURES, in_id_order=True
    )


def farthest_first(
    points: DataFrame, count: int, by: Sequence[str] = (), known_rows: int | None = None
) -> DataFrame:
    """Select up to ``count`` points with distinct positions per group by farthest-first traversal.

    The first point has the lowest id, and each later one is the farthest from those already
    selected. Each output row has ``pos``, ``id``, ``point``, ``gap`` (the distance to the earlier
    selections) and ``weight`` (the total weight nearest to it once the traversal is complete).
    ``radius`` and ``total_dist`` are the maximum and total distance from the group's points to the
    points selected up to and including this one.

    ``known_rows`` is an optional upper bound on the group size that avoids counting the rows.
    """
    require_at_least(1, count=count)
    dim = dimension(points)
    point = as_point_column(F.col("point"), dim)
    selected = route_by_size(
        ensure_weights(points).select(*by, "id", point, "weight"),
        by,
        in_tasks=lambda df: apply_to_groups(df, by, coreset_kernel(count, by)),
        across_tasks=lambda df: _traverse_across_tasks(df, count),
        max_rows=TASK_VALUES.rows(points, _COPIES * (dim + 2)),
        batch_size=COLLECT_VALUES.rows(points, _MEMORY * count * (dim + 2)),
        known_rows=known_rows,
    )
    return selected.select(
        *by, "pos", "id", point, "gap", "weight", "radius", "total_dist"
    )


@dataclass(frozen=True)
class _Guess:
    """Provisional traversal of one group, computed from its most recent candidates."""

    ids: np.ndarray
    points: np.ndarray
    radii: (
        np.ndarray
    )  # After each selection, the distance a point must reach to be selected next

    @classmethod
    def of(cls, traversal: pa.Table, count: int) -> "_Guess":
        ids, points, radii = (
            to_numpy(traversal[name][:count]) for name in ("id", "point", "radius")
        )
        return cls(
            ids, points, np.where(np.arange(len(ids)) == count - 1, np.inf, radii)
        )

    def rows(self, stats: list[tuple]) -> Iterator[tuple]:
        """Yield one output row per selected point, given its weight, radius and total distance."""
        gaps = [None, *self.radii[:-1].tolist()]
        selected = zip(
            self.ids.tolist(), self.points.T.tolist(), gaps, stats, strict=True
        )
        for pos, (point_id, point, gap, point_stats) in enumerate(selected):
            yield point_id, point, pos, gap, *point_stats


def _proposal_kernel(guesses: dict[int, _Guess], count: int) -> Kernel:
    arrays_by_group = {
        group: (guess.points, guess.radii) for group, guess in guesses.items()
    }

    def propose_candidates(group: np.ndarray, points: np.ndarray):
        if group[0] not in arrays_by_group:
            result = farthest_first_traversal(points, 1, count)
            return (
                result.picks,
                np.arange(len(result.radius)),
                np.nan_to_num(result.gaps),
            )
        selected, radii = arrays_by_group[group[0]]
        violation_ratios = estimate_violation_ratios(points, selected, radii)
        top_n = min(len(violation_ratios), _NEAR_MISSES * count)
        top_indices = np.argpartition(violation_ratios, -top_n)[-top_n:]
        candidate_indices = np.union1d(
            top_indices, np.flatnonzero(~(violation_ratios < 1))
        )
        result = replay_traversal(points.take(candidate_indices, axis=1), 1, selected)
        contest_ids = np.append(np.arange(len(radii)), count + np.arange(top_n) % count)
        row_indices = np.append(candidate_indices[result.farthest], top_indices)
        return (
            row_indices,
            contest_ids,
            np.append(result.radius, violation_ratios[top_indices]),
        )

    return Kernel(
        propose_candidates,
        [GROUP, "point"],
        [GROUP, "id", "point"],
        _PROPOSAL,
        in_id_order=True,
    )


def _traverse_proposals(
    proposals: DataFrame, previous_traversals: DataFrame | None, count: int
) -> pa.Table:
    """Traverse each group's top candidate per bucket together with its previous traversal.

    The traversal runs on the executors and continues past ``count`` points, so that the next-best
    candidates are retained for the next pass.
    """
    buckets = proposals.groupBy(
        GROUP, "contest", F.expr(f"pmod(xxhash64(id), {_LANES})")
    )
    top_per_bucket = buckets.agg(F.expr("min(struct(-score, id, point)) AS winner"))
    candidates = top_per_bucket.select(GROUP, "winner.id", "winner.point")
    if previous_traversals is not None:
        candidates = candidates.union(previous_traversals.select(*candidates.columns))
    traversals = apply_to_groups(
        with_weights(candidates), [GROUP], coreset_kernel(_MEMORY * count, [GROUP])
    )
    return traversals.select(GROUP, "id", "point", "radius").toArrow()


def _aggregate_pick_stats(
    chunks: CachedChunks, guesses: dict[int, _Guess]
) -> dict[int, list[tuple]]:
    """Aggregate the weight, radius and total distance for each group and selected point."""
    selected_by_group = {group: guess.points for group, guess in guesses.items()}

    def compute_chunk_stats(group: np.ndarray, points: np.ndarray, weights: np.ndarray):
        result = replay_traversal(points, weights, selected_by_group[group[0]])
        return (
            result.farthest,
            np.arange(len(result.radius)),
            result.weight,
            result.radius,
            result.total,
        )

    stats_schema = "pos INT, weight BIGINT, radius DOUBLE, total_dist DOUBLE"
    totals = (
        chunks.apply(
            Kernel(
                compute_chunk_stats, [GROUP, "point", "weight"], [GROUP], stats_schema
            )
        )
        .groupBy(GROUP, "pos")
        .agg(F.sum("weight"), F.max("radius"), F.sum("total_dist"))
    )
    stats_by_group = defaultdict(list)
    for group, _, *stats in sorted(totals.collect()):
        stats_by_group[group].append(stats)
    return stats_by_group


def _traverse_across_tasks(points: DataFrame, count: int) -> DataFrame:
    dim = dimension(points)
    guesses: dict[int, _Guess] = {}
    with CachedChunks(points, [GROUP], rows_per_chunk(points, dim + 2)) as chunks:
        unconverged_filter = previous_traversals = None
        while True:
            proposals = chunks.apply(
                _proposal_kernel(guesses, count), unconverged_filter
            )
            traversals, changed_groups = (
                _traverse_proposals(proposals, previous_traversals, count),
                [],
            )
            groups = np.unique(
                to_numpy(traversals[GROUP]), return_index=True, return_counts=True
            )
            for group, start, size in np.transpose(groups).tolist():
                guess = _Guess.of(traversals.slice(start, size), count)
                if group not in guesses or not np.array_equal(
                    guesses[group].ids, guess.ids
                ):
                    changed_groups.append(group)
                guesses[group] = guess
            if not changed_groups:
                break
            unconverged_filter = F.col(GROUP).isin(changed_groups)
            previous_traversals = points.sparkSession.createDataFrame(
                traversals
            ).filter(unconverged_filter)
        stats_by_group = _aggregate_pick_stats(chunks, guesses)
    rows = [
        (group, *row)
        for group, guess in guesses.items()
        for row in guess.rows(stats_by_group[group])
    ]
    schema = f"{GROUP} INT, id BIGINT, point ARRAY<DOUBLE>, {_FIGURES}"
    return local_table(points.sparkSession, rows, schema)


def coreset(
    points: DataFrame,
    size: int,
    num_shards: int,
    by: Sequence[str] = (),
    known_rows: int | None = None,
) -> DataFrame:
    """Reduce each shard to a weighted coreset of at most ``size`` points.

    Each coreset point gets the total weight of the points nearest to it. An existing ``shard``
    column is preserved. ``known_rows`` is an upper bound on the rows per shard.
    """
    if SHARD_COLUMN not in points.columns:
        points = with_shards(points, num_shards)
    return farthest_first(points, size, [*by, SHARD_COLUMN], known_rows)


def coreset_errors(
    points: DataFrame, sizes: Sequence[int], num_shards: int
) -> DataFrame:
    """Compute ``coreset_size``, ``max_error`` and ``mean_error`` for each per-shard size ``m``.

    A smaller coreset is a prefix of a larger one, so a single traversal covers all sizes.
    """
    return (
        coreset(points.select("id", "point"), max(sizes), num_shards)
        .withColumn("m", F.explode(F.lit(list(sizes))))
        .groupBy("m")
        .agg(
            F.expr("int(count_if(pos < m)) AS coreset_size"),
            F.expr("max(if(pos = m - 1, radius, 0D)) AS max_error"),
            F.expr("sum(if(pos = m - 1, total_dist, 0D)) / sum(weight) AS mean_error"),
        )
    )
