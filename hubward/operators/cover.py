"""Distributed greedy ball cover for any radius and point density.

Candidates and points are partitioned into regions once. Each candidate region has an upper bound
on its ball weights, and only regions that could contain the best candidate are searched, one per
search. A search receives the point regions on the boundary of its balls, but only the total weight
of the fully contained ones. A new center affects only nearby balls, so all other results remain
valid and a single pass may select several centers.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.functions.grid import add_tolerance
from hubward.kernels.cover import ball_and_cover_radius, find_covering_center
from hubward.kernels.geometry import (
    ball_sums,
    box_to_box_distances,
    find_max_weight_query,
)
from hubward.operators.points import merge_positions
from hubward.operators.regions import Members, Regions
from hubward.operators.sizing import GROUP, local_table
from hubward.settings import COLLECT_VALUES, TASK_VALUES
from hubward.sources.folders import materialize_and_count

# Initial regions searched per cover per pass, and the growth factor when a pass selects no center.
_FIRST_WIDTH, _WIDENING = 32, 4
_FOUND = "search BIGINT, id BIGINT, point ARRAY<DOUBLE>, ball_weight BIGINT"


@dataclass
class CoverState:
    """State of one greedy run over one group.

    Centers are selected by the weight within radius ``ball`` and cover points within ``reach``.
    """

    group: int
    ball: float
    reach: float
    centers: list[Row] = field(default_factory=list)

    def covering(self, points: np.ndarray) -> np.ndarray:
        return find_covering_center(
            points, [center.point for center in self.centers], self.reach
        )


class _SearchState(NamedTuple):
    progress: "_Progress"
    own: int  # Index of the candidate region within its group
    inside: int  # Weight of the point regions fully contained in every candidate's ball
    regions: list[
        int
    ]  # Stored ids of the candidate region, then the boundary point regions


class _Progress:
    """Track one cover's weight bounds and the maximum-weight ball found in each region."""

    def __init__(self, cover: CoverState, candidates: Regions, points: Regions, k: int):
        self.cover = cover
        self._k = k
        self._width = _FIRST_WIDTH
        candidate_mask = candidates.groups == cover.group
        point_mask = points.groups == cover.group
        self._numbers = candidates.numbers[candidate_mask]
        self._point_numbers = points.numbers[point_mask]
        self._boxes = (
            candidates.low[:, candidate_mask],
            candidates.high[:, candidate_mask],
        )
        self._point_boxes = points.low[:, point_mask], points.high[:, point_mask]
        # For a partially covered region, the uncovered weight is only an upper bound.
        self._open_weights = points.weights[point_mask]
        self._is_touched = np.zeros(point_mask.sum(), bool)
        self._bounds = np.array(
            [self._bound(i) for i in range(candidate_mask.sum())], np.int64
        )
        self._found: dict[int, Row] = {}

    @property
    def is_done(self) -> bool:
        return len(self.cover.centers) == self._k or not self._bounds.any()

    def searches(self) -> Iterator[_SearchState]:
        for region_index in self._rivals()[: self._width].tolist():
            min_dists, max_dists = self._distances(region_index)
            is_inside = (max_dists <= self.cover.ball) & ~self._is_touched
            is_boundary = (
                (min_dists <= self.cover.ball) & ~is_inside & (self._open_weights > 0)
            )
            region_ids = [
                int(self._numbers[region_index]),
                *self._point_numbers[is_boundary].tolist(),
            ]
            yield _SearchState(
                self, region_index, int(self._open_weights[is_inside].sum()), region_ids
            )

    def note(self, region_index: int, best_candidate: Row) -> None:
        self._found[region_index], self._bounds[region_index] = (
            best_candidate,
            best_candidate.ball_weight,
        )

    def take_certain(self) -> None:
        """Keep selecting the best candidate found while no unsearched region could match it."""
        self._width = min(self._width * _WIDENING, len(self._bounds))
        while not self.is_done and not len(self._rivals()):
            self._take(
                min(self._found.values(), key=lambda row: (-row.ball_weight, row.id))
            )
            self._width = _FIRST_WIDTH

    def _take(self, center: Row) -> None:
        self.cover.centers.append(center)
        position = np.array(center.point)[:, None]
        min_dists, max_dists = box_to_box_distances(
            position, position, *self._point_boxes
        )
        self._is_touched |= min_dists <= self.cover.reach
        self._open_weights[max_dists <= self.cover.reach] = 0
        invalidation_radius = add_tolerance(self.cover.ball + self.cover.reach)
        for region_index in np.flatnonzero(
            box_to_box_distances(position, position, *self._boxes)[0]
            <= invalidation_radius
        ):
            self._found.pop(region_index, None)
            self._bounds[region_index] = min(
                self._bounds[region_index], self._bound(region_index)
            )

    def _rivals(self) -> np.ndarray:
        """Return the unsearched regions that may contain the next center, highest bound first."""
        weight_threshold = max([1, *(row.ball_weight for row in self._found.values())])
        region_indices = np.setdiff1d(
            np.flatnonzero(self._bounds >= weight_threshold), list(self._found)
        )
        return region_indices[np.argsort(-self._bounds[region_indices], kind="stable")]

    def _distances(self, region_index: int) -> tuple[np.ndarray, np.ndarray]:
        return box_to_box_distances(
            *(corner[:, [region_index]] for corner in self._boxes), *self._point_boxes
        )

    def _bound(self, region_index: int) -> int:
        return self._open_weights[
            self._distances(region_index)[0] <= self.cover.ball
        ].sum()


def _find_best_candidate_in_region(
    cover: CoverState,
    candidates: Members,
    boundary_regions: Iterator[Members],
    max_rows: int,
) -> tuple[int, int]:
    """Return the index and weight of the candidate whose ball has the most uncovered weight.

    Only points in ``boundary_regions`` are counted. The search uses branch and bound if they fit
    in memory, and otherwise sums their weights in batches.
    """
    sums = np.zeros(len(candidates.ids), np.int64)
    points = []
    weights = []
    for region in boundary_regions:
        if sum(map(len, weights)) > max_rows:
            sums += ball_sums(
                candidates.points, np.hstack(points), np.hstack(weights), cover.ball
            )
            points, weights = [], []
        is_uncovered = cover.covering(region.points) == len(cover.centers)
        points.append(region.points.compress(is_uncovered, axis=1))
        weights.append(region.weights[is_uncovered])
    if points:
        batch_args = (
            candidates.points,
            np.hstack(points),
            np.hstack(weights),
            cover.ball,
        )
        if not sums.any():
            return find_max_weight_query(*batch_args, limits=sums + batch_args[2].sum())
        sums += ball_sums(*batch_args)
    return int(sums.argmax()), int(sums.max())


def _run_searches(
    candidates: Regions, points: Regions, searches: list[_SearchState]
) -> list[Row]:
    """Run the searches in one pass and return one row per search.

    Rows are sorted so that each search reads its candidate region before its boundary regions.
    """
    spark, dim = points.table.sparkSession, points.dim
    max_rows = TASK_VALUES.rows(points.table, 8 * (dim + 1))
    search_params = [(search.progress.cover, search.inside) for search in searches]

    def search_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for search_id, search_rows in itertools.groupby(
            rows, key=lambda row: row[0].as_py()
        ):
            regions = (
                Members.unpacked(members.as_py(), dim) for _, members in search_rows
            )
            (cover, inside_weight), candidate_region = search_params[search_id], next(
                regions
            )
            with np.errstate(over="ignore", invalid="ignore"):
                best_index, weight = _find_best_candidate_in_region(
                    cover, candidate_region, regions, max_rows
                )
            result = {
                "search": search_id,
                "id": candidate_region.ids[best_index],
                "point": candidate_region.points[:, best_index],
            }
            yield pa.RecordBatch.from_pylist(
                [result | {"ball_weight": inside_weight + weight}]
            )

    request_rows = (
        (search_id, position > 0, region_id)
        for search_id, search in enumerate(searches)
        for position, region_id in enumerate(search.regions)
    )
    regions_df = candidates.table.withColumn("is_rim", F.lit(False)).union(
        points.table.withColumn("is_rim", F.lit(True))
    )
    requests_df = local_table(
        spark, request_rows, "search INT, is_rim BOOLEAN, region BIGINT"
    )
    num_partitions = min(len(searches), spark.sparkContext.defaultParallelism)
    return (
        regions_df.join(F.broadcast(requests_df), ["is_rim", "region"])
        .repartitionById(num_partitions, F.col("search"))
        .sortWithinPartitions("search", "is_rim")
        .select("search", "members")
        .mapInArrow(search_regions, _FOUND)
        .collect()
    )


def _run_search_batch(
    candidates: Regions, points: Regions, unfinished: list[_Progress]
) -> None:
    """Run as many pending searches as fit in one broadcast, and update each cover's progress."""
    searches = []
    row_budget = COLLECT_VALUES.rows(points.table, 3)
    for search in itertools.chain.from_iterable(
        progress.searches() for progress in unfinished
    ):
        searches.append(search)
        if (row_budget := row_budget - len(search.regions)) <= 0:
            break
    for result in _run_searches(candidates, points, searches):
        searches[result.search].progress.note(searches[result.search].own, result)
    for progress in unfinished:
        progress.take_certain()


def _covered_weights(points: Regions, covers: list[CoverState]) -> list[list[int]]:
    dim = points.dim
    covers_by_group = defaultdict(list)
    for cover_index, cover in enumerate(covers):
        covers_by_group[cover.group].append((cover_index, cover))

    def sum_weights_by_center(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group, members in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            region = Members.unpacked(members.as_py(), dim)
            for cover_index, cover in covers_by_group[group.as_py()]:
                center_indices = np.arange(len(cover.centers) + 1)
                np.add.at(
                    sums := 0 * center_indices,
                    cover.covering(region.points),
                    region.weights,
                )
                yield pa.record_batch(
                    {
                        "cover": 0 * center_indices + cover_index,
                        "place": center_indices,
                        "weight": sums,
                    }
                )

    schema = "cover BIGINT, place BIGINT, weight BIGINT"
    partial_sums = points.table.select(GROUP, "members").mapInArrow(
        sum_weights_by_center, schema
    )
    weights = [[0] * (len(cover.centers) + 1) for cover in covers]
    for cover_index, center_index, weight in (
        partial_sums.groupBy("cover", "place").sum("weight").collect()
    ):
        weights[cover_index][center_index] = weight
    return weights


def run_covers(
    candidates: Regions, points: Regions, covers: list[CoverState], k: int
) -> list[list[int]]:
    """Select up to ``k`` centers for each cover, advancing all covers in the same passes.

    For each cover, returns the weight newly covered by each center, then the uncovered weight.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        unfinished = [_Progress(cover, candidates, points, k) for cover in covers]
        while unfinished := [
            progress for progress in unfinished if not progress.is_done
        ]:
            _run_search_batch(candidates, points, unfinished)
    return _covered_weights(points, covers)


def greedy_cover(
    candidates: DataFrame, points: DataFrame, k: int, radius: float, alpha: float = 0
) -> DataFrame:
    """Greedily select up to ``k`` candidates as centers, by the uncovered weight in their balls.

    Weight is counted within ``(1 + 2 * alpha) * radius``, and a center covers points within
    ``(3 + 4 * alpha) * radius``. Returns ``center_pos``, ``center_id``, ``ball_weight``, the
    ``covered_weight`` added by the center and the ``uncovered_weight`` remaining after it.
    """
    require_at_least(1, k=k)
    require_at_least(0, radius=radius, alpha=alpha)
    cover = CoverState(0, *ball_and_cover_radius(radius, alpha))
    candidate_regions, point_regions = (
        Regions(*materialize_and_count(merge_positions(df).withColumn(GROUP, F.lit(0))))
        for df in (candidates.select("id", "point"), points)
    )
    (weights,) = run_covers(candidate_regions, point_regions, [cover], k)
    rows = (
        (
            position,
            center.id,
            center.ball_weight,
            weights[position],
            sum(weights[position + 1 :]),
        )
        for position, center in enumerate(cover.centers)
    )
    return local_table(
        points.sparkSession,
        rows,
        "center_pos INT, center_id BIGINT, ball_weight BIGINT,"
        " covered_weight BIGINT, uncovered_weight BIGINT",
    )
