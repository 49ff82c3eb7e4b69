"""Score multiple sets of centers, called plans, in a single scan of the points."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.kernels.geometry import distinct_point_indices, largest, nearest
from hubward.operators.assign import HeldCenters
from hubward.operators.grouped import Kernel, apply_to_chunks
from hubward.operators.nearest import nearest_join
from hubward.operators.points import dimension
from hubward.operators.ranking import add_row_numbers, top_rows
from hubward.operators.sizing import collect_if_small, local_table, drop_null_keys
from hubward.operators.skew import lookup_join
from hubward.settings import COLLECT_VALUES, TASK_VALUES

PLAN_COLUMN = "plan_no"


class CenterPlans:
    """Centers grouped into plans. ``table`` holds each plan's keys, number and ``num_centers``."""

    def __init__(self, centers: DataFrame, by: Sequence[str]):
        by = list(by)
        centers = drop_null_keys(centers, by).select(*by, "center_id", "center")
        row_width = dimension(centers, "center") + len(by) + 1
        collected = collect_if_small(centers, COLLECT_VALUES.rows(centers, row_width))
        if collected is None:
            plan_sizes = centers.groupBy(*by).agg(
                F.expr("int(count(*)) AS num_centers")
            )
            plan_no_col = F.expr(f"int(place - 1) AS {PLAN_COLUMN}")
            self.table = add_row_numbers(plan_sizes, by).select(
                *by, plan_no_col, "num_centers"
            )
            self._held, self._centers = None, lookup_join(centers, self.table, by)
            return
        indices_by_key = defaultdict(list)
        for row_index, key in enumerate(
            zip(*(collected[name].to_pylist() for name in by), strict=True)
        ):
            indices_by_key[key].append(row_index)
        keys = sorted(indices_by_key)
        self._held = [
            HeldCenters.from_arrow(collected.take(indices_by_key[key])) for key in keys
        ]
        schema = centers.select(
            *by, F.lit(0).alias(PLAN_COLUMN), F.lit(0).alias("num_centers")
        ).schema
        rows = (
            (*key, plan_no, len(indices_by_key[key]))
            for plan_no, key in enumerate(keys)
        )
        self.table = local_table(centers.sparkSession, rows, schema)

    def assign(self, points: DataFrame, farthest: int | None = None) -> DataFrame:
        """Assign each point to its nearest center in every plan.

        Returns ``id``, ``point``, the plan number, ``center_id`` and ``dist``. If ``farthest`` is
        set, rows outside a plan's ``farthest`` largest distances may be omitted. Plans are
        broadcast if they fit in memory, and joined with the points otherwise.
        """
        points = points.select("id", "point")
        if self._held is None:
            plan_numbers = F.explode(
                F.sequence(F.lit(0), F.lit(self.table.count() - 1))
            )
            return nearest_join(
                points.withColumn(PLAN_COLUMN, plan_numbers),
                self._centers,
                [PLAN_COLUMN],
            )
        distinct_indices = (
            (plan, distinct_point_indices(plan.points)) for plan in self._held
        )
        broadcast_plans = points.sparkSession.sparkContext.broadcast(
            [
                (plan.ids[indices], plan.points.take(indices, axis=1))
                for plan, indices in distinct_indices
            ]
        )

        def find_nearest_centers(queries: np.ndarray):
            results = []
            for plan_no, (ids, centers) in enumerate(broadcast_plans.value):
                center_indices, dist = nearest(queries, centers)
                rows = largest(dist, farthest or len(dist))
                results.append(
                    (
                        rows,
                        np.full(len(rows), plan_no),
                        ids[center_indices[rows]],
                        dist[rows],
                    )
                )
            return tuple(
                np.concatenate(column) for column in zip(*results, strict=True)
            )

        kernel = Kernel(
            find_nearest_centers,
            ["point"],
            points.columns,
            f"{PLAN_COLUMN} INT, center_id BIGINT, dist DOUBLE",
        )
        num_copies = 1 if farthest else len(self._held) + 1
        max_rows = TASK_VALUES.rows(points, num_copies * (dimension(points) + 2))
        return apply_to_chunks(points, (), kernel, max_rows)

    def far_distances(self, points: DataFrame, count: int) -> DataFrame:
        """Return ``id``, plan number and ``dist`` for at least each plan's ``count`` farthest points."""
        return self.assign(points, farthest=count).select("id", PLAN_COLUMN, "dist")

    @staticmethod
    def ranked(distances: DataFrame, count: int) -> DataFrame:
        return top_rows(distances, [F.desc("dist"), "id"], count, [PLAN_COLUMN])

    @staticmethod
    def read_objectives(ranked: DataFrame, budgets: DataFrame) -> DataFrame:
        """Add the ``objective`` to ``budgets``, which holds :attr:`table` rows with a ``z`` column."""
        cutoffs = ranked.select(PLAN_COLUMN, (F.col("place") - 1).alias("z"), "dist")
        return (
            budgets.join(cutoffs, [PLAN_COLUMN, "z"], "left")
            .withColumn("objective", F.coalesce("dist", F.lit(0.0)))
            .drop(PLAN_COLUMN, "dist")
        )


def plan_objectives(
    points: DataFrame, centers: DataFrame, by: Sequence[str], budgets: Sequence[int]
) -> DataFrame:
    """Return ``num_centers`` and the exact ``objective`` for each plan and outlier budget ``z``."""
    require_at_least(0, z=min(budgets))
    plans = CenterPlans(centers, by)
    max_rank = max(budgets) + 1
    ranked = plans.ranked(plans.far_distances(points, max_rank), max_rank)
    plan_budgets = plans.table.withColumn("z", F.explode(F.lit(list(budgets))))
    return plans.read_objectives(ranked, plan_budgets).select(
        *by, "z", "num_centers", "objective"
    )
