"""Density-based clustering with DBSCAN (Ester, Kriegel, Sander and Xu, 1996)."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.functions.grid import (
    lattice_columns,
    lattice_column_names,
    with_lattice_position,
)
from hubward.kernels.geometry import label_connected_components, nearest
from hubward.operators.balls import aggregate_ball_weights, weight_tiles
from hubward.operators.components import component_roots
from hubward.operators.points import dimension, merge_positions, ensure_weights
from hubward.operators.sizing import materialize_small
from hubward.operators.skew import lookup_join
from hubward.operators.tiles import ALSO_ASKS, Tiles, sort_by_tile, flag_dense_tiles
from hubward.settings import SEARCH_ROWS, TILE_ROWS
from hubward.sources.folders import (
    materialize,
    materialize_and_count,
    materialize_measured,
)

_POSITION = ["id", "point", "is_repeated", "in_crowd"]
_NEAREST = "is_answer BOOLEAN, dist DOUBLE, core_id BIGINT, leader BIGINT"


def density_clusters(points: DataFrame, radius: float, min_weight: int) -> DataFrame:
    """Cluster the points with DBSCAN and return each one's ``id``, ``role`` and ``cluster_id``.

    A point is ``core`` if the total weight within ``radius``, including its own, is at least
    ``min_weight``. Core points within ``radius`` of each other share a cluster, identified by its
    lowest core id. A non-core point within ``radius`` of a core point is ``border`` and joins the
    cluster of the nearest one, with ties broken by lowest id. All other points are ``outlier`` and
    have no cluster.

    Duplicate positions are merged first, and no step materializes point pairs. Connected components
    of core points are computed within each tile, so only the components are merged across tiles.
    """
    require_at_least(0, radius=radius)
    points = ensure_weights(points).select("id", "point", "weight")
    positions, n_positions = materialize_and_count(merge_positions(points))
    positions = positions.withColumn("is_repeated", F.col("n_rows") > 1)
    dense_threshold = min(TILE_ROWS.of(points), SEARCH_ROWS.of(points))
    positions, tile_rows = flag_dense_tiles(
        positions, radius, dense_threshold, n_positions
    )
    positions = materialize(_with_core_flags(positions, tile_rows, radius, min_weight))

    queries = positions.filter("in_crowd OR NOT is_core")
    core = positions.filter("is_core").withColumn(ALSO_ASKS, ~F.col("in_crowd"))
    tiles = Tiles(queries, core, radius, (), SEARCH_ROWS.of(points), tile_rows)
    matches, n_repeated = materialize_measured(
        tiles.answer(
            _nearest_core_kernel,
            ["id"],
            _NEAREST,
            query_values=["id", "is_core", "in_crowd"],
        ),
        "count_if(is_answer AND is_repeated)",
    )
    roots = component_roots(_build_cluster_edges(matches)).toDF("leader", "root")
    labels = lookup_join(
        _deduplicate_positions(matches), roots, ["leader"], "left", roots.count()
    )
    role_sql = "CASE WHEN is_core THEN 'core' WHEN dist IS NULL THEN 'outlier' ELSE 'border' END"
    labels = labels.selectExpr(
        "*", f"{role_sql} AS role", "nvl(root, leader) AS cluster_id"
    )
    return _label_points(points, labels, n_repeated)


def _with_core_flags(
    positions: DataFrame, tile_rows: int, radius: float, min_weight: int
) -> DataFrame:
    """Flag the core positions with ``is_core``.

    If a cell narrower than the radius reaches ``min_weight``, all its points are core. This avoids
    computing their ball weights in dense tiles.
    """
    dim = dimension(positions)
    binned = with_lattice_position(positions.filter("in_crowd"), dim, radius, 1)
    cell_keys = lattice_column_names(dim)
    cells = binned.groupBy(*cell_keys).agg(
        (F.sum("weight") >= min_weight).alias("is_core")
    )
    cells, n_cells = materialize_small(cells)
    flagged = lookup_join(binned, cells, cell_keys, lookup_rows=n_cells).select(
        *_POSITION, "is_core"
    )
    unresolved = flagged.filter("NOT is_core").drop("is_core")
    neighbors = sort_by_tile(positions, radius).withColumn(
        ALSO_ASKS, ~F.col("in_crowd")
    )
    ball_weights = aggregate_ball_weights(
        weight_tiles(unresolved, neighbors, radius, (), tile_rows)
    )
    return flagged.filter("is_core").union(
        ball_weights.select(*_POSITION, F.col("ball_weight") >= min_weight)
    )


def _nearest_core_kernel(
    own: np.ndarray,
    core: np.ndarray,
    radius: float,
    ids: np.ndarray,
    own_ids: np.ndarray,
    is_core: np.ndarray,
    in_crowd: np.ndarray,
):
    """Find each position's nearest core point and the lowest id in its component (``leader``).

    The distance is null if no core point is within ``radius``. Extra rows with ``is_answer`` false
    give the leaders of the other core points in those components, which other tiles also contain.
    """
    # Dense tiles are split, so their core query points may be missing from ``core``.
    is_added = is_core & in_crowd
    core = np.hstack([core, own[:, is_added]])
    ids = np.append(ids, own_ids[is_added])
    rows = np.arange(len(own_ids))
    if not len(ids):
        return rows, True, np.nan, own_ids, own_ids
    order = ids.argsort()
    core, ids = core.take(order, axis=1), ids[order]
    components = label_connected_components(core, radius)
    index = np.empty_like(rows)
    dist = np.zeros(len(rows))
    index[is_added] = order.argsort()[len(ids) - is_added.sum() :]
    index[~is_added], dist[~is_added] = nearest(own[:, ~is_added], core)
    in_radius = dist <= radius
    extra = np.setdiff1d(
        np.flatnonzero(np.isin(components, components[index[in_radius]])),
        index[in_radius],
    )
    members = np.append(index, extra)
    padding = (0, len(extra))
    is_answer = np.arange(len(members)) < len(rows)
    dist = np.pad(np.where(in_radius, dist, np.nan), padding)
    return (
        np.pad(rows, padding),
        is_answer,
        dist,
        ids[members],
        ids[components[members]],
    )


def _build_cluster_edges(matches: DataFrame) -> DataFrame:
    """Build edges between the leaders of components that share a core point."""
    members = matches.filter("dist IS NOT NULL AND core_id IS NOT NULL")
    min_leader = F.min("leader").over(Window.partitionBy("core_id"))
    return (
        members.select("leader", min_leader)
        .toDF("high", "low")
        .filter("high > low")
        .distinct()
    )


def _deduplicate_positions(matches: DataFrame) -> DataFrame:
    """Keep the nearest match per position. Only positions in dense tiles can have several."""
    leader_sql = "if(dist IS NULL OR core_id IS NULL, NULL, leader) AS leader"
    position_cols = [*_POSITION, "is_core"]
    results = matches.filter("is_answer").selectExpr(
        *position_cols, "dist", "core_id", leader_sql
    )
    nearest_leader = F.expr(
        "min_by(leader, (dist, core_id)) FILTER (WHERE dist IS NOT NULL)"
    )
    deduplicated = (
        results.filter("in_crowd")
        .groupBy(*position_cols)
        .agg(F.min("dist"), nearest_leader)
    )
    return results.filter("NOT in_crowd").drop("core_id").union(deduplicated)


def _label_points(points: DataFrame, labels: DataFrame, n_repeated: int) -> DataFrame:
    """Map position labels back to the input points.

    A position with a single point already has that point's id, so only the repeated positions (at
    most ``n_repeated``) need a join.
    """
    dim = dimension(points)
    key_cols = lattice_columns("point", dim)
    output_cols = ["id", "role", "cluster_id"]
    repeated_labels = labels.filter("is_repeated").select(
        "role", "cluster_id", *key_cols
    )
    joined = lookup_join(
        points.select("id", *key_cols),
        repeated_labels,
        lattice_column_names(dim),
        "inner",
        n_repeated,
    )
    return (
        labels.filter("NOT is_repeated")
        .select(*output_cols)
        .union(joined.select(*output_cols))
    )
