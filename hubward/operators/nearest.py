"""Exact nearest-neighbor join of two DataFrames that are both too large to broadcast.

A group whose centers fit in one task is searched in that task. The centers of a larger group are
partitioned into regions of equal row count. A sample of the centers gives an upper bound on each
point's nearest-center distance, and the point is routed only to regions whose bounding boxes are
within that bound. This is usually a single region, even for a point far from all centers.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.functions.geometry import coordinates_sql
from hubward.kernels.geometry import (
    find_boxes_within_radius,
    distinct_point_indices,
    nearest,
)
from hubward.operators.grouped import (
    Kernel,
    apply_to_chunks,
    broadcast_groups,
    get_group_key,
)
from hubward.operators.points import (
    as_point_column,
    center_order_column,
    dimension,
    aggregate_by_position,
)
from hubward.operators.ranking import add_row_numbers, top_rows
from hubward.operators.sizing import materialize_small, drop_null_keys
from hubward.operators.skew import lookup_join
from hubward.operators.tiles import Tiles
from hubward.settings import COLLECT_VALUES, SEARCH_ROWS, TASK_VALUES
from hubward.sources.folders import materialize

_REGION_COLUMN = "_region"
_REGIONS_PER_TASK = 8
_SAMPLE_PER_REGION = 500


def nearest_join(
    points: DataFrame, centers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``center_id`` and ``dist`` of the nearest center in each point's group, or nulls.

    Ties are broken by lowest ``center_id``. If the centers have a ``center_pos`` column, it breaks
    ties instead and is included in the output.
    """
    rank = F.col(center_order_column(centers.columns)).cast("long").alias("id")
    point = as_point_column(F.col("center"), dimension(points))
    sites = drop_null_keys(centers, by).select(*by, rank, point, "center_id")
    matches = _join(drop_null_keys(points, by), sites, list(by))
    if "center_pos" not in centers.columns:
        return matches.drop("_rank")
    center_pos = F.col("_rank").cast(centers.schema["center_pos"].dataType)
    return matches.withColumn("center_pos", center_pos).drop("_rank")


def _join(points: DataFrame, sites: DataFrame, by: list[str]) -> DataFrame:
    max_rows = min(
        SEARCH_ROWS.of(points), TASK_VALUES.rows(points, 4 * (dimension(sites) + 1))
    )
    large_groups, n_large = materialize_small(
        sites.groupBy(*by).count().filter(F.col("count") > max_rows)
    )
    if not n_large:
        return _search_tiles(Tiles(points, sites, math.inf, by, max_rows), by)

    # Keep the bounding boxes and the sample within the collect limit for any number of centers.
    total_rows, max_group_rows = large_groups.agg(
        F.sum("count"), F.max("count")
    ).first()
    downsample_factor = total_rows / COLLECT_VALUES.rows(
        points, 8 * (dimension(sites) + len(by))
    )
    region_rows = math.ceil(max(max_rows / _REGIONS_PER_TASK, downsample_factor))
    stride = math.ceil(max(region_rows / _SAMPLE_PER_REGION, downsample_factor))

    positions = aggregate_by_position(
        sites, ["min(id) AS id", "min_by(center_id, id) AS center_id"], by
    )
    sites = _assign_regions(positions, by, region_rows, max_group_rows)
    partitioned_sites = (
        lookup_join(sites, large_groups.select(*by), by, "left_semi", n_large)
        if by
        else sites
    )
    routed_points = materialize(
        _visits(points, partitioned_sites, by, stride, max_rows)
    )
    tiles = Tiles(routed_points, sites, math.inf, [*by, _REGION_COLUMN], max_rows)
    return _search_tiles(tiles, by, contested="_visits > 1").drop(
        _REGION_COLUMN, "_visits"
    )


def _assign_regions(
    sites: DataFrame, by: list[str], region_rows: int, max_group_rows: int
) -> DataFrame:
    """Partition each group into strips along the first axis, then into regions along the second."""
    first_axis, second_axis = (coordinates_sql("point", dimension(sites)) * 2)[:2]
    regions_per_strip = math.ceil(math.sqrt(max_group_rows / region_rows))
    strips = add_row_numbers(sites, [F.expr(first_axis), "id"], by).selectExpr(
        "* EXCEPT (place)",
        f"(place - 1) DIV {region_rows * regions_per_strip} AS _strip",
    )
    numbered = add_row_numbers(strips, [F.expr(second_axis), "id"], [*by, "_strip"])
    region_sql = f"_strip * {regions_per_strip} + (place - 1) DIV {region_rows} AS {_REGION_COLUMN}"
    return numbered.selectExpr("*", region_sql)


def _visits(
    points: DataFrame, sites: DataFrame, by: list[str], stride: int, max_rows: int
) -> DataFrame:
    """Replicate each point once per region to search, with the region count in ``_visits``.

    Points in unpartitioned groups are routed to region 0.
    """
    axes = coordinates_sql("point", dimension(sites))
    corners = (
        F.array(*(F.expr(f"{agg}({x})") for x in axes)).alias(agg)
        for agg in ("min", "max")
    )
    boxes_bc = broadcast_groups(sites.groupBy(*by, _REGION_COLUMN).agg(*corners), by)
    samples_bc = broadcast_groups(
        sites.filter(f"(place - 1) % {stride} = 0").select(*by, "point"), by
    )

    def route_to_regions(chunk: np.ndarray, *keys: np.ndarray):
        if (key := get_group_key(keys)) not in boxes_bc.value:
            return np.arange(chunk.shape[1]), 0, 1
        regions, low, high = boxes_bc.value[key]
        rows, box_indices = find_boxes_within_radius(
            chunk, nearest(chunk, *samples_bc.value[key])[1], low, high
        )
        return rows, regions[box_indices], np.bincount(rows)[rows]

    kernel = Kernel(
        route_to_regions,
        ["point", *by],
        points.columns,
        f"{_REGION_COLUMN} BIGINT, _visits INT",
    )
    return apply_to_chunks(points, by, kernel, max_rows)


def _nearest_in_tile(
    queries: np.ndarray, sites: np.ndarray, _radius: float, *labels: np.ndarray
):
    rows = np.arange(queries.shape[1])
    if not sites.size:
        return rows, 0, 0, np.nan
    distinct = distinct_point_indices(sites)
    index, dist = nearest(queries, sites.take(distinct, axis=1))
    return rows, *(label[distinct[index]] for label in labels), dist


def _search_tiles(
    tiles: Tiles, by: list[str], contested: str | None = None
) -> DataFrame:
    """Search the tiles and keep the nearest match for each point.

    ``contested`` is a SQL predicate for points that get multiple matches and need deduplication.
    """
    added_schema = "_rank BIGINT, center_id BIGINT, dist DOUBLE"
    matches = tiles.answer(
        _nearest_in_tile, ["id", "center_id"], added_schema
    ).withColumns(
        {
            name: F.expr(f"if(dist IS NULL, NULL, {name})")
            for name in ("_rank", "center_id")
        }
    )
    if tiles.points_are_crowded:
        contested = "true"
    if contested is None:
        return matches
    matches = materialize(matches)
    closest_first = [F.asc_nulls_last("dist"), "_rank"]
    deduplicated = top_rows(
        matches.filter(contested), closest_first, 1, [*by, "id"]
    ).drop("place")
    return matches.filter(f"NOT ({contested})").unionByName(deduplicated)
