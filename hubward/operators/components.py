"""Connected components using alternating star operations (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.operators.skew import lookup_join
from hubward.sources.folders import materialize_and_count, materialize_measured


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges point from ``high`` to ``low``. Roots themselves are omitted from the result. The edges
    stay on the executors, never grow in number, and are materialized after each iteration. The
    number of iterations is logarithmic in the component size.
    """
    edges, count = materialize_and_count(edges)
    changed = count > 0
    while changed:
        updated_edges = _relink_to_min_neighbor(_shortcut_edges(edges, count), count)
        edges, (count, changed) = materialize_measured(
            updated_edges, "struct(count(*), bool_or(moved))"
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _shortcut_edges(edges: DataFrame, count: int) -> DataFrame:
    """Replace each edge's ``low`` node with that node's smallest lower neighbor, if it has one."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return lookup_join(edges, min_neighbors, ["low"], "left", count).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _relink_to_min_neighbor(edges: DataFrame, count: int) -> DataFrame:
    """Link each node and its other lower neighbors to its smallest neighbor (small-star)."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_relinked = F.col("low") != F.col("least")
    return (
        lookup_join(edges, min_neighbors, ["high"], "inner", count)
        .select(
            F.when(is_relinked, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
            (F.col("moved") | is_relinked).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
