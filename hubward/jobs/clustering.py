"""Cluster a point table and persist the centers, the assignments, or a model for new points."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubward.operators.assign import assign
from hubward.operators.scoring import mark_outliers, objective
from hubward.operators.sizing import cached, materialize_small
from hubward.operators.traversal import coreset
from hubward.operators.two_round import (
    CORESET_ALPHA,
    coreset_size,
    kcenter_two_round,
    solve_coreset,
)
from hubward.sources.stored import StoredTable, publish


def load_or_build_coreset(
    points: DataFrame,
    k: int,
    z: int,
    num_shards: int,
    output: str,
    input_id: str | None = None,
) -> DataFrame:
    """Load the points' coreset from ``output``, building it first if no complete one exists.

    The input is fingerprinted by its row count and content hash, which costs one scan. Callers
    with an identifier for this exact version of the input can pass ``input_id`` to skip the scan.
    """
    size, row_count = coreset_size(k, z), None
    if input_id is None:
        hash_cols = [
            name
            for name in ("id", "point", "weight", "shard")
            if name in points.columns
        ]
        row_count, digest = points.agg(
            F.count("*"), F.hex(F.bit_xor(F.xxhash64(*hash_cols)))
        ).first()
        input_id = f"{row_count}-{digest}"
    table = StoredTable(
        points.sparkSession, f"{output}/coreset-{num_shards}x{size}-{input_id}"
    )
    if not table.versions():
        coreset_df = coreset(points, size, num_shards, known_rows=row_count)
        table.replace(
            coreset_df.select("shard", "pos", "id", "point", "weight").hint("rebalance")
        )
    return table.read()


def write_centers(
    points: DataFrame,
    k: int,
    z: int,
    num_shards: int,
    output: str,
    alpha: float = CORESET_ALPHA,
    input_id: str | None = None,
) -> DataFrame:
    """Write ``output/centers``. A rerun reuses the coreset from :func:`load_or_build_coreset`."""
    coreset_df = load_or_build_coreset(points, k, z, num_shards, output, input_id)
    centers = solve_coreset(coreset_df, k, z, coreset_size(k, z) * num_shards, alpha)
    return publish(centers, f"{output}/centers")


def write_cluster_assignments(
    points: DataFrame, k: int, z: int, num_shards: int, output: str
) -> DataFrame:
    """Write inliers to ``output/members``, partitioned by cluster, and the rest to ``output/outliers``."""
    with cached(
        assign(points, kcenter_two_round(points, k, z, num_shards))
    ) as assigned:
        labeled = mark_outliers(assigned, z)
        members = publish(
            labeled.filter("NOT is_outlier"), f"{output}/members", ["center_pos"]
        )
        return members.unionByName(
            publish(labeled.filter("is_outlier"), f"{output}/outliers")
        )


@dataclass(frozen=True)
class NoveltyModel:
    """Novelty detection model: centers with the fit parameters and distance ``threshold``."""

    centers: DataFrame

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        k: int,
        z: int,
        num_shards: int,
        alpha: float = CORESET_ALPHA,
    ) -> "NoveltyModel":
        centers, _ = materialize_small(
            kcenter_two_round(points, k, z, num_shards, alpha)
        )
        metadata = {"k": k, "z": z, "shards": num_shards, "alpha": float(alpha)}
        metadata["threshold"] = objective(points, centers, z)
        return cls(
            centers.withColumns(
                {name: F.lit(value) for name, value in metadata.items()}
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NoveltyModel":
        return cls(StoredTable(spark, path).read())

    def save(self, path: str) -> None:
        StoredTable(self.centers.sparkSession, path).replace(self.centers.coalesce(1))

    def score(self, points: DataFrame) -> DataFrame:
        """Assign points to centers and flag those beyond the threshold as ``is_novel``."""
        row = self.centers.select("threshold").first()
        threshold = F.lit(row and row.threshold).cast("double")
        novelty_cols = {"threshold": threshold, "is_novel": F.col("dist") > threshold}
        return assign(points, self.centers).withColumns(novelty_cols)
