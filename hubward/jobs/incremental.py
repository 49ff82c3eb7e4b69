"""Tables that are updated incrementally, one numbered batch at a time.

Each batch is committed under its batch number, so replays are idempotent and an interrupted job
resumes from the first missing batch.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hubward.operators.points import with_shards, with_weights
from hubward.operators.popularity import project_pairs
from hubward.operators.traversal import coreset
from hubward.sources.folders import Folder, scratch_folder
from hubward.sources.ledger import PairLedger
from hubward.sources.stored import StoredTable


def _iter_pending_batches(
    df: DataFrame, merged_batches: list[int]
) -> Iterator[tuple[int, DataFrame, int]]:
    """Yield the number, rows and row count upper bound of each unmerged batch, in order.

    A single scan stages the rows partitioned by batch, so each batch reads only its own partition.
    """
    spark = df.sparkSession
    observation = Observation()
    staging_path = f"{scratch_folder(spark, 'deliveries')}/rows"
    pending = df.filter(~F.col("batch_no").isin(merged_batches)).observe(
        observation, F.expr("count(*) AS n")
    )
    pending.write.partitionBy("batch_no").parquet(staging_path)
    reader = spark.read.schema(df.drop("batch_no").schema)
    for batch_no in Folder(spark, staging_path).partition_numbers("batch_no"):
        yield batch_no, reader.parquet(
            f"{staging_path}/batch_no={batch_no}"
        ), observation.get["n"]


class IncrementalPopularityTable:
    """Incremental table of each product's ``popularity``, ``first_batch`` and ``last_gain_batch``.

    A ledger of the product-customer pairs seen so far avoids rereading earlier batches. Choose
    ``buckets`` for the ledger's eventual size, since each bucket is read by a single task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self._pairs = PairLedger(spark, f"{path}/pairs", buckets)
        self._products = StoredTable(spark, f"{path}/popularity", key=["product_id"])

    def read(self) -> DataFrame:
        schema = (
            "product_id STRING, popularity BIGINT, first_batch INT, last_gain_batch INT"
        )
        return self._products.read(schema=schema)

    def merge(self, transactions: DataFrame, batch_no: int) -> None:
        """Upsert a batch: insert new products and update those that gained customers."""
        if batch_no in (merged_batches := self._products.versions()):
            return
        if batch_no < max(merged_batches, default=batch_no):
            raise ValueError(
                f"delivery {batch_no} is older than one that has been merged"
            )
        if set(self._pairs.batches()) - {*merged_batches, batch_no}:
            raise ValueError(
                "an earlier delivery was left unfinished and must be merged first"
            )
        increments = self._pairs.add(project_pairs(transactions), batch_no).selectExpr(
            "product_id",
            "1L AS popularity",
            f"{batch_no} AS first_batch",
            f"{batch_no} AS last_gain_batch",
        )
        aggregations = {
            "popularity": "sum",
            "first_batch": "min",
            "last_gain_batch": "max",
        }
        self._products.accumulate(increments, aggregations, batch_no)

    def merge_all(self, transactions: DataFrame) -> DataFrame:
        """Merge each ``batch_no`` in ascending order, and return the stored table."""
        pairs = project_pairs(transactions, ["batch_no"])
        for batch_no, batch_df, _ in _iter_pending_batches(
            pairs, self._products.versions()
        ):
            self.merge(batch_df, batch_no)
        return self.read()


class IncrementalCoresetTable:
    """Weighted coreset of all points merged so far, with at most ``size`` points per shard."""

    def __init__(self, spark: SparkSession, path: str, size: int, num_shards: int):
        self._picks = StoredTable(spark, path)
        self._size, self._num_shards = size, num_shards

    def read(self) -> DataFrame:
        schema = "shard INT, pos INT, id BIGINT, point ARRAY<DOUBLE>, weight BIGINT"
        return self._picks.read(schema=schema)

    def merge(
        self, points: DataFrame, batch_no: int, known_rows: int | None = None
    ) -> None:
        """Rebuild the coreset from the stored one and a batch of at most ``known_rows`` points."""
        if batch_no in self._picks.versions():
            return
        existing = self.read()
        incoming = with_weights(
            with_shards(points.select("id", "point"), self._num_shards)
        )
        max_candidates = None if known_rows is None else known_rows + self._size
        candidates = incoming.unionByName(existing.drop("pos"))
        coreset_df = coreset(
            candidates, self._size, self._num_shards, known_rows=max_candidates
        )
        self._picks.replace(
            coreset_df.select(*existing.columns).hint("rebalance"), batch_no
        )

    def merge_all(self, points: DataFrame) -> DataFrame:
        """Merge each ``batch_no`` in ascending order, and return the stored coreset."""
        points = points.select("batch_no", "id", "point")
        for batch_no, batch_df, max_rows in _iter_pending_batches(
            points, self._picks.versions()
        ):
            self.merge(batch_df, batch_no, max_rows)
        return self.read()
