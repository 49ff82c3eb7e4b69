"""Product-customer pair history, bucketed so that finding new pairs does not shuffle it."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubward.operators.grouped import deduplicate_within_chunks
from hubward.operators.popularity import PAIR_COLUMNS
from hubward.settings import TASK_VALUES
from hubward.sources.folders import Folder


class PairLedger:
    """A bucketed Parquet table of distinct pairs, partitioned by their first ``batch_no``.

    The directory name records the number of ``buckets``, so the first run fixes it. The table is
    external: the catalog entry is only metadata, and any session can recreate it.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        bucket_dirs = [
            name for name in Folder(spark, path).names() if name.startswith("buckets-")
        ]
        self._spark = spark
        self._buckets = (
            int(bucket_dirs[0].partition("-")[2]) if bucket_dirs else buckets
        )
        self._folder = Folder(spark, f"{path}/buckets-{self._buckets}")
        self._name = (
            f"pair_ledger_{hashlib.sha256(self._folder.uri.encode()).hexdigest()[:24]}"
        )

    def batches(self) -> list[int]:
        return self._folder.partition_numbers("batch_no")

    def unseen(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs not yet in the ledger, shuffling only the incoming side."""
        schema_ddl = pairs.schema.toDDL().replace(" NOT NULL", "")
        location = self._folder.uri.replace("'", r"\'")
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} ({schema_ddl}, batch_no INT) USING parquet
                PARTITIONED BY (batch_no)
                CLUSTERED BY ({", ".join(PAIR_COLUMNS)}) INTO {self._buckets} BUCKETS
                LOCATION '{location}'"""
        )
        if self.batches():
            self._spark.catalog.recoverPartitions(self._name)
        incoming = deduplicate_within_chunks(pairs, TASK_VALUES.rows(pairs, 32))
        incoming = incoming.repartition(self._buckets, *PAIR_COLUMNS).distinct()
        return incoming.join(
            self._spark.table(self._name).hint("merge"), PAIR_COLUMNS, "left_anti"
        )

    def add(self, pairs: DataFrame, batch_no: int) -> DataFrame:
        """Insert a batch and return the pairs first seen in it.

        Only missing pairs are written, so replays are idempotent and complete a partial write.
        """
        self.unseen(pairs).withColumn("batch_no", F.lit(batch_no)).write.insertInto(
            self._name
        )
        return self._spark.table(self._name).filter(F.col("batch_no") == batch_no)
