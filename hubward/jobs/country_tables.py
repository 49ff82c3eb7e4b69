"""Product popularity table, partitioned by country and refreshable one country at a time."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubward.operators.popularity import popularity, purchases_by_country
from hubward.operators.sizing import local_table
from hubward.sources.stored import StoredTable

_TABLE_SCHEMA = "country STRING, product_id STRING, popularity BIGINT, folder STRING, edition STRING"
# A readable, filesystem-safe partition name, made unique by a hash of the country name.
_PARTITION_NAME_SQL = """
    concat(left(regexp_replace(country, '[^a-z0-9]+', '_'), 40), '-x', left(sha1(country), 16))"""
_ALL_PARTITIONS = "*"


class CountryPopularityTable:
    """Versioned popularity table with a catalog of each country partition's current version.

    Each write appends a new version (the ``edition`` column). The catalog has one row for the last
    full write and one for each country refreshed since. It is committed last, so an interrupted
    refresh leaves the old rows visible. A refreshed country with no remaining sales reads as empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._rows_path = f"{path}/countries"
        self._catalog = StoredTable(spark, f"{path}/catalog", key=["folder"])

    def publish(self, transactions: DataFrame) -> None:
        """Overwrite the rows of all countries."""
        entry = _ALL_PARTITIONS, self._write(purchases_by_country(transactions))
        self._catalog.replace(
            local_table(self._spark, [entry], "folder STRING, edition STRING")
        )

    def refresh(self, transactions: DataFrame, countries: Sequence[str]) -> None:
        """Overwrite only the rows of the given countries, matched case-insensitively."""
        countries_df = local_table(self._spark, zip(countries), "country STRING")
        countries_df = countries_df.selectExpr("lower(country) AS country").distinct()
        purchases = purchases_by_country(transactions)
        version = self._write(
            purchases.join(F.broadcast(countries_df), "country", "left_semi")
        )
        self._catalog.upsert(
            countries_df.selectExpr(
                f"{_PARTITION_NAME_SQL} AS folder", f"'{version}' AS edition"
            )
        )

    def read(self) -> DataFrame:
        """Return the current rows. Partition pruning skips older versions without opening them."""
        versions = dict(self._catalog.read().collect())
        version_map = F.create_map(
            *(F.lit(value) for entry in versions.items() for value in entry)
        )
        current_version = F.coalesce(
            F.try_element_at(version_map, "folder"),
            F.lit(versions.get(_ALL_PARTITIONS)),
        )
        df = self._spark.read.schema(_TABLE_SCHEMA).parquet(self._rows_path)
        return df.filter(F.col("edition") == current_version).select(
            "country", "product_id", "popularity"
        )

    def _write(self, purchases: DataFrame) -> str:
        version = f"e{uuid.uuid4().hex}"
        (
            popularity(purchases, ["country"])
            .hint("rebalance", "country")
            .withColumn("product_id", F.col("product_id").cast("string"))
            .withColumns(
                {"folder": F.expr(_PARTITION_NAME_SQL), "edition": F.lit(version)}
            )
            .write.partitionBy("folder", "edition")
            .parquet(self._rows_path, mode="append")
        )
        return version
