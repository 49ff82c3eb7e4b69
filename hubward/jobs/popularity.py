"""Build a product popularity report from transaction text files."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.operators.popularity import (
    PAIR_COLUMNS,
    sales_filter_condition,
    popularity,
    popularity_from_pairs,
    popularity_report,
    distinct_product_customers,
)
from hubward.settings import session_settings
from hubward.sources.stored import StoredTable, publish
from hubward.sources.text import read_lines
from hubward.sources.transactions import validate_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PopularityReport:
    n_rows: int
    n_pairs: int
    products: DataFrame

    def table(self) -> DataFrame:
        """Return the ranked products with the run's row count and pair count."""
        count_cols = f"{self.n_rows}L AS n_rows", f"{self.n_pairs}L AS n_pairs"
        return self.products.selectExpr("*", *count_cols)

    def lines(self) -> Iterator[str]:
        """Yield the report as lines of text, fetching products one partition at a time."""
        yield f"Rows: {self.n_rows}"
        yield f"Product-customer pairs: {self.n_pairs}"
        for row in self.products.orderBy("place").select("label").toLocalIterator():
            yield row.label


def run_popularity(
    spark: SparkSession,
    partitions: int,
    h: int,
    country: str,
    path: str,
    output: str,
    strict: bool = False,
    line_sep: str | None = None,
) -> PopularityReport:
    """Report a country's top ``h`` products, or all of them with cross-checked counts if ``h`` is 0.

    ``partitions`` only sets the number of shuffle partitions. Invalid lines go to
    ``output/quarantine``, or raise an error if ``strict`` is set. Every product's count is written
    to ``output/popularity``.
    """
    require_at_least(1, partitions=partitions)
    require_at_least(0, h=h)
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        sales = validate_lines(
            read_lines(spark, path, line_sep),
            strict,
            sales_filter_condition(country),
            PAIR_COLUMNS,
        )
        StoredTable(spark, f"{output}/quarantine").replace(sales.rejected)
        observation = Observation()
        counts = popularity_from_pairs(distinct_product_customers(sales.rows))
        counts = counts.observe(
            observation, F.expr("coalesce(sum(popularity), 0) AS n_pairs")
        )
        counts = publish(counts, f"{output}/popularity")
        if h == 0:
            _require_matching_counts(counts, popularity(sales.rows))
        report = PopularityReport(
            sales.n_lines, observation.get["n_pairs"], popularity_report(counts, h)
        )
    log.info(
        "%s: %d rows, %d pairs in %s", path, report.n_rows, report.n_pairs, country
    )
    return report


def _require_matching_counts(counts: DataFrame, recounts: DataFrame) -> None:
    joined = counts.join(
        recounts.withColumnRenamed("popularity", "recount"), "product_id", "full"
    )
    if mismatch := joined.filter("NOT popularity <=> recount").first():
        raise RuntimeError(f"the two counts of the listing disagree: {mismatch}")
