"""Read and validate transaction text files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hubward.errors import MalformedLinesError
from hubward.functions.parsing import parse_transactions
from hubward.sources.folders import materialize
from hubward.sources.text import read_lines

COLUMNS = ("file_name", "product_id", "quantity", "customer_id", "country")
_BAD_LINE_COLUMNS = ("file_name", "line", "reason")


@dataclass(frozen=True)
class ValidatedLines:
    rows: DataFrame
    rejected: DataFrame  # file_name, line, reason
    n_lines: int  # all input lines, including rejected and filtered-out ones


def valid_transactions(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").select(*COLUMNS)


def invalid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(*_BAD_LINE_COLUMNS)


def raise_if_rejected(rejected_df: DataFrame) -> None:
    if first_rejected := rejected_df.first():
        raise MalformedLinesError(*first_rejected)


def read_transactions(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read typed rows from a file or directory. With ``strict``, raise on any malformed line."""
    parsed_df = parse_transactions(read_lines(spark, path))
    if strict:
        raise_if_rejected(invalid_lines(parsed_df))
    return valid_transactions(parsed_df)


def validate_lines(
    lines_df: DataFrame,
    strict: bool = False,
    predicate: Column | None = None,
    columns: Sequence[str] = COLUMNS,
) -> ValidatedLines:
    """Parse lines once and split them into valid rows and rejected lines.

    Valid rows are filtered by ``predicate`` and projected to ``columns``.
    """
    observation = Observation()
    parsed_df = parse_transactions(lines_df).observe(
        observation, F.expr("count(*) AS n_lines")
    )
    if predicate is not None:
        parsed_df = parsed_df.filter(F.col("reason").isNotNull() | predicate)
    error_expr = (
        f"if(reason IS NULL, NULL, struct({', '.join(_BAD_LINE_COLUMNS)})) AS _fault"
    )
    result_df = materialize(parsed_df.selectExpr(*columns, error_expr))
    rejected_df = result_df.filter("_fault IS NOT NULL").select("_fault.*")
    if strict:
        raise_if_rejected(rejected_df)
    return ValidatedLines(
        result_df.filter("_fault IS NULL").drop("_fault"),
        rejected_df,
        observation.get["n_lines"],
    )
