"""Column expressions shared by the text operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(""))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except ``names``. Matching is case-insensitive, as in SQL."""
    excluded = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [F.col(f"`{name}`") for name in escaped_names]


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that identifies and orders documents, even with null or duplicate IDs.

    The key is never null, so it is safe to use as a join key. It sorts by ID, nulls last, and then
    by text hash. Only rows with the same ID and the same text share a key.
    """
    return F.struct(
        F.isnull(id_column).alias("is_unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def with_document_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each document's ``key``, with its columns in a ``row`` struct to avoid collisions."""
    return docs.select(
        document_key(id_column, text_column).alias("key"), F.struct("*").alias("row")
    )


def is_in_fold(id_column: str, fold: int, folds: int) -> Column:
    """Check whether the ID string's CRC-32 modulo ``folds`` is ``fold``. False for null IDs."""
    return (F.crc32(F.col(id_column).cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )
