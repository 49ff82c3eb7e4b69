"""Detect boilerplate lines: headers, footers and notices shared by otherwise distinct documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubward.llm.batches import sanitize_text
from hubward.operators.skew import lookup_join
from hubward.settings import COLLECT_VALUES
from hubward.sources.folders import (
    materialize,
    materialize_and_count,
    materialize_measured,
)

# A line is boilerplate if it appears in at least this many otherwise distinct documents.
_BOILERPLATE_MIN_DOCS = 4
_BYTES_PER_VALUE = 8


def find_boilerplate_lines(
    docs: DataFrame, text_column: str = "text"
) -> pa.Array | DataFrame:
    """Return all boilerplate lines as an Arrow array, or a DataFrame if over the collect limit.

    Identical texts count as one document. Near-duplicates share most of their lines, so only
    documents with mostly unique content are counted. Texts and lines are compared by their 64-bit
    hashes. A returned DataFrame is already materialized.
    """
    hashes, n_hashes = materialize_and_count(
        _find_boilerplate_hashes(docs, text_column)
    )
    lines = _explode_lines(docs, text_column)
    boilerplate, size_bytes = materialize_measured(
        lookup_join(lines, hashes, ["line_hash"], lookup_rows=n_hashes)
        .select("line_hash", "line")
        .distinct(),
        f"nvl(sum(octet_length(line) + {_BYTES_PER_VALUE}), 0)",
    )
    if size_bytes > _BYTES_PER_VALUE * COLLECT_VALUES.of(docs):
        return boilerplate
    return boilerplate.select("line").toArrow()["line"].combine_chunks().sort()


def with_boilerplate_lines(
    docs: DataFrame, boilerplate: DataFrame, text_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with each text's lines found in ``boilerplate``, or null if none."""
    matched_lines = (
        lookup_join(
            _explode_lines(docs, text_column).drop("line"), boilerplate, ["line_hash"]
        )
        .groupBy("text_hash")
        .agg(F.collect_set("line").alias("lines"))
    )
    keyed_docs = docs.select(_text_hash(text_column), F.struct("*").alias("row"))
    joined = lookup_join(keyed_docs, matched_lines, ["text_hash"], "left")
    return joined.select("row.*", F.col("lines").alias(output_column))


def _find_boilerplate_hashes(docs: DataFrame, text_column: str) -> DataFrame:
    texts = materialize(
        docs.select(_text_hash(text_column), _split_lines(text_column).alias("lines"))
        .select(
            "text_hash",
            F.transform("lines", lambda line: F.xxhash64(line)).alias("line_hash"),
            F.transform("lines", _count_word_chars).alias("chars"),
        )
        .dropDuplicates(["text_hash"])
    )
    lines = (
        texts.withColumn(
            "text_chars", F.aggregate("chars", F.lit(0), lambda acc, x: acc + x)
        )
        .select("text_hash", "text_chars", F.inline(F.arrays_zip("line_hash", "chars")))
        .filter("chars > 0")
    )
    shared_hashes, n_shared = materialize_and_count(
        _find_frequent_line_hashes(
            2, texts.select(F.array_distinct("line_hash").alias("hashes"))
        )
    )
    mostly_unique_texts = (
        lookup_join(lines, shared_hashes, ["line_hash"], lookup_rows=n_shared)
        .groupBy("text_hash", "text_chars")
        .agg(
            F.sum("chars").alias("shared_chars"),
            F.collect_set("line_hash").alias("hashes"),
        )
        .filter("2 * shared_chars < text_chars")
    )
    return _find_frequent_line_hashes(_BOILERPLATE_MIN_DOCS, mostly_unique_texts)


def _find_frequent_line_hashes(min_docs: int, texts: DataFrame) -> DataFrame:
    """Return each ``line_hash`` found in the distinct ``hashes`` of at least ``min_docs`` texts."""
    counts = (
        texts.select(F.explode("hashes").alias("line_hash"))
        .groupBy("line_hash")
        .count()
    )
    return counts.filter(F.col("count") >= min_docs).select("line_hash")


def _explode_lines(docs: DataFrame, text_column: str) -> DataFrame:
    # Hash before exploding: in the same select, the text would be rehashed for each of its lines.
    texts = docs.select(
        _text_hash(text_column), _split_lines(text_column).alias("lines")
    )
    lines = texts.select("text_hash", F.explode_outer("lines").alias("line"))
    return lines.withColumn("line_hash", F.xxhash64("line"))


def _split_lines(text_column: str) -> Column:
    return F.split(sanitize_text(text_column), "\n")


def _text_hash(text_column: str) -> Column:
    return F.xxhash64(sanitize_text(text_column)).alias("text_hash")


def _count_word_chars(line: Column) -> Column:
    for whitespace in "\t\v\f\r ":
        line = F.replace(line, F.lit(whitespace))
    return F.length(line)
