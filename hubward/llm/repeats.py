"""Exact substring deduplication across a corpus using suffix arrays."""

import functools

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from hubward.errors import require_at_least
from hubward.llm.columns import columns_except
from hubward.llm.repeat_tasks import (
    ANCHORS,
    PASSAGES,
    REGION_BITS,
    SPANS,
    DocumentBlock,
    search_shards,
)
from hubward.settings import HOT_KEY_ROWS

_OUTPUT_COLUMNS_DDL = "n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_bytes BINARY"
_MAX_ID = 2**63 - 1
_ROW_OVERHEAD_BYTES = 64


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    index_bytes: int = 1 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also starts earlier in the corpus.

    The corpus is ordered by document id, then by byte offset. Substrings are matched against the
    original input and never span documents. Adds ``n_bytes``, ``removed`` (maximal byte ranges from
    ``start`` to ``end``, exclusive) and ``kept_bytes`` (the exact remaining bytes). The text column
    is replaced with the remaining text, dropping any character split by a removed range.

    The result is exact and does not depend on ``index_bytes``, the size of each suffix array:

    1. Documents are hash-partitioned into blocks, and anchors are extracted from each block.
    2. Anchors that occur in several slices are assigned a shard. Identical substrings have the same
       anchor, so they are co-located, and text with only unique anchors is not sent to any shard.
    3. Suffix arrays are built over the shards, and common prefixes identify the duplicates. Each
       block is first deduplicated locally in the same way, so it sends at most one copy of a
       substring.
    4. The duplicate spans are cogrouped with their blocks and removed.

    Null text has zero bytes and stays null. Null ids sort last, and ties on id are broken by text
    hash. Among duplicate rows, an arbitrary one counts as the first occurrence. Input columns are
    preserved unless an added column has the same name. Empty input gives empty output.
    """
    require_at_least(2, min_bytes=min_bytes, index_bytes=index_bytes)
    added_fields = StructType.fromDDL(_OUTPUT_COLUMNS_DDL)
    blocks, n_blocks = _assign_blocks(
        docs, id_column, text_column, added_fields.names, 2 * index_bytes
    )
    output_schema = StructType(
        [blocks.schema["row"], *StructType.fromDDL("text STRING"), *added_fields]
    )
    arrow_schema = to_arrow_schema(output_schema)
    load_block = functools.partial(
        DocumentBlock, width=min_bytes, slice_bytes=3 * index_bytes
    )

    def list_anchors(rows: pa.Table) -> pa.Table:
        return load_block(rows).list_anchors()

    def list_passages(rows: pa.Table, routes: pa.Table) -> pa.Table:
        return load_block(rows).list_passages(routes)

    def remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
        return load_block(rows).cut_out(spans, arrow_schema)

    # All three passes over the blocks are in one query plan, so they reuse the same shuffle files.
    by_block = blocks.groupBy("block")
    anchors = by_block.applyInArrow(list_anchors, from_arrow_schema(ANCHORS))
    routes = _assign_anchor_shards(anchors, n_blocks, max_runs=index_bytes // min_bytes)
    spans = (
        by_block.cogroup(routes.groupBy("block"))
        .applyInArrow(list_passages, from_arrow_schema(PASSAGES))
        .repartition("shard")
        .sortWithinPartitions("shard", "id", "text_hash", "position")
        .mapInArrow(
            lambda batches: search_shards(batches, min_bytes, index_bytes),
            from_arrow_schema(SPANS),
        )
    )
    deduped = by_block.cogroup(spans.groupBy("block")).applyInArrow(
        remove_spans, output_schema
    )
    flattened = deduped.select(
        "row.*", F.col("text").alias(text_column), *added_fields.names
    )
    return flattened.select(
        *columns_except(docs, added_fields.names), *added_fields.names
    )


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply :func:`remove_duplicate_substrings`, keeping the schema and dropping emptied rows."""
    other_columns = F.struct(*columns_except(docs, [text_column]))
    rows = docs.select(id_column, text_column, other_columns).toDF(
        "doc_id", "text", "others"
    )
    deduped = remove_duplicate_substrings(rows, min_bytes).where(
        "size(removed) = 0 OR text <> ''"
    )
    return deduped.select("others.*", F.col("text").alias(text_column)).select(
        *columns_except(docs, [])
    )


def _assign_blocks(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    excluded_columns: list[str],
    block_bytes: int,
) -> tuple[DataFrame, int]:
    """Return the documents with a ``block`` column, and the number of blocks.

    Hash partitioning spreads duplicates and their originals across blocks.
    """
    rows = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
        F.col(text_column).cast("binary").alias("text"),
        F.struct(*columns_except(docs, [text_column, *excluded_columns])).alias("row"),
    )
    (total_bytes,) = rows.agg(
        F.sum(F.zeroifnull(F.length("text")) + _ROW_OVERHEAD_BYTES)
    ).first()
    n_blocks = (total_bytes or 0) // block_bytes + 1
    blocks = rows.withColumn(
        "block", F.pmod(F.xxhash64("id", "text_hash"), F.lit(n_blocks))
    )
    return blocks.repartition("block"), n_blocks


def _assign_anchor_shards(
    anchors: DataFrame, n_blocks: int, max_runs: int
) -> DataFrame:
    """Return, per ``block``, the ``shard`` for each ``anchor`` that occurs in multiple slices.

    A rare anchor uses its first region as its shard. Neighboring anchors do the same, which keeps a
    long duplicate in a single passage. A frequent anchor gets a dedicated shard. An anchor with
    more than ``max_runs`` runs would exceed the suffix array size, so its shard is null and its
    windows are sharded by their own hashes.
    """
    anchors = anchors.withColumn("slices", F.lit(1))
    anchor_window = Window.partitionBy("anchor")
    if n_blocks > (blocks_per_group := HOT_KEY_ROWS.of(anchors)):
        anchors = _salt_skewed_anchors(anchors, blocks_per_group, max_runs)
        anchor_window = Window.partitionBy("anchor", "salt")
    total_runs = F.sum("runs").over(anchor_window)
    shard = F.when(total_runs <= max_runs // 16, F.min("region").over(anchor_window))
    return (
        anchors.select(
            F.shiftright("region", REGION_BITS).alias("block"),
            "anchor",
            shard.when(total_runs <= max_runs, F.col("anchor")).alias("shard"),
            F.sum("slices").over(anchor_window).alias("slices"),
        )
        .where("slices > 1")
        .drop("slices")
    )


def _salt_skewed_anchors(
    anchors: DataFrame, blocks_per_group: int, max_runs: int
) -> DataFrame:
    """Add a ``salt`` column so that an anchor found in many blocks does not skew a single task.

    If a group of blocks has more than ``max_runs`` runs of an anchor, its route is already known.
    Its rows get the group's totals and are salted by group, except for the first row, which stays
    unsalted to propagate those totals to the other groups.
    """
    block_group = F.expr(f"shiftright(region, {REGION_BITS}) DIV {blocks_per_group}")
    group_window = Window.partitionBy("anchor", "group")
    group_runs = F.sum("runs").over(group_window)
    group_slices = F.count("*").over(group_window)
    is_hot = group_runs > max_runs
    is_first = F.col("region") == F.min("region").over(group_window)
    return anchors.withColumn("group", block_group).select(
        "region",
        "anchor",
        F.when(is_hot, group_runs).otherwise(F.col("runs")).alias("runs"),
        F.when(is_hot, group_slices).otherwise(1).alias("slices"),
        F.when(is_hot & ~is_first, F.col("group")).alias("salt"),
    )
