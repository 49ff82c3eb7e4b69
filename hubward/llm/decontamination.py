"""Detect benchmark items in documents, verbatim or with substituted numbers, names and units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.llm.columns import document_key, with_document_key
from hubward.llm.templates import (
    NAME,
    RUN_SEPARATOR_PATTERN,
    UNIT,
    template_windows,
    tokenize_text,
)
from hubward.operators.sizing import broadcast_if_small, is_small
from hubward.operators.skew import lookup_join
from hubward.settings import COLLECT_VALUES
from hubward.sources.folders import materialize, materialize_and_count


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    shortest_item: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Check each document for contamination by a ``benchmark`` of ``item_id`` and ``text``.

    Both sides are converted to templates, and their windows of ``window`` tokens are joined on a
    hash. Matches against the same item at roughly the same offset form an alignment. An alignment
    is *consistent* if slots that are equal in the item are also equal in the document, and
    distinct names remain distinct; otherwise only its verbatim windows count. A document is
    contaminated if an alignment covers ``min_tokens`` of an item's tokens, or all of a shorter
    item. Punctuation and whitespace are ignored, as is upper- or lowercasing the whole passage.

    Templates are matched in two passes: token by token, and with each run of name or number words
    merged into one slot that counts as one token. The merged pass matches "Ann Lee" to "Tom" and
    "two hundred" to "7". The token pass is needed for rows of numbers and for titles, which would
    collapse into a single run.

    Items shorter than a window must match verbatim, because their templates would also match
    ordinary prose. These items require an extra pass over the documents.

    Returns ``doc_id``, ``contaminated``, ``n_items`` (the number of distinct benchmark texts found)
    and, for the item with the highest coverage, ``item_id``, ``matched_tokens`` and
    ``reparameterised`` (whether any slot values differ). Ties and items with duplicate text
    resolve to the lowest ID.

    Each input row produces one output row based on its own text, even if its ID is null or
    duplicated. Null texts on either side never match, nor do texts with fewer tokens than both
    ``window`` and ``shortest_item``. Other columns are ignored. An empty benchmark marks all
    documents as clean, and empty input produces empty output.
    """
    contaminated_keys = _find_contaminated_keys(
        docs, benchmark, window, min_tokens, shortest_item, id_column, text_column
    )
    keys = docs.select(document_key(id_column, text_column).alias("key"))
    return keys.join(contaminated_keys, "key", "left").select(
        F.col("key.id").alias("doc_id"),
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("matched_tokens", F.lit(0)).cast("long").alias("matched_tokens"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    shortest_item: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    contaminated_keys = _find_contaminated_keys(
        docs, benchmark, window, min_tokens, shortest_item, id_column, text_column
    )
    return (
        with_document_key(docs, id_column, text_column)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _find_contaminated_keys(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_tokens: int,
    shortest_item: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return one row per contaminated document ``key``, materialized and broadcast if small."""
    require_at_least(
        1, window=window, min_tokens=min_tokens, shortest_item=shortest_item
    )
    texts = docs.select(document_key(id_column, text_column), text_column).toDF(
        "key", "text"
    )
    alignments = _score_alignments(
        _join_matching_windows(texts, benchmark, window), window
    )
    merged_run_alignments = _score_alignments(
        _join_matching_windows(texts, benchmark, window, join_runs=True), window
    )
    alignments = alignments.unionByName(merged_run_alignments)
    short_items = benchmark.filter(
        F.size(tokenize_text("text")).between(shortest_item, window - 1)
    )
    if not short_items.isEmpty():
        short_alignments = _score_alignments(
            _join_matching_windows(texts, short_items, shortest_item), shortest_item
        )
        alignments = alignments.unionByName(
            short_alignments.withColumn("matched", F.col("verbatim"))
        )
    sort_key = F.struct(
        -F.col("matched"), "item", -F.col("verbatim"), "matched", "verbatim"
    )
    contaminated_keys = (
        alignments.filter(F.col("matched") >= F.least("item_tokens", F.lit(min_tokens)))
        .groupBy("key")
        .agg(F.count_distinct("item").alias("n_items"), F.min(sort_key).alias("best"))
        .select(
            "key",
            "n_items",
            F.col("best.item.id").alias("item_id"),
            F.col("best.matched").alias("matched_tokens"),
            F.expr("best.verbatim < best.matched").alias("reparameterised"),
        )
    )
    return broadcast_if_small(*materialize_and_count(contaminated_keys))


def _join_matching_windows(
    texts: DataFrame, benchmark: DataFrame, window: int, join_runs: bool = False
) -> DataFrame:
    """Join document windows to benchmark item windows on their signature.

    A small index of item windows is broadcast to avoid shuffling the corpus. For a large index,
    document windows are pre-filtered with a Bloom filter and hot signatures are salted.
    """
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    # Names cannot be detected in an all-uppercase or all-lowercase copy, so index lowercase too.
    case_variants = items.select(
        document_key("item_id", "text").alias("key"),
        F.explode(F.array("text", F.lower("text"))).alias("text"),
    )
    index, n_index_rows = materialize_and_count(
        template_windows(case_variants, window, join_runs)
        .distinct()
        .toDF("item", "item_tokens", "item_start", "item_words", "codes", "signature")
    )
    for name in ("item_words", "codes"):
        index = index.withMetadata(name, {"dim": window})
    windows = template_windows(texts, window, join_runs).drop("n_tokens", "codes")
    if not is_small(index, n_index_rows):
        windows = materialize(_apply_bloom_filter(windows, index))
    return lookup_join(windows, index, ["signature"], lookup_rows=n_index_rows)


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Filter windows with a blocked Bloom filter of the index, sized by the collect limit.

    Each signature maps to four bits in one 64-bit block. There are no false negatives.
    """
    block_id = F.pmod("signature", F.lit(COLLECT_VALUES.rows(index, 2)))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(signature >> {shift}))" for shift in (40, 46, 52, 58)
        )
    )
    bloom_filter = F.broadcast(
        index.groupBy(block_id.alias("cell")).agg(F.bit_or(bitmask).alias("bits"))
    )
    might_contain = F.col("bits").bitwiseAND(bitmask) == bitmask
    return windows.join(
        bloom_filter, (block_id == F.col("cell")) & might_contain, "left_semi"
    )


def _score_alignments(matches: DataFrame, window: int) -> DataFrame:
    """Count the ``matched`` and ``verbatim`` item tokens in each alignment.

    An alignment groups matches with the same offset. To tolerate inserted words, matches are also
    grouped into overlapping bands of four offsets.
    """
    offset = F.col("start") - F.col("item_start")
    bands = F.posexplode(
        F.array(offset, F.shiftright(offset, 2), F.shiftright(offset + 2, 2))
    )
    slots = F.filter(
        F.arrays_zip("codes", "item_words", "words"), lambda token: token.codes >= 0
    )

    def count_covered_tokens(start: Column) -> Column:
        positions = F.transform(
            F.collect_set(start), lambda pos: F.sequence(pos, pos + window - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    alignments = (
        matches.withColumn("fillings", F.transform(slots, _extract_slot_value))
        .select("*", bands.alias("grid", "band"))
        .groupBy("key", "item", "item_tokens", "grid", "band")
        .agg(
            count_covered_tokens(F.col("item_start")).alias("in_template"),
            count_covered_tokens(
                F.expr("if(words = item_words, item_start, NULL)")
            ).alias("verbatim"),
            F.array_distinct(F.flatten(F.collect_set("fillings"))).alias("fillings"),
        )
        .withColumn("fillings", _drop_extended_name_matches(F.col("fillings")))
    )
    name_slots = F.filter("fillings", lambda slot: slot.kind == NAME)
    is_consistent = _has_unique_values(
        F.col("fillings"), "original"
    ) & _has_unique_values(name_slots, "found")
    matched = F.when(is_consistent, F.col("in_template")).otherwise(F.col("verbatim"))
    return alignments.withColumn("matched", matched)


def _extract_slot_value(token: Column) -> Column:
    """Return a slot's ``kind`` and its ``original`` and ``found`` values, singularizing units."""

    def normalize(word: Column) -> Column:
        space_separated = F.regexp_replace(word, RUN_SEPARATOR_PATTERN, " ")
        return F.when(token.codes == UNIT, F.rtrim(word, F.lit("s"))).otherwise(
            space_separated
        )

    values = normalize(token.item_words).alias("original"), normalize(
        token.words
    ).alias("found")
    return F.struct(token.codes.alias("kind"), *values)


def _drop_extended_name_matches(slot_values: Column) -> Column:
    """Drop name matches that only add leading words to another match for the same slot.

    A capitalized word before a name is merged into its run, but "Then Ann Lee" should still be
    consistent with "Ann Lee".
    """

    def is_extended_name(slot: Column) -> Column:
        return (slot.kind == NAME) & F.exists(
            slot_values,
            lambda other: (other.original == slot.original)
            & slot.found.endswith(F.concat(F.lit(" "), other.found)),
        )

    return F.filter(slot_values, lambda slot: ~is_extended_name(slot))


def _has_unique_values(slot_values: Column, side: str) -> Column:
    values = F.transform(slot_values, lambda slot: F.struct(slot.kind, slot[side]))
    return F.size(F.array_distinct(values)) == F.size(slot_values)
