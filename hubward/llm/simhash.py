"""Near-duplicate detection with SimHash and a meet-in-the-middle Hamming distance search."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.functions.expressions import typed_literal
from hubward.llm.batches import with_text_metrics
from hubward.llm.columns import document_key, with_document_key
from hubward.operators.components import component_roots
from hubward.operators.skew import lookup_join
from hubward.sources.folders import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
# The search radius is half this distance. Radius 3 yields 43,745 variants per fingerprint, and
# radius 4 would yield 679,121.
MAX_DISTANCE = 6
_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed integer, by bitwise majority vote of its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Repeated shingles count each
    time. A text shorter than a shingle forms one shingle, and a text without words hashes to 0.
    """
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(HASH_SEED))
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while digests := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build ``high``-to-``low`` edges between distinct fingerprints within ``max_distance`` bits.

    The edges produce the same connected components as an all-pairs comparison. Each fingerprint
    emits its variants within ``ceil(max_distance / 2)`` bits. Any matching pair shares a variant
    within ``floor(max_distance / 2)`` bits of one of the two. The fingerprint nearest to that
    variant (the hub) then matches every other fingerprint that emitted it, so linking each to the
    hub preserves connectivity without enumerating pairs. No variant becomes a hot key, since its
    row count is bounded by the number of variants per fingerprint.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    flip_masks = typed_literal(_flip_masks((max_distance + 1) // 2), "array<bigint>")
    simhash = F.col("fingerprint")
    variants = fingerprints.select(simhash, F.explode(flip_masks).alias("flip")).select(
        simhash, simhash.bitwiseXOR(F.col("flip")).alias("variant")
    )
    variant_window = Window.partitionBy("variant").orderBy(
        F.expr("bit_count(fingerprint ^ variant)"), simhash
    )
    return (
        variants.withColumn("hub", F.first(simhash).over(variant_window))
        .filter("fingerprint <> hub")
        .select(
            F.greatest(simhash, "hub").alias("high"),
            F.least(simhash, "hub").alias("low"),
        )
        .distinct()
        .filter(F.expr("bit_count(high ^ low)") <= max_distance)
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is identified by its smallest id. Fingerprints are deduplicated before the
    search, so exact duplicates add no search cost.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Every input row
    produces an output row, including duplicates, and sharing an id does not link rows. A component
    id is null only if all ids in the component are null. Other columns are ignored, and empty
    input produces empty output.
    """
    return _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    ).select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all of its columns.

    The row with the smallest id is kept, with ties broken by a hash of the text. Among rows with
    the same id and text, an arbitrary one is kept.
    """
    components = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    canonical_keys = components.filter("key = leader").select("key")
    canonical_docs = with_document_key(docs, id_column, text_column).join(
        canonical_keys, "key", "left_semi"
    )
    return canonical_docs.dropDuplicates(["key"]).select("row.*")


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its component's minimum key)."""
    require_at_least(1, shingle_words=shingle_words)

    def compute_fingerprints(texts: pa.Array) -> dict:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {"fingerprint": [fingerprint(text, shingle_words) for text in encoded]}

    texts = docs.select(document_key(id_column, text_column), text_column).toDF(
        "key", "text"
    )
    hashed_docs = with_text_metrics(
        texts, "text", "fingerprint BIGINT", lambda: compute_fingerprints
    )
    hashed_docs = materialize(hashed_docs.drop("text"))
    vertices = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )

    roots = component_roots(build_fingerprint_edges(vertices, max_distance)).toDF(
        "fingerprint", "root"
    )
    components = vertices.join(roots, "fingerprint", "left")
    components = materialize(
        components.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_keys = components.groupBy("root").agg(F.min("first").alias("leader"))
    key_lookup = lookup_join(components.drop("first"), canonical_keys, ["root"]).drop(
        "root"
    )
    return lookup_join(hashed_docs, key_lookup, ["fingerprint"])


def _flip_masks(max_bits: int) -> list[int]:
    """Return every signed 64-bit integer with at most ``max_bits`` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(max_bits + 1)
        for bits in itertools.combinations(range(FINGERPRINT_BITS), count)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()
