"""Look up token counts and classes in a vocabulary of any size.

Texts are split on ASCII whitespace, lowercased (A-Z only) and followed by an end-of-text token.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubward.llm.batches import (
    CHUNK_BYTES,
    Words,
    chunks,
    from_bytes,
    segment_sums,
    to_bytes,
)
from hubward.operators.skew import salt_hot_keys
from hubward.settings import HOT_KEY_ROWS
from hubward.sources.folders import materialize

# Unit IDs, in order: end-of-text, the fallback for words with no other unit, individual words,
# then suffixes. The end-of-text token also has its own class, with the same ID.
END, REST, FIRST_WORD = 0, 1, 2
SUFFIX_CHARS = 3
# Longer words are never collected to the driver, regardless of frequency, to bound its memory use.
_MAX_COLLECTED_KEY_BYTES = 64
_BINS_PER_DOUBLING = 32
_PARTIAL_LOOKUP_SCHEMA = """
    doc_id BIGINT, n_known BIGINT, word_score DOUBLE, classes BINARY,
    word ARRAY<STRING>, place ARRAY<INT>"""


@dataclass(frozen=True)
class WordUnits:
    """Clustering units: one per frequent word, with rarer words grouped by suffix."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return FIRST_WORD + len(self.words) + len(self.endings)

    @property
    def is_shared(self) -> np.ndarray:
        """Boolean mask of the units that represent multiple words, including unseen ones."""
        unit_ids = np.arange(len(self))
        return (unit_ids == REST) | (unit_ids >= FIRST_WORD + len(self.words))

    def of(self, words: pa.Array) -> np.ndarray:
        word_unit_ids = pc.add(pc.index_in(words, self.words), FIRST_WORD)
        suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_CHARS)
        suffix_unit_ids = pc.add(
            pc.index_in(suffixes, self.endings), FIRST_WORD + len(self.words)
        )
        return pc.coalesce(word_unit_ids, suffix_unit_ids, REST).to_numpy()


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary of each ``word``, its ``count`` and its reassigned class ``moved_to``, if any.

    Words that are unknown or were not reassigned use the class of their unit. The ``common`` words
    are sent to the tasks, and the ``rare`` words are joined. ``max_uses`` is an optional upper
    bound on how often any non-common word occurs in the texts, which may allow hot key detection
    to be skipped.
    """

    units: WordUnits
    unit_classes: np.ndarray
    common: pa.Table
    rare: DataFrame
    max_uses: int | None = None


def iter_lowercase_words(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Words]]:
    for row_slice in chunks(texts, max_bytes):
        yield row_slice, Words.of(pc.ascii_lower(texts[row_slice]))


def steps(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current unit or class ID of each token in a batch of texts.

    ``END`` is appended to each text and also serves as the predecessor of its first token.
    """
    tokens = np.insert(ids, offsets[1:], END)
    return np.roll(tokens, 1), tokens


def build_top_frequency_filter(counts: DataFrame, key: str, max_rows: int) -> Column:
    """Build a predicate for up to ``max_rows`` rows with a short ``key`` and the highest ``count``.

    The threshold comes from a histogram, so no task has to merge every partition's top-k list.
    """
    is_short = F.octet_length(key) <= _MAX_COLLECTED_KEY_BYTES
    bin_id = F.floor(F.log2("count") * _BINS_PER_DOUBLING)
    histogram = (
        counts.filter(is_short)
        .groupBy(bin_id)
        .agg(F.max("count"), F.count("*"))
        .collect()
    )
    threshold, cumulative_rows = 0, 0
    for _, max_count, n_rows in sorted(histogram, reverse=True):
        if (cumulative_rows := cumulative_rows + n_rows) > max_rows:
            threshold = max_count
            break
    return is_short & (F.col("count") > threshold)


def look_up_words(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Look up the words of each (``doc_id``, ``text``) row in the lexicon.

    ``n_known`` counts the in-vocabulary words, and ``word_score`` sums their ``log10(count + 1)``.
    Use :func:`iter_class_transitions` to decode each word's class from ``classes`` and ``moves``.
    """
    partial_results = _look_up_common_words(texts, lexicon)
    partial_results = materialize(
        partial_results.withColumn("serial", F.monotonically_increasing_id())
    )
    unresolved_words = partial_results.select(
        "serial", F.inline(F.arrays_zip("word", "place"))
    )
    salted = salt_hot_keys(
        unresolved_words,
        lexicon.rare,
        ["word"],
        HOT_KEY_ROWS.of(unresolved_words),
        split_right=False,
        known_rows=lexicon.max_uses,
    )
    rare_results = (
        salted.left.join(salted.right, salted.keys)
        .groupBy("serial")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_score"),
            F.expr(
                "collect_list((place, moved_to)) FILTER (WHERE moved_to IS NOT NULL) AS moves"
            ),
        )
    )
    return partial_results.join(rare_results, "serial", "left").select(
        "doc_id",
        (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
        (F.col("word_score") + F.zeroifnull("rare_score")).alias("word_score"),
        "classes",
        "moves",
    )


def iter_class_transitions(
    batch: pa.RecordBatch,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (row slice, previous classes, current classes) from :func:`look_up_words` output."""
    for row_slice in chunks(batch["classes"]):
        (classes, offsets), reassignments = (
            to_bytes(batch["classes"][row_slice]),
            batch["moves"][row_slice],
        )
        positions, new_classes = (
            field.to_numpy() for field in reassignments.flatten().flatten()
        )
        classes = classes.copy()
        classes[
            offsets[pc.list_parent_indices(reassignments).to_numpy()] + positions
        ] = new_classes
        yield row_slice, *steps(classes, offsets)


def _look_up_common_words(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Look up common words only, listing each unresolved ``word`` and its position (``place``)."""
    units = lexicon.units
    unit_classes = lexicon.unit_classes
    common = lexicon.common
    common_words = common["word"].combine_chunks()
    common_scores = np.log10(common["count"].to_numpy() + 1)
    class_overrides = common["moved_to"].fill_null(END).to_numpy()

    def look_up_chunk(words: Words) -> dict:
        match_indices = (
            pc.index_in(common_words, words.distinct).fill_null(-1).to_numpy()
        )
        scores = np.zeros(len(words.distinct))
        classes = unit_classes[units.of(words.distinct)]
        is_present = match_indices >= 0
        is_reassigned = is_present & (class_overrides != END)
        scores[match_indices[is_present]] = common_scores[is_present]
        classes[match_indices[is_reassigned]] = class_overrides[is_reassigned]

        scores = scores.take(words.codes)
        rare_indices = np.flatnonzero(scores == 0)
        rare_offsets = np.searchsorted(rare_indices, words.offsets)
        positions = rare_indices - np.repeat(words.offsets[:-1], np.diff(rare_offsets))
        return {
            "n_known": words.counts - np.diff(rare_offsets),
            "word_score": segment_sums(scores, words.offsets),
            "classes": from_bytes(classes.take(words.codes), words.offsets).cast(
                pa.binary()
            ),
            "word": pa.ListArray.from_arrays(
                rare_offsets, words.distinct.take(words.codes[rare_indices])
            ),
            "place": pa.ListArray.from_arrays(rare_offsets, positions.astype(np.int32)),
        }

    def look_up_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, words in iter_lowercase_words(batch["text"]):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice]} | look_up_chunk(words)
                )

    return texts.mapInArrow(look_up_partition, _PARTIAL_LOOKUP_SCHEMA)
