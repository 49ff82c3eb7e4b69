"""One iteration of distributed exchange clustering over a vocabulary of any size.

Following Uszkoreit and Brants (2008), words are partitioned across tasks and reassigned in
parallel, each against the class assignments from the start of the iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hubward.llm.batches import chunks, from_bytes, sizes_to_offsets, to_bytes
from hubward.llm.lexicon import END, WordUnits, iter_lowercase_words, steps

# A word's occurrences within this many bytes of text are combined into one row before the shuffle.
_MAX_BUFFER_BYTES = 8 << 20
# Logarithms are quantized to this step size so that their sums are exact and order-independent.
_LOG_STEP = 2.0**-16


def exchange_words(
    texts: DataFrame,
    units: WordUnits,
    unit_classes: np.ndarray,
    log_factors: np.ndarray,
) -> DataFrame:
    """Reassign each ``word`` that shares a unit, returning its ``count`` and any class change.

    ``log_factors[a, b]`` is the contribution to a text's log10 probability of a class ``b`` token
    following class ``a``. A word moves to the class that maximizes the likelihood of its
    occurrences and their successors, but only if the gain exceeds the cost of encoding a class id.
    This penalty prevents moves caused by a few chance co-occurrences. ``moved_from`` and
    ``moved_to`` are null for words that keep their class.

    Two bytes per occurrence are shuffled and then aggregated in a streaming pass. There are no hot
    keys, since frequent words have their own units and are excluded.
    """
    weights = np.round(np.vstack([log_factors, log_factors.T]) / _LOG_STEP) * _LOG_STEP
    move_penalty = np.log10(len(log_factors))

    def reassign_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, neighbor_counts in _count_neighbor_classes(
            batches, len(log_factors)
        ):
            scores = neighbor_counts @ weights
            current_classes = unit_classes[units.of(words)]
            scores[:, END] = -np.inf
            is_unchanged = (
                scores.max(axis=1)
                <= scores[np.arange(len(current_classes)), current_classes]
                + move_penalty
            )
            yield pa.record_batch(
                {
                    "word": words,
                    "count": neighbor_counts.sum(axis=1) // 2,
                    "moved_from": pa.array(
                        current_classes, pa.int16(), mask=is_unchanged
                    ),
                    "moved_to": pa.array(
                        scores.argmax(axis=1), pa.int16(), mask=is_unchanged
                    ),
                }
            )

    word_neighbors = texts.mapInArrow(
        lambda batches: _emit_neighbor_classes(batches, units, unit_classes),
        "word STRING, neighbors BINARY",
    )
    return (
        word_neighbors.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(
            reassign_words,
            "word STRING, count BIGINT, moved_from SMALLINT, moved_to SMALLINT",
        )
    )


def _emit_neighbor_classes(
    batches: Iterator[pa.RecordBatch], units: WordUnits, unit_classes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield words with the preceding and following class of each occurrence in a text buffer."""
    for batch in batches:
        for _, words in iter_lowercase_words(batch["text"], _MAX_BUFFER_BYTES):
            unit_ids = units.of(words.distinct)
            is_eligible = units.is_shared[unit_ids]
            prev_classes, classes = steps(
                unit_classes[unit_ids].take(words.codes), words.offsets
            )
            occurrences = np.flatnonzero(is_eligible.take(words.codes))
            occurrences = occurrences[np.argsort(words.codes[occurrences])]
            positions = occurrences + words.owners[occurrences]
            neighbors = np.column_stack(
                [prev_classes[positions], classes[positions + 1]]
            )
            offsets = 2 * sizes_to_offsets(np.bincount(words.codes)[is_eligible])
            yield pa.record_batch(
                {
                    "word": words.distinct.filter(is_eligible),
                    "neighbors": from_bytes(neighbors.ravel(), offsets).cast(
                        pa.binary()
                    ),
                }
            )


def _count_neighbor_classes(
    batches: Iterator[pa.RecordBatch], n_classes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Count how often each class precedes and follows each word. Rows must be sorted by word."""
    last_word, last_counts = None, None
    for batch in batches:
        for rows in chunks(batch["neighbors"]):
            encoded = batch["word"][rows].dictionary_encode()
            classes, offsets = to_bytes(batch["neighbors"][rows])
            bin_offsets = np.repeat(
                encoded.indices.to_numpy() * np.intp(2 * n_classes), np.diff(offsets)
            )
            bin_offsets[1::2] += n_classes
            words = encoded.dictionary
            counts = np.bincount(
                bin_offsets + classes, minlength=len(words) * 2 * n_classes
            )
            counts = counts.reshape(len(words), -1)
            if last_word == words[:1]:
                counts[:1] += last_counts
            elif last_word is not None:
                yield last_word, last_counts
            yield words[:-1], counts[:-1]
            last_word, last_counts = words[-1:], counts[-1:]
    if last_word is not None:
        yield last_word, last_counts
