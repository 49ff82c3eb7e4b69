"""Fit a class-based bigram model: P(class | previous class) * P(word | class)."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.llm.batches import sanitize_text
from hubward.llm.exchange import aggregate_class_pairs, exchange_classes
from hubward.llm.lexicon import (
    END,
    SUFFIX_CHARS,
    FIRST_WORD,
    REST,
    Lexicon,
    WordUnits,
    build_top_frequency_filter,
    iter_class_transitions,
    look_up_words,
    iter_lowercase_words,
    steps,
)
from hubward.llm.word_exchange import exchange_words
from hubward.sources.folders import materialize, materialize_and_count

DEFAULT_COMMON_WORDS = 400_000
# Class IDs are stored in one byte, and one ID is reserved for the end-of-text token.
MAX_CLASSES = 255

_TransitionExtractor = Callable[
    [pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class ClassTables:
    """Transition and emission parameters of a class-based bigram model.

    ``transitions[a, b]`` is the probability that class ``b`` follows class ``a``. A class emits a
    word with probability ``(count + 1) / emission_totals[class]``. The end-of-text class emits
    only the end-of-text token.
    """

    transitions: np.ndarray
    emission_totals: np.ndarray

    @classmethod
    def estimate(
        cls, pair_counts: np.ndarray, vocab_sizes: np.ndarray
    ) -> "ClassTables":
        """Estimate the tables from class bigram counts and per-class vocabulary sizes."""
        token_counts = pair_counts.sum(axis=0)
        prior = len(pair_counts) * (token_counts + 1) / (token_counts + 1).sum()
        emission_totals = token_counts + vocab_sizes
        emission_totals[END] = 1
        return cls(
            (pair_counts + prior) / (token_counts + len(pair_counts))[:, None],
            emission_totals,
        )

    @property
    def log_factors(self) -> np.ndarray:
        """Token log10 probability by (previous, current) class, excluding the word count term."""
        return np.log10(self.transitions / self.emission_totals)


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: the materialized vocabulary, in :class:`Lexicon` format, and its classes."""

    words: DataFrame
    n_distinct_words: int
    n_texts: int
    n_tokens: int
    units: WordUnits
    unit_classes: np.ndarray
    tables: ClassTables


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 48,
    single_words: int = 1500,
    endings: int = 500,
    max_sweeps: int = 8,
    common_words: int = DEFAULT_COMMON_WORDS,
    text_column: str = "text",
) -> ClassModel:
    """Count all tokens in the corpus and cluster the full vocabulary into ``n_classes``.

    1. Run up to ``max_sweeps`` exchange clustering sweeps over a bounded matrix of bigram counts.
       The ``single_words`` most frequent words each form a unit. The remaining words are grouped
       by suffix, using the ``endings`` most frequent suffixes.
    2. Run one more sweep on the executors, in which each remaining word may be reassigned from
       its suffix's class.
    3. Recount class bigrams over all texts. Up to ``common_words`` words are sent to the tasks
       and the rest are joined, so this setting does not affect the result.

    Transitions are smoothed toward the class frequencies. Emissions use add-one smoothing, and
    each class that unseen words can map to by suffix reserves one pseudocount for them.

    A null or empty text contributes only an end-of-text token. Duplicate rows are all counted,
    words of equal frequency are treated the same, and other columns are ignored. Empty input
    produces a model with an empty vocabulary.
    """
    require_at_least(
        0, single_words=single_words, endings=endings, common_words=common_words
    )
    if not 1 <= n_classes <= MAX_CLASSES:
        raise ValueError(f"n_classes must lie between 1 and {MAX_CLASSES}")
    texts = docs.select(sanitize_text(text_column).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word STRING, count BIGINT")
    word_counts, n_distinct = materialize_and_count(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_top_word = build_top_frequency_filter(word_counts, "word", single_words)
    top_words = word_counts.filter(is_top_word)
    units, words_per_unit = _select_units(
        top_words, word_counts.filter(~is_top_word), n_distinct, endings
    )
    unit_pairs = _count_unit_pairs(texts, units)
    classes = exchange_classes(unit_pairs, n_classes, max_sweeps).astype(np.uint8)

    vocab_sizes = np.bincount(classes, words_per_unit) + (
        np.bincount(classes, units.is_shared) > 0
    )
    initial_tables = ClassTables.estimate(
        aggregate_class_pairs(unit_pairs, classes, len(vocab_sizes)), vocab_sizes
    )
    tail_words = exchange_words(texts, units, classes, initial_tables.log_factors)
    words = materialize(tail_words.unionByName(top_words, allowMissingColumns=True))
    reassigned_words = words.filter("moved_to IS NOT NULL")
    for source, target, count in (
        reassigned_words.groupBy("moved_from", "moved_to").count().collect()
    ):
        vocab_sizes[[source, target]] += -count, count

    is_common = build_top_frequency_filter(words, "word", common_words)
    common = words.filter(is_common).toArrow()
    rare = words.filter(~is_common)
    (max_rare_count,) = rare.agg(F.zeroifnull(F.max("count"))).first()
    lexicon = Lexicon(units, classes, common, rare, max_rare_count)
    class_pairs = _count_class_pairs(texts, lexicon, len(vocab_sizes))
    return ClassModel(
        words,
        n_distinct,
        n_texts=int(class_pairs[END].sum()),
        n_tokens=int(class_pairs.sum()),
        units=units,
        unit_classes=classes,
        tables=ClassTables.estimate(class_pairs, vocab_sizes),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words in iter_lowercase_words(batch["text"]):
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )


def _select_units(
    top_words: DataFrame, tail_words: DataFrame, n_distinct: int, max_suffixes: int
) -> tuple[WordUnits, np.ndarray]:
    """Return the clustering units and the number of distinct training words in each."""
    by_suffix = tail_words.groupBy(F.right("word", F.lit(SUFFIX_CHARS)).alias("ending"))
    suffix_counts = materialize(
        by_suffix.agg(F.sum("count").alias("count"), F.count("*").alias("words"))
    )
    top_suffixes = (
        suffix_counts.filter(
            build_top_frequency_filter(suffix_counts, "ending", max_suffixes)
        )
        .toArrow()
        .sort_by("ending")
    )
    words = top_words.toArrow().sort_by("word")["word"]
    words_per_unit = np.concatenate(
        [np.zeros(FIRST_WORD), np.ones(len(words)), top_suffixes["words"]]
    )
    words_per_unit[REST] = n_distinct - words_per_unit.sum()
    return (
        WordUnits(words.combine_chunks(), top_suffixes["ending"].combine_chunks()),
        words_per_unit,
    )


def _count_unit_pairs(texts: DataFrame, units: WordUnits) -> np.ndarray:
    def iter_unit_transitions(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, words in iter_lowercase_words(batch["text"]):
            yield steps(units.of(words.distinct).take(words.codes), words.offsets)

    return _count_pairs(texts, iter_unit_transitions, len(units))


def _count_class_pairs(
    texts: DataFrame, lexicon: Lexicon, n_classes: int
) -> np.ndarray:
    classified = look_up_words(
        texts.withColumn("doc_id", F.lit(None).cast("long")), lexicon
    )
    return _count_pairs(
        classified.select("classes", "moves"),
        lambda batch: (
            (previous, current)
            for _, previous, current in iter_class_transitions(batch)
        ),
        n_classes,
    )


def _count_pairs(
    df: DataFrame, extract_transitions: _TransitionExtractor, size: int
) -> np.ndarray:
    """Return a ``size`` by ``size`` matrix of bigram counts, pre-aggregated per partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for batch in batches:
            for previous, current in extract_transitions(batch):
                np.add.at(counts, previous.astype(np.intp) * size + current, 1)
        pair_ids = np.flatnonzero(counts)
        yield pa.record_batch({"pair": pair_ids, "count": counts[pair_ids]})

    partial_counts = df.mapInArrow(count_partition, "pair BIGINT, count BIGINT")
    totals = partial_counts.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    pair_counts = np.zeros(size * size, np.int64)
    pair_counts[totals["pair"].to_numpy()] = totals["count"].to_numpy()
    return pair_counts.reshape(size, size)
