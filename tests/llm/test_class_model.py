import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from hubward.llm import queries
from hubward.llm.class_model import fit_class_model
from hubward.llm.exchange import aggregate_class_pairs, exchange_classes
from hubward.llm.lexicon import build_top_frequency_filter
from hubward.llm.perplexity import score_documents
from hubward.settings import session_settings
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    documents_from_texts,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

WORD_CLASSES = [
    "the a this".split(),
    "cat dog fox owl hen".split(),
    "sees bites follows".split(),
]

# Rare synthetic words for each class. They all share a suffix, so it cannot predict their class.
RARE_WORD_CLASSES = [[f"{stem}{number}ium" for number in range(12)] for stem in "xyz"]


def sentences_with_rare_words(count):
    rng = random.Random(1)

    def sample_word(class_index):
        return rng.choice(
            (RARE_WORD_CLASSES if rng.random() < 0.15 else WORD_CLASSES)[class_index]
        )

    return [" ".join(map(sample_word, (0, 1, 2, 0, 1))) for _ in range(count)]


def log_likelihood(bigram_counts, classes):
    class_bigram_counts = aggregate_class_pairs(
        bigram_counts, classes, classes.max() + 1
    )
    nonzero_counts = class_bigram_counts[class_bigram_counts > 0]
    class_totals = class_bigram_counts.sum(axis=0)[class_bigram_counts.any(axis=0)]
    return nonzero_counts @ np.log(nonzero_counts) - 2 * class_totals @ np.log(
        class_totals
    )


def get_bigrams(text):
    """Return (previous token, token) pairs. None represents the end token."""
    return list(itertools.pairwise([None, *brute_force.lowercase_words(text), None]))


def get_word_reassignments(model):
    return dict(model.words.dropna().select("word", "moved_to").collect())


def make_word_classifier(model, reassignments):
    """Return a function mapping any word to its class. Reassignments override the unit classes."""
    classes = model.unit_classes.tolist()
    class_by_word = dict(zip(model.units.words.to_pylist(), classes[2:], strict=False))
    class_by_suffix = dict(
        zip(
            model.units.endings.to_pylist(),
            classes[2 + len(class_by_word) :],
            strict=True,
        )
    )
    class_by_word |= reassignments
    return lambda word: (
        class_by_word.get(word, class_by_suffix.get(word[-3:], classes[1]))
        if word
        else 0
    )


def reference_class_scores(model, training_texts, texts):
    """Compute reference scores from raw counts, using only the model's class assignments."""
    classify = make_word_classifier(model, get_word_reassignments(model))
    classes = model.unit_classes.tolist()
    bigrams = [bigram for text in training_texts for bigram in get_bigrams(text)]
    word_counts = Counter(b for _, b in bigrams)
    transition_counts = Counter((classify(a), classify(b)) for a, b in bigrams)
    class_totals = Counter(classify(b) for _, b in bigrams)
    class_vocab_sizes = Counter(map(classify, word_counts))
    n_classes = len(set(classes))
    open_classes = {classes[1], *classes[2 + len(model.units.words) :]}

    def bigram_probability(prev_word, word):
        a, b = classify(prev_word), classify(word)
        prior = n_classes * (class_totals[b] + 1) / (len(bigrams) + n_classes)
        emission_prob = (
            (word_counts[word] + 1)
            / (class_totals[b] + class_vocab_sizes[b] + (b in open_classes))
            if word
            else 1
        )
        return (
            (transition_counts[a, b] + prior)
            / (class_totals[a] + n_classes)
            * emission_prob
        )

    return [
        sum(math.log10(bigram_probability(*bigram)) for bigram in get_bigrams(text))
        for text in texts
    ]


def test_exchange_converges_to_local_optimum():
    rng = np.random.default_rng(0)
    tokens = np.cumsum(rng.integers(0, 4, 2000)) % 17
    bigram_counts = np.zeros((18, 18), np.int64)
    np.add.at(bigram_counts, (np.roll(tokens, 1), tokens), 1)
    classes = exchange_classes(bigram_counts, 4, max_sweeps=50)
    final_likelihood = log_likelihood(bigram_counts, classes)
    assert final_likelihood > log_likelihood(
        bigram_counts, exchange_classes(bigram_counts, 4, max_sweeps=0)
    )
    for unit, target_class in itertools.product(range(1, 18), range(1, 5)):
        assert (
            log_likelihood(
                bigram_counts, np.where(np.arange(18) == unit, target_class, classes)
            )
            <= final_likelihood + 1e-6
        )


def test_clusters_words_by_part_of_speech(spark):
    rng = random.Random(0)
    texts = [
        " ".join(
            rng.choice(WORD_CLASSES[class_index]) for class_index in (0, 1, 2, 0, 1)
        )
        for _ in range(300)
    ]
    model = fit_class_model(documents_from_texts(spark, texts), n_classes=3)
    classify = make_word_classifier(model, get_word_reassignments(model))
    assert sorted(tuple(set(map(classify, words))) for words in WORD_CLASSES) == [
        (1,),
        (2,),
        (3,),
    ]
    assert model.tables.transitions.sum(axis=1) == pytest.approx(1)
    docs_df = documents_from_texts(spark, ["The cat sees a dog", "cat The a dog sees"])
    ordered, shuffled = score_documents(docs_df, model).orderBy("doc_id").collect()
    assert ordered.unigram_score == pytest.approx(shuffled.unigram_score)
    assert 10 * ordered.perplexity < shuffled.perplexity


@pytest.mark.parametrize("common_words", [0, 40, 400_000])
def test_edge_case_scores_are_independent_of_broadcast_vocabulary_size(
    spark, limits, common_words
):
    limits(HOT_KEY_ROWS=200)
    rows = edge_case_documents()
    training_texts = [text for _, text in edge_case_documents()[2:-2]]
    model = fit_class_model(
        with_conflicting_columns(documents_from_texts(spark, training_texts)), 5, 20, 10
    )
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "n_tokens")
    baseline = brute_force.unigram_scores(training_texts, [text for _, text in rows])
    scores = reference_class_scores(model, training_texts, [text for _, text in rows])
    expected = [
        (i, *unigram_stats, score)
        for (i, _), unigram_stats, score in zip(rows, baseline, scores, strict=True)
    ]
    assert_rows_equal(
        score_documents(docs_df, model, common_words).drop("perplexity"), expected, 1e-9
    )


@pytest.mark.parametrize("common_words", [0, 25, 400_000])
def test_reassigns_rare_words_from_suffix_class_to_part_of_speech_class(
    spark, common_words
):
    texts = [*sentences_with_rare_words(1500), None, ""]
    model = fit_class_model(
        documents_from_texts(spark, texts), 3, 11, 5, common_words=common_words
    )
    classify = make_word_classifier(model, get_word_reassignments(model))
    assigned_classes = [
        set(map(classify, common + rare))
        for common, rare in zip(WORD_CLASSES, RARE_WORD_CLASSES, strict=True)
    ]
    assert sorted(map(tuple, assigned_classes)) == [(1,), (2,), (3,)]
    eval_texts = [*texts[:100], "x1ium unseenium z2ium", None]
    scores_df = score_documents(
        documents_from_texts(spark, eval_texts), model, common_words
    )
    expected = enumerate(reference_class_scores(model, texts, eval_texts))
    assert_rows_equal(scores_df.select("doc_id", "score"), expected, 1e-9)


def test_classes_are_independent_of_batch_size_partitioning_and_limits(spark, limits):
    texts = sentences_with_rare_words(150)
    baseline_model = fit_class_model(
        documents_from_texts(spark, texts, partitions=1), 3, 11, 5
    )
    limits(COLLECT_VALUES=10, HOT_KEY_ROWS=20)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        partitioned_model = fit_class_model(
            documents_from_texts(spark, texts, partitions=5), 3, 11, 5, common_words=0
        )
    assert get_word_reassignments(baseline_model)
    assert_rows_equal(partitioned_model.words, baseline_model.words.collect())
    assert (
        partitioned_model.tables.log_factors == baseline_model.tables.log_factors
    ).all()


def test_long_words_are_counted_but_never_collected(spark):
    texts = ["x" * 5000 + " short"] * 4
    model = fit_class_model(documents_from_texts(spark, texts))
    top_words_df = model.words.filter(
        build_top_frequency_filter(model.words, "word", 100)
    )
    assert (
        [row.word for row in top_words_df.collect()]
        == model.units.words.to_pylist()
        == ["short"]
    )
    assert {
        row.n_known
        for row in score_documents(documents_from_texts(spark, texts), model).collect()
    } == {3}


def test_empty_tables(spark):
    docs_df = documents_from_texts(spark, ["two words", None])
    model = fit_class_model(docs_df.limit(0))
    assert score_documents(docs_df.limit(0), model).collect() == []
    expected = [
        (0, 3, 0, 0.0, 3 * math.log10(0.5), 2.0),
        (1, 1, 0, 0.0, math.log10(0.5), 2.0),
    ]
    assert_rows_equal(score_documents(docs_df, model), expected, 1e-9)


def test_query_matches_reference_counts_and_beats_unigram_baseline(
    spark, corpus_folder, texts
):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    training_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    total_tokens = sum(
        len(brute_force.split_words(text)) + 1 for text in training_texts
    )
    baseline = zip(
        held_out.items(),
        brute_force.unigram_scores(training_texts, texts.values()),
        strict=True,
    )
    actual = queries.language_model_scores(spark, corpus_folder).collect()
    assert_rows_equal(
        [row[:6] for row in actual],
        [(*i, n, k, total_tokens, s) for i, (n, k, s) in baseline],
        1e-9,
    )
    beats_baseline = [row.score > row.base_score for row in actual if row.held_out]
    assert sum(beats_baseline) >= 0.9 * len(beats_baseline)
