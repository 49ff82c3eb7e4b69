import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubward.llm import queries
from hubward.llm.crf import FeatureSequences, LinearChainCRF, fit_crf
from hubward.llm.lines import Lines
from hubward.llm.quality import drop_low_quality, fit_line_model, evaluate_quality
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    documents_from_texts,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, physical_plan

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id BIGINT, quality INT"
BOILERPLATE_LINE = "Share this page with a friend."


def generate_menu_text(seed, num_words):
    """Generate synthetic low-quality text that resembles a navigation menu."""
    return generate_prose(seed, num_words).replace(" ", " | ")


@pytest.fixture(scope="module")
def model(spark):
    good_texts = [
        generate_prose(seed, 90 + seed) + f"\n{BOILERPLATE_LINE}" * (seed % 2)
        for seed in range(60)
    ]
    menu_texts = [generate_menu_text(seed, 30 + seed) for seed in range(60)]
    labeled_texts = [
        (text, 1) for text in good_texts + [generate_prose(99, 100)] * 20
    ] + [(text, 0) for text in menu_texts]
    labeled_texts += [(None, 1), ("", 0), (generate_prose(98, 50), None)]
    rows = [(i, quality) for i, (_, quality) in enumerate(labeled_texts)] + [
        (0, 1),
        (None, 1),
        (-1, 0),
    ]
    labels_df = with_conflicting_columns(
        documents(spark, rows, schema=LABEL_SCHEMA), "text", "is_good"
    )
    return fit_line_model(
        with_conflicting_columns(
            documents_from_texts(spark, [t for t, _ in labeled_texts]), "quality"
        ),
        labels_df,
    )


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 0, 5, 6, 6, 9, 15])
    features = rng.integers(0, 7, (15, 2))
    crf = LinearChainCRF(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    sequences = FeatureSequences(features, offsets)
    best_labels = []
    unary_marginals = np.zeros((15, 3))
    pairwise_marginals = np.zeros((3, 3))
    for start, end in itertools.pairwise(np.unique(offsets)):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)))
        scores = crf.emissions[features[start:end].T[:, None], paths].sum(axis=(0, 2))
        scores += crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        best_labels += paths[scores.argmax()].tolist()
        for path, probability in zip(
            paths, np.exp(scores) / np.exp(scores).sum(), strict=True
        ):
            unary_marginals[np.arange(start, end), path] += probability
            np.add.at(pairwise_marginals, (path[:-1], path[1:]), probability)
    assert crf.decode(sequences).tolist() == best_labels
    for actual, expected in zip(
        crf.marginals(sequences), (unary_marginals, pairwise_marginals), strict=True
    ):
        assert actual == pytest.approx(expected)


def test_fit_crf_learns_label_transitions():
    labels = np.repeat([0, 1] * 20, 5)
    features = np.where(np.arange(200) % 5 == 2, labels, 2)[:, None]
    sequences = FeatureSequences(features, np.arange(0, 201, 5))
    assert (
        fit_crf(sequences, labels, 3, 2).decode(sequences).tolist() == labels.tolist()
    )


TEXT_FRAGMENTS = st.sampled_from(
    ["a b c d ", "a ", "é# ", "\n", "\n", "\t", "\r", "b", "\xa0", "a a a a "]
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=5)
)
def test_text_counts_match_brute_force(texts):
    actual = zip(*Lines(pa.array(texts)).text_counts().values(), strict=True)
    assert list(actual) == [brute_force.quality_counts(text)[:5] for text in texts]


def test_content_share_determines_whether_document_is_kept(spark, model):
    article = generate_prose(500, 120)
    menu_text = generate_menu_text(501, 40)
    texts = [
        f"{menu_text}\n\n{article}\n{BOILERPLATE_LINE}",
        f"{generate_menu_text(502, 200)}\n{generate_prose(503, 40)}",
        generate_prose(99, 100),
    ]
    results = (
        evaluate_quality(documents_from_texts(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.stock_lines.to_pylist() == [BOILERPLATE_LINE]
    assert [row.boilerplate_lines for row in results] == [[0, 5], [0, 1, 2, 3, 4], []]
    assert [(row.base_failed, row.kept) for row in results] == [
        (False, True),
        (False, False),
        (False, True),
    ]
    assert (
        results[0].content_share
        == len("".join(article.split())) / results[0].word_chars
    )


@pytest.mark.parametrize("collect_values", [4_000_000, 1], ids=["in_memory", "joined"])
def test_boilerplate_lines_are_counted_outside_training_sample(
    spark, limits, collect_values
):
    limits(COLLECT_VALUES=collect_values, HOT_KEY_ROWS=4)
    # Both footers are synthetic test data.
    common_footer = "Send this story to a friend."
    rare_footer = "Show this story to a friend."
    good_texts = [
        generate_prose(seed, 90 + seed) + f"\n{BOILERPLATE_LINE}" * (seed % 2)
        for seed in range(60)
    ]
    common_texts = [
        f"{generate_prose(200 + i, num_words)}\n \n{common_footer}"
        for i, num_words in enumerate((80, 80, 80, 4000))
    ]
    rare_texts = [f"{generate_prose(300 + i, 80)}\n{rare_footer}" for i in range(3)]
    near_duplicates = [
        f"{generate_prose(400, 80)}\n{generate_prose(401 + i, 20)}" for i in range(5)
    ]
    texts = [
        *good_texts,
        *common_texts,
        common_texts[0],
        *rare_texts * 5,
        *near_duplicates,
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        documents_from_texts(spark, texts), "text_hash", "lines", "boilerplate_lines"
    )
    model = fit_line_model(
        docs_df, documents(spark, [(i, 1) for i in range(60)], schema=LABEL_SCHEMA)
    )
    expected = [
        (
            i,
            [
                n
                for n, line in enumerate((text or "").split("\n"))
                if line in (BOILERPLATE_LINE, common_footer)
            ],
        )
        for i, text in enumerate(texts)
    ]
    quality_df = evaluate_quality(docs_df, model).filter(
        "lines = 'clash' AND text_hash = 'clash'"
    )
    assert (
        sorted(quality_df.select("doc_id", "boilerplate_lines").collect()) == expected
    )
    assert isinstance(model.stock_lines, pa.Array) == (collect_values > 1)


def test_handles_edge_case_rows(spark, model):
    rows = [*edge_case_documents(), (12, "x\n" * 20_000)]
    df = with_conflicting_columns(documents(spark, rows), "kept", "n_words")
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows]
    assert_rows_equal(
        evaluate_quality(df, model).select("doc_id", *COUNT_COLUMNS), expected
    )
    passing_rows = [
        row for row, counts in zip(rows, expected, strict=True) if not counts[-1]
    ]
    untrained_model = fit_line_model(
        df.limit(0), documents(spark, [], schema=LABEL_SCHEMA)
    )
    for line_model in (model, untrained_model):
        filtered_df = drop_low_quality(df, line_model)
        assert filtered_df.columns == df.columns
        assert_rows_equal(
            filtered_df.filter("kept = 'clash'").select("doc_id", "text"), passing_rows
        )
    assert evaluate_quality(df.limit(0), model).collect() == []


def test_predictions_match_held_out_labels(spark, corpus_folder):
    docs_df, labels_df = (
        spark.read.parquet(f"{corpus_folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    quality_df = evaluate_quality(
        docs_df, fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out = (
        quality_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        is_correct = [row.kept == quality for row in held_out if row.quality == quality]
        assert is_correct and sum(is_correct) >= min_recall * len(is_correct)


def test_query_computes_counts_without_shuffle(spark, corpus_folder, texts):
    result = queries.quality_verdicts(spark, corpus_folder)
    assert (
        "Exchange" not in physical_plan(result)
        and result.filter("base_failed AND kept").isEmpty()
    )
    expected = [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(result.select("doc_id", *COUNT_COLUMNS), expected)
