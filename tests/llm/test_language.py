import zlib

import pytest
from pyspark.sql import functions as F

from hubward.llm import queries
from hubward.llm.language import fit_languages, identify_languages
from tests.llm.support import (
    SYLLABLES,
    documents,
    documents_from_texts,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

# Syllables used to generate the words of each synthetic language.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "zhe wy pff oi ght é cz ny".split(),
    "cc": list("空海山川の水火木"),
}
LABELLED_TEXT_SCHEMA = "lang STRING, text STRING"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_prose(seed, 80, syllables))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(150)
    ]
    rows += [rows[0]] * 500 + [
        (None, generate_prose(0, 80)),
        ("dd", None),
        ("ee", "12 34"),
    ]
    return with_conflicting_columns(
        documents(spark, rows, schema=LABELLED_TEXT_SCHEMA), "language", "excerpt"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_languages(labelled, excerpts_per_language=40)


def test_sample_is_bounded_and_independent_of_partitioning(labelled, model):
    assert set(model.dictionaries) == set(SYLLABLES_BY_LANGUAGE)
    assert all(
        4000 < len(dictionary.decode()) <= 40 * 403
        for dictionary in model.dictionaries.values()
    )
    assert (
        fit_languages(labelled.distinct().repartition(5), excerpts_per_language=40)
        == model
    )
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(labelled, max_languages=2)


def test_classifies_full_text_and_rejects_low_margin_predictions(spark, model):
    texts = [
        generate_prose(999, 30, syllables).upper()
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    ]
    texts.append(
        generate_prose(999, 60)
        + generate_prose(998, 30_000, SYLLABLES_BY_LANGUAGE["bb"])
    )
    texts.append(generate_prose(999, 200, "ба ву го ды же зи".split()))
    predictions = (
        identify_languages(documents_from_texts(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.language for row in predictions] == ["aa", "bb", "cc", "bb", "und"]
    assert predictions[-1].best_language in SYLLABLES_BY_LANGUAGE


def test_edge_case_rows(spark, labelled, model):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents()), "language", "margin"
    )
    predictions = identify_languages(docs_df, model).collect()
    assert_rows_equal([row[:2] for row in predictions], edge_case_documents())
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.best_language in SYLLABLES_BY_LANGUAGE
        ) == has_letter and 0 <= row.margin <= has_letter
    assert identify_languages(docs_df.limit(0), model).collect() == []
    for training_filter, expected_languages in (
        ("lang = 'aa'", {"aa", "und"}),
        ("false", {"und"}),
    ):
        predictions = identify_languages(
            docs_df, fit_languages(labelled.filter(training_filter))
        ).collect()
        assert {row.best_language for row in predictions} == expected_languages


def test_query_is_accurate_without_label_leakage(
    spark, corpus_folder, corpus, tmp_path
):
    predictions = queries.predicted_languages(spark, corpus_folder).collect()
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in corpus
    ]
    assert_rows_equal([row[:2] for row in predictions], expected_split)
    is_correct = [
        row.lang_pred == corpus[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)

    corrupted_label = F.expr("if(crc32(binary(string(doc_id))) % 3 = 1, 'xx', lang)")
    docs_df = spark.read.parquet(f"{corpus_folder}/documents.parquet").withColumn(
        "lang", corrupted_label
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(queries.predicted_languages(spark, str(tmp_path)), predictions)
