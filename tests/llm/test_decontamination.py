"""Tests for benchmark decontamination. All inline questions are synthetic test data."""

import re

import pyarrow.parquet as pq
import pytest

from hubward.llm import decontamination, queries
from hubward.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    assert_no_python_udfs,
    collect_column_by_id,
    documents,
    documents_from_texts,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, physical_plan, record_calls

ITEM_SCHEMA = "item_id BIGINT, text STRING"
WALK_TEMPLATE = (
    "{0} walks {2} {4} to the market and meets {1}, who has walked {3} {4}. "
    "So how much further did {5} walk than {1}?"
)
QUESTION = WALK_TEMPLATE.format("Tom", "Mary", 12, 7, "miles", "Tom")
RACE_TEMPLATE = "{} drives {} {} in {} {}. {} drives {} {} in {} {}. Who is faster?"
SHORT_QUESTION = "Which of these rivers flows into the northern sea?"
NUMERIC_TEXT = " ".join(map(str, range(100, 130)))

# Maps each passage to (ID of the benchmark item it leaks, whether it is reparameterised).
CASES = {
    QUESTION: (1, False),
    QUESTION.upper(): (1, False),
    QUESTION.lower().replace(" ", " \n ").replace(",", " -"): (1, False),
    QUESTION.replace("who has", "who really has"): (1, False),
    WALK_TEMPLATE.format("Amélie", "McCoy", "3.5", "two", "km", "Amélie"): (1, True),
    WALK_TEMPLATE.format("Mary", "Tom", "1,200", 12, "feet", "Mary"): (1, True),
    WALK_TEMPLATE.format("Ann", "Bob", 5, 4, "km", "Carl"): (None, False),
    WALK_TEMPLATE.format("Ann", "Ann", 5, 4, "km", "Ann"): (None, False),
    WALK_TEMPLATE.format(3, 4, "Rome", "Oslo", "km", 3): (None, False),
    " ".join(QUESTION.split()[:12]): (None, False),
    " ".join(QUESTION.split()[:13]): (1, False),
    RACE_TEMPLATE.format("Ann", 5, "miles", 5, "days", "Bob", 7, "miles", 2, "days"): (
        8,
        True,
    ),
    RACE_TEMPLATE.format("Ann", 5, "miles", 5, "days", "Bob", 7, "feet", 2, "days"): (
        None,
        False,
    ),
    WALK_TEMPLATE.format("Ann", "Bob", 5, "two hundred", "km", "Ann"): (1, True),
    SHORT_QUESTION: (3, False),
    NUMERIC_TEXT: (4, False),
    " ".join(map(str, range(200, 230))): (None, False),
    "too short": (None, False),
}


@pytest.fixture
def benchmark(spark):
    rows = [
        (1, QUESTION),
        (2, QUESTION),
        (3, SHORT_QUESTION),
        (4, NUMERIC_TEXT),
        (5, "too short"),
        (6, None),
        (7, ""),
        (
            8,
            RACE_TEMPLATE.format(
                "Tom", 60, "km", 1, "hour", "Mary", 40, "km", 3, "hours"
            ),
        ),
    ]
    return with_conflicting_columns(
        documents(spark, rows, schema=ITEM_SCHEMA), "doc_id"
    )


@pytest.mark.parametrize(
    "collect_values", [4_000_000, 5], ids=["broadcast", "shuffled"]
)
def test_detects_verbatim_and_reparameterised_questions(
    spark, benchmark, limits, collect_values
):
    limits(COLLECT_VALUES=collect_values, HOT_KEY_ROWS=2)
    texts = [
        f"{generate_prose(i, 50)} then {passage} then {generate_prose(-i, 50)}"
        for i, passage in enumerate(CASES, 1)
    ]
    result_df = find_contamination(documents_from_texts(spark, texts), benchmark)
    expected = [
        (i, bool(item_id), int(bool(item_id)), item_id, reparameterised)
        for i, (item_id, reparameterised) in enumerate(CASES.values())
    ]
    assert_rows_equal(result_df.drop("matched_tokens"), expected)


@pytest.mark.parametrize(
    "collect_values", [4_000_000, 5], ids=["broadcast", "shuffled"]
)
def test_items_shorter_than_window_require_verbatim_match(
    spark, limits, collect_values
):
    limits(COLLECT_VALUES=collect_values)
    items = [
        (1, "What is 12 times 7?"),
        (2, "Who first sailed around the northern cape?"),
    ]
    cases = {
        "what is 12 times 7": 1,
        f"{generate_prose(1, 40)} WHO FIRST SAILED AROUND THE NORTHERN CAPE {generate_prose(2, 40)}": 2,
        f"{generate_prose(3, 40)} {QUESTION}": 3,
        "Area is 3 times 4.": None,
        "Who first sailed around the northern isles?": None,
    }
    benchmark_df = documents(spark, [*items, (3, QUESTION)], schema=ITEM_SCHEMA)
    result_df = find_contamination(documents_from_texts(spark, cases), benchmark_df)
    assert collect_column_by_id(result_df, "item_id") == dict(enumerate(cases.values()))


@pytest.mark.parametrize(
    "collect_values", [4_000_000, 5], ids=["broadcast", "shuffled"]
)
def test_matches_names_and_numbers_with_different_word_counts(
    spark, limits, collect_values
):
    limits(COLLECT_VALUES=collect_values)
    leaked_texts = [
        WALK_TEMPLATE.format("Ann Lee", "Bob Ray", 12, 7, "miles", "Ann Lee"),
        WALK_TEMPLATE.format(
            "Tom", "Mary", "twenty-five", "two hundred", "miles", "Tom"
        ),
        WALK_TEMPLATE.format(
            "Zoé-Ann", "Bob", "one hundred and five", "2 million", "km", "Zoé\nAnn"
        ),
        "Exercise\n"
        + WALK_TEMPLATE.format("Ann Lee", "Bob Lee", 5, 4, "km", "Ann Lee"),
    ]
    inconsistent_texts = [
        WALK_TEMPLATE.format("Ann Lee", "Bob Ray", 5, 4, "km", "Ann Fox"),
        WALK_TEMPLATE.format("Ann Lee", "Ann Lee", 5, 4, "km", "Ann Lee"),
    ]
    benchmark_df = documents(spark, [(1, QUESTION)], schema=ITEM_SCHEMA)
    result_df = find_contamination(
        documents_from_texts(spark, leaked_texts + inconsistent_texts), benchmark_df
    )
    expected = [(i, 24, True) for i in range(4)] + [(4, 0, False), (5, 0, False)]
    assert_rows_equal(
        result_df.select("doc_id", "matched_tokens", "reparameterised"), expected
    )

    multiword_question = WALK_TEMPLATE.format(
        "Tom Van", "Mary Jo Fox", "forty-two", "one thousand", "km", "Tom Van"
    )
    benchmark_df = documents(spark, [(1, multiword_question)], schema=ITEM_SCHEMA)
    result_df = find_contamination(
        documents_from_texts(spark, [QUESTION]), benchmark_df
    )
    assert collect_column_by_id(result_df, "matched_tokens") == {0: 24}


def test_edge_case_rows(spark, benchmark):
    leaked_rows = [
        (1, QUESTION),
        (None, SHORT_QUESTION),
        (None, SHORT_QUESTION),
        (12, f"{generate_prose(9, 50_000)} {QUESTION}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents() + leaked_rows), "item_id", "n_items"
    )
    expected = [(i, False) for i, _ in edge_case_documents()] + [
        (i, True) for i, _ in leaked_rows
    ]
    assert_rows_equal(
        find_contamination(docs_df, benchmark).select("doc_id", "contaminated"),
        expected,
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), edge_case_documents())
    assert find_contamination(docs_df.limit(0), benchmark).collect() == []
    assert (
        find_contamination(docs_df, benchmark.limit(0)).filter("contaminated").isEmpty()
    )
    null_id_benchmark_df = documents(
        spark, [(None, SHORT_QUESTION)], schema=ITEM_SCHEMA
    )
    assert (
        find_contamination(docs_df, null_id_benchmark_df).filter("contaminated").count()
        == 2
    )


def test_query_flags_documents_with_ngram_overlap(spark, corpus_folder, texts):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    items = pq.read_table(f"{corpus_folder}/benchmark.parquet")["text"].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    result_df = queries.benchmark_contamination(spark, corpus_folder)
    assert collect_column_by_id(result_df, "contaminated") == expected
    assert_no_python_udfs(result_df)


def test_corpus_windows_are_not_shuffled(spark, corpus_folder, benchmark):
    texts_df = spark.read.parquet(f"{corpus_folder}/documents.parquet").selectExpr(
        "doc_id AS key", "text"
    )
    matches_df = decontamination._join_matching_windows(texts_df, benchmark, 8)
    assert "hashpartitioning" not in physical_plan(matches_df)
    assert_no_python_udfs(matches_df)


def test_large_benchmark_shuffles_few_windows(spark, benchmark, limits, monkeypatch):
    limits(COLLECT_VALUES=40)
    materialize_calls = record_calls(monkeypatch, decontamination, "materialize")
    result_df = find_contamination(
        documents_from_texts(spark, [generate_prose(1, 20_000), QUESTION]), benchmark
    )
    assert collect_column_by_id(result_df, "contaminated") == {0: False, 1: True}
    assert materialize_calls[0][0].count() < 400
