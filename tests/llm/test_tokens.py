import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubward.llm import queries, tokens
from hubward.llm.tokens import Encoder, Vocabulary, count_tokens, tokenizer_path
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, physical_plan

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'stmdSa1٣½!é漢🙂́\0",
    *("  ", "re", "ve", "ll", "'s", "'ll", "the", "<|endoftext|>", "<|endof", "text|>"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(
    max_size=30
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@settings(max_examples=600, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_ids_and_counts_match_reference_tokenizer(encoder, library_ids, texts):
    expected = list(map(library_ids, texts))
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
    assert encoder.count(pa.array(texts))["n_tokens"].tolist() == list(
        map(len, expected)
    )


def test_bpe_merge_skips_whole_tokens_and_caches_results(vocabulary, monkeypatch):
    encoder, merged_pieces = Encoder(vocabulary), []
    original_merge = encoder._merge
    monkeypatch.setattr(
        encoder,
        "_merge",
        lambda piece: merged_pieces.append(piece) or original_merge(piece),
    )
    for _ in range(2):
        counts = encoder.count(pa.array(["the cat and the zqxjv and zqxjv"]))
    assert merged_pieces == ["Ġzqxjv"] and counts["n_whole_tokens"].tolist() == [5]


def test_merge_cache_eviction_does_not_change_ids(vocabulary, library_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_PIECES", 0)
    encoder = Encoder(vocabulary)
    for text in (generate_prose(1, 200), generate_prose(2, 200)):
        assert encoder.encode(pa.array([text]))[0].tolist() == library_ids(text)


def test_whole_tokens_exclude_entries_unreachable_by_merges(vocabulary, tmp_path):
    definition = json.loads(vocabulary.definition)
    definition["model"]["merges"].remove(["Ġt", "he"])
    (tmp_path / "altered.json").write_text(json.dumps(definition))
    altered_vocabulary = Vocabulary.load(str(tmp_path / "altered.json"))
    assert (
        b" the" in vocabulary.whole_tokens
        and b" the" not in altered_vocabulary.whole_tokens
    )
    assert Encoder(altered_vocabulary).count(pa.array([" the"]))[
        "n_tokens"
    ].tolist() == [2]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(tokenizer_path("word_bpe_49k.json"))


def test_handles_edge_case_rows(spark, vocabulary, library_ids):
    df = with_conflicting_columns(documents(spark, edge_case_documents()), "N_TOKENS")
    counts_df = count_tokens(df, vocabulary).select(
        "doc_id", "n_bytes", "n_tokens", "`a.b`"
    )
    expected = [
        (i, len((t or "").encode()), len(library_ids(t)), "clash")
        for i, t in edge_case_documents()
    ]
    assert_rows_equal(counts_df, expected)
    assert count_tokens(df.limit(0), vocabulary).collect() == []
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert count_tokens(invalid_utf8_df, vocabulary).first().n_tokens == len(
        library_ids("a�b")
    )


def test_query_matches_reference_tokenizer_without_shuffle(
    spark, corpus_folder, texts, library_ids
):
    result = queries.token_counts(spark, corpus_folder)
    plan = physical_plan(result.filter("over_limit"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    counts = {doc_id: len(library_ids(text)) for doc_id, text in texts.items()}
    expected = [
        (i, len(texts[i].encode()), count, count > 512) for i, count in counts.items()
    ]
    assert_rows_equal(result.drop("n_whole_tokens"), expected)
