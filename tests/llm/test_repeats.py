import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubward.llm import queries, repeat_tasks, repeats
from hubward.llm.anchors import find_anchor_runs
from hubward.llm.batches import sizes_to_offsets, spread
from hubward.llm.repeats import deduplicate_substrings, remove_duplicate_substrings
from hubward.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    documents_from_texts,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, physical_plan

SMALL_ALPHABET_BYTES = st.text("ab\0", max_size=60).map(str.encode)


def assert_suffix_and_lcp_arrays(data):
    text = np.frombuffer(data, np.uint8)
    suffix_starts = suffix_array(text)
    assert suffix_starts.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [b"", *(data[start:] for start in suffix_starts)]
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip(suffixes, suffixes[1:], strict=False)
    ]
    assert permuted_lcp(text, suffix_starts)[suffix_starts].tolist() == expected_lcp


def assert_removals(df, texts, width):
    actual = df.orderBy("doc_id").select("removed", "kept_bytes").collect()
    actual = [
        ([tuple(span) for span in spans], bytes(kept_bytes))
        for spans, kept_bytes in actual
    ]
    assert actual == list(brute_force.find_repeat_removals(texts, width))


@settings(max_examples=300, deadline=None)
@given(SMALL_ALPHABET_BYTES | st.binary(max_size=60), st.integers(1, 4))
def test_short_suffix_arrays(data, num_copies):
    assert_suffix_and_lcp_arrays(data * num_copies)


@pytest.mark.parametrize(
    "text",
    [generate_prose(1, 500) + generate_prose(1, 100), "a" * 900 + "b", "abaab" * 200],
)
def test_long_suffix_arrays(text):
    assert_suffix_and_lcp_arrays(text.encode())


@settings(max_examples=200, deadline=None)
@given(st.lists(SMALL_ALPHABET_BYTES, max_size=6), st.integers(2, 24))
def test_duplicate_windows_share_anchor_but_not_run(texts, width):
    data = b"".join([*texts, b"x" * width])
    offsets = sizes_to_offsets([*map(len, texts), width])
    runs = find_anchor_runs(
        np.frombuffer(data, np.uint8), offsets, range(len(data) - width + 1), width
    )
    expected_starts = [
        pos
        for a, b in zip(offsets, offsets[1:], strict=False)
        for pos in range(a, b - width + 1)
    ]
    assert spread(runs.starts, runs.sizes).tolist() == expected_starts
    anchor_by_window = {}
    for start, size, anchor in zip(runs.starts, runs.sizes, runs.keys, strict=True):
        windows = {data[pos : pos + width] for pos in range(start, start + size)}
        assert len(windows) == size
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )


@pytest.mark.parametrize(
    ("width", "index_bytes", "hot_key_rows"),
    [
        (100, 1 << 20, 999),
        (100, 2000, 999),
        (20, 600, 999),
        (3, 900, 999),
        (20, 200, 70),
    ],
)
def test_removals_are_exact_for_any_index_size(
    spark, limits, width, index_bytes, hot_key_rows
):
    limits(HOT_KEY_ROWS=hot_key_rows)
    rng = random.Random(width)
    passage = generate_prose(0, 60)
    line = generate_prose(1, 9)
    texts = [
        generate_prose(10 + i, 30) + line + generate_prose(200 + i, 20)
        for i in range(60)
    ]
    texts += [
        passage[:pos] + "é" + passage[pos:]
        for pos in rng.sample(range(len(passage)), 20)
    ]
    texts += [
        generate_prose(300 + i, 12) + passage + generate_prose(400 + i, 12)
        for i in range(20)
    ]
    texts += [passage] * 50 + [
        "a" * 101,
        "ab" * 52,
        "b" * 9000,
        generate_prose(2, 700) * 3,
        "",
        None,
    ]
    texts += [generate_prose(3, 40)[:size] for size in (99, 99, 100, 100, 101)]
    rng.shuffle(texts)
    assert_removals(
        remove_duplicate_substrings(
            documents_from_texts(spark, texts), width, index_bytes
        ),
        texts,
        width,
    )


def test_matches_do_not_cross_documents(spark):
    full_text = generate_prose(1, 40)[:160]
    result = remove_duplicate_substrings(
        documents_from_texts(spark, [full_text[:80], full_text[80:], full_text])
    )
    assert result.filter("size(removed) > 0").isEmpty()


def test_shard_index_size_stays_bounded_with_many_duplicates(monkeypatch):
    index_sizes = []
    original_search = repeat_tasks.repeated_windows
    monkeypatch.setattr(
        repeat_tasks,
        "repeated_windows",
        lambda *args: index_sizes.append(len(args[0])) or original_search(*args),
    )
    text = generate_prose(1, 40).encode()[:200]
    row = {"position": 0, "windows": 101, "shard": 7, "text_hash": 0, "text": text}
    rows = [row | {"block": i, "id": i} for i in range(500)]
    batch = pa.RecordBatch.from_pylist(rows, repeat_tasks.PASSAGES)
    spans = pa.Table.from_batches(repeat_tasks.search_shards([batch], 100, 4000))
    assert sorted(spans["block"].to_pylist()) == list(range(1, 500))
    assert max(index_sizes) <= 5000


def test_skewed_anchor_is_salted_without_changing_shard_assignment(spark, limits):
    anchor_blocks = [(1, block, 1) for block in [*range(900), 950]]
    anchor_blocks += [(2, block, 1) for block in range(0, 1000, 20)]
    anchor_blocks += [
        (3, 5, 1),
        (3, 700, 1),
        (4, 5, 90),
        (4, 700, 1),
        (5, 8, 90),
        (6, 1, 90),
        (6, 2, 1),
    ]
    rows = [
        (anchor, block << repeat_tasks.REGION_BITS, runs)
        for anchor, block, runs in anchor_blocks
    ]
    anchors_df = documents(
        spark, rows, schema="anchor BIGINT, region BIGINT, runs BIGINT"
    )
    unsalted_rows = repeats._assign_anchor_shards(
        anchors_df, 1000, max_runs=32
    ).collect()
    limits(HOT_KEY_ROWS=100)
    assert_rows_equal(
        repeats._assign_anchor_shards(anchors_df, 1000, max_runs=32), unsalted_rows
    )
    group_sizes_df = (
        repeats._salt_skewed_anchors(anchors_df, 100, max_runs=32)
        .groupBy("anchor", "salt")
        .count()
    )
    assert group_sizes_df.filter("count > 100").isEmpty()


def test_handles_edge_case_rows(spark):
    rows = edge_case_documents()
    df = with_conflicting_columns(
        documents(spark, rows), "removed", "N_BYTES", "text_hash"
    )
    result = remove_duplicate_substrings(df, index_bytes=50_000)
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            kept_bytes,
            text and kept_bytes.decode(),
            "clash",
        )
        for (doc_id, text), (_, kept_bytes) in zip(
            rows,
            brute_force.find_repeat_removals([text for _, text in rows], 100),
            strict=True,
        )
    ]
    assert_rows_equal(
        result.select("doc_id", "n_bytes", "kept_bytes", "text", "row"), expected
    )
    assert remove_duplicate_substrings(df.limit(0)).collect() == []


def test_deduplication_preserves_columns_and_character_boundaries(spark):
    passage = generate_prose(1, 40)
    df = documents_from_texts(
        spark, [f"é{passage}é", f"one ©{passage}è two", passage, "", None]
    )
    df = with_conflicting_columns(df, "removed", "others")
    result = deduplicate_substrings(df)
    assert result.columns == df.columns
    expected = [(0, f"é{passage}é"), (1, "one  two"), (3, ""), (4, None)]
    assert_rows_equal(
        result.filter("removed = 'clash'").select("doc_id", "text"), expected
    )


def test_query_matches_brute_force_with_single_file_scan(spark, corpus_folder, texts):
    expected = []
    for (doc_id, text), (spans, kept_bytes) in zip(
        texts.items(),
        brute_force.find_repeat_removals(texts.values(), 100),
        strict=True,
    ):
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    result = queries.repeat_removals(spark, corpus_folder)
    assert_rows_equal(result, expected)
    assert physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1
