import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hubward.llm import queries
from hubward.llm.packing import explode_pieces, pack_documents
from hubward.llm.windows import Packer, Piece
from tests.llm.support import (
    documents,
    documents_from_texts,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def encode_token_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def make_unsplit_pieces(sizes):
    return [
        Piece(doc_id, size, 0, encode_token_ids(range(size)))
        for doc_id, size in enumerate(sizes)
    ]


def sequence_sizes(pieces):
    """Return the size of each sequence, asserting that its pieces are contiguous and non-empty."""
    sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id] and piece.length > 0
        sizes[piece.sequence_id] += piece.length
    return list(sizes.values())


def test_packer_uses_best_fit_and_evicts_fullest_window():
    windows = Packer(10, open_windows=2, max_padding=1).pack(
        make_unsplit_pieces([6, 7, 2, 5, 3]), itertools.count()
    )
    actual = [
        ([piece.doc_id for piece in window.pieces], window.is_leftover)
        for window in windows
    ]
    assert actual == [([1, 2], False), ([3], True), ([0, 4], False)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=40), st.integers(1, 5), st.integers(0, 4))
def test_packing_is_lossless_with_bounded_padding_and_memory(
    sizes, open_windows, max_padding
):
    packer = Packer(16, open_windows, max_padding)
    window_ids = iter(range(1000))
    windows = []
    for window in packer.pack(make_unsplit_pieces(sizes), window_ids):
        windows.append(window)
        assert 1000 - window_ids.__length_hint__() - len(windows) <= open_windows
    final_windows = [window for window in windows if not window.is_leftover]
    final_windows += packer.merge(window for window in windows if window.is_leftover)
    assert all(
        0 < window.size == sum(p.size for p in window.pieces) <= 16
        for window in final_windows
    )
    assert sum(window.size < 16 - max_padding for window in final_windows) <= 1
    reassembled = [b""] * len(sizes)
    for piece in sorted(
        (p for window in final_windows for p in window.pieces), key=lambda p: p.start
    ):
        assert 4 * piece.start == len(reassembled[piece.doc_id]) and piece.size
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == [piece.ids for piece in make_unsplit_pieces(sizes)]


def test_merges_partial_windows_across_partitions(spark, vocabulary, library_ids):
    texts = [generate_prose(seed, 3 + seed % 60) for seed in range(200)]
    pack_options = {
        "length": 128,
        "open_windows": 4,
        "max_padding": 2,
        "partitions_per_merge": 3,
    }
    pieces = explode_pieces(
        pack_documents(
            documents_from_texts(spark, texts, 6), vocabulary, 1, **pack_options
        )
    ).collect()
    sizes = sequence_sizes(pieces)
    assert max(sizes) == 128 and sum(size < 126 for size in sizes) <= 2
    reassembled = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reassembled[piece.doc_id] += piece.token_ids
    assert reassembled == {
        i: encode_token_ids([*library_ids(text), 1]) for i, text in enumerate(texts)
    }


def test_edge_case_rows(spark, vocabulary, library_ids):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents()), "pieces", "sequence_id"
    )
    pieces = explode_pieces(pack_documents(docs_df, vocabulary, 1)).collect()
    assert max(sequence_sizes(pieces)) == 2048
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    )
    tokenized_docs = [
        (doc_id, [*library_ids(text), 1]) for doc_id, text in edge_case_documents()
    ]
    assert actual == Counter(
        (i, len(ids), *indexed_token)
        for i, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    assert pack_documents(docs_df.limit(0), vocabulary, 1).collect() == []


def test_query_packs_every_token_once_with_low_padding(
    spark, corpus_folder, texts, library_ids
):
    pieces = queries.packed_pieces(spark, corpus_folder).orderBy("start").collect()
    sizes = sequence_sizes(pieces)
    packed_counts = Counter()
    assert max(sizes) <= 2048 and sum(sizes) >= 0.99 * 2048 * len(sizes)
    token_ids_by_doc = {
        doc_id: [*library_ids(text), 1] for doc_id, text in texts.items()
    }
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            encode_token_ids(token_ids[piece.start :][: piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert_rows_equal(
        packed_counts.items(),
        [(doc_id, len(token_ids)) for doc_id, token_ids in token_ids_by_doc.items()],
    )
