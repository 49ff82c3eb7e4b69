"""Exact byte-level BPE token counts and ids, skipping merges for pre-tokens that are one token."""

import codecs
import itertools
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hubward.llm.batches import (
    from_bytes,
    sizes_to_offsets,
    spread,
    segment_sums,
    to_bytes,
    with_text_metrics,
)
from hubward.llm.pretokens import PreTokenizer

# Entry and byte limits of each task's pre-token cache. Exceeding either one resets the cache.
_REMEMBERED_PIECES = 500_000
_REMEMBERED_BYTES = 16 << 20


def _byte_symbols() -> str:
    """Return the vocabulary character for each byte: itself if visible, otherwise a substitute."""
    substitutes = map(chr, itertools.count(256))
    byte_chars = (chr(byte) for byte in range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in byte_chars
    )


_SYMBOLS = _byte_symbols()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the strings verified to encode as a single token."""

    definition: str
    whole_tokens: dict[bytes, int]
    special_tokens: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE file in the ``tokenizers`` format and find its whole tokens.

        Vocabulary membership is not enough, since the merge rules may split a string differently.
        Each entry is tokenized once here and counts as a whole token only if it encodes to itself.
        """
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        _require_plain_byte_bpe(config)
        tokenize = Tokenizer.from_str(definition).model.tokenize
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_SYMBOLS)}
        whole_tokens = {
            bytes(map(symbol_to_byte.get, string)): token_id
            for string, token_id in config["model"]["vocab"].items()
            if symbol_to_byte.keys() >= set(string)
            and [token.id for token in tokenize(string)] == [token_id]
        }
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        return cls(definition, whole_tokens, special_tokens)


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not model.get("dropout")
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("only byte-level BPE that reads texts unchanged is supported")


class Encoder:
    """Per-task tokenizer that caches pre-tokens and runs BPE merges only on a cache miss."""

    def __init__(self, vocabulary: Vocabulary):
        self._merge = Tokenizer.from_str(vocabulary.definition).model.tokenize
        self._splitter = PreTokenizer(list(vocabulary.special_tokens))
        self._whole = vocabulary.whole_tokens | vocabulary.special_tokens
        self._forget_merged()

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Count each text's bytes, tokens, and whole tokens (those that needed no merging)."""
        cache_indices, offsets = self._look_up(texts)
        token_counts = self._sizes[cache_indices]
        return {
            "n_bytes": pc.binary_length(texts).to_numpy(),
            "n_tokens": segment_sums(token_counts, offsets),
            "n_whole_tokens": segment_sums(cache_indices < len(self._whole), offsets),
        }

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids as little-endian unsigned 32-bit integers."""
        cache_indices, offsets = self._look_up(texts)
        token_counts = self._sizes[cache_indices]
        ids = self._ids[
            spread(sizes_to_offsets(self._sizes)[cache_indices], token_counts)
        ]
        return np.split(ids, sizes_to_offsets(token_counts)[offsets[1:-1]])

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's cache index and the per-text offsets, caching any misses."""
        if (
            len(self._pieces) > _REMEMBERED_PIECES
            or self._pieces.nbytes > _REMEMBERED_BYTES
        ):
            self._forget_merged()
        data, text_offsets = to_bytes(texts)
        offsets = self._splitter.offsets(data, text_offsets)
        pieces = from_bytes(data, offsets).dictionary_encode()

        matches = pc.index_in(self._pieces, pieces.dictionary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(pieces.dictionary), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._add_merged(pieces.dictionary.take(misses))
        return cache_indices[pieces.indices.to_numpy()], np.searchsorted(
            offsets, text_offsets
        )

    def _add_merged(self, pieces: pa.Array) -> None:
        data, offsets = to_bytes(pieces)
        symbols, _ = codecs.charmap_decode(data.tobytes(), "strict", _SYMBOLS)
        ids, token_counts = [], []
        for start, end in itertools.pairwise(offsets.tolist()):
            tokens = self._merge(symbols[start:end])
            ids += [token.id for token in tokens]
            token_counts.append(len(tokens))
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._sizes = np.concatenate([self._sizes, np.array(token_counts, np.int32)])
        self._ids = np.concatenate([self._ids, np.array(ids, "<u4")])

    def _forget_merged(self) -> None:
        self._pieces = pa.array(list(self._whole), pa.large_binary())
        self._sizes = np.ones(len(self._whole), np.int32)
        self._ids = np.array(list(self._whole.values()), "<u4")


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` (tokens resolved without merging).

    Counts match the ``tokenizers`` library with no tokens added, truncation or padding. As in that
    library, a special token's string inside a text counts as one token. No shuffle is required.

    Null and empty texts count as 0, and long texts are counted in full. Rows are counted
    independently, including duplicates. Existing columns with these names are replaced and all
    others are preserved. Empty input produces empty output.
    """
    metrics_schema = "n_bytes BIGINT, n_tokens BIGINT, n_whole_tokens BIGINT"
    return with_text_metrics(
        docs, text_column, metrics_schema, lambda: Encoder(vocabulary).count
    )
