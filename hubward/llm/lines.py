"""Line-level counts and features for a chunk of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hubward.llm.batches import Words, sizes_to_offsets, segment_sums, to_bytes
from hubward.llm.crf import FeatureSequences

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

_RATIO_THRESHOLDS = (0.02, 0.1, 0.25, 0.4, 0.6, 0.9)
# Each threshold defines one binary feature per line: metric >= threshold.
_THRESHOLDS = {
    "words": (2, 4, 8, 16, 32, 64),
    "word_length": (3, 4, 5, 7, 9, 12, 20),
    "symbols": _RATIO_THRESHOLDS,
    "punctuation": _RATIO_THRESHOLDS,
    "digits": _RATIO_THRESHOLDS,
    "capital_words": _RATIO_THRESHOLDS,
    "stuttered_words": _RATIO_THRESHOLDS,
    "ends_sentence": (1,),
    "is_duplicate": (1,),
    "is_stock": (1,),
    "is_first": (1,),
    "is_last": (1,),
}
N_FEATURES = 2 * sum(map(len, _THRESHOLDS.values()))


class Lines:
    """The non-blank lines of a chunk of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(texts, "\n")
        all_offsets = lines_by_text.offsets.to_numpy()
        self._words = Words.of(lines_by_text.flatten())
        nonblank_indices = np.flatnonzero(self._words.counts)
        self._line_words = sizes_to_offsets(self._words.counts[nonblank_indices])
        self._text_words = self._words.offsets[all_offsets]

        self.texts = lines_by_text.flatten().take(nonblank_indices)
        self.offsets = np.searchsorted(nonblank_indices, all_offsets)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.numbers = nonblank_indices - all_offsets[self.owners]
        self.codes = self.texts.dictionary_encode().indices.to_numpy()
        _, first_occurrences = np.unique(
            self.owners * len(nonblank_indices) + self.codes, return_index=True
        )
        self.is_duplicate = (
            np.bincount(first_occurrences, minlength=len(nonblank_indices)) == 0
        )
        self.chars = self._per_line(pc.utf8_length(self._words.distinct))
        self._symbols = self._count_characters(SYMBOLS)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return segment_sums(values, self.offsets)

    def text_counts(self) -> dict[str, np.ndarray]:
        return {
            "n_words": np.diff(self._text_words),
            "word_chars": self.per_text(self.chars),
            "n_symbols": self.per_text(self._symbols),
            "n_dup_lines": self.per_text(self.is_duplicate),
            "n_repeat_words": segment_sums(
                self._in_repeated_window(), self._text_words
            ),
        }

    def are_among(self, lines: pa.Array) -> np.ndarray:
        return np.asarray(pc.is_in(self.texts, lines))

    def chains(self, boilerplate_lines: pa.Array) -> FeatureSequences:
        """Encode each text as a sequence of language-independent line features."""
        distinct_words = self._words.distinct
        codes = self._words.codes
        word_counts = np.diff(self._line_words)
        line_indices = np.arange(len(self.chars))
        is_consecutive_repeat = np.diff(codes, prepend=-1) == 0
        is_consecutive_repeat[self._line_words[:-1]] = False
        last_words = distinct_words.take(codes[self._line_words[1:] - 1])
        metrics = {
            "words": word_counts,
            "word_length": self.chars / word_counts,
            "symbols": self._symbols / self.chars,
            "punctuation": self._count_characters(string.punctuation) / self.chars,
            "digits": self._count_characters(string.digits) / self.chars,
            "capital_words": self._per_line(pc.utf8_is_upper(distinct_words))
            / word_counts,
            "stuttered_words": segment_sums(is_consecutive_repeat, self._line_words)
            / word_counts,
            "ends_sentence": pc.match_substring_regex(last_words, "[.!?。]$"),
            "is_duplicate": self.is_duplicate,
            "is_stock": self.are_among(boilerplate_lines),
            "is_first": line_indices == self.offsets[self.owners],
            "is_last": line_indices == self.offsets[self.owners + 1] - 1,
        }
        indicators = [
            np.less_equal.outer(thresholds, metrics[name])
            for name, thresholds in _THRESHOLDS.items()
        ]
        return FeatureSequences(
            np.vstack(indicators).T + np.arange(0, N_FEATURES, 2, np.int16),
            self.offsets,
        )

    def _per_line(self, per_distinct_word: pa.Array | np.ndarray) -> np.ndarray:
        return segment_sums(
            np.asarray(per_distinct_word).take(self._words.codes), self._line_words
        )

    def _count_characters(self, characters: str) -> np.ndarray:
        data, offsets = to_bytes(self._words.distinct)
        byte_mask = np.isin(np.arange(256), list(characters.encode()))
        return self._per_line(segment_sums(byte_mask.take(data), offsets))

    def _in_repeated_window(self) -> np.ndarray:
        """Return a mask of the words in any n-gram that occurs more than once in the same text."""
        n_words = len(self._words.codes)
        window_size = REPEAT_WINDOW_WORDS
        # Prefix doubling: derive each n-gram's ID from the two shorter n-grams that cover it.
        ngram_ids, ngram_size = self._words.codes, 1
        while ngram_size < window_size:
            shift = min(ngram_size, window_size - ngram_size)
            pair_keys = (
                ngram_ids[:-shift].astype(np.int64) * n_words + ngram_ids[shift:]
            )
            ngram_ids = pa.array(pair_keys).dictionary_encode().indices.to_numpy()
            ngram_size = ngram_size + shift

        starts = np.flatnonzero(np.bincount(ngram_ids).take(ngram_ids) > 1)
        text_indices = np.searchsorted(self._text_words, starts, side="right") - 1
        is_within_text = starts + window_size <= self._text_words[text_indices + 1]
        starts, keys = (
            starts[is_within_text],
            (text_indices * n_words + ngram_ids[starts])[is_within_text],
        )
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        starts = starts[counts[inverse] > 1]
        is_covered = np.zeros(n_words, bool)
        for shift in range(window_size):
            is_covered[starts + shift] = True
        return is_covered
