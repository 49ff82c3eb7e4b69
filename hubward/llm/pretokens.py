"""Vectorized pre-tokenization for byte-level BPE, applied to a whole chunk of text at once.

The split pattern matches English contractions, then runs of letters, digits or other symbols
(each with an optional leading space), then whitespace.
"""

import re
from collections.abc import Sequence

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

LETTER, NUMBER, SPACE, OTHER = range(4)
# Suffixes that the split pattern keeps attached to a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    def __init__(self, special_tokens: Sequence[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._library = ByteLevel(add_prefix_space=False)
        self._kind_of_point = np.full(0x110000, -1, np.int8)
        self._kind_of_ascii = bytes(map(self._ask_kind, range(128))).ljust(256)

    def offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the pre-token byte offsets for a buffer of concatenated UTF-8 texts."""
        special_spans = self._special_spans(data, text_offsets)
        # Pre-tokens never cross the boundary of a text or a special token.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[[bound for span in special_spans for bound in span]] = True

        char_classes = self._kinds(data)
        is_space = char_classes == SPACE
        is_start = is_boundary.copy()
        is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            data[:-1] != ord(" ")
        )
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
        while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
            last_spaces -= is_continuation_byte
        is_start[last_spaces] = True

        self._join_contractions(data, is_start, is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)

    def _special_spans(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        bounds, view = text_offsets.tolist(), data.data
        return [
            match.span()
            for start, end in zip(bounds, bounds[1:], strict=False)
            for match in self._special.finditer(view, start, end)
        ]

    @staticmethod
    def _join_contractions(
        data: np.ndarray, is_start: np.ndarray, is_boundary: np.ndarray
    ) -> None:
        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(data.data).translate(self._kind_of_ascii), np.int8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for codepoint in np.unique(
            codepoints[self._kind_of_point[codepoints] < 0]
        ).tolist():
            self._kind_of_point[codepoint] = self._ask_kind(codepoint)
        classes[non_ascii] = self._kind_of_point[codepoints][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _ask_kind(self, codepoint: int) -> int:
        """Classify a code point by probing ``tokenizers``, to match its Unicode version."""
        for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
            if len(self._library.pre_tokenize_str(example + chr(codepoint))) == 1:
                return char_class
        return SPACE
