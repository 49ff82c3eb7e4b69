"""Anchor hashes (minimizers), which route duplicate substrings to the same shard.

A *window* is ``width`` consecutive bytes within a document. Its *anchor* is the minimum hash of its
shorter substrings (winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal
anchors, and adjacent windows usually do too. Hashes are only used for partitioning, so collisions
affect performance but not correctness.
"""

from dataclasses import dataclass

import numpy as np

from hubward.llm.suffix_array import uint64_windows

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Number of windows hashed at a time, small enough to fit in the CPU cache.
_TILE_SIZE = 1 << 14


@dataclass(frozen=True)
class Runs:
    """Runs of consecutive windows, each with a start position, a window count and a key."""

    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, positions: np.ndarray, keys: np.ndarray | None = None) -> "Runs":
        """Group ascending positions into maximal consecutive runs with the same key."""
        keys = np.zeros(len(positions), np.int8) if keys is None else keys
        is_start = np.ones(len(positions), bool)
        is_start[1:] = (np.diff(positions) != 1) | (keys[1:] != keys[:-1])
        start_indices = np.flatnonzero(is_start)
        return cls(
            positions[start_indices],
            np.diff(start_indices, append=len(positions)),
            keys[start_indices],
        )

    def __getitem__(self, index: np.ndarray) -> "Runs":
        return Runs(self.starts[index], self.sizes[index], self.keys[index])


def substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of every substring of ``size`` bytes."""
    hashed_bytes = min(size, 8)
    hashes = uint64_windows(data)[: len(data) - hashed_bytes + 1]
    if hashed_bytes < 8:
        hashes &= (1 << 8 * hashed_bytes) - 1
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    while hashed_bytes < size:
        step = min(hashed_bytes, size - hashed_bytes)
        hashes = hashes[:-step] * (_HASH_MULTIPLIER + 2 * hashed_bytes) + hashes[step:]
        hashed_bytes += step
    return hashes.view(np.int64)


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, windows: range, width: int
) -> Runs:
    """Group the windows starting in a range of concatenated documents into runs keyed by anchor.

    A run also ends where its anchor leaves the window, so equal windows never share a run.
    """
    tiles = [
        _find_tile_anchors(data, windows[i : i + _TILE_SIZE], width)
        for i in range(0, len(windows), _TILE_SIZE)
    ]
    starts, anchors = (np.concatenate(column) for column in zip(*tiles, strict=True))
    ends = np.append(starts[1:], windows.stop)
    # A run is shorter than a window, so all its valid windows belong to the document it ends in.
    doc_idx = np.searchsorted(offsets, ends - 1, side="right") - 1
    starts = np.maximum(starts, offsets[doc_idx])
    ends = np.minimum(ends, offsets[doc_idx + 1] - width + 1)
    return Runs(starts, ends - starts, anchors)[ends > starts]


def _find_tile_anchors(
    data: np.ndarray, windows: range, width: int
) -> tuple[np.ndarray, np.ndarray]:
    size = min(32, (width + 1) // 2)
    hashes = substring_hashes(data[windows.start : windows.stop + width - 1], size)
    min_hashes, span = hashes, 1
    while span <= width - size:
        step = min(span, width - size + 1 - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    is_start = np.ones(len(min_hashes), bool)
    is_start[1:] = (min_hashes[1:] != min_hashes[:-1]) | (
        min_hashes[:-1] == hashes[: len(min_hashes) - 1]
    )
    start_indices = np.flatnonzero(is_start)
    return start_indices + windows.start, min_hashes[start_indices]
