"""Executor-side logic for :mod:`hubward.llm.repeats`, run per document block or per shard.

A corpus location is a block id and a byte position in that block's texts, concatenated in corpus
order. A *span* is a run of consecutive sliding windows, and a *passage* is a span with its bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hubward.llm.anchors import Runs, find_anchor_runs, substring_hashes
from hubward.llm.batches import (
    chunks,
    from_bytes,
    sizes_to_offsets,
    run_starts,
    spread,
    segment_sums,
    to_bytes,
)
from hubward.llm.suffix_array import repeated_windows

ANCHORS = pa.schema(dict.fromkeys(["anchor", "region", "runs"], pa.int64()))
SPANS = pa.schema(dict.fromkeys(["block", "position", "windows"], pa.int64()))
PASSAGES = pa.schema(
    dict.fromkeys([*SPANS.names, "shard", "id", "text_hash"], pa.int64())
    | {"text": pa.binary()}
)
# A region is 1 KiB of a block. Its id holds the block id shifted left by this many bits.
REGION_BITS = 32
_REGION_BYTES = 1024


class DocumentBlock:
    """A few megabytes of whole documents, processed in bounded slices regardless of text length."""

    def __init__(self, rows: pa.Table, width: int, slice_bytes: int):
        self._rows = rows.sort_by([("id", "ascending"), ("text_hash", "ascending")])
        self._data, self._offsets = to_bytes(
            self._rows["text"].fill_null(b"").combine_chunks()
        )
        self._number = rows["block"][0].as_py()
        self._width = width
        self._slice_bytes = slice_bytes

    def list_anchors(self) -> pa.Table:
        """Return each slice's distinct anchors with their run count and first region."""
        batches = []
        for runs in self._slices():
            anchors, first_idx, counts = np.unique(
                runs.keys, return_index=True, return_counts=True
            )
            regions = self._region(runs.starts[first_idx])
            batches.append(pa.record_batch([anchors, regions, counts], schema=ANCHORS))
        return pa.Table.from_batches(batches, ANCHORS)

    def list_passages(self, routes: pa.Table) -> pa.Table:
        """Return candidate passages to compare by shard, plus known duplicate spans without text.

        ``routes`` maps each ``anchor`` shared with other slices to a ``shard``, or to null if its
        windows are sharded by their own hashes. Duplicates within a slice are resolved locally, so
        their text is not shuffled.
        """
        batches = []
        for runs in self._slices():
            duplicate_positions = self._repeated_within(runs)
            duplicates = Runs.of(duplicate_positions)
            batches.append(
                self._batch(
                    duplicates, self._region(duplicates.starts), with_text=False
                )
            )
            passages = self._routed(runs, routes, duplicate_positions)
            batches.append(self._batch(passages, passages.keys, with_text=True))
        return pa.Table.from_batches(batches, PASSAGES)

    def cut_out(self, spans: pa.Table, schema: pa.Schema) -> pa.Table:
        """Remove the bytes covered by ``spans`` from each document. Spans may overlap."""
        removed: list[list[list[int]]] = [[] for _ in range(len(self._rows))]
        spans = spans.sort_by("position")
        doc_indices = self._document(spans["position"].to_numpy())
        starts = spans["position"].to_numpy() - self._offsets[doc_indices]
        ends = starts + spans["windows"].to_numpy() + self._width - 1
        for doc_index, start, end in np.column_stack(
            [doc_indices, starts, ends]
        ).tolist():
            if (doc_spans := removed[doc_index]) and start <= doc_spans[-1][1]:
                doc_spans[-1][1] = max(doc_spans[-1][1], end)
            else:
                doc_spans.append([start, end])

        kept_bytes, cleaned_texts = [], []
        for text, doc_spans in zip(
            self._rows["text"].to_pylist(), removed, strict=True
        ):
            bounds = [0, *(bound for span in doc_spans for bound in span), None]
            parts = [
                (text or b"")[a:b]
                for a, b in zip(bounds[::2], bounds[1::2], strict=True)
            ]
            kept_bytes.append(b"".join(parts))
            cleaned_texts.append(
                text and "".join(part.decode(errors="ignore") for part in parts)
            )
        span_tuples = [list(map(tuple, doc_spans)) for doc_spans in removed]
        columns = [
            self._rows["row"],
            cleaned_texts,
            np.diff(self._offsets),
            span_tuples,
            kept_bytes,
        ]
        return pa.table(columns, schema=schema)

    def _slices(self) -> Iterator[Runs]:
        windows = range(len(self._data) - self._width + 1)
        for start in windows[:: self._slice_bytes]:
            window_range = windows[start : start + self._slice_bytes]
            yield find_anchor_runs(self._data, self._offsets, window_range, self._width)

    def _repeated_within(self, runs: Runs) -> np.ndarray:
        """Return the positions of windows that duplicate an earlier window in the same slice."""
        _, inverse, counts = np.unique(
            runs.keys, return_inverse=True, return_counts=True
        )
        candidates = runs[counts[inverse] > 1]
        passages = Runs.of(spread(candidates.starts, candidates.sizes))
        sizes = passages.sizes + self._width - 1
        positions = spread(passages.starts, sizes)
        return positions[
            repeated_windows(
                self._data[positions], sizes_to_offsets(sizes), self._width
            )
        ]

    def _routed(
        self, runs: Runs, routes: pa.Table, duplicate_positions: np.ndarray
    ) -> Runs:
        """Return runs of routed windows, keyed by shard and excluding known duplicates."""
        route_indices = pc.index_in(runs.keys, routes["anchor"].combine_chunks())
        runs = runs[route_indices.is_valid().to_numpy(zero_copy_only=False)]
        run_shards = routes["shard"].take(route_indices.drop_null())
        positions = spread(runs.starts, runs.sizes)
        shards = np.repeat(run_shards.fill_null(0).to_numpy(), runs.sizes)
        is_unassigned = np.repeat(run_shards.is_null().to_numpy(), runs.sizes)
        if len(unassigned := positions[is_unassigned]):
            hashes = substring_hashes(
                self._data[unassigned[0] : unassigned[-1] + self._width], self._width
            )
            shards[is_unassigned] = hashes[unassigned - unassigned[0]]
        is_unresolved = np.isin(
            positions, duplicate_positions, invert=True, kind="table"
        )
        return Runs.of(positions[is_unresolved], shards[is_unresolved])

    def _batch(self, runs: Runs, shards: np.ndarray, with_text: bool) -> pa.RecordBatch:
        sizes = runs.sizes + self._width - 1
        text = pa.nulls(len(shards))
        if with_text:
            text = from_bytes(
                self._data[spread(runs.starts, sizes)], sizes_to_offsets(sizes)
            )
        doc_indices = self._document(runs.starts)
        sort_keys = [
            self._rows[name].to_numpy()[doc_indices] for name in ("id", "text_hash")
        ]
        span_columns = [np.full(len(shards), self._number), runs.starts, runs.sizes]
        return pa.record_batch(
            [*span_columns, shards, *sort_keys, text.cast(pa.binary())], schema=PASSAGES
        )

    def _document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, side="right") - 1

    def _region(self, positions: np.ndarray) -> np.ndarray:
        return self._number << REGION_BITS | positions // _REGION_BYTES


def search_shards(
    batches: Iterator[pa.RecordBatch], width: int, index_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from passages sorted by shard and then by corpus order.

    About ``index_bytes`` are indexed at a time. When a shard continues past the buffer, only
    passages containing a first occurrence are carried over, so duplicates do not accumulate.
    """
    buffer, buffer_bytes, carryover_bytes = [], 0, 0
    for batch in batches:
        yield batch.filter(batch["text"].is_null()).select(SPANS.names)
        passages = batch.filter(batch["text"].is_valid())
        for row_slice in chunks(passages["text"], max(1, index_bytes // 8)):
            buffer.append(passages[row_slice])
            buffer_bytes += buffer[-1]["text"].nbytes
            if buffer_bytes >= max(index_bytes, 1.5 * carryover_bytes):
                spans, carryover = _find_repeated_spans(
                    pa.concat_batches(buffer), width
                )
                yield spans
                buffer = [carryover]
                buffer_bytes = carryover_bytes = carryover["text"].nbytes
    if buffer_bytes > carryover_bytes:
        yield _find_repeated_spans(pa.concat_batches(buffer), width)[0]


def _find_repeated_spans(
    passages: pa.RecordBatch, width: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return duplicate spans and the last shard's passages to carry over for later comparison."""
    # Skip completed shards with a single passage, since there is nothing to compare it with.
    shard_starts = run_starts(passages["shard"].to_numpy())
    passages = passages.take(
        np.delete(
            np.arange(len(passages)), shard_starts[:-1][np.diff(shard_starts) == 1]
        )
    )
    block, position, windows, shard = (
        passages[n].to_numpy() for n in [*SPANS.names, "shard"]
    )

    data, offsets = to_bytes(passages["text"])
    is_duplicate = repeated_windows(data, offsets, width)
    runs = Runs.of(np.flatnonzero(is_duplicate))
    passage_idx = np.searchsorted(offsets, runs.starts, side="right") - 1
    spans = [
        block[passage_idx],
        position[passage_idx] + runs.starts - offsets[passage_idx],
        runs.sizes,
    ]
    is_carryover = (shard == shard[-1]) & (
        segment_sums(is_duplicate, offsets) < windows
    )
    return pa.record_batch(spans, schema=SPANS), passages.filter(is_carryover)
