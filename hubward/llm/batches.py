"""Helpers for processing text with NumPy and Arrow inside tasks, in size-bounded chunks."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hubward.llm.columns import columns_except, text_or_empty

# Bytes of text a task processes at once. A chunk's last text is never split and may exceed this.
CHUNK_BYTES = 2 << 20

MetricsFunction = Callable[..., dict[str, object]]


def sanitize_text(column: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 before text is passed to tasks."""
    return F.make_valid_utf8(text_or_empty(column))


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a batch into slices of texts that start within ``max_bytes`` of each other."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [*run_starts(starts // max_bytes).tolist(), len(texts)]
    return [slice(start, end) for start, end in itertools.pairwise(boundaries)]


def with_text_metrics(
    docs: DataFrame,
    text_column: str,
    schema_ddl: str,
    make_metrics_fn: Callable[[], MetricsFunction],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Add the columns defined by ``schema_ddl``, replacing existing columns with the same names.

    Each task calls ``make_metrics_fn`` once to get a function that computes the new columns from a
    chunk of texts. ``extra_columns`` are passed to it as additional arguments. Only these columns
    and the text leave the JVM, and there is no shuffle.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_metrics = make_metrics_fn()
        for batch in batches:
            texts, *extra_arrays = batch.flatten() if extra_columns else [batch]
            for rows in chunks(texts):
                metrics = compute_metrics(
                    texts[rows], *(array[rows] for array in extra_arrays)
                )
                arrays = [pa.array(metrics[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    text = sanitize_text(text_column)
    # Unpack the struct through a generator so a downstream filter does not evaluate the UDF twice.
    results = F.inline(
        F.array(metrics_udf(F.struct(text, *extra_columns) if extra_columns else text))
    )
    return docs.select(*columns_except(docs, schema.names), results)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand the ranges given by ``starts`` and ``sizes`` into one flat array of indices."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The last offset must be ``len(values)``."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`to_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, split on ASCII whitespace."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts so that text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        words = tokens.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(words.dictionary, words.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
