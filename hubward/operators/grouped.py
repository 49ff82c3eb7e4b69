"""Run a NumPy kernel on each group of a DataFrame.

A kernel takes one array per input column and returns the indices of the rows that it selects,
followed by one array or scalar per added column (NaN represents null), or None to select nothing.
Groups are sliced from Arrow batches here because ``applyInArrow`` has about a millisecond of
overhead per group, which exceeds the run time of most of these kernels.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubward.operators.sizing import estimate_partitions
from hubward.settings import session_settings

SHARD_COLUMN = "shard"
# Each cached chunk is a single row, so a default-sized batch would load many of them at once.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20}

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Kernel:
    function: Callable[..., tuple]
    inputs: Sequence[str]  # columns passed to the function
    keeps: Sequence[str]  # pass-through columns of the selected rows
    adds: str = ""  # DDL schema of the computed columns
    in_id_order: bool = False  # whether each group's rows must be sorted by ``id``

    def columns(self, by: Sequence[str]) -> list[str]:
        sort_cols = ["id"] if self.in_id_order else []
        return list(dict.fromkeys([*by, *self.inputs, *self.keeps, *sort_cols]))


def to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array with the rows along the last axis."""
    if not pa.types.is_list(column.type):
        return column.to_numpy()
    parts = [
        c.flatten().to_numpy().reshape(len(c), -1).T for c in column.chunks if len(c)
    ]
    return np.concatenate(parts, axis=1, out=np.empty((len(parts[0]), len(column))))


def broadcast_groups(df: DataFrame, by: Sequence[str]) -> Broadcast:
    """Broadcast a mapping from group key to non-key column arrays, for use in kernels.

    ``df`` is collected to the driver, so the caller must bound its size.
    """
    table = df.toArrow()
    rows_by_key = defaultdict(list)
    keys = [to_numpy(table[name]) for name in by]
    for row in range(len(table)):
        rows_by_key[get_group_key(keys, row)].append(row)
    columns = table.drop_columns(list(by)).combine_chunks().columns
    groups = {
        key: [to_numpy(c.take(rows)) for c in columns]
        for key, rows in rows_by_key.items()
    }
    return df.sparkSession.sparkContext.broadcast(groups)


def get_group_key(keys: Sequence[np.ndarray], row: int = 0) -> tuple:
    """Return a row's lookup key for :func:`broadcast_groups`, given the key columns."""
    return tuple(column[row] for column in keys)


def _from_numpy(values: np.ndarray) -> pa.Array:
    if values.ndim == 2:
        return pa.FixedSizeListArray.from_arrays(values.T.ravel(), len(values))
    return pa.array(values, from_pandas=True)


def _group_starts(table: pa.Table, by: Sequence[str]) -> list[int]:
    is_start = np.zeros(len(table), dtype=bool)
    is_start[0] = True
    for key in by:
        codes = (
            table[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        )
        is_start[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_start).tolist()


def _iter_complete_groups(batches: Batches, by: Sequence[str]) -> Iterator[pa.Table]:
    """Combine key-sorted batches into tables so that no group is split across tables."""
    buffered = []
    for batch in filter(len, batches):
        if buffered:
            last_start = (
                _group_starts(pa.Table.from_batches([buffered[-1][-1:], batch]), by)[-1]
                - 1
            )
            if last_start >= 0:
                table = pa.Table.from_batches([*buffered, batch[:last_start]])
                buffered, batch = [], batch[last_start:]
                yield table
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _iter_chunks(batches: Batches, max_rows: int) -> Iterator[pa.Table]:
    buffered, remaining = [], max_rows
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffered, batch[:remaining]])
            buffered, remaining, batch = [], max_rows, batch[remaining:]
        buffered.append(batch)
        remaining -= len(batch)
    if remaining < max_rows:
        yield pa.Table.from_batches(buffered)


def _iter_sorted_chunks(
    batches: Batches, by: Sequence[str], max_rows: int
) -> Iterator[pa.Table]:
    for chunk in _iter_chunks(batches, max_rows):
        yield (
            chunk.combine_chunks().sort_by([(key, "ascending") for key in by])
            if by
            else chunk
        )


def _iter_group_results(
    kernel: Kernel, table: pa.Table, by: Sequence[str]
) -> Iterator[tuple]:
    """Yield the selected table row indices and computed values for each group with a result."""
    inputs = [to_numpy(table[name]) for name in kernel.inputs]
    ids = to_numpy(table["id"]) if kernel.in_id_order else None
    for start, end in pairwise([*_group_starts(table, by), len(table)]):
        if ids is None:
            rows, group = np.arange(start, end), (
                column[..., start:end] for column in inputs
            )
        else:
            rows = start + ids[start:end].argsort()
            group = (column.take(rows, axis=-1) for column in inputs)
        if result := kernel.function(*group):
            selected, *values = result
            arrays = (
                v if isinstance(v, np.ndarray) else np.full(len(selected), v)
                for v in values
            )
            yield rows[selected], *arrays


def _execute_kernel(
    kernel: Kernel, table: pa.Table, by: Sequence[str], added_schema: pa.Schema
) -> Batches:
    with np.errstate(over="ignore", invalid="ignore"):
        results = list(_iter_group_results(kernel, table, by))
    if not results:
        return
    selected, *values = (
        np.concatenate(parts, axis=-1) for parts in zip(*results, strict=True)
    )
    columns = [table[name].take(selected) for name in kernel.keeps]
    for field, value in zip(added_schema, values, strict=True):
        columns.append(_from_numpy(value).cast(field.type))
    yield from pa.table(columns, [*kernel.keeps, *added_schema.names]).to_batches(
        max_chunksize=1 << 16
    )


def _map_kernel(
    df: DataFrame,
    by: Sequence[str],
    kernel: Kernel,
    chunker: Callable[[Batches], Iterator[pa.Table]],
    row_schema: StructType | None = None,
) -> DataFrame:
    added_schema = StructType.fromDDL(kernel.adds) if kernel.adds else StructType()
    passthrough_fields = [(row_schema or df.schema)[name] for name in kernel.keeps]
    added_arrow_schema = to_arrow_schema(added_schema)

    def run_kernel(batches: Batches) -> Batches:
        for chunk in chunker(batches):
            yield from _execute_kernel(kernel, chunk, by, added_arrow_schema)

    return df.mapInArrow(
        run_kernel, StructType(passthrough_fields + added_schema.fields)
    )


def apply_to_groups(df: DataFrame, by: Sequence[str], kernel: Kernel) -> DataFrame:
    """Shuffle each group to one task and run the kernel on it. The caller must bound group sizes.

    Shards are assigned to partitions round-robin, because hash partitioning a few equally sized
    groups causes skew.
    """
    df = df.select(*kernel.columns(by))
    if not by:
        return _map_kernel(
            df.repartition(1), by, kernel, partial(_iter_complete_groups, by=by)
        )
    n_partitions = estimate_partitions(df)
    if SHARD_COLUMN in by:
        other_keys_sql = "".join(f", `{key}`" for key in by if key != SHARD_COLUMN)
        partition_id = F.expr(
            f"int(pmod(bigint(hash(0{other_keys_sql})) + {SHARD_COLUMN}, {n_partitions}))"
        )
        df = df.repartitionById(n_partitions, partition_id)
    else:
        df = df.repartition(n_partitions, *by)
    return _map_kernel(
        df.sortWithinPartitions(*by), by, kernel, partial(_iter_complete_groups, by=by)
    )


def apply_to_chunks(
    df: DataFrame, by: Sequence[str], kernel: Kernel, max_rows: int
) -> DataFrame:
    """Run the kernel on each group within each chunk of ``max_rows`` rows, without a shuffle."""
    chunker = partial(_iter_sorted_chunks, by=by, max_rows=max_rows)
    return _map_kernel(df.select(*kernel.columns(by)), by, kernel, chunker)


def deduplicate_within_chunks(
    df: DataFrame, max_rows: int, sort: bool = False
) -> DataFrame:
    """Drop duplicates within each chunk of ``max_rows`` rows, without a shuffle. Supports streams.

    With ``sort``, each chunk is sorted by all its columns. Rows that share their leading values
    then compress better in a shuffle, and Spark itself cannot sort a streaming DataFrame.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for chunk in _iter_chunks(batches, max_rows):
            rows = chunk.group_by(chunk.column_names, use_threads=False).aggregate([])
            if sort:
                rows = rows.sort_by([(name, "ascending") for name in rows.column_names])
            yield from rows.to_batches(max_chunksize=1 << 15)

    return df.mapInArrow(deduplicate_batches, df.schema)


def _serialize_groups(batches: Batches, by: Sequence[str], max_rows: int) -> Batches:
    for chunk in _iter_sorted_chunks(batches, by, max_rows):
        for start, end in pairwise([*_group_starts(chunk, by), len(chunk)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema) as writer:
                writer.write_table(chunk[start:end])
            key = {name: chunk[name][start : start + 1] for name in by}
            yield from pa.table(
                key | {"_block": [sink.getvalue().to_pybytes()]}
            ).to_batches()


def _deserialize_groups(batches: Batches) -> Iterator[pa.Table]:
    for batch in batches:
        for block in batch["_block"]:
            yield pa.ipc.open_stream(block.as_buffer()).read_all()


class CachedChunks:
    """Context manager that caches a DataFrame for repeated :func:`apply_to_chunks` passes.

    Serializing rows to Python costs more than most kernels do, so each group within a chunk is
    cached as one binary value that later passes only have to copy. Inside the ``with`` block, the
    session's Arrow batch size is reduced so that large values are transferred one at a time.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], max_rows: int):
        self._by, self._row_schema = by, df.schema
        schema = StructType([df.schema[key] for key in by]).add("_block", "binary")
        self._blocks = df.mapInArrow(
            partial(_serialize_groups, by=by, max_rows=max_rows), schema
        )
        self._settings = ExitStack()

    def __enter__(self) -> Self:
        self._blocks.persist()
        self._settings.enter_context(
            session_settings(self._blocks.sparkSession, _SMALL_BATCH_CONF)
        )
        return self

    def __exit__(self, *error: object) -> None:
        self._settings.close()
        self._blocks.unpersist()

    def apply(self, kernel: Kernel, group_filter: Column | None = None) -> DataFrame:
        """Run the kernel on all groups, or only on those whose keys match ``group_filter``."""
        blocks = (
            self._blocks if group_filter is None else self._blocks.where(group_filter)
        )
        return _map_kernel(
            blocks.select("_block"), (), kernel, _deserialize_groups, self._row_schema
        )
