"""Pack tokenized documents into fixed-length training sequences."""

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hubward.errors import require_at_least
from hubward.llm.batches import chunks, sanitize_text
from hubward.llm.tokens import Encoder, Vocabulary
from hubward.llm.windows import ID_BYTES, Packer, Piece, Window
from hubward.sources.folders import scratch_folder

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_WINDOW_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "is_leftover": pa.bool_(),
    }
)
# Low bits of a sequence id used for the per-partition counter; the high bits hold the partition id.
_SERIAL_BITS = 33
_TOKENS_PER_BATCH = 1 << 20


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    length: int = 2048,
    open_windows: int = 64,
    max_padding: int = 16,
    partitions_per_merge: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and pack them into sequences of up to ``length``.

    Each partition runs streaming best-fit packing with at most ``open_windows`` open windows. A
    document is split into full windows, and its remainder goes to the fullest window it fits in.
    If it fits in none, the fullest window is emitted, after being filled with the start of the
    remainder if it would otherwise need more than ``max_padding`` padding tokens. Leftover windows
    are then merged in groups of ``partitions_per_merge`` partitions, and only those windows are
    shuffled. At most one sequence per group therefore needs more than ``max_padding``.

    Returns ``sequence_id`` (unique but not consecutive), ``n_tokens``, ``token_ids`` (little-endian
    uint32, unpadded) and ``pieces`` (see :func:`explode_pieces`). The packing depends on the input
    partitioning and is materialized before the merge.

    Null or empty text is encoded as ``end_id`` alone. All rows are packed, including duplicates and
    rows with null ids. Other columns are ignored, and empty input produces no sequences.
    """
    require_at_least(
        1,
        length=length,
        open_windows=open_windows,
        partitions_per_merge=partitions_per_merge,
    )
    require_at_least(0, end_id=end_id, max_padding=max_padding)
    packer = Packer(length, open_windows, max_padding)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = itertools.count(TaskContext.get().partitionId() << _SERIAL_BITS)
        windows = packer.pack(
            _encode_documents(batches, vocabulary, end_id), sequence_ids
        )
        return map(
            _to_batch, itertools.batched(windows, max(1, _TOKENS_PER_BATCH // length))
        )

    def merge_leftovers(rows: pa.Table) -> pa.Table:
        return pa.table(_to_batch(packer.merge(map(_from_row, rows.to_pylist()))))

    spark = docs.sparkSession
    schema = from_arrow_schema(_WINDOW_SCHEMA)
    texts = docs.select(F.col(id_column).cast("long"), sanitize_text(text_column))
    path = f"{scratch_folder(spark, 'packing')}/windows"
    packed = texts.toDF("doc_id", "text").mapInArrow(pack_partition, schema)
    packed.write.parquet(path, compression="zstd")

    staged = spark.read.schema(schema).parquet(path)
    merge_key = F.expr(
        f"shiftright(sequence_id, {_SERIAL_BITS}) DIV {partitions_per_merge}"
    )
    merged = (
        staged.where("is_leftover")
        .groupBy(merge_key)
        .applyInArrow(merge_leftovers, schema)
    )
    return staged.where("NOT is_leftover").union(merged).drop("is_leftover")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, a contiguous token span from one document.

    ``token_ids`` holds the piece's ``length`` tokens. The piece begins at index ``start`` of the
    ``doc_tokens`` tokens in ``doc_id``, and at index ``offset`` in ``sequence_id``.
    """
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "token_ids")
    token_ids = F.substring(
        "token_ids", F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES
    )
    return pieces.withColumn("token_ids", token_ids)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[Piece]:
    encoder = Encoder(vocabulary)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        for row_slice in chunks(batch["text"]):
            encoded = encoder.encode(batch["text"][row_slice])
            for doc_id, ids in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded, strict=True
            ):
                yield Piece(doc_id, len(ids) + 1, 0, ids.tobytes() + end_bytes)


def _to_batch(windows: Iterable[Window]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [_to_row(window) for window in windows], _WINDOW_SCHEMA
    )


def _to_row(window: Window) -> dict:
    offsets = itertools.accumulate((piece.size for piece in window.pieces), initial=0)
    return {
        "sequence_id": window.sequence_id,
        "n_tokens": window.size,
        "token_ids": b"".join(piece.ids for piece in window.pieces),
        "pieces": [
            (piece.doc_id, piece.start, piece.size, piece.doc_tokens, offset)
            for piece, offset in zip(window.pieces, offsets, strict=False)
        ],
        "is_leftover": window.is_leftover,
    }


def _from_row(row: dict) -> Window:
    def to_piece(
        doc_id: int | None, start: int, length: int, doc_tokens: int, offset: int
    ) -> Piece:
        ids = row["token_ids"][offset * ID_BYTES : (offset + length) * ID_BYTES]
        return Piece(doc_id, doc_tokens, start, ids)

    return Window(
        row["sequence_id"],
        [to_piece(**piece) for piece in row["pieces"]],
        row["n_tokens"],
    )
