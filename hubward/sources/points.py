"""Read point text files and assign ids that preserve line order.

Lines get a sequence number in the task that reads them. Joining an offsets table with one row per
file block turns those into global ids, so the lines themselves are neither sorted nor shuffled.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubward.errors import MalformedLinesError
from hubward.functions.parsing import parse_points
from hubward.operators.points import as_point_column
from hubward.operators.ranking import ROW_BITS
from hubward.operators.sizing import broadcast_if_small, cached, local_table
from hubward.sources.folders import materialize
from hubward.sources.text import logical_file_name, read_lines

ANY_DIM, COMMONEST_DIM = "any", "commonest"
_BLOCK_KEYS = ["file_key", "block_start"]
_OFFSETS_SCHEMA = "file_name STRING, file_key BIGINT, block_start BIGINT, _to_line BIGINT, _to_id BIGINT"


@dataclass(frozen=True)
class _Block:
    """A file split read by one task. Malformed lines are counted under dimension ``None``."""

    file_name: str
    file_path: str
    file_key: int
    start: int
    first_seq: int
    lines_by_dim: Counter

    @property
    def place(self) -> tuple:
        return self.file_name, len(self.file_path), self.file_path, self.start

    def good_lines(self, dim: int | None) -> int:
        counts = self.lines_by_dim
        return counts.total() - counts[None] if dim is None else counts[dim]


@dataclass(frozen=True)
class PointFiles:
    points: DataFrame  # id, point, dim, file_name, line_no
    coordinates: DataFrame  # point column only, which is cheaper to read
    rejected: DataFrame  # file_name, line_no, line, reason
    n_points: int
    n_rejected: int


@contextmanager
def open_points(
    spark: SparkSession,
    path: str,
    dim: int | str = COMMONEST_DIM,
    strict: bool = False,
    line_sep: str | None = None,
    file_order: Sequence[str] = (),
) -> Iterator[PointFiles]:
    """Parse a file or directory once and cache the result for the duration of the context.

    Valid lines get consecutive ids from 0, file by file: first the files in ``file_order``, then
    the rest by name. ``dim`` is the number of coordinates in a valid line: an integer,
    ``"commonest"`` or ``"any"``. With ``strict``, any invalid line raises ``MalformedLinesError``.
    The DataFrames must not be used after the context exits.
    """
    lines_df = read_lines(spark, path, line_sep).withColumn(
        "_seq", F.monotonically_increasing_id()
    )
    is_invalid = f"NOT dim <=> {dim}" if isinstance(dim, int) else "dim IS NULL"
    parsed_df = parse_points(lines_df).withColumn(
        "line", F.expr(f"if({is_invalid}, line, NULL)")
    )
    with cached(parsed_df.drop("file_name")) as parsed_df:
        blocks = _count_blocks(parsed_df)
        if not isinstance(dim, int):
            dim = None if dim == ANY_DIM else _most_common_dim(blocks)
        files = _numbered(parsed_df, blocks, dim, file_order)
        if strict and files.n_rejected:
            first = files.rejected.orderBy("file_name", "line_no").first()
            raise MalformedLinesError(first.file_name, first.line, first.reason)
        yield files


def read_points(
    spark: SparkSession, path: str, dim: int | str = COMMONEST_DIM, strict: bool = True
) -> DataFrame:
    """Read a text file or directory into a DataFrame of ``id`` and ``point``."""
    with open_points(spark, path, dim, strict) as files:
        return materialize(files.points.select("id", "point"))


def _count_blocks(parsed_df: DataFrame) -> list[_Block]:
    """Count lines per block and dimension, collecting only a few rows per split.

    This is the only Spark job a read needs, and it also populates the cache.
    """
    counts_df = parsed_df.groupBy(*_BLOCK_KEYS, "file_path", "dim").agg(
        F.min("_seq"), F.count("*")
    )
    blocks: dict[tuple, _Block] = {}
    for key, start, path, dim, first_seq, n_lines in sorted(
        counts_df.collect(), key=lambda row: row[4]
    ):
        block = _Block(logical_file_name(path), path, key, start, first_seq, Counter())
        blocks.setdefault((key, start), block).lines_by_dim[dim] = n_lines
    return list(blocks.values())


def _most_common_dim(blocks: list[_Block]) -> int:
    counts = sum((block.lines_by_dim for block in blocks), Counter())
    return min(filter(None, counts), key=lambda dim: (-counts[dim], dim), default=1)


def _block_offsets(
    blocks: list[_Block], dim: int | None, file_order: Sequence[str]
) -> Iterator[tuple]:
    """Yield per-block offsets that map a task's sequence numbers to line numbers and point ids."""
    valid_per_task, valid_before_block = Counter(), {}
    for block in blocks:
        valid_before_block[block.first_seq] = valid_per_task[
            block.first_seq >> ROW_BITS
        ]
        valid_per_task[block.first_seq >> ROW_BITS] += block.good_lines(dim)

    file_rank = {name: index for index, name in enumerate(file_order)}
    lines_per_file, next_id = Counter(), 0
    for block in sorted(
        blocks, key=lambda b: (file_rank.get(b.file_name, len(file_rank)), b.place)
    ):
        task_start = block.first_seq >> ROW_BITS << ROW_BITS
        line_offset = lines_per_file[block.file_name] - block.first_seq
        id_offset = next_id - valid_before_block[block.first_seq] - task_start
        yield block.file_name, block.file_key, block.start, line_offset, id_offset
        lines_per_file[block.file_name] += block.lines_by_dim.total()
        next_id += block.good_lines(dim)


def _numbered(
    parsed_df: DataFrame,
    blocks: list[_Block],
    dim: int | None,
    file_order: Sequence[str],
) -> PointFiles:
    is_valid = "dim IS NOT NULL" if dim is None else f"dim <=> {dim}"
    offsets_df = local_table(
        parsed_df.sparkSession, _block_offsets(blocks, dim, file_order), _OFFSETS_SCHEMA
    )
    offsets_df = broadcast_if_small(offsets_df, len(blocks))
    point_col = "point" if dim is None else as_point_column(F.col("point"), dim)
    line_no_expr = "_seq + _to_line AS line_no"
    valid_df = parsed_df.filter(is_valid)
    points_df = (
        valid_df.withColumn("_good_seq", F.monotonically_increasing_id())
        .join(offsets_df, _BLOCK_KEYS)
        .select(
            F.expr("_good_seq + _to_id AS id"),
            point_col,
            "dim",
            "file_name",
            F.expr(line_no_expr),
        )
    )
    # The raw text of a line that parsed may not be cached, so fall back to its coordinates.
    line_expr = "coalesce(line, array_join(CAST(point AS ARRAY<STRING>), ',')) AS line"
    rejected_df = (
        parsed_df.filter(f"NOT ({is_valid})")
        .join(offsets_df, _BLOCK_KEYS)
        .selectExpr(
            "file_name",
            line_no_expr,
            line_expr,
            "coalesce(reason, 'wrong_dim') AS reason",
        )
    )
    n_points = sum(block.good_lines(dim) for block in blocks)
    n_rejected = sum(block.lines_by_dim.total() for block in blocks) - n_points
    if not n_rejected:
        rejected_df = rejected_df.limit(0)
    return PointFiles(
        points_df, valid_df.select(point_col), rejected_df, n_points, n_rejected
    )
