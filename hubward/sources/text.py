"""Read and write text files as DataFrames of lines.

A ``file=...`` partition directory holds one logical file split into ordered part files, so that no
single task has to write a huge file. Plain files are read under their own names.
"""

from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE_COLUMN = "file"
# Prevents partition type inference from reading empty names as null and numeric names as numbers.
_NAME_PREFIX = "f-"
# Replaces the percent sign, which Spark would escape again in a partition directory name.
_ESCAPE_CHAR = "~"
# A path is often longer than a line, so its hash is used as the join key.
_FILE_KEY_EXPR = "xxhash64(_metadata.file_path) AS file_key"


def write_text_files(
    lines_df: DataFrame,
    path: str,
    in_order: bool = True,
    parts: int | None = None,
    max_lines: int = 0,
) -> str:
    """Write the ``line`` column to one logical file per ``file_name``.

    ``in_order`` sorts lines by ``line_id``, which requires a shuffle into ``parts`` partitions.
    ``max_lines`` limits the number of lines per part file; 0 means no limit.
    """
    encoded_name = f"replace(url_encode(file_name), '%', '{_ESCAPE_CHAR}')"
    partition_col = F.expr(
        f"concat('{_NAME_PREFIX}', {encoded_name}) AS {_FILE_COLUMN}"
    )
    output_df = lines_df.select(partition_col, "line_id", "line")
    if in_order:
        partition_args = [parts] if parts else []
        output_df = output_df.repartitionByRange(
            *partition_args, _FILE_COLUMN, "line_id"
        )
        output_df = output_df.sortWithinPartitions(_FILE_COLUMN, "line_id")
    output_df.drop("line_id").write.option("maxRecordsPerFile", max_lines).partitionBy(
        _FILE_COLUMN
    ).text(path)
    return path


def _file_name_expr(text_df: DataFrame) -> str:
    if _FILE_COLUMN in text_df.columns:
        encoded_name = f"replace(substr({_FILE_COLUMN}, {len(_NAME_PREFIX) + 1}), '{_ESCAPE_CHAR}', '%')"
    else:
        encoded_name = "replace(_metadata.file_name, '+', '%2B')"
    return f"url_decode({encoded_name}) AS file_name"


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    metadata_exprs = (
        "_metadata.file_path",
        _FILE_KEY_EXPR,
        "_metadata.file_block_start AS block_start",
    )
    return text_df.selectExpr(
        _file_name_expr(text_df), *metadata_exprs, "value AS line"
    )


def logical_file_name(file_path: str) -> str:
    """Return the logical ``file_name`` for a physical ``file_path``."""
    *_, folder, name = map(unquote, file_path.split("/"))
    if not folder.startswith(prefix := f"{_FILE_COLUMN}={_NAME_PREFIX}"):
        return name
    return unquote_plus(unquote(folder.removeprefix(prefix)).replace(_ESCAPE_CHAR, "%"))


def fingerprint_files(spark: SparkSession, path: str) -> int:
    """Hash the paths, sizes and modification times of the files without reading their contents."""
    files_df = spark.read.format("binaryFile").load(path)
    return (
        files_df.agg(
            F.expr("bit_xor(xxhash64(path, length, modificationTime))")
        ).first()[0]
        or 0
    )


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read each ``line`` with its ``file_name``, ``file_path``, ``file_key`` and ``block_start``.

    Without ``line_sep``, a line ends at any of ``\\n``, ``\\r\\n`` and ``\\r``.
    """
    return _with_file_metadata(spark.read.text(path, lineSep=line_sep))


def stream_lines(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int,
    line_sep: str | None = None,
) -> DataFrame:
    """Stream the files that arrive in a directory, with the same columns as :func:`read_lines`."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_file_metadata(reader.text(path, lineSep=line_sep))
