"""Directory utilities for Hadoop-compatible file systems, and cluster-wide scratch space."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hubward.settings import session_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Folder:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._root).toString()

    def partition_numbers(self, column: str) -> list[int]:
        """Return the values of an integer partition column in ascending order."""
        name_parts = (name.partition("=") for name in self.names())
        return sorted(int(value) for name, _, value in name_parts if name == column)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        stream = self._files.create(self._child(f"{name}.draft"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{name}.draft", f"{self.path}/{name}")

    def move(self, name: str, target: str) -> None:
        if not self._files.rename(self._child(name), self._path_class(target)):
            raise OSError(f"could not create {target}")

    def create_until_exit(self) -> None:
        """Create this directory, which must not exist, and delete it on application exit."""
        if self._files.exists(self._root):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")


class ScopedFolder(Folder):
    """A directory that generates unique entry names and can delete only the entries it owns."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._owned: set[str] = set()

    def new_name(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._owned.add(name)
        return name

    def remove_owned(self, keep: set[str], suffixes: tuple[str, ...]) -> set[str]:
        """Delete owned entries not in ``keep``, for each suffix, and return the removed names."""
        removed, self._owned = self._owned - keep, self._owned & keep
        for name in removed:
            for suffix in suffixes:
                self._files.delete(self._child(name + suffix), True)
        return removed


def _create_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = Folder(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
    folder.create_until_exit()
    return folder.path


def _ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Set up and return the checkpoint directory. Only local mode may fall back to a temp dir."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor reaches"
            )
        sc.setCheckpointDir(
            configured_dir or _create_folder(spark, tempfile.gettempdir(), "hubward")
        )
    return configured_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _create_folder(spark, _ensure_checkpoint_folder(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    _ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_partitioned(df: DataFrame, num_partitions: int, key: str) -> DataFrame:
    """Repartition by ``key`` and :func:`materialize`, so that grouping by it needs no shuffle."""
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(df.repartition(num_partitions, key))


def materialize_by_column(df: DataFrame, column: str) -> DataFrame:
    """Write Parquet partitioned by ``column`` and read it back, enabling partition pruning."""
    path = f"{scratch_folder(df.sparkSession, 'parts')}/table"
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_measured(df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """:func:`materialize` a DataFrame and compute a SQL aggregate over it in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, F.expr(f"{agg_expr} AS value")))
    return materialized, observation.get["value"]


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    return materialize_measured(df, "count(*)")
