"""Versioned Parquet tables with atomic commits.

Every write goes to a new versioned directory and is committed only once its schema file exists
next to it, so an interrupted write is never visible. Nothing is overwritten, so readers keep a
consistent snapshot while the next version is written.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hubward.sources.folders import ScopedFolder

_SCHEMA_FILE = ".schema.json"
_FULL, _PART = "full", "part"
# An upserted table is compacted (rewritten in full) once it spans this many directories.
_MAX_PARTS = 16
_MERGE_EXPRESSIONS = {
    "sum": "nvl({}, 0) + nvl({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str

    @classmethod
    def named(cls, folder: str) -> Self:
        version, kind, _ = folder.removeprefix("v").rsplit("-", 2)
        return cls(int(version), kind, folder)


class StoredTable:
    """A versioned table that supports replace, append and, if it has a ``key``, upsert.

    ``version`` is the caller's batch id and defaults to the next unused version. Rewriting an
    existing version is a no-op, which makes replays idempotent. Only one writer at a time is
    supported. An instance sees the snapshot from when it was opened, plus its own writes.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self._spark = spark
        self._folder = ScopedFolder(spark, path)
        self._key = list(key)
        markers = (name for name in self._folder.names() if name.endswith(_SCHEMA_FILE))
        self._writes = sorted(
            _Commit.named(name.removesuffix(_SCHEMA_FILE)) for name in markers
        )
        self._schema = None
        if self._writes:
            schema_json = self._folder.read_text(self._writes[-1].folder + _SCHEMA_FILE)
            self._schema = StructType.fromJson(json.loads(schema_json))

    def versions(self) -> list[int]:
        return [commit.version for commit in self._writes]

    def read(
        self, before: int | None = None, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``.

        If the table has never been written, return an empty DataFrame with ``schema``.
        """
        commits = self._current(before)
        df = self._scan(commits, schema)
        if not self._key or len(commits) < 2:
            return df.drop("_version")
        columns = [name for name in df.columns if name != "_version"]
        latest_values = (
            F.max_by(c, "_version").alias(c) for c in columns if c not in self._key
        )
        return (
            df.groupBy(*self._key)
            .agg(F.max("_version"), *latest_values)
            .select(*columns)
        )

    def read_version(self, version: int) -> DataFrame:
        """Read only the rows written in the given version."""
        return self._scan([c for c in self._writes if c.version == version]).drop(
            "_version"
        )

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> Self:
        return self._write(df, _FULL, version, partition_by)

    def append(self, df: DataFrame, version: int | None = None) -> Self:
        return self._write(df, _PART, version)

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> Self:
        """Insert or update rows by key. Only ``updates_df`` is written, except on compaction."""
        if not self._key:
            raise ValueError("an upsert needs a table with a key")
        if len(self._current()) < _MAX_PARTS:
            return self.append(updates_df, version)
        unchanged_df = self.read().join(updates_df, self._key, "left_anti")
        return self.replace(updates_df.unionByName(unchanged_df), version)

    def accumulate(
        self, df: DataFrame, aggregations: Mapping[str, str], version: int | None = None
    ) -> Self:
        """Aggregate ``df`` by key, merge its metrics with the stored values and upsert the result.

        ``aggregations`` maps each metric column to ``sum``, ``min`` or ``max``.
        """
        df = df.select(*self._key, *aggregations, F.expr("bigint(NULL) AS _version"))
        agg_exprs = [F.expr("count_if(_version IS NULL) AS _arrivals")]
        for name, agg_func in aggregations.items():
            incoming_expr = f"{agg_func}(`{name}`) FILTER (WHERE _version IS NULL)"
            merge_expr = _MERGE_EXPRESSIONS[agg_func].format(
                incoming_expr, f"max_by(`{name}`, _version)"
            )
            agg_exprs.append(F.expr(f"{merge_expr} AS `{name}`"))
        stored_df = self._scan(self._current(), df.schema)
        merged_df = df.unionByName(stored_df).groupBy(*self._key).agg(*agg_exprs)
        return self.upsert(merged_df.filter("_arrivals > 0").drop("_arrivals"), version)

    def drop_superseded(self) -> None:
        """Delete commits written by this instance that the last two versions no longer need."""
        if self._writes:
            retained = *self._current(), *self._current(before=self._writes[-1].version)
            removed = self._folder.remove_owned(
                {c.folder for c in retained}, (_SCHEMA_FILE, "")
            )
            self._writes = [
                commit for commit in self._writes if commit.folder not in removed
            ]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        version: int | None,
        partition_by: Sequence[str] = (),
    ) -> Self:
        versions = self.versions()
        if version is None:
            version = max(versions, default=0) + 1
        if version in versions:
            return self
        if versions and version < versions[-1]:
            raise ValueError(
                f"version {version} is older than the stored version {versions[-1]}"
            )
        if self._key:
            df = df.selectExpr("*", f"{version}L AS _version")
        folder = self._folder.new_name(f"v{version:06d}-{kind}")
        df.write.partitionBy(*partition_by).parquet(f"{self._folder.path}/{folder}")
        self._folder.write_text(folder + _SCHEMA_FILE, df.schema.json())
        self._schema = df.schema
        self._writes = [*self._writes, _Commit(version, kind, folder)]
        return self

    def _scan(
        self, commits: list[_Commit], schema: StructType | str | None = None
    ) -> DataFrame:
        schema = self._schema or schema
        if schema is None:
            raise FileNotFoundError(f"no complete table in {self._folder.path}")
        paths = (f"{self._folder.path}/{commit.folder}" for commit in commits)
        return self._spark.read.schema(schema).parquet(*paths)

    def _current(self, before: int | None = None) -> list[_Commit]:
        commits = [
            commit
            for commit in self._writes
            if before is None or commit.version < before
        ]
        last_full = max(
            (i for i, commit in enumerate(commits) if commit.kind == _FULL), default=0
        )
        return commits[last_full:]


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the stored table at ``path`` and return its rows, read back from storage."""
    table = StoredTable(df.sparkSession, path).replace(df, partition_by=partition_by)
    return table.read().select(*df.columns)
