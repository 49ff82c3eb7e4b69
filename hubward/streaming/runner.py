"""Checkpointing and exactly-once sinks shared by the streaming jobs."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hubward.settings import session_settings
from hubward.sources.stored import StoredTable

# RocksDB keeps state on disk, so it can exceed executor memory. Session settings take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """A group of streaming queries with tables and checkpoints under one ``output`` directory.

    Restarting a job on the same directory resumes from its checkpoints. By default it stops after
    processing the available data; a ``trigger`` such as ``{"processingTime": "1 minute"}`` keeps it
    running. ``partitions`` overrides the session's shuffle partitions; for stateful queries, the
    value is fixed by the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        partitions: int | None = None,
        trigger: Mapping | None = None,
    ):
        self._spark = spark
        self._output = output
        self._settings = {
            k: v
            for k, v in _STATE_STORE_CONFIG.items()
            if spark.conf.get(k, None) is None
        }
        if partitions:
            self._settings["spark.sql.shuffle.partitions"] = partitions
        self._trigger = trigger or {"availableNow": True}
        self._queries: list[StreamingQuery] = []
        self._readers: dict[str, Callable[[], DataFrame]] = {}

    def table(
        self,
        name: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        start: DataFrame | None = None,
    ) -> StoredTable:
        """Register a stored table, initialized with ``start`` before the first micro-batch."""
        table = StoredTable(self._spark, f"{self._output}/{name}", key)
        if start is not None and not table.versions():
            table.replace(start, version=-1)
        self._readers[name] = lambda: table.read(schema=schema)
        return table

    def append(self, name: str, stream_df: DataFrame) -> None:
        """Append a stream to a Parquet table with exactly-once semantics."""
        path = f"{self._output}/{name}"
        schema = stream_df.schema
        self._readers[name] = lambda: self._spark.read.schema(schema).parquet(path)
        self._start(name, stream_df.writeStream.format("parquet").option("path", path))

    def upsert(self, name: str, aggregate_df: DataFrame, key: Sequence[str]) -> None:
        """Upsert a streaming aggregate into a stored table, writing only the rows that changed."""
        table = self.table(name, aggregate_df.schema, key)
        self.for_each_delivery(name, aggregate_df, table.upsert, [table], mode="update")

    def accumulate(
        self,
        name: str,
        stream_df: DataFrame,
        compute_metrics: Callable[[DataFrame], DataFrame],
        schema: StructType | str,
        aggregations: Mapping[str, str],
        start: DataFrame | None = None,
    ) -> None:
        """Apply ``compute_metrics`` to each micro-batch and merge the result into a stored table.

        ``aggregations`` maps each metric column to its aggregate function; the other columns form
        the key. Unlike a streaming aggregation, ``compute_metrics`` may use any batch operator.
        """
        columns = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).names
        key = [column for column in columns if column not in aggregations]
        table = self.table(name, schema, key, start)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.accumulate(compute_metrics(batch_df), aggregations, batch_id)

        self.for_each_delivery(name, stream_df, merge_batch, [table])

    def for_each_delivery(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_tables: Sequence[StoredTable],
        mode: str = "append",
    ) -> None:
        """Call ``process_batch(batch_df, batch_id)`` on each micro-batch not yet fully committed.

        The callback must write version ``batch_id`` of every table in ``output_tables``.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            if all(batch_id in table.versions() for table in output_tables):
                # Spark commits a micro-batch's state only after all its rows have been consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            process_batch(batch_df, batch_id)
            for table in output_tables:
                table.drop_superseded()

        self._start(
            name, stream_df.writeStream.outputMode(mode).foreachBatch(handle_batch)
        )

    def read(self, name: str) -> DataFrame:
        """Return the current rows of one of the job's tables."""
        return self._readers[name]()

    def wait(self) -> "StreamJob":
        """Block until all queries have terminated. If one fails, stop the others and raise."""
        try:
            while not all([query.awaitTermination(1) for query in self._queries]):
                pass
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        for query in self._queries:
            query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self._output}/_checkpoints/{name}"
        )
        with session_settings(self._spark, self._settings):
            self._queries.append(writer.trigger(**self._trigger).start())
