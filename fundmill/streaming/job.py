"""Base class for streaming jobs: output directory, checkpoints and sinks."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fundmill.session import ROCKSDB_STATE_SETTINGS
from fundmill.streaming.feeds import read_update_stream

_query_start_lock = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults for unset state store settings while a query starts and copies the session config."""
    with _query_start_lock:
        defaults = {
            key: value
            for key, value in ROCKSDB_STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in defaults.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in defaults:
                spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that maintains tables in ``folder``.

    With a trigger ``interval`` such as ``"1 minute"``, the queries launched by :meth:`start` run
    indefinitely. Without one, they process the available input and stop.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.interval = interval

    def initialise(self, raw_df: DataFrame) -> None:
        """Bootstrap the job from the raw fund list, unless already initialised. A no-op by default."""

    def source(self, landing: str, files_per_batch: int | None = None) -> DataFrame:
        """Return the job's input stream for a landing directory."""
        return read_update_stream(self.spark, landing, files_per_batch)

    @abstractmethod
    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries, resuming from their checkpoints."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def run(self, stream: DataFrame) -> DataFrame:
        """Start the job, wait for it to terminate, and return its result."""
        queries = self.start(stream)
        try:
            active_queries = queries
            while active_queries:
                # Poll each query with a short timeout so that a failure in any of them is detected.
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _append(self, df: DataFrame, table: str) -> StreamingQuery:
        """Append a stream to a Parquet table with exactly-once semantics."""
        with _use_rocksdb_state_store(df.sparkSession):
            return (
                self._writer(df, table)
                .format("parquet")
                .start(f"{self.folder}/{table}")
            )

    def _for_each_batch(
        self, changes_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch's new or updated rows and a 1-based version number."""
        writer = self._writer(changes_df, "batches").outputMode("update")
        with _use_rocksdb_state_store(changes_df.sparkSession):
            return writer.foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
            ).start()

    def _writer(self, df: DataFrame, checkpoint_name: str) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{checkpoint_name}"
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
