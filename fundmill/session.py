"""Spark session setup for the CLI. Every job can also run on a caller-provided session."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state never expires, so store it on disk rather than on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Lets a task that splits rows between two tables write to both without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs repeat similar query plans, whose generated code overflows the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
SPLITS_PER_CORE = 4

_split_ref_counts: Counter[SparkSession] = Counter()
_split_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit`` unless specified."""
    builder = SparkSession.builder.appName("fundmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def fine_splits(spark: SparkSession) -> Iterator[None]:
    """Use several scan partitions per core inside the block, unless the session already sets ``minPartitionNum``.

    Spark targets one task per core, but whole files rarely bin-pack evenly, and a single extra task
    nearly doubles the scan time. Blocks may nest or overlap; the last to exit restores the setting.
    """
    with _split_ref_counts_lock:
        if (
            should_override := spark in _split_ref_counts
            or spark.conf.get(MIN_PARTITIONS_SETTING, None) is None
        ):
            spark.conf.set(
                MIN_PARTITIONS_SETTING,
                SPLITS_PER_CORE * spark.sparkContext.defaultParallelism,
            )
            _split_ref_counts[spark] += 1
    try:
        yield
    finally:
        if should_override:
            with _split_ref_counts_lock:
                _split_ref_counts[spark] -= 1
                if not _split_ref_counts[spark]:
                    del _split_ref_counts[spark]
                    spark.conf.unset(MIN_PARTITIONS_SETTING)
