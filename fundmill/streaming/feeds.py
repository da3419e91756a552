"""Streaming sources, and helpers for replaying stored feeds through them."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fundmill.schema import LINE_SCHEMA, UPDATE_SCHEMA
from fundmill.sources.deliveries import LINE_FEED, tag_file_blocks
from fundmill.sources.tables import is_committed, read_table, write_table

REPLAY_BATCHES = 3
_MAX_TRACKED_HOT_KEYS = 10_000


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_update_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream fund updates from the Parquet files in a landing directory."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(UPDATE_SCHEMA)
        .parquet(landing_dir)
    )


def read_csv_file_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the text files in a landing directory. A file is never split across micro-batches."""
    return tag_file_blocks(
        _create_stream_reader(spark, files_per_batch).text(
            landing_dir, lineSep=LINE_FEED
        )
    )


def deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``update_id``, regardless of how far apart the duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would go to one task.
    To limit that skew, each task drops duplicates before the shuffle and tracks the IDs it has seen repeated.
    """

    def deduplicate_map_side(batches):
        hot_keys = np.empty(0, np.int64)
        for batch in batches:
            ids, first_indices, counts = np.unique(
                batch["update_id"].to_numpy(), return_index=True, return_counts=True
            )
            is_new = ~np.isin(ids, hot_keys)
            yield batch.take(first_indices[is_new])
            hot_keys = np.append(hot_keys, ids[is_new & (counts > 1)])[
                -_MAX_TRACKED_HOT_KEYS:
            ]

    return updates_df.mapInArrow(
        deduplicate_map_side, updates_df.schema
    ).dropDuplicates(["update_id"])


def replay_updates(
    spark: SparkSession,
    feed_path: str,
    landing_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the feed at ``feed_path`` in several micro-batches to backfill a job's tables.

    A feed with fewer files than ``num_batches`` is first split into files in ``landing_dir``, once, with its rows unchanged.
    """
    updates_df = spark.read.schema(UPDATE_SCHEMA).parquet(feed_path)
    if len(updates_df.inputFiles()) < num_batches:
        if not is_committed(spark, landing_dir):
            write_table(
                updates_df,
                landing_dir,
                maxRecordsPerFile=math.ceil(updates_df.count() / num_batches),
            )
        feed_path = landing_dir
        updates_df = read_table(spark, landing_dir)
    return read_update_stream(
        spark, feed_path, math.ceil(len(updates_df.inputFiles()) / num_batches)
    )


def replay_deliveries(
    lines_df: DataFrame, landing_dir: str, num_batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Write stored CSV lines to ``landing_dir`` in batches of whole files, yielding the stream after each batch."""
    spark = lines_df.sparkSession
    for i in range(num_batches):
        if not is_committed(spark, f"{landing_dir}/{i}"):
            write_table(
                lines_df.filter(
                    F.pmod(F.xxhash64("file_name"), F.lit(num_batches)) == i
                ),
                f"{landing_dir}/{i}",
            )
        elif i + 1 < num_batches:
            # On resume, a later delivery may be partially written and must not be read until it is rewritten.
            continue
        yield spark.readStream.schema(LINE_SCHEMA).parquet(f"{landing_dir}/*")
