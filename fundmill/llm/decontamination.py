"""Benchmark decontamination: detect exact and approximate matches of benchmark items in documents."""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.llm.cgk import PassageIndex
from fundmill.llm.words import WordBatch, folded_alphabet, split_words
from fundmill.llm.workers import to_python_strings, build_list_array, apply_text_kernel
from fundmill.scratch import materialise

_LEAKS_SCHEMA = "array<struct<start: long, end: long, item_id: long, distance: long>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds, target recall and index size limits for leak detection.

    Text is tokenized into lowercase runs of letters and digits; each Han or kana character is its
    own word. A document span leaks an item if their word-level edit distance is at most
    ``edit_share`` times the item's word count. Exact matches are always found, and matches at the
    maximum edit distance are found with a recall of at least ``recall``. Items with fewer than
    ``min_words`` words are too short to indicate a leak and are skipped.

    The benchmark is indexed in blocks of about ``block_bytes`` of text. A block is split in half
    until its index fits the broadcast limit ``max_index_bytes``. Each index requires one pass over
    the documents.

    A verbatim quote of 39 or more consecutive words of an item also counts as a leak, regardless of
    the item's length, and is always found. Its distance is the number of omitted words.
    """

    edit_share: float = 0.2
    recall: float = 0.95
    min_words: int = 5
    block_bytes: int = 4 << 20
    max_index_bytes: int = 128 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share < 0.5
            and 0 < self.recall < 1
            and min(self.min_words, self.block_bytes) >= 1
        ):
            raise ValueError(
                "edit_share must lie in [0, 0.5) and recall in (0, 1), and sizes must be positive."
            )


DEFAULT_SEARCH_CONFIG = LeakSearchConfig()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
    text: str = "text",
    name: str = "leaks",
) -> DataFrame:
    """Add an array column ``name`` with ``(start, end, item_id, distance)`` for each leak, ordered by position.

    ``benchmark`` must have an integer ``item_id`` column and a ``text`` column. Candidates are
    generated from CGK embeddings of item-sized windows (see :mod:`fundmill.llm.cgk`), and
    ``distance`` is the exact word-level edit distance.

    Documents are never truncated or shuffled. Rows are processed independently, so duplicate rows
    get identical results. Null or empty texts and an empty benchmark produce empty arrays. Distinct
    items with the same text are all reported, while duplicate benchmark rows are reported once.
    """
    first_search, *remaining_searches = _iter_block_searches(benchmark, config, text)
    result_df = docs.withColumn(name, first_search)
    for block_leaks in remaining_searches:
        temp_column = _temp_column_name(result_df)
        combined_df = materialise(result_df).withColumn(temp_column, block_leaks)
        result_df = combined_df.withColumn(
            name, F.array_sort(F.concat(name, temp_column))
        ).drop(temp_column)
    return result_df


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
    text: str = "text",
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, preserving the input schema."""
    leaks_column = _temp_column_name(docs)
    return (
        find_leaks(docs, benchmark, config, text, leaks_column)
        .filter(F.size(leaks_column) == 0)
        .drop(leaks_column)
    )


def _temp_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))


def _tokenize(texts: list[str]) -> WordBatch:
    return split_words(texts, folded_alphabet("LMN"))


def _iter_block_searches(
    benchmark: DataFrame, config: LeakSearchConfig, text_column: str
) -> Iterator[Column]:
    spark = benchmark.sparkSession
    items_df = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    ((total_bytes,),) = items_df.agg(F.sum(F.octet_length("text"))).collect()
    num_blocks = max(1, math.ceil((total_bytes or 0) / config.block_bytes))
    for block_id in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).filter("text != ''")
        for index in _build_indexes(
            block_df.toArrow().sort_by(
                [("item_id", "ascending"), ("text", "ascending")]
            ),
            config,
        ):
            yield _search_index(spark, spark.sparkContext.broadcast(index), text_column)


def _build_indexes(
    items: pa.Table, config: LeakSearchConfig
) -> Iterator[tuple[PassageIndex, list[int | None]]]:
    """Yield ``(index, item_ids)`` pairs, recursively splitting the items while the pickled index is too large."""
    words = _tokenize(to_python_strings(items["text"]))
    eligible_rows = np.flatnonzero(np.diff(words.bounds) >= config.min_words)
    hashes = words.hashes()
    passages = [hashes[words.bounds[i] : words.bounds[i + 1]] for i in eligible_rows]
    index = PassageIndex(passages, config.edit_share, config.recall, config.seed)
    if len(items) > 1 and len(pickle.dumps(index)) > config.max_index_bytes:
        yield from _build_indexes(items[: len(items) // 2], config)
        yield from _build_indexes(items[len(items) // 2 :], config)
    else:
        yield index, items["item_id"].take(eligible_rows).to_pylist()


def _search_index(
    spark: SparkSession, broadcast_index: Broadcast, text_column: str
) -> Column:
    return apply_text_kernel(
        spark,
        lambda texts: _find_leaks_in_batch(texts, *broadcast_index.value),
        text_column,
        _LEAKS_SCHEMA,
    )


def _find_leaks_in_batch(
    texts: list[str], index: PassageIndex, item_ids: list[int | None]
) -> pa.Array:
    words = _tokenize(texts)
    matches = np.array(
        sorted(index.search(words.hashes(), words.bounds)), np.int64
    ).reshape(-1, 5)
    text_indices, starts, ends, passage_indices, distances = matches.T
    return build_list_array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        start=words.starts[starts],
        end=words.starts[ends - 1] + words.lengths[ends - 1],
        item_id=pa.array([item_ids[i] for i in passage_indices], pa.int64()),
        distance=distances,
    )
