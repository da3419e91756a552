"""Tests for word splitting, match spans, deduplication and sampling, boosted trees and connected components."""

import random
import re
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundmill.frames import create_local_df
from fundmill.llm.columns import running_totals
from fundmill.llm.components import connected_components
from fundmill.llm.rows import deterministic_sample, deduplicate_by_id
from fundmill.llm.spans import find_match_spans
from fundmill.llm.trees import (
    fit_boosted_trees,
    predict_tree_column,
    predict_tree_array,
)
from fundmill.llm.words import folded_alphabet, spaced_alphabet, split_words
from fundmill.llm.workers import CHUNK_BYTES, chunk_by_size, apply_text_kernel
from tests.helpers import evaluate_expression, rows
from tests.llm.corpus import make_keyed_documents, smallest_reachable, with_clashes


def split_into_words(texts: list[str], alphabet: np.ndarray) -> list[list[str]]:
    result = split_words(texts, alphabet)
    spans = [
        slice(start, start + length)
        for start, length in zip(result.starts, result.lengths, strict=True)
    ]
    return [
        [text[span] for span in spans[a:b]]
        for text, (a, b) in zip(texts, pairwise(result.bounds), strict=True)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aAbÉé\0 \t\n\x1c\xa0\N{SEEDLING}", max_size=12), max_size=6))
def test_splits_on_ascii_whitespace_and_hashes_equal_words_equally(texts):
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert split_into_words(texts, spaced_alphabet()) == expected
    lowercased = [word.encode().lower() for text in expected for word in text]
    hashes = split_words(texts, spaced_alphabet()).hashes().tolist()
    assert (
        len(set(lowercased))
        == len(set(hashes))
        == len(set(zip(lowercased, hashes, strict=True)))
    )


def test_folded_alphabet_drops_punctuation_and_splits_unspaced_scripts():
    assert split_into_words(["It’s 4 ÉTÉ—x漢字y"], folded_alphabet("LMN")) == [
        ["It", "s", "4", "ÉTÉ", "x", "漢", "字", "y"]
    ]


def test_chunks_respect_size_limit_unless_single_item_exceeds_it():
    assert list(chunk_by_size(np.array([4, 6, 1, 30, 0, 0]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_running_totals_across_blocks(spark):
    arrays = [list(range(size)) for size in (0, 1, 63, 64, 65, 128, 1000)]
    assert evaluate_expression(spark, running_totals, arrays, "array<int>") == [
        list(accumulate(array)) for array in arrays
    ]


def test_match_spans_use_code_point_offsets(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab=1\n\N{SEEDLING}", k=size))
        for size in (0, 1, 5, 40, 5000)
    ]
    actual = evaluate_expression(
        spark, lambda text: find_match_spans(text, "[ab]+=?(1*)", 1), texts, "string"
    )
    assert actual == [
        [(*match.span(1), match[1]) for match in re.finditer("[ab]+=?(1*)", text)]
        for text in texts
    ]


def test_deduplicates_by_id_and_by_content_when_id_is_null(spark):
    records = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (3, "c"),
        (None, "x"),
        (None, "x"),
        (None, "y"),
    ]
    docs = with_clashes(make_keyed_documents(spark, records))
    deduplicated_df = deduplicate_by_id(docs, "doc_id", "text")
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df.select("doc_id", "text")) == [
        (1, "b"),
        (2, None),
        (3, "c"),
        (None, "x"),
        (None, "y"),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        rows(
            deterministic_sample(
                spark.range(5000, numPartitions=num_partitions), "id", 70
            )
        )
        for num_partitions in (1, 9)
    )
    assert sample_a == sample_b and len(sample_a) == 70
    assert deterministic_sample(spark.range(5), "id", 70).count() == 5


def test_boosted_trees_learn_interaction_and_spark_predictions_match_numpy(spark):
    features = dict(zip("xy", np.random.default_rng(0).random((2, 400)), strict=True))
    labels = ((features["x"] > 0.3) & (features["y"] < 0.6)).astype(float)
    trees = fit_boosted_trees(features, labels, rounds=10, depth=2, rate=0.5)
    margins = sum(predict_tree_array(tree, features) for tree in trees)
    assert ((margins > 0) == labels).all()
    points = [{"x": x, "y": y} for x, y in zip(*features.values(), strict=True)]
    spark_margins = evaluate_expression(
        spark,
        lambda xy: sum(predict_tree_column(t, xy) for t in trees),
        points,
        "struct<x double, y double>",
    )
    assert spark_margins == pytest.approx(margins)


@pytest.mark.parametrize("edges_per_task", [100, 100_000])
def test_connected_components_on_long_path_large_star_and_random_edges(
    spark, edges_per_task
):
    rng = random.Random(1)
    nodes = rng.sample(range(-(10**12), 10**12), 900)
    edges = [
        *pairwise(nodes[:300]),
        *((max(nodes[300:600]), node) for node in nodes[300:600]),
    ]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(150)]
    rng.shuffle(edges)
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long"), edges_per_task
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in smallest_reachable(nodes, edges).items() if pair[0] != pair[1]
    )


def test_worker_batch_size_is_bounded_for_long_texts(spark):
    def compute_max_batch_bytes(batches):
        yield pa.record_batch({"size": [max(batch.nbytes for batch in batches)]})

    texts_df = spark.range(0, 300, 1, 1).selectExpr(
        "concat(id, repeat('x', 100000)) AS text"
    )
    length_col = apply_text_kernel(
        spark, lambda texts: pa.array(map(len, texts), pa.int64()), "text", "long"
    )
    ((max_batch_bytes,),) = (
        texts_df.withColumn("length", length_col)
        .mapInArrow(compute_max_batch_bytes, "size long")
        .collect()
    )
    assert max_batch_bytes < 5 * CHUNK_BYTES
