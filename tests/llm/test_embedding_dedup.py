"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fundmill.frames import create_local_df
from fundmill.llm.embedding_dedup import (
    Axes,
    find_similar_pairs,
    find_near_duplicate_vectors,
)
from fundmill.llm.queries import dedup_embeddings
from tests.helpers import rows
from tests.llm.corpus import smallest_reachable, with_clashes

SCHEMA = "vec_id long, embedding array<double>"


def linked_pairs(vectors: np.ndarray, threshold: float) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    pairs = linked_pairs(vectors, 0.9)
    roots = smallest_reachable(range(len(vectors)), pairs)
    degrees = np.bincount(pairs.ravel(), minlength=len(vectors))
    return [
        (vec_id, degrees[vec_id], root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def make_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(count // 4, dimensions))
    noisy_vectors = rng.choice(centroids, count) + rng.normal(
        0, 0.35, (count, dimensions)
    )
    return (
        noisy_vectors * 0.93 ** np.arange(dimensions) * rng.uniform(0.1, 10, (count, 1))
    )


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(1, 0.9), (3, 0.99), (24, 0.9), (200, 0.5)]
)
def test_early_pruning_finds_all_pairs_even_with_poorly_fitted_axes(
    dimensions, threshold
):
    vectors = make_clustered_vectors(1200, dimensions)
    all_indices = np.arange(1200)
    for axes in (Axes.fit(vectors), Axes.fit(vectors[:2])):
        pairs = np.hstack(
            list(find_similar_pairs(vectors, all_indices, all_indices, axes, threshold))
        ).T
        assert sorted(pairs.tolist()) == linked_pairs(vectors, threshold).tolist()


def test_matches_brute_force_with_many_tiles_and_exact_duplicates(spark, as_if_large):
    vectors = make_clustered_vectors(900, 16)
    vectors[::3] = vectors[1]
    result_df = find_near_duplicate_vectors(
        create_local_df(spark, enumerate(vectors.tolist()), SCHEMA), tile_values=50 * 16
    )
    assert sorted(result_df.collect()) == brute_force_dedup(vectors)


def test_matches_brute_force_on_sample_embeddings(spark, corpus):
    vectors = np.array(
        pq.read_table(f"{corpus}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert sorted(dedup_embeddings(spark, corpus).collect()) == brute_force_dedup(
        vectors
    )


def test_invalid_extreme_and_borderline_vectors_and_duplicate_rows(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    similar = [
        [1e300, 2e300],
        [1e-310, 2e-310],
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
    ]
    dissimilar = [[9 - 1e-12, -3.0, -3.0, -1.0], [1.0, 2.0, 0.0]]
    records = [
        *enumerate([*similar, *dissimilar, *invalid]),
        (0, similar[0]),
        (None, similar[0]),
    ]
    result_df = find_near_duplicate_vectors(
        with_clashes(create_local_df(spark, records, SCHEMA), "vector", "n_links")
    )
    expected = [(0, 1, 0, True), (1, 1, 0, False), (2, 1, 2, True), (3, 1, 2, False)]
    assert rows(result_df) == sorted(
        [*expected, *((vec_id, 0, vec_id, True) for vec_id in [*range(4, 18), None])],
        key=repr,
    )


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_local_df(spark, [], SCHEMA)).collect() == []
    )
