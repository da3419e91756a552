"""Tests that partitioning large vector datasets into spatial regions saves work without changing the clusters."""

from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from fundmill.clustering import kernels, kmeans, silhouette
from fundmill.clustering.tiers import Sweep
from fundmill.clustering.vectors import REGIONS, distinct_vectors
from tests import brute_force


@pytest.fixture
def laid_out(spark, monkeypatch):
    """Return a factory that loads an array's distinct vectors with region partitioning forced on or off."""

    def load_vectors(
        points: np.ndarray, in_regions: bool = True, num_regions: int = 200
    ):
        monkeypatch.setattr(
            "fundmill.clustering.vectors.FEWEST_IN_REGIONS", 1 if in_regions else np.inf
        )
        monkeypatch.setattr("fundmill.clustering.vectors.REGIONS", num_regions)
        pdf = pd.DataFrame(points).add_prefix("x")
        return distinct_vectors(spark.createDataFrame(pdf), list(pdf))

    return load_vectors


def generate_mixed_points(size: int = 3000) -> np.ndarray:
    """Generate a mix of high-, low- and zero-variance clusters with extreme outliers."""
    rng = np.random.default_rng(1)
    groups = np.arange(size) % 5
    scales = np.array([1, 0.5, 0.1, 0.001, 0])[groups, None]
    return 2 * rng.normal(size=(5, 4))[groups] + scales * rng.standard_t(3, (size, 4))


def test_region_partitioning_does_not_change_seeds_or_fits(laid_out):
    results = []
    for in_regions in (False, True):
        with laid_out(generate_mixed_points(), in_regions, REGIONS) as vectors:
            assert vectors.in_regions == in_regions
            seeds = kmeans.seed_candidates(vectors)
            results.append((seeds, Sweep.run(vectors, seeds, [2, 4, 7])))
    (baseline_seeds, baseline), (seeds, sweep) = results
    assert np.array_equal(seeds.centres, baseline_seeds.centres) and np.array_equal(
        seeds.sizes, baseline_seeds.sizes
    )
    for fit, expected in zip(sweep.fits, baseline.fits, strict=True):
        assert np.array_equal(
            fit.sizes, expected.sizes
        ) and fit.centres == pytest.approx(expected.centres, abs=1e-12)
    assert sweep.best_k == baseline.best_k and sweep.silhouettes == pytest.approx(
        baseline.silhouettes, abs=0.002
    )


def test_each_vector_has_one_region_and_skewed_region_is_split_across_partitions(
    laid_out,
):
    points = np.concatenate([5 + 1e-12 * np.arange(30_000), np.arange(2000) / 1000])[
        :, None
    ]
    with laid_out(points) as vectors:
        partitions = vectors.blocks.glom().collect()
    blocks = [block for part in partitions for block in part]
    assert all(len(set(block[1])) == 1 for block in blocks)
    assert np.array_equal(np.sort(np.hstack(blocks)[2]), np.sort(points[:, 0]))
    assert max(
        sum(block.shape[1] for block in part) for part in partitions
    ) <= 1.25 * len(points) / len(partitions)


def test_silhouettes_are_within_regional_bounds_for_any_number_of_close_cells(
    laid_out, monkeypatch
):
    monkeypatch.setattr(silhouette, "CLOSE_CELLS", (1, 20, 10_000))
    points = generate_mixed_points()
    groups = brute_force.squared_distances(points, points[:7]).argmin(axis=1)
    exact = (
        pd.Series(brute_force.silhouettes(points, groups))
        .groupby(groups)
        .sum()
        .to_numpy()
    )
    with laid_out(points) as vectors:
        attempts = list(
            silhouette._regional_silhouette_sums(
                vectors, partial(kernels.by_centres, candidates=[points[:7]]), [7]
            )
        )
    for counts, lower, estimate, upper in attempts:
        assert np.array_equal(counts, np.bincount(groups))
        assert (np.diff([lower, exact, upper], axis=0) >= -1e-6 * counts).all()
        assert estimate.sum() == pytest.approx(exact.sum(), abs=0.02 * len(points))
    assert (
        np.diff([(upper - lower).sum() for _, lower, _, upper in attempts]) < 0
    ).all()


@pytest.mark.parametrize(("error", "meets_all"), [(0.02, False), (2e-5, True)])
def test_falls_back_to_all_cells_only_if_regional_bounds_are_too_loose(
    laid_out, monkeypatch, error, meets_all
):
    calls = []
    original_sums = silhouette._silhouette_sums
    monkeypatch.setattr(
        silhouette,
        "_silhouette_sums",
        lambda *args: calls.append(1) or original_sums(*args),
    )
    monkeypatch.setattr(silhouette, "OVERALL_ERROR", error)
    points = generate_mixed_points()
    exact = brute_force.silhouettes(
        points, brute_force.squared_distances(points, points[:5]).argmin(axis=1)
    )
    with laid_out(points) as vectors:
        actual = silhouette.mean_silhouettes(
            vectors, points[:600], kmeans.measure(vectors, [points[:5]])
        )
    assert (
        actual == pytest.approx([exact.mean()], abs=error) and bool(calls) == meets_all
    )


def test_distance_sums_skip_groups_that_cannot_affect_the_silhouette(monkeypatch):
    rng, k_values = np.random.default_rng(5), [2, 10]
    centres = np.outer(np.arange(10) ** 2, np.ones(3))
    region_ids = np.arange(900) % 9
    points = centres[region_ids] + 0.1 * rng.normal(size=(len(region_ids), 3))
    full_block = np.vstack([np.ones(len(region_ids)), region_ids, points.T])
    blocks = [full_block[:, region_ids == region] for region in range(9)]
    grouper = partial(kernels.by_centres, candidates=[centres[[1, 7]], centres])
    groupings = grouper(full_block)
    scores = np.concatenate(
        [brute_force.silhouettes(points, groups) for groups in groupings]
    )
    exact = np.bincount(groupings.ravel(), scores, sum(k_values))

    group_counts = []
    original_sums = kernels._estimated_sums
    monkeypatch.setattr(
        kernels,
        "_estimated_sums",
        lambda *args: group_counts.append(len(args[1])) or original_sums(*args),
    )
    vectors = SimpleNamespace(
        dimensions=3,
        fold=lambda kernel, combine=np.add: reduce(combine, map(kernel, blocks)),
    )
    counts, lower, estimate, upper = next(
        silhouette._regional_silhouette_sums(vectors, grouper, k_values)
    )
    assert (np.diff([lower, exact, upper], axis=0) >= -1e-6 * counts).all()
    assert estimate == pytest.approx(exact, rel=0.005) and group_counts == [4] * len(
        blocks
    )


def generate_neighbour_points(size: int = 5000) -> np.ndarray:
    rng = np.random.default_rng(2)
    return np.vstack(
        [
            rng.integers(1, 4, size),
            np.zeros(size),
            0.5 + 0.05 * rng.normal(size=(4, size)),
        ]
    )


def test_regional_moments_prunes_centres_far_from_the_block(monkeypatch):
    rng = np.random.default_rng(3)
    block = generate_neighbour_points()
    candidates = [2 * rng.normal(size=(k, 4)) for k in range(2, 10) for _ in range(10)]
    expected = kernels.cluster_moments(block, candidates)
    centre_counts = []
    original_moments = kernels._nearest_moments
    monkeypatch.setattr(
        kernels,
        "_nearest_moments",
        lambda *args: centre_counts.append(len(args[2])) or original_moments(*args),
    )
    assert kernels.regional_moments(
        block, kernels.stack_centres(candidates)
    ) == pytest.approx(expected, rel=1e-12)
    assert 0 < sum(centre_counts) < len(expected) / 4


def test_weighted_sampling_prunes_vectors_that_cannot_be_selected(monkeypatch):
    block = generate_neighbour_points()
    centres = np.random.default_rng(4).normal(size=(100, 4))
    partial_samples = [
        kernels.race(chunk, centres, 20, 42, None)
        for chunk in np.array_split(block, 100, axis=1)
    ]
    vector_counts = []
    original_nearest = kernels.nearest
    monkeypatch.setattr(
        kernels,
        "nearest",
        lambda chunk, points: vector_counts.append(chunk.shape[1])
        or original_nearest(chunk, points),
    )
    assert np.array_equal(
        kernels.race(block, centres, 20, 42, None)[1],
        kernels.earliest(*partial_samples, size=20)[1],
    )
    assert sum(vector_counts) < block.shape[1] / 10
