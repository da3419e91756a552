"""Brute-force reference implementations of the clustering and scoring calculations."""

import numpy as np
import pandas as pd

from fundmill.functions.labels import TIER_NAMES


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.square(vectors - centroid).sum(axis=1) for centroid in centroids]
    )


def z_scores(features: pd.DataFrame, among: pd.DataFrame) -> np.ndarray:
    """Winsorise and standardise features using the quantiles, means and standard deviations of ``among``."""
    lower = among.quantile(0.01)
    upper = among.quantile(0.99)
    winsorised = among.clip(lower, upper, axis=1)
    return (
        (features.clip(lower, upper, axis=1) - winsorised.mean())
        / winsorised.std(ddof=0)
    ).to_numpy()


def run_lloyd_kmeans(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the final centroids and iteration count, converging once the total squared shift is at most 0.0001."""
    for iteration in range(1, 301):
        labels = squared_distances(vectors, centroids).argmin(axis=1)
        new_centroids = np.array(
            [
                vectors[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centroids)
            ]
        )
        if np.square(new_centroids - centroids).sum() <= 1e-4:
            return new_centroids, iteration
        centroids = new_centroids
    return centroids, 300


def lowest_inertia(vectors: np.ndarray, k: int, n_init: int = 10) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = [rng.choice(vectors)]
        while len(centroids) < k:
            min_sq_distances = squared_distances(vectors, centroids).min(axis=1)
            centroids.append(
                rng.choice(vectors, p=min_sq_distances / min_sq_distances.sum())
            )
        inertias.append(
            squared_distances(
                vectors, run_lloyd_kmeans(vectors, np.array(centroids))[0]
            )
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def silhouettes(vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Compute each vector's silhouette coefficient from all pairwise distances."""
    membership = pd.get_dummies(groups).to_numpy()
    distance_sums = np.sqrt(squared_distances(vectors, vectors)) @ membership
    cluster_sizes = membership.sum(axis=0)
    peer_counts = membership @ cluster_sizes - 1
    intra_dist = distance_sums[membership] / np.maximum(peer_counts, 1)
    inter_dist = np.where(membership, np.inf, distance_sums / cluster_sizes).min(axis=1)
    return np.where(
        peer_counts > 0,
        (inter_dist - intra_dist)
        / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300),
        0,
    )


def tier_names(funds: pd.DataFrame, clusters: pd.Series) -> pd.Series:
    """Return each cluster's tier name, ranking clusters by median volatility minus median return."""
    medians = funds.groupby(clusters)[["std_dev", "composite_return"]].median().round(3)
    ranks = (medians.std_dev - medians.composite_return).round(3).rank(method="first")
    return ranks.map(lambda rank: TIER_NAMES[min(int(rank), len(TIER_NAMES)) - 1])


def standard_scores(funds: pd.DataFrame) -> pd.Series:
    """Compute the investment score for cleaned funds."""
    weights = pd.Series(
        dict(
            returns_3yr=30,
            composite_return=20,
            expense_ratio=20,
            sharpe=15,
            alpha=10,
            rari=5,
        )
    )
    features = funds[weights.index].assign(expense_ratio=-funds.expense_ratio)
    lower = features.quantile(0.01)
    upper = features.quantile(0.99)
    scores = (((features - lower) / (upper - lower)).clip(0, 1) @ weights).round(2)
    return scores.where(funds.returns_1yr > 0, (0.8 * scores).round(2))
