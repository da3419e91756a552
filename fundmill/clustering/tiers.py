"""Risk tiers: select k, cluster the funds, and label each cluster by its return relative to risk."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundmill.clustering import kmeans
from fundmill.clustering.kmeans import Clustering
from fundmill.clustering.silhouette import mean_silhouettes
from fundmill.clustering.vectors import (
    VectorDataset,
    distinct_vectors,
    fit_standardiser,
)
from fundmill.frames import cached, create_local_df, existing_columns, to_local
from fundmill.functions.labels import RISK_NAMES, TIER_NAMES, lookup_label
from fundmill.functions.numeric import round_half_even
from fundmill.operators.quantiles import quantiles_by
from fundmill.operators.ranking import add_global_row_number
from fundmill.operators.scaling import Standardiser
from fundmill.schema import CLUSTER, TIER

# Values of k to evaluate, and the number of k-means runs for each of them and for the selected k.
K_CANDIDATES = range(2, 10)
SWEEP_STARTS = 10
FINAL_STARTS = 15

# Columns used to name clusters (by their medians), to profile them, and to compare them on the radar chart.
TIER_NAMING_COLUMNS = ("composite_return", "std_dev")
PROFILE_COLUMNS = (
    *TIER_NAMING_COLUMNS,
    "sharpe",
    "expense_ratio",
    "fund_size_cr",
    "alpha",
    "beta",
)
RADAR_FEATURES = ("composite_return", "sharpe", "expense_ratio", "alpha", "rari")


@dataclass(frozen=True)
class Sweep:
    """The best fit and its mean silhouette for each evaluated k."""

    fits: list[Clustering]
    silhouettes: list[float]

    @classmethod
    def run(
        cls,
        vectors: VectorDataset,
        candidates: Clustering,
        k_values: Sequence[int] = K_CANDIDATES,
    ) -> "Sweep":
        """Fit and score each k that is less than the number of distinct vectors."""
        valid_k_values = sorted(k for k in k_values if k < len(candidates.centres))
        converged_fits = kmeans.fit_starts(
            vectors, candidates, valid_k_values, range(SWEEP_STARTS)
        )
        fits = [kmeans.select_best_fit(converged_fits, k) for k in valid_k_values]
        return cls(fits, mean_silhouettes(vectors, candidates.means, fits))

    @property
    def best_k(self) -> int:
        """The k with the highest silhouette (the smallest on a tie), or 1 if no k could be evaluated."""
        return len(self.fits[np.argmax(self.silhouettes)].centres) if self.fits else 1

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the sweep results as a DataFrame with one row per k."""
        rows = [
            (
                len(fit.centres),
                fit.inertia,
                silhouette,
                len(fit.centres) == self.best_k,
                fit.centres.tolist(),
            )
            for fit, silhouette in zip(self.fits, self.silhouettes, strict=True)
        ]
        schema = "k int, inertia double, silhouette double, is_best boolean, centres array<array<double>>"
        return create_local_df(spark, rows, schema)


@dataclass(frozen=True)
class TierModel:
    """Fitted model that assigns cleaned funds to tiers: a standardiser, plus a name and two centres per cluster.

    A cluster's members are the funds nearest its ``fitted_centres`` entry, and ``centres`` holds
    their means. The two differ by at most the k-means update that remained when fitting stopped.
    """

    standardiser: Standardiser
    centres: list[list[float]]
    names: list[str]
    fitted_centres: list[list[float]]

    def predict(self, funds: DataFrame) -> DataFrame:
        """Add the ``cluster`` with the nearest mean, its name and the ``squared_distance``. Supports streaming."""
        return add_tier_labels(
            _assign_clusters(funds, self.standardiser, self.centres),
            dict(enumerate(self.names)),
        )

    def place_members(self, funds: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but reproduces the exact cluster assignments of the training data."""
        assigned_df = _assign_clusters(
            funds, self.standardiser, self.fitted_centres, self.centres
        )
        return add_tier_labels(assigned_df, dict(enumerate(self.names)))


@dataclass(frozen=True)
class TieringResult:
    """The result of :func:`learn_tiers`.

    Attributes:
        profile: The :func:`cluster_profile` output, one row per cluster, with its size and mean vector.
        model: Assigns new funds to the same tiers by nearest cluster mean.
        sweep: The sweep results used to select k.
    """

    profile: DataFrame
    model: TierModel
    sweep: Sweep

    def label(self, funds: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``risk_cluster_label`` to the funds that the model was trained on."""
        return self.model.place_members(funds).drop("squared_distance")


def k_sweep(funds: DataFrame, k_values: Sequence[int] = K_CANDIDATES) -> DataFrame:
    """Return the inertia, silhouette and centres of the best fit for each k, with the best k flagged."""
    standardiser = fit_standardiser(funds)
    with distinct_vectors(standardiser.apply(funds), standardiser.columns) as vectors:
        return Sweep.run(
            vectors, kmeans.seed_candidates(vectors, max(k_values)), k_values
        ).table(funds.sparkSession)


def kmeans_assign(funds: DataFrame, k: int) -> DataFrame:
    """Fit ``k`` clusters and add each fund's ``cluster`` and its ``squared_distance`` to the cluster mean."""
    standardiser = fit_standardiser(funds)
    with distinct_vectors(standardiser.apply(funds), standardiser.columns) as vectors:
        fit = _fit_final_clustering(vectors, kmeans.seed_candidates(vectors, k), k)
    return _assign_clusters(funds, standardiser, fit.centres, fit.means)


def learn_tiers(
    funds: DataFrame,
    standardiser: Standardiser | None = None,
    k_values: Sequence[int] = K_CANDIDATES,
    profiled: Sequence[str] = TIER_NAMING_COLUMNS,
) -> TieringResult:
    """Cluster cleaned funds using the k with the highest silhouette, and name the clusters.

    The cluster profile includes the medians of the ``profiled`` columns.
    """
    standardiser = standardiser or fit_standardiser(funds)
    with distinct_vectors(standardiser.apply(funds), standardiser.columns) as vectors:
        candidates = kmeans.seed_candidates(vectors, max(k_values))
        sweep = Sweep.run(vectors, candidates, k_values)
        fit = _fit_final_clustering(vectors, candidates, sweep.best_k, sweep.fits)

    means = fit.means.tolist()
    cluster_rows = [
        (cluster_id, int(size), means[cluster_id])
        for cluster_id, size in enumerate(fit.sizes)
    ]
    clusters = create_local_df(
        funds.sparkSession,
        cluster_rows,
        f"{CLUSTER} int, fund_count bigint, centre array<double>",
    )
    profile = cluster_profile(
        _assign_clusters(funds, standardiser, fit.centres), clusters, profiled
    )
    tier_names = get_tier_names(profile)
    model = TierModel(
        standardiser,
        means,
        [tier_names[cluster_id] for cluster_id in range(len(means))],
        fit.centres.tolist(),
    )
    return TieringResult(profile, model, sweep)


def tiers_from_risk_levels(funds: DataFrame) -> DataFrame:
    """Run k-means initialised from the mean of each declared risk level; level ``i + 1`` seeds cluster ``i``.

    Adds ``cluster``, ``squared_distance``, the tier name, and the iteration count as ``rounds``.
    Returns no rows if no fund has an integer risk level from 1 to 6.
    """
    standardiser = fit_standardiser(funds)
    columns = standardiser.columns
    scaled_df = standardiser.apply(funds)
    level_means_df = (
        scaled_df.filter(F.col("risk_level").isin(*RISK_NAMES))
        .groupBy("risk_level")
        .avg(*columns)
    )
    level_means = np.array(sorted(level_means_df.collect())).reshape(
        -1, len(columns) + 1
    )
    with distinct_vectors(scaled_df, columns) as vectors:
        fit, iterations = kmeans.refine_centres(vectors, level_means[:, 1:])

    cluster_ids = [int(level) - 1 for level in level_means[:, 0]]
    assigned_df = _assign_clusters(
        funds.filter(F.lit(bool(cluster_ids))), standardiser, fit.centres
    )
    clustered = assigned_df.withColumn(
        CLUSTER, F.lit(cluster_ids or [0])[F.col(CLUSTER)]
    )
    non_empty_clusters = [
        (cluster_id,)
        for cluster_id, size in zip(cluster_ids, fit.sizes, strict=True)
        if size
    ]
    tier_names = get_tier_names(
        cluster_profile(
            clustered,
            create_local_df(funds.sparkSession, non_empty_clusters, f"{CLUSTER} int"),
        )
    )
    return add_tier_labels(clustered, tier_names).withColumn(
        "rounds", F.lit(iterations)
    )


def _fit_final_clustering(
    vectors: VectorDataset,
    candidates: Clustering,
    k: int,
    sweep_fits: Sequence[Clustering] = (),
) -> Clustering:
    """Return the best of the final k-means runs, reusing the sweep's results instead of repeating its runs."""
    k = min(k, len(candidates.centres))
    if k == 0:
        return candidates
    run_ids = range(SWEEP_STARTS if sweep_fits else 0, FINAL_STARTS)
    return kmeans.select_best_fit(
        [*sweep_fits, *kmeans.fit_starts(vectors, candidates, [k], run_ids)], k
    )


def _assign_clusters(
    funds: DataFrame,
    standardiser: Standardiser,
    centres: Sequence,
    reference_points: Sequence | None = None,
) -> DataFrame:
    return kmeans.assign(
        standardiser.apply(funds), standardiser.columns, centres, reference_points
    ).drop(*standardiser.columns)


def cluster_profile(
    clustered: DataFrame,
    clusters: DataFrame,
    columns: Sequence[str] = TIER_NAMING_COLUMNS,
) -> DataFrame:
    """Add exact per-cluster medians and the :func:`assign_risk_tiers` columns to a small DataFrame of clusters."""
    columns = existing_columns(clustered, [*TIER_NAMING_COLUMNS, *columns])
    cluster_rows = clusters.collect()
    with cached(clustered.select(CLUSTER, *columns)) as members_df:
        medians = quantiles_by(
            members_df, columns, [0.5], CLUSTER, [row[CLUSTER] for row in cluster_rows]
        )
    median_columns = [f"median_{name}" for name in columns]
    profile = create_local_df(
        clustered.sparkSession,
        [
            (*row, *(medians[row[CLUSTER]][name][0] for name in columns))
            for row in cluster_rows
        ],
        ", ".join(
            [clusters.schema.toDDL(), *(f"{name} double" for name in median_columns)]
        ),
    )
    return to_local(
        assign_risk_tiers(
            profile.withColumns(
                {name: round_half_even(F.col(name), 3) for name in median_columns}
            )
        )
    )


def assign_risk_tiers(
    medians: DataFrame, tier_names: Sequence[str] = TIER_NAMES
) -> DataFrame:
    """Rank clusters by median volatility minus median return, and assign tier names by rank.

    A null or missing median is treated as 0. If there are more clusters than names, the rest share the last name.
    """

    def median_or_zero(name: str):
        return F.coalesce(name, F.lit(0.0)) if name in medians.columns else F.lit(0.0)

    risk_score = median_or_zero("median_std_dev") - median_or_zero(
        "median_composite_return"
    )
    scored_df = medians.withColumn("risk_score", round_half_even(risk_score, 3))
    position = F.col("tier_position").cast("int")
    return add_global_row_number(
        scored_df, ["risk_score", CLUSTER], "tier_position"
    ).withColumns(
        {
            "tier_position": position,
            TIER: F.element_at(
                F.lit(list(tier_names)), F.least(position, F.lit(len(tier_names)))
            ),
        }
    )


def get_tier_names(profile: DataFrame) -> dict[int, str]:
    """Return the mapping of cluster ID to tier name from a :func:`cluster_profile` result."""
    return dict(profile.select(CLUSTER, TIER).collect())


def add_tier_labels(clustered: DataFrame, tier_names: Mapping[int, str]) -> DataFrame:
    """Add each cluster's tier name as ``risk_cluster_label``, or null for an unknown cluster."""
    return clustered.withColumn(TIER, lookup_label(F.col(CLUSTER), tier_names))


def cluster_radar(
    clustered: DataFrame, features: Sequence[str] = RADAR_FEATURES
) -> DataFrame:
    """Return each feature's mean per cluster, both raw and min-max scaled across clusters."""
    features = existing_columns(clustered, features)
    means_df = clustered.groupBy(CLUSTER).agg(
        F.count("*").alias("fund_count"), *(F.avg(f).alias(f) for f in features)
    )
    feature_window = Window.partitionBy("feature")
    min_mean = F.min("mean_value").over(feature_window)
    max_mean = F.max("mean_value").over(feature_window)
    return means_df.unpivot(
        [CLUSTER, "fund_count"], features, "feature", "mean_value"
    ).select(
        CLUSTER,
        "feature",
        "fund_count",
        "mean_value",
        ((F.col("mean_value") - min_mean) / (max_mean - min_mean + 1e-9)).alias(
            "scaled_value"
        ),
    )
