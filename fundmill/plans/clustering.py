"""Queries that cluster funds into risk tiers and profile the clusters."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.clustering import pca, tiers
from fundmill.clustering.silhouette import group_silhouettes
from fundmill.clustering.vectors import CLUSTER_FEATURES, fit_standardiser
from fundmill.frames import create_local_df
from fundmill.functions.labels import RISK_NAMES
from fundmill.operators import scaling
from fundmill.operators.cleaning import has_return
from fundmill.operators.updates import is_scorable, get_latest_updates
from fundmill.plans.inputs import (
    fixed_size_result,
    fund_updates,
    many_scans,
    resolve_output_dir,
    read_raw_funds,
    materialise_clean_funds,
    load_tiered_funds,
)
from fundmill.schema import CLUSTER, FUND_KEY, TIER
from fundmill.stages.models import FrozenModel
from fundmill.stages.refit import FROZEN_MODEL, refit_tiers


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's eleven features in their original units, winsorized at the 1st and 99th percentiles."""
    return scaling.winsorize(
        materialise_clean_funds(spark, data_dir, CLUSTER_FEATURES), CLUSTER_FEATURES
    )


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering feature vectors: eleven z-scores per fund, computed after winsorizing 1% of each tail."""
    funds = materialise_clean_funds(spark, data_dir, CLUSTER_FEATURES)
    standardiser = fit_standardiser(funds)
    return standardiser.apply(funds).select(FUND_KEY, *standardiser.columns)


@many_scans
@fixed_size_result
def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best fit's inertia, silhouette and centroids for each k from 2 to 9, to help choose the tier count."""
    return tiers.k_sweep(materialise_clean_funds(spark, data_dir, CLUSTER_FEATURES))


@many_scans
def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Assign each fund to one of ``k`` clusters and return its squared distance to the centroid."""
    assignments = tiers.kmeans_assign(
        materialise_clean_funds(spark, data_dir, CLUSTER_FEATURES), k
    )
    return assignments.select(FUND_KEY, CLUSTER, "squared_distance")


@many_scans
@fixed_size_result
def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fitted cluster with its size, centroid, medians and resulting tier name."""
    funds = materialise_clean_funds(
        spark, data_dir, [*CLUSTER_FEATURES, *tiers.PROFILE_COLUMNS]
    )
    return tiers.learn_tiers(funds, profiled=tiers.PROFILE_COLUMNS).profile


@many_scans
@fixed_size_result
def cluster_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return radar chart data: the mean per cluster and feature, and its position relative to the other clusters."""
    return tiers.cluster_radar(load_tiered_funds(spark, data_dir))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the funds onto two principal components, with each component's explained variance ratio."""
    vectors = cluster_features(spark, data_dir)
    feature_columns = vectors.drop(FUND_KEY).columns
    return pca.pca_projection(vectors, feature_columns).drop(*feature_columns)


@fixed_size_result
def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's loadings on the two principal components of ``pca_projection``."""
    vectors = cluster_features(spark, data_dir).drop(FUND_KEY)
    components, _ = pca.compute_principal_axes(vectors, vectors.columns)
    features = [name.removeprefix("z_") for name in vectors.columns]
    return create_local_df(
        spark,
        zip(features, *components.tolist(), strict=True),
        "feature string, pc1 double, pc2 double",
    )


@fixed_size_result
def risk_level_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well declared risk levels group similar funds: mean silhouette per level and overall (``all``)."""
    funds = materialise_clean_funds(spark, data_dir, ["risk_level", *CLUSTER_FEATURES])
    standardiser = fit_standardiser(funds)
    silhouettes = group_silhouettes(
        standardiser.apply(funds), standardiser.columns, "risk_level", list(RISK_NAMES)
    )
    return silhouettes.withColumnRenamed("group", "risk_group")


def kmeans_from_risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means initialised from the declared risk levels, so that tiers are comparable across runs.

    Initialisation is deterministic, and cluster ``i`` is always seeded from level ``i + 1``.
    """
    assignments = tiers.tiers_from_risk_levels(
        materialise_clean_funds(spark, data_dir, ["risk_level", *CLUSTER_FEATURES])
    )
    return assignments.select(FUND_KEY, CLUSTER, "squared_distance", TIER, "rounds")


@many_scans
def predict_update_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the risk tier of each scorable update using a model fitted only on the baseline funds.

    The model is saved as ``model.json`` and reloaded from that file before it is applied.
    """
    model_path = f"{resolve_output_dir(spark, output_dir)}/{FROZEN_MODEL}"
    FrozenModel.fit(read_raw_funds(spark, data_dir), with_tiers=True).save(
        spark, model_path
    )
    updates = fund_updates(spark, data_dir)
    predictions = FrozenModel.load(spark, model_path).apply(
        updates.filter(is_scorable(updates))
    )
    update_tiers = predictions.select(
        "update_id", FUND_KEY, "composite_return", CLUSTER, TIER, "squared_distance"
    )
    return update_tiers.dropDuplicates(["update_id"])


@many_scans
def refit_risk_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the model on the updated funds and return each fund's tier and whether the frozen model disagrees.

    The new model is saved as ``refitted_model.json`` next to the frozen ``model.json``, which is never modified.
    """
    return refit_tiers(
        read_raw_funds(spark, data_dir),
        fund_updates(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )


@many_scans
def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updated funds per risk tier transition, using the model fitted on the baseline funds.

    A null old or new tier means the fund is not listed, or has no return, on that side of the update.
    """
    raw_funds = read_raw_funds(spark, data_dir)
    latest_updates = get_latest_updates(fund_updates(spark, data_dir))
    model = FrozenModel.fit(raw_funds, with_tiers=True)
    funds_with_updates = raw_funds.filter(has_return(raw_funds)).join(
        latest_updates, FUND_KEY, "left_semi"
    )
    old_tiers = model.apply(funds_with_updates).selectExpr(
        FUND_KEY, f"{TIER} AS old_tier"
    )
    new_tiers = model.apply(
        latest_updates.filter(is_scorable(latest_updates))
    ).selectExpr(FUND_KEY, f"{TIER} AS new_tier")
    transition_counts = (
        old_tiers.join(new_tiers, FUND_KEY, "full")
        .groupBy("old_tier", "new_tier")
        .count()
    )
    return transition_counts.withColumnRenamed("count", "fund_count")
