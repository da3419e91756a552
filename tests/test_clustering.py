"""Tests for k-means, silhouette scores and PCA against brute-force references, and for the risk tier tables."""

import subprocess
import sys
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fundmill.clustering import kernels, kmeans, tiers
from fundmill.clustering.silhouette import group_silhouettes
from fundmill.clustering.vectors import (
    CLUSTER_FEATURES,
    VectorDataset,
    distinct_vectors,
)
from fundmill.frames import create_local_df
from fundmill.functions.labels import RISK_NAMES, TIER_NAMES
from fundmill.plans.clustering import kmeans_clusters
from tests import brute_force
from tests.comparison import assert_same_rows, run_reference_sql
from tests.helpers import column, physical_plan, rows

MODEL_QUERIES = [
    "score_funds",
    "k_sweep",
    "kmeans_clusters",
    "cluster_profile",
    "pca_projection",
    "pca_loadings",
    "risk_level_silhouette",
    "kmeans_from_risk_levels",
    "predict_update_tiers",
]
QUERIES_WITH_TIERS = [
    "export_marts",
    "export_report",
    "fact_funds",
    "agg_top50",
    "agg_top30",
    "labelled_top50",
    "tier_migration",
    "leaderboard",
    "cluster_radar",
    "agg_risk_cluster",
    "report_risk_cluster",
    "report_top_funds",
    "tier_by_declared_risk",
]


class ClusteringCase:
    """A test dataset with its query results and the cleaned funds and feature vectors from the reference SQL."""

    def __init__(self, answers, dataset: str):
        answers.prepare(dataset, MODEL_QUERIES)
        self.answers, self.tables = answers, dataset
        self.funds = self.stated("scored_funds")
        self.vectors = self.stated("cluster_features").to_numpy()
        self.scored = self.answer("score_funds", "fund_key")

    def stated(self, name: str, key: str = "fund_key") -> pd.DataFrame:
        return (
            run_reference_sql(self.answers.folders[self.tables], name)
            .to_pandas()
            .set_index(key)
            .sort_index()
        )

    def answer(self, name: str, key) -> pd.DataFrame:
        return self.answers.frame(self.tables, name, key)

    def cluster_means(self, clusters: pd.Series) -> np.ndarray:
        return pd.DataFrame(self.vectors).groupby(clusters.to_numpy()).mean().to_numpy()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def case(request, answers) -> ClusteringCase:
    return ClusteringCase(answers, request.param)


@pytest.fixture(scope="module")
def awkward(answers) -> ClusteringCase:
    answers.prepare("awkward", QUERIES_WITH_TIERS)
    return ClusteringCase(answers, "awkward")


def assert_good_clustering(
    case: ClusteringCase, clusters: pd.Series, k: int
) -> np.ndarray:
    assert set(clusters) == set(range(k))
    distances = brute_force.squared_distances(
        case.vectors, case.cluster_means(clusters)
    )
    assigned_distances = distances[np.arange(len(clusters)), clusters]
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert assigned_distances.sum() <= 1.05 * brute_force.lowest_inertia(
        case.vectors, k
    )
    return assigned_distances


def test_k_sweep_inertia_and_silhouette_match_brute_force(case):
    sweep = case.answer("k_sweep", "k")
    assert list(sweep.index) == list(range(2, 10))
    assert list(sweep.index[sweep.is_best]) == [sweep.silhouette.idxmax()]
    for k, fit in sweep.iterrows():
        distances = brute_force.squared_distances(case.vectors, fit.centres)
        assert len(set(distances.argmin(axis=1))) == k
        assert fit.inertia == pytest.approx(distances.min(axis=1).sum())
        assert fit.inertia <= 1.1 * brute_force.lowest_inertia(case.vectors, k)
        exact = brute_force.silhouettes(case.vectors, distances.argmin(axis=1))
        assert fit.silhouette == pytest.approx(exact.mean(), abs=0.01)


def test_kmeans_with_fixed_k(case):
    actual = case.answer("kmeans_clusters", "fund_key")
    assert actual.squared_distance.to_numpy() == pytest.approx(
        assert_good_clustering(case, actual.cluster, 5), abs=1e-9
    )


def test_score_funds_uses_best_k_and_matches_reference_scores(case):
    assert_good_clustering(
        case, case.scored.cluster, case.answer("k_sweep", "k").silhouette.idxmax()
    )
    tier_names = brute_force.tier_names(case.funds, case.scored.cluster)
    assert (case.scored.risk_cluster_label == case.scored.cluster.map(tier_names)).all()
    scores = case.scored.drop(columns=["cluster", "risk_cluster_label"])
    pd.testing.assert_frame_equal(scores, case.funds[scores.columns])


def test_cluster_profile_matches_scored_clusters(case):
    profile = case.answer("cluster_profile", "cluster")
    funds_by_cluster = case.funds.groupby(case.scored.cluster)
    assert list(profile.fund_count) == list(funds_by_cluster.size())
    assert np.stack(profile.centre) == pytest.approx(
        case.cluster_means(case.scored.cluster)
    )
    medians = funds_by_cluster[list(tiers.PROFILE_COLUMNS)].median().to_numpy()
    assert profile.filter(like="median_").to_numpy() == pytest.approx(
        medians, abs=0.00050001
    )
    assert list(profile.risk_cluster_label) == list(
        brute_force.tier_names(case.funds, case.scored.cluster)
    )


def test_pca_matches_svd(case):
    actual = case.answer("pca_projection", "fund_key")
    _, singular_values, components = np.linalg.svd(case.vectors, full_matrices=False)
    for index, component in enumerate(components[:2]):
        signed_component = component * np.sign(component[np.abs(component).argmax()])
        assert actual[f"pc{index + 1}"].to_numpy() == pytest.approx(
            case.vectors @ signed_component, abs=1e-9
        )
        loadings = case.answer("pca_loadings", "feature").loc[
            list(CLUSTER_FEATURES), f"pc{index + 1}"
        ]
        assert loadings.to_numpy() == pytest.approx(signed_component)
        variance_ratio = singular_values[index] ** 2 / np.square(singular_values).sum()
        assert actual[f"pc{index + 1}_variance_ratio"].to_numpy() == pytest.approx(
            variance_ratio
        )


def test_risk_level_silhouettes_match_brute_force(case):
    has_risk_level = case.funds.risk_level.isin(RISK_NAMES)
    levels = case.funds.risk_level[has_risk_level].astype(int).astype(str).to_numpy()
    exact = pd.Series(brute_force.silhouettes(case.vectors[has_risk_level], levels))
    actual = case.answer("risk_level_silhouette", "risk_group")
    assert dict(actual.fund_count) == {
        **exact.groupby(levels).size(),
        "all": len(exact),
    }
    assert dict(actual.silhouette) == pytest.approx(
        {**exact.groupby(levels).mean(), "all": exact.mean()}, abs=0.01
    )


def test_kmeans_from_risk_levels_matches_lloyds_algorithm(case):
    initial_centres = np.array(
        [
            case.vectors[case.funds.risk_level == level].mean(axis=0)
            for level in RISK_NAMES
        ]
    )
    centres, iterations = brute_force.run_lloyd_kmeans(case.vectors, initial_centres)
    distances = brute_force.squared_distances(case.vectors, centres)
    actual = case.answer("kmeans_from_risk_levels", "fund_key")
    assert set(actual["rounds"]) == {iterations}
    assert (actual.cluster == distances.argmin(axis=1)).all()
    assert actual.squared_distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )
    assert (
        actual.risk_cluster_label
        == actual.cluster.map(brute_force.tier_names(case.funds, actual.cluster))
    ).all()


def test_every_scorable_update_is_assigned_a_tier(case):
    actual = case.answer("predict_update_tiers", "update_id")
    scored = case.stated("stream_score_updates", "update_id")
    pd.testing.assert_frame_equal(
        actual[["fund_key", "composite_return"]],
        scored[["fund_key", "composite_return"]],
    )
    tier_names = case.answer("cluster_profile", "cluster").risk_cluster_label
    assert (actual.risk_cluster_label == actual.cluster.map(tier_names)).all()

    updates = case.stated("update_features", "update_id").groupby("update_id").first()
    features = pd.DataFrame(map(dict, updates.numbers), updates.index).join(
        updates[["composite_return", "rari"]]
    )
    features["net_return"] = features.composite_return - features.expense_ratio
    vectors = brute_force.z_scores(
        features[list(CLUSTER_FEATURES)], among=case.funds[list(CLUSTER_FEATURES)]
    )
    distances = brute_force.squared_distances(
        vectors, case.cluster_means(case.scored.cluster)
    )
    assert (actual.cluster == distances.argmin(axis=1)).all()
    assert actual.squared_distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-6
    )


def test_fact_table_and_top50_match_scored_funds(awkward, answers, folders):
    fact_table = answers.table("awkward", "fact_funds").drop_columns(
        ["cluster", "risk_cluster_label"]
    )
    assert_same_rows(
        fact_table,
        run_reference_sql(folders["awkward"], "scored_funds").select(
            fact_table.column_names
        ),
    )
    facts = awkward.answer("fact_funds", "fund_id")
    top50 = awkward.answer("agg_top50", "top50_rank")
    assert list(facts.cluster) == list(awkward.scored.cluster)
    assert list(top50.index) == list(range(1, len(top50) + 1)) and len(top50) > 50
    expected = facts[facts.is_top50].sort_values(
        "investment_score", ascending=False, kind="stable"
    )
    pd.testing.assert_frame_equal(top50.set_index("fund_id"), expected)


def test_top50_labels_are_computed_over_all_funds(awkward):
    labels = awkward.stated("risk_return_labels").set_axis(awkward.funds.fund_id)
    expected = awkward.answer("agg_top50", "fund_id").join(labels)
    pd.testing.assert_frame_equal(awkward.answer("labelled_top50", "fund_id"), expected)


def test_tier_migration_compares_current_tier_with_latest_update(awkward):
    latest_updates = awkward.stated("valid_updates").query("age == 1")
    nearest = brute_force.squared_distances(
        awkward.vectors, awkward.cluster_means(awkward.scored.cluster)
    ).argmin(1)
    old_tiers = (
        awkward.answer("cluster_profile", "cluster")
        .risk_cluster_label[nearest]
        .set_axis(awkward.funds.index)
    )
    new_tiers = awkward.answer("predict_update_tiers", "update_id").risk_cluster_label
    expected = Counter(
        (old_tiers.get(key), new_tiers.get(update_id))
        for key, update_id in latest_updates.update_id.items()
    )
    del expected[None, None]
    actual = awkward.answers.table("awkward", "tier_migration").to_pylist()
    assert {
        (row["old_tier"], row["new_tier"]): row["fund_count"] for row in actual
    } == expected


def test_top30_score_uses_min_max_scaling_without_penalty(awkward):
    weights = dict(
        composite_return=30,
        sharpe=25,
        alpha=15,
        expense_ratio=15,
        rari=10,
        return_consistency=5,
    )
    features = awkward.funds[list(weights)].assign(
        expense_ratio=lambda pdf: -pdf.expense_ratio
    )
    scaled = (features - features.min()) / (features.max() - features.min())
    scores = (scaled @ pd.Series(weights)).round(2).set_axis(awkward.funds.fund_id)
    expected = scores[scores.rank(method="min", ascending=False) <= 30]
    assert dict(
        awkward.answer("agg_top30", "fund_id").investment_score
    ) == pytest.approx(dict(expected))


def test_leaderboard_and_top_funds_report_include_tiers(awkward):
    ranked = awkward.scored.sort_values(
        "investment_score", ascending=False, kind="stable"
    )
    leaderboard = awkward.answer("leaderboard", "rank")
    report = awkward.answer("report_top_funds", "rank")
    assert dict(zip(leaderboard.fund_key, leaderboard.cluster, strict=True)) == dict(
        ranked.cluster.head(20)
    )
    assert (leaderboard.short_name == leaderboard.scheme_name.str[:48]).all()
    assert list(report.risk_cluster_label) == list(
        ranked.risk_cluster_label[ranked.is_top50]
    )


def test_tier_summaries(awkward):
    tier = awkward.scored.risk_cluster_label
    metric_cols = [
        "composite_return",
        "std_dev",
        "sharpe",
        "expense_ratio",
        "investment_score",
    ]
    means = awkward.funds.groupby(tier)[metric_cols].mean()
    mart, report = (
        awkward.answer(name, "risk_cluster_label")
        for name in ("agg_risk_cluster", "report_risk_cluster")
    )
    assert mart.filter(like="avg_").to_numpy() == pytest.approx(
        means.to_numpy(), abs=0.00050001
    )
    pd.testing.assert_frame_equal(report.drop(columns="position"), mart)
    assert report.sort_values("position").avg_score.is_monotonic_decreasing

    declared_risk = awkward.funds.risk_level.map(RISK_NAMES).fillna("Unknown")
    crosstab = awkward.answer(
        "tier_by_declared_risk", ["risk_cluster_label", "sebi_risk_label"]
    )
    assert dict(crosstab.share_of_tier) == pytest.approx(
        dict(declared_risk.groupby(tier).value_counts(normalize=True))
    )


def test_cluster_radar_min_max_scales_cluster_means(awkward):
    means = awkward.funds.groupby(awkward.scored.cluster)[
        list(tiers.RADAR_FEATURES)
    ].mean()
    scaled = (means - means.min()) / (means.max() - means.min() + 1e-9)
    radar = awkward.answer("cluster_radar", ["cluster", "feature"])
    assert dict(radar.scaled_value) == pytest.approx(dict(scaled.stack()))


def test_exports_account_for_every_fund(awkward):
    marts = awkward.answer("export_marts", "table_name")
    report = awkward.answer("export_report", "sheet_no")
    full_marts = [
        "fact_funds",
        "dim_category",
        "dim_amc",
        "agg_risk_cluster",
        "agg_sip_lumpsum",
        "agg_fund_type_volume",
    ]
    assert len(marts) == 9 and set(marts.fund_total[full_marts]) == {len(awkward.funds)}
    assert list(marts.column_count[full_marts]) == [32, 11, 8, 7, 5, 6]
    assert (
        marts.row_count["agg_top50"]
        == report.row_count[1]
        == awkward.funds.is_top50.sum()
    )
    assert list(report.column_count) == [14, 9, 8, 8]
    assert list(report.first_entry) == [
        awkward.stated("top_funds", "rank").scheme_name[1],
        awkward.stated("report_category", "position").category[1],
        awkward.stated("report_amc", "position").amc_name[1],
        awkward.answer("report_risk_cluster", "position").risk_cluster_label[1],
    ]


def test_identical_funds_form_a_single_cluster(answers):
    sparse = ClusteringCase(answers, "sparse")
    assert (
        sparse.answer("k_sweep", "k").empty
        and sparse.answer("kmeans_from_risk_levels", "fund_key").empty
    )
    assert (
        set(sparse.scored.cluster)
        == set(sparse.answer("kmeans_clusters", "fund_key").cluster)
        == {0}
    )
    assert set(
        sparse.answer("predict_update_tiers", "update_id").risk_cluster_label
    ) == {TIER_NAMES[0]}
    assert not sparse.answer("pca_projection", "fund_key").to_numpy().any()


def test_empty_input_produces_no_clusters(answers):
    answers.prepare("empty", MODEL_QUERIES)
    row_counts = {name: answers.table("empty", name).num_rows for name in MODEL_QUERIES}
    assert row_counts == {
        **dict.fromkeys(MODEL_QUERIES, 0),
        "risk_level_silhouette": 1,
        "pca_loadings": 11,
    }


def test_fit_recovers_from_cache_eviction_before_every_pass(
    spark, answers, folders, monkeypatch
):
    def evict_then_fold(*args):
        block_manager_master = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
        )
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)
            evicted_ids.append(rdd_id)
        return original_fold(*args)

    expected = answers.table("sample", "kmeans_clusters")
    evicted_ids = []
    original_fold = VectorDataset.fold
    monkeypatch.setattr(VectorDataset, "fold", evict_then_fold)
    assert_same_rows(kmeans_clusters(spark, folders["sample"]).toArrow(), expected)
    assert evicted_ids


def test_rows_are_converted_once_across_multiple_passes(spark, monkeypatch):
    df = spark.range(2000).selectExpr("id / 2000 AS x")
    converted_rows = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(df).mapInArrow

    def count_rows(batches):
        for batch in batches:
            converted_rows.add(batch.num_rows)
            yield batch

    def counting_map_in_arrow(self, func, schema):
        return original_map_in_arrow(
            self, lambda batches: func(count_rows(batches)), schema
        )

    monkeypatch.setattr(type(df), "mapInArrow", counting_map_in_arrow)
    with distinct_vectors(df, ["x"]) as vectors:
        assert kmeans.seed_candidates(vectors).sizes.sum() == 2000
    assert converted_rows.value == 2000


def test_blocks_are_cached_as_numpy_arrays(spark):
    with distinct_vectors(
        spark.range(30).selectExpr("double(id % 3) AS x"), ["x"]
    ) as vectors:
        blocks = vectors.blocks.collect()
        assert vectors.blocks.is_cached and all(
            isinstance(block, np.ndarray) for block in blocks
        )
    assert sorted(np.hstack(blocks).T.tolist()) == [[10, 0, 0], [10, 0, 1], [10, 0, 2]]


def test_new_worker_reuses_memory_across_blocks():
    worker_script = """
import resource, runpy, sys
import numpy as np
fold_blocks = runpy.run_path(sys.argv[1])["fold_blocks"]
before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
list(fold_blocks(range(100), lambda _: len([np.ones(2**17) for _ in range(8)]), max))
print((resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before) * resource.getpagesize())
"""
    mapped_bytes = int(
        subprocess.check_output([sys.executable, "-c", worker_script, kernels.__file__])
    )
    block_bytes = 8 * 2**20
    assert mapped_bytes < 10 * block_bytes


def test_large_table_is_partitioned_evenly_across_cores(spark, settings):
    settings("spark.sql.shuffle.partitions", 1)
    num_cores = spark.sparkContext.defaultParallelism
    with distinct_vectors(
        spark.range(60_000 * num_cores).selectExpr("double(id) AS x"), ["x"]
    ) as vectors:
        partition_sizes = vectors.blocks.glom().map(len).collect()
        assert (
            len(partition_sizes) == num_cores
            and max(partition_sizes) - min(partition_sizes) <= 1
        )
        assert kmeans.measure(vectors, [np.zeros((1, 1))])[0].sizes == [
            60_000 * num_cores
        ]


def test_seeding_finds_rare_vectors_among_many_duplicates(spark):
    with distinct_vectors(
        spark.range(100_000).selectExpr("if(id < 5, double(id), -1D) AS x"), ["x"]
    ) as vectors:
        assert sorted(kmeans.seed_candidates(vectors).centres[:, 0]) == [
            -1,
            0,
            1,
            2,
            3,
            4,
        ]


def test_seeding_finds_frequent_vectors_and_outliers_regardless_of_fan_in(
    spark, as_if_large, monkeypatch
):
    df = spark.range(100_000).selectExpr(
        "if(id % 10 < 2, -1D - id % 10, if(id = 7, 1e3, id / 1e5)) AS x"
    )
    with distinct_vectors(df, ["x"]) as vectors:
        candidates = kmeans.seed_candidates(vectors).centres[:, 0]
        assert {-1, -2, 1000} <= set(candidates) and vectors.partitions > 2
        monkeypatch.setattr("fundmill.clustering.vectors.FAN_IN", 2)
        assert list(kmeans.seed_candidates(vectors).centres[:, 0]) == list(candidates)


def make_imbalanced_clusters(seed: int, size: int) -> tuple[pd.DataFrame, np.ndarray]:
    """Return features and cluster labels for two large, tight clusters and five small ones of 20 funds each."""
    rng = np.random.default_rng(seed)
    centres = np.vstack([np.ones(11), -np.ones(11), rng.choice([-1.0, 1.0], (5, 11))])
    groups = np.concatenate([np.arange(size - 100) % 2, np.repeat(np.arange(2, 7), 20)])
    return (
        pd.DataFrame(
            centres[groups] + rng.normal(0, 0.01, (size, 11)), columns=CLUSTER_FEATURES
        ),
        groups,
    )


@pytest.mark.parametrize("seed", range(3))
def test_k_sweep_finds_small_clusters_in_imbalanced_data(spark, seed):
    funds, _ = make_imbalanced_clusters(seed, 10_000)
    vectors = brute_force.z_scores(funds, among=funds)
    for fit in tiers.k_sweep(spark.createDataFrame(funds)).collect():
        assert fit.inertia <= 1.1 * brute_force.lowest_inertia(vectors, fit.k)


def test_every_initialisation_converges_on_the_full_dataset(spark):
    pdf = pd.DataFrame(np.random.default_rng(0).normal(size=(3000, 3))).add_prefix("x")
    with distinct_vectors(spark.createDataFrame(pdf), list(pdf)) as vectors:
        fits = kmeans.fit_starts(
            vectors, kmeans.seed_candidates(vectors), [7], range(6)
        )
    assert len(fits) == 6
    assert all(
        brute_force.run_lloyd_kmeans(pdf.to_numpy(), fit.centres)[1] == 1
        for fit in fits
    )


def test_assign_uses_no_python_udf_and_breaks_ties_by_lowest_cluster_id(spark):
    assigned_df = kmeans.assign(
        spark.range(4).selectExpr("double(id) AS x"), ["x"], [[2.0], [0.0], [3.0]]
    )
    assert rows(assigned_df) == [(0, 1, 0), (1, 0, 1), (2, 0, 0), (3, 2, 0)]
    assert "Python" not in physical_plan(assigned_df)


def assert_silhouettes(
    spark, vectors: np.ndarray, groups: np.ndarray, overall_tol: float, group_tol: float
) -> None:
    pdf = pd.DataFrame(vectors).add_prefix("x")
    df = spark.createDataFrame(pdf.assign(g=groups))
    group_ids = np.unique(groups).tolist()
    *per_group, overall = column(
        group_silhouettes(df, list(pdf), "g", group_ids, overall_tol, group_tol),
        "silhouette",
        "group",
    )
    exact = pd.Series(brute_force.silhouettes(vectors, groups))
    assert per_group == pytest.approx(list(exact.groupby(groups).mean()), abs=group_tol)
    assert overall == pytest.approx(exact.mean(), abs=overall_tol)


@pytest.mark.parametrize(
    "offsets", [[0, 2, 3, 5], [0] * 300 + [1, 9] + [2] * 300 + [3, 7], list(range(40))]
)
def test_silhouettes_of_nearly_coincident_small_or_duplicate_heavy_groups(
    spark, offsets
):
    background = np.random.default_rng(5).normal(size=(1500, 11))
    vectors = np.vstack(
        [background, background[0] + 0.01 * np.outer(offsets, np.eye(11)[9])]
    )
    groups = np.concatenate(
        [background[:, 0] > 0, np.repeat([2, 3], len(offsets) // 2)]
    )
    assert_silhouettes(spark, vectors, groups, 0.02, 0.05)


def test_silhouettes_of_imbalanced_clusters(spark):
    funds, groups = make_imbalanced_clusters(0, 3000)
    assert_silhouettes(spark, funds.to_numpy(), groups, 0.02, 0.05)


def test_cells_are_split_until_requested_tolerance_is_met(spark):
    vectors = np.random.default_rng(6).standard_t(3, size=(2500, 5))
    assert_silhouettes(spark, vectors, (vectors[:, 0] > 0).astype(int), 2e-5, 2e-5)


@pytest.mark.parametrize("size", [1, 512, 1300])
def test_distance_sums_are_within_bounds_for_full_and_partial_tiles(size):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(size, 4))
    groups = rng.integers(0, 3, size)
    weights = rng.integers(1, 4, size)
    block = np.vstack([weights, groups, vectors.T])
    landmarks = vectors[:70]
    keys, moments = kernels.cell_moments(block, kernels.by_own_group, 3, landmarks)
    mean_products = moments[:, 3:] / moments[:, [3]]
    _, radii = kernels.cell_radii(
        block, kernels.by_own_group, landmarks, (keys, mean_products[:, 2:6])
    )
    lower, upper, rms_bound = kernels._sum_distance_bounds(
        block, moments[:, :3].T, mean_products, radii
    )
    exact = ((groups == np.arange(3)[:, None]) * weights) @ np.linalg.norm(
        vectors - vectors[:, None], axis=2
    )
    assert (
        np.diff([0.9 * exact, lower, exact, upper, rms_bound], axis=0) >= -1e-6 * exact
    ).all()


def distance_sums_with_bounds(
    vectors: np.ndarray, groups: np.ndarray, landmarks: np.ndarray
) -> list[np.ndarray]:
    """Return the lower bound, exact value and upper bound of the distance sum for each group and vector."""
    block = np.vstack([np.ones(len(groups)), groups, vectors.T])
    num_groups = groups.max() + 1
    keys, moments = kernels.cell_moments(
        block, kernels.by_own_group, num_groups, landmarks
    )
    mean_products = moments[:, num_groups:] / moments[:, [num_groups]]
    _, radii = kernels.cell_radii(
        block, kernels.by_own_group, landmarks, (keys, mean_products[:, 2 : len(block)])
    )
    lower, upper, _ = kernels._sum_distance_bounds(
        block, moments[:, :num_groups].T, mean_products, radii
    )
    return [
        lower,
        (groups == np.arange(num_groups)[:, None])
        @ np.linalg.norm(vectors - vectors[:, None], axis=2),
        upper,
    ]


def test_single_point_cells_use_exact_distances_instead_of_bounds(monkeypatch):
    monkeypatch.delattr(kernels, "_distance_bounds")
    vectors = np.random.default_rng(8).normal(size=(200, 4))
    lower, exact, upper = distance_sums_with_bounds(
        vectors, np.arange(200) % 3, vectors
    )
    assert lower == pytest.approx(exact) and upper == pytest.approx(exact)


@pytest.mark.parametrize("offset", [0, 3])
def test_bounds_hold_for_mixed_high_low_and_zero_variance_groups(offset):
    rng = np.random.default_rng(9)
    groups = np.arange(600) % 4
    scales = np.array([1, 0.1, 0.01, 0])[groups, None]
    vectors = offset * rng.normal(size=(4, 5))[groups] + scales * rng.normal(
        size=(600, 5)
    )
    lower, exact, upper = distance_sums_with_bounds(vectors, groups, vectors[:100])
    assert (
        np.diff([0.9 * exact, lower, exact, upper, 1.1 * exact], axis=0)
        >= -1e-6 * exact - 1e-9
    ).all()


def test_silhouettes_match_hand_computed_values(spark):
    def overall_silhouette(*points):
        df = create_local_df(spark, points, "g int, x double")
        return column(
            group_silhouettes(df, ["x"], "g", [1, 2]).where("group = 'all'"),
            "silhouette",
        )[0]

    assert overall_silhouette((1, 0.0), (1, 1.0), (2, 4.0), (2, 5.0)) == pytest.approx(
        0.746032, abs=1e-6
    )
    assert overall_silhouette((1, 0.3), (1, 0.3), (2, 0.3), (2, 0.3)) == 0
    assert overall_silhouette((1, 0.0), (2, 9.0)) == 0
    assert overall_silhouette((1, 0.0), (1, 9.0), (3, 4.0)) is None


def test_silhouettes_stay_accurate_with_outliers_and_duplicate_rows(spark):
    rng = np.random.default_rng(3)
    groups = rng.integers(0, 3, 3000)
    vectors = 3 * np.eye(3, 11)[groups] + 0.2 * rng.standard_t(2, (3000, 11)).clip(
        -30, 30
    )
    vectors[:1000], groups[:1000] = vectors[0], groups[0]
    pdf = pd.DataFrame(vectors).add_prefix("x")
    actual_df = group_silhouettes(
        spark.createDataFrame(pdf.assign(g=groups)), list(pdf), "g", [0, 1, 2]
    )
    exact = pd.Series(brute_force.silhouettes(vectors, groups))
    expected = [*exact.groupby(groups).mean(), exact.mean()]
    assert column(actual_df, "silhouette", order="group") == pytest.approx(
        expected, abs=0.015
    )


def test_clusters_beyond_the_fifth_reuse_the_last_tier_name(spark):
    medians_df = create_local_df(
        spark, [(i, 9.0 - i) for i in range(7)], "cluster int, median_std_dev double"
    )
    tier_names = column(
        tiers.assign_risk_tiers(medians_df), "risk_cluster_label", order="cluster"
    )
    assert tier_names == [TIER_NAMES[4], TIER_NAMES[4], *TIER_NAMES[::-1]]
