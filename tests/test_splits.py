"""Tests that queries scanning the funds repeatedly use fine-grained input splits and restore the session config."""

from contextlib import ExitStack

import pytest

from fundmill.plans import inputs
from fundmill.session import SPLITS_PER_CORE, MIN_PARTITIONS_SETTING, fine_splits
from tests.answers import QUERIES

ML_TIER_STEPS = [
    "agg_top50",
    "export_marts",
    "kmeans_clusters",
    "refit_risk_tiers",
    "fact_funds",
    "export_report",
    "tier_migration",
    "score_funds",
    "export_score_charts",
    "labelled_top50",
    "report_risk_cluster",
    "leaderboard",
    "agg_top30",
    "report_top_funds",
    "k_sweep",
    "agg_risk_cluster",
    "cluster_profile",
    "tier_by_declared_risk",
    "predict_update_tiers",
    "cluster_radar",
]


@pytest.mark.parametrize("name", ML_TIER_STEPS)
def test_scan_uses_multiple_partitions_per_core_and_restores_config_on_failure(
    spark, folders, settings, monkeypatch, name
):
    def count_partitions_and_fail(*args):
        partition_counts.append(original_read_input(*args).rdd.getNumPartitions())
        raise ConnectionError("the cluster went away")

    partition_counts = []
    original_read_input = inputs.read_input
    settings("spark.sql.files.openCostInBytes", 1)
    monkeypatch.setattr(inputs, "read_input", count_partitions_and_fail)
    with pytest.raises(ConnectionError):
        QUERIES[name](spark, folders["sample"])
    assert (
        partition_counts[0] >= SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get(MIN_PARTITIONS_SETTING, None) is None


def test_fine_splits_preserves_explicit_min_partitions(spark, settings):
    settings(MIN_PARTITIONS_SETTING, 3)
    with fine_splits(spark):
        assert spark.conf.get(MIN_PARTITIONS_SETTING) == "3"
    assert spark.conf.get(MIN_PARTITIONS_SETTING) == "3"


def test_overlapping_contexts_restore_config_on_last_exit(spark):
    with ExitStack() as stack:
        with fine_splits(spark):
            stack.enter_context(fine_splits(spark))
        assert spark.conf.get(MIN_PARTITIONS_SETTING, None) is not None
    assert spark.conf.get(MIN_PARTITIONS_SETTING, None) is None
