"""Tests for distributed row numbering, ranking and lookup joins against built-in window functions and joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundmill.frames import create_local_df
from fundmill.operators.joins import join_lookup, with_global_stats
from fundmill.operators.ranking import (
    add_competition_ranks,
    add_top_n_flag,
    rank_funds,
    rank_scores_within,
    sequence_id,
)
from fundmill.operators.report import top_funds
from tests.helpers import column, physical_plan, rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 3,000 rows, a third of which share the same group key and value."""
    return spark.range(3000, numPartitions=7).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 40)) AS house",
        "CASE WHEN id % 3 = 0 THEN 50D WHEN id % 100 > 1 THEN pmod(hash(id), 900) / 10 END AS value",
    )


def test_sequence_id_matches_row_number_across_partitions(skewed, as_if_large):
    order = [F.desc("value"), "house", "id"]
    assert rows(sequence_id(skewed, order)) == rows(
        skewed.select("*", F.row_number().over(Window.orderBy(*order)))
    )


def test_ranks_match_global_window_rank(skewed, as_if_large):
    expected_df = skewed.select("*", F.rank().over(Window.orderBy(F.desc("value"))))
    assert rows(add_competition_ranks(skewed, {"rank": "value"})) == rows(expected_df)


@pytest.mark.parametrize("partitions", [2, 4, 200])
@pytest.mark.parametrize("size", [250_000, 300_000])
def test_ranks_high_cardinality_column_with_aqe_partition_coalescing(
    spark, settings, size, partitions
):
    settings("spark.sql.shuffle.partitions", partitions)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "true")
    df = spark.range(size, numPartitions=4).selectExpr(
        "id", "double(xxhash64(id)) / 1e17 AS x"
    )
    ranked = add_competition_ranks(df, {"place": "x"}).toArrow().to_pandas()
    assert (
        len(ranked) == size
        and (ranked.place == ranked.x.rank(method="min", ascending=False)).all()
    )


def test_ranks_within_groups_match_partitioned_window_rank(skewed, as_if_large):
    scored_df = skewed.dropna()
    expected_df = scored_df.select(
        "*", F.rank().over(Window.partitionBy("house").orderBy(F.desc("value")))
    )
    assert rows(rank_scores_within(scored_df, "house", "value", "rank")) == rows(
        expected_df
    )


def test_signed_zeros_tie_but_adjacent_doubles_do_not(spark):
    df = create_local_df(
        spark, enumerate([1.0000000000000002, 1.0, 0.0, -0.0, None]), "id int, x double"
    )
    assert column(add_competition_ranks(df, {"rank": "x"}), "rank", order="id") == [
        1,
        2,
        3,
        3,
        5,
    ]


def test_top_n_flag_includes_ties_but_top_funds_returns_n_rows(spark):
    scored_df = create_local_df(
        spark, enumerate([9.0, 8.0, 8.0, 7.0]), "fund_key long, investment_score double"
    )
    by_rank_df = rank_funds(scored_df, 2)
    by_threshold_df = add_top_n_flag(scored_df, 2)
    assert column(by_rank_df, "rank_by_score", order="fund_key") == [1, 2, 2, 4]
    for flagged_df in (by_rank_df, by_threshold_df):
        assert column(flagged_df, "is_top2", order="fund_key") == [
            True,
            True,
            True,
            False,
        ]
    assert column(top_funds(scored_df, 2), "fund_key", order="rank") == [0, 1]


def test_lookup_is_broadcast_only_within_size_limit(skewed, settings):
    lookup_df = skewed.groupBy("house").agg(F.repeat(F.lit("x"), 1000).alias("note"))
    assert "SortMergeJoin" not in physical_plan(
        join_lookup(skewed, lookup_df, ["house"])
    )
    settings("spark.fundmill.broadcastLimitBytes", 20_000)
    assert "SortMergeJoin" in physical_plan(join_lookup(skewed, lookup_df, ["house"]))


@pytest.mark.parametrize("key", ["id", "fund_key"])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_splits_hot_key_without_losing_rows(
    skewed, as_if_large, how, key
):
    skewed = skewed.withColumnRenamed("id", key)
    lookup_df = skewed.where("house != '1'").groupBy("house").count()
    joined_df = join_lookup(skewed, lookup_df, ["house"], how)
    assert rows(joined_df) == rows(skewed.join(lookup_df, "house", how))
    key_partitions = joined_df.select("house", F.spark_partition_id()).collect()
    assert (
        len({partition_id for house, partition_id in key_partitions if house == "hot"})
        > 1
    )


def test_global_stats_are_added_to_every_row_without_a_join(skewed):
    enriched_df = with_global_stats(skewed, last=F.max("id"))
    assert set(column(enriched_df, "last")) == {2999}
    assert "Join" not in physical_plan(enriched_df)
