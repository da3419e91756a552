"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from fundmill.frames import to_local
from fundmill.operators import distributions
from fundmill.operators.cleaning import clean
from fundmill.operators.marts import fact_funds
from fundmill.operators.ranking import add_top_n_flag, rank_funds
from fundmill.plans.inputs import read_csv_lines, read_raw_funds
from fundmill.scratch import materialise
from fundmill.sources.deliveries import (
    select_valid_records,
    parse_records,
    cast_numeric_columns,
)
from fundmill.stages import cleaning
from tests.answers import QUERIES
from tests.helpers import physical_plan


def test_clean_prunes_unused_source_columns(spark, folders):
    plan = physical_plan(clean(read_raw_funds(spark, folders["sample"]), ["rari"]))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "fund_key",
        "sd",
        "returns_1yr",
        "returns_3yr",
        "returns_5yr",
    ]


@pytest.mark.parametrize(
    "name", ["investment_score", "risk_return_labels", "pca_projection"]
)
def test_applying_statistics_needs_no_shuffle_join_or_python_udf(spark, folders, name):
    assert not re.search(
        "Exchange|Join|Python|Arrow",
        physical_plan(QUERIES[name](spark, folders["sample"])),
    )


@pytest.mark.parametrize("name", ["rank_funds", "rank_within_amc", "star_join"])
def test_ranking_avoids_windows_single_partitions_and_cross_joins(
    spark, folders, name, as_if_large
):
    plan = physical_plan(QUERIES[name](spark, folders["sample"]))
    assert not re.search("Window|SinglePartition|Cartesian|NestedLoop", plan)


def test_top_n_filter_is_pushed_down_through_fact_table_joins(spark, as_if_large):
    scored_df = materialise(
        spark.range(200).selectExpr(
            "id AS fund_key", "id / 2 AS investment_score", "1D AS sharpe"
        )
    )
    plan = physical_plan(fact_funds(add_top_n_flag(scored_df)).filter("is_top50"))
    assert "GreaterThanOrEqual(investment_score,75.0)" in plan


@pytest.mark.parametrize("add_ranks", [fact_funds, rank_funds])
def test_wide_rows_are_shuffled_once_for_all_rank_columns(
    spark, as_if_large, add_ranks
):
    metric_exprs = (
        f"double(id % 7) AS {name}"
        for name in ("investment_score", "composite_return", "sharpe")
    )
    scored_df = materialise(
        spark.range(200).selectExpr(
            "id AS fund_key", "string(id) AS scheme_name", *metric_exprs
        )
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput.*", physical_plan(add_ranks(scored_df))
    )
    assert sum("scheme_name" in columns for columns in exchange_inputs) == 1


def test_correlation_matrix_aggregates_before_exploding_pairs(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        distributions,
        "to_local",
        lambda df: plans.append(physical_plan(df, "simple")) or to_local(df),
    )
    distributions.correlation_matrix(
        spark.range(9).selectExpr("id AS a", "id % 2 AS b", "id % 3 AS c"), list("abc")
    )
    assert "HashAggregate" in plans[0].partition("Generate")[2]


def test_ingest_parses_each_line_once_for_both_output_tables(
    spark, folders, tmp_path, monkeypatch
):
    plans, original_write = [], cleaning.write_divided

    def capture_plan_and_write(records_df, *args):
        plans.append(physical_plan(records_df))
        original_write(records_df, *args)

    monkeypatch.setattr(cleaning, "write_divided", capture_plan_and_write)
    cleaning.ingest_delivery(read_csv_lines(spark, folders["awkward"]), str(tmp_path))
    assert [plan.count("regexp_extract_all") for plan in plans] == [1]
    assert len({part_file.parent for part_file in tmp_path.glob("*/part-*")}) == 2


def test_codegen_for_widest_projections_stays_below_jit_method_size_limit(
    spark, folders, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    records_df = parse_records(read_csv_lines(spark, folders["sample"]))
    for df in (
        records_df,
        cast_numeric_columns(select_valid_records(records_df)),
        clean(read_raw_funds(spark, folders["sample"])),
    ):
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", physical_plan(df, "codegen")
                    ),
                )
            )
            < 8000
        )
