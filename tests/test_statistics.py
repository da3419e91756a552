"""Tests for chart statistics on handcrafted rows and for the error bounds of approximate statistics."""

import numpy as np
import pytest

from fundmill.frames import create_local_df
from fundmill.operators import sketches
from fundmill.operators.distributions import (
    box_outliers,
    box_stats,
    correlation_matrix,
    histogram,
    linear_trend,
)
from tests.helpers import column, rows

APPROXIMATE_STATISTICS = [
    "approx_feature_quantiles",
    "approx_investment_score",
    "approx_distinct_counts",
    "approx_frequent_values",
]


def test_histogram_last_bin_includes_upper_edge(spark):
    bins_df = histogram(
        create_local_df(spark, zip([0.0, 5.0 - 1e-12, 10.0]), "x double"), ["x"], 2
    )
    assert column(bins_df, "fund_count", order="bin_no") == [1, 2]


def test_linear_trend_is_fitted_on_clamped_values(spark):
    points_df = create_local_df(
        spark, [(0.0, 1.0), (1.0, 3.0), (99.0, 5.0)], "x double, y double"
    )
    assert column(
        linear_trend(points_df, "x", "y", 3, (0, 2)), "fitted", order="point_no"
    ) == pytest.approx([1, 3, 5])


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = create_local_df(
        spark,
        [("a", x) for x in (-9.0, 2.0, 3.0, 4.0, 7.0)] + [("b", 99.0)],
        "g string, x double",
    )
    assert rows(box_stats(df, "x", "g", top=1)) == [("a", 1, 5, 2, 2, 3, 4, 7, 1)]
    assert rows(box_outliers(df, "x", "g", top=1)) == [("a", -9, -9, "low")]


def test_correlation_matrix_excludes_nulls_pairwise(spark):
    records = [(1.0, 3.0, 0.1), (2.0, 2.0, 0.1), (3.0, 1.0, 0.1), (90.0, None, 0.1)]
    result_df = correlation_matrix(
        create_local_df(spark, records, "a double, b double, c double"), ["a", "b", "c"]
    )
    assert rows(result_df) == [
        ("b", "a", 3, pytest.approx(-1)),
        ("c", "a", 4, None),
        ("c", "b", 3, None),
    ]


def test_distinct_estimates_are_within_five_percent(spark):
    names_df = spark.range(400_000).selectExpr(
        "if(id < 3, 'few', 'many') AS g",
        "CASE WHEN id < 2 THEN '' WHEN id > 2 THEN string(id % 150000) END AS name",
    )
    result_df = sketches.distinct_estimates(names_df, "g", {"names": "name"})
    assert rows(result_df) == [
        ("few", 3, 1),
        ("many", 399_997, pytest.approx(150_000, rel=0.05)),
    ]


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' WHEN id % 4 = 2 THEN '' ELSE string(id) END"
    result_df = sketches.frequent_values(
        spark.range(400_000).selectExpr(f"{expr} AS name"), ["name"], 0.0045
    )
    assert rows(result_df) == [
        ("name", "", pytest.approx(100_000, abs=400), 400_000),
        ("name", "in", pytest.approx(2_000, abs=400), 400_000),
    ]
