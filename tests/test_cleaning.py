"""Tests for cleaning, scaling and scoring against hand-computed results."""

import pytest

from fundmill.errors import MissingColumnsError
from fundmill.frames import create_local_df
from fundmill.operators.analyst_profiles import (
    validate_profiles,
    build_scorecards,
    top_n_by_scorecard,
)
from fundmill.operators.cleaning import clean, normalize_columns
from fundmill.operators.imputation import (
    impute_median,
    impute_mode,
    find_columns_with_nulls,
)
from fundmill.operators.scaling import (
    MIN_MAX_QUANTILES,
    Standardiser,
    fit_bounds,
    minmax_scale,
    winsorize,
)
from fundmill.operators.scoring import Scorecard, score
from fundmill.schema import RETURN_COLUMNS
from tests.helpers import column, make_input_df, rows


def make_keyed_df(spark, records, schema: str):
    return create_local_df(
        spark,
        [(key, *record) for key, record in enumerate(records)],
        f"fund_key long, {schema}",
    )


def test_normalizes_vendor_column_names(spark):
    df = create_local_df(spark, [], "`Min. SIP` int, SD string, ` Risk` int")
    assert normalize_columns(df).columns == ["min_sip", "std_dev", "risk_level"]


def test_rejects_colliding_column_names(spark):
    with pytest.raises(ValueError, match="std_dev"):
        normalize_columns(create_local_df(spark, [], "sd string, `Std Dev` string"))


def test_rejects_input_without_return_columns(spark):
    with pytest.raises(MissingColumnsError, match="return columns"):
        clean(make_keyed_df(spark, [("a",)], "scheme_name string"))


def test_drops_fund_only_if_all_returns_are_missing(spark):
    returns = [(None, None), ("1", None), ("-", None), (None, float("nan"))]
    raw_df = make_keyed_df(spark, returns, "returns_1yr string, returns_3yr double")
    assert column(clean(raw_df), "fund_key", order="fund_key") == [1, 2]


def test_imputes_nulls_with_interpolated_median_or_smallest_mode(spark):
    records = [
        (1, "b", None),
        (2, "a", None),
        (3, "b", None),
        (10, "a", None),
        (None, None, None),
    ]
    df = make_keyed_df(spark, records, "n int, text string, none string")
    assert rows(impute_mode(impute_median(df, ["n"]), ["text", "none"]))[-1] == (
        4,
        2.5,
        "a",
        "Unknown",
    )


def test_null_detection_short_circuits_columns_with_nulls_and_fully_scans_the_rest(
    spark,
):
    early_nulls_expr = "CASE WHEN id < 10000 THEN NULL WHEN id < 30000 THEN 'a' ELSE raise_error('read on') END AS early"
    df = spark.range(0, 40_000, 1, 4).selectExpr(
        "nullif(id, 39999) AS late", "string(id) AS whole", early_nulls_expr
    )
    assert find_columns_with_nulls(df, df.columns) == ["late", "early"]
    assert find_columns_with_nulls(df, ["whole", "late"]) == ["late"]
    assert find_columns_with_nulls(df, ["whole", "early"]) == ["early"]
    assert (
        find_columns_with_nulls(df, ["whole"])
        == find_columns_with_nulls(df.limit(0), df.columns)
        == []
    )


def test_numeric_strings_impute_nulls_with_mode_then_invalid_values_with_median(spark):
    raw_df = make_keyed_df(
        spark,
        [(1.0, text) for text in ["1", "1", "5", "7", "9", None, "-"]],
        "returns_1yr double, sd string",
    )
    assert column(clean(raw_df), "std_dev", order="fund_key") == [1, 1, 5, 7, 9, 1, 3]


def test_derives_features_from_input_metrics(spark):
    schema = "returns_1yr double, returns_3yr double, returns_5yr double, expense_ratio double, sd double"
    first, second = clean(
        make_keyed_df(
            spark, [(10.0, 20.0, 30.0, 0.5, 9.0), (5.0, 5.0, 5.0, 1.0, 0.0)], schema
        )
    ).collect()
    assert (first.composite_return, first.net_return, first.rari) == pytest.approx(
        (22.5, 22.0, 2.5)
    )
    assert (first.sharpe, second.sharpe, second.rari) == pytest.approx((16 / 9, 0, 0))
    assert (first.return_consistency, second.return_consistency) == (0, 10)


def test_derives_features_for_typical_equity_and_debt_funds(spark):
    cases = {
        (5.6, 61.5, 21.1, 0.64, 19.24, 822.0): (
            32.14,
            31.5,
            1.670478,
            "Mid (500–5K Cr)",
        ),
        (8.7, 47.6, 16.8, 0.86, 19.31, 23910.0): (
            25.96,
            25.1,
            1.344381,
            "Giant (>20K Cr)",
        ),
        (-0.6, 51.8, 8.9, 0.47, 17.75, 4831.0): (
            22.015,
            21.545,
            1.240282,
            "Mid (500–5K Cr)",
        ),
        (5.6, 4.9, 5.9, 0.29, 0.27, 1561.0): (5.49, 5.2, 20.333333, "Mid (500–5K Cr)"),
    }
    schema = ", ".join(
        f"{name} double"
        for name in (*RETURN_COLUMNS, "expense_ratio", "sd", "fund_size_cr")
    )
    features_df = clean(
        make_keyed_df(spark, cases, schema),
        ["composite_return", "net_return", "rari", "fund_size_category"],
    )
    assert [row[1:] for row in rows(features_df)] == [
        pytest.approx(row, abs=1e-6) for row in cases.values()
    ]


def test_renormalizes_weights_over_available_horizons(spark):
    funds_df = clean(
        make_keyed_df(spark, [(10.0, 21.0)], "returns_1yr double, returns_3yr double")
    )
    assert column(funds_df, "composite_return") == [pytest.approx(17)]
    assert not {"rari", "sharpe", "net_return"} & set(funds_df.columns)


def test_winsorize_and_minmax_scale(spark):
    df = make_keyed_df(
        spark,
        [(x, 4.0, 4.0) for x in (1.0, 2.0, 3.0, 10.0)],
        "x double, same double, cost double",
    )
    assert column(winsorize(df, ["x"]), "x") == pytest.approx([1.03, 2, 3, 9.79])
    assert rows(minmax_scale(df, ["x", "same", "cost"], invert=["cost"]))[1] == (
        1,
        pytest.approx(1 / 9),
        0,
        1,
    )


def test_z_scores_use_population_standard_deviation(spark):
    df = make_keyed_df(spark, [(1.0, 5.0), (3.0, 5.0)], "x double, same double")
    standardiser = Standardiser.fit(
        df, fit_bounds(df, ["x", "same"], MIN_MAX_QUANTILES)
    )
    assert rows(standardiser.apply(df).select(standardiser.columns)) == [
        (-1, 0),
        (1, 0),
    ]


def test_penalizes_non_positive_one_year_returns(spark):
    funds_df = make_keyed_df(
        spark,
        [(5.0, return_1yr) for return_1yr in (0.1, 0.0, -1.0, None)],
        "alpha double, returns_1yr double",
    )
    scored_df = score(funds_df, bounds={"alpha": (0.0, 10.0)})
    assert column(scored_df, "investment_score") == [50, 40, 40, 50]
    assert column(scored_df, "positive_1yr") == [True, False, False, False]


def test_scoring_requires_at_least_one_feature(spark):
    with pytest.raises(MissingColumnsError):
        score(make_keyed_df(spark, [(1.0,)], "beta double"))


def test_profile_weights_are_scale_invariant(spark):
    profiles = [
        {"profile_name": name, "feature": feature, "weight": weight * factor}
        for name, factor in {"plain": 1.0, "huge": 2.0**1022}.items()
        for feature, weight in {"alpha": 1.0, "beta": 3.0, "gamma": 2.0}.items()
    ]
    validated_df = validate_profiles(
        make_input_df(spark, "score_profiles", profiles), ["alpha", "beta"]
    )
    assert [scorecard.weights for _, scorecard in build_scorecards(validated_df)] == [
        {"alpha": 0.25, "beta": 0.75}
    ] * 2
    assert (
        column(validated_df.filter("feature = 'gamma'"), "problem")
        == ["unknown_feature"] * 2
    )


def test_scores_all_profiles_across_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr("fundmill.operators.analyst_profiles.PROFILES_PER_SCAN", 2)
    funds_df = make_keyed_df(
        spark, [(float(x), 1.0) for x in range(5)], "alpha double, returns_1yr double"
    )
    scorecards = {
        "a": Scorecard({"alpha": 1}),
        "b": Scorecard({"alpha": 1}, ["alpha"]),
        "c": Scorecard({"alpha": 9}),
    }
    top_funds_df = top_n_by_scorecard(
        funds_df, iter(scorecards.items()), ["alpha"], [], 1
    )
    assert rows(top_funds_df) == [
        ("a", 1, 4, 100, 1),
        ("b", 1, 0, 100, 1),
        ("c", 1, 4, 100, 1),
    ]
