"""Tests for exact quantiles against NumPy, using distributions that are adversarial for bucketing."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundmill.frames import create_local_df
from fundmill.operators.quantiles import quantiles, series_quantiles
from tests.helpers import rows

PROBABILITIES = [0.0, 0.01, 0.33, 0.5, 0.99, 1.0]


@pytest.fixture(scope="module")
def shapes() -> pd.DataFrame:
    rng, size = np.random.default_rng(1), 6000
    return pd.DataFrame(
        {
            "normal": rng.normal(size=size),
            "two_decimals": rng.normal(10, 3, size).round(2),
            "one_hot_value": np.where(
                rng.random(size) < 1 / 3, 0.25, rng.normal(size=size)
            ),
            "all_magnitudes": rng.choice([-1, 1], size)
            * 10.0 ** rng.uniform(-320, 308, size),
            "last_bits": 1 + rng.integers(0, 50, size) * 2.0**-52,
            "nested": 5 + 10.0 ** rng.uniform(-15, -3, size),
            "constant": np.full(size, -7.0),
        }
    )


def approx_numpy_quantiles(values) -> object:
    return pytest.approx(list(np.quantile(values, PROBABILITIES)), rel=4e-16 * 8, abs=0)


def test_column_quantiles_match_numpy(spark, shapes):
    actual = quantiles(spark.createDataFrame(shapes), list(shapes), PROBABILITIES)
    assert actual == {name: approx_numpy_quantiles(shapes[name]) for name in shapes}


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=9, max_size=9
    )
)
def test_integer_ranks_return_exact_input_values(spark, values):
    actual = quantiles(
        create_local_df(spark, zip(values), "x double"),
        ["x"],
        [rank / 8 for rank in range(9)],
    )
    assert actual["x"] == sorted(values)


def test_ignores_null_and_non_finite_values_and_returns_none_for_all_null_column(spark):
    values = [1.0, 2.0, 3.0, 10.0, None, math.nan, math.inf]
    df = create_local_df(
        spark, [(value, None) for value in values], "a double, b double"
    )
    assert quantiles(df, ["a", "b"], [0.5]) == {"a": [2.5], "b": [None]}


def test_approximate_quantiles_are_monotonic_and_within_rank_error(spark, shapes):
    actual = quantiles(
        spark.createDataFrame(shapes), list(shapes), PROBABILITIES, rank_error=0.02
    )
    for name, estimates in actual.items():
        lower, upper = (
            np.quantile(shapes[name], np.clip(np.add(PROBABILITIES, e), 0, 1))
            for e in (-0.02, 0.02)
        )
        assert (
            (lower <= estimates).all()
            and (estimates <= upper).all()
            and estimates == sorted(estimates)
        )


def test_weights_are_treated_as_frequencies(spark):
    counts = [(0, 1.0, 3_000_000_000), (0, 2.0, 1), (0, 9.0, 2_999_999_999)]
    weighted_df = create_local_df(spark, counts, "series int, x double, n long")
    assert series_quantiles(lambda _: weighted_df, 1, [0.5], weight="n") == [[1.5]]
