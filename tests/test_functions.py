"""Tests for column expressions against hand-computed expected values."""

import csv
import io
import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundmill.functions.csv_fields import (
    MISSING_MARKERS,
    split_record,
    unescape,
    unless_missing,
)
from fundmill.functions.dates import utc_date, utc_month
from fundmill.functions.labels import sebi_risk_label, size_bucket
from fundmill.functions.numeric import (
    clip,
    finite,
    parse_number,
    safe_divide,
    round_half_even,
    row_stddev,
    min_max_scale,
)
from fundmill.functions.text import (
    horizon_label,
    short_name,
    snake_case,
    standard_name,
    strip,
)
from tests.helpers import evaluate_expression


def test_non_finite_values_become_null(spark):
    values = [1.5, -1.7e308, 5e-324, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, finite, values, "double") == [
        1.5,
        -1.7e308,
        5e-324,
        None,
        None,
        None,
        None,
    ]


def test_numbers_are_parsed_strictly(spark):
    valid = {" 1.5 ": 1.5, "+.5": 0.5, "1.2e+01": 12.0, "7.": 7.0, "-3": -3.0}
    invalid = [
        "-",
        "",
        ".",
        "1d",
        "1_0",
        "1,25",
        "12.5%",
        "Infinity",
        "NaN",
        "1e999",
        "0x1p3",
        "1\n",
        "\t1",
        None,
    ]
    assert evaluate_expression(spark, parse_number, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_round_half_even_tolerates_floating_point_error(spark):
    cases = {
        0.125: 0.12,
        0.135: 0.14,
        1.015: 1.02,
        0.545: 0.54,
        0.1250000005: 0.12,
        0.125000002: 0.13,
        -2.675: -2.68,
    }
    cases.update({1e300: 1e300, None: None})
    assert evaluate_expression(
        spark, lambda x: round_half_even(x, 2), list(cases), "double"
    ) == list(cases.values())


def test_round_half_even_does_not_return_negative_zero(spark):
    assert (
        str(
            evaluate_expression(
                spark, lambda x: round_half_even(x, 2), [-0.001], "double"
            )
        )
        == "[0.0]"
    )


def test_clip_preserves_nulls(spark):
    assert evaluate_expression(
        spark, lambda x: clip(x, 0, 5), [-1.0, 3.0, 9.0, None], "double"
    ) == [0, 3, 5, None]


def test_safe_divide_returns_zero_when_undefined(spark):
    assert evaluate_expression(
        spark, lambda x: safe_divide(F.lit(6.0), x), [2.0, 0.0, None, 1e-320], "double"
    ) == [3, 0, 0, 0]


def test_min_max_scale_clamps_and_treats_zero_range_as_minimum(spark):
    assert evaluate_expression(
        spark, lambda x: min_max_scale(x, 2.0, 6.0), [0.0, 3.0, 9.0, None], "double"
    ) == [0, 0.25, 1, 0]
    assert evaluate_expression(
        spark, lambda x: min_max_scale(x, 2.0, 2.0, inverted=True), [2.0, 5.0], "double"
    ) == [1, 1]


def test_row_stddev_ignores_nulls(spark):
    triples = [[1.0, 2.0, 3.0], [5.0, 5.0, 5.0], [1.0, None, 3.0], [1.0, None, None]]
    actual = evaluate_expression(
        spark, lambda x: row_stddev([x[0], x[1], x[2]]), triples, "array<double>"
    )
    assert actual == [1, 0, pytest.approx(math.sqrt(2)), None]


def test_size_bucket_upper_bounds_are_inclusive(spark):
    actual = evaluate_expression(
        spark,
        size_bucket,
        [-1.0, 0.0, 500.0, 500.01, 5000.0, 20000.0, 20001.0, None],
        "double",
    )
    first_words = [label and label.split()[0] for label in actual]
    assert first_words == [None, None, "Small", "Mid", "Mid", "Large", "Giant", None]


def test_only_valid_integer_risk_levels_are_labelled(spark):
    actual = evaluate_expression(spark, sebi_risk_label, [1.0, 6.0, 3.5, 0.0], "double")
    assert actual == ["Low Risk", "Very High Risk", None, None]
    assert evaluate_expression(spark, sebi_risk_label, ["High"], "string") == [None]


def test_headers_are_normalised_consistently_in_python_and_spark(spark):
    expected_names = {
        "Fund Size (Cr)": "fund_size_cr",
        "Fund - / - Type": "fund_type",
        "Expense Ratio (%)": "expense_ratio_",
        "\N{NO-BREAK SPACE}Min.\N{EM SPACE}SIP\n": "min_sip",
        "Größe": "gre",
    }
    assert list(map(snake_case, expected_names)) == list(expected_names.values())
    expected_names.update({" SD": "std_dev", "Risk": "risk_level"})
    assert evaluate_expression(
        spark, standard_name, list(expected_names), "string"
    ) == list(expected_names.values())


def test_text_helpers(spark):
    assert evaluate_expression(
        spark, strip, ["\N{IDEOGRAPHIC SPACE} a b\t\n", " "], "string"
    ) == ["a b", ""]
    assert evaluate_expression(spark, horizon_label, ["returns_3yr"], "string") == [
        "3 Year"
    ]
    assert evaluate_expression(
        spark, short_name, ["\N{SEEDLING}" * 60, "a "], "string"
    ) == ["\N{SEEDLING}" * 48, "a "]


def test_dates_are_extracted_in_utc(spark):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    assert evaluate_expression(spark, utc_date, timestamps, "timestamp") == [
        date(2024, 1, 31),
        date(1969, 12, 31),
    ]
    assert evaluate_expression(spark, utc_month, timestamps, "timestamp") == [
        date(2024, 1, 1),
        date(1969, 12, 1),
    ]


def test_missing_markers_must_match_exactly(spark):
    assert set(
        evaluate_expression(spark, unless_missing, MISSING_MARKERS, "string")
    ) == {None}
    assert evaluate_expression(
        spark, unless_missing, ["-", " NA", "none"], "string"
    ) == ["-", " NA", "none"]


def test_split_record_returns_null_for_malformed_quoting(spark):
    # These malformed lines are synthetic test data.
    assert set(
        evaluate_expression(
            spark,
            split_record,
            ['"a', 'a"b', '"a"b', ' "a"', '"a" ,b', '"""'],
            "string",
        )
    ) == {None}


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a,"\\ \n\r\N{SEEDLING}', max_size=6), min_size=1, max_size=5),
        max_size=30,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_record_round_trips_csv_writer_output(spark, records, quoting):
    def to_csv_line(record: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    lines = list(map(to_csv_line, records))
    assert (
        evaluate_expression(
            spark, lambda x: F.transform(split_record(x), unescape), lines, "string"
        )
        == records
    )
