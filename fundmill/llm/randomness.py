"""Column expressions that test whether a token is consistent with a uniformly random string in its encoding."""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmill.llm.columns import split_chars, case_when, let, char_counts, total


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into two character classes, which the balance and runs tests compare."""

    name: str
    first_part: str
    second_part: str


# Ordered from the smallest alphabet to the largest.
ENCODINGS = (
    Encoding("hex", digits, "abcdef"),
    Encoding("hex", digits, "ABCDEF"),
    Encoding("base32", "234567", ascii_uppercase),
    Encoding("base36", digits, ascii_lowercase),
    Encoding("base36", digits, ascii_uppercase),
    Encoding("base62", digits + ascii_uppercase, ascii_lowercase),
    Encoding("base64", "+/" + digits + ascii_uppercase, ascii_lowercase),
    Encoding("base64", "-_" + digits + ascii_uppercase, ascii_lowercase),
)

# Coefficients of the erfc approximation in Abramowitz and Stegun, 7.1.26.
_ERFC_SCALE = 0.3275911
_ERFC_SERIES = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def infer_encoding(token: Column) -> Column:
    """Return ``(name, alphabet, split)`` for the smallest encoding that covers the token's characters, or null."""

    def build_case(encoding: Encoding) -> tuple[Column, Column]:
        alphabet = encoding.first_part + encoding.second_part
        fields = {
            "name": encoding.name,
            "alphabet": alphabet,
            "split": len(encoding.first_part),
        }
        return F.translate(token, alphabet, "") == "", F.struct(
            *(F.lit(v).alias(name) for name, v in fields.items())
        )

    return case_when(map(build_case, ENCODINGS), F.lit(None))


def _two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""

    def erfc(x: Column) -> Column:
        series = sum(
            coefficient * F.pow(1 + _ERFC_SCALE * x, -power)
            for power, coefficient in enumerate(_ERFC_SERIES, 1)
        )
        return series * F.exp(-x * x)

    return let(F.abs(z) / math.sqrt(2), erfc)


def _uniformity_test(token: Column, n: Column, k: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test that all ``k`` symbols are equally frequent.

    The statistic is linear in the number of equal pairs. Its asymptotic distribution is a poor fit for
    short tokens, so the tail is estimated from its exact first three moments by the Wilson-Hilferty transformation.
    """
    num_pairs, collision_prob = n * (n - 1) / 2, 1 / k
    equal_pairs = total(
        F.transform(char_counts(token), lambda count: count * (count - 1.0) / 2)
    )
    stddev = F.sqrt(num_pairs * collision_prob * (1 - collision_prob))
    skewness = (1 + 2 * (n - 3) * collision_prob) / stddev
    standardised = (equal_pairs - num_pairs * collision_prob) / stddev
    z_score = let(
        skewness, lambda g: (F.cbrt(1 + standardised * g / 2) - 1 + g * g / 36) * 6 / g
    )
    return let(
        z_score, lambda z: F.abs((z < 0).cast("double") - _two_sided_p_value(z) / 2)
    )


def _balance_test(
    first_part_count: Column, n: Column, expected_share: Column
) -> Column:
    """Return the chi-squared p-value (one degree of freedom) for the proportions of the two character classes."""
    return _two_sided_p_value(
        (first_part_count - n * expected_share)
        / F.sqrt(n * expected_share * (1 - expected_share))
    )


def _runs_test(transitions: Column, first_part_count: Column, n: Column) -> Column:
    """Return the p-value of the Wald-Wolfowitz runs test that the two character classes alternate at random."""
    expected = 2 * first_part_count * (n - first_part_count) / n
    return _two_sided_p_value(
        (transitions - expected)
        / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.25)))
    )


def _serial_correlation_test(lag_product_sum: Column, n: Column, k: Column) -> Column:
    """Return the p-value for lag-1 serial correlation, given the sum of products of adjacent centred values."""
    return _two_sided_p_value(lag_product_sum / ((k * k - 1) / 12 * F.sqrt(n - 1)))


def _fisher_combined_p_value(p_values: Column, num_tests: int) -> Column:
    """Combine p-values with Fisher's method, using the closed form of the chi-squared tail."""
    neg_log_sum = total(
        F.transform(p_values, lambda p: -F.log(F.greatest(p, F.lit(1e-60))))
    )
    return let(
        neg_log_sum,
        lambda s: F.exp(-s)
        * sum(F.pow(s, i) / math.factorial(i) for i in range(num_tests)),
    )


def assess_randomness(token: Column) -> Column:
    """Return a token's ``encoding`` and the combined ``p_value`` of all four tests, or null if no encoding matches."""

    def run_tests(encoding: Column, values: Column) -> Column:
        n = F.size(values).cast("double")
        k = F.length(encoding["alphabet"]).cast("double")
        split = encoding["split"]
        expected_mean = (k - 1) / 2
        previous_values = F.slice(values, 1, F.size(values) - 1)
        next_values = F.slice(values, 2, F.size(values))
        transitions = total(
            F.zip_with(
                previous_values,
                next_values,
                lambda a, b: ((a < split) != (b < split)).cast("int"),
            )
        )
        lag_product_sum = total(
            F.zip_with(
                previous_values,
                next_values,
                lambda a, b: (a - expected_mean) * (b - expected_mean),
            )
        )

        def combine_tests(first_part_count: Column) -> Column:
            p_values = [
                _uniformity_test(token, n, k),
                _balance_test(first_part_count, n, split / k),
                _runs_test(transitions, first_part_count, n),
                _serial_correlation_test(lag_product_sum, n, k),
            ]
            return F.struct(
                encoding["name"].alias("encoding"),
                _fisher_combined_p_value(F.array(*p_values), len(p_values)).alias(
                    "p_value"
                ),
            )

        return let(
            F.size(F.filter(values, lambda value: value < split)).cast("double"),
            combine_tests,
        )

    def assess_with_encoding(encoding: Column) -> Column:
        values = F.transform(
            split_chars(token), lambda char: F.position(char, encoding["alphabet"]) - 1
        )
        return F.when(
            encoding.isNotNull(),
            let(values, lambda bound_values: run_tests(encoding, bound_values)),
        )

    return let(infer_encoding(token), assess_with_encoding)
