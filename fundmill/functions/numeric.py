"""Column expressions for parsing, clamping, rounding and averaging numbers."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values this close are treated as equal wherever floating-point error could otherwise change a result.
TOLERANCE = 1e-9
_TOLERANCE_STEPS_PER_UNIT = 5e8

# Accepted numeric formats. Spark's cast alone would also accept "1d", "NaN" or "0x1p3".
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]{1,18}+ *+\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and turns the rest into NaN. Unlike a range check, it
    # evaluates ``value`` only once.
    return F.nanvl(value % math.inf, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a string as a finite double, returning null for anything else."""
    return finite(F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))


def is_non_numeric(text: Column) -> Column:
    """Return whether a string is non-null but not a number, such as ``-`` or ``12.5%``."""
    return text.isNotNull() & parse_number(text).isNull()


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp to ``[low, high]``, preserving nulls."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 where the result is undefined."""
    return F.coalesce(finite(F.try_divide(numerator, denominator)), F.lit(0.0))


def round_bounded(value: Column, decimals: int) -> Column:
    """Round like :func:`round_half_even`, for values of bounded magnitude such as scores and percentages.

    ``value`` is referenced only once, so predicate pushdown does not duplicate a long expression.
    """
    scale = 10.0**decimals
    snapped = F.rint(value * _TOLERANCE_STEPS_PER_UNIT) / (
        _TOLERANCE_STEPS_PER_UNIT / scale
    )
    return F.rint(snapped) / scale + 0.0


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, with ties to even.

    A value within :data:`TOLERANCE` of a midpoint is treated as a tie, so Spark's nondeterministic
    summation order cannot change how a mean is rounded.
    """
    return F.when(F.abs(value) < 2.0**52, round_bounded(value, decimals)).otherwise(
        value
    )


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(operator.add, terms)


def weighted_mean(terms: Sequence[tuple[Column, float]]) -> Column:
    """Return the weighted mean of ``(value, weight)`` terms, or null if any value is null."""
    total_weight = math.fsum(weight for _, weight in terms)
    return sum_columns(value * (weight / total_weight) for value, weight in terms)


def weighted_mean_ignore_nulls(terms: Sequence[tuple[Column, float]]) -> Column:
    """Like :func:`weighted_mean`, but renormalise the weights over each row's non-null values."""
    total_weight = sum_columns(
        F.when(value.isNotNull(), weight).otherwise(0.0) for value, weight in terms
    )
    zero = F.lit(0.0)
    return F.try_divide(
        sum_columns(F.coalesce(value * weight, zero) for value, weight in terms),
        total_weight,
    )


def row_stddev(values: Sequence[Column]) -> Column:
    """Return the sample standard deviation of a row's non-null values, or null if there are fewer than two."""
    zero = F.lit(0.0)
    pairwise_diffs = [a - b for a, b in combinations(values, 2)]
    sum_of_squares = sum_columns(
        F.coalesce(diff * diff, zero) for diff in pairwise_diffs
    )
    non_null_count = sum_columns(value.isNotNull().cast("int") for value in values)
    return F.sqrt(F.try_divide(sum_of_squares, non_null_count * (non_null_count - 1)))


def min_max_scale(
    value: Column, low: Column | float, high: Column | float, inverted: bool = False
) -> Column:
    """Scale a value from ``[low, high]`` to ``[0, 1]``, clamping values outside the bounds.

    Returns 0 for a null value or equal bounds. With ``inverted``, returns 1 minus the result.
    """
    value_range = F.lit(high - low)
    fraction = (value - low) / F.when(value_range >= TOLERANCE, value_range)
    scaled = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    return 1.0 - scaled if inverted else scaled
