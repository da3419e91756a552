"""Validate raw fund data against its documented types and ranges."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.functions.numeric import is_non_numeric
from fundmill.operators.cleaning import has_return, nullify_non_finite
from fundmill.schema import FUND_KEY

# The documented fund types.
FUND_TYPES = ("Open-ended", "Close-ended", "Interval")


@dataclass(frozen=True)
class ValidationRule:
    """A named data quality check on one raw column. A null result from ``is_broken`` counts as a pass."""

    column: str
    name: str
    is_broken: Callable[[Column], Column]


# The documented types and ranges of the raw columns.
VALIDATION_RULES = (
    *(
        ValidationRule(
            metric, "not_a_number", lambda value: is_non_numeric(value.cast("string"))
        )
        for metric in ("sortino", "alpha", "sd", "beta", "sharpe")
    ),
    ValidationRule("rating", "out_of_range", lambda rating: ~rating.between(0, 5)),
    ValidationRule(
        "risk", "out_of_range", lambda level: ~level.try_cast("double").between(1, 6)
    ),
    ValidationRule("expense_ratio", "out_of_range", lambda ratio: ~ratio.between(0, 5)),
    ValidationRule("fund_size_cr", "out_of_range", lambda size: size <= 0),
    ValidationRule(
        "fund_type", "unknown_value", lambda fund_type: ~fund_type.isin(*FUND_TYPES)
    ),
)


def find_violations(
    raw_funds: DataFrame, rules: tuple[ValidationRule, ...] = VALIDATION_RULES
) -> DataFrame:
    """Return one row per fund and violated rule. ``is_dropped`` flags the funds that cleaning filters out."""
    funds = nullify_non_finite(raw_funds).withColumn(
        "is_dropped", ~has_return(raw_funds)
    )
    applicable_rules = [rule for rule in rules if rule.column in raw_funds.columns]
    checks = [
        (rule.column, rule.name, rule.is_broken(F.col(rule.column)))
        for rule in applicable_rules
    ]
    checks.append(("returns", "no_returns", F.col("is_dropped")))
    stack_args = [
        arg
        for column, name, is_violated in checks
        for arg in (F.lit(column), F.lit(name), is_violated)
    ]
    check_results = F.stack(F.lit(len(checks)), *stack_args).alias(
        "column_name", "rule_name", "broken"
    )
    return (
        funds.select(FUND_KEY, check_results, "is_dropped")
        .filter("broken")
        .drop("broken")
    )
