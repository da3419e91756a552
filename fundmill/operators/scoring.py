"""Investment score calculation: a weighted mean of scaled features, from 0 to 100."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.errors import MissingColumnsError
from fundmill.functions.numeric import (
    TOLERANCE,
    sum_columns,
    round_bounded,
    min_max_scale,
    weighted_mean,
)
from fundmill.operators.group_quantiles import group_quantiles
from fundmill.operators.joins import join_lookup
from fundmill.operators.quantiles import quantiles
from fundmill.operators.scaling import (
    MIN_MAX_QUANTILES,
    WINSOR_QUANTILES,
    Bounds,
    fit_bounds,
)
from fundmill.schema import SCORE
from fundmill.scratch import materialise

# Lower and upper bound per feature: scalars for global bounds, or columns for per-group bounds.
AnyBounds = Mapping[str, Sequence[float] | Sequence[Column]]


@dataclass(frozen=True)
class Scorecard:
    """Configuration for computing a score.

    Attributes:
        weights: Relative weight per feature. Weights do not need to sum to 1.
        inverted: Features for which lower values are better.
        tails: Lower and upper quantiles used as each feature's min-max scaling bounds.
        penalty: Multiplier applied to the score when the one-year return is 0 or less.
    """

    weights: Mapping[str, float]
    inverted: Collection[str] = ()
    tails: Sequence[float] = WINSOR_QUANTILES
    penalty: float = 0.8

    @property
    def features(self) -> list[str]:
        """Names of the weighted feature columns."""
        return list(self.weights)

    @property
    def inputs(self) -> list[str]:
        """Names of all cleaned columns used to compute the score."""
        return [*self.weights, "returns_1yr"]

    def restricted_to(self, columns: Collection[str]) -> "Scorecard":
        """Return a copy limited to the features in ``columns``, which absorb the missing features' weight."""
        weights = {
            name: weight for name, weight in self.weights.items() if name in columns
        }
        if not weights:
            raise MissingColumnsError(
                f"Scoring needs at least one of the columns {self.features}."
            )
        return replace(self, weights=weights)

    def scaled(self, feature: str, bounds: AnyBounds) -> Column:
        """Min-max scale a feature from 0 (worst) to 1 (best)."""
        return min_max_scale(F.col(feature), *bounds[feature], feature in self.inverted)

    def base_score(self, bounds: AnyBounds) -> Column:
        """Return the score before the penalty, rounded to two decimals."""
        return fraction_to_score(
            weighted_mean(
                [
                    (self.scaled(name, bounds), weight)
                    for name, weight in self.weights.items()
                ]
            )
        )


# Default scorecard, weighted towards high returns and low cost.
STANDARD_SCORECARD = Scorecard(
    weights={
        "returns_3yr": 0.30,
        "composite_return": 0.20,
        "expense_ratio": 0.20,
        "sharpe": 0.15,
        "alpha": 0.10,
        "rari": 0.05,
    },
    inverted=("expense_ratio",),
)

# Alternative scorecard that favours consistent, risk-adjusted returns. Applies no winsorization or penalty.
RISK_ADJUSTED_SCORECARD = Scorecard(
    weights={
        "composite_return": 0.30,
        "sharpe": 0.25,
        "alpha": 0.15,
        "expense_ratio": 0.15,
        "rari": 0.10,
        "return_consistency": 0.05,
    },
    inverted=("expense_ratio",),
    tails=MIN_MAX_QUANTILES,
    penalty=1.0,
)


def fraction_to_score(fraction: Column) -> Column:
    """Convert a fraction in [0, 1] to a score out of 100, rounded to two decimals."""
    return round_bounded(fraction * 100.0, 2)


def apply_return_penalty(base_score: Column, factor: Column | float) -> Column:
    """Multiply a rounded score by ``factor`` where the one-year return is 0 or less, then round again."""
    return round_bounded(
        base_score * F.when(F.col("returns_1yr") <= 0, factor).otherwise(1.0), 2
    )


def score(
    funds: DataFrame,
    scorecard: Scorecard = STANDARD_SCORECARD,
    bounds: Bounds | None = None,
) -> DataFrame:
    """Add ``base_score``, ``positive_1yr`` and ``investment_score`` to cleaned funds.

    Bounds are fitted on ``funds`` unless provided. Streaming DataFrames are supported when they are provided.
    If the ``returns_1yr`` column is missing, the flag and the penalty are skipped.
    """
    scorecard = scorecard.restricted_to(funds.columns)
    bounds = bounds or fit_bounds(funds, scorecard.features, scorecard.tails)
    base_scores = funds.withColumn("base_score", scorecard.base_score(bounds))
    if "returns_1yr" not in funds.columns:
        return base_scores.withColumn(SCORE, F.col("base_score"))
    return base_scores.withColumns(
        {
            "positive_1yr": F.expr("(returns_1yr > 0) IS TRUE"),
            SCORE: apply_return_penalty(F.col("base_score"), scorecard.penalty),
        }
    )


def score_components(
    funds: DataFrame, scorecard: Scorecard = STANDARD_SCORECARD
) -> DataFrame:
    """Add the unrounded ``<feature>_points`` contributions to the base score and the count of clamped features."""
    scorecard = scorecard.restricted_to(funds.columns)
    bounds = fit_bounds(funds, scorecard.features, scorecard.tails)
    total_weight = sum(scorecard.weights.values())
    contributions = {
        f"{name}_points": scorecard.scaled(name, bounds)
        * (100.0 * weight / total_weight)
        for name, weight in scorecard.weights.items()
    }
    clamped_flags = [
        F.when(~F.col(name).between(low - TOLERANCE, high + TOLERANCE), 1).otherwise(0)
        for name, (low, high) in bounds.items()
    ]
    return funds.withColumns(
        {**contributions, "clamped_count": sum_columns(clamped_flags)}
    )


def with_group_bounds(
    funds: DataFrame, by: str, scorecard: Scorecard = STANDARD_SCORECARD
) -> tuple[DataFrame, AnyBounds]:
    """Join exact per-group bounds onto the funds and return the joined DataFrame and its bound columns."""
    quantile_specs = {
        f"_{side}_{name}": (name, p)
        for name in scorecard.features
        for side, p in zip(("low", "high"), scorecard.tails)
    }
    bounds = {
        name: (F.col(f"_low_{name}"), F.col(f"_high_{name}"))
        for name in scorecard.features
    }
    return (
        join_lookup(
            funds, materialise(group_quantiles(funds, by, quantile_specs)), [by]
        ),
        bounds,
    )


def score_within_groups(
    funds: DataFrame,
    by: str,
    output_col: str,
    scorecard: Scorecard = STANDARD_SCORECARD,
) -> DataFrame:
    """Add a score computed with the bounds of each fund's own group."""
    scorecard = scorecard.restricted_to(funds.columns)
    funds_with_bounds, bounds = with_group_bounds(funds, by, scorecard)
    group_score = scorecard.base_score(bounds)
    if "returns_1yr" in funds.columns:
        group_score = apply_return_penalty(group_score, scorecard.penalty)
    return funds_with_bounds.select(*funds.columns, group_score.alias(output_col))


def score_summary(scored_funds: DataFrame) -> DataFrame:
    """Return one row with the fund count, the mean, median, min and max score, and the penalised fund count."""
    (median,) = quantiles(scored_funds, [SCORE], [0.5])[SCORE]
    is_penalised = (
        F.col("returns_1yr") <= 0
        if "returns_1yr" in scored_funds.columns
        else F.lit(False)
    )
    return scored_funds.agg(
        F.count("*").alias("fund_count"),
        F.avg(SCORE).alias("mean_score"),
        F.lit(median).cast("double").alias("median_score"),
        F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"),
        F.count_if(is_penalised).alias("penalised_count"),
    )
