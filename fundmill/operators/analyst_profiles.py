"""Rank the top N funds under multiple analyst weighting profiles."""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.frames import to_local, union_all
from fundmill.functions.numeric import min_max_scale
from fundmill.operators.ranking import sequence_id
from fundmill.operators.scaling import Bounds, fit_bounds
from fundmill.operators.scoring import (
    Scorecard,
    fraction_to_score,
    apply_return_penalty,
)
from fundmill.schema import FUND_KEY

log = logging.getLogger(__name__)

# Number of profiles batched into one query plan, so that they share scans of the funds table.
PROFILES_PER_SCAN = 64


def validate_profiles(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Validate ``(profile_name, feature, weight, is_inverted)`` rows, adding a ``problem`` code (null if valid)."""
    weight = F.col("weight")
    problem = (
        F.when(~F.col("feature").isin(*features), "unknown_feature")
        .when(weight.isNull() | ~(F.abs(weight) < math.inf), "missing_weight")
        .when(weight <= 0, "weight_not_positive")
    )
    return profiles.withColumn("problem", problem)


def build_scorecards(validated_df: DataFrame) -> Iterator[tuple[str, Scorecard]]:
    """Yield ``(profile_name, scorecard)`` for each profile with at least one valid row."""
    criteria = F.sort_array(
        F.collect_list(F.struct("feature", "weight", "is_inverted"))
    )
    for name, rows in (
        validated_df.filter("problem IS NULL")
        .groupBy("profile_name")
        .agg(criteria)
        .toLocalIterator()
    ):
        # Use exact fractions so that the normalised weights do not depend on the input magnitude.
        total = sum(Fraction(row.weight) for row in rows)
        weights = {row.feature: float(Fraction(row.weight) / total) for row in rows}
        yield name, Scorecard(
            weights, inverted=[row.feature for row in rows if row.is_inverted]
        )


def top_n_by_scorecard(
    funds: DataFrame,
    scorecards: Iterator[tuple[str, Scorecard]],
    features: Sequence[str],
    output_columns: Sequence[str],
    n: int,
) -> DataFrame:
    """Return the funds with ``rank_by_score`` at most ``n`` for each named scorecard.

    ``features`` lists every column the scorecards may use, and ``output_columns`` the fund columns
    to return. ``top<n>_rank`` is the row number within each profile, so it has no ties.
    """
    rank_column = f"top{n}_rank"
    schema_exprs = [
        "string(NULL) AS profile_name",
        f"bigint(NULL) AS {rank_column}",
        FUND_KEY,
        *output_columns,
    ]
    schema_exprs += ["double(NULL) AS profile_score", "bigint(NULL) AS rank_by_score"]
    ranked_dfs = [funds.filter("false").selectExpr(*schema_exprs)]
    bounds = fit_bounds(funds, features)
    while batch := dict(islice(scorecards, PROFILES_PER_SCAN)):
        log.info("Scoring the funds under the profiles %s", sorted(batch))
        ranked_dfs.append(
            _rank_top_funds(funds, batch, bounds, output_columns, n).withColumnRenamed(
                "position", rank_column
            )
        )
    return union_all(ranked_dfs)


def score_by_scorecard(
    funds: DataFrame,
    scorecards: Mapping[str, Scorecard],
    bounds: Bounds,
    output_columns: Sequence[str],
) -> DataFrame:
    """Return one row per fund and scorecard, with ``profile_name`` and ``profile_score``.

    Features are scaled once, and a single scoring expression reads the weights from columns.
    """
    features = [
        name
        for name in bounds
        if any(name in scorecard.weights for scorecard in scorecards.values())
    ]

    def build_weights_struct(name: str, scorecard: Scorecard) -> Column:
        total = math.fsum(scorecard.weights.values())
        weights = {
            feature: scorecard.weights.get(feature, 0.0) / total for feature in features
        }
        # An inverted feature contributes weight * (1 - x): a constant offset plus a negated weight.
        fields = {
            f"_weight_{f}": -weight if f in scorecard.inverted else weight
            for f, weight in weights.items()
        }
        fields.update(
            _start=math.fsum(weights.get(f, 0.0) for f in scorecard.inverted),
            _penalty=scorecard.penalty,
        )
        return F.struct(
            F.lit(name).alias("profile_name"),
            *(F.expr(f"{v!r}D AS {k}") for k, v in fields.items()),
        )

    scaled_df = funds.withColumns(
        {
            f"_scaled_{name}": min_max_scale(F.col(name), *bounds[name])
            for name in features
        }
    )
    weighted_df = scaled_df.select(
        "*",
        F.inline(
            F.array(
                *(
                    build_weights_struct(name, scorecard)
                    for name, scorecard in scorecards.items()
                )
            )
        ),
    )
    weighted_sum = F.expr(
        " + ".join(
            ["_start", *(f"_weight_{name} * _scaled_{name}" for name in features)]
        )
    )
    profile_score = apply_return_penalty(
        fraction_to_score(weighted_sum), F.col("_penalty")
    )
    return weighted_df.select(
        FUND_KEY, *output_columns, "profile_name", profile_score.alias("profile_score")
    )


def _rank_top_funds(
    funds: DataFrame,
    scorecards: Mapping[str, Scorecard],
    bounds: Bounds,
    output_columns: Sequence[str],
    n: int,
) -> DataFrame:
    scores_df = score_by_scorecard(funds, scorecards, bounds, output_columns)

    # A profile has at most 10,001 distinct scores, and at most n of them pass the rank filter.
    score_desc_window = Window.partitionBy("profile_name").orderBy(
        F.desc("profile_score")
    )
    profile_offset_sql = "sum(count) OVER (ORDER BY profile_name) - sum(count) OVER (PARTITION BY profile_name)"
    score_ranks_df = to_local(
        scores_df.groupBy("profile_name", "profile_score")
        .count()
        .withColumn(
            "rank_by_score", F.sum("count").over(score_desc_window) - F.col("count") + 1
        )
        .filter(F.col("rank_by_score") <= n)
        .withColumn("_earlier", F.expr(profile_offset_sql))
        .drop("count")
    )
    top_funds_df = scores_df.join(
        F.broadcast(score_ranks_df), ["profile_name", "profile_score"]
    )
    numbered_df = sequence_id(
        top_funds_df, ["profile_name", F.desc("profile_score"), FUND_KEY]
    )
    return numbered_df.withColumn(
        "position", F.col("position") - F.col("_earlier")
    ).drop("_earlier")
