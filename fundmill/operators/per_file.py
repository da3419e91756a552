"""Clean and score multiple fund files at once, using per-file statistics.

Schemas vary between files. A column that is missing from a file, or has no numeric values in it, stays
null for the whole file after imputation. A row-level null check therefore detects a missing column, and
all files can share one query plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.numeric import (
    sum_columns,
    is_non_numeric,
    parse_number,
    weighted_mean_ignore_nulls,
)
from fundmill.operators.cleaning import has_return
from fundmill.operators.features import RETURN_WEIGHTS, rari, sharpe_fallback
from fundmill.operators.group_quantiles import group_quantiles
from fundmill.operators.imputation import MODE_SQL
from fundmill.operators.joins import join_lookup
from fundmill.operators.ranking import rank_scores_within
from fundmill.operators.scoring import (
    STANDARD_SCORECARD,
    fraction_to_score,
    apply_return_penalty,
    with_group_bounds,
)
from fundmill.schema import LINE_KEY, RETURN_COLUMNS, SCORE
from fundmill.scratch import materialise

FILE = "file_name"

# Raw input columns used to compute the standard score.
SCORE_INPUT_COLUMNS = (*RETURN_COLUMNS, "expense_ratio", "sharpe", "alpha", "std_dev")


def score_each_file(records: DataFrame) -> DataFrame:
    """Clean, score and rank raw records within each file. Expects numeric columns as unparsed strings."""
    funds = materialise(
        _add_features(_fill_medians(materialise(_parse_numeric_columns(records))))
    )
    with_bounds, bounds = with_group_bounds(funds, FILE)
    has_feature = {
        name: F.col(name).isNotNull() for name in STANDARD_SCORECARD.features
    }
    terms = [
        (F.when(has_feature[name], STANDARD_SCORECARD.scaled(name, bounds)), weight)
        for name, weight in STANDARD_SCORECARD.weights.items()
    ]
    scored = with_bounds.select(
        *LINE_KEY,
        "composite_return",
        "sharpe",
        sum_columns(
            is_present.cast("int") for is_present in has_feature.values()
        ).alias("feature_count"),
        apply_return_penalty(
            fraction_to_score(weighted_mean_ignore_nulls(terms)),
            STANDARD_SCORECARD.penalty,
        ).alias(SCORE),
    )
    return rank_scores_within(scored, FILE, SCORE, "rank_in_file")


def unscorable_files(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Return the files for which :func:`score_each_file` produces no rows, with the reason."""
    any_return = F.coalesce(*(parse_number(F.col(name)) for name in RETURN_COLUMNS))
    return_counts = records.groupBy(FILE).agg(F.count(any_return).alias("returns"))
    reason = F.coalesce(
        "header_problem",
        F.when(F.col("returns").isNull(), "no_good_records").when(
            F.col("returns") == 0, "no_returns"
        ),
    )
    return (
        headers.join(return_counts, FILE, "left")
        .select(FILE, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def _parse_numeric_columns(records: DataFrame) -> DataFrame:
    """Drop records without returns, impute nulls in text columns with the mode, then parse the numbers.

    A column is treated as text within a file if it has any non-numeric value, even in a dropped record.
    """
    flagged = records.select(
        *LINE_KEY, *SCORE_INPUT_COLUMNS, has_return(records).alias("is_kept")
    )
    fill_values = (
        flagged.unpivot(
            [FILE, "is_kept"], list(SCORE_INPUT_COLUMNS), "column_name", "text"
        )
        .groupBy(FILE, "column_name", "text")
        .agg(F.count_if("is_kept").alias("count"))
        .groupBy(FILE, "column_name")
        .agg(
            F.when(F.bool_or(is_non_numeric(F.col("text"))), F.expr(MODE_SQL)).alias(
                "fill"
            )
        )
        .groupBy(FILE)
        .agg(
            F.expr("map_from_entries(collect_list(struct(column_name, fill))) AS fills")
        )
    )
    valid_records = join_lookup(
        flagged.filter("is_kept"), materialise(fill_values), [FILE]
    )
    imputed = valid_records.selectExpr(
        *LINE_KEY,
        *(
            f"coalesce({name}, fills['{name}']) AS {name}"
            for name in SCORE_INPUT_COLUMNS
        ),
    )
    return imputed.withColumns(
        {name: parse_number(F.col(name)) for name in SCORE_INPUT_COLUMNS}
    )


def _fill_medians(funds: DataFrame) -> DataFrame:
    medians = group_quantiles(
        funds, FILE, {f"_median_{name}": (name, 0.5) for name in SCORE_INPUT_COLUMNS}
    )
    with_medians = join_lookup(funds, materialise(medians), [FILE])
    return with_medians.selectExpr(
        *LINE_KEY,
        *(
            f"coalesce({name}, _median_{name}) AS {name}"
            for name in SCORE_INPUT_COLUMNS
        ),
    )


def _add_features(funds: DataFrame) -> DataFrame:
    composite_return = weighted_mean_ignore_nulls(
        [(F.col(name), weight) for name, weight in RETURN_WEIGHTS.items()]
    )
    has_volatility = F.col("std_dev").isNotNull()
    return (
        funds.withColumn("composite_return", composite_return)
        .filter("composite_return IS NOT NULL")
        .withColumns(
            {
                "rari": F.when(has_volatility, rari()),
                "sharpe": F.coalesce(
                    "sharpe", F.when(has_volatility, sharpe_fallback())
                ),
            }
        )
    )
