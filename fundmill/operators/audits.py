"""Score quality audits: invalid metrics, duplicate funds, feature sensitivity and feature drift."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundmill.frames import columns_of_type, existing_columns
from fundmill.functions.numeric import TOLERANCE, parse_number
from fundmill.operators.analyst_profiles import score_by_scorecard
from fundmill.operators.cleaning import nullify_non_finite
from fundmill.operators.quantiles import quantiles
from fundmill.operators.ranking import add_top_n_flag
from fundmill.operators.scaling import fit_bounds
from fundmill.operators.scoring import STANDARD_SCORECARD, Scorecard, score
from fundmill.schema import FUND_KEY, SCORE, TOP_FLAG, TOP_N

DRIFT_BINS = 10


def list_invalid_metrics(funds: DataFrame, metric_columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the metrics that are null or non-numeric in a standardised row."""
    string_columns = columns_of_type(funds, StringType)
    values = {
        name: parse_number(F.col(name)) if name in string_columns else F.col(name)
        for name in existing_columns(funds, metric_columns)
    }
    return F.concat_ws(
        ",", *(F.when(value.isNull(), name) for name, value in values.items())
    )


def find_duplicate_funds(raw_df: DataFrame) -> DataFrame:
    """Return one row per record duplicated under multiple keys, with the excess AUM its duplicates add to totals."""
    non_key_columns = [name for name in raw_df.columns if name != FUND_KEY]
    return (
        nullify_non_finite(raw_df)
        .groupBy(non_key_columns)
        .agg(
            F.min(FUND_KEY).alias("first_fund_key"), F.count("*").alias("listing_count")
        )
        .filter("listing_count > 1")
        .selectExpr(
            "first_fund_key",
            "scheme_name",
            "amc_name",
            "listing_count",
            "(listing_count - 1) * fund_size_cr AS excess_aum_cr",
        )
    )


def score_sensitivity(
    funds: DataFrame, scorecard: Scorecard = STANDARD_SCORECARD
) -> DataFrame:
    """Rescore with each feature left out, reporting the score changes and how many funds stay in the top N."""
    scorecard = scorecard.restricted_to(funds.columns)
    bounds = fit_bounds(funds, scorecard.features, scorecard.tails)
    variants = {
        omitted: replace(
            scorecard,
            weights={
                name: weight
                for name, weight in scorecard.weights.items()
                if name != omitted
            },
        )
        for omitted in scorecard.features
    }
    # A variant has at most 10,001 distinct scores, which bounds the window partition size.
    score_stats_df = (
        score_by_scorecard(
            add_top_n_flag(score(funds, scorecard, bounds)),
            variants,
            bounds,
            [SCORE, TOP_FLAG],
        )
        .withColumn("change", F.abs(F.col("profile_score") - F.col(SCORE)))
        .groupBy(F.col("profile_name").alias("omitted_feature"), "profile_score")
        .agg(
            F.count("*").alias("funds"),
            F.count_if(TOP_FLAG).alias("leaders"),
            F.sum("change").alias("total_change"),
            F.max("change").alias("change"),
        )
    )
    score_desc_window = Window.partitionBy("omitted_feature").orderBy(
        F.desc("profile_score")
    )
    return (
        score_stats_df.withColumn(
            "above", F.sum("funds").over(score_desc_window) - F.col("funds")
        )
        .groupBy("omitted_feature")
        .agg(
            F.expr("sum(total_change) / sum(funds) AS mean_score_change"),
            F.expr("max(change) AS max_score_change"),
            F.expr("sum(leaders) AS top50_count"),
            F.expr(f"sum(if(above < {TOP_N}, leaders, 0)) AS top50_kept"),
        )
    )


def feature_drift(
    baseline_df: DataFrame, recent_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature, binned by the baseline deciles.

    As a rule of thumb, a PSI below 0.1 indicates no significant drift, and above 0.25 statistics
    fitted on the baseline should be refitted. Each bin count is smoothed by adding 0.5, so that an
    empty bin does not make the index infinite. Features with no values in either dataset are omitted.
    """
    deciles = quantiles(
        baseline_df, features, [i / DRIFT_BINS for i in range(1, DRIFT_BINS)]
    )

    def assign_bins(df: DataFrame, is_recent: bool) -> DataFrame:
        bin_exprs = [
            " + ".join(
                f"int(`{name}` > {'NULL' if edge is None else f'{edge + TOLERANCE!r}D'})"
                for edge in edges
            )
            + f" AS `{name}`"
            for name, edges in deciles.items()
        ]
        return df.selectExpr(f"{is_recent} AS is_recent", *bin_exprs).unpivot(
            "is_recent", list(features), "feature", "bin"
        )

    def count_per_bin(condition: str) -> Column:
        return F.array(
            *(
                F.expr(f"sum(if({condition} AND bin = {bin_index}, count, 0))")
                for bin_index in range(DRIFT_BINS)
            )
        )

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def compute_psi_term(
        baseline_bin_count: Column, recent_bin_count: Column
    ) -> Column:
        baseline_share = (baseline_bin_count + 0.5) / (
            F.col("baseline_count") + DRIFT_BINS / 2
        )
        recent_share = (recent_bin_count + 0.5) / (
            F.col("recent_count") + DRIFT_BINS / 2
        )
        return (recent_share - baseline_share) * F.ln(recent_share / baseline_share)

    counts_df = (
        assign_bins(baseline_df, False)
        .union(assign_bins(recent_df, True))
        .groupBy("feature", "is_recent", "bin")
        .count()
    )
    return (
        counts_df.groupBy("feature")
        .agg(
            count_per_bin("NOT is_recent").alias("baseline"),
            count_per_bin("is_recent").alias("recent"),
        )
        .withColumns(
            {
                f"{dataset}_count": sum_array(F.col(dataset)).cast("bigint")
                for dataset in ("baseline", "recent")
            }
        )
        .filter("baseline_count > 0 AND recent_count > 0")
        .withColumn(
            "stability_index",
            sum_array(F.zip_with("baseline", "recent", compute_psi_term)),
        )
        .drop("baseline", "recent")
    )
