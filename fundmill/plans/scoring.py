"""Queries that score and rank funds. Only ``score_funds`` and ``leaderboard`` require clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.clustering.vectors import CLUSTER_FEATURES
from fundmill.operators import analyst_profiles, ranking, report, scaling, scoring
from fundmill.operators.cleaning import clean
from fundmill.operators.leaders import best_funds
from fundmill.operators.scoring import STANDARD_SCORECARD
from fundmill.plans.cleaning import clean_funds
from fundmill.plans.inputs import (
    fixed_size_result,
    read_legacy_funds,
    many_scans,
    resolve_output_dir,
    read_raw_funds,
    scored,
    materialise_clean_funds,
    stored_result,
    load_tiered_funds,
)
from fundmill.schema import CLUSTER, FUND_KEY, SCORE, TIER, TOP_FLAG
from fundmill.scratch import materialise
from fundmill.sources.tables import read_input, write_table
from fundmill.stages import charts
from fundmill.stages.scoring import score_list


@many_scans
def score_funds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stage 2 on the raw funds and return each cleaned fund's risk tier, score and three ranks.

    Writes the ``clean`` and ``scored`` tables, and logs the selected k, the clusters and the score
    summary to ``run_log``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    scored_df = score_list(clean_funds(spark, data_dir, output_path), output_path)
    return scored_df.select(
        FUND_KEY, CLUSTER, TIER, SCORE, "positive_1yr", *ranking.FUND_RANKS, TOP_FLAG
    )


def top_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 funds with the highest score, in full. Of tied funds the one listed earlier comes first."""
    return best_funds(read_raw_funds(spark, data_dir))


@many_scans
@fixed_size_result
def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the top 20 funds: truncated name, score, and cluster for the bar colour."""
    return report.leaderboard(load_tiered_funds(spark, data_dir, ["scheme_name"]))


def investment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's standard score, before and after the penalty for a non-positive one-year return."""
    return scored(spark, data_dir).select(FUND_KEY, "base_score", "positive_1yr", SCORE)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each fund's six score features from 0 (worst) to 1 (best), for use with custom weights."""
    funds = materialise_clean_funds(spark, data_dir, STANDARD_SCORECARD.features)
    return scaling.minmax_scale(
        funds,
        STANDARD_SCORECARD.features,
        STANDARD_SCORECARD.inverted,
        STANDARD_SCORECARD.tails,
    )


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's score breakdown: points per feature and the number of clamped features."""
    components_df = scoring.score_components(
        materialise_clean_funds(spark, data_dir, STANDARD_SCORECARD.features)
    )
    return components_df.select(
        FUND_KEY,
        *(f"{name}_points" for name in STANDARD_SCORECARD.features),
        "clamped_count",
    )


def rank_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all funds by score, by composite return and by Sharpe ratio. Ties share a rank."""
    return ranking.rank_funds(scored(spark, data_dir)).select(
        FUND_KEY, SCORE, *ranking.FUND_RANKS, TOP_FLAG
    )


def score_legacy_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the legacy funds. They have no alpha, so its weight is redistributed to the other features."""
    funds = scoring.score(
        materialise(
            clean(read_legacy_funds(spark, data_dir), STANDARD_SCORECARD.inputs)
        )
    )
    return ranking.rank_funds(funds.select(FUND_KEY, SCORE, "positive_1yr"))


def risk_return_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scatter plot point per fund, for return against volatility or cost, with the top 50 flagged."""
    return charts.risk_return_points(scored(spark, data_dir, ["std_dev"]))


@fixed_size_result
def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of score statistics: central tendency, range and the number of penalised funds."""
    return scoring.score_summary(scored(spark, data_dir))


@fixed_size_result
def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram over the score range. Each row includes the mean and the top-50 cutoff."""
    return charts.score_histogram(scored(spark, data_dir))


@many_scans
def export_score_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stage 2 once, write its six chart datasets to ``charts`` and return one row per dataset."""
    output_path = resolve_output_dir(spark, output_dir)
    score_funds(spark, data_dir, output_path)
    return charts.export_score_charts(spark, output_path)


@stored_result
def screen_funds(
    spark: SparkSession,
    data_dir: str,
    category: str = "Equity",
    min_score: float = 60.0,
) -> DataFrame:
    """Return a category's funds outside the top 50 that reach ``min_score`` and have a positive one-year return.

    Scores and ranks are computed over all funds before the filter is applied.
    """
    display_columns = ["scheme_name", "amc_name", "returns_3yr", "expense_ratio", SCORE]
    funds = scored(spark, data_dir, ["category", *display_columns]).select(
        FUND_KEY, "category", "positive_1yr", *display_columns
    )
    condition = (
        (F.col("category") == category)
        & F.col("positive_1yr")
        & (F.col(SCORE) >= min_score)
        & ~F.col(TOP_FLAG)
    )
    return report.screen_funds(ranking.rank_funds(funds), condition).select(
        FUND_KEY, "position", *display_columns, "rank_by_score"
    )


@stored_result
def top30_by_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 30 funds, including ties, for each set of weights in ``score_profiles``.

    Invalid profile rows are written to ``unusable_profile_rows`` with the rejection reason.
    """
    validated_profiles = analyst_profiles.validate_profiles(
        read_input(spark, data_dir, "score_profiles"), CLUSTER_FEATURES
    )
    write_table(
        validated_profiles.filter("problem IS NOT NULL"),
        f"{resolve_output_dir(spark, output_dir)}/unusable_profile_rows",
    )
    display_columns = ["scheme_name", "category"]
    funds = materialise_clean_funds(
        spark, data_dir, [*display_columns, *CLUSTER_FEATURES]
    )
    return analyst_profiles.top_n_by_scorecard(
        funds,
        analyst_profiles.build_scorecards(validated_profiles),
        CLUSTER_FEATURES,
        display_columns,
        30,
    )


def peer_group_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's score and rank within its sub-category, along with its overall score.

    The standard score favours whichever asset class performed best. The peer score avoids that bias by
    comparing only similar funds.
    """
    peer_scores = scoring.score_within_groups(
        scored(spark, data_dir, ["sub_category"]), "sub_category", "peer_score"
    )
    ranked_df = ranking.rank_scores_within(
        peer_scores, "sub_category", "peer_score", "peer_rank", size="peer_count"
    )
    return ranked_df.select(
        FUND_KEY, "sub_category", "peer_count", "peer_score", "peer_rank", SCORE
    )


def rank_within_amc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fund within its AMC, with the cumulative AUM of that AMC's funds that score at least as high."""
    funds = scored(spark, data_dir, ["amc_name", "fund_size_cr"]).select(
        FUND_KEY, "amc_name", SCORE, "fund_size_cr"
    )
    running_totals = {"aum_at_or_above_cr": "fund_size_cr"}
    ranked_df = ranking.rank_scores_within(
        funds,
        "amc_name",
        SCORE,
        "rank_in_amc",
        size="amc_fund_count",
        totals=running_totals,
    )
    return ranked_df.drop("fund_size_cr")
