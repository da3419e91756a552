"""Approximate queries that trade a bounded error for fewer scans and smaller shuffles."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.clustering.vectors import CLUSTER_FEATURES
from fundmill.operators import sketches
from fundmill.operators.ranking import add_competition_ranks
from fundmill.operators.scaling import fit_bounds
from fundmill.operators.scoring import STANDARD_SCORECARD, score
from fundmill.plans.inputs import load_clean_funds, read_raw_funds
from fundmill.schema import FUND_KEY, SCORE


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of each clustering feature with a 0.1% rank error, usually in a single scan."""
    funds = load_clean_funds(spark, data_dir, CLUSTER_FEATURES)
    return sketches.quantile_estimates(
        funds, CLUSTER_FEATURES, percents=(1, 25, 33, 50, 66, 75, 99)
    )


def approx_investment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score funds using winsorization bounds with a 0.1% rank error, avoiding the extra scans for exact bounds.

    ``approx_rank`` is the exact rank of ``approx_score``.
    """
    funds = load_clean_funds(spark, data_dir, STANDARD_SCORECARD.inputs)
    scores = score(
        funds,
        bounds=fit_bounds(
            funds, STANDARD_SCORECARD.features, rank_error=sketches.RANK_ERROR
        ),
    )
    return add_competition_ranks(
        scores.selectExpr(FUND_KEY, "positive_1yr", f"{SCORE} AS approx_score"),
        {"approx_rank": "approx_score"},
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct scheme, AMC and manager counts per raw category to within 5%, without shuffling the names."""
    columns_by_alias = {
        "scheme_estimate": "scheme_name",
        "amc_estimate": "amc_name",
        "manager_estimate": "fund_manager",
    }
    return sketches.distinct_estimates(
        read_raw_funds(spark, data_dir), "category", columns_by_alias
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent AMCs, managers, sub-categories and scheme names in the raw data, to detect data skew.

    Values with a frequency of at least 0.5% in their column are always included, and those below 0.4% never are.
    """
    columns = ["amc_name", "fund_manager", "sub_category", "scheme_name"]
    return sketches.frequent_values(
        read_raw_funds(spark, data_dir), columns, share=0.0045
    )
