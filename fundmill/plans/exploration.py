"""Exploratory analysis queries on the cleaned funds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from fundmill.frames import columns_of_type
from fundmill.operators import distributions, profiling
from fundmill.operators.features import FEATURE_INPUTS
from fundmill.plans.cleaning import clean_funds
from fundmill.plans.inputs import (
    load_clean_funds,
    fixed_size_result,
    resolve_output_dir,
    materialise_clean_funds,
    stored_result,
)
from fundmill.schema import NUMERIC_COLUMNS, RETURN_COLUMNS
from fundmill.stages import exploration


def explore_funds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the funds once, write all chart datasets to ``exploration``, and return one row per dataset with its size."""
    output_root = resolve_output_dir(spark, output_dir)
    return exploration.explore(
        clean_funds(spark, data_dir, output_root), f"{output_root}/exploration"
    )


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of returns from -10% to 50% per horizon. Out-of-range values go in the edge bins."""
    return exploration.return_histogram(
        load_clean_funds(spark, data_dir, RETURN_COLUMNS)
    )


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count funds per declared risk level, including levels outside 1 to 6."""
    return exploration.risk_level_counts(
        load_clean_funds(spark, data_dir, ["risk_level"])
    )


def top_amcs_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 AMCs by fund count. Different spellings of a name count as separate AMCs."""
    return exploration.top_amcs_by_count(
        load_clean_funds(spark, data_dir, ["amc_name"])
    )


def size_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of funds per size category (small, mid, large, giant), excluding sizes of 0 or less."""
    return distributions.size_share(
        load_clean_funds(spark, data_dir, ["fund_size_category"])
    )


def expense_return_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 200 points on the least-squares line of return against expense ratio, with ratios clamped to 0-5%."""
    return exploration.expense_return_trend(
        load_clean_funds(spark, data_dir, ["expense_ratio", "composite_return"])
    )


@fixed_size_result
def sharpe_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles, whiskers and outlier counts of Sharpe ratios, clamped to [-2, 4], in the six largest categories."""
    return exploration.sharpe_box_stats(
        materialise_clean_funds(spark, data_dir, ["category", "sharpe"])
    )


@stored_result
def sharpe_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds counted as outliers in ``sharpe_box_stats``, each labelled low or high."""
    return exploration.sharpe_outliers(
        materialise_clean_funds(spark, data_dir, ["scheme_name", "category", "sharpe"])
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for the 45 feature pairs, or null where either feature is constant."""
    return exploration.correlation_matrix(
        load_clean_funds(spark, data_dir, exploration.CORRELATED_FEATURES)
    )


@fixed_size_result
def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics, including exact quartiles, per metric and numeric feature."""
    funds = materialise_clean_funds(
        spark, data_dir, [*NUMERIC_COLUMNS, *FEATURE_INPUTS]
    )
    return profiling.describe_numeric(funds, columns_of_type(funds, DoubleType))
