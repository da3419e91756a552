"""Build the seven datasets for the exploratory charts from the clean table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.frames import create_local_df, existing_columns, union_all
from fundmill.operators import distributions, profiling
from fundmill.schema import RETURN_COLUMNS
from fundmill.sources.csv import MANIFEST_SCHEMA, describe_table
from fundmill.sources.tables import read_table
from fundmill.stages.outputs import OutputSpec, write_outputs

# Chart axis ranges. Out-of-range values are clamped to the nearest bound.
RETURN_RANGE = (-10, 50)
EXPENSE_RANGE = (0, 5)
SHARPE_RANGE = (-2, 4)

BOX_PLOT_CATEGORIES = 6

# Features in the correlation matrix, in row order.
CORRELATED_FEATURES = (
    *RETURN_COLUMNS,
    "sharpe",
    "expense_ratio",
    "std_dev",
    "beta",
    "alpha",
    "rari",
    "composite_return",
)


def return_histogram(funds: DataFrame) -> DataFrame:
    """Compute a 40-bin histogram of returns for each horizon, with the unclamped mean."""
    bins = distributions.histogram(
        funds, existing_columns(funds, RETURN_COLUMNS), 40, RETURN_RANGE
    )
    return bins.withColumnsRenamed(
        {"column_name": "horizon", "mean_value": "mean_return"}
    )


def risk_level_counts(funds: DataFrame) -> DataFrame:
    """Count the funds at each declared risk level, most common first."""
    return profiling.value_counts(funds, "risk_level")


def top_amcs_by_count(funds: DataFrame) -> DataFrame:
    """Return the 15 asset management companies (AMCs) with the most schemes."""
    return profiling.top_values(funds, "amc_name", 15)


def expense_return_trend(funds: DataFrame) -> DataFrame:
    """Fit a linear regression of composite return on expense ratio, and return the line as 200 points."""
    trend = distributions.linear_trend(
        funds, "expense_ratio", "composite_return", 200, EXPENSE_RANGE
    )
    return trend.withColumnRenamed("fitted", "fitted_return")


def sharpe_box_stats(funds: DataFrame) -> DataFrame:
    """Compute box-plot statistics of the Sharpe ratio for the largest categories."""
    return distributions.box_stats(
        funds, "sharpe", "category", BOX_PLOT_CATEGORIES, SHARPE_RANGE
    )


def sharpe_outliers(funds: DataFrame) -> DataFrame:
    """Return the funds whose Sharpe ratio is outside the box-plot fences of :func:`sharpe_box_stats`."""
    return distributions.box_outliers(
        funds, "sharpe", "category", BOX_PLOT_CATEGORIES, SHARPE_RANGE
    )


def correlation_matrix(funds: DataFrame) -> DataFrame:
    """Compute Pearson correlations between the return, risk and cost features."""
    return distributions.correlation_matrix(
        funds, existing_columns(funds, CORRELATED_FEATURES)
    )


DATASETS = {
    "return_histogram": OutputSpec(
        return_histogram,
        order=["horizon", "bin_no"],
        needs_some=RETURN_COLUMNS,
        at_least=1,
    ),
    "risk_level_counts": OutputSpec(risk_level_counts, ["risk_level"], ["position"]),
    "top_amcs_by_count": OutputSpec(top_amcs_by_count, ["amc_name"], ["position"]),
    "expense_return_trend": OutputSpec(
        expense_return_trend, ["expense_ratio", "composite_return"], ["point_no"]
    ),
    "sharpe_box_stats": OutputSpec(
        sharpe_box_stats, ["sharpe", "category"], ["position"]
    ),
    "correlation_matrix": OutputSpec(
        correlation_matrix, needs_some=CORRELATED_FEATURES, at_least=4
    ),
    "size_share": OutputSpec(
        distributions.size_share, ["fund_size_category"], ["bucket_no"]
    ),
}


def explore(funds: DataFrame, folder: str) -> DataFrame:
    """Write each dataset whose required columns are in the clean table, and return a summary of the written tables."""
    spark = funds.sparkSession
    summaries = [create_local_df(spark, [], MANIFEST_SCHEMA)]
    for name in write_outputs(funds, DATASETS, folder):
        dataset = read_table(spark, f"{folder}/{name}")
        summary = describe_table(dataset, name)
        summaries.append(
            summary
            if "fund_count" in dataset.columns
            else summary.withColumn("fund_total", F.lit(None))
        )
    return union_all(summaries).withColumnRenamed("table_name", "dataset")
