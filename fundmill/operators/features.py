"""Return and risk features derived from cleaned metrics. A feature is skipped if its input columns are missing."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.frames import existing_columns
from fundmill.functions.labels import size_bucket
from fundmill.functions.numeric import finite, safe_divide, row_stddev, weighted_mean
from fundmill.operators.joins import with_global_stats
from fundmill.schema import RETURN_COLUMNS

# Longer horizons have more weight in the composite return.
RETURN_WEIGHTS = {"returns_1yr": 0.20, "returns_3yr": 0.35, "returns_5yr": 0.45}

# Long-term government bond yield, in percent. Used when the input has no Sharpe ratio column.
RISK_FREE_RATE = 6.5

# Maps each derived column, in output order, to its input columns.
FEATURE_INPUTS = {
    "sharpe": (*RETURN_COLUMNS, "std_dev"),
    "composite_return": RETURN_COLUMNS,
    "rari": (*RETURN_COLUMNS, "std_dev"),
    "net_return": (*RETURN_COLUMNS, "expense_ratio"),
    "fund_size_category": ("fund_size_cr",),
    "return_consistency": RETURN_COLUMNS,
}


def composite_return(
    return_columns: Collection[str], weights: Mapping[str, float] = RETURN_WEIGHTS
) -> Column:
    """The weighted blend of the return columns in ``horizons``, with the weights rescaled over them."""
    return weighted_mean(
        [
            (F.col(name), weight)
            for name, weight in weights.items()
            if name in return_columns
        ]
    )


def sharpe_fallback(risk_free_rate: float = RISK_FREE_RATE) -> Column:
    """Estimate the Sharpe ratio: composite return in excess of the risk-free rate, per unit of volatility."""
    return safe_divide(F.col("composite_return") - risk_free_rate, F.col("std_dev"))


def rari() -> Column:
    """Compute the risk-adjusted return index: composite return per unit of volatility."""
    return safe_divide(F.col("composite_return"), F.col("std_dev"))


def net_return() -> Column:
    """Compute the composite return net of the expense ratio."""
    return finite(F.col("composite_return") - F.col("expense_ratio"))


def add_row_features(funds: DataFrame) -> DataFrame:
    """Add the row-level features, which depend only on a fund's own metrics. Supports streaming."""
    columns = funds.columns
    features = {}
    if return_columns := existing_columns(funds, RETURN_COLUMNS):
        funds = funds.withColumn("composite_return", composite_return(return_columns))
        if "std_dev" in columns:
            features["rari"] = rari()
            if "sharpe" not in columns:
                features["sharpe"] = sharpe_fallback()
        if "expense_ratio" in columns:
            features["net_return"] = net_return()
    if "fund_size_cr" in columns:
        features["fund_size_category"] = size_bucket(F.col("fund_size_cr"))
    return funds.withColumns(features)


def add_return_consistency(funds: DataFrame) -> DataFrame:
    """Add ``return_consistency``: the highest cross-horizon return standard deviation of any fund, minus the fund's own."""
    return_columns = existing_columns(funds, RETURN_COLUMNS)
    if len(return_columns) < 2:
        return funds
    stddev_df = funds.withColumn(
        "_spread", row_stddev([F.col(name) for name in return_columns])
    )
    stddev = finite(F.col("_spread"))
    with_max_df = with_global_stats(stddev_df, _widest=F.max(stddev))
    return with_max_df.withColumn("return_consistency", F.col("_widest") - stddev).drop(
        "_spread", "_widest"
    )
