"""Aggregations for exploratory charts: histograms, shares, trend lines, box plots and correlations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.frames import create_local_df, to_local
from fundmill.functions.labels import SIZE_BUCKETS
from fundmill.functions.numeric import TOLERANCE, clip, finite, round_bounded
from fundmill.operators.profiling import QUARTILES, top_values
from fundmill.operators.quantiles import quantiles_by

Limits = tuple[float, float] | None

# Distance from the quartiles to the box-plot fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def _clip_to_limits(value: Column, limits: Limits) -> Column:
    return clip(value, *limits) if limits else value


def histogram(
    df: DataFrame, columns: Sequence[str], num_bins: int, limits: Limits = None
) -> DataFrame:
    """Count values in equal-width bins over each column's observed range, including empty bins.

    Values are clipped to ``limits`` first; ``mean_value`` uses the unclipped values. Bins include their
    lower edge, and the last also includes its upper edge. A constant column's range is padded by 0.5 each way.
    """
    values_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .withColumn("x", _clip_to_limits(F.col("value"), limits))
    )
    ranges_df = to_local(
        values_df.groupBy("column_name")
        .agg(
            F.min("x").alias("lowest"),
            F.max("x").alias("highest"),
            F.avg("value").alias("mean_value"),
        )
        .withColumn("margin", F.expr("if(lowest = highest, 0.5D, 0D)"))
        .selectExpr(
            "column_name",
            "lowest - margin AS low",
            "highest + margin AS high",
            "mean_value",
        )
        .withColumn("width", F.expr(f"(high - low) / {num_bins}"))
    )
    bin_no = F.expr(
        f"int(least(floor(try_divide(x - low + {TOLERANCE}, width)) + 1, {num_bins})) AS bin_no"
    )
    counts_df = to_local(
        values_df.join(F.broadcast(ranges_df), "column_name")
        .groupBy("column_name", bin_no)
        .count()
    )
    return (
        ranges_df.withColumn("bin_no", F.expr(f"explode(sequence(1, {num_bins}))"))
        .join(counts_df, ["column_name", "bin_no"], "left")
        .selectExpr(
            "column_name",
            "bin_no",
            "low + (bin_no - 1) * width AS bin_low",
            f"if(bin_no = {num_bins}, high, low + bin_no * width) AS bin_high",
            "coalesce(count, 0) AS fund_count",
            "mean_value",
        )
    )


def size_share(funds: DataFrame) -> DataFrame:
    """Return the count and percentage of funds in each size bucket. Funds without a bucket are excluded."""
    bucketed_df = funds.filter(F.col("fund_size_category").isin(*SIZE_BUCKETS))
    counts = dict(bucketed_df.groupBy("fund_size_category").count().collect())
    rows = [
        (bucket_no, label, counts.get(label, 0))
        for bucket_no, label in enumerate(SIZE_BUCKETS, start=1)
    ]
    counts_df = create_local_df(
        funds.sparkSession,
        rows,
        "bucket_no int, fund_size_category string, fund_count bigint",
    )
    return counts_df.withColumn(
        "share_pct",
        round_bounded(100.0 * F.col("fund_count") / (sum(counts.values()) or 1), 1),
    )


def linear_trend(
    df: DataFrame, x: str, y: str, num_points: int, limits: Limits = None
) -> DataFrame:
    """Fit a least-squares line of ``y`` on the clipped ``x`` and return evenly spaced points along it.

    Returns no rows unless ``x`` has at least two distinct values.
    """
    pairs_df = df.select(
        _clip_to_limits(F.col(x), limits).alias("x"), F.col(y).alias("y")
    ).dropna()
    regression_df = pairs_df.selectExpr(
        "regr_slope(y, x) AS slope",
        "regr_intercept(y, x) AS intercept",
        "min(x) AS low",
        "max(x) AS high",
    )
    x_value_sql = f"if(point_no = {num_points}, high, low + (point_no - 1) * (high - low) / {num_points - 1})"
    return (
        regression_df.filter("low < high")
        .withColumn("point_no", F.expr(f"explode(sequence(1, {num_points}))"))
        .withColumn(x, F.expr(x_value_sql))
        .selectExpr(
            "point_no",
            f"`{x}`",
            f"intercept + slope * `{x}` AS fitted",
            "slope",
            "intercept",
        )
    )


def _flag_iqr_outliers(
    df: DataFrame, value_column: str, group_column: str, top: int, limits: Limits
) -> DataFrame:
    """Return rows in the ``top`` largest groups, with their quartiles, ``clamped`` value and outlier ``side``."""
    top_groups_df = top_values(df, group_column, top)
    groups = top_groups_df.collect()
    clipped_df = df.withColumn("clamped", _clip_to_limits(F.col(value_column), limits))
    quartiles = quantiles_by(
        clipped_df,
        ["clamped"],
        QUARTILES,
        group_column,
        [group[group_column] for group in groups],
    )
    quartiles_df = create_local_df(
        df.sparkSession,
        [(*group, *quartiles[group[group_column]]["clamped"]) for group in groups],
        f"{top_groups_df.schema.toDDL()}, q1 double, median double, q3 double",
    )
    fence_offset = f"({IQR_MULTIPLIER}D * (q3 - q1) + {TOLERANCE})"
    side = F.expr(
        f"CASE WHEN clamped < q1 - {fence_offset} THEN 'low' WHEN clamped > q3 + {fence_offset} THEN 'high' END"
    )
    return clipped_df.join(F.broadcast(quartiles_df), group_column).withColumn(
        "side", side
    )


def box_stats(
    df: DataFrame, value_column: str, group_column: str, top: int, limits: Limits = None
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of a clipped column for the ``top`` largest groups."""
    return (
        _flag_iqr_outliers(
            df.select(group_column, value_column),
            value_column,
            group_column,
            top,
            limits,
        )
        .groupBy(group_column, "position", "fund_count")
        .agg(
            F.expr(
                "least(min(clamped) FILTER (WHERE side IS NULL), min(q1)) AS whisker_low"
            ),
            F.min("q1").alias("q1"),
            F.min("median").alias(f"median_{value_column}"),
            F.min("q3").alias("q3"),
            F.expr(
                "greatest(max(clamped) FILTER (WHERE side IS NULL), min(q3)) AS whisker_high"
            ),
            F.count("side").alias("outlier_count"),
        )
    )


def box_outliers(
    df: DataFrame, value_column: str, group_column: str, top: int, limits: Limits = None
) -> DataFrame:
    """Return the rows that :func:`box_stats` counts as outliers, with the clipped value and outlier ``side``."""
    outliers_df = _flag_iqr_outliers(
        df, value_column, group_column, top, limits
    ).filter("side IS NOT NULL")
    return outliers_df.select(
        *df.columns, F.col("clamped").alias(f"clamped_{value_column}"), "side"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the lower triangle of the Pearson correlation matrix, using pairwise-complete rows.

    The coefficient is null if either column is constant on those rows. Rows are aggregated once, grouped
    by null pattern, and each pair combines the groups where both columns are non-null. Values are
    mean-centred to avoid losing precision in the sums.
    """
    indices = range(len(columns))
    values_df = df.selectExpr(
        *(f"double(`{name}`) AS x{index}" for index, name in enumerate(columns))
    )
    summary_exprs = (
        F.struct(F.coalesce(finite(F.avg(x)), F.lit(0.0)), F.bool_or(F.isnull(x)))
        for x in values_df.columns
    )
    means, has_nulls = zip(*values_df.agg(*summary_exprs).first(), strict=True)
    centred_df = values_df.selectExpr(
        "*", *(f"x{index} - {mean!r}D AS d{index}" for index, mean in enumerate(means))
    )
    partial_aggs_df = centred_df.groupBy(
        *(F.isnull(f"x{i}") for i in indices if has_nulls[i])
    ).agg(
        F.expr("count(*) AS n"),
        *(
            F.expr(f"{agg_func}(x{i}) AS {agg_func}{i}")
            for i in indices
            for agg_func in ("min", "max")
        ),
        *(F.expr(f"sum(d{i}) AS s{i}") for i in indices),
        *(
            F.expr(f"sum(d{i} * d{j}) AS s{i}_{j}")
            for i in indices
            for j in range(i + 1)
        ),
    )

    pairs = [(i, j) for i in indices for j in range(i)]
    stack_args = ", ".join(
        f"{pair_id}, min{i}, max{i}, min{j}, max{j}, s{i}, s{j}, s{i}_{i}, s{j}_{j}, s{i}_{j}"
        for pair_id, (i, j) in enumerate(pairs)
    )

    def comoment_sql(a: str, b: str) -> str:
        return f"(sum({a}{b}) - sum({a}) * sum({b}) / sum(n))"

    pair_stats_df = (
        partial_aggs_df.selectExpr(
            "n",
            f"stack({len(pairs)}, {stack_args}) AS (pair, x0, x1, y0, y1, x, y, xx, yy, xy)",
        )
        .filter("xy IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.sum("n").alias("pair_count"),
            F.expr("min(x0) < max(x1) AND min(y0) < max(y1) AS varies"),
            F.expr(
                f"try_divide({comoment_sql('x', 'y')}, sqrt({comoment_sql('x', 'x')}) * sqrt({comoment_sql('y', 'y')})) AS r"
            ),
        )
    )
    named_pairs = [
        (pair_id, columns[i], columns[j]) for pair_id, (i, j) in enumerate(pairs)
    ]
    pair_names_df = create_local_df(
        df.sparkSession, named_pairs, "pair int, col_a string, col_b string"
    )
    return pair_names_df.join(to_local(pair_stats_df), "pair", "left").select(
        "col_a",
        "col_b",
        F.expr("coalesce(pair_count, 0) AS pair_count"),
        F.when(F.col("varies"), clip(finite(F.col("r")), -1, 1)).alias("correlation"),
    )
