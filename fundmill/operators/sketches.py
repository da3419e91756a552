"""Approximate aggregations with bounded error and fixed memory, for tables where exact results are too expensive."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.frames import create_local_df
from fundmill.operators.quantiles import quantiles

# Maximum rank error of an approximate quantile, as a fraction of the value count.
RANK_ERROR = 0.001

# 2**15 registers give a standard error of 0.6%, so a 5% error is eight standard deviations out.
DISTINCT_SKETCH_BITS = 15

# A frequent-items sketch of this size has a count error of at most 0.035% of the total value count.
MAX_TRACKED_VALUES = 10_000

# Merge sketches in two stages so that no single task has to merge a sketch from every input partition.
_MERGE_GROUP = "spark_partition_id() DIV 1000 AS merge_group"


def quantile_estimates(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return approximate quantiles as ``(feature, pct, value_count, estimate)`` rows, within :data:`RANK_ERROR`."""
    estimates = quantiles(
        df, columns, [percent / 100 for percent in percents], RANK_ERROR
    )
    (counts,) = df.agg(*(F.count(name).alias(name) for name in columns)).collect()
    rows = [
        (name, percent, counts[name], estimate)
        for name in columns
        for percent, estimate in zip(percents, estimates[name], strict=True)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "feature string, pct int, value_count bigint, estimate double",
    )


def distinct_estimates(
    df: DataFrame, by: str, columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Return ``row_count`` and a HyperLogLog distinct count of each given column, per non-null group."""

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), DISTINCT_SKETCH_BITS
        )

    distinct_counts = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in columns_by_alias
    ]
    return (
        df.filter(F.col(by).isNotNull())
        .selectExpr(by, *columns_by_alias.values(), _MERGE_GROUP)
        .groupBy(by, "merge_group")
        .agg(
            F.count("*").alias("row_count"),
            *(
                build_hll_sketch(column).alias(name)
                for name, column in columns_by_alias.items()
            ),
        )
        .groupBy(by)
        .agg(F.sum("row_count").alias("row_count"), *distinct_counts)
    )


def frequent_values(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Return the values whose estimated count is at least ``share`` of their column's non-null count."""
    num_candidates = min(math.ceil(2 / share), MAX_TRACKED_VALUES)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_VALUES}), {num_candidates})"
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .selectExpr("*", _MERGE_GROUP)
        .groupBy("column_name", "merge_group")
        .agg(
            F.count("*").alias("value_count"),
            F.expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_VALUES}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(F.sum("value_count").alias("value_count"), F.expr(top_k_expr).alias("top"))
        .select(
            "column_name",
            F.inline("top").alias("frequent_value", "estimated_count"),
            "value_count",
        )
        .filter(F.col("estimated_count") >= share * F.col("value_count"))
    )
