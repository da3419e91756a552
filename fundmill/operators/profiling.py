"""Data profiling: row counts, null counts, value frequencies and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.frames import create_local_df
from fundmill.functions.numeric import round_bounded
from fundmill.operators.quantiles import quantiles
from fundmill.operators.ranking import add_global_row_number, sequence_id, take_top_n

QUARTILES = (0.25, 0.5, 0.75)


def count_row_nulls(df: DataFrame) -> Column:
    """Return an expression that counts the null values in each row."""
    return F.expr(" + ".join(f"int(`{name}` IS NULL)" for name in df.columns))


def table_profile(df: DataFrame) -> DataFrame:
    """Return a single row with the table's row, column and null counts."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.coalesce(F.sum(count_row_nulls(df)), F.lit(0)).alias("null_cells"),
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls, highest count first."""
    columns = df.columns
    counts = df.selectExpr(
        "count(*) AS _rows",
        *(f"count(*) - count(`{name}`) AS `{name}`" for name in columns),
    )
    null_counts = counts.unpivot(
        "_rows", columns, "column_name", "missing_count"
    ).filter("missing_count > 0")
    null_stats = null_counts.withColumn(
        "missing_pct", round_bounded(F.expr("100 * missing_count / _rows"), 2)
    ).drop("_rows")
    return add_global_row_number(null_stats, [F.desc("missing_count"), "column_name"])


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("fund_count"))
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value with its ``fund_count`` and ``position``, most frequent first."""
    return sequence_id(_count_by_value(df, column), [F.desc("fund_count"), column])


def top_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the first ``n`` rows of :func:`value_counts` without a full sort."""
    return take_top_n(_count_by_value(df, column), [F.desc("fund_count"), column], n)


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact counts of non-null values, distinct values and distinct duplicated values per column."""
    frequencies = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
        .drop("value")
    )
    zero_counts = create_local_df(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, count bigint",
    )
    return (
        frequencies.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS value_count"),
            F.expr("count_if(count > 0) AS distinct_count"),
            F.expr("count_if(count > 1) AS repeated_count"),
        )
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles, one row per column."""
    stats = df.selectExpr(
        *(
            f"struct(count(`{c}`), avg(`{c}`), stddev_samp(`{c}`), double(min(`{c}`)), double(max(`{c}`)))"
            for c in columns
        )
    )
    quartiles = quantiles(df, columns, QUARTILES)
    rows = [
        (name, count, mean, stddev, min_value, *quartiles[name], max_value)
        for name, (count, mean, stddev, min_value, max_value) in zip(
            columns, stats.collect()[0], strict=True
        )
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "column_name string, value_count bigint, mean_value double, std_value double, "
        "min_value double, q1 double, median_value double, q3 double, max_value double",
    )
