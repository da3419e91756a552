"""Test helpers for building small DataFrames and collecting results."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.frames import create_local_df
from tests.made_up import TABLE_SCHEMAS


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Sequence,
    dtype: str,
) -> list:
    """Evaluate a column expression on each value and return the results."""
    return column(
        create_local_df(spark, zip(values), f"x {dtype}").select(
            expression(F.col("x")).alias("x")
        ),
        "x",
    )


def column(df: DataFrame, name: str, order: str | None = None) -> list:
    return [row[name] for row in (df.orderBy(order) if order else df).collect()]


def rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def make_input_df(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    """Create a DataFrame from records using the schema of the named input table."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table_name]))
    )


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def fail_once(
    monkeypatch, target, name: str, when: Callable[..., bool], after_call: bool = False
) -> None:
    """Simulate a cluster failure on the first call matching ``when``, before or after the original function runs."""
    original, failed_calls = getattr(target, name), []

    def flaky_wrapper(*args, **kwargs):
        if failed_calls or not when(*args):
            return original(*args, **kwargs)
        failed_calls.append(args)
        if after_call:
            original(*args, **kwargs)
        raise ConnectionError("the cluster went away")

    monkeypatch.setattr(target, name, flaky_wrapper)
