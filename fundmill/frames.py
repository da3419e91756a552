"""Helpers for building DataFrames and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

MAX_CONCURRENT_JOBS = 8


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the requested columns that exist in ``df``, deduplicated and in the requested order."""
    available_columns = set(df.columns)
    return [name for name in dict.fromkeys(columns) if name in available_columns]


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the requested columns, skipping any that are missing from ``df``."""
    return df.select(existing_columns(df, columns))


def columns_of_type(
    df: DataFrame, data_type: type[DataType], exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of the columns of the given ``data_type``, such as ``NumericType`` or ``StringType``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_optimiser_barrier(column: Column) -> Column:
    """Wrap an expensive expression so that the optimiser does not inline it into every filter on its result."""
    return F.explode(F.array(column))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark can read without launching a task."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_local(df: DataFrame) -> DataFrame:
    """Collect ``df`` to the driver and return it as a local relation. Use only for results of bounded size."""
    return create_local_df(df.sparkSession, df.collect(), df.schema)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` on the executors for the duration of the context. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The jobs inherit the caller's job group, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
