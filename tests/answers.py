"""Cached query results shared across tests."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from fundmill.cli import discover_queries

QUERIES = discover_queries()


class QueryResults:
    """Runs queries on demand and caches their results by dataset and query name."""

    def __init__(self, spark: SparkSession, dataset_dirs: dict[str, str]):
        self.spark = spark
        self.folders = dataset_dirs
        self._results: dict[tuple[str, str], Future] = {}

    def prepare(self, dataset: str, query_names: Iterable[str]) -> None:
        """Run queries concurrently, since a single query leaves most cores idle. Errors are raised on result access."""
        with ThreadPoolExecutor(6) as pool:
            for query_name in query_names:
                if (dataset, query_name) not in self._results:
                    self._results[dataset, query_name] = pool.submit(
                        self._run, dataset, query_name
                    )

    def table(self, dataset: str, query_name: str) -> pa.Table:
        self.prepare(dataset, [query_name])
        return self._results[dataset, query_name].result()

    def frame(
        self, dataset: str, query_name: str, key: str | list[str]
    ) -> pd.DataFrame:
        return (
            self.table(dataset, query_name)
            .to_pandas()
            .set_index(key, verify_integrity=True)
            .sort_index()
        )

    def _run(self, dataset: str, query_name: str) -> pa.Table:
        return QUERIES[query_name](self.spark, self.folders[dataset]).toArrow()
