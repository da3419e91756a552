"""Helpers for building small test corpora. All words and documents are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.frames import create_local_df

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "root",
    "size",
    "count",
    "rows",
    "row",
    "digest",
    "label",
    "pool",
    "start",
    "kept",
    "_salt",
)


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate text made of ten-word sentences, different for each seed."""
    tokens = words(random.Random(seed), num_words)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_keyed_documents(spark, enumerate(texts))


def make_keyed_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def with_clashes(df: DataFrame, *more: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *more)}
    )


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def stated(data_dir: str, statement: str, table_name: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a single Parquet table."""
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(data_dir, f"{table_name}.parquet"))
        ).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
