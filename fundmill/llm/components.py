"""Distributed connected components for graphs whose edges may not fit on one machine."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.llm.workers import ship_library
from fundmill.operators.joins import join_lookup
from fundmill.scratch import materialise, materialise_result

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(id, root)`` for each non-root node, where ``root`` is the smallest id in its component.

    ``edges`` has two id columns. Iterations alternate the large-star and small-star steps of Kiveris et al. (2014),
    which shortens paths geometrically. The small-star step is extended to merge all components within a task's
    ``edges_per_task`` edges. Edges are partitioned by their larger endpoint to avoid skew from high-degree roots.
    """
    spark = edges.sparkSession
    ship_library(spark)
    edges_df = materialise(edges.toDF("id", "root"))
    num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))

    def contract_partitions(partitioned_df: DataFrame) -> DataFrame:
        return partitioned_df.mapInArrow(
            partial(_contract_edges, limit=edges_per_task), "id long, root long"
        )

    def run_iteration(forest: DataFrame) -> DataFrame:
        parents_df = materialise(
            forest.groupBy("id").agg(F.min("root")).toDF("root", "parent")
        )
        reparented_df = join_lookup(forest, parents_df, ["root"]).select(
            "id", F.coalesce("parent", "root").alias("root")
        )
        return contract_partitions(
            reparented_df.repartition(num_partitions, "id").sortWithinPartitions("id")
        )

    forest = materialise(contract_partitions(edges_df.coalesce(num_partitions)))
    while not _is_star_forest(forest):
        forest = materialise_result(spark, partial(run_iteration, forest))
    return forest


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every node in ``id`` appears exactly once and never as a ``root``."""
    endpoints_df = forest.selectExpr(
        "stack(2, id, true, root, false) AS (node, points)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg((F.max("points") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    def contract_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        src, dst = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(list(edges_to_stars(src, dst)), names=["id", "root"])

    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= 2 * limit:
            yield contract_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield contract_batches(buffer)


def edges_to_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    merge(roots, node_indices[: len(src)], node_indices[len(src) :])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def merge(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges in place to the union-find array ``roots``, which maps each node index to its component's smallest."""
    while len(src):
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = np.maximum(src[roots_differ], dst[roots_differ]), np.minimum(
            src[roots_differ], dst[roots_differ]
        )
        np.minimum.at(roots, src, dst)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
