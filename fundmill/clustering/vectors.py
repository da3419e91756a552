"""Distributed aggregations over all feature vectors, with results of bounded size."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import cycle, islice
from typing import Any

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.clustering import kernels
from fundmill.frames import existing_columns
from fundmill.operators.scaling import Standardiser, fit_bounds
from fundmill.scratch import materialise, scratch_scope

cloudpickle.register_pickle_by_value(kernels)

# The features that funds are clustered on, in vector order.
CLUSTER_FEATURES = (
    "composite_return",
    "sharpe",
    "std_dev",
    "beta",
    "alpha",
    "expense_ratio",
    "rari",
    "net_return",
    "returns_1yr",
    "returns_3yr",
    "returns_5yr",
)

# Maximum number of partial results merged at each node of the tree reduction.
FAN_IN = 64

# Minimum and maximum vectors per task. Below the minimum, rebalancing is not worth a shuffle.
FEWEST_PER_TASK, MOST_PER_TASK = 50_000, 1_500_000

# With at least this many vectors, neighbours are co-located in spatial regions so that passes can prune distant ones.
FEWEST_IN_REGIONS = 1_000_000
REGIONS = 1280

# Sample size per region and number of iterations used to fit the region centroids. These only affect partitioning:
# every vector in the table is then assigned to its nearest centroid and included in every pass.
_PROBES_PER_REGION, _HUB_ROUNDS = 32, 6

# A region is split across several tasks if it exceeds this fraction of one task's vectors.
_MAX_PART_FRACTION = 1 / 16


def fit_standardiser(
    funds: DataFrame, features: Sequence[str] = CLUSTER_FEATURES
) -> Standardiser:
    """Fit clipping bounds and standardisation parameters for the features present in the cleaned funds."""
    return Standardiser.fit(funds, fit_bounds(funds, existing_columns(funds, features)))


@dataclass(frozen=True)
class VectorDataset:
    """A table's distinct vectors and their counts, both as materialised rows and as NumPy blocks for the kernels."""

    rows: DataFrame
    blocks: RDD
    partitions: int
    in_regions: bool = False

    @property
    def is_empty(self) -> bool:
        """Whether the dataset has no vectors."""
        return self.partitions == 0

    @property
    def dimensions(self) -> int:
        """The number of features per vector."""
        return len(self.rows.columns) - 2

    def fold(
        self,
        kernel: Callable[[np.ndarray], Any],
        combine: Callable[[Any, Any], Any] = np.add,
    ) -> Any:
        """Apply a kernel to every block and tree-reduce the results. The dataset must not be empty."""
        results = self.blocks.mapPartitions(
            partial(kernels.fold_blocks, kernel=kernel, combine=combine)
        )
        num_partitions = self.partitions
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            results = results.repartition(num_partitions).mapPartitions(
                partial(kernels.fold_results, combine=combine)
            )
        return reduce(combine, results.collect())

    def draw(
        self, known: np.ndarray, size: int, seed: int, eligible: Callable | None = None
    ) -> np.ndarray:
        """Return ``known`` plus up to ``size`` sampled vectors, weighted by squared distance to the known points."""
        kernel = partial(
            kernels.race, known=known, size=size, seed=seed, eligible=eligible
        )
        _, samples = self.fold(kernel, partial(kernels.earliest, size=size))
        return np.vstack([known, samples])


@contextmanager
def distinct_vectors(
    df: DataFrame, columns: Sequence[str], group: Column | None = None
) -> Iterator[VectorDataset]:
    """Cache the feature vectors for repeated passes, collapsing duplicates within each ``group`` index into a count.

    Vectors are cached as deserialised arrays, because decoding rows, even binary ones, costs more than most passes do.
    """
    keyed_df = df.select(
        (F.lit(0) if group is None else group).cast("double").alias("_group"), *columns
    )
    counts_df = keyed_df.groupBy(keyed_df.columns).agg(
        F.count("*").cast("double").alias("_copies")
    )
    with scratch_scope(df.sparkSession):
        vectors_df = materialise(counts_df.select("_copies", *keyed_df.columns))
        num_vectors = vectors_df.count()
        in_regions = (
            group is None
            and num_vectors >= FEWEST_IN_REGIONS
            and (sample := _sample_probes(vectors_df, num_vectors)).size > 0
        )
        blocks = (
            _partition_by_region(vectors_df, num_vectors, sample)
            if in_regions
            else _rebalance_blocks(vectors_df, num_vectors)
        )
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            yield VectorDataset(
                vectors_df,
                blocks,
                blocks.getNumPartitions() if num_vectors else 0,
                in_regions,
            )
        finally:
            blocks.unpersist()


def _task_count(df: DataFrame, num_vectors: int) -> int:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores * math.ceil(num_vectors / (num_cores * MOST_PER_TASK))


def _rebalance_blocks(df: DataFrame, num_vectors: int) -> RDD:
    """Repartition a large table's blocks evenly, with the same number of tasks per core.

    With the original file splits, a few straggler tasks would leave the other cores idle in each of the many passes.
    """
    blocks_df = df.mapInArrow(kernels.pack_blocks, "block binary")
    if num_vectors >= df.sparkSession.sparkContext.defaultParallelism * FEWEST_PER_TASK:
        blocks_df = blocks_df.repartition(_task_count(df, num_vectors))
    return blocks_df.rdd.mapPartitions(kernels.unpack_blocks)


def _sample_probes(df: DataFrame, num_vectors: int) -> np.ndarray:
    """Return a bounded sample of vectors as one block, using a hash insensitive to row order and floating-point noise."""
    sample_size = REGIONS * _PROBES_PER_REGION
    rounded_df = df.select(*(df[name].cast("float") for name in df.columns))
    row_hash = F.xxhash64(*rounded_df.columns)
    sample = (
        rounded_df.filter(F.pmod(row_hash, F.lit(num_vectors)) < sample_size)
        .orderBy(row_hash)
        .limit(sample_size)
        .toArrow()
    )
    return np.array([column.to_numpy() for column in sample.columns], float)


def _partition_by_region(df: DataFrame, num_vectors: int, sample: np.ndarray) -> RDD:
    """Shuffle all vectors into single-region blocks, balancing the number of vectors per task."""
    # Seed most centroids in dense areas. The rest go to outliers, which would otherwise widen their regions.
    dense_seeds = sample[2:, : REGIONS - REGIONS // 4].T
    centroids = np.vstack(
        [dense_seeds, kernels.race(sample, dense_seeds, REGIONS // 4, 0, None)[1]]
    )
    points_with_counts = np.column_stack([np.ones(sample.shape[1]), sample[2:].T])
    for _ in range(_HUB_ROUNDS):
        _, sums = kernels.by_key(
            (kernels.assign_regions(sample, centroids), points_with_counts),
            combine=np.add,
        )
        centroids = sums[:, 1:] / sums[:, :1]

    num_tasks = _task_count(df, num_vectors)
    region_fractions = (
        np.bincount(kernels.assign_regions(sample, centroids), minlength=len(centroids))
        / sample.shape[1]
    )
    num_splits = np.maximum(
        np.ceil(region_fractions * num_tasks / _MAX_PART_FRACTION), 1
    ).astype(int)
    tasks_by_region = [[] for _ in centroids]
    task_cycle = cycle([*range(num_tasks), *reversed(range(num_tasks))])
    for region in np.argsort(-region_fractions / num_splits, kind="stable"):
        tasks_by_region[region].extend(islice(task_cycle, num_splits[region]))

    blocks_df = df.mapInArrow(
        partial(kernels.pack_regions, hubs=centroids, tasks=tasks_by_region),
        "task int, block binary",
    )
    partitioned_df = blocks_df.repartitionById(num_tasks, "task").select("block")
    return partitioned_df.rdd.mapPartitions(kernels.unpack_blocks).mapPartitions(
        kernels.join_pieces
    )
