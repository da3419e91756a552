"""Near-duplicate detection for embeddings, using an exact tiled cosine similarity search.

Vectors are rotated onto their principal axes so that the leading dimensions hold most of the norm.
Dot products are accumulated from the leading dimensions, and by Cauchy-Schwarz the remainder is at
most the product of the two suffix norms. A pair is pruned once this upper bound falls below the
threshold. The rotation is orthogonal, so it only affects how early pairs are pruned, not the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.frames import create_local_df, union_all
from fundmill.llm.components import connected_components, merge
from fundmill.llm.rows import deterministic_sample, deduplicate_by_id
from fundmill.llm.workers import ship_library
from fundmill.operators.joins import join_lookup, with_join_hint
from fundmill.operators.ranking import sequence_id
from fundmill.scratch import materialise, materialise_result

TILE_VALUES = 1 << 21
AXIS_SAMPLE_ROWS = 2048

# Side length of the square subtiles used to compare tiles, chosen to fit in the CPU cache.
_SUBTILE_SIZE = 512
# Cumulative fractions of the squared norm at which the pruning bound is checked.
_PRUNING_CHECKPOINTS = (0.55, 0.75, 0.9)
# Bounds are computed in single precision, so they are widened by a margin that exceeds the rounding error.
_PRUNING_MARGIN = 1e-3
_LINKS_SCHEMA = "id long, links long, root long"
_DIGEST_COLUMNS = ["high_hash", "low_hash"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    embedding: str = "embedding",
    tile_values: int = TILE_VALUES,
    axis_sample_rows: int = AXIS_SAMPLE_ROWS,
) -> DataFrame:
    """Return one row per vector with its integer id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if and only if their double-precision cosine similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and that vector is
    kept. Identical vectors are compared once and weighted by their count. Each task holds two tiles
    of at most ``tile_values`` elements and returns link counts and a spanning forest instead of all
    pairs. Tile pairs that are too far apart on the first principal axis are skipped. All others are
    compared, so the cost is quadratic in the number of distinct vectors. The axes are fitted on at
    most ``axis_sample_rows`` vectors.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Vectors of different lengths are not compared. Rows with a null id are never linked and are kept
    with a null component. Rows are deduplicated by id, keeping the greatest vector. Other columns
    are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    spark = vectors.sparkSession
    ship_library(spark)

    def build() -> DataFrame:
        input_df = vectors.select(
            F.col(id_column).cast("long").alias("id"), F.col(embedding).alias("vector")
        )
        is_finite = F.forall("vector", lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
        is_valid = (
            F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
        )
        hashes = {
            name: F.when(F.col("usable"), F.xxhash64(F.lit(name), "vector"))
            for name in _DIGEST_COLUMNS
        }
        hashed_df = (
            deduplicate_by_id(input_df, "id", "vector")
            .withColumn("usable", is_valid)
            .withColumns(hashes)
        )
        aggregates = (
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        distinct_df = materialise(
            hashed_df.filter("usable").groupBy(*_DIGEST_COLUMNS).agg(*aggregates)
        )

        link_dfs = [
            _find_links(
                distinct_df.filter(F.size("vector") == dim),
                threshold,
                tile_values // dim,
                axis_sample_rows,
            )
            for (dim,) in distinct_df.select(F.size("vector")).distinct().collect()
        ]
        links_df = materialise(
            union_all([create_local_df(spark, [], _LINKS_SCHEMA), *link_dfs])
        )
        link_counts_df = materialise(
            links_df.groupBy("id").agg(F.sum("links").alias("links"))
        )
        roots_df = connected_components(
            links_df.filter("id != root").select("id", "root")
        )
        joined_df = distinct_df.join(with_join_hint(link_counts_df), "id", "left").join(
            with_join_hint(roots_df), "id", "left"
        )
        linked_df = joined_df.selectExpr(
            *_DIGEST_COLUMNS,
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(root, id) AS root",
        )
        return join_lookup(
            hashed_df.select("id", *_DIGEST_COLUMNS),
            materialise(linked_df.filter("links > 0")),
            _DIGEST_COLUMNS,
        ).select(
            F.col("id").alias(id_column),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
            F.coalesce("root", "id").eqNullSafe(F.col("id")).alias("kept"),
        )

    return materialise_result(spark, build)


@dataclass(frozen=True)
class Axes:
    """An orthogonal matrix with the principal axes as columns, and the dimension counts at which to prune."""

    rotation: np.ndarray
    stops: list[int]

    @classmethod
    def fit(cls, vectors: np.ndarray) -> "Axes":
        """Fit principal axes to the normalised vectors without centring, which would change cosine similarities."""
        unit_vectors = _l2_normalise(vectors)
        eigenvalues, rotation = np.linalg.eigh(
            unit_vectors.T @ unit_vectors / len(unit_vectors)
        )
        stops = np.searchsorted(np.cumsum(eigenvalues[::-1]), _PRUNING_CHECKPOINTS) + 1
        return cls(rotation[:, ::-1].copy(), np.unique(stops).tolist())


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two to avoid overflow without affecting rounding."""
    values = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_links(
    distinct_df: DataFrame, threshold: float, max_tile_rows: int, axis_sample_rows: int
) -> DataFrame:
    """Split equal-length vectors into tiles and run :func:`_compare_tiles` on each pair that could contain a link."""
    spark = distinct_df.sparkSession
    sample = deterministic_sample(
        distinct_df.select("id", "vector"), "id", axis_sample_rows
    ).toArrow()
    broadcast_axes = spark.sparkContext.broadcast(
        Axes.fit(_to_scaled_matrix(sample["vector"]))
    )

    @F.arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _l2_normalise(_to_scaled_matrix(vectors))
            @ broadcast_axes.value.rotation[:, 0]
        )

    projected_df = materialise(
        distinct_df.select(
            "id", "copies", "vector", project_onto_first_axis("vector").alias("leading")
        )
    )
    # Each vector is shuffled once per tile, so use only enough tiles to fit in memory and give each core a few pairs.
    target_num_tiles = math.sqrt(6 * spark.sparkContext.defaultParallelism)
    tile_rows = max(
        1, min(max_tile_rows, math.ceil(projected_df.count() / target_num_tiles))
    )
    tiled_df = sequence_id(projected_df, ["leading", "id"]).withColumn(
        "tile", F.expr(f"(position - 1) div {tile_rows}")
    )
    tile_bounds = (
        tiled_df.groupBy("tile")
        .agg(F.min("leading"), F.max("leading"))
        .toArrow()
        .sort_by("tile")
    )
    tile_ids, lower_bounds, upper_bounds = (
        column.to_numpy() for column in tile_bounds.columns
    )
    # Linked unit vectors are at most sqrt(2 - 2 * threshold) apart, which also bounds their distance on the first axis.
    last_tiles = (
        np.searchsorted(
            lower_bounds, upper_bounds + math.sqrt(2 - 2 * threshold) + _PRUNING_MARGIN
        )
        - 1
    )
    first_tiles = np.searchsorted(last_tiles, tile_ids)
    tile_ranges_df = create_local_df(
        spark,
        np.column_stack([tile_ids, first_tiles, last_tiles]).tolist(),
        "tile long, first long, last long",
    )

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, broadcast_axes.value, threshold)

    replicated_df = tiled_df.join(with_join_hint(tile_ranges_df), "tile").withColumn(
        "other", F.explode(F.sequence("first", "last"))
    )
    pair_key = F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias(
        "high"
    )
    return (
        replicated_df.select(*pair_key, "tile", "id", "copies", "vector")
        .groupBy("low", "high")
        .applyInArrow(compare_tile_pair, _LINKS_SCHEMA)
    )


def _compare_tiles(tile_pair: pa.Table, axes: Axes, threshold: float) -> pa.Table:
    """Compare two tiles, or a tile with itself, and return each linked vector's copy-weighted link count and local root."""
    sorted_table = tile_pair.sort_by([("tile", "ascending"), ("id", "ascending")])
    ids, copies, tile_ids = (
        sorted_table[name].to_numpy() for name in ("id", "copies", "tile")
    )
    left, right = (
        np.flatnonzero(tile_ids == tile_pair[side][0].as_py())
        for side in ("low", "high")
    )
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for src, dst in find_similar_pairs(
        _to_scaled_matrix(sorted_table["vector"]), left, right, axes, threshold
    ):
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        merge(roots, src, dst)
    return pa.table({"id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def find_similar_pairs(
    vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    axes: Axes,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per subtile, the row indices ``i`` from ``left`` and ``j > i`` from ``right`` that meet the threshold."""
    norms = np.linalg.norm(vectors, axis=1)
    rotated = (vectors @ axes.rotation / norms[:, None]).astype(np.float32)
    dim_ranges = pairwise([0, *axes.stops])
    stages = [
        (rotated[:, start:stop], np.linalg.norm(rotated[:, stop:], axis=1))
        for start, stop in dim_ranges
    ]

    def prune_candidates(
        rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        dot_products = np.float32(0)
        for stage_vectors, suffix_norms in stages:
            dot_products = dot_products + stage_vectors[rows] @ stage_vectors[columns].T
            is_candidate = (
                dot_products + np.outer(suffix_norms[rows], suffix_norms[columns])
                >= threshold - _PRUNING_MARGIN
            )
            if rows[-1] >= columns[0]:
                is_candidate &= rows[:, None] < columns
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            dot_products = dot_products[row_mask][:, column_mask]
            if not len(rows):
                break
        return rows, columns

    for row_start in range(0, len(left), _SUBTILE_SIZE):
        for column_start in range(
            int(np.searchsorted(right, left[row_start])), len(right), _SUBTILE_SIZE
        ):
            rows, columns = prune_candidates(
                left[row_start : row_start + _SUBTILE_SIZE],
                right[column_start : column_start + _SUBTILE_SIZE],
            )
            cosines = (
                vectors[rows]
                @ vectors[columns].T
                / np.outer(norms[rows], norms[columns])
            )
            match_rows, match_columns = np.nonzero(
                (cosines >= threshold) & (rows[:, None] < columns)
            )
            yield rows[match_rows], columns[match_columns]
