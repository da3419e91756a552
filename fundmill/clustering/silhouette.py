"""Approximate Euclidean silhouette scores with guaranteed error bounds and no all-pairs comparison.

A fund's silhouette compares its mean distance to its own group with that to the nearest other group.
Each group is aggregated into cells. A cell's moments and radius give lower and upper bounds on any
fund's mean distance to its members, and therefore on every fund's silhouette. Cells are split until the
bounds on the means meet the requested tolerance. Every fund is scored and every fund belongs to a cell.

If the table is partitioned by region, each fund is compared individually with only the most relevant cells;
the rest use bounds shared by its whole region. If those bounds are too loose, it is compared with all cells.

MLlib's evaluator is not a substitute: it uses squared distances, which overstates separation.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.clustering import kernels
from fundmill.clustering.kmeans import Clustering, seed_candidates
from fundmill.clustering.vectors import VectorDataset, distinct_vectors
from fundmill.frames import create_local_df

log = logging.getLogger(__name__)

# Maximum error of the overall mean silhouette and of each group's mean silhouette.
OVERALL_ERROR = 0.02
GROUP_ERROR = 0.05

# Number of cells that a region's funds are compared with individually, on each successive attempt.
CLOSE_CELLS = (96, 384)


def mean_silhouettes(
    vectors: VectorDataset, landmarks: np.ndarray, fits: Sequence[Clustering]
) -> list[float]:
    """Estimate each fit's mean silhouette to within :data:`OVERALL_ERROR`, sharing passes across all fits."""
    if not fits:
        return []
    grouper = partial(kernels.by_centres, candidates=[fit.centres for fit in fits])
    sizes = [len(fit.centres) for fit in fits]
    return _estimate_mean_silhouettes(
        vectors, grouper, sizes, landmarks, OVERALL_ERROR, math.inf
    )[-len(fits) :]


def group_silhouettes(
    df: DataFrame,
    columns: Sequence[str],
    group_column: str,
    groups: Sequence,
    overall_error: float = OVERALL_ERROR,
    group_error: float = GROUP_ERROR,
) -> DataFrame:
    """Estimate the mean silhouette of the listed ``group_column`` values, using ``columns`` as features.

    Returns ``(group, fund_count, silhouette)`` for each value present and for ``all``. Rows with
    other values are excluded. With fewer than two groups the silhouette is null.
    """
    group_index = F.coalesce(
        *(
            F.when(F.col(group_column) == group, index)
            for index, group in enumerate(groups)
        )
    )
    with distinct_vectors(
        df.filter(group_index.isNotNull()), columns, group_index
    ) as vectors:
        sizes = dict(vectors.rows.groupBy("_group").sum("_copies").collect())
        counts = [
            *(sizes.get(index, 0) for index in range(len(groups))),
            sum(sizes.values()),
        ]
        means = [None] * len(counts)
        if len(sizes) > 1:
            landmarks = seed_candidates(vectors).means
            means = _estimate_mean_silhouettes(
                vectors,
                kernels.by_own_group,
                [len(groups)],
                landmarks,
                overall_error,
                group_error,
            )
    labelled_rows = zip(
        [*map(str, groups), "all"], map(int, counts), means, strict=True
    )
    rows = [row for row in labelled_rows if row[1] or row[0] == "all"]
    return create_local_df(
        df.sparkSession, rows, "group string, fund_count bigint, silhouette double"
    )


def _estimate_mean_silhouettes(
    vectors: VectorDataset,
    grouper: kernels.Grouper,
    sizes: Sequence[int],
    landmarks: np.ndarray,
    overall_error: float,
    group_error: float,
) -> list[float]:
    """Return the mean silhouette of each group, then of each grouping. ``sizes`` is the group count per grouping."""
    start_offsets = np.cumsum([0, *sizes[:-1]])
    tolerances = np.repeat([group_error, overall_error], [sum(sizes), len(sizes)])

    def compute_means_and_errors(
        group_sums: np.ndarray,
    ) -> tuple[list[float], np.ndarray]:
        counts, *sums = np.hstack(
            [group_sums, np.add.reduceat(group_sums, start_offsets, axis=1)]
        )
        lower, estimate, upper = sums / np.maximum(counts, 1)
        return (
            np.clip(estimate, upper - tolerances, lower + tolerances)
            .clip(-1, 1)
            .tolist(),
            (upper - lower) / 2,
        )

    if vectors.in_regions:
        for means, errors in map(
            compute_means_and_errors, _regional_silhouette_sums(vectors, grouper, sizes)
        ):
            log.debug("Regions bound the silhouettes to within %s", errors)
            if (errors <= tolerances).all():
                return means
    while True:
        means, errors = compute_means_and_errors(
            _silhouette_sums(vectors, grouper, sizes, landmarks)
        )
        num_landmarks = len(landmarks)
        log.debug(
            "%d landmarks bound the silhouettes to within %s", num_landmarks, errors
        )
        if (errors > tolerances).any():
            # Small groups rarely appear in a global sample, so groups with loose bounds are also sampled separately.
            high_error_filter = partial(
                kernels.in_groups,
                grouper=grouper,
                chosen=errors > min(overall_error, group_error),
            )
            landmarks = vectors.draw(
                vectors.draw(
                    landmarks, num_landmarks // 2 + 1, num_landmarks, high_error_filter
                ),
                num_landmarks // 2 + 1,
                num_landmarks + 1,
            )
        if len(landmarks) == num_landmarks:
            return means


def _compute_cell_stats(
    vectors: VectorDataset,
    grouper: kernels.Grouper,
    groups: int,
    landmarks: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys and rows from :func:`kernels.cell_moments`, and each cell's radius."""
    moments_kernel = partial(
        kernels.cell_moments, grouper=grouper, groups=groups, landmarks=landmarks
    )
    keys, cells = vectors.fold(moments_kernel, partial(kernels.by_key, combine=np.add))
    means = cells[:, groups + 2 : groups + 2 + vectors.dimensions] / cells[:, [groups]]
    radii_kernel = partial(
        kernels.cell_radii, grouper=grouper, landmarks=landmarks, means=(keys, means)
    )
    return (
        keys,
        cells,
        np.bincount(
            *vectors.fold(radii_kernel, partial(kernels.by_key, combine=np.maximum)),
            len(keys)
        ),
    )


def _regional_silhouette_sums(
    vectors: VectorDataset, grouper: kernels.Grouper, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Like :func:`_silhouette_sums`, but with regions as landmarks. Yields one result per :data:`CLOSE_CELLS` value."""
    groups = sum(sizes)
    keys, cells, radii = _compute_cell_stats(vectors, grouper, groups)
    sort_order = np.lexsort(cells[:, :groups].T > 0)
    keys = keys[sort_order]
    cells = cells[sort_order]
    radii = radii[sort_order]
    member_counts = cells[:, :groups].T.copy()
    products = cells[:, groups:] / cells[:, [groups]]
    cell_stats = {
        "keys": keys,
        "members": member_counts,
        "products": products,
        "radii": radii,
    }
    for num_close_cells in CLOSE_CELLS:
        kernel = partial(
            kernels.regional_silhouette_sums,
            grouper=grouper,
            sizes=sizes,
            close_cells=num_close_cells,
            **cell_stats
        )
        yield np.vstack([member_counts.sum(axis=1), vectors.fold(kernel)])


def _silhouette_sums(
    vectors: VectorDataset,
    grouper: kernels.Grouper,
    sizes: Sequence[int],
    landmarks: np.ndarray,
) -> np.ndarray:
    """Return one column per group, holding its size and the three sums from :func:`kernels.silhouette_sums`."""
    groups = sum(sizes)
    _, cells, radii = _compute_cell_stats(vectors, grouper, groups, landmarks)
    sums = vectors.fold(
        partial(
            kernels.silhouette_sums,
            grouper=grouper,
            sizes=sizes,
            cells=cells,
            radii=radii,
        )
    )
    return np.vstack([cells[:, :groups].sum(axis=0), sums])
