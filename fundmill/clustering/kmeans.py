"""Batched k-means over multiple initialisations and values of k, sharing passes over the data.

Selecting k takes 80 fits and the final model 15. MLlib would scan the table for every iteration of
each fit. Here a single pass updates all fits at once:

1. Initialisation uses k-means|| (Bahmani et al., 2012). A few passes sample candidates from all vectors,
   weighted by squared distance to the earlier samples, which picks up small, outlying groups. Each run
   reduces the weighted candidates to its k initial centres.
2. Each run then performs Lloyd's iterations on all vectors until its centres converge.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.clustering import kernels
from fundmill.clustering.vectors import VectorDataset
from fundmill.frames import with_optimiser_barrier
from fundmill.schema import CLUSTER

log = logging.getLogger(__name__)

SEED = 42
MAX_ITERATIONS = 300

# Number of k-means|| rounds and the oversampling factor: candidates sampled per round, shared by all runs.
SEEDING_ROUNDS = 5
SAMPLES_PER_ROUND = 128

# Number of local-search swaps attempted on each run's initial centres.
_NUM_SWAPS = 4

# A fit has converged when the sum of its squared centre shifts is at most this value.
CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and the moments of the vectors assigned to each."""

    centres: np.ndarray
    moments: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of vectors in each cluster."""
        return self.moments[:, 0]

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster's members. An empty cluster keeps its centre."""
        sizes = self.sizes[:, None]
        return np.divide(
            self.moments[:, 2:], sizes, out=self.centres.copy(), where=sizes > 0
        )

    @property
    def movement(self) -> float:
        """The sum of squared distances from the centres to their cluster means."""
        return float(np.square(self.means - self.centres).sum())

    @property
    def inertia(self) -> float:
        """The sum of squared distances from all vectors to their assigned centres."""
        centre_terms = (
            self.centres
            * (self.sizes[:, None] * self.centres - 2 * self.moments[:, 2:])
        ).sum()
        return max(float(self.moments[:, 1].sum() + centre_terms), 0.0)


def measure(
    vectors: VectorDataset, candidates: Sequence[np.ndarray]
) -> list[Clustering]:
    """Compute the cluster moments for each set of centres in a single pass over the vectors."""
    if vectors.is_empty or not any(map(len, candidates)):
        return [
            Clustering(centres, np.zeros((len(centres), vectors.dimensions + 2)))
            for centres in candidates
        ]
    end_offsets = np.cumsum([len(centres) for centres in candidates])
    if vectors.in_regions:
        moments = vectors.fold(
            partial(kernels.regional_moments, stack=kernels.stack_centres(candidates))
        )
    else:
        moments = vectors.fold(
            partial(kernels.cluster_moments, candidates=list(candidates))
        )
    return [
        Clustering(*pair)
        for pair in zip(candidates, np.split(moments, end_offsets[:-1]), strict=True)
    ]


def seed_candidates(
    vectors: VectorDataset, max_k: int = 1, seed: int = SEED
) -> Clustering:
    """Sample the k-means|| candidate centres and compute the moments of the vectors nearest to each.

    Returns more than ``max_k`` candidates, or every distinct vector if the table does not have that many.
    """
    samples = np.empty((0, vectors.dimensions))
    for round_index in range(0 if vectors.is_empty else SEEDING_ROUNDS):
        previous_count = len(samples)
        sample_size = max(SAMPLES_PER_ROUND, 2 * max_k)
        samples = vectors.draw(samples, sample_size, seed + round_index)
        if len(samples) < previous_count + sample_size:
            break
    (cells,) = measure(vectors, [samples])
    non_empty = cells.sizes > 0
    return Clustering(cells.centres[non_empty], cells.moments[non_empty])


def fit_starts(
    vectors: VectorDataset,
    candidates: Clustering,
    k_values: Sequence[int],
    run_ids: range,
    seed: int = SEED,
) -> list[Clustering]:
    """Run k-means to convergence for each k and run ID. No k may exceed the number of candidates.

    Runs that reach the same centres are deduplicated. A run stops early if its next step would empty a cluster.
    """
    initial_centres = [
        _start(candidates, k, np.random.default_rng([seed, k, run_id]))
        for k in k_values
        for run_id in run_ids
    ]
    # Each active fit is paired with its previous update step.
    active, finished = [
        (fit, 0 * fit.centres) for fit in measure(vectors, initial_centres)
    ], []
    for iteration in range(1, MAX_ITERATIONS):
        finished += [fit for fit, _ in active if fit.movement <= CONVERGENCE_TOLERANCE]
        distinct = {
            fit.means.round(9).tobytes(): (fit, step)
            for fit, step in active
            if fit.movement > CONVERGENCE_TOLERANCE
        }
        if not distinct:
            return finished
        log.debug("k-means iteration %d for %d starts", iteration, len(distinct))
        updated_fits = measure(
            vectors, [_update_centres(fit, step) for fit, step in distinct.values()]
        )
        fit_pairs = [
            (fit, new_fit)
            for (fit, _), new_fit in zip(distinct.values(), updated_fits, strict=True)
        ]
        finished += [fit for fit, new_fit in fit_pairs if not new_fit.sizes.all()]
        active = [
            (new_fit, new_fit.centres - fit.centres)
            for fit, new_fit in fit_pairs
            if new_fit.sizes.all()
        ]
    return finished + [fit for fit, _ in active]


def _update_centres(fit: Clustering, previous_step: np.ndarray) -> np.ndarray:
    """Apply a Lloyd update, with over-relaxation for centres that keep moving in the same direction.

    Any step under twice the normal length still lowers the inertia, and slowly converging fits need far fewer passes.
    """
    step = fit.means - fit.centres
    is_aligned = (step * previous_step).sum(axis=1, keepdims=True) > 0.2 * np.square(
        previous_step
    ).sum(axis=1, keepdims=True)
    return fit.means + 0.95 * step * is_aligned


def select_best_fit(fits: Sequence[Clustering], k: int) -> Clustering:
    """Return the lowest-inertia fit with ``k`` centres. Ties within rounding error go to the first fit."""
    matching_fits = [fit for fit in fits if len(fit.centres) == k]
    eligible_fits = [fit for fit in matching_fits if fit.sizes.all()] or matching_fits
    min_inertia = min(fit.inertia for fit in eligible_fits)
    return next(fit for fit in eligible_fits if fit.inertia <= min_inertia * (1 + 1e-9))


def _start(candidates: Clustering, k: int, rng: np.random.Generator) -> np.ndarray:
    """Choose initial centres from the weighted candidates, sorted by their coordinates.

    Uses k-means++ followed by local search (Lattanzi and Sohler, 2019): individual centres are resampled,
    and a swap is kept if it lowers the inertia. This makes the result less sensitive to the random seed.
    """
    points = candidates.means
    weights = candidates.sizes

    def add_centre(centres: np.ndarray) -> np.ndarray:
        sampling_weights = weights * (
            np.square(points - centres[:, None]).sum(axis=2).min(axis=0)
            if len(centres)
            else 1
        )
        return np.vstack(
            [
                centres,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )

    def run_lloyd(centres: np.ndarray) -> Clustering:
        for _ in range(MAX_ITERATIONS):
            labels = (
                (np.square(centres).sum(axis=1) - 2 * points @ centres.T)
                .round(9)
                .argmin(axis=1)
            )
            fit = Clustering(
                centres, (labels == np.arange(k)[:, None]) @ candidates.moments
            )
            if np.array_equal(centres := fit.means, fit.centres):
                break
        return fit

    initial_centres = points[:0]
    for _ in range(k):
        initial_centres = add_centre(initial_centres)
    best_fit = run_lloyd(initial_centres)
    for swap_index in rng.permutation(k)[:_NUM_SWAPS]:
        best_fit = select_best_fit(
            [
                best_fit,
                run_lloyd(add_centre(np.delete(best_fit.centres, swap_index, axis=0))),
            ],
            k,
        )
    return best_fit.centres[np.lexsort(best_fit.centres.round(6).T[::-1])]


def refine_centres(
    vectors: VectorDataset, centres: np.ndarray
) -> tuple[Clustering, int]:
    """Run standard Lloyd's iterations from the given centres. Return the final clustering and iteration count."""
    (fit,) = measure(vectors, [centres])
    iterations, movement = 0, np.inf
    while movement > CONVERGENCE_TOLERANCE and iterations < MAX_ITERATIONS:
        iterations = iterations + 1
        movement = fit.movement
        (fit,) = measure(vectors, [fit.means])
    return fit, iterations


def assign(
    df: DataFrame,
    columns: Sequence[str],
    centres: Sequence,
    reference_points: Sequence | None = None,
) -> DataFrame:
    """Add ``cluster``, the index of the nearest centre, and the ``squared_distance`` to it, without a Python UDF.

    If ``reference_points`` is given (one per centre), the distance is measured to the cluster's reference point instead.
    Ties go to the lowest index. If there are no centres, both columns are null.
    """
    if not len(centres):
        return df.selectExpr(
            "*", f"int(NULL) AS {CLUSTER}", "double(NULL) AS squared_distance"
        )

    def build_distance_sql(index: int, centre: list[float]) -> str:
        """Build SQL for the squared distance minus the vector's squared norm, which is the same for every centre."""
        constant = sum(x * x for x in centre) + kernels.TIE_BREAK_EPSILON * index
        terms = " + ".join(
            f"`{name}` * {-2 * x!r}D" for name, x in zip(columns, centre, strict=True)
        )
        return f"struct({constant!r}D + {terms} AS remoteness, {index} AS number)"

    def build_squared_diff_sql(name: str, coordinates: list[float]) -> str:
        return f"pow(`{name}` - get(array({', '.join(f'{x!r}D' for x in coordinates)}), {CLUSTER}), 2)"

    distance_structs = ", ".join(
        build_distance_sql(index, centre)
        for index, centre in enumerate(np.asarray(centres).tolist())
    )
    squared_diffs = map(
        build_squared_diff_sql,
        columns,
        np.asarray(
            centres if reference_points is None else reference_points
        ).T.tolist(),
    )
    assigned_df = df.withColumn(
        CLUSTER,
        with_optimiser_barrier(F.expr(f"array_min(array({distance_structs})).number")),
    )
    return assigned_df.withColumn("squared_distance", F.expr(" + ".join(squared_diffs)))
