"""The NumPy arithmetic that tasks run on blocks of weighted vectors.

The module is sent to the executors with each job, so it may import NumPy and Arrow only.

A *block* has a column per distinct vector. Its rows are the number of funds with that vector, their
group number, and the coordinates. *Moments* describe a set of vectors by their count, the sum of
their squared lengths and their sum, in that order. They add up across blocks and tasks.

A large table is laid out in *regions* of neighbouring vectors. A block then lies in one region, whose
number it carries as its group, and what is far from the region is dealt with once for the whole block.
"""

import pickle
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, groupby, pairwise, starmap
from typing import Any

import numpy as np
import pyarrow as pa

# Added to a squared distance once per centre number, so that the lowest number wins a tie even if
# rounding favours the other.
TIE_BREAK_EPSILON = 1e-12

# Squared distances below this are rounding noise between equal vectors.
_ROUNDING_TOLERANCE = 1e-11

# Vectors per block, and distances that are held at once; both keep the arrays in a processor's cache.
_BLOCK_SIZE = 10_000
_MAX_DISTANCES_PER_CHUNK = 100_000

# Blocks that are divided among the regions at once.
_MIN_BLOCKS_TO_PARTITION = 20

# The size up to which a block's arrays take the memory of those before them. glibc goes no higher than 32 MiB.
_REUSED_BUFFER_BYTES = 31 * 2**20

# Cells and vectors whose distances are bounded at once. That takes a dozen arrays, which have to share the cache.
_TILE_CELLS, _TILE_VECTORS = 64, 512

# Variances are taken in single precision for a cell whose scatter exceeds this share of 1 plus its members'
# squared length. Those of a tighter cell would drown in the rounding.
_WIDE_CELL_THRESHOLD = 1e-3

# Parabolas touch the square root no closer to 0 than this share of 1 plus a region's squared length.
# Closer, they bend so sharply that rounding would show.
_MIN_TANGENT_POINT = 1e-4

# A centre is ruled out for a block only if its squared distances lose by this much, far more than any rounding.
_PRUNING_MARGIN = 1e-7

# Stands in for 0 wherever that may become a divisor.
_EPSILON = 1e-30

# The key of a region's cell has the region's number above this many bits.
_REGION_SHIFT = 52

# From a block to its vectors' group numbers, a row for each of several groupings that share one numbering.
Grouper = Callable[[np.ndarray], np.ndarray]
KeyedArrays = tuple[np.ndarray, np.ndarray]


def _split_block(block: np.ndarray, targets: int) -> list[np.ndarray]:
    step = max(16, _MAX_DISTANCES_PER_CHUNK // max(targets, 1))
    return [block[:, start : start + step] for start in range(0, block.shape[1], step)]


def _distance_terms(block: np.ndarray) -> np.ndarray:
    return np.vstack(
        [np.ones(block.shape[1]), np.square(block[2:]).sum(axis=0), block[2:]]
    )


def _squared_distance_matrix(centres: np.ndarray) -> np.ndarray:
    """The matrix that turns a vector's terms into its squared distances from the centres."""
    return np.column_stack(
        [np.square(centres).sum(axis=1), np.ones(len(centres)), -2 * centres]
    )


def _tie_broken_distance_matrix(centres: np.ndarray) -> np.ndarray:
    matrix = _squared_distance_matrix(centres)
    matrix[:, 0] += TIE_BREAK_EPSILON * np.arange(len(centres))
    return matrix


def _argmin_rows(matrix: np.ndarray, terms: np.ndarray) -> np.ndarray:
    if len(matrix) == 1:
        return np.zeros(terms.shape[1], np.intp)
    return np.concatenate(
        [
            (part.T @ matrix.T).argmin(axis=1)
            for part in _split_block(terms, len(matrix))
        ]
    )


def nearest(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each vector's nearest centre."""
    return _argmin_rows(_tie_broken_distance_matrix(centres), _distance_terms(block))


def stack_centres(candidates: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """By set of centres, padded to equal length: the matrix that gives squared distances, and its real rows."""
    sizes = np.array([len(centres) for centres in candidates])
    is_real = np.arange(sizes.max()) < sizes[:, None]
    matrices = np.zeros((*is_real.shape, candidates[0].shape[1] + 2))
    matrices[is_real] = np.vstack(list(map(_tie_broken_distance_matrix, candidates)))
    return matrices, is_real


def _candidate_centre_mask(
    terms: np.ndarray, matrices: np.ndarray, is_real: np.ndarray
) -> np.ndarray:
    """Which of the stacked centres can be nearest to any of the vectors.

    The others lose to the centre nearest the vectors' mean throughout a ball, or a box, that holds them all.
    """
    mean = terms.mean(axis=1)
    low = terms.min(axis=1)
    high = terms.max(axis=1)
    radius = np.sqrt(
        (_squared_distance_matrix(mean[None, 2:]) @ terms).max(initial=0)
        + _ROUNDING_TOLERANCE
    )
    leaders = np.where(is_real, matrices @ mean, np.inf).argmin(axis=1)
    behind = matrices - matrices[np.arange(len(matrices)), leaders, None]
    in_ball = behind @ mean - radius * np.linalg.norm(behind[..., 2:], axis=2)
    in_box = behind @ ((high + low) / 2) - np.abs(behind) @ ((high - low) / 2)
    return is_real & (np.maximum(in_ball, in_box) <= _PRUNING_MARGIN)


def _nearest_moments(
    terms: np.ndarray, weighted: np.ndarray, matrix: np.ndarray, k: int
) -> np.ndarray:
    """Moments of the vectors nearest each centre, where every ``k`` rows of ``matrix`` are one set of centres."""
    moments = np.zeros_like(matrix)
    for part, summands in zip(
        _split_block(terms, len(matrix)),
        _split_block(weighted, len(matrix)),
        strict=True,
    ):
        squares = (matrix @ part).reshape(-1, k, part.shape[1])
        is_nearest = (squares == squares.min(axis=1, keepdims=True)).reshape(
            len(matrix), -1
        )
        moments += is_nearest.astype(float) @ summands.T
    return moments


def cluster_moments(block: np.ndarray, candidates: Sequence[np.ndarray]) -> np.ndarray:
    """Moments of the vectors nearest each centre, for several sets of centres, stacked."""
    terms, stacked = _distance_terms(block), []
    weighted = terms * block[0]
    for k, alike in groupby(candidates, len):
        stacked.append(
            _nearest_moments(
                terms,
                weighted,
                np.vstack(list(map(_tie_broken_distance_matrix, alike))),
                k,
            )
        )
    return np.vstack(stacked)


def regional_moments(
    block: np.ndarray, stack: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """:func:`cluster_moments` for a block of one region, which most of :func:`stack_centres` cannot reach."""
    terms, (matrices, is_real) = _distance_terms(block), stack
    weighted = terms * block[0]
    contending = _candidate_centre_mask(terms, *stack)
    moments = np.zeros_like(matrices)
    counts = contending.sum(axis=1, keepdims=True)
    for k in np.unique(counts):
        chosen = contending & (counts == k)
        moments[chosen] = (
            weighted.sum(axis=1)
            if k == 1
            else _nearest_moments(terms, weighted, matrices[chosen], k)
        )
    return moments[is_real]


def _hash_columns(rows: Iterable[np.ndarray], seed: int) -> np.ndarray:
    """A 64-bit hash of each column of whole numbers."""
    state = np.array([seed], np.uint64)
    for row in rows:
        state = (state + row.astype(np.int64).view(np.uint64)) * np.uint64(
            0xBF58476D1CE4E5B9
        )
        state = (state ^ (state >> 29)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 32
    return state


def race(
    block: np.ndarray,
    known: np.ndarray,
    size: int,
    seed: int,
    eligible: Callable | None,
) -> KeyedArrays:
    """The finishing times and vectors of the first ``size`` in a race of exponential clocks.

    A clock's rate is the vector's weight times its squared distance from the ``known`` points, so
    the winners are a D² sample. Chance comes from a hash of the vector, which makes the sample
    independent of order and partitioning. Rounding first hides the last-bit noise of z-scores.
    """
    weights = block[0] * (eligible(block) if eligible else 1)
    lengths = -np.log(
        ((_hash_columns(np.rint(block[2:] * 1e5), seed) >> 11) + 0.5) / 2**53
    )

    def finish(entrants: np.ndarray) -> KeyedArrays:
        running = block[:, entrants]
        rates = weights[entrants]
        if len(known):
            squares = np.square(running[2:].T - known[nearest(running, known)]).sum(
                axis=1
            )
            rates = rates * np.where(
                squares > _ROUNDING_TOLERANCE + TIE_BREAK_EPSILON * len(known),
                squares,
                0,
            )
        return earliest(
            (lengths[entrants][rates > 0] / rates[rates > 0], running[2:, rates > 0].T),
            size=size,
        )

    if not len(known) or len(weights) <= 4 * size:
        return finish(np.arange(len(weights)))
    # The distance from any one known point limits a clock's speed, so few can still beat the favourites.
    (close,) = known[nearest(block.mean(axis=1, keepdims=True), known)]
    top_speeds = (
        weights
        * (np.square(block[2:] - close[:, None]).sum(axis=0) + _PRUNING_MARGIN)
        / lengths
    )
    times, _ = finish(np.argpartition(-top_speeds, 2 * size)[: 2 * size])
    return finish(
        np.flatnonzero(
            top_speeds
            >= ((1 - _PRUNING_MARGIN) / times[-1] if len(times) == size else 0)
        )
    )


def earliest(*results: KeyedArrays, size: int) -> KeyedArrays:
    """Merge results of :func:`race`."""
    times, vectors = map(np.concatenate, zip(*results, strict=True))
    first = np.argsort(times, kind="stable")[:size]
    return times[first], vectors[first]


def by_centres(block: np.ndarray, candidates: Sequence[np.ndarray]) -> np.ndarray:
    """Group a block once for each set of centres."""
    firsts = np.cumsum([0, *map(len, candidates[:-1])])
    terms, (matrices, is_real) = _distance_terms(block), stack_centres(candidates)
    contests = zip(
        matrices,
        map(np.flatnonzero, _candidate_centre_mask(terms, matrices, is_real)),
        strict=True,
    )
    return (
        np.array(
            [
                numbers[_argmin_rows(matrix[numbers], terms)]
                for matrix, numbers in contests
            ]
        )
        + firsts[:, None]
    )


def by_own_group(block: np.ndarray) -> np.ndarray:
    """Group a block by the group numbers that it carries."""
    return block[1:2].astype(np.intp)


def in_groups(block: np.ndarray, grouper: Grouper, chosen: np.ndarray) -> np.ndarray:
    """Whether each vector is in a group for which ``chosen`` is true."""
    return chosen[grouper(block)].any(axis=0)


def by_key(*tables: KeyedArrays, combine: np.ufunc) -> KeyedArrays:
    """Merge tables of keys and rows into one with sorted, distinct keys."""
    keys, rows = map(np.concatenate, zip(*tables, strict=True))
    order = np.argsort(keys, kind="stable")
    distinct, firsts = np.unique(keys[order], return_index=True)
    return distinct, combine.reduceat(rows[order], firsts)


def _cell_keys(
    block: np.ndarray, groupings: np.ndarray, landmarks: np.ndarray | None
) -> np.ndarray:
    if landmarks is None:
        return block[1].astype(np.uint64) << _REGION_SHIFT | _hash_columns(
            groupings, 1
        ) >> (64 - _REGION_SHIFT)
    return _hash_columns([nearest(block, landmarks), *groupings], 1)


def cell_moments(
    block: np.ndarray, grouper: Grouper, groups: int, landmarks: np.ndarray | None
) -> KeyedArrays:
    """For each cell, its members in every group, and then their summed products of any two terms.

    A cell is the vectors that share their nearest landmark and their group in every grouping.
    Without landmarks, they share their region.
    """
    groupings = grouper(block)
    keys = _cell_keys(block, groupings, landmarks)
    order = np.argsort(keys, kind="stable")
    distinct, firsts = np.unique(keys[order], return_index=True)
    terms = _distance_terms(block).take(order, axis=1)
    weights = block[0, order]
    products = [
        np.add.reduceat(terms[row:] * (terms[row] * weights), firsts, axis=1)
        for row in range(len(terms))
    ]
    members = np.zeros((groups, len(distinct)))
    np.put_along_axis(members, groupings[:, order[firsts]], products[0][:1], axis=0)
    return distinct, np.vstack([members, *products]).T


def cell_radii(
    block: np.ndarray,
    grouper: Grouper,
    landmarks: np.ndarray | None,
    means: KeyedArrays,
) -> KeyedArrays:
    """For each cell, the distance from its mean to its farthest member."""
    keys = _cell_keys(block, grouper(block), landmarks)
    places = np.searchsorted(means[0], keys).clip(max=len(means[0]) - 1)
    return by_key(
        (places, np.linalg.norm(block[2:].T - means[1][places], axis=1)),
        combine=np.maximum,
    )


def _build_tiles(
    members: np.ndarray, products: np.ndarray, radii: np.ndarray, terms: int
) -> tuple[list, np.ndarray]:
    """The cells in tiles, and by group and run whether the run lies in the group.

    A *run* is the cells of a tile that lie in the same groups, so that one sum serves all those groups.
    Cells that are a single point share tiles without an extent, as their distances need no bounds.
    """
    first, second = (places[terms:] for places in np.triu_indices(terms))
    covariances = (products[:, terms:] - products[:, first] * products[:, second]) * (
        1 + (first != second)
    )
    to_centres = _squared_distance_matrix(products[:, 2:terms])
    scatter = products[:, 1] - to_centres[:, 0]
    to_centres[:, 0] -= _ROUNDING_TOLERANCE
    extents = np.array(
        [np.where(scatter > _ROUNDING_TOLERANCE, scatter, 0), radii], np.float32
    )
    is_point = radii < _ROUNDING_TOLERANCE
    is_wide = (scatter > _WIDE_CELL_THRESHOLD * (1 + products[:, 1])) & (
        radii >= _ROUNDING_TOLERANCE
    )

    inside = members > 0
    sizes = members.max(axis=0).astype(np.float32)
    tiles, leaders, order = [], [], np.lexsort(inside)
    for chosen, precision in (
        (is_point, np.float64),
        (~is_point & ~is_wide, np.float64),
        (is_wide, np.float32),
    ):
        for cells in map(np.array, batched(order[chosen[order]], _TILE_CELLS)):
            edges = [
                0,
                *np.flatnonzero(np.diff(inside[:, cells]).any(axis=0)) + 1,
                len(cells),
            ]
            runs = [
                (slice(start, end), sizes[cells[start:end]])
                for start, end in pairwise(edges)
            ]
            extent = (
                None
                if chosen is is_point
                else extents[:, cells, None].repeat(_TILE_VECTORS, axis=2)
            )
            tiles.append(
                (to_centres[cells], covariances[cells].astype(precision), extent, runs)
            )
            leaders.extend(cells[edges[:-1]])
    return tiles, inside[:, leaders].astype(np.float32)


def _pairwise_products(factors: np.ndarray) -> np.ndarray:
    """The products of any two rows, in the order of ``np.triu_indices``, without first copying the rows."""
    pairs = np.empty((len(factors) * (len(factors) + 1) // 2, factors.shape[1]))
    start = 0
    for row, factor in enumerate(factors):
        np.multiply(
            factor, factors[row:], out=pairs[start : start + len(factors) - row]
        )
        start += len(factors) - row
    return pairs


def _sum_distance_bounds(
    block: np.ndarray, members: np.ndarray, products: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """By group and vector, each of the three :func:`_distance_bounds` summed over the group's ``members``.

    The squared distance from a vector to a cell's members is linear in their terms. So its variance is a
    quadratic form in the vector, whose coefficients are the covariances in the cell's mean ``products``.
    """
    terms = _distance_terms(
        np.pad(block, ((0, 0), (0, -block.shape[1] % _TILE_VECTORS)))
    )
    tiles, to_groups = _build_tiles(members, products, radii, len(terms))

    work = np.full((8, _TILE_CELLS, _TILE_VECTORS), _EPSILON, np.float32)
    by_run = np.empty((to_groups.shape[1], 3, _TILE_VECTORS), np.float32)
    sums = np.empty((len(members), 3, terms.shape[1]))
    for start in range(0, terms.shape[1], _TILE_VECTORS):
        span = slice(start, start + _TILE_VECTORS)
        part = terms[:, span].copy()
        factors = _squared_distance_matrix(terms[2:, span].T).T.copy()
        pairs = _pairwise_products(factors[1:])
        totals = iter(by_run)
        pairs_in = {np.float64: pairs, np.float32: pairs.astype(np.float32)}
        for to_centre, covariance, extent, runs in tiles:
            arrays = work[:, : len(to_centre)]
            arrays[0] = to_centre @ part
            if extent is None:
                distances = np.sqrt(arrays[0].clip(0, np.inf))
            else:
                np.matmul(covariance, pairs_in[covariance.dtype.type], out=arrays[1])
                distances = _distance_bounds(arrays, *extent)
            for cells, sizes in runs:
                next(totals)[:] = sizes @ distances[..., cells, :]
        sums[:, :, span] = np.tensordot(to_groups, by_run, 1)
    return sums.swapaxes(0, 1)[:, :, : block.shape[1]]


def _distance_bounds(
    arrays: np.ndarray, scatter: np.ndarray, reach: np.ndarray
) -> np.ndarray:
    """By cell and vector: the least and greatest possible mean distance, and the root mean square distance.

    The squared distance has a known mean and variance, and the cell's radius gives its range. Among
    all distributions with those, the mean root is lowest and highest for one of two points of which
    one is an end of the range (the Markov-Krein theorem).

    All steps work in place, because allocating their results would take longer than computing them.
    """
    lowest, highest, mean, near, far, below, above, tiny = arrays
    to_centre, spread = lowest, highest
    np.add(np.maximum(to_centre, tiny, out=to_centre), scatter, out=mean)
    np.sqrt(to_centre, out=to_centre)
    np.maximum(np.subtract(to_centre, reach, out=near), tiny, out=near)
    np.add(to_centre, reach, out=far)
    np.maximum(
        np.subtract(mean, np.square(near, out=below), out=below), tiny, out=below
    )
    np.maximum(np.subtract(np.square(far, out=above), mean, out=above), tiny, out=above)
    np.maximum(spread, tiny, out=spread)

    np.minimum(np.divide(spread, below, out=lowest), above, out=lowest)
    np.sqrt(np.add(mean, lowest, out=lowest), out=lowest)
    lowest += near
    np.add(near, np.divide(below, lowest, out=lowest), out=lowest)
    np.minimum(np.divide(spread, above, out=highest), below, out=highest)
    np.sqrt(np.subtract(mean, highest, out=highest), out=highest)
    highest += far
    np.subtract(far, np.divide(above, highest, out=highest), out=highest)
    np.sqrt(mean, out=mean)
    return arrays[:3]


def silhouette_sums(
    block: np.ndarray,
    grouper: Grouper,
    sizes: Sequence[int],
    cells: np.ndarray,
    radii: np.ndarray,
) -> np.ndarray:
    """Three rows with a column per group: a lower bound, an estimate and an upper bound of its summed silhouettes.

    ``sizes`` are the groupings' numbers of groups, and ``cells`` the rows of :func:`cell_moments`.
    """
    members = cells[:, : sum(sizes)].T
    products = cells[:, sum(sizes) :] / cells[:, [sum(sizes)]]
    sums = _estimated_sums(block, members, products, radii)
    return _sum_silhouettes(block, grouper(block), sizes, members, sums)


def regional_silhouette_sums(
    block: np.ndarray,
    grouper: Grouper,
    sizes: Sequence[int],
    keys: np.ndarray,
    members: np.ndarray,
    products: np.ndarray,
    radii: np.ndarray,
    close_cells: int,
) -> np.ndarray:
    """:func:`silhouette_sums` for a block of one region, whose vectors meet only ``close_cells`` cells one by one.

    All other cells are bounded by :func:`_parabolas`. Those add up to one polynomial per group and bound,
    which is evaluated for each vector. Neither depends on which of the region's vectors are in the block.
    Distances are summed only to the :func:`_deciding_groups`.
    """
    factors = _squared_distance_matrix(block[2:].T).T.copy()
    inside = members.max(axis=0) * (keys >> _REGION_SHIFT == int(block[1, 0]))
    coefficients, distances, gaps = _fit_quadratic_bounds(
        inside, products, radii, len(factors)
    )

    # A vague distance matters most in a cell that is a large share of a nearby group.
    counts = np.maximum(members.sum(axis=1), 1)
    nearness = 1 / np.square(
        np.maximum(members @ distances / counts, _ROUNDING_TOLERANCE)
    )
    close = np.argsort(-gaps * ((nearness / counts) @ members), kind="stable")[
        :close_cells
    ]

    groupings = grouper(block)
    deciding = _candidate_group_mask(
        block, groupings, sizes, members @ products[:, : len(factors)]
    )
    needed = deciding.any(axis=1)
    members = members[needed]
    sums = _estimated_sums(block, members[:, close], products[close], radii[close])

    coefficients[..., close] = 0
    polynomials = _group_polynomials(coefficients, members, products, len(factors))
    for start in range(0, block.shape[1], _TILE_VECTORS):
        part = factors[:, start : start + _TILE_VECTORS]
        powers = np.vstack([np.ones(part.shape[1]), part, _pairwise_products(part)])
        sums[..., start : start + _TILE_VECTORS] += np.tensordot(polynomials, powers, 1)
    lowest, likely, highest = sums
    np.minimum(
        np.maximum(likely, np.maximum(lowest, 0, out=lowest), out=likely),
        highest,
        out=likely,
    )
    # A vector ignores the groups that only its neighbours need, so that its silhouette is the same in any block.
    sums += np.where(deciding[needed], 0, np.inf)

    renumbered = np.cumsum(needed) - 1
    fewer = [kept.sum() for kept in np.split(needed, np.cumsum(sizes)[:-1])]
    by_group = np.zeros((3, len(needed)))
    by_group[:, needed] = _sum_silhouettes(
        block, renumbered[groupings], fewer, members, sums
    )
    return by_group


def _candidate_group_mask(
    block: np.ndarray, groupings: np.ndarray, sizes: Sequence[int], moments: np.ndarray
) -> np.ndarray:
    """By group and vector: whether the group is the vector's own, or can be its nearest other one.

    The mean distance to a group's members lies between the distance to their mean and the root mean square distance.
    """
    means = moments / np.maximum(moments[:, :1], 1)
    scatter = np.maximum(
        means[:, 1:2] - np.square(means[:, 2:]).sum(axis=1, keepdims=True), 0
    )
    least = _squared_distance_matrix(means[:, 2:]) @ _distance_terms(block)
    least[moments[:, 0] == 0] = np.inf
    np.put_along_axis(least, groupings, np.inf, axis=0)

    deciding = np.empty(least.shape, bool)
    for span in starmap(slice, pairwise(np.cumsum([0, *sizes]))):
        deciding[span] = (
            least[span] <= (least[span] + scatter[span]).min(axis=0) + _PRUNING_MARGIN
        )
    np.put_along_axis(deciding, groupings, True, axis=0)
    return deciding


def _fit_quadratic_bounds(
    inside: np.ndarray, products: np.ndarray, radii: np.ndarray, terms: int
) -> tuple[np.ndarray, ...]:
    """Parabolas in the squared distance from a region to each cell that lie below, along and above its root.

    ``inside`` is each cell's number of members in the region. Returns the coefficients by power, parabola
    and cell, and by cell the root mean square distance and the mean gap between the outer parabolas.

    For any t > 0, a distance d equals t + (d² - t²) / 2t - (d² - t²)² / 2t(t + d)². Putting the least or the
    greatest possible distance for the last d gives a bound, and t is chosen to make that tightest on average.
    """
    first, second = np.triu_indices(terms)
    moments = np.empty((terms, terms))
    moments[first, second] = moments[second, first] = inside @ products / inside.sum()
    to_factors = np.diag([1, 1, *[-2] * (terms - 2)])[[1, 0, *range(2, terms)]]
    pairs = to_factors @ moments @ to_factors.T
    mean = np.maximum(products[:, :terms] @ pairs[1], 0)
    variance = np.maximum(
        products @ (pairs[first, second] * (1 + (first != second))) - np.square(mean), 0
    )

    apart = np.linalg.norm(products[:, 2:terms] - moments[0, 2:], axis=1)
    reach = radii + (apart + radii)[inside > 0].max()
    near = np.maximum(apart - reach, 0)
    far = apart + reach
    below = np.maximum(mean - np.square(near), _ROUNDING_TOLERANCE)
    above = np.maximum(np.square(far) - mean, _ROUNDING_TOLERANCE)
    touches = np.maximum(
        [mean + variance / below, mean, mean - variance / above],
        _MIN_TANGENT_POINT * (1 + moments[0, 1]),
    )
    roots = np.sqrt(touches)
    bends = -1 / (2 * roots * np.square(roots + [near, roots[1], far]))
    coefficients = np.array(
        [
            roots / 2 + bends * np.square(touches),
            1 / (2 * roots) - 2 * bends * touches,
            bends,
        ]
    )
    gaps = (
        (coefficients[:, 2] - coefficients[:, 0])
        * [np.ones(len(mean)), mean, variance + np.square(mean)]
    ).sum(0)
    return coefficients, np.sqrt(mean), gaps


def _group_polynomials(
    coefficients: np.ndarray, members: np.ndarray, products: np.ndarray, terms: int
) -> np.ndarray:
    """Sum the :func:`_parabolas` over each group's members. Adjacent cells of the same groups are summed only once."""
    (constant, linear, quadratic), inside = (
        coefficients * members.max(axis=0),
        members > 0,
    )
    edges = [0, *np.flatnonzero(np.diff(inside).any(axis=0)) + 1, len(products)]
    runs = list(starmap(slice, pairwise(edges)))
    repeats = 1 + np.not_equal(*np.triu_indices(terms))
    by_power = [
        np.add.reduceat(constant, edges[:-1], axis=1)[..., None],
        np.stack([linear[:, run] @ products[run, :terms] for run in runs], axis=1),
        np.stack([quadratic[:, run] @ products[run] for run in runs], axis=1) * repeats,
    ]
    return inside[:, edges[:-1]].astype(float) @ np.concatenate(by_power, axis=2)


def _estimated_sums(
    block: np.ndarray, members: np.ndarray, products: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """By group and vector: a lower bound, an estimate and an upper bound of the summed distance to the members."""
    lowest, highest, root = _sum_distance_bounds(block, members, products, radii)
    # To second order, the inverse root of the true shortfall lies midway between those of the two extremes.
    large = np.sqrt(np.maximum(root - lowest, 0))
    small = np.sqrt(np.maximum(root - highest, 0))
    return np.array(
        [lowest, root - np.square(2 * large * small / (large + small + 1e-30)), highest]
    )


def _sum_silhouettes(
    block: np.ndarray,
    groupings: np.ndarray,
    sizes: Sequence[int],
    members: np.ndarray,
    distances: np.ndarray,
) -> np.ndarray:
    lowest, likely, highest = distances
    sums = np.zeros((3, len(members)))
    for groups, end, size in zip(groupings, np.cumsum(sizes), sizes, strict=True):
        span = slice(end - size, end)
        for row, (own, other) in enumerate(
            [(highest, lowest), (likely, likely), (lowest, highest)]
        ):
            values = _compute_silhouettes(
                groups - span.start, own[span], other[span], members[span].sum(axis=1)
            )
            sums[row, span] = np.bincount(groups - span.start, values * block[0], size)
    return sums


def _compute_silhouettes(
    groups: np.ndarray, to_own: np.ndarray, to_others: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Silhouettes from each vector's total distance to each group. A fund is no peer of itself."""
    places = groups * len(groups) + np.arange(len(groups))
    peers = counts[groups] - 1
    own = to_own.take(places) / np.maximum(peers, 1)
    means = to_others / np.maximum(counts[:, None], 1)
    means[counts == 0] = np.inf
    means.put(places, np.inf)
    other = means.min(axis=0)
    scale = np.maximum(own, other)
    return np.divide(
        other - own,
        scale,
        out=np.zeros(len(groups)),
        where=(peers > 0) & (scale > _ROUNDING_TOLERANCE),
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_SIZE):
            yield np.array(
                [
                    column.to_numpy()
                    for column in batch.slice(start, _BLOCK_SIZE).columns
                ]
            )


def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the rows of a partition into one pickled row per block."""
    return (
        pa.record_batch({"block": [pickle.dumps(block)]})
        for block in _iter_blocks(batches)
    )


def assign_regions(block: np.ndarray, hubs: np.ndarray) -> np.ndarray:
    """The number of a hub nearest each vector. Single precision will do, as any division into regions is valid."""
    return _argmin_rows(
        _squared_distance_matrix(hubs).astype(np.float32),
        _distance_terms(block).astype(np.float32),
    )


def pack_regions(
    batches: Iterable[pa.RecordBatch], hubs: np.ndarray, tasks: Sequence[Sequence[int]]
) -> Iterator[pa.RecordBatch]:
    """Turn the rows of a partition into pickled pieces of one region each, shared among that region's ``tasks``."""
    for block in map(
        np.hstack, batched(_iter_blocks(batches), _MIN_BLOCKS_TO_PARTITION)
    ):
        block[1] = regions = assign_regions(block, hubs)
        order = np.argsort(regions, kind="stable")
        numbers, firsts = np.unique(regions[order], return_index=True)
        pieces = [
            {
                "task": task,
                "block": pickle.dumps(
                    block.take(columns[turn :: len(tasks[region])], axis=1)
                ),
            }
            for region, columns in zip(
                numbers, np.split(order, firsts[1:]), strict=True
            )
            for turn, task in enumerate(tasks[region][: len(columns)])
        ]
        yield pa.RecordBatch.from_pylist(
            pieces, pa.schema({"task": pa.int32(), "block": pa.binary()})
        )


def join_pieces(pieces: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Put the pieces of each region together into blocks."""
    waiting, sizes = defaultdict(list), Counter()
    for piece in pieces:
        region = piece[1, 0]
        waiting[region].append(piece)
        sizes[region] += piece.shape[1]
        if sizes[region] >= _BLOCK_SIZE:
            joined = np.array_split(
                np.hstack(waiting.pop(region)), sizes.pop(region) // _BLOCK_SIZE, axis=1
            )
            yield from map(np.ascontiguousarray, joined)
    yield from map(np.hstack, waiting.values())


def unpack_blocks(rows: Iterable[Sequence[bytes]]) -> Iterator[np.ndarray]:
    """The blocks in a partition's rows of :func:`pack_blocks`."""
    return (pickle.loads(block) for (block,) in rows)


def fold_blocks(
    blocks: Iterable[np.ndarray], kernel: Callable, combine: Callable
) -> Iterator[Any]:
    """Combine a kernel's results over a partition's blocks."""
    # Once it has seen a large array freed, glibc reuses the memory of smaller ones and does not map it anew.
    np.empty(_REUSED_BUFFER_BYTES, np.uint8)
    return fold_results(map(kernel, blocks), combine)


def fold_results(results: Iterable[Any], combine: Callable) -> Iterator[Any]:
    """Combine results into one, if there are any."""
    remaining = iter(results)
    if (first := next(remaining, None)) is not None:
        yield reduce(combine, remaining, first)
