"""Word shingle sets, their min-max hash signatures, and exact near-duplicate matching within a bounded tile."""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fundmill.llm.words import (
    lengths_to_offsets,
    splitmix64,
    concat_ranges,
    spaced_alphabet,
    split_words,
)
from fundmill.llm.workers import chunk_by_size, build_struct_array

SKETCH_SCHEMA = "struct<size: long, digest: binary, buckets: array<long>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` %. With the defaults, the probability that a pair collides in no LSH band is
    2e-5 at exactly 75% similarity and 1e-7 at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bands % 2
            or min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, bands even, and percent between 1 and 100."
            )


def shingle_sets(texts: Sequence[str], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    sets = []
    for chunk in chunk_by_size(np.array([len(text) for text in texts])):
        words = split_words(texts[chunk], spaced_alphabet())
        word_counts = np.diff(words.bounds)
        starts = lengths_to_offsets(np.maximum(word_counts, shingle_words))
        padded = np.zeros(starts[-1] + shingle_words, np.uint64)
        padded[concat_ranges(word_counts, starts[:-1])] = words.hashes()
        multipliers = splitmix64(np.arange(1, shingle_words + 1, dtype=np.uint64)) | 1
        hashes = splitmix64(
            sum(
                padded[i : i + starts[-1]] * multiplier
                for i, multiplier in enumerate(multipliers)
            )
        )
        for start, count in zip(
            starts[:-1].tolist(), word_counts.tolist(), strict=True
        ):
            sets.append(
                _sorted_unique(
                    hashes[
                        start : start + max(count - shingle_words + 1, min(count, 1))
                    ]
                )
            )
    return sets


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def min_max_hash_signatures(
    sets: Sequence[np.ndarray], num_permutations: int, seed: int
) -> np.ndarray:
    """Compute each set's min-max hash signature: all per-permutation minima, then all maxima (Ji et al., 2013).

    The minimum and the maximum each match between two sets with probability equal to their Jaccard
    similarity, so one hash evaluation yields two signature values. Empty sets get all zeros.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[non_empty]
    values = np.concatenate(sets).astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.zeros((2, num_permutations, len(sets)), np.uint32)
    for i, multiplier in enumerate(
        np.random.default_rng(seed).integers(
            1 << 32, size=num_permutations, dtype=np.uint32
        )
    ):
        np.multiply(values, multiplier | 1, out=permuted)
        signatures[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * num_permutations, len(sets)).T


def sketch(texts: Sequence[str], similarity: SimilarityConfig) -> pa.StructArray:
    """Return each text's shingle count, a digest of its shingle set, and its LSH bucket in every band."""
    sets = shingle_sets(texts, similarity.shingle_words)
    signature_length = similarity.bands * similarity.rows
    signatures = (
        min_max_hash_signatures(sets, signature_length // 2, similarity.seed)
        | np.arange(signature_length, dtype=np.uint64) << 32
    )
    buckets = (
        splitmix64(signatures)
        .reshape(len(sets), similarity.bands, similarity.rows)
        .sum(axis=2)
        .view(np.int64)
    )
    return build_struct_array(
        size=np.array([len(shingles) for shingles in sets]),
        digest=pa.array([hashlib.sha256(shingles).digest()[:16] for shingles in sets]),
        buckets=pa.ListArray.from_arrays(
            np.arange(len(sets) + 1, dtype=np.int32) * similarity.bands, buckets.ravel()
        ),
    )


def find_spanning_links(
    labels: Sequence[int], texts: Sequence[str], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that form a spanning forest of the near-duplicate graph of these texts.

    Texts with the same label count as already connected, and there are fewer pairs than texts. Each
    pair is verified on the full shingle sets. A candidate is skipped only if it is already in the
    same component or a lower bound on its symmetric difference rules it out.
    """
    entries = sorted(
        zip(shingle_sets(texts, similarity.shingle_words), labels, strict=True),
        key=lambda e: len(e[0]),
    )
    sets = [shingles for shingles, _ in entries]
    components = np.array([label for _, label in entries])
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = _parity_bitmaps(sets, sizes)
    percent = similarity.percent
    for i, stop in enumerate(np.searchsorted(percent * sizes, 100 * sizes, "right")):
        candidates = i + 1 + np.flatnonzero(components[i + 1 : stop] != components[i])
        min_difference = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            (100 + percent) * min_difference
            <= (100 - percent) * (sizes[i] + sizes[candidates])
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            intersection_size = len(
                np.intersect1d(sets[i], sets[j], assume_unique=True)
            )
            if 100 * intersection_size >= percent * (
                sizes[i] + sizes[j] - intersection_size
            ):
                yield int(components[i]), int(components[j])
                components[components == components[j]] = components[i]
                candidates = candidates[components[candidates] != components[i]]


def _parity_bitmaps(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    num_blocks = int(sizes.mean()) // 16 + 1
    bitmaps = np.empty((len(sets), 8 * num_blocks), np.uint8)
    for bitmap, shingles in zip(bitmaps, sets, strict=True):
        bitmap[:] = np.packbits(
            np.bincount(
                (shingles % (64 * num_blocks)).view(np.int64), minlength=64 * num_blocks
            )
            & 1
        )
    return bitmaps.view(np.uint64)
