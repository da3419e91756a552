"""Approximate passage matching under edit distance, using the CGK embedding and bit sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a window of words. Each step
emits the current word, and a random bit derived from the step and the word decides whether to advance.
Walks over two similar windows resynchronise soon after each edit, so a small edit distance
becomes a small Hamming distance, and a few sampled steps match with reasonable probability.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from fundmill.llm.words import lengths_to_offsets, concat_ranges

SAMPLED_STEPS = 4
MAX_REPETITIONS = 512
CALIBRATION_PROBES = 1000

# Passages are calibrated together if their allowed edit counts differ by less than this factor.
BAND_RATIO = 1.1

# Maximum probe length in words. A longer passage has more windows than its probe, so its recall is higher.
PROBE_WORDS = 300

# Window lengths in words. Embedding distortion grows quadratically with the number of edits, so longer
# passages use many windows of the maximum length. A window collision only produces a candidate match.
WINDOW_LENGTHS = (1, 3, 6, 12, 21, 30)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _stride(window: int) -> int:
    return max(1, window // 3)


# The shortest exact quote that is guaranteed to contain one of a text's maximum-length windows.
MIN_QUOTE_WORDS = WINDOW_LENGTHS[-1] + _stride(WINDOW_LENGTHS[-1]) - 1


def select_window_length(length: int) -> int:
    """Return the largest window length for which a passage of ``length`` words always contains a strided window."""
    return max(
        window for window in WINDOW_LENGTHS if window + _stride(window) - 1 <= length
    )


def _window_starts(bounds: np.ndarray, window: int, stride: int) -> np.ndarray:
    """Return the start offsets of each text's strided windows, with the last window aligned to the end of the text."""
    last_starts = np.diff(bounds) - window
    counts = np.where(last_starts < 0, 0, (last_starts + stride - 1) // stride + 1)
    return np.minimum(
        concat_ranges(counts) * stride, np.repeat(last_starts, counts)
    ) + np.repeat(bounds[:-1], counts)


class _BitmapFilter:
    """Single-hash Bloom filter with at least 16 bits per key, used to reject most absent keys cheaply."""

    def __init__(self, keys: np.ndarray):
        slot_bits = max(len(keys).bit_length() + 4, 18)
        occupied = np.zeros(1 << slot_bits, bool)
        self.shift = 64 - slot_bits
        occupied[keys >> self.shift] = True
        self.bits = np.packbits(occupied, bitorder="little")

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is false for keys that are definitely not in the filter."""
        slots = (keys >> self.shift).view(np.int64)
        return (self.bits.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1).view(
            bool
        )


class _HashTable:
    """LSH table of passage windows, keyed by one random walk and one choice of sampled steps."""

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        window: int,
        rng: np.random.Generator,
    ):
        # A walk advances on about half its steps, so it rarely leaves the window. Sample one step per equal interval.
        num_steps = max(SAMPLED_STEPS, 3 * window // 2)
        sampled_steps = (
            (np.arange(SAMPLED_STEPS) + rng.random(SAMPLED_STEPS))
            * num_steps
            / SAMPLED_STEPS
        ).astype(int)
        multipliers = rng.integers(1 << 32, size=num_steps, dtype=np.uint32) | 1
        self.window = window
        self.legs = np.split(multipliers, sampled_steps)[:-1]
        self.filters = []

        positions = starts.copy()
        keys = np.zeros(len(starts), np.uint64)
        for segment in self.legs:
            keys = self._walk(symbols, starts, positions, keys, segment)
            self.filters.append(_BitmapFilter(keys))
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.starts = starts[order].astype(np.int32)

    def _walk(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        positions: np.ndarray,
        keys: np.ndarray,
        segment: np.ndarray,
    ) -> np.ndarray:
        """Advance ``positions`` in place to the next sampled step, and return the keys with those words hashed in."""
        for multiplier in segment:
            increments = symbols.take(positions, mode="clip")
            increments *= multiplier
            increments >>= 31
            positions += increments
        emitted = symbols.take(positions, mode="clip") * (
            positions - starts < self.window
        )
        return (keys + emitted) * _HASH_MULTIPLIER

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of text windows and passage windows that have equal keys.

        A walk is pruned once its key prefix matches no passage window, which does not affect the result.
        """
        positions = starts.copy()
        keys = np.zeros(len(starts), np.uint64)
        for segment, prefix_filter in zip(self.legs, self.filters, strict=True):
            keys = self._walk(symbols, starts, positions, keys, segment)
            candidates = np.flatnonzero(prefix_filter.may_hold(keys))
            starts = starts.take(candidates)
            positions = positions.take(candidates)
            keys = keys.take(candidates)
        first_match = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - first_match
        return (
            np.repeat(starts, counts),
            self.starts[concat_ranges(counts, first_match)],
        )


class _LengthBand:
    """Passages of similar length, with synthetic probes that estimate the band's worst-case recall.

    Each probe is cut to the length of the shortest passage and edited at the highest rate any passage allows.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        members: np.ndarray,
        allowed_edits: np.ndarray,
        window: int,
        rng: np.random.Generator,
    ):
        lengths = np.diff(bounds)[members]
        probe_length = min(lengths.min(), PROBE_WORDS)
        num_edits = int(np.ceil(allowed_edits[members] * probe_length / lengths).max())
        self.passage_bounds = bounds
        self.passage_starts = concat_ranges(lengths - window + 1, bounds[members])
        self.originals = rng.choice(members, CALIBRATION_PROBES)
        starts = rng.integers(
            bounds[self.originals], bounds[self.originals + 1] - probe_length + 1
        )
        probes = [
            _apply_random_edits(
                symbols[start : start + probe_length], num_edits, window, rng
            )
            for start in starts
        ]
        self.symbols = np.concatenate(probes)
        self.bounds = lengths_to_offsets([len(probe) for probe in probes])
        self.starts = _window_starts(self.bounds, window, _stride(window))
        self.found = np.zeros(CALIBRATION_PROBES, bool)

    def probe(self, table: _HashTable) -> None:
        """Mark probes as found if they collide with their source passage in ``table``."""
        probe_offsets, passage_offsets = table.collisions(self.symbols, self.starts)
        probe_ids = _text_index_at(self.bounds, probe_offsets)
        self.found[
            probe_ids[
                self.originals[probe_ids]
                == _text_index_at(self.passage_bounds, passage_offsets)
            ]
        ] = True


class PassageMatch(NamedTuple):
    """A passage found in a text. ``start:end`` are word offsets into the concatenation of all searched texts."""

    text: int
    start: int
    end: int
    passage: int
    distance: int


class PassageIndex:
    """LSH index over passages, each given as an array of word hashes.

    For each window length, tables are added until every length band reaches the target ``recall`` on
    synthetic probes with the maximum allowed edits. A band that reaches the target is excluded from
    further tables. An exact copy collides in every table that indexes its passage.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        max_edit_rate: float,
        recall: float,
        seed: int,
    ):
        self.words = np.concatenate([np.empty(0, np.uint64), *passages])
        self.bounds = lengths_to_offsets([len(passage) for passage in passages])
        self.allowed_edits = np.floor(
            np.diff(self.bounds) * max_edit_rate + 1e-9
        ).astype(int)
        windows = np.array(
            [select_window_length(len(passage)) for passage in passages], int
        )
        self.tables = {
            window: self._calibrate(
                np.flatnonzero(windows == window), window, recall, seed
            )
            for window in np.unique(windows).tolist()
        }

    def _passage(self, passage_id: int) -> np.ndarray:
        return self.words[self.bounds[passage_id] : self.bounds[passage_id + 1]]

    def _calibrate(
        self, members: np.ndarray, window: int, recall: float, seed: int
    ) -> list[_HashTable]:
        rng = np.random.default_rng([seed, window])
        symbols = self.words.astype(np.uint32)
        band_ids = np.floor(np.log1p(self.allowed_edits[members]) / np.log(BAND_RATIO))
        bands = [
            _LengthBand(
                symbols,
                self.bounds,
                members[band_ids == band_id],
                self.allowed_edits,
                window,
                rng,
            )
            for band_id in np.unique(band_ids)
        ]

        # Require a margin of two standard errors, because the probes are only a sample of all possible edits.
        required_recall = min(
            1.0, recall + 2 * np.sqrt(recall * (1 - recall) / CALIBRATION_PROBES)
        )
        tables = []
        while bands := [band for band in bands if band.found.mean() < required_recall]:
            if len(tables) == MAX_REPETITIONS:
                worst_recall = min(band.found.mean() for band in bands)
                raise ValueError(
                    f"{len(tables)} tables reach a recall of only {worst_recall:.3f}; allow fewer edits."
                )
            tables.append(
                _HashTable(
                    symbols,
                    np.concatenate([band.passage_starts for band in bands]),
                    window,
                    rng,
                )
            )
            for band in bands:
                band.probe(tables[-1])
        return tables

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[PassageMatch]:
        """Yield passage matches, with exact edit distances, in the texts that ``bounds`` delimits in ``words``.

        Includes matches within the allowed edits and, between those, exact quotes of at least :data:`MIN_QUOTE_WORDS`.
        """
        for text_id, passage_id, start, end in self._candidate_regions(words, bounds):
            passage = self._passage(passage_id)
            region = words[start:end]
            matches = sorted(
                find_approximate_matches(
                    passage.tolist(),
                    region.tolist(),
                    int(self.allowed_edits[passage_id]),
                )
            )
            for match_start, match_end, distance in matches:
                yield PassageMatch(
                    text_id,
                    start + match_start,
                    start + match_end,
                    passage_id,
                    distance,
                )
            gap_bounds = [
                start,
                *(start + offset for match in matches for offset in match[:2]),
                end,
            ]
            for gap_start, gap_end in zip(
                gap_bounds[::2], gap_bounds[1::2], strict=True
            ):
                for match_start, match_end in _find_exact_quotes(
                    passage, words[gap_start:gap_end]
                ):
                    yield PassageMatch(
                        text_id,
                        gap_start + match_start,
                        gap_start + match_end,
                        passage_id,
                        len(passage) - (match_end - match_start),
                    )

    def _candidate_regions(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> list[list[int]]:
        """Return ``[text_id, passage_id, start, end]`` regions around hash collisions, merging any that overlap."""
        symbols, regions = words.astype(np.uint32), []
        for window, tables in self.tables.items():
            starts = _window_starts(bounds, window, _stride(window))
            text_offsets, passage_offsets = np.concatenate(
                [table.collisions(symbols, starts) for table in tables], axis=1
            )
            text_ids = _text_index_at(bounds, text_offsets)
            passage_ids = _text_index_at(self.bounds, passage_offsets)
            shift = text_offsets - passage_offsets
            margin = self.allowed_edits[passage_ids] + window
            region_starts = np.maximum(
                self.bounds[passage_ids] + shift - margin, bounds[text_ids]
            )
            region_ends = np.minimum(
                self.bounds[passage_ids + 1] + shift + margin, bounds[text_ids + 1]
            )
            for region in np.unique(
                np.column_stack([text_ids, passage_ids, region_starts, region_ends]),
                axis=0,
            ).tolist():
                if (
                    regions
                    and regions[-1][:2] == region[:2]
                    and region[2] <= regions[-1][3]
                ):
                    regions[-1][3] = region[3]
                else:
                    regions.append(region)
        return regions


def _text_index_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, "right") - 1


def _apply_random_edits(
    passage: np.ndarray, num_edits: int, window: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions to a passage, and pad both ends with random words."""
    random_words = rng.integers(1 << 32, size=num_edits + 2 * window).tolist()
    words = passage.astype(np.uint32).tolist()
    positions = sorted(rng.permutation(len(words))[:num_edits].tolist(), reverse=True)
    for position, edit_type in zip(
        positions, rng.integers(3, size=num_edits).tolist(), strict=True
    ):
        words[position : position + 1] = [random_words.pop(), words[position]][
            :edit_type
        ]
    prefix_length = window + int(rng.integers(_stride(window)))
    return np.array(
        random_words[:prefix_length] + words + random_words[prefix_length:], np.uint32
    )


def find_approximate_matches(
    passage: list[int], region: list[int], limit: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, distance)`` of the best non-overlapping matches in ``region`` within ``limit`` edits."""
    if sum(map(set(passage).__contains__, region)) < len(passage) - limit:
        return
    candidates = sorted(
        (distance, end)
        for end, distance in enumerate(_myers_edit_distances(passage, region), 1)
        if distance <= limit
    )
    covered = bytearray(len(region))
    for distance, end in candidates:
        reverse_distances = _myers_edit_distances(
            passage[::-1], region[max(0, end - len(passage) - limit) : end][::-1]
        )
        start = end - 1 - list(reverse_distances).index(distance)
        if not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            yield start, end, distance


def _find_exact_quotes(
    passage: np.ndarray, region: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` of the leftmost-longest exact matches of at least :data:`MIN_QUOTE_WORDS` words."""
    if min(len(passage), len(region)) < MIN_QUOTE_WORDS:
        return
    ngrams = {
        passage[i : i + MIN_QUOTE_WORDS].tobytes()
        for i in range(len(passage) - MIN_QUOTE_WORDS + 1)
    }
    passage_bytes, end = passage.tobytes(), 0

    def longest_match_length(candidate: np.ndarray) -> int:
        return bisect_left(
            range(len(candidate)),
            True,
            key=lambda i: candidate[: i + 1].tobytes() not in passage_bytes,
        )

    for start in range(len(region) - MIN_QUOTE_WORDS + 1):
        if start >= end and region[start : start + MIN_QUOTE_WORDS].tobytes() in ngrams:
            end = start + longest_match_length(region[start : start + len(passage)])
            yield start, end


def _myers_edit_distances(passage: list[int], region: list[int]) -> Iterator[int]:
    """For each word of the region, yield the minimum edit distance of a substring ending there (Myers, 1999)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(passage):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(passage)) - 1
    last_bit = len(passage) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(passage)
    for word in region:
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        yield distance
