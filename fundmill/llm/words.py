"""Vectorised word splitting and hashing for batches of texts, using NumPy.

An alphabet is a lookup array that maps each code point to its symbol, or to 0 for word separators.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

NUM_CODE_POINTS = sys.maxunicode + 1

# Bit flag set on the symbols of characters that form a word on their own.
SINGLE_CHAR_WORD_FLAG = np.uint32(1 << 21)

# Kana and Han ideographs, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts. The words of text ``i`` have indices ``bounds[i]:bounds[i + 1]``."""

    symbols: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """Start offset of each word in ``symbols``. See ``starts`` for its offset in the source text."""
        return lengths_to_offsets(self.lengths)[:-1]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit multilinear hash of each word."""
        multipliers = splitmix64(
            np.arange(1, self.lengths.max(initial=0) + 1, dtype=np.uint64)
        )
        terms = multipliers.take(concat_ranges(self.lengths))
        terms *= self.symbols
        return splitmix64(np.add.reduceat(terms, self.offsets))


def split_words(texts: Sequence[str], alphabet: np.ndarray) -> WordBatch:
    """Split each full text into words using the given alphabet."""
    symbols = alphabet.take(
        np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
    )
    is_word_char = symbols != 0
    is_joinable = is_word_char & (symbols < SINGLE_CHAR_WORD_FLAG)
    is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
    starts = np.flatnonzero(is_word_char[1:] & is_boundary)
    lengths = np.flatnonzero(is_word_char[:-1] & is_boundary) - starts
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(starts, text_starts)
    return WordBatch(
        symbols[is_word_char],
        lengths,
        starts - np.repeat(text_starts[:-1], np.diff(bounds)),
        bounds,
    )


@cache
def spaced_alphabet() -> np.ndarray:
    """Build an alphabet that splits on ASCII whitespace and lower-cases only A to Z."""
    alphabet = np.arange(1, NUM_CODE_POINTS + 1, dtype=np.uint32)
    alphabet[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    alphabet[list(b" \t\n\v\f\r")] = 0
    return alphabet


@cache
def folded_alphabet(categories: str) -> np.ndarray:
    """Build a lower-casing alphabet for the given major Unicode categories, e.g. ``"LM"`` for letters and marks."""
    characters = map(chr, range(NUM_CODE_POINTS))
    symbols = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in categories else 0
        for c in characters
    )
    alphabet = np.fromiter(symbols, np.uint32, NUM_CODE_POINTS)
    for first, last in _UNSPACED_SCRIPT_RANGES:
        block = alphabet[first : last + 1]
        block[block != 0] |= SINGLE_CHAR_WORD_FLAG
    return alphabet


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate the index ranges ``starts[i]:starts[i] + lengths[i]`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions
