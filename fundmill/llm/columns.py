"""Helpers for building column expressions over the arrays within a row."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does no subexpression elimination in array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the given capture group from each leftmost, non-overlapping match."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def split_chars(text: Column) -> Column:
    """Split a string into an array with one string per code point."""
    return F.array_remove(F.split(text, ""), "")


def char_counts(text: Column) -> Column:
    """Count the occurrences of each distinct character in a string."""
    distinct_chars = F.array_distinct(split_chars(text))
    return F.transform(
        distinct_chars, lambda char: F.length(text) - F.length(F.replace(text, char))
    )


def interleave(segments: Column, separators: Column) -> Column:
    """Rejoin a string that was split into ``segments``, inserting ``separators`` between them."""
    return F.array_join(
        F.zip_with(
            segments, separators, lambda segment, sep: F.concat_ws("", segment, sep)
        ),
        "",
    )


def total(numbers: Column, data_type: str = "double") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array, computed in blocks because each append copies the array."""

    def prefix_sums(initial: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(values, start, _BLOCK_SIZE)
        )

    def accumulate_blocks(blocks: Column) -> Column:
        offsets = prefix_sums(
            F.lit(0).cast("long"),
            F.transform(blocks, lambda block: total(block, "long")),
        )
        block_sums = F.zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(prefix_sums(offset, block), 2, _BLOCK_SIZE),
        )
        return F.flatten(F.slice(block_sums, 1, F.size(blocks)))

    return let(let(numbers, split_into_blocks), accumulate_blocks)


def case_when(cases: Iterable[tuple[Column, Column]], otherwise: Column) -> Column:
    """Return the value of the first ``(condition, value)`` pair whose condition is true, else ``otherwise``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return otherwise if case_expr is None else case_expr.otherwise(otherwise)


def safe_fraction(numerator: Column, denominator: Column) -> Column:
    """Divide with the denominator clamped to at least 1, so that ``0 / 0`` returns 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
