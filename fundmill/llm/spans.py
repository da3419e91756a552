"""Compute regex match offsets, which Spark's built-in functions do not expose."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmill.llm.columns import let, extract_matches, running_totals


def find_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return ``(start, end, value)`` of a capture group for each leftmost, non-overlapping match.

    The group must end where the match ends. Offsets are derived from the lengths of the matches and
    the gaps between them, in time linear in the text length. A text with no match is scanned only once.
    """

    def build_spans(content: Column, matches: Column) -> Column:
        gaps = F.slice(F.split(content, pattern), 1, F.size(matches))
        ends = running_totals(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            extract_matches(content, pattern, group) if group else matches,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        text,
        lambda content: let(
            extract_matches(content, pattern),
            lambda matches: build_spans(content, matches),
        ),
    )
