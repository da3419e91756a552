"""Detect credentials in text using known patterns and statistical randomness tests.

Implemented with column expressions only. Each candidate token is tested against the null hypothesis
that it is uniformly random in its encoding (see :mod:`fundmill.llm.randomness`). Identifiers, paths
and placeholders fail the tests and are dismissed; the remaining tokens are reported. Dismissing a
real key is the costly error, so the false discovery rate is controlled over the dismissals.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.frames import with_optimiser_barrier
from fundmill.llm.columns import let, extract_matches, text_or_empty
from fundmill.llm.randomness import assess_randomness
from fundmill.llm.spans import find_match_spans

# Known secret formats, as (regex, capture group of the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)
FALSE_DISMISSAL_RATE = 0.05

# Candidate tokens have at least 16 characters and mix cases, or letters and digits. Capitalised words are excluded.
_TOKEN_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_TOKEN_PATTERN = (
    rf"(?<![A-Za-z0-9])(?={_TOKEN_CHAR_CLASS}{{16}})(?:"
    rf"(?<![+/_-])(?![A-Z][a-z]*+(?!{_TOKEN_CHAR_CLASS}))(?={_TOKEN_CHAR_CLASS}*?[A-Z])(?={_TOKEN_CHAR_CLASS}*?[a-z]){_TOKEN_CHAR_CLASS}++"
    r"|(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+)"
)

# P-values are quantised by rounding up to a power of 2^(-1/8). The exponent is the p-value's "level".
_LEVELS_PER_HALVING, _LAST_LEVEL = 8, 512


def _score_token(token: Column) -> Column:
    """Return a token's test ``family`` (its encoding and log2 length bucket) and the ``level`` of its p-value."""

    def build_score(result: Column) -> Column:
        family = F.concat_ws(
            ":", result["encoding"], F.length(F.bin(F.length(token))) - 1
        )
        min_p_value = math.pow(2, -_LAST_LEVEL / _LEVELS_PER_HALVING)
        level = F.floor(
            -_LEVELS_PER_HALVING
            * F.log2(F.greatest(result["p_value"], F.lit(min_p_value)))
        )
        return F.when(
            result.isNotNull(), F.struct(family.alias("family"), level.alias("level"))
        )

    return let(assess_randomness(token), build_score)


def compute_dismissal_levels(
    docs: DataFrame, text_column: str = "text", rate: float = FALSE_DISMISSAL_RATE
) -> dict[str, int]:
    """Compute the minimum level at which each family's tokens are dismissed, using Benjamini-Hochberg.

    Test power grows with token length, so each encoding and length bucket is a separate family. This
    keeps long identifiers from skewing the threshold for short keys. All distinct tokens in the corpus
    are included. The procedure only needs token counts per level, which avoids a global sort.
    """
    tokens = docs.select(
        F.explode(extract_matches(text_or_empty(text_column), _TOKEN_PATTERN)).alias(
            "token"
        )
    ).distinct()
    scores = tokens.select(
        with_optimiser_barrier(_score_token(F.col("token"))).alias("grade")
    ).dropna()
    counts = scores.select("grade.*").groupBy("family", "level").count()
    family_window = Window.partitionBy("family")
    tail_fraction = F.sum("count").over(family_window.orderBy(F.desc("level"))) / F.sum(
        "count"
    ).over(family_window)
    tested = counts.withColumn(
        "passes",
        F.pow(2.0, -F.col("level") / _LEVELS_PER_HALVING) <= rate * tail_fraction,
    )
    return dict(tested.filter("passes").groupBy("family").agg(F.min("level")).collect())


def secret_spans(text: Column, dismissal_levels: Mapping[str, int]) -> Column:
    """Return ``(start, end, kind, looks_random)`` for each secret, sorted by start, then :data:`SECRET_KINDS` order."""
    level_by_family = F.create_map(
        *(F.lit(item) for entry in dismissal_levels.items() for item in entry)
    ).cast("map<string, long>")

    def pack_spans(spans: Column) -> Column:
        """Pack start and end into one long, so array set operations use hashing instead of pairwise comparison."""
        return F.transform(
            spans, lambda span: F.shiftleft(span["start"], 32) + span["end"]
        )

    def match_pattern(pattern: str, group: int, min_length: int) -> Column:
        return pack_spans(
            F.filter(
                find_match_spans(text, pattern, group),
                lambda span: span["end"] - span["start"] >= min_length,
            )
        )

    def is_random(score: Column) -> Column:
        return score["level"] < F.coalesce(
            F.try_element_at(level_by_family, score["family"]), F.lit(_LAST_LEVEL + 1)
        )

    def unpack_spans(spans: Column, rank: Column, looks_random: bool) -> Column:
        def to_struct(span: Column) -> Column:
            start = F.shiftright(span, 32).alias("start")
            end = (span % 2**32).alias("end")
            return F.struct(
                start,
                rank.alias("rank"),
                end,
                F.lit(looks_random).alias("looks_random"),
            )

        return F.transform(spans, to_struct)

    def merge_spans(pattern_spans: Column, random_spans: Column) -> Column:
        def flag_random(spans: Column, rank: Column) -> Column:
            random = F.array_intersect(spans, random_spans)
            non_random = F.array_except(spans, random_spans)
            return F.concat(
                unpack_spans(random, rank, True), unpack_spans(non_random, rank, False)
            )

        return F.flatten(
            F.transform(
                F.array_append(
                    pattern_spans,
                    F.array_except(random_spans, F.flatten(pattern_spans)),
                ),
                flag_random,
            )
        )

    def resolve_kind(span: Column) -> Column:
        kind = F.get(F.lit(list(SECRET_KINDS)), span["rank"]).alias("kind")
        start, end, looks_random = (
            span[name].alias(name) for name in ("start", "end", "looks_random")
        )
        return F.struct(start, end, kind, looks_random)

    pattern_matches = F.array(
        *(match_pattern(*spec) for spec in SECRET_PATTERNS.values())
    )
    random_matches = pack_spans(
        F.filter(
            find_match_spans(text, _TOKEN_PATTERN),
            lambda token: let(_score_token(token["value"]), is_random),
        )
    )
    merged_spans = let(
        pattern_matches,
        lambda pattern_spans: let(
            random_matches,
            lambda random_spans: merge_spans(pattern_spans, random_spans),
        ),
    )
    return F.transform(F.sort_array(merged_spans), resolve_kind)


def expand_to_full_matches(text: Column, spans: Column) -> Column:
    """Extend each assignment span from :func:`secret_spans` to start at its key name, then re-sort the spans."""
    pattern, group, min_length = SECRET_PATTERNS["assign"]

    def is_secret(match: Column) -> Column:
        return F.length(F.regexp_extract(match["value"], pattern, group)) >= min_length

    def to_sortable_span(span: Column, match: Column) -> Column:
        start = match["start"].alias("start")
        other_fields = (
            span[name].alias(name) for name in ("end", "kind", "looks_random")
        )
        rank = F.array_position(F.lit(list(SECRET_KINDS)), span["kind"])
        return F.struct(
            start, rank.alias("rank"), F.struct(start, *other_fields).alias("span")
        )

    assignment_spans = F.filter(spans, lambda span: span["kind"] == "assign")
    expanded_spans = F.zip_with(
        assignment_spans,
        F.filter(find_match_spans(text, pattern), is_secret),
        to_sortable_span,
    )
    other_spans = F.transform(
        F.filter(spans, lambda span: span["kind"] != "assign"),
        lambda span: to_sortable_span(span, span),
    )
    return F.when(
        F.size(assignment_spans) > 0,
        F.sort_array(F.concat(expanded_spans, other_spans))["span"],
    ).otherwise(spans)


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    name: str = "secrets",
    rate: float = FALSE_DISMISSAL_RATE,
) -> DataFrame:
    """Add a column ``name`` containing the :func:`secret_spans` of each document's full text.

    Matches of :data:`SECRET_PATTERNS` are always reported, leftmost and non-overlapping within a kind.
    An assignment's span covers only its value. Every token that passes the randomness tests is flagged
    ``looks_random`` and adds a span of kind ``random``, unless a pattern matched exactly the same span.
    The expected fraction of real keys among the dismissed tokens is at most ``rate``.

    The documents are scanned twice and never shuffled. Null and empty texts have no secrets. Duplicate
    rows get identical results and do not affect other rows. Empty input produces empty output.
    """
    return docs.withColumn(
        name,
        with_optimiser_barrier(
            secret_spans(
                text_or_empty(text_column),
                compute_dismissal_levels(docs, text_column, rate),
            )
        ),
    )
