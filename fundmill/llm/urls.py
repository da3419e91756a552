"""Classify URLs as allowed or blocked using rules, falling back to boosted trees on lexical features."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.frames import with_optimiser_barrier
from fundmill.llm.columns import (
    ascii_lower,
    case_when,
    logistic,
    safe_fraction,
    char_counts,
    text_or_empty,
    total,
)
from fundmill.llm.rows import deterministic_sample
from fundmill.llm.trees import (
    Split,
    fit_boosted_trees,
    to_feature_arrays,
    predict_tree_column,
)
from fundmill.operators.joins import join_lookup
from fundmill.scratch import materialise

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 20_000

# Hostname keywords that indicate gambling, adult content, drug spam or tracking.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# (source column, regex) for the top-level domain, the last two host labels, and the path's file extension.
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"(?<![^.])[^.]*+\z"),
    "domain": ("host", r"(?<![^.])[^.]*+\.[^.]*+\z"),
    "extension": ("path", r"\.[^./]*+\z"),
}
# Suffixes with fewer URLs get no statistics, since their block rate would just leak those URLs' labels.
_MIN_SUFFIX_URLS = 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}.")

    def __str__(self) -> str:
        return self.host + self.path


def _parse_urls(urls: DataFrame, url_column: str, *extra_columns: Column) -> DataFrame:
    """Select ``extra_columns`` plus ``url``, ``host`` and ``path``. The host includes any username and port."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host = ascii_lower(F.regexp_extract(text_or_empty(url_column), pattern, 1))
    path = F.regexp_extract(text_or_empty(url_column), pattern, 2)
    return urls.select(
        *extra_columns,
        text_or_empty(url_column).alias("url"),
        host.alias("host"),
        path.alias("path"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches. Block rules win ties."""
    host, path = F.col("host"), F.col("path")

    def build_case(rule: UrlRule) -> tuple[Column, Column]:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return is_match, F.struct(
            F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    return case_when(
        map(build_case, sorted_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def generate_weak_labels(
    urls: DataFrame,
    rules: Sequence[UrlRule],
    abuse_words: Sequence[str] = ABUSE_WORDS,
    url_column: str = "url",
) -> DataFrame:
    """Generate ``(url, blocked)`` training labels for use when no reviewed labels are available.

    A URL that matches a rule takes that rule's verdict. Any other URL is blocked if its host contains
    one of ``abuse_words`` as a whole word.
    """
    has_abuse_word = F.col("host").rlike(
        f"(?<![a-z])(?:{'|'.join(map(re.escape, abuse_words)) or '(?!)'})(?![a-z])"
    )
    blocked = F.coalesce(
        _longest_matching_rule(rules)["verdict"] == BLOCK, has_abuse_word
    )
    return (
        _parse_urls(urls, url_column)
        .filter("host != ''")
        .select("url", blocked.alias("blocked"))
    )


def _extract_suffix(kind: str) -> Column:
    return F.regexp_extract(*_SUFFIX_PATTERNS[kind], 0)


def _add_features(parsed_urls: DataFrame, suffix_statistics: DataFrame) -> DataFrame:
    """Add a ``features`` struct column. A suffix without statistics gets a block rate of -1 and a URL count of 0."""
    url, host = F.col("url"), F.col("host")

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def entropy(text: Column) -> Column:
        weighted_log_sum = total(
            F.transform(char_counts(text), lambda count: count * F.log2(count))
        )
        return F.round(
            F.log2(F.greatest(F.length(text), F.lit(1)))
            - safe_fraction(weighted_log_sum, F.length(text)),
            9,
        )

    features = {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_labels": count_matches(host, r"[^.]+"),
        "host_hyphens": count_matches(host, "-"),
        "depth": count_matches(F.col("path"), "[^/]+"),
        "digit_ratio": safe_fraction(count_matches(url, "[0-9]"), F.length(url)),
        "host_digit_ratio": safe_fraction(count_matches(host, "[0-9]"), F.length(host)),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count_matches(
            F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "[^&]+"
        ),
    }
    joined = parsed_urls
    for kind in _SUFFIX_PATTERNS:
        lookup = (
            suffix_statistics.filter(F.col("kind") == kind)
            .drop("kind")
            .toDF(kind, f"{kind}_urls", f"{kind}_rate")
        )
        joined = join_lookup(
            joined.withColumn(kind, _extract_suffix(kind)), lookup, [kind]
        )
        features[f"{kind}_urls"] = F.coalesce(f"{kind}_urls", F.lit(0))
        features[f"{kind}_rate"] = F.coalesce(f"{kind}_rate", F.lit(-1))
    feature_struct = F.struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )
    return joined.select(
        *parsed_urls.columns, with_optimiser_barrier(feature_struct).alias("features")
    )


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and a materialised table of block rates per URL suffix."""

    trees: list[Split | float]
    suffix_statistics: DataFrame


def fit_url_model(
    labelled_urls: DataFrame,
    max_rows: int = MAX_TRAINING_URLS,
    num_trees: int = 30,
    depth: int = 3,
    learning_rate: float = 0.3,
) -> UrlModel:
    """Train a URL classifier from a ``url`` column and a boolean ``blocked`` column.

    Suffix statistics use all labelled URLs, while the trees are trained on a hash-based sample of at
    most ``max_rows``. Rows with a null in either column are dropped. URLs are deduplicated and count
    as blocked if any of their rows is. With no labels, every URL scores 0.5.
    """
    valid_rows = labelled_urls.select("url", F.col("blocked").cast("int")).dropna()
    parsed_urls = _parse_urls(
        materialise(valid_rows.groupBy("url").agg(F.max("blocked").alias("label"))),
        "url",
        F.col("label"),
    )
    suffixes = F.create_map(
        *(
            item
            for kind in _SUFFIX_PATTERNS
            for item in (F.lit(kind), _extract_suffix(kind))
        )
    )
    by_suffix = parsed_urls.select(
        "label", F.explode(suffixes).alias("kind", "suffix")
    ).groupBy("kind", "suffix")
    aggregated = by_suffix.agg(F.count("*").alias("urls"), F.avg("label").alias("rate"))
    suffix_statistics = materialise(
        aggregated.filter(F.col("urls") >= _MIN_SUFFIX_URLS)
    )

    sample = materialise(deterministic_sample(parsed_urls, "url", max_rows))
    examples = _add_features(sample, suffix_statistics).select("label", "features.*")
    features = to_feature_arrays(examples.collect(), examples.columns)
    labels = features.pop("label")
    return UrlModel(
        fit_boosted_trees(features, labels, num_trees, depth, learning_rate),
        suffix_statistics,
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each input row's id, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score``.

    The longest matching rule determines the verdict. If no rule matches, the URL is blocked when its
    score exceeds ``threshold``. Rules and trees are compiled into column expressions, which scales to
    a few hundred rules. The pages are not shuffled as long as the suffix statistics are small enough
    to broadcast; otherwise, hot suffixes are salted.

    The host follows the first ``://`` and is ASCII lower-cased. A URL that is null, empty or has no
    ``://`` gets an empty host and path and is scored like any other. URLs are not truncated, duplicate
    rows get identical verdicts, other columns are ignored, and empty input produces empty output.
    """
    featurised = _add_features(
        _parse_urls(pages, url_column, F.col(id_column).alias("id")),
        model.suffix_statistics,
    )
    score = logistic(
        total(
            F.array(
                *(predict_tree_column(tree, F.col("features")) for tree in model.trees)
            )
        )
    )
    scored = featurised.select(
        "id",
        "host",
        "path",
        _longest_matching_rule(rules).alias("rule"),
        score.alias("block_score"),
    )
    verdict = F.coalesce(
        "rule.verdict", F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    rule = F.col("rule.name").alias("rule")
    return scored.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        rule,
        verdict.alias("verdict"),
        "block_score",
    )
