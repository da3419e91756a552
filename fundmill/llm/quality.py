"""An interpretable RuleFit quality classifier over text statistics (Friedman and Popescu, 2008)."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.frames import with_optimiser_barrier
from fundmill.llm.columns import let, logistic, safe_fraction, text_or_empty
from fundmill.llm.rows import deterministic_sample
from fundmill.llm.trees import (
    Condition,
    fit_boosted_trees,
    to_feature_arrays,
    iter_tree_paths,
    prior_log_odds,
    sigmoid,
)

MAX_TRAINING_ROWS = 20_000


def text_statistics(text: Column) -> Column:
    """Return a struct of language-agnostic statistics over the full text. All are 0 for empty text."""

    def count_chars(char_class: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all(text, F.lit(f"{char_class}+"), 0), "")
        )

    def compute_statistics(parsed: Column) -> Column:
        words = parsed["words"]
        word_count = F.size(parsed["words"])
        visible_chars = parsed["visible"]
        repeated_words = F.filter(
            words, lambda word, index: word == F.get(words, index + 1)
        )
        statistics = {
            "words": word_count,
            "mean_word_length": safe_fraction(visible_chars, word_count),
            "short_word_share": safe_fraction(
                F.size(F.filter(words, lambda word: F.length(word) <= 3)), word_count
            ),
            "distinct_word_share": safe_fraction(
                F.size(F.array_distinct(words)), word_count
            ),
            "repeated_word_share": safe_fraction(F.size(repeated_words), word_count),
            "words_per_line": safe_fraction(word_count, F.size(parsed["lines"])),
            "distinct_line_share": safe_fraction(
                F.size(F.array_distinct(parsed["lines"])), F.size(parsed["lines"])
            ),
            "stops_per_word": safe_fraction(count_chars("[.。]"), word_count),
            "upper_case_share": safe_fraction(count_chars(r"\p{Lu}"), visible_chars),
            "digit_share": safe_fraction(count_chars(r"\p{Nd}"), visible_chars),
            "symbol_share": safe_fraction(
                count_chars(r"[!#$%&*<=>?@\\^_`{|}~]"), visible_chars
            ),
        }
        return F.struct(
            *(value.cast("double").alias(name) for name, value in statistics.items())
        )

    def parse_text(words: Column) -> Column:
        lines = F.array_remove(F.split(text, "\n"), "")
        return F.struct(
            words.alias("words"),
            lines.alias("lines"),
            F.length(F.concat_ws("", words)).alias("visible"),
        )

    return let(
        let(F.array_remove(F.split(text, r"\s"), ""), parse_text), compute_statistics
    )


@dataclass(frozen=True)
class Rule:
    """A weight added to a text's log odds when all the conditions hold."""

    conditions: tuple[Condition, ...]
    weight: float

    def __str__(self) -> str:
        return f"{self.weight:+.2f} if {' and '.join(map(str, self.conditions))}"


def _all_conditions_hold(
    conditions: Iterable[Condition], statistics: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(
        operator.and_, (condition.holds(statistics) for condition in conditions)
    )


@dataclass(frozen=True)
class QualityModel:
    """A rule ensemble whose log odds of high quality are the intercept plus the weights of the matching rules."""

    intercept: float
    rules: tuple[Rule, ...]

    def judge(self, text: Column) -> Column:
        """Return a struct of the ``score`` from 0 to 1 and the matching ``rules``, using only column expressions."""

        def score_matches(matches: Column) -> Column:
            terms = (
                F.when(matches[i], rule.weight).otherwise(0.0)
                for i, rule in enumerate(self.rules)
            )
            descriptions = F.array(
                *(F.when(matches[i], str(rule)) for i, rule in enumerate(self.rules))
            ).cast("array<string>")
            score = logistic(sum(terms, F.lit(self.intercept)))
            return F.struct(
                score.alias("score"), F.array_compact(descriptions).alias("rules")
            )

        def evaluate_rules(statistics: Column) -> Column:
            return F.array(
                *(
                    _all_conditions_hold(rule.conditions, statistics)
                    for rule in self.rules
                )
            )

        return let(let(text_statistics(text), evaluate_rules), score_matches)

    def score(
        self, docs: DataFrame, text: str = "text", output_column: str = "quality"
    ) -> DataFrame:
        """Add the :meth:`judge` struct as ``output_column``, in one pass with no shuffle or Python UDF.

        The score depends only on the full text, so duplicate rows get equal scores. Null is scored as empty text.
        """
        return docs.withColumn(
            output_column, with_optimiser_barrier(self.judge(text_or_empty(text)))
        )

    def keep(self, docs: DataFrame, threshold: float, text: str = "text") -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving the schema unchanged."""
        return docs.filter(self.judge(text_or_empty(text))["score"] >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
    num_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 5e-4,
) -> QualityModel:
    """Fit a model on at most ``max_rows`` labelled documents, sampled by id hash. Label 1 means high quality.

    Every path in a boosted tree ensemble is a candidate rule, and a logistic regression with the
    lasso ``penalty`` selects a sparse subset. Null labels, null ids and labels with no matching
    document are ignored. Multiple labels for an id are averaged into one example. Without usable
    labels, the model has no rules and scores 0.5.
    """
    texts_df = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text).alias("text")
    )
    labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    ).dropna()
    matched_labels_df = (
        labels_df.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts_df.select("id").distinct(), "id", "semi")
    )
    sample_df = texts_df.join(
        F.broadcast(deterministic_sample(matched_labels_df, "id", max_rows)), "id"
    )
    features_df = sample_df.select(
        "id",
        "label",
        with_optimiser_barrier(text_statistics(F.col("text"))).alias("statistics"),
    )
    training_df = (
        features_df.groupBy("id", "label")
        .agg(F.max("statistics").alias("one"))
        .select("label", "one.*")
    )

    statistics = to_feature_arrays(training_df.collect(), training_df.columns)
    targets = statistics.pop("label")
    ensemble = fit_boosted_trees(
        statistics, targets, num_trees, max_depth, rate=0.2, feature_share=0.6
    )
    candidates = _deduplicate_rules(
        (path for tree in ensemble for path in iter_tree_paths(tree)), statistics
    )
    if not candidates:
        return QualityModel(prior_log_odds(targets), ())
    rule_matrix = np.column_stack(
        [_all_conditions_hold(conditions, statistics) for conditions in candidates]
    )
    intercept, weights = fit_lasso_logistic(rule_matrix, targets, penalty)
    rules = [
        Rule(candidates[index], float(weights[index]))
        for index in np.flatnonzero(weights)
    ]
    return QualityModel(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def _deduplicate_rules(
    candidates: Iterable[tuple[Condition, ...]], statistics: dict[str, np.ndarray]
) -> list[tuple[Condition, ...]]:
    """Deduplicate rules that split the sample identically, keeping the shortest."""
    rules_by_split: dict[bytes, tuple[Condition, ...]] = {}
    for conditions in sorted(candidates, key=len):
        mask = _all_conditions_hold(conditions, statistics)
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), conditions)
    return list(rules_by_split.values())


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit an intercept and weights for boolean features, minimising mean logistic loss plus ``penalty`` × Σ|weight|.

    Each Newton step is solved by coordinate descent on the centred Gram matrix.
    """
    design = features.astype(float)
    intercept, weights = prior_log_odds(labels), np.zeros(features.shape[1])

    def objective(bias: float, coefficients: np.ndarray) -> float:
        margins = bias + design @ coefficients
        return (
            np.mean(np.logaddexp(0, margins) - labels * margins)
            + penalty * np.abs(coefficients).sum()
        )

    current_loss = objective(intercept, weights)
    while True:
        probabilities = sigmoid(intercept + design @ weights)
        hessians = (probabilities * (1 - probabilities) + 1e-9) / len(labels)
        residuals = (labels - probabilities) / len(labels)
        means = hessians @ design / hessians.sum()
        gram = (design.T * hessians) @ design - hessians.sum() * np.outer(means, means)
        weight_step = _lasso_step(
            gram, residuals @ design - residuals.sum() * means, weights, penalty
        )
        intercept_step = residuals.sum() / hessians.sum() - means @ weight_step
        trials = (
            (intercept + step_size * intercept_step, weights + step_size * weight_step)
            for step_size in 0.5 ** np.arange(12)
        )
        accepted = next(
            (trial for trial in trials if objective(*trial) < current_loss - 1e-9), None
        )
        if accepted is None:
            return float(intercept), weights
        intercept, weights = accepted
        current_loss = objective(intercept, weights)


def _lasso_step(
    gram: np.ndarray, neg_gradient: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weight update that minimises the penalised quadratic approximation of the loss."""
    new_weights = weights.copy()
    neg_gradient = neg_gradient.copy()
    for _ in range(200):
        previous_weights = new_weights.copy()
        for column in np.flatnonzero(
            (new_weights != 0) | (np.abs(neg_gradient) > penalty)
        ):
            curvature = gram[column, column] + 1e-12
            correlation = neg_gradient[column] + curvature * new_weights[column]
            new_weight = (
                np.sign(correlation) * max(abs(correlation) - penalty, 0) / curvature
            )
            neg_gradient -= gram[column] * (new_weight - new_weights[column])
            new_weights[column] = new_weight
        if np.abs(new_weights - previous_weights).max() < 1e-5:
            break
    return new_weights - weights
