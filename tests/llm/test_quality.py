"""Tests for the rule-ensemble quality model: text statistics, fitting and held-out accuracy."""

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from fundmill.frames import create_local_df
from fundmill.llm.quality import fit_quality_model, fit_lasso_logistic, text_statistics
from fundmill.llm.queries import score_quality
from tests.helpers import column, evaluate_expression, physical_plan
from tests.llm.corpus import (
    documents,
    make_keyed_documents,
    generate_prose,
    with_clashes,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed: int) -> str:
    """Return deliberately corrupted text to use as a low-quality example."""
    return (
        generate_prose(seed).replace(" ", " ### ") if seed % 2 else "buy " * (20 + seed)
    )


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        (doc_id, generate_prose(doc_id) if doc_id < 60 else make_corrupted_text(doc_id))
        for doc_id in range(90)
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(90)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    return make_keyed_documents(
        spark, [*texts, texts[0], (None, None)]
    ), create_local_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*map(with_clashes, training))


def test_text_statistics_match_hand_computed_values(spark):
    stats, empty_stats = evaluate_expression(
        spark,
        text_statistics,
        ["Go go go.\n\nÉté 42 42 #tags\nGo go go.", ""],
        "string",
    )
    assert list(stats) == pytest.approx(
        [10, 2.6, 0.9, 0.6, 0.1, 10 / 3, 2 / 3, 0.2, 3 / 26, 4 / 26, 1 / 26]
    )
    assert not any(empty_stats)


def test_lasso_satisfies_optimality_conditions_and_drops_uninformative_rules():
    rng = np.random.default_rng(0)
    rule_matches = rng.random((2000, 20)) < 0.4
    labels = (
        rng.logistic(size=2000) < 3 * rule_matches[:, 0] - 2 * rule_matches[:, 1]
    ).astype(float)
    intercept, weights = fit_lasso_logistic(rule_matches, labels, 0.02)
    residuals = labels - 1 / (1 + np.exp(-intercept - rule_matches @ weights))
    gradient = residuals @ rule_matches / len(labels)
    assert (
        list(np.flatnonzero(weights)) == [0, 1] and (np.abs(gradient[2:]) <= 0.02).all()
    )
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, 0.02, -0.02], abs=1e-4
    )


def test_accuracy_on_held_out_documents(spark, corpus):
    scores_df = score_quality(spark, corpus)
    results = scores_df.toPandas().merge(
        pq.read_table(f"{corpus}/labels.parquet").to_pandas()
    )
    assert list(results.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in results.doc_id
    ]
    assert (results.predicted == results.quality)[results.held_out].mean() >= 0.98
    assert (results.predicted == (results.score >= 0.3)).all()
    assert not re.search("Exchange|Join|Python", physical_plan(scores_df))


def test_held_out_labels_are_excluded_from_training(spark, training, tmp_path):
    docs_df, labels_df = training
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.where("crc32(string(doc_id)) % 5 = 0").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert set(column(score_quality(spark, str(tmp_path)), "score")) == {0.5}


def test_score_is_reproducible_from_reported_rule_weights(spark, model):
    weights = {str(rule): rule.weight for rule in model.rules}
    assert 0 < len(weights) <= 10
    for result in column(
        model.score(
            documents(
                spark,
                [
                    generate_prose(500),
                    make_corrupted_text(500),
                    make_corrupted_text(501),
                ],
            )
        ),
        "quality",
    ):
        margin = model.intercept + sum(weights[name] for name in result.rules)
        assert result.score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_fit_is_independent_of_partitioning_and_respects_max_rows(training, model):
    assert fit_quality_model(*(df.repartition(7) for df in training)) == model
    assert fit_quality_model(*training, max_rows=1).rules == ()


def test_scores_null_empty_and_very_long_texts(spark, model):
    texts = [None, "", generate_prose(1) + " buy" * 300_000]
    null_result, empty_result, long_result = column(
        model.score(documents(spark, texts)), "quality", order="doc_id"
    )
    assert (
        null_result == empty_result
        and 0 <= empty_result.score <= 1
        and long_result.score < 0.3
    )


def test_filter_keeps_high_quality_rows_unchanged(spark, model):
    docs_df = with_clashes(
        make_keyed_documents(
            spark,
            [
                (1, generate_prose(700)),
                (None, generate_prose(701)),
                (3, make_corrupted_text(701)),
            ]
            * 2,
        ),
        "quality",
    )
    filtered_df = model.keep(docs_df, 0.3)
    assert filtered_df.columns == docs_df.columns and column(
        filtered_df, "doc_id", order="doc_id"
    ) == [None, None, 1, 1]


def test_handles_empty_input(spark):
    untrained_model = fit_quality_model(
        documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert column(untrained_model.score(documents(spark, ["text"])), "quality") == [
        (0.5, [])
    ]
    assert untrained_model.score(documents(spark, [])).collect() == []
