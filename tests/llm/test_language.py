"""Tests for language identification on held-out documents and mixed-language texts. The sentences are synthetic."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from fundmill.frames import create_local_df
from fundmill.llm.language import MAX_LANGUAGES, fit_language_model, viterbi
from fundmill.llm.queries import identify_languages
from tests.helpers import column
from tests.llm.corpus import documents, make_keyed_documents, with_clashes

SENTENCES = {
    "en": "the weather this week is worth watching with those who know nothing about it",
    "de": "die schöne Geschichte erzählt zwischen Mädchen und Jungen über einen großen Fluss",
    "ru": "сегодня хорошая погода и мы идём гулять",
    "zh": "今天天气很好我们去散步",
}
UNKNOWN_LANGUAGE_RESULT = ("und", 0, [])


@pytest.fixture(scope="module")
def model(spark):
    examples = [*SENTENCES.items(), (None, "unlabelled"), ("en", None)] * 50
    return fit_language_model(
        create_local_df(spark, examples, "lang string, text string")
    )


def test_viterbi_matches_exhaustive_search():
    bounds = np.cumsum([0, 3, 0, 7, 1, 7, 5])
    scores = np.random.default_rng(0).normal(size=(3, bounds[-1]))
    decoded = viterbi(scores, bounds, 0.8)
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        path_scores = scores[paths, np.arange(start, end)].sum(axis=1) - 0.8 * (
            np.diff(paths) != 0
        ).sum(axis=1)
        assert list(decoded[start:end]) == list(paths[path_scores.argmax()])


def test_accuracy_on_held_out_documents(spark, corpus):
    predictions = (
        identify_languages(spark, corpus)
        .toPandas()
        .merge(pq.read_table(f"{corpus}/documents.parquet").to_pandas())
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98 and predictions.score.between(0, 1).all()


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    label_expr = "if(crc32(string(id)) % 4 = 2, 'hidden', 'seen') AS lang"
    spark.range(40).selectExpr(
        "id AS doc_id", label_expr, "lang AS text"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert set(column(identify_languages(spark, str(tmp_path)), "lang_pred")) == {
        "seen"
    }


def test_segments_mixed_language_text_into_spans(spark, model):
    text = "\N{SEEDLING} " + ". ".join(SENTENCES.values())
    (prediction,) = column(model.label(documents(spark, [text])), "language")
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == list(SENTENCES.items())
    assert prediction.lang == "de" and 0.3 < prediction.score < 0.5


def test_single_foreign_word_starts_span_only_if_script_excludes_current_language(
    spark, model
):
    texts = [
        f"{SENTENCES['en']} {word} {SENTENCES['en']}"
        for word in ("Geschichte", "γεια", "ёж")
    ]
    predictions = column(
        model.label(documents(spark, texts)), "language", order="doc_id"
    )
    assert [[span.lang for span in prediction.spans] for prediction in predictions] == [
        ["en"],
        ["en"],
        ["en", "ru", "en"],
    ]


def test_null_non_alphabetic_and_very_long_texts(spark, model):
    long_text = f"{SENTENCES['en']} " * 2000 + f"{SENTENCES['de']} " * 14_000
    *unknown_preds, greek_pred, long_pred = column(
        model.label(documents(spark, [None, "", "12 + ́", "γεια", long_text])),
        "language",
    )
    assert (
        unknown_preds == [UNKNOWN_LANGUAGE_RESULT] * 3
        and greek_pred.lang in SENTENCES
        and greek_pred.score < 0.5
    )
    assert (long_pred.lang, long_pred.spans[-1].end) == ("de", len(long_text) - 1)


def test_breaks_ties_by_language_sort_order(spark):
    tied_model = fit_language_model(
        create_local_df(
            spark, [("b", "same"), ("a", "same")], "lang string, text string"
        )
    )
    assert tied_model.identify(["same"]).to_pylist() == [
        dict(lang="a", score=0.5, spans=[dict(start=0, end=4, lang="a")])
    ]


def test_duplicate_rows_and_column_name_collisions(spark, model):
    docs = with_clashes(
        make_keyed_documents(spark, [(None, SENTENCES["ru"])] * 2), "language"
    )
    labelled_df = model.label(docs)
    assert labelled_df.columns == docs.columns and [
        prediction.lang for prediction in column(labelled_df, "language")
    ] == ["ru", "ru"]


def test_empty_inputs(spark, model):
    untrained_model = fit_language_model(
        create_local_df(spark, [], "lang string, text string")
    )
    assert column(untrained_model.label(documents(spark, ["words"])), "language") == [
        UNKNOWN_LANGUAGE_RESULT
    ]
    assert model.label(documents(spark, [])).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            spark.range(MAX_LANGUAGES + 1).selectExpr("id AS lang", "'word' AS text")
        )
