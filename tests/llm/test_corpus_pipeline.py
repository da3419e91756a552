"""Tests that each pipeline stage consumes the previous stage's output. The documents and card number are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fundmill.frames import create_local_df
from fundmill.llm.queries import TOKENIZER_FILE
from fundmill.llm.tokens import read_tokenizer
from fundmill.scratch import materialise
from tests.helpers import column, fail_once
from tests.llm.corpus import (
    documents,
    make_keyed_documents,
    generate_prose,
    with_clashes,
)

CARD_NUMBER = "4111111111111111"


def write_inputs(spark, input_dir, docs, labels, benchmark_items) -> str:
    docs.write.parquet(f"{input_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    create_local_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    texts = {
        doc_id: (
            generate_prose(doc_id, 200)
            if doc_id < 40
            else generate_prose(doc_id, 200).replace(" ", " | ")
        )
        for doc_id in range(60)
    }
    texts |= {
        100: texts[1],
        101: texts[2] + " Extra.",
        102: f"{generate_prose(102, 170)} {generate_prose(900, 30)}",
    }
    texts |= {
        103: f"{generate_prose(103, 200)} {CARD_NUMBER}",
        None: generate_prose(104, 200),
    }
    docs = with_clashes(
        make_keyed_documents(spark, [*texts.items(), (3, texts[3])]),
        "quality",
        "leaks",
        "spans",
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(60)]
    return write_inputs(
        spark,
        tmp_path_factory.mktemp("planted"),
        docs,
        labels,
        [(0, generate_prose(900, 30))],
    )


def test_pipeline_filters_and_packs_documents_and_resumes_after_failure(
    spark, planted, tmp_path, monkeypatch
):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    input_columns = docs.columns
    clean_ids = [None, *range(40)]
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, planted))
        assert docs.columns == input_columns
        ids_by_stage.append(column(docs, "doc_id", order="doc_id"))
    assert ids_by_stage[0] == [None, *sorted([*range(40), 3, *range(100, 104)])]
    assert ids_by_stage[1:] == [
        [*clean_ids, 102, 103],
        [*clean_ids, 103],
        [*clean_ids, 103],
    ]

    texts = dict(docs.select("doc_id", "text").collect())
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER_FILE))
    assert CARD_NUMBER not in texts[103] and texts[0] == generate_prose(0, 200)

    fail_once(
        monkeypatch,
        corpus_pipeline,
        "write_table",
        when=lambda _, path: path.endswith("pii"),
        after_call=True,
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, planted, str(tmp_path))
    packed_tokens = {doc_id: [] for doc_id in texts}
    checkpoint_files = sorted(tmp_path.glob("decontamination/*"))
    for piece in (
        corpus_pipeline.run(spark, planted, str(tmp_path)).orderBy("start").collect()
    ):
        packed_tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert sorted(tmp_path.glob("decontamination/*")) == checkpoint_files
    assert packed_tokens == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "texts", [[], [None, None, "", generate_prose(0, 200_000)]], ids=["none", "odd"]
)
def test_keeps_all_documents_when_labels_and_benchmark_are_empty(
    spark, tmp_path, texts
):
    pieces_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, documents(spark, texts), [], [])
    )
    assert set(column(pieces_df, "doc_id")) == set(range(len(texts)))
