"""Tests that packed sequences contain exactly the tokenizer's token IDs and have balanced attention costs."""

import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundmill.errors import MissingInputError
from fundmill.llm import tokens
from fundmill.llm.packing import (
    assemble_sequences,
    attention_cost,
    pack_balanced,
    pack_documents,
)
from fundmill.llm.queries import TOKENIZER_FILE, pack_sequences
from fundmill.llm.tokens import Encoder, encoder_for, read_tokenizer
from fundmill.llm.workers import CHUNK_BYTES
from tests.helpers import rows
from tests.llm.corpus import (
    documents,
    make_keyed_documents,
    generate_prose,
    load_sample_texts,
    with_clashes,
)

EDGE_CASE_FRAGMENTS = [
    *"aZ9.,'s İΣéJ̌́\0\n\x1c\x85\xa0漢\N{SEEDLING}",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
    "'ll",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(TOKENIZER_FILE)


def reference_token_ids(
    tokenizer_json: str, texts: list[str | None]
) -> list[list[int]]:
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def sum_contiguous_spans(spans) -> dict:
    """Return the total length per key, asserting that the ``(key, start, length)`` spans are contiguous from 0."""
    ends = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == ends[key] and length > 0
        ends[key] += length
    return dict(ends)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(definition, texts):
    encoder = encoder_for(definition)
    ids, bounds = encoder(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        encoder.is_word_local
        and [doc_tokens.tolist() for doc_tokens in np.split(ids, bounds[1:-1])]
        == expected
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_each_tokenizer_with_bounded_word_cache(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    encoder = Encoder(read_tokenizer(name))
    assert [*encoder(pa.array([generate_prose(0)]))[0], 2] == reference_token_ids(
        read_tokenizer(name), [generate_prose(0)]
    )[0]
    assert len(encoder.word_ids) <= 20


def test_word_cache_memory_per_entry_is_bounded(definition):
    encoder = Encoder(definition)
    texts = pa.array([" ".join(f"w{i}" for i in range(20_000))])
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_bytes_before
        )
    finally:
        tracemalloc.stop()
    assert len(encoder.word_ids) >= 20_000 and retained_bytes < 60 * len(
        encoder.word_ids
    )


def test_token_ids_are_preserved_across_chunk_boundaries(definition):
    texts = [
        generate_prose(0, 100_000),
        None,
        generate_prose(1, 100_000),
        generate_prose(2, 200_000),
        "",
        generate_prose(3),
    ]
    ids, bounds = encoder_for(definition)(pa.array(texts))
    expected = encoder_for(definition).tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert len(texts[0]) < CHUNK_BYTES < len(texts[3])
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, bounds[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_missing_tokenizer_raises_error(tmp_path):
    with pytest.raises(MissingInputError, match="no tokenizer"):
        read_tokenizer(TOKENIZER_FILE, str(tmp_path))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 50), max_size=40))
def test_packs_each_token_once_into_minimum_number_of_sequences(lengths):
    pieces = list(pack_balanced(lengths, 16, 1))
    assert sum_contiguous_spans(
        (p.document, p.start, p.length) for p in pieces
    ) == dict(enumerate(lengths))
    sequence_lengths = sum_contiguous_spans(
        (p.sequence, p.offset, p.length) for p in pieces
    )
    assert len(sequence_lengths) == -(-sum(lengths) // 16) and all(
        length <= 16 for length in sequence_lengths.values()
    )


def test_assigns_piece_to_lowest_cost_sequence_rather_than_shortest():
    assert [piece.sequence for piece in pack_balanced([60, 31, 30, 5], 100, 1)] == [
        0,
        1,
        1,
        1,
    ]


def test_balanced_packing_has_lower_cost_variance_than_sequential_packing():
    rng = random.Random(0)
    balanced_costs = defaultdict(float)
    sequential_costs = defaultdict(float)
    lengths = [int(rng.paretovariate(1.5) * 40) % 900 + 1 for _ in range(3000)]
    for piece in pack_balanced(lengths, 4096, 64):
        balanced_costs[piece.sequence] += attention_cost(piece.length, 64)
    for length, end in zip(lengths, np.cumsum(lengths), strict=True):
        sequential_costs[end // 4096] += attention_cost(length, 64)
    assert np.std(list(balanced_costs.values())) < 0.5 * np.std(
        list(sequential_costs.values())[:-1]
    )


def test_packs_sample_corpus(spark, corpus, definition):
    texts = load_sample_texts(corpus)
    pieces = pack_sequences(spark, corpus).collect()
    expected_ids = {
        doc_id: np.array(ids, "<u4")
        for doc_id, ids in zip(
            texts, reference_token_ids(definition, [*texts.values()]), strict=True
        )
    }
    assert sum_contiguous_spans(piece[:3] for piece in pieces) == {
        doc_id: len(ids) for doc_id, ids in expected_ids.items()
    }
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (checksum, doc_tokens) == (
            zlib.crc32(expected_ids[doc_id][start : start + length]),
            len(expected_ids[doc_id]),
        )
    sequence_lengths = list(
        sum_contiguous_spans(
            (piece.sequence_id, piece.offset, piece.length) for piece in pieces
        ).values()
    )
    assert (
        max(sequence_lengths) <= 4096
        and 4096 * len(sequence_lengths) - sum(sequence_lengths) < 4096
    )


def test_packs_edge_case_rows_across_pools_independently_of_partitioning(
    spark, definition
):
    texts = {
        -1: None,
        -2: "",
        -3: generate_prose(0, 100_000),
        None: "nameless",
        **dict.fromkeys(range(300), generate_prose(1)),
    }
    docs = with_clashes(
        make_keyed_documents(spark, [*texts.items(), (0, generate_prose(1))]),
        "ids",
        "offset",
    )
    packed_df, packed_repartitioned_df = (
        pack_documents(df, definition, 2, 512, pool_bytes=50_000)
        for df in (docs, docs.repartition(5))
    )
    pieces = rows(packed_df)
    tokens_by_doc = defaultdict(list)
    assert pieces == rows(packed_repartitioned_df)
    for doc_id, *_, ids in sorted(pieces, key=lambda piece: piece[1]):
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert tokens_by_doc == dict(
        zip(texts, reference_token_ids(definition, [*texts.values()]), strict=True)
    )
    assert (
        max(
            sum_contiguous_spans(
                (piece[4], piece[5], piece[2]) for piece in pieces
            ).values()
        )
        == 512
    )


@pytest.mark.parametrize(
    ("texts", "padding"), [(["a b", "c"], 11), (["a b c d", "e f"], 0)]
)
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, definition, texts, padding
):
    first_ids, second_ids = reference_token_ids(definition, texts)
    (sequence,) = assemble_sequences(
        pack_documents(documents(spark, texts), definition, 2, 16), 300, 16
    ).collect()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist()
        == first_ids + second_ids + [300] * padding
    )
    assert sequence.piece_offsets == [0, len(first_ids)]


def test_empty_input(spark, definition):
    assert pack_documents(documents(spark, []), definition, 2).collect() == []
