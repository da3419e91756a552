"""Tests that formatted conversations parse back to their original turns. All turns are synthetic."""

import hashlib
import html
import random
import re

import pytest

from fundmill.frames import create_local_df
from fundmill.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    digest_conversations,
    format_conversations,
    digest_formatted,
)
from tests.helpers import column, evaluate_expression, physical_plan
from tests.llm.corpus import with_clashes

CUSTOM_TEMPLATE = ChatTemplate(
    "<|im_start|>", "<|im_sep|>", "<|im_end|>", reserved=("<|endoftext|>", "$", "\\")
)


def make_turns_df(spark, records):
    return create_local_df(
        spark, records, "conv_id long, turn long, role string, text string"
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_escaping_is_minimal_and_limited_to_conflicting_turns(spark):
    turns = [
        ("user", "a < b & [c]"),
        ("assistant", "x < </s>[INST]"),
        ("user", "&#60; &amp;"),
        ("odd<", "[c]"),
    ]
    (row,) = format_conversations(
        make_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    ).collect()
    assert row.formatted == (
        "<|user|>\na < b & [c]</s>\n"
        "<|assistant|>\nx < &#60;/s>&#91;INST]</s>\n"
        "<|user|>\n&#38;#60; &amp;</s>\n"
        "<|odd&#60;|>\n&#91;c]</s>\n"
    )
    assert [
        html.unescape(row.formatted[start:end]) for start, end in row.loss_spans
    ] == [turns[1][1]]
    assert row.escaped_turns == 3


def test_parser_rejects_malformed_input(spark):
    valid = "<|a|>\nb</s>\n"
    malformed = [
        "text",
        "<|a|>\nb",
        f"x{valid}",
        f"{valid}x",
        "<|a|>\n[INST]</s>\n",
        "<|a</s>\nb|>\n",
        "<|a|>\nb</s>",
    ]
    assert evaluate_expression(
        spark, DEFAULT_TEMPLATE.parse, ["", valid * 2, *malformed], "string"
    ) == [
        [],
        [("a", "b")] * 2,
        *[None] * len(malformed),
    ]


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, CUSTOM_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"<|>[]&#;/s \n\0﻿\N{SEEDLING}",
        "&#60;",
        "&#38;",
        "#124;",
        "user",
    ]

    def generate_text(max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    conversations = [
        [
            (rng.choice(["assistant", generate_text(2)]), generate_text(8))
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    records = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, rng.sample(records, len(records))), template
    )
    assert not any(
        token in text
        for text in column(formatted_df, "formatted")
        for token in template.reserved
    )
    for turns, digest in zip(
        conversations,
        sorted(digest_formatted(formatted_df, template).collect()),
        strict=True,
    ):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert digest[1:5] == (5, sha256(transcript), len(loss_text), sha256(loss_text))


def test_nulls_ties_duplicate_rows_and_column_name_collisions(spark):
    records = [
        (1, None, "a", "last"),
        (1, 0, "b", "y"),
        (1, 0, "b", "x"),
        (1, 0, "b", "x"),
        (1, 0, None, None),
    ]
    turns_df = with_clashes(
        make_turns_df(spark, [*records, (None, 0, "assistant", "")]),
        "escaped",
        "end",
        "turns",
        "part",
    )
    null_id_row, tied_row = format_conversations(turns_df).orderBy("conv_id").collect()
    assert null_id_row == (None, "<|assistant|>\n</s>\n", [(14, 14)], 0)
    expected = [("", ""), ("b", "x"), ("b", "x"), ("b", "y"), ("a", "last")]
    assert re.findall(r"<\|(.*)\|>\n(.*)</s>", tied_row.formatted) == expected


def test_very_long_text_and_large_turn_count(spark):
    records = [
        (1, 0, "assistant", "é</s>" * 200_000),
        *((2, turn_index, "assistant", "ok") for turn_index in range(20_000)),
    ]
    digests_df = digest_formatted(format_conversations(make_turns_df(spark, records)))
    assert sorted(digests_df.select("n_turns", "loss_chars").collect()) == [
        (1, 1_000_000),
        (20_000, 40_000),
    ]


def test_splits_long_conversation_into_parts(spark):
    turns_df = make_turns_df(
        spark, [(1, turn_index, "user", str(turn_index)) for turn_index in range(25)]
    )
    parts = column(
        format_conversations(turns_df, turns_per_part=10), "formatted", order="part"
    )
    assert len(parts) == 3 and ["".join(parts)] == column(
        format_conversations(turns_df), "formatted"
    )


def test_per_turn_digests_match_whole_conversation_digests(spark):
    rng = random.Random(1)
    fragments = [*DEFAULT_TEMPLATE.controls, *"<|&a \n\0\ufeff\N{SEEDLING}", "&#60;"]
    texts = [None, *("".join(rng.choices(fragments, k=i % 6)) for i in range(40))]
    roles = ["assistant", "user", "odd<", None]
    turn_indices = [None, -1, 0, 0, 7]
    conv_ids = [1, None] * 200 + [2, 3] * 2
    turns_df = make_turns_df(
        spark,
        [
            (conv_id, *map(rng.choice, (turn_indices, roles, texts)))
            for conv_id in conv_ids
        ],
    ).repartition(5)
    expected_df = digest_formatted(format_conversations(turns_df)).orderBy("conv_id")
    actual_df = digest_conversations(turns_df, whole_bytes=1000).orderBy("conv_id")
    assert (
        actual_df.dtypes == expected_df.dtypes
        and actual_df.collect() == expected_df.collect()
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    turns_df = spark.range(9).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    plan = physical_plan(digest_formatted(format_conversations(turns_df)), "simple")
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)


def test_empty_input(spark):
    assert (
        digest_formatted(format_conversations(make_turns_df(spark, []))).collect() == []
    )
