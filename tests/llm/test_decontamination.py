"""Tests for benchmark leak detection against a reference edit-distance implementation."""

import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundmill.frames import create_local_df
from fundmill.llm.cgk import find_approximate_matches
from fundmill.llm.decontamination import LeakSearchConfig, drop_leaks, find_leaks
from fundmill.llm.queries import find_benchmark_leaks
from tests.helpers import column, physical_plan
from tests.llm.corpus import (
    documents,
    make_keyed_documents,
    generate_prose,
    load_sample_texts,
    with_clashes,
    words,
)


def edit_distance(item: list, text: list, anywhere: bool = False) -> int:
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(st.integers(0, 2), min_size=5, max_size=9),
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(0, 2),
)
def test_approximate_matches_report_exact_edit_distance(item, text, max_edits):
    matches = list(find_approximate_matches(item, text, max_edits))
    min_distance = edit_distance(item, text, anywhere=True)
    assert min((distance for _, _, distance in matches), default=None) == (
        min_distance if min_distance <= max_edits else None
    )
    assert all(
        edit_distance(item, text[start:end]) == distance
        for start, end, distance in matches
    )


@pytest.mark.parametrize("lengths", [(5, 14), (15, 40), (41, 150)])
def test_recall_at_max_edit_distance(spark, lengths):
    rng = random.Random(lengths[0])
    items = [words(rng, rng.randint(*lengths)) for _ in range(500)]
    texts = []
    for item in items:
        edited = list(item)
        for _ in range(len(item) // 5):
            position = rng.randrange(len(edited))
            edited[position : position + 1] = rng.choice(
                [[], ["other"], ["more", edited[position]]]
            )
        texts.append(
            words(rng, rng.randrange(30)) + edited + words(rng, rng.randrange(30))
        )
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    leaks_by_doc = column(
        find_leaks(documents(spark, list(map(" ".join, texts))), benchmark_df),
        "leaks",
        order="doc_id",
    )
    assert sum(map(bool, leaks_by_doc)) >= 0.95 * len(items)
    for i, leaks in enumerate(leaks_by_doc[:100]):
        expected = (i, edit_distance(items[i], texts[i], anywhere=True))
        assert [(leak.item_id, leak.distance) for leak in leaks] in ([], [expected])


@pytest.mark.parametrize("edits", [4, 8])
def test_recall_for_short_items_mixed_with_long_items(spark, edits):
    # The items and their corrupted copies are synthetic.
    rng = random.Random(edits)
    short_items = [words(rng, 40) for _ in range(10)]
    long_items = [words(rng, rng.randint(300, 500)) for _ in range(300)]
    texts = []
    for item in short_items * 50:
        edited = list(item)
        for position in sorted(rng.sample(range(len(item)), edits), reverse=True):
            edited[position : position + 1] = rng.choice(
                [[], ["other"], ["more", edited[position]]]
            )
        texts.append(
            " ".join(
                words(rng, rng.randrange(30)) + edited + words(rng, rng.randrange(30))
            )
        )
    benchmark_df = make_benchmark_df(
        spark, enumerate(map(" ".join, short_items + long_items))
    )
    assert sum(
        map(bool, column(find_leaks(documents(spark, texts), benchmark_df), "leaks"))
    ) >= 0.95 * len(texts)


@pytest.mark.parametrize(
    ("length", "quoted"), [(59, 45), (200, 150), (500, 39), (500, 38)]
)
def test_detects_long_partial_quotation_at_any_offset(spark, length, quoted):
    item = words(random.Random(length), length)
    item_text = " ".join(item)
    quote = " ".join(item[7 : 7 + quoted])
    prefixes = ["other " * count for count in range(12)]
    texts = [f"{prefix}{quote}{' other' * 20} {item_text}" for prefix in prefixes]
    leaks_by_doc = column(
        find_leaks(documents(spark, texts), make_benchmark_df(spark, [(1, item_text)])),
        "leaks",
        order="doc_id",
    )
    for prefix, text, leaks in zip(prefixes, texts, leaks_by_doc, strict=True):
        quote_leaks = (
            [(len(prefix), len(prefix + quote), 1, length - quoted)]
            if quoted >= 39
            else []
        )
        assert leaks == [*quote_leaks, (len(text) - len(item_text), len(text), 1, 0)]


def test_flags_contaminated_documents_in_sample_corpus_without_shuffle(spark, corpus):
    def normalise(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    items = list(
        map(normalise, pq.read_table(f"{corpus}/benchmark.parquet")["text"].to_pylist())
    )
    expected = {
        doc_id: any(map(normalise(text).__contains__, items))
        for doc_id, text in load_sample_texts(corpus).items()
    }
    result_df = find_benchmark_leaks(spark, corpus)
    assert dict(
        result_df.select("doc_id", "contaminated").collect()
    ) == expected and any(expected.values())
    assert "Exchange" not in physical_plan(result_df)


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(block_bytes=400), LeakSearchConfig(max_index_bytes=1)]
)
def test_leak_spans_in_edge_case_and_long_texts_with_benchmark_split_into_blocks(
    spark, search
):
    first_item = generate_prose(1, 20).removesuffix(".")
    second_item = generate_prose(2, 50).removesuffix(".")
    filler = generate_prose(3, 300_000) + " "
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, None),
        (4, ""),
        (5, "too short"),
        (6, generate_prose(4)),
    ]
    reformatted_item = first_item.upper().replace(" ", "!! ")
    texts = [
        None,
        "",
        "too short",
        first_item[:60],
        f"\N{SEEDLING} {reformatted_item}",
        f"{second_item} {first_item}",
        filler + second_item,
    ]
    result_df = find_leaks(
        documents(spark, texts), make_benchmark_df(spark, items), search
    )
    assert column(result_df, "leaks", order="doc_id") == [
        *[[]] * 4,
        [(2, 2 + len(reformatted_item), 1, 0)],
        [(0, len(second_item), None, 0), (len(second_item) + 1, len(texts[5]), 1, 0)],
        [(len(filler), len(texts[6]), None, 0)],
    ]


def test_drop_leaks_preserves_clean_rows(spark):
    docs = with_clashes(
        make_keyed_documents(
            spark, [(1, generate_prose(1)), (2, generate_prose(2)), (None, None)] * 2
        ),
        "leaks",
    )
    clean_df = drop_leaks(docs, make_benchmark_df(spark, [(0, generate_prose(1, 30))]))
    assert clean_df.columns == docs.columns and column(
        clean_df, "doc_id", order="doc_id"
    ) == [None, None, 2, 2]
    assert set(column(clean_df, "leaks")) == {"mine"}


def test_empty_inputs(spark):
    assert (
        drop_leaks(
            documents(spark, [generate_prose(1)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_leaks(
            documents(spark, []), make_benchmark_df(spark, [(0, generate_prose(1))])
        ).collect()
        == []
    )
