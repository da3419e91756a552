"""Tests for near-duplicate detection against brute-force pairwise comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from fundmill.llm import near_dedup
from fundmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from fundmill.llm.queries import dedup_documents
from fundmill.llm.shingles import min_max_hash_signatures
from tests.helpers import column, rows
from tests.llm.corpus import (
    documents,
    make_keyed_documents,
    generate_prose,
    load_sample_texts,
    smallest_reachable,
    with_clashes,
    words,
)


def brute_force_dedup(texts: dict[int, str | None]) -> list[tuple]:
    def build_shingles(text: str | None) -> set[tuple]:
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        } - {()}

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}

    def is_near_duplicate(left: set, right: set) -> bool:
        return 7 * len(left & right) >= 3 * (len(left) + len(right)) > 0

    roots = smallest_reachable(
        shingle_sets,
        (
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ),
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    )


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"new{rng.random()}"
    return edited


def test_matches_brute_force_on_sample_corpus(spark, corpus):
    assert sorted(dedup_documents(spark, corpus).collect()) == brute_force_dedup(
        load_sample_texts(corpus)
    )


def test_large_clusters_chains_and_shared_passages_with_small_tiles_and_no_broadcast(
    spark, as_if_large
):
    rng = random.Random(2)
    base = words(rng, 150)
    passage = words(rng, 60)
    chain = [words(rng, 200)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    texts = [
        *(apply_random_edits(rng, base, rng.randint(1, 9)) for _ in range(150)),
        *[base] * 100,
        *chain,
    ]
    texts += [passage + words(rng, rng.randint(5, 30)) for _ in range(120)]
    texts = [" ".join(text) for text in rng.sample(texts, len(texts))]
    result_df = find_near_duplicates(documents(spark, texts), block_shingles=3000)
    assert sorted(result_df.collect()) == brute_force_dedup(dict(enumerate(texts)))


@pytest.fixture
def tile_sizes(monkeypatch) -> list[list[int]]:
    """Record the number of texts in each tile for every candidate verification pass."""

    def confirm_spy(texts, tiles, similarity):
        sizes_by_pass.append(
            column(tiles.groupBy("hub", "low", "high").count(), "count")
        )
        return original_confirm(texts, tiles, similarity)

    sizes_by_pass = []
    original_confirm = near_dedup._confirm
    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    return sizes_by_pass


def test_large_cluster_is_split_into_tiles_and_scales_linearly(spark, tile_sizes):
    rng = random.Random(3)
    base, replication_factors = words(rng, 150), []
    for num_docs in (750, 3000):
        tile_sizes.clear()
        docs = documents(
            spark, [" ".join(apply_random_edits(rng, base, 1)) for _ in range(num_docs)]
        )
        assert set(
            column(find_near_duplicates(docs, block_shingles=20_000), "component_id")
        ) == {0}
        assert all(size < 100 for sizes in tile_sizes for size in sizes)
        replication_factors.append(sum(map(sum, tile_sizes)) / num_docs)
    assert (
        replication_factors[1]
        < 1.3 * replication_factors[0]
        < near_dedup.DEFAULT_SIMILARITY.bands / 4
    )


def test_short_duplicates_are_distributed_across_tasks_even_if_they_fit_in_one(
    spark, tile_sizes
):
    base = words(random.Random(6), 40)
    docs = documents(spark, [" ".join([*base, f"copy{i}"]) for i in range(2000)])
    assert set(column(find_near_duplicates(docs), "component_id")) == {0}
    assert max(tile_sizes[0]) < 2000 / 5


def test_templated_pages_just_below_threshold_skip_second_pass(spark, tile_sizes):
    rng = random.Random(4)
    template = words(rng, 140)
    pages = [
        [*template, *(f"own{page}x{word}" for word in range(rng.randint(25, 40)))]
        for page in range(900)
    ]
    result_df = find_near_duplicates(
        documents(spark, list(map(" ".join, pages))), block_shingles=20_000
    )
    assert all(column(result_df, "kept"))
    assert tile_sizes[1] == []


@pytest.mark.parametrize("shortest", [0, 12])
def test_short_page_links_exactly_the_templated_pages_that_meet_threshold(
    spark, tile_sizes, shortest
):
    template = words(random.Random(5), 140)
    suffix_lengths = [*range(25, 50)] * 12 + [shortest]
    texts = [
        " ".join([*template, *(f"own{page}x{word}" for word in range(suffix_length))])
        for page, suffix_length in enumerate(suffix_lengths)
    ]
    result_df = find_near_duplicates(documents(spark, texts), block_shingles=4000)
    assert sorted(result_df.collect()) == brute_force_dedup(dict(enumerate(texts)))
    assert 0 < sum(tile_sizes[1]) < 1.5 * sum(tile_sizes[0])


def test_similarity_threshold_is_exact(spark):
    base = [f"w{i}" for i in range(404)]
    texts = [" ".join(base), " ".join(base[:304]), " ".join(base[101:])]
    assert rows(find_near_duplicates(documents(spark, texts))) == [
        (0, 400, 0, True),
        (1, 300, 0, False),
        (2, 299, 2, True),
    ]


def test_null_empty_short_and_very_long_texts(spark):
    long_text = generate_prose(0, 300_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "ONE\ttwo ",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        long_text,
        long_text + " end",
    ]
    assert sorted(
        find_near_duplicates(documents(spark, texts)).collect()
    ) == brute_force_dedup(dict(enumerate(texts)))


def test_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = with_clashes(
        make_keyed_documents(
            spark,
            [(5, generate_prose(1))] * 3
            + [(7, generate_prose(1)), (None, generate_prose(1)), (9, None)],
        )
    )
    assert rows(find_near_duplicates(docs)) == [
        (5, 76, 5, True),
        (7, 76, 5, False),
        (9, 0, 9, True),
        (None, 76, None, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and column(
        deduplicated_df, "doc_id", order="doc_id"
    ) == [None, 5, 9]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    random_sets = np.random.default_rng(0).integers(
        2**63, size=(4000, 4), dtype=np.uint64
    )
    signatures_a, signatures_b = (
        min_max_hash_signatures(list(subsets), 10, seed=0)
        for subsets in (random_sets[:, :3], random_sets[:, 1:])
    )
    jaccard_estimates = (signatures_a == signatures_b).mean(axis=1)
    assert signatures_a.shape == (
        4000,
        20,
    ) and jaccard_estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert jaccard_estimates.var() < 0.8 * (0.5 * 0.5 / 20)
