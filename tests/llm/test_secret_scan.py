"""Tests for secret detection by pattern matching and randomness testing. All keys and passwords are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from fundmill.llm.queries import scan_secrets
from fundmill.llm.randomness import assess_randomness
from fundmill.llm.secret_scan import compute_dismissal_levels, find_secrets
from fundmill.llm.sql import SECRET_COUNTS_SQL
from tests.comparison import assert_same_rows
from tests.helpers import column, evaluate_expression, physical_plan
from tests.llm.corpus import (
    documents,
    make_keyed_documents,
    generate_prose,
    stated,
    with_clashes,
)

BASE62 = string.ascii_letters + string.digits
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": string.ascii_uppercase + "234567",
    "base62": BASE62,
}
NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaft",
    "INTERNATIONALIZATION",
    "AbstractSingletonProxyFactoryBean",
    "src/main/java/Application_settings",
    "0123456789ABCDEF0123456789ABCDEF",
    "XXXXXXXXXXXXXXXXXXXXXXX1",
    "a1b2a1b2a1b2a1b2z1z2",
    "4111111111111111",
]


def keys(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def match_known_patterns(text: str) -> str:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return ",".join(span for _, _, span in sorted(spans))


def test_known_patterns_match_reference_regexes(spark, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "AKIA",
        "Z7" * 8,
        "ab12" * 3,
        "short",
        *"==: \"'\n\N{SEEDLING}",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=token = abcdefg",
        "secret:AKIA" + "Z7" * 8,
        "password=hunter2 " * 30_000,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for text, row in zip(
        texts,
        scan_secrets(spark, str(tmp_path)).orderBy("doc_id").collect(),
        strict=True,
    ):
        expected = match_known_patterns(text or "")
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert row[1:4] == tuple(map(expected.count, ["assign", "access", "hex"]))
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == expected
        )


def test_assignment_span_starts_at_name_and_randomness_is_assessed_on_value(
    spark, tmp_path
):
    text = f"\N{SEEDLING} token = '{'ab12' * 6}' passwd=short secret:{keys(BASE62, 40, 1)[0]}"
    documents(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = scan_secrets(spark, str(tmp_path)).collect()
    assert row.spans == "assign:2:35,hex:11:35,assign:50:97"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    assert (row.n_assign, row.n_hex, row.n_random, row.n_looking_random) == (2, 1, 0, 1)


def test_sample_corpus_matches_sql_without_python_udfs_or_shuffle(spark, corpus):
    actual_df = scan_secrets(spark, corpus)
    expected = stated(corpus, SECRET_COUNTS_SQL, "documents")
    assert_same_rows(actual_df.select(expected.column_names).toArrow(), expected)
    assert not re.search("Python|Arrow|Exchange", physical_plan(actual_df))


@pytest.mark.parametrize("encoding", ALPHABETS)
def test_p_values_of_random_keys_are_approximately_uniform(spark, encoding):
    tokens = keys(ALPHABETS[encoding], 24, 700) + keys(ALPHABETS[encoding], 64, 700)
    results = evaluate_expression(spark, assess_randomness, tokens, "string")
    assert {result.encoding for result in results} == {encoding}
    for p_values in np.array([result.p_value for result in results]).reshape(2, -1):
        assert np.quantile(p_values, [0.05, 0.25, 0.5]) == pytest.approx(
            [0.05, 0.25, 0.5], rel=0.4
        )


def test_detects_standalone_keys_and_ignores_ordinary_tokens(spark):
    random_keys = (
        keys(BASE62, 32, 100)
        + keys(BASE62 + "-_", 43, 100)
        + keys("0123456789ABCDEF", 40, 100)
    )
    texts = [f"see {token} here" for token in [*random_keys, *NON_SECRETS]]
    detections = column(
        find_secrets(documents(spark, texts)), "secrets", order="doc_id"
    )
    assert (
        sum(
            spans == [(4, 4 + len(key), "random", True)]
            for key, spans in zip(random_keys, detections, strict=False)
        )
        >= 294
    )
    assert detections[len(random_keys) :] == [[]] * len(NON_SECRETS)


def test_randomness_check_distinguishes_realistic_value_from_placeholder(spark):
    text = f"token={keys(BASE62, 40, 1)[0]} token={'X' * 39}1"
    (spans,) = column(find_secrets(documents(spark, [text])), "secrets")
    assert spans == [(6, 46, "assign", True), (53, 93, "assign", False)]


def test_dismissal_levels_follow_benjamini_hochberg_per_length_bucket(spark):
    def compute_min_dismissed_level(tokens: list[str]) -> int:
        p_values = sorted(
            result.p_value
            for result in evaluate_expression(
                spark, assess_randomness, tokens, "string"
            )
        )
        levels = np.minimum(np.floor(-8 * np.log2(p_values)), 512)
        return min(
            level
            for rank, level in enumerate(levels, 1)
            if 2 ** (-level / 8) <= 0.05 * rank / len(levels)
        )

    short_keys, long_keys = (
        keys("0123456789ABCDEF" + "0" * 6, length, 200) for length in (20, 70)
    )
    actual = compute_dismissal_levels(
        documents(spark, short_keys + long_keys + long_keys[:1] * 500)
    )
    assert actual == {
        "hex:4": compute_min_dismissed_level(short_keys),
        "hex:6": compute_min_dismissed_level(long_keys),
    }
    assert actual["hex:4"] > actual["hex:6"]


def test_handles_duplicate_rows_long_text_and_column_name_collisions(spark):
    text = f"{generate_prose(0, 200_000)} {keys(BASE62, 40, 1)[0]} {'Ab1' * 20_000}"
    docs_df = with_clashes(make_keyed_documents(spark, [(None, text)] * 2), "secrets")
    result_df = find_secrets(docs_df)
    assert result_df.columns == docs_df.columns
    assert (
        column(result_df, "secrets")
        == [[(len(text) - 60_041, len(text) - 60_001, "random", True)]] * 2
    )


def test_handles_empty_input(spark):
    assert find_secrets(documents(spark, [])).collect() == []
