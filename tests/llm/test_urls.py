"""Tests for URL rule matching and the tree model's held-out accuracy. All URLs are synthetic."""

import random
import re

import pytest

from fundmill.frames import create_local_df
from fundmill.llm.queries import URL_RULES, filter_urls
from fundmill.llm.sql import URL_RULE_MATCHES_SQL
from fundmill.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    generate_weak_labels,
)
from tests.comparison import assert_same_rows
from tests.helpers import column, physical_plan, rows
from tests.llm.corpus import stated, with_clashes, words

PAGES = "page_id long, url string"
LABELS = "url string, blocked boolean"


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(create_local_df(spark, [], LABELS))


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Return (url, blocked) pairs. Blocked URLs differ in suffix, host digits, path depth or query parameter count."""
    rng = random.Random(seed)

    def make_url(variant: int) -> str:
        host = f"{words(rng, 1)[0]}{rng.getrandbits(40) if variant == 0 else ''}.{'invalid' if variant == 1 else 'example'}"
        path = "/".join(
            words(rng, rng.randint(6, 9) if variant == 2 else rng.randint(0, 3))
        )
        return f"https://{host}/{path}?{'&'.join(words(rng, 6 if variant == 3 else rng.randint(0, 2)))}"

    return [
        (make_url(variant), variant < 4) for variant in rng.choices(range(10), k=count)
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untrained):
    expected = {
        "https://WWW.Example.ORG/en/12?x#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "ftp://com/de/\nx": ("com", "/de/\nx", "com/de/", BLOCK),
        "http://a.com/DE/": ("a.com", "/DE/", None, ALLOW),
        "http://a.org?to=http://b.com/de/": ("a.org", "", None, ALLOW),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
        "http://a.com/de/"
        + "x." * 200_000: ("a.com", "/de/" + "x." * 200_000, "com/de/", BLOCK),
        **dict.fromkeys([None, "", "a.com/de/", "://"], ("", "", None, ALLOW)),
    }
    classified_df = classify_urls(
        create_local_df(spark, enumerate(expected), PAGES), URL_RULES, untrained
    )
    assert [row[1:5] for row in sorted(classified_df.collect())] == list(
        expected.values()
    )


def test_blocks_on_tie_and_handles_duplicate_rows_and_column_name_collisions(
    spark, untrained
):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/xy")]
    pages_df = with_clashes(
        create_local_df(spark, [(None, "http://a.test/xy")] * 2, PAGES),
        "host",
        "domain",
        "features",
    )
    assert (
        rows(classify_urls(pages_df, rules, untrained))
        == [(None, "a.test", "/xy", "test/xy", BLOCK, 0.5)] * 2
    )


def test_held_out_accuracy_when_suffix_statistics_are_too_large_to_broadcast(
    spark, as_if_large
):
    training = make_labelled_urls(0, 1500) + [(None, True), ("http://a.example", None)]
    held_out = make_labelled_urls(1, 400)
    model = fit_url_model(create_local_df(spark, training * 2, LABELS), max_rows=1000)
    classified_df = classify_urls(
        create_local_df(spark, enumerate(url for url, _ in held_out), PAGES), [], model
    )
    verdicts = column(classified_df, "verdict", order="page_id")
    assert (
        sum(
            (verdict == BLOCK) == blocked
            for verdict, (_, blocked) in zip(verdicts, held_out, strict=True)
        )
        >= 392
    )


def test_weak_labels_give_rules_precedence_over_abuse_keywords(spark):
    labels = {
        "http://my-casino.net/": True,
        "http://casino.org/": False,
        "http://roads.net/": False,
    }
    assert (
        dict(
            generate_weak_labels(
                create_local_df(spark, enumerate([*labels, None]), PAGES), URL_RULES
            ).collect()
        )
        == labels
    )


def test_sample_pages_match_sql_without_python_udfs_or_reading_html(spark, corpus):
    classified_df = filter_urls(spark, corpus)
    expected = stated(corpus, URL_RULE_MATCHES_SQL, "pages")
    assert_same_rows(classified_df.select(expected.column_names).toArrow(), expected)
    assert set(column(classified_df.filter("rule IS NULL"), "verdict")) == {
        ALLOW,
        BLOCK,
    }
    assert not re.search(
        "Python|Arrow|html|hashpartitioning", physical_plan(classified_df)
    )


def test_handles_empty_input(spark, untrained):
    assert (
        classify_urls(create_local_df(spark, [], PAGES), URL_RULES, untrained).collect()
        == []
    )
