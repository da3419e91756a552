"""Tests that pseudonymisation is reversible and preserves format, referential integrity and validity. All PII is synthetic."""

import datetime
import ipaddress
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from fundmill.llm.feistel import FeistelCipher
from fundmill.llm.pii import pseudonymise, depseudonymise
from fundmill.llm.queries import PSEUDONYM_KEY_SETTING, pseudonymise_documents
from tests.helpers import column, evaluate_expression, physical_plan
from tests.llm.corpus import (
    documents,
    make_keyed_documents,
    generate_prose,
    load_sample_texts,
    with_clashes,
)

SECRET_KEY = "made-up key"
VALID_PII = {
    "email": ["Jo.Doe+7@mail.example.com", "éloïse@example.org"],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "ssn": ["123-45-6789", "667-01-0001"],
    "ipv4": ["192.0.2.17", "203.0.113.255"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024"],
}
INVALID_PII = [
    *(
        "4111111111111112",
        "DE88370400440532013000",
        "666-45-6789",
        "192.0.2.256",
        "1.2.3.4.5",
        "01.2.3.4",
    ),
    *("2023-02-29", "1850-01-01", "version 2.0.", "a@b", "ff4111111111111111ff"),
]


def pseudonymise_texts(
    spark, texts: list[str | None], key: str = SECRET_KEY
) -> list[str]:
    return column(pseudonymise(documents(spark, texts), key), "text")


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, list[str]]:
    texts = pseudonymise_texts(
        spark, [" and ".join(values) for values in VALID_PII.values()]
    )
    return {
        kind: text.split(" and ") for kind, text in zip(VALID_PII, texts, strict=True)
    }


@pytest.mark.parametrize("radices", [[11], [10, 10, 10], [7, 1, 26, 3]])
def test_cipher_is_invertible_permutation_of_domain(spark, radices):
    domain = [list(digits) for digits in product(*map(range, radices))]
    encrypted = evaluate_expression(
        spark,
        lambda x: FeistelCipher(SECRET_KEY)(x, F.lit(radices), "test"),
        domain,
        "array<long>",
    )
    assert sorted(encrypted) == domain != encrypted
    assert (
        evaluate_expression(
            spark,
            lambda x: FeistelCipher(SECRET_KEY, True)(x, F.lit(radices), "test"),
            encrypted,
            "array<long>",
        )
        == domain
    )


def test_pseudonyms_differ_from_originals_and_preserve_format_and_validity(pseudonyms):
    for kind, values in VALID_PII.items():
        assert all(
            pseudonym != original and shape(pseudonym) == shape(original)
            for original, pseudonym in zip(values, pseudonyms[kind], strict=True)
        )
    assert all(passes_luhn(extract_digits(card)) for card in pseudonyms["card"])
    assert all(map(ipaddress.ip_address, pseudonyms["ipv4"]))
    for iban in (value.replace(" ", "") for value in pseudonyms["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_pseudonyms_are_consistent_across_documents_and_formats_but_not_keys(
    spark, pseudonyms
):
    assert extract_digits(pseudonyms["card"][0]) == extract_digits(
        pseudonyms["card"][1]
    )
    assert extract_digits(pseudonyms["phone"][0]) == "1" + extract_digits(
        pseudonyms["phone"][1]
    )
    assert (
        len(
            set(
                map(
                    datetime.datetime.strptime,
                    pseudonyms["date"],
                    ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"],
                )
            )
        )
        == 1
    )
    assert pseudonymise_texts(spark, [f"to {VALID_PII['email'][0].lower()}."]) == [
        f"to {pseudonyms['email'][0].lower()}."
    ]
    assert (
        pseudonymise_texts(spark, VALID_PII["card"], "another key")
        != pseudonyms["card"]
    )


def test_reports_spans_for_valid_pii_and_leaves_invalid_values_unchanged(spark):
    valid_entities = [
        (kind, value) for kind, values in VALID_PII.items() for value in values
    ]
    text = " \N{SEEDLING} ".join(
        [*(value for _, value in valid_entities), *INVALID_PII]
    )
    (row,) = pseudonymise(documents(spark, [text]), SECRET_KEY, spans="spans").collect()
    assert [
        (span.kind, text[span.start : span.end]) for span in row.spans
    ] == valid_entities
    assert row.text.endswith(" \N{SEEDLING} ".join(INVALID_PII))


def test_adjacent_random_values_round_trip(spark):
    rng = random.Random(0)
    examples = [value for values in VALID_PII.values() for value in values]

    def perturb_digits(value: str) -> str:
        return re.sub(
            r"\d",
            lambda match: str(rng.randrange(10)) if rng.random() < 0.2 else match[0],
            value,
        )

    texts = [
        rng.choice([" ", ", ", "\n"]).join(
            map(perturb_digits, rng.choices(examples, k=6))
        )
        for _ in range(300)
    ]
    assert (
        column(
            depseudonymise(
                documents(spark, pseudonymise_texts(spark, texts)), SECRET_KEY
            ),
            "text",
        )
        == texts
    )


def test_pseudonymises_sample_corpus_without_python_udfs_or_shuffle(
    spark, corpus, settings
):
    settings(PSEUDONYM_KEY_SETTING, SECRET_KEY)
    texts = load_sample_texts(corpus)
    result_df = pseudonymise_documents(spark, corpus)
    assert not re.search(
        "Python|Arrow|Exchange", physical_plan(result_df)
    ) and SECRET_KEY not in physical_plan(result_df)
    for doc_id, text, pii_count, _ in result_df.collect():
        candidates = re.findall(
            r"@[\w.]+|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|\b\d{16}\b", texts[doc_id]
        )
        pii_values = [
            value for value in candidates if not value.isdigit() or passes_luhn(value)
        ]
        assert pii_count == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert shape(text) == shape(texts[doc_id]) and (text == texts[doc_id]) == (
            not pii_values
        )


def test_edge_case_rows_and_column_name_collisions(spark, pseudonyms):
    long_text = generate_prose(0, 200_000) + " " + "7" * 100_000 + " "
    records = [(1, None), (2, ""), *[(None, long_text + VALID_PII["ssn"][0])] * 2]
    docs = with_clashes(make_keyed_documents(spark, records), "spans")
    result_df = pseudonymise(docs, SECRET_KEY)
    assert result_df.columns == docs.columns and column(result_df, "text") == [
        None,
        "",
        *[long_text + pseudonyms["ssn"][0]] * 2,
    ]


def test_empty_input(spark):
    assert pseudonymise_texts(spark, []) == []
