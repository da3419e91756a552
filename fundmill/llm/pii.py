"""Format-preserving pseudonymisation of PII, using only column expressions.

Only valid values are replaced, and their pseudonyms are also valid. For a given key, the mapping is
deterministic across documents and one-to-one, and needs no lookup table.
"""

import datetime
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.frames import with_optimiser_barrier
from fundmill.llm.columns import (
    split_chars,
    case_when,
    interleave,
    let,
    extract_matches,
    total,
)
from fundmill.llm.feistel import FeistelCipher
from fundmill.llm.spans import find_match_spans


@dataclass(frozen=True)
class PiiFormat:
    """A PII type with its regex pattern, validator and format-preserving permutation."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    permute: Callable[[Column, FeistelCipher], Column]


def _with_token_boundaries(pattern: str) -> str:
    return rf"(?<![0-9A-Za-z])(?<![0-9]\.)(?:{pattern})(?![0-9A-Za-z])(?!\.[0-9])"


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return extract_matches(value, pattern).cast("array<long>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(F.split(value, "[0-9]"), digits.cast("array<string>"))


def _permute_suffix(
    digits: Column, prefix_length: Column | int, cipher: FeistelCipher, tweak: str
) -> Column:
    """Permute an array of decimal digits, preserving the first ``prefix_length``."""

    def permute_digits(bound_digits: Column) -> Column:
        suffix = F.slice(bound_digits, prefix_length + 1, F.size(bound_digits))
        return F.concat(
            F.slice(bound_digits, 1, prefix_length),
            cipher(suffix, F.array_repeat(F.lit(10), F.size(suffix)), tweak),
        )

    return let(digits, permute_digits)


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return total(F.transform(F.reverse(digits), weight_digit), "long") % 10


def _permute_card(value: Column, cipher: FeistelCipher) -> Column:
    def append_check_digit(payload: Column) -> Column:
        return F.array_append(
            payload,
            (10 - _luhn_remainder(F.array_append(payload, F.lit(0).cast("long")))) % 10,
        )

    return _replace_digits(
        value,
        let(
            _permute_suffix(_extract_numbers(value, "[0-9](?!$)"), 1, cipher, "card"),
            append_check_digit,
        ),
    )


def _iban_remainder(value: Column) -> Column:
    chars = extract_matches(
        F.concat(F.substring(value, 5, 99), F.substring(value, 1, 4)), "[0-9A-Z]"
    )
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _is_valid_iban(value: Column) -> Column:
    return (_iban_remainder(value) == 1) & F.substring(value, 3, 2).between("02", "98")


def _permute_iban(value: Column, cipher: FeistelCipher) -> Column:
    def set_check_digits(iban: Column) -> Column:
        return F.overlay(iban, F.format_string("%02d", 98 - _iban_remainder(iban)), 3)

    digits = _permute_suffix(
        _extract_numbers(F.overlay(value, F.lit("00"), 3)), 2, cipher, "iban"
    )
    return let(_replace_digits(value, digits), set_check_digits)


def _permute_ssn(value: Column, cipher: FeistelCipher) -> Column:
    def to_ranks(parts: Column) -> Column:
        return F.array(
            parts[0] - F.when(parts[0] > 666, 2).otherwise(1),
            parts[1] - 1,
            parts[2] - 1,
        )

    def format_ssn(ranks: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            ranks[0] + F.when(ranks[0] >= 665, 2).otherwise(1),
            ranks[1] + 1,
            ranks[2] + 1,
        )

    return let(
        cipher(
            let(_extract_numbers(value, "[0-9]+"), to_ranks),
            F.lit([898, 99, 9999]),
            "ssn",
        ),
        format_ssn,
    )


def _permute_phone(value: Column, cipher: FeistelCipher) -> Column:
    national_prefix_length = F.size(_extract_numbers(value)) - 10
    country_code_length = (
        F.when(value.rlike(r"^\+[17]"), 1)
        .when(value.startswith("+"), 2)
        .otherwise(national_prefix_length)
    )
    return _replace_digits(
        value,
        _permute_suffix(_extract_numbers(value), country_code_length, cipher, "phone"),
    )


def _is_valid_ipv4(value: Column) -> Column:
    return (F.array_max(_extract_numbers(value, "[0-9]+")) <= 255) & ~value.rlike(
        "(?<![0-9])0[0-9]"
    )


def _permute_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_numbers(value, "[0-9]+")
    lower_bounds = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    ranks = cipher(
        F.zip_with(octets, lower_bounds, lambda octet, low: octet - low),
        radices,
        "ipv4",
    )
    return F.array_join(
        F.zip_with(ranks, lower_bounds, lambda rank, low: (rank + low).cast("string")),
        ".",
    )


# Each email character is substituted within its own alphabet. Other characters, such as dots, are preserved.
_EMAIL_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)


def _permute_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute everything but the top-level domain case-insensitively, preserving the case at each position."""
    alphabets = F.lit([*_EMAIL_ALPHABETS, *map(str.upper, _EMAIL_ALPHABETS[1:])])
    tld = F.substring_index(value, ".", -1)
    chars = split_chars(F.left(value, F.length(value) - F.length(tld)))

    def encode_char(char: Column) -> Column:
        char_alphabet = F.coalesce(
            F.get(F.filter(alphabets, lambda alphabet: alphabet.contains(char)), 0),
            char,
        )
        return let(
            char_alphabet,
            lambda alphabet: F.struct(
                alphabet.alias("group"), (F.position(char, alphabet) - 1).alias("rank")
            ),
        )

    def permute_chars(encoded: Column) -> Column:
        ranks = cipher(
            encoded["rank"],
            F.transform(encoded["group"], lambda alphabet: F.length(alphabet)),
            "email",
        )
        return F.zip_with(
            encoded["group"],
            ranks,
            lambda alphabet, rank: F.substring(alphabet, rank + 1, 1),
        )

    return F.concat(
        F.array_join(let(F.transform(chars, encode_char), permute_chars), ""), tld
    )


# Dates are permuted within a range of 270 x 270 days that starts on this date and ends in 2099.
_FIRST_DAY = datetime.date(1900, 1, 1)
_DAY_RADIX = 270


def date_format(layout: str) -> PiiFormat:
    """Build the format for a date layout of ``yyyy``, ``MM`` and ``dd``. A date has the same pseudonym in every layout."""
    fields = ("yyyy", "MM", "dd")

    def to_day_offset(value: Column) -> Column:
        iso_date = F.concat_ws(
            "-",
            *(F.substring(value, layout.index(name) + 1, len(name)) for name in fields),
        )
        return F.datediff(iso_date.try_cast("date"), F.lit(_FIRST_DAY))

    def format_date(iso_parts: Column) -> Column:
        formatted = F.lit(layout)
        for index, name in enumerate(fields):
            formatted = F.replace(formatted, F.lit(name), iso_parts[index])
        return formatted

    def permute(value: Column, cipher: FeistelCipher) -> Column:
        halves = let(
            to_day_offset(value),
            lambda offset: F.array(F.floor(offset / _DAY_RADIX), offset % _DAY_RADIX),
        )
        permuted_offset = let(
            cipher(halves, F.lit([_DAY_RADIX] * 2), "date"),
            lambda permuted: permuted[0] * _DAY_RADIX + permuted[1],
        )
        return let(
            F.split(
                F.date_add(F.lit(_FIRST_DAY), permuted_offset.cast("int")).cast(
                    "string"
                ),
                "-",
            ),
            format_date,
        )

    layout_pattern = re.sub("[yMd]", "[0-9]", re.escape(layout))
    pattern = (
        rf"(?<![0-9A-Za-z])(?<![0-9]\.){layout_pattern}(?![0-9A-SU-Za-z])(?!\.[0-9])"
    )
    return PiiFormat(
        "date",
        pattern,
        lambda value: to_day_offset(value).between(0, _DAY_RADIX**2 - 1),
        permute,
    )


_EMAIL_PATTERN = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,}+"
_CARD_PATTERN = (
    r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
)
_IBAN_PATTERN = r"[A-Z]{2}[0-9]{2} ?[0-9A-Z]{4}(?: ?[0-9]{4}){1,6}(?: ?[0-9]{1,3})?"
_NORTH_AMERICAN_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
)
_INTERNATIONAL_PHONE_PATTERN = r"\+[1-9](?:[ ().-]{0,2}[0-9]){7,14}"

# When several patterns match at the same position, the first one listed takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email", _EMAIL_PATTERN, lambda value: F.length(value) <= 254, _permute_email
    ),
    PiiFormat(
        "iban", _with_token_boundaries(_IBAN_PATTERN), _is_valid_iban, _permute_iban
    ),
    PiiFormat(
        "card",
        _with_token_boundaries(_CARD_PATTERN),
        lambda value: _luhn_remainder(_extract_numbers(value)) == 0,
        _permute_card,
    ),
    PiiFormat(
        "ssn",
        _with_token_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
        _permute_ssn,
    ),
    PiiFormat(
        "ipv4",
        _with_token_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
        _is_valid_ipv4,
        _permute_ipv4,
    ),
    PiiFormat(
        "phone",
        _with_token_boundaries(
            f"{_NORTH_AMERICAN_PHONE_PATTERN}|{_INTERNATIONAL_PHONE_PATTERN}"
        ),
        lambda value: value.contains("(") == value.contains(")"),
        _permute_phone,
    ),
    *map(date_format, ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy")),
)


def _combine_patterns(formats: Sequence[PiiFormat]) -> str:
    """Build one regex that tries the formats only at the start of a word containing a digit or an at sign."""
    return rf"(?<![0-9A-Za-z])(?=[^\s0-9@]{{0,254}}+[0-9@])(?:{'|'.join(fmt.pattern for fmt in formats)})"


def _dispatch_by_format(
    value: Column, formats: Sequence[PiiFormat], handler: Callable[[PiiFormat], Column]
) -> Column:
    """Apply ``handler`` to the first format that matches ``value``, or return null if the value fails its validation."""
    cases = (
        (
            value.rlike(rf"\A(?:{fmt.pattern})\z"),
            F.when(fmt.is_valid(value), handler(fmt)),
        )
        for fmt in formats
    )
    return case_when(cases, F.lit(None))


def _may_contain_pii(text: Column) -> Column:
    """Prefilter for a digit or an at sign. Every format requires one, and most texts contain neither."""
    return text.rlike("[0-9@]")


def find_pii_spans(text: Column, formats: Sequence[PiiFormat] = PII_FORMATS) -> Column:
    """Return ``(start, end, kind)`` for each valid PII value. The spans also apply to the pseudonymised text."""

    def to_span(match: Column) -> Column:
        kind = _dispatch_by_format(match["value"], formats, lambda fmt: F.lit(fmt.kind))
        return F.struct(
            match["start"].alias("start"), match["end"].alias("end"), kind.alias("kind")
        )

    matches = find_match_spans(
        F.when(_may_contain_pii(text), text).otherwise(""), _combine_patterns(formats)
    )
    return F.filter(
        F.transform(matches, to_span), lambda span: span["kind"].isNotNull()
    )


def pseudonymise_text(
    text: Column, cipher: FeistelCipher, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Replace each valid PII value in ``text`` with its pseudonym."""

    def replace_match(value: Column) -> Column:
        return F.coalesce(
            _dispatch_by_format(value, formats, lambda fmt: fmt.permute(value, cipher)),
            value,
        )

    pattern = _combine_patterns(formats)
    pseudonymised = interleave(
        F.split(text, pattern),
        F.transform(extract_matches(text, pattern), replace_match),
    )
    return F.when(_may_contain_pii(text), pseudonymised).otherwise(text)


def pseudonymise(
    docs: DataFrame,
    key: str,
    text_column: str = "text",
    spans: str | None = None,
    formats: Sequence[PiiFormat] = PII_FORMATS,
) -> DataFrame:
    """Pseudonymise the PII in ``text_column``, optionally adding :func:`find_pii_spans` as the column ``spans``.

    Lengths and punctuation are preserved, as are a card's first digit, a phone number's country code
    and an email's top-level domain. Each row is processed independently without a shuffle, so
    duplicate rows are retained. Null and empty texts are unchanged, and empty input produces empty output.

    Anyone with ``key`` can recover the values with :func:`depseudonymise`. Derived secrets appear in the
    query plan; set ``spark.sql.redaction.string.regex=feistel-key-[0-9a-f]+`` to redact them from logged plans.
    """
    text = F.col(text_column).cast("string")
    annotated_df = (
        docs.withColumn(spans, with_optimiser_barrier(find_pii_spans(text, formats)))
        if spans
        else docs
    )
    return annotated_df.withColumn(
        text_column, pseudonymise_text(text, FeistelCipher(key), formats)
    )


def depseudonymise(
    docs: DataFrame,
    key: str,
    text_column: str = "text",
    formats: Sequence[PiiFormat] = PII_FORMATS,
) -> DataFrame:
    """Restore the original values replaced by :func:`pseudonymise`."""
    return docs.withColumn(
        text_column,
        pseudonymise_text(
            F.col(text_column).cast("string"), FeistelCipher(key, inverse=True), formats
        ),
    )
