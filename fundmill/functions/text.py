"""Name normalisation, both as column expressions and for the column names of a schema."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmill.schema import COLUMN_RENAMES

# Unicode White_Space characters, as a character class that is valid in both Java and Python regexes.
_WHITESPACE_CHARS = (
    r"\x09-\x0d\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)
_TRIM_PATTERN = rf"\A[{_WHITESPACE_CHARS}]+|(?<![{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]+(?![\s\S])"

# Ordered (pattern, replacement) pairs that convert a lowercase header to a column name.
_NAME_REPLACEMENTS = (
    (_TRIM_PATTERN, ""),
    (rf"[{_WHITESPACE_CHARS}/\-]+", "_"),
    (r"[^a-z0-9_]", ""),
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def snake_case(heading: str) -> str:
    """Turn a heading such as ``Fund Size (Cr)`` into ``fund_size_cr``."""
    name = heading.lower()
    for pattern, replacement in _NAME_REPLACEMENTS:
        name = re.sub(pattern, replacement, name)
    return name


def standard_name(heading: Column) -> Column:
    """Apply :func:`snake_case` and the vendor column renames to headers stored as column values."""
    name = F.lower(heading)
    renames = [(rf"\A{old}\z", new) for old, new in COLUMN_RENAMES.items()]
    for pattern, replacement in (*_NAME_REPLACEMENTS, *renames):
        name = F.regexp_replace(name, pattern, replacement)
    return name


def horizon_label(column_name: Column) -> Column:
    """Convert ``returns_3yr`` to ``3 Year``."""
    return F.regexp_replace(column_name, r"\Areturns_([0-9]+)yr\z", "$1 Year")


def short_name(name: Column, length: int = 48) -> Column:
    """Truncate a name to ``length`` code points so that it fits as a bar chart label."""
    return F.substring(name, 1, length)
