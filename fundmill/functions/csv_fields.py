"""Strict CSV record parsing, missing-value handling and column type inference.

``from_csv`` requires a single schema for all rows and tolerates misplaced quotes. Input files each
have their own schema, and incorrectly quoted lines must be quarantined, so records are split with
regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmill.functions.numeric import INTEGER_PATTERN, is_non_numeric

# Placeholders that spreadsheets and statistics packages write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"
# Captures one field of a well-formed record, without its enclosing quotes, up to the next comma.
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'


def split_record(line: Column) -> Column:
    """Split a record into fields to pass to :func:`unescape`. Return null if a quote is unclosed or misplaced."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN)
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def unescape(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by :func:`split_record`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def unless_missing(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other text unchanged."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def field_type_counts(field: Column) -> list[Column]:
    """Return aggregate expressions that count a column's missing, numeric, non-numeric and integer values."""
    non_null_count = F.count(field)
    non_numeric_count = F.count_if(is_non_numeric(field))
    return [
        (F.count("*") - non_null_count).alias("missing_count"),
        (non_null_count - non_numeric_count).alias("number_count"),
        non_numeric_count.alias("text_count"),
        F.count_if(field.rlike(INTEGER_PATTERN)).alias("integer_count"),
    ]


def inferred_type() -> Column:
    """Infer a column's data type from its :func:`field_type_counts`.

    Any non-numeric value makes the column a string, and any missing value widens an integer column to double.
    """
    numeric_or_missing_count = F.col("missing_count") + F.col("number_count")
    return (
        F.when((F.col("text_count") > 0) | (numeric_or_missing_count == 0), "string")
        .when(F.col("integer_count") == numeric_or_missing_count, "bigint")
        .otherwise("double")
    )
