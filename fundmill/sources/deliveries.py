"""Parse delivered fund lists: CSV files that each have their own header and may contain malformed lines.

A delivery is a table of ``(file_name, line_no, line_text)``. Each line is joined to its file's header
and parsed in its own partition, so even a very large file is processed in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundmill.frames import with_optimiser_barrier
from fundmill.functions.csv_fields import (
    field_type_counts,
    inferred_type,
    split_record,
    unescape,
    unless_missing,
)
from fundmill.functions.numeric import parse_number
from fundmill.functions.text import standard_name
from fundmill.operators.joins import join_lookup
from fundmill.operators.ranking import ROW_IN_PARTITION, sequence_id
from fundmill.schema import NUMERIC_COLUMNS, FUND_COLUMNS, LINE_KEY
from fundmill.scratch import TEXT_COMPRESSION, materialise
from fundmill.sources.quoted_lines import merge_multiline_records

_IS_CSV_FILE = "endswith(file_name, '.csv')"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

# Split on line feeds only, so that carriage returns inside quoted values are preserved.
LINE_FEED = "\n"


def tag_file_blocks(text_df: DataFrame) -> DataFrame:
    """Tag each line from a batch or streaming text reader with its file name and block offset."""
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS _block",
        "value AS line_text",
    )


def blocks_to_delivery(blocks: DataFrame) -> DataFrame:
    """Convert :func:`tag_file_blocks` output to a delivery, merging each quoted multiline record into one row."""

    def strip_trailing_cr(lines: DataFrame) -> DataFrame:
        return lines.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))

    numbered_lines = _number_lines(blocks)
    return strip_trailing_cr(
        merge_multiline_records(
            numbered_lines,
            _materialise_headers(
                strip_trailing_cr(numbered_lines.filter("line_no = 1"))
            ),
        )
    )


def _number_lines(blocks: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file, using a cumulative sum of per-block line counts."""
    rows = materialise(
        blocks.withColumn("_row", F.expr(ROW_IN_PARTITION)), TEXT_COMPRESSION
    )
    block_sizes = rows.groupBy("file_name", "_block").agg(
        F.count("*").alias("_lines"), F.max("_row").alias("_last_row")
    )
    last_line_no = F.sum("_lines").over(
        Window.partitionBy("file_name").orderBy("_block")
    )
    offsets = materialise(
        block_sizes.select(
            "file_name", "_block", (last_line_no - F.col("_last_row")).alias("_shift")
        )
    )
    rows_with_offsets = join_lookup(rows, offsets, ["file_name", "_block"])
    return rows_with_offsets.selectExpr(
        "file_name", "_row + _shift AS line_no", "line_text"
    )


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file, or a directory of them (non-recursive), as a delivery. Large files are split across tasks."""
    return blocks_to_delivery(tag_file_blocks(spark.read.text(path, lineSep=LINE_FEED)))


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per CSV file: header line number, raw and standardised column names, and any header error.

    The names are null if the header is empty or incorrectly quoted.
    """
    first_lines = (
        lines.filter(_IS_CSV_FILE)
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_line_no"),
            F.regexp_replace(
                F.min_by("line_text", "line_no"), _BYTE_ORDER_MARK, ""
            ).alias("header"),
        )
    )
    header, names = F.col("header"), F.col("names")
    error_reason = (
        F.when(header == "", "empty_header")
        .when(names.isNull(), "misquoted_header")
        .when(F.size(F.array_distinct(names)) < F.size(names), "repeated_column")
    )
    return (
        first_lines.withColumn(
            "raw_names",
            F.when(header != "", F.transform(split_record(header), unescape)),
        )
        .withColumn("names", F.transform("raw_names", standard_name))
        .withColumn("header_problem", error_reason)
        .drop("header")
    )


def _parse_body_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join the lines after each header to the materialised ``headers``, and add ``fields`` and ``problem``."""
    body_lines = join_lookup(
        lines.filter(_IS_CSV_FILE), headers, ["file_name"], "inner"
    ).filter("line_no > header_line_no")
    error_reason = (
        F.when(F.col("header_problem").isNotNull(), F.col("header_problem"))
        .when(F.col("fields").isNull(), "misplaced_quote")
        .when(F.size("fields") > F.col("column_count"), "too_many_fields")
    )
    return body_lines.withColumn(
        "fields", with_optimiser_barrier(split_record(F.col("line_text")))
    ).withColumn("problem", error_reason)


def _materialise_headers(lines: DataFrame, *extra_exprs: str) -> DataFrame:
    base_exprs = [
        "file_name",
        "header_line_no",
        "header_problem",
        "coalesce(array_size(names), 0) AS column_count",
    ]
    return materialise(parse_file_headers(lines).selectExpr(*base_exprs, *extra_exprs))


def parse_records(
    lines: DataFrame, columns: Sequence[str] | Mapping[str, str] = FUND_COLUMNS
) -> DataFrame:
    """Parse every non-empty line after a header, selecting ``columns`` by standard name as strings.

    For a malformed record, ``problem`` holds the reason and ``bad_line`` the raw text; both are null for a
    valid one. Unknown columns are ignored. Absent columns and missing-value markers become null. If
    ``columns`` is a mapping, its values are the output column names.
    """
    output_names = list(columns.values() if isinstance(columns, Mapping) else columns)
    positions_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in columns
    )
    body_lines = _parse_body_lines(
        lines.filter("line_text != ''"),
        _materialise_headers(lines, f"array({positions_sql}) AS positions"),
    )
    records = body_lines.select(
        *LINE_KEY,
        "problem",
        F.expr("if(problem IS NULL, NULL, line_text) AS bad_line"),
        *(
            unescape(F.expr(f"get(fields, positions[{index}])")).alias(name)
            for index, name in enumerate(output_names)
        ),
    )
    return records.withColumns(
        {name: unless_missing(F.col(name)) for name in output_names}
    )


def select_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`parse_records`."""
    return records.filter("problem IS NULL").drop("problem", "bad_line")


def select_malformed_lines(records: DataFrame) -> DataFrame:
    """Return the malformed rows for quarantine: file name, line number, reason and raw line text."""
    return records.filter("problem IS NOT NULL").selectExpr(
        *LINE_KEY, "problem AS reason", "bad_line AS line_text"
    )


def cast_numeric_columns(records: DataFrame) -> DataFrame:
    """Cast the numeric columns from :func:`parse_records`, counting unparseable values in ``unparsed_count``."""
    # array_compact also takes this step out of whole-stage code generation, where the fifteen parsers
    # and the field splitting would produce a single method too large for the JVM to compile.
    non_null_count = F.size(F.array_compact(F.array(*NUMERIC_COLUMNS)))
    parsed_df = records.withColumns(
        {
            **{name: parse_number(F.col(name)) for name in NUMERIC_COLUMNS},
            "_texts": non_null_count,
        }
    )
    return parsed_df.select(
        *records.columns, (F.col("_texts") - non_null_count).alias("unparsed_count")
    )


def header_names(lines: DataFrame) -> DataFrame:
    """Return one row per header field, with its standard name and whether that name is known or duplicated."""
    fields = parse_file_headers(lines).select(
        "file_name", F.posexplode(F.arrays_zip("raw_names", "names"))
    )
    column_name = F.col("column_name")
    return fields.selectExpr(
        "file_name",
        "pos + 1 AS field_no",
        "col.raw_names AS raw_name",
        "col.names AS column_name",
    ).withColumns(
        {
            "is_known": column_name.isin(*FUND_COLUMNS),
            "is_repeated": F.count("*").over(
                Window.partitionBy("file_name", column_name)
            )
            > 1,
        }
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the type of each column in each file with a valid header, and include the supporting counts."""
    headers = _materialise_headers(lines, "names").filter("header_problem IS NULL")
    valid_lines = _parse_body_lines(lines.filter("line_text != ''"), headers).filter(
        "problem IS NULL"
    )
    type_counts = (
        valid_lines.select(
            "file_name",
            F.inline(F.arrays_zip("names", "fields")).alias("column_name", "field"),
        )
        .withColumn("field", unless_missing(unescape(F.col("field"))))
        .groupBy("file_name", "column_name")
        .agg(*field_type_counts(F.col("field")))
    )
    file_columns = headers.select("file_name", F.explode("names").alias("column_name"))
    return (
        file_columns.join(type_counts, ["file_name", "column_name"], "left")
        .fillna(0)
        .withColumn("inferred_type", inferred_type())
        .select(
            "file_name",
            "column_name",
            "inferred_type",
            "missing_count",
            "number_count",
            "text_count",
        )
    )


def file_manifest(lines: DataFrame) -> DataFrame:
    """Return one row per CSV file, numbered in name order, with its column count and valid, malformed and empty line counts."""
    headers = _materialise_headers(lines)
    line_counts = (
        _parse_body_lines(lines, headers)
        .groupBy("file_name")
        .agg(
            F.expr("count_if(line_text != '' AND problem IS NULL) AS row_count"),
            F.expr("count_if(line_text != '' AND problem IS NOT NULL) AS bad_count"),
            F.expr("count_if(line_text = '') AS empty_count"),
        )
    )
    file_stats = (
        headers.select("file_name", "column_count")
        .join(line_counts, "file_name", "left")
        .fillna(0)
    )
    return sequence_id(file_stats, ["file_name"]).select(
        "file_name", "position", *file_stats.columns[1:]
    )
