"""Reassemble CSV records that have line breaks inside quoted fields, without a sequential file scan.

A multiline record spans from one line with an odd number of quotes to the next. Only those lines
are paired, and a span is merged only if it forms a valid record. An unclosed quote therefore affects
one line rather than the rest of the file, and any number of tasks can process a file in parallel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.csv_fields import split_record
from fundmill.operators.joins import join_lookup, with_join_hint
from fundmill.schema import LINE_KEY
from fundmill.scratch import materialise

# Lines per chunk when a file is partitioned across tasks. A record may span any number of chunks.
STRETCH_LINES = 10_000


def merge_multiline_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row, keyed by its first line number.

    ``layouts`` is a materialised table of each file's ``header_line_no`` and ``column_count``. Lines are not
    merged if the result would have too many fields or include a line that is a complete record by itself.
    """
    data_lines = join_lookup(lines, layouts, ["file_name"], "inner").filter(
        "line_no > header_line_no"
    )
    spans = materialise(_find_quoted_spans(data_lines))
    if spans.isEmpty():
        return lines
    valid_spans = materialise(
        _drop_overlapping_records(materialise(_filter_valid_spans(data_lines, spans)))
    )
    span_line_keys = with_join_hint(_explode_spans(valid_spans).drop("last"))
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line_text")))["line_text"],
        "\n",
    )
    span_lines = lines.join(span_line_keys, list(LINE_KEY))
    records = materialise(
        span_lines.groupBy("file_name", "first").agg(merged_text.alias("line_text"))
    )
    single_lines = lines.join(span_line_keys, list(LINE_KEY), "anti")
    return single_lines.unionByName(
        records.selectExpr("file_name", "first AS line_no", "line_text")
    )


def _field_count(text: Column) -> Column:
    return F.array_size(split_record(F.regexp_replace(text, r"\r\z", "")))


def _find_quoted_spans(data_lines: DataFrame) -> DataFrame:
    """Return ``(file_name, first, last)`` spans from an opening quote to the next odd-quote line, if it can close it."""
    text, quote = F.col("line_text"), F.lit('"')
    odd_quote_lines = data_lines.filter(
        (F.length(text) - F.length(F.replace(text, quote))) % 2 == 1
    )
    boundaries = materialise(
        odd_quote_lines.select(
            *LINE_KEY,
            _field_count(F.concat(text, quote)).isNotNull().alias("opens"),
            _field_count(F.concat(quote, text)).isNotNull().alias("closes"),
            F.floor(F.col("line_no") / STRETCH_LINES).alias("stretch"),
        )
    )
    # Sort within chunks. Copy each chunk's first boundary to the previous non-empty chunk so spans can cross chunks.
    chunk_heads = boundaries.groupBy("file_name", "stretch").agg(
        F.min(F.struct("line_no", "closes")).alias("head")
    )
    prev_chunk = F.lag("stretch").over(
        Window.partitionBy("file_name").orderBy("stretch")
    )
    lookahead = chunk_heads.select(
        "file_name", "head.*", F.lit(False).alias("opens"), prev_chunk.alias("stretch")
    )
    chunk_window = Window.partitionBy("file_name", "stretch").orderBy("line_no")
    closing_line_no = F.lead(F.when(F.col("closes"), F.col("line_no"))).over(
        chunk_window
    )
    paired = boundaries.unionByName(lookahead.filter("stretch IS NOT NULL")).withColumn(
        "last", closing_line_no
    )
    return paired.filter("opens AND last IS NOT NULL").selectExpr(
        "file_name", "line_no AS first", "last"
    )


def _explode_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per line, repartitioning by chunk to spread long spans across tasks."""
    chunks = spans.selectExpr(
        "file_name",
        "first",
        "last",
        f"explode(sequence(first, last, {STRETCH_LINES})) AS start",
    )
    repartitioned = chunks.repartition(
        spans.sparkSession.sparkContext.defaultParallelism, "file_name", "start"
    )
    line_no_expr = (
        f"explode(sequence(start, least(start + {STRETCH_LINES - 1}, last))) AS line_no"
    )
    return repartitioned.selectExpr("file_name", "first", "last", line_no_expr)


def _filter_valid_spans(data_lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep spans that form a valid record. Validation is per line, so a stray quote never causes text to be buffered."""
    text = F.col("line_text")
    column_count = F.col("column_count")
    line_no = F.col("line_no")
    is_complete = (column_count > 1) & _field_count(text).eqNullSafe(column_count)
    # Every line break in a span is inside a quoted field, so add quotes around it to parse each line on its own.
    open_quote, close_quote = (
        F.when(line_no == F.col(bound), "").otherwise('"')
        for bound in ("first", "last")
    )
    delimiter_count = _field_count(F.concat(open_quote, text, close_quote)) - 1
    span_lines = data_lines.join(with_join_hint(_explode_spans(spans)), list(LINE_KEY))
    by_span = span_lines.withColumn(
        "commas", F.when(~is_complete, delimiter_count)
    ).groupBy(*spans.columns, "column_count")
    totals = by_span.agg(
        F.count("commas").alias("lines"), F.sum("commas").alias("commas")
    )
    return totals.filter("lines = last - first + 1 AND commas < column_count").select(
        *spans.columns
    )


def _drop_overlapping_records(records: DataFrame) -> DataFrame:
    """Keep every other record in a chain of overlaps, where a line like ``",1`` ends one record and starts the next."""
    end_lines = records.selectExpr("file_name", "last AS first")
    overlapping = records.select("file_name", "first", "last").join(
        end_lines, ["file_name", "first"], "semi"
    )
    file_window = Window.partitionBy("file_name").orderBy("first")
    starts_chain = ~F.lag("last").over(file_window).eqNullSafe(F.col("first"))
    numbered = overlapping.withColumns(
        {"number": F.row_number().over(file_window), "starts_chain": starts_chain}
    )
    chain_offset = F.col("number") - F.max(
        F.when(F.col("starts_chain"), F.col("number"))
    ).over(file_window)
    return records.join(
        numbered.withColumn("place", chain_offset).filter("place % 2 = 0"),
        ["file_name", "first"],
        "anti",
    )
