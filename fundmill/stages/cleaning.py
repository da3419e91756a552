"""Stage one: ingest fund lists, quarantine invalid records, and write the clean table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundmill.frames import run_concurrently, create_local_df
from fundmill.functions.numeric import is_non_numeric
from fundmill.operators.cleaning import clean, has_return, standardise_schema
from fundmill.operators.profiling import missing_profile, count_row_nulls
from fundmill.operators.validation import find_violations
from fundmill.schema import (
    NUMERIC_COLUMNS,
    FINANCIAL_COLUMNS,
    FUND_COLUMNS,
    FUND_KEY,
    LINE_KEY,
    TEXT_COLUMNS,
)
from fundmill.scratch import TEXT_COMPRESSION, materialise
from fundmill.sources.csv import first_header, infer_types
from fundmill.sources.deliveries import (
    select_malformed_lines,
    select_valid_records,
    parse_records,
    read_delivery,
    cast_numeric_columns,
)
from fundmill.sources.tables import (
    split_table_path,
    read_table,
    write_and_read_back,
    write_divided,
    write_table,
)
from fundmill.stages.outputs import report

CLEAN_TABLE = "clean"
FUNDS_TABLE = "funds"
QUARANTINE_TABLE = "quarantine"

# Source columns whose standardised name is reserved are renamed with a "_field" suffix.
_RESERVED_NAMES = ("", *LINE_KEY, "problem", "bad_line")


def clean_fund_list(
    raw: DataFrame,
    output_dir: str,
    keys: Sequence[str] = (FUND_KEY,),
    figures: Sequence[str] = FINANCIAL_COLUMNS,
    file_format: str = "parquet",
) -> DataFrame:
    """Clean a fund list, write it to ``<output_dir>/clean``, and return the written table.

    Reports missing values before any rows are dropped, then the output row count and remaining nulls.
    """
    spark = raw.sparkSession
    funds, _ = run_concurrently(
        spark,
        lambda: clean(raw, keys=keys, figures=figures),
        lambda: report(
            missing_profile(standardise_schema(raw, keys).drop(*keys)),
            output_dir,
            "missing_values",
        ),
    )
    observation = Observation()
    observed = funds.withColumn("_nulls", count_row_nulls(funds)).observe(
        observation,
        F.expr("count(*) AS rows"),
        F.expr("coalesce(sum(_nulls), 0) AS nulls"),
    )
    clean_table = write_and_read_back(
        observed.drop("_nulls"), f"{output_dir}/{CLEAN_TABLE}", file_format
    )
    metrics = [(observation.get["rows"], observation.get["nulls"])]
    report(
        create_local_df(spark, metrics, "rows_kept bigint, nulls_remaining bigint"),
        output_dir,
        "cleaning",
    )
    return clean_table


def parse_and_quarantine(
    lines: DataFrame,
    output_dir: str,
    columns: Sequence[str] | Mapping[str, str] = FUND_COLUMNS,
) -> DataFrame:
    """Parse a delivery once, quarantine malformed lines, and return valid records with numeric fields as strings."""
    records = materialise(parse_records(lines, columns), TEXT_COMPRESSION)
    write_table(select_malformed_lines(records), f"{output_dir}/{QUARANTINE_TABLE}")
    return select_valid_records(records)


def clean_delivery(lines: DataFrame, output_dir: str) -> DataFrame:
    """Combine all files in a delivery, infer column types across them, and write the clean table as CSV."""
    typed_records = infer_types(
        parse_and_quarantine(lines, output_dir), list(NUMERIC_COLUMNS)
    )
    return clean_fund_list(typed_records, output_dir, LINE_KEY, NUMERIC_COLUMNS, "csv")


def clean_csv_file(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Clean a single CSV fund list with arbitrary columns, and write the clean table as CSV.

    The file is read like any delivery, so malformed lines are quarantined, and the ``lines`` report
    accounts for every line. ``risk_level`` stays a string only if all its non-null values are non-numeric.
    """
    lines = read_delivery(spark, path)
    columns = {
        name: f"{name}_field" if name in _RESERVED_NAMES else name
        for name in first_header(lines, path)
    }
    records = parse_and_quarantine(lines, output_dir, columns)
    typed_records = infer_types(
        records, [name for name in columns.values() if name not in TEXT_COLUMNS]
    )
    is_risk_text = "risk_level" in columns and _is_non_numeric_column(
        records, "risk_level"
    )
    report(_reconcile_line_counts(lines, records), output_dir, "lines")
    return clean_fund_list(
        typed_records,
        output_dir,
        LINE_KEY,
        FINANCIAL_COLUMNS if is_risk_text else NUMERIC_COLUMNS,
        "csv",
    )


def _is_non_numeric_column(records: DataFrame, name: str) -> bool:
    ((all_non_numeric,),) = (
        records.dropna(subset=name).agg(F.every(is_non_numeric(F.col(name)))).collect()
    )
    return bool(all_non_numeric)


def _reconcile_line_counts(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row of line counts by outcome. Together with the header line, they sum to ``line_count``."""
    newline_count_expr = "coalesce(sum(regexp_count(line_text, '\\n')), 0)"
    ((row_count, empty_count, continued_count),) = lines.selectExpr(
        "count(*)", "count_if(line_text = '')", newline_count_expr
    ).collect()
    ((valid_count, kept_count),) = records.agg(
        F.count("*"), F.count_if(has_return(records))
    ).collect()
    counts = (
        row_count + continued_count,
        kept_count,
        valid_count - kept_count,
        row_count - 1 - empty_count - valid_count,
        empty_count,
        continued_count,
    )
    names = (
        "line_count",
        "kept",
        "dropped",
        "quarantined",
        "empty_lines",
        "continued_lines",
    )
    return create_local_df(
        lines.sparkSession, [counts], ", ".join(f"{name} bigint" for name in names)
    )


def ingest_delivery(lines: DataFrame, folder: str) -> DataFrame:
    """Split a delivery into a typed table of valid records and a quarantine table, parsing each line once."""
    records = cast_numeric_columns(parse_records(lines)).withColumnsRenamed(
        {"problem": "reason", "bad_line": "line_text"}
    )
    columns_by_table = {
        QUARANTINE_TABLE: [*LINE_KEY, "reason", "line_text"],
        FUNDS_TABLE: [*LINE_KEY, *FUND_COLUMNS, "unparsed_count"],
    }
    write_divided(
        records,
        folder,
        F.when(F.col("reason").isNull(), FUNDS_TABLE).otherwise(QUARANTINE_TABLE),
        columns_by_table,
    )
    return read_table(lines.sparkSession, split_table_path(folder, FUNDS_TABLE))


def validate_fund_list(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write raw funds unmodified to ``accepted``, or to quarantine if they lack return data. Return all violations."""
    is_usable = has_return(raw)
    run_concurrently(
        raw.sparkSession,
        lambda: write_table(raw.filter(is_usable), f"{output_dir}/accepted"),
        lambda: write_table(raw.filter(~is_usable), f"{output_dir}/{QUARANTINE_TABLE}"),
    )
    return find_violations(raw)
