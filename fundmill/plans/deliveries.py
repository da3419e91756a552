"""Queries that ingest and inspect vendor CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.frames import run_concurrently
from fundmill.operators import per_file
from fundmill.plans.inputs import read_csv_lines, resolve_output_dir, read_raw_funds
from fundmill.schema import SCORE, TIER
from fundmill.sources import deliveries
from fundmill.sources.csv import scan_csv, write_csv
from fundmill.sources.tables import input_path, read_table, write_table
from fundmill.stages.cleaning import (
    clean_delivery,
    ingest_delivery,
    parse_and_quarantine,
)
from fundmill.stages.runner import run_stages


def ingest_fund_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a delivery into one table of typed fund records, keyed by file and line.

    Header spelling and order vary by vendor, so columns are matched by standardised name. Unparseable
    numeric values become null and are counted in ``unparsed_count``. Writes the ``funds`` and
    ``quarantine`` tables under ``records``.
    """
    return ingest_delivery(
        read_csv_lines(spark, data_dir),
        f"{resolve_output_dir(spark, output_dir)}/records",
    )


def clean_csv_funds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all delivered files as a single dataset and write it as CSV to ``clean``.

    A metric column is imputed as numeric or as text depending on whether any file has unparseable values in it.
    """
    return clean_delivery(
        read_csv_lines(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def score_each_csv_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and rank each delivered file's funds independently, using only that file's statistics.

    ``feature_count`` is the number of score features present in the file. Files that produce no rows are
    written to ``unscorable_files`` with the reason.
    """
    output_root = resolve_output_dir(spark, output_dir)
    lines = read_csv_lines(spark, data_dir)
    records = parse_and_quarantine(lines, output_root, per_file.SCORE_INPUT_COLUMNS)
    unscorable_files = per_file.unscorable_files(
        deliveries.parse_file_headers(lines), records
    )
    scores, _ = run_concurrently(
        spark,
        lambda: per_file.score_each_file(records),
        lambda: write_table(unscorable_files, f"{output_root}/unscorable_files"),
    )
    return scores


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all four pipeline stages on a delivery and return the top 50 funds from the exported marts.

    Pass the ``output_dir`` of an interrupted run to resume it and skip the completed stages.
    """
    output_root = resolve_output_dir(spark, output_dir)
    run_stages(spark, input_path(spark, data_dir, "fund_csv_lines"), output_root)
    return read_table(spark, f"{output_root}/marts/agg_top50").select(
        "top50_rank",
        "fund_id",
        "scheme_name",
        "amc_name",
        "category",
        TIER,
        "composite_return",
        SCORE,
        "rank_by_score",
    )


def csv_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vendor header field, showing the column it maps to or why it is ignored."""
    return deliveries.header_names(read_csv_lines(spark, data_dir))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and the counts of missing, numeric and other values per file and column."""
    return deliveries.infer_column_types(read_csv_lines(spark, data_dir))


def csv_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery manifest: each CSV file's column count and its valid, malformed and empty line counts."""
    return deliveries.file_manifest(read_csv_lines(spark, data_dir))


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines and the reason each failed to parse, for reporting to the vendor."""
    return deliveries.select_malformed_lines(
        deliveries.parse_records(read_csv_lines(spark, data_dir))
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw funds to CSV and read them back, to verify CSV as an interchange format.

    All values are preserved, except that non-finite doubles and strings matching a missing-value marker become null.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/funds"
    write_csv(read_raw_funds(spark, data_dir), path)
    return scan_csv(spark, path)
