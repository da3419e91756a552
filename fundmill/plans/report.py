"""Queries that build the stakeholder report."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.operators import report
from fundmill.plans.inputs import (
    fixed_size_result,
    many_scans,
    resolve_output_dir,
    scored,
    stored_result,
    load_tiered_funds,
)
from fundmill.plans.scoring import score_funds
from fundmill.schema import RETURN_COLUMNS
from fundmill.sources.tables import read_table
from fundmill.stages import publishing
from fundmill.stages.scoring import SCORED_TABLE


@many_scans
def export_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stages 1, 2 and 4 on the raw funds, write the sheets to ``report`` and return one row per sheet."""
    output_path = resolve_output_dir(spark, output_dir)
    score_funds(spark, data_dir, output_path)
    return publishing.export_report(
        read_table(spark, f"{output_path}/{SCORED_TABLE}"), f"{output_path}/report"
    )


@many_scans
@stored_result
def report_top_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build report sheet 1: the top 50 funds by score, including ties, with their key metrics."""
    return report.report_top_funds(
        load_tiered_funds(spark, data_dir, report.TOP_SHEET_COLUMNS)
    )


@stored_result
def report_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build report sheet 2: categories ranked by mean three-year return."""
    return report.report_category(
        scored(spark, data_dir, ["category", *RETURN_COLUMNS])
    )


@fixed_size_result
def report_amc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build report sheet 3: the 20 largest AMCs, ranked by AUM."""
    return report.report_amc(scored(spark, data_dir, ["amc_name", "fund_size_cr"]))


@many_scans
@fixed_size_result
def report_risk_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build report sheet 4: the learned risk tiers, ranked by mean score."""
    return report.report_risk_cluster(load_tiered_funds(spark, data_dir))
