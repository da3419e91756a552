"""Stages three and four: build the dashboard data marts and the stakeholder report from the scored table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.frames import union_all
from fundmill.functions.text import snake_case
from fundmill.operators import marts, report
from fundmill.operators.ranking import add_top_n_flag
from fundmill.operators.scoring import RISK_ADJUSTED_SCORECARD, score
from fundmill.schema import FUND_KEY, RETURN_COLUMNS, TIER, TOP_FLAG, key_columns
from fundmill.scratch import scratch_scope
from fundmill.sources.csv import describe_table, export_manifest
from fundmill.sources.tables import read_table
from fundmill.stages.outputs import OutputSpec, write_outputs
from fundmill.stages.scoring import SCORED_TABLE

SUMMARY_MARTS = {
    "dim_category": OutputSpec(marts.dim_category, ["category"], ["category_id"]),
    "dim_amc": OutputSpec(marts.dim_amc, ["amc_name"], ["amc_id"]),
    "agg_category_returns": OutputSpec(
        marts.agg_category_returns,
        ["category"],
        ["position"],
        RETURN_COLUMNS,
        at_least=1,
    ),
    "agg_risk_cluster": OutputSpec(marts.agg_risk_cluster, [TIER], [TIER]),
    "agg_amc_performance": OutputSpec(
        marts.agg_amc_performance,
        ["amc_name", "fund_size_cr"],
        ["-total_aum_cr", "amc_name"],
    ),
    "agg_sip_lumpsum": OutputSpec(
        marts.agg_sip_lumpsum, ["category", "min_sip", "min_lumpsum"], ["category"]
    ),
    "agg_fund_type_volume": OutputSpec(
        marts.agg_fund_type_volume, ["fund_type", "fund_size_cr"], ["position"]
    ),
}
MART_NAMES = ("fact_funds", "agg_top50", *SUMMARY_MARTS)


def _build_rescored_top_n(scored: DataFrame, n: int = 30) -> DataFrame:
    rescored = score(scored.drop("rank_by_score", TOP_FLAG), RISK_ADJUSTED_SCORECARD)
    return marts.agg_top_n(
        marts.fact_funds(add_top_n_flag(rescored, n), key_columns(scored.columns), n), n
    )


EXTRA_MARTS = {
    "agg_sebi_risk": OutputSpec(marts.agg_sebi_risk, ["risk_level"], ["risk_level"]),
    "agg_risk_return": OutputSpec(marts.agg_risk_return, ["risk_level"], ["position"]),
    "category_aum": OutputSpec(
        marts.category_aum, ["category", "fund_size_cr"], ["position"]
    ),
    "agg_top30": OutputSpec(_build_rescored_top_n, order=["top30_rank"]),
}


def export_marts(
    scored: DataFrame, folder: str, keys: Sequence[str] = (FUND_KEY,)
) -> DataFrame:
    """Write each mart whose required columns are in the scored table, and return the folder's manifest."""
    with scratch_scope(scored.sparkSession):
        flagged = add_top_n_flag(scored)
        fact_table = marts.fact_funds(flagged, keys)
        fund_marts = {
            "fact_funds": OutputSpec(lambda _: fact_table),
            "agg_top50": OutputSpec(
                lambda _: marts.agg_top_n(fact_table), order=["top50_rank"]
            ),
        }
        write_outputs(flagged, {**fund_marts, **SUMMARY_MARTS}, folder)
    return export_manifest(scored.sparkSession, folder)


def export_extra_marts(
    spark: SparkSession, run_dir: str, only: str | None = None
) -> dict[str, str]:
    """Write all :data:`EXTRA_MARTS`, or just the named one, from a run's saved scored table. Return their paths.

    Output goes to ``<run_dir>/extra_marts``, so the dashboard's nine tables and their manifest are unaffected.
    """
    if only is not None and only not in EXTRA_MARTS:
        raise ValueError(
            f"Unknown table {only!r}; the extra marts are {list(EXTRA_MARTS)}."
        )
    scored = read_table(spark, f"{run_dir}/{SCORED_TABLE}")
    folder = f"{run_dir}/extra_marts"
    with scratch_scope(spark):
        written_names = write_outputs(
            scored, {only: EXTRA_MARTS[only]} if only else EXTRA_MARTS, folder
        )
    return {name: f"{folder}/{name}" for name in written_names}


def export_report(
    scored: DataFrame, folder: str, keys: Sequence[str] = (FUND_KEY,)
) -> DataFrame:
    """Write the report sheets as sorted CSV tables, and return a summary of each written table.

    The first two columns of each sheet are the row number and the row label. The summary reports
    the first row's label as ``first_entry``.
    """
    sheets = {
        "Top 50 Funds": OutputSpec(
            partial(report.report_top_funds, keys=keys), order=["rank"]
        ),
        "Category Summary": OutputSpec(
            report.report_category, ["category"], ["position"]
        ),
        "AMC Performance": OutputSpec(
            report.report_amc, ["amc_name", "fund_size_cr"], ["position"]
        ),
        "Risk Cluster Report": OutputSpec(
            report.report_risk_cluster, [TIER], ["position"]
        ),
    }
    written_names = write_outputs(
        add_top_n_flag(scored),
        {snake_case(title): spec for title, spec in sheets.items()},
        folder,
    )

    def summarise_sheet(sheet_no: int, title: str) -> DataFrame:
        sheet = read_table(scored.sparkSession, f"{folder}/{snake_case(title)}")
        position_column, label_column = sheet.columns[:2]
        summary = describe_table(
            sheet,
            title,
            F.min_by(label_column, position_column).cast("string").alias("first_entry"),
        )
        return summary.select(F.lit(sheet_no).alias("sheet_no"), "*").withColumnRenamed(
            "table_name", "sheet_name"
        )

    return union_all(
        summarise_sheet(sheet_no, title)
        for sheet_no, title in enumerate(sheets, 1)
        if snake_case(title) in written_names
    )
