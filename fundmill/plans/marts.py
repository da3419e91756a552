"""Queries that build the dashboard data marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.clustering.tiers import learn_tiers
from fundmill.clustering.vectors import fit_standardiser
from fundmill.files import exists
from fundmill.frames import (
    run_concurrently,
    create_local_df,
    select_existing,
    union_all,
)
from fundmill.operators import marts
from fundmill.operators.cleaning import clean
from fundmill.operators.labelling import LABEL_COLUMNS, add_risk_return_labels
from fundmill.operators.profiling import describe_numeric
from fundmill.operators.ranking import add_top_n_flag
from fundmill.operators.scoring import (
    RISK_ADJUSTED_SCORECARD,
    STANDARD_SCORECARD,
    Scorecard,
    score,
)
from fundmill.plans.inputs import (
    load_clean_funds,
    fixed_size_result,
    read_legacy_funds,
    many_scans,
    resolve_output_dir,
    scored,
    materialise_clean_funds,
    stored_result,
    load_tiered_funds,
)
from fundmill.plans.scoring import score_funds
from fundmill.schema import FUND_KEY, RETURN_COLUMNS, SCORE, TIER, TOP_N
from fundmill.sources.csv import scan_csv
from fundmill.sources.tables import read_table, write_and_read_back
from fundmill.stages import publishing
from fundmill.stages.runner import run_stages
from fundmill.stages.scoring import SCORED_TABLE

# Maps each extra mart to its (position, label, main measure) columns.
_EXTRA_MART_SUMMARY_COLUMNS = {
    "agg_sebi_risk": ("risk_level", "sebi_risk_label", "avg_score"),
    "agg_risk_return": ("position", TIER, "avg_return"),
    "category_aum": ("position", "category", "total_aum_cr"),
    "agg_top30": ("top30_rank", "scheme_name", SCORE),
}


@many_scans
def export_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stages 1-3 on the raw funds, write the nine dashboard tables to ``marts`` and return their sizes."""
    output_path = resolve_output_dir(spark, output_dir)
    score_funds(spark, data_dir, output_path)
    return publishing.export_marts(
        read_table(spark, f"{output_path}/{SCORED_TABLE}"), f"{output_path}/marts"
    )


def export_extra_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export four extra marts from a run's scored table, then read them back and summarise each row.

    The delivered files are cleaned and scored only if ``output_dir`` has no completed run for them.
    Once it does, the input files are no longer required.
    """
    output_path = resolve_output_dir(spark, output_dir)
    delivery_path = f"{data_dir}/fund_csv_lines.parquet"
    if exists(spark, delivery_path):
        run_stages(spark, delivery_path, output_path, through="score")

    def summarise_mart(name: str, path: str) -> DataFrame:
        mart_df, (position_col, label_col, measure_col) = (
            scan_csv(spark, path),
            _EXTRA_MART_SUMMARY_COLUMNS[name],
        )
        return mart_df.selectExpr(
            f"'{name}' AS table_name",
            f"bigint({position_col}) AS position",
            f"{label_col} AS entry",
            (
                "fund_count"
                if "fund_count" in mart_df.columns
                else "bigint(NULL) AS fund_count"
            ),
            f"{measure_col} AS measure",
        )

    return union_all(
        summarise_mart(name, path)
        for name, path in publishing.export_extra_marts(spark, output_path).items()
    )


def export_legacy_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export marts for the legacy funds, scored without clustering. Return one row per table, written or skipped."""
    output_path = resolve_output_dir(spark, output_dir)
    funds = clean(read_legacy_funds(spark, data_dir))
    scored_df = write_and_read_back(
        score(funds).select(*funds.columns, SCORE), f"{output_path}/{SCORED_TABLE}"
    )
    manifest = publishing.export_marts(scored_df, f"{output_path}/marts")
    expected_tables = create_local_df(
        spark, [(name,) for name in publishing.MART_NAMES], "table_name string"
    )
    return expected_tables.join(manifest, "table_name", "left").select(
        "table_name",
        F.col("row_count").isNotNull().alias("is_written"),
        "row_count",
        "column_count",
        "fund_total",
    )


def _build_fact_table(
    funds: DataFrame, scorecard: Scorecard = STANDARD_SCORECARD, n: int = TOP_N
) -> DataFrame:
    """Build the fund fact table. Ranking and tier clustering are independent, so they run concurrently."""
    standardiser = fit_standardiser(funds)
    bounds = standardiser.bounds if scorecard is STANDARD_SCORECARD else None
    tier_model, fact_df = run_concurrently(
        funds.sparkSession,
        lambda: learn_tiers(funds, standardiser),
        lambda: marts.fact_funds(
            add_top_n_flag(score(funds, scorecard, bounds), n), n=n
        ),
    )
    return select_existing(
        tier_model.label(fact_df), [*marts.FACT_COLUMNS, f"is_top{n}"]
    )


@many_scans
def fact_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema's fact table: one wide row per fund, with ``fund_id`` assigned in input order."""
    return _build_fact_table(
        materialise_clean_funds(spark, data_dir, marts.FACT_COLUMNS)
    )


@many_scans
@stored_result
def agg_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows flagged as top 50, with a position that breaks ties by id."""
    return marts.agg_top_n(fact_funds(spark, data_dir))


@many_scans
@stored_result
def labelled_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``agg_top50`` with declared risk and return tier labels computed over all funds."""
    funds = materialise_clean_funds(spark, data_dir, marts.FACT_COLUMNS)
    return add_risk_return_labels(
        marts.agg_top_n(_build_fact_table(funds)), among=funds
    )


@many_scans
@stored_result
def agg_top30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equivalent of ``agg_top50`` for the top 30 funds under the risk-adjusted scorecard.

    ``investment_score``, ``rank_by_score`` and ``is_top30`` all come from that scorecard.
    """
    return marts.agg_top_n(
        _build_fact_table(
            materialise_clean_funds(spark, data_dir, marts.FACT_COLUMNS),
            RISK_ADJUSTED_SCORECARD,
            30,
        ),
        30,
    )


@stored_result
def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category dimension: one row per distinct spelling, with an id, averages and top-50 count."""
    return marts.dim_category(
        scored(spark, data_dir, ["category", *RETURN_COLUMNS, "std_dev"])
    )


@stored_result
def dim_amc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AMC dimension: one row per distinct spelling, with an id, averages, AUM and top-50 count."""
    return marts.dim_amc(scored(spark, data_dir, ["amc_name", "fund_size_cr"]))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's score denormalised with its AMC and category measures, for tools that cannot join."""
    name_columns = ["scheme_name", "amc_name", "category"]
    funds = add_top_n_flag(
        scored(
            spark, data_dir, [*name_columns, *RETURN_COLUMNS, "std_dev", "fund_size_cr"]
        )
    )
    fact_df, amc_dim, category_dim = run_concurrently(
        spark,
        lambda: marts.add_fund_id(funds),
        lambda: marts.dim_amc(funds),
        lambda: marts.dim_category(funds),
    )
    return marts.star_join(
        fact_df.select("fund_id", *name_columns, SCORE), amc_dim, category_dim
    )


def agg_category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return per category and horizon, giving three rows per category."""
    return marts.agg_category_returns(
        load_clean_funds(spark, data_dir, ["category", *RETURN_COLUMNS])
    )


@many_scans
@fixed_size_result
def agg_risk_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages per learned risk tier. Clusters with the same label are aggregated into one row."""
    return marts.agg_risk_cluster(load_tiered_funds(spark, data_dir))


@fixed_size_result
def agg_amc_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return and score of the 20 largest AMCs by AUM, to compare size with performance."""
    return marts.agg_amc_performance(
        scored(spark, data_dir, ["amc_name", "fund_size_cr"])
    )


def agg_sip_lumpsum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the minimum SIP and lump-sum investment amounts by category."""
    return marts.agg_sip_lumpsum(
        load_clean_funds(spark, data_dir, ["category", "min_sip", "min_lumpsum"])
    )


def agg_fund_type_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funds by type (open-ended, close-ended, interval), ranked by AUM."""
    columns = ["fund_type", "fund_size_cr", "composite_return", "expense_ratio"]
    return marts.agg_fund_type_volume(load_clean_funds(spark, data_dir, columns))


def category_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total AUM per category. Names that differ only in surrounding whitespace stay separate rows."""
    return marts.category_aum(
        load_clean_funds(spark, data_dir, ["category", "fund_size_cr"])
    )


def category_aum_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``category_aum`` as CSV and return one row of summary statistics for validating the file."""
    path = f"{resolve_output_dir(spark, output_dir)}/category_aum"
    totals = write_and_read_back(
        category_aum(spark, data_dir).orderBy("position").drop("position"), path, "csv"
    )
    category_count = totals.select("category").distinct().count()
    return describe_numeric(totals, ["total_aum_cr"]).selectExpr(
        "value_count AS row_count",
        f"{category_count}L AS category_count",
        "mean_value AS mean_aum",
        "std_value AS std_aum",
        "min_value AS min_aum",
        "q1 AS q1_aum",
        "median_value AS median_aum",
        "q3 AS q3_aum",
        "max_value AS max_aum",
    )


def risk_return_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human-readable labels for each fund, based on its declared risk and return tercile."""
    labelled_df = add_risk_return_labels(
        load_clean_funds(spark, data_dir, ["risk_level", "composite_return"])
    )
    return labelled_df.select(FUND_KEY, *LABEL_COLUMNS)


@fixed_size_result
def agg_sebi_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages and top-50 and high-return fund counts for each of the six SEBI risk levels."""
    return marts.agg_sebi_risk(scored(spark, data_dir, ["risk_level", "std_dev"]))


@fixed_size_result
def agg_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages per combination of return tier and declared risk, ranked by mean return."""
    return marts.agg_risk_return(scored(spark, data_dir, ["risk_level", "std_dev"]))


@many_scans
@fixed_size_result
def tier_by_declared_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate learned risk tiers against declared risk levels, to detect understated risk."""
    return marts.tier_by_declared_risk(
        load_tiered_funds(spark, data_dir, ["risk_level"])
    )


@stored_result
def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of counts, AUM and means over category, fund type, declared risk and size.

    ``rollup_id`` is a bitmask: those dimensions add 8, 4, 2 and 1 respectively when rolled up to ``(all)``.
    """
    columns = [
        "category",
        "fund_type",
        "risk_level",
        "fund_size_category",
        "fund_size_cr",
    ]
    return marts.dashboard_cube(scored(spark, data_dir, columns))
