"""Star schema and aggregate tables for the dashboard, built from cleaned or scored funds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmill.frames import existing_columns, select_existing
from fundmill.functions.labels import sebi_risk_label
from fundmill.functions.numeric import round_half_even
from fundmill.functions.text import horizon_label, strip
from fundmill.operators.group_quantiles import group_quantiles
from fundmill.operators.imputation import UNKNOWN
from fundmill.operators.joins import join_lookup, join_one_to_one
from fundmill.operators.labelling import add_risk_return_labels
from fundmill.operators.measures import aggregate_measures
from fundmill.operators.ranking import (
    FUND_RANKS,
    add_competition_ranks,
    add_top_n_flag,
    get_missing_ranks,
    add_global_row_number,
    sequence_id,
)
from fundmill.schema import (
    CLUSTER,
    FUND_KEY,
    RETURN_COLUMNS,
    SCORE,
    TIER,
    TOP_FLAG,
    TOP_N,
)
from fundmill.scratch import materialise

DECIMALS = 3

# Fact table columns, in the order the dashboard expects. The top-N flag is appended after these.
FACT_COLUMNS = (
    "fund_id",
    "scheme_name",
    "amc_name",
    "category",
    "sub_category",
    "fund_type",
    "risk_level",
    TIER,
    CLUSTER,
    "rating",
    "fund_manager",
    *RETURN_COLUMNS,
    "composite_return",
    "net_return",
    "expense_ratio",
    "sharpe",
    "alpha",
    "beta",
    "std_dev",
    "rari",
    "fund_size_cr",
    "fund_size_category",
    "min_sip",
    "min_lumpsum",
    SCORE,
    "return_consistency",
    *FUND_RANKS,
)

# Measures shared by the category, AMC and risk tables, in column order.
RETURN_MEASURES = ("avg_1yr_return", "avg_3yr_return", "avg_5yr_return")
CATEGORY_MEASURES = (*RETURN_MEASURES, "avg_expense_ratio", "avg_sharpe", "avg_score")
AMC_MEASURES = ("avg_composite_ret", "avg_expense_ratio", "avg_score")
RISK_MEASURES = (
    "avg_return",
    "avg_std_dev",
    "avg_sharpe",
    "avg_expense_ratio",
    "avg_score",
)

CUBE_DIMENSIONS = ("category", "fund_type", "sebi_risk_label", "fund_size_category")


def add_fund_id(funds: DataFrame, keys: Sequence[str] = (FUND_KEY,)) -> DataFrame:
    """Add a 1-based ``fund_id`` in key order. Sorts only the key columns, not the wide rows."""
    return join_one_to_one(
        funds, sequence_id(funds.select(*keys), keys, "fund_id"), keys
    )


def fact_funds(
    scored: DataFrame, keys: Sequence[str] = (FUND_KEY,), n: int = TOP_N
) -> DataFrame:
    """Build the fact table: one row per fund with a consecutive ID, adding ranks and the top-N flag if missing.

    IDs and ranks are computed on a narrow projection, then joined back to the wide rows in a single join.
    """
    missing_ranks = get_missing_ranks(scored)
    ids_and_ranks = sequence_id(
        scored.select(*keys, *missing_ranks.values()), keys, "fund_id"
    )
    if missing_ranks:
        ids_and_ranks = materialise(
            add_competition_ranks(ids_and_ranks, missing_ranks).select(
                *keys, "fund_id", *missing_ranks
            )
        )
    return select_existing(
        add_top_n_flag(join_one_to_one(scored, ids_and_ranks, keys), n),
        [*FACT_COLUMNS, f"is_top{n}"],
    )


def agg_top_n(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the fact rows flagged as top N, numbered by descending score. Ties can yield far more than ``n`` rows."""
    rank_col = f"top{n}_rank"
    ranked = sequence_id(
        fact.filter(F.col(f"is_top{n}")), [F.desc(SCORE), "fund_id"], rank_col
    )
    return ranked.select(rank_col, *fact.columns)


def dim_category(scored: DataFrame) -> DataFrame:
    """Build the category dimension, with IDs assigned in name order."""
    summary = aggregate_measures(
        add_top_n_flag(scored),
        ["category"],
        [*CATEGORY_MEASURES, "avg_std_dev", "top50_count"],
        DECIMALS,
    )
    return sequence_id(summary, ["category"], "category_id")


def dim_amc(scored: DataFrame) -> DataFrame:
    """Build the asset management company (AMC) dimension, with IDs assigned in name order."""
    summary = aggregate_measures(
        add_top_n_flag(scored),
        ["amc_name"],
        [*AMC_MEASURES, "total_aum_cr", "top50_count"],
        DECIMALS,
    )
    return sequence_id(summary, ["amc_name"], "amc_id")


def star_join(
    fact: DataFrame, amc_dim: DataFrame, category_dim: DataFrame
) -> DataFrame:
    """Enrich each fact row with the IDs and measures of the AMC and category dimensions."""

    def join_dimension(
        df: DataFrame, dimension: DataFrame, join_key: str, prefix: str
    ) -> DataFrame:
        id_column = f"{prefix}_id"
        measures = [
            f"{name} AS {prefix}_{name}"
            for name in dimension.columns
            if name not in (join_key, id_column)
        ]
        lookup = dimension.selectExpr(join_key, id_column, *measures)
        return join_lookup(df, lookup, [join_key]).select(
            *df.columns, *lookup.columns[1:]
        )

    return join_dimension(
        join_dimension(fact, amc_dim, "amc_name", "amc"),
        category_dim,
        "category",
        "category",
    )


def agg_category_returns(funds: DataFrame) -> DataFrame:
    """Compute the mean return per category and horizon, in long format."""
    horizons = existing_columns(funds, RETURN_COLUMNS)
    means = (
        funds.dropna(subset="category")
        .groupBy("category")
        .agg(*(F.avg(name).alias(name) for name in horizons))
    )
    unpivoted = means.unpivot(
        "category", horizons, "horizon", "avg_return"
    ).withColumns(
        {
            "horizon": horizon_label(F.col("horizon")),
            "avg_return": round_half_even(F.col("avg_return"), DECIMALS),
        }
    )
    return sequence_id(unpivoted, ["horizon", "category"])


def agg_risk_cluster(scored: DataFrame) -> DataFrame:
    """Aggregate return, risk, expense ratio and score by cluster-derived risk tier."""
    return aggregate_measures(scored, [TIER], RISK_MEASURES, DECIMALS)


def agg_amc_performance(scored: DataFrame, n: int = 20) -> DataFrame:
    """Aggregate return and score for the ``n`` largest AMCs by assets under management (AUM)."""
    summary = aggregate_measures(
        scored, ["amc_name"], ["avg_return", "avg_score", "total_aum_cr"], DECIMALS
    )
    return summary.orderBy(F.desc("total_aum_cr"), "amc_name").limit(n)


def agg_sip_lumpsum(funds: DataFrame) -> DataFrame:
    """Compute the mean and median minimum SIP and the mean minimum lump sum per category."""
    means = aggregate_measures(
        funds, ["category"], ["avg_min_sip", "avg_min_lumpsum"], 2
    )
    medians = group_quantiles(funds, "category", {"median": ("min_sip", 0.5)})
    return means.join(medians, "category", "left").select(
        "category",
        "avg_min_sip",
        "avg_min_lumpsum",
        round_half_even(F.col("median"), 2).alias("median_min_sip"),
        "fund_count",
    )


def agg_fund_type_volume(funds: DataFrame) -> DataFrame:
    """Aggregate AUM, return and expense ratio by fund type, numbered by descending AUM."""
    summary = aggregate_measures(
        funds,
        ["fund_type"],
        ["total_aum_cr", "avg_return", "avg_expense_ratio"],
        DECIMALS,
    )
    return sequence_id(summary, [F.desc("total_aum_cr"), "fund_type"])


def category_aum(funds: DataFrame) -> DataFrame:
    """Sum AUM by category. Names are trimmed after grouping, so whitespace variants remain separate rows."""
    totals = sequence_id(
        aggregate_measures(funds, ["category"], ["total_aum_cr"], None), ["category"]
    )
    return totals.select(
        "position", strip(F.col("category")).alias("category"), "total_aum_cr"
    )


def agg_sebi_risk(scored: DataFrame) -> DataFrame:
    """Aggregate return, risk, expense ratio and score by declared SEBI risk level (1 to 6)."""
    labelled = add_risk_return_labels(add_top_n_flag(scored))
    measures = [*RISK_MEASURES, "top50_count", "high_return_count"]
    summary = aggregate_measures(
        labelled, ["sebi_risk_label", "risk_level"], measures, DECIMALS
    )
    return summary.withColumn("risk_level", F.col("risk_level").try_cast("int"))


def agg_risk_return(scored: DataFrame) -> DataFrame:
    """Aggregate risk measures by return tier and declared risk (at most 18 rows), highest return first."""
    labelled = add_risk_return_labels(add_top_n_flag(scored)).withColumn(
        TIER, F.col("risk_label_clean")
    )
    summary = aggregate_measures(
        labelled, [TIER], [*RISK_MEASURES, "avg_3yr_return", "top50_count"], DECIMALS
    )
    return add_global_row_number(summary, [F.desc("avg_return"), TIER])


def tier_by_declared_risk(tiered: DataFrame) -> DataFrame:
    """Compute the distribution of declared risk levels within each cluster-derived risk tier."""
    declared_risk = F.coalesce(sebi_risk_label(F.col("risk_level")), F.lit(UNKNOWN))
    counts = aggregate_measures(
        tiered.withColumn("sebi_risk_label", declared_risk),
        [TIER, "sebi_risk_label"],
        [],
        None,
    )
    return counts.withColumn(
        "share_of_tier",
        F.col("fund_count") / F.sum("fund_count").over(Window.partitionBy(TIER)),
    )


def dashboard_cube(
    scored: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute the dashboard measures for every grouping set of the dimensions.

    Funds are pre-aggregated at the finest grain, so the cube expands only the partial aggregates.
    Null dimension values are labelled ``(none)`` and rolled-up dimensions ``(all)``.
    """
    funds = add_top_n_flag(scored).withColumn(
        "sebi_risk_label", sebi_risk_label(F.col("risk_level"))
    )
    pre_aggregated = (
        funds.fillna("(none)", subset=list(dimensions))
        .groupBy(*dimensions)
        .agg(
            F.expr("count(*) AS funds"),
            F.expr("sum(fund_size_cr) AS assets"),
            F.expr("sum(composite_return) AS return_sum"),
            F.expr("count(composite_return) AS return_count"),
            F.expr(f"sum({SCORE}) AS score_sum"),
            F.expr(f"count({SCORE}) AS score_count"),
            F.expr(f"count_if({TOP_FLAG}) AS leaders"),
        )
    )
    measures = {
        "fund_count": "sum(funds)",
        "total_aum_cr": "coalesce(sum(assets), 0D)",
        "avg_return": "try_divide(sum(return_sum), sum(return_count))",
        "avg_score": "try_divide(sum(score_sum), sum(score_count))",
        "top50_count": "sum(leaders)",
    }
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rollup_id"),
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items()),
    )
    return cube.fillna("(all)", subset=list(dimensions)).select(
        "rollup_id", *dimensions, *measures
    )
