"""Ranked reporting tables: top-N lists and the sheets of the stakeholder report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.frames import existing_columns, select_existing
from fundmill.functions.text import short_name
from fundmill.operators.marts import (
    AMC_MEASURES,
    CATEGORY_MEASURES,
    FACT_COLUMNS,
    agg_risk_cluster,
)
from fundmill.operators.measures import aggregate_measures
from fundmill.operators.ranking import (
    add_top_n_flag,
    add_global_row_number,
    sequence_id,
    take_top_n,
)
from fundmill.schema import CLUSTER, FUND_KEY, RETURN_COLUMNS, SCORE, TIER, TOP_N

# Columns of the report's first sheet, which lists the top funds.
TOP_SHEET_COLUMNS = (
    "scheme_name",
    "amc_name",
    "category",
    "fund_type",
    TIER,
    *RETURN_COLUMNS,
    "expense_ratio",
    "sharpe",
    "alpha",
    "fund_size_cr",
    SCORE,
)


def get_ranking_order(keys: Sequence[str] = (FUND_KEY,)) -> list[Column | str]:
    """Return the sort order for all top-N lists: descending score, with ties broken by ascending ``keys``."""
    return [F.desc(SCORE), *keys]


def top_funds(
    scored: DataFrame, n: int = TOP_N, keys: Sequence[str] = (FUND_KEY,)
) -> DataFrame:
    """Return up to ``n`` top funds with unique ranks and their descriptive columns."""
    return take_top_n(
        select_existing(scored, [*keys, *FACT_COLUMNS]),
        get_ranking_order(keys),
        n,
        "rank",
    )


def leaderboard(
    scored: DataFrame, n: int = 20, keys: Sequence[str] = (FUND_KEY,)
) -> DataFrame:
    """Return the top ``n`` funds with shortened names for bar chart labels."""
    top_ranked = top_funds(scored, n, keys).withColumn(
        "short_name", short_name(F.col("scheme_name"))
    )
    return select_existing(
        top_ranked, ["rank", *keys, "scheme_name", "short_name", SCORE, CLUSTER]
    )


def screen_funds(
    scored: DataFrame, condition: Column, keys: Sequence[str] = (FUND_KEY,)
) -> DataFrame:
    """Filter funds by ``condition`` and add their ``position``. Scores are not recomputed for the subset."""
    return sequence_id(scored.filter(condition), get_ranking_order(keys))


def report_top_funds(
    scored: DataFrame, keys: Sequence[str] = (FUND_KEY,), n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` funds by score, including ties at the threshold."""
    top_ranked = select_existing(
        add_top_n_flag(scored, n).filter(F.col(f"is_top{n}")),
        [*keys, *TOP_SHEET_COLUMNS],
    )
    return select_existing(
        sequence_id(top_ranked, get_ranking_order(keys), "rank"),
        ["rank", *TOP_SHEET_COLUMNS],
    )


def report_category(scored: DataFrame) -> DataFrame:
    """Return category averages, ranked by descending three-year return."""
    summary = aggregate_measures(scored, ["category"], CATEGORY_MEASURES, 2)
    order = [*map(F.desc, existing_columns(summary, ["avg_3yr_return"])), "category"]
    return sequence_id(summary, order).select("position", *summary.columns)


def report_amc(scored: DataFrame, n: int = 20) -> DataFrame:
    """Return summary measures for the ``n`` largest AMCs, ranked by AUM."""
    summary = aggregate_measures(
        add_top_n_flag(scored),
        ["amc_name"],
        ["total_aum_cr", *AMC_MEASURES, "top50_count"],
        2,
    )
    return take_top_n(summary, [F.desc("total_aum_cr"), "amc_name"], n)


def report_risk_cluster(scored: DataFrame) -> DataFrame:
    """Return summary measures per risk tier (at most five rows), ranked by descending average score."""
    summary = agg_risk_cluster(scored)
    return add_global_row_number(summary, [F.desc("avg_score"), TIER]).select(
        "position", *summary.columns
    )
