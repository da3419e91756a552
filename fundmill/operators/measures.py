"""Shared measure definitions for marts and reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.numeric import round_half_even
from fundmill.operators.labelling import HIGH_RETURN
from fundmill.schema import SCORE, TOP_FLAG


@dataclass(frozen=True)
class Measure:
    """A single-column aggregate. ``{}`` in the SQL ``formula`` is a placeholder for the ``source`` column."""

    source: str
    formula: str = "avg({})"
    is_rounded: bool = True


# Measures keyed by the output column name that the dashboard expects.
MEASURES = {
    "avg_1yr_return": Measure("returns_1yr"),
    "avg_3yr_return": Measure("returns_3yr"),
    "avg_5yr_return": Measure("returns_5yr"),
    "avg_return": Measure("composite_return"),
    "avg_composite_ret": Measure("composite_return"),
    "avg_expense_ratio": Measure("expense_ratio"),
    "avg_sharpe": Measure("sharpe"),
    "avg_std_dev": Measure("std_dev"),
    "avg_score": Measure(SCORE),
    "avg_min_sip": Measure("min_sip"),
    "avg_min_lumpsum": Measure("min_lumpsum"),
    "total_aum_cr": Measure("fund_size_cr", "coalesce(sum({}), 0D)"),
    "top50_count": Measure(TOP_FLAG, "count_if({})", is_rounded=False),
    "high_return_count": Measure(
        "return_tier", f"count_if({{}} = '{HIGH_RETURN}')", is_rounded=False
    ),
}


def aggregate_measures(
    funds: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    decimals: int | None,
) -> DataFrame:
    """Compute ``fund_count`` and the named :data:`MEASURES` per group, rounded unless ``decimals`` is ``None``.

    Rows with a null grouping key are dropped. Measures whose source column is missing are skipped.
    """
    columns = set(funds.columns)
    available_measures = {
        name: MEASURES[name] for name in measures if MEASURES[name].source in columns
    }
    aggregates = [
        F.expr(f"{measure.formula.format(measure.source)} AS {name}")
        for name, measure in available_measures.items()
    ]
    summary = (
        funds.dropna(subset=list(group_cols))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("fund_count"), *aggregates)
    )
    if decimals is None:
        return summary
    columns_to_round = [
        name for name, measure in available_measures.items() if measure.is_rounded
    ]
    return summary.withColumns(
        {name: round_half_even(F.col(name), decimals) for name in columns_to_round}
    )
