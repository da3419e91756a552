"""Merge a fund update feed that may contain late, corrected or duplicate records.

Each update holds a full fund record. Updates are deduplicated per fund by latest ``as_of``, with ties
broken by highest ``update_id``. This is a max aggregation, so arrival order and duplicates do not affect
the result, and map-side aggregation reduces a hot key to one row before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.dates import utc_month
from fundmill.operators.cleaning import has_return, nullify_non_finite
from fundmill.schema import FUND_KEY, SCORE, TOP_N


def is_valid() -> Column:
    """Return whether an update has a non-null fund key and ``as_of`` timestamp."""
    return F.expr(f"{FUND_KEY} IS NOT NULL AND as_of IS NOT NULL")


def is_open() -> Column:
    """Return whether a fund is open, treating a null ``is_closed`` as open."""
    return F.expr("is_closed IS NOT TRUE")


def is_scorable(updates: DataFrame) -> Column:
    """Return whether an update is valid, open and has at least one return value."""
    return is_valid() & is_open() & has_return(updates)


def recency_key() -> Column:
    """Return the ordering key for a fund's updates, where the greatest value is the latest."""
    return F.struct("as_of", "update_id")


def get_latest_updates(
    updates: DataFrame, by: Sequence[str] = (FUND_KEY,), **extra_aggs: Column
) -> DataFrame:
    """Return the latest valid update per group, plus any ``extra_aggs``. Supports streaming DataFrames."""
    record = F.struct(*(name for name in updates.columns if name not in by))
    latest_updates = (
        updates.filter(is_valid())
        .groupBy(*by)
        .agg(
            F.max_by(record, recency_key()).alias("winner"),
            *(column.alias(name) for name, column in extra_aggs.items()),
        )
    )
    return latest_updates.select(*by, "winner.*", *extra_aggs)


def to_update_schema(funds: DataFrame) -> DataFrame:
    """Convert funds to the update schema, as open records with null ``update_id`` and ``as_of``."""
    value_columns = [f"`{name}`" for name in funds.columns if name != FUND_KEY]
    metadata_defaults = [
        "bigint(NULL) AS update_id",
        "timestamp(NULL) AS as_of",
        "false AS is_closed",
    ]
    return funds.selectExpr(FUND_KEY, *metadata_defaults, *value_columns)


def apply_updates(funds: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into the fund list and remove closed funds."""
    base_records = to_update_schema(funds)
    latest_updates = get_latest_updates(updates.select(base_records.columns))
    merged = base_records.join(latest_updates, FUND_KEY, "left_anti").unionByName(
        latest_updates.filter(is_open())
    )
    return nullify_non_finite(merged.drop("is_closed"))


def build_monthly_history(funds: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the fund records that were current at a month end.

    A version is valid from ``first_month`` (inclusive, null if valid from the start) to ``next_month``
    (exclusive, null if still current). Updates are deduplicated first, so the window function sees
    at most one row per fund and month.
    """
    base_records = to_update_schema(funds)
    updates_with_month = updates.select(
        *base_records.columns, utc_month(F.col("as_of")).alias("first_month")
    )
    versions = base_records.unionByName(
        get_latest_updates(updates_with_month, [FUND_KEY, "first_month"]),
        allowMissingColumns=True,
    )
    next_month = F.lead("first_month").over(
        Window.partitionBy(FUND_KEY).orderBy("first_month")
    )
    history = versions.withColumn("next_month", next_month)
    return history.filter(is_open()).select(*funds.columns, "first_month", "next_month")


def get_month_end_snapshot(history: DataFrame, month: Column) -> DataFrame:
    """Return the funds as of the end of the month starting on ``month``, from :func:`build_monthly_history` output."""
    valid_from = F.col("first_month")
    valid_to = F.col("next_month")
    is_current = (valid_from.isNull() | (valid_from <= month)) & (
        valid_to.isNull() | (valid_to > month)
    )
    return history.filter(is_current).drop("first_month", "next_month")


def compare_rankings(
    old_ranking: DataFrame, new_ranking: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Compare each fund's score and ``rank_by_score`` across two rankings, flagging top ``n`` entries and exits."""
    before = old_ranking.selectExpr(
        FUND_KEY, f"{SCORE} AS old_score", "rank_by_score AS old_rank"
    )
    after = new_ranking.selectExpr(
        FUND_KEY, f"{SCORE} AS new_score", "rank_by_score AS new_rank"
    )
    was_top = F.col("old_rank") <= n
    is_top = F.col("new_rank") <= n
    change_type = (
        F.when(was_top & is_top, "stayed")
        .when(is_top, "entered")
        .when(was_top, "left")
        .otherwise("outside")
    )
    return before.join(after, FUND_KEY, "full").select(
        FUND_KEY,
        "old_score",
        "new_score",
        "old_rank",
        "new_rank",
        F.expr("old_rank - new_rank AS rank_gain"),
        change_type.alias(f"top{n}_change"),
    )
