"""Queries that apply the update feed in batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundmill.frames import run_concurrently
from fundmill.operators.cleaning import clean, get_required_raw_columns
from fundmill.operators.ranking import rank_funds
from fundmill.operators.scoring import STANDARD_SCORECARD, score
from fundmill.operators.updates import apply_updates, compare_rankings
from fundmill.plans.inputs import fund_updates, resolve_output_dir, read_raw_funds
from fundmill.schema import FUND_KEY, SCORE
from fundmill.scratch import materialise
from fundmill.stages.backfill import backfill_top_funds
from fundmill.stages.fund_list import FundList


def merge_fund_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the full update feed into the fund list and return the uncleaned records, each with its source update.

    The list is stored in ``funds``. Updates missing a fund key or ``as_of`` are written to ``quarantine``.
    """
    fund_list = FundList(spark, resolve_output_dir(spark, output_dir))
    fund_list.initialise(read_raw_funds(spark, data_dir))
    fund_list.merge(fund_updates(spark, data_dir))
    return fund_list.read()


def rescore_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's score and rank before and after the merge, and whether it entered or left the top 50.

    All statistics are recomputed, so scores and ranks can also change for funds with no updates.
    """

    def score_and_rank(funds: DataFrame) -> DataFrame:
        return rank_funds(
            score(materialise(clean(funds, STANDARD_SCORECARD.inputs))).select(
                FUND_KEY, SCORE
            )
        )

    raw_df = read_raw_funds(spark, data_dir)
    merged_df = apply_updates(
        raw_df.select(
            FUND_KEY, *get_required_raw_columns(raw_df, STANDARD_SCORECARD.inputs)
        ),
        fund_updates(spark, data_dir),
    )
    return compare_rankings(
        *run_concurrently(
            spark,
            partial(score_and_rank, raw_df),
            lambda: score_and_rank(materialise(merged_df)),
        )
    )


def backfill_monthly_top_funds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the top 50 at each past month end, assigning late-arriving updates to their event-time month.

    Months already stored under ``monthly_top_funds`` are recomputed only if the feed has new updates for them.
    """
    output_path = f"{resolve_output_dir(spark, output_dir)}/monthly_top_funds"
    return backfill_top_funds(
        read_raw_funds(spark, data_dir), fund_updates(spark, data_dir), output_path
    )
