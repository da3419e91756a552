"""Backfill the top funds for every past month, using the data currently available for that month."""

import logging
from collections.abc import Collection
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.files import read_json, write_json
from fundmill.frames import run_concurrently, create_local_df
from fundmill.functions.dates import utc_month
from fundmill.operators.cleaning import has_return, get_required_raw_columns
from fundmill.operators.leaders import best_funds
from fundmill.operators.scoring import STANDARD_SCORECARD
from fundmill.operators.updates import (
    is_valid,
    get_month_end_snapshot,
    build_monthly_history,
)
from fundmill.schema import FUND_KEY, SCORE
from fundmill.scratch import materialise, scratch_scope
from fundmill.sources.tables import read_tables, write_table

log = logging.getLogger(__name__)

_INPUT_FINGERPRINT_FILE = "_built_from.json"
_SCHEMA = "month_start date, rank bigint, fund_key bigint, scheme_name string, investment_score double, fund_count bigint"


def backfill_top_funds(
    raw: DataFrame, updates: DataFrame, folder: str, redo: Collection[str] = ()
) -> DataFrame:
    """Write the top funds of each month with a valid update to ``<folder>/<month start>``, and return all months.

    Each month is cleaned and scored independently. An existing month is recomputed only if the fund
    list has changed, new updates have arrived for it or an earlier month, or it is listed in ``redo``
    (e.g. ``2024-03-01``). Duplicate updates have no effect.
    """
    spark = raw.sparkSession
    funds = raw.select(
        FUND_KEY,
        *get_required_raw_columns(raw, ["scheme_name", *STANDARD_SCORECARD.inputs]),
    )
    fingerprints = _compute_input_fingerprints(funds, updates)
    pending_months = [
        month
        for month, fingerprint in fingerprints.items()
        if month in redo
        or read_json(spark, f"{folder}/{month}/{_INPUT_FINGERPRINT_FILE}")
        != fingerprint
    ]
    if pending_months:
        with scratch_scope(spark):
            history = materialise(build_monthly_history(funds, updates))
            run_concurrently(
                spark,
                *(
                    partial(_write_month, history, month, fingerprints[month], folder)
                    for month in pending_months
                ),
            )
    return (
        read_tables(spark, [f"{folder}/{month}" for month in fingerprints])
        if fingerprints
        else create_local_df(spark, [], _SCHEMA)
    )


def _compute_input_fingerprints(
    funds: DataFrame, updates: DataFrame
) -> dict[str, dict[str, int]]:
    """For each month with a valid update, return order-independent checksums of the funds and the updates to month end."""
    checksum = F.expr("coalesce(sum(CAST(xxhash64(content) AS decimal(28))), 0)")
    ((funds_checksum,),) = (
        funds.select(F.to_json(F.struct("*")).alias("content")).agg(checksum).collect()
    )
    valid_updates = updates.filter(is_valid()).withColumn(
        "month", utc_month(F.col("as_of"))
    )
    per_month = (
        valid_updates.selectExpr("month", "update_id AS content")
        .distinct()
        .groupBy("month")
        .agg(checksum.alias("sum"))
    )
    monthly_checksums = dict(
        per_month.orderBy("month").selectExpr("string(month)", "sum").collect()
    )
    cumulative_checksums = zip(
        monthly_checksums, accumulate(map(int, monthly_checksums.values())), strict=True
    )
    return {
        month: {"funds": int(funds_checksum), "updates": total}
        for month, total in cumulative_checksums
    }


def _write_month(
    history: DataFrame, month: str, state: dict[str, int], folder: str
) -> None:
    log.info("Scoring the fund list of %s", month)
    month_start = F.lit(month).cast("date")
    funds = get_month_end_snapshot(history, month_start)
    fund_count = F.lit(funds.filter(has_return(funds)).count()).cast("bigint")
    with scratch_scope(history.sparkSession):
        top_funds = best_funds(funds, columns=["scheme_name", SCORE])
        result = top_funds.select(
            month_start.alias("month_start"), "*", fund_count.alias("fund_count")
        )
        write_table(result, f"{folder}/{month}")
    write_json(
        history.sparkSession, f"{folder}/{month}/{_INPUT_FINGERPRINT_FILE}", state
    )
