"""Optimised top-N fund query that runs directly on raw data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.frames import (
    run_concurrently,
    existing_columns,
    select_existing,
    to_local,
)
from fundmill.operators.cleaning import clean, select_usable_funds
from fundmill.operators.imputation import impute_mode
from fundmill.operators.marts import FACT_COLUMNS
from fundmill.operators.report import top_funds
from fundmill.operators.scoring import STANDARD_SCORECARD, score
from fundmill.schema import FUND_KEY, TEXT_COLUMNS, TOP_N
from fundmill.scratch import materialise, scratch_scope


def best_funds(
    raw_df: DataFrame, n: int = TOP_N, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Return the rows of ``top_funds(score(clean(raw_df)))``, with rank, key and the cleaned or scored ``columns``.

    Only the scoring inputs are materialised; the other columns are fetched by key for the top funds. The
    scheme name mode is the only statistic that needs a shuffle as large as the input, so a text column's
    mode is computed only if a top fund has a null in it.
    """
    metrics_df = clean(
        raw_df,
        [
            name
            for name in (*columns, *STANDARD_SCORECARD.inputs)
            if name not in TEXT_COLUMNS
        ],
    )
    with scratch_scope(raw_df.sparkSession):
        ranked_df = to_local(
            top_funds(
                score(
                    materialise(
                        select_existing(
                            metrics_df, [FUND_KEY, *STANDARD_SCORECARD.inputs]
                        )
                    )
                ),
                n,
            )
        )

    is_top_fund = F.col(FUND_KEY).isin(
        [key for (key,) in ranked_df.select(FUND_KEY).collect()]
    )
    text_df = select_usable_funds(
        raw_df, [name for name in columns if name in TEXT_COLUMNS]
    )
    top_metrics_df, top_text_df = run_concurrently(
        raw_df.sparkSession,
        lambda: to_local(
            metrics_df.filter(is_top_fund).drop(*STANDARD_SCORECARD.inputs)
        ),
        lambda: to_local(text_df.filter(is_top_fund)),
    )
    top_funds_df = ranked_df.join(top_metrics_df, FUND_KEY)
    enriched_df = top_funds_df.join(
        impute_mode(
            top_text_df, existing_columns(text_df, TEXT_COLUMNS), among=text_df
        ),
        FUND_KEY,
    )
    return select_existing(enriched_df, ["rank", FUND_KEY, *columns]).orderBy("rank")
