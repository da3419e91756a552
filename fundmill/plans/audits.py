"""Queries that audit the reliability of the scores."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.operators import audits
from fundmill.operators.cleaning import (
    clean,
    impute_and_add_features,
    standardise_schema,
    select_usable_funds,
)
from fundmill.operators.imputation import Fills
from fundmill.operators.ranking import add_top_n_flag
from fundmill.operators.scoring import STANDARD_SCORECARD, score
from fundmill.operators.updates import is_scorable
from fundmill.plans.inputs import (
    fixed_size_result,
    fund_updates,
    read_raw_funds,
    materialise_clean_funds,
)
from fundmill.schema import FINANCIAL_COLUMNS, FUND_KEY, SCORE, TOP_FLAG
from fundmill.scratch import materialise


def filled_score_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds whose score depends on imputed metrics, with the names of those metrics."""
    usable_funds = select_usable_funds(
        read_raw_funds(spark, data_dir), STANDARD_SCORECARD.inputs
    )
    flagged_funds = usable_funds.withColumn(
        "filled_figures", audits.list_invalid_metrics(usable_funds, FINANCIAL_COLUMNS)
    )
    funds = add_top_n_flag(
        score(
            materialise(
                clean(
                    flagged_funds,
                    STANDARD_SCORECARD.inputs,
                    keys=[FUND_KEY, "filled_figures"],
                )
            )
        )
    )
    return funds.filter("filled_figures != ''").select(
        FUND_KEY, "filled_figures", SCORE, TOP_FLAG
    )


def repeated_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records duplicated under multiple keys, which are counted more than once in every aggregate."""
    return audits.find_duplicate_funds(read_raw_funds(spark, data_dir))


@fixed_size_result
def score_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the scores and the top 50 change when each feature is excluded in turn."""
    return audits.score_sensitivity(
        materialise_clean_funds(spark, data_dir, STANDARD_SCORECARD.inputs)
    )


@fixed_size_result
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the updates and the baseline funds used to fit the frozen score statistics."""
    usable_funds = select_usable_funds(
        read_raw_funds(spark, data_dir), STANDARD_SCORECARD.features
    )
    fill_values = Fills.fit(usable_funds, FINANCIAL_COLUMNS, exclude=[FUND_KEY])
    updates = fund_updates(spark, data_dir)
    cleaned_updates = impute_and_add_features(
        standardise_schema(updates.filter(is_scorable(updates)), ["update_id"]),
        fill_values,
    )
    return audits.feature_drift(
        materialise(impute_and_add_features(usable_funds, fill_values)),
        cleaned_updates.select("update_id", *STANDARD_SCORECARD.features).distinct(),
        STANDARD_SCORECARD.features,
    )
