"""Refit the risk tiers on the updated fund list and compare them with the frozen model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.clustering.vectors import CLUSTER_FEATURES
from fundmill.files import read_json
from fundmill.frames import run_concurrently
from fundmill.operators.cleaning import has_return, get_required_raw_columns
from fundmill.operators.updates import apply_updates
from fundmill.schema import CLUSTER, FUND_KEY, TIER
from fundmill.scratch import materialise
from fundmill.stages.models import FrozenModel
from fundmill.stages.outputs import report

FROZEN_MODEL = "model.json"
REFITTED_MODEL = "refitted_model.json"


def refit_tiers(raw_df: DataFrame, updates_df: DataFrame, output_dir: str) -> DataFrame:
    """Save a model refitted on the updated funds to ``output_dir`` and return each fund's refitted and frozen tiers.

    An existing frozen model is loaded unchanged. If there is none, one is fitted on ``raw_df`` and saved too.
    """
    spark = raw_df.sparkSession
    projected_df = raw_df.select(
        FUND_KEY, *get_required_raw_columns(raw_df, ["category", *CLUSTER_FEATURES])
    )
    merged_df = materialise(
        apply_updates(projected_df, updates_df).filter(has_return(projected_df))
    )

    def load_or_fit_frozen_model() -> FrozenModel:
        if read_json(spark, f"{output_dir}/{FROZEN_MODEL}") is None:
            FrozenModel.fit(raw_df, with_tiers=True).save(
                spark, f"{output_dir}/{FROZEN_MODEL}"
            )
        return FrozenModel.load(spark, f"{output_dir}/{FROZEN_MODEL}")

    def refit_model() -> FrozenModel:
        model, k_sweep = FrozenModel.fit_tiers(merged_df)
        report(k_sweep.table(spark).drop("centres"), output_dir, "choice_of_k")
        model.save(spark, f"{output_dir}/{REFITTED_MODEL}")
        return FrozenModel.load(spark, f"{output_dir}/{REFITTED_MODEL}")

    frozen_model, refitted_model = run_concurrently(
        spark, load_or_fit_frozen_model, refit_model
    )
    # Each model imputes missing values differently, so preserve the raw record in a struct for the second model.
    cleaned_df = frozen_model.clean(merged_df.withColumn("record", F.struct("*")))
    unchanged_df = cleaned_df.filter("update_id IS NULL")
    updated_df = cleaned_df.filter("update_id IS NOT NULL")
    frozen_df = frozen_model.tiers.place_members(unchanged_df).unionByName(
        frozen_model.tiers.predict(updated_df)
    )
    recleaned_df = refitted_model.clean(
        frozen_df.select("record.*", F.col(TIER).alias("frozen_label"))
    )
    # inline() separates the generated code for cleaning and cluster assignment. One method would be too long to compile.
    refitted_df = refitted_model.tiers.place_members(
        recleaned_df.selectExpr("inline(array(struct(*)))")
    )
    is_retiered = (F.col(TIER) != F.col("frozen_label")).alias("is_retiered")
    output_columns = (
        FUND_KEY,
        "update_id",
        "composite_return",
        CLUSTER,
        TIER,
        "squared_distance",
        "frozen_label",
    )
    return refitted_df.select(*output_columns, is_retiered)
