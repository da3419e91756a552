"""Build the six datasets for the clustering and score charts from a single saved run of stage two."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.clustering.pca import pca_projection
from fundmill.clustering.tiers import RADAR_FEATURES, cluster_radar
from fundmill.clustering.vectors import CLUSTER_FEATURES, fit_standardiser
from fundmill.frames import existing_columns, select_existing, union_all
from fundmill.operators.distributions import histogram
from fundmill.operators.ranking import top_threshold
from fundmill.operators.report import leaderboard
from fundmill.schema import CLUSTER, SCORE, TIER, TOP_FLAG, key_columns
from fundmill.sources.csv import describe_table
from fundmill.sources.tables import read_table
from fundmill.stages.outputs import OutputSpec, write_outputs
from fundmill.stages.scoring import SCORED_TABLE, SWEEP_TABLE, saved_standardiser

# The x-axis columns of each chart.
_AXES = {
    "k_sweep": ["k"],
    "pca_projection": ["pc1"],
    "score_histogram": ["bin_low", "bin_high"],
    "leaderboard": [SCORE],
    "cluster_radar": [],
    "risk_return_points": ["std_dev"],
}


def score_histogram(scored: DataFrame) -> DataFrame:
    """Return a 50-bin histogram over the full score range, with the mean score and top-50 threshold on each row."""
    bins = (
        histogram(scored, [SCORE], 50)
        .drop("column_name")
        .withColumnRenamed("mean_value", "mean_score")
    )
    return bins.withColumn(
        "top50_threshold", F.lit(top_threshold(scored)).cast("double")
    )


def risk_return_points(scored: DataFrame) -> DataFrame:
    """Return one point per fund for plotting return against volatility or expense ratio, with the top 50 flagged."""
    threshold = F.lit(top_threshold(scored)).cast("double")
    columns = existing_columns(
        scored,
        [*key_columns(scored.columns), "std_dev", "expense_ratio", "composite_return"],
    )
    return scored.select(
        *columns,
        threshold.alias("top50_threshold"),
        (F.col(SCORE) >= threshold).alias(TOP_FLAG),
    )


def _project_clusters(scored: DataFrame, run_dir: str) -> DataFrame:
    standardiser = saved_standardiser(scored.sparkSession, run_dir) or fit_standardiser(
        scored
    )
    projected = pca_projection(standardiser.apply(scored), standardiser.columns)
    pca_columns = ["pc1", "pc2", "pc1_variance_ratio", "pc2_variance_ratio"]
    return select_existing(
        projected, [*key_columns(scored.columns), *pca_columns, CLUSTER, TIER]
    )


def export_score_charts(spark: SparkSession, run_dir: str) -> DataFrame:
    """Write each dataset whose required columns are in the scored table to ``<run_dir>/charts``, and return a summary.

    Clustering is not rerun, so cluster IDs are consistent across all datasets.
    """
    scored = read_table(spark, f"{run_dir}/{SCORED_TABLE}")
    folder = f"{run_dir}/charts"
    datasets = {
        "k_sweep": OutputSpec(
            lambda _: read_table(spark, f"{run_dir}/{SWEEP_TABLE}"), [CLUSTER]
        ),
        "pca_projection": OutputSpec(
            partial(_project_clusters, run_dir=run_dir),
            [CLUSTER],
            needs_some=CLUSTER_FEATURES,
            at_least=2,
        ),
        "score_histogram": OutputSpec(score_histogram, [SCORE]),
        "leaderboard": OutputSpec(
            partial(leaderboard, keys=key_columns(scored.columns)),
            [SCORE, "scheme_name"],
        ),
        "cluster_radar": OutputSpec(
            cluster_radar, [CLUSTER], needs_some=RADAR_FEATURES, at_least=3
        ),
        "risk_return_points": OutputSpec(
            risk_return_points, [SCORE, "std_dev", "composite_return"]
        ),
    }
    written_names = write_outputs(scored, datasets, folder, "parquet")
    return union_all(
        _summarise_dataset(read_table(spark, f"{folder}/{name}"), name)
        for name in written_names
    )


def _summarise_dataset(dataset: DataFrame, name: str) -> DataFrame:
    x_values = F.array(*_AXES[name]).cast("array<double>")
    cluster_counts: dict[str, Column] = {
        "k_sweep": F.max(F.when(F.col("is_best"), F.col("k"))),
        **dict.fromkeys(
            ["pca_projection", "cluster_radar"],
            F.nullifzero(F.size(F.collect_set(CLUSTER))),
        ),
    }
    return describe_table(
        dataset,
        name,
        F.min(F.array_min(x_values)).alias("x_min"),
        F.max(F.array_max(x_values)).alias("x_max"),
        cluster_counts.get(name, F.lit(None)).cast("int").alias("cluster_count"),
    ).withColumnRenamed("table_name", "dataset")
