"""Queries that replay a stored feed through a streaming job and return the job's final table.

When rerun with the same ``output_dir``, each query resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from fundmill.plans.inputs import read_csv_lines, resolve_output_dir, read_raw_funds
from fundmill.sources.tables import input_path
from fundmill.streaming.feeds import replay_deliveries, replay_updates
from fundmill.streaming.fund_master import FundMaster
from fundmill.streaming.ingest import CsvIngest
from fundmill.streaming.job import StreamJob
from fundmill.streaming.quality import FeedQuality
from fundmill.streaming.scoring import LiveTopFunds, UpdateScorer
from fundmill.streaming.totals import AssetsByAmc, CategoryReturns


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    feed_path = input_path(job.spark, data_dir, "fund_updates")
    return job.run(replay_updates(job.spark, feed_path, f"{job.folder}/landing"))


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the delivery through ``CsvIngest``. The result matches ``ingest_fund_csv``."""
    job = CsvIngest(spark, resolve_output_dir(spark, output_dir))
    for stream in replay_deliveries(
        read_csv_lines(spark, data_dir), f"{job.folder}/landing"
    ):
        job.run(stream)
    return job.read()


def stream_fund_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed through ``FundMaster`` and return one row per updated fund, including closed funds."""
    return _replay_feed(
        FundMaster(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_score_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed through ``UpdateScorer``, scoring each valid update using the fund list's statistics."""
    job = UpdateScorer(spark, resolve_output_dir(spark, output_dir))
    job.initialise(read_raw_funds(spark, data_dir))
    return _replay_feed(job, data_dir)


def stream_top_funds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed through ``LiveTopFunds`` and return the top 50 after the last micro-batch."""
    job = LiveTopFunds(spark, resolve_output_dir(spark, output_dir))
    job.initialise(read_raw_funds(spark, data_dir))
    return _replay_feed(job, data_dir)


def stream_amc_aum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed through ``AssetsByAmc`` and return the final fund count and AUM per AMC and category."""
    job = AssetsByAmc(spark, resolve_output_dir(spark, output_dir))
    job.initialise(read_raw_funds(spark, data_dir))
    return _replay_feed(job, data_dir)


def stream_category_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed through ``CategoryReturns`` to compute mean returns per month, category and horizon."""
    return _replay_feed(
        CategoryReturns(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_missing_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed through ``FeedQuality`` to count missing and invalid values per fund column and arrival date."""
    return _replay_feed(
        FeedQuality(spark, resolve_output_dir(spark, output_dir)), data_dir
    )
