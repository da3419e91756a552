"""Score streaming updates using statistics frozen from the last full run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundmill.files import read_json
from fundmill.frames import create_local_df
from fundmill.operators.cleaning import has_return
from fundmill.operators.ranking import take_top_n
from fundmill.operators.report import get_ranking_order
from fundmill.operators.updates import (
    to_update_schema,
    is_open,
    is_valid,
    get_latest_updates,
)
from fundmill.schema import FUND_KEY, SCORE, TOP_N
from fundmill.sources.keyed_table import KeyedTable
from fundmill.stages.cleaning import QUARANTINE_TABLE
from fundmill.stages.models import FrozenModel
from fundmill.streaming.feeds import deduplicate_updates
from fundmill.streaming.job import StreamJob


class ScoringJob(StreamJob):
    """Base class for jobs whose model is saved before the stream starts and reused across restarts."""

    def initialise(self, raw_df: DataFrame) -> None:
        """Fit and save a model on the raw fund list, unless one already exists."""
        if read_json(self.spark, self._model_path) is None:
            FrozenModel.fit(raw_df).save(self.spark, self._model_path)

    @property
    def model(self) -> FrozenModel:
        """The saved model."""
        return FrozenModel.load(self.spark, self._model_path)

    @property
    def _model_path(self) -> str:
        return f"{self.folder}/model.json"


class UpdateScorer(ScoringJob):
    """Appends one scored row per open-fund update, quarantining those with no key, no ``as_of`` or no returns."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        open_df = stream.filter(is_open())
        is_scorable = is_valid() & has_return(stream)
        scored_df = self.model.apply(open_df.filter(is_scorable)).select(
            "update_id",
            FUND_KEY,
            "as_of",
            "category",
            "composite_return",
            "rari",
            SCORE,
        )
        return [
            self._append(deduplicate_updates(scored_df), "scored"),
            self._append(open_df.filter(~is_scorable), QUARANTINE_TABLE),
        ]

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/scored")


class LiveTopFunds(ScoringJob):
    """Maintains the top-N ranking as updates change scores and add or close funds.

    Every fund's score is stored, because any fund may enter the top N when higher-ranked funds drop or close.
    """

    @property
    def scores(self) -> KeyedTable:
        """The table of current scores for all funds."""
        return KeyedTable(self.spark, f"{self.folder}/scores", [FUND_KEY])

    @property
    def top(self) -> KeyedTable:
        """The top-N table, overwritten after each micro-batch."""
        return KeyedTable(self.spark, f"{self.folder}/top", ["rank"])

    def initialise(self, raw_df: DataFrame) -> None:
        """Save the model, initial scores and initial ranking, unless already initialised."""
        super().initialise(raw_df)
        if self.top.version is None:
            scored_df = self.model.apply(
                to_update_schema(raw_df.filter(has_return(raw_df)))
            ).select(FUND_KEY, "update_id", SCORE)
            # Sort by score so that predicate pushdown in _store_top can skip Parquet pages below the floor.
            self.scores.replace(scored_df.sortWithinPartitions(F.desc(SCORE)), 0)
            self._store_top(0, floor=0.0)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        scored_df = self.model.apply(
            stream.withColumn("is_listed", is_open() & has_return(stream))
        )
        updates_df = scored_df.select(
            FUND_KEY,
            "update_id",
            "as_of",
            F.when(F.col("is_listed"), F.col(SCORE)).alias(SCORE),
        )
        return [
            self._for_each_batch(
                get_latest_updates(updates_df).drop("as_of"), self._apply
            )
        ]

    def read(self) -> DataFrame:
        return self.top.read()

    def _apply(self, latest_df: DataFrame, version: int) -> None:
        self.scores.upsert(latest_df, version, delete_where=F.col(SCORE).isNull())
        previous_cutoff = min(
            (row[SCORE] for row in self.top.read().collect()), default=0.0
        )
        self._store_top(version, floor=previous_cutoff - 5)

    def _store_top(self, version: int, floor: float) -> None:
        """Write the top N funds scoring at least ``floor``, falling back to a full scan if too few qualify."""
        scores_df = self.scores.read()
        candidates = (
            scores_df.filter(F.col(SCORE) >= floor)
            .orderBy(*get_ranking_order())
            .limit(TOP_N)
            .collect()
        )
        if len(candidates) == TOP_N or floor <= 0:
            scores_df = create_local_df(self.spark, candidates, scores_df.schema)
        self.top.replace(
            take_top_n(scores_df, get_ranking_order(), TOP_N, "rank"), version
        )
