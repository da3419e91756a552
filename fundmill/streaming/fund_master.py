"""Maintain the latest state of every fund in the update feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundmill.operators.cleaning import nullify_non_finite
from fundmill.operators.updates import is_open, is_valid, get_latest_updates
from fundmill.schema import FUND_KEY, RETURN_COLUMNS
from fundmill.sources.keyed_table import KeyedTable
from fundmill.stages.cleaning import QUARANTINE_TABLE
from fundmill.streaming.feeds import deduplicate_updates
from fundmill.streaming.job import StreamJob

TRACKED_COLUMNS = (
    "scheme_name",
    "amc_name",
    "category",
    "expense_ratio",
    "fund_size_cr",
    *RETURN_COLUMNS,
)


class FundMaster(StreamJob):
    """Maintains one row per fund with its latest update, update count and earliest ``as_of``.

    Closed funds are retained with their tracked columns set to null. The state store holds the latest
    updates, so each micro-batch upserts only the affected funds and never reads the table back.
    """

    @property
    def table(self) -> KeyedTable:
        """The fund master table."""
        return KeyedTable(self.spark, f"{self.folder}/funds", [FUND_KEY])

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        valid_df = stream.filter(is_valid()).select(
            FUND_KEY,
            "update_id",
            "as_of",
            (~is_open()).alias("is_closed"),
            *(F.when(is_open(), F.col(name)).alias(name) for name in TRACKED_COLUMNS),
        )
        deduplicated_df = deduplicate_updates(nullify_non_finite(valid_df))
        funds_df = get_latest_updates(
            deduplicated_df, update_count=F.count("*"), first_as_of=F.min("as_of")
        )
        return [
            self._for_each_batch(funds_df, self.table.upsert),
            self._append(stream.filter(~is_valid()), QUARANTINE_TABLE),
        ]

    def read(self) -> DataFrame:
        return self.table.read()
