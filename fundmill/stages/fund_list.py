"""The persisted fund list, maintained by merging incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.errors import MissingInputError
from fundmill.operators.cleaning import nullify_non_finite
from fundmill.operators.updates import (
    to_update_schema,
    is_open,
    is_valid,
    recency_key,
    get_latest_updates,
)
from fundmill.schema import FUND_KEY
from fundmill.sources.keyed_table import KeyedTable
from fundmill.sources.tables import write_table


class FundList:
    """A fund list stored in ``folder``. Merges are idempotent and handle out-of-order updates.

    Closed funds are soft-deleted: they remain as tombstones that are hidden from readers. This
    prevents a late-arriving older update from reopening them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/funds", [FUND_KEY])

    def initialise(self, raw: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        if self.table.version is None:
            self.table.replace(to_update_schema(nullify_non_finite(raw)), 0)

    def merge(self, updates: DataFrame) -> None:
        """Atomically upsert and close funds, writing only the changed records."""
        if self.table.version is None:
            raise MissingInputError(
                f"There is no fund list in {self.folder} to merge into."
            )
        version = self.table.version + 1
        target = self.table.read()
        write_table(
            updates.filter(~is_valid()), f"{self.folder}/quarantine/merge={version}"
        )

        latest_updates = get_latest_updates(updates.select(target.columns))
        applied_recency = target.filter("update_id IS NOT NULL").select(
            FUND_KEY, recency_key().alias("applied")
        )
        is_newer = F.col("applied").isNull() | (recency_key() > F.col("applied"))
        newer_updates = latest_updates.join(applied_recency, FUND_KEY, "left").filter(
            is_newer
        )
        self.table.upsert(nullify_non_finite(newer_updates.drop("applied")), version)

    def read(self) -> DataFrame:
        """Return the open funds with their latest ``update_id`` and ``as_of``, which are null if never updated."""
        return self.table.read().filter(is_open()).drop("is_closed")
