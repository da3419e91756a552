"""Incrementally maintained counts, sums and means over each fund's latest record.

Streaming aggregations do not support retractions. When a fund changes AMC or a month is corrected, the
previous record must be removed from its total, so each micro-batch subtracts the records it replaces.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundmill.errors import MissingInputError
from fundmill.frames import cached, union_all
from fundmill.functions.dates import utc_month
from fundmill.functions.numeric import finite
from fundmill.functions.text import horizon_label
from fundmill.operators.imputation import UNKNOWN
from fundmill.operators.updates import to_update_schema, is_open, get_latest_updates
from fundmill.schema import FUND_KEY, RETURN_COLUMNS
from fundmill.sources.keyed_table import KeyedTable
from fundmill.streaming.job import StreamJob

# Amounts are decimals so that retractions leave no floating-point error. Rare values that are too
# large or too small for a decimal are scaled by a power of ten and summed separately per exponent.
_EXPONENT = (
    "if(value != 0 AND abs(value) NOT BETWEEN 1e-3 AND 1e9, int(log10(abs(value))), 0)"
)
_AMOUNT = f"CAST(coalesce(value, 0) / pow(10, {_EXPONENT}) AS decimal(38, 15))"
_SUM_COLUMNS = ("member_count", "value_count", "amount")


class RunningTotals:
    """Incremental per-group totals over members that can be updated, moved between groups or deleted.

    Each member row has ``member_keys``, ``group_keys``, a nullable ``value`` and an ``is_member`` flag.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        member_keys: Sequence[str],
        group_keys: Sequence[str],
    ):
        self.group_keys = list(group_keys)
        self.members = KeyedTable(spark, f"{folder}/members", member_keys)
        self.totals = KeyedTable(spark, f"{folder}/totals", [*group_keys, "exponent"])

    @property
    def is_stored(self) -> bool:
        """Whether the totals table has been written."""
        return self.totals.version is not None

    def initialise(self, members_df: DataFrame) -> None:
        """Write the initial members and their totals, unless already initialised."""
        if not self.is_stored:
            self.members.replace(members_df.orderBy(self.members.keys), 0)
            self.totals.replace(self._add([self._entries(self.members.read(), "+")]), 0)

    def apply(self, changes_df: DataFrame, version: int) -> None:
        """Upsert the changed members and the affected totals, deleting totals that have no members left."""
        self.members.upsert(changes_df, version, delete_where=~F.col("is_member"))
        new_df = self.members.changes(version)
        delta_dfs = [self._entries(new_df, "+")]
        if (old_df := self.members.lookup(new_df, before=version)) is not None:
            delta_dfs.append(self._entries(old_df, "-"))
        with cached(self._add(delta_dfs)) as net_delta_df:
            previous_totals_df = self.totals.lookup(net_delta_df, before=version)
            totals_df = (
                net_delta_df
                if previous_totals_df is None
                else self._add([net_delta_df, previous_totals_df])
            )
            self.totals.upsert(
                totals_df, version, delete_where=F.col("member_count") == 0
            )

    def read(self) -> DataFrame:
        """Return ``member_count``, ``value_count`` and the ``total`` of the values for each non-empty group."""
        return (
            self.totals.read()
            .groupBy(self.group_keys)
            .agg(
                F.expr("sum(member_count) AS member_count"),
                F.expr("sum(value_count) AS value_count"),
                F.expr("sum(double(amount) * pow(10, exponent)) AS total"),
            )
        )

    def _entries(self, members_df: DataFrame, sign: str) -> DataFrame:
        return members_df.filter("is_member").selectExpr(
            *self.group_keys,
            f"{_EXPONENT} AS exponent",
            f"{sign}1L AS member_count",
            f"{sign}bigint(value IS NOT NULL) AS value_count",
            f"{sign}{_AMOUNT} AS amount",
        )

    def _add(self, dfs: Sequence[DataFrame]) -> DataFrame:
        return (
            union_all(dfs)
            .groupBy(self.totals.keys)
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )


class AssetsByAmc(StreamJob):
    """Maintains the fund count and assets under management per AMC (fund house) and category."""

    @property
    def totals(self) -> RunningTotals:
        """The stored funds and their running totals."""
        return RunningTotals(
            self.spark, self.folder, [FUND_KEY], ["amc_name", "category"]
        )

    def initialise(self, raw_df: DataFrame) -> None:
        """Bootstrap the totals from the raw fund list, unless already initialised."""
        self.totals.initialise(
            self._holdings(to_update_schema(raw_df)).drop("update_id", "as_of")
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        if not self.totals.is_stored:
            raise MissingInputError(
                f"The job in {self.folder} has not been given the fund list to start from."
            )
        latest_df = get_latest_updates(self._holdings(stream)).drop(
            "update_id", "as_of"
        )
        return [self._for_each_batch(latest_df, self.totals.apply)]

    def read(self) -> DataFrame:
        totals_df = self.totals.read()
        return totals_df.selectExpr(
            "amc_name",
            "category",
            "member_count AS fund_count",
            "total AS total_aum_cr",
        )

    @staticmethod
    def _holdings(updates_df: DataFrame) -> DataFrame:
        return updates_df.select(
            FUND_KEY,
            "update_id",
            "as_of",
            "amc_name",
            "category",
            finite(F.col("fund_size_cr")).alias("value"),
            is_open().alias("is_member"),
        ).fillna(UNKNOWN)


class CategoryReturns(StreamJob):
    """Maintains mean returns per UTC month, category and horizon, using each fund's latest update of the month."""

    @property
    def totals(self) -> RunningTotals:
        """The stored latest returns per fund and month, and their running totals."""
        return RunningTotals(
            self.spark,
            self.folder,
            [FUND_KEY, "month_start", "horizon"],
            ["month_start", "category", "horizon"],
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        updates_df = stream.select(
            FUND_KEY,
            utc_month(F.col("as_of")).alias("month_start"),
            "update_id",
            "as_of",
            "category",
            (is_open() & F.col("category").isNotNull()).alias("is_member"),
            *(finite(F.col(name)).alias(name) for name in RETURN_COLUMNS),
        )
        latest_df = get_latest_updates(updates_df, [FUND_KEY, "month_start"])
        returns_df = latest_df.unpivot(
            [FUND_KEY, "month_start", "category", "is_member"],
            list(RETURN_COLUMNS),
            "horizon",
            "value",
        )
        return [self._for_each_batch(returns_df, self.totals.apply)]

    def read(self) -> DataFrame:
        return self.totals.read().select(
            "month_start",
            "category",
            horizon_label(F.col("horizon")).alias("horizon"),
            F.col("value_count").alias("fund_count"),
            F.try_divide("total", "value_count").alias("avg_return"),
        )
