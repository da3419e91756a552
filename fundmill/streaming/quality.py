"""Data quality monitoring for the update feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from fundmill.frames import columns_of_type
from fundmill.functions.dates import utc_date
from fundmill.functions.numeric import is_non_numeric
from fundmill.operators.cleaning import normalize_columns, nullify_non_finite
from fundmill.operators.updates import is_open
from fundmill.schema import FUND_COLUMNS, RISK_METRIC_COLUMNS
from fundmill.sources.keyed_table import KeyedTable
from fundmill.streaming.feeds import deduplicate_updates
from fundmill.streaming.job import StreamJob


class FeedQuality(StreamJob):
    """Counts missing and unparseable values in open-fund updates, per column and UTC arrival date."""

    @property
    def table(self) -> KeyedTable:
        """The table of daily counts."""
        return KeyedTable(
            self.spark, f"{self.folder}/daily", ["received_day", "column_name"]
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        flags_df = nullify_non_finite(
            normalize_columns(stream.filter(is_open()))
        ).select(
            "update_id",
            utc_date(F.col("received_at")).alias("received_day"),
            *(F.expr(f"{name} IS NULL AS missing_{name}") for name in FUND_COLUMNS),
            *(
                is_non_numeric(F.col(name)).alias(f"junk_{name}")
                for name in RISK_METRIC_COLUMNS
            ),
        )
        flag_counts = [
            F.count_if(name).alias(name)
            for name in columns_of_type(flags_df, BooleanType)
        ]
        daily_df = (
            deduplicate_updates(flags_df)
            .groupBy("received_day")
            .agg(F.count("*").alias("update_count"), *flag_counts)
        )
        stack_args = ", ".join(
            f"'{name}', missing_{name}, {f'junk_{name}' if name in RISK_METRIC_COLUMNS else '0L'}"
            for name in FUND_COLUMNS
        )
        metrics_df = daily_df.selectExpr(
            "*",
            f"stack({len(FUND_COLUMNS)}, {stack_args}) AS (column_name, missing_count, junk_count)",
        ).selectExpr(
            "received_day",
            "column_name",
            "update_count",
            "missing_count",
            "junk_count",
            "100 * missing_count / update_count AS missing_pct",
        )
        return [self._for_each_batch(metrics_df, self.table.upsert)]

    def read(self) -> DataFrame:
        return self.table.read()
