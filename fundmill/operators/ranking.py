"""Row numbering, ranking and top-N operators that avoid moving unbounded data into a single partition."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.frames import run_concurrently
from fundmill.operators.joins import join_lookup, fits_broadcast
from fundmill.schema import SCORE, TOP_N, key_columns
from fundmill.scratch import materialise

Order = Sequence[Column | str]

# Maps each rank column of a scored table to the column it ranks by.
FUND_RANKS = {
    "rank_by_score": SCORE,
    "rank_by_return": "composite_return",
    "rank_by_sharpe": "sharpe",
}

# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
ROW_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1}) + 1"


def add_global_row_number(
    df: DataFrame, order: Order, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number using an unpartitioned window. Use only on results of bounded size."""
    return df.withColumn(
        output_col, F.row_number().over(Window.orderBy(*order)).cast("bigint")
    )


def take_top_n(
    df: DataFrame, order: Order, n: int, output_col: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows with the row number as the first column. Each task emits only its local top ``n``."""
    return add_global_row_number(df.orderBy(*order).limit(n), order, output_col).select(
        output_col, *df.columns
    )


def sequence_id(df: DataFrame, order: Order, output_col: str = "position") -> DataFrame:
    """Add consecutive 1-based IDs to a DataFrame of any size. ``order`` must not produce ties."""
    numbered = df.orderBy(*order).withColumns(
        {"_slice": F.spark_partition_id(), output_col: F.expr(ROW_IN_PARTITION)}
    )
    return _add_partition_offsets(numbered, output_col)


def running_count(
    df: DataFrame, order: Order, count_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``count_col`` to a DataFrame of any size. ``order`` must not produce ties."""

    # Sum within each sorted range partition directly, since a window would trigger another shuffle.
    def add_cumulative_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            yield batch.append_column(
                output_col, pc.cumulative_sum(batch[count_col], start=running_total)
            )
            running_total += pc.sum(batch[count_col], min_count=0).as_py()

    partial_sums = df.orderBy(*order).mapInArrow(
        add_cumulative_sum, f"{df.schema.toDDL()}, `{output_col}` bigint"
    )
    return _add_partition_offsets(
        partial_sums.withColumn("_slice", F.spark_partition_id()), output_col
    )


def _add_partition_offsets(df: DataFrame, counter_col: str) -> DataFrame:
    """Convert per-partition counters into a global counter by adding each range partition's offset.

    Range boundaries are sampled and may change when the plan is re-executed, so the input is
    materialised before the partition totals are collected.
    """
    materialised = materialise(df)
    totals = dict(materialised.groupBy("_slice").agg(F.max(counter_col)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return materialised.withColumn(counter_col, F.col(counter_col) + offset).drop(
        "_slice"
    )


def add_competition_ranks(
    df: DataFrame, ranks: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a descending rank per ``{rank name: column}`` entry. Ties share a rank and leave a gap; nulls rank last.

    Only distinct values are sorted, so ties add no sort cost, and the input is not shuffled as long
    as the rank lookups are small enough to broadcast. For larger lookups, pass the unique ``keys``
    so that the wide rows are shuffled only once.
    """

    def sort_key(column: str) -> Column:
        return F.coalesce(F.col(column).cast("double") + 0.0, F.lit(-math.inf)).alias(
            "_value"
        )

    def build_rank_lookup(name: str, column: str) -> tuple[DataFrame, bool]:
        cumulative_counts = running_count(
            df.groupBy(sort_key(column)).count(),
            [F.desc("_value")],
            "count",
            "_through",
        )
        lookup = cumulative_counts.selectExpr(
            "_value", "count", f"_through - count + 1 AS `{name}`"
        )
        return lookup, fits_broadcast(lookup.drop("count"))

    def join_ranks(rows: DataFrame) -> DataFrame:
        for column, (lookup, can_broadcast) in zip(
            ranks.values(), lookups, strict=True
        ):
            keyed = rows.select("*", sort_key(column))
            rank_lookup = lookup.drop("count")
            if can_broadcast:
                rows = keyed.join(F.broadcast(rank_lookup), "_value", "left").drop(
                    "_value"
                )
            else:
                rows = join_lookup(
                    keyed, rank_lookup, ["_value"], key_counts=lookup
                ).drop("_value")
        return rows

    lookups = run_concurrently(
        df.sparkSession,
        *(partial(build_rank_lookup, name, column) for name, column in ranks.items()),
    )
    if not keys or all(can_broadcast for _, can_broadcast in lookups):
        return join_ranks(df)
    ranks_by_key = materialise(
        join_ranks(df.select(*keys, *set(ranks.values()))).select(*keys, *ranks)
    )
    return df.join(ranks_by_key.hint("merge"), list(keys), "left").select(
        *df.columns, *ranks
    )


def rank_scores_within(
    df: DataFrame,
    group_col: str,
    score_col: str,
    rank_col: str,
    size: str | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rank rows by descending score within groups of any size.

    Scores have two decimals and lie in 0-100, so pre-aggregating by score limits each window partition
    to 10,001 rows. ``size`` names an optional output column for the group's row count. ``totals`` maps
    output columns to source columns, each summed over the group's rows with an equal or higher score.
    """
    totals = totals or {}
    score_counts = df.groupBy(group_col, score_col).agg(
        F.count("*").alias("count"), *(F.sum(c).alias(n) for n, c in totals.items())
    )
    score_window = Window.partitionBy(group_col).orderBy(F.desc(score_col))
    running_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_lookup = score_counts.select(
        group_col,
        score_col,
        "count",
        (F.sum("count").over(running_window) - F.col("count") + 1).alias(rank_col),
        *([F.sum("count").over(group_window).alias(size)] if size else []),
        *(
            F.coalesce(F.sum(name).over(running_window), F.lit(0.0)).alias(name)
            for name in totals
        ),
    )
    materialised = materialise(rank_lookup)
    return join_lookup(
        df, materialised.drop("count"), [group_col, score_col], key_counts=materialised
    ).select(*df.columns, *rank_lookup.columns[3:])


def top_threshold(
    scored: DataFrame, n: int = TOP_N, score_col: str = SCORE
) -> float | None:
    """Return the ``n``-th highest score, counting duplicates, or the lowest if there are fewer than ``n``."""
    ((threshold,),) = (
        scored.select(score_col)
        .orderBy(F.desc(score_col))
        .limit(n)
        .agg(F.min(score_col))
        .collect()
    )
    return threshold


def add_top_n_flag(scored: DataFrame, n: int = TOP_N) -> DataFrame:
    """Add ``is_top<n>`` if it is missing. Ties at the threshold can flag more than ``n`` funds.

    Uses ``rank_by_score`` when available. Otherwise compares against the threshold score, which flags
    the same funds without ranking them.
    """
    flag_col = f"is_top{n}"
    if flag_col in scored.columns:
        return scored
    if "rank_by_score" in scored.columns:
        return scored.withColumn(flag_col, F.col("rank_by_score") <= n)
    return scored.withColumn(flag_col, F.col(SCORE) >= F.lit(top_threshold(scored, n)))


def get_missing_ranks(scored: DataFrame) -> dict[str, str]:
    """Return the :data:`FUND_RANKS` entries whose rank column is missing and whose source column exists."""
    columns = scored.columns
    return {
        name: column
        for name, column in FUND_RANKS.items()
        if column in columns and name not in columns
    }


def rank_funds(scored: DataFrame, n: int = TOP_N) -> DataFrame:
    """Add the ranks returned by :func:`get_missing_ranks`, and the top-N flag if it is missing."""
    return add_top_n_flag(
        add_competition_ranks(
            scored, get_missing_ranks(scored), key_columns(scored.columns)
        ),
        n,
    )
