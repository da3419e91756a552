"""Helpers for joining per-group and global aggregates back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fundmill.frames import existing_columns, to_local
from fundmill.schema import ROW_IDS

BROADCAST_LIMIT_SETTING = "spark.fundmill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024


def with_global_stats(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row, as literals so that chained calls stay cheap."""
    summary_df = df.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    (values,) = summary_df.collect()
    return df.withColumns(
        {
            field.name: F.lit(values[field.name]).cast(field.dataType)
            for field in summary_df.schema
        }
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table with one or a few rows per key to a DataFrame whose join keys may be heavily skewed.

    A lookup within ``spark.fundmill.broadcastLimitBytes`` is broadcast, which avoids shuffling ``df``.
    Otherwise both sides are shuffled, and hot keys are salted to spread them over several tasks.
    Estimating the size scans the lookup, so pass one that is materialised. If the ``count`` of rows
    per key is already available, pass it as ``key_counts`` to avoid recomputing it.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return _salted_join(
        df,
        lookup_df,
        on,
        how,
        df.groupBy(*on).count() if key_counts is None else key_counts,
    )


def join_one_to_one(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join like :func:`join_lookup`, for keys that are unique on both sides and so need no salting."""
    return df.join(with_join_hint(lookup_df), list(on), "left")


def with_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table if it is within the size limit, or else a sort-merge hint."""
    return (
        F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df.hint("merge")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table, measured uncompressed, is within ``spark.fundmill.broadcastLimitBytes``."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    size_exprs += [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    ((size_bytes,),) = df.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    key_counts: DataFrame,
) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ((row_count,),) = key_counts.selectExpr("coalesce(sum(count), 0)").collect()
    rows_per_partition = max(1.0, row_count / num_partitions)
    key_hash = F.xxhash64(*on).alias("_key_hash")
    # Fewer than `num_partitions` keys can exceed the average partition size, which bounds the hot key table.
    num_salts = F.ceil(F.col("count") / rows_per_partition).cast("int")
    hot_keys_df = to_local(
        key_counts.filter(num_salts > 1)
        .groupBy(key_hash)
        .agg(F.max(num_salts).alias("_ways"))
    )

    def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = input_df.select("*", key_hash).join(
            F.broadcast(hot_keys_df), "_key_hash", "left"
        )
        return joined_df.withColumn("_salt", F.expr(salt_sql)).drop(
            "_key_hash", "_ways"
        )

    # Both salt sources spread duplicate rows and are stable across task retries. An ID also allows predicate pushdown.
    id_columns = existing_columns(df, ROW_IDS)
    salt_source = f"hash({id_columns[0]})" if id_columns else "spark_partition_id()"
    salted_df = add_salt(df, f"pmod({salt_source}, coalesce(_ways, 1))")
    replicated_lookup_df = add_salt(
        lookup_df, "explode(sequence(0, coalesce(_ways, 1) - 1))"
    )
    return salted_df.join(replicated_lookup_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
