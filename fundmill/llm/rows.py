"""Row selection helpers: deduplication by id, holdout folds and deterministic sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.operators.joins import with_join_hint
from fundmill.scratch import materialise


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Keep the row with the greatest ``content_column`` for each id. Rows with a null id are deduplicated by content.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    id_counts = df.groupBy(F.col(id_column).alias("id")).agg(F.count("*").alias("rows"))
    duplicate_ids = materialise(id_counts.filter("rows > 1").select("id"))
    if duplicate_ids.isEmpty():
        return df
    lookup_df = with_join_hint(duplicate_ids)
    join_condition = df[id_column].eqNullSafe(lookup_df["id"])
    null_id_digest = F.when(
        F.col(id_column).isNull(), F.sha2(F.to_json(F.struct(content_column)), 256)
    )
    preferred_row = F.max_by(
        F.struct("*"), F.struct(content_column, F.xxhash64(F.to_json(F.struct("*"))))
    )
    deduplicated_df = (
        df.join(lookup_df, join_condition, "semi")
        .groupBy(id_column, null_id_digest)
        .agg(preferred_row)
        .toDF("id", "digest", "row")
    )
    return df.join(lookup_df, join_condition, "anti").union(
        deduplicated_df.select("row.*")
    )


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``num_folds``, equals ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col(id_column).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def deterministic_sample(df: DataFrame, key_column: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hash of a unique key, stable across runs and partitionings.

    Rows are prefiltered by a hash threshold so the final task processes little more than ``max_rows`` rows.
    """
    key_hash = F.pmod(F.xxhash64(key_column), F.lit(1 << 40))
    sample_fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / (1 << 40) < sample_fraction)
        .orderBy(key_hash, key_column)
        .limit(max_rows)
    )
