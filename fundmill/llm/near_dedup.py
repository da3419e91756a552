"""Near-duplicate document detection using min-max hashing, with every link verified on the full shingle sets.

Candidate pairs within a bucket are never materialised. Documents with identical shingle sets are
collapsed to one representative. Each bucket is keyed by its smallest id, the *hub*, and all buckets
with the same hub form a *star*, so a document is shuffled to a few stars instead of to every bucket.
Stars are split into tiles of bounded size, and each tile returns only links that merge components.
A second pass compares members of large stars that are still disconnected across tiles, skipping
pairs that an exact bound rules out.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.llm.components import connected_components
from fundmill.llm.rows import deduplicate_by_id
from fundmill.llm.shingles import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    shingle_sets,
    sketch,
    find_spanning_links,
)
from fundmill.llm.words import lengths_to_offsets
from fundmill.llm.workers import to_python_strings, build_list_array, apply_text_kernel
from fundmill.operators.joins import join_lookup, with_join_hint
from fundmill.scratch import materialise, materialise_result

DEFAULT_SIMILARITY = SimilarityConfig()
MAX_BLOCK_SHINGLES = 1_000_000

# Fixed per-document overhead added to its shingle count. This limits the number of short documents in a block.
_DOCUMENT_WEIGHT = 250
# Target number of documents per block, used when extra blocks cause little additional replication.
_SMALL_BLOCK_SIZE = 256
_NUM_SECTIONS = 4


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text: str = "text",
    block_shingles: int = MAX_BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per document with its integer id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Text
    is split on ASCII whitespace, with A to Z lowercased; a text shorter than one shingle is treated
    as a single shingle. Null, empty and whitespace-only texts are never linked. Rows with a null id
    are never linked and are kept with a null component. Rows are deduplicated by id, keeping the
    greatest text. Texts are never truncated, other columns are ignored, and empty input produces
    empty output. ``block_shingles`` limits the memory used per comparison and does not affect the result.
    """
    texts = deduplicate_by_id(_texts(docs, id_column, text), "id", "text")
    return _find_components(texts, similarity, block_shingles).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, deduplicated by id and with all input columns."""
    unique_df = deduplicate_by_id(docs, id_column, text)
    components_df = _find_components(
        _texts(unique_df, id_column, text), similarity, MAX_BLOCK_SHINGLES
    )
    duplicate_ids_df = with_join_hint(
        components_df.filter("root IS NOT NULL").select("id")
    )
    return unique_df.join(
        duplicate_ids_df, unique_df[id_column] == duplicate_ids_df["id"], "anti"
    )


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("string").alias("text"),
    )


def _find_components(
    texts: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return ``(id, size, root)`` per document, where ``root`` is null for the smallest id in each component."""
    spark = texts.sparkSession

    def build() -> DataFrame:
        sketch_col = apply_text_kernel(
            spark, partial(sketch, similarity=similarity), "text", SKETCH_SCHEMA
        )
        sketches_df = materialise(
            texts.select("id", sketch_col.alias("sketch")).select("id", "sketch.*")
        )
        valid_df = sketches_df.filter("size > 0 AND id IS NOT NULL")
        exact_duplicates_df = _copies(valid_df)
        members = _find_star_members(
            valid_df.join(with_join_hint(exact_duplicates_df), "id", "anti")
        )
        large_stars_df = _find_large_stars(members, block_shingles)

        roots_df = connected_components(
            exact_duplicates_df.union(
                _confirm(
                    texts, _build_intra_block_tiles(members, large_stars_df), similarity
                )
            )
        )
        if not large_stars_df.isEmpty():
            large_star_members_df = join_lookup(
                members, large_stars_df.select("hub"), ["hub"], "inner"
            )
            tiles = _build_cross_block_tiles(
                _find_link_candidates(
                    texts, large_star_members_df, roots_df, similarity
                ),
                block_shingles,
            )
            roots_df = connected_components(
                roots_df.union(_confirm(texts, tiles, similarity))
            )
        return sketches_df.select("id", "size").join(
            with_join_hint(roots_df), "id", "left"
        )

    return materialise_result(spark, build)


def _find_duplicate_rows(df: DataFrame, key: str, min_id_column: str) -> DataFrame:
    """Return the rows whose key occurs more than once, adding the key's smallest id as ``min_id_column``."""
    duplicate_keys_df = materialise(
        df.groupBy(key)
        .agg(F.min("id").alias(min_id_column), F.count("*").alias("count"))
        .filter("count > 1")
    )
    return join_lookup(
        df,
        duplicate_keys_df.drop("count"),
        [key],
        "inner",
        key_counts=duplicate_keys_df,
    )


def _copies(sketches_df: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for documents with the same shingle set as a document with a smaller id."""
    duplicates_df = _find_duplicate_rows(
        sketches_df.select("id", "digest"), "digest", "root"
    )
    return materialise(duplicates_df.filter("id > root").select("id", "root"))


def _find_star_members(sketches_df: DataFrame) -> DataFrame:
    """Return ``(hub, id, weight)`` for documents that share a bucket with another document."""
    weight = (F.col("size") + _DOCUMENT_WEIGHT).alias("weight")
    buckets_df = sketches_df.select("id", weight, F.explode("buckets").alias("bucket"))
    return materialise(
        _find_duplicate_rows(buckets_df, "bucket", "hub")
        .select("hub", "id", "weight")
        .distinct()
    )


def _find_large_stars(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return ``(hub, blocks)`` for stars that the first pass must split into multiple blocks."""
    return materialise(
        members.groupBy("hub")
        .agg(_block_count_agg(block_shingles, _SMALL_BLOCK_SIZE))
        .filter("blocks > 1")
    )


def _block_count_agg(block_shingles: int, block_documents: Column | int) -> Column:
    """Build the ``blocks`` aggregate: the number of blocks a group needs to meet the shingle and document limits."""
    required_blocks = F.greatest(
        F.sum("weight") / block_shingles, F.count("*") / block_documents
    )
    return F.ceil(required_blocks).cast("int").alias("blocks")


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.hash("id", "hub"), blocks)


def _build_intra_block_tiles(
    members: DataFrame, large_stars_df: DataFrame
) -> DataFrame:
    """Assign each member to one block of its star, replicating the hub to all blocks so similar blocks get connected."""
    block_counts_df = join_lookup(members, large_stars_df, ["hub"]).fillna(
        {"blocks": 1}
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_blocks = F.when(F.col("id") == F.col("hub"), all_blocks).otherwise(
        F.array(_assign_block(F.col("blocks")))
    )
    assignments_df = block_counts_df.select(
        "hub", "id", F.explode(assigned_blocks).alias("low")
    )
    return assignments_df.selectExpr("hub", "low", "low AS high", "id", "id AS label")


def _find_link_candidates(
    texts: DataFrame,
    members: DataFrame,
    roots_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``(hub, id, weight, label, size, reach)`` for members of large stars that could still gain a link.

    A new link merges two components, so it depends on shingles that occur in more than one
    component. The number of such shingles in a document gives an upper bound on the size of any new
    match, which is stored as ``reach``.
    """
    labelled_df = join_lookup(members, roots_df, ["id"]).select(
        "hub", "id", "weight", F.coalesce("root", "id").alias("label")
    )
    multi_label_hubs_df = _find_multi_label_keys(labelled_df, "hub")
    unresolved_df = materialise(
        join_lookup(
            labelled_df,
            multi_label_hubs_df.select("hub"),
            ["hub"],
            "inner",
            key_counts=multi_label_hubs_df,
        )
    )
    labels_df = materialise(unresolved_df.select("id", "label").distinct())
    shared_counts_df = join_lookup(
        unresolved_df,
        _count_shared_shingles(texts.join(with_join_hint(labels_df), "id"), similarity),
        ["id"],
        "inner",
    )
    size = F.col("weight") - _DOCUMENT_WEIGHT
    percent = similarity.percent
    max_match_size = F.expr(f"{100 + percent} * shared div {percent}") - size
    candidates_df = shared_counts_df.filter(100 * F.col("shared") >= percent * size)
    return materialise(
        candidates_df.select(
            *unresolved_df.columns, size.alias("size"), max_match_size.alias("reach")
        )
    )


def _find_multi_label_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, count)`` for keys with more than one distinct label."""
    key_stats_df = df.groupBy(key).agg(
        F.count("*").alias("count"), (F.min("label") < F.max("label")).alias("several")
    )
    return materialise(key_stats_df.filter("several").drop("several"))


def _count_shared_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(id, shared)``, counting each text's shingles that also occur under another label. Zero counts are omitted."""

    def extract_shingles(batch: list[str]) -> pa.Array:
        hash_sets = shingle_sets(batch, similarity.shingle_words)
        return build_list_array(
            lengths_to_offsets([len(hashes) for hashes in hash_sets]),
            shingle=np.concatenate(hash_sets).view(np.int64),
        )

    shingles_col = apply_text_kernel(
        texts.sparkSession, extract_shingles, "text", "array<struct<shingle: long>>"
    )
    occurrences_df = texts.select("id", "label", shingles_col.alias("shingles")).select(
        "id", "label", F.inline("shingles")
    )
    shared_keys_df = _find_multi_label_keys(occurrences_df, "shingle")
    shared_df = join_lookup(
        occurrences_df.drop("label"),
        shared_keys_df.select("shingle"),
        ["shingle"],
        "inner",
        key_counts=shared_keys_df,
    )
    return materialise(shared_df.groupBy("id").agg(F.count("*").alias("shared")))


def _build_cross_block_tiles(
    candidates_df: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles that cover every pair of candidates in a star, except pairs that cannot add a link.

    Two bit flags (``marks``) split a star into four sections, and members that share a flag are not
    compared. The first flags members of the largest component by weight. These are already
    connected, so any number of close copies is handled cheaply. The second flags members that can
    only match smaller documents and therefore cannot match each other, which handles any number of
    pages sharing a template. A member also skips sections ruled out by their ``size`` or ``reach``.
    """
    components_df = candidates_df.groupBy("hub", "label").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("count")
    )
    largest = F.max(F.struct("weight", "label", "count"))
    largest_components_df = components_df.groupBy("hub").agg(
        largest["label"].alias("main"),
        (F.sum("count") - largest["count"]).alias("strays"),
    )
    flags = F.expr("int(label = main) + 2 * int(reach < size)")
    flagged_df = join_lookup(
        candidates_df, materialise(largest_components_df), ["hub"], "inner"
    ).withColumn("marks", flags)
    # Members outside the largest component (`strays`) are replicated per block, so smaller blocks would be mostly replicas.
    num_blocks = _block_count_agg(
        block_shingles, F.greatest(F.max("strays"), F.lit(_SMALL_BLOCK_SIZE))
    )
    section_stats = F.struct(
        "marks", num_blocks, F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    sections_df = flagged_df.groupBy("hub", "marks").agg(section_stats.alias("section"))
    layouts_df = sections_df.groupBy("hub").agg(
        F.collect_list("section").alias("sections")
    )

    def can_link(section: Column) -> Column:
        is_size_compatible = (section["size"] <= F.col("reach")) & (
            F.col("size") <= section["reach"]
        )
        return is_size_compatible & (section["marks"].bitwiseAND(F.col("marks")) == 0)

    def get_block_ids(section: Column) -> Column:
        return F.sequence(
            section["marks"],
            _NUM_SECTIONS * section["blocks"] - 1,
            F.lit(_NUM_SECTIONS),
        )

    own_section = F.filter(
        "sections", lambda section: section["marks"] == F.col("marks")
    )[0]
    own_block = F.col("marks") + _NUM_SECTIONS * _assign_block(own_section["blocks"])
    candidate_blocks = F.flatten(
        F.transform(F.filter("sections", can_link), get_block_ids)
    )
    with_layout_df = join_lookup(flagged_df, materialise(layouts_df), ["hub"], "inner")
    assignments_df = with_layout_df.select(
        "hub",
        "id",
        "label",
        own_block.alias("own"),
        F.explode(candidate_blocks).alias("other"),
    )
    return assignments_df.selectExpr(
        "hub", "least(own, other) AS low", "greatest(own, other) AS high", "id", "label"
    )


def _confirm(
    texts: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join texts to their tiles, repartition by tile, and return the verified links between labels."""
    tile_key = ["hub", "low", "high"]
    tile_texts_df = texts.join(with_join_hint(materialise(tiles)), "id").select(
        *tile_key, "label", "text"
    )
    partitioned_df = tile_texts_df.repartition(*tile_key).sortWithinPartitions(
        *tile_key
    )
    return partitioned_df.mapInArrow(
        partial(_link_tiles, similarity=similarity), "id long, root long"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            *numeric_columns, texts = batch.columns
            yield from zip(
                *(column.to_pylist() for column in numeric_columns),
                to_python_strings(texts),
                strict=True,
            )

    def iter_links() -> Iterator[tuple[int, int]]:
        for _, tile_rows in groupby(iter_rows(), itemgetter(0, 1, 2)):
            *_, labels, texts = zip(*tile_rows, strict=True)
            yield from find_spanning_links(labels, texts, similarity)

    for link_batch in batched(iter_links(), 10_000):
        yield pa.record_batch(list(np.array(link_batch).T), names=["id", "root"])
