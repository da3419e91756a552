"""Pack tokenised documents into training sequences with balanced attention cost."""

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.llm.rows import deduplicate_by_id
from fundmill.llm.tokens import encoder_for
from fundmill.llm.workers import ship_library

SEQUENCE_CAPACITY = 4096
POOL_BYTES = 4 << 20

# Per-document overhead added to the text size. Limits the number of short documents in a pool.
_DOCUMENT_OVERHEAD_BYTES = 64


class Piece(NamedTuple):
    """The tokens ``start:start + length`` of a document, placed at ``offset`` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def attention_cost(length: int | np.ndarray, hidden_size: int) -> float | np.ndarray:
    """Return a transformer layer's compute cost for one piece, in units of its linear cost per token.

    The cost is 24 h² per token for the projections and 4 h n² for attention within the piece.
    """
    return length + length * length / (6 * hidden_size)


def pack_balanced(
    lengths: Sequence[int], capacity: int, hidden_size: int
) -> Iterator[Piece]:
    """Pack documents into the minimum number of sequences, greedily balancing attention cost.

    Each document is first split into full-length pieces and a remainder. Pieces are assigned longest
    first to the lowest-cost sequence with enough space. A piece that fits nowhere is split to fill
    the sequence with the most free space, and its remainder is requeued.
    """
    piece_heap = [
        (-min(capacity, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(piece_heap)
    # Pieces only get shorter, so sequences without enough space are deferred, emptiest first, until one fits.
    cost_heap = [
        (0.0, 0, sequence) for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    deferred_heap: list[tuple[int, float, int]] = []
    while piece_heap:
        negative_length, document, start = heapq.heappop(piece_heap)
        length = -negative_length
        while deferred_heap and deferred_heap[0][0] + length <= capacity:
            used, cost, sequence = heapq.heappop(deferred_heap)
            heapq.heappush(cost_heap, (cost, used, sequence))
        while cost_heap and cost_heap[0][1] + length > capacity:
            cost, used, sequence = heapq.heappop(cost_heap)
            heapq.heappush(deferred_heap, (used, cost, sequence))
        if cost_heap:
            cost, used, sequence = heapq.heappop(cost_heap)
        else:
            used, cost, sequence = heapq.heappop(deferred_heap)
            heapq.heappush(
                piece_heap,
                (capacity - used - length, document, start + capacity - used),
            )
            length = capacity - used
        yield Piece(document, start, length, sequence, used)
        if used + length < capacity:
            heapq.heappush(
                cost_heap,
                (cost + attention_cost(length, hidden_size), used + length, sequence),
            )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    hidden_size: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``capacity`` tokens.

    Each document's full text is encoded with the ``tokenizer`` definition and followed by ``end_id``.
    The output columns are the integer document id, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset``, the piece's :func:`attention_cost` as ``cost``, and its token ``ids``
    as little-endian unsigned 32-bit integers.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, which mixes the sources
    and makes the result independent of input partitioning. Each pool is packed by :func:`pack_balanced`
    and needs less than one sequence of padding. Sequence ids are unique but may have gaps.

    Null or empty text is encoded as the single token ``end_id``. Ties in length are broken by
    document id. Rows are deduplicated by id, keeping the greatest text; rows without an id are
    packed under a null id. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer)
    input_df = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("string").alias("text"),
    )
    deduplicated_df = deduplicate_by_id(input_df, "id", "text")
    ((total_bytes,),) = deduplicated_df.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _DOCUMENT_OVERHEAD_BYTES)
    ).collect()
    num_pools = max(1, math.ceil((total_bytes or 0) / pool_bytes))

    def pack_pool(pool: pa.Table) -> pa.Table:
        sorted_pool = pool.sort_by([("id", "ascending"), ("text", "ascending")])
        text_ids, bounds = encoder_for(tokenizer_broadcast.value)(
            sorted_pool["text"].combine_chunks()
        )
        ids = np.insert(text_ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        doc_tokens = np.diff(bounds)
        document, start, length, sequence, offset = np.array(
            [*pack_balanced(doc_tokens.tolist(), capacity, hidden_size)]
        ).T
        piece_starts = bounds[document] + start
        pieces = {
            "id": sorted_pool["id"].take(document),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[document],
            "sequence_id": sequence * num_pools + pool["pool"][0].as_py(),
            "offset": offset,
            "cost": attention_cost(length, hidden_size),
            "ids": [
                ids[begin:end].tobytes()
                for begin, end in zip(piece_starts, piece_starts + length, strict=True)
            ],
        }
        return pa.table(pieces).sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )

    doc_hash = F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text")))
    schema = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"
    grouped_by_pool = deduplicated_df.withColumn(
        "pool", F.pmod(doc_hash, F.lit(num_pools))
    ).groupBy("pool")
    return grouped_by_pool.applyInArrow(pack_pool, schema).withColumnRenamed(
        "id", id_column
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``tokens``, ``cost``, ``piece_offsets`` and padded ``ids``.

    ``piece_offsets`` marks the attention boundaries. A sequence is padded to ``capacity`` unless
    its length is a power of two, which is treated as a separate batch shape.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sum("cost").alias("cost"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    pad_length = (
        F.when(F.bit_count("tokens") == 1, 0)
        .otherwise(capacity - F.col("tokens"))
        .cast("int")
    )
    padded_ids = F.concat(
        token_ids,
        F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length)),
    )
    offsets = F.col("pieces.offset").alias("piece_offsets")
    return sequences_df.select(
        "sequence_id", "tokens", "cost", offsets, padded_ids.alias("ids")
    )
