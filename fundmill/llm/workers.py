"""Run NumPy kernels over text columns in Spark tasks, with bounded memory."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fundmill.files import write_bytes
from fundmill.frames import with_optimiser_barrier
from fundmill.scratch import get_application_dir

# Bytes of text per kernel call. A kernel's intermediate arrays are tens of times larger.
CHUNK_BYTES = 1 << 20

# Bytes of text per Arrow batch sent from Spark to Python. Both sides hold several copies outside the JVM heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including replacements for lost executors."""
    path = f"{get_application_dir(spark)}/fundmill-sources.zip"
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if path in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(path)


def apply_text_kernel(
    spark: SparkSession,
    kernel: Callable[[list[str]], pa.Array],
    text_column: str,
    result_type: str,
) -> Column:
    """Apply ``kernel`` to each full text through an Arrow UDF. Nulls are treated as empty strings.

    Texts of similar length are passed together, in chunks of about :data:`CHUNK_BYTES` or a single
    larger text. If the session has no Arrow batch size configured, it is set to :data:`BATCH_BYTES`.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    @F.arrow_udf(result_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        order = np.argsort(sizes, kind="stable")
        results = [
            kernel(to_python_strings(texts.take(order[chunk])))
            for chunk in chunk_by_size(sizes[order])
        ]
        return pa.concat_arrays(results).take(np.argsort(order))

    return with_optimiser_barrier(apply_kernel(F.col(text_column).cast("string")))


def chunk_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def to_python_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Convert to Python strings, mapping nulls to empty strings and invalid UTF-8 to the replacement character."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def build_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an array of struct lists, where list ``i`` holds entries ``offsets[i]:offsets[i + 1]`` of the fields."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), build_struct_array(**fields)
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
