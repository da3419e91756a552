"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fundmill.files import create_temp_dir, temporary_folder

# Codec for text-heavy scratch tables, which Spark's default codec compresses much less effectively.
TEXT_COMPRESSION = "zstd"

_app_dirs: dict[str, str] = {}
_app_dirs_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundmill-"))
    return sc.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory. It is deleted when the application ends."""
    app_id = spark.sparkContext.applicationId
    with _app_dirs_lock:
        if app_id not in _app_dirs:
            _app_dirs[app_id] = create_temp_dir(spark, _get_shared_dir(spark))
    return _app_dirs[app_id]


def _get_current_dir(spark: SparkSession) -> str:
    return _scope.get() or get_application_dir(spark)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is valid until the application, or the enclosing :func:`scratch_scope`, ends."""
    return f"{_get_current_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block on exit. Use for work whose results are persisted elsewhere."""
    with temporary_folder(spark, _get_current_dir(spark)) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialise(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once and return it with its lineage truncated.

    Parquet is used instead of ``checkpoint()`` so that later scans benefit from column pruning
    and the optimiser knows the actual size. ``compression`` overrides the session's codec.
    """
    return _write_and_read_back(df, scratch_path(df.sparkSession, "table"), compression)


def materialise_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialise` the result of ``build_df`` and delete its intermediate scratch data."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_and_read_back(build_df(), path)


def _write_and_read_back(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
