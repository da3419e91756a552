"""Upserts and deletes on plain Parquet, without rewriting the table for every batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fundmill.errors import MissingInputError
from fundmill.files import list_directory, size_in_bytes
from fundmill.frames import union_all
from fundmill.sources.tables import is_committed, read_table, read_tables, write_table

# Version folder types: a single delta, all deltas since the last snapshot compacted, or a full snapshot.
_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"

# Maximum number of key ranges that a lookup pushes down to the scan.
_MAX_KEY_RANGES = 64


class KeyedTable:
    """A versioned merge-on-read table: a full snapshot plus a delta of changed rows for each later version.

    Earlier versions are immutable and uncommitted ones are ignored, so a failed write leaves the
    table unchanged. Rewriting a version overwrites it, which makes batch replays idempotent.

    To limit read amplification, every ``compact_after`` deltas are compacted into one. The snapshot is
    rewritten only once they reach a quarter of its size, so small batches stay cheap on a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 10,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_after = compact_after

    @property
    def version(self) -> int | None:
        """The latest committed version, or ``None`` if there is none."""
        snapshots, deltas = self._current()
        return max(map(_parse_version, snapshots + deltas), default=None)

    def replace(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as a full snapshot, preserving row order. Sort it by key to minimise lookup reads."""
        write_table(df, self._folder(version, _SNAPSHOT))

    def upsert(
        self, df: DataFrame, version: int, delete_where: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``delete_where`` delete their key."""
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        delta = df.withColumns(
            {"_version": F.lit(version).cast("bigint"), "_deleted": is_deleted}
        )
        write_table(delta, self._folder(version, _CHANGES))

        snapshots, deltas = self._current()
        if len(deltas) >= max(self.compact_after, 2):
            if 4 * self._size(deltas) >= self._size(snapshots):
                self.replace(self.read().orderBy(self.keys), version)
            else:
                compacted = self._latest(read_tables(self.spark, deltas)).orderBy(
                    self.keys
                )
                write_table(compacted, self._folder(version, _MERGED))

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        df = self._resolve(*self._current())
        if df is None:
            raise MissingInputError(f"There is no finished table at {self.path}.")
        return df

    def changes(self, version: int) -> DataFrame:
        """Return the rows passed to :meth:`upsert` for ``version``."""
        return read_table(self.spark, self._folder(version, _CHANGES)).drop(
            "_version", "_deleted"
        )

    def lookup(self, keys: DataFrame, before: int) -> DataFrame | None:
        """Return the rows for ``keys`` prior to version ``before``, or ``None`` if the table did not exist yet.

        If the first key column is an integer, range predicates are pushed down to skip row groups and pages.
        """
        return self._resolve(*self._current(before), keys.select(self.keys))

    def superseded(self) -> list[str]:
        """List the folders a retention job can delete without affecting reads or a replay of the latest version."""
        if (latest_version := self.version) is None:
            return []
        snapshots, deltas = self._current(before=latest_version)
        older_folders = [
            folder
            for folder in self._folders()
            if _parse_version(folder) < latest_version
        ]
        return [folder for folder in older_folders if folder not in snapshots + deltas]

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}-{kind}"

    def _folders(self) -> list[str]:
        names = list_directory(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.endswith((_CHANGES, _MERGED, _SNAPSHOT))
        ]

    def _size(self, folders: Sequence[str]) -> int:
        return sum(size_in_bytes(self.spark, folder) for folder in folders)

    def _current(self, before: int | None = None) -> tuple[list[str], list[str]]:
        """Return the latest committed snapshot folder, if any, and the delta folders written after it."""
        deltas = []
        for folder in reversed(self._folders()):
            is_snapshot = folder.endswith(_SNAPSHOT)
            is_compacted = (
                bool(deltas) and deltas[-1].endswith(_MERGED) and not is_snapshot
            )
            is_too_new = before is not None and _parse_version(folder) >= before
            if is_compacted or is_too_new or not is_committed(self.spark, folder):
                continue
            if is_snapshot:
                return [folder], deltas
            deltas.append(folder)
        return [], deltas

    def _latest(self, changes: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*changes.columns), "_version")
        return changes.groupBy(self.keys).agg(latest_row.alias("row")).select("row.*")

    def _resolve(
        self,
        snapshots: Sequence[str],
        deltas: Sequence[str],
        lookup_keys: DataFrame | None = None,
    ) -> DataFrame | None:
        key_predicate = (
            "true"
            if lookup_keys is None
            else _build_key_range_predicate(lookup_keys, self.keys[0])
        )

        def read_filtered(folders: Sequence[str]) -> DataFrame:
            df = read_tables(self.spark, folders).filter(key_predicate)
            return (
                df
                if lookup_keys is None
                else df.join(lookup_keys, self.keys, "left_semi").select(df.columns)
            )

        if not deltas:
            return read_filtered(snapshots) if snapshots else None
        changed = read_filtered(deltas)
        latest = self._latest(changed) if len(deltas) > 1 else changed
        unchanged = (
            [read_filtered(snapshots).join(changed, self.keys, "left_anti")]
            if snapshots
            else []
        )
        return union_all(
            [latest.filter("NOT _deleted").drop("_version", "_deleted"), *unchanged]
        )


def _build_key_range_predicate(keys: DataFrame, name: str) -> str:
    """Build a compact SQL predicate covering all values of a key column. It is selective for few or clustered keys."""
    if not isinstance(keys.schema[name].dataType, IntegralType):
        return "true"
    ((min_key, max_key),) = keys.agg(F.min(name), F.max(name)).collect()
    if min_key is None:
        return "false"
    bucket = F.expr(f"`{name}` DIV {(max_key - min_key) // (_MAX_KEY_RANGES - 1) + 1}L")
    ranges = sorted(
        keys.dropna(subset=name).groupBy(bucket).agg(F.min(name), F.max(name)).collect()
    )
    return " OR ".join(
        f"`{name}` >= {low} AND `{name}` <= {high}" for _, low, high in ranges
    )


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition("-")[0])
