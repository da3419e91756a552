"""Streaming ingestion of fund CSV files from a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundmill.errors import MissingInputError
from fundmill.files import list_directory
from fundmill.scratch import scratch_scope
from fundmill.sources.deliveries import blocks_to_delivery
from fundmill.sources.tables import split_table_path, is_committed, read_tables
from fundmill.stages.cleaning import FUNDS_TABLE, QUARANTINE_TABLE, ingest_delivery
from fundmill.streaming.feeds import read_csv_file_stream
from fundmill.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Appends each new file's valid records to a typed table and quarantines its invalid lines.

    The input is a stream from ``read_csv_file_stream`` or a stream of numbered lines, with whole files per micro-batch.
    Each file is parsed using its own header, so the job is stateless across micro-batches.
    """

    def source(self, landing: str, files_per_batch: int | None = None) -> DataFrame:
        return read_csv_file_stream(self.spark, landing, files_per_batch)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [self._for_each_batch(stream, self._ingest)]

    def read(self) -> DataFrame:
        return self._read_batches(FUNDS_TABLE)

    def quarantined(self) -> DataFrame:
        """Return the lines quarantined so far, with file name, line number and rejection reason."""
        return self._read_batches(QUARANTINE_TABLE)

    def _ingest(self, batch_df: DataFrame, version: int) -> None:
        with scratch_scope(self.spark):
            lines_df = (
                batch_df
                if "line_no" in batch_df.columns
                else blocks_to_delivery(batch_df)
            )
            ingest_delivery(lines_df, f"{self.folder}/records/{version:010d}")

    def _read_batches(self, table: str) -> DataFrame:
        batches_dir = f"{self.folder}/records"
        paths = [
            split_table_path(f"{batches_dir}/{name}", table)
            for name in list_directory(self.spark, batches_dir)
        ]
        # Batches are written sequentially, so only the last one can be uncommitted.
        if paths and not is_committed(self.spark, paths[-1]):
            paths.pop()
        if not paths:
            raise MissingInputError(
                f"No batch has been ingested into {self.folder} yet."
            )
        return read_tables(self.spark, paths)
