"""Read and write tables as folders of Parquet or CSV files with schema metadata.

The metadata file ``_table.json`` is written after the data. It preserves column types for CSV
and acts as a commit marker: a folder without it is never treated as a complete table.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundmill.errors import MissingInputError
from fundmill.files import exists, list_directory, read_json, write_json

_METADATA_FILE = "_table.json"

# RFC 4180: quotes are escaped by doubling, and whitespace and line breaks inside a field are preserved.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With the default charToEscapeQuoteEscaping, the parser drops NUL characters from quoted fields.
CSV_READ_OPTIONS = {**_CSV_DIALECT, "charToEscapeQuoteEscaping": '"'}

_WRITE_OPTIONS = {"parquet": {}, "csv": {**_CSV_DIALECT, "lineSep": "\n"}}
_READ_OPTIONS = {
    "parquet": {},
    # With a nullValue that never occurs in the data, an empty field reads as null while "" stays an empty string.
    "csv": {
        **CSV_READ_OPTIONS,
        "lineSep": "\n",
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
}


def input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table, ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    path = f"{data_dir}/{name}.parquet"
    if not exists(spark, path):
        raise MissingInputError(f"The input table {name} is not at {path}.")
    return path


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without enforcing a schema."""
    return spark.read.parquet(input_path(spark, data_dir, name))


def write_table(
    df: DataFrame, path: str, file_format: str = "parquet", **options: int | str
) -> None:
    """Write ``df`` as ``parquet`` or ``csv``. Overwrites an existing table, but raises if ``path`` holds other data."""
    _check_safe_to_overwrite(df.sparkSession, path, "part-")
    df.write.format(file_format).options(**_WRITE_OPTIONS[file_format], **options).mode(
        "overwrite"
    ).save(path)
    _write_metadata(df, path, file_format)


def write_divided(
    df: DataFrame, folder: str, table: Column, layouts: Mapping[str, Sequence[str]]
) -> None:
    """Partition ``df`` by ``table`` in one pass, writing each partition as a Parquet table at :func:`split_table_path`.

    ``layouts`` maps table names to their columns. Overwrites existing tables, but raises if ``folder`` holds other data.
    """
    _check_safe_to_overwrite(
        df.sparkSession, folder, *(f"table={name}" for name in layouts)
    )
    writer = (
        df.withColumn("table", table)
        .write.partitionBy("table")
        .option("partitionOverwriteMode", "static")
    )
    writer.mode("overwrite").parquet(folder)
    for name, columns in layouts.items():
        _write_metadata(df.select(*columns), split_table_path(folder, name), "parquet")


def split_table_path(folder: str, name: str) -> str:
    """Return the partition path of a table written by :func:`write_divided`."""
    return f"{folder}/table={name}"


def _check_safe_to_overwrite(
    spark: SparkSession, path: str, *allowed_prefixes: str
) -> None:
    if not is_committed(spark, path):
        if unexpected := [
            name
            for name in list_directory(spark, path)
            if not name.startswith((*allowed_prefixes, "_", "."))
        ]:
            raise FileExistsError(
                f"{path} is not a table and will not be replaced: it holds {unexpected[:3]}."
            )


def _write_metadata(df: DataFrame, path: str, file_format: str) -> None:
    write_json(
        df.sparkSession,
        f"{path}/{_METADATA_FILE}",
        {"format": file_format, "schema": df.schema.jsonValue()},
    )


def table_format(spark: SparkSession, path: str) -> str | None:
    """Return the file format of the committed table at ``path``, or ``None`` if there is none."""
    metadata = read_json(spark, f"{path}/{_METADATA_FILE}")
    return metadata["format"] if metadata else None


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`write_table` completed at ``path``."""
    return table_format(spark, path) is not None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table`, preserving its types and values."""
    return read_tables(spark, [path])


def read_tables(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read several committed tables into one DataFrame, using the format and schema of the first."""
    metadata = read_json(spark, f"{paths[0]}/{_METADATA_FILE}")
    if metadata is None:
        raise MissingInputError(f"There is no finished table at {paths[0]}.")
    file_format = metadata["format"]
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    return reader.schema(StructType.fromJson(metadata["schema"])).load(list(paths))


def write_and_read_back(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``df`` as a table and return a DataFrame that reads from it."""
    write_table(df, path, file_format)
    return read_table(df.sparkSession, path)
