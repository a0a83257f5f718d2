"""Stored tables, read in batch or replayed as a stream.

A table is one Parquet file or folder named ``<name>.parquet`` inside a
tables folder.  Reads are lazy, so column pruning and filter pushdown reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files.

    A stored table may be a single Parquet file; a file stream needs a
    folder, so a single file is streamed through its parent folder with a
    glob filter on its name.  The schema is taken from the batch reader so
    the stream never infers it.
    """
    path = table_path(tables_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    base = path.rstrip("/").rsplit("/", 1)
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + base[-1]):
        # the table is one file: stream its folder, keeping only that file
        return reader.option("pathGlobFilter", base[-1]).parquet(base[0] or "/")
    return reader.parquet(path)


def stream_folder(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file that lands in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
