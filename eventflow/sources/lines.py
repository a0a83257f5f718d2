"""Newline-delimited UTF-8 text, one row per line.

Lines are separated by ``\\n`` only; a carriage return right before the
newline belongs to the separator, any other carriage return stays in the
line.  The same reader serves batch and streaming (a folder that files land
in replaces a socket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# a task sorts the lines of one file, so their number must not grow with the input
LINES_PER_FILE = 1_000_000


def _strip_cr(value: Column) -> Column:
    return F.regexp_replace(value, r"\r\z", "")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Batch read of text files as ``value string``, one row per line."""
    df = spark.read.option("lineSep", "\n").text(path)
    return df.select(_strip_cr(F.col("value")).alias("value"))


def stream_lines(spark: SparkSession, folder: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the text files that land in ``folder``."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(_strip_cr(F.col("value")).alias("value"))


def count_lines(lines: DataFrame) -> DataFrame:
    """Number of lines per distinct line text: ``value, n``."""
    return lines.groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def write_lines(df: DataFrame, path: str, order_by: str, files: int | None = None) -> None:
    """Write column ``value`` as text in ``files`` files, in ``order_by`` order.

    Without ``files``, the rows are counted first: there are at least two
    files, and one more for every million rows.
    Range partitioning keeps each file a contiguous run of the order, and the
    sort within each partition keeps the lines of a file in order.
    """
    files = files or 2 + df.count() // LINES_PER_FILE
    (df.repartitionByRange(files, order_by)
       .sortWithinPartitions(order_by)
       .select("value")
       .write.mode("errorifexists").option("lineSep", "\n").text(path))
