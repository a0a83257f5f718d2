"""Inputs: stored tables, text lines, topic logs and a counter sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .lines import count_lines, read_lines, stream_lines, write_lines
from .tables import read_table, stream_folder, stream_table, table_path
from .topics import drop_replays, from_offsets, from_time, select_topics


def sequence(spark: SparkSession, n: int, stream_rows_per_second: int | None = None) -> DataFrame:
    """The counter 1, 2, 3, ... as ``v bigint``.

    In batch it is ``spark.range``; as a stream it is the ``rate`` source
    shifted to start at 1.
    """
    if stream_rows_per_second is None:
        return spark.range(1, n + 1).select(F.col("id").alias("v"))
    rate = (spark.readStream.format("rate")
            .option("rowsPerSecond", stream_rows_per_second).load())
    return rate.select((F.col("value") + 1).alias("v"), F.col("timestamp"))


__all__ = [
    "count_lines", "drop_replays", "from_offsets", "from_time", "read_lines", "read_table",
    "select_topics", "sequence", "stream_folder", "stream_lines", "stream_table",
    "table_path", "write_lines",
]
