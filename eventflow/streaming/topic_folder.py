"""A topic kept as a folder: records with partitions and offsets, appended by micro-batches.

The folder holds what a Kafka topic would: a reader gets Kafka's record columns
and headers, and a writer gives keys, values and headers.  Each batch writes its
records and the partitions' new ends; delivering a batch again writes the same
records at the same offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import row_numbers
from .tables import StoredTable

RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                 "timestampType int, headers array<struct<key: string, value: binary>>")


@dataclass(frozen=True)
class TopicFolder:
    """Topic ``topic`` with ``partitions`` partitions, kept at ``path``."""

    path: str
    topic: str
    partitions: int = 8

    def append(self, records: DataFrame, batch_id: int, order: Sequence[str]) -> None:
        """Append ``key, value, timestamp, headers``; ``order`` names columns that order the records uniquely.

        Records with the same key go to the same partition; those without one are spread.
        The last of the ``order`` columns is a whole number.
        """
        spark = records.sparkSession
        ends = StoredTable(f"{self.path}/ends", "partition int, end long")
        spread = F.when(F.col("key").isNull(), F.xxhash64(*order)).otherwise(F.xxhash64("key"))
        placed = records.withColumn("partition", F.pmod(spread, F.lit(self.partitions)).cast("int")).persist()
        try:
            before = ends.rows_before(spark, batch_id)
            numbered = row_numbers(placed, order, "_number", keys=["partition"])
            out = numbered.join(F.broadcast(before), "partition", "left").select(
                "key", "value", F.lit(self.topic).alias("topic"), "partition",
                (F.coalesce("end", F.lit(0)) + F.col("_number") - 1).alias("offset"), "timestamp",
                F.lit(0).alias("timestampType"), "headers", F.lit(batch_id).alias("batch"))
            (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
             .parquet(f"{self.path}/records"))
            added = placed.groupBy("partition").agg(F.count(F.lit(1)).alias("end"))
            ends.upsert(added, batch_id, F.lit(0), lambda rows: rows.groupBy("partition").agg(F.sum("end").alias("end")))
        finally:
            placed.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """All records of the topic."""
        return spark.read.schema(RECORD_SCHEMA).parquet(f"{self.path}/records")

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """The records as a stream.

        A batch that was delivered again replaces its files; their records then
        arrive once more, at the same offsets, and the old files may be gone.
        """
        reader = spark.readStream.schema(RECORD_SCHEMA).option("ignoreMissingFiles", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{self.path}/records")
