"""Student records published to a topic, and a roster of all students kept from it.

The publisher and the consumer are separate streams, each with its own
checkpoint.  A published record carries the position of its source record in a
header, so the consumer counts every source record once, even where the
publisher or the consumer did some work again after a stop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import decode_students, encode_student, is_decoded
from ..functions.student import to_record
from .replays import SeenPositions
from .sinks import Sink
from .tables import StoredTable, hashed
from .topic_folder import TopicFolder

SOURCE = "source"
ROSTER_COLUMNS = ["name", "records", "first_timestamp", "last_timestamp", "sex", "age"]


def source_header(topic: str = "topic", partition: str = "partition", offset: str = "offset"):
    """The record header that names a source record: its topic, partition and offset as JSON."""
    position = F.to_json(F.array(*[F.col(c).cast("string") for c in (topic, partition, offset)]))
    return F.array(F.struct(F.lit(SOURCE).alias("key"), position.cast("binary").alias("value")))


def with_source(records: DataFrame) -> DataFrame:
    """Add the source position that :func:`source_header` wrote."""
    header = F.filter("headers", lambda h: h.key == SOURCE)[0]["value"].cast("string")
    position = F.from_json(header, "array<string>")
    return records.select("*", position[0].alias("source_topic"), position[1].cast("int").alias("source_partition"),
                          position[2].cast("long").alias("source_offset"))


def publisher_sink(output: TopicFolder, memory_path: str) -> Sink:
    """Publish the students of a topic log that have a name and a time, as JSON records keyed by name."""
    def publish(log: DataFrame, batch_id: int) -> None:
        found = decode_students(log.withColumnRenamed("timestamp", "record_time")).where(
            is_decoded(F.col("status")) & F.col("name").isNotNull() & F.col("timestamp").isNotNull())
        tuples = found.select("name", "age", "sex", "timestamp", "record_time", "topic", "partition", "offset")
        records = to_record(tuples, keep=["record_time", "topic", "partition", "offset"])
        output.append(records.select(
            F.col("name").cast("binary").alias("key"),
            encode_student(F.col("name"), F.col("timestamp"), F.col("sex"), F.col("age")).alias("value"),
            F.col("record_time").alias("timestamp"), source_header().alias("headers"),
            F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset")), batch_id, ["source_topic", "source_partition", "source_offset"])

    return SeenPositions(memory_path).first_only(publish)


@dataclass(frozen=True)
class Roster:
    """One stored row per student name at ``path``: how many records, their first and last time, the last values."""

    path: str

    @property
    def _table(self) -> StoredTable:
        return StoredTable(self.path, "name string, records long, first_timestamp long, last_timestamp long, "
                                      "partition int, offset long, sex string, age int")

    @staticmethod
    def _combine(rows: DataFrame) -> DataFrame:
        # of records with the same time the one with the larger source position is the last
        last = F.max(F.struct("last_timestamp", "partition", "offset", "sex", "age"))
        return rows.groupBy("name").agg(F.sum("records").alias("records"), F.min("first_timestamp").alias(
            "first_timestamp"), last.alias("_last")).select("name", "records", "first_timestamp", "_last.*")

    def merge(self, records: DataFrame, batch_id: int) -> None:
        """Take in decoded records with their source position, each of them for the first time."""
        rows = records.select("name", F.lit(1).cast("long").alias("records"), F.col("timestamp").alias("first_timestamp"),
                              F.col("timestamp").alias("last_timestamp"), F.col("source_partition").alias("partition"),
                              F.col("source_offset").alias("offset"), "sex", "age")
        # a name with very many records is one row before it is compared with the stored one
        self._table.upsert(self._combine(rows), batch_id, hashed("name"), self._combine)

    def consumer_sink(self, memory_path: str) -> Sink:
        """Keep the roster from the records of the topic that :func:`publisher_sink` writes."""
        def consume(records: DataFrame, batch_id: int) -> None:
            found = decode_students(records.withColumnRenamed("timestamp", "record_time"))
            self.merge(found.where(is_decoded(F.col("status"))), batch_id)

        seen = SeenPositions(memory_path, ("source_topic", "source_partition"), "source_offset")
        first = seen.first_only(consume)
        return lambda records, batch_id: first(with_source(records), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark).select(*ROSTER_COLUMNS)
