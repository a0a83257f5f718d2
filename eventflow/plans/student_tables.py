"""Stored tables of students, kept from the topic log record by record.

Both jobs merge the log into a table that later runs go on with.  The merge
rules are minima, maxima and counts of distinct records, so the order and the
cut of the input don't matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from ..operators import Scan, running
from ..operators.ordered import DEFAULT_ROWS_PER_BUCKET
from ..operators.windows import window_number
from ..sources import stream_table
from ..sources.topics import select_topics
from ..streaming import runner
from ..streaming.roster import Roster, publisher_sink
from ..streaming.tables import StoredTable
from ..streaming.topic_folder import TopicFolder
from .students import OUTPUT_TOPIC, STUDENTS, decoded_students

DAY_MS = 86_400_000


@dataclass(frozen=True)
class StudentHistory:
    """What was known of each student when, stored at ``path``.

    The table keeps the record that counts for each name and time: a late record
    can fall between two that say the same, and only then do they part.  It is
    cut by day, so that new records rewrite the days they belong to.
    """

    path: str
    spread: int = 8

    @property
    def _table(self) -> StoredTable:
        return StoredTable(self.path, "name string, timestamp long, partition int, offset long, sex string, age int")

    @staticmethod
    def _last_said(records: DataFrame) -> DataFrame:
        said = F.max(F.struct("partition", "offset", "sex", "age"))
        return records.groupBy("name", "timestamp").agg(said.alias("_said")).select("name", "timestamp", "_said.*")

    def merge(self, records: DataFrame, batch_id: int) -> None:
        """Take in decoded records; those without a name or time are left out."""
        known = records.where(F.col("name").isNotNull() & F.col("timestamp").isNotNull())
        bucket = (window_number(F.col("timestamp"), DAY_MS) * self.spread
                  + F.pmod(F.xxhash64("name"), F.lit(self.spread)))
        self._table.upsert(self._last_said(known), batch_id, bucket, self._last_said)

    def periods(self, spark: SparkSession, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
        """Periods in which a student's sex and age stayed the same: ``name, valid_from, valid_to, sex, age``."""
        records = self._table.read(spark).select("name", "timestamp", "sex", "age")
        # a few far-off times must not stretch the buckets that most records fall into
        rows, ends = records.agg(F.count(F.lit(1)), F.percentile_approx("timestamp", [0.01, 0.99])).first()
        low, high = ends or (0, 0)
        width = max(1, (high - low) * rows_per_bucket // max(rows, rows_per_bucket))
        said = records.withColumn("_said", F.struct("timestamp", "sex", "age"))
        before = running(said, ["timestamp"], [Scan("_before", "max", "_said", exclusive=True)], ["name"], width=width)
        same = F.col("_before.sex").eqNullSafe(F.col("sex")) & F.col("_before.age").eqNullSafe(F.col("age"))
        starts = before.where(F.col("_before").isNull() | ~same).select(
            "name", "timestamp", "sex", "age", F.bitwise_not("timestamp").alias("_backwards"))
        ended = running(starts, ["_backwards"], [Scan("valid_to", "min", "timestamp", exclusive=True)], ["name"],
                        width=width)
        return ended.select("name", F.col("timestamp").alias("valid_from"), "valid_to", "sex", "age")


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's sex and age as validity periods, merged from the topic log."""
    sess.prepare(spark)
    history = StudentHistory(sess.run_dir(spark, "student_history"))
    history.merge(decoded_students(spark, tables_dir, replays=True), 0)
    return history.periods(spark)


def student_roster_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the students of the log to a topic, consume it, and return the roster kept from it."""
    sess.prepare(spark)
    folder = sess.run_dir(spark, "student_roster_feed")
    topic, roster = TopicFolder(f"{folder}/topic", OUTPUT_TOPIC), Roster(f"{folder}/roster")
    log = select_topics(stream_table(spark, tables_dir, "student_log"), topics=[STUDENTS])
    runner.run_to_end(log, None, f"{folder}/publisher", foreach_batch=publisher_sink(topic, f"{folder}/published"))
    runner.run_to_end(topic.stream(spark), None, f"{folder}/consumer",
                      foreach_batch=roster.consumer_sink(f"{folder}/consumed"))
    return roster.read(spark)


