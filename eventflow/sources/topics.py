"""Topic logs with Kafka's record columns.

A topic log has the columns Spark's Kafka source returns:
``key binary, value binary, topic string, partition int, offset bigint,
timestamp timestamp, timestampType int``.  The same functions work on a live
Kafka stream and on a stored copy of one (Parquet with those columns), so
record handling can be tested without a broker.

Start positions, topic lists and topic patterns are expressed as filters on
``topic``, ``partition`` and ``offset``; on a stored log they reach the
Parquet scan as pushed filters, on Kafka they become source options.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.combine import lookup

# topic partitions whose start table is broadcast; beyond this, a shuffle join
MAX_BROADCAST_PARTITIONS = 1_000_000

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
POSITION = ["topic", "partition", "offset"]


def topic_filter(topics: Sequence[str] | None = None, pattern: str | None = None) -> Column:
    """Predicate selecting a topic list, or every topic whose whole name matches ``pattern``."""
    if (topics is None) == (pattern is None):
        raise ValueError("give exactly one of topics or pattern")
    if topics is not None:
        return F.col("topic").isin(list(topics))
    return F.col("topic").rlike(f"^(?:{pattern})$")


def select_topics(log: DataFrame, topics: Sequence[str] | None = None,
                  pattern: str | None = None) -> DataFrame:
    """Records of a topic list or of the topics matching a pattern (a subscription)."""
    return log.where(topic_filter(topics, pattern))


def drop_replays(log: DataFrame) -> DataFrame:
    """One row per record position.

    A consumer replay delivers the same (topic, partition, offset) again; the
    copies are whole-row equal, so any copy may be kept.  On a stream the
    seen positions are kept in the checkpointed state store.
    """
    return log.dropDuplicates(POSITION)


def offsets_filter(offsets: Mapping[str, Mapping[int, int]]) -> Column:
    """Predicate for per-partition start offsets: ``{topic: {partition: offset}}``.

    Partitions that have no start offset are not read.
    """
    cond = F.lit(False)
    for topic, parts in offsets.items():
        for partition, start in parts.items():
            cond = cond | ((F.col("topic") == topic) & (F.col("partition") == int(partition))
                           & (F.col("offset") >= int(start)))
    return cond


def from_offsets(log: DataFrame, offsets: Mapping[str, Mapping[int, int]]) -> DataFrame:
    """Records at or after the given offset of each listed partition."""
    return log.where(offsets_filter(offsets))


def from_time(log: DataFrame, start: datetime | str) -> DataFrame:
    """Records from each partition's first record stamped at or after ``start``.

    The start offset of a partition is the smallest offset whose record time
    is at or after ``start``; that record and every later offset of the
    partition are returned, whatever their own times.  Partitions with no
    such record return nothing.  The per-partition start table has one row
    per topic partition and is broadcast once its size is checked.
    """
    start_col = F.to_timestamp(F.lit(start)) if isinstance(start, str) else F.lit(start)
    starts = (log.where(F.col("timestamp") >= start_col)
                 .groupBy("topic", "partition")
                 .agg(F.min("offset").alias("_start_offset")))
    return (_join_positions(log, starts)
            .where(F.col("offset") >= F.col("_start_offset"))
            .drop("_start_offset"))


def _join_positions(log: DataFrame, per_partition: DataFrame) -> DataFrame:
    """Join a table with one row per topic partition onto the log.

    A log has few partitions, so the per-partition table is broadcast after
    its size is checked (the log is never shuffled by its handful of
    partitions); an unexpectedly large one falls back to a shuffle join.
    """
    return lookup(log, per_partition, ["topic", "partition"], "inner",
                  max_broadcast_rows=MAX_BROADCAST_PARTITIONS, materialize=True)


def from_earliest(log: DataFrame) -> DataFrame:
    """Every stored record."""
    return log


def from_latest(log: DataFrame) -> DataFrame:
    """Records after the newest stored offset of each partition.

    On a stored log nothing comes after the end, so the result is empty; on a
    live topic this is the ``latest`` start position.
    """
    ends = log.groupBy("topic", "partition").agg(F.max("offset").alias("_end_offset"))
    return (_join_positions(log, ends)
            .where(F.col("offset") > F.col("_end_offset"))
            .drop("_end_offset"))


def values_as_text(log: DataFrame) -> DataFrame:
    """Message values decoded as UTF-8 text (keys are ignored)."""
    return log.withColumn("text", F.col("value").cast("string"))


# --- live Kafka -------------------------------------------------------------

def _millis(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp() * 1000)


def kafka_source_options(bootstrap_servers: str, topics: Sequence[str] | None = None,
                         pattern: str | None = None,
                         start: str | datetime | Mapping[str, Mapping[int, int]] = "earliest",
                         extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` (or ``spark.read``).

    ``start`` is ``"earliest"``, ``"latest"``, a start time, or per-partition
    offsets ``{topic: {partition: offset}}``.  Partitions missing from an
    offsets map start at ``latest``, as Kafka does.  A restarted stream resumes
    from its checkpoint, not from these options.
    """
    if (topics is None) == (pattern is None):
        raise ValueError("give exactly one of topics or pattern")
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if topics is not None:
        opts["subscribe"] = ",".join(topics)
    else:
        opts["subscribePattern"] = pattern
    if isinstance(start, str):
        if start not in ("earliest", "latest"):
            raise ValueError(f"unknown start position {start!r}")
        opts["startingOffsets"] = start
    elif isinstance(start, datetime):
        opts["startingTimestamp"] = str(_millis(start))
    else:
        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in start.items()})
    opts.update(extra or {})
    return opts


def read_kafka(spark: SparkSession, options: Mapping[str, str], stream: bool = True) -> DataFrame:
    """Open a Kafka topic with options from :func:`kafka_source_options`.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**options).load()


def kafka_sink_options(bootstrap_servers: str, topic: str | None = None,
                       extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options for ``writeStream.format("kafka")``.

    Leave ``topic`` unset to route each row by its own ``topic`` column.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if topic:
        opts["topic"] = topic
    opts.update(extra or {})
    return opts
