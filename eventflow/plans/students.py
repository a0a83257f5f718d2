"""Jobs over the stored student topic log (table ``student_log``).

The log has Kafka's record columns.  Topic ``campus.students`` carries JSON
student records in three partitions, ``campus.students.retry`` records
re-sent after failures, and ``campus.audit`` plain ``action name`` text.
Consumer replays repeat whole rows at the same (topic, partition, offset) and
count once; producer retries repeat a payload at a later offset and are
separate records unless a job removes them explicitly.

Payload decoding never fails a job: corrupt payloads are quarantined with
their position and raw bytes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from ..functions import decode_students, encode_student, is_decoded
from ..functions.parsing import millis_to_timestamp
from ..operators import (Scan, count_rows, count_windows, distinct_estimate, first_copies,
                         quantiles, running, two_class_counts, window_start_ms)
from ..operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_width
from ..sources import read_table
from ..sources.topics import drop_replays, from_offsets, from_time, select_topics
from ..streaming.tables import StoredTable, hashed

STUDENTS = "campus.students"
RETRIES = "campus.students.retry"
AUDIT = "campus.audit"
OUTPUT_TOPIC = "students.out"
STUDENT_TOPICS_PATTERN = r"campus\.students(\..+)?"
# start offsets per partition of the student topic
START_OFFSETS = {STUDENTS: {0: 23, 1: 31, 2: 43}}
START_TIME = datetime(2025, 3, 3, 12, 0, 0, tzinfo=timezone.utc)
CLAMP_DELAY_MS = 5_000
CLASS_WINDOW_MS = 5_000

LATEST_SCHEMA = "name string, timestamp long, sex string, age int, partition int, offset long"

DECODED_COLUMNS = ["topic", "partition", "offset", "name", "timestamp", "sex", "age",
                   "event_time"]


def topic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "student_log")


def decode_records(records: DataFrame) -> DataFrame:
    """Decode payloads of topic records; the record time is kept as ``record_time``."""
    return decode_students(records.withColumnRenamed("timestamp", "record_time"))


def student_records(spark: SparkSession, tables_dir: str,
                    topics: tuple[str, ...] = (STUDENTS,), replays: bool = False) -> DataFrame:
    """Decoded records of ``topics`` with ``status``, one per position.

    ``replays=True`` skips removing consumer replays (a shuffle by position)
    for callers whose result a whole-row copy cannot change, such as maxima.
    """
    log = select_topics(topic_log(spark, tables_dir), topics=list(topics))
    return decode_records(log if replays else drop_replays(log))


def decoded_students(spark: SparkSession, tables_dir: str, replays: bool = False) -> DataFrame:
    """Valid student records of the main topic (``DECODED_COLUMNS``)."""
    recs = student_records(spark, tables_dir, replays=replays)
    return recs.where(is_decoded(F.col("status"))).select(*DECODED_COLUMNS, "record_time")


def student_decode_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed student records from the topic; corrupt payloads go to the quarantine."""
    sess.prepare(spark)
    return decoded_students(spark, tables_dir).select(*DECODED_COLUMNS)


def write_student_decode_log(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Decode once and write records and quarantine; return read/decoded/quarantined counts.

    Decoded records go to ``out_dir/records``; the quarantine (topic,
    partition, offset and raw value of corrupt or empty payloads) to
    ``out_dir/quarantine``.  Both come from one cached decode pass.
    """
    sess.prepare(spark)
    recs, obs = count_rows(student_records(spark, tables_dir), "student_decode_log",
                           decoded=F.count_if(is_decoded(F.col("status"))),
                           quarantined=F.count_if(~is_decoded(F.col("status"))))
    recs = recs.persist()
    try:
        recs.where(is_decoded(F.col("status"))).select(*DECODED_COLUMNS).write.mode(
            "errorifexists").parquet(f"{out_dir}/records")
        recs.where(~is_decoded(F.col("status"))).select(
            "topic", "partition", "offset", "value", "status").write.mode(
            "errorifexists").parquet(f"{out_dir}/quarantine")
    finally:
        recs.unpersist()
    return {"read": obs.get["rows"], "decoded": obs.get["decoded"],
            "quarantined": obs.get["quarantined"]}


def student_payload_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic and status (null, corrupt, incomplete, ok)."""
    sess.prepare(spark)
    recs = student_records(spark, tables_dir, (STUDENTS, RETRIES))
    return recs.groupBy("topic", "status").agg(F.count(F.lit(1)).alias("n"))


def student_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student topics without replays or retries: one copy of each message.

    Copies of a message have identical value bytes within a topic; the copy
    with the smallest (partition, offset) is kept.  Records without a value
    are all kept.
    """
    sess.prepare(spark)
    log = select_topics(topic_log(spark, tables_dir), topics=[STUDENTS, RETRIES])
    log = log.select("topic", "partition", "offset", "timestamp", "value")
    # One scan and one partially aggregated shuffle: records with a payload
    # group by (topic, payload), so retries and replays (whole-row copies)
    # meet their original and the smallest position wins; a record without a
    # payload is grouped by its own position, so only its replays merge.
    alone = F.when(F.col("value").isNull(), F.struct("partition", "offset")).alias("_alone")
    kept = first_copies(log.withColumn("_alone", alone), ["topic", "value", "_alone"],
                        ["partition", "offset"], ["timestamp"])
    return kept.select("topic", "partition", "offset", "timestamp", "value")


def latest_students(records: DataFrame) -> DataFrame:
    """Each name's record with the largest (timestamp, partition, offset)."""
    best = F.max(F.struct("timestamp", "partition", "offset", "sex", "age"))
    return records.groupBy("name").agg(best.alias("_b")).select(
        "name", "_b.timestamp", "_b.sex", "_b.age", "_b.partition", "_b.offset")


def merge_students(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a latest-record table.

    New names are inserted and older rows replaced; the rule is a maximum, so
    merging any split of the input in any order, or the same batch twice,
    gives the same table.
    """
    cols = ["name", "timestamp", "sex", "age", "partition", "offset"]
    return latest_students(table.select(*cols).unionByName(updates.select(*cols)))


def upsert_students(path: str, records: DataFrame, batch_id: int) -> None:
    """Merge decoded records into the stored table of latest records at ``path``."""
    known = records.where(F.col("name").isNotNull() & F.col("timestamp").isNotNull())
    StoredTable(path, LATEST_SCHEMA).upsert(latest_students(known), batch_id, hashed("name"), latest_students)


def student_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored table of each student's latest record, merged from the log.

    The latest record is a maximum, which a replayed copy cannot change, so
    replays are not removed first: one partially aggregated shuffle by name.
    """
    sess.prepare(spark)
    path = sess.run_dir(spark, "student_latest_upsert")
    upsert_students(path, decoded_students(spark, tables_dir, replays=True), 0)
    return StoredTable(path, LATEST_SCHEMA).read(spark)


def offset_bucket_width(spark: SparkSession, tables_dir: str) -> int:
    """Bucket width for scans over student offsets, sized from the raw log.

    Reading only ``offset`` of the student topic is a pruned, pushed-down scan;
    sizing from the decoded records would decode every payload twice.
    """
    raw = select_topics(topic_log(spark, tables_dir), topics=[STUDENTS]).select("offset")
    return bucket_width(raw, "offset", DEFAULT_ROWS_PER_BUCKET)


def with_clamped_time(spark: SparkSession, tables_dir: str, recs: DataFrame) -> DataFrame:
    """Add ``clamped_ms``: the largest payload time so far in the record's partition."""
    return running(recs, ["offset"], [Scan("clamped_ms", "max", "timestamp")],
                   keys=["partition"], width=offset_bucket_width(spark, tables_dir))


def clamped_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a payload time, plus ``clamped_ms``: the partition's running maximum."""
    recs = decoded_students(spark, tables_dir).where(F.col("timestamp").isNotNull())
    return with_clamped_time(spark, tables_dir,
                             recs.select("partition", "offset", "timestamp", "event_time"))


def student_clamped_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's time replaced by its partition's running maximum, with the 5 s watermark."""
    sess.prepare(spark)
    c = clamped_students(spark, tables_dir)
    return c.select("partition", "offset", "event_time",
                    millis_to_timestamp(F.col("clamped_ms")).alias("clamped_time"),
                    millis_to_timestamp(F.try_subtract("clamped_ms", F.lit(CLAMP_DELAY_MS))).alias("watermark"),
                    (F.col("clamped_ms") > F.col("timestamp")).alias("moved"))


def student_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sex key and 5 s window of clamped time: counts labelled ``man`` and ``woman``.

    ``woman`` counts every record of the group that is not exactly ``man``,
    so one of the two rows of a group is always 0.
    """
    sess.prepare(spark)
    recs = decoded_students(spark, tables_dir).where(
        F.col("timestamp").isNotNull() & F.col("sex").isNotNull())
    c = with_clamped_time(spark, tables_dir, recs.select("partition", "offset", "timestamp",
                                                         "sex"))
    c = c.withColumn("_ws", window_start_ms(F.col("clamped_ms"), CLASS_WINDOW_MS))
    counted = two_class_counts(c, ["sex", "_ws"], F.col("sex") == "man", "man", "woman")
    return counted.select("sex", millis_to_timestamp(F.col("_ws")).alias("window_start"),
                          millis_to_timestamp(F.try_add("_ws", F.lit(CLASS_WINDOW_MS))).alias("window_end"),
                          "label", "n")


def topic_count_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit texts paired with 1 and summed per text over count windows of 5 records."""
    sess.prepare(spark)
    log = drop_replays(select_topics(topic_log(spark, tables_dir), topics=[AUDIT]))
    texts = log.where(F.col("value").isNotNull()).select(
        F.col("value").cast("string").alias("key"), "partition", "offset", F.lit(1).alias("one"))
    w = count_windows(texts, ["key"], ["partition", "offset"], 5, F.sum("one").alias("n"))
    return w.select("key", F.col("window_no").cast("bigint"), F.col("n").cast("bigint"))


def topic_read_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student topic records from per-partition start offsets (unlisted partitions unread)."""
    sess.prepare(spark)
    log = drop_replays(from_offsets(topic_log(spark, tables_dir), START_OFFSETS))
    return log.select("partition", "offset", "value")


def topic_pattern_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every topic whose whole name matches the student topic pattern."""
    sess.prepare(spark)
    log = drop_replays(select_topics(topic_log(spark, tables_dir),
                                     pattern=STUDENT_TOPICS_PATTERN))
    return log.select("topic", "partition", "offset", "value")


def topic_read_from_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partition read from its first record stamped at or after the start time."""
    sess.prepare(spark)
    log = drop_replays(topic_log(spark, tables_dir))
    return from_time(log, START_TIME).select("topic", "partition", "offset", "timestamp")


def topic_partition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, replayed rows, time range.

    Distinct offsets are counted exactly with offset bitmaps: each task
    builds one bitmap per (topic, partition, block of 32,768 offsets), so the
    shuffle carries a few kilobytes per block instead of a row per offset.
    """
    sess.prepare(spark)
    log = topic_log(spark, tables_dir).select("topic", "partition", "offset", "timestamp")
    blocks = log.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("_block")
                         ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("_seen"),
                               F.count(F.lit(1)).alias("_rows"),
                               F.min("offset").alias("_first"), F.max("offset").alias("_last"),
                               F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1"))
    g = blocks.groupBy("topic", "partition").agg(
        F.sum(F.bitmap_count("_seen")).alias("records"), F.min("_first").alias("first_offset"),
        F.max("_last").alias("last_offset"), F.sum("_rows").alias("_rows"),
        F.min("_t0").alias("first_time"), F.max("_t1").alias("last_time"))
    return g.select("topic", "partition", "records", "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias(
                        "missing"),
                    (F.col("_rows") - F.col("records")).alias("replayed"),
                    "first_time", "last_time")


def lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: how far payload times trail record times (exact max, approximate quantiles).

    A lag beyond the bigint range counts as the largest or smallest bigint.
    """
    sess.prepare(spark)
    recs = decoded_students(spark, tables_dir).where(F.col("timestamp").isNotNull())
    widest = F.when(F.col("timestamp") < 0, F.lit((1 << 63) - 1)).otherwise(F.lit(-(1 << 63)))
    lag = F.coalesce(F.try_subtract(F.unix_millis("record_time"), F.col("timestamp")), widest)
    g = recs.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), F.max(lag).alias("max_lag"),
        quantiles(lag, [0.5, 0.9, 0.99]).alias("_q"))
    return g.select("partition", "n", "max_lag", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def distinct_students_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute of event time: records and an estimate of distinct names."""
    sess.prepare(spark)
    recs = decoded_students(spark, tables_dir).where(
        F.col("name").isNotNull() & F.col("event_time").isNotNull())
    g = recs.groupBy(F.window("event_time", "1 minute").alias("_w")).agg(
        F.count(F.lit(1)).alias("records"), distinct_estimate(F.col("name")).alias("_approx"))
    return g.select(F.col("_w.start").alias("window_start"), "records",
                    F.least(F.col("_approx"), F.col("records")).alias("approx_names"))


def student_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student records re-encoded as JSON (null fields left out) for the output topic."""
    sess.prepare(spark)
    return publish_rows(decoded_students(spark, tables_dir))


def publish_rows(records: DataFrame) -> DataFrame:
    """Kafka sink rows for decoded records: null key, JSON value, fixed output topic.

    The value is the record shaped into (name, timestamp, sex, age) order and
    encoded as UTF-8 JSON with null fields left out.
    """
    return records.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.lit(OUTPUT_TOPIC).alias("topic"), F.lit(None).cast("binary").alias("key"),
        encode_student(F.col("name"), F.col("timestamp"), F.col("sex"), F.col("age")).alias(
            "value"))


def write_student_topic(rows: DataFrame, out_dir: str) -> None:
    """Write output-topic rows to a topic-shaped folder (Parquet with Kafka's sink columns)."""
    rows.write.mode("errorifexists").parquet(out_dir)


def write_student_topic_kafka(rows: DataFrame, options: dict[str, str]) -> None:
    """Produce output-topic rows to Kafka (options from ``kafka_sink_options``).

    Each row's ``topic`` column names its topic; ``key`` stays null.  Needs the
    Spark Kafka connector on the classpath.
    """
    rows.select("key", "value", "topic").write.format("kafka").options(**options).save()


_RECORDS = """
SELECT topic, "partition", "offset", any_value(value) AS value, any_value("timestamp") AS ts
FROM student_log GROUP BY topic, "partition", "offset"
"""

TOPIC_PARTITION_REPORT_SQL = """
WITH o AS (SELECT topic, "partition", "offset", count(*) AS c, min("timestamp") AS t0,
                  max("timestamp") AS t1 FROM student_log GROUP BY ALL)
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") - min("offset") + 1 - count(*) AS missing,
       CAST(sum(c) - count(*) AS BIGINT) AS replayed,
       make_timestamp(epoch_us(min(t0))) AS first_time, make_timestamp(epoch_us(max(t1)))
       AS last_time
FROM o GROUP BY topic, "partition"
"""

TOPIC_READ_FROM_OFFSETS_SQL = f"""
WITH r AS ({_RECORDS})
SELECT "partition", "offset", value FROM r
WHERE topic = 'campus.students' AND (("partition" = 0 AND "offset" >= 23)
   OR ("partition" = 1 AND "offset" >= 31) OR ("partition" = 2 AND "offset" >= 43))
"""

TOPIC_PATTERN_READ_SQL = f"""
WITH r AS ({_RECORDS})
SELECT topic, "partition", "offset", value FROM r
WHERE regexp_full_match(topic, 'campus\\.students(\\..+)?')
"""

TOPIC_READ_FROM_TIME_SQL = f"""
WITH r AS ({_RECORDS}),
s AS (SELECT topic, "partition", min("offset") AS start FROM r
      WHERE ts >= TIMESTAMPTZ '2025-03-03 12:00:00+00' GROUP BY ALL)
SELECT r.topic, r."partition", r."offset", make_timestamp(epoch_us(r.ts)) AS "timestamp"
FROM r JOIN s ON r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= s.start
"""

STUDENT_LOG_DEDUP_SQL = f"""
WITH r AS ({_RECORDS}),
s AS (SELECT * FROM r WHERE topic IN ('campus.students', 'campus.students.retry')),
k AS (SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY "partition", "offset")
        AS rn FROM s WHERE value IS NOT NULL)
SELECT topic, "partition", "offset", make_timestamp(epoch_us(ts)) AS "timestamp", value
FROM k WHERE rn = 1
UNION ALL
SELECT topic, "partition", "offset", make_timestamp(epoch_us(ts)), value FROM s
WHERE value IS NULL
"""

TOPIC_COUNT_WINDOWS_SQL = f"""
WITH r AS ({_RECORDS}),
a AS (SELECT decode(value) AS key, row_number() OVER (PARTITION BY decode(value)
        ORDER BY "partition", "offset") AS rn FROM r
      WHERE topic = 'campus.audit' AND value IS NOT NULL),
w AS (SELECT key, (rn - 1) // 5 + 1 AS window_no, count(*) AS n FROM a GROUP BY ALL)
SELECT key, window_no, n FROM w WHERE n = 5
"""
