"""Continuous versions of the jobs, as Structured Streaming queries.

Each ``*_stream`` function turns a streaming DataFrame into the streaming
result; each job function of ``(spark, tables_dir)`` replays a stored table
as a file stream, runs the query until all available input is consumed
(``availableNow``) into a fresh folder below the session's shared checkpoint
folder, and returns the committed output as a batch DataFrame.  Restarting a
job with the same checkpoint resumes it; see :mod:`.runner`.

Order-dependent state (running averages, count windows, clamped time,
cumulative counts) lives in ``applyInPandasWithState``; windows and sessions
use Spark's own watermarked aggregations in ``append`` mode, so each result
row is written once, when its window closes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from .. import session as sess
from ..functions import decode_students, is_decoded, window_report
from ..functions import parse_timed_lines as parse_timed
from ..operators import count_rows_streaming
from ..plans.categories import keep_even
from ..plans.students import DECODED_COLUMNS, STUDENTS, publish_rows
from ..sources import stream_table
from ..sources.topics import select_topics
from . import line_report, runner, sinks, state, windows
from .replays import SeenPositions
from .sessions import SessionTable
from .sinks import idempotent_batch_sink
from .tables import StoredTable


@dataclass
class StreamRun:
    """Folders of one run of a stream job."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StreamRun":
        base = sess.run_dir(spark, job)
        return cls(f"{base}/output", f"{base}/checkpoint")


# --- stateless and built-in stateful streams --------------------------------------------

def even_values_stream(values: DataFrame) -> DataFrame:
    """Even category values, with per-batch ``read`` and ``kept`` counts as observed metrics."""
    read = count_rows_streaming(values, "read", null_v=F.count_if(F.col("v").isNull()))
    return count_rows_streaming(keep_even(read), "kept")


def line_window_counts_stream(lines: DataFrame, size: str = "5 seconds") -> DataFrame:
    """All lines per arrival window, each window written once when the watermark passes it."""
    # copies meet in a first aggregation per window: unlike a deduplication, it takes
    # every row whose window is still open, also one stamped at the watermark
    once = (lines.withWatermark("received_at", "0 seconds")
                 .groupBy(F.window("received_at", size).alias("_in"), "seq").agg(F.first("seq").alias("_s")))
    w = once.groupBy(F.window("_in", size).alias("_w")).agg(F.count(F.lit(1)).alias("n"))
    return w.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "n")


def line_window_report_stream(lines: DataFrame, size: str = "3 seconds",
                              delay: str = "10 seconds") -> DataFrame:
    """Per key and event-time window: count, first, last and report text, once closed.

    Spark closes a window when the watermark reaches its end and drops rows
    of closed windows, which is the report's late-line rule one millisecond
    later.
    """
    parsed = parse_timed(lines).where("valid")
    # copies meet in a first aggregation per window, which takes late rows of open windows
    once = (parsed.withWatermark("event_time", delay)
                  .groupBy("key", F.window("event_time", size).alias("_in"), "seq")
                  .agg(F.min("event_time").alias("_time")))
    w = (once.groupBy("key", F.window("_in", size).alias("_w"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("_time").alias("first_time"),
                  F.max("_time").alias("last_time")))
    out = w.select("key", F.col("_w.start").alias("window_start"),
                   F.col("_w.end").alias("window_end"), "n", "first_time", "last_time")
    return out.withColumn("report", window_report(F.col("key"), F.col("n"), F.col("first_time"),
                                                  F.col("last_time"), F.col("window_start"),
                                                  F.col("window_end")))


def closed_sessions_stream(events: DataFrame, gap: str = "5 seconds") -> DataFrame:
    """Kiosk sessions written once a zero-delay watermark closes them; later rows of
    closed sessions are dropped."""
    timed = events.where(F.col("v").isNotNull()).withColumn("event_time",
                                                           F.timestamp_millis("ms"))
    s = (timed.withWatermark("event_time", "0 seconds")
              .groupBy("key", F.session_window("event_time", gap).alias("_s"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("total")))
    return s.select("key", F.col("_s.start").alias("session_start"),
                    F.col("_s.end").alias("session_end"), "n", "total")


# --- keyed state ------------------------------------------------------------------------

def pairwise_average_stream(tallies: DataFrame) -> DataFrame:
    """Per key, the truncated average of each disjoint consecutive pair, state cleared on emit."""
    rows = tallies.select("seq", "key", "v").where(F.col("v").isNotNull())
    return rows.groupBy("key").applyInPandasWithState(
        state.pairwise_average, state.PAIRWISE_OUTPUT, state.PAIRWISE_STATE,
        "append", GroupStateTimeout.NoTimeout)


def sliding_sums_stream(rows: DataFrame, size: int = 5, slide: int = 4) -> DataFrame:
    """Unkeyed sums of the last ``size`` rows after every ``slide`` rows (``seq, v`` input).

    An unkeyed count window has one state group and runs serially; the batch
    form (``operators.sliding_count_windows``) is parallel.
    """
    one = rows.select(F.lit(0).alias("_all"), "seq", "v").where(F.col("v").isNotNull())
    return one.groupBy("_all").applyInPandasWithState(
        state.sliding_count_windows(size, slide), state.SLIDING_OUTPUT, state.SLIDING_STATE,
        "append", GroupStateTimeout.NoTimeout)


# --- sinks that merge -------------------------------------------------------------------

def topic_dedup_sink(folder: str) -> sinks.Sink:
    """Write each record of a topic log once to ``folder/records``, however often it is read."""
    return SeenPositions(f"{folder}/seen").first_only(idempotent_batch_sink(folder, lambda log: {"records": log}))


def ingest_sink(folder: str) -> sinks.Sink:
    """Decode student records into ``folder/records``, each once; corrupt ones go to ``folder/quarantine``."""
    write = idempotent_batch_sink(folder, split_decoded)
    return SeenPositions(f"{folder}/seen").first_only(lambda log, batch_id: write(decoded(log), batch_id))


def publish_sink(folder: str) -> sinks.Sink:
    """Write student records as JSON, in the shape of an output topic, to ``folder/records``, each once."""
    write = idempotent_batch_sink(folder, lambda rows: {"records": rows})
    return SeenPositions(f"{folder}/seen").first_only(lambda log, batch_id: write(
        publish_rows(decoded(log).where(is_decoded(F.col("status")))), batch_id))


def decoded(log: DataFrame) -> DataFrame:
    """The student topic's records of a log, decoded, with ``status`` for the quarantine."""
    return decode_students(select_topics(log, topics=[STUDENTS]).withColumnRenamed("timestamp", "record_time"))


def split_decoded(batch: DataFrame) -> dict[str, DataFrame]:
    return {"records": batch.where(is_decoded(F.col("status"))).select(*DECODED_COLUMNS),
            "quarantine": batch.where(~is_decoded(F.col("status"))).select(
                "topic", "partition", "offset", "value", "status")}


# --- jobs over stored tables ------------------------------------------------------------

def _run(spark: SparkSession, job: str, df: DataFrame, **kw) -> tuple[StreamRun, object]:
    run = StreamRun.fresh(spark, job)
    q = runner.run_to_end(df, run.output, run.checkpoint, name=None, **kw)
    return run, q


def _run_sink(spark: SparkSession, job: str, stream: DataFrame, sink: Callable[[str], sinks.Sink]) -> str:
    run = StreamRun.fresh(spark, job)
    runner.run_to_end(stream, None, run.checkpoint, foreach_batch=sink(run.output))
    return run.output


def bounded_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay ``session_events`` as a stream into a folder until all input is processed."""
    sess.prepare(spark)
    src = stream_table(spark, tables_dir, "session_events").select("seq", "key", "v", "ms")
    run, _ = _run(spark, "bounded_replay", src)
    return runner.read_output(spark, run.output)


def stream_even_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Even category values filtered continuously into a table, with per-batch counts."""
    sess.prepare(spark)
    run, _ = _run(spark, "stream_even_category_values",
                  even_values_stream(stream_table(spark, tables_dir, "category_values")))
    return runner.read_output(spark, run.output)


def latest_category_sink(folder: str) -> sinks.Sink:
    """Keep each category's latest value in the stored table at ``folder``."""
    merge = sinks.upsert_latest_sink(folder, ["category"], "seq", ["v"])
    return lambda batch, batch_id: merge(batch.where(F.col("v").isNotNull()), batch_id)


def stream_latest_category_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's latest value, merged per batch into a keyed table by a repeatable sink."""
    sess.prepare(spark)
    out = _run_sink(spark, "stream_latest_category_upsert", stream_table(spark, tables_dir, "category_values"),
                    latest_category_sink)
    return StoredTable(out, "category string, seq long, v int").read(spark)


def category_totals_sink(folder: str) -> sinks.Sink:
    """Write every value's running totals to ``folder/totals``; the latest are kept in ``folder/latest``."""
    emit = idempotent_batch_sink(folder, lambda results: {"totals": results})
    return sinks.rolling_totals_sink(f"{folder}/latest", emit)


def stream_category_rolling_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category and grand running totals over arriving category values."""
    sess.prepare(spark)
    out = _run_sink(spark, "stream_category_rolling_totals", stream_table(spark, tables_dir, "category_values"),
                    category_totals_sink)
    return spark.read.parquet(f"{out}/totals").select("seq", "category", "key_total", "grand_total")


def average_sink(folder: str) -> sinks.Sink:
    """Write the keyed running average of tallies to ``folder/averages``."""
    emit = idempotent_batch_sink(folder, lambda results: {"averages": results})
    return sinks.running_average_sink(f"{folder}/keys", emit)


def stream_running_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed running average maintained continuously over arriving tallies."""
    sess.prepare(spark)
    out = _run_sink(spark, "stream_running_average", stream_table(spark, tables_dir, "tallies"), average_sink)
    return spark.read.parquet(f"{out}/averages").select("seq", "key", "n", "avg")


def stream_count_window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key sums over count windows of 5 rows, continuously."""
    sess.prepare(spark)
    out = _run_sink(spark, "stream_count_window_sums", stream_table(spark, tables_dir, "tallies"),
                    sinks.count_windows_sink)
    return spark.read.parquet(f"{out}/windows").select("key", "window_no", "last_seq", "total")


def stream_line_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving lines per 5 s arrival window, each window written once closed."""
    sess.prepare(spark)
    run, _ = _run(spark, "stream_line_window_counts",
                  line_window_counts_stream(stream_table(spark, tables_dir, "value_lines")))
    return runner.read_output(spark, run.output)


def stream_cumulative_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-line keys per 5 s arrival window with running totals, continuously."""
    sess.prepare(spark)
    out = _run_sink(spark, "stream_cumulative_counts", stream_table(spark, tables_dir, "value_lines"),
                    windows.cumulative_counts_sink)
    return spark.read.parquet(f"{out}/counts").drop("batch")


def stream_line_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line window report, run continuously with a 10 s watermark."""
    sess.prepare(spark)
    run, _ = _run(spark, "stream_line_window_report",
                  line_window_report_stream(stream_table(spark, tables_dir, "timed_lines")))
    return runner.read_output(spark, run.output)


def stream_closed_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kiosk sessions emitted as a zero-delay watermark closes them."""
    sess.prepare(spark)
    run, _ = _run(spark, "stream_closed_sessions",
                  closed_sessions_stream(stream_table(spark, tables_dir, "session_events")))
    return runner.read_output(spark, run.output)


def stream_session_burst_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kiosk session sums that late events still correct; the closed sessions at the end of input."""
    sess.prepare(spark)
    run = StreamRun.fresh(spark, "stream_session_burst_sums")
    table = SessionTable(run.output)
    runner.run_to_end(stream_table(spark, tables_dir, "session_events"), None, run.checkpoint,
                      foreach_batch=table.merge)
    return table.closed(spark)


def stream_topic_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arriving topic log with consumer replays dropped, each record written once."""
    sess.prepare(spark)
    out = _run_sink(spark, "stream_topic_dedup", stream_table(spark, tables_dir, "student_log"), topic_dedup_sink)
    return spark.read.parquet(f"{out}/records").drop("batch")


def stream_tally_running_grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running total of all values in arrival order, one total per row, continuously."""
    sess.prepare(spark)
    out = _run_sink(spark, "stream_tally_running_grand_total", stream_table(spark, tables_dir, "tallies"),
                    sinks.grand_total_sink)
    return spark.read.parquet(f"{out}/totals").select("seq", "key", "grand_total")


def stream_report_with_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line window report with, per closed window, how many lines its watermark dropped."""
    sess.prepare(spark)
    out = _run_sink(spark, "stream_report_with_late_lines", stream_table(spark, tables_dir, "timed_lines"),
                    line_report.report_sink)
    return line_report.report_with_late_lines(spark, out)


def student_ingest_restartable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded student records ingested continuously; restarts neither lose nor repeat records."""
    sess.prepare(spark)
    out = _run_sink(spark, "student_ingest_restartable", stream_table(spark, tables_dir, "student_log"), ingest_sink)
    return spark.read.parquet(f"{out}/records").select(*DECODED_COLUMNS)


def stream_student_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving student records re-encoded as JSON into a topic-shaped folder."""
    sess.prepare(spark)
    out = _run_sink(spark, "stream_student_publish", stream_table(spark, tables_dir, "student_log"), publish_sink)
    return spark.read.parquet(f"{out}/records").drop("batch")


def publish_to_kafka(rows: DataFrame, options: dict[str, str], checkpoint: str,
                     trigger: str = "5 seconds"):
    """Continuously produce output-topic rows to Kafka; the checkpoint makes restarts resume.

    Kafka's sink is at-least-once: after a failure a batch may be produced
    again.  Rows with a ``headers`` column carry it along, so consumers can drop
    such copies by the source position in it (``roster.source_header``).
    """
    columns = [c for c in ("key", "value", "topic", "headers") if c in rows.columns]
    return runner.start(rows.select(*columns), None, checkpoint,
                        available_now=False, processing_time=trigger, fmt="kafka",
                        options=options)


def student_counts_sink(folder: str) -> sinks.Sink:
    return windows.class_counts_sink(folder, STUDENTS)


def stream_student_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Men and others per sex and 5 s clamped-time window, continuously."""
    sess.prepare(spark)
    out = _run_sink(spark, "stream_student_class_counts", stream_table(spark, tables_dir, "student_log"),
                    student_counts_sink)
    return windows.class_counts(spark, out)
