"""The window report over arriving lines, with every line that its watermark drops accounted for.

One pass over each micro-batch marks the late lines by the rule of the batch
report: a line is late if its window had closed before it came.  Lines in time
go into the open windows, which are kept with the watermark in a small stored
table; a window is written to the report once, when the watermark closes it.
Late lines are written to a side output, once each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse_timed_lines
from ..functions.parsing import millis_to_timestamp
from ..operators import Scan, mark_late
from ..operators.windows import window_number
from .sinks import Sink, write_batch
from .windows import OpenWindows, Progress

WINDOW_MS, DELAY_MS = 3_000, 10_000
VALUES = [Scan("n", "sum", "n"), Scan("first", "min", "first"), Scan("last", "max", "last")]


def report_sink(folder: str, size_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS) -> Sink:
    """Write closed windows to ``folder/report`` and late lines to ``folder/late``.

    Lines (``seq, value``) arrive in ``seq`` order; only copies may come later.
    """
    progress = Progress(f"{folder}/progress")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = {"seq": None, "top": 0} | progress.before(spark, batch_id)
        lines = parse_timed_lines(batch).where("valid").select("seq", "key", "ms")
        fresh = lines if before["seq"] is None else lines.where(F.col("seq") > before["seq"])
        marked = mark_late(fresh, ["seq"], "ms", size_ms, delay_ms, initial_ms=before["top"], drop_copies=True).select(
            "seq", "key", "ms", "late", window_number(F.col("ms"), size_ms).alias("window")).persist()
        try:
            seq, top = marked.agg(F.max("seq"), F.max("ms")).first()
            now = before if seq is None else {"seq": seq, "top": max(before["top"], top)}
            write_batch(marked.where("late").select("seq", "key", millis_to_timestamp(F.col("ms")).alias("event_time"),
                                                    "window"), f"{folder}/late", batch_id)
            kept = marked.where(~F.col("late")).groupBy("key", "window").agg(
                F.count(F.lit(1)).alias("n"), F.min("ms").alias("first"), F.max("ms").alias("last"))
            OpenWindows(f"{folder}/open", VALUES).add(
                kept, batch_id, (now["top"] - delay_ms + 1) // size_ms,
                lambda closed: write_batch(closed, f"{folder}/report", batch_id))
            progress.set(spark, batch_id, now)
        finally:
            marked.unpersist()
    return apply


def report_with_late_lines(spark: SparkSession, folder: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Every closed window that had a line: those kept, with first and last time, and how many were dropped."""
    report = spark.read.parquet(f"{folder}/report").select("key", "window", "n", "first", "last", F.lit(0).alias("late"))
    late = spark.read.parquet(f"{folder}/late").groupBy("key", "window").agg(F.count(F.lit(1)).alias("late")).select(
        "key", "window", F.lit(0).alias("n"), *[F.lit(None).cast("long").alias(c) for c in ("first", "last")], "late")
    both = report.union(late).groupBy("key", "window").agg(
        F.sum("n").alias("n"), F.max("first").alias("first"), F.max("last").alias("last"), F.sum("late").alias("late"))
    start = F.try_multiply("window", F.lit(size_ms))
    return both.select("key", millis_to_timestamp(start).alias("window_start"),
                       millis_to_timestamp(F.try_add(start, F.lit(size_ms))).alias("window_end"), "n",
                       millis_to_timestamp(F.col("first")).alias("first_time"),
                       millis_to_timestamp(F.col("last")).alias("last_time"), "late")
