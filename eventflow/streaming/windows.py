"""Windows that fill over several micro-batches, without per-key Python code.

Counts are combined before any shuffle, so a hot key costs a task one row per
window.  Windows still open are few, as the watermark follows the input; they
are stored as a whole with each batch, and a closed one is handed out once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import decode_students, is_decoded
from ..functions.parsing import millis_to_timestamp
from ..operators import Scan, lookup, running
from ..operators.ordered import bucket_width
from ..operators.windows import window_number
from ..sources.topics import select_topics
from .replays import SeenPositions
from .sinks import Sink, write_batch
from .tables import BUCKET, StoredTable, hashed

SPREAD = 8
_KINDS = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Progress:
    """A few named whole numbers that a stream carries from batch to batch, stored at ``path``."""

    path: str

    @property
    def _table(self) -> StoredTable:
        return StoredTable(self.path, "name string, value long")

    def before(self, spark: SparkSession, batch_id: int) -> dict[str, int]:
        return {r["name"]: r["value"] for r in self._table.rows_before(spark, batch_id).collect()}

    def set(self, spark: SparkSession, batch_id: int, values: dict[str, int]) -> None:
        rows = spark.createDataFrame([(n, v, 0) for n, v in values.items()], f"name string, value long, {BUCKET} long")
        self._table.merge(spark, batch_id, [0], lambda _: rows)


@dataclass(frozen=True)
class OpenWindows:
    """Open windows of a string ``key``, numbered by ``window``, with mergeable long values, at ``path``."""

    path: str
    values: Sequence[Scan]

    def add(self, rows: DataFrame, batch_id: int, closed_below: int, then: Callable[[DataFrame], None]) -> None:
        """Add ``key, window`` and values; windows numbered below ``closed_below`` go to ``then`` and are forgotten."""
        spark, names = rows.sparkSession, [v.name for v in self.values]
        table = StoredTable(self.path, f"key string, window long, {', '.join(f'{n} long' for n in names)}")
        columns = ["key", "window", *names]
        windows = (table.rows_before(spark, batch_id).where("window IS NOT NULL").select(*columns)
                   .union(rows.select(*columns)).groupBy("key", "window")
                   .agg(*[_KINDS[v.kind](v.name).alias(v.name) for v in self.values])).persist()
        try:
            then(windows.where(F.col("window") < closed_below))
            still_open = windows.where(F.col("window") >= closed_below).withColumn(BUCKET, hashed("key", buckets=SPREAD))
            # one row without a window in every bucket, so that none is left with closed windows only
            marks = spark.range(SPREAD).select(*[F.lit(None).cast(t).alias(c) for c, t in windows.dtypes],
                                               F.col("id").alias(BUCKET))
            table.merge(spark, batch_id, range(SPREAD), lambda _: still_open.union(marks))
        finally:
            windows.unpersist()


def cumulative_counts_sink(folder: str, size_us: int = 5_000_000) -> Sink:
    """Count whole lines per arrival window, with never-reset totals, in ``folder/counts``.

    A window is written once, when a line arrives at or after its end.
    """
    progress = Progress(f"{folder}/progress")
    totals = StoredTable(f"{folder}/totals", "key string, total long")
    combine = lambda rows: rows.groupBy("key").agg(F.sum("total").alias("total"))

    def count(lines: DataFrame, batch_id: int) -> None:
        spark, at = lines.sparkSession, F.unix_micros("received_at")
        newest = max((t for t in (lines.agg(F.max(at)).first()[0], progress.before(spark, batch_id).get("newest"))
                      if t is not None), default=None)
        if newest is None:
            return
        new = lines.groupBy(F.col("value").alias("key"), window_number(at, size_us).alias("window")).agg(
            F.count(F.lit(1)).alias("n"))

        def write(closed: DataFrame) -> None:
            touched = [r[0] for r in closed.select(hashed("key")).distinct().collect()]
            so_far = Window.partitionBy("key").orderBy("window").rowsBetween(Window.unboundedPreceding, 0)
            before = totals.rows_before(spark, batch_id, touched)
            write_batch(closed.withColumn("_sum", F.sum("n").over(so_far)).join(before, "key", "left").select(
                "key", F.timestamp_micros(F.col("window") * size_us).alias("window_start"),
                F.timestamp_micros((F.col("window") + 1) * size_us).alias("window_end"), "n",
                (F.col("_sum") + F.coalesce("total", F.lit(0))).alias("cumulative")), f"{folder}/counts", batch_id)
            totals.upsert(closed.groupBy("key").agg(F.sum("n").alias("total")), batch_id, hashed("key"), combine)

        OpenWindows(f"{folder}/open", [Scan("n", "sum", "n")]).add(new, batch_id, newest // size_us, write)
        progress.set(spark, batch_id, {"newest": newest})

    return SeenPositions(f"{folder}/seen", log=(), offset="seq").first_only(count)


def class_counts_table(folder: str) -> StoredTable:
    return StoredTable(f"{folder}/counts", "sex string, window long, man long, woman long")


def class_counts_sink(folder: str, topic: str, size_ms: int = 5_000) -> Sink:
    """Count men and others per sex and window of clamped time in the stored table of ``folder``.

    A record's time is the largest payload time of its partition so far; the
    records of a partition arrive in the order of their offsets.  A partition
    that lags behind the others adds to windows that are stored already.
    """
    tops = StoredTable(f"{folder}/tops", "partition int, top long")
    highest = lambda rows: rows.groupBy("partition").agg(F.max("top").alias("top"))
    add = lambda rows: rows.groupBy("sex", "window").agg(F.sum("man").alias("man"), F.sum("woman").alias("woman"))

    def count(log: DataFrame, batch_id: int) -> None:
        found = decode_students(log.withColumnRenamed("timestamp", "record_time")).where(
            is_decoded(F.col("status")) & F.col("timestamp").isNotNull() & F.col("sex").isNotNull())
        found = found.select("partition", "offset", "sex", "timestamp").persist()  # so decoded once
        clamped = running(found, ["offset"],
                          [Scan("_top", "max", "timestamp")], keys=["partition"],
                          width=bucket_width(log, "offset"))  # sized without decoding
        before = tops.rows_before(log.sparkSession, batch_id)
        timed = lookup(clamped, before, "partition").select(
            "partition", "sex", F.greatest("_top", "top").alias("top")).persist()
        try:
            is_man = F.col("sex") == "man"
            counted = timed.groupBy("sex", window_number(F.col("top"), size_ms).alias("window")).agg(
                F.count_if(is_man).alias("man"), F.count_if(~is_man).alias("woman"))
            hour = F.floor(F.col("window") * size_ms / 3_600_000)
            class_counts_table(folder).upsert(counted, batch_id, hour * 4 + F.pmod(F.xxhash64("sex"), F.lit(4)), add)
            tops.upsert(highest(timed), batch_id, F.lit(0), highest)
        finally:
            timed.unpersist()
            found.unpersist()

    first = SeenPositions(f"{folder}/seen").first_only(count)
    return lambda log, batch_id: first(select_topics(log, topics=[topic]), batch_id)


def class_counts(spark: SparkSession, folder: str, size_ms: int = 5_000) -> DataFrame:
    """The counts of :func:`class_counts_sink`: two rows, ``man`` and ``woman``, per sex and window."""
    start = F.try_multiply("window", F.lit(size_ms))
    labels = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("n")) for c in ("man", "woman")])
    return class_counts_table(folder).read(spark).select(
        "sex", millis_to_timestamp(start).alias("window_start"),
        millis_to_timestamp(F.try_add(start, F.lit(size_ms))).alias("window_end"), F.inline(labels))
