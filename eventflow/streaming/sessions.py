"""Session sums kept up to date while late events still change them.

Spark's own session windows drop an event that arrives after its session has
been written.  Here sessions are rows of a stored table, and every micro-batch
merges its own sessions in: a late event may extend a stored session, join two
of them or add one, and their rows are replaced.

The table is cut by time, so that a batch rewrites only the periods its events
fall into.  A session is stored in each period it reaches, and thus found from
any of them; the copy in the period of its first event is its ``home``.  The
watermark is the latest event so far.  A session that it has not closed yet
lies in the table as well, as later batches need it, but readers don't see it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import millis_to_timestamp
from ..operators import Scan
from ..operators.sessions import join_pieces, whole_number_sessions
from ..operators.windows import window_number
from .tables import BUCKET, StoredTable

COLUMNS = ["key", "first", "last", "n", "total"]
TOTAL = [Scan("total", "sum", "total")]


@dataclass(frozen=True)
class SessionTable:
    """Stored sessions at ``path``: per string key, events at most ``gap_ms`` apart.

    ``period_ms`` is the time that one part of the table covers, and ``spread``
    the number of parts into which the keys of a period are dealt.
    """

    path: str
    gap_ms: int = 5_000
    period_ms: int = 3_600_000
    spread: int = 4

    @property
    def _table(self) -> StoredTable:
        return StoredTable(self.path, "key string, first long, last long, n long, total long, home boolean")

    def _buckets(self, around: int = 0) -> Column:
        """The buckets of all periods that a session reaches, or comes near to."""
        first = F.coalesce(F.try_subtract("first", F.lit(around)), "first")
        last = F.coalesce(F.try_add("last", F.lit(around)), "last")
        periods = F.sequence(window_number(first, self.period_ms), window_number(last, self.period_ms))
        return F.transform(periods, lambda p: p * self.spread + F.pmod(F.xxhash64("key"), F.lit(self.spread)))

    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of events: ``key``, ``ms`` (epoch milliseconds) and ``v``.

        Events without a time or a value are left out.  Use as a ``foreachBatch`` sink.
        """
        spark = events.sparkSession
        new = whole_number_sessions(events.where("v IS NOT NULL"), ["key"], F.col("ms").cast("long"), self.gap_ms,
                                    [Scan("total", "sum", "v")], self.period_ms).select(*COLUMNS).persist()
        try:
            near = [r[0] for r in new.select(F.explode(self._buckets(self.gap_ms))).distinct().collect()]
            stored = self._table.rows_before(spark, batch_id, near).select(*COLUMNS).distinct()
            joined = join_pieces(stored.withColumn("_new", F.lit(0)).union(new.withColumn("_new", F.lit(1))),
                                 ["key"], self.gap_ms, [*TOTAL, Scan("_new", "max", "_new")])
            changed = joined.where("_new = 1").select(*COLUMNS).persist()
            try:
                copies = changed.select(*COLUMNS, F.posexplode(self._buckets()).alias("_place", BUCKET)).select(
                    *COLUMNS, (F.col("_place") == 0).alias("home"), BUCKET)
                touched = [r[0] for r in copies.select(BUCKET).distinct().collect()]
                self._table.merge(spark, batch_id, touched, lambda rows: self._replace(rows, copies))
            finally:
                changed.unpersist()
        finally:
            new.unpersist()

    @staticmethod
    def _replace(rows: DataFrame, changed: DataFrame) -> DataFrame:
        """Stored sessions of some buckets without those that a changed one has taken in."""
        both = rows.withColumn("_new", F.lit(False)).unionByName(changed.withColumn("_new", F.lit(True)))
        order = Window.partitionBy(BUCKET, "key").orderBy("first", F.desc("_new"))
        taken_in_until = F.max(F.when(F.col("_new"), F.col("last"))).over(
            order.rowsBetween(Window.unboundedPreceding, 0))
        return both.withColumn("_until", taken_in_until).where(
            F.col("_new") | F.col("_until").isNull() | (F.col("first") > F.col("_until"))).drop("_new", "_until")

    def closed(self, spark: SparkSession) -> DataFrame:
        """Sessions that the latest event has closed: ``key, session_start, session_end, n, total``."""
        stored = self._table.read(spark).where("home")
        end = F.try_add("last", F.lit(self.gap_ms))
        return stored.where(end <= stored.agg(F.max("last")).scalar()).select(
            "key", millis_to_timestamp(F.col("first")).alias("session_start"),
            millis_to_timestamp(end).alias("session_end"), "n", "total")


def session_sums_sink(path: str, gap_ms: int = 5_000) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that keeps the session sums at ``path``."""
    return SessionTable(path, gap_ms).merge
