"""Jobs over bursts of kiosk activity (table ``session_events``).

Rows are ``seq, key, v, ms`` with event time ``ms`` in epoch milliseconds.
Sessions per key end after more than 5 s without events; rows exactly 5 s
apart share a session.  One kiosk holds about a tenth of all rows, so
sessions are built by the bucketed sessionizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session as sess
from ..functions.parsing import millis_to_timestamp
from ..operators import Scan
from ..operators.sessions import whole_number_sessions
from ..operators.windows import window_number
from ..sources import read_table

GAP_MS = 5_000
MINUTE_MS = 60_000
BUCKET_MS = 3_600_000  # time that one task takes of a key at once


def kiosk_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a value."""
    return read_table(spark, tables_dir, "session_events").where(F.col("v").isNotNull())


def kiosk_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, first, last`` (epoch ms of a session's first and last event), ``n`` and ``total``."""
    return whole_number_sessions(kiosk_events(spark, tables_dir), ["key"], F.col("ms"), GAP_MS,
                                 [Scan("total", "sum", "v")], BUCKET_MS)


def _with_times(found: DataFrame) -> DataFrame:
    return found.select("key", millis_to_timestamp(F.col("first")).alias("session_start"),
                        millis_to_timestamp(F.try_add("last", F.lit(GAP_MS))).alias("session_end"),
                        "n", F.col("total").cast("bigint"))


def session_burst_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kiosk session: start, end (last event + 5 s), events and value total."""
    sess.prepare(spark)
    return _with_times(kiosk_sessions(spark, tables_dir))


def kiosk_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kiosk: sessions, events, value total and the longest session (ms)."""
    sess.prepare(spark)
    return kiosk_sessions(spark, tables_dir).groupBy("key").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n").alias("n"),
        F.sum("total").cast("bigint").alias("total"), F.max(F.col("last") - F.col("first")).alias("longest_ms"))


def closed_kiosk_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions an ascending watermark has closed by the end of input.

    The watermark ends at the largest event time ``M``; a session is closed
    when its end is at or before ``M``.  ``M`` is a scalar subquery, so the
    plan stays lazy.
    """
    sess.prepare(spark)
    final_watermark = kiosk_events(spark, tables_dir).agg(F.max("ms")).scalar()
    return _with_times(kiosk_sessions(spark, tables_dir).where(
        F.try_add("last", F.lit(GAP_MS)) <= final_watermark))


def kiosk_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute: how many kiosks were in a session at once at its peak, when, and their busy time.

    Each session is cut at the minutes it reaches, so a minute needs nothing
    from the one before it.  Starts and ends at the same instant are summed
    before they are put in order: a minute has at most 60,000 instants,
    however many kiosks there are.
    """
    sess.prepare(spark)
    end = F.try_add("last", F.lit(GAP_MS))
    minute = F.explode(F.sequence(window_number(F.col("first"), MINUTE_MS), window_number(end - 1, MINUTE_MS)))
    cut = (kiosk_sessions(spark, tables_dir).select("first", end.alias("end"), minute.alias("minute"))
           .select("minute", F.greatest("first", F.col("minute") * MINUTE_MS).alias("from"),
                   F.least("end", (F.col("minute") + 1) * MINUTE_MS).alias("until")))
    changes = cut.select("minute", F.inline(F.array(
        F.struct(F.col("from").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))))
    # busy time is the sum of all ends less the sum of all starts, each taken from its minute's start
    instants = changes.groupBy("minute", "at").agg(
        F.sum("change").alias("change"),
        F.sum(-F.col("change") * (F.col("at") - F.col("minute") * MINUTE_MS)).alias("busy_ms"))
    so_far = Window.partitionBy("minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = instants.withColumn("busy", F.sum("change").over(so_far))
    peak = F.max(F.struct(F.col("busy"), (-F.col("at")).alias("earlier")))
    return counted.groupBy("minute").agg(peak.alias("_peak"), F.sum("busy_ms").alias("busy_ms")).select(
        millis_to_timestamp(F.col("minute") * MINUTE_MS).alias("minute_start"), F.col("_peak.busy").alias("peak"),
        millis_to_timestamp(-F.col("_peak.earlier")).alias("peak_at"), "busy_ms")


def trending_kiosks(spark: SparkSession, tables_dir: str, minutes: int = 10, most: int = 10) -> DataFrame:
    """Every minute, the kiosks with the highest totals over the last ten minutes.

    Events are summed per kiosk and minute first.  A kiosk's window changes only
    when a minute enters or leaves it; so each of its active minutes gives the
    totals of all windows up to its next active one, from the sums of the few
    minutes before it.  Tasks rank their own rows before the shuffle, so little
    more than ten rows per window and task are ranked together.
    """
    sess.prepare(spark)
    sums = (kiosk_events(spark, tables_dir).groupBy("key", window_number(F.col("ms"), MINUTE_MS).alias("minute"))
            .agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("n")))
    by_time = Window.partitionBy("key").orderBy("minute")
    recent = F.collect_list(F.struct("minute", "total", "n")).over(by_time.rangeBetween(1 - minutes, 0))
    last = F.least(F.lead("minute").over(by_time) - 1, F.col("minute") + (minutes - 1))
    windows = sums.select("key", recent.alias("recent"), F.sequence("minute", last).alias("lasts")).select(
        "key", "recent", F.explode("lasts").alias("last"))
    inside = F.filter("recent", lambda m: m.minute > F.col("last") - minutes)
    add = lambda field: F.aggregate(inside, F.lit(0).cast("long"), lambda total, m: total + m[field])
    totals = windows.select("last", "key", add("total").alias("total"), add("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("last").orderBy(F.desc("total"), "key"))
    return totals.withColumn("rank", rank).where(F.col("rank") <= most).select(
        millis_to_timestamp((F.col("last") + 1) * MINUTE_MS).alias("window_end"), "rank", "key", "total", "n")


_SESSIONS = """
WITH t AS (SELECT key, v, ms FROM session_events WHERE v IS NOT NULL),
f AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY key ORDER BY ms) <= 5000
                     THEN 0 ELSE 1 END AS new FROM t),
s AS (SELECT *, sum(new) OVER (PARTITION BY key ORDER BY ms ROWS UNBOUNDED PRECEDING) AS sid
      FROM f)
SELECT key, min(ms) AS first_ms, max(ms) AS last_ms, count(*) AS n, CAST(sum(v) AS BIGINT) AS total
FROM s GROUP BY key, sid
"""

SESSION_BURST_SUMS_SQL = f"""
WITH s AS ({_SESSIONS})
SELECT key, make_timestamp(first_ms * 1000) AS session_start,
       make_timestamp((last_ms + 5000) * 1000) AS session_end, n, total FROM s
"""

KIOSK_SESSION_SUMMARY_SQL = f"""
WITH s AS ({_SESSIONS})
SELECT key, count(*) AS sessions, CAST(sum(n) AS BIGINT) AS n, CAST(sum(total) AS BIGINT) AS total,
       max(last_ms - first_ms) AS longest_ms
FROM s GROUP BY key
"""

CLOSED_KIOSK_SESSIONS_SQL = f"""
WITH s AS ({_SESSIONS})
SELECT key, make_timestamp(first_ms * 1000) AS session_start,
       make_timestamp((last_ms + 5000) * 1000) AS session_end, n, total FROM s
WHERE last_ms + 5000 <= (SELECT max(ms) FROM session_events WHERE v IS NOT NULL)
"""

KIOSK_CONCURRENCY_SQL = f"""
WITH s AS (SELECT first_ms AS a, last_ms + 5000 AS b FROM ({_SESSIONS})),
m AS (SELECT unnest(range(a // 60000, (b - 1) // 60000 + 1)) AS minute, a, b FROM s),
c AS (SELECT minute, greatest(a, minute * 60000) AS a, least(b, minute * 60000 + 60000) AS b FROM m),
p AS (SELECT i.minute, i.a AS t, (SELECT count(*) FROM c WHERE c.minute = i.minute AND c.a <= i.a AND i.a < c.b)
        AS busy FROM (SELECT DISTINCT minute, a FROM c) i),
h AS (SELECT minute, max(busy) AS peak, arg_min(t, (-busy, t)) AS t FROM p GROUP BY minute)
SELECT make_timestamp(minute * 60000000) AS minute_start, any_value(peak) AS peak,
       make_timestamp(any_value(t) * 1000) AS peak_at, CAST(sum(b - a) AS BIGINT) AS busy_ms
FROM h JOIN c USING (minute) GROUP BY minute
"""

TRENDING_KIOSKS_SQL = """
WITH e AS (SELECT key, v, unnest(range(ms // 60000 + 1, ms // 60000 + 11)) AS w FROM session_events
           WHERE v IS NOT NULL),
t AS (SELECT w, key, CAST(sum(v) AS BIGINT) AS total, count(*) AS n FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY total DESC, encode(key)) AS rank FROM t)
SELECT make_timestamp(w * 60000000) AS window_end, CAST(rank AS INTEGER) AS rank, key, total, n FROM r WHERE rank <= 10
"""
