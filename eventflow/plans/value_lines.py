"""Jobs over captured ``key,int`` lines with their arrival time (table ``value_lines``).

Input rows are ``seq bigint, received_at timestamp, value string``; rows with
equal ``seq`` were captured twice and count once.  The arrival time
``received_at`` serves as the processing-time clock of each line.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from ..functions import parse_value_lines as parse_lines
from ..operators import Scan, count_rows, cumulative_counts, sessions, tumbling
from ..sources import read_table

WINDOW = "5 seconds"
GAP = timedelta(seconds=5)


def arrived_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, received_at, value`` with one row per ``seq``."""
    return read_table(spark, tables_dir, "value_lines").dropDuplicates(["seq"])


def split_value_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)``: ``seq, key, v, received_at`` and ``seq, value``."""
    parsed = parse_lines(lines)
    good = parsed.where("valid").select("seq", "key", "v", "received_at")
    bad = parsed.where(~F.col("valid")).select("seq", "value")
    return good, bad


def parsed_value_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_value_lines(arrived_lines(spark, tables_dir))[0]


def parse_value_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ``key,int`` lines stamped with their arrival time; the rest is quarantined."""
    sess.prepare(spark)
    return parsed_value_lines(spark, tables_dir)


def write_parsed_value_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write parsed lines and the quarantine in one pass (partitioned by ``status``)."""
    sess.prepare(spark)
    parsed = parse_lines(arrived_lines(spark, tables_dir))
    out = parsed.select("seq", "value", "key", "v", "received_at",
                        F.when(F.col("valid"), "parsed").otherwise("quarantined").alias("status"))
    out, obs = count_rows(out, "parse_value_lines",
                          parsed=F.count_if(F.col("status") == "parsed"),
                          quarantined=F.count_if(F.col("status") == "quarantined"))
    out.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    return obs.get


def value_window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and 5 s arrival window: number of parsed lines and their sum."""
    sess.prepare(spark)
    return tumbling(parsed_value_lines(spark, tables_dir), ["key"], "received_at", WINDOW,
                    F.count(F.lit(1)).alias("n"), F.sum("v").alias("total"))


def value_line_arrival_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, sums over sessions of arrival time that end after 5 s without a line."""
    sess.prepare(spark)
    s = sessions(parsed_value_lines(spark, tables_dir), ["key"], "received_at", GAP,
                 [Scan("total", "sum", "v")])
    return s.select("key", "session_start", "session_end", "n", "total")


def line_cumulative_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-line keys counted per 5 s arrival window, with each key's running total."""
    sess.prepare(spark)
    lines = arrived_lines(spark, tables_dir).select(F.col("value").alias("key"), "received_at")
    counts = tumbling(lines, ["key"], "received_at", WINDOW, F.count(F.lit(1)).alias("n"))
    return cumulative_counts(counts, ["key"])


def line_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines, parsed or not, counted per 5 s arrival window under one constant key."""
    sess.prepare(spark)
    return tumbling(arrived_lines(spark, tables_dir), [], "received_at", WINDOW,
                    F.count(F.lit(1)).alias("n"))


def socket_closed_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the single session of its parsed lines when every line has time 0.

    With a constant event time every line of a key falls in one session
    ``[0, 5 s)``, which closes when input ends; the sessionizer therefore
    reduces to a keyed aggregate with map-side partial aggregation.
    """
    sess.prepare(spark)
    timed = parsed_value_lines(spark, tables_dir).withColumn("event_time", F.timestamp_millis(
        F.lit(0)))
    s = sessions(timed, ["key"], "event_time", GAP, [Scan("total", "sum", "v")])
    return s.select("key", "session_start", "session_end", "n", "total")


_VALID_VALUE_LINES = """
WITH d AS (SELECT seq, any_value(received_at) AS received_at, any_value(value) AS value
           FROM value_lines GROUP BY seq),
p AS (SELECT seq, received_at, string_split(value, ',') AS f FROM d),
v AS (SELECT seq, f[1] AS key, TRY_CAST(f[2] AS INTEGER) AS v, received_at FROM p
      WHERE len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]+'))
SELECT seq, key, v, received_at FROM v WHERE v IS NOT NULL
"""

PARSE_VALUE_LINES_SQL = f"""
WITH v AS ({_VALID_VALUE_LINES})
SELECT seq, key, v, make_timestamp(epoch_us(received_at)) AS received_at FROM v
"""

VALUE_WINDOW_SUMS_SQL = f"""
WITH v AS ({_VALID_VALUE_LINES}),
w AS (SELECT key, v, epoch_us(received_at) AS us FROM v)
SELECT key, make_timestamp(us - us % 5000000) AS window_start,
       make_timestamp(us - us % 5000000 + 5000000) AS window_end,
       count(*) AS n, CAST(sum(v) AS BIGINT) AS total
FROM w GROUP BY key, us - us % 5000000
"""

VALUE_LINE_ARRIVAL_SESSIONS_SQL = f"""
WITH v AS ({_VALID_VALUE_LINES}),
t AS (SELECT key, v, epoch_us(received_at) AS us FROM v),
f AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY key ORDER BY us) <= 5000000
                     THEN 0 ELSE 1 END AS new FROM t),
s AS (SELECT *, sum(new) OVER (PARTITION BY key ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid
      FROM f)
SELECT key, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 5000000)
       AS session_end, count(*) AS n, CAST(sum(v) AS BIGINT) AS total
FROM s GROUP BY key, sid
"""

LINE_CUMULATIVE_COUNTS_SQL = """
WITH d AS (SELECT seq, any_value(received_at) AS received_at, any_value(value) AS value
           FROM value_lines GROUP BY seq),
w AS (SELECT value AS key, epoch_us(received_at) - epoch_us(received_at) % 5000000 AS ws,
             count(*) AS n FROM d GROUP BY 1, 2)
SELECT key, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, n,
       CAST(sum(n) OVER (PARTITION BY key ORDER BY ws ROWS UNBOUNDED PRECEDING) AS BIGINT)
       AS cumulative
FROM w
"""

LINE_WINDOW_COUNTS_SQL = """
WITH d AS (SELECT seq, any_value(received_at) AS received_at FROM value_lines GROUP BY seq),
w AS (SELECT epoch_us(received_at) - epoch_us(received_at) % 5000000 AS ws FROM d)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       count(*) AS n
FROM w GROUP BY ws
"""

SOCKET_CLOSED_SESSIONS_SQL = f"""
WITH v AS ({_VALID_VALUE_LINES})
SELECT key, make_timestamp(0) AS session_start, make_timestamp(5000000) AS session_end,
       count(*) AS n, CAST(sum(v) AS BIGINT) AS total
FROM v GROUP BY key
"""
