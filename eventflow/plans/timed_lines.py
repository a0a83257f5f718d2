"""Jobs over captured ``key,epochMillis`` lines (table ``timed_lines``).

Input rows are ``seq bigint, value string``; ``seq`` is the arrival order
and rows with equal ``seq`` are captured twice, so each ``seq`` counts once.
Lines that do not parse are quarantined, never fatal.  Event time is the
parsed epoch millisecond value; the watermark after a line is the largest
event time of valid lines so far (starting at 0) minus the delay.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session as sess
from ..functions import parse_timed_lines as parse_lines
from ..functions import window_report
from ..functions.parsing import millis_to_timestamp
from ..operators.windows import window_start_ms
from ..operators import Scan, count_rows, lookup, mark_late, running, smallest_delay, watermark_trace
from ..sources import read_table
from ..streaming.tables import StoredTable

WINDOW_MS = 3_000
DELAY_MS = 10_000


def captured_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, value`` with one row per ``seq``."""
    return read_table(spark, tables_dir, "timed_lines").select("seq", "value").dropDuplicates(
        ["seq"])


def split_timed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)``: ``seq, key, ms, event_time`` and ``seq, value``."""
    parsed = parse_lines(lines)
    good = parsed.where("valid").select("seq", "key", "ms", "event_time")
    bad = parsed.where(~F.col("valid")).select("seq", "value")
    return good, bad


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_timed_lines(captured_lines(spark, tables_dir))[0]


def parsed_lines_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines before copies are removed, for the ordered scans.

    Copies are whole-row equal and share ``seq``; the scans drop them inside
    their own parts (``drop_copies``) rather than in a separate shuffle.
    """
    lines = read_table(spark, tables_dir, "timed_lines").select("seq", "value")
    return split_timed_lines(lines)[0].select("seq", "key", "ms")


def parse_timed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines as ``seq, key, ms, event_time``; invalid ones go to the quarantine."""
    sess.prepare(spark)
    return parsed_lines(spark, tables_dir)


def write_parsed_timed_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write parsed lines and the quarantine in one pass and return the counts.

    Both land in ``out_dir`` partitioned by ``status`` (``parsed`` rows carry
    ``key, ms, event_time``; ``quarantined`` rows keep the raw ``value``).
    """
    sess.prepare(spark)
    parsed = parse_lines(captured_lines(spark, tables_dir))
    out = parsed.select("seq", "value", "key", "ms", "event_time",
                        F.when(F.col("valid"), "parsed").otherwise("quarantined").alias("status"))
    out, obs = count_rows(out, "parse_timed_lines",
                          parsed=F.count_if(F.col("status") == "parsed"),
                          quarantined=F.count_if(F.col("status") == "quarantined"))
    out.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    return obs.get


def line_watermark_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid line: event time, running maximum (never below 0) and 10 s watermark."""
    sess.prepare(spark)
    traced = watermark_trace(parsed_lines_with_copies(spark, tables_dir), ["seq"], "ms", DELAY_MS,
                             drop_copies=True)
    return traced.select("seq", "key", millis_to_timestamp(F.col("ms")).alias("event_time"),
                         "running_max", "watermark")


def marked_lines(spark: SparkSession, tables_dir: str, size_ms: int = WINDOW_MS,
                 delay_ms: int = DELAY_MS) -> DataFrame:
    return mark_late(parsed_lines_with_copies(spark, tables_dir), ["seq"], "ms", size_ms,
                     delay_ms, drop_copies=True)


def late_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The side output of late lines: those whose 3 s window the watermark already closed."""
    sess.prepare(spark)
    late = marked_lines(spark, tables_dir).where("late")
    return late.select("seq", "key", millis_to_timestamp(F.col("ms")).alias("event_time"),
                       millis_to_timestamp(F.col("window_end_ms")).alias("window_end"),
                       millis_to_timestamp(F.col("watermark_before_ms")).alias(
                           "watermark_before"))


def report_rows(windows: DataFrame, *others: str) -> DataFrame:
    """Report rows, with ``others`` before the counts, of ``key, window_start_ms, window_end_ms, n, first, last``."""
    out = windows.select("key",
                         millis_to_timestamp(F.col("window_start_ms")).alias("window_start"),
                         millis_to_timestamp(F.col("window_end_ms")).alias("window_end"),
                         *others, "n",
                         millis_to_timestamp(F.col("first")).alias("first_time"),
                         millis_to_timestamp(F.col("last")).alias("last_time"))
    return out.withColumn("report", window_report(
        F.col("key"), F.col("n"), F.col("first_time"), F.col("last_time"),
        F.col("window_start"), F.col("window_end")))


def window_report_frame(marked: DataFrame) -> DataFrame:
    """Summaries of kept lines per key and window, with the rendered report line."""
    kept = marked.where(~F.col("late"))
    return report_rows(kept.groupBy("key", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("n"), F.min("ms").alias("first"), F.max("ms").alias("last")))


def line_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and 3 s event-time window of kept lines: count, first and last time, report."""
    sess.prepare(spark)
    return window_report_frame(marked_lines(spark, tables_dir))


def stored_report(path: str) -> StoredTable:
    """The window report as a stored table, which corrections can be merged into."""
    return StoredTable(path, "key string, window_start timestamp, window_end timestamp, n long, "
                             "first_time timestamp, last_time timestamp, report string")


def merge_report(path: str, rows: DataFrame, batch_id: int) -> None:
    """Add report rows to a stored report, or replace those of the same key and window.

    Of two versions of a window the one with more lines is the later one, as
    lines are only ever added; so rows may be merged again, in any order.
    """
    def newest(both: DataFrame) -> DataFrame:
        later = F.max_by(F.struct("window_end", "n", "first_time", "last_time", "report"), "n")
        return both.groupBy("key", "window_start").agg(later.alias("_l")).select("key", "window_start", "_l.*")

    day = F.floor(F.unix_micros("window_start") / 86_400_000_000)
    bucket = F.coalesce(day, F.lit(0)) * 8 + F.pmod(F.xxhash64("key"), F.lit(8))
    table = stored_report(path)
    columns = [c.split()[0] for c in table.schema.split(", ")]
    table.upsert(rows.select(*columns), batch_id, bucket, newest)


def line_report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windows from which the watermark dropped late lines, restated with all their lines.

    One pass over the lines gives the published figures and the full ones of
    every window.  The report is stored, and the corrections are merged into it.
    """
    sess.prepare(spark)
    folder = sess.run_dir(spark, "line_report_corrections")
    in_time = F.when(~F.col("late"), F.col("ms"))
    (marked_lines(spark, tables_dir).groupBy("key", "window_start_ms", "window_end_ms").agg(
        F.count(in_time).alias("reported_n"), F.min(in_time).alias("reported_first"),
        F.max(in_time).alias("reported_last"), F.count(F.lit(1)).alias("n"), F.min("ms").alias("first"),
        F.max("ms").alias("last")).write.parquet(f"{folder}/windows"))
    windows = spark.read.parquet(f"{folder}/windows")
    published = windows.where("reported_n > 0").select(
        "key", "window_start_ms", "window_end_ms", F.col("reported_n").alias("n"),
        F.col("reported_first").alias("first"), F.col("reported_last").alias("last"))
    merge_report(f"{folder}/report", report_rows(published), 0)
    late = windows.where("n > reported_n")
    merge_report(f"{folder}/report", report_rows(late), 1)
    return report_rows(late, "reported_n")


def write_line_window_report(spark: SparkSession, input_path: str, output_path: str,
                             window_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS) -> None:
    """Entry point: captured lines (``seq, value`` Parquet) in, report text out.

    Writes the report lines as text to ``output_path``, the late lines as
    Parquet to ``output_path/_late`` and the quarantine to
    ``output_path/_quarantine``.
    """
    sess.prepare(spark)
    lines = spark.read.parquet(input_path).select("seq", "value").dropDuplicates(["seq"])
    good, bad = split_timed_lines(lines)
    marked = mark_late(good, ["seq"], "ms", window_ms, delay_ms).persist()
    try:
        (window_report_frame(marked).orderBy("window_start", "key").select("report")
            .write.mode("errorifexists").text(output_path))
        marked.where("late").write.mode("errorifexists").parquet(f"{output_path}/_late")
    finally:
        marked.unpersist()
    bad.write.mode("errorifexists").parquet(f"{output_path}/_quarantine")


def window_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's event times (ms) within each 3 s window, sorted ascending, repeats kept."""
    sess.prepare(spark)
    g = (parsed_lines(spark, tables_dir)
         .groupBy("key", window_start_ms(F.col("ms"), WINDOW_MS).alias("_start"))
         .agg(F.sort_array(F.collect_list("ms")).alias("times")))
    return g.select("key", millis_to_timestamp(F.col("_start")).alias("window_start"), "times")


def sensor_outages(spark: SparkSession, tables_dir: str, factor: int = 10) -> DataFrame:
    """Silences of a sensor (a key) that last over ``factor`` times its median gap, also unfinished ones.

    Gaps are differences to the reading before, taken by a bucketed scan, so a
    sensor with very many readings is spread over tasks.  Its median comes from
    how often each gap occurs.  Gaps are decimals, as times may be any bigint.
    """
    sess.prepare(spark)
    path = f"{sess.run_dir(spark, 'sensor_outages')}/gaps"
    readings = parsed_lines_with_copies(spark, tables_dir).select("key", "ms").distinct()
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    (running(readings, ["ms"], [Scan("before", "max", "ms", exclusive=True)], keys=["key"])
     .select("key", "before", "ms", (exact("ms") - exact("before")).cast("decimal(20,0)").alias("gap"))
     .write.parquet(path))
    gaps = spark.read.parquet(path)
    by_gap = Window.partitionBy("key")
    up_to = F.sum("n").over(by_gap.orderBy("gap").rowsBetween(Window.unboundedPreceding, 0))
    usual = (gaps.where("gap IS NOT NULL").groupBy("key", "gap").agg(F.count(F.lit(1)).alias("n"))
             .select("key", "gap", (2 * up_to >= F.sum("n").over(by_gap)).alias("half"))
             .where("half").groupBy("key").agg(F.min("gap").alias("usual_ms")))
    finished = gaps.select("key", F.col("before").alias("silent_from"), F.col("ms").alias("silent_until"), "gap")
    latest = gaps.agg(F.max("ms")).first()[0]
    lasting = gaps.groupBy("key").agg(F.max("ms").alias("silent_from")).select(
        "key", "silent_from", F.lit(None).cast("long").alias("silent_until"),
        (F.lit(latest).cast("decimal(20,0)") - exact("silent_from")).cast("decimal(20,0)").alias("gap"))
    return (lookup(finished.union(lasting), usual, "key", "inner", materialize=True)
            .where(F.col("gap") > factor * F.col("usual_ms"))
            .select("key", "silent_from", "silent_until", "usual_ms"))


def watermark_delay_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest whole-second delay keeping late drops within 0.1% of valid lines."""
    sess.prepare(spark)
    lines = parsed_lines_with_copies(spark, tables_dir).select("seq", "ms")
    return smallest_delay(lines, ["seq"], "ms", WINDOW_MS, max_drop_fraction=0.001,
                          max_delay_s=86_400, drop_copies=True)


def main(argv: list[str] | None = None) -> None:
    """``python -m eventflow.plans.timed_lines INPUT OUTPUT [--window-ms] [--delay-ms]``."""
    ap = argparse.ArgumentParser(description="Render the windowed line report.")
    ap.add_argument("input")
    ap.add_argument("output")
    ap.add_argument("--window-ms", type=int, default=WINDOW_MS)
    ap.add_argument("--delay-ms", type=int, default=DELAY_MS)
    args = ap.parse_args(argv)
    spark = sess.build_session("line-window-report")
    write_line_window_report(spark, args.input, args.output, args.window_ms, args.delay_ms)


# Expected results in DuckDB SQL over the same tables (views named as the tables).
_VALID_TIMED_LINES = """
WITH d AS (SELECT seq, any_value(value) AS value FROM timed_lines GROUP BY seq),
p AS (SELECT seq, value, string_split(value, ',') AS f FROM d),
v AS (SELECT seq, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS ms FROM p
      WHERE len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]+'))
SELECT seq, key, ms FROM v WHERE ms IS NOT NULL
"""

PARSE_TIMED_LINES_SQL = f"""
WITH v AS ({_VALID_TIMED_LINES})
SELECT seq, key, ms, make_timestamp(ms * 1000) AS event_time FROM v
"""

LINE_WATERMARK_TRACE_SQL = f"""
WITH v AS ({_VALID_TIMED_LINES}),
r AS (SELECT seq, key, ms, greatest(0, max(ms) OVER (ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS mx FROM v)
SELECT seq, key, make_timestamp(ms * 1000) AS event_time,
       make_timestamp(mx * 1000) AS running_max, make_timestamp((mx - 10000) * 1000) AS watermark
FROM r
"""

_MARKED_TIMED_LINES = f"""
WITH v AS ({_VALID_TIMED_LINES}),
r AS (SELECT seq, key, ms,
        greatest(0, coalesce(max(ms) OVER (ORDER BY seq
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS before,
        ms - ((ms % 3000) + 3000) % 3000 AS ws FROM v)
SELECT *, ws + 3000 AS we, (ws + 3000 - 1) <= before - 10000 AS late FROM r
"""

LATE_LINE_AUDIT_SQL = f"""
WITH m AS ({_MARKED_TIMED_LINES})
SELECT seq, key, make_timestamp(ms * 1000) AS event_time, make_timestamp(we * 1000) AS window_end,
       make_timestamp((before - 10000) * 1000) AS watermark_before
FROM m WHERE late
"""

LINE_WINDOW_REPORT_SQL = f"""
WITH m AS ({_MARKED_TIMED_LINES}),
g AS (SELECT key, ws, we, count(*) AS n, min(ms) AS f, max(ms) AS l FROM m WHERE NOT late
      GROUP BY key, ws, we)
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       n, make_timestamp(f * 1000) AS first_time, make_timestamp(l * 1000) AS last_time,
       '(' || key || '),' || n || ',' || strftime(make_timestamp(f * 1000), '%Y-%m-%d %H:%M:%S.%g')
       || ',' || strftime(make_timestamp(l * 1000), '%Y-%m-%d %H:%M:%S.%g')
       || ',' || strftime(make_timestamp(ws * 1000), '%Y-%m-%d %H:%M:%S.%g')
       || ',' || strftime(make_timestamp(we * 1000), '%Y-%m-%d %H:%M:%S.%g') AS report
FROM g
"""

WINDOW_EVENT_TIMES_SQL = f"""
WITH v AS ({_VALID_TIMED_LINES})
SELECT key, make_timestamp((ms - ((ms % 3000) + 3000) % 3000) * 1000) AS window_start,
       list_sort(list(ms)) AS times
FROM v GROUP BY key, ms - ((ms % 3000) + 3000) % 3000
"""

WATERMARK_DELAY_SEARCH_SQL = f"""
WITH m AS ({_MARKED_TIMED_LINES}),
n AS (SELECT count(*) AS valid FROM m),
d AS (SELECT range AS d FROM range(0, 86401)),
r AS (SELECT floor((before - we + 1) / 1000) AS reach FROM m),
c AS (SELECT d.d, (SELECT count(*) FROM r WHERE r.reach >= d.d) AS dropped FROM d
      WHERE d.d <= (SELECT greatest(0, max(reach) + 1) FROM r))
SELECT CAST(min(d) AS INTEGER) AS delay_seconds, CAST(arg_min(dropped, d) AS BIGINT) AS dropped,
       (SELECT valid FROM n) AS valid
FROM c WHERE dropped <= floor(0.001 * (SELECT valid FROM n))
"""

LINE_REPORT_CORRECTIONS_SQL = f"""
WITH m AS ({_MARKED_TIMED_LINES}),
g AS (SELECT key, ws, we, count(*) FILTER (NOT late) AS reported_n, count(*) AS n, min(ms) AS f, max(ms) AS l
      FROM m GROUP BY key, ws, we)
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       reported_n, n, make_timestamp(f * 1000) AS first_time, make_timestamp(l * 1000) AS last_time,
       '(' || key || '),' || n || ',' || strftime(make_timestamp(f * 1000), '%Y-%m-%d %H:%M:%S.%g')
       || ',' || strftime(make_timestamp(l * 1000), '%Y-%m-%d %H:%M:%S.%g')
       || ',' || strftime(make_timestamp(ws * 1000), '%Y-%m-%d %H:%M:%S.%g')
       || ',' || strftime(make_timestamp(we * 1000), '%Y-%m-%d %H:%M:%S.%g') AS report
FROM g WHERE n > reported_n
"""

SENSOR_OUTAGES_SQL = f"""
WITH r AS (SELECT DISTINCT key, CAST(ms AS HUGEINT) AS ms FROM ({_VALID_TIMED_LINES})),
g AS (SELECT key, ms, lead(ms) OVER (PARTITION BY key ORDER BY ms) AS next FROM r),
o AS (SELECT key, next - ms AS gap, row_number() OVER (PARTITION BY key ORDER BY next - ms) AS i,
        count(*) OVER (PARTITION BY key) AS m FROM g WHERE next IS NOT NULL),
u AS (SELECT key, gap AS usual FROM o WHERE i = (m + 1) // 2)
SELECT g.key, CAST(ms AS BIGINT) AS silent_from, CAST(next AS BIGINT) AS silent_until,
       CAST(usual AS DECIMAL(20, 0)) AS usual_ms
FROM g JOIN u ON g.key = u.key WHERE coalesce(next, (SELECT max(ms) FROM r)) - ms > 10 * usual
"""

# the report that the stream writes by the end of its input, with the lines dropped from each closed window
REPORT_WITH_LATE_LINES = f"""
WITH m AS ({_MARKED_TIMED_LINES})
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       count(*) FILTER (NOT late) AS n, make_timestamp(min(ms) FILTER (NOT late) * 1000) AS first_time,
       make_timestamp(max(ms) FILTER (NOT late) * 1000) AS last_time, count(*) FILTER (late) AS late
FROM m WHERE we - 1 <= (SELECT greatest(0, max(ms)) FROM m) - 10000 GROUP BY key, ws, we
"""


if __name__ == "__main__":
    main()
