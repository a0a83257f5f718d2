"""Jobs over keyed long values (table ``tallies``).

Rows are ``seq, key, v``; ``seq`` is arrival order and rows with equal
``seq`` are copies, counted once.  Three keys hold several percent of all
rows, so every per-key running value comes from the bucketed prefix scan
instead of a per-key window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from ..operators import count_windows, pairwise_average as pairs, quantiles, running_average, \
    running_sum
from ..sources import read_table

WINDOW_ROWS = 5


def tally_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, key, v`` with one row per ``seq``."""
    return read_table(spark, tables_dir, "tallies").select("seq", "key", "v").dropDuplicates(
        ["seq"])


def valued_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a value, copies not yet removed.

    Copies share ``seq`` and ``key``, so the ordered scans drop them inside
    their own (key, bucket) parts (``drop_copies``) instead of paying for a
    separate shuffle by ``seq``.
    """
    return read_table(spark, tables_dir, "tallies").select("seq", "key", "v").where(
        F.col("v").isNotNull())


def increment_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each value plus one (null stays null)."""
    sess.prepare(spark)
    return tally_rows(spark, tables_dir).select("seq", "key", (F.col("v") + 1).alias("v_next"))


def keyed_running_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, never-reset count and sum; from the second row on, the truncated average."""
    sess.prepare(spark)
    avg = running_average(valued_tallies(spark, tables_dir), ["key"], ["seq"], "v",
                          drop_copies=True)
    return avg.select("seq", "key", F.col("n").cast("bigint"), F.col("avg").cast("bigint"))


def pairwise_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the truncated average of each disjoint consecutive pair of values."""
    sess.prepare(spark)
    out = pairs(valued_tallies(spark, tables_dir), ["key"], "seq", "v", drop_copies=True)
    return out.select("seq", "key", F.col("avg").cast("bigint"))


def tally_count_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the sum over each full window of 5 consecutive rows."""
    sess.prepare(spark)
    w = count_windows(valued_tallies(spark, tables_dir), ["key"], ["seq"], WINDOW_ROWS,
                      F.max("seq").alias("last_seq"), F.sum("v").alias("total"),
                      drop_copies=True)
    return w.select("key", F.col("window_no").cast("bigint"), "last_seq",
                    F.col("total").cast("bigint"))


def tally_running_grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of all values in arrival order."""
    sess.prepare(spark)
    out = running_sum(valued_tallies(spark, tables_dir), [], ["seq"], "v", "grand_total",
                      drop_copies=True)
    return out.select("seq", "key", F.col("grand_total").cast("bigint"))


def tally_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: exact row count and approximate median and 99th percentile of the values."""
    sess.prepare(spark)
    g = tally_rows(spark, tables_dir).where(F.col("v").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), quantiles(F.col("v"), [0.5, 0.99]).alias("_q"))
    return g.select("key", "n", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p99"))


_DISTINCT_TALLIES = """
SELECT seq, any_value(key) AS key, any_value(v) AS v FROM tallies GROUP BY seq
"""

INCREMENT_VALUES_SQL = f"""
WITH d AS ({_DISTINCT_TALLIES}) SELECT seq, key, v + 1 AS v_next FROM d
"""

KEYED_RUNNING_AVERAGE_SQL = f"""
WITH d AS ({_DISTINCT_TALLIES}),
r AS (SELECT seq, key,
        count(*) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n,
        sum(v) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS s
      FROM d WHERE v IS NOT NULL)
SELECT seq, key, n, CAST(trunc(s / n) AS BIGINT) AS avg FROM r WHERE n >= 2
"""

PAIRWISE_AVERAGE_SQL = f"""
WITH d AS ({_DISTINCT_TALLIES}),
r AS (SELECT seq, key, v,
        row_number() OVER (PARTITION BY key ORDER BY seq) AS rn FROM d WHERE v IS NOT NULL),
p AS (SELECT key, (rn + 1) // 2 AS pair, count(*) AS c, max(seq) AS seq, sum(v) AS s
      FROM r GROUP BY key, pair)
SELECT seq, key, CAST(trunc(s / 2) AS BIGINT) AS avg FROM p WHERE c = 2
"""

TALLY_COUNT_WINDOWS_SQL = f"""
WITH d AS ({_DISTINCT_TALLIES}),
r AS (SELECT seq, key, v,
        row_number() OVER (PARTITION BY key ORDER BY seq) AS rn FROM d WHERE v IS NOT NULL),
w AS (SELECT key, (rn - 1) // 5 + 1 AS window_no, count(*) AS c, max(seq) AS last_seq,
        sum(v) AS total FROM r GROUP BY key, window_no)
SELECT key, window_no, last_seq, CAST(total AS BIGINT) AS total FROM w WHERE c = 5
"""

TALLY_RUNNING_GRAND_TOTAL_SQL = f"""
WITH d AS ({_DISTINCT_TALLIES})
SELECT seq, key, CAST(sum(v) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT)
       AS grand_total
FROM d WHERE v IS NOT NULL
"""
