"""Jobs that merge two integer feeds (table ``dual_feed``).

Rows are ``seq, feed, pos, v``: ``feed`` is ``first`` or ``second``, ``pos``
orders rows within a feed and ``seq`` gives the interleaving of both.  Each
feed passes through its own function before the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from ..operators import connect_tagged, connected_side, sliding_count_windows
from ..sources import read_table

WINDOW_ROWS, SLIDE_ROWS = 5, 4


def _scaled(factor: int, plus: int = 0):
    def apply(df: DataFrame) -> DataFrame:
        return df.select("seq", "feed", "pos",
                         (F.col("v").cast("bigint") * factor + plus).alias("mapped"))
    return apply


def _mapped(v_first: int, v_second: int, plus: int = 0) -> dict:
    v = F.col("v").cast("bigint")
    return {"first": v * v_first + plus, "second": v * v_second + plus}


def merged_feed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds merged, ``first`` times 10 and ``second`` times 2, duplicates kept.

    Both feeds live in one table, so they are merged in a single scan, each
    row through its own feed's function.
    """
    sess.prepare(spark)
    rows = read_table(spark, tables_dir, "dual_feed").select("seq", "feed", "pos", "v")
    return connect_tagged(rows, "feed", _mapped(10, 2), "mapped").select(
        "seq", "feed", "pos", "mapped")


def second_feed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the ``second`` feed, transformed alone: ``v * 2 + 1``."""
    sess.prepare(spark)
    tagged = read_table(spark, tables_dir, "dual_feed")
    out = connected_side(tagged, "feed", "second", _scaled(2, 1))
    return out.select("pos", "seq", "mapped")


def dual_feed_sliding_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged feeds (``v*10+1`` and ``v*2+1``), summed over the last 5 rows after every 4th."""
    sess.prepare(spark)
    rows = read_table(spark, tables_dir, "dual_feed").select("seq", "feed", "v")
    merged = (connect_tagged(rows, "feed", _mapped(10, 2, 1), "mapped")
              .where(F.col("mapped").isNotNull()).select("seq", "mapped"))
    w = sliding_count_windows(merged, ["seq"], WINDOW_ROWS, SLIDE_ROWS,
                              F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                              F.sum("mapped").alias("total"))
    return w.select(F.col("window_no").cast("bigint"), "first_seq", "last_seq",
                    F.col("total").cast("bigint"))


MERGED_FEED_VALUES_SQL = """
SELECT seq, feed, pos, CAST(CASE feed WHEN 'first' THEN v * 10 ELSE v * 2 END AS BIGINT) AS mapped
FROM dual_feed
"""

SECOND_FEED_VALUES_SQL = """
SELECT pos, seq, CAST(v AS BIGINT) * 2 + 1 AS mapped FROM dual_feed WHERE feed = 'second'
"""

DUAL_FEED_SLIDING_SUMS_SQL = """
WITH m AS (SELECT seq, CAST(CASE feed WHEN 'first' THEN v * 10 + 1 ELSE v * 2 + 1 END AS BIGINT)
             AS mapped FROM dual_feed WHERE v IS NOT NULL),
r AS (SELECT seq, mapped, row_number() OVER (ORDER BY seq) AS r FROM m),
n AS (SELECT count(*) AS total FROM m),
j AS (SELECT range AS j FROM range(1, (SELECT total FROM n) // 4 + 1))
SELECT CAST(j.j AS BIGINT) AS window_no, min(r.seq) AS first_seq, max(r.seq) AS last_seq,
       CAST(sum(r.mapped) AS BIGINT) AS total
FROM j JOIN r ON r.r BETWEEN 4 * j.j - 4 AND 4 * j.j
GROUP BY j.j
"""
