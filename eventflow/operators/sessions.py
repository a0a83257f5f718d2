"""Gap-based sessions that stay parallel when one key is hot.

A session of a key is a maximal run of its rows, sorted by time, in which
each row follows the previous one by at most ``gap``; rows exactly ``gap``
apart share a session.  A session ends at its last row's time plus ``gap``.

Spark's ``session_window`` groups by key alone, so all rows of a hot key meet
in one task.  Here sessions are built in three steps:

1. Rows of a key in one cell as wide as the gap belong together.  They are
   aggregated before the shuffle, so of a hot key each task sends one row per
   cell.
2. Cells are joined to pieces of sessions within (key, time bucket), so a key
   is spread over many buckets and tasks.
3. Only pieces that lie within ``gap`` of their bucket's edges can go on in a
   neighbouring bucket.  Those (at most two per key and bucket) are joined per
   key; every other piece is already a whole session.

The aggregates given in ``aggs`` must be mergeable: ``sum``, ``count``,
``min`` or ``max``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordered import Scan
from .windows import window_number

DEFAULT_BUCKET = timedelta(hours=1)
FIRST, LAST = "first", "last"
_KINDS = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def micros(d: timedelta) -> int:
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def _row_value(scan: Scan) -> Column:
    if scan.kind == "count":
        return F.count(F.lit(1) if scan.column is None else F.col(scan.column))
    return _KINDS[scan.kind](scan.column)


def join_pieces(pieces: DataFrame, keys: Sequence[str], gap: int, aggs: Sequence[Scan] = ()) -> DataFrame:
    """Join pieces of sessions (``keys, first, last, n`` and ``aggs``) that are at most ``gap`` apart."""
    order = Window.partitionBy(*keys).orderBy(FIRST)
    before = F.max(LAST).over(order.rowsBetween(Window.unboundedPreceding, -1))
    # a difference beyond the bigint range is null, and surely more than the gap
    follows = F.coalesce(F.try_subtract(F.col(FIRST), before) <= gap, F.lit(False))
    numbered = (pieces.withColumn("_starts", F.when(follows, 0).otherwise(1))
                .withColumn("_session", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return numbered.groupBy(*keys, "_session").agg(
        F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST), F.sum("n").alias("n"),
        *[_KINDS[a.kind](a.name).alias(a.name) for a in aggs]).drop("_session")


def whole_number_sessions(df: DataFrame, keys: Sequence[str], at: Column, gap: int, aggs: Sequence[Scan],
                          bucket: int) -> DataFrame:
    """Sessions by whole-number times: ``keys, first, last, n`` and ``aggs``; rows without a time are left out."""
    keys, cells = list(keys), max(2, bucket // gap)
    cell = (df.withColumn("_at", at).where(F.col("_at").isNotNull())
              .withColumn("_cell", window_number(F.col("_at"), gap))
              .groupBy(*keys, "_cell")
              .agg(F.min("_at").alias(FIRST), F.max("_at").alias(LAST), F.count(F.lit(1)).alias("n"),
                   *[_row_value(a).alias(a.name) for a in aggs]))
    in_bucket = cell.withColumn("_bucket", window_number(F.col("_cell"), cells)).drop("_cell")
    pieces = join_pieces(in_bucket, keys + ["_bucket"], gap, aggs)
    # a piece that reaches into the first or last cell of its bucket may go on beyond it
    at_edge = ((F.pmod(window_number(F.col(FIRST), gap), F.lit(cells)) == 0)
               | (F.pmod(window_number(F.col(LAST), gap), F.lit(cells)) == cells - 1))
    across = join_pieces(pieces.where(at_edge).drop("_bucket"), keys, gap, aggs)
    return pieces.where(~at_edge).drop("_bucket").unionByName(across)


def sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta,
             aggs: Sequence[Scan] = (), bucket: timedelta = DEFAULT_BUCKET) -> DataFrame:
    """One row per session: ``keys, session_start, session_end, session_last, n`` and ``aggs``.

    ``time_col`` is a timestamp; ``session_start`` is the earliest time,
    ``session_last`` the latest and ``session_end`` the latest plus ``gap``.
    """
    found = whole_number_sessions(df, keys, F.unix_micros(time_col), micros(gap), aggs, micros(bucket))
    return found.select(*keys, F.timestamp_micros(FIRST).alias("session_start"),
                        F.timestamp_micros(F.col(LAST) + micros(gap)).alias("session_end"),
                        F.timestamp_micros(LAST).alias("session_last"), "n", *[a.name for a in aggs])
