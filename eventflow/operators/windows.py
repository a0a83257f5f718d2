"""Tumbling time windows and count windows.

Time windows are epoch-aligned and half-open, and empty windows produce no
row.  Count windows cut each key's rows, in arrival order, into consecutive
runs of ``size`` rows; an incomplete last run produces nothing.  Row
positions come from the bucketed prefix scan in :mod:`.ordered`, so neither
the whole input nor a hot key is sorted in one task, and every window group
that follows holds at most ``size`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordered import row_numbers, scan_size


def window_start_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ms`` (floor, also below 0).

    Null for the one window that begins below the bigint range.
    """
    return F.try_subtract(ms, F.pmod(ms, F.lit(size_ms)))


def window_number(ms: Column, size_ms: int) -> Column:
    """Number of the epoch-aligned window holding ``ms``, safe over the whole bigint range."""
    size = F.lit(size_ms)
    return F.call_function("div", ms, size) - F.when(ms % size < 0, F.lit(1)).otherwise(F.lit(0))


def tumbling(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
             *aggs: Column) -> DataFrame:
    """``keys, window_start, window_end`` and ``aggs`` per key and tumbling window."""
    w = F.window(F.col(time_col), size)
    out = df.groupBy(*keys, w.alias("_w")).agg(*aggs)
    rest = [c for c in out.columns if c not in list(keys) + ["_w"]]
    return out.select(*keys, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"), *rest)


def cumulative_counts(counts: DataFrame, keys: Sequence[str], order: str = "window_start",
                      n: str = "n", name: str = "cumulative") -> DataFrame:
    """Add each key's never-reset running total of ``n`` over its windows.

    Input has one row per key and window, so a key holds one row per window
    it was active in; that is what the per-key window sorts.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn(name, F.sum(n).over(w))


def count_windows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size: int,
                  *aggs: Column, **scan_kw) -> DataFrame:
    """``keys, window_no`` and ``aggs`` for each full window of ``size`` rows per key.

    Window ``k`` holds a key's rows ``size*(k-1)+1`` to ``size*k`` in
    ``order_by`` order.
    """
    numbered = row_numbers(df, order_by, "_rn", keys=keys, **scan_kw)
    return (numbered.withColumn("window_no", F.expr(f"(_rn - 1) div {int(size)} + 1"))
                    .groupBy(*keys, "window_no")
                    .agg(F.count(F.lit(1)).alias("_rows"), *aggs)
                    .where(F.col("_rows") == size)
                    .drop("_rows"))


def sliding_count_windows(df: DataFrame, order_by: Sequence[str], size: int, slide: int,
                          *aggs: Column, **scan_kw) -> DataFrame:
    """Unkeyed count windows of ``size`` rows, one after every ``slide`` rows.

    Rows are numbered ``r = 1..N``.  Window ``j`` (``j >= 1``, ``j*slide <= N``)
    fires after row ``j*slide`` and covers rows ``j*slide - size + 1`` to
    ``j*slide`` that exist, so the first windows may be shorter.  Each row is
    copied to the at most ``ceil(size/slide)`` windows that cover it; a row
    that falls in no window (``slide > size``) is dropped.
    """
    rows, width = scan_size(df, order_by[-1])
    total = F.lit(rows)
    scan_kw.setdefault("width", width)
    numbered = row_numbers(df, order_by, "_r", **scan_kw)
    first_j = F.expr(f"(_r + {slide} - 1) div {slide}")
    last_j = F.expr(f"(_r + {size} - 1) div {slide}")
    windows = F.when(first_j <= last_j, F.sequence(first_j, last_j)).otherwise(
        F.array().cast("array<bigint>"))
    return (numbered.withColumn("window_no", F.explode(windows))
                    .where(F.col("window_no") * F.lit(slide) <= total)
                    .groupBy("window_no")
                    .agg(*aggs))


def two_class_counts(df: DataFrame, keys: Sequence[str], is_first: Column,
                     first_label: str, second_label: str) -> DataFrame:
    """Two rows per group: ``first_label`` with the rows where ``is_first`` holds,
    ``second_label`` with all other rows (so one of the two may be 0)."""
    counted = df.groupBy(*keys).agg(
        F.count_if(F.coalesce(is_first, F.lit(False))).alias("_a"),
        F.count_if(~F.coalesce(is_first, F.lit(False))).alias("_b"))
    pairs = F.array(F.struct(F.lit(first_label).alias("label"), F.col("_a").alias("n")),
                    F.struct(F.lit(second_label).alias("label"), F.col("_b").alias("n")))
    return counted.select(*keys, F.inline(pairs))
