"""Bounded-delay watermarks and late-data rules, computed in batch.

A stream with a bounded-delay watermark keeps the largest event time seen so
far; the watermark is that maximum minus the delay, and the maximum starts
at 0.  A row is late, and dropped, when the window it belongs to has already
closed, that is when ``window_end - 1 ms <= watermark before the row``.  A
row behind the watermark whose window is still open is kept.

In batch these are prefix maxima over the arrival order, computed with the
bucketed scan of :mod:`.ordered`; nothing is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import millis_to_timestamp
from .ordered import Scan, running
from .windows import window_number, window_start_ms


def watermark_trace(df: DataFrame, order_by: Sequence[str], ms_col: str, delay_ms: int,
                    initial_ms: int = 0, **scan_kw) -> DataFrame:
    """Add ``running_max`` and ``watermark`` (as timestamps) after taking in each row."""
    out = running(df, order_by, [Scan("_max", "max", ms_col)], **scan_kw)
    top = F.greatest(F.col("_max"), F.lit(initial_ms))
    return (out.withColumn("running_max", millis_to_timestamp(top))
               .withColumn("watermark", millis_to_timestamp(top - F.lit(delay_ms)))
               .drop("_max"))


def mark_late(df: DataFrame, order_by: Sequence[str], ms_col: str, size_ms: int,
              delay_ms: int, initial_ms: int = 0, **scan_kw) -> DataFrame:
    """Add the tumbling window of each row, the watermark before it and a ``late`` flag.

    Adds ``window_start_ms``, ``window_end_ms``, ``max_before_ms`` (largest
    time of earlier rows, at least ``initial_ms``), ``watermark_before_ms``
    and ``late``.
    """
    out = running(df, order_by, [Scan("_before", "max", ms_col, exclusive=True)], **scan_kw)
    start = window_start_ms(F.col(ms_col), size_ms)
    before = F.greatest(F.col("_before"), F.lit(initial_ms))
    # whole windows are compared, as the end of a window can lie beyond the bigint range
    late = (window_number(F.col(ms_col), size_ms)
            < window_number(before - F.lit(delay_ms) + F.lit(1), size_ms))
    return (out.withColumn("window_start_ms", start)
               .withColumn("window_end_ms", F.try_add(start, F.lit(size_ms)))
               .withColumn("max_before_ms", before)
               .withColumn("watermark_before_ms", before - F.lit(delay_ms))
               .withColumn("late", late)
               .drop("_before"))


def smallest_delay(df: DataFrame, order_by: Sequence[str], ms_col: str, size_ms: int,
                   max_drop_fraction: float, max_delay_s: int, initial_ms: int = 0,
                   **scan_kw) -> DataFrame:
    """Smallest whole-second delay ``d`` in ``0..max_delay_s`` that drops few enough rows.

    A row is dropped at delay ``d`` exactly when
    ``window_end - 1 <= max_before - 1000 d``, so each row has a largest delay
    ``reach = floor((max_before - window_end + 1) / 1000)`` at which it is
    still dropped, and drops at ``d`` are the rows with ``reach >= d``; they
    never grow with ``d``.  One pass computes every row's reach.  Counts per
    reach, clamped to ``-1..max_delay_s`` (at most ``max_delay_s + 2`` rows),
    give the drops of every delay at once: drops change only at ``d = 0`` and
    just after a reach value, so those are the only candidates.

    The bound is ``floor(max_drop_fraction * valid)`` rows.  Returns one row:
    ``delay_seconds, dropped, valid`` (``delay_seconds`` null when no delay in
    range meets the bound; without rows delay 0 drops nothing).
    """
    marked = running(df, order_by, [Scan("_before", "max", ms_col, exclusive=True)], **scan_kw)
    before = F.greatest(F.col("_before"), F.lit(initial_ms))
    # far older rows have the same clamped reach; this keeps the difference within bigint
    recent = F.greatest(F.col(ms_col), before - F.lit((max_delay_s + 1) * 1000 + 2 * size_ms))
    end = F.try_add(window_start_ms(recent, size_ms), F.lit(size_ms))
    reach = F.when((F.col(ms_col) > before) | end.isNull(), F.lit(-1)).otherwise(
        F.floor((before - end + F.lit(1)) / F.lit(1000)))
    clamped = F.least(F.greatest(reach, F.lit(-1)), F.lit(max_delay_s)).cast("int")
    per_reach = marked.groupBy(clamped.alias("reach")).agg(F.count(F.lit(1)).alias("rows"))

    # every valid row has a reach, so the small table also gives the row count
    everything = Window.partitionBy(F.lit(0))
    above = everything.orderBy(F.col("reach").desc()).rowsBetween(Window.unboundedPreceding, -1)
    steps = per_reach.select(
        "reach", "rows", F.sum("rows").over(everything).alias("valid"),
        F.sum(F.when(F.col("reach") >= 0, F.col("rows"))).over(everything).alias("at_zero"),
        F.coalesce(F.sum("rows").over(above), F.lit(0)).alias("above"))
    # drops change only at delay 0 and right after a reach value
    candidates = steps.select(F.explode(F.array(
        F.struct(F.lit(0).alias("d"), F.coalesce(F.col("at_zero"), F.lit(0)).alias("dropped")),
        F.struct((F.col("reach") + 1).alias("d"), F.col("above").alias("dropped")))).alias("c"),
        "valid")
    limit = F.floor(F.lit(max_drop_fraction) * F.col("valid"))
    fits = ((F.col("c.d") >= 0) & (F.col("c.d") <= max_delay_s) & (F.col("c.dropped") <= limit))
    best = candidates.agg(
        F.min_by(F.col("c"), F.when(fits, F.col("c.d"))).alias("b"),
        F.min(F.when(fits, F.col("c.d"))).alias("d"),
        F.coalesce(F.max("valid"), F.lit(0)).alias("valid"))
    no_rows = F.when(F.col("valid") == 0, F.lit(0))
    return best.select(F.coalesce("d", no_rows).cast("int").alias("delay_seconds"),
                       F.coalesce(F.when(F.col("d").isNotNull(), F.col("b.dropped")),
                                  no_rows).cast("bigint").alias("dropped"),
                       F.col("valid").cast("bigint").alias("valid"))
