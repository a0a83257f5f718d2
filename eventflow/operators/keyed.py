"""Keyed running aggregates: what a stream keeps in keyed state, computed in batch.

All of these depend on arrival order, given by an explicit order column.
Running values come from the bucketed prefix scan, so a hot key is spread
over many tasks; everything after it groups at most a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import Scan, running


def running_sum(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str,
                name: str = "running_total", **scan_kw) -> DataFrame:
    """Each row with its key's total of ``value`` so far (all rows when ``keys`` is empty)."""
    return running(df, order_by, [Scan(name, "sum", value)], keys=keys, **scan_kw)


def running_average(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str,
                    min_rows: int = 2, **scan_kw) -> DataFrame:
    """Never-reset count and sum per key; rows from the ``min_rows``-th on emit
    ``n`` and ``avg = sum div n`` (integer division truncating toward zero)."""
    out = running(df, order_by, [Scan("n", "count"), Scan("_sum", "sum", value)],
                  keys=keys, **scan_kw)
    return (out.where(F.col("n") >= min_rows)
               .withColumn("avg", F.expr("_sum div n"))
               .drop("_sum"))


def pairwise_average(df: DataFrame, keys: Sequence[str], order_by: str, value: str,
                     **scan_kw) -> DataFrame:
    """Average of disjoint consecutive pairs per key (state cleared after each emit).

    Returns ``keys``, the order value of the pair's second row and
    ``avg = (a + b) div 2``; an unpaired last row emits nothing.
    """
    out = running(df, [order_by], [Scan("_rn", "count")], keys=keys, **scan_kw)
    return (out.withColumn("_pair", F.expr("(_rn + 1) div 2"))
               .groupBy(*keys, "_pair")
               .agg(F.count(F.lit(1)).alias("_rows"), F.max(order_by).alias(order_by),
                    F.sum(value).alias("_sum"))
               .where(F.col("_rows") == 2)
               .select(F.col(order_by), *keys, F.expr("_sum div 2").alias("avg")))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   values: Sequence[str]) -> DataFrame:
    """Each key's row with the largest ``order_col``: ``keys, order_col, values``.

    ``max_by`` is combinable, so map-side partial aggregation reduces a hot
    key to one row per task before the shuffle.
    """
    latest = F.max_by(F.struct(F.col(order_col), *[F.col(v) for v in values]), F.col(order_col))
    return (df.groupBy(*keys).agg(latest.alias("_l"))
              .select(*keys, *[F.col(f"_l.{c}").alias(c) for c in [order_col, *values]]))
