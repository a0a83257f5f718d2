"""Row counts gathered by the job that moves the rows.

``DataFrame.observe`` attaches named aggregates to a plan; they are computed
as the rows flow through the action (a write, a stream batch) at no extra
pass, and read back afterwards from the :class:`Observation` or the stream's
progress.  This replaces logging every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str, **extra: Column) -> tuple[DataFrame, Observation]:
    """Attach ``rows`` (plus any ``extra`` aggregates) to ``df`` under ``name``."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *[
        c.alias(k) for k, c in extra.items()]), obs


def count_rows_streaming(df: DataFrame, name: str, **extra: Column) -> DataFrame:
    """Named per-batch counts on a stream, reported in ``StreamingQueryProgress.observedMetrics``."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"), *[
        c.alias(k) for k, c in extra.items()])
