"""Mergeable approximate aggregates for per-group estimates.

``percentile_approx`` (Greenwald-Khanna summaries) and
``approx_count_distinct`` (HyperLogLog++) are partial aggregates: each task
reduces its rows to a small sketch before the shuffle, so a hot group costs
one sketch per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# rank error of percentile_approx is at most n / accuracy
DEFAULT_ACCURACY = 10_000


def quantiles(value: Column, probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Array of approximate quantiles: each an actual value whose rank is within n / accuracy."""
    return F.percentile_approx(value, list(probs), accuracy)


def distinct_estimate(value: Column, rsd: float = 0.01) -> Column:
    """Approximate number of distinct non-null values (relative standard deviation ``rsd``)."""
    return F.approx_count_distinct(value, rsd)
