"""Column expressions over the words of a text, all evaluated inside Spark."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, parted by ASCII white space; null and blank texts have none."""
    text = F.coalesce(text, F.lit(""))
    # most lines hold no other white space than spaces, and are split without a pattern
    others = reduce(Column.__or__, [F.contains(text, F.lit(c)) for c in "\t\n\v\f\r"])
    return F.array_remove(F.when(others, F.split(text, r"[\x20\x09-\x0D]+")).otherwise(F.split(text, " ")), "")


def window_hashes(found: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` neighbouring words; none if there are fewer words."""
    runs = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - size),
                                 lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
    return let(found, lambda w: F.when(F.size(w) >= size, runs(w)).otherwise(F.array().cast("array<bigint>")))


def windows(found: Column, size: int) -> Column:
    """Every run of ``size`` neighbouring words as a struct, whose hash is that of :func:`window_hashes`."""
    number = F.greatest(F.size(found) - (size - 1), F.lit(0))
    return F.arrays_zip(*[F.slice(found, k + 1, number) for k in range(size)])
