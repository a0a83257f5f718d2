"""Parsing of captured ``key,number`` text lines with Spark built-ins.

A line is split at commas (trailing empty fields do not count).  It is valid
when it has at least two fields and the second is an optional ``-`` followed
by ASCII digits that fit the target integer type: no blanks, no ``+``, no
decimals.  The key is the first field exactly as written (case, blanks and
Unicode kept, possibly empty); further fields are ignored.

Nothing here raises on bad input: every line gets a ``valid`` flag, and the
callers route invalid lines to a quarantine instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# optional minus, then ASCII digits, and nothing after them (\z: not even a newline)
INTEGER_TEXT = r"^-?[0-9]+\z"

# timestamp_millis overflows beyond this many milliseconds from the epoch
MAX_TIMESTAMP_MILLIS = 9_223_372_036_854_775


def split_key_number(value: Column, number_type: str = "bigint") -> tuple[Column, Column, Column]:
    """``(key, number, valid)`` expressions for a ``key,number`` line."""
    parts = F.split(value, ",", -1)
    key = F.try_element_at(parts, F.lit(1))
    raw = F.try_element_at(parts, F.lit(2))
    number = F.when(raw.rlike(INTEGER_TEXT), raw.try_cast(number_type))
    valid = F.coalesce(number.isNotNull(), F.lit(False))
    return key, number, valid


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp, null where Spark cannot represent it."""
    return F.when(ms.between(-MAX_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS), F.timestamp_millis(ms))


def parse_timed_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``key``, ``ms``, ``event_time`` and ``valid`` to ``key,epochMillis`` lines."""
    key, ms, valid = split_key_number(F.col(value_col), "bigint")
    return (lines.withColumn("key", F.when(valid, key))
                 .withColumn("ms", ms)
                 .withColumn("event_time", millis_to_timestamp(F.col("ms")))
                 .withColumn("valid", valid))


def parse_value_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``key``, ``v`` and ``valid`` to ``key,int`` lines."""
    key, v, valid = split_key_number(F.col(value_col), "int")
    return (lines.withColumn("key", F.when(valid, key))
                 .withColumn("v", v)
                 .withColumn("valid", valid))
