"""Text rendering of window summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# millisecond time format of the window report, rendered in the (UTC) session zone
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def report_time(ts: Column) -> Column:
    return F.date_format(ts, REPORT_TIME_FORMAT)


def window_report(key: Column, n: Column, first: Column, last: Column,
                  start: Column, end: Column) -> Column:
    """``(key),n,first,last,start,end`` with times as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    return F.concat(F.lit("("), key, F.lit("),"),
                    F.concat_ws(",", n.cast("string"), report_time(first), report_time(last),
                                report_time(start), report_time(end)))
