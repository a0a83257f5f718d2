"""Keyed event processing on Spark.

Batch and Structured Streaming jobs for keyed event data: text lines and
topic logs in, parsing and JSON decoding, filtering and merging of feeds,
tumbling, session and count windows, watermarks with late-data handling, and
running aggregates that would otherwise live in keyed state.

Every job is a plain ``DataFrame -> DataFrame`` function (or a small runner
around a ``writeStream``), so Catalyst plans, prunes and pushes down, and
Spark handles parallelism, spilling and recovery.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
