"""Starting, finishing and resuming Structured Streaming jobs.

Every job writes to a folder sink with a checkpoint location.  The
checkpoint records which input files each micro-batch consumed and which
batches the sink committed, so a stopped job restarted with the same
checkpoint resumes where it left off: no input is lost and no committed
output is written twice.  ``availableNow`` processes everything present and
then stops, which turns a stream into a restartable incremental batch job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start(df: DataFrame, output: str | None, checkpoint: str, output_mode: str = "append",
          fmt: str = "parquet", partition_by: Sequence[str] = (), available_now: bool = True,
          processing_time: str | None = None, name: str | None = None,
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          options: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``df`` writing to ``output`` (a folder) or to ``foreach_batch``."""
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    w = w.format(fmt).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start(output) if output else w.start()


def run_to_end(df: DataFrame, output: str | None, checkpoint: str, **kw) -> StreamingQuery:
    """Process all available input, wait for the stream to stop, and return it.

    Raises if the stream failed.
    """
    q = start(df, output, checkpoint, available_now=True, **kw)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
    return q


def observed(q: StreamingQuery, name: str) -> list[dict]:
    """Per-batch values of the observed metrics ``name`` from a finished stream's progress."""
    out = []
    for p in q.recentProgress:
        metrics = (p.observedMetrics or {}) if hasattr(p, "observedMetrics") else {}
        if name in metrics:
            row = metrics[name]
            out.append(row.asDict() if hasattr(row, "asDict") else dict(row))
    return out


def read_output(spark: SparkSession, output: str, schema=None) -> DataFrame:
    """Batch read of a stream's Parquet output folder (only committed files)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(output)
