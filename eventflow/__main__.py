"""Command line: run a job over a tables folder and write its result.

Batch::

    python -m eventflow batch JOB TABLES_DIR OUTPUT

writes the job's result to ``OUTPUT`` as Parquet, replacing it, so running
again on the same input gives the same table.

Streaming::

    python -m eventflow stream JOB TABLES_DIR OUTPUT CHECKPOINT [--trigger "5 seconds"]

replays the job's input table as a file stream and runs until stopped (or,
with ``--once``, until the available input is consumed).  Restarting with
the same ``CHECKPOINT`` resumes where it stopped.
"""

from __future__ import annotations

import argparse

from . import catalog, session
from .sources import stream_table
from .streaming import runner


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="eventflow")
    sub = ap.add_subparsers(dest="mode", required=True)
    b = sub.add_parser("batch", help="run a batch job")
    b.add_argument("job", choices=sorted(catalog.BATCH))
    b.add_argument("tables_dir")
    b.add_argument("output")
    s = sub.add_parser("stream", help="run a streaming job")
    s.add_argument("job", choices=sorted([*catalog.STREAMS, *catalog.SINKS]))
    s.add_argument("tables_dir")
    s.add_argument("output")
    s.add_argument("checkpoint")
    s.add_argument("--trigger", default="5 seconds", help="micro-batch interval")
    s.add_argument("--once", action="store_true", help="stop when the input is consumed")
    args = ap.parse_args(argv)

    spark = session.build_session(f"eventflow-{args.job}")
    if args.mode == "batch":
        catalog.BATCH[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(
            args.output)
        return
    if args.job in catalog.SINKS:
        table, sink = catalog.SINKS[args.job]
        stream, output, how = stream_table(spark, args.tables_dir, table), None, {"foreach_batch": sink(args.output)}
    else:
        table, build = catalog.STREAMS[args.job]
        stream, output, how = build(stream_table(spark, args.tables_dir, table)), args.output, {}
    if args.once:
        runner.run_to_end(stream, output, args.checkpoint, **how)
    else:
        runner.start(stream, output, args.checkpoint, available_now=False,
                     processing_time=args.trigger, **how).awaitTermination()


if __name__ == "__main__":
    main()
