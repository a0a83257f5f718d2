"""Streams equal their batch jobs, across batch cuts and a restart from the checkpoint.

Each table is cut into several files in arrival order.  The stream first
runs over part of them, stops, and is started again with the same checkpoint
after the rest arrive; the union of everything it wrote must equal the batch
result, with nothing lost and nothing written twice.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventflow.plans import categories, feeds, kiosks, students, tallies, timed_lines, value_lines
from eventflow.sources import drop_replays, stream_folder
from eventflow.streaming import jobs, line_report, runner, sinks, windows
from eventflow.streaming.sessions import SessionTable
from eventflow.streaming.tables import StoredTable

from .helpers import duck_rows, rows_of


def split_table(src: str, dest: str, order: list[str], parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files cut in ``order`` order; return their paths."""
    table = pq.read_table(src)
    idx = pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order])
    table = table.take(idx)
    os.makedirs(dest, exist_ok=True)
    paths, step = [], -(-table.num_rows // parts)
    for i in range(parts):
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def staged(tmp_path, src, order, parts=4):
    """Files of ``src`` in a staging folder, and an empty input folder to move them into."""
    stage = split_table(src, str(tmp_path / "stage"), order, parts)
    inbox = tmp_path / "in"
    inbox.mkdir()
    return stage, str(inbox)


def arrive(paths, inbox):
    for p in paths:
        target = os.path.join(inbox, os.path.basename(p))
        with open(p, "rb") as fsrc, open(target, "wb") as fdst:
            fdst.write(fsrc.read())
        st = os.stat(p)
        os.utime(target, (st.st_atime, st.st_mtime))


def run_in_two_parts(spark, tmp_path, src, order, build, **sink):
    schema = spark.read.parquet(src).schema
    stage, inbox = staged(tmp_path, src, order)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    queries = []
    for files in (stage[:2], stage[2:]):
        arrive(files, inbox)
        stream = build(stream_folder(spark, inbox, schema, max_files_per_trigger=1))
        queries.append(runner.run_to_end(stream, None if "foreach_batch" in sink else out,
                                         ckpt, **sink))
    return out, queries


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_running_average_stream(spark, request, tables, tmp_path):
    sf001 = request.getfixturevalue(tables)
    out = str(tmp_path / "averages")
    run_in_two_parts(spark, tmp_path, f"{sf001}/tallies.parquet", ["seq"], lambda t: t,
                     foreach_batch=jobs.average_sink(out))
    got = spark.read.parquet(f"{out}/averages").select("seq", "key", "n", "avg")
    assert rows_of(got) == rows_of(tallies.keyed_running_average(spark, sf001))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_count_window_stream(spark, request, tables, tmp_path):
    sf001 = request.getfixturevalue(tables)
    out = str(tmp_path / "sums")
    run_in_two_parts(spark, tmp_path, f"{sf001}/tallies.parquet", ["seq"], lambda t: t,
                     foreach_batch=sinks.count_windows_sink(out))
    got = spark.read.parquet(f"{out}/windows").select("key", "window_no", "last_seq", "total")
    assert rows_of(got) == rows_of(tallies.tally_count_windows(spark, sf001))


def test_even_values_stream_with_metrics(spark, sf001, tmp_path):
    out, queries = run_in_two_parts(spark, tmp_path, f"{sf001}/category_values.parquet",
                                    ["seq"], jobs.even_values_stream)
    got = spark.read.parquet(out)
    assert rows_of(got) == rows_of(categories.even_category_values(spark, sf001))
    read = sum(m["rows"] for q in queries for m in runner.observed(q, "read"))
    kept = sum(m["rows"] for q in queries for m in runner.observed(q, "kept"))
    assert read == spark.read.parquet(f"{sf001}/category_values.parquet").count()
    assert kept == got.count()


def test_upsert_sink_is_idempotent(spark, sf001, tmp_path):
    table = str(tmp_path / "latest")
    sink = sinks.upsert_latest_sink(table, ["category"], "seq", ["v"])
    values = (spark.read.parquet(f"{sf001}/category_values.parquet")
              .where(F.col("v").isNotNull()).select("category", "seq", "v"))
    first, second = values.where("seq % 2 = 0"), values.where("seq % 2 = 1")
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)  # the same batch delivered again
    got = StoredTable(table, "category string, seq long, v int").read(spark)
    assert rows_of(got) == rows_of(categories.latest_value_per_category(spark, sf001))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_ingest_resumes_without_loss_or_repeats(spark, request, tables, tmp_path):
    sf001 = request.getfixturevalue(tables)
    out = str(tmp_path / "tables")
    _, _ = run_in_two_parts(spark, tmp_path, f"{sf001}/student_log.parquet",
                            ["topic", "partition", "offset"], lambda log: log, foreach_batch=jobs.ingest_sink(out))
    got = spark.read.parquet(f"{out}/records").drop("batch")
    expected = students.student_decode_log(spark, sf001)
    assert got.count() == expected.count()
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)


def test_topic_dedup_stream(spark, sf001, tmp_path):
    out = str(tmp_path / "log")
    run_in_two_parts(spark, tmp_path, f"{sf001}/student_log.parquet", ["topic", "partition", "offset"],
                     lambda log: log, foreach_batch=jobs.topic_dedup_sink(out))
    got = spark.read.parquet(f"{out}/records")
    log = spark.read.parquet(f"{sf001}/student_log.parquet")
    assert got.count() == log.select("topic", "partition", "offset").distinct().count()
    assert rows_of(got.select("topic", "partition", "offset").distinct()) == rows_of(
        log.select("topic", "partition", "offset").distinct())


def test_window_counts_stream_emit_closed_windows(spark, sf001, tmp_path):
    src = f"{sf001}/value_lines.parquet"
    last = spark.read.parquet(src).agg(F.max("received_at")).first()[0]
    out, _ = run_in_two_parts(spark, tmp_path, src, ["seq"], jobs.line_window_counts_stream)
    got = spark.read.parquet(out)
    expected = value_lines.line_window_counts(spark, sf001).where(F.col("window_end") <= last)
    assert rows_of(got) == rows_of(expected)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_cumulative_counts_stream(spark, request, tables, tmp_path):
    sf001 = request.getfixturevalue(tables)
    src = f"{sf001}/value_lines.parquet"
    last = spark.read.parquet(src).agg(F.max("received_at")).first()[0]
    out = str(tmp_path / "counts")
    run_in_two_parts(spark, tmp_path, src, ["seq"], lambda lines: lines,
                     foreach_batch=windows.cumulative_counts_sink(out))
    got = spark.read.parquet(f"{out}/counts").drop("batch")
    expected = value_lines.line_cumulative_counts(spark, sf001).where(
        F.col("window_end") <= last)
    assert rows_of(got) == rows_of(expected)


def test_bounded_replay_again_adds_nothing(spark, sf001, tmp_path):
    src = f"{sf001}/session_events.parquet"
    schema = spark.read.parquet(src).schema
    stage, inbox = staged(tmp_path, src, ["seq"], parts=2)
    arrive(stage, inbox)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(2):
        runner.run_to_end(stream_folder(spark, inbox, schema), out, ckpt)
    got = spark.read.parquet(out)
    assert rows_of(got) == rows_of(spark.read.parquet(src))


def test_publish_stream_equals_batch(spark, sf001, tmp_path):
    out = str(tmp_path / "published")
    run_in_two_parts(spark, tmp_path, f"{sf001}/student_log.parquet", ["topic", "partition", "offset"],
                     lambda log: log, foreach_batch=jobs.publish_sink(out))
    got = spark.read.parquet(f"{out}/records").drop("batch")
    assert rows_of(got) == rows_of(students.student_publish(spark, sf001))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rolling_totals_sink_continues_across_batches(spark, request, tables, tmp_path):
    sf001 = request.getfixturevalue(tables)
    out = str(tmp_path / "emitted")
    emit = jobs.idempotent_batch_sink(out, lambda results: {"totals": results})
    sink = sinks.rolling_totals_sink(str(tmp_path / "latest_totals"), emit)
    run_in_two_parts(spark, tmp_path, f"{sf001}/category_values.parquet", ["seq"],
                     lambda values: values, foreach_batch=sink)
    got = spark.read.parquet(f"{out}/totals").select("seq", "category", "key_total",
                                                     "grand_total")
    assert rows_of(got) == rows_of(categories.category_rolling_totals(spark, sf001))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_running_average_sink_equals_batch(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    out = str(tmp_path / "emitted")
    emit = jobs.idempotent_batch_sink(out, lambda results: {"avg": results})
    sink = sinks.running_average_sink(str(tmp_path / "state"), emit)
    run_in_two_parts(spark, tmp_path, f"{folder}/tallies.parquet", ["seq"], lambda t: t,
                     foreach_batch=sink)
    got = spark.read.parquet(f"{out}/avg").select("seq", "key", "n", "avg")
    assert rows_of(got) == rows_of(tallies.keyed_running_average(spark, folder))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_pairwise_average_stream(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    out, _ = run_in_two_parts(spark, tmp_path, f"{folder}/tallies.parquet", ["seq"],
                              jobs.pairwise_average_stream)
    got = spark.read.parquet(out).select("seq", "key", "avg")
    assert rows_of(got) == rows_of(tallies.pairwise_average(spark, folder))


def test_sliding_sums_stream(spark, sf001, tmp_path):
    def mapped(feed):
        return feed.select("seq", F.when(F.col("feed") == "first", F.col("v") * 10 + 1)
                           .otherwise(F.col("v") * 2 + 1).cast("bigint").alias("v"))
    out, _ = run_in_two_parts(spark, tmp_path, f"{sf001}/dual_feed.parquet", ["seq"],
                              lambda df: jobs.sliding_sums_stream(mapped(df)))
    got = spark.read.parquet(out).select("window_no", "first_seq", "last_seq", "total")
    assert rows_of(got) == rows_of(feeds.dual_feed_sliding_sums(spark, sf001))


def test_topic_dedup_stream_when_replays_come_late(spark, sf0001, tmp_path):
    """Records in record-time order, so that copies and old offsets come in later batches."""
    out = str(tmp_path / "log")
    run_in_two_parts(spark, tmp_path, f"{sf0001}/student_log.parquet", ["timestamp", "topic", "partition", "offset"],
                     lambda log: log, foreach_batch=jobs.topic_dedup_sink(out))
    got = spark.read.parquet(f"{out}/records").drop("batch")
    assert rows_of(got) == rows_of(drop_replays(spark.read.parquet(f"{sf0001}/student_log.parquet")))


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_grand_total_stream(spark, request, tables, tmp_path):
    folder, out = request.getfixturevalue(tables), str(tmp_path / "totals")
    run_in_two_parts(spark, tmp_path, f"{folder}/tallies.parquet", ["seq"], lambda t: t,
                     foreach_batch=sinks.grand_total_sink(out))
    got = spark.read.parquet(f"{out}/totals").select("seq", "key", "grand_total")
    assert rows_of(got) == rows_of(tallies.tally_running_grand_total(spark, folder))


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_report_accounts_for_late_lines(spark, request, tables, tmp_path):
    folder, out = request.getfixturevalue(tables), str(tmp_path / "report")
    run_in_two_parts(spark, tmp_path, f"{folder}/timed_lines.parquet", ["seq"], lambda t: t,
                     foreach_batch=line_report.report_sink(out))
    columns, expected = duck_rows(folder, timed_lines.REPORT_WITH_LATE_LINES)
    got = line_report.report_with_late_lines(spark, out)
    assert got.columns == columns and rows_of(got) == expected
    # the side output has each late line once, as the batch audit does
    late = spark.read.parquet(f"{out}/late").select("seq", "key", "event_time")
    assert rows_of(late) == rows_of(timed_lines.late_line_audit(spark, folder).select("seq", "key", "event_time"))


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_corrected_report_has_every_line(spark, request, tables, tmp_path):
    folder, path = request.getfixturevalue(tables), str(tmp_path / "report")
    timed_lines.merge_report(path, timed_lines.line_window_report(spark, folder), 0)
    corrections = timed_lines.line_report_corrections(spark, folder)
    whole = timed_lines.window_report_frame(timed_lines.marked_lines(spark, folder).withColumn("late", F.lit(False)))
    for batch_id in (1, 2):  # merging them again changes nothing
        timed_lines.merge_report(path, corrections, batch_id)
        assert rows_of(timed_lines.stored_report(path).read(spark)) == rows_of(whole)


def arriving(spark, tmp_path, batches, schema, build):
    """Run a stream over batches that arrive one by one, with a restart between any two."""
    inbox, out, ckpt = (str(tmp_path / name) for name in ("in", "out", "ckpt"))
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
        runner.run_to_end(build(stream_folder(spark, inbox, spark.read.parquet(inbox).schema)), out, ckpt)
    return spark.read.parquet(out)


def test_report_counts_a_late_line_of_an_open_window(spark, tmp_path):
    """Lines made up for the test: the third is behind the watermark, but its window is still open."""
    at = 1_741_000_000_000 // 3000 * 3000
    lines = [(1, f"k,{at + 2000}"), (2, f"x,{at + 11_500}"), (3, f"x,{at + 11_600}"), (4, f"k,{at + 100}"),
             (4, f"k,{at + 100}"), (5, f"x,{at + 60_000}"), (6, f"k,{at + 200}"), (7, f"x,{at + 90_000}")]
    got = arriving(spark, tmp_path, [[row] for row in lines], "seq long, value string",
                   jobs.line_window_report_stream)
    assert [r["n"] for r in got.where("key = 'k'").collect()] == [2]


@pytest.mark.parametrize("job", [value_lines.line_window_counts, value_lines.line_cumulative_counts])
def test_restart_between_lines_of_equal_time_loses_none(spark, tmp_path, job):
    """Lines made up for the test: the second and third carry the same arrival time."""
    lines = [(i, f"2025-03-03 08:00:{s:02d}", v) for i, (s, v) in enumerate(
        [(1, "a,1"), (3, "a,1"), (3, "a,1"), (3, "b,1"), (5, "a,1"), (12, "a,1"), (30, "c,1")])]
    schema = "seq long, at string, value string"
    typed = lambda df: df.select("seq", F.to_timestamp("at").alias("received_at"), "value")
    if job is value_lines.line_window_counts:
        got = arriving(spark, tmp_path, [[row] for row in lines], schema,
                       lambda df: jobs.line_window_counts_stream(typed(df)))
    else:
        sink = windows.cumulative_counts_sink(str(tmp_path / "out"))
        for i, row in enumerate(lines):
            sink(typed(spark.createDataFrame([row], schema)), i)
        got = spark.read.parquet(f"{tmp_path}/out/counts")
    typed(spark.createDataFrame(lines, schema)).write.parquet(f"{tmp_path}/table/value_lines.parquet")
    closed = job(spark, f"{tmp_path}/table").where("window_end <= timestamp'2025-03-03 08:00:30'")
    assert rows_of(got.select(*closed.columns)) == rows_of(closed)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_class_counts_stream(spark, request, tables, tmp_path):
    folder, out = request.getfixturevalue(tables), str(tmp_path / "counts")
    run_in_two_parts(spark, tmp_path, f"{folder}/student_log.parquet", ["offset", "topic", "partition"],
                     lambda log: log, foreach_batch=jobs.student_counts_sink(out))
    assert rows_of(windows.class_counts(spark, out)) == rows_of(students.student_class_counts(spark, folder))


def test_closed_sessions_stream(spark, sf0001, tmp_path):
    """In event order no event is late: the stream writes what the batch job calls closed."""
    out, _ = run_in_two_parts(spark, tmp_path, f"{sf0001}/session_events.parquet", ["ms", "seq"],
                              jobs.closed_sessions_stream)
    assert rows_of(spark.read.parquet(out)) == rows_of(kiosks.closed_kiosk_sessions(spark, sf0001))


def test_session_sums_survive_late_events_and_restarts(spark, sf0001, tmp_path):
    """Events arrive in random order, one file per batch, with a restart after every two."""
    src, stage, inbox = f"{sf0001}/session_events.parquet", str(tmp_path / "stage"), tmp_path / "in"
    table = pq.read_table(src)
    shuffled = table.take(np.random.default_rng(7).permutation(table.num_rows))
    pq.write_table(shuffled.append_column("place", pa.array(range(table.num_rows))), f"{tmp_path}/shuffled.parquet")
    files = split_table(f"{tmp_path}/shuffled.parquet", stage, ["place"], 6)
    inbox.mkdir()
    sessions = SessionTable(str(tmp_path / "sessions"))
    for i in range(0, len(files), 2):
        arrive(files[i:i + 2], str(inbox))
        runner.run_to_end(stream_folder(spark, str(inbox), spark.read.parquet(src).schema, max_files_per_trigger=1),
                          None, str(tmp_path / "ckpt"), foreach_batch=sessions.merge)
    assert rows_of(sessions.closed(spark)) == rows_of(kiosks.closed_kiosk_sessions(spark, sf0001))


def test_late_events_extend_join_and_add_sessions(spark, tmp_path):
    """Events made up for the test; every batch is delivered twice."""
    sessions = SessionTable(str(tmp_path / "sessions"), period_ms=10_000)
    batches = [[("k", 1_000, 1), ("k", 9_000, 1), ("x", 100_000, 1)], [("k", 5_000, 2), ("k", None, 9)],
               [("k", 40_000, 3), (None, 7_000, 1)], [("k", 35_500, 4), ("k", 14_000, None)],
               [("k", 95_100, 1), ("k", 14_000, 5)]]
    seen = []
    for i, events in enumerate(batches):
        for _ in range(2):
            sessions.merge(spark.createDataFrame(events, "key string, ms long, v int"), i)
        seen.append({(r["key"], r["session_start"].timestamp(), r["n"], r["total"])
                     for r in sessions.closed(spark).collect()})
    assert seen[0] == {("k", 1, 1, 1), ("k", 9, 1, 1)}
    assert seen[1] == {("k", 1, 3, 4)}
    assert seen[2] == seen[1] | {("k", 40, 1, 3), (None, 7, 1, 1)}
    assert seen[3] == seen[1] | {("k", 35.5, 2, 7), (None, 7, 1, 1)}
    # the last one ends after the latest event and is still open
    assert seen[4] == {("k", 1, 4, 9), ("k", 35.5, 2, 7), (None, 7, 1, 1)}
