"""Stored student tables against brute force, with stops, repeated batches and late records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventflow.plans import student_tables, students
from eventflow.sources import stream_folder
from eventflow.streaming import runner
from eventflow.streaming.replays import SeenPositions
from eventflow.streaming.roster import Roster, publisher_sink
from eventflow.streaming.topic_folder import TopicFolder

from .helpers import rows_of
from .test_streaming import arrive, staged


def known_records(spark, folder):
    """Decoded records with a name and a time: name, timestamp, partition, offset, sex, age."""
    rows = students.student_decode_log(spark, folder).where("name IS NOT NULL AND timestamp IS NOT NULL")
    return [tuple(r) for r in rows.select("name", "timestamp", "partition", "offset", "sex", "age").collect()]


def brute_roster(records):
    by_name = {}
    for record in records:
        by_name.setdefault(record[0], []).append(record)
    out = []
    for name, rows in by_name.items():
        last = max(rows, key=lambda r: r[1:4])
        out.append((name, len(rows), min(r[1] for r in rows), last[1], last[4], last[5]))
    return sorted(out, key=repr)


def brute_history(records):
    said = {}
    for name, at, *rest in sorted(records, key=lambda r: r[1:4]):
        said.setdefault(name, {})[at] = tuple(rest[2:])
    out = []
    for name, by_time in said.items():
        periods = []
        for at in sorted(by_time):
            if not periods or periods[-1][1] != by_time[at]:
                periods.append((at, by_time[at]))
        ends = [at for at, _ in periods[1:]] + [None]
        out += [(name, at, end, *values) for (at, values), end in zip(periods, ends)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_roster_feed(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert rows_of(student_tables.student_roster_feed(spark, folder)) == brute_roster(known_records(spark, folder))


def test_roster_survives_stops_on_either_side(spark, sf0001, tmp_path):
    """Both sides are stopped between files, and each fails once after it has done its work."""
    src = f"{sf0001}/student_log.parquet"
    files, inbox = staged(tmp_path, src, ["timestamp", "topic", "partition", "offset"], parts=3)
    topic, roster = TopicFolder(str(tmp_path / "topic"), "made.up", partitions=3), Roster(str(tmp_path / "roster"))
    failures = {"publisher", "consumer"}

    def fails_once(name, sink):
        def run(batch, batch_id):
            sink(batch, batch_id)
            if batch_id == 1 and name in failures:
                failures.remove(name)
                raise RuntimeError(f"{name} stopped before its batch was committed")
        return run

    def run(name, stream, sink):
        try:
            runner.run_to_end(stream, None, str(tmp_path / f"{name}-ckpt"), foreach_batch=fails_once(name, sink))
        except Exception:
            runner.run_to_end(stream, None, str(tmp_path / f"{name}-ckpt"), foreach_batch=fails_once(name, sink))

    for file in files:
        arrive([file], inbox)
        log = stream_folder(spark, inbox, spark.read.parquet(src).schema).where(F.col("topic") == students.STUDENTS)
        run("publisher", log, publisher_sink(topic, str(tmp_path / "published")))
        run("consumer", topic.stream(spark), roster.consumer_sink(str(tmp_path / "consumed")))
    assert not failures
    expected = known_records(spark, sf0001)
    assert rows_of(roster.read(spark)) == brute_roster(expected)
    # every record was published once, and the offsets of each partition have no gaps
    ends = topic.read(spark).groupBy("partition").agg(
        F.count("*").alias("n"), F.min("offset"), F.max("offset"), F.count_distinct("offset")).collect()
    assert sum(r["n"] for r in ends) == len(expected) and all(tuple(r)[1:] == (r["n"], 0, r["n"] - 1, r["n"])
                                                              for r in ends)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_history(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert rows_of(student_tables.student_history(spark, folder)) == brute_history(known_records(spark, folder))


def test_history_is_corrected_by_late_records(spark, tmp_path):
    """Records made up for the test; each batch is merged twice, and all rows of a name are spread over buckets."""
    history = student_tables.StudentHistory(str(tmp_path / "history"))
    records = [("a", 10, 0, 1, "man", 20), ("a", 30, 0, 2, "man", 20), ("b", 5, 0, 3, None, None),
               ("a", 20, 0, 4, "man", 21), ("a", 20, 1, 0, "man", 22), ("a", 90_000_000, 0, 5, "man", 20),
               ("a", 1, 0, 6, "man", 20), (None, 1, 0, 7, "x", 1), ("a", None, 0, 8, "x", 1)]
    for i, record in enumerate(records):
        for _ in range(2):
            history.merge(spark.createDataFrame(
                [record], "name string, timestamp long, partition int, offset long, sex string, age int"), i)
    expected = brute_history([r for r in records if None not in r[:2]])
    assert rows_of(history.periods(spark, rows_per_bucket=1)) == expected
    assert ("a", 1, 20, "man", 20) in expected and ("a", 20, 30, "man", 22) in expected


def test_seen_positions_take_a_bit_each(spark, tmp_path):
    """Positions made up for the test: copies in a batch, across batches, and of a repeated batch."""
    seen, out = SeenPositions(str(tmp_path / "seen")), {}

    def keep(fresh, batch_id):
        out[batch_id] = sorted(r["offset"] for r in fresh.collect())

    batches = [[0, 1, 1, 32_768, 5], [5, 2, 1, 40_000_000_000], [-1, 40_000_000_000, 32_769, 7]]
    for i, offsets in enumerate(batches):
        rows = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
        for _ in range(2):
            seen.first_only(keep)(rows, i)
    assert out == {0: [0, 1, 5, 32_768], 1: [2, 40_000_000_000], 2: [-1, 7, 32_769]}
