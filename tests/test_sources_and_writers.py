"""Text and topic sources, and the job functions that write outputs with counts."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventflow.plans import categories, students, timed_lines, value_lines
from eventflow.sources import count_lines, lines, read_lines, write_lines
from eventflow.sources.topics import (drop_replays, from_latest, from_offsets, select_topics,
                                      topic_filter)

from .helpers import rows_of


def test_read_lines_splits_on_newline_only(spark, tmp_path):
    # made-up captured text with a CR before LF, a lone CR and an empty line
    (tmp_path / "a.txt").write_bytes("k1,1\r\nk2,2\n\nk\r3,4\n".encode())
    (tmp_path / "b.txt").write_bytes("ü,5\nk1,1\n".encode())
    got = count_lines(read_lines(spark, str(tmp_path)))
    assert rows_of(got) == sorted([("k1,1", 2), ("k2,2", 1), ("", 1), ("k\r3,4", 1),
                                   ("ü,5", 1)], key=repr)


def _log(spark):
    # a made-up topic log: a replayed record, a null payload and look-alike topics
    rows = [("campus.students", 0, 1, b"a"), ("campus.students", 0, 1, b"a"),
            ("campus.students", 1, 5, None), ("campus.students.retry", 0, 2, b"b"),
            ("campus.studentsX", 0, 1, b"c"), ("campus.audit", 0, 9, b"login x")]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")


def test_files_of_lines_grow_in_number_not_in_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lines, "LINES_PER_FILE", 100)
    for rows, files in ((3, 2), (1000, 12)):
        write_lines(spark.range(rows).selectExpr("id", "string(id) AS value"), f"{tmp_path}/{rows}", "id")
        written = [f.read_text().split() for f in sorted((tmp_path / str(rows)).glob("part-*"))]
        assert len(written) == files and max(map(len, written)) <= 200
        assert sum(written, []) == [str(i) for i in range(rows)]


def test_topic_selection(spark):
    log = _log(spark)
    picked = select_topics(log, pattern=r"campus\.students(\..+)?").select("topic").distinct()
    assert sorted(r["topic"] for r in picked.collect()) == ["campus.students",
                                                            "campus.students.retry"]
    assert drop_replays(log).count() == 5
    starts = from_offsets(log, {"campus.students": {0: 1}})
    assert [(r["partition"], r["offset"]) for r in starts.collect()] == [(0, 1), (0, 1)]
    assert from_latest(drop_replays(log)).count() == 0
    listed = log.where(topic_filter(topics=["campus.audit"]))
    assert listed.count() == 1


def test_parse_writers_split_lines_and_count(spark, odd, tmp_path):
    counts = timed_lines.write_parsed_timed_lines(spark, odd, str(tmp_path / "timed"))
    out = spark.read.parquet(str(tmp_path / "timed"))
    assert counts["parsed"] == out.where("status = 'parsed'").count()
    assert counts["quarantined"] == out.where("status = 'quarantined'").count()
    assert counts["parsed"] == timed_lines.parse_timed_lines(spark, odd).count()
    distinct = len({r["seq"] for r in pq.read_table(f"{odd}/timed_lines.parquet",
                                                    columns=["seq"]).to_pylist()})
    assert counts["rows"] == distinct
    counts = value_lines.write_parsed_value_lines(spark, odd, str(tmp_path / "values"))
    assert counts["parsed"] == value_lines.parse_value_lines(spark, odd).count()


def test_decode_writer_counts_and_quarantine(spark, odd, tmp_path):
    counts = students.write_student_decode_log(spark, odd, str(tmp_path / "students"))
    records = spark.read.parquet(str(tmp_path / "students/records"))
    quarantine = spark.read.parquet(str(tmp_path / "students/quarantine"))
    assert counts["decoded"] == records.count() == students.student_decode_log(spark, odd).count()
    assert counts["quarantined"] == quarantine.count()
    assert counts["read"] == counts["decoded"] + counts["quarantined"]
    assert quarantine.where(F.col("status").isin("ok", "incomplete")).count() == 0


def test_filter_job_counts(spark, odd, tmp_path):
    counts = categories.write_even_category_values(spark, odd, str(tmp_path / "even"))
    table = spark.read.parquet(f"{odd}/category_values.parquet")
    assert counts["read"] == table.count()
    assert counts["null_v"] == table.where("v is null").count()
    assert counts["kept"] == spark.read.parquet(str(tmp_path / "even")).count()


def test_window_report_entry_point(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    timed_lines.main([f"{sf0001}/timed_lines.parquet", out])
    lines = [r["value"] for r in spark.read.text(out).collect()]
    expected = [r["report"] for r in timed_lines.line_window_report(spark, sf0001).collect()]
    assert sorted(lines) == sorted(expected)
    late = spark.read.parquet(f"{out}/_late").count()
    assert late == timed_lines.late_line_audit(spark, sf0001).count()


def test_partition_report_counts_offsets_across_bitmap_blocks(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa

    # a made-up log: offsets around bitmap block edges, with replays and a gap
    offsets = [0, 1, 1, 32767, 32768, 32768, 32769, 65536, 70000]
    t0 = dt.datetime(2025, 3, 3, 8, 0, 0)
    table = pa.table({
        "key": pa.array([None] * len(offsets), pa.binary()),
        "value": pa.array([b"x"] * len(offsets), pa.binary()),
        "topic": ["t"] * len(offsets), "partition": pa.array([0] * len(offsets), pa.int32()),
        "offset": pa.array(offsets, pa.int64()),
        "timestamp": pa.array([t0 + dt.timedelta(seconds=i) for i in range(len(offsets))],
                              pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(offsets), pa.int32())})
    pq.write_table(table, str(tmp_path / "student_log.parquet"))
    r = students.topic_partition_report(spark, str(tmp_path)).collect()[0]
    assert (r["records"], r["first_offset"], r["last_offset"]) == (7, 0, 70000)
    assert r["replayed"] == 2 and r["missing"] == 70001 - 7


def test_sequence_source_counts_from_one(spark):
    from eventflow.sources import sequence

    assert [r["v"] for r in sequence(spark, 5).orderBy("v").collect()] == [1, 2, 3, 4, 5]
