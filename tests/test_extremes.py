"""Times at the ends of the bigint range, malformed payloads and lines, and empty input."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from eventflow.functions import decode_students
from eventflow.plans import student_tables, students, timed_lines
from eventflow.sources import read_lines

LEAST, MOST = -(1 << 63), (1 << 63) - 1


@pytest.fixture(scope="module")
def extreme_lines(spark, tmp_path_factory) -> str:
    """Captured lines made up for the test: ordinary times around the smallest and largest bigint."""
    folder = tmp_path_factory.mktemp("extremes")
    values = ["k,1000", f"k,{LEAST}", "k,2000", f"k,{MOST}", "k,3000", f"k,{LEAST}"]
    spark.createDataFrame(list(enumerate(values)), "seq long, value string").write.parquet(
        f"{folder}/timed_lines.parquet")
    return str(folder)


@pytest.mark.parametrize("job", ["parse_timed_lines", "line_watermark_trace", "late_line_audit",
                                 "line_window_report", "window_event_times", "watermark_delay_search",
                                 "line_report_corrections", "sensor_outages"])
def test_extreme_times_do_not_fail(spark, extreme_lines, job):
    assert getattr(timed_lines, job)(spark, extreme_lines).collect()


def test_extreme_times_are_judged_right(spark, extreme_lines):
    late = {r["seq"] for r in timed_lines.late_line_audit(spark, extreme_lines).collect()}
    assert late == {1, 4, 5}
    times = timed_lines.window_event_times(spark, extreme_lines).collect()
    assert sorted(r["times"] for r in times) == [[LEAST, LEAST], [1000, 2000], [3000], [MOST]]


def test_delay_search_without_lines(spark, tmp_path):
    spark.createDataFrame([], "seq long, value string").write.parquet(f"{tmp_path}/timed_lines.parquet")
    assert tuple(timed_lines.watermark_delay_search(spark, str(tmp_path)).first()) == (0, 0, 0)


@pytest.mark.parametrize("payload,status", [
    ('{"name":"a"} trailing', "corrupt"), ('{"name":"a"}{"name":"b"}', "corrupt"),
    ('{"name":"a"},{"name":"b"}', "corrupt"), ("{'name':'a'}", "corrupt"), ('[{"name":"a"}]', "corrupt"),
    ('{"name":"a","x":NaN}', "corrupt"), ('{"name":"a","x":-Infinity}', "corrupt"),
    ('{"name":"a"},{"_end":1}] rest', "corrupt"), ('{"name":"a"},{"_end":"1"}]', "corrupt"),
    ("", "corrupt"), ("null", "corrupt"), ('{"name":"a"', "corrupt"), ('{name:"a",age:"14"}', "incomplete"),
    ('{"name":"a","timestamp":-9223372036854775808,"sex":"man","age":3}', "ok"), (None, "null")])
def test_only_one_json_object_decodes(spark, payload, status):
    log = spark.createDataFrame([(payload,)], "value string").select(F.col("value").cast("binary").alias("value"))
    assert decode_students(log).first()["status"] == status


@pytest.mark.parametrize("job", [students.student_clamped_times, students.lateness_quantiles,
                                 students.student_class_counts, student_tables.student_history])
def test_extreme_student_times_do_not_fail(spark, tmp_path, job):
    """Payloads made up for the test, with the smallest and largest possible times."""
    rows = [(i, json.dumps({"name": "a", "timestamp": t, "sex": "man"})) for i, t in enumerate([LEAST, 5, MOST, LEAST])]
    at = "timestamp'2025-03-03 08:00:00'"
    spark.createDataFrame(rows, "offset long, text string").selectExpr(
        "binary(null) AS key", "binary(text) AS value", "'campus.students' AS topic", "0 AS partition", "offset",
        f"{at} AS timestamp", "0 AS timestampType").write.parquet(f"{tmp_path}/student_log.parquet")
    found = job(spark, str(tmp_path)).collect()
    assert found
    if job is students.lateness_quantiles:
        assert found[0]["max_lag"] == MOST


def test_only_the_separators_carriage_return_goes(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes("a\r\u0085\nb\r\r\nc\r\nd".encode())
    assert [r[0] for r in read_lines(spark, str(tmp_path)).collect()] == ["a\r\u0085", "b\r", "c", "d"]
