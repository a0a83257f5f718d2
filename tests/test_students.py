"""Student payload decoding, quality classes, publishing and topic positions."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventflow.functions import decode_students
from eventflow.plans import students
from eventflow.sources.topics import from_time, kafka_source_options

from .helpers import rows_of

INT_TEXT = re.compile(r"-?[0-9]+")
UNQUOTED_NAME = re.compile(r'([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:')


def brute_decode(value: bytes | None):
    """Brute-force decoder: returns (status, name, timestamp, sex, age)."""
    if value is None:
        return ("null", None, None, None, None)
    try:
        text = value.decode("utf-8")
        obj = json.loads(UNQUOTED_NAME.sub(r'\1"\2":', text))
    except (UnicodeDecodeError, ValueError):
        return ("corrupt", None, None, None, None)
    if not isinstance(obj, dict):
        return ("corrupt", None, None, None, None)

    def as_str(x):
        if x is None or isinstance(x, str):
            return True, x
        return False, None

    def as_int(x, lo, hi):
        if x is None:
            return True, None
        if isinstance(x, bool):
            return False, None
        if isinstance(x, int):
            return lo <= x <= hi, x
        if isinstance(x, float) and x.is_integer():
            return lo <= x <= hi, int(x)
        if isinstance(x, str) and INT_TEXT.fullmatch(x):
            return lo <= int(x) <= hi, int(x)
        return False, None

    ok1, name = as_str(obj.get("name"))
    ok2, sex = as_str(obj.get("sex"))
    ok3, ts = as_int(obj.get("timestamp"), -2**63, 2**63 - 1)
    ok4, age = as_int(obj.get("age"), -2**31, 2**31 - 1)
    if not (ok1 and ok2 and ok3 and ok4):
        return ("corrupt", None, None, None, None)
    status = "ok" if None not in (name, ts, sex, age) else "incomplete"
    return (status, name, ts, sex, age)


def test_decode_made_up_payloads(spark):
    # invented payloads covering each decoding rule
    cases = [
        (b'{"name":"Aa","x":1}', ("incomplete", "Aa", None, None, None)),
        (b'oops', ("corrupt",) + (None,) * 4),
        (b'{name:"Bb",timestamp:5,sex:"man",age:"14"}', ("ok", "Bb", 5, "man", 14)),
        (b'{"name":"Cc","age":" 14"}', ("corrupt",) + (None,) * 4),
        (b'[{"name":"Dd"}]', ("corrupt",) + (None,) * 4),
        (b'null', ("corrupt",) + (None,) * 4),
        (b'', ("corrupt",) + (None,) * 4),
        (None, ("null",) + (None,) * 4),
        (b'{"name":"Ee","timestamp":', ("corrupt",) + (None,) * 4),
        (b'{"name":7}', ("corrupt",) + (None,) * 4),
        (b'{"name":"Ff","age":99999999999}', ("corrupt",) + (None,) * 4),
        (b'{"name":"Gg","age":null,"sex":""}', ("incomplete", "Gg", None, "", None)),
        ('{"name":"张三 ","timestamp":1,"sex":" Man","age":-1}'.encode(),
         ("ok", "张三 ", 1, " Man", -1)),
        (b'\xff{"name":"Hh"}', ("corrupt",) + (None,) * 4),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, value binary")
    got = {r["i"]: (r["status"], r["name"], r["timestamp"], r["sex"], r["age"])
           for r in decode_students(df).collect()}
    for i, (_, expected) in enumerate(cases):
        assert got[i] == expected, (i, cases[i][0])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_decode_log_matches_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    log = pq.read_table(f"{folder}/student_log.parquet").to_pylist()
    seen, expected, quality = set(), [], {}
    for r in log:
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen or r["topic"] not in (students.STUDENTS, students.RETRIES):
            continue
        seen.add(pos)
        status, name, ts, sex, age = brute_decode(r["value"])
        quality[(r["topic"], status)] = quality.get((r["topic"], status), 0) + 1
        if r["topic"] == students.STUDENTS and status in ("ok", "incomplete"):
            expected.append((r["partition"], r["offset"], name, ts, sex, age))
    got = students.student_decode_log(spark, folder).select(
        "partition", "offset", "name", "timestamp", "sex", "age")
    assert rows_of(got) == sorted(expected, key=repr)
    q = students.student_payload_quality(spark, folder)
    assert rows_of(q) == sorted(((t, s, n) for (t, s), n in quality.items()), key=repr)


def test_publish_round_trip(spark, sf001):
    pub = students.student_publish(spark, sf001)
    dec = students.student_decode_log(spark, sf001)
    joined = pub.join(dec, (pub["source_partition"] == dec["partition"])
                      & (pub["source_offset"] == dec["offset"]))
    assert joined.count() == dec.count() == pub.count()
    for r in joined.collect():
        fields = {k: r[k] for k in ("name", "timestamp", "sex", "age") if r[k] is not None}
        assert json.loads(bytes(r["value"]).decode("utf-8")) == fields
        assert r["topic"] == "students.out" and r["key"] is None


def test_latest_upsert_is_order_free(spark, sf001):
    recs = students.decoded_students(spark, sf001).where(
        F.col("name").isNotNull() & F.col("timestamp").isNotNull())
    whole = students.latest_students(recs)
    first, second = recs.randomSplit([0.5, 0.5], seed=7)
    table = students.latest_students(second)
    table = students.merge_students(table, first)
    table = students.merge_students(table, first)  # the same batch again changes nothing
    assert rows_of(table) == rows_of(whole)


def test_start_positions(spark):
    # a made-up two-partition log
    rows = [("t", 0, o, f"2025-03-03 11:59:{50 + o}" if o < 10 else "2025-03-03 12:00:05")
            for o in range(12)]
    rows += [("t", 1, o, "2025-03-03 11:00:00") for o in range(3)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, ts string") \
        .withColumn("timestamp", F.to_timestamp("ts"))
    got = from_time(log, "2025-03-03 11:59:55").select("partition", "offset")
    assert sorted(tuple(r) for r in got.collect()) == [(0, o) for o in range(5, 12)]
    opts = kafka_source_options("b:9092", topics=["t"], start={"t": {0: 23, 1: 31}})
    assert json.loads(opts["startingOffsets"]) == {"t": {"0": 23, "1": 31}}
    assert kafka_source_options("b:9092", pattern="t.*")["subscribePattern"] == "t.*"
