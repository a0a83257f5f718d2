"""Small hand-computed cases for the operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt
from datetime import timedelta

from pyspark.sql import functions as F

from eventflow.functions import parse_timed_lines, parse_value_lines
from eventflow.operators import (Scan, connect_map, count_windows, cumulative_counts,
                                 latest_per_key, pairwise_average, running, running_average,
                                 running_sum, sessions, sliding_count_windows, tumbling,
                                 two_class_counts)
from eventflow.operators.watermark import mark_late
from eventflow.plans.timed_lines import window_report_frame

from .helpers import assert_same_rows

EPOCH = dt.datetime(1970, 1, 1)


def ts(ms: int) -> dt.datetime:
    return EPOCH + timedelta(milliseconds=ms)


def test_increment(spark):
    df = spark.createDataFrame([(1, 10), (2, 15), (3, 20)], "seq long, v long")
    assert_same_rows(df.select((F.col("v") + 1).alias("v")), [(11,), (16,), (21,)])


def test_running_average_never_resets(spark):
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate([3, 5, 7, 4, 2])],
                               "seq long, key long, v long")
    out = running_average(df, ["key"], ["seq"], "v").select("key", "avg")
    assert_same_rows(out, [(1, 4), (1, 5), (1, 4), (1, 4)])


def test_running_average_truncates_toward_zero(spark):
    df = spark.createDataFrame([(0, 1, -3), (1, 1, -4)], "seq long, key long, v long")
    assert_same_rows(running_average(df, ["key"], ["seq"], "v").select("key", "avg"), [(1, -3)])


def test_pairwise_average(spark):
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate([3, 5, 7, 4, 2])],
                               "seq long, key long, v long")
    assert_same_rows(pairwise_average(df, ["key"], "seq", "v"), [(1, 1, 4), (3, 1, 5)])


def test_merge_then_increment(spark):
    left = spark.createDataFrame([(v,) for v in [1, 2, 3, 5, 7]], "v int")
    right = spark.createDataFrame([(v,) for v in [11, 22, 4, 6, 8]], "v int")
    merged = connect_map(left, right, lambda d: d.select((F.col("v") * 10 + 1).alias("v")),
                         lambda d: d.select((F.col("v") * 2 + 1).alias("v")))
    assert_same_rows(merged, [(v,) for v in [11, 21, 31, 51, 71, 23, 45, 9, 13, 17]])


def test_sliding_count_window(spark):
    vals = [11, 21, 31, 51, 71, 23, 45, 9, 13, 17]
    df = spark.createDataFrame(list(enumerate(vals)), "seq long, v long")
    out = sliding_count_windows(df, ["seq"], 5, 4, F.sum("v").alias("total"))
    assert_same_rows(out, [(1, 114), (2, 199)])


def test_sliding_window_with_gaps_between_windows(spark):
    # slide larger than size: rows between windows belong to none
    df = spark.createDataFrame([(i, 1) for i in range(1, 11)], "seq long, v long")
    out = sliding_count_windows(df, ["seq"], 2, 3, F.sum("v").alias("n"),
                                F.min("seq").alias("first"))
    assert_same_rows(out, [(1, 2, 2), (2, 2, 5), (3, 2, 8)])


def test_filter_and_running_sums(spark):
    df = spark.createDataFrame([(0, "A", 3), (1, "B", 4), (2, "A", 2), (3, "C", 7)],
                               "seq long, key string, v int")
    assert_same_rows(df.where(F.col("v") % 2 == 0), [(1, "B", 4), (2, "A", 2)])
    keyed = running_sum(df, ["key"], ["seq"], "v").select("key", "running_total")
    assert_same_rows(keyed, [("A", 3), ("B", 4), ("A", 5), ("C", 7)])
    latest = latest_per_key(running_sum(df, ["key"], ["seq"], "v"), ["key"], "seq",
                            ["running_total"]).select("key", "running_total")
    assert_same_rows(latest, [("A", 5), ("B", 4), ("C", 7)])
    grand = running_sum(df, [], ["seq"], "v").select("running_total")
    assert_same_rows(grand, [(3,), (7,), (9,), (16,)])


def test_count_window_only_full_windows(spark):
    rows = [(i, "a", 1) for i in range(12)] + [(100 + i, "b", 1) for i in range(4)]
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    out = count_windows(df, ["key"], ["seq"], 5, F.sum("v").alias("n"))
    assert_same_rows(out, [("a", 1, 5), ("a", 2, 5)])


def test_global_window_sum(spark):
    df = spark.createDataFrame([(ts(1000 * i), i + 1) for i in range(6)], "t timestamp, v int")
    out = tumbling(df, [], "t", "2 seconds", F.sum("v").alias("s")).select("s")
    assert_same_rows(out, [(3,), (7,), (11,)])


def test_cumulative_and_plain_window_counts(spark):
    df = spark.createDataFrame([(ts(100), "a"), (ts(200), "a"), (ts(300), "b"), (ts(5100), "a")],
                               "t timestamp, key string")
    counts = tumbling(df, ["key"], "t", "5 seconds", F.count(F.lit(1)).alias("n"))
    cum = cumulative_counts(counts, ["key"]).select("key", "n", "cumulative")
    assert_same_rows(cum, [("a", 2, 2), ("b", 1, 1), ("a", 1, 3)])
    total = tumbling(df, [], "t", "5 seconds", F.count(F.lit(1)).alias("n")).select("n")
    assert_same_rows(total, [(3,), (1,)])


def test_session_boundaries(spark):
    df = spark.createDataFrame([("k", 1, ts(0)), ("k", 1, ts(5000)), ("k", 1, ts(10001))],
                               "key string, v int, t timestamp")
    out = sessions(df, ["key"], "t", timedelta(seconds=5), [Scan("total", "sum", "v")])
    assert_same_rows(out.select("key", "session_start", "session_end", "n", "total"),
                     [("k", ts(0), ts(10000), 2, 1 + 1), ("k", ts(10001), ts(15001), 1, 1)])


def test_sessions_with_constant_time(spark):
    df = spark.createDataFrame([("a", 1, ts(0)), ("a", 2, ts(0)), ("b", 5, ts(0))],
                               "key string, v int, t timestamp")
    out = sessions(df, ["key"], "t", timedelta(seconds=5), [Scan("total", "sum", "v")])
    assert_same_rows(out.select("key", "session_end", "total"),
                     [("a", ts(5000), 3), ("b", ts(5000), 5)])


def test_parse_lines(spark):
    # made-up captured lines, including malformed ones
    df = spark.createDataFrame([(1, "a,1000,x"), (2, "a"), (3, "a,x"), (4, ",5"), (5, "a, 7"),
                                (6, "b,-12,"), (7, ""), (8, "c,99999999999999999999"),
                                (9, "d,1.5"), (10, "e,+4")], "seq long, value string")
    good = parse_timed_lines(df).where("valid").select("seq", "key", "ms")
    assert_same_rows(good, [(1, "a", 1000), (4, "", 5), (6, "b", -12)])
    ints = parse_value_lines(df).where("valid").select("seq", "key", "v")
    assert_same_rows(ints, [(1, "a", 1000), (4, "", 5), (6, "b", -12)])


def test_watermark_drops_rows_of_closed_windows(spark):
    base = 1_700_000_001_000
    times = [0, 2000, 1000, 14000, 500, 3500, 30000]
    df = spark.createDataFrame([(i + 1, "a", base + t) for i, t in enumerate(times)],
                               "seq long, key string, ms long")
    marked = mark_late(df, ["seq"], "ms", 3000, 10000)
    late = [r["seq"] for r in marked.where("late").collect()]
    assert late == [5]
    report = [r["report"] for r in window_report_frame(marked).orderBy("window_start").collect()]
    assert report == [
        "(a),3,2023-11-14 22:13:21.000,2023-11-14 22:13:23.000,"
        "2023-11-14 22:13:21.000,2023-11-14 22:13:24.000",
        "(a),1,2023-11-14 22:13:24.500,2023-11-14 22:13:24.500,"
        "2023-11-14 22:13:24.000,2023-11-14 22:13:27.000",
        "(a),1,2023-11-14 22:13:35.000,2023-11-14 22:13:35.000,"
        "2023-11-14 22:13:33.000,2023-11-14 22:13:36.000",
        "(a),1,2023-11-14 22:13:51.000,2023-11-14 22:13:51.000,"
        "2023-11-14 22:13:51.000,2023-11-14 22:13:54.000",
    ]


def test_clamped_time_and_class_counts(spark):
    base = 1_700_000_000_000
    rows = [(0, "man", 1000), (1, "woman", 6000), (2, "man", 2000), (3, "woman", 16000)]
    df = spark.createDataFrame([(0, o, s, base + t) for o, s, t in rows],
                               "partition int, offset long, sex string, ms long")
    c = running(df, ["offset"], [Scan("clamped", "max", "ms")], keys=["partition"])
    assert [r["clamped"] - base for r in c.orderBy("offset").collect()] == [1000, 6000, 6000,
                                                                           16000]
    w = c.withColumn("ws", F.col("clamped") - F.pmod(F.col("clamped"), F.lit(5000)) - base)
    closed = w.where(F.col("ws") < 10000)
    out = two_class_counts(closed, ["sex", "ws"], F.col("sex") == "man", "man", "woman")
    assert_same_rows(out, [("man", 0, "man", 1), ("man", 0, "woman", 0),
                           ("man", 5000, "man", 1), ("man", 5000, "woman", 0),
                           ("woman", 5000, "man", 0), ("woman", 5000, "woman", 1)])


def _brute_parse(value: str, lo: int, hi: int):
    """A line is valid when its second comma field is ASCII digits with an optional '-'."""
    fields = value.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 2:
        return None
    second = fields[1]
    body = second[1:] if second.startswith("-") else second
    if not body or any(ch not in "0123456789" for ch in body):
        return None
    number = int(second)
    return (fields[0], number) if lo <= number <= hi else None


def test_line_parsing_matches_the_rule_on_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789-+,. aé٣\n") + ["99999999999999999999"])
    lines = st.lists(st.lists(alphabet, max_size=12).map("".join), min_size=1, max_size=40)

    @settings(max_examples=10, deadline=None)
    @given(lines)
    def check(values):
        df = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
        got_ms = {r["seq"]: (r["key"], r["ms"])
                  for r in parse_timed_lines(df).where("valid").collect()}
        got_v = {r["seq"]: (r["key"], r["v"])
                 for r in parse_value_lines(df).where("valid").collect()}
        for i, v in enumerate(values):
            assert got_ms.get(i) == _brute_parse(v, -2**63, 2**63 - 1), repr(v)
            assert got_v.get(i) == _brute_parse(v, -2**31, 2**31 - 1), repr(v)

    check()
