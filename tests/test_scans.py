"""The bucketed prefix scan and the two-level sessionizer against brute force.

Bucket sizes are made tiny so that every key, hot ones included, spans many
buckets and the carry between buckets is exercised.
"""

from __future__ import annotations

import datetime as dt
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventflow.operators import Scan, running, sessions
from eventflow.operators.ordered import bucket_width, with_parts

from .helpers import rows_of

EPOCH = dt.datetime(1970, 1, 1)
FAST = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

keyed_rows = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
              st.one_of(st.none(), st.integers(-50, 50))),
    min_size=0, max_size=60)


def brute_scan(rows):
    """Per key: running sum, count and max (inclusive) and the max of earlier rows."""
    out, per_key = [], {}
    for seq, key, v in rows:
        s, c, m = per_key.get(key, (0, 0, None))
        before = m
        s += v or 0
        c += 1
        m = v if m is None else (m if v is None else max(m, v))
        per_key[key] = (s, c, m)
        out.append((seq, key, v, s, c, m, before))
    return out


@FAST
@given(rows=keyed_rows, width=st.integers(1, 7))
def test_keyed_running_matches_brute_force(spark, rows, width):
    data = [(i * 3 + 1, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key string, v long")
    got = running(df, ["seq"], [Scan("s", "sum", "v"), Scan("c", "count"),
                                Scan("m", "max", "v"), Scan("b", "max", "v", exclusive=True)],
                  keys=["key"], width=width)
    assert rows_of(got) == sorted(brute_scan(data), key=repr)


@FAST
@given(values=st.lists(st.integers(-1000, 1000), max_size=60), width=st.integers(1, 9))
def test_global_running_matches_brute_force(spark, values, width):
    data = [(i * 2 - 40, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "seq long, v long")
    got = running(df, ["seq"], [Scan("s", "sum", "v"), Scan("b", "max", "v", exclusive=True)],
                  width=width)
    expected, total, top = [], 0, None
    for seq, v in data:
        total += v
        expected.append((seq, v, total, top))
        top = v if top is None else max(top, v)
    assert rows_of(got) == sorted(expected, key=repr)


def test_composite_order(spark):
    # order by (partition, offset): counts run through partition 0 before partition 1
    data = [(p, o, "k") for p in (1, 0) for o in range(10, 0, -1)]
    df = spark.createDataFrame(data, "partition int, offset long, key string")
    got = running(df, ["partition", "offset"], [Scan("rn", "count")], keys=["key"], width=2)
    ranks = {(r["partition"], r["offset"]): r["rn"] for r in got.collect()}
    assert ranks[(0, 1)] == 1 and ranks[(0, 10)] == 10 and ranks[(1, 1)] == 11
    assert ranks[(1, 10)] == 20


def brute_sessions(rows, gap_ms):
    by_key = {}
    for key, ms, v in rows:
        by_key.setdefault(key, []).append((ms, v))
    out = []
    for key, events in by_key.items():
        events.sort()
        cur = None
        for ms, v in events:
            if cur is None or ms - cur[2] > gap_ms:
                if cur:
                    out.append(tuple(cur))
                cur = [key, ms, ms, 0, 0]
            cur[2] = ms
            cur[3] += 1
            cur[4] += v
        out.append(tuple(cur))
    return sorted(((k, EPOCH + timedelta(milliseconds=a),
                    EPOCH + timedelta(milliseconds=b + gap_ms), n, t)
                   for k, a, b, n, t in out), key=repr)


@FAST
@given(events=st.lists(st.tuples(st.sampled_from(["hot", "hot", "x", None]),
                                  st.integers(0, 60_000), st.integers(1, 5)),
                        max_size=50),
       bucket_s=st.integers(1, 12))
def test_sessions_match_brute_force(spark, events, bucket_s):
    df = spark.createDataFrame([(k, EPOCH + timedelta(milliseconds=ms), v) for k, ms, v in events],
                               "key string, t timestamp, v int")
    got = sessions(df, ["key"], "t", timedelta(seconds=5), [Scan("total", "sum", "v")],
                   bucket=timedelta(seconds=bucket_s))
    got = got.select("key", "session_start", "session_end", "n", "total")
    assert rows_of(got) == brute_sessions(events, 5000)


def test_session_chain_across_many_buckets(spark):
    # one key active every 4 s for 2 minutes: a single session spanning many buckets
    rows = [("k", EPOCH + timedelta(milliseconds=4000 * i), 1) for i in range(30)]
    df = spark.createDataFrame(rows, "key string, t timestamp, v int")
    got = sessions(df, ["key"], "t", timedelta(seconds=5), [Scan("total", "sum", "v")],
                   bucket=timedelta(seconds=10)).collect()
    assert len(got) == 1 and got[0]["n"] == 30


@FAST
@given(rows=keyed_rows, copies=st.lists(st.integers(0, 59), max_size=15), width=st.integers(1, 7))
def test_copies_are_dropped_inside_the_scan(spark, rows, copies, width):
    data = [(i * 3 + 1, k, v) for i, (k, v) in enumerate(rows)]
    repeated = data + [data[i] for i in copies if i < len(data)]
    df = spark.createDataFrame(repeated, "seq long, key string, v long")
    got = running(df, ["seq"], [Scan("s", "sum", "v"), Scan("c", "count"),
                                Scan("m", "max", "v"), Scan("b", "max", "v", exclusive=True)],
                  keys=["key"], width=width, drop_copies=True)
    assert rows_of(got) == sorted(brute_scan(data), key=repr)


def test_hot_key_is_spread_over_many_parts(spark):
    # one key holds a third of 30,000 rows; buckets target 1,000 rows
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 97}", i % 7) for i in range(30_000)]
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    width = bucket_width(df, "seq", rows_per_bucket=1_000)
    parts = with_parts(df, ["seq"], ["key"], width)
    hot = parts.where("key = 'hot'").groupBy("_scan_part").count().collect()
    assert len(hot) >= 25
    assert max(r["count"] for r in hot) <= 1_000
    got = running(df, ["seq"], [Scan("s", "sum", "v")], keys=["key"], width=width)
    total = {}
    expected = []
    for seq, key, v in rows:
        total[key] = total.get(key, 0) + v
        expected.append((seq, key, v, total[key]))
    assert rows_of(got) == sorted(expected, key=repr)
