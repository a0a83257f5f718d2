"""Approximate quantiles and distinct counts stay within their stated error."""

from __future__ import annotations

import math

import pyarrow.parquet as pq

from eventflow.plans import students, tallies


def _rank_ok(sorted_vals: list[int], approx: int, q: float) -> bool:
    n = len(sorted_vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == approx]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_tally_quantiles_within_rank_error(spark, sf001):
    rows = pq.read_table(f"{sf001}/tallies.parquet").to_pylist()
    by_key, seen = {}, set()
    for r in rows:
        if r["seq"] in seen or r["v"] is None:
            continue
        seen.add(r["seq"])
        by_key.setdefault(r["key"], []).append(r["v"])
    got = tallies.tally_quantiles_approx(spark, sf001).collect()
    assert len(got) == len(by_key)
    for r in got:
        vals = sorted(by_key[r["key"]])
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["median"], 0.5) and _rank_ok(vals, r["p99"], 0.99)


def test_lateness_quantiles_within_rank_error(spark, sf001):
    recs = students.decoded_students(spark, sf001).where("timestamp is not null")
    lags = recs.selectExpr("partition", "unix_millis(record_time) - timestamp as lag")
    exact = {}
    for r in lags.collect():
        exact.setdefault(r["partition"], []).append(r["lag"])
    got = {r["partition"]: r for r in students.lateness_quantiles(spark, sf001).collect()}
    assert set(got) == set(exact)
    for p, vals in exact.items():
        vals.sort()
        r = got[p]
        assert r["n"] == len(vals) and r["max_lag"] == vals[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q), (p, col)


def test_distinct_students_estimate(spark, sf001):
    recs = students.decoded_students(spark, sf001).where(
        "name is not null and event_time is not null")
    per = {}
    for r in recs.selectExpr("window(event_time, '1 minute').start as w", "name").collect():
        per.setdefault(r["w"], []).append(r["name"])
    got = students.distinct_students_per_minute(spark, sf001).collect()
    assert len(got) == len(per)
    good = 0
    for r in got:
        names = per[r["window_start"]]
        assert r["records"] == len(names) and r["approx_names"] <= len(names)
        good += abs(r["approx_names"] - len(set(names))) <= 0.05 * len(set(names))
    assert good >= 0.95 * len(got)
