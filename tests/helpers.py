"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import os

import duckdb


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)


def assert_same_rows(df, expected: list[tuple], columns: list[str] | None = None):
    got = rows_of(df)
    if columns is not None:
        assert df.columns == columns
    exp = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    missing = [r for r in exp if r not in got]
    extra = [r for r in got if r not in exp]
    assert got == exp, f"missing {missing[:5]} extra {extra[:5]} ({len(got)} vs {len(exp)})"
