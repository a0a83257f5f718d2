"""Every job that has expected-result SQL returns exactly what DuckDB returns.

Runs over the sf0.01 tables and over the odd tables (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest

from eventflow.plans import categories, feeds, kiosks, students, tallies, timed_lines, value_lines

from .helpers import duck_rows, rows_of

MODULES = [timed_lines, value_lines, categories, tallies, kiosks, feeds, students]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_")]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("module,job", CASES, ids=[c[1] for c in CASES])
def test_matches_expected_sql(spark, request, tables, module, job):
    folder = request.getfixturevalue(tables)
    df = getattr(module, job)(spark, folder)
    cols, expected = duck_rows(folder, getattr(module, f"{job.upper()}_SQL"))
    assert df.columns == cols
    got = rows_of(df)
    assert got == expected, (
        f"{job}: {len(got)} rows vs {len(expected)}; "
        f"extra {[r for r in got if r not in expected][:3]} "
        f"missing {[r for r in expected if r not in got][:3]}")
