"""Physical plans: batch jobs stay in the JVM, and filters and columns reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from eventflow.plans import categories, feeds, kiosks, students, tallies, timed_lines, value_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    timed_lines.parse_timed_lines, timed_lines.line_window_report, timed_lines.late_line_audit,
    timed_lines.watermark_delay_search, value_lines.value_line_arrival_sessions,
    value_lines.line_cumulative_counts, categories.category_rolling_totals,
    categories.category_group_totals, tallies.keyed_running_average, tallies.tally_count_windows,
    tallies.tally_quantiles_approx, kiosks.session_burst_sums, feeds.dual_feed_sliding_sums,
    students.student_decode_log, students.student_class_counts, students.topic_count_windows,
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plans_have_no_python(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_feed_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = plan_of(feeds.second_feed_values(spark, sf0001))
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,second)]" in plan


def test_offsets_filter_is_pushed_and_columns_pruned(spark, sf0001):
    plan = plan_of(students.topic_read_from_offsets(spark, sf0001))
    assert "EqualTo(topic,campus.students)" in plan or "Or(" in plan
    scan = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scan and all("timestampType" not in line for line in scan)


def test_lookup_is_broadcast(spark, sf0001):
    plan = plan_of(categories.category_lookup(spark, sf0001))
    assert "BroadcastHashJoin" in plan


SCAN_JOBS = [tallies.keyed_running_average, tallies.tally_count_windows,
             timed_lines.line_window_report, timed_lines.watermark_delay_search,
             categories.category_rolling_totals, students.student_clamped_times,
             kiosks.session_burst_sums, value_lines.value_line_arrival_sessions]


def simple_plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", SCAN_JOBS, ids=[j.__name__ for j in SCAN_JOBS])
def test_ordered_scans_read_and_shuffle_their_input_once(spark, sf0001, job):
    df = job(spark, sf0001)
    df.collect()
    final = simple_plan_of(df).split("+- == Initial Plan ==")[0]
    assert "isFinalPlan=true" in final
    # the scan's window shuffle is computed once and reused by the totals branch
    assert "ReusedExchange" in final
    # apart from the small sizing and lookup jobs, each input file is read once
    scans = [line.split("Location:")[1].split("]")[0] for line in final.splitlines()
             if "FileScan" in line and "Location:" in line]
    assert scans and len(scans) == len(set(scans))


ALL_BATCH_JOBS = BATCH_JOBS + [
    kiosks.closed_kiosk_sessions, tallies.tally_running_grand_total,
    timed_lines.line_watermark_trace, feeds.dual_feed_sliding_sums]


@pytest.mark.parametrize("job", ALL_BATCH_JOBS, ids=[j.__name__ for j in ALL_BATCH_JOBS])
def test_single_partition_exchanges_only_move_aggregates(spark, sf0001, job):
    # anything funnelled into one partition is already reduced to a small table
    lines = simple_plan_of(job(spark, sf0001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = " ".join(lines[i + 1:i + 3])
            assert "Aggregate" in below, below


def test_lookup_falls_back_to_a_shuffle_join_beyond_its_limits(spark, sf0001):
    from eventflow.operators import lookup

    values = spark.read.parquet(f"{sf0001}/category_values.parquet").select("seq", "category")
    info = spark.read.parquet(f"{sf0001}/category_info.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # only lookup's own hint can broadcast now
        assert "BroadcastHashJoin" in simple_plan_of(lookup(values, info, "category"))
        too_big = simple_plan_of(lookup(values, info, "category", max_broadcast_bytes=1))
        assert "BroadcastHashJoin" not in too_big and "SortMergeJoin" in too_big
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
