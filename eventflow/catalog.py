"""Names of the jobs, for the command line.

``BATCH`` maps a job name to its ``(spark, tables_dir) -> DataFrame``
function.  ``STREAMS`` maps a stream job name to the table it reads and the
function turning that table's stream into the streaming result, so the
command line can run it continuously with a trigger interval.  ``SINKS`` maps
one that keeps tables of its own to its input table and to the function that
makes its sink from an output folder.
"""

from __future__ import annotations

from .plans import categories, feeds, kiosks, student_tables, students, tallies, timed_lines, value_lines
from .streaming import jobs as stream
from .streaming import line_report, sinks, windows
from .streaming.sessions import session_sums_sink

BATCH = {
    "parse_timed_lines": timed_lines.parse_timed_lines,
    "line_watermark_trace": timed_lines.line_watermark_trace,
    "late_line_audit": timed_lines.late_line_audit,
    "line_window_report": timed_lines.line_window_report,
    "line_report_corrections": timed_lines.line_report_corrections,
    "sensor_outages": timed_lines.sensor_outages,
    "window_event_times": timed_lines.window_event_times,
    "watermark_delay_search": timed_lines.watermark_delay_search,
    "parse_value_lines": value_lines.parse_value_lines,
    "value_window_sums": value_lines.value_window_sums,
    "value_line_arrival_sessions": value_lines.value_line_arrival_sessions,
    "line_cumulative_counts": value_lines.line_cumulative_counts,
    "line_window_counts": value_lines.line_window_counts,
    "socket_closed_sessions": value_lines.socket_closed_sessions,
    "even_category_values": categories.even_category_values,
    "filter_stage_counts": categories.filter_stage_counts,
    "category_lookup": categories.category_lookup,
    "category_group_totals": categories.category_group_totals,
    "latest_value_per_category": categories.latest_value_per_category,
    "category_rolling_totals": categories.category_rolling_totals,
    "category_window_sums": categories.category_window_sums,
    "increment_values": tallies.increment_values,
    "keyed_running_average": tallies.keyed_running_average,
    "pairwise_average": tallies.pairwise_average,
    "tally_count_windows": tallies.tally_count_windows,
    "tally_running_grand_total": tallies.tally_running_grand_total,
    "tally_quantiles_approx": tallies.tally_quantiles_approx,
    "session_burst_sums": kiosks.session_burst_sums,
    "kiosk_concurrency": kiosks.kiosk_concurrency,
    "kiosk_session_summary": kiosks.kiosk_session_summary,
    "closed_kiosk_sessions": kiosks.closed_kiosk_sessions,
    "trending_kiosks": kiosks.trending_kiosks,
    "merged_feed_values": feeds.merged_feed_values,
    "second_feed_values": feeds.second_feed_values,
    "dual_feed_sliding_sums": feeds.dual_feed_sliding_sums,
    "student_decode_log": students.student_decode_log,
    "student_payload_quality": students.student_payload_quality,
    "student_log_dedup": students.student_log_dedup,
    "student_latest_upsert": students.student_latest_upsert,
    "student_clamped_times": students.student_clamped_times,
    "student_class_counts": students.student_class_counts,
    "topic_count_windows": students.topic_count_windows,
    "topic_read_from_offsets": students.topic_read_from_offsets,
    "topic_pattern_read": students.topic_pattern_read,
    "topic_read_from_time": students.topic_read_from_time,
    "topic_partition_report": students.topic_partition_report,
    "lateness_quantiles": students.lateness_quantiles,
    "distinct_students_per_minute": students.distinct_students_per_minute,
    "student_publish": students.student_publish,
    "student_history": student_tables.student_history,
}

STREAMS = {
    "replay_session_events": ("session_events", lambda df: df),
    "even_category_values": ("category_values", stream.even_values_stream),
    "line_window_counts": ("value_lines", stream.line_window_counts_stream),
    "line_window_report": ("timed_lines", stream.line_window_report_stream),
    "closed_sessions": ("session_events", stream.closed_sessions_stream),
}

SINKS = {
    "category_rolling_totals": ("category_values", stream.category_totals_sink),
    "count_window_sums": ("tallies", sinks.count_windows_sink),
    "cumulative_counts": ("value_lines", windows.cumulative_counts_sink),
    "latest_category_upsert": ("category_values", stream.latest_category_sink),
    "report_with_late_lines": ("timed_lines", line_report.report_sink),
    "running_average": ("tallies", stream.average_sink),
    "session_burst_sums": ("session_events", session_sums_sink),
    "student_class_counts": ("student_log", stream.student_counts_sink),
    "student_ingest": ("student_log", stream.ingest_sink),
    "student_publish": ("student_log", stream.publish_sink),
    "tally_running_grand_total": ("tallies", sinks.grand_total_sink),
    "topic_dedup": ("student_log", stream.topic_dedup_sink),
}
