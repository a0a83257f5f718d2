"""Column-level helpers: line parsing, the student JSON codec and report text."""

from .formatting import REPORT_TIME_FORMAT, report_time, window_report
from .parsing import millis_to_timestamp, parse_timed_lines, parse_value_lines, split_key_number
from .student import (STUDENT_FIELDS, STUDENT_SCHEMA, decode_students, encode_student,
                      is_decoded, to_record)

__all__ = [
    "REPORT_TIME_FORMAT", "STUDENT_FIELDS", "STUDENT_SCHEMA", "decode_students",
    "encode_student", "is_decoded", "millis_to_timestamp", "parse_timed_lines",
    "parse_value_lines", "report_time", "split_key_number", "to_record", "window_report",
]
