"""DataFrame operators: ordered scans, windows, sessions, watermarks, merges and sketches."""

from .combine import connect_map, connect_tagged, connected_side, first_copies, lookup
from .metrics import count_rows, count_rows_streaming
from .ordered import Scan, row_numbers, running
from .keyed import latest_per_key, pairwise_average, running_average, running_sum
from .sessions import sessions
from .sketches import distinct_estimate, quantiles
from .watermark import mark_late, smallest_delay, watermark_trace
from .windows import (count_windows, cumulative_counts, sliding_count_windows, tumbling,
                      two_class_counts, window_start_ms)

__all__ = [
    "Scan", "connect_map", "connect_tagged", "connected_side", "count_rows", "count_rows_streaming",
    "count_windows", "cumulative_counts", "distinct_estimate", "first_copies", "latest_per_key",
    "lookup", "mark_late", "pairwise_average", "quantiles", "row_numbers", "running",
    "running_average", "running_sum", "sessions", "sliding_count_windows", "smallest_delay",
    "tumbling", "two_class_counts", "watermark_trace", "window_start_ms",
]
