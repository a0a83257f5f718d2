"""Keyed state functions for ``applyInPandasWithState``.

Each function receives one key's new rows (in Arrow batches, unordered) and
its ``GroupState``; it sorts the rows by the arrival column, updates the
state and returns result rows.  Work inside is vectorised with NumPy.  Keys
arrive in order only within a key, which is the guarantee the sources give;
rows at or before the last position a key has seen are copies and skipped.

Integer division truncates toward zero (``-7 / 2 = -3``), unlike Python's
``//``.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Ship these functions to Python workers by value, so executors need only
# NumPy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRWISE_STATE = "pending_seq long, pending_v long, last_seq long"
PAIRWISE_OUTPUT = "seq long, key long, avg long"
SLIDING_STATE = "rows long, recent string, last_seq long"
SLIDING_OUTPUT = "window_no long, first_seq long, last_seq long, total long"


def truncating_div(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer division rounding toward zero."""
    q = np.abs(a) // np.abs(b)
    return np.where((a < 0) ^ (b < 0), -q, q)


def _new_rows(batches: Iterator[pd.DataFrame], order: str, last,
              columns: tuple[str, ...]) -> dict[str, np.ndarray] | None:
    """The key's new rows as NumPy arrays, sorted by ``order``, copies and seen rows removed.

    Works on plain arrays: for the many small groups of a batch, pandas
    per-call overhead would dominate.
    """
    frames = [b for b in batches if len(b)]
    if not frames:
        return None
    pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    cols = {c: pdf[c].to_numpy() for c in columns}
    idx = np.argsort(cols[order], kind="stable")
    o = cols[order][idx]
    keep = np.ones(len(o), dtype=bool)
    keep[1:] = o[1:] != o[:-1]
    if last is not None:
        keep &= o > last
    if not keep.any():
        return None
    idx = idx[keep]
    return {c: a[idx] for c, a in cols.items()}


def pairwise_average(key, batches, state):
    """Average of disjoint consecutive pairs per key; the state holds at most one pending row."""
    pending_seq, pending_v, last = state.get if state.exists else (None, None, None)
    rows = _new_rows(batches, "seq", last, ("seq", "v"))
    if rows is None:
        return
    seq = rows["seq"].astype(np.int64)
    v = rows["v"].astype(np.int64)
    if pending_seq is not None:
        seq = np.concatenate([[pending_seq], seq])
        v = np.concatenate([[pending_v], v])
    pairs = len(v) // 2
    firsts, seconds = v[0:2 * pairs:2], v[1:2 * pairs:2]
    if len(v) % 2:
        state.update((int(seq[-1]), int(v[-1]), int(seq[-1])))
    else:
        state.update((None, None, int(seq[-1])))
    if pairs:
        yield pd.DataFrame({"seq": seq[1:2 * pairs:2], "key": key[0],
                            "avg": truncating_div(firsts + seconds, np.full(pairs, 2))})


def sliding_count_windows(size: int, slide: int):
    """State function for an unkeyed count window of ``size`` rows after every ``slide`` rows.

    All rows share one group, so this runs serially, as an unkeyed count
    window does; the state holds the row count and the last ``size - 1``
    rows.  The batch job computes the same windows in parallel.
    """
    def apply(key, batches, state):
        seen, recent_json, last = state.get if state.exists else (0, "[]", None)
        rows = _new_rows(batches, "seq", last, ("seq", "v"))
        if rows is None:
            return
        recent = [tuple(x) for x in json.loads(recent_json)]
        out = []
        for s_, v_ in zip(rows["seq"].tolist(), rows["v"].tolist()):
            seen += 1
            recent.append((s_, v_))
            if seen % slide == 0:
                window = recent[-min(size, seen):]
                out.append((seen // slide, window[0][0], s_, sum(x[1] for x in window)))
            recent = recent[-(size - 1):] if size > 1 else []
        state.update((seen, json.dumps(recent), int(rows["seq"][-1])))
        if out:
            yield pd.DataFrame(out, columns=["window_no", "first_seq", "last_seq", "total"])
    return apply
