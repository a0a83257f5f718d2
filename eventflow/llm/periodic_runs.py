"""Stretches of a text in which the same few words come again and again.

A run is a stretch of words with smallest period ``q`` that holds at least
four periods and six words, and that no neighbouring word extends.  Short
periods are found by comparing each word with the one ``q`` places on.  For
longer ones, each scale ``k`` looks for periods above ``k / 2`` up to ``k``
among its minimizers: the positions whose ``k``-word hash is the least of some
window of neighbours.  Inside a run the windows repeat at the distance of one
period, and so do their minima; within it no other place has the same hash.
So two minimizers with the same hash and nothing between them give away the
period, and the stretch is extended from there by comparing words.  Each scale
halves the number of minimizers, so a text of ``n`` words takes about
``n log n`` steps, however it repeats.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from .texts import text_function

LEAST_WORDS, LEAST_PERIODS = 6, 4
# periods up to this one are found by direct comparison
SHORT_PERIODS = 4
RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _sliding(least_or_most, values: np.ndarray, width: int) -> np.ndarray:
    """The least (or most) of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = least_or_most(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return least_or_most(values[:-rest], values[rest:]) if rest else values


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least value of a window of ``width`` neighbours."""
    least = _sliding(np.minimum, hashes, width)
    edge = np.zeros(width - 1, hashes.dtype)
    return np.flatnonzero(_sliding(np.maximum, np.concatenate((edge, least, edge)), width) == hashes)


def _alike_until(words: np.ndarray, at: int, lag: int) -> int:
    """The first place from ``at`` on whose word differs from the one ``lag`` places later."""
    step, last = 64, len(words) - lag
    while at < last:
        end = min(at + step, last)
        differs = words[at:end] != words[at + lag:end + lag]
        if differs.any():
            return at + int(differs.argmax())
        at, step = end, 2 * step
    return last


def _stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``lag`` places apart are the same."""
    mirrored = len(words) - lag - at
    return len(words) - lag - _alike_until(words[::-1], mirrored, lag), _alike_until(words, at, lag) + lag


def _short_runs(words: np.ndarray) -> list[np.ndarray]:
    found = []
    for lag in range(1, SHORT_PERIODS + 1):
        alike = np.concatenate(([False], words[:-lag] == words[lag:], [False]))
        edges = np.flatnonzero(alike[1:] != alike[:-1])
        starts, ends = edges[::2], edges[1::2] + lag
        found.append(np.stack((starts, ends, np.full(len(starts), lag)), axis=1))
    return found


def _long_runs(words: np.ndarray, text_of: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    found, k = [], 2 * SHORT_PERIODS
    place = np.arange(len(words))
    hashes, gram = words.astype(np.uint64), 1

    while True:
        # texts that are too short for a period of this scale take no further part
        long_enough = sizes[text_of] >= LEAST_PERIODS * (k // 2 + 1)
        if not long_enough.any():
            return found
        if not long_enough.all():
            words, place, text_of = words[long_enough], place[long_enough], text_of[long_enough]
            hashes = hashes[long_enough[:len(hashes)]]
        while gram < k:
            hashes = hashes[:-gram] * np.uint64(0x9E3779B97F4A7C15) + hashes[gram:]
            hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            hashes ^= hashes >> np.uint64(32)
            gram *= 2
        chosen = _minimizers(hashes, k // 2 + 1)
        chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
        lags = np.diff(chosen)
        seeds = np.flatnonzero((hashes[chosen[:-1]] == hashes[chosen[1:]]) & (lags > k // 2) & (lags <= k))
        done = (0, 0)
        for lag, at in sorted(zip(lags[seeds].tolist(), chosen[seeds].tolist())):
            if (lag, at) < done:
                continue  # lies in the stretch just found
            start, end = _stretch(words, at, lag)
            found.append(np.array([[place[start], place[start] + end - start, lag]]))
            done = (lag, end - lag)
        k *= 2


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as words: rows of start, length and period, by start, then period."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts], np.int64)
    # all texts in one array, each ended by a number of its own, which nothing equals
    joined = np.empty(int(sizes.sum()) + len(texts), np.int64)
    ends = np.cumsum(sizes + 1)
    for i, (words, end) in enumerate(zip(texts, ends.tolist())):
        joined[end - 1 - len(words):end - 1] = [numbers.setdefault(w, len(numbers)) for w in words]
        joined[end - 1] = -1 - i
    if len(joined) <= SHORT_PERIODS:
        return [np.empty((0, 3), np.int64)] * len(texts)
    text_of = np.repeat(np.arange(len(texts)), sizes + 1)
    found = np.concatenate(_short_runs(joined) + _long_runs(joined, text_of, sizes))
    start, length, period = found[:, 0], found[:, 1] - found[:, 0], found[:, 2]
    found = np.stack((start, length, period), axis=1)[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]
    # a stretch also shows at multiples of its period: keep the smallest
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    again = (found[1:, :2] == found[:-1, :2]).all(axis=1)
    found = found[np.concatenate((np.ones(min(1, len(found)), bool), ~again))]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    owner = text_of[found[:, 0]]
    found[:, 0] -= (ends - sizes - 1)[owner]
    return np.split(found, np.searchsorted(owner, np.arange(1, len(texts))))


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text without the words of each run after its first period, parted by single spaces."""
    if not len(runs):
        return b" ".join(words)
    stays = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        stays[start + period:start + length] = False
    return b" ".join(compress(words, stays))


def periodic_runs(text: str | Column) -> Column:
    """``runs`` (start, length and period in words) of a text column, and the text ``collapsed``.

    Words are parted by ASCII white space and compared as they are.  A null,
    empty or blank text has no runs and collapses to the empty text.
    """
    def prepare():
        def work(texts: list[str]) -> pa.Array:
            split = [t.encode().split() for t in texts]
            runs = find_runs(split)
            rows = np.concatenate(runs) if runs else np.empty((0, 3), np.int64)
            offsets = np.concatenate(([0], np.cumsum([len(r) for r in runs]))).astype(np.int32)
            values = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)],
                                                ["start", "length", "period"])
            collapsed = pa.array(map(collapse, split, runs), pa.binary()).cast(pa.string())
            return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, values), collapsed],
                                              ["runs", "collapsed"])

        return work

    # so marked, Spark runs the function once, however often its fields are used
    return text_function(RESULT, prepare).asNondeterministic()(text)
