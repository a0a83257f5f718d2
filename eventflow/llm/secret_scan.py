"""Secrets in text: known credential forms, and values that are hard to guess.

Three forms are always reported: assignments to a credential name, access-key
ids and long hexadecimal strings.  Beyond them, text in a credential's context
("passphrase is ...", "user:...@host") is reported when its value is costly to
guess.  The cost is that of the cheapest way to build the value from common
words, dates, repeats, keyboard walks and brute-forced characters, found by
dynamic programming over all segmentations.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from math import inf, log10

import pyarrow as pa
from pyspark.sql import Column, SparkSession

from .texts import text_function

# kind: pattern, the group that is measured, its least length
FORMS = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
                          r"""["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
GUESS = "guess"
_NAME = (r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[_\x20-]?key"
         r"|(?:private|access|client|auth)[_\x20-]?(?:key|secret|token))")
# a credential's name, alone or within a longer name joined by "_" or "-", a connector and a value; or the password
# of a URL.  What follows a name ends before the next one, so that no stretch of text is searched twice.
CONTEXTS = (
    re.compile(rf"""(?i:(?<![a-z0-9]){_NAME}(?:[_-](?!{_NAME}(?![a-z0-9]))[a-z0-9]+)*)["']?"""
               r"""\x20{0,3}(?:[:=]|=>|->|(?i:is|was)\x20)\x20{0,3}["']?([^\s"'<>]{6,})""", re.ASCII),
    re.compile(r"""[a-z]://[^\s:/@]+:([^\s@/]{6,})@"""),
)
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_KEYS = {c: (x, y) for y, row in enumerate(KEYBOARD) for x, c in enumerate(row)}
_LOOKALIKE = str.maketrans("4@301!5$7", "aaeoiisst")
_DATE = re.compile(r"(?:19|20)\d\d([-/. ]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                   r"|(?:0[1-9]|[12]\d|3[01])([-/. ]?)(?:0[1-9]|[12]\d|3[01])\2(?:19|20)\d\d")
_YEAR = re.compile(r"(?:19|20)\d\d")
_REPEAT = re.compile(r"(.+?)\1+")
LONGEST_WORD = 24


def common_words(tokenizer_file: str) -> list[str]:
    """Words that are single tokens of a word-end BPE vocabulary, the most common first."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    whole = (t.removesuffix("</w>") for t in sorted(vocabulary, key=vocabulary.get)
             if t.endswith("</w>"))
    return [w for w in whole if len(w) > 2 and w.isascii() and w.isalpha()]


def _walks(value: str) -> list[tuple[int, int, float]]:
    """Stretches of three or more neighbouring keys or consecutive characters, with their cost."""
    found = []
    for near, options in ((lambda a, b: ord(b) - ord(a) if abs(ord(b) - ord(a)) == 1 else None, 26),
                          (_step, len(_KEYS))):
        start, turns, last = 0, 0, None
        for i in range(1, len(value) + 1):
            step = near(value[i - 1], value[i]) if i < len(value) else None
            if step is None or (options == 26 and last is not None and step != last):
                if i - start > 2:
                    found.append((start, i, log10(options * (i - start)) + 0.8 * turns))
                start, turns, last = (i, 0, None) if step is None else (i - 1, 0, step)
            else:
                turns += last is not None and step != last
                last = step
    return found


def _step(a: str, b: str) -> tuple[int, int] | None:
    """The move between two neighbouring keys, if they are neighbours."""
    if a not in _KEYS or b not in _KEYS or a == b:
        return None
    step = _KEYS[b][0] - _KEYS[a][0], _KEYS[b][1] - _KEYS[a][1]
    return step if max(map(abs, step)) == 1 else None


def guess_cost(value: str, rank: dict[str, int], enough: float = inf) -> float:
    """The logarithm (base 10) of the guesses for the cheapest segmentation of ``value``.

    ``rank`` gives common words, in lower case, their place from 0.  Capital
    letters and look-alike digits make a word dearer.  Each further segment
    doubles the guesses.  The search ends as soon as no segmentation can cost
    less than ``enough``, which is then the result; so a long random value
    takes little more time than a short one.
    """
    # the only letter that gets longer in lower case
    low, n = value.replace("\u0130", "i").lower(), len(value)
    plain = low.translate(_LOOKALIKE)
    stretches: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _walks(low):
        stretches.setdefault(start, []).append((end, cost))
    best = [0.0] + [inf] * n
    # no segmentation that costs less than enough has a segment across this place
    reach = after_repeat = 0
    for start in range(n):
        if start > reach:
            return enough
        segments = [(start + 1, 1.0), *stretches.get(start, ())]
        if start >= after_repeat and (m := _REPEAT.match(value, start)):
            after_repeat = m.end()
            if best[start] < enough:
                segments.append((m.end(), guess_cost(m[1], rank, enough) + log10(len(m[0]) // len(m[1]))))
        if best[start] >= enough:
            continue
        for pattern, cost in ((_DATE, log10(365 * 130)), (_YEAR, log10(130))):
            if m := pattern.match(low, start):
                segments.append((m.end(), cost))
        for end in range(start + 3, min(n, start + LONGEST_WORD) + 1):
            for word, extra in ((low, 0.0), (plain, 0.5)):
                if (place := rank.get(word[start:end])) is not None:
                    capitals = 0.3 * (value[start:end] != low[start:end])
                    segments.append((end, log10(place + 2) + extra + capitals))
        for end, cost in segments:
            best[end] = min(best[end], best[start] + cost + (0.3 if start and cost != 1.0 else 0.0))
            reach = max(reach, end)
    return min(best[n], enough)


def scan(text: str, rank: dict[str, int], least_cost: float) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` of one text, by start and then kind as listed.

    Spans may overlap: a known form can end within a value that goes on.
    """
    found = [(m.start(), i, m.end()) for i, (form, group, least) in enumerate(FORMS.values())
             for m in form.finditer(text) if len(m[group]) >= least]
    for context in CONTEXTS:
        for m in context.finditer(text):
            value = m[1].rstrip(".,;:!?)")
            # a last "!" or "?" may belong to the value: it is covered, but not measured
            start, end = m.start(1), m.start(1) + len(m[1].rstrip(".,;:)"))
            if (len(value) > 5 and not any(a <= start and end <= b for a, _, b in found)
                    and guess_cost(value, rank, least_cost) >= least_cost):
                found.append((start, len(FORMS), end))
    kinds = [*FORMS, GUESS]
    return [(kinds[k], a, b) for a, k, b in sorted(found)]


def secret_spans(spark: SparkSession, text: str | Column, words: Iterable[str],
                 least_cost: float = 8.0) -> Column:
    """The secrets of a text column: an array of ``kind``, ``start`` and ``end``.

    Positions are code points, the end exclusive.  Null and empty texts have
    none.  ``words`` are common words, the most common first; they are
    broadcast.  A value in a credential's context counts from 10^``least_cost``
    guesses on.
    """
    shared = spark.sparkContext.broadcast({w: i for i, w in reversed(list(enumerate(words)))})
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def prepare():
        rank = shared.value
        names = ("kind", "start", "end")
        return lambda texts: pa.array(
            [[dict(zip(names, s)) for s in scan(t, rank, least_cost)] for t in texts], type=kind)

    return text_function("array<struct<kind:string,start:int,end:int>>", prepare)(text)


def redact_secrets(spark: SparkSession, text: str | Column, words: Iterable[str],
                   least_cost: float = 8.0, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping ones by a single mark."""
    shared = spark.sparkContext.broadcast({w: i for i, w in reversed(list(enumerate(words)))})

    def prepare():
        rank = shared.value

        def redact(text: str) -> str:
            out, at = [], 0
            for _, start, end in scan(text, rank, least_cost):
                if start >= at:
                    out += [text[at:start], mark]
                at = max(at, end)
            return "".join([*out, text[at:]])

        return lambda texts: pa.array(map(redact, texts), type=pa.string())

    return text_function("string", prepare)(text)
