"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams.

Features are single words and their stems, word pairs, and pairs with one or
two words between them, hashed to a fixed number of slots.  FTRL-proximal gives every slot its
own learning rate, and its L1 term keeps the weights of uninformative slots at
exactly zero, so the trained model is a short list that every task can hold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import small_batches, text_function

SLOTS = 1 << 22
STRETCH = 1 << 20
# bytes at a word's start that stand for its stem, so that inflected forms share what is learnt
STEMS = (4, 5, 6)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NOT_WORD = np.ones(256, bool)
_NOT_WORD[[*b"abcdefghijklmnopqrstuvwxyz0123456789'", *range(128, 256)]] = False
# multipliers of the first word of a pair, by the distance of its second word
_PAIRS = {1: np.uint64(0xBF58476D1CE4E5B9), 2: np.uint64(0x94D049BB133111EB), 3: np.uint64(0xD6E8FEB86659FD93)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    base = 0x100000001B3
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Features:
    """Hashes texts to slots; the arithmetic runs over whole batches of texts."""

    def __init__(self):
        self.up, self.down = _powers(STRETCH + 1)

    def words(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """A hash for every word and for the stems of each length, with the numbers of their texts."""
        data = np.frombuffer(b"\0".join([t.lower().replace("\0", " ").encode() for t in texts]) + b"\0", np.uint8)
        hashes, owners, start, text = defaultdict(list), defaultdict(list), 0, 0
        while start < len(data):
            end = min(start + STRETCH, len(data))
            if end < len(data):  # cut between words, if there is a gap at all
                gaps = np.flatnonzero(_NOT_WORD[data[start:end]])
                end = start + int(gaps[-1]) + 1 if len(gaps) else end
            part = data[start:end]
            gap = np.concatenate([[True], _NOT_WORD[part], [True]])
            first = np.flatnonzero(gap[:-1] & ~gap[1:])
            last = np.flatnonzero(~gap[:-1] & gap[1:])
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * self.up[:len(part)], out=sums[1:])
            ends = np.flatnonzero(part == 0)
            owner = text + np.searchsorted(ends, first)
            for stem in (None, *STEMS):
                some = slice(None) if stem is None else last - first > stem
                from_, to = first[some], last[some] if stem is None else first[some] + stem
                found = (sums[to] - sums[from_]) * self.down[from_]
                hashes[stem].append((found ^ found >> np.uint64(29)) * (_ODD + np.uint64(2 * (stem or 0))))
                owners[stem].append(owner[some])
            text += len(ends)
            start = end
        return [(np.concatenate(hashes[stem]), np.concatenate(owners[stem])) for stem in (None, *STEMS)]

    def slots(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The slot of every feature, and the number of the text it is in."""
        hashed = self.words(texts)
        words, owner = hashed[0]
        found, owners = [h for h, _ in hashed], [o for _, o in hashed]
        for gap, factor in _PAIRS.items():
            same = owner[gap:] == owner[:-gap]
            found.append((words[:-gap] * factor ^ words[gap:])[same] * _ODD)
            owners.append(owner[gap:][same])
        return (np.concatenate(found) >> np.uint64(64 - 22)).astype(np.int64), np.concatenate(owners)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal settings.

    ``alpha`` and ``beta`` set the per-slot learning rates, ``l1`` and ``l2``
    the two penalties and ``passes`` the times all rows are gone through.
    Slots in fewer than ``least_rows`` rows are left out, and a toxic row
    counts ``toxic_weight`` times, as such rows are rare.
    """

    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    passes: int = 15
    least_rows: int = 2
    toxic_weight: float = 3.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        scale = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / scale, 0.0)

    def fit(self, texts: list[str], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Slots and weights that are not zero, from texts and a 0 or 1 for each.

        Most slots occur in one text only.  They are counted first and never
        kept, so memory holds the others alone.
        """
        features = Features()
        own = lambda text: np.append(np.unique(features.slots([text])[0]), SLOTS)
        seen = np.zeros(SLOTS + 1, np.int32)
        for text in texts:
            seen[own(text)] += 1
        known = np.flatnonzero(seen >= self.least_rows)
        place = np.full(SLOTS + 1, -1, np.int32)
        place[known] = np.arange(len(known))
        rows = []
        for text, label in zip(texts, labels):
            found = place[own(text)]
            rows.append((found[found >= 0], label))
        z, n = np.zeros(len(known)), np.zeros(len(known))
        for _ in range(self.passes):
            for slots, label in rows:
                weights = self.weights(z[slots], n[slots])
                gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
                gradient *= self.toxic_weight if label else 1.0
                squared = gradient * gradient
                rate = (np.sqrt(n[slots] + squared) - np.sqrt(n[slots])) / self.alpha
                z[slots] += gradient - rate * weights
                n[slots] += squared
        kept = np.flatnonzero(np.abs(z) > self.l1)
        return known[kept], self.weights(z[kept], n[kept])


def train(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str,
          rows_per_class: int = 4000, settings: Ftrl = Ftrl()) -> tuple[np.ndarray, np.ndarray]:
    """Train on labelled documents: at most ``rows_per_class`` of each label, picked by their key's hash.

    FTRL updates one row after the other, so it runs in one task; the bound
    keeps that task the same size for any input.  Rows whose label is null or
    whose document is missing do not count.  Without any rows the model is
    empty and every score one half.
    """
    small_batches(documents.sparkSession)
    spread = F.xxhash64(F.col(key), F.lit(7))
    some = [labels.where(F.col(label) == value).select(F.col(key), F.lit(value).alias("_label"),
                                                       spread.alias("_order"))
            .orderBy("_order", key).limit(rows_per_class) for value in (0, 1)]
    chosen = some[0].union(some[1]).dropDuplicates([key])
    rows = documents.select(key, F.col(text).alias("_text")).join(F.broadcast(chosen), key)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sorted((order, label, text or "") for batch in batches
                      for text, label, order in zip(*(c.to_pylist() for c in batch.columns)))
        slots, weights = settings.fit([text for _, _, text in held], [label for _, label, _ in held])
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(weights)], ["slot", "weight"])

    model = (rows.select("_text", "_label", "_order").repartition(1)
             .mapInArrow(fit, "slot long, weight double").toPandas())
    return model["slot"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)


def toxicity_score(spark: SparkSession, text: str | Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """The probability that a text is toxic, from 0 to 1, by the whole text and nothing else.

    A feature counts once per text.  Null and empty texts get the score of the
    constant term.
    """
    shared = spark.sparkContext.broadcast(model)

    def prepare():
        slots, values = shared.value
        features, weights = Features(), np.zeros(SLOTS + 1)
        weights[slots] = values

        def score(texts: list[str]) -> pa.Array:
            found, owner = features.slots(texts)
            some = weights[found] != 0
            once = np.unique(owner[some] * np.int64(SLOTS) + found[some])
            total = np.bincount(once // SLOTS, weights[once % SLOTS], len(texts)) + weights[SLOTS]
            return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return score

    return text_function("double", prepare)(text)
