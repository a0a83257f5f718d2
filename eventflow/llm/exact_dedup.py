"""Exact duplicates, found by compressed tries that own all texts of one length and hash.

Texts are spread over tasks by their length and a hash of their content, so
equal ones meet.  Each task puts its texts, byte by byte, into a compressed
radix trie, whose terminal nodes hold the smallest identifier and the number
of rows.  The same tries run before the shuffle, where they melt the copies
within a task, so a text that makes up much of the corpus is sent only once
per task.

A trie that outgrows its room gives up its heaviest subtree.  Before the
shuffle that only means less melting.  After it, the texts below that branch
are written to the shared checkpoint folder and spread anew, over more tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import run_dir

from .texts import ROWS_AT_ONCE, small_batches, without

# bytes of text and nodes that one trie may hold
ROOM = 96 << 20
NODE_BYTES = 300
# a group with at least this share of all rows is joined by broadcast: there are at most as many such groups
LARGE_GROUPS = 1000


class _Node:
    __slots__ = ("edge", "below", "least", "rows")

    def __init__(self, edge: bytes):
        self.edge, self.below, self.least, self.rows = edge, {}, None, 0


def _shared(edge: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``edge`` are also in ``text`` from ``at`` on; the first one is."""
    low, high = 1, min(len(edge), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(edge[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A compressed radix trie from whole byte strings to their smallest identifier and row count."""

    def __init__(self, room: int = ROOM):
        self.root, self.room, self.longest = _Node(b""), room, 0
        self.held: dict[int, int] = {}  # bytes by first byte of the text
        self.total = 0

    def add(self, text: bytes, identifier, rows: int = 1) -> None:
        node, at, size = self.root, 0, len(text)
        while at < size:
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = _Node(text[at:])
                self._hold(text[0], size - at + NODE_BYTES)
                node, at = child, size
            elif text.startswith(child.edge, at):
                node, at = child, at + len(child.edge)
            else:
                same = _shared(child.edge, text, at)
                fork = _Node(child.edge[:same])
                child.edge = child.edge[same:]
                fork.below[child.edge[0]] = child
                node.below[text[at]] = fork
                self._hold(text[0], NODE_BYTES)
                node, at = fork, at + same
        self.longest = max(self.longest, size)
        node.rows += rows
        if identifier is not None and (node.least is None or identifier < node.least):
            node.least = identifier

    def _hold(self, first: int, size: int) -> None:
        self.held[first] = self.held.get(first, 0) + size
        self.total += size

    def is_full(self) -> bool:
        return self.total > self.room + self.longest

    def give_up_heaviest(self) -> tuple[int, list[tuple[bytes, object, int]]]:
        """Remove the heaviest subtree below the root; return its first byte and all its texts."""
        first = max(self.held, key=self.held.get)
        self.total -= self.held.pop(first)
        return first, list(self._texts(self.root.below.pop(first), b""))

    def texts(self) -> Iterator[tuple[bytes, object, int]]:
        """Every text with its smallest identifier and its number of rows."""
        return self._texts(self.root, b"")

    @staticmethod
    def _texts(top: _Node, before: bytes) -> Iterator[tuple[bytes, object, int]]:
        waiting = [(top, before)]
        while waiting:
            node, before = waiting.pop()
            text = before + node.edge
            if node.rows:
                yield text, node.least, node.rows
            waiting.extend((child, text) for child in node.below.values())


def _rows(batches) -> Iterator[tuple[bytes, object, int]]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows, names: list[str], types: list[pa.DataType], most_bytes: int = 8 << 20):
    """Arrow batches of rows whose first value is a text or null, cut by number and by bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[0] or b"")
        if len(held) == ROWS_AT_ONCE or size > most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _melt(room: int):
    """Put a task's texts together before they are shuffled."""
    def run(batches):
        def melted():
            trie = Trie(room)
            for text, identifier, rows in _rows(batches):
                trie.add(text, identifier, rows)
                while trie.is_full():
                    yield from trie.give_up_heaviest()[1]
            yield from trie.texts()

        return _in_batches(melted(), ["text", "least", "rows"], [pa.binary(), pa.int64(), pa.int64()])

    return run


def _own(room: int):
    """Settle all texts of a task; those below a branch that was given up keep their text and stay open."""
    def run(batches):
        def settled():
            trie, given_up = Trie(room), set()
            for text, identifier, rows in _rows(batches):
                trie.add(text, identifier, rows)
                while trie.is_full():
                    first, texts = trie.give_up_heaviest()
                    given_up.add(first)
                    yield from ((t, None, least, n) for t, least, n in texts)
            for text, least, rows in trie.texts():
                if text and text[0] in given_up:
                    yield text, None, least, rows
                else:
                    yield None, sha256(text).hexdigest(), least, rows

        return _in_batches(settled(), ["text", "digest", "least", "rows"],
                           [pa.binary(), pa.string(), pa.int64(), pa.int64()])

    return run


def distinct_texts(documents: DataFrame, identifier: str, text: str, room: int = ROOM) -> DataFrame:
    """``digest`` (SHA-256), ``least`` (smallest identifier) and ``rows`` of every distinct text."""
    spark = documents.sparkSession
    small_batches(spark)
    folder, step = run_dir(spark, "exact_dedup"), 0
    waiting = documents.select(F.coalesce(text, F.lit("")).cast("binary").alias("text"),
                               F.col(identifier).cast("long").alias("least"), F.lit(1).cast("long").alias("rows")
                               ).mapInArrow(_melt(room), "text binary, least long, rows long")
    tasks: list[int] = []  # at first as many as the session says
    while True:
        spread = waiting.repartition(*tasks, F.length("text"), F.xxhash64("text", F.lit(step)))
        spread.mapInArrow(_own(room), "text binary, digest string, least long, rows long"
                          ).write.parquet(f"{folder}/step={step}")
        waiting = spark.read.parquet(f"{folder}/step={step}").where("text IS NOT NULL").drop("digest")
        left = waiting.agg(F.sum(F.octet_length("text") + NODE_BYTES)).first()[0]
        if not left:
            return spark.read.parquet(folder).where("text IS NULL").select("digest", "least", "rows")
        tasks, step = [2 + 4 * left // room], step + 1


def exact_duplicates(documents: DataFrame, identifier: str, text: str, room: int = ROOM) -> DataFrame:
    """``documents`` with ``text_sha256``, ``owner``, ``group_size`` and ``kept`` instead of the text.

    Rows with the same text form a group; the one with the smallest identifier
    owns it and is kept.  ``identifier`` is an integer column.  A null text
    counts as the empty one.  A row without an identifier is kept only if its
    whole group has none; repeated rows share their identifier and so their
    fate.  Columns that are named like the new ones are replaced.
    """
    groups = distinct_texts(documents, identifier, text, room)
    kept = without(documents, "text_sha256", "owner", "group_size", "kept", text)
    rows = documents.select(*kept.columns, F.sha2(F.coalesce(text, F.lit("")), 256).alias("text_sha256"),
                            F.col(identifier).cast("long").alias("_id"))
    everything = groups.agg(F.sum("rows")).first()[0] or 0
    is_large = F.col("rows") >= F.lit(max(2, -(-everything // LARGE_GROUPS)))
    large = groups.where(is_large).select(F.col("digest").alias("text_sha256"), F.struct("least", "rows").alias("_large"))
    others = groups.where(~is_large).select(F.col("digest").alias("_key"), F.struct("least", "rows").alias("_other"))
    # rows of large groups are done after the first join, and spread evenly over the second
    spread = F.concat(F.lit("-"), F.pmod(F.xxhash64("_id"), F.lit(1 << 20)).cast("string"))
    found = (rows.join(F.broadcast(large), "text_sha256", "left")
             .withColumn("_key", F.when(F.col("_large").isNull(), F.col("text_sha256")).otherwise(spread))
             .join(others, "_key", "left").withColumn("_group", F.coalesce("_large", "_other")))
    return found.select(*kept.columns, "text_sha256", F.col("_group.least").alias("owner"),
                        F.col("_group.rows").alias("group_size"),
                        F.col("_id").eqNullSafe(F.col("_group.least")).alias("kept"))
