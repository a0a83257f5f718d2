"""Token-id files: Huffman-coded blocks that decode independently.

A file set is a folder with two tables:

- ``codes``: one row per id that occurs, with the length of its canonical
  code.  Lengths come from the counts of all ids and never exceed a limit, so
  decoding is one table look-up per id.
- ``blocks``: runs of whole documents in ascending order of their key.  A
  block holds its documents' keys and id counts, the code bits, and the bit
  offset of every 256th id.  From any of these checkpoints decoding can start,
  and a reader decodes all stretches of a block side by side.

Both are written by Spark's own writers, so they may lie in any store that
Spark reaches, and a lost executor costs only its unfinished blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .word_tokens import ID_TYPE

LONGEST_CODE = 16
IDS_PER_BLOCK = 1 << 20
STRETCH = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal prefix-code lengths of at most ``longest`` bits, by package-merge.

    ``counts`` are positive; ties are settled by position.  A single symbol
    gets one bit.
    """
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols need codes longer than {longest} bits")
    if n < 2:
        return np.ones(n, dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    leaves, packages, levels = counts[order].astype(np.int64), np.empty(0, np.int64), []
    for _ in range(longest):
        both = np.concatenate([leaves, packages])
        merged = np.argsort(both, kind="stable")
        levels.append(merged < n)
        both = both[merged]
        packages = both[:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, wanted = np.zeros(n, dtype=np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        taken = np.count_nonzero(is_leaf[:wanted])
        lengths[:taken] += 1
        wanted = 2 * (wanted - taken)
    out = np.empty(n, dtype=np.int64)
    out[order] = lengths
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Canonical codes: shorter first, then by position."""
    codes, code, last = np.zeros(len(lengths), dtype=np.int64), 0, 0
    for i in np.argsort(lengths, kind="stable"):
        code <<= int(lengths[i]) - last
        codes[i], last = code, int(lengths[i])
        code += 1
    return codes


class Coder:
    """Encodes and decodes id arrays with one canonical code."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.longest = max(1, int(lengths.max(initial=1)))
        codes, size = canonical_codes(lengths), int(ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.code[ids], self.length[ids] = codes, lengths
        # every bit string of the longest length starts with one code
        order = np.argsort(lengths, kind="stable")
        spans = 1 << (self.longest - lengths[order])
        self.symbol = np.zeros(1 << self.longest, dtype=ID_TYPE)
        self.bits = np.ones(1 << self.longest, dtype=np.int64)
        self.symbol[:spans.sum()] = np.repeat(ids[order], spans)
        self.bits[:spans.sum()] = np.repeat(lengths[order], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` and the bit offset of every 256th id."""
        if not len(ids):
            return bytes(4), np.empty(0, np.int64)
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        # codes that start in the same 32 bits never overlap, so a sum joins them; the last may reach into the next 32
        word = starts >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        joined = np.add.reduceat((self.code[ids] << (64 - lengths - (starts & 31))).view(np.uint64), first)
        out = np.zeros(len(first) + 2, np.uint32)
        out[:-2] = joined >> np.uint64(32)
        out[1:-1] |= joined.astype(np.uint32)
        return out.astype(">u4").tobytes()[:(int(ends[-1]) + 7 >> 3) + 4], starts[::STRETCH]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block, all stretches side by side."""
        if not n:
            return np.empty(0, ID_TYPE)
        data = np.frombuffer(bits + bytes(4), np.uint8).astype(np.uint32)
        pairs = data[:-1] << 8 | data[1:]
        windows = pairs[:-2] << 16 | pairs[2:]
        at, last = checkpoints.astype(np.int64), len(windows) - 1
        out = np.empty((STRETCH, len(at)), dtype=ID_TYPE)
        for step in range(min(n, STRETCH)):
            seen = (windows[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.longest)
            out[step] = self.symbol[seen]
            at += self.bits[seen]
        return out.T.reshape(-1)[:n]


def write_token_files(documents: DataFrame, folder: str, key: str, ids: str, id_type: np.dtype = ID_TYPE) -> None:
    """Write the ids of all documents below ``folder``, in ascending order of ``key``.

    ``ids`` is a binary column of little-endian unsigned 32-bit ids, as
    :func:`.word_tokens.token_ids` makes it, or of the other ``id_type`` that it
    was given; null counts as no ids.  Documents
    with equal keys are kept, ordered by their ids; a null key comes first.
    The code table has one row per vocabulary entry and is the only thing that
    reaches the driver.
    """
    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), id_type), minlength=len(total))
            found[:len(total)] += total
            total = found
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["id", "n"])

    spark = documents.sparkSession
    staged = f"{folder}/staged"
    (documents.select(F.col(key).alias("key"), F.coalesce(ids, F.lit(b"")).alias("ids"))
     .write.option("compression", "zstd").parquet(staged))
    stored = spark.read.parquet(staged)
    counts = (stored.select("ids").mapInArrow(count_ids, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas().sort_values("id"))
    lengths = code_lengths(counts["n"].to_numpy(), max(LONGEST_CODE, len(counts).bit_length()))
    table = [(int(i), int(n)) for i, n in zip(counts["id"], lengths)]
    spark.createDataFrame(table, "id long, bits int").coalesce(1).write.parquet(f"{folder}/codes")

    shared = spark.sparkContext.broadcast((counts["id"].to_numpy(), lengths))
    kind = stored.schema["key"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, first, docs, held = Coder(*shared.value), TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            found = np.frombuffer(b"".join(i for _, i in docs), id_type)
            bits, checkpoints = coder.encode(found)
            row = {"part": part, "first": first, "keys": [k for k, _ in docs],
                   "counts": [len(i) // id_type.itemsize for _, i in docs], "n": len(found),
                   "bits": bits, "checkpoints": checkpoints}
            return pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(row.values(), types)],
                                              list(row))

        types = None
        for batch in batches:
            types = types or [pa.int32(), pa.int64(), pa.list_(batch.column(0).type), pa.list_(pa.int64()),
                              pa.int64(), pa.binary(), pa.list_(pa.int64())]
            for pair in zip(*(c.to_pylist() for c in batch.columns)):
                docs.append(pair)
                held += len(pair[1]) // id_type.itemsize
                if held >= IDS_PER_BLOCK:
                    yield block()
                    first, docs, held = first + held, [], 0
        if docs:
            yield block()

    (stored.repartitionByRange("key").sortWithinPartitions("key", "ids")
     .mapInArrow(blocks, f"part int, first long, keys array<{kind}>, counts array<long>, n long, "
                         "bits binary, checkpoints array<long>")
     .write.option("compression", "uncompressed").parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a file set: ``key``, ``start`` (ids before it) and ``ids``.

    Blocks decode in parallel; only one row per written part is broadcast, to
    place the parts one after the other.
    """
    codes = spark.read.parquet(f"{folder}/codes").toPandas().sort_values("id")
    shared = spark.sparkContext.broadcast((codes["id"].to_numpy(), codes["bits"].to_numpy(np.int64)))
    blocks = spark.read.parquet(f"{folder}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    placed = (blocks.join(F.broadcast(parts), "part")
              .select((F.col("base") + F.col("first")).alias("first"), "keys", "counts", "n", "bits",
                      "checkpoints"))
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(*shared.value)
        for batch in batches:
            for i in range(len(batch)):
                first, _, counts, n, bits, checkpoints = (c[i].as_py() for c in batch.columns)
                ids = coder.decode(bits, np.array(checkpoints, np.int64), n)
                ends = np.cumsum(counts)
                starts = ends - counts
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[i].values, pa.array(starts + first),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], type=pa.binary())],
                    ["key", "start", "ids"])

    return placed.mapInArrow(documents, f"key {kind}, start long, ids binary")
