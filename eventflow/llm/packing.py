"""Packing pieces of text into as few fixed-length sequences as possible.

Only the lengths matter for the packing, and there are at most ``capacity``
different ones.  So the search runs on the histogram of lengths: it finds
patterns (which lengths share a sequence) and how often to use each.  The
histogram does not grow with the data, and one pattern is applied to as many
pieces as it can be.  Spark then numbers the pieces of each length and hands
them their places.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.combine import lookup
from eventflow.session import run_dir

from .texts import without

log = logging.getLogger(__name__)

Pattern = tuple[tuple[int, ...], int]


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit decreasing on a histogram: each length goes where it leaves least room."""
    open_bins: dict[int, list[list]] = {}  # room -> [lengths, number of such bins]
    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        for room in sorted(r for r in open_bins if r >= size):
            fits = room // size
            while left and open_bins[room]:
                held, n = open_bins[room].pop()
                full = min(n, left // fits)
                if full:
                    open_bins.setdefault(room - fits * size, []).append([held + (size,) * fits, full])
                    left -= full * fits
                if full < n:
                    if left:  # the last few of this length
                        open_bins.setdefault(room - left * size, []).append([held + (size,) * left, 1])
                        n, left = n - 1, 0
                    if n > full:
                        open_bins[room].append([held, n - full])
        fits = capacity // size
        if left // fits:
            open_bins.setdefault(capacity - fits * size, []).append([(size,) * fits, left // fits])
        if left % fits:
            open_bins.setdefault(capacity - left % fits * size, []).append([(size,) * (left % fits), 1])
    return [(tuple(held), n) for bins in open_bins.values() for held, n in bins]


def exact_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Fill each sequence to the brim where one or two pieces left over can, the largest pieces first."""
    counts, patterns = counts.copy(), []
    for largest in range(capacity, 0, -1):
        while counts[largest]:
            held, left, room = [largest], counts[:capacity - largest + 1].copy(), capacity - largest
            if largest <= room:
                left[largest] -= 1
            while room and left[1:room + 1].any():
                pairs = (left[:room + 1] > 0) & (left[room::-1] > 0)
                pairs[0] = False
                pairs[room] = left[room] > 0
                if room % 2 == 0:
                    pairs[room // 2] = left[room // 2] > 1
                size = int(np.flatnonzero(pairs if pairs.any() else left[:room + 1])[-1])
                left[size] -= 1
                held.append(size)
                room -= size
            n = min(int(counts[size]) // k for size, k in Counter(held).items())
            for size in held:
                counts[size] -= n
            patterns.append((tuple(held), n))
    return patterns


def _reachable(counts: np.ndarray, room: int) -> list[int]:
    """For each length, the sums up to ``room`` of pieces no longer than it, as the set bits of a number."""
    sums, every, reach = 1, (1 << room + 1) - 1, []
    for size in (np.flatnonzero(counts[1:room + 1]) + 1).tolist():
        if sums == every:  # longer pieces add nothing
            break
        reach += [sums] * (size - len(reach))
        left, copies = min(int(counts[size]), room // size), 1
        while left:  # copies in powers of two make every smaller number of them
            taken = min(copies, left)
            sums |= sums << taken * size & every
            left, copies = left - taken, 2 * copies
    return reach + [sums] * (room + 1 - len(reach))


def _spread(sums: int, waste: int) -> int:
    """The set bits of ``sums`` moved up by every number from 1 to ``waste``."""
    moved, copies = (sums << 1 if waste else 0), 1
    while copies < waste:
        more = min(copies, waste - copies)
        moved |= moved << more
        copies += more
    return moved


def fillings(counts: np.ndarray, room: int, steps: Iterator[int] | None = None) -> Iterator[tuple[int, ...]]:
    """All undominated fillings of ``room``, least waste first, then larger pieces first.

    A filling is dominated if a piece left over could take the place of
    some of its pieces and still fit, because the pieces that it replaces are
    easier to place later on.  Fillings are made when asked for.  Each piece
    tried takes one of ``steps``, as do every four lengths at the start, and
    they end when no step is left.
    """
    if counts[room] and room:
        yield (room,)  # it dominates all others
        return
    if steps is not None:
        next(islice(steps, np.count_nonzero(counts[:room + 1]) // 4, None), None)
    reach = _reachable(counts, room)
    left = dict(enumerate(counts[:room + 1].tolist()))
    there = sum(1 << size for size, n in left.items() if n)

    def fill(rest: int, last: int, sums: int, waste: int) -> Iterator[tuple[int, ...]]:
        nonlocal there
        if there >> rest + 1 & (1 << waste) - 1:  # one piece would fill more than all that could follow
            return
        single = there >> rest & 1
        if single and rest > last:
            return
        sizes = (there if not single else 1 << rest) & (2 << min(last, rest)) - 1
        while sizes:
            size = sizes.bit_length() - 1
            sizes ^= 1 << size
            if steps is not None and next(steps, None) is None:
                return
            if not reach[size] >> rest - size & 1:
                continue
            left[size] -= 1
            there ^= (not left[size]) << size
            replaced = sums << size  # by a longer piece, or two pieces and more by one of the same length
            if not ((sums ^ 1) << size & there or _spread(replaced, waste) & there):
                if size == rest:
                    if not there & (1 << waste + 1) - 2:  # no piece left over fits beside them
                        yield (size,)
                else:
                    for others in fill(rest - size, size, sums | sums << size, waste):
                        yield (size, *others)
            there |= 1 << size
            left[size] += 1

    for waste in range(room):
        if reach[room] >> room - waste & 1:
            yield from fill(room - waste, room, 1, waste)
    if not there:
        yield ()


def fewest_possible(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences needed: pieces over half the capacity never share one.

    For every ``k`` up to half the capacity, pieces over ``capacity - k`` take a
    sequence each, other large ones too, and what does not fit beside these of
    the pieces from ``k`` on needs further ones.
    """
    number = np.concatenate([[0], np.cumsum(counts)])
    volume = np.concatenate([[0], np.cumsum(counts * np.arange(len(counts)))])
    half = capacity // 2
    k = np.arange(half + 1)
    large = number[-1] - number[half + 1]
    beside = (number[capacity - k + 1] - number[half + 1]) * capacity - (volume[capacity - k + 1] - volume[half + 1])
    more = np.maximum(0, -((beside - (volume[half + 1] - volume[k])) // capacity))
    return int(large + more.max())


def plan_sequences(counts: np.ndarray, capacity: int, most_steps: int = 1_000_000) -> list[Pattern]:
    """Patterns and their numbers that use up ``counts`` in few sequences, by bin completion.

    Branch and bound: every node completes a sequence around the largest
    length left, and uses that filling as often as the counts allow or, failing
    that, once.  A branch ends when its waste shows that it cannot beat the best
    solution so far, which at first is the better one of two quick ways.  The
    search stops at the lower bound on the number of sequences, when all is
    tried, or after ``most_steps`` nodes and pieces tried in fillings; then it
    logs that fewer sequences may be possible.
    ``counts[n]`` is the number of pieces of length ``n``.
    """
    total = int((counts * np.arange(len(counts))).sum())
    bound = fewest_possible(counts, capacity)
    sequences_in = lambda patterns: sum(n for _, n in patterns)
    best = best_fit(counts, capacity)
    if sequences_in(best) > bound:
        best = min(best, exact_fit(counts, capacity), key=sequences_in)
    fewest = sequences_in(best)
    steps, path, waste = iter(range(most_steps)), [], 0
    counts = counts.copy()
    stack: list[Iterator[Pattern]] = []

    def options() -> Iterator[Pattern]:
        largest = int(np.flatnonzero(counts)[-1])
        others, sequences = counts.copy(), -(-int(counts[largest]) // (capacity // largest))
        others[largest] -= 1
        least = None
        for filling in fillings(others, capacity - largest, steps):
            pattern = (largest, *filling)
            least = capacity - sum(pattern) if least is None else least
            if total + waste + max(least * sequences, capacity - sum(pattern)) > (fewest - 1) * capacity:
                return  # all that follow waste as much or more, and so does each sequence with this length
            most = min(int(counts[size]) // k for size, k in Counter(pattern).items())
            yield from ((pattern, n) for n in sorted({most, 1}, reverse=True))

    if total:
        stack.append(options())
    while stack and fewest > bound and next(steps, None) is not None:
        pattern, n = next(stack[-1], (None, 0))
        if pattern is None:  # all fillings tried: undo the choice that led here
            stack.pop()
            if path:
                held, n = path.pop()
                waste -= n * (capacity - sum(held))
                for size in held:
                    counts[size] += n
            continue
        lost = waste + n * (capacity - sum(pattern))
        if total + lost > (fewest - 1) * capacity:
            continue
        for size in pattern:
            counts[size] -= n
        path.append((pattern, n))
        waste = lost
        if counts.any():
            stack.append(options())
        else:
            best, fewest = list(path), sequences_in(path)
            stack.append(iter(()))
    if stack and fewest > bound:
        log.warning("packing: %d sequences found, %d may be possible; the search ended without proof", fewest, bound)
    return best


def places(patterns: list[Pattern]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: runs of pieces, in order of length and rank."""
    runs, first_sequence, ranks = [], 0, Counter()
    for pattern, n in patterns:
        offset = 0
        for size in pattern:
            runs.append((size, ranks[size], first_sequence, offset))
            ranks[size] += n
            offset += size
        first_sequence += n
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def cut_pieces(documents: DataFrame, ids: str, capacity: int) -> DataFrame:
    """One row per piece of at most ``capacity`` ids: ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` is a binary column of 32-bit ids.  Only documents that are too
    long are cut, into full pieces and a last one.  A document without ids
    makes no piece.  Other columns are repeated for each piece.
    """
    size = f"octet_length(`{ids}`) div 4"
    cut = F.expr(f"transform(sequence(0, greatest(0, ({size} - 1) div {capacity})), "
                 f"i -> substring(`{ids}`, int(i * {4 * capacity} + 1), {4 * capacity}))")
    others = [F.col(c) for c in without(documents, ids, "piece", "start", "length").columns]
    return (documents.where(F.octet_length(ids) > 0)
            .select(*others, F.posexplode(cut).alias("piece", "ids"))
            .withColumn("start", F.col("piece").cast("long") * capacity)
            .withColumn("length", F.expr("octet_length(ids) div 4").cast("long")))


def _rank_in_part(length: Column) -> Column:
    """The task's number and how many rows of the same length it has seen before."""
    @F.arrow_udf("part int, rank long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        part, seen = TaskContext.get().partitionId(), np.zeros(1, np.int64)
        for batch in batches:
            sizes = batch.to_numpy(zero_copy_only=False).astype(np.int64)
            seen = np.pad(seen, (0, max(0, int(sizes.max(initial=0)) + 1 - len(seen))))
            order = np.argsort(sizes, kind="stable")
            found = np.bincount(sizes, minlength=len(seen))
            first = np.cumsum(found) - found
            rank = np.empty(len(sizes), np.int64)
            rank[order] = np.arange(len(sizes)) - first[sizes[order]] + seen[sizes[order]]
            seen += found
            yield pa.StructArray.from_arrays([pa.array(np.full(len(sizes), part, np.int32)), pa.array(rank)],
                                             ["part", "rank"])

    return run(length)


def pack(pieces: DataFrame, length: str, capacity: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    Sequences hold at most ``capacity``; pieces lie in them without gaps from
    offset 0.  Lengths run from 1 to ``capacity``; others fail.  Equal rows
    are separate pieces.  Existing columns named like the new ones are
    replaced.  The pieces are written once below the shared checkpoint folder,
    so their numbering stays fixed when tasks are repeated.
    """
    spark = pieces.sparkSession
    path = f"{run_dir(spark, 'packing')}/pieces"
    size = F.when(F.col(length).between(1, capacity), F.col(length).cast("long")).otherwise(
        F.raise_error(F.lit(f"a piece's length must be from 1 to {capacity}")).cast("long"))
    kept = without(pieces, "sequence_id", "offset", "_pack_at")
    kept.withColumn("_pack_at", _rank_in_part(size)).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("_pack_length", F.col(length).cast("long"))
    per_part = (stored.groupBy("_pack_length", F.col("_pack_at.part").alias("_pack_part"))
                .agg(F.count(F.lit(1)).alias("_pack_n")))
    counts = np.zeros(capacity + 1, np.int64)
    for size, n in per_part.groupBy("_pack_length").agg(F.sum("_pack_n")).collect():  # at most one row a length
        counts[size] = n
    shared = spark.sparkContext.broadcast(places(plan_sequences(counts, capacity)))

    @F.arrow_udf("sequence_id long, offset long")
    def place(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        to = shared.value
        runs = to["length"] * (1 << 40) + to["rank"]
        rank = ranks.to_numpy(zero_copy_only=False)
        size = sizes.to_numpy(zero_copy_only=False)
        at = np.searchsorted(runs, size * (1 << 40) + rank, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(to["sequence"][at] + rank - to["rank"][at]), pa.array(to["offset"][at])],
            ["sequence_id", "offset"])

    earlier = (Window.partitionBy("_pack_length").orderBy("_pack_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    base = per_part.select("_pack_length", "_pack_part", F.coalesce(F.sum("_pack_n").over(earlier), F.lit(0)).alias("_pack_base"))
    ranked = (lookup(stored.withColumn("_pack_part", F.col("_pack_at.part")), base, ["_pack_length", "_pack_part"],
                     "inner", materialize=True)
              .withColumn("_pack_to", place("_pack_length", F.col("_pack_base") + F.col("_pack_at.rank"))))
    return ranked.select(*kept.columns, "_pack_to.sequence_id", "_pack_to.offset")
