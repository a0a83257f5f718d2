"""Near-duplicate texts by SimHash fingerprints, linked by meeting in the middle.

Two fingerprints within ``d`` bits of each other have a common neighbour about
half way.  So every fingerprint emits all variants within half the distance,
and fingerprints that share a variant are linked.  For an odd ``d`` half the
distance is not whole; fingerprints an odd number of bits apart have different
parity, so it is enough that those with an odd number of set bits go one bit
further, and of the bits that differ at least that many lie in the same half.  Any two that meet at a variant, one of them within the smaller
radius, are then at most ``d`` bits apart, which is verified all the same.
A variant has a fixed number of neighbours, so no group grows with the data.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.session import run_dir

from .components import connected_components
from .texts import text_function, without

BITS = 64
SLICES = 32


def simhash(text: str | Column, shingle: int) -> Column:
    """The 64-bit fingerprint of a text column, as a long.

    A bit is set if it is set in more than half of the XXH64 hashes (seed 42)
    of the text's shingles of ``shingle`` words, repeats included.  Words are
    parted by ASCII white space and A to Z are lower-cased.  A text with fewer
    words is one shingle; null, empty and blank texts have fingerprint 0.
    """
    def prepare():
        from xxhash import xxh64_intdigest

        def fingerprint(text: str) -> int:
            words = text.encode().lower().split()
            if not words:
                return 0
            runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
            hashes = np.array([xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype="<u8")
            ones, step = np.zeros(BITS, np.int64), 1 << 16
            for start in range(0, len(hashes), step):
                part = hashes[start:start + step].view(np.uint8).reshape(-1, 8)
                ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])

        return lambda texts: pa.array(map(fingerprint, texts), type=pa.int64())

    return text_function("long", prepare)(text)


def _might_have_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Fingerprints that agree with another one in enough blocks of bits to be near it.

    Of ``distance + 3`` blocks at most ``distance`` can hold a differing bit,
    so near fingerprints agree in three whole blocks at least.  Most
    fingerprints of unrelated texts agree with none and need no variants.
    """
    blocks = np.array_split(np.arange(BITS), distance + 3)
    masks = [sum(1 << int(bit) for block in some for bit in block) for some in combinations(blocks, 3)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = prints.select("print", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("which", "bits"))
    shared = (keys.groupBy("which", "bits").agg(F.min("print").alias("a"), F.max("print").alias("b"))
              .where("a != b").select("which", "bits"))
    return keys.join(shared, ["which", "bits"], "left_semi").select("print").distinct()


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``distance`` bits, directly or in steps.

    ``prints`` has distinct fingerprints in column ``print``.  Not every pair
    gets its own link, but near fingerprints are always connected.
    """
    near, far = distance // 2, distance - distance // 2

    def flips(bits, number: int) -> list[int]:
        return [sum(1 << bit for bit in some) for some in combinations(bits, number)]

    inner = [f for n in range(near + 1) for f in flips(range(BITS), n)]
    half = BITS // 2
    outer = flips(range(half), far) + flips(range(half, BITS), far) if far > near else []
    balls = [(np.array(inner[i::SLICES], np.uint64), np.array(outer[i::SLICES], np.uint64)) for i in range(SLICES)]

    def emit(batches):
        for batch in batches:
            prints, which = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            odd = np.bitwise_count(prints) % 2 == 1
            for i, (inside, beyond) in enumerate(balls):
                for some, by, is_far in ((which == i, inside, False), ((which == i) & odd, beyond, True)):
                    meets = (prints[some][:, None] ^ by[None, :]).reshape(-1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(meets.view(np.int64)), pa.array(np.repeat(prints[some], len(by)).view(np.int64)),
                         pa.array(np.full(len(meets), is_far))], ["variant", "print", "far"])

    # the variants of one fingerprint are made in slices, so that many near ones spread evenly over tasks
    sliced = (_might_have_neighbours(prints, distance)
              .select("print", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
              .repartition("print", "slice"))
    group = Window.partitionBy("variant").orderBy("far", "print")
    first = F.first(F.struct("far", "print")).over(group)
    met = (sliced.mapInArrow(emit, "variant long, print long, far boolean")
           .select("print", first.alias("first")))
    return (met.where(~F.col("first.far") & (F.col("print") != F.col("first.print"))
                      & (F.bit_count(F.col("print").bitwiseXOR(F.col("first.print"))) <= distance))
            .select(F.col("first.print").alias("a"), F.col("print").alias("b")).distinct())


def near_duplicates(documents: DataFrame, key: str, text: str, shingle: int, distance: int) -> DataFrame:
    """``documents`` with ``fingerprint`` and ``component_id`` instead of the text.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest key that links reach, the
    document's own included.  Texts without words are linked with each other
    like any others.  Rows with a null key take part and never name a
    component unless all keys there are null.  The fingerprints are written
    once below the shared checkpoint folder.
    """
    spark = documents.sparkSession
    path = f"{run_dir(spark, 'simhash')}/prints"
    kept = without(documents, "fingerprint", "component_id", text)
    (documents.select(*kept.columns, simhash(text, shingle).alias("fingerprint")).write.parquet(path))
    stored = spark.read.parquet(path)
    # copies meet here: from now on each fingerprint counts once
    prints = stored.groupBy(F.col("fingerprint").alias("print")).agg(F.min(key).alias("least"))
    links = near_fingerprints(prints.select("print"), distance)
    groups = connected_components(links, "a", "b")
    named = prints.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = named.join(least, "component").select(F.col("print").alias("fingerprint"), "component_id")
    return stored.join(of_print, "fingerprint").select(*kept.columns, "fingerprint", "component_id")
