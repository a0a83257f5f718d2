"""Vectors of one label within a given cosine of each other, found exactly.

For unit vectors a least cosine is a greatest distance ``r``.  A few pivots
cut the space into cells, each vector's home being the cell of its nearest
pivot.  By the triangle inequality a vector within ``r`` of some vector of
another cell lies within ``r`` of the border between the two pivots, so only
vectors near a border are copied to the cell beyond it.  Each home vector then
finds all its partners inside its own cell, and cells are joined on their own,
in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import shared_dir

from .components import connected_components
from .texts import without

PIVOTS = 16
BLOCK = 2048


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = np.array(vectors.to_pylist(), dtype=np.float64)
    # a power of two changes no digit, and keeps the squares of very large or small numbers in range
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(pivots: np.ndarray, reach: float):
    """Copies of each vector for its home cell and all cells that it is near."""
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), BLOCK):
                batch = whole.slice(start, BLOCK)
                unit = _unit(batch.column("vector"))
                square = ((unit ** 2).sum(1)[:, None] - 2 * unit @ pivots.T + (pivots ** 2).sum(1)[None])
                home = square.argmin(axis=1)
                # how far the border between the home pivot and each other one is
                beyond = square - square[np.arange(len(unit)), home][:, None]
                # the slack is for rounding, which outweighs the distance between almost equal pivots
                near = beyond <= 2 * apart[home] * reach + 1e-7
                near[np.arange(len(unit)), home] = True
                row, cell = np.nonzero(near)
                copies = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*copies.columns, pa.array(cell.astype(np.int32)), pa.array(cell == home[row])],
                    [*copies.schema.names, "cell", "home"])

    return assign


def _join_block(least: float):
    """Partners of a block's home vectors, and links that connect all that are near."""
    def join(block: pa.Table) -> pa.Table:
        at_home = block.filter(block["role"])
        others = block.filter(pa.compute.invert(block["role"]))
        none = np.empty(0, np.int64)
        ids, partners, links = none, none, none
        if len(at_home) and len(others):
            near = _unit(at_home["vector"]) @ _unit(others["vector"]).T >= least
            ids, other = at_home["id"].to_numpy(), others["id"].to_numpy()
            partners = near @ others["n"].to_numpy()
            # the smallest id that a vector reaches inside the block, by spreading it along links
            links, reached, top = ids.copy(), other.copy(), np.iinfo(np.int64).max
            while True:
                nearest = np.minimum(links, np.where(near, reached[None], top).min(axis=1))
                back = np.minimum(reached, np.where(near, nearest[:, None], top).min(axis=0))
                if (nearest == links).all() and (back == reached).all():
                    break
                links, reached = nearest, back
            ids, links = np.concatenate([ids, other]), np.concatenate([links, reached])
            partners = np.concatenate([partners, np.zeros(len(other), np.int64)])
        return pa.table({"id": ids, "partners": partners, "link": links})

    return join


def near_vectors(vectors: DataFrame, key: str, vector: str, label: str, least_cosine: float) -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``least_cosine`` (above 0).  ``n_links`` counts
    linked rows, ``component_id`` is the smallest key that links reach, the
    own one included, and ``kept`` marks the rows that name a component.
    Without a label, or with a vector that is null, empty, zero or not all
    finite numbers, a row has no links.  Equal vectors are compared once and
    counted as often as they occur.  All vectors have one length, the keys are
    longs.
    """
    spark = vectors.sparkSession
    shared_dir(spark)  # sets the checkpoint folder if the session has none yet
    kept = without(vectors, "n_links", "component_id", "kept")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(label).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    distinct = (vectors.where(usable).groupBy(F.col(label).alias("label"), F.col(vector).alias("vector"))
                .agg(F.min(key).alias("id"), F.count(F.lit(1)).alias("n")).checkpoint())
    pivots = distinct.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toArrow()["vector"]
    if not len(pivots):
        return kept.select("*", F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"),
                           F.lit(True).alias("kept"))
    reach = float(np.sqrt(2 - 2 * least_cosine))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    cells = distinct.mapInArrow(_cells(_unit(pivots.combine_chunks()), reach), f"{kinds}, cell int, home boolean")

    # a cell's home vectors and its members are cut into blocks; each block of one meets each of the other
    sizes = cells.groupBy("label", "cell").agg(
        F.ceil(F.count_if("home") / BLOCK).alias("a"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("b"))
    sized = cells.join(sizes, ["label", "cell"]).where("a > 0")
    slot = F.xxhash64("id", F.lit(1))
    spread = lambda own, other, role: sized.where("home" if role else "true").select(
        "label", "cell", F.lit(role).alias("role"), "id", "n", "vector", F.pmod(slot, F.col(own)).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias("other"))
    blocks = spread("a", "b", True).withColumnsRenamed({"own": "a", "other": "b"}).unionByName(
        spread("b", "a", False).withColumnsRenamed({"own": "b", "other": "a"}))
    met = (blocks.groupBy("label", "cell", "a", "b")
           .applyInArrow(_join_block(least_cosine), "id long, partners long, link long").checkpoint())

    partners = met.groupBy("id").agg((F.sum("partners") - 1).alias("n_links"))
    groups = connected_components(met.where("id != link"), "id", "link")
    found = (distinct.join(partners, "id").join(groups, F.col("id") == F.col("node"), "left")
             .select(F.col("label").alias("_label"), F.col("vector").alias("_vector"), "n_links",
                     F.coalesce("component", "id").alias("component_id")))
    linked = kept.join(found, (F.col(label) == F.col("_label")) & (F.col(vector) == F.col("_vector")), "left")
    component = F.coalesce("component_id", F.col(key))
    return linked.select(*[kept[c] for c in kept.columns], F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"), (component == F.col(key)).alias("kept"))
