"""Merging feeds, small-table lookups and replay-free logs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

# small tables within both limits are broadcast; larger ones are shuffle-joined
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def connect_map(first: DataFrame, second: DataFrame,
                on_first: Callable[[DataFrame], DataFrame],
                on_second: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge two feeds, each through its own function, keeping duplicates.

    Both functions must produce the same columns; the result is their union
    (a narrow operation, no shuffle).
    """
    return on_first(first).unionByName(on_second(second))


def connect_tagged(tagged: DataFrame, side_col: str, functions: dict[str, Column],
                   name: str) -> DataFrame:
    """Merge feeds stored in one table, each row through its own feed's function.

    The single-table form of :func:`connect_map`: one scan and one projection
    (a ``CASE`` on ``side_col``) instead of one filtered scan per feed, which
    would read interleaved feeds twice.  Rows of other sides get null.
    """
    expr = None
    for side, fn in functions.items():
        cond = F.col(side_col) == side
        expr = F.when(cond, fn) if expr is None else expr.when(cond, fn)
    return tagged.withColumn(name, expr)


def connected_side(tagged: DataFrame, side_col: str, side: str,
                   transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Take one side of merged feeds (rows where ``side_col == side``) and transform it alone."""
    return transform(tagged.where(F.col(side_col) == side))


def lookup(df: DataFrame, small: DataFrame, on: str | Sequence[str] | Column,
           how: str = "left", max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
           max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
           materialize: bool = False) -> DataFrame:
    """Enrich ``df`` with a small table.

    The small side is measured first (rows, and bytes as the length of each
    row written as JSON): within both limits it is broadcast (no shuffle of
    ``df``), beyond either the join is an ordinary shuffle join, so nothing
    unbounded is replicated to every executor.  With ``materialize`` a small
    side derived from a large input (an aggregate) is checkpointed to the
    shared checkpoint folder first, so measuring it and joining it do not
    compute it twice.
    """
    if materialize:
        shared_dir(small.sparkSession)  # sets the checkpoint folder if the session has none yet
        small = small.checkpoint(eager=True)
    size = small.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.octet_length(F.to_json(F.struct(*[F.col(c) for c in small.columns])))
              ).alias("bytes")).first()
    fits = size["rows"] <= max_broadcast_rows and (size["bytes"] or 0) <= max_broadcast_bytes
    return df.join(F.broadcast(small) if fits else small, on, how)


def first_copies(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 keep: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group: the copy with the smallest ``order`` values.

    Uses ``min`` over a struct led by ``order``, which aggregates partially on
    the map side, so a group with many copies costs one row per task.
    """
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in keep]))
    return df.groupBy(*keys).agg(first.alias("_f")).select(
        *keys, *[F.col(f"_f.{c}").alias(c) for c in [*order, *keep]])
