"""Running aggregates in arrival order without a single-task window.

Order-dependent results (running totals, running maxima used as watermarks,
row numbers for count windows) are prefix scans.  ``Window.orderBy(seq)``
over the whole table moves every row to one task, and
``Window.partitionBy(key)`` moves a hot key's rows to one task.  Instead the
scan runs in two levels:

1. Rows are cut into buckets of the last order column (``col div width``,
   with ``width`` chosen from the row count so a bucket holds about
   ``rows_per_bucket`` rows).  Running values are computed inside each
   (key, bucket) part with an ordinary window; a hot key is spread over many
   parts and tasks.
2. Each part's total is taken from the same window pass, and an exclusive
   prefix over the part totals of a key (one row per part, so small) gives
   the carry-in of every part.  The carry is joined back on the part columns;
   adaptive execution broadcasts it when its measured size allows and falls
   back to a shuffle join otherwise.

Supported aggregates are associative with an identity: ``sum``, ``count``,
``max`` and ``min``.  A scan can include the current row (inclusive) or stop
just before it (exclusive, e.g. "the watermark before this line").
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000
_BUCKET = "_scan_bucket"
_PART = "_scan_part"


@dataclass(frozen=True)
class Scan:
    """One running aggregate: output column ``name`` = ``kind`` of ``column``."""

    name: str
    kind: str
    column: str | None = None
    exclusive: bool = False

    def __post_init__(self):
        if self.kind not in ("sum", "count", "max", "min"):
            raise ValueError(f"unsupported running aggregate {self.kind!r}")
        if self.kind != "count" and self.column is None:
            raise ValueError(f"{self.kind} needs a column")


def _value(s: Scan) -> Column:
    if s.kind == "count":
        if s.column is None:
            return F.lit(1)
        return F.when(F.col(s.column).isNotNull(), F.lit(1))
    return F.col(s.column)


def _agg(kind: str, c: Column) -> Column:
    if kind in ("sum", "count"):
        return F.sum(c)
    return F.max(c) if kind == "max" else F.min(c)


def _combine(kind: str, carry: Column, within: Column) -> Column:
    if kind in ("sum", "count"):
        return F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
    return F.greatest(carry, within) if kind == "max" else F.least(carry, within)


def bucket_width(df: DataFrame, column: str,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> int:
    """Bucket width for ``column`` so a bucket holds about ``rows_per_bucket`` rows.

    Runs one small aggregate job (count, min, max of one pruned column) and
    returns a number.  A literal width keeps the plan below the window's
    exchange identical in both branches of the scan, which is what lets Spark
    reuse that shuffle; a scalar subquery there can defeat the reuse.
    """
    return scan_size(df, column, rows_per_bucket)[1]


def scan_size(df: DataFrame, column: str,
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> tuple[int, int]:
    """``(rows, bucket width)`` of ``df`` from one small aggregate job."""
    r = df.agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("lo"),
               F.max(column).alias("hi")).first()
    if not r["n"] or r["lo"] is None:
        return 0, 1
    buckets = max(1, -(-r["n"] // rows_per_bucket))
    return r["n"], max(1, -(-(r["hi"] - r["lo"] + 1) // buckets))


def with_parts(df: DataFrame, order_by: Sequence[str], keys: Sequence[str],
               width: int) -> DataFrame:
    """Add the scan's bucket and part columns (``_scan_bucket``, ``_scan_part``).

    One struct column names the part.  Windows partition on it and the carry
    joins on it with plain equality (struct fields may be null and still
    match), so the join reuses the window's hash partitioning instead of
    shuffling the rows again.
    """
    order_by = list(order_by)
    part = list(keys) + order_by[:-1] + [_BUCKET]
    return (df.withColumn(_BUCKET, F.expr(f"`{order_by[-1]}` div {int(width)}"))
              .withColumn(_PART, F.struct(*[F.col(c).alias(f"p{i}")
                                            for i, c in enumerate(part)])))


def running(df: DataFrame, order_by: Sequence[str], scans: Sequence[Scan],
            keys: Sequence[str] = (), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
            width: int | None = None, drop_copies: bool = False) -> DataFrame:
    """Add running aggregates per ``keys`` (all rows when empty) in ``order_by`` order.

    Pass only the columns the caller uses afterwards: the part totals are read
    from the windowed rows, and Spark shares the window's shuffle between the
    two branches only when both need the same input columns.

    ``order_by`` must order the rows of a key uniquely, except for copies:
    with ``drop_copies`` rows of a key equal in all ``order_by`` columns are
    whole-row copies and only one is kept.  Copies meet in the same part, so
    this needs no shuffle of its own.  The last ``order_by`` column must be
    integral; it is cut into buckets of ``width`` (sized from the data by
    :func:`bucket_width` when not given).
    """
    keys, order_by = list(keys), list(order_by)
    last = order_by[-1]
    if width is None:
        width = bucket_width(df, last, rows_per_bucket)
    coarse = order_by[:-1] + [_BUCKET]
    part = keys + coarse
    ordered = [F.col(c).asc_nulls_first() for c in order_by]

    staged = with_parts(df, order_by, keys, width)
    if drop_copies:
        # a copy directly follows its original in the part's order; comparing
        # with the previous row uses the same partitioning as the scan itself
        position = F.struct(*[F.col(c) for c in order_by])
        previous = F.lag(position).over(Window.partitionBy(_PART).orderBy(*ordered))
        staged = (staged.withColumn("_copy", F.coalesce(previous.eqNullSafe(position),
                                                        F.lit(False)))
                        .where(~F.col("_copy")).drop("_copy"))
    upto = Window.partitionBy(_PART).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(_PART).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, -1)
    for s in scans:
        staged = staged.withColumn(f"_inc_{s.name}", _agg(s.kind, _value(s)).over(upto))
        if s.exclusive:
            staged = staged.withColumn(f"_exc_{s.name}", _agg(s.kind, _value(s)).over(before))

    # A part's total is the inclusive value on its last row; ties (there are
    # none once order_by is unique) fall to the remaining columns so the pick
    # is deterministic.  Reading the total from the windowed rows, with every
    # input column referenced, keeps the columns below the window's exchange
    # the same in both branches, so Spark runs that shuffle once and reuses it.
    others = [f.name for f in df.schema.fields
              if f.name not in order_by and not f.dataType.typeName().startswith("map")]
    last_row = F.struct(*[F.col(c) for c in order_by + others])
    totals = staged.groupBy(_PART).agg(*[
        F.max_by(F.col(f"_inc_{s.name}"), last_row).alias(f"_tot_{s.name}") for s in scans])
    key_fields = [F.col(f"{_PART}.p{i}") for i in range(len(keys))]
    coarse_fields = [F.col(f"{_PART}.p{i}").asc_nulls_first()
                     for i in range(len(keys), len(part))]
    prior = Window.partitionBy(*key_fields) if keys else Window.partitionBy(F.lit(0))
    prior = prior.orderBy(*coarse_fields).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(_PART, *[
        _agg(s.kind, F.col(f"_tot_{s.name}")).over(prior).alias(f"_carry_{s.name}")
        for s in scans])

    joined = staged.join(carry, _PART, "left")
    return joined.select(*[F.col(c) for c in df.columns], *[
        _combine(s.kind, F.col(f"_carry_{s.name}"),
                 F.col(f"_exc_{s.name}" if s.exclusive else f"_inc_{s.name}")).alias(s.name)
        for s in scans])


def row_numbers(df: DataFrame, order_by: Sequence[str], name: str = "rn",
                keys: Sequence[str] = (), **kw) -> DataFrame:
    """1-based position of each row within its key (or the whole input) in ``order_by`` order."""
    return running(df, order_by, [Scan(name, "count")], keys=keys, **kw)
