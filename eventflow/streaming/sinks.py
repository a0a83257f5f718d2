"""``foreachBatch`` sinks that keep keyed tables, safe to apply a batch twice.

The tables are :class:`.tables.StoredTable`: a batch reads and rewrites only
the buckets its keys fall into, and delivering it again gives the same table.
Every sink below is therefore idempotent per batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import Scan, latest_per_key, lookup, running
from ..operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_width
from .tables import StoredTable, hashed


Sink = Callable[[DataFrame, int], None]


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of a batch to ``path/batch=<id>``, replacing what an earlier delivery wrote there."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def idempotent_batch_sink(folder: str, split: Callable[[DataFrame], dict[str, DataFrame]]) -> Sink:
    """A sink writing several outputs per batch, each into ``folder/<name>``, from one pass over the batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, df in split(batch).items():
                write_batch(df, f"{folder}/{name}", batch_id)
        finally:
            batch.unpersist()
    return write


def _column_types(df: DataFrame, columns: Sequence[str]) -> str:
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)


def upsert_latest_sink(path: str, keys: Sequence[str], order: str,
                       values: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """Keep each key's row with the largest ``order`` in the stored table at ``path``."""
    columns = list(keys) + [order] + list(values)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # one row per key is left before anything is stored or compared
        updates = latest_per_key(batch.select(*columns), keys, order, values).select(*columns)
        StoredTable(path, _column_types(batch, columns)).upsert(
            updates, batch_id, hashed(*keys), lambda rows: latest_per_key(rows, keys, order, values))
    return merge


def rolling_totals_sink(totals_table: str, emit: Callable[[DataFrame, int], None],
                        key: str = "category", order: str = "seq",
                        value: str = "v") -> Callable[[DataFrame, int], None]:
    """Running per-key and grand totals carried across batches; each result row to ``emit``.

    The latest total of every key is kept in the stored table ``totals_table``
    (one row per key, the keyed form of a map from key to total), next to one
    row with a null key for the grand total.  Within a batch the running sums
    come from the bucketed prefix scan; the stored totals are added as carries.
    Rows have a key and must
    arrive in ``order`` across batches.  ``emit(results, batch_id)`` receives
    ``order, key, key_total, grand_total`` and should itself be idempotent
    per batch id.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col(value).isNotNull()).select(order, key, value).persist()
        try:
            table = StoredTable(totals_table, f"{_column_types(rows, [key, order])}, key_total long")
            no_key = spark.range(1).select(F.lit(None).cast(rows.schema[key].dataType).alias(key))
            touched = [r[0] for r in rows.select(key).union(no_key).select(hashed(key)).distinct().collect()]
            previous = table.rows_before(spark, batch_id, touched)
            grand_before = previous.where(F.col(key).isNull()).agg(
                F.coalesce(F.sum("key_total"), F.lit(0))).first()[0]
            width = bucket_width(rows, order, DEFAULT_ROWS_PER_BUCKET)
            scanned = running(rows, [order], [Scan("_g", "sum", value)], width=width)
            scanned = running(scanned, [order], [Scan("_k", "sum", value)], keys=[key],
                              width=width)
            base = previous.where(F.col(key).isNotNull()).select(key, F.col("key_total").alias("_base"))
            results = lookup(scanned, base, key, "left").select(
                order, key,
                (F.col("_k") + F.coalesce(F.col("_base"), F.lit(0))).cast("bigint").alias(
                    "key_total"),
                (F.col("_g") + F.lit(grand_before)).cast("bigint").alias("grand_total"))
            results = results.persist()
            try:
                emit(results, batch_id)
                grand = results.select(F.lit(None).cast(rows.schema[key].dataType).alias(key), order,
                                       F.col("grand_total").alias("key_total"))
                latest = lambda df: latest_per_key(df, [key], order, ["key_total"])
                table.upsert(latest(results.select(key, order, "key_total").union(grand)).select(
                    key, order, "key_total"), batch_id, hashed(key), latest)
            finally:
                results.unpersist()
        finally:
            rows.unpersist()
    return apply


def running_average_sink(state_table: str, emit: Callable[[DataFrame, int], None],
                         key: str = "key", order: str = "seq", value: str = "v",
                         min_rows: int = 2) -> Callable[[DataFrame, int], None]:
    """Per-key never-reset count and sum across batches, without per-key Python.

    The alternative to keyed state for streams where one key may hold a large
    share of the rows: within a batch the running count and sum come from the
    bucketed prefix scan, which spreads a hot key over many tasks; each key's
    count, sum and last position are kept in ``state_table`` and added as
    carries.  Rows equal in ``order`` are copies and count once, also across
    batches (rows at or before a key's last position are skipped).  Rows from
    the ``min_rows``-th of a key on are handed to ``emit`` as
    ``order, key, n, avg`` (``avg`` truncated toward zero).  The trade-off:
    each batch reads the state table, while keyed state reads only the keys
    present in the batch.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col(value).isNotNull()).select(order, key, value)
        table = StoredTable(state_table, f"{_column_types(rows, [key])}, n long, total long, last long")
        touched = [r[0] for r in rows.select(hashed(key)).distinct().collect()]
        previous = table.rows_before(spark, batch_id, touched)
        base = previous.select(key, F.col("n").alias("_n0"), F.col("total").alias("_s0"),
                               F.col("last").alias("_last"))
        fresh = (lookup(rows, base, key, "left")
                 .where(F.col("_last").isNull() | (F.col(order) > F.col("_last")))
                 .select(order, key, value, "_n0", "_s0")).persist()
        try:
            width = bucket_width(fresh, order, DEFAULT_ROWS_PER_BUCKET)
            scanned = running(fresh, [order], [Scan("_n", "count"), Scan("_s", "sum", value)],
                              keys=[key], width=width, drop_copies=True)
            n = F.col("_n") + F.coalesce(F.col("_n0"), F.lit(0))
            total = F.col("_s") + F.coalesce(F.col("_s0"), F.lit(0))
            totals = scanned.select(order, key, n.alias("n"), total.alias("_total")).persist()
            try:
                emit(totals.where(F.col("n") >= min_rows).select(
                    order, key, "n", F.expr("_total div n").alias("avg")), batch_id)
                latest = totals.groupBy(key).agg(
                    F.max_by(F.struct("n", "_total", order), F.col(order)).alias("_l"))
                updated = latest.select(key, F.col("_l.n").alias("n"),
                                        F.col("_l._total").alias("total"),
                                        F.col(f"_l.{order}").alias("last"))
                table.upsert(updated, batch_id, hashed(key),
                             lambda df: latest_per_key(df, [key], "last", ["n", "total"]))
            finally:
                totals.unpersist()
        finally:
            fresh.unpersist()
    return apply


def grand_total_sink(folder: str, key: str = "key", order: str = "seq", value: str = "v") -> Sink:
    """The running total of all values in ``order``, one row per input row, in ``folder/totals``.

    Rows arrive in ``order``; only copies may come later, so a row at or before
    the last one counted is a copy.  Rows without a value are left out.
    """
    table = StoredTable(f"{folder}/total", "last long, total long")
    newest = lambda rows: rows.agg(F.max(F.struct("last", "total")).alias("_t")).select("_t.*").where("last IS NOT NULL")

    def apply(batch: DataFrame, batch_id: int) -> None:
        last, total = table.rows_before(batch.sparkSession, batch_id).first() or (None, 0)
        rows = batch.where(F.col(value).isNotNull()).select(order, key, value)
        fresh = rows if last is None else rows.where(F.col(order) > last)
        scanned = running(fresh, [order], [Scan("_sum", "sum", value)], drop_copies=True)
        totals = scanned.select(order, key, (F.col("_sum") + total).cast("long").alias("grand_total")).persist()
        try:
            write_batch(totals, f"{folder}/totals", batch_id)
            table.upsert(newest(totals.select(F.col(order).cast("long").alias("last"),
                                              F.col("grand_total").alias("total"))), batch_id, F.lit(0), newest)
        finally:
            totals.unpersist()
    return apply


def count_windows_sink(folder: str, size: int = 5, key: str = "key", order: str = "seq", value: str = "v") -> Sink:
    """Per key, sums over consecutive windows of ``size`` rows, full ones written once to ``folder/windows``.

    Rows of a key arrive in ``order``; one at or before the key's last position
    is a copy.  Rows without a value are left out.  A hot key is counted in many
    tasks; of each key only its row count, last position and the sum of its
    unfinished window are stored.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col(value).isNotNull()).select(order, key, value)
        table = StoredTable(f"{folder}/keys", f"{_column_types(rows, [key])}, n long, last long, unfinished long")
        touched = [r[0] for r in rows.select(hashed(key)).distinct().collect()]
        before = table.rows_before(batch.sparkSession, batch_id, touched)
        fresh = lookup(rows, before, key, "left").where(F.col("last").isNull() | (F.col(order) > F.col("last")))
        counted = running(fresh.select(order, key, value, "n"), [order], [Scan("_i", "count")], keys=[key],
                          drop_copies=True)
        window = F.expr(f"(coalesce(n, 0) + _i - 1) div {size} + 1")
        new = counted.groupBy(key, window.alias("window_no")).agg(
            F.count(F.lit(1)).alias("rows"), F.max(order).alias("last_seq"), F.sum(value).alias("total"))
        left_over = before.select(key, F.expr(f"n div {size} + 1").alias("window_no"), (F.col("n") % size).alias("rows"),
                                  F.col("last").alias("last_seq"), F.col("unfinished").alias("total"))
        windows = new.union(left_over).groupBy(key, "window_no").agg(
            F.sum("rows").alias("rows"), F.max("last_seq").alias("last_seq"), F.sum("total").alias("total")).persist()
        try:
            write_batch(windows.where(F.col("rows") == size).select(key, "window_no", "last_seq", "total"),
                        f"{folder}/windows", batch_id)
            latest = latest_per_key(windows, [key], "window_no", ["rows", "last_seq", "total"])
            table.upsert(latest.select(
                key, ((F.col("window_no") - 1) * size + F.col("rows")).alias("n"), F.col("last_seq").alias("last"),
                F.when(F.col("rows") < size, F.col("total")).otherwise(0).cast("long").alias("unfinished")),
                batch_id, hashed(key), lambda both: latest_per_key(both, [key], "n", ["last", "unfinished"]))
        finally:
            windows.unpersist()
    return apply
