"""Stored tables that micro-batches merge into, rewriting only the parts they touch.

A table is a Parquet folder cut into numbered buckets.  A merge reads the
buckets its rows fall into and writes them anew; all others stay as they are,
so a batch costs what it touches, however large the table has become.

Each bucket has two slots.  A merge writes the slot that does not hold the
bucket's state before this batch, so that state outlives the merge: delivering
the batch again, after a failure halfway or after the whole merge, starts from
the same rows and gives the same table.  At most two versions of a bucket are
stored.  Batch numbers must rise from one batch to the next, as those of a
stream with a checkpoint do; one writer at a time may merge into a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET, SLOT, BATCH = "_bucket", "_slot", "_batch"
DEFAULT_BUCKETS = 16


def hashed(*keys: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket numbers that spread keys evenly; a bucket should fit into one task."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def _is_missing(error: Exception) -> bool:
    return any(sign in str(error) for sign in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"))


@dataclass(frozen=True)
class StoredTable:
    """A bucketed table at ``path`` with rows of ``schema`` (a DDL string)."""

    path: str
    schema: str

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        """Everything in the folder, or nothing before the first merge."""
        try:
            return spark.read.schema(f"{self.schema}, {BATCH} long, {BUCKET} long, {SLOT} int").parquet(self.path)
        except Exception as error:
            if _is_missing(error):
                return None
            raise

    def _slots(self, stored: DataFrame | None, before: int | None) -> tuple[list[int], list[int]]:
        """The buckets whose newest state (before a batch) lies in slot 0, and those with slot 1."""
        if stored is None:
            return [], []
        if before is not None:
            stored = stored.where(F.col(BATCH) < before)
        newest = stored.groupBy(BUCKET).agg(F.max_by(SLOT, BATCH).alias(SLOT)).collect()
        return tuple([r[BUCKET] for r in newest if r[SLOT] == slot] for slot in (0, 1))

    def _state(self, spark: SparkSession, stored: DataFrame | None, slots: tuple[list[int], list[int]]) -> DataFrame:
        if not any(slots):  # an empty range costs no job and lets Spark leave out what joins with it
            fields = StructType.fromDDL(f"{self.schema}, {BUCKET} long")
            return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        first, second = (F.col(BUCKET).isin(buckets) & (F.col(SLOT) == slot) for slot, buckets in enumerate(slots))
        return stored.where(first | second).drop(BATCH, SLOT)

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of the table as the last merge left them."""
        stored = self._stored(spark)
        return self._state(spark, stored, self._slots(stored, None)).drop(BUCKET)

    def merge(self, spark: SparkSession, batch_id: int, buckets: Iterable[int],
              change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows of ``buckets`` by ``change`` of them.

        ``change`` gets the rows these buckets held before this batch, with their
        bucket number in ``_bucket``, and returns the new ones with theirs.  It
        must leave at least one row in every bucket that had any.
        """
        buckets = sorted(set(buckets))
        if not buckets:
            return
        stored = self._stored(spark)
        if stored is not None:
            stored = stored.where(F.col(BUCKET).isin(buckets))
        slots = self._slots(stored, batch_id)
        state = self._state(spark, stored, slots)
        changed = change(state).select(*state.columns)
        # the rows of a bucket go to one task, or to several if there are very many
        (changed.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .withColumn(SLOT, F.when(F.col(BUCKET).isin(slots[0]), 1).otherwise(0))
         .hint("rebalance", BUCKET)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET, SLOT).parquet(self.path))

    def upsert(self, changes: DataFrame, batch_id: int, bucket: Column,
               combine: Callable[[DataFrame], DataFrame]) -> None:
        """Merge ``changes``, which have the table's columns, by ``combine``.

        ``combine`` gets the stored rows of the touched buckets and the changes
        together and returns one row per key; ``bucket`` depends on the key alone.
        """
        spark = changes.sparkSession
        changes = changes.withColumn(BUCKET, bucket.cast("long")).persist()
        try:
            touched = [r[0] for r in changes.select(BUCKET).distinct().collect()]
            self.merge(spark, batch_id, touched, lambda rows: combine(
                rows.unionByName(changes).drop(BUCKET)).withColumn(BUCKET, bucket.cast("long")))
        finally:
            changes.unpersist()

    def rows_before(self, spark: SparkSession, batch_id: int, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows that the table, or some of its buckets, held before a batch."""
        stored = self._stored(spark)
        if stored is not None and buckets is not None:
            stored = stored.where(F.col(BUCKET).isin(sorted(set(buckets))))
        return self._state(spark, stored, self._slots(stored, batch_id)).drop(BUCKET)
