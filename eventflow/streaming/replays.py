"""Remembering which stream records were seen, at about one bit per record.

Records have a position: a log (such as a topic and its partition) and an
offset within it.  The offsets seen are kept as bitmaps, one per log and block
of 32,768 offsets, in a stored table that each micro-batch reads and rewrites
only around its own offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sinks import Sink
from .tables import StoredTable


def bit_is_set(bitmap: Column, position: Column) -> Column:
    """Whether a bitmap built by ``bitmap_construct_agg`` has the bit at ``position``."""
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, position.cast("int") % 8) == 1


@dataclass(frozen=True)
class SeenPositions:
    """Offsets seen so far, stored at ``path``.

    ``log`` names the columns that tell logs apart, ``blocks`` how many bitmaps
    of a log lie in one part of the table, and ``spread`` into how many parts
    the logs are dealt.
    """

    path: str
    log: Sequence[str] = ("topic", "partition")
    offset: str = "offset"
    blocks: int = 1_024
    spread: int = 16

    def _bucket(self) -> Column:
        return (F.floor(F.col("_block") / self.blocks) * self.spread
                + F.pmod(F.xxhash64("_log"), F.lit(self.spread))).cast("long")

    def first_only(self, then: Sink) -> Sink:
        """A ``foreachBatch`` sink that hands on each record once, whatever is delivered again.

        Copies within the batch and across batches are dropped.  ``then`` gets
        the rest; it should be idempotent per batch id, as all sinks here are.
        """
        table = StoredTable(self.path, "_log string, _block long, _seen binary")

        def apply(batch: DataFrame, batch_id: int) -> None:
            columns, spark = batch.columns, batch.sparkSession
            placed = (batch.dropDuplicates([*self.log, self.offset])
                      .withColumn("_log", F.to_json(F.array(*[F.col(c).cast("string") for c in self.log])))
                      .withColumn("_block", F.bitmap_bucket_number(self.offset))
                      .withColumn("_bit", F.bitmap_bit_position(self.offset)).persist())
            try:
                touched = [r[0] for r in placed.select(self._bucket()).distinct().collect()]
                seen = table.rows_before(spark, batch_id, touched)
                known = F.coalesce(bit_is_set(F.col("_seen"), F.col("_bit")), F.lit(False))
                then(placed.join(seen, ["_log", "_block"], "left").where(~known).select(*columns), batch_id)
                new = placed.groupBy("_log", "_block").agg(F.bitmap_construct_agg("_bit").alias("_seen"))
                table.upsert(new, batch_id, self._bucket(), lambda rows: rows.groupBy("_log", "_block").agg(
                    F.bitmap_or_agg("_seen").alias("_seen")))
            finally:
                placed.unpersist()

        return apply
