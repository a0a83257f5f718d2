"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import run_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to the smallest node around it.  Both
    are a combinable minimum and a join, so a node with very many links is
    spread over tasks.  Each round's links are written below the shared
    checkpoint folder, which also cuts the lineage.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")
    now = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    seen, step = None, 0
    while True:
        path = f"{folder}/{step}"
        now.distinct().write.parquet(path)
        now = spark.read.parquet(path)
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct())
        seen, step = state, step + 1
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        now = (small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
               .union(least.select("u", "m")))
