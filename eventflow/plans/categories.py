"""Jobs over (category, value) pairs (tables ``category_values`` and ``category_info``).

``category_values`` rows are ``seq, task, category, v, emitted_at`` with a
unique ``seq`` giving arrival order.  Categories are compared exactly: a
leading blank, another case or another Unicode form is another category.
``category_info`` is a small lookup keyed by the canonical names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from ..operators import Scan, count_rows, latest_per_key, lookup, running, tumbling
from ..operators.ordered import DEFAULT_ROWS_PER_BUCKET, bucket_width
from ..sources import read_table


def category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_values")


def is_even(v) -> F.Column:
    """``v % 2 == 0`` with the sign of ``v`` kept (``-4`` and ``0`` are even, null is not)."""
    return F.coalesce((v % 2) == 0, F.lit(False))


def keep_even(values: DataFrame) -> DataFrame:
    return values.where(is_even(F.col("v"))).select("seq", "task", "category", "v")


def even_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values whose number is even, passed through unchanged."""
    sess.prepare(spark)
    return keep_even(category_values(spark, tables_dir))


def write_even_category_values(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """The filter job: write the kept rows and return stage counts gathered by that write.

    Counts are ``read`` (rows entering), ``null_v`` (rows with no value) and
    ``kept`` (rows written), all observed during the single write.
    """
    sess.prepare(spark)
    read, read_obs = count_rows(category_values(spark, tables_dir), "read",
                                null_v=F.count_if(F.col("v").isNull()))
    kept, kept_obs = count_rows(keep_even(read), "kept")
    kept.write.mode("errorifexists").parquet(out_dir)
    return {"read": read_obs.get["rows"], "kept": kept_obs.get["rows"],
            "null_v": read_obs.get["null_v"]}


def filter_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows entering and leaving each stage of the even-value filter job.

    Runs the filter job into a fresh folder under the session's shared
    checkpoint folder and reports the counts that the write itself observed.
    """
    out_dir = sess.run_dir(spark, "even_category_values")
    counts = write_even_category_values(spark, tables_dir, out_dir)
    rows = [(stage, int(counts[stage])) for stage in ("read", "kept", "null_v")]
    return spark.createDataFrame(rows, "stage string, n bigint")


def category_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category value with label, shelf group and weight of its exact category."""
    sess.prepare(spark)
    info = read_table(spark, tables_dir, "category_info").select(
        "category", "label", "shelf_group", "weight")
    values = category_values(spark, tables_dir).select("seq", "category", "v")
    return lookup(values, info, "category", "left").select(
        "seq", "category", "v", "label", "shelf_group", "weight")


def category_group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shelf group (null for unmatched categories): rows, sum of v and weighted sum."""
    sess.prepare(spark)
    enriched = category_lookup(spark, tables_dir).where(F.col("v").isNotNull())
    return enriched.groupBy("shelf_group").agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("total"),
        F.sum(F.col("v") * F.col("weight")).alias("weighted"))


def latest_value_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's latest value (largest ``seq`` among rows with a value)."""
    sess.prepare(spark)
    values = category_values(spark, tables_dir).where(F.col("v").isNotNull())
    return latest_per_key(values, ["category"], "seq", ["v"])


def category_rolling_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each value: its category's running total and the running grand total."""
    sess.prepare(spark)
    values = category_values(spark, tables_dir).where(F.col("v").isNotNull()).select(
        "seq", "category", "v")
    width = bucket_width(values, "seq", DEFAULT_ROWS_PER_BUCKET)
    grand = running(values, ["seq"], [Scan("grand_total", "sum", "v")], width=width)
    keyed = running(grand, ["seq"], [Scan("key_total", "sum", "v")], keys=["category"],
                    width=width)
    return keyed.select("seq", "category", F.col("key_total").cast("bigint"),
                        F.col("grand_total").cast("bigint"))


def category_window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unkeyed sum of all category values per 2 s window of emission time.

    The windows aggregate in parallel: each task pre-sums its rows per
    window before the shuffle, so no single task sees the whole stream.
    """
    sess.prepare(spark)
    values = category_values(spark, tables_dir).where(F.col("v").isNotNull())
    return tumbling(values, [], "emitted_at", "2 seconds", F.count(F.lit(1)).alias("n"),
                    F.sum("v").alias("total"))


EVEN_CATEGORY_VALUES_SQL = """
SELECT seq, task, category, v FROM category_values WHERE v IS NOT NULL AND v % 2 = 0
"""

CATEGORY_LOOKUP_SQL = """
SELECT c.seq, c.category, c.v, i.label, i.shelf_group, i.weight
FROM category_values c LEFT JOIN category_info i ON c.category = i.category
"""

CATEGORY_GROUP_TOTALS_SQL = """
SELECT i.shelf_group, count(*) AS n, CAST(sum(c.v) AS BIGINT) AS total,
       sum(c.v * i.weight) AS weighted
FROM category_values c LEFT JOIN category_info i ON c.category = i.category
WHERE c.v IS NOT NULL GROUP BY i.shelf_group
"""

LATEST_VALUE_PER_CATEGORY_SQL = """
SELECT category, max(seq) AS seq, arg_max(v, seq) AS v
FROM category_values WHERE v IS NOT NULL GROUP BY category
"""

CATEGORY_ROLLING_TOTALS_SQL = """
SELECT seq, category,
       CAST(sum(v) OVER (PARTITION BY category ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS key_total,
       CAST(sum(v) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS grand_total
FROM category_values WHERE v IS NOT NULL
"""

FILTER_STAGE_COUNTS_SQL = """
SELECT 'read' AS stage, count(*) AS n FROM category_values
UNION ALL SELECT 'kept', count(*) FROM category_values WHERE v IS NOT NULL AND v % 2 = 0
UNION ALL SELECT 'null_v', count(*) FROM category_values WHERE v IS NULL
"""

CATEGORY_WINDOW_SUMS_SQL = """
WITH w AS (SELECT epoch_us(emitted_at) - epoch_us(emitted_at) % 2000000 AS ws, v
           FROM category_values WHERE v IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 2000000) AS window_end,
       count(*) AS n, CAST(sum(v) AS BIGINT) AS total
FROM w GROUP BY ws
"""
