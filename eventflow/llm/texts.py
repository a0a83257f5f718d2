"""Running Python code over a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# rows handed to the Python code at once; Arrow batches are cut to this size
ROWS_AT_ONCE = 1000


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in small batches, as a single text can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))


def text_function(return_type: str, prepare: Callable[[], Callable[[list[str]], pa.Array]]):
    """A column function over texts.

    ``prepare`` runs once per task and returns the function that turns a list
    of texts into an Arrow array of ``return_type``.  A null text arrives as
    the empty text.
    """
    small_batches(SparkSession.active())

    @F.arrow_udf(return_type)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = prepare()
        for batch in batches:
            for start in range(0, max(1, len(batch)), ROWS_AT_ONCE):
                yield work([t or "" for t in batch.slice(start, ROWS_AT_ONCE).to_pylist()])

    return run


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns of these names, in any letter case, so that new ones can take them."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])
