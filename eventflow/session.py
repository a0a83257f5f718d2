"""Session settings and the shared work folder.

Every job here reasons about epoch milliseconds and formats UTC times, so the
session time zone must be UTC.  Adaptive execution is switched on so Spark can
coalesce small shuffles, split skewed join partitions and turn a join into a
broadcast once it has measured the real size of a side.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings that can change on a running session.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Settings for large inputs on a cluster, applied at session start.  Keyed
# stream state lives in RocksDB (off-heap, spills to local disk, checkpointed
# incrementally) instead of executor heap.  Shuffle partitions start high
# enough for tens of terabytes of shuffled, projected rows at about 256 MB
# each; adaptive execution coalesces them where a shuffle is smaller.
LARGE_SCALE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.shuffle.partitions": "100000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "eventflow", master: str | None = None,
                  shuffle_partitions: int | None = None, large: bool = False,
                  **extra: str) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect.

    On a cluster, leave ``master`` unset and let the launcher decide, and pass
    ``large=True`` for :data:`LARGE_SCALE_SETTINGS`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    settings = dict(RUNTIME_SETTINGS, **(LARGE_SCALE_SETTINGS if large else {}))
    for key, value in settings.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Stream checkpoints, stream outputs and lineage cuts go below it so that
    they survive the loss of any executor.  On a cluster the session must
    name one (``spark.checkpoint.dir``); a machine-local fallback would break
    there.  Only a local-mode session, where one machine runs everything,
    gets a fresh temporary folder when none is named.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventflow-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below :func:`shared_dir`."""
    return f"{shared_dir(spark)}/eventflow/{job}/{uuid.uuid4().hex}"
