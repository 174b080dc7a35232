"""Session defaults the jobs rely on.

All stored times are UTC instants, and every job labels days and hours
explicitly with a time zone argument, so the session itself must run in UTC.
"""

from __future__ import annotations

import functools
import os
import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"
#: Partitions that a shuffle starts with at least; Spark merges small ones up to the size below.
START_PARTITIONS = 200
#: A compressed size: rows that are sorted or hashed take some twenty times as much memory.
TASK_SIZE = "16m"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (date labels and literals assume it)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "meterbook") -> SparkSession:
    """A session with the settings the library is tuned for.

    ``master`` and ``shuffle_partitions`` are left to the deployment unless
    given (local runs and tests pass small values). On a cluster the shuffle
    partition count should be sized for the largest shuffle, roughly its bytes
    over 128-256 MB; AQE then coalesces small shuffles and splits skewed join
    partitions at run time. The broadcast threshold stays at Spark's
    size-checked default.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_small_tasks(spark: SparkSession) -> SparkSession:
    """Let the number of shuffle partitions follow the data, as far as the deployment has not settled it.

    With a fixed number, the rows that a task sorts or hashes at once grow with the tables.
    """
    start = max(START_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for name, value in {"coalescePartitions.initialPartitionNum": str(start), "advisoryPartitionSizeInBytes": TASK_SIZE}.items():
        name = f"spark.sql.adaptive.{name}"
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="meterbook-ckpt-")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment; a machine-local folder
    would not survive the loss of that machine, so it is an error to leave it
    unset there. Only a local run (or a test) falls back to a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _local_root()
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root
