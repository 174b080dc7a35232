"""Reading the stored tables and keeping intermediate ones where every executor can read them."""

from __future__ import annotations

import ctypes
import functools
import posixpath
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.session import checkpoint_root

#: Whether Spark removes a query's shuffle files as soon as the query is done.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``, from any store that Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def run_folder(spark: SparkSession, job: str) -> str:
    """The name of a new folder for one run of ``job`` in the shared folder of ``spark.checkpoint.dir``."""
    return posixpath.join(checkpoint_root(spark), "llm", f"{job}-{uuid.uuid4().hex}")


def kept(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written to ``folder`` and read back: computed once, and safe from the loss of an executor.

    The shuffle files behind it go at once; they would fill the disk until the driver collects its garbage.
    """
    path, conf = posixpath.join(folder, name), df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES, None)
    conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(DROP_SHUFFLES) if before is None else conf.set(DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, size: int = 4_000_000, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices of about ``size`` bytes of ``column`` at most, at least one row in each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
        yield batch.slice(at, end - at)
        at = end


def give_back() -> None:
    """Give free memory of this process back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on the batches of a task, after which its memory is given back.

    Spark keeps Python workers for later tasks. What idle ones hold is missing in the stages that follow.
    """

    @functools.wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        give_back()

    return run


def text_key(text: str = "text") -> Column:
    """Tells apart different texts under one document id; rows repeated verbatim share it."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))
