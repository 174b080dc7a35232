"""Helpers shared by the jobs."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.measures import in_range
from meterbook.session import checkpoint_root
from meterbook.sources.ingest import accepted_usage
from meterbook.sources.tables import Tables


def new_table(spark: SparkSession, name: str) -> str:
    """The path of a table that this run is going to write, in the shared folder of ``spark.checkpoint.dir``."""
    return posixpath.join(checkpoint_root(spark), "tables", f"{name}-{uuid.uuid4().hex}")


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def accepted(t: Tables, condition: Column | None = None) -> DataFrame:
    """Accepted usage: the rows an idempotent ingest of the raw usage log keeps, of these the ones that meet ``condition``."""
    return accepted_usage(t.usage_logs, condition)


def accepted_between(t: Tables, start: Column, end: Column, condition: Column | None = None) -> DataFrame:
    """Accepted usage created in [start, end).

    Rows at or after ``end`` are dropped ahead of the choice of winners too: such a row never
    wins over an earlier copy of its request, and the range excludes it anyway.
    A row without a time is kept there, since it can win its request.
    """
    raw = t.usage_logs.where(F.col("created_at").isNull() | (F.col("created_at") < end))
    inside = in_range("created_at", start, end)
    return accepted_usage(raw, inside if condition is None else inside & condition)
