"""Typed table scans.

``Tables(spark, root)`` reads ``<root>/<name>.parquet`` (a file or a folder of
parts) with the declared schema, so a drifting file fails loudly instead of
changing types downstream. ``live`` hides soft-deleted rows as of a moment.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.session import ensure_small_tasks, ensure_utc
from meterbook.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one stored table with its declared schema."""
    ensure_small_tasks(ensure_utc(spark))
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "parquet":
        return reader.parquet(table_path(root, name))
    if fmt == "json":
        return reader.json(os.path.join(root, f"{name}.json"))
    raise ValueError(f"unsupported format {fmt!r}")


def live(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Rows not soft-deleted: ``deleted_at`` null, or later than ``now`` when given."""
    if now is None:
        return df.where(F.col("deleted_at").isNull())
    return df.where(F.col("deleted_at").isNull() | (F.col("deleted_at") > now))


class Tables:
    """Lazy accessor for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = ensure_utc(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
