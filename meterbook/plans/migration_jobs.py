"""Jobs that bring another gateway's export into this system's tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.operators import migration as M
from meterbook.plans.common import new_table, tables


def check_migration(spark: SparkSession, root: str) -> DataFrame:
    """Which records would carry over; the report by source and outcome is written beside the result."""
    folder = new_table(spark, "migration-check")
    M.check_migration(tables(spark, root).legacy_export).write.parquet(posixpath.join(folder, "records"))
    checked = spark.read.parquet(posixpath.join(folder, "records"))
    M.migration_report(checked).write.parquet(posixpath.join(folder, "report"))
    return checked


def import_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Writes the converted tables and returns where each record went: table, id, owner, state, money and time, or the reason against it."""
    folder = new_table(spark, "migration")
    columns = {"id": "long", "user_id": "long", "status": "string", "amount": "decimal(38,6)", "created_at": "timestamp"}
    money = {"app_users": "balance", "api_keys": "quota", "usage_logs": "actual_cost", "vouchers": "value"}
    out = None
    for name, rows in M.import_legacy(tables(spark, root).legacy_export).items():
        path = posixpath.join(folder, name)
        rows.write.parquet(path)
        written = spark.read.schema(rows.schema).parquet(path).withColumnRenamed(money.get(name, "amount"), "amount").withColumnRenamed("outcome", "status")
        shared = [(F.col(c) if c in written.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()]
        part = written.select(F.lit(name).alias("table_name"), *shared)
        out = part if out is None else out.unionByName(part)
    return out


def import_identities(spark: SparkSession, root: str) -> DataFrame:
    """Sign-in identities of the imported users."""
    return M.import_identities(tables(spark, root).legacy_export)
