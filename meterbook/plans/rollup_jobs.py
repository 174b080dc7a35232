"""Rollup jobs: hourly and daily usage, ops rollups and overviews over long ranges."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.errors import classify_errors
from meterbook.functions.measures import DEFAULT_TZ, in_range
from meterbook.operators import rollups as R
from meterbook.plans.common import accepted, accepted_between, new_table, tables


def refresh_usage_rollups(spark: SparkSession, root: str, tz=DEFAULT_TZ) -> DataFrame:
    """Brings new rollup tables up to date and returns the stored hours."""
    folder = new_table(spark, "usage-rollups")
    R.refresh_usage_rollups(spark, accepted(tables(spark, root)), folder, tz)
    return spark.read.parquet(posixpath.join(folder, "hourly")).drop("day")


def usage_daily(spark: SparkSession, root: str, tz=DEFAULT_TZ) -> DataFrame:
    usage = accepted(tables(spark, root))
    _, day_users = R.active_user_sets(usage, tz)
    return R.usage_daily(R.usage_hourly(usage, tz), day_users, tz)


def refresh_ops_rollups(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return R.ops_hourly(accepted(t), classify_errors(t.error_logs), t.plan_groups)


def ops_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.ops_daily(refresh_ops_rollups(spark, root))


def overview_from_rollups(spark: SparkSession, root: str, start="2025-03-01 06:30", end="2025-03-31 18:45", now="2025-03-31 19:00", folder: str | None = None) -> DataFrame:
    """Overview over [start, end): stored whole hours, and raw rows only of the hours at either end that aren't stored whole.

    ``folder`` holds the stored ops metrics; they are brought up to date first, or built if there are none.
    """
    t = tables(spark, root)
    lo, hi, at = (dt.datetime.fromisoformat(x).replace(tzinfo=dt.timezone.utc) for x in (start, end, now))
    folder = folder or new_table(spark, "ops-rollups")
    closed = R.refresh_ops_rollups(spark, accepted(t), classify_errors(t.error_logs), t.plan_groups, folder, at)
    hour = dt.timedelta(hours=1)
    first = lo.replace(minute=0, second=0, microsecond=0)
    first = first if first == lo else first + hour
    last = max(first, min(hi.replace(minute=0, second=0, microsecond=0), closed))
    moment = lambda x: F.lit(x).cast("timestamp")
    parts = spark.read.parquet(posixpath.join(folder, "hourly")).where((F.col("level") == "hour") & in_range("hour_start", moment(first), moment(last)) & F.col("day").between(first.date(), last.date())).drop("day")
    for begin, stop in ((lo, min(first, hi)), (last, hi)):
        if begin < stop:
            raw = t.error_logs.where(in_range("created_at", moment(begin), moment(stop)))
            edge = R.ops_hourly(accepted_between(t, moment(begin), moment(stop)), classify_errors(raw), t.plan_groups, sketch=True)
            parts = parts.unionByName(edge.where(F.col("level") == "hour"))
    return R.merge_overview(parts)
