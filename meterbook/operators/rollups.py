"""Rollups: hourly and daily usage, active-user sets and ops metrics.

Additive measures are summed; distinct users always come from the exact
(hour, user) and (day, user) sets, never from summed counts. The incremental
refresh recomputes whole touched buckets from raw rows, so reruns and late
rows converge to the same table as a full rebuild.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.broadcast import bounded_broadcast
from meterbook.functions.errors import effective_status, error_status
from meterbook.functions.measures import DEFAULT_TZ, MONEY, local_date, local_floor, tokens
from meterbook.sources.files import holds_data, replace_partitions

HOURLY_MEASURES = (
    "requests",
    "input_tokens",
    "output_tokens",
    "cache_creation_tokens",
    "cache_read_tokens",
    "total_cost",
    "actual_cost",
    "total_duration_ms",
)


def _hourly_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("requests"),
        *[F.sum(F.col(c).cast("long")).alias(c) for c in ("input_tokens", "output_tokens", "cache_creation_tokens", "cache_read_tokens")],
        F.sum("total_cost").cast(MONEY).alias("total_cost"),
        F.sum("actual_cost").cast(MONEY).alias("actual_cost"),
        F.coalesce(F.sum(F.col("duration_ms").cast("long")), F.lit(0)).alias("total_duration_ms"),
    ]


def usage_hourly(usage: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local hour (start as a UTC instant): requests, four token sums, two costs, duration, active users."""
    return usage.groupBy(local_floor("created_at", "hour", tz).alias("hour_start")).agg(
        *_hourly_aggs(), F.count_distinct("user_id").alias("active_users")
    )


def active_user_sets(usage: DataFrame, tz: str = DEFAULT_TZ) -> tuple[DataFrame, DataFrame]:
    """Exact (hour, user) and (day, user) sets; the day set folds the hour set. Rows without a user are no user."""
    hours = usage.where(F.col("user_id").isNotNull()).select(local_floor("created_at", "hour", tz).alias("hour_start"), "user_id").distinct()
    days = hours.select(local_date("hour_start", tz).alias("day"), "user_id").distinct()
    return hours, days


def usage_daily(hourly: DataFrame, daily_users: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sum hours into local days; distinct users come from the daily user set."""
    sums = hourly.groupBy(local_date("hour_start", tz).alias("day")).agg(
        *[F.sum(c).alias(c) for c in HOURLY_MEASURES]
    )
    users = daily_users.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))
    return sums.join(users, "day", "left").select(
        "day",
        *[F.col(c).cast(MONEY if c.endswith("cost") else "long").alias(c) for c in HOURLY_MEASURES],
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
    )


# Usage rows arrive up to this many seconds after the watermark was taken.
LOOK_BACK_SECONDS = 120


def touched_hours(usage: DataFrame, since: Column, tz: str) -> DataFrame:
    """Local hours holding rows created at or after ``since`` (widened to whole hours)."""
    return usage.where(F.col("created_at") >= since).select(local_floor("created_at", "hour", tz).alias("hour_start")).distinct()


def _read_watermark(spark: SparkSession, path: str):
    if not holds_data(spark, path):
        return None
    row = spark.read.schema("watermark timestamp").json(path).first()
    return row["watermark"] if row else None


def refresh_usage_rollups(
    spark: SparkSession, usage: DataFrame, out_root: str, tz: str = DEFAULT_TZ, full: bool = False, arrived: DataFrame | None = None
) -> dict:
    """Incremental refresh of the hourly, daily and active-user tables under ``out_root``.

    Reads the watermark (latest ``created_at`` already folded in) and re-reads
    rows from 120 s before it; ``arrived`` (the rows ingested since the last
    run, whatever their ``created_at``) adds the days that late rows touch.
    Touched local days are recomputed from every usage row in them and their
    partitions overwritten, so a bucket left empty vanishes with its day. The
    new watermark is written last; a stop before it only repeats idempotent work.
    """
    mark_path = os.path.join(out_root, "_watermark")
    mark = None if full else _read_watermark(spark, mark_path)
    with_day = usage.withColumn("_day", local_date("created_at", tz))
    if mark is None:
        days = with_day.select("_day").distinct()
    else:
        since = F.lit(mark - _dt.timedelta(seconds=LOOK_BACK_SECONDS)).cast("timestamp")
        days = with_day.where(F.col("created_at") >= since).select("_day").distinct()
        if arrived is not None:
            days = days.unionByName(arrived.select(local_date("created_at", tz).alias("_day"))).distinct()
    # The number of days in a run is small, whatever their size.
    rebuild_days(with_day.join(F.broadcast(days), "_day", "left_semi").drop("_day"), out_root, [r[0] for r in days.collect() if r[0] is not None], tz)
    newest = usage.agg(F.max("created_at").alias("watermark"))
    if mark is not None:
        newest = newest.select(F.greatest(F.col("watermark"), F.lit(mark).cast("timestamp")).alias("watermark"))
    newest.coalesce(1).write.mode("overwrite").json(mark_path)
    return {"watermark": _read_watermark(spark, mark_path)}


def rebuild_days(usage: DataFrame, out_root: str, days: list[_dt.date], tz: str = DEFAULT_TZ) -> None:
    """Make the hourly and daily tables and both active-user sets of the local ``days`` what ``usage``, the rows of these days, says. Days without rows become empty."""
    # The rows feed four tables; only what these need of them is kept meanwhile.
    usage = usage.select("created_at", "user_id", "input_tokens", "output_tokens", "cache_creation_tokens", "cache_read_tokens", "total_cost", "actual_cost", "duration_ms").persist()
    hourly = usage_hourly(usage, tz).withColumn("day", local_date("hour_start", tz))
    hour_users, day_users = active_user_sets(usage, tz)
    daily = usage_daily(hourly, day_users, tz)
    written = {"hourly": hourly, "hour_users": hour_users.withColumn("day", local_date("hour_start", tz))}
    for name, rows in written.items():
        replace_partitions(rows.hint("rebalance", "day"), os.path.join(out_root, name), "day", days)
    for name, rows in {"day_users": day_users, "daily": daily}.items():
        replace_partitions(rows.withColumn("d", F.col("day")).hint("rebalance", "d"), os.path.join(out_root, name), "d", days)
    usage.unpersist()


def backfill_usage_rollups(spark: SparkSession, usage: DataFrame, out_root: str, days: list, tz: str = DEFAULT_TZ) -> None:
    """Rebuild the given local days one at a time (bounded work per step), leaving the watermark alone."""
    for day in days:
        day = _dt.date.fromisoformat(str(day))
        rebuild_days(usage.where(local_date("created_at", tz) == F.lit(day)), out_root, [day], tz)


def _ops_usage(usage: DataFrame, groups: DataFrame) -> DataFrame:
    g = bounded_broadcast(groups.select(F.col("id").alias("group_id"), F.col("platform")))
    return usage.join(g, "group_id").select(
        F.date_trunc("hour", "created_at").alias("hour_start"),
        "platform",
        "group_id",
        F.lit(1).alias("s"),
        F.lit(0).alias("e"),
        F.lit(0).alias("bl"),
        F.lit(0).alias("up"),
        tokens().alias("tokens"),
        "duration_ms",
    )


def _ops_errors(errors: DataFrame) -> DataFrame:
    real = error_status() >= 400
    provider = (F.col("error_owner") == "provider") & ~F.col("is_business_limited")
    return errors.where(~F.col("is_count_tokens")).select(
        F.date_trunc("hour", "created_at").alias("hour_start"),
        F.coalesce("platform", F.lit("unknown")).alias("platform"),
        "group_id",
        F.lit(0).alias("s"),
        real.cast("int").alias("e"),
        (real & F.col("is_business_limited")).cast("int").alias("bl"),
        (provider & ~effective_status().isin(429, 529)).cast("int").alias("up"),
        F.lit(0).cast("long").alias("tokens"),
        F.lit(None).cast("int").alias("duration_ms"),
    )


def ops_hourly(usage: DataFrame, errors: DataFrame, groups: DataFrame, sketch: bool = False) -> DataFrame:
    """Ops metrics per hour at three levels (hour, + platform, + group) in one Expand and one shuffle.

    ``sketch`` adds ``durations``, from which the percentiles of any number of hours together can be told closely.
    """
    both = _ops_usage(usage, groups).unionByName(_ops_errors(errors))
    agg = both.groupingSets(
        [["hour_start"], ["hour_start", "platform"], ["hour_start", "platform", "group_id"]], "hour_start", "platform", "group_id"
    ).agg(
        F.grouping_id("hour_start", "platform", "group_id").alias("_g"),
        F.sum("s").cast("long").alias("success_count"),
        F.sum("e").cast("long").alias("error_count"),
        F.sum("bl").cast("long").alias("business_limited_count"),
        (F.sum("e") - F.sum("bl")).cast("long").alias("sla_error_count"),
        F.sum("up").cast("long").alias("upstream_error_count"),
        F.sum("tokens").cast("long").alias("tokens"),
        F.percentile("duration_ms", [0.5, 0.99]).alias("_p"),
        F.max("duration_ms").cast("long").alias("duration_max"),
        *([F.kll_sketch_agg_bigint(F.col("duration_ms").cast("long")).alias("durations")] if sketch else []),
    )
    level = F.when(F.col("_g") == 3, "hour").when(F.col("_g") == 1, "platform").otherwise("group")
    return (
        agg.withColumn("level", level)
        .where((F.col("level") != "group") | F.col("group_id").isNotNull())
        .select(
            "level",
            "hour_start",
            "platform",
            "group_id",
            "success_count",
            "error_count",
            "business_limited_count",
            "sla_error_count",
            "upstream_error_count",
            "tokens",
            F.col("_p")[0].alias("duration_p50"),
            F.col("_p")[1].alias("duration_p99"),
            "duration_max",
            *(["durations"] if sketch else []),
        )
    )


def refresh_ops_rollups(
    spark: SparkSession, usage: DataFrame, errors: DataFrame, groups: DataFrame, out_root: str, now: _dt.datetime, arrived: DataFrame | None = None, delay_minutes: int = 5
) -> _dt.datetime:
    """Bring the stored hourly and daily ops metrics up to the last hour that ended ``delay_minutes`` before ``now``, and return its end.

    UTC days from the last stored hour on are computed again, and so are the days of the rows in
    ``arrived`` (created_at), which came since the last run. Running it again changes nothing.
    """
    closed = (now - _dt.timedelta(minutes=delay_minutes)).replace(minute=0, second=0, microsecond=0)
    path, end = os.path.join(out_root, "hourly"), F.lit(closed).cast("timestamp")
    stored = spark.read.parquet(path).agg(F.max("day")).first()[0] if holds_data(spark, path) else None
    moments = usage.select("created_at").unionByName(errors.select("created_at")).where(F.col("created_at") < end)
    fresh = (moments if stored is None else moments.where(F.col("created_at") >= F.lit(stored))).select(F.to_date("created_at").alias("day")).distinct()
    if arrived is not None:
        fresh = fresh.unionByName(arrived.select(F.to_date("created_at").alias("day"))).distinct()
    days = [r[0] for r in fresh.collect() if r[0] is not None]
    inside = (F.col("created_at") < end) & F.to_date("created_at").isin(days)
    hourly = ops_hourly(usage.where(inside), errors.where(inside), groups, sketch=True).withColumn("day", F.to_date("hour_start"))
    replace_partitions(hourly.hint("rebalance", "day"), path, "day", days)
    kept = spark.read.schema(hourly.schema).parquet(path).where(F.col("day").isin(days)).drop("day")
    replace_partitions(ops_daily(kept).withColumn("d", F.col("day")).hint("rebalance", "d"), os.path.join(out_root, "daily"), "d", days)
    return closed


def ops_daily(hourly: DataFrame) -> DataFrame:
    """Sums of counts; p50 weighted by successes; p99 and max as maxima (an approximation by design)."""
    w = F.when(F.col("duration_p50").isNotNull(), F.col("success_count"))
    return hourly.groupBy("level", F.to_date("hour_start").alias("day"), "platform", "group_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("success_count", "error_count", "sla_error_count", "tokens")],
        F.try_divide(F.sum(F.col("duration_p50") * w), F.sum(w).cast("double")).alias("duration_p50"),
        F.max("duration_p99").alias("duration_p99"),
        F.max("duration_max").alias("duration_max"),
    )


def merge_overview(parts: DataFrame) -> DataFrame:
    """Metrics of many hours, or parts of hours, together. Percentiles come from the merged sketches: their rank is off by about one in a hundred."""
    merged = parts.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("success_count", "error_count", "business_limited_count", "sla_error_count", "upstream_error_count", "tokens")],
        F.kll_merge_agg_bigint("durations").alias("durations"),
        F.max("duration_max").alias("duration_max"),
    )
    at = lambda rank: F.when(F.col("duration_max").isNotNull(), F.kll_sketch_get_quantile_bigint("durations", F.lit(rank))).cast("double")
    return merged.withColumns({"duration_p50": at(0.5), "duration_p99": at(0.99)}).drop("durations")
