"""Minute metrics and the hourly usage rollup, kept current from the streams.

Each micro-batch stages its newly seen rows and label events partitioned by
day (and batch id, so a replay overwrites its own files), then recomputes
exactly the days it touched from everything staged for them. A late row
touches its own old day; a day whose rows all lost their key is written
as a zero tombstone and hidden from readers. Drained, the tables equal the
batch computation over the whole log.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.errors import classify_errors, error_status, failover_attempts
from meterbook.functions.measures import DEFAULT_TZ, tokens
from meterbook.operators import rollups as R
from meterbook.streaming.common import ACCEPTED_STATUSES, accept_stream, latest_labels, overwrite_partitions, read_or_empty, run_folder, stream_table

ROLLUP_PAYLOAD = [
    "user_id",
    "input_tokens",
    "output_tokens",
    "cache_creation_tokens",
    "cache_read_tokens",
    "total_cost",
    "actual_cost",
    "duration_ms",
    "first_token_ms",
    "created_at",
]


def bucket_key(c: Column, tz: str) -> Column:
    """Staging and recompute unit: the local day holding an instant (partition value ``yyyyMMdd``)."""
    return F.date_format(F.from_utc_timestamp(c, tz), "yyyyMMdd")


def _touched(batch: DataFrame) -> list[str]:
    # One value per day spanned by the micro-batch: bounded by the batch's time span.
    return [r[0] for r in batch.select("bucket").distinct().collect()]


def _accepted_in_buckets(spark: SparkSession, folder: str, buckets: list[str]) -> DataFrame:
    raw = spark.read.parquet(os.path.join(folder, "rows")).where(F.col("bucket").isin(buckets)).dropDuplicates(["id"])
    labels = latest_labels(spark.read.parquet(os.path.join(folder, "labels")).where(F.col("bucket").isin(buckets)))
    ok = labels.where(F.col("status").isin(*ACCEPTED_STATUSES)).select("id")
    return raw.join(ok, "id", "left_semi")


def _stage_usage(batch: DataFrame, batch_id: int, folder: str, tz: str) -> DataFrame:
    b = batch.withColumn("bucket", bucket_key(F.timestamp_micros("created_us"), tz)).withColumn("batch_id", F.lit(batch_id)).persist()
    overwrite_partitions(b.where("is_new").select("id", *ROLLUP_PAYLOAD, "bucket", "batch_id"), os.path.join(folder, "rows"), ["bucket", "batch_id"], gather="bucket")
    overwrite_partitions(b.select("id", "request_id", "api_key_id", "status", "created_us", "bucket", "batch_id"), os.path.join(folder, "labels"), ["bucket", "batch_id"], gather="bucket")
    return b


def start_rollups(spark: SparkSession, usage_stream: DataFrame, folder: str, tz: str = DEFAULT_TZ):
    out = os.path.join(folder, "hourly")

    def sink(batch: DataFrame, batch_id: int) -> None:
        b = _stage_usage(batch, batch_id, folder, tz)
        buckets = _touched(b)
        b.unpersist()
        if not buckets:
            return
        fresh = R.usage_hourly(_accepted_in_buckets(spark, folder, buckets), tz).withColumn("bucket", bucket_key("hour_start", tz))
        spine = spark.createDataFrame([(h,) for h in buckets], "bucket string")
        result = spine.join(fresh, "bucket", "left").withColumn("requests", F.coalesce("requests", F.lit(0)).cast("long"))
        overwrite_partitions(result, out, ["bucket"], gather="bucket")

    return (
        accept_stream(usage_stream, ROLLUP_PAYLOAD)
        .writeStream.outputMode("update").foreachBatch(sink)
        .option("checkpointLocation", os.path.join(folder, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )


HOURLY_COLUMNS = ["hour_start", "requests", "input_tokens", "output_tokens", "cache_creation_tokens", "cache_read_tokens", "total_cost", "actual_cost", "total_duration_ms", "active_users"]


def read_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "hourly")).where(F.col("hour_start").isNotNull()).select(*HOURLY_COLUMNS)


def stream_rollups(spark: SparkSession, root: str, max_files_per_trigger: int | None = None, folder: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Drain the usage stream into the hourly rollup and return it."""
    folder = folder or run_folder(spark, "stream_rollups")
    start_rollups(spark, stream_table(spark, root, "usage_logs", max_files_per_trigger), folder, tz).awaitTermination()
    return read_hourly(spark, folder)


MINUTE_SCHEMA = "window_start timestamp, successes long, errors long, tokens long, duration_p50 double, duration_p99 double, failovers long"


def minute_metrics(usage: DataFrame, errors: DataFrame) -> DataFrame:
    """Batch twin of the minute stream: per UTC minute, successes, SLA-relevant errors, tokens, p50/p99 duration, failovers."""
    u = usage.select(
        F.date_trunc("minute", "created_at").alias("window_start"), F.lit(1).alias("s"), F.lit(0).alias("e"), tokens().alias("t"), "duration_ms", F.lit(0).cast("long").alias("f")
    )
    e = errors.select(
        F.date_trunc("minute", "created_at").alias("window_start"),
        F.lit(0).alias("s"),
        (~F.col("is_count_tokens") & (error_status() >= 400)).cast("int").alias("e"),
        F.lit(0).cast("long").alias("t"),
        F.lit(None).cast("int").alias("duration_ms"),
        failover_attempts().alias("f"),
    )
    return u.unionByName(e).groupBy("window_start").agg(
        F.sum("s").cast("long").alias("successes"),
        F.sum("e").cast("long").alias("errors"),
        F.sum("t").cast("long").alias("tokens"),
        F.percentile("duration_ms", [0.5, 0.99]).alias("_p"),
        F.sum("f").cast("long").alias("failovers"),
    ).select("window_start", "successes", "errors", "tokens", F.col("_p")[0].alias("duration_p50"), F.col("_p")[1].alias("duration_p99"), "failovers")


def start_minute_metrics(spark: SparkSession, usage_stream: DataFrame, error_stream: DataFrame, folder: str):
    out = os.path.join(folder, "minutes")
    err_path = os.path.join(folder, "errors")
    lock = {}

    def recompute(buckets: list[str]) -> None:
        if not buckets:
            return
        usage = _accepted_in_buckets(spark, folder, buckets)
        errors = read_or_empty(spark, err_path, "id long, created_at timestamp, is_count_tokens boolean, status_code int, upstream_errors array<struct<at_unix_ms: bigint, account_id: bigint, upstream_status_code: int, kind: string, message: string>>, bucket string, batch_id long")
        errors = errors.where(F.col("bucket").isin(buckets)).dropDuplicates(["id"])
        fresh = minute_metrics(usage, errors).withColumn("bucket", bucket_key("window_start", "UTC"))
        spine = spark.createDataFrame([(h,) for h in buckets], "bucket string")
        result = spine.join(fresh, "bucket", "left").withColumn("successes", F.coalesce("successes", F.lit(0)).cast("long")).withColumn(
            "errors", F.coalesce("errors", F.lit(0)).cast("long")
        )
        overwrite_partitions(result, out, ["bucket"], gather="bucket")

    def usage_sink(batch: DataFrame, batch_id: int) -> None:
        b = _stage_usage(batch, batch_id, folder, "UTC")
        buckets = _touched(b)
        b.unpersist()
        lock.setdefault("usage", set()).update(buckets)
        recompute(buckets)

    def error_sink(batch: DataFrame, batch_id: int) -> None:
        b = batch.select("id", "created_at", "is_count_tokens", "status_code", "upstream_errors").withColumn("bucket", bucket_key("created_at", "UTC")).withColumn(
            "batch_id", F.lit(batch_id)
        )
        overwrite_partitions(b, err_path, ["bucket", "batch_id"], gather="bucket")
        recompute(_touched(b))

    q_usage = (
        accept_stream(usage_stream, ROLLUP_PAYLOAD)
        .writeStream.outputMode("update").foreachBatch(usage_sink)
        .option("checkpointLocation", os.path.join(folder, "ckpt_usage"))
        .trigger(availableNow=True)
        .start()
    )
    q_usage.awaitTermination()
    q_err = error_stream.writeStream.foreachBatch(error_sink).option("checkpointLocation", os.path.join(folder, "ckpt_errors")).trigger(availableNow=True).start()
    return [q_usage, q_err]


def read_minutes(spark: SparkSession, folder: str) -> DataFrame:
    m = spark.read.parquet(os.path.join(folder, "minutes"))
    # Days recomputed to nothing leave one tombstone row with a null minute.
    return m.where(F.col("window_start").isNotNull()).select(
        "window_start", "successes", "errors", "tokens", "duration_p50", "duration_p99", "failovers"
    )


def stream_minute_metrics(spark: SparkSession, root: str, max_files_per_trigger: int | None = None, folder: str | None = None) -> DataFrame:
    """Drain both streams into the minute table and return it."""
    folder = folder or run_folder(spark, "stream_minute_metrics")
    for q in start_minute_metrics(
        spark, stream_table(spark, root, "usage_logs", max_files_per_trigger), stream_table(spark, root, "error_logs", max_files_per_trigger), folder
    ):
        q.awaitTermination()
    return read_minutes(spark, folder)
