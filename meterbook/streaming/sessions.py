"""Traffic sessions per (account, key) kept current from the usage stream.

Accepted rows are staged by (account, key) bucket and batch id; after each
micro-batch the sessions of the touched buckets are rebuilt from everything
staged for them with the batch operator, because a late row can join or
split sessions anywhere in a key's history. Drained, the table equals the
batch sessions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.operators.alerts import traffic_sessions
from meterbook.streaming.common import ACCEPTED_STATUSES, accept_stream, latest_labels, overwrite_partitions, read_or_empty, run_folder, stream_table

KEY_BUCKETS = 64
ROW_COLUMNS = "id long, account_id long, api_key_id long, created_at timestamp, part long, batch_id long"
LABEL_COLUMNS = "id long, request_id string, api_key_id long, status string, created_us long, part long, batch_id long"
SESSION_COLUMNS = ["account_id", "api_key_id", "session_start", "session_end", "requests"]


def start_sessions(spark: SparkSession, usage_stream: DataFrame, folder: str, idle_minutes: int = 5):
    rows_p, labels_p, out = (os.path.join(folder, n) for n in ("rows", "labels", "sessions"))
    part = F.pmod(F.xxhash64("account_id", "api_key_id"), F.lit(KEY_BUCKETS))

    def sink(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        overwrite_partitions(b.where("is_new").select("id", "account_id", "api_key_id", "created_at", "part", "batch_id"), rows_p, ["part", "batch_id"], gather="part")
        overwrite_partitions(b.select("id", "request_id", "api_key_id", "status", "created_us", "part", "batch_id"), labels_p, ["part", "batch_id"], gather="part")
        parts = [r[0] for r in b.select("part").distinct().collect()]
        b.unpersist()
        if not parts:
            return
        rows = read_or_empty(spark, rows_p, ROW_COLUMNS).where(F.col("part").isin(parts)).dropDuplicates(["id"])
        ok = latest_labels(read_or_empty(spark, labels_p, LABEL_COLUMNS).where(F.col("part").isin(parts))).where(F.col("status").isin(*ACCEPTED_STATUSES)).select("id")
        sessions = traffic_sessions(rows.join(ok, "id", "left_semi"), ["account_id", "api_key_id"], idle_minutes).withColumn("part", part)
        spine = spark.createDataFrame([(p,) for p in parts], "part long")
        overwrite_partitions(spine.join(sessions, "part", "left"), out, ["part"], gather="part")

    return (
        accept_stream(usage_stream, ["account_id", "created_at"], part)
        .writeStream.outputMode("update").foreachBatch(sink)
        .option("checkpointLocation", os.path.join(folder, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "sessions")).where(F.col("session_start").isNotNull()).select(*SESSION_COLUMNS)


def stream_sessions(spark: SparkSession, root: str, max_files_per_trigger: int | None = None, folder: str | None = None) -> DataFrame:
    folder = folder or run_folder(spark, "stream_sessions")
    start_sessions(spark, stream_table(spark, root, "usage_logs", max_files_per_trigger), folder).awaitTermination()
    return read_sessions(spark, folder)
