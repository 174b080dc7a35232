"""Streams drained over several micro-batches, with a restart, equal their batch twins."""

import os

import pandas as pd
from pyspark.sql import functions as F
from meterbook.operators import rollups as R
from meterbook.sources.ingest import accepted_usage
from meterbook.streaming import rollups

N_FILES = 4


def _split_table(spark, src, dst_root, name, files):
    """Write ``name`` as ``files`` part files arriving in random order (late rows and copies included)."""
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    folder = os.path.join(dst_root, f"{name}.parquet")
    for i in range(files):
        df.where(F.pmod(F.xxhash64("id", "created_at"), F.lit(files)) == i).coalesce(1).write.mode("append").parquet(folder)
    return df


def _frame(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True).astype(str)


def test_rollup_stream_equals_batch(spark, sf0001, scratch):
    root = os.path.join(scratch, "in")
    usage = _split_table(spark, sf0001, root, "usage_logs", N_FILES)
    got = rollups.stream_rollups(spark, root, max_files_per_trigger=1, folder=os.path.join(scratch, "roll"))
    want = R.usage_hourly(accepted_usage(usage), "Asia/Shanghai")
    pd.testing.assert_frame_equal(_frame(got, "hour_start"), _frame(want.select(*got.columns), "hour_start"))


def test_alert_episode_stream_equals_batch(spark, sf001, scratch):
    from meterbook.operators import alerts as A
    from meterbook.plans import alert_jobs
    from meterbook.streaming import alerts as W

    metrics = alert_jobs.alert_metrics(spark, sf001)
    src = os.path.join(scratch, "metrics")
    chunk = F.floor((F.unix_seconds("minute_end") - 1 - F.lit(1743292800)) / 21600)
    for c in range(4):
        metrics.where(chunk == c).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(metrics.schema).option("maxFilesPerTrigger", 1).parquet(src)
    folder = os.path.join(scratch, "episodes")
    W.start_alert_episodes(spark, stream, folder).awaitTermination()
    got = W.read_episodes(spark, folder)
    want = A.alert_episodes(metrics)
    pd.testing.assert_frame_equal(_frame(got, ["rule_id", "fired_at"]), _frame(want, ["rule_id", "fired_at"]))


def test_session_stream_equals_batch(spark, sf0001, scratch):
    from meterbook.operators.alerts import traffic_sessions
    from meterbook.streaming import sessions

    root = os.path.join(scratch, "in")
    usage = _split_table(spark, sf0001, root, "usage_logs", N_FILES)
    got = sessions.stream_sessions(spark, root, max_files_per_trigger=1, folder=os.path.join(scratch, "sess"))
    want = traffic_sessions(accepted_usage(usage), ["account_id", "api_key_id"])
    key = ["account_id", "api_key_id", "session_start"]
    pd.testing.assert_frame_equal(_frame(got, key), _frame(want.select(*got.columns), key))


def test_minute_metric_stream_equals_batch(spark, sf0001, scratch):
    from meterbook.streaming.rollups import minute_metrics, stream_minute_metrics

    root = os.path.join(scratch, "in")
    usage = _split_table(spark, sf0001, root, "usage_logs", N_FILES)
    errors = _split_table(spark, sf0001, root, "error_logs", N_FILES)
    got = stream_minute_metrics(spark, root, max_files_per_trigger=1, folder=os.path.join(scratch, "minutes"))
    want = minute_metrics(accepted_usage(usage), errors)
    pd.testing.assert_frame_equal(_frame(got, "window_start"), _frame(want.select(*got.columns), "window_start"))


def test_request_keys_are_kept_by_spark_and_copies_are_new_once(spark, scratch):
    from meterbook.sources.schemas import SCHEMAS
    from meterbook.streaming.common import accept_stream, latest_labels
    from tests.rows import frame

    first = [
        {"id": 5, "request_id": "a", "created_at": "2025-01-02 00:00:05", "input_tokens": 1},
        {"id": 6, "request_id": None, "created_at": "2025-01-02 00:00:06"},
    ]
    # Copies of both rows, an earlier request of the same key, and one that was charged otherwise.
    second = [*first, {"id": 4, "request_id": " a", "created_at": "2025-01-02 00:00:04", "input_tokens": 1}, {"id": 7, "request_id": "a", "created_at": "2025-01-02 00:00:07"}]
    src, out = os.path.join(scratch, "usage"), os.path.join(scratch, "labels")
    os.makedirs(src)
    labels = accept_stream(spark.readStream.schema(SCHEMAS["usage_logs"]).parquet(src), ["input_tokens"])
    # A Python call for each key would take longer than all other work.
    plan = labels._jdf.queryExecution().analyzed().toString()
    assert "Pandas" not in plan and "Python" not in plan

    def sink(batch, batch_id):
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out)

    for rows in (first, second):
        frame(spark, "usage_logs", rows).coalesce(1).write.mode("append").parquet(src)
        labels.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start().awaitTermination()
    events = spark.read.parquet(out)
    assert {r["id"]: r["status"] for r in latest_labels(events).collect()} == {4: "applied", 5: "duplicate", 6: "rejected", 7: "conflict"}
    assert sorted((r["id"], r["batch_id"], r["input_tokens"]) for r in events.where("is_new").collect()) == [(4, 1, 1), (5, 0, 1), (6, 0, 0), (7, 1, 0)]


def test_staged_rows_of_a_day_lie_in_one_file(spark, sf0001, scratch):
    for job, folder, tables in ((rollups.stream_rollups, "roll", ["rows", "labels", "hourly"]), (rollups.stream_minute_metrics, "minutes", ["errors", "minutes"])):
        job(spark, sf0001, folder=os.path.join(scratch, folder))
        for table in tables:
            files = spark.read.parquet(os.path.join(scratch, folder, table)).select(F.input_file_name().alias("f"), "bucket").distinct()
            assert files.groupBy("bucket").count().where("count > 1").count() == 0, table


def test_staged_charges_of_a_user_group_lie_in_one_file(spark, sf0001, scratch):
    from meterbook.streaming.quota import stream_quota_events

    stream_quota_events(spark, sf0001, folder=scratch)
    for table in ("rows", "labels", "orders", "latest"):
        files = spark.read.parquet(os.path.join(scratch, table)).select(F.input_file_name().alias("f"), "part").distinct()
        assert files.groupBy("part").count().where("count > 1").count() == 0, table
