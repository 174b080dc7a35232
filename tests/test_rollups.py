"""Hourly and daily rollups: the worked example, and incremental refresh converging to a full rebuild."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from meterbook.operators import rollups as R
from meterbook.sources.ingest import accepted_usage

from tests.rows import frame


def test_hourly_rollup_worked_example(spark):
    rows = [
        {"id": 1, "user_id": 1, "input_tokens": 10, "output_tokens": 20, "cache_creation_tokens": 2, "cache_read_tokens": 1, "total_cost": "1.0", "actual_cost": "0.9", "duration_ms": 100, "created_at": "2025-01-01 02:05:00"},
        {"id": 2, "user_id": 1, "input_tokens": 5, "output_tokens": 5, "total_cost": "0.5", "actual_cost": "0.5", "duration_ms": 200, "created_at": "2025-01-01 02:20:00"},
        {"id": 3, "user_id": 2, "input_tokens": 7, "output_tokens": 8, "total_cost": "0.7", "actual_cost": "0.7", "duration_ms": 150, "created_at": "2025-01-01 03:10:00"},
    ]
    out = {r["hour_start"].hour: r for r in R.usage_hourly(frame(spark, "usage_logs", rows), "UTC").collect()}
    a, b = out[2], out[3]
    assert (a["requests"], a["input_tokens"], a["output_tokens"], a["total_cost"], a["actual_cost"], a["total_duration_ms"], a["active_users"]) == (2, 15, 25, Decimal("1.5"), Decimal("1.4"), 300, 1)
    assert (b["requests"], b["input_tokens"], b["output_tokens"], b["total_cost"], b["total_duration_ms"], b["active_users"]) == (1, 7, 8, Decimal("0.7"), 150, 1)


def test_daily_users_come_from_the_day_set(spark):
    rows = [{"id": i, "user_id": 1, "created_at": f"2025-01-01 {h:02d}:00:00"} for i, h in enumerate((1, 5, 9))]
    usage = frame(spark, "usage_logs", rows)
    _, days = R.active_user_sets(usage, "UTC")
    d = R.usage_daily(R.usage_hourly(usage, "UTC"), days, "UTC").first()
    assert d["requests"] == 3 and d["active_users"] == 1


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*R.HOURLY_MEASURES, "hour_start", "active_users").collect())


def test_incremental_refresh_equals_full_rebuild_with_late_rows_and_reruns(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "usage_logs.parquet"))
    usage = accepted_usage(raw).drop("log_date", "effective_request_type").persist()
    cut = usage.agg(F.percentile_approx(F.unix_micros("created_at"), 0.7)).first()[0]
    late = F.pmod(F.col("id"), F.lit(9)) == 0
    first = usage.where((F.unix_micros("created_at") <= cut) & ~late)
    out = os.path.join(scratch, "rollups")
    R.refresh_usage_rollups(spark, first, out)
    # Rows after the cut arrive next, together with late rows from before the cut.
    arrived = usage.where((F.unix_micros("created_at") > cut) | late)
    R.refresh_usage_rollups(spark, usage, out, arrived=arrived)
    R.refresh_usage_rollups(spark, usage, out, arrived=arrived)
    stored = spark.read.parquet(os.path.join(out, "hourly")).drop("day")
    assert _sorted(stored) == _sorted(R.usage_hourly(usage, "Asia/Shanghai"))
    daily = spark.read.parquet(os.path.join(out, "daily")).drop("d")
    _, day_users = R.active_user_sets(usage, "Asia/Shanghai")
    want = R.usage_daily(R.usage_hourly(usage, "Asia/Shanghai"), day_users, "Asia/Shanghai")
    assert sorted(tuple(r) for r in daily.select(*want.columns).collect()) == sorted(tuple(r) for r in want.collect())


def test_daily_users_ignore_rows_without_a_user(spark):
    usage = frame(
        spark,
        "usage_logs",
        [
            {"id": 1, "request_id": "a", "user_id": 7, "created_at": "2025-01-01 01:00:00"},
            {"id": 2, "request_id": "b", "user_id": None, "created_at": "2025-01-01 02:00:00"},
            {"id": 3, "request_id": "c", "user_id": 7, "created_at": "2025-01-01 03:00:00"},
        ],
    )
    _, day_users = R.active_user_sets(usage, "UTC")
    daily = R.usage_daily(R.usage_hourly(usage, "UTC"), day_users, "UTC").collect()
    assert [(r["requests"], r["active_users"]) for r in daily] == [(3, 1)]


def test_overview_merges_stored_hours_with_raw_edges(spark, sf001, scratch):
    from meterbook.functions.errors import classify_errors
    from meterbook.functions.measures import in_range, ts
    from meterbook.plans import rollup_jobs
    from meterbook.plans.common import accepted, tables

    t = tables(spark, sf001)
    # The first call stores the hours up to February; the second goes on from there.
    rollup_jobs.overview_from_rollups(spark, sf001, "2025-02-01", "2025-02-02", "2025-02-20 12:04", scratch).collect()
    start, end = "2025-02-10 06:30", "2025-03-20 18:45"
    got = rollup_jobs.overview_from_rollups(spark, sf001, start, end, "2025-03-20 18:50", scratch).first()
    inside = in_range("created_at", ts(start), ts(end))
    usage, errors = accepted(t).where(inside), classify_errors(t.error_logs).where(inside)
    want = R.ops_hourly(usage.withColumn("created_at", ts(start)), errors.withColumn("created_at", ts(start)), t.plan_groups).where("level = 'hour'").first()
    for name in ("success_count", "error_count", "business_limited_count", "sla_error_count", "upstream_error_count", "tokens", "duration_max"):
        assert got[name] == want[name]
    durations = usage.join(t.plan_groups.select(F.col("id").alias("group_id")), "group_id").where("duration_ms IS NOT NULL")
    for name, rank in (("duration_p50", 0.5), ("duration_p99", 0.99)):
        below = durations.agg(F.avg((F.col("duration_ms") <= got[name]).cast("int"))).first()[0]
        assert abs(below - rank) < 0.02
    stored = spark.read.parquet(scratch + "/hourly")
    assert stored.groupBy("level", "hour_start", "platform", "group_id").count().where("count > 1").count() == 0
    assert spark.read.parquet(scratch + "/daily").where("level = 'hour'").count() == stored.select("day").distinct().count()
