"""Service-health jobs over usage, error and probe logs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.functions.errors import classify_errors
from meterbook.functions.measures import in_range, ts
from meterbook.operators import error_rules
from meterbook.operators import health as H
from meterbook.plans.common import accepted, accepted_between, tables
from meterbook.sources.ingest import ingest_errors


def _epoch(text: str) -> int:
    return int(_dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc).timestamp())


def classified_errors(t) -> DataFrame:
    return classify_errors(t.error_logs)


def ingest_error_logs(spark: SparkSession, root: str) -> DataFrame:
    """Classified error rows with their UTC log date (what the append writes)."""
    e = ingest_errors(tables(spark, root).error_logs)
    return e.select(
        "id",
        "error_type",
        F.col("error_phase").alias("phase"),
        F.col("error_owner").alias("owner"),
        "is_business_limited",
        "error_code",
        "log_date",
    )


def sla_overview(spark: SparkSession, root: str, start="2025-03-01", end="2025-04-01") -> DataFrame:
    t = tables(spark, root)
    lo, hi = ts(start), ts(end)
    usage = H.usage_platform(accepted_between(t, lo, hi), t.plan_groups)
    errors = classified_errors(t).where(in_range("created_at", lo, hi))
    return H.sla_overview(usage, errors)


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return H.latency_percentiles(accepted(tables(spark, root)))


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return H.latency_percentiles_approx(accepted(tables(spark, root)))


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return H.latency_histogram(accepted(tables(spark, root)))


def traffic_rates(spark: SparkSession, root: str, start="2025-03-30", end="2025-03-31") -> DataFrame:
    t = tables(spark, root)
    return H.traffic_rates(accepted(t), t.error_logs, ts(start), ts(end), _epoch(end) - _epoch(start))


def throughput_trend(spark: SparkSession, root: str, start="2025-03-29", end="2025-03-31") -> DataFrame:
    t = tables(spark, root)
    return H.throughput_trend(accepted(t), t.error_logs, _epoch(start), _epoch(end))


def failover_counts(spark: SparkSession, root: str) -> DataFrame:
    return H.failover_counts(tables(spark, root).error_logs)


def traffic_breakdown(spark: SparkSession, root: str, n=10) -> DataFrame:
    t = tables(spark, root)
    return H.traffic_breakdown(H.usage_platform(accepted(t), t.plan_groups), classified_errors(t), n)


def error_trend(spark: SparkSession, root: str, start="2025-03-24", end="2025-03-31") -> DataFrame:
    t = tables(spark, root)
    return H.error_trend(classified_errors(t), _epoch(start), _epoch(end))


def error_distribution(spark: SparkSession, root: str, start="2025-03-01", end="2025-04-01", n=20) -> DataFrame:
    t = tables(spark, root)
    return H.error_distribution(classified_errors(t).where(in_range("created_at", ts(start), ts(end))), n)


def generation_speed(spark: SparkSession, root: str, prefix="gpt", n=20) -> DataFrame:
    return H.generation_speed(accepted(tables(spark, root)), prefix, n)


def correlate_errors(spark: SparkSession, root: str) -> DataFrame:
    return H.correlate_errors(classified_errors(tables(spark, root)))


def health_score(spark: SparkSession, root: str, start_day="2025-03-01", days=31) -> DataFrame:
    t = tables(spark, root)
    lo = ts(start_day)
    hi = lo + F.make_dt_interval(days=F.lit(days))
    return H.daily_health(
        accepted_between(t, lo, hi), classified_errors(t).where(in_range("created_at", lo, hi)), start_day, days
    )


def account_availability(spark: SparkSession, root: str, now="2025-02-15") -> DataFrame:
    return H.account_availability(tables(spark, root).upstream_accounts, ts(now))


def probe_availability(spark: SparkSession, root: str, now="2025-04-01") -> DataFrame:
    return H.probe_availability(tables(spark, root).probe_history, ts(now))


def probe_timeline(spark: SparkSession, root: str, n=5) -> DataFrame:
    return H.probe_timeline(tables(spark, root).probe_history, n)


def probe_daily(spark: SparkSession, root: str) -> DataFrame:
    return H.probe_daily(tables(spark, root).probe_history)


def platform_daily_report(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return H.platform_daily(H.usage_platform(accepted(t), t.plan_groups), classified_errors(t))


def ops_digest(spark: SparkSession, root: str, start="2025-03-01", end="2025-04-01", period="day", min_errors=5, now="2025-04-01") -> DataFrame:
    """Scheduled digest per period as rows (period_start, section, key, value):
    overview counts and rates, latency percentiles, all error types of periods
    with at least ``min_errors`` errors, and account health at report time.
    """
    t = tables(spark, root)
    lo, hi = ts(start), ts(end)
    usage = H.usage_platform(accepted_between(t, lo, hi), t.plan_groups)
    errors = classified_errors(t).where(in_range("created_at", lo, hi))
    def bucket(c):
        return F.date_trunc(period, c)

    sla = H.sla_errors_frame(errors)
    counts = usage.select(bucket("created_at").alias("p"), F.lit(1).alias("s"), F.lit(0).alias("e"), "duration_ms").unionByName(
        sla.select(bucket("created_at").alias("p"), F.lit(0).alias("s"), (~F.col("is_business_limited")).cast("int").alias("e"), F.lit(None).cast("int").alias("duration_ms"))
    ).groupBy("p").agg(
        F.sum("s").alias("successes"), F.sum("e").alias("sla_errors"), F.percentile("duration_ms", [0.5, 0.99]).alias("_lat")
    )
    den = F.col("successes") + F.col("sla_errors")
    overview = counts.select(
        F.col("p").alias("period_start"),
        F.explode(
            F.array(
                F.struct(F.lit("overview").alias("section"), F.lit("successes").alias("key"), F.col("successes").cast("double").alias("value")),
                F.struct(F.lit("overview").alias("section"), F.lit("sla_errors").alias("key"), F.col("sla_errors").cast("double").alias("value")),
                F.struct(F.lit("overview").alias("section"), F.lit("sla").alias("key"), H.rate4(F.col("successes"), den).alias("value")),
                F.struct(F.lit("latency").alias("section"), F.lit("duration_p50").alias("key"), F.col("_lat")[0].alias("value")),
                F.struct(F.lit("latency").alias("section"), F.lit("duration_p99").alias("key"), F.col("_lat")[1].alias("value")),
            )
        ).alias("r"),
    ).select("period_start", "r.*")
    digest = (
        sla.groupBy(bucket("created_at").alias("period_start"), F.col("error_type").alias("key"))
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .withColumn("_all", F.sum("value").over(Window.partitionBy("period_start")))
        .where(F.col("_all") >= min_errors)
        .select("period_start", F.lit("error_digest").alias("section"), "key", "value")
    )
    health = (
        H.account_availability(t.upstream_accounts, ts(now))
        .where(F.col("group_id").isNull())
        .select(
            F.lit(None).cast("timestamp").alias("period_start"),
            F.explode(
                F.array(*[F.struct(F.lit("account_health").alias("section"), F.concat(F.col("platform"), F.lit(f":{c}")).alias("key"), F.col(c).cast("double").alias("value")) for c in ("total", "available", "rate_limited", "overloaded", "error")])
            ).alias("r"),
        )
        .select("period_start", "r.*")
    )
    return overview.unionByName(digest).unionByName(health)


def tag_errors(spark: SparkSession, root: str) -> DataFrame:
    """The pass-through rule that governs each logged error."""
    t = tables(spark, root)
    return error_rules.tag_errors(t.error_logs, t.error_rules)
