"""Usage report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.measures import DEFAULT_TZ, local_midnight, ts
from meterbook.operators import customers
from meterbook.operators import usage as U
from meterbook.plans.common import accepted, accepted_between, tables


def spending_ranking(spark: SparkSession, root: str, start="2025-03-01", end="2025-04-01", n=12) -> DataFrame:
    """Top users by charged cost in [start, end) UTC, with totals over all users."""
    t = tables(spark, root)
    usage = accepted_between(t, ts(start), ts(end))
    return U.spending_ranking(usage, t.app_users, n=n)


def usage_totals(spark: SparkSession, root: str) -> DataFrame:
    return U.usage_totals(accepted(tables(spark, root)))


def usage_trend(spark: SparkSession, root: str, tz=DEFAULT_TZ) -> DataFrame:
    return U.usage_trend(accepted(tables(spark, root)), tz)


def model_stats(spark: SparkSession, root: str) -> DataFrame:
    return U.model_stats(accepted(tables(spark, root)))


def group_stats(spark: SparkSession, root: str, today="2025-03-31", tz=DEFAULT_TZ) -> DataFrame:
    t = tables(spark, root)
    return U.group_stats(accepted(t), t.plan_groups, F.lit(today).cast("date"), tz)


def endpoint_stats(spark: SparkSession, root: str) -> DataFrame:
    return U.endpoint_stats(accepted(tables(spark, root)))


def user_breakdown(spark: SparkSession, root: str, n=10) -> DataFrame:
    t = tables(spark, root)
    return U.user_breakdown(accepted(t), t.app_users, "group_id", n)


def top_n_trend(spark: SparkSession, root: str, start="2025-03-01", end="2025-04-01", tz=DEFAULT_TZ, n=5) -> DataFrame:
    t = tables(spark, root)
    lo = F.to_utc_timestamp(F.lit(start).cast("timestamp"), tz)
    hi = F.to_utc_timestamp(F.lit(end).cast("timestamp"), tz)
    return U.top_n_trend(accepted_between(t, lo, hi), tz, "api_key_id", n)


def period_costs(spark: SparkSession, root: str, now="2025-03-31 12:00", days=30, tz=DEFAULT_TZ) -> DataFrame:
    t = tables(spark, root)
    at = ts(now)
    return U.period_costs(accepted(t), t.app_users, at - F.make_dt_interval(days=F.lit(days)), at, tz)


def account_window_stats(spark: SparkSession, root: str, now="2025-03-31 12:00", tz=DEFAULT_TZ) -> DataFrame:
    """Per supplier account: since local midnight ('today') and since its rate-limit start ('limit')."""
    t = tables(spark, root)
    at = ts(now)
    accounts = t.upstream_accounts
    windows = accounts.select(
        F.col("id").alias("account_id"), F.lit("today").alias("window"), local_midnight(at, tz).alias("start")
    ).unionByName(
        accounts.where(F.col("rate_limited_at").isNotNull() & (F.col("rate_limited_at") <= at)).select(
            F.col("id").alias("account_id"), F.lit("limit").alias("window"), F.col("rate_limited_at").alias("start")
        )
    )
    return U.account_window_stats(accepted(t), windows, at)


def account_report(spark: SparkSession, root: str, start="2025-03-01", end="2025-04-01", today="2025-03-31", tz=DEFAULT_TZ) -> DataFrame:
    t = tables(spark, root)
    lo = F.to_utc_timestamp(F.lit(start).cast("timestamp"), tz)
    hi = F.to_utc_timestamp(F.lit(end).cast("timestamp"), tz)
    return U.account_report(accepted_between(t, lo, hi), F.lit(today).cast("date"), tz)


def dashboard_snapshot(spark: SparkSession, root: str, start="2025-03-01", now="2025-03-31 12:30", tz=DEFAULT_TZ) -> DataFrame:
    t = tables(spark, root)
    lo = F.to_utc_timestamp(F.lit(start).cast("timestamp"), tz)
    return U.dashboard_snapshot(accepted(t), lo, ts(now), tz)


def entity_census(spark: SparkSession, root: str, now="2025-03-31") -> DataFrame:
    t = tables(spark, root)
    return U.entity_census(t.app_users, t.api_keys, t.upstream_accounts, ts(now))


def recent_rates(spark: SparkSession, root: str, now="2025-03-31 12:00") -> DataFrame:
    return U.recent_rates(accepted(tables(spark, root)), ts(now))


def last_activity(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return U.last_activity(t.usage_logs, t.app_users)


def group_margin(spark: SparkSession, root: str, tz=DEFAULT_TZ) -> DataFrame:
    t = tables(spark, root)
    return U.group_margin(accepted(t), t.plan_groups, tz)


def customer_cohorts(spark: SparkSession, root: str, months=("2025-01", "2025-02", "2025-03")) -> DataFrame:
    """Retention and revenue by sign-up month."""
    t = tables(spark, root)
    return customers.customer_cohorts(t.app_users, accepted(t), t.payment_orders, list(months))
