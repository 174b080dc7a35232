"""Search, timeline and segmentation jobs with the product's default filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.errors import classify_errors
from meterbook.functions.measures import in_range, ts
from meterbook.operators import search as S
from meterbook.plans.common import accepted, accepted_between, tables
from meterbook.sources.system_logs import index_system_logs
from meterbook.sources.system_logs import search_system_logs as search_index


def search_usage(spark: SparkSession, root: str, user_id=1, start="2025-03-01", end="2025-04-01", request_type=2, model="orca-mid-3", page_no=2, size=20) -> DataFrame:
    t = tables(spark, root)
    cond = (
        (F.col("user_id") == user_id)
        & (F.col("effective_request_type") == request_type)
        & (F.col("model") == model)
    )
    usage = accepted_between(t, ts(start), ts(end), cond)
    return S.search_usage(usage, t.app_users, t.api_keys, t.upstream_accounts, t.plan_groups, F.lit(True), page_no, size)


def search_errors(spark: SparkSession, root: str, statuses=(429, 529), owner="provider", text="rate", start="2025-03-01", end="2025-04-01", email_suffix=".example") -> DataFrame:
    t = tables(spark, root)
    cond = (
        F.col("status_code").isin(*statuses)
        & (F.col("error_owner") == owner)
        & F.coalesce(F.lower("error_message").contains(text.lower()), F.lit(False))
        & in_range("created_at", ts(start), ts(end))
    )
    return S.search_errors(classify_errors(t.error_logs), t.app_users, cond, email_suffix)


def search_moderation_logs(spark: SparkSession, root: str, start="2025-03-01", end="2025-03-31", text="cobalt") -> DataFrame:
    t = tables(spark, root)
    cond = (
        F.col("flagged")
        & (F.col("created_at") >= ts(start))
        & (F.col("created_at") <= ts(end))
        & F.coalesce(F.lower("input_excerpt").contains(text.lower()), F.lit(False))
    )
    return S.search_moderation(t.moderation_logs, cond)


def search_system_logs(spark: SparkSession, root: str, level="error", start="2025-02-01", end="2025-04-01", text="cobalt") -> DataFrame:
    """The newest matches among the service's own log events."""
    return search_index(index_system_logs(tables(spark, root).system_events), level, ts(start), ts(end), text)


def request_timeline(spark: SparkSession, root: str, user_id=1, start="2025-03-15", end="2025-03-16") -> DataFrame:
    t = tables(spark, root)
    own = F.col("user_id") == user_id
    errors = t.error_logs.where(own & in_range("created_at", ts(start), ts(end)))
    return S.request_timeline(accepted_between(t, ts(start), ts(end), own), errors, t.plan_groups, t.upstream_accounts)


def users_by_attributes(spark: SparkSession, root: str, conditions=(("email", "mail3"), ("username", "er"))) -> DataFrame:
    return S.users_by_attributes(tables(spark, root).app_users, list(conditions))


# Default audience: well-funded subscribers of groups 17 or 18, or nearly empty balances; the third group is empty.
DEFAULT_AUDIENCE = [[{"balance": (">=", 100)}, {"subscribed_to": [17, 18]}], [{"balance": ("<", 5)}], []]


def audience_segments(spark: SparkSession, root: str, now="2025-02-01", rules=None) -> DataFrame:
    t = tables(spark, root)
    return S.audience(t.app_users, t.user_subscriptions, rules if rules is not None else DEFAULT_AUDIENCE, ts(now))


def ip_policy_audit(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return S.ip_policy_audit(accepted(t), t.api_keys)
