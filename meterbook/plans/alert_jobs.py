"""Alerting and session jobs (batch twins of the streams)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from meterbook.functions.errors import classify_errors
from meterbook.operators import alerts as A
from meterbook.plans.common import accepted, tables


def _epoch(text: str) -> int:
    return int(_dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc).timestamp())


def alert_metrics(spark: SparkSession, root: str, start="2025-03-30", end="2025-03-31") -> DataFrame:
    t = tables(spark, root)
    return A.alert_metrics(accepted(t), classify_errors(t.error_logs), _epoch(start), _epoch(end))


def alert_episodes(spark: SparkSession, root: str, start="2025-03-30", end="2025-03-31") -> DataFrame:
    return A.alert_episodes(alert_metrics(spark, root, start, end))


def account_sessions(spark: SparkSession, root: str, idle_minutes=5) -> DataFrame:
    return A.traffic_sessions(accepted(tables(spark, root)), ["account_id", "api_key_id"], idle_minutes)


def peak_sessions(spark: SparkSession, root: str, idle_minutes=5) -> DataFrame:
    """Per supplier account: the most traffic sessions live at once, against its concurrency."""
    t = tables(spark, root)
    sessions = A.traffic_sessions(accepted(t), ["account_id", "api_key_id"], idle_minutes)
    return A.peak_concurrent_sessions(sessions, t.upstream_accounts)
