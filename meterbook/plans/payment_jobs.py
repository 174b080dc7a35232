"""Payment and referral jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbook.functions.measures import ts
from meterbook.operators import payments as M
from meterbook.plans.common import tables


def revenue_report(spark: SparkSession, root: str, now="2025-03-31 12:00", days=30) -> DataFrame:
    return M.revenue_report(tables(spark, root).payment_orders, ts(now), days)


def order_amounts(spark: SparkSession, root: str) -> DataFrame:
    return M.order_amounts(tables(spark, root).payment_orders)


def refund_amounts(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return M.refund_amounts(t.payment_orders, t.app_users)


def payment_limit_usage(spark: SparkSession, root: str) -> DataFrame:
    return M.payment_limit_usage(tables(spark, root).payment_orders)


def accrue_rebates(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return M.accrue_rebates(t.payment_orders, t.app_users)


def affiliate_balances(spark: SparkSession, root: str, now="2025-04-01") -> DataFrame:
    return M.affiliate_balances(tables(spark, root).affiliate_ledger, ts(now))


def affiliate_records(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return M.affiliate_records(t.app_users, t.affiliate_ledger)


def reconcile_rebates(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return M.reconcile_rebates(t.affiliate_ledger, t.payment_orders, t.app_users)


def balance_history(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return M.balance_history(t.payment_orders, t.affiliate_ledger)
