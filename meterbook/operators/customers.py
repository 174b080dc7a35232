"""What becomes of customers after they sign up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.measures import MONEY, round_half_away


def _month(at: str | Column) -> Column:
    return F.date_format(at, "yyyy-MM")


def customer_cohorts(users: DataFrame, usage: DataFrame, orders: DataFrame, months: list[str]) -> DataFrame:
    """Per sign-up month and later month of ``months``: who is active, who pays, and how much, with zeros kept.

    Each customer's month is summed up first, so distinct customers are counted by plain sums.
    """
    cohort = users.select(F.col("id").alias("user_id"), _month("created_at").alias("cohort"))
    spent = usage.groupBy("user_id", _month("created_at").alias("month")).agg(F.sum("actual_cost").alias("spend"))
    tops = orders.where((F.col("status") == "COMPLETED") & (F.col("amount") > 0))
    paid = tops.groupBy("user_id", _month(F.coalesce("paid_at", "created_at")).alias("month")).agg(F.sum("amount").alias("paid"))
    each = spent.join(paid, ["user_id", "month"], "full").join(cohort, "user_id").groupBy("cohort", "month").agg(
        F.count("spend").alias("active_users"), F.count("paid").alias("paying_users"), F.sum("spend").alias("spend"), F.sum("paid").alias("paid")
    )
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    spine = sizes.withColumn("month", F.explode(F.array(*map(F.lit, months)))).where(F.col("month") >= F.col("cohort"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return spine.join(each, ["cohort", "month"], "left").select(
        "cohort", "month", "cohort_users", count("active_users"), count("paying_users"),
        round_half_away(F.coalesce("active_users", F.lit(0)) / F.col("cohort_users"), 4).alias("retention"),
        F.coalesce("spend", F.lit(0)).cast(MONEY).alias("spend"), F.coalesce("paid", F.lit(0)).cast("decimal(38,2)").alias("paid"),
    )
