"""Payments and referrals: revenue, order amounts, refunds, limits and rebates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.functions.measures import BALANCE, in_range, round_half_away
from meterbook.functions.sequence import running_sum

REVENUE_STATUSES = ("PAID", "RECHARGING", "COMPLETED")
PAY = "decimal(38,2)"

# Currencies whose minor unit is not two digits.
CURRENCY_DIGITS = {"JPY": 0, "KWD": 3}


def currency_digits() -> Column:
    cur = F.upper(F.btrim(F.col("currency")))
    d = F.lit(2)
    for code, digits in CURRENCY_DIGITS.items():
        d = F.when(cur == code, F.lit(digits)).otherwise(d)
    return d


def _round_up(x: Column, digits: Column) -> Column:
    """Round away from zero to 0, 2 or 3 digits."""
    def up(n):
        return F.when(x >= 0, F.ceil(x, n)).otherwise(F.floor(x, n)).cast("decimal(38,3)")
    return F.when(digits == 0, up(0)).when(digits == 3, up(3)).otherwise(up(2))


def _round_half(x: Column, digits: Column) -> Column:
    return F.when(digits == 0, F.round(x, 0)).when(digits == 3, F.round(x, 3)).otherwise(F.round(x, 2)).cast("decimal(38,3)")


def order_amounts(orders: DataFrame) -> DataFrame:
    """Payable = amount + percentage fee rounded up to the currency's digits; credited to 2 digits."""
    digits = currency_digits()
    fee = F.when(F.col("fee_rate") <= 0, F.lit(0).cast("decimal(38,3)")).otherwise(
        _round_up(F.col("amount") * F.col("fee_rate") / 100, digits)
    )
    return orders.select(
        "id",
        digits.alias("digits"),
        fee.alias("fee"),
        (F.col("amount") + fee).cast("decimal(38,3)").alias("payable"),
        F.round("amount", 2).cast(PAY).alias("credited"),
    )


def refund_amounts(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Gateway refund (pro rata of payable, or all of it within 0.01) and balance clawback."""
    refunds = orders.where(F.col("status").isin("REFUNDED", "REFUND_REQUESTED"))
    amounts = order_amounts(refunds).select("id", "digits", "payable")
    u = users.select(F.col("id").alias("user_id"), F.col("balance").alias("_bal"))
    j = refunds.join(amounts, "id").join(u, "user_id", "left")
    amount, refund, payable = F.col("amount"), F.col("refund_amount"), F.col("payable")
    rejected = refund > amount
    gateway = (
        F.when(rejected, F.lit(None))
        .when((amount <= 0) | (payable <= 0) | (refund <= 0), F.lit(0))
        .when(F.abs(refund - amount) <= F.lit("0.01").cast("decimal(4,2)"), payable)
        .otherwise(_round_half(payable * refund / amount, F.col("digits")))
        .cast("decimal(38,3)")
    )
    claw = (
        F.when(rejected, F.lit(None))
        .when(F.col("order_type") == "subscription", F.lit(0))
        .otherwise(F.least(refund.cast(BALANCE), F.col("_bal").cast(BALANCE)))
        .cast(BALANCE)
    )
    return j.select("id", F.when(rejected, "rejected").otherwise("ok").alias("status"), gateway.alias("gateway_refund"), claw.alias("clawback"))


def payment_limit_usage(orders: DataFrame) -> DataFrame:
    """Daily volume per provider instance and per user, and pending orders per user."""
    provider = (
        orders.where(F.col("provider_instance_id").isNotNull() & F.col("status").isin("PENDING", *REVENUE_STATUSES))
        .groupBy(F.col("provider_instance_id").alias("subject"), F.to_date("created_at").alias("day"))
        .agg(F.sum("amount").cast(PAY).alias("amount"), F.count(F.lit(1)).alias("orders"))
        .select(F.lit("provider").alias("scope"), "subject", "day", "amount", "orders")
    )
    user = (
        orders.where(F.col("paid_at").isNotNull() & F.col("status").isin(*REVENUE_STATUSES))
        .groupBy(F.col("user_id").cast("string").alias("subject"), F.to_date("paid_at").alias("day"))
        .agg(F.sum("amount").cast(PAY).alias("amount"), F.count(F.lit(1)).alias("orders"))
        .select(F.lit("user").alias("scope"), "subject", "day", "amount", "orders")
    )
    pending = (
        orders.where(F.col("status") == "PENDING")
        .groupBy(F.col("user_id").cast("string").alias("subject"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(F.lit("pending").alias("scope"), "subject", F.lit(None).cast("date").alias("day"), F.lit(None).cast(PAY).alias("amount"), "orders")
    )
    return provider.unionByName(user).unionByName(pending)


def revenue_report(orders: DataFrame, now: Column, days: int = 30, top: int = 10) -> DataFrame:
    """Totals of all time, of the last ``days`` days and of today, average, pending count, zero-filled daily series, methods and top payers.

    Revenue orders are paid, recharging or completed orders of any age, dated by their payment;
    amounts are summed regardless of currency.
    """
    rev = orders.where(F.col("status").isin(*REVENUE_STATUSES)).select("user_id", "payment_type", "amount", F.to_date("paid_at").alias("day"))
    today = F.to_date(now)
    recent = (F.col("day") > F.date_sub(today, days)) & (F.col("day") <= today)
    s = rev.agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("day") == today, F.col("amount"))), F.lit(0)).alias("today_amount"),
        F.count(F.when(F.col("day") == today, 1)).alias("today_n"),
        F.coalesce(F.sum(F.when(recent, F.col("amount"))), F.lit(0)).alias("period_amount"),
        F.count(F.when(recent, 1)).alias("period_n"),
    )
    pending_n = orders.where(F.col("status") == "PENDING").select(F.count(F.lit(1))).scalar()
    head = s.select(
        F.explode(
            F.array(
                F.struct(F.lit("summary").alias("kind"), F.col("total").cast(PAY).alias("value"), F.col("n").alias("extra")),
                F.struct(F.lit("period").alias("kind"), F.col("period_amount").cast(PAY).alias("value"), F.col("period_n").alias("extra")),
                F.struct(F.lit("today").alias("kind"), F.col("today_amount").cast(PAY).alias("value"), F.col("today_n").alias("extra")),
                F.struct(
                    F.lit("average").alias("kind"),
                    F.when(F.col("n") > 0, round_half_away(F.col("total") / F.col("n"), 2)).otherwise(F.lit(0)).cast(PAY).alias("value"),
                    F.col("n").alias("extra"),
                ),
                F.struct(F.lit("pending").alias("kind"), F.lit(None).cast(PAY).alias("value"), pending_n.alias("extra")),
            )
        ).alias("r")
    ).select("r.kind", F.lit(None).cast("string").alias("key"), "r.value", "r.extra")
    spark = orders.sparkSession
    spine = spark.range(days).select(F.date_sub(today, (days - 1) - F.col("id").cast("int")).alias("day"))
    daily = rev.where(recent).groupBy("day").agg(F.sum("amount").alias("v"), F.count(F.lit(1)).alias("c"))
    day_rows = spine.join(daily, "day", "left").select(
        F.lit("day").alias("kind"),
        F.date_format("day", "yyyy-MM-dd").alias("key"),
        F.coalesce("v", F.lit(0)).cast(PAY).alias("value"),
        F.coalesce("c", F.lit(0)).cast("long").alias("extra"),
    )
    methods = rev.groupBy("payment_type").agg(F.sum("amount").cast(PAY).alias("value"), F.count(F.lit(1)).alias("extra")).select(
        F.lit("method").alias("kind"), F.col("payment_type").alias("key"), "value", "extra"
    )
    payers = rev.groupBy("user_id").agg(F.sum("amount").cast(PAY).alias("value"), F.count(F.lit(1)).alias("extra"))
    top_rows = payers.orderBy(F.col("value").desc(), F.col("user_id").asc()).limit(top).select(
        F.lit("top_user").alias("kind"), F.col("user_id").cast("string").alias("key"), "value", "extra"
    )
    return head.unionByName(day_rows).unionByName(methods).unionByName(top_rows)


# Referral policy defaults: rate (percent), eligibility after the invitee joined, cap per invitee.
REBATE_RATE = "0.20"
REBATE_DAYS = 30
REBATE_CAP = "50.00"


def accrue_rebates(orders: DataFrame, users: DataFrame, rate: str = REBATE_RATE, days: int | None = REBATE_DAYS, cap: str | None = REBATE_CAP) -> DataFrame:
    """Rebates on invitees' completed top-ups, within the eligibility period and under the cap.

    rebate = min(cum, cap) - min(cum - raw, cap) over the running sum of raw
    rebates per (inviter, invitee), which equals capping each in turn.
    """
    inv = users.where(F.col("inviter_id").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("inviter_id"), F.col("created_at").alias("_joined")
    )
    o = orders.where((F.col("status") == "COMPLETED") & (F.col("order_type") == "balance") & (F.col("amount") > 0)).join(inv, "user_id")
    if days is not None:
        o = o.where(F.col("created_at") <= F.col("_joined") + F.make_dt_interval(days=F.lit(days)))
    raw = round_half_away(F.col("amount") * F.lit(rate).cast("decimal(10,4)"), 8).cast("decimal(30,8)")
    o = o.withColumn("raw", raw)
    run = running_sum(o, ["inviter_id", "user_id"], [F.col("created_at"), F.col("id")], F.col("raw"), F.date_trunc("day", "created_at"), "cum")
    if cap is None:
        rebate = F.col("raw")
    else:
        c = F.lit(cap).cast("decimal(20,8)")
        rebate = F.least(F.col("cum"), c) - F.least(F.col("cum") - F.col("raw"), c)
    return run.select(F.col("id").alias("order_id"), "inviter_id", F.col("user_id").alias("invitee_id"), rebate.cast(BALANCE).alias("rebate")).where(
        F.col("rebate") > 0
    )


def affiliate_balances(ledger: DataFrame, now: Column) -> DataFrame:
    """Available, frozen and lifetime rebates and distinct rebated invitees.

    A transfer empties every accrual that came before it and had matured by its
    time, so an accrual is transferred exactly when the user's last transfer
    follows it and it had matured by then.
    """
    last_transfer = ledger.where(F.col("action") == "transfer").groupBy("user_id").agg(F.max(F.struct("created_at", "id")).alias("lt"))
    acc = ledger.where(F.col("action") == "accrue").join(last_transfer, "user_id", "left")
    after = F.struct(F.col("created_at"), F.col("id")) < F.col("lt")
    transferred = F.coalesce(after & (F.col("frozen_until").isNull() | (F.col("frozen_until") <= F.col("lt.created_at"))), F.lit(False))
    frozen = F.coalesce(F.col("frozen_until") > now, F.lit(False))
    agg = acc.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(~transferred & ~frozen, F.col("amount"))), F.lit(0)).cast(BALANCE).alias("available"),
        F.coalesce(F.sum(F.when(frozen, F.col("amount"))), F.lit(0)).cast(BALANCE).alias("frozen"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(BALANCE).alias("lifetime"),
        F.count_distinct("source_user_id").alias("invitees"),
    )
    users = ledger.select("user_id").distinct()
    return users.join(agg, "user_id", "left").select(
        "user_id",
        *[F.coalesce(c, F.lit(0)).cast(BALANCE).alias(c) for c in ("available", "frozen", "lifetime")],
        F.coalesce("invitees", F.lit(0)).cast("long").alias("invitees"),
    )


def mask_email(c: Column) -> Column:
    """First character of the local part, then '***', then '@domain'."""
    e = F.btrim(c)
    at = F.length(e) - F.locate("@", F.reverse(e)) + 1
    has_at = F.locate("@", e) > 0
    local = F.when(has_at, F.substring(e, F.lit(1), at - 1)).otherwise(e)
    domain = F.when(has_at, F.substring(e, at, F.length(e)))
    return F.concat(F.left(local, F.lit(1)), F.lit("***"), F.coalesce(domain, F.lit("")))


def affiliate_records(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """Invitees per inviter with masked emails, join dates and the rebate each produced."""
    inv = users.where(F.col("inviter_id").isNotNull()).select(
        F.col("inviter_id"), F.col("id").alias("invitee_id"), mask_email(F.col("email")).alias("masked_email"), F.col("created_at").alias("joined_at")
    )
    reb = (
        ledger.where((F.col("action") == "accrue") & F.col("source_user_id").isNotNull())
        .groupBy(F.col("user_id").alias("inviter_id"), F.col("source_user_id").alias("invitee_id"))
        .agg(F.sum("amount").alias("rebate"))
    )
    return inv.join(reb, ["inviter_id", "invitee_id"], "left").select(
        "inviter_id", "invitee_id", "masked_email", "joined_at", F.coalesce("rebate", F.lit(0)).cast(BALANCE).alias("rebate")
    )


def reconcile_rebates(ledger: DataFrame, orders: DataFrame, users: DataFrame, rate: str = REBATE_RATE, minutes: int = 10) -> DataFrame:
    """Link unlinked accruals to the one order with the same parties and amount within +-10 minutes."""
    cand = ledger.where((F.col("action") == "accrue") & F.col("source_order_id").isNull()).select(
        F.col("id").alias("ledger_id"), F.col("user_id").alias("inviter"), F.col("source_user_id").alias("invitee"), F.col("amount").alias("l_amount"), F.col("created_at").alias("l_at")
    )
    inviters = users.select(F.col("id").alias("invitee"), F.col("inviter_id"))
    o = orders.where(F.col("paid_at").isNotNull()).select(F.col("id").alias("order_id"), F.col("user_id").alias("invitee"), "amount", "paid_at").join(inviters, "invitee")
    win = F.make_dt_interval(mins=F.lit(minutes))
    # Times within the limit lie in the same stretch of that length or in neighbouring ones, so no pair further apart is formed.
    stretch = lambda at: F.floor(F.unix_micros(at) / F.lit(minutes * 60_000_000)).cast("long")
    near = o.withColumnRenamed("inviter_id", "inviter").withColumn("stretch", F.explode(F.array(*(stretch("paid_at") + by for by in (-1, 0, 1)))))
    pairs = cand.withColumn("stretch", stretch("l_at")).join(near, ["invitee", "inviter", "stretch"]).where(
        (F.abs(F.col("amount") * F.lit(rate).cast("decimal(10,4)") - F.col("l_amount")) < F.lit("0.00000001").cast("decimal(20,8)"))
        & (F.col("l_at") >= F.col("paid_at") - win)
        & (F.col("l_at") <= F.col("paid_at") + win)
    )
    counted = pairs.withColumn("_nl", F.count(F.lit(1)).over(Window.partitionBy("ledger_id"))).withColumn(
        "_no", F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    )
    linked = ledger.where((F.col("action") == "accrue") & F.col("source_order_id").isNotNull()).select(F.col("source_order_id").alias("order_id")).distinct()
    return counted.where((F.col("_nl") == 1) & (F.col("_no") == 1)).join(linked, "order_id", "left_anti").select("ledger_id", "order_id")


def balance_history(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Completed top-ups and rebate transfers in one timeline, plus total positive recharges."""
    tops = orders.where((F.col("status") == "COMPLETED") & (F.col("order_type") == "balance")).select(
        "user_id", F.lit("topup").alias("kind"), F.col("id").alias("source_id"), F.coalesce("paid_at", "created_at").alias("event_time"), F.col("amount").cast(BALANCE).alias("amount")
    )
    transfers = ledger.where(F.col("action") == "transfer").select(
        "user_id", F.lit("rebate_transfer").alias("kind"), F.col("id").alias("source_id"), F.col("created_at").alias("event_time"), F.col("amount").cast(BALANCE).alias("amount")
    )
    events = tops.unionByName(transfers)
    totals = tops.where(F.col("amount") > 0).groupBy("user_id").agg(F.sum("amount").alias("total_recharged"))
    return events.join(totals, "user_id", "left").select(
        "user_id", "kind", "source_id", "event_time", "amount", F.coalesce("total_recharged", F.lit(0)).cast(BALANCE).alias("total_recharged")
    )
