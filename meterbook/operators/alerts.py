"""Alert metrics over sliding windows and alert episodes, and traffic sessions.

Batch twins of the streaming jobs: minute counts on a zero-filled minute
spine give sliding windows as row frames; episodes are a per-rule ordered
fold whose state is the breach streak and the last firing.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.functions.errors import effective_status, error_status
from meterbook.functions.sequence import ordered_fold, running_sum


@dataclass(frozen=True)
class AlertRule:
    rule_id: int
    metric: str
    window_minutes: int
    operator: str
    threshold: float
    sustained_minutes: int = 3
    cooldown_minutes: int = 15


# Rules evaluated by default: error rate, success rate and upstream error rate.
DEFAULT_RULES = (
    AlertRule(1, "error_rate", 5, ">", 5.0),
    AlertRule(2, "success_rate", 10, "<", 99.0),
    AlertRule(3, "upstream_error_rate", 5, ">=", 2.0),
)

_OPS = {
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
}


def minute_counts(usage: DataFrame, errors: DataFrame) -> DataFrame:
    """Successes, SLA errors and upstream errors per UTC minute (errors are classified)."""
    u = usage.select(F.date_trunc("minute", "created_at").alias("minute"), F.lit(1).alias("s"), F.lit(0).alias("e"), F.lit(0).alias("up"))
    sla = errors.where(~F.col("is_count_tokens") & (error_status() >= 400) & ~F.col("is_business_limited"))
    provider = (F.col("error_owner") == "provider") & ~effective_status().isin(429, 529)
    e = sla.select(F.date_trunc("minute", "created_at").alias("minute"), F.lit(0).alias("s"), F.lit(1).alias("e"), provider.cast("int").alias("up"))
    return u.unionByName(e).groupBy("minute").agg(F.sum("s").alias("s"), F.sum("e").alias("e"), F.sum("up").alias("up"))


def alert_metrics(usage: DataFrame, errors: DataFrame, start_epoch: int, end_epoch: int, rules=DEFAULT_RULES) -> DataFrame:
    """Each rule's metric over [t - window, t) for minute ends t in (start, end], and whether it breaches."""
    spark = usage.sparkSession
    longest = max(r.window_minutes for r in rules)
    first = start_epoch - longest * 60
    spine = spark.range(first, end_epoch, 60).select(F.timestamp_seconds("id").alias("minute"))
    lo, hi = F.timestamp_seconds(F.lit(first)), F.timestamp_seconds(F.lit(end_epoch))
    counts = minute_counts(usage.where((F.col("created_at") >= lo) & (F.col("created_at") < hi)), errors.where((F.col("created_at") >= lo) & (F.col("created_at") < hi)))
    filled = spine.join(counts, "minute", "left").select("minute", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("s", "e", "up")])
    order = Window.orderBy("minute")
    sums = {}
    for w in sorted({r.window_minutes for r in rules}):
        frame = order.rowsBetween(-(w - 1), 0)
        for c in ("s", "e", "up"):
            sums[f"{c}{w}"] = F.sum(c).over(frame)
    windowed = filled.select((F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("minute_end"), *[v.alias(k) for k, v in sums.items()]).where(
        F.col("minute_end") > F.timestamp_seconds(F.lit(start_epoch))
    )
    per_rule = []
    for r in rules:
        w = r.window_minutes
        s_, e_, up_ = F.col(f"s{w}"), F.col(f"e{w}"), F.col(f"up{w}")
        den = s_ + e_
        num = {"success_rate": s_, "error_rate": e_, "upstream_error_rate": up_}[r.metric]
        value = F.when(den > 0, num.cast("double") / den * 100)
        breached = F.coalesce(_OPS[r.operator](value, F.lit(float(r.threshold))), F.lit(False))
        per_rule.append(F.struct(F.lit(r.rule_id).alias("rule_id"), value.alias("value"), breached.alias("breached")))
    return windowed.select("minute_end", F.explode(F.array(*per_rule)).alias("r")).select("r.rule_id", "minute_end", "r.value", "r.breached")


def _episode_step(rules: dict):
    def step(rule_id, batch: pd.DataFrame, state: dict) -> pd.DataFrame:
        rule = rules[int(rule_id)]
        need = max(1, -(-rule.sustained_minutes // 1))
        cooldown_us = rule.cooldown_minutes * 60 * 1_000_000
        streak = state.get("streak", 0)
        active = state.get("active")
        last_fired = state.get("last_fired")
        events = []
        for t, value, breached in zip(batch["t"], batch["value"], batch["breached"]):
            if value is None or pd.isna(value):
                streak = 0
                continue
            streak = streak + 1 if breached else 0
            if streak >= need:
                if active is None and (last_fired is None or t - last_fired >= cooldown_us):
                    active, last_fired = t, t
                    events.append((int(rule_id), int(t), "firing"))
            elif active is not None:
                # After a minute without traffic the streak starts anew, so a breached minute can end an episode too.
                events.append((int(rule_id), int(active), "resolved:" + str(int(t))))
                active = None
        state.update(streak=streak, active=active, last_fired=last_fired)
        return pd.DataFrame(events, columns=["rule_id", "fired_us", "event"])

    return step


def alert_episodes(metrics: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Firing and resolved episodes with sustain and cooldown, from per-minute breaches.

    The fold writes firing and resolution events; an episode is its firing
    joined to its resolution (none while still active).
    """
    by_id = {r.rule_id: r for r in rules}
    rows = metrics.select("rule_id", F.unix_micros("minute_end").alias("t"), "value", "breached")
    events = ordered_fold(rows, ["rule_id"], ["t"], _episode_step(by_id), "rule_id int, fired_us long, event string")
    fired = events.where(F.col("event") == "firing").select("rule_id", "fired_us")
    resolved = events.where(F.col("event").startswith("resolved:")).select(
        "rule_id", "fired_us", F.substring_index("event", ":", -1).cast("long").alias("resolved_us")
    )
    return fired.join(resolved, ["rule_id", "fired_us"], "left").select(
        "rule_id", F.timestamp_micros("fired_us").alias("fired_at"), F.timestamp_micros("resolved_us").alias("resolved_at")
    )


def traffic_sessions(usage: DataFrame, keys: list[str], idle_minutes: int = 5) -> DataFrame:
    """W6 batch twin: session windows per key; a request at least ``idle`` after the previous starts anew.

    Spark merges windows that touch, so the merge gap is one microsecond short
    of ``idle`` and the end is moved back out to last request + ``idle``.
    """
    gap_us = idle_minutes * 60 * 1_000_000 - 1
    return usage.groupBy(*keys, F.session_window("created_at", f"{gap_us} microseconds").alias("w")).agg(
        F.count(F.lit(1)).alias("requests")
    ).select(
        *keys,
        F.col("w.start").alias("session_start"),
        (F.col("w.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "requests",
    )


def peak_concurrent_sessions(sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Peak number of live sessions per account (+1 at start, -1 at end) against its concurrency.

    Sessions without an account belong to no account and are left out.
    """
    sessions = sessions.where(F.col("account_id").isNotNull())
    edges = sessions.select("account_id", F.col("session_start").alias("at"), F.lit(1).alias("d")).unionByName(
        sessions.select("account_id", F.col("session_end").alias("at"), F.lit(-1).alias("d"))
    )
    # Running count split by hour, so one busy account does not land in one task.
    live = running_sum(edges, ["account_id"], [F.col("at"), F.col("d")], F.col("d"), F.date_trunc("hour", "at"), "live")
    peak = live.groupBy("account_id").agg(F.max("live").alias("peak_sessions"))
    return peak.join(accounts.select(F.col("id").alias("account_id"), "concurrency"), "account_id", "left").withColumn(
        "over_limit", F.col("peak_sessions") > F.col("concurrency")
    )
