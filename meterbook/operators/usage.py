"""Usage analytics over accepted usage.

Every report is one pruned scan, a map-side partial aggregate and one shuffle
on the report's key. Small dimensions (plans, accounts) are broadcast; user and
key tables grow with the data and are joined after aggregation, when the fact
side has already shrunk to one row per entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.functions.broadcast import bounded_broadcast
from meterbook.functions.measures import (
    MONEY,
    account_cost,
    in_range,
    local_date,
    local_floor,
    local_midnight,
    local_time,
    money_sum,
    money_sum0,
    tokens,
    trim_or_null,
)


def _core_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("requests"),
        F.sum(tokens()).alias("tokens"),
        money_sum("actual_cost").alias("actual_cost"),
    ]


def usage_totals(usage: DataFrame) -> DataFrame:
    """One shared scan, grouping sets overall / user / key / account / model."""
    dims = ["user_id", "api_key_id", "account_id", "model"]
    agg = usage.groupingSets([[], ["user_id"], ["api_key_id"], ["account_id"], ["model"]], *dims).agg(
        F.grouping_id(*dims).alias("_gid"),
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("input_tokens").cast("long")).alias("input_tokens"),
        F.sum(F.col("output_tokens").cast("long")).alias("output_tokens"),
        F.sum(F.col("cache_creation_tokens").cast("long")).alias("cache_creation_tokens"),
        F.sum(F.col("cache_read_tokens").cast("long")).alias("cache_read_tokens"),
        F.sum(tokens()).alias("tokens"),
        money_sum("total_cost").alias("total_cost"),
        money_sum("actual_cost").alias("actual_cost"),
        money_sum(account_cost()).alias("account_cost"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )
    dim = (
        F.when(F.col("_gid") == 15, "all")
        .when(F.col("_gid") == 7, "user")
        .when(F.col("_gid") == 11, "key")
        .when(F.col("_gid") == 13, "account")
        .otherwise("model")
    )
    value = F.when(F.col("_gid") == 7, F.col("user_id")).when(F.col("_gid") == 11, F.col("api_key_id")).when(
        F.col("_gid") == 13, F.col("account_id")
    )
    return agg.select(
        dim.alias("dim"),
        value.cast("long").alias("value"),
        F.when(F.col("_gid") == 14, F.col("model")).alias("value_text"),
        "requests",
        "input_tokens",
        "output_tokens",
        "cache_creation_tokens",
        "cache_read_tokens",
        "tokens",
        "total_cost",
        "actual_cost",
        "account_cost",
        "avg_duration_ms",
    )


def iso_week_label(d: Column) -> Column:
    """'YYYY-Www' from the ISO week-based year and week (Monday start)."""
    return F.format_string("%d-W%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))


TREND_GRANULARITIES = ("hour", "day", "week", "month")


def bucket_label(granularity: str, c: str | Column, tz: str) -> Column:
    """Local bucket label of an instant; an unknown granularity means day."""
    local = local_time(c, tz)
    if granularity == "hour":
        return F.date_format(local, "yyyy-MM-dd HH:00")
    if granularity == "week":
        return iso_week_label(F.to_date(local))
    if granularity == "month":
        return F.date_format(local, "yyyy-MM")
    return F.date_format(local, "yyyy-MM-dd")


def usage_trend(usage: DataFrame, tz: str, granularities=TREND_GRANULARITIES) -> DataFrame:
    """Measures per local bucket for several granularities in one shuffle; gaps are not filled."""
    labels = F.array(*[F.struct(F.lit(g).alias("granularity"), bucket_label(g, "created_at", tz).alias("bucket")) for g in granularities])
    return (
        usage.select(
            F.explode(labels).alias("_b"),
            F.col("input_tokens").cast("long").alias("input_tokens"),
            F.col("output_tokens").cast("long").alias("output_tokens"),
            (F.col("cache_creation_tokens").cast("long") + F.col("cache_read_tokens").cast("long")).alias("cache_tokens"),
            tokens().alias("tokens"),
            "total_cost",
            "actual_cost",
        )
        .groupBy(F.col("_b.granularity").alias("granularity"), F.col("_b.bucket").alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("input_tokens").alias("input_tokens"),
            F.sum("output_tokens").alias("output_tokens"),
            F.sum("cache_tokens").alias("cache_tokens"),
            F.sum("tokens").alias("tokens"),
            money_sum("total_cost").alias("total_cost"),
            money_sum("actual_cost").alias("actual_cost"),
        )
    )


def model_stats(usage: DataFrame) -> DataFrame:
    """By requested model, upstream model and mapping path, most tokens first."""
    names = F.array(
        F.struct(F.lit("requested").alias("source"), F.col("requested_model").alias("name")),
        F.struct(F.lit("upstream").alias("source"), F.col("upstream_model").alias("name")),
        F.struct(
            F.lit("mapping").alias("source"),
            F.concat_ws(" -> ", F.col("requested_model"), F.col("upstream_model")).alias("name"),
        ),
    )
    agg = (
        usage.select(F.explode(names).alias("_n"), tokens().alias("_t"), "total_cost", "actual_cost")
        .groupBy(F.col("_n.source").alias("source"), F.col("_n.name").alias("name"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("_t").alias("tokens"),
            money_sum("total_cost").alias("total_cost"),
            money_sum("actual_cost").alias("actual_cost"),
        )
    )
    w = Window.partitionBy("source").orderBy(F.col("tokens").desc(), F.col("name").asc())
    return agg.withColumn("rank", F.row_number().over(w))


def group_stats(usage: DataFrame, groups: DataFrame, today: Column, tz: str) -> DataFrame:
    """Usage per group (null group is 0), every group listed, with today's cost."""
    agg = (
        usage.withColumn("group_id", F.coalesce(F.col("group_id"), F.lit(0).cast("long")))
        .groupBy("group_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(tokens()).alias("tokens"),
            money_sum("actual_cost").alias("actual_cost"),
            money_sum0(F.when(local_date("created_at", tz) == today, F.col("actual_cost"))).alias("today_cost"),
        )
    )
    known = groups.select(F.col("id").alias("group_id"), F.btrim("name").alias("name"))
    zero = known.sparkSession.range(1).select(F.lit(0).cast("long").alias("group_id"), F.lit(None).cast("string").alias("name"))
    listed = known.unionByName(zero)
    return listed.join(agg, "group_id", "full").select(
        "group_id",
        "name",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("actual_cost", F.lit(0)).cast(MONEY).alias("actual_cost"),
        F.coalesce("today_cost", F.lit(0)).cast(MONEY).alias("today_cost"),
    )


def endpoint_label(c: str) -> Column:
    return F.coalesce(trim_or_null(c), F.lit("unknown"))


def endpoint_stats(usage: DataFrame) -> DataFrame:
    """By inbound endpoint, upstream endpoint and 'in -> out' path; blanks are 'unknown'."""
    inbound, upstream = endpoint_label("inbound_endpoint"), endpoint_label("upstream_endpoint")
    kinds = F.array(
        F.struct(F.lit("inbound").alias("kind"), inbound.alias("endpoint")),
        F.struct(F.lit("upstream").alias("kind"), upstream.alias("endpoint")),
        F.struct(F.lit("path").alias("kind"), F.concat_ws(" -> ", inbound, upstream).alias("endpoint")),
    )
    return (
        usage.select(F.explode(kinds).alias("_k"), tokens().alias("_t"), "actual_cost")
        .groupBy(F.col("_k.kind").alias("kind"), F.col("_k.endpoint").alias("endpoint"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("_t").alias("tokens"), money_sum("actual_cost").alias("actual_cost"))
    )


def user_breakdown(usage: DataFrame, users: DataFrame, by: str = "group_id", n: int = 10) -> DataFrame:
    """Top ``n`` users by charged cost inside each value of ``by``.

    ``row_number() <= n`` lets Spark insert a map-side group limit, so a hot
    group ships at most ``n`` rows per input partition to its reducer.
    """
    agg = usage.where(F.col(by).isNotNull()).groupBy(by, "user_id").agg(*_core_measures())
    w = Window.partitionBy(by).orderBy(F.col("actual_cost").desc(), F.col("requests").desc(), F.col("user_id").asc())
    top = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    emails = users.select(F.col("id").alias("user_id"), "email")
    return top.join(emails, "user_id", "left").select(by, "user_id", "email", "requests", "tokens", "actual_cost", "rank")


def top_n_trend(usage: DataFrame, tz: str, entity: str = "api_key_id", n: int = 5) -> DataFrame:
    """Pick the top ``n`` entities by tokens over the range, then their daily series."""
    totals = usage.groupBy(entity).agg(F.sum(tokens()).alias("_t"))
    top = totals.orderBy(F.col("_t").desc(), F.col(entity).asc()).limit(n).select(entity)
    return (
        usage.join(F.broadcast(top), entity, "left_semi")
        .groupBy(entity, local_date("created_at", tz).alias("day"))
        .agg(*_core_measures())
    )


def spending_ranking(usage: DataFrame, users: DataFrame, n: int = 12) -> DataFrame:
    """Top ``n`` users by charged cost, with grand totals taken before the limit.

    The totals are uncorrelated scalar subqueries over the per-user aggregate.
    """
    per_user = usage.groupBy("user_id").agg(*_core_measures())
    order = [F.col("actual_cost").desc(), F.col("tokens").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    emails = users.select(F.col("id").alias("user_id"), "email")
    totals = per_user.select(
        F.struct(
            money_sum0("actual_cost").alias("a"),
            F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("r"),
            F.coalesce(F.sum("tokens"), F.lit(0)).cast("long").alias("t"),
        )
    ).scalar()
    # Bind the subquery once; reading its fields off the column keeps it to one evaluation.
    return ranked.join(emails, "user_id", "left").withColumn("_totals", totals).select(
        "rank",
        "user_id",
        "email",
        "actual_cost",
        "requests",
        "tokens",
        F.col("_totals.a").alias("total_actual_cost"),
        F.col("_totals.r").alias("total_requests"),
        F.col("_totals.t").alias("total_tokens"),
    )


def period_costs(usage: DataFrame, ids: DataFrame, start: Column, now: Column, tz: str, entity: str = "user_id") -> DataFrame:
    """Cost over [start, now) and over today per entity; 0 for entities without usage."""
    midnight = local_midnight(now, tz)
    agg = (
        usage.where(in_range("created_at", F.least(start, midnight), now))
        .groupBy(entity)
        .agg(
            money_sum0(F.when(F.col("created_at") >= start, F.col("actual_cost"))).alias("range_cost"),
            money_sum0(F.when(F.col("created_at") >= midnight, F.col("actual_cost"))).alias("today_cost"),
        )
    )
    return ids.select(F.col("id").alias(entity)).join(agg, entity, "left").select(
        entity,
        F.coalesce("range_cost", F.lit(0)).cast(MONEY).alias("range_cost"),
        F.coalesce("today_cost", F.lit(0)).cast(MONEY).alias("today_cost"),
    )


def _cost_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("requests"),
        F.sum(tokens()).alias("tokens"),
        money_sum("total_cost").alias("total_cost"),
        money_sum("actual_cost").alias("actual_cost"),
        money_sum(account_cost()).alias("account_cost"),
    ]


def account_window_stats(usage: DataFrame, windows: DataFrame, now: Column) -> DataFrame:
    """Measures per (account_id, window) over [start, now); empty windows give 0s.

    ``windows(account_id, window, start)`` is small (a few rows per supplier
    account), so it is broadcast into a range-conditioned equi join.
    """
    hits = (
        usage.where(F.col("created_at") < now)
        .join(bounded_broadcast(windows), (usage["account_id"] == windows["account_id"]) & (usage["created_at"] >= windows["start"]))
        .groupBy(windows["account_id"], windows["window"])
        .agg(*_cost_measures())
    )
    return windows.select("account_id", "window").join(hits, ["account_id", "window"], "left").select(
        "account_id",
        "window",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("total_cost", "actual_cost", "account_cost")],
    )


def account_report(usage: DataFrame, today: Column, tz: str) -> DataFrame:
    """Per account, daily history folded into averages over active days and best days."""
    daily = usage.groupBy("account_id", local_date("created_at", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(tokens()).alias("tokens"),
        F.sum(account_cost()).alias("cost"),
    )
    earliest = -F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    return daily.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("int").alias("active_days"),
        F.sum("cost").cast(MONEY).alias("total_cost"),
        (F.sum("cost").cast("double") / F.count(F.lit(1))).alias("avg_daily_cost"),
        (F.sum("requests") / F.count(F.lit(1))).cast("double").alias("avg_daily_requests"),
        F.max_by("day", F.struct(F.col("cost"), earliest)).alias("top_cost_day"),
        F.max_by("day", F.struct(F.col("requests"), earliest)).alias("busiest_day"),
        F.coalesce(F.sum(F.when(F.col("day") == today, F.col("requests"))), F.lit(0)).cast("long").alias("today_requests"),
    )


def dashboard_snapshot(usage: DataFrame, start: Column, now: Column, tz: str) -> DataFrame:
    """Period and today's totals, overall and per user, in one pass of conditional sums."""
    midnight = local_midnight(now, tz)
    hour = local_floor(now, "hour", tz)
    per_user = (
        usage.where(in_range("created_at", F.least(start, midnight), now))
        .groupBy("user_id")
        .agg(
            F.count(F.when(F.col("created_at") >= start, 1)).alias("requests"),
            F.coalesce(F.sum(F.when(F.col("created_at") >= start, tokens())), F.lit(0)).alias("tokens"),
            money_sum0(F.when(F.col("created_at") >= start, F.col("total_cost"))).alias("total_cost"),
            money_sum0(F.when(F.col("created_at") >= start, F.col("actual_cost"))).alias("actual_cost"),
            F.count(F.when(F.col("created_at") >= midnight, 1)).alias("today_requests"),
            money_sum0(F.when(F.col("created_at") >= midnight, F.col("actual_cost"))).alias("today_actual_cost"),
            F.count(F.when(F.col("created_at") >= hour, 1)).alias("_hour_requests"),
        )
        .where(F.col("requests") > 0)
    ).persist()
    # Users active today but not in the period cannot exist when start <= midnight;
    # the overall row still counts from the per-user rows to stay exact.
    overall = per_user.agg(
        F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        money_sum0("total_cost").alias("total_cost"),
        money_sum0("actual_cost").alias("actual_cost"),
        F.coalesce(F.sum("today_requests"), F.lit(0)).alias("today_requests"),
        money_sum0("today_actual_cost").alias("today_actual_cost"),
        F.count(F.when(F.col("today_requests") > 0, 1)).alias("active_users_today"),
        F.count(F.when(F.col("_hour_requests") > 0, 1)).alias("active_users_hour"),
    ).select(F.lit("all").alias("scope"), F.lit(None).cast("long").alias("user_id"), "*")
    users = per_user.select(
        F.lit("user").alias("scope"),
        "user_id",
        "requests",
        "tokens",
        "total_cost",
        "actual_cost",
        "today_requests",
        "today_actual_cost",
        F.lit(None).cast("long").alias("active_users_today"),
        F.lit(None).cast("long").alias("active_users_hour"),
    )
    return overall.unionByName(users).select(
        "scope",
        "user_id",
        F.col("requests").cast("long"),
        F.col("tokens").cast("long"),
        "total_cost",
        "actual_cost",
        F.col("today_requests").cast("long"),
        "today_actual_cost",
        F.col("active_users_today").cast("long"),
        F.col("active_users_hour").cast("long"),
    )


def entity_census(users: DataFrame, keys: DataFrame, accounts: DataFrame, now: Column) -> DataFrame:
    """Counts of live users, new users, active keys and accounts by status, platform and group."""

    def alive(df):
        return df.where(F.col("deleted_at").isNull() | (F.col("deleted_at") > now))

    u = alive(users).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(in_range("created_at", now - F.expr("INTERVAL 1 DAY"), now), 1)).alias("new_users"),
    )
    rows = u.select(F.explode(F.array(
        F.struct(F.lit("users").alias("metric"), F.lit("all").alias("label"), F.col("users").alias("n")),
        F.struct(F.lit("new_users").alias("metric"), F.lit("all").alias("label"), F.col("new_users").alias("n")),
    )).alias("r")).select("r.*")
    k = alive(keys).agg(F.count(F.when(F.col("status") == "active", 1)).alias("n")).select(
        F.lit("active_keys").alias("metric"), F.lit("all").alias("label"), "n"
    )
    acc = alive(accounts)
    labels = F.array(
        F.struct(F.lit("accounts_by_status").alias("metric"), F.col("status").alias("label")),
        F.struct(F.lit("accounts_by_platform").alias("metric"), F.col("platform").alias("label")),
    )
    a1 = acc.select(F.explode(labels).alias("r")).groupBy("r.metric", "r.label").agg(F.count(F.lit(1)).alias("n"))
    a2 = (
        acc.select(F.explode(F.array_distinct("group_ids")).alias("g"))
        .groupBy(F.lit("accounts_by_group").alias("metric"), F.col("g").cast("string").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return rows.unionByName(k).unionByName(a1).unionByName(a2).select("metric", "label", F.col("n").cast("long"))


def recent_rates(usage: DataFrame, now: Column, minutes: int = 5) -> DataFrame:
    """Requests and tokens per minute over the last minutes, overall and per key.

    The overall row counts input + output tokens; the per-key rows count all four kinds.
    """
    recent = usage.where(in_range("created_at", now - F.make_dt_interval(mins=F.lit(minutes)), now))
    io = F.col("input_tokens").cast("long") + F.col("output_tokens").cast("long")
    overall = recent.agg(F.count(F.lit(1)).alias("r"), F.coalesce(F.sum(io), F.lit(0)).alias("t")).select(
        F.lit("all").alias("scope"), F.lit(None).cast("long").alias("api_key_id"), "r", "t"
    )
    per_key = recent.groupBy("api_key_id").agg(F.count(F.lit(1)).alias("r"), F.sum(tokens()).alias("t")).select(
        F.lit("key").alias("scope"), "api_key_id", "r", "t"
    )
    return overall.unionByName(per_key).select(
        "scope",
        "api_key_id",
        F.floor(F.col("r") / minutes).cast("long").alias("rpm"),
        F.floor(F.col("t") / minutes).cast("long").alias("tpm"),
    )


def last_activity(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Last request time per user, null for users who never made one."""
    last = usage.groupBy("user_id").agg(F.max("created_at").alias("last_used_at"))
    return users.select(F.col("id").alias("user_id")).join(last, "user_id", "left")


def group_margin(usage: DataFrame, groups: DataFrame, tz: str) -> DataFrame:
    """Per group (null group is 0) and local day: revenue, supplier cost and margin."""
    agg = usage.groupBy(F.coalesce(F.col("group_id"), F.lit(0).cast("long")).alias("group_id"), local_date("created_at", tz).alias("day")).agg(
        money_sum("actual_cost").alias("revenue"), F.sum(account_cost()).alias("_supplier")
    )
    names = bounded_broadcast(groups.select(F.col("id").alias("group_id"), F.btrim("name").alias("group_name")))
    margin = (F.col("revenue") - F.col("_supplier")).cast(MONEY)
    return agg.join(names, "group_id", "left").select(
        "group_id",
        "day",
        "group_name",
        "revenue",
        F.col("_supplier").cast(MONEY).alias("supplier_cost"),
        margin.alias("margin"),
        F.when(F.col("revenue") != 0, F.round(margin.cast("double") / F.col("revenue").cast("double") * 100, 2)).alias("margin_pct"),
    )
