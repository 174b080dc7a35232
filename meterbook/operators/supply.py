"""Supplier side: price lookup cascade, supplier cost, account quotas, capacity, re-rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.broadcast import bounded_broadcast
from meterbook.functions.measures import MONEY, MULT, account_cost
from meterbook.functions.sequence import greedy_windows, running_sum
from meterbook.operators import rating as P

# Lookup steps of the price cascade, in the order they are tried.
LOOKUP_STEPS = ("exact", "version_spelling", "base_name", "family")


def _strip_prefix(c: Column) -> Column:
    """Drop resource prefixes such as 'models/' or 'vendor/' (keep the part after the last '/')."""
    return F.regexp_extract(c, r"([^/]*)$", 1)


def _base_name(c: Column) -> Column:
    """Name without ':' parts and without a trailing 8-digit date."""
    return F.regexp_replace(F.regexp_replace(c, r":.*$", ""), r"-\d{8}$", "")


def resolve_prices(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Catalog entry of each used model name through exact, version-spelling, base-name and family steps.

    Runs on the distinct names only (a vocabulary, not the fact table); ties
    take the smallest catalog name. Names no step resolves are 'unpriced'.
    """
    names = usage.select(F.col("model").alias("model")).distinct().withColumn("_n", _strip_prefix(F.lower(F.btrim("model"))))
    catalog = P.catalog_lookup(prices).select(F.col("_lmodel").alias("key"), F.col("base.price_id").alias("price_id"))
    cat = bounded_broadcast(catalog)
    version = F.regexp_replace(F.col("_n"), r"(\d)-(\d)", "$1.$2")
    step = (
        F.when(F.col("key") == F.col("_n"), F.lit(1))
        .when(F.col("key") == version, F.lit(2))
        .when(_base_name(F.col("key")) == _base_name(F.col("_n")), F.lit(3))
        .when(F.col("_n").startswith(F.col("key")), F.lit(4))
    )
    cands = names.join(cat, step.isNotNull()).withColumn("_step", step)
    best = cands.groupBy("model").agg(F.min(F.struct("_step", (-F.length("key")).alias("_len"), "key", "price_id")).alias("b"))
    steps = F.array(*[F.lit(s) for s in LOOKUP_STEPS])
    return names.join(best, "model", "left").select(
        "model",
        F.col("b.key").alias("matched_model"),
        F.col("b.price_id").alias("price_id"),
        F.coalesce(F.try_element_at(steps, F.col("b._step")), F.lit("unpriced")).alias("step"),
    )


def rate_account_cost(usage: DataFrame, prices: DataFrame, groups: DataFrame, accounts: DataFrame, use_list_cost: bool = False) -> DataFrame:
    """Supplier cost per usage row.

    Rules come from the price book of the usage group's channel (account and
    group rules priced per model); intervals there use all four token kinds.
    Without a rule, the customer list cost when enabled, else the catalog
    price; a cost at or below 0 is null. The account's rate multiplier applies.
    """
    g = bounded_broadcast(groups.select(F.col("id").alias("group_id"), F.col("channel_id").alias("_rule_channel")))
    a = bounded_broadcast(accounts.select(F.col("id").alias("account_id"), F.col("rate_multiplier").alias("_acct_rate")))
    u = usage.join(g, "group_id", "left").join(a, "account_id", "left")
    u = P.with_base_prices(u, prices)
    u = P.with_channel_entry(u.withColumnRenamed("channel_id", "_usage_channel").withColumnRenamed("_rule_channel", "channel_id"), prices)
    ctx = F.col("input_tokens").cast("long") + F.col("output_tokens") + F.col("cache_creation_tokens") + F.col("cache_read_tokens")
    hit = F.try_element_at(F.filter(F.col("chan.intervals"), lambda i: (i["lo"] < ctx) & (i["hi"].isNull() | (ctx <= i["hi"]))), F.lit(1))
    rule_prices = F.when(hit.isNotNull(), hit["p"]).when(F.col("chan.flat").isNotNull(), F.col("chan.flat"))
    cols = list(P.TOKEN_PRICE_COLUMNS)
    rule_struct = F.when(
        rule_prices.isNotNull(),
        F.struct(
            *[F.coalesce(rule_prices[c], F.col("base")[c]).alias(c) for c in cols],
            F.lit(None).cast("long").alias("long_context_threshold"),
            F.lit(None).cast(MULT).alias("long_context_input_multiplier"),
            F.lit(None).cast(MULT).alias("long_context_output_multiplier"),
        ),
    )
    src = (
        F.when(rule_struct.isNotNull(), F.lit("rule"))
        .when(F.lit(use_list_cost), F.lit("list_cost"))
        .when(F.col("base").isNotNull(), F.lit("catalog"))
        .otherwise(F.lit("none"))
    )
    priced = u.withColumn("_rule", rule_struct).withColumn("account_cost_source", src)
    by_rule = P.rate_tokens(priced.withColumn("rate_multiplier", F.lit(1).cast(MULT)), "_rule").select("id", F.col("total_cost").alias("_rule_cost"))
    by_catalog = P.rate_tokens(priced.withColumn("rate_multiplier", F.lit(1).cast(MULT)), "base").select("id", F.col("total_cost").alias("_cat_cost"))
    j = priced.select("id", "account_cost_source", "total_cost", "_acct_rate").join(by_rule, "id").join(by_catalog, "id")
    raw = (
        F.when(F.col("account_cost_source") == "rule", F.col("_rule_cost"))
        .when(F.col("account_cost_source") == "list_cost", F.col("total_cost"))
        .when(F.col("account_cost_source") == "catalog", F.col("_cat_cost"))
    )
    cost = (raw * F.coalesce(F.col("_acct_rate"), F.lit(1).cast(MULT))).cast(MONEY)
    return j.select("id", "account_cost_source", F.when(cost > 0, cost).alias("account_stats_cost"))


def quota_settings(accounts: DataFrame) -> DataFrame:
    """Quota settings of API-key and Bedrock accounts from their JSON extra field."""
    x = F.col("extra")
    return accounts.where(F.col("type").isin("apikey", "bedrock")).select(
        F.col("id").alias("account_id"),
        F.get_json_object(x, "$.quota_limit").try_cast("decimal(20,8)").alias("total_limit"),
        F.get_json_object(x, "$.quota_daily_limit").try_cast("decimal(20,8)").alias("daily_limit"),
        F.get_json_object(x, "$.quota_weekly_limit").try_cast("decimal(20,8)").alias("weekly_limit"),
        F.coalesce(F.get_json_object(x, "$.quota_reset_mode"), F.lit("rolling")).alias("reset_mode"),
        F.coalesce(F.get_json_object(x, "$.quota_reset_hour").try_cast("int"), F.lit(0)).alias("reset_hour"),
        F.get_json_object(x, "$.quota_notify_threshold").alias("notify_threshold"),
    ).where(F.col("total_limit").isNotNull() | F.col("daily_limit").isNotNull() | F.col("weekly_limit").isNotNull())


DAY_US = 86_400 * 1_000_000


def account_quota(usage: DataFrame, accounts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Supplier spend against total, daily and weekly quotas, with warning and exhaustion points.

    Fixed mode resets at the account's local hour (shifted ``date_trunc``;
    weeks start Monday); rolling mode opens 24 h and 168 h windows at the
    first charge after the previous window ends (an ordered fold per account).
    """
    s = quota_settings(accounts)
    modes = bounded_broadcast(s.select("account_id", "reset_mode", "reset_hour"))
    u = usage.join(modes, "account_id").select("account_id", "id", "created_at", account_cost().cast(MONEY).alias("cost"), "reset_mode", "reset_hour")
    shifted = F.from_utc_timestamp("created_at", tz) - F.make_dt_interval(hours=F.col("reset_hour"))
    def fixed_start(unit):
        return F.to_utc_timestamp(F.date_trunc(unit, shifted) + F.make_dt_interval(hours=F.col("reset_hour")), tz)

    # The window fold reads every column it is given, so it gets only the narrow rows.
    narrow = u.where(F.col("reset_mode") == "rolling").select("account_id", "id", "created_at", "cost", F.unix_micros("created_at").alias("_t"))
    rolling = greedy_windows(narrow, ["account_id"], "_t", {"_day_open": DAY_US, "_week_open": 7 * DAY_US}).select(
        "account_id", "id", "created_at", "cost", F.timestamp_micros("_day_open").alias("daily_start"), F.timestamp_micros("_week_open").alias("weekly_start")
    )
    fixed = u.where(F.col("reset_mode") != "rolling").select(
        "account_id", "id", "created_at", "cost", fixed_start("day").alias("daily_start"), fixed_start("week").alias("weekly_start")
    )
    limits = bounded_broadcast(s.select("account_id", "total_limit", "daily_limit", "weekly_limit", "notify_threshold"))
    u = rolling.unionByName(fixed).join(limits, "account_id").withColumn("total_start", F.lit(None).cast("timestamp"))
    dims = F.explode(
        F.array(
            F.struct(F.lit("total").alias("dimension"), F.col("total_start").alias("window_start"), F.col("total_limit").alias("limit")),
            F.struct(F.lit("daily").alias("dimension"), F.col("daily_start").alias("window_start"), F.col("daily_limit").alias("limit")),
            F.struct(F.lit("weekly").alias("dimension"), F.col("weekly_start").alias("window_start"), F.col("weekly_limit").alias("limit")),
        )
    )
    rows = u.select("account_id", "id", "created_at", "cost", "notify_threshold", dims.alias("d")).select(
        "account_id", "id", "created_at", "cost", "notify_threshold", "d.*"
    ).where(F.col("limit").isNotNull())
    # Running spend per window, split by hour so one busy account is not one task; the
    # all-time window has no start and stands in as the epoch for the split's join keys.
    rows = rows.withColumn("_ws", F.coalesce(F.col("window_start"), F.timestamp_micros(F.lit(0))))
    run = running_sum(rows, ["account_id", "dimension", "_ws"], [F.col("created_at"), F.col("id")], F.col("cost"), F.date_trunc("hour", "created_at"), "used")
    remaining = F.col("limit") - F.col("used")
    raw = F.btrim(F.col("notify_threshold"))
    # A threshold is a fixed remainder, or a percentage of the limit when written with '%'.
    threshold = F.when(raw.endswith("%"), F.col("limit") * F.rtrim(raw, F.lit("%")).try_cast("decimal(20,8)") / 100).otherwise(raw.try_cast("decimal(20,8)"))
    return run.groupBy("account_id", "dimension", "window_start").agg(
        F.first("limit").alias("limit"),
        F.max("used").cast(MONEY).alias("used"),
        F.min(F.when(F.col("used") >= F.col("limit"), F.struct("created_at", "id")))["id"].alias("exhausted_by"),
        F.min(F.when(threshold.isNotNull() & (remaining <= threshold), F.struct("created_at", "id")))["id"].alias("warned_by"),
    )


def capacity_utilization(usage: DataFrame, accounts: DataFrame, groups: DataFrame, users: DataFrame, sample_seconds: int = 60) -> DataFrame:
    """In-flight requests at each sample instant against account, group and user concurrency.

    A request is in flight over [created_at - duration, created_at); samples
    fall on multiples of ``sample_seconds``. Each request explodes only into
    the samples it spans, so the work grows with traffic, not with a grid.
    Waiting is the demand above the limit. An account counts fully in each of its groups.
    """
    end = F.unix_micros("created_at")
    start = end - F.coalesce(F.col("duration_ms"), F.lit(0)).cast("long") * 1000
    step = sample_seconds * 1_000_000
    first = (F.floor(start / step) + 1) * step
    samples = F.sequence(first, end - 1, F.lit(step))
    inflight = usage.select("account_id", "user_id", "group_id", F.explode(F.when(end - 1 >= first, samples).otherwise(F.array().cast("array<bigint>"))).alias("s"))
    per_account = inflight.groupBy("account_id", "s").agg(F.count(F.lit(1)).alias("used"))
    acc = bounded_broadcast(accounts.select(F.col("id").alias("account_id"), F.col("concurrency").alias("limit"), F.col("group_ids")))
    a = per_account.join(acc, "account_id", "left")
    account_level = a.select(F.lit("account").alias("level"), F.col("account_id").alias("entity_id"), "s", "used", "limit")
    # Idle accounts of a group add to what it can take.
    group_limits = accounts.select(F.explode(F.array_distinct("group_ids")).alias("entity_id"), "concurrency").groupBy("entity_id").agg(F.sum("concurrency").alias("limit"))
    group_level = (
        a.select(F.explode(F.array_distinct("group_ids")).alias("entity_id"), "s", "used")
        .groupBy("entity_id", "s")
        .agg(F.sum("used").alias("used"))
        .join(group_limits, "entity_id")
        .select(F.lit("group").alias("level"), "entity_id", "s", "used", "limit")
    )
    per_user = inflight.groupBy("user_id", "s").agg(F.count(F.lit(1)).alias("used"))
    user_level = per_user.join(users.select(F.col("id").alias("user_id"), F.col("concurrency").alias("limit")), "user_id", "left").select(
        F.lit("user").alias("level"), F.col("user_id").alias("entity_id"), "s", "used", "limit"
    )
    levels = account_level.unionByName(group_level).unionByName(user_level)
    waiting = F.greatest(F.col("used") - F.coalesce(F.col("limit"), F.col("used")), F.lit(0))
    return levels.groupBy("level", "entity_id").agg(
        F.max("limit").cast("long").alias("max_concurrency"),
        F.max("used").alias("peak_in_flight"),
        F.avg("used").alias("avg_in_flight"),
        F.max(waiting).alias("peak_waiting"),
        F.count(F.when(waiting > 0, 1)).alias("saturated_samples"),
        F.count(F.lit(1)).alias("samples"),
    ).withColumn("peak_utilization", F.try_divide(F.col("peak_in_flight").cast("double"), F.col("max_concurrency").cast("double")))


def rerate_usage(usage: DataFrame, prices: DataFrame, groups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Re-rate usage end to end: account model mapping, channel prices over the catalog, token costs, group multiplier.

    Returns every row with its recorded and recomputed costs; unpriced rows
    keep their recorded costs and are flagged.
    """
    mapped = P.map_models(usage, accounts).select("id", "mapped_model")
    u = usage.join(mapped, "id").withColumn("_orig_model", F.col("model")).withColumn("model", F.col("mapped_model"))
    u = P.with_channel_entry(P.with_base_prices(u, prices), prices)
    ctx = F.col("input_tokens").cast("long") + F.col("cache_read_tokens").cast("long")
    hit = F.try_element_at(F.filter(F.col("chan.intervals"), lambda i: (i["lo"] < ctx) & (i["hi"].isNull() | (ctx <= i["hi"]))), F.lit(1))
    has_iv = F.coalesce(F.size(F.col("chan.intervals")) > 0, F.lit(False))
    cols = list(P.TOKEN_PRICE_COLUMNS)
    base = F.col("base")
    eff = F.when(hit.isNotNull(), F.struct(*[F.coalesce(hit["p"][c], F.lit(0).cast("decimal(20,12)")).alias(c) for c in cols], *[F.lit(None).cast(t).alias(n) for n, t in (("long_context_threshold", "long"), ("long_context_input_multiplier", MULT), ("long_context_output_multiplier", MULT))])).when(
        ~has_iv & F.col("chan.flat").isNotNull() & base.isNotNull(),
        F.struct(*[F.coalesce(F.col("chan.flat")[c], base[c]).alias(c) for c in cols], base["long_context_threshold"].alias("long_context_threshold"), base["long_context_input_multiplier"].alias("long_context_input_multiplier"), base["long_context_output_multiplier"].alias("long_context_output_multiplier")),
    ).otherwise(F.when(base.isNotNull(), F.struct(*[base[c].alias(c) for c in cols + ["long_context_threshold", "long_context_input_multiplier", "long_context_output_multiplier"]])))
    priced = P.group_multiplier(u.withColumn("_eff", eff), groups).withColumn("rate_multiplier", F.col("multiplier"))
    recorded = usage.select("id", F.col("total_cost").alias("recorded_total_cost"), F.col("actual_cost").alias("recorded_actual_cost"))
    rated = P.rate_tokens(priced.drop("total_cost", "actual_cost", "input_cost", "output_cost", "image_output_cost", "cache_creation_cost", "cache_read_cost"), "_eff")
    out = rated.select("id", "mapped_model", "multiplier", F.col("_eff").isNull().alias("unpriced"), "total_cost", "actual_cost").join(recorded, "id")
    return out.select(
        "id",
        "mapped_model",
        "multiplier",
        "unpriced",
        F.col("recorded_total_cost").cast(MONEY).alias("recorded_total_cost"),
        F.coalesce("total_cost", "recorded_total_cost").cast(MONEY).alias("total_cost"),
        F.col("recorded_actual_cost").cast(MONEY).alias("recorded_actual_cost"),
        F.coalesce("actual_cost", "recorded_actual_cost").cast(MONEY).alias("actual_cost"),
    )
