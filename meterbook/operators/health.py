"""Service health: SLA, latency, traffic, errors, probes and account state.

Usage and error logs are unioned into one narrow frame (platform, bucket and
0/1 flags) before aggregating, so a report over both logs is a single shuffle.
Zero-filled series join their aggregate onto a bucket spine built with
``spark.range`` from the requested range, whose length the caller chooses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.functions.broadcast import bounded_broadcast
from meterbook.functions.errors import effective_status, error_status, failover_attempts
from meterbook.functions.measures import MONEY, in_range, money_sum, round_half_away, tokens

PERCENTILES = [0.5, 0.9, 0.95, 0.99]


def usage_platform(usage: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach the platform of each usage row's plan group ('unknown' without one)."""
    g = bounded_broadcast(groups.select(F.col("id").alias("_gid"), F.col("platform").alias("_gplatform")))
    return (
        usage.join(g, usage["group_id"] == g["_gid"], "left")
        .withColumn("platform", F.coalesce(F.col("_gplatform"), F.lit("unknown")))
        .drop("_gid", "_gplatform")
    )


def sla_errors_frame(errors: DataFrame) -> DataFrame:
    """Classified error rows the SLA counts: not token counting, status >= 400."""
    return errors.where(~F.col("is_count_tokens") & (error_status() >= 400)).withColumn(
        "platform", F.coalesce(F.col("platform"), F.lit("unknown"))
    )


def _error_flags() -> list[Column]:
    provider = (F.col("error_owner") == "provider") & ~F.col("is_business_limited")
    st = effective_status()
    return [
        F.lit(0).alias("s"),
        F.lit(1).alias("e"),
        F.col("is_business_limited").cast("int").alias("bl"),
        (provider & ~st.isin(429, 529)).cast("int").alias("up"),
        (provider & (st == 429)).cast("int").alias("u429"),
        (provider & (st == 529)).cast("int").alias("u529"),
    ]


def _success_flags() -> list[Column]:
    return [F.lit(1).alias("s")] + [F.lit(0).alias(c) for c in ("e", "bl", "up", "u429", "u529")]


def _sla_counts() -> list[Column]:
    return [
        F.sum("s").cast("long").alias("successes"),
        F.sum("e").cast("long").alias("errors"),
        F.sum("bl").cast("long").alias("business_limited"),
        (F.sum("e") - F.sum("bl")).cast("long").alias("sla_errors"),
        F.sum("up").cast("long").alias("upstream"),
        F.sum("u429").cast("long").alias("upstream_429"),
        F.sum("u529").cast("long").alias("upstream_529"),
    ]


def rate4(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to 4 decimals; 0 when den is 0."""
    return F.when(den > 0, round_half_away(num.cast("double") / den.cast("double"), 4)).otherwise(F.lit(0.0))


def sla_overview(usage: DataFrame, errors: DataFrame) -> DataFrame:
    """Per platform plus 'all'. ``usage`` carries platform; ``errors`` are classified."""
    both = usage.select("platform", *_success_flags()).unionByName(sla_errors_frame(errors).select("platform", *_error_flags()))
    agg = both.groupingSets([[], ["platform"]], "platform").agg(F.grouping_id("platform").alias("_g"), *_sla_counts())
    den = F.col("successes") + F.col("sla_errors")
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("platform")).alias("platform"),
        "successes",
        "errors",
        "business_limited",
        "sla_errors",
        "upstream",
        "upstream_429",
        "upstream_529",
        rate4(F.col("successes"), den).alias("sla"),
        rate4(F.col("sla_errors"), den).alias("error_rate"),
        rate4(F.col("upstream"), den).alias("upstream_rate"),
    )


def _rounded_long(c: Column) -> Column:
    return round_half_away(c, 0).cast("long")


def latency_percentiles(usage: DataFrame) -> DataFrame:
    """Exact interpolated percentiles of duration and time to first token, per model and overall."""
    metrics = F.array(
        F.struct(F.lit("duration").alias("metric"), F.col("duration_ms").alias("v")),
        F.struct(F.lit("ttft").alias("metric"), F.col("first_token_ms").alias("v")),
    )
    values = usage.select("model", F.explode(metrics).alias("_m")).select("model", "_m.metric", "_m.v").where(F.col("v").isNotNull())
    agg = values.groupingSets([["metric", "model"], ["metric"]], "metric", "model").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("v", PERCENTILES).alias("_p"),
        F.avg("v").alias("_avg"),
        F.max("v").alias("_max"),
    )
    return agg.select(
        "metric",
        "model",
        "n",
        *[_rounded_long(F.col("_p")[i]).alias(name) for i, name in enumerate(["p50", "p90", "p95", "p99"])],
        _rounded_long(F.col("_avg")).alias("avg"),
        F.col("_max").cast("long").alias("max"),
    )


def latency_percentiles_approx(usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate duration percentiles per model and UTC day (bounded memory per group)."""
    return (
        usage.where(F.col("duration_ms").isNotNull())
        .groupBy("model", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy).alias("_p"))
        .select("model", "day", "n", *[F.col("_p")[i].cast("long").alias(c) for i, c in enumerate(["p50", "p95", "p99"])])
    )


# Latency bins: label and exclusive upper bound in ms (the last bin is open).
LATENCY_BINS = [("0-100", 100), ("100-200", 200), ("200-500", 500), ("500-1000", 1000), ("1000-2000", 2000), ("2000+", None)]


def latency_histogram(usage: DataFrame) -> DataFrame:
    """Counts in six duration bins; empty bins are kept."""
    d = F.col("duration_ms")
    order = F.lit(len(LATENCY_BINS))
    for i, (_, upper) in reversed(list(enumerate(LATENCY_BINS))):
        if upper is not None:
            order = F.when(d < upper, F.lit(i + 1)).otherwise(order)
    counts = usage.where(d.isNotNull()).groupBy(order.alias("bin_order")).agg(F.count(F.lit(1)).alias("count"))
    spark = usage.sparkSession
    bins = spark.createDataFrame([(label, i + 1) for i, (label, _) in enumerate(LATENCY_BINS)], "bin string, bin_order int")
    return bins.join(counts, "bin_order", "left").select("bin", "bin_order", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def _traffic(usage: DataFrame, errors: DataFrame, start: Column, end: Column) -> DataFrame:
    """Narrow union of requests (usage + non-token-counting errors) with their tokens."""
    u = usage.where(in_range("created_at", start, end)).select("created_at", tokens().alias("t"), F.lit(0).cast("long").alias("f"))
    e = errors.where(in_range("created_at", start, end) & ~F.col("is_count_tokens")).select(
        "created_at", F.lit(0).cast("long").alias("t"), F.lit(0).cast("long").alias("f")
    )
    return u.withColumn("r", F.lit(1)).unionByName(e.withColumn("r", F.lit(1)))


def traffic_rates(usage: DataFrame, errors: DataFrame, start: Column, end: Column, range_seconds: int) -> DataFrame:
    """Requests and tokens per second now (last minute), at the busiest minute and on average."""
    per_minute = (
        _traffic(usage, errors, start, end)
        .groupBy(F.date_trunc("minute", "created_at").alias("minute"))
        .agg(F.sum("r").alias("r"), F.sum("t").alias("t"))
    )
    last = end - F.expr("INTERVAL 60 SECONDS")
    s = per_minute.agg(
        F.coalesce(F.sum(F.when(F.col("minute") >= last, F.col("r"))), F.lit(0)).alias("rc"),
        F.coalesce(F.sum(F.when(F.col("minute") >= last, F.col("t"))), F.lit(0)).alias("tc"),
        F.coalesce(F.max("r"), F.lit(0)).alias("rp"),
        F.coalesce(F.max("t"), F.lit(0)).alias("tp"),
        F.coalesce(F.sum("r"), F.lit(0)).alias("ra"),
        F.coalesce(F.sum("t"), F.lit(0)).alias("ta"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.lit(k).alias("kind"), (F.col(c) / d).alias("v"))
            for m, k, c, d in [
                ("requests", "current", "rc", 60),
                ("requests", "peak", "rp", 60),
                ("requests", "average", "ra", range_seconds),
                ("tokens", "current", "tc", 60),
                ("tokens", "peak", "tp", 60),
                ("tokens", "average", "ta", range_seconds),
            ]
        ]
    )
    return s.select(F.explode(rows).alias("x")).select("x.measure", "x.kind", round_half_away(F.col("x.v").cast("double"), 1).alias("per_second"))


def throughput_bucket_seconds(range_seconds: int) -> int:
    """60 s up to 2 hours, 300 s up to 24 hours, else 3600 s."""
    if range_seconds <= 2 * 3600:
        return 60
    if range_seconds <= 24 * 3600:
        return 300
    return 3600


def bucket_spine(spark, start_epoch: int, end_epoch: int, step: int, name: str = "bucket_start") -> DataFrame:
    """Epoch-aligned bucket starts covering [start, end)."""
    first = start_epoch - start_epoch % step
    return spark.range(first, end_epoch, step).select(F.timestamp_seconds("id").alias(name))


def epoch_bucket(c: str | Column, step: int) -> Column:
    secs = F.unix_seconds(F.col(c) if isinstance(c, str) else c)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(step)))


def throughput_trend(usage: DataFrame, errors: DataFrame, start_epoch: int, end_epoch: int) -> DataFrame:
    """Requests, tokens, failovers and rates per epoch-aligned bucket, zero-filled."""
    step = throughput_bucket_seconds(end_epoch - start_epoch)
    start, end = F.timestamp_seconds(F.lit(start_epoch)), F.timestamp_seconds(F.lit(end_epoch))
    fails = errors.where(in_range("created_at", start, end)).select(
        "created_at", F.lit(0).cast("long").alias("t"), failover_attempts().alias("f"), F.lit(0).alias("r")
    )
    agg = (
        _traffic(usage, errors, start, end)
        .unionByName(fails)
        .groupBy(epoch_bucket("created_at", step).alias("bucket_start"))
        .agg(F.sum("r").alias("requests"), F.sum("t").alias("tokens"), F.sum("f").alias("failovers"))
    )
    spine = bucket_spine(usage.sparkSession, start_epoch, end_epoch, step)
    out = spine.join(agg, "bucket_start", "left").select(
        "bucket_start", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("requests", "tokens", "failovers")]
    )
    return out.withColumn("rps", round_half_away(F.col("requests") / step, 1)).withColumn("tps", round_half_away(F.col("tokens") / step, 1))


def failover_counts(errors: DataFrame) -> DataFrame:
    """Failover attempts and requests with any, per UTC hour (recovered requests included)."""
    return (
        errors.select(F.date_trunc("hour", "created_at").alias("hour_start"), failover_attempts().alias("f"))
        .where(F.col("f") > 0)
        .groupBy("hour_start")
        .agg(F.sum("f").alias("failovers"), F.count(F.lit(1)).alias("requests"))
    )


def traffic_breakdown(usage: DataFrame, errors: DataFrame, n: int = 10) -> DataFrame:
    """Successes and errors per platform, and the top ``n`` groups within each platform."""
    both = usage.select("platform", "group_id", F.lit(1).alias("s"), F.lit(0).alias("e")).unionByName(
        sla_errors_frame(errors).select("platform", "group_id", F.lit(0).alias("s"), F.lit(1).alias("e"))
    )
    agg = both.groupingSets([["platform"], ["platform", "group_id"]], "platform", "group_id").agg(
        F.grouping_id("platform", "group_id").alias("_g"),
        F.sum("s").cast("long").alias("successes"),
        F.sum("e").cast("long").alias("errors"),
    ).withColumn("total", F.col("successes") + F.col("errors"))
    plat = agg.where(F.col("_g") == 1).select(F.lit("platform").alias("level"), "platform", F.lit(None).cast("long").alias("group_id"), "successes", "errors", "total", F.lit(None).cast("int").alias("rank"))
    w = Window.partitionBy("platform").orderBy(F.col("total").desc(), F.col("group_id").asc())
    grp = (
        agg.where((F.col("_g") == 0) & F.col("group_id").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(F.lit("group").alias("level"), "platform", "group_id", "successes", "errors", "total", "rank")
    )
    return plat.unionByName(grp)


def error_counters(errors: DataFrame, bucket: Column) -> DataFrame:
    """The six SLA error counters per bucket (errors are classified)."""
    return (
        sla_errors_frame(errors)
        .select(bucket.alias("bucket"), *_error_flags())
        .groupBy("bucket")
        .agg(
            F.sum("e").cast("long").alias("errors"),
            F.sum("bl").cast("long").alias("business_limited"),
            (F.sum("e") - F.sum("bl")).cast("long").alias("sla_errors"),
            F.sum("up").cast("long").alias("upstream"),
            F.sum("u429").cast("long").alias("upstream_429"),
            F.sum("u529").cast("long").alias("upstream_529"),
        )
    )


ERROR_COUNTERS = ("errors", "business_limited", "sla_errors", "upstream", "upstream_429", "upstream_529")


def error_trend(errors: DataFrame, start_epoch: int, end_epoch: int, step: int = 3600) -> DataFrame:
    """The six error counters per bucket, zero-filled."""
    start, end = F.timestamp_seconds(F.lit(start_epoch)), F.timestamp_seconds(F.lit(end_epoch))
    agg = error_counters(errors.where(in_range("created_at", start, end)), epoch_bucket("created_at", step))
    spine = bucket_spine(errors.sparkSession, start_epoch, end_epoch, step, "hour_start")
    return spine.join(agg.withColumnRenamed("bucket", "hour_start"), "hour_start", "left").select(
        "hour_start", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ERROR_COUNTERS]
    )


def error_distribution(errors: DataFrame, n: int = 20) -> DataFrame:
    """Top statuses (upstream status preferred), split into SLA and business-limited counts."""
    status = F.coalesce(F.col("upstream_status_code"), F.col("status_code"))
    agg = (
        errors.where(~F.col("is_count_tokens") & status.isNotNull())
        .groupBy(status.alias("status"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.count(F.when(~F.col("is_business_limited"), 1)).alias("sla_count"),
            F.count(F.when(F.col("is_business_limited"), 1)).alias("business_limited_count"),
        )
    )
    order = [F.col("count").desc(), F.col("status").asc()]
    top = agg.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    kept = top.select(F.sum("count")).scalar()
    return top.withColumn("share", round_half_away(F.col("count") / kept, 4))


def generation_speed(usage: DataFrame, prefix: str = "gpt", n: int = 20) -> DataFrame:
    """Per model with the prefix: mean output tokens per second, first-token time and duration."""
    out, dur = F.col("output_tokens"), F.col("duration_ms")
    agg = (
        usage.where(F.lower("model").startswith(prefix.lower()))
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.avg(F.when((out > 0) & (dur > 0), out.cast("double") * 1000 / dur)).alias("avg_tps"),
            F.avg("first_token_ms").alias("avg_ttft_ms"),
            F.avg("duration_ms").alias("avg_duration_ms"),
        )
    )
    return agg.orderBy(F.col("requests").desc(), F.col("model").asc()).limit(n)


def _trim_all(c: str) -> Column:
    return F.btrim(F.col(c), F.lit(" \t\r\n\f\v"))


def correlate_errors(errors: DataFrame) -> DataFrame:
    """Link failed requests to provider errors by request id, else by client request id."""
    a = errors.select(F.col("id").alias("error_id"), _trim_all("request_id").alias("rid"), _trim_all("client_request_id").alias("crid"))
    b = errors.where(F.col("error_owner") == "provider").select(
        F.col("id").alias("provider_error_id"), _trim_all("request_id").alias("b_rid"), _trim_all("client_request_id").alias("b_crid")
    )
    by_rid = (
        a.where(F.col("rid") != "")
        .join(b.where(F.col("b_rid") != ""), F.col("rid") == F.col("b_rid"))
        .where(F.col("error_id") != F.col("provider_error_id"))
        .select("error_id", "provider_error_id", F.lit("request_id").alias("via"))
    )
    by_crid = (
        a.where(F.coalesce(F.col("rid"), F.lit("")) == "")
        .where(F.col("crid") != "")
        .join(b.where(F.col("b_crid") != ""), F.col("crid") == F.col("b_crid"))
        .where(F.col("error_id") != F.col("provider_error_id"))
        .select("error_id", "provider_error_id", F.lit("client_request_id").alias("via"))
    )
    return by_rid.unionByName(by_crid)


def business_health(error_rate: Column, upstream_rate: Column, ttft_p99: Column) -> Column:
    """Average of two linear ramps: worst error rate 1% -> 10%, first-token p99 1 s -> 3 s."""
    e = F.greatest(F.least(F.greatest(error_rate * 100, F.lit(0.0)), F.lit(100.0)), F.least(F.greatest(upstream_rate * 100, F.lit(0.0)), F.lit(100.0)))
    err = F.when(e <= 1, F.lit(100.0)).when(e <= 10, (10 - e) / 9 * 100).otherwise(F.lit(0.0))
    p = ttft_p99.cast("double")
    ttft = F.when(p.isNull() | (p <= 1000), F.lit(100.0)).when(p <= 3000, (3000 - p) / 2000 * 100).otherwise(F.lit(0.0))
    return err * 0.5 + ttft * 0.5


def health_score(business: Column, infra: Column, idle: Column) -> Column:
    """0.7 x business + 0.3 x infrastructure, rounded and clamped; idle scores 100."""
    score = round_half_away(F.least(F.greatest(business * 0.7 + infra * 0.3, F.lit(0.0)), F.lit(100.0)), 0).cast("int")
    return F.when(idle, F.lit(100)).otherwise(score)


def daily_health(usage: DataFrame, errors: DataFrame, start_day: str, days: int) -> DataFrame:
    """Daily health score (platform 'all') with the infrastructure part held at full marks."""
    both = usage.select(F.to_date("created_at").alias("day"), "first_token_ms", *_success_flags()).unionByName(
        sla_errors_frame(errors).select(F.to_date("created_at").alias("day"), F.lit(None).cast("int").alias("first_token_ms"), *_error_flags())
    )
    agg = both.groupBy("day").agg(*_sla_counts(), F.percentile("first_token_ms", 0.99).alias("_p99"))
    spark = usage.sparkSession
    spine = spark.range(days).select(F.date_add(F.lit(start_day).cast("date"), F.col("id").cast("int")).alias("day"))
    den = F.col("successes") + F.col("sla_errors")
    j = spine.join(agg, "day", "left").select(
        "day",
        F.coalesce("successes", F.lit(0)).alias("successes"),
        F.coalesce("errors", F.lit(0)).alias("errors"),
        rate4(F.coalesce("sla_errors", F.lit(0)), F.coalesce(den, F.lit(0))).alias("error_rate"),
        rate4(F.coalesce("upstream", F.lit(0)), F.coalesce(den, F.lit(0))).alias("upstream_rate"),
        _rounded_long(F.col("_p99")).alias("ttft_p99"),
    )
    b = business_health(F.col("error_rate"), F.col("upstream_rate"), F.col("ttft_p99"))
    idle = (F.col("successes") == 0) & (F.col("errors") == 0)
    return j.select("day", F.when(idle, F.lit(100.0)).otherwise(b).alias("business"), health_score(b, F.lit(100.0), idle).alias("score"))


def account_states(accounts: DataFrame, now: Column) -> DataFrame:
    """O15 flags: error masks rate-limited, overloaded and temporarily unschedulable."""
    err = F.col("status") == "error"
    return (
        accounts.where(F.col("deleted_at").isNull() | (F.col("deleted_at") > now))
        .withColumn("is_error", err)
        .withColumn("is_rate_limited", ~err & F.coalesce(F.col("rate_limit_reset_at") > now, F.lit(False)))
        .withColumn("is_overloaded", ~err & F.coalesce(F.col("overload_until") > now, F.lit(False)))
        .withColumn("is_temp_unschedulable", ~err & F.coalesce(F.col("temp_unschedulable_until") > now, F.lit(False)))
        .withColumn(
            "is_available",
            (F.col("status") == "active")
            & F.col("schedulable")
            & ~F.col("is_error")
            & ~F.col("is_rate_limited")
            & ~F.col("is_overloaded")
            & ~F.col("is_temp_unschedulable"),
        )
    )


def account_availability(accounts: DataFrame, now: Column) -> DataFrame:
    """Counts by platform (group_id null) and by (platform, group); an account counts once per group."""
    s = account_states(accounts, now)
    scopes = F.concat(F.array(F.lit(None).cast("long")), F.coalesce(F.array_distinct("group_ids"), F.array().cast("array<bigint>")))
    return (
        s.select("platform", F.explode(scopes).alias("group_id"), "is_available", "is_rate_limited", "is_overloaded", "is_error")
        .groupBy("platform", "group_id")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count(F.when(F.col("is_available"), 1)).alias("available"),
            F.count(F.when(F.col("is_rate_limited"), 1)).alias("rate_limited"),
            F.count(F.when(F.col("is_overloaded"), 1)).alias("overloaded"),
            F.count(F.when(F.col("is_error"), 1)).alias("error"),
        )
    )


def probe_availability(probes: DataFrame, now: Column, windows=(7, 15, 30)) -> DataFrame:
    """Availability over trailing windows, degraded counted as up; mean latency truncated."""
    longest = max(windows)
    recent = probes.where(in_range("checked_at", now - F.make_dt_interval(days=F.lit(longest)), now))
    hit = F.filter(F.array(*[F.lit(d) for d in windows]), lambda d: F.col("checked_at") >= now - F.make_dt_interval(days=d))
    agg = (
        recent.select("monitor_id", "model", "status", "latency_ms", F.explode(hit).alias("days"))
        .groupBy("monitor_id", "model", "days")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count(F.when(F.col("status").isin("operational", "degraded"), 1)).alias("up"),
            F.avg("latency_ms").alias("_lat"),
        )
    )
    return agg.select(
        "monitor_id",
        "model",
        F.col("days").cast("int"),
        "total",
        "up",
        round_half_away(F.col("up") * 100.0 / F.col("total"), 2).alias("availability"),
        F.when(F.col("_lat").isNotNull(), F.col("_lat").cast("long")).alias("avg_latency_ms"),
    )


def probe_timeline(probes: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` probes per monitor and model (map-side group limit applies)."""
    w = Window.partitionBy("monitor_id", "model").orderBy(F.col("checked_at").desc(), F.col("id").desc())
    return (
        probes.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("monitor_id", "model", "position", "id", "status", "latency_ms", "checked_at")
    )


def probe_daily(probes: DataFrame) -> DataFrame:
    """Per monitor, model and UTC day: counts by status and latency sums and counts."""
    st = F.col("status")
    return probes.groupBy("monitor_id", "model", F.to_date("checked_at").alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count(F.when(st == s, 1)).alias(s) for s in ("operational", "degraded", "failed", "error")],
        F.coalesce(F.sum("latency_ms"), F.lit(0)).cast("long").alias("latency_sum"),
        F.count("latency_ms").alias("latency_count"),
        F.coalesce(F.sum("ping_latency_ms"), F.lit(0)).cast("long").alias("ping_sum"),
        F.count("ping_latency_ms").alias("ping_count"),
    )


def platform_daily(usage: DataFrame, errors: DataFrame) -> DataFrame:
    """Per platform and UTC day: traffic, SLA, p99 duration and revenue in one shuffle."""
    u = usage.select(F.to_date("created_at").alias("day"), "platform", "duration_ms", "actual_cost", *_success_flags())
    e = sla_errors_frame(errors).select(
        F.to_date("created_at").alias("day"), "platform", F.lit(None).cast("int").alias("duration_ms"),
        F.lit(None).cast("decimal(20,10)").alias("actual_cost"), *_error_flags()
    )
    agg = u.unionByName(e).groupBy("platform", "day").agg(
        *_sla_counts(), F.percentile("duration_ms", 0.99).alias("_p99"), money_sum("actual_cost").alias("revenue")
    )
    den = F.col("successes") + F.col("sla_errors")
    return agg.select(
        "platform",
        "day",
        "successes",
        "sla_errors",
        rate4(F.col("successes"), den).alias("sla"),
        _rounded_long(F.col("_p99")).alias("duration_p99"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )
