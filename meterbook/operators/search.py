"""Search, timelines and segmentation.

Searches are filters pushed into the scan, a top-k sort (``orderBy().limit()``
becomes ``TakeOrderedAndProject``, one bounded heap per task) and joins of the
page's few rows to the dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.functions.broadcast import bounded_broadcast


def page(df: DataFrame, order: list[Column], page_no: int, size: int) -> DataFrame:
    """Rows ``(page_no-1)*size+1 .. page_no*size`` in ``order``, with their 1-based position."""
    first = (page_no - 1) * size
    top = df.orderBy(*order).limit(first + size)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col("position") > first)


def search_usage(usage: DataFrame, users: DataFrame, keys: DataFrame, accounts: DataFrame, groups: DataFrame, condition: Column, page_no: int = 1, size: int = 20) -> DataFrame:
    """One page of filtered usage, newest first (id breaks ties), with four dimensions attached."""
    hits = page(usage.where(condition), [F.col("created_at").desc(), F.col("id").desc()], page_no, size)
    return (
        hits.join(users.select(F.col("id").alias("user_id"), "email"), "user_id", "left")
        .join(keys.select(F.col("id").alias("api_key_id"), F.col("name").alias("key_name")), "api_key_id", "left")
        .join(accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account_name")), "account_id", "left")
        .join(groups.select(F.col("id").alias("group_id"), F.btrim("name").alias("group_name")), "group_id", "left")
        .select("position", "id", "created_at", "email", "key_name", "account_name", "group_name", "actual_cost")
    )


def error_view(errors: DataFrame, view: str) -> DataFrame:
    """Views over classified errors: 'errors' (SLA-relevant), 'excluded' (business-limited) or 'all'."""
    real = (F.coalesce(F.col("status_code"), F.lit(0)) >= 400) | (F.col("error_phase") == "upstream")
    if view == "errors":
        return errors.where(~F.col("is_business_limited") & real)
    if view == "excluded":
        return errors.where(F.col("is_business_limited"))
    return errors


def search_errors(errors: DataFrame, users: DataFrame, condition: Column, email_suffix: str | None, view: str = "errors", size: int = 50) -> DataFrame:
    """Error search by view, status, owner, text and user email, newest first."""
    hits = error_view(errors, view).where(condition)
    if email_suffix is not None:
        matched = users.where(F.lower(F.btrim("email")).endswith(email_suffix.lower())).select(F.col("id").alias("user_id"))
        hits = hits.join(matched, "user_id", "left_semi")
    return page(hits, [F.col("created_at").desc(), F.col("id").desc()], 1, size).select("position", "id", "created_at", "status_code")


def search_moderation(logs: DataFrame, condition: Column, size: int = 100) -> DataFrame:
    """Moderation log search, newest first."""
    return page(logs.where(condition), [F.col("created_at").desc(), F.col("id").desc()], 1, size).select(
        "position", "id", "created_at", "highest_category"
    )


def request_timeline(usage: DataFrame, errors: DataFrame, groups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Successes and errors in one list; platform falls back from row to group to account."""
    g = bounded_broadcast(groups.select(F.col("id").alias("group_id"), F.col("platform").alias("_gp")))
    a = bounded_broadcast(accounts.select(F.col("id").alias("account_id"), F.col("platform").alias("_ap")))
    u = usage.select(
        F.lit("success").alias("kind"), "id", "created_at", F.lit(None).cast("string").alias("_own"), "group_id", "account_id", "model",
        F.lit(None).cast("int").alias("status_code"), "duration_ms",
    )
    e = errors.select(
        F.lit("error").alias("kind"), "id", "created_at", F.col("platform").alias("_own"), "group_id", "account_id", "model", "status_code", "duration_ms"
    )
    both = u.unionByName(e).join(g, "group_id", "left").join(a, "account_id", "left")
    order = [F.col("created_at").desc(), F.col("kind").asc(), F.col("id").desc()]
    return both.withColumn("platform", F.coalesce("_own", "_gp", "_ap")).withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "position", "kind", "id", "created_at", "platform", "model", "status_code", "duration_ms"
    )


def users_by_attributes(users: DataFrame, conditions: list[tuple[str, str]]) -> DataFrame:
    """Users matching every (attribute, substring) condition, ignoring case (relational division).

    Attributes are unpivoted to (user, attribute, value); the small condition
    table is broadcast; a user qualifies when it meets all conditions.
    """
    spark = users.sparkSession
    attrs = sorted({a for a, _ in conditions})
    long = users.select(F.col("id").alias("user_id"), *[F.col(a).cast("string") for a in attrs]).unpivot("user_id", attrs, "attribute", "value")
    cond = spark.createDataFrame([(i, a, s.lower()) for i, (a, s) in enumerate(conditions)], "cond_id int, attribute string, needle string")
    hits = long.join(F.broadcast(cond), "attribute").where(F.lower("value").contains(F.col("needle")))
    return hits.groupBy("user_id").agg(F.count_distinct("cond_id").alias("_n")).where(F.col("_n") == len(conditions)).select("user_id")


def active_subscription_groups(subs: DataFrame, now: Column) -> DataFrame:
    """Per user: the set of groups with an active subscription at ``now``."""
    active = subs.where(
        (F.col("status") == "active")
        & (F.col("starts_at") <= now)
        & (now < F.col("expires_at"))
        & (F.col("deleted_at").isNull() | (F.col("deleted_at") > now))
    )
    return active.groupBy("user_id").agg(F.collect_set("group_id").alias("active_groups"))


def audience(users: DataFrame, subs: DataFrame, rule_groups: list[list[dict]], now: Column) -> DataFrame:
    """Segment live users by an OR of AND groups over balance and active subscriptions.

    A condition is ``{"balance": (op, value)}`` or ``{"subscribed_to": [group ids]}``.
    No groups matches everyone; an empty group matches nobody.
    """
    live = users.where(F.col("deleted_at").isNull() | (F.col("deleted_at") > now))
    j = live.join(active_subscription_groups(subs, now), F.col("id") == F.col("user_id"), "left")
    ops = {">=": lambda a, b: a >= b, ">": lambda a, b: a > b, "<": lambda a, b: a < b, "<=": lambda a, b: a <= b, "==": lambda a, b: a == b}

    def cond(c: dict) -> Column:
        if "balance" in c:
            op, v = c["balance"]
            return ops[op](F.col("balance"), F.lit(v))
        groups = F.array(*[F.lit(g).cast("long") for g in c["subscribed_to"]])
        return F.coalesce(F.arrays_overlap(F.coalesce(F.col("active_groups"), F.array().cast("array<bigint>")), groups), F.lit(False))

    first = F.lit(None).cast("int")
    for i in reversed(range(len(rule_groups))):
        conds = rule_groups[i]
        if not conds:
            continue
        m = F.lit(True)
        for c in conds:
            m = m & cond(c)
        first = F.when(m, F.lit(i + 1)).otherwise(first)
    matched = F.lit(True) if not rule_groups else first.isNotNull()
    return j.select(F.col("id").alias("user_id"), matched.alias("matched"), first.alias("first_group"))


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


def address_bits(address: Column) -> Column:
    """The version and the bits of an IPv4 or IPv6 address as text, null for anything else; equal for all spellings of an address."""
    text = F.lower(F.regexp_replace(address, r"^\s+|\s+$", ""))
    octets = F.split(text, r"\.")
    four = F.concat(F.lit("4"), F.array_join(F.transform(octets, lambda o: F.lpad(F.bin(o.try_cast("long")), 8, "0")), ""))

    # The last 32 bits of an IPv6 address may be written as an IPv4 address.
    tail = F.split(F.regexp_extract(text, rf":((?:{_OCTET}\.){{3}}{_OCTET})$", 1), r"\.")
    pair = lambda i: F.lower(F.hex(F.try_element_at(tail, F.lit(i)).try_cast("long") * 256 + F.try_element_at(tail, F.lit(i + 1)).try_cast("long")))
    plain = F.when(F.size(tail) == 4, F.concat(F.regexp_replace(text, r"[\d.]+$", ""), pair(1), F.lit(":"), pair(3))).otherwise(text)
    halves = F.split(F.regexp_replace(plain, r"%[^%/]+$", ""), "::", -1)
    groups = lambda half: F.when(F.coalesce(half, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(half, ":", -1))
    left, right = groups(halves[0]), groups(F.try_element_at(halves, F.lit(2)))
    missing = 8 - F.size(left) - F.size(right)
    filled = F.concat(left, F.array_repeat(F.lit("0"), F.greatest(missing, F.lit(0))), right)
    six = F.concat(F.lit("6"), F.array_join(F.transform(filled, lambda g: F.lpad(F.conv(g, 16, 2), 16, "0")), ""))
    shaped = F.when(F.size(halves) == 1, missing == 0).otherwise((F.size(halves) == 2) & (missing >= 1))
    valid = shaped & F.forall(filled, lambda g: g.rlike("^[0-9a-f]{1,4}$"))
    return F.when(text.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"), four).when(text.contains(":") & valid, six)


def network_bits(entry: Column) -> Column:
    """The bits that all addresses of a network begin with: an address, or a block such as 10.0.0.0/8. Null for anything else."""
    parts = F.split(F.regexp_replace(entry, r"^\s+|\s+$", ""), "/", -1)
    bits, size = address_bits(parts[0]), F.when(parts[1].rlike(r"^\d{1,4}$"), parts[1].try_cast("int"))
    # One character more, for the version.
    return F.when(F.size(parts) == 1, bits).when((F.size(parts) == 2) & (size < F.length(bits)), F.left(bits, size + 1))


def ip_policy_audit(usage: DataFrame, keys: DataFrame) -> DataFrame:
    """Requests whose client address breaks the key's allow or deny list (deny wins).

    Each key's lists become bit prefixes once. An address lies in a network if its bits begin with the network's.
    """
    def prefixes(name: str) -> Column:
        return F.filter(F.transform(F.coalesce(name, F.array().cast("array<string>")), network_bits), lambda n: n.isNotNull())

    listed = lambda name: F.size(F.coalesce(name, F.array().cast("array<string>"))) > 0
    lists = keys.where(listed("ip_whitelist") | listed("ip_blacklist")).select(
        F.col("id").alias("api_key_id"), prefixes("ip_whitelist").alias("allowed"), prefixes("ip_blacklist").alias("denied"), listed("ip_whitelist").alias("closed")
    )
    # Few keys have lists, so addresses are read after the join.
    j = usage.select("id", "api_key_id", "ip_address").join(lists, "api_key_id").withColumn("bits", address_bits(F.col("ip_address")))

    def inside(name: str) -> Column:
        return F.exists(name, lambda n: F.col("bits").startswith(n))

    reason = F.when(F.col("bits").isNull(), "invalid").when(inside("denied"), "denied").when(F.col("closed") & ~inside("allowed"), "not_allowed")
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("id", "api_key_id", "ip_address", "reason")
