"""Migration from another gateway's export.

The export holds records of all kinds in one table, told apart by ``source``. It keeps money as quota
units, times as epoch seconds, states as integer codes and group memberships as comma-separated
names. Every record gets an outcome. A record goes only if everything it belongs to goes, so a
rejected token takes its logs with it, and each rejection has its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.functions.broadcast import bounded_broadcast

# Quota units per unit of money in the legacy system.
QUOTA_PER_UNIT = 500_000
# Legacy state codes.
LEGACY_USER_STATUS = {1: "active", 2: "disabled"}
LEGACY_KEY_STATUS = {1: "active", 2: "disabled", 3: "expired", 4: "exhausted"}
LEGACY_VOUCHER_STATUS = {1: "unused", 2: "disabled", 3: "used"}
LEGACY_LOG_USAGE = 2
SOURCES = ("user", "token", "channel", "log", "top_up", "voucher")


def _status(c: Column, mapping: dict[int, str]) -> Column:
    out = F.lit("unknown")
    for code, name in mapping.items():
        out = F.when(c == code, F.lit(name)).otherwise(out)
    return out


def _money(units: Column) -> Column:
    return (F.coalesce(units, F.lit(0)).cast("decimal(20,0)") / F.lit(QUOTA_PER_UNIT)).cast("decimal(38,6)")


def _time(seconds: str) -> Column:
    return F.when(F.col(seconds) > 0, F.timestamp_seconds(seconds))


def _amount() -> Column:
    """The money that a record holds."""
    source, paid = F.col("source"), F.coalesce(F.when(F.col("money") > 0, F.col("money")), F.col("amount"), F.lit(0))
    return (
        F.when(source.isin("user", "voucher"), _money(F.col("quota")))
        .when(source == "log", _money(F.abs("quota")))
        .when(source == "top_up", paid.cast("decimal(38,6)"))
        .otherwise(F.lit(0).cast("decimal(38,6)"))
    )


def with_outcomes(export: DataFrame) -> DataFrame:
    """``export`` with ``outcome``: 'kept', or the first reason against the record.

    Logs, the bulk of an export, meet only the ids of users, kept tokens and channels. A null reference points to nothing.
    """
    def ids(source: str, name: str) -> DataFrame:
        return export.where(F.col("source") == source).select(F.col("id").alias(name)).distinct().withColumn(f"{name}_found", F.lit(True))

    users = ids("user", "user_id")
    known = F.coalesce(F.col("source").isin(*SOURCES), F.lit(False))
    others = export.where(F.coalesce(F.col("source") != "log", F.lit(True))).join(users, "user_id", "left")
    keyed = F.col("source").isin("token", "voucher")
    early = (
        F.when(~known, "unknown_source")
        .when(keyed & (F.coalesce("key", F.lit("")) == ""), "no_key")
        .when(F.col("source").isin("token", "top_up") & F.col("user_id_found").isNull(), "no_user")
    )
    others = others.withColumn("outcome", early)
    first = others.where(keyed & F.col("outcome").isNull()).groupBy("source", "key").agg(F.min("id").alias("first_id"))
    others = others.join(first, ["source", "key"], "left").withColumn("outcome", F.coalesce("outcome", F.when(F.col("id") > F.col("first_id"), "repeated_key"), F.lit("kept")))

    tokens = others.where((F.col("source") == "token") & (F.col("outcome") == "kept")).select(F.col("id").alias("token_id"), F.lit(True).alias("token_id_found")).distinct()
    logs = export.where(F.col("source") == "log").join(users, "user_id", "left").join(tokens, "token_id", "left").join(ids("channel", "channel_id"), "channel_id", "left")
    reason = F.when(F.coalesce(F.col("type") != LEGACY_LOG_USAGE, F.lit(True)), "not_usage")
    for reference, name in (("user_id", "no_user"), ("token_id", "no_token"), ("channel_id", "no_channel")):
        reason = reason.when(F.col(f"{reference}_found").isNull(), name)
    columns = [*export.columns, "outcome"]
    return others.select(columns).unionByName(logs.withColumn("outcome", reason.otherwise("kept")).select(columns))


def check_migration(export: DataFrame) -> DataFrame:
    """A dry run: per record whether it carries over, else why not, and the money it holds."""
    return with_outcomes(export).select("id", "source", "outcome", _amount().alias("amount"))


def migration_report(checked: DataFrame) -> DataFrame:
    """Records and money per source and outcome."""
    return checked.groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("records"), F.sum("amount").cast("decimal(38,6)").alias("amount"))


def import_legacy(export: DataFrame) -> dict[str, DataFrame]:
    """The records that carry over, as rows of this system's tables, and ``rejected`` ones with their reasons."""
    checked = with_outcomes(export).withColumn("_amount", _amount())

    def kept(source: str) -> DataFrame:
        return checked.where((F.col("source") == source) & (F.col("outcome") == "kept"))

    blank = lambda name: F.nullif(F.btrim(name), F.lit(""))
    numbered = lambda prefix, suffix="": F.concat(F.lit(prefix), F.col("id").cast("string"), F.lit(suffix))
    return {
        "app_users": kept("user").select(
            "id", F.coalesce(blank("email"), numbered("user", "@legacy.invalid")).alias("email"), F.coalesce(blank("name"), numbered("user")).alias("username"),
            _status(F.col("status"), LEGACY_USER_STATUS).alias("status"), F.col("_amount").alias("balance"), _time("created_at").alias("created_at"),
        ),
        "api_keys": kept("token").select(
            "id", "user_id", "key", _status(F.col("status"), LEGACY_KEY_STATUS).alias("status"),
            # 0 stands for no limit here, so a limit that is used up keeps what was spent of it.
            F.when(F.col("unlimited_quota"), F.lit(0)).otherwise(_money(F.coalesce("remain_quota", F.lit(0)) + F.coalesce("used_quota", F.lit(0)))).cast("decimal(38,6)").alias("quota"),
            _money(F.col("used_quota")).alias("quota_used"), _time("created_at").alias("created_at"),
        ),
        "usage_logs": kept("log").select(
            "id", "user_id", F.col("token_id").alias("api_key_id"), F.col("channel_id").alias("account_id"), F.coalesce("model_name", F.lit("")).alias("model"),
            F.coalesce("prompt_tokens", F.lit(0)).alias("input_tokens"), F.coalesce("completion_tokens", F.lit(0)).alias("output_tokens"),
            F.col("_amount").alias("actual_cost"), _time("created_at").alias("created_at"),
        ),
        "payment_orders": kept("top_up").select(
            "id", "user_id", F.col("_amount").alias("amount"),
            F.when(F.lower("payment_status") == "success", "COMPLETED").otherwise(F.upper(F.coalesce("payment_status", F.lit("pending")))).alias("status"), _time("created_at").alias("created_at"),
        ),
        "vouchers": kept("voucher").select(
            "id", "key", F.col("_amount").alias("value"), _status(F.col("status"), LEGACY_VOUCHER_STATUS).alias("status"),
            F.when(F.col("used_user_id") > 0, F.col("used_user_id")).alias("used_by"), _time("expired_time").alias("expires_at"), _time("created_at").alias("created_at"),
        ),
        "upstream_accounts": kept("channel").select(
            "id", F.coalesce(blank("name"), numbered("channel-")).alias("name"),
            F.when(F.col("type") == 14, "anthropic").when(F.col("type").isin(24, 41), "gemini").otherwise("openai").alias("platform"),
            _status(F.col("status"), LEGACY_USER_STATUS).alias("status"), F.col("priority"), _time("created_at").alias("created_at"),
        ),
        "rejected": checked.where(F.col("outcome") != "kept").select("id", "source", "outcome", F.col("_amount").alias("amount")),
    }


def import_identities(export: DataFrame, providers: tuple[tuple[str, str], ...] = (("github", "github_id"), ("oidc", "oidc_id"))) -> DataFrame:
    """One owner for each provider's subject, the user with the lowest id, and how many users claim it."""
    claims = F.explode(F.array(*(F.struct(F.lit(name).alias("provider"), F.col(column).alias("subject")) for name, column in providers)))
    users = export.where(F.col("source") == "user").select("id", claims.alias("c"))
    return users.where(F.col("c.subject") != "").groupBy("c.provider", "c.subject").agg(F.min("id").alias("user_id"), F.count_distinct("id").alias("claims"))


def derive_memberships(users: DataFrame, channels: DataFrame, groups: DataFrame) -> DataFrame:
    """User and account group links from comma lists, group platforms and fallback accounts.

    ``users(id, group_list)``, ``channels(id, platform, group_list, priority)``,
    ``groups(id, name)``. A group's platform is its most common account
    platform (smallest name on ties); a group no account serves receives the
    accounts of its platform at the lowest priority.
    """
    names = groups.select(F.col("id").alias("group_id"), F.lower(F.btrim("name")).alias("gname"))
    names_b = bounded_broadcast(names)

    def explode_list(df, id_col):
        return df.select(F.col(id_col).alias("entity_id"), F.explode(F.split("group_list", ",")).alias("g"), *[c for c in df.columns if c not in (id_col, "group_list")]).where(
            F.btrim("g") != ""
        ).withColumn("gname", F.lower(F.btrim("g")))

    u = explode_list(users, "id").join(names_b, "gname").select(F.lit("user").alias("kind"), "entity_id", "group_id", F.lit(None).cast("int").alias("priority"), F.lit("listed").alias("source"))
    c = explode_list(channels, "id").join(names_b, "gname")
    lowest = channels.agg(F.max("priority")).scalar()
    acc = c.select(F.lit("account").alias("kind"), "entity_id", "group_id", F.coalesce(F.col("priority"), lowest).cast("int").alias("priority"), F.lit("listed").alias("source"))
    counts = c.groupBy("group_id", "platform").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("group_id").orderBy(F.col("n").desc(), F.col("platform").asc())
    platform = counts.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("group_id", "platform")
    plat_rows = platform.select(F.lit("group_platform").alias("kind"), F.col("group_id").alias("entity_id"), "group_id", F.lit(None).cast("int").alias("priority"), F.col("platform").alias("source"))
    empty = names.join(c.select("group_id").distinct(), "group_id", "left_anti")
    # Fallback platform of an empty group: the most common platform over all channels.
    top_platform = channels.groupBy("platform").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("platform")).limit(1).select("platform")
    fallback = (
        empty.join(F.broadcast(top_platform), how="left")
        .join(channels.select(F.col("id").alias("entity_id"), "platform"), "platform")
        .select(F.lit("account").alias("kind"), "entity_id", "group_id", lowest.cast("int").alias("priority"), F.lit("fallback").alias("source"))
    )
    return u.unionByName(acc).unionByName(plat_rows).unionByName(fallback)
