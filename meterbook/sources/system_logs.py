"""The index of the service's own log: what is kept of it, without secrets, and how it is searched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.masking import redact, redact_json
from meterbook.functions.measures import trim_or_null
from meterbook.sources.files import holds_data

# Levels and components worth keeping; the rest of the log is of no use once the moment has passed.
INDEXED_LEVELS = ("warn", "warning", "error", "fatal", "panic", "dpanic")
INDEXED_COMPONENTS = ("http.access", "audit")


def index_system_logs(events: DataFrame) -> DataFrame:
    """The events worth keeping, one row per id: warnings and worse, and all access and audit events.

    Ids and names are lifted out of ``fields``, a JSON object whose component overrides the event's own.
    Broken or missing fields count as empty. Message and fields hold no secrets afterwards.
    """
    parsed = F.try_parse_json("fields")

    def lifted(name: str, kind: str = "string") -> Column:
        return F.try_variant_get("_f", f"$.{name}", kind)

    known = events.withColumn("_f", parsed).withColumn("level", F.lower(F.coalesce(trim_or_null("level"), F.lit(""))))
    known = known.withColumn("_own", lifted("component"))
    known = known.withColumn("component", F.coalesce(trim_or_null("_own"), trim_or_null("component"), F.lit("app")))
    kept = F.col("level").isin(*INDEXED_LEVELS)
    for name in INDEXED_COMPONENTS:
        kept = kept | F.lower("component").contains(name)
    return known.where(kept).select(
        "id",
        "logged_at",
        F.to_date("logged_at").alias("log_date"),
        "level",
        "component",
        *(lifted(name).alias(name) for name in ("request_id", "platform", "model")),
        *(lifted(name, "long").alias(name) for name in ("user_id", "account_id")),
        redact(F.regexp_replace("message", r"^\s+|\s+$", "")).alias("message"),
        redact_json(F.col("fields")).alias("fields"),
    ).dropDuplicates(["id"])


def append_system_logs(spark: SparkSession, events: DataFrame, table_path: str) -> DataFrame:
    """Append the events worth keeping to the index, partitioned by UTC date, and return the whole index.

    Events that the index holds already are left out, so a rerun adds nothing. Only the dates of the batch are searched for them.
    """
    fresh = index_system_logs(events)
    if holds_data(spark, table_path):
        stored = spark.read.parquet(table_path)
        fresh = fresh.join(stored.select("id", "log_date"), ["id", "log_date"], "left_anti").select(*fresh.columns)
    fresh.write.mode("append").partitionBy("log_date").parquet(table_path)
    return spark.read.schema(fresh.schema).parquet(table_path)


def search_system_logs(index: DataFrame, level: str, start: Column, end: Column, text: str, size: int = 50) -> DataFrame:
    """The newest ``size`` indexed events of a level in [start, end) that hold the text, with the number of all matches."""
    holds = F.lit(False)
    for name in ("message", "request_id", "fields"):
        holds = holds | F.coalesce(F.lower(name).contains(text.lower()), F.lit(False))
    found = index.where((F.col("level") == level) & (F.col("logged_at") >= start) & (F.col("logged_at") < end) & holds)
    matches = found.select(F.count(F.lit(1))).scalar()
    page = found.orderBy(F.desc("logged_at"), F.desc("id")).limit(size).select("id", "logged_at", "component")
    # The page is small and its order is made sure of again.
    rows = F.array_sort(F.collect_list(F.struct((-F.unix_micros("logged_at")).alias("t"), (-F.col("id")).alias("n"), "id", "logged_at", "component")))
    placed = page.agg(rows.alias("rows")).select(F.posexplode("rows").alias("place", "row"))
    return placed.select((F.col("place") + 1).alias("position"), "row.id", "row.logged_at", "row.component", matches.alias("matches"))
