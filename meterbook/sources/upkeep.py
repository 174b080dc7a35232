"""Table upkeep: retention, purges, billing-key archive and exports.

Writers never delete what they did not write: retention and purges produce a
new snapshot of the table (only the boundary date partitions are filtered row
by row; fully expired partitions are pruned from the scan), and partition
swaps use Spark's dynamic partition overwrite on the output the caller names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.measures import trim_blanks
from meterbook.session import checkpoint_root
from meterbook.sources.files import replace_partitions

# Retention defaults in days.
RETENTION_DAYS = {"usage_logs": 90, "error_logs": 30, "moderation_flagged": 180, "moderation_unflagged": 3}


def kept_by_retention(table: str, df: DataFrame, now: Column, days: dict | None = None) -> Column:
    """Predicate of rows to keep: created_at at or after now minus the table's retention."""
    d = {**RETENTION_DAYS, **(days or {})}

    def since(n):
        return now - F.make_dt_interval(days=F.lit(n))

    if table == "moderation_logs":
        return F.when(F.col("flagged"), F.col("created_at") >= since(d["moderation_flagged"])).otherwise(
            F.col("created_at") >= since(d["moderation_unflagged"])
        )
    return F.col("created_at") >= since(d[table])


def retention_report(tables: dict[str, DataFrame], now: Column, days: dict | None = None) -> DataFrame:
    """Rows before and after retention per table (copies included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_before"), F.count(F.when(kept_by_retention(name, df, now, days), 1)).alias("rows_after")).select(
            F.lit(name).alias("table_name"), "rows_before", "rows_after"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_retained(df: DataFrame, table: str, now: Column, out_path: str, date_col: str = "log_date", days: dict | None = None) -> None:
    """Write the rows kept by retention as a date-partitioned snapshot.

    The retention predicate implies a bound on the date column, which Spark
    uses to skip wholly expired date partitions of a partitioned source.
    """
    d = {**RETENTION_DAYS, **(days or {})}
    shortest = min(d["moderation_flagged"], d["moderation_unflagged"]) if table == "moderation_logs" else d[table]
    longest = max(d["moderation_flagged"], d["moderation_unflagged"]) if table == "moderation_logs" else d[table]
    dated = df if date_col in df.columns else df.withColumn(date_col, F.to_date("created_at"))
    bound = F.to_date(now - F.make_dt_interval(days=F.lit(longest)))
    del shortest
    dated.where((F.col(date_col) >= bound) & kept_by_retention(table, dated, now, days)).write.mode("overwrite").partitionBy(date_col).parquet(out_path)


def purge_rows(df: DataFrame, start: Column | None, end: Column | None, condition: Column) -> DataFrame:
    """The rows that survive a purge. A purge needs a time range; a null condition keeps the row."""
    if start is None or end is None:
        raise ValueError("a usage purge needs a time range")
    doomed = (F.col("created_at") >= start) & (F.col("created_at") < end) & condition
    return df.where(~F.coalesce(doomed, F.lit(False)))


def purge_usage_table(spark: SparkSession, table_path: str, start: dt.datetime, end: dt.datetime, condition: Column, date_col: str = "log_date") -> list[dt.date]:
    """Delete the matching rows of [start, end) from a table partitioned by UTC date, and return the dates it touched.

    Only dates with matching rows are written again; one that loses all its rows becomes empty. Refresh the rollups of these dates afterwards.
    """
    table = spark.read.parquet(table_path)
    low, high = (F.lit(x).cast("timestamp") for x in (start, end))
    near = table.where(F.col(date_col).between(start.date(), end.date()))
    touched = near.where((F.col("created_at") >= low) & (F.col("created_at") < high) & condition).select(date_col).distinct()
    days = sorted(r[0] for r in touched.collect())
    # Read in full before the files that it comes from are replaced.
    checkpoint_root(spark)
    survivors = purge_rows(near.where(F.col(date_col).isin(days)), low, high, condition).checkpoint()
    replace_partitions(survivors, table_path, date_col, days)
    return days


def billing_keys(usage: DataFrame) -> DataFrame:
    """Billing keys of accepted usage: (request_id, api_key_id) with the key's first time."""
    return (
        usage.where(F.col("request_id").isNotNull())
        .groupBy(trim_blanks("request_id").alias("request_id"), "api_key_id")
        .agg(F.min("created_at").alias("created_at"))
    )


def archive_billing_keys(hot: DataFrame, archive: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
    """Move hot keys older than ``cutoff`` into the archive, each key once.

    Returns the new (hot, archive). Moving is an anti join on the key, so a
    rerun moves nothing and the archive never holds a key twice.
    """
    key = ["request_id", "api_key_id"]
    old = hot.where(F.col("created_at") < cutoff)
    moved = old.join(archive.select(*key), key, "left_anti")
    new_archive = archive.unionByName(moved.select(*archive.columns)).dropDuplicates(key)
    new_hot = hot.where(F.col("created_at") >= cutoff)
    return new_hot, new_archive


# Leading characters a spreadsheet reads as the start of a formula.
FORMULA_PREFIXES = ("=", "+", "-", "@", "\t", "\r")


def neutralise_formula(c: Column) -> Column:
    """Prefix an apostrophe to text starting with a formula character; null becomes ''."""
    starts = F.lit(False)
    for p in FORMULA_PREFIXES:
        starts = starts | c.startswith(p)
    return F.when(c.isNull(), F.lit("")).when(starts, F.concat(F.lit("'"), c)).otherwise(c)


def usage_export_rows(usage: DataFrame) -> DataFrame:
    """Usage rows as export cells; costs with 10 decimals."""
    return usage.select(
        "id",
        "created_at",
        *[neutralise_formula(F.col(c)).alias(c) for c in ("model", "user_agent", "inbound_endpoint")],
        F.regexp_replace(F.format_number(F.col("actual_cost"), 10), ",", "").alias("actual_cost"),
    )


def export_csv(df: DataFrame, out_path: str) -> None:
    """Write one CSV folder with a header row."""
    df.write.mode("overwrite").option("header", True).csv(out_path)
