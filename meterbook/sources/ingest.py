"""Idempotent ingestion of usage and error logs.

The recorder may send a request twice (a retry under a new id) and may send the
same row twice (same id). The stored usage table keeps the first row per
``(request_id, api_key_id)``, ordered by ``(created_at, id)``; rows without a
request id are never merged. That stored table is the *accepted usage* every
report reads.

Winner selection is an aggregate, not a window: ``min(struct(created_at, id))``
per request key is combined map-side, so a hot key or a burst of retries never
lands whole in one task. The full rows then shuffle once, by ``id``, to drop
exact copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.functions.measures import trim_blanks, trim_or_null
from meterbook.functions.errors import classify_errors
from meterbook.session import checkpoint_root
from meterbook.sources.files import holds_data


def effective_request_type() -> Column:
    """request_type, or from legacy flags when 0: websocket 3, stream 2, else sync 1."""
    return (
        F.when(F.col("request_type") != 0, F.col("request_type"))
        .when(F.col("openai_ws_mode"), F.lit(3))
        .when(F.col("stream"), F.lit(2))
        .otherwise(F.lit(1))
        .cast("short")
    )


# Canonical inbound endpoints, checked in this order; other paths are kept as sent.
CANONICAL_ENDPOINTS = [
    ("/v1/chat/completions", "/v1/chat/completions"),
    ("/v1/messages", "/v1/messages"),
    ("/v1/images/generations", "/v1/images/generations"),
    ("/images/generations", "/v1/images/generations"),
    ("/v1/images/edits", "/v1/images/edits"),
    ("/images/edits", "/v1/images/edits"),
    ("/v1/responses", "/v1/responses"),
    ("/v1beta/models", "/v1beta/models"),
]


def canonical_endpoint(c: str) -> Column:
    """The endpoint family a logged path belongs to (trimmed path when none matches)."""
    path = F.btrim(F.col(c))
    out = path
    for fragment, name in reversed(CANONICAL_ENDPOINTS):
        out = F.when(path.contains(fragment), F.lit(name)).otherwise(out)
    return out


def normalize_usage(raw: DataFrame) -> DataFrame:
    """Trimmed request id, effective request type, requested and upstream model, canonical endpoint, log date."""
    requested = F.coalesce(trim_or_null("requested_model"), F.col("model"))
    return (
        raw.withColumn("request_id", trim_blanks("request_id"))
        .withColumn("effective_request_type", effective_request_type())
        .withColumn("requested_model", requested)
        .withColumn("upstream_model", F.coalesce(trim_or_null("upstream_model"), F.col("requested_model")))
        .withColumn("inbound_canonical", canonical_endpoint("inbound_endpoint"))
        .withColumn("log_date", F.to_date("created_at"))
    )


def _request_key() -> list[Column]:
    # Rows without a request id form singleton groups keyed by their own id.
    return [
        F.col("request_id"),
        F.col("api_key_id"),
        F.when(F.col("request_id").isNull(), F.col("id")).alias("_solo"),
    ]


def winner_ids(norm: DataFrame) -> DataFrame:
    """Ids that win their request key: least (created_at, id)."""
    return norm.groupBy(*_request_key()).agg(F.min(F.struct("created_at", "id"))["id"].alias("id")).select("id")


def accepted_usage(raw: DataFrame, condition: Column | None = None) -> DataFrame:
    """The usage rows an idempotent ingest keeps, normalised, one row per id.

    ``condition`` selects among them. It reaches the scan of the full rows, since copies of an id
    are identical. Winners are still chosen from all rows, of which only the key columns are read.
    """
    norm = normalize_usage(raw)
    rows = norm if condition is None else norm.where(condition)
    return rows.join(winner_ids(norm), "id", "left_semi").dropDuplicates(["id"])


def label_usage_batch(raw: DataFrame, existing_keys: DataFrame | None = None) -> DataFrame:
    """One row per distinct id: inserted or duplicate, with the copy count.

    ``existing_keys`` holds ``(request_id, api_key_id)`` and ``id`` of rows already
    stored; a row matching either is a duplicate, so a rerun inserts nothing.
    """
    norm = normalize_usage(raw)
    per_id = (
        norm.withColumn("n_copies", F.count(F.lit(1)).over(Window.partitionBy("id")).cast("int"))
        .withColumn("_rn", F.row_number().over(Window.partitionBy("id").orderBy("created_at")))
        .where("_rn = 1")
        .drop("_rn")
    )
    wins = winner_ids(norm).withColumn("_win", F.lit(True))
    labelled = per_id.join(wins, "id", "left").withColumn("status", F.when(F.col("_win"), "inserted").otherwise("duplicate"))
    if existing_keys is not None:
        seen_key = existing_keys.where(F.col("request_id").isNotNull()).select("request_id", "api_key_id").distinct()
        seen_id = existing_keys.select("id").distinct()
        labelled = (
            labelled.join(seen_key.withColumn("_seen_key", F.lit(True)), ["request_id", "api_key_id"], "left")
            .join(seen_id.withColumn("_seen_id", F.lit(True)), "id", "left")
            .withColumn(
                "status",
                F.when(F.col("_seen_key") | F.col("_seen_id"), F.lit("duplicate")).otherwise(F.col("status")),
            )
            .drop("_seen_key", "_seen_id")
        )
    return labelled.drop("_win")


INGEST_REPORT_COLUMNS = [
    "id",
    "request_id",
    "api_key_id",
    "status",
    "n_copies",
    "effective_request_type",
    "requested_model",
    "upstream_model",
    "log_date",
]


def append_usage(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Append the inserted rows of ``batch`` to the date-partitioned usage table.

    Returns the per-id report. The stored table is read for its keys first, so
    running the same batch again appends nothing.
    """
    stored = spark.read.parquet(table_path).select("id", "request_id", "api_key_id") if holds_data(spark, table_path) else None
    checkpoint_root(spark)
    report = label_usage_batch(batch, stored).checkpoint()
    inserted = report.where(F.col("status") == "inserted").drop("status", "n_copies")
    inserted.write.mode("append").partitionBy("log_date").parquet(table_path)
    return report


def ingest_errors(raw: DataFrame) -> DataFrame:
    """Classify raw error rows and stamp their UTC log date."""
    return classify_errors(raw).withColumn("log_date", F.to_date("created_at"))


def append_errors(errors: DataFrame, table_path: str) -> None:
    ingest_errors(errors).write.mode("append").partitionBy("log_date").parquet(table_path)
