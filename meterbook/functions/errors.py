"""Error classification from captured error bodies.

Bodies are parsed once with ``try_parse_json`` into a variant; malformed
bodies parse to null and are kept. The class columns feed every SLA, trend,
rollup and search job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Error types kept as written; anything else is mapped from its code.
KNOWN_ERROR_TYPES = (
    "invalid_request_error",
    "authentication_error",
    "rate_limit_error",
    "billing_error",
    "subscription_error",
    "upstream_error",
    "overloaded_error",
    "api_error",
    "not_found_error",
    "forbidden_error",
)

# Codes that put an error in the request phase; with USER_INACTIVE they are business-limited.
CODE_INSUFFICIENT_BALANCE = "INSUFFICIENT_BALANCE"
SUBSCRIPTION_CODES = ("USAGE_LIMIT_EXCEEDED", "SUBSCRIPTION_NOT_FOUND", "SUBSCRIPTION_INVALID")
REQUEST_PHASE_CODES = (CODE_INSUFFICIENT_BALANCE,) + SUBSCRIPTION_CODES
BUSINESS_LIMITED_CODES = REQUEST_PHASE_CODES + ("USER_INACTIVE",)

# Message fragments (lower case) that mark a rate-limit error as the caller's own queueing.
CALLER_QUEUE_WORDS = ("concurrency", "pending", "queue")
NO_ACCOUNTS_MESSAGE = "no available accounts"

NUMERIC_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _vtype(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _vstring(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else ''."""
    return F.when(_vtype(v, path) == "STRING", F.try_variant_get(v, path, "string")).otherwise(F.lit(""))


def parse_error_body(df: DataFrame, body: str = "error_body", fallback: str = "error_message") -> DataFrame:
    """Add ``_type``, ``_msg`` and ``_raw_code`` read from an error body.

    An ``error`` object gives its type, message and numeric code. Otherwise a
    top-level string code and message give type ``api_error``. Unparseable or
    null bodies give empty type and code and fall back to the logged message.
    The body is parsed once into a variant column that later steps reuse.
    """
    v = F.col("_v")
    typed = df.withColumn("_v", F.try_parse_json(F.col(body))).withColumns(
        {
            # 0: not a JSON object, 1: has an ``error`` object, 2: other object.
            "_shape": F.when(~F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)), F.lit(0))
            .when(F.coalesce(_vtype(v, "$.error").startswith("OBJECT"), F.lit(False)), F.lit(1))
            .otherwise(F.lit(2)),
            "_code_t": _vtype(v, "$.error.code"),
            "_e_type": _vstring(v, "$.error.type"),
            "_e_msg": _vstring(v, "$.error.message"),
            "_e_code": F.try_variant_get(v, "$.error.code", "double"),
            "_t_code": _vstring(v, "$.code"),
            "_t_msg": _vstring(v, "$.message"),
        }
    )
    shape, code_t = F.col("_shape"), F.col("_code_t")
    numeric = code_t.isin(*NUMERIC_VARIANT_TYPES) | code_t.startswith("DECIMAL")
    top_any = (F.col("_t_code") != "") | (F.col("_t_msg") != "")
    return typed.withColumns(
        {
            "_type": F.when(shape == 1, F.col("_e_type")).when((shape == 2) & top_any, F.lit("api_error")).otherwise(F.lit("")),
            "_msg": F.when(shape == 1, F.col("_e_msg")).when(shape == 2, F.col("_t_msg")).otherwise(F.coalesce(F.col(fallback), F.lit(""))),
            "_raw_code": F.when((shape == 1) & numeric, F.col("_e_code").cast("long").cast("string"))
            .when(shape == 2, F.col("_t_code"))
            .otherwise(F.lit("")),
        }
    ).drop("_v", "_shape", "_code_t", "_e_type", "_e_msg", "_e_code", "_t_code", "_t_msg")


def _lookup(pairs: dict, key: Column) -> Column:
    """``pairs[key]`` as a map lookup, so ``key`` is referenced once however many cases there are."""
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv]), key)


def classify_errors(errors: DataFrame) -> DataFrame:
    """Add error_type, error_phase, error_owner, is_business_limited and error_code.

    Each class is one lookup over the previous one (maps instead of CASE
    chains), so filters that Catalyst pushes below the projection stay small.
    """
    parsed = parse_error_body(errors).withColumns(
        {"_code": F.btrim(F.col("_raw_code")), "_msg": F.lower(F.col("_msg")), "error_code": F.col("_raw_code")}
    ).drop("_raw_code")
    code, msg = F.col("_code"), F.col("_msg")
    code_types = {CODE_INSUFFICIENT_BALANCE: "billing_error", **{c: "subscription_error" for c in SUBSCRIPTION_CODES}}
    etype = F.when(F.col("_type").isin(*KNOWN_ERROR_TYPES), F.col("_type")).otherwise(
        F.coalesce(_lookup(code_types, code), F.lit("api_error"))
    )
    queue_hit = F.lit(False)
    for word in CALLER_QUEUE_WORDS:
        queue_hit = queue_hit | msg.contains(word)
    by_type = F.create_map(
        F.lit("authentication_error"), F.lit("auth"),
        F.lit("billing_error"), F.lit("request"),
        F.lit("subscription_error"), F.lit("request"),
        F.lit("invalid_request_error"), F.lit("request"),
        F.lit("rate_limit_error"), F.when(queue_hit, F.lit("request")).otherwise(F.lit("upstream")),
        F.lit("upstream_error"), F.lit("upstream"),
        F.lit("overloaded_error"), F.lit("upstream"),
        F.lit("api_error"), F.when(msg.contains(NO_ACCOUNTS_MESSAGE), F.lit("routing")).otherwise(F.lit("internal")),
    )
    phase = F.when(code.isin(*REQUEST_PHASE_CODES), F.lit("request")).otherwise(
        F.coalesce(F.try_element_at(by_type, F.col("error_type")), F.lit("internal"))
    )
    owners = {"upstream": "provider", "request": "client", "auth": "client"}
    return (
        parsed.withColumn("error_type", etype)
        .withColumn("error_phase", phase)
        .withColumn("error_owner", F.coalesce(_lookup(owners, F.col("error_phase")), F.lit("platform")))
        .withColumn("is_business_limited", code.isin(*BUSINESS_LIMITED_CODES))
        .drop("_type", "_code", "_msg")
    )


def error_status() -> Column:
    """coalesce(status_code, 0), the status the SLA counts."""
    return F.coalesce(F.col("status_code"), F.lit(0))


def effective_status() -> Column:
    """Upstream status when known, else the returned status, else 0."""
    return F.coalesce(F.col("upstream_status_code"), F.col("status_code"), F.lit(0))


# Attempt kinds (before any ':' suffix) that count as a failover.
FAILOVER_KINDS = ("failover", "retry_exhausted_failover", "failover_on_400")


def is_failover(kind: Column) -> Column:
    return F.split_part(kind, F.lit(":"), F.lit(1)).isin(*FAILOVER_KINDS)


def failover_attempts() -> Column:
    """Number of nested upstream attempts that were failovers (0 for a null array)."""
    attempts = F.col("upstream_errors")
    hits = F.filter(attempts, lambda a: is_failover(a["kind"]))
    return F.when(attempts.isNull(), F.lit(0)).otherwise(F.size(hits)).cast("long")
