"""Small hand-built tables with the stored schemas; unspecified columns take neutral defaults."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import types as T

from meterbook.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def _default(field: T.StructField):
    if not field.nullable:
        return None
    return None


NEUTRAL = {
    "usage_logs": {
        "user_id": 1, "api_key_id": 1, "account_id": 1, "model": "m", "input_tokens": 0, "output_tokens": 0,
        "cache_creation_tokens": 0, "cache_read_tokens": 0, "cache_creation_5m_tokens": 0, "cache_creation_1h_tokens": 0,
        "image_output_tokens": 0, "image_count": 0, "input_cost": "0", "output_cost": "0", "image_output_cost": "0",
        "cache_creation_cost": "0", "cache_read_cost": "0", "total_cost": "0", "actual_cost": "0", "rate_multiplier": "1",
        "billing_type": 0, "request_type": 1, "stream": False, "openai_ws_mode": False, "cache_ttl_overridden": False,
    },
    "error_logs": {"is_count_tokens": False, "resolved": False},
}


def frame(spark, name: str, rows: list[dict]):
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    defaults = NEUTRAL.get(name, {})
    out = []
    for r in rows:
        rec = []
        for f in schema.fields:
            v = r.get(f.name, defaults.get(f.name))
            if isinstance(f.dataType, T.DecimalType) and v is not None:
                v = decimal.Decimal(str(v))
            if isinstance(f.dataType, T.TimestampType) and isinstance(v, str):
                v = t(v)
            rec.append(v)
        out.append(tuple(rec))
    return spark.createDataFrame(out, schema)
