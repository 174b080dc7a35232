"""Prompt extraction, screening, flags, violation counts, redaction and payload sanitizing."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from meterbook.functions import masking


def test_redaction_masks_secrets_and_keeps_prose(spark):
    # Made-up secrets for the test.
    text = "see https://x.example/a?b=1 token=abcdef123456 sent Bearer abcdefghijklmnop sk-live-0123456789abcdef key and 123e4567-e89b-12d3-a456-426614174000 ok"
    out = spark.createDataFrame([(text,)], "t string").select(masking.redact(F.col("t")).alias("r"), masking.redaction_hits(F.col("t")).alias("n")).first()
    r = out["r"]
    for secret in ("https://", "abcdef123456", "abcdefghijklmnop", "sk-live-0123456789abcdef", "123e4567-e89b"):
        assert secret not in r
    assert r.startswith("see ") and r.endswith(" ok") and "token=" in r and out["n"] >= 5
