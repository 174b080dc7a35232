"""Masking secrets in logged text and in JSON of any shape."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MASK = "[REDACTED]"

# What must not stay readable in logged text, by kind. Group 1 stays, the rest of the match is masked.
SECRET_KINDS = {
    "private key block": r"(?s)()-----BEGIN [A-Z ]*PRIVATE KEY-----.*?(?:-----END [A-Z ]*-----|\z)",
    "address": r"()\b[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s\"'<>]+",
    "value given to a secret's name": r"(?i)(\b[\w-]{0,40}(?:password|passwd|secret|token|key|cookie)[\"']?\s{0,3}[=:]\s{0,3}[\"']?)[^\s\"',;&}]{6,}",
    "authorization header": r"(?i)(\b(?:bearer|basic)\s+)[\w.~+/=-]{8,}",
    # The header of such a token is JSON, so its encoded form begins with the code of an opening brace and quote.
    "signed web token": r"()\beyJ[\w-]{7,}\.[\w-]{10,}\.[\w-]{10,}",
    "key with a vendor's prefix": r"()\b(?:AKIA|ASIA|AIza|gh[opsru]_|glpat-|xox[abprs]-|[sr]k[-_])[\w-]{12,}",
    "unique identifier": r"()\b[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\b",
    "digest": r"()\b[0-9a-fA-F]{32,}\b",
}

# A JSON field whose name speaks of a secret. Counters such as max_tokens end in "s" and stay.
SECRET_FIELD = re.compile(r'"[\w.-]*(?:(?:passw|passphrase|secret|credential|cookie|authorization|signature)[\w.-]*|token|key|jwt)"\s*:\s*', re.IGNORECASE)
_JSON = json.JSONDecoder()


def redact(text: Column, *left_out: str) -> Column:
    """The text with every kind of secret masked, but for the kinds ``left_out``."""
    for kind, pattern in SECRET_KINDS.items():
        if kind not in left_out:
            text = F.regexp_replace(text, pattern, "$1" + MASK)
    return text


def redaction_hits(text: Column) -> Column:
    """How many secrets the original text shows; one that fits two kinds counts twice."""
    return sum((F.regexp_count(text, F.lit(pattern)) for pattern in SECRET_KINDS.values()), F.lit(0))


def mask_fields(text: str | None) -> str | None:
    """JSON text with the values of secret fields masked at any depth, whatever their type; null for broken JSON.

    A null value stays, as it tells nothing. Everything else is kept letter by letter.
    """
    if text is None:
        return None
    out, at = [], 0
    try:
        while found := SECRET_FIELD.search(text, at):
            _, end = _JSON.raw_decode(text, found.end())
            hidden = text[found.end() : end]
            out += text[at : found.end()], "null" if hidden == "null" else f'"{MASK}"'
            at = end
    except (json.JSONDecodeError, RecursionError):
        return None
    return "".join(out) + text[at:]


@F.pandas_udf(StringType())
def _mask_fields(text: pd.Series) -> pd.Series:
    return text.map(mask_fields, na_action="ignore")


def mask_secret_fields(text: Column) -> Column:
    """JSON text with secret fields masked at any depth. Null for text that isn't JSON."""
    return _mask_fields(F.when(F.try_parse_json(text).isNotNull(), text))


def redact_json(text: Column) -> Column:
    """JSON text without secrets: by the names of fields at any depth, then by their form within texts. Null for text that isn't JSON."""
    # The rule for names in running text would take a number out of its field and break the JSON.
    return redact(mask_secret_fields(text), "value given to a secret's name")
