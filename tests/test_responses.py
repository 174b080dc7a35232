"""Captured responses, from bodies made up for the test in the formats of three vendors."""

from __future__ import annotations

import json
from decimal import Decimal

from meterbook.operators import responses as R

from tests.rows import frame


def stream(*events, end="\n\n", broken="") -> str:
    return ": keep-alive\n\n" + "".join(f"data: {json.dumps(e)}{end}" for e in events) + broken + "data: [DONE]" + end


USAGE = {"input_tokens": 100, "output_tokens": 10, "input_tokens_details": {"cached_tokens": 40}}
TURN = {"type": "response.completed", "response": {"usage": USAGE}}
BODIES = [
    ("openai", stream({"type": "response.output_text.delta", "output_index": 1, "delta": "a "}, TURN, {"type": "response.failed", "response": {"usage": {"input_tokens": "9"}}}, TURN, end="\r\n\r\n", broken='data: {"type": "resp\r\n\r\n')),
    ("openai", json.dumps({"object": "response", "output": [], "usage": USAGE})),
    ("anthropic", stream({"type": "message_start", "message": {"usage": {"input_tokens": 7, "output_tokens": 1, "cache_creation_input_tokens": 3}}}, {"type": "content_block_delta", "index": 0, "delta": {"type": "text_delta", "text": "Hé"}}, {"type": "content_block_delta", "index": 0, "delta": {"type": "text_delta", "text": "llo"}}, {"type": "message_delta", "usage": {"input_tokens": 0, "output_tokens": 5}})),
    ("gemini", stream({"candidates": [{"content": {"parts": [{"text": "x"}, {"text": "y"}]}}], "usageMetadata": {"promptTokenCount": 8, "candidatesTokenCount": 1}}, {"candidates": [{"content": {"parts": [{"text": "z"}]}}], "usageMetadata": {"promptTokenCount": 8, "candidatesTokenCount": 4}})),
    ("anthropic", '{"usage": {"input_tokens": 5'), ("gemini", None), (None, "{}"),
]


def captures(spark, models=("m",) * 7, keys=(1,) * 7):
    rows = [{"id": i, "vendor": v, "body": b, "model": models[i], "api_key_id": keys[i], "captured_at": "2025-03-01 23:00:00"} for i, (v, b) in enumerate(BODIES)]
    return frame(spark, "response_captures", rows)


def test_counts_of_all_formats(spark):
    got = {r["request_id"]: (r["input_tokens"], r["output_tokens"], r["cache_read_tokens"], r["cache_creation_tokens"], r["metered"]) for r in R.extract_usage(R.captured_events(captures(spark))).collect()}
    assert got == {0: (200, 20, 80, 0, True), 1: (100, 10, 40, 0, True), 2: (7, 5, 0, 3, True), 3: (8, 4, 0, 0, True), 4: (0, 0, 0, 0, False), 6: (0, 0, 0, 0, False)}


def test_text_is_put_together_for_all_vendors(spark):
    got = {r["request_id"]: r["text"] for r in R.assemble_responses(R.captured_events(captures(spark))).collect()}
    assert got == {0: "a ", 2: "Héllo", 3: "xyz"}


def test_every_response_is_billed_or_set_apart(spark):
    prices = frame(spark, "model_prices", [{"price_id": 1, "model": "M", "input_price": "0.01", "output_price": "0.1", "cache_read_price": "0.001"}])
    keys = frame(spark, "api_keys", [{"id": 1, "user_id": 5, "group_id": 3}, {"id": 2, "user_id": 6, "group_id": 4}, {"id": 3, "user_id": 7}])
    groups = frame(spark, "plan_groups", [{"id": 3, "rate_multiplier": "2"}, {"id": 4, "rate_multiplier": "-1"}])
    rows = R.meter_responses(captures(spark, ("m", "m", "other", None, "m", "m", "m"), (1, 2, 3, 3, 1, 99, 1)), prices, keys, groups)
    got = {r["id"]: (r["user_id"], r["outcome"], r["total_cost"], r["charge"]) for r in rows.collect()}
    first = Decimal("0.01") * 120 + Decimal("0.1") * 20 + Decimal("0.001") * 80
    assert got[0] == (5, "billed", first, first * 2) and got[1] == (6, "billed", first / 2, 0)
    assert {i: r[1] for i, r in got.items() if i > 1} == {2: "no_price", 3: "no_price", 4: "no_usage", 5: "no_usage", 6: "no_usage"}
    assert sum(r["responses"] for r in R.daily_charges(rows).collect()) == 7
