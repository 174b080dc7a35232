"""Masking of nested secrets, pass-through rules and the index of the service's log, on made-up rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from meterbook.functions.masking import MASK, mask_fields, redact_json
from meterbook.functions.measures import ts
from meterbook.operators.error_rules import Rulebook, tag_errors
from meterbook.sources.system_logs import append_system_logs, search_system_logs

from tests.rows import frame, t


def test_secrets_of_any_type_and_depth_are_masked(spark):
    # Made-up credentials.
    body = {
        "model": "m", "max_tokens": 12345678, "credentials": {"user": "x", "more": [1, {"a": "}"}]},
        "tools": [{"headers": {"Authorization": ["a", "b"], "x-api-key": 99887766, "password_hint": None}}],
        "text": 'a "token": still prose', "apiKey": True,
    }
    masked = json.loads(mask_fields(json.dumps(body)))
    assert masked["credentials"] == MASK and masked["apiKey"] == MASK
    assert masked["tools"] == [{"headers": {"Authorization": MASK, "x-api-key": MASK, "password_hint": None}}]
    assert (masked["max_tokens"], masked["text"], masked["model"]) == (12345678, body["text"], "m")
    texts = [json.dumps(body), '{"token": [1, 2', "no json", None, '{"a": "Bearer abcdefghijkl", "monkey": 1234567, "n": 1.50}']
    got = [r[0] for r in spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string").orderBy("i").select(redact_json(F.col("x"))).collect()]
    assert json.loads(got[0]) == masked and got[1:4] == [None] * 3
    assert json.loads(got[4])["a"] == f"Bearer {MASK}" and got[4].endswith('"n": 1.50}')


def rule(rule_id: int, priority: int, codes=None, words=None, mode="any", platforms=None, code=None, enabled=True, skip=False) -> dict:
    return {"rule_id": rule_id, "enabled": enabled, "priority": priority, "match_mode": mode, "platforms": platforms, "error_codes": codes, "keywords": words, "response_code": code, "skip_monitoring": skip}


def test_the_first_matching_rule_governs(spark):
    rules = [
        rule(1, 10), rule(2, 20, [429], ["quota"], "all", ["Gemini"], 503, skip=True), rule(3, 30, [500, 502], ["OVERloaded", None]),
        rule(4, 5, [502], enabled=False), rule(5, 30, [502]), rule(6, 1, [None], None), rule(7, 2, [429], [None], "all"), rule(8, 90, None, ["load"], "all", [None]),
    ]
    errors = frame(spark, "error_logs", [
        {"id": 1, "platform": "gemini", "upstream_status_code": 429, "status_code": 500, "error_body": "Quota exceeded"},
        {"id": 2, "platform": "gemini", "upstream_status_code": 429, "error_body": "slow"},
        {"id": 3, "platform": "openai", "status_code": 400, "error_body": "Model OVERLOADED"},
        {"id": 4, "status_code": 502}, {"id": 5, "error_body": "x" * 100_000 + "overloaded"}, {"id": 6},
    ])
    got = {r["id"]: tuple(r)[1:] for r in tag_errors(errors, frame(spark, "error_rules", rules)).collect()}
    assert got == {1: (2, 503, True), 2: (None, 429, False), 3: (3, 400, False), 4: (3, 502, False), 5: (3, None, False), 6: (None, None, False)}


def test_many_rules_are_searched_at_once():
    book = Rulebook([rule(i, i % 7, [i % 50 + 400], [f"word{i}x"], "all") for i in range(20_000)])
    assert book.governing(400 + 17_777 % 50, None, "of word17777x and word3x")["rule_id"] == 17_777
    assert book.governing(None, None, "word5x") is None


def test_log_events_are_indexed_once_and_found(spark, scratch):
    rows = [
        {"id": 1, "level": " INFO ", "component": "app", "message": "m"},
        {"id": 2, "level": " Warn\t", "component": " ", "message": "\n low disk token=abcdefgh123 \t", "fields": '{"user_id": 7, "request_id": "r1", "secret": {"a": "b"}}'},
        {"id": 3, "level": "info", "component": "gateway", "fields": '{"component": " Http.Access ", "model": "m1", "account_id": 5, "note": "COBALT"}'},
        {"id": 4, "component": "x.AUDIT.y", "fields": '{"component": "worker"'},
        {"id": 5, "level": "ERROR", "component": "a", "message": "cobalt 1"}, {"id": 6, "level": "error", "component": "a", "message": "Cobalt 2"},
    ]
    events = frame(spark, "system_events", [{"logged_at": f"2025-03-0{r['id']} 23:59:59", **r} for r in rows])
    path = scratch + "/index"
    append_system_logs(spark, events.where("id < 5"), path)
    index = append_system_logs(spark, events.unionByName(events), path)
    got = {r["id"]: r for r in index.collect()}
    assert index.count() == 5 and sorted(got) == [2, 3, 4, 5, 6]
    assert (got[2]["level"], got[2]["component"], got[2]["user_id"], got[2]["request_id"]) == ("warn", "app", 7, "r1")
    assert got[2]["message"] == f"low disk token={MASK}" and json.loads(got[2]["fields"])["secret"] == MASK
    assert (got[3]["component"], got[3]["model"], got[3]["account_id"]) == ("Http.Access", "m1", 5)
    assert (got[4]["level"], got[4]["component"], got[4]["fields"]) == ("", "x.AUDIT.y", None) and got[4]["log_date"] == t("2025-03-04").date()
    page = search_system_logs(index, "error", ts("2025-03-01"), ts("2025-04-01"), "COBALT", 1).collect()
    assert [(r["position"], r["id"], r["matches"]) for r in page] == [(1, 6, 2)]
    assert search_system_logs(index, "error", ts("2025-03-01"), ts("2025-04-01"), "absent").collect() == []
