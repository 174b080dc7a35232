"""Error classes, SLA counters, latency and health score against worked cases."""


import numpy as np
from pyspark.sql import functions as F

from meterbook.functions.errors import classify_errors
from meterbook.operators import health as H

from tests.rows import frame, t


def _classes(spark, bodies):
    rows = [{"id": i, "error_body": b, "error_message": m, "created_at": "2025-03-01"} for i, (b, m) in enumerate(bodies)]
    out = classify_errors(frame(spark, "error_logs", rows)).orderBy("id").collect()
    return [(r["error_type"], r["error_phase"], r["error_owner"], r["is_business_limited"], r["error_code"]) for r in out]


def test_error_classification_rules(spark):
    got = _classes(
        spark,
        [
            ('{"type":"error","error":{"type":"rate_limit_error","message":"Concurrency limit"}}', None),
            ('{"type":"error","error":{"type":"rate_limit_error","message":"slow down"}}', None),
            ('{"code":"INSUFFICIENT_BALANCE","message":"no money"}', None),
            ('{"code":"USER_INACTIVE","message":"inactive"}', None),
            ('{"error":{"code":429,"message":"quota"}}', None),
            ("<html>bad gateway</html>", "No available accounts for model"),
            (None, None),
            ('{"error":{"type":"authentication_error","message":"bad key"}}', None),
            ('{"error":{"type":"weird","code":"x"}}', None),
            ('{"error":{"type":"overloaded_error"}}', None),
        ],
    )
    assert got == [
        ("rate_limit_error", "request", "client", False, ""),
        ("rate_limit_error", "upstream", "provider", False, ""),
        ("api_error", "request", "client", True, "INSUFFICIENT_BALANCE"),
        ("api_error", "internal", "platform", True, "USER_INACTIVE"),
        ("api_error", "internal", "platform", False, "429"),
        ("api_error", "routing", "platform", False, ""),
        ("api_error", "internal", "platform", False, ""),
        ("authentication_error", "auth", "client", False, ""),
        ("api_error", "internal", "platform", False, ""),
        ("overloaded_error", "upstream", "provider", False, ""),
    ]


def test_health_score_golden_values(spark):
    df = spark.createDataFrame([(0.05, 0.0, None), (0.0, 0.0, 2000), (0.0, 0.2, 500), (0.005, 0.0, 900)], "er double, ur double, p99 long")
    out = df.select(H.business_health(F.col("er"), F.col("ur"), F.col("p99")).alias("b")).collect()
    assert abs(out[0]["b"] - 77.7777777) < 1e-4
    assert out[1]["b"] == 75.0
    assert out[2]["b"] == 50.0
    assert out[3]["b"] == 100.0
    s = df.select(H.health_score(F.lit(77.78), F.lit(100.0), F.lit(False)).alias("s"), H.health_score(F.lit(0.0), F.lit(0.0), F.lit(True)).alias("idle")).first()
    assert s["s"] == 84 and s["idle"] == 100


def test_latency_percentiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = rng.integers(1, 5000, size=501).tolist()
    rows = [{"id": i, "model": "a" if i % 3 else "b", "duration_ms": v, "first_token_ms": None if i % 4 else v // 3, "created_at": "2025-03-01"} for i, v in enumerate(vals)]
    out = {(r["metric"], r["model"]): r for r in H.latency_percentiles(frame(spark, "usage_logs", rows)).collect()}
    d = np.array(vals)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        want = np.percentile(d, q * 100, method="linear")
        assert out[("duration", None)][col] == int(np.floor(want + 0.5))
    assert out[("duration", None)]["n"] == 501 and out[("ttft", None)]["n"] == len([i for i in range(501) if i % 4 == 0])


def test_histogram_keeps_empty_bins(spark):
    rows = [{"id": i, "duration_ms": v, "created_at": "2025-03-01"} for i, v in enumerate([50, 99, 100, 2000, 99999, None])]
    out = {r["bin"]: r["count"] for r in H.latency_histogram(frame(spark, "usage_logs", rows)).collect()}
    assert out == {"0-100": 2, "100-200": 1, "200-500": 0, "500-1000": 0, "1000-2000": 0, "2000+": 2}


def test_sla_overview_counts_business_limited_and_provider_statuses(spark):
    groups = frame(spark, "plan_groups", [{"id": 1, "name": "g", "platform": "p", "subscription_type": "standard", "rate_multiplier": "1", "image_rate_independent": False, "rpm_limit": 0, "created_at": "2025-01-01"}])
    usage = frame(spark, "usage_logs", [{"id": i, "group_id": 1 if i < 8 else None, "created_at": "2025-03-02"} for i in range(10)])
    up = '{"error":{"type":"upstream_error","message":"x"}}'
    errors = frame(
        spark,
        "error_logs",
        [
            {"id": 1, "platform": "p", "status_code": 502, "error_body": up, "created_at": "2025-03-02"},
            {"id": 2, "platform": "p", "status_code": 429, "upstream_status_code": 429, "error_body": up, "created_at": "2025-03-02"},
            {"id": 3, "platform": "p", "status_code": 402, "error_body": '{"code":"INSUFFICIENT_BALANCE"}', "created_at": "2025-03-02"},
            {"id": 4, "platform": None, "status_code": 500, "created_at": "2025-03-02"},
            {"id": 5, "platform": "p", "status_code": 200, "created_at": "2025-03-02"},
            {"id": 6, "platform": "p", "status_code": 500, "is_count_tokens": True, "created_at": "2025-03-02"},
        ],
    )
    out = {r["platform"]: r for r in H.sla_overview(H.usage_platform(usage, groups), classify_errors(errors)).collect()}
    p = out["p"]
    assert (p["successes"], p["errors"], p["business_limited"], p["sla_errors"], p["upstream"], p["upstream_429"]) == (8, 3, 1, 2, 1, 1)
    assert p["sla"] == 0.8 and out["all"]["successes"] == 10 and out["unknown"]["errors"] == 1
    assert out["all"]["sla"] == round(10 / 13, 4)


def test_canonical_endpoints(spark):
    from meterbook.sources.ingest import canonical_endpoint

    paths = spark.createDataFrame([(" /v1/chat/completions/ ",), ("/openai/v1/responses",), ("/images/edits",), ("/other",)], "p string")
    assert [r[0] for r in paths.select(canonical_endpoint("p")).collect()] == ["/v1/chat/completions", "/v1/responses", "/v1/images/edits", "/other"]


def test_an_episode_ends_at_a_breached_minute_after_a_gap(spark):
    from meterbook.operators.alerts import DEFAULT_RULES, alert_episodes

    # Breaches in minutes 0 to 3 and 5 to 8, no traffic in 4, calm in 9.
    rule = DEFAULT_RULES[0].rule_id
    rows = [(rule, t(f"2025-03-01 00:0{m}:00"), None if m == 4 else 1.0, m not in (4, 9)) for m in range(10)]
    got = alert_episodes(spark.createDataFrame(rows, "rule_id int, minute_end timestamp, value double, breached boolean")).collect()
    assert [(r["fired_at"].minute, r["resolved_at"].minute) for r in got] == [(2, 5)]


def test_peak_concurrent_sessions_matches_a_sequential_sweep(spark):
    import datetime as dt
    import random

    from meterbook.operators.alerts import peak_concurrent_sessions

    rnd = random.Random(13)
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    sessions = []
    for _ in range(1500):
        account = 1 if rnd.random() < 0.5 else rnd.randint(2, 12)
        start = base + dt.timedelta(minutes=rnd.randint(0, 3 * 24 * 60))
        sessions.append((account, start, start + dt.timedelta(minutes=rnd.randint(1, 180))))
    # Sessions that touch: the second starts exactly when the first ends.
    sessions += [(20, base, base + dt.timedelta(hours=1)), (20, base + dt.timedelta(hours=1), base + dt.timedelta(hours=2))]
    df = spark.createDataFrame(sessions, "account_id long, session_start timestamp, session_end timestamp")
    accounts = spark.createDataFrame([(a, 3) for a in range(1, 21)], "id long, concurrency int")
    got = {r["account_id"]: r["peak_sessions"] for r in peak_concurrent_sessions(df, accounts).collect()}
    want = {}
    for a in {s[0] for s in sessions}:
        edges = sorted([(s, 1) for k, s, _ in sessions if k == a] + [(e, -1) for k, _, e in sessions if k == a], key=lambda x: (x[0], x[1]))
        live = peak = 0
        for _, d in edges:
            live += d
            peak = max(peak, live)
        want[a] = peak
    assert got == want and got[20] == 1
