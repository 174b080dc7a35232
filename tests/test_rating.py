"""Closed-form costs for the rating operators (prices per million tokens unless stated)."""

from decimal import Decimal

import pytest

from tests.rows import frame

M = Decimal("0.000001")


def price_row(pid, model, **kw):
    base = {"price_id": pid, "model": model, "input_price": 3 * M, "output_price": 15 * M, "cache_write_price": Decimal("3.75") * M, "cache_read_price": Decimal("0.3") * M}
    base.update(kw)
    return base


def _brute_quota(rows, settings):
    """Per account, in (created_at, id) order: spend, exhaustion and warning per quota window."""
    import datetime as dt

    day, week = dt.timedelta(days=1), dt.timedelta(days=7)
    out = {}
    for acct, cfg in settings.items():
        mine = sorted((r for r in rows if r["account_id"] == acct), key=lambda r: (r["at"], r["id"]))
        open_ = {"daily": (None, None), "weekly": (None, None)}
        for r in mine:
            starts = {"total": None}
            if cfg["mode"] == "rolling":
                for name, length in (("daily", day), ("weekly", week)):
                    start, end = open_[name]
                    if end is None or r["at"] >= end:
                        start, end = r["at"], r["at"] + length
                        open_[name] = (start, end)
                    starts[name] = start
            else:
                shift = dt.timedelta(hours=cfg["hour"])
                local = r["at"] - shift
                d0 = local.replace(hour=0, minute=0, second=0, microsecond=0)
                starts["daily"] = d0 + shift
                starts["weekly"] = d0 - dt.timedelta(days=d0.weekday()) + shift
            for dim, start in starts.items():
                limit = cfg[dim]
                if limit is None:
                    continue
                key = (acct, dim, start)
                used, exhausted, warned = out.get(key, (Decimal(0), None, None))[:3]
                used += r["cost"]
                threshold = limit * Decimal(cfg["notify"][:-1]) / 100 if cfg["notify"].endswith("%") else Decimal(cfg["notify"])
                if exhausted is None and used >= limit:
                    exhausted = r["id"]
                if warned is None and limit - used <= threshold:
                    warned = r["id"]
                out[key] = (used, exhausted, warned, limit)
    return out


def test_account_quota_matches_brute_force_with_a_busy_rolling_account(spark):
    import datetime as dt
    import json
    import random

    from meterbook.operators.supply import account_quota

    rnd = random.Random(17)
    utc = dt.timezone.utc
    base = dt.datetime(2025, 1, 1, tzinfo=utc)
    rows = []
    for i in range(1200):
        acct = 1 if rnd.random() < 0.6 else 2
        at = base + dt.timedelta(minutes=rnd.randint(0, 20 * 24 * 60))
        rows.append({"id": i + 1, "account_id": acct, "at": at, "cost": Decimal(rnd.randint(1, 400)) / 100})
    # Two charges at the same instant on the busy account.
    rows += [{"id": 5000, "account_id": 1, "at": base + dt.timedelta(days=3), "cost": Decimal("0.5")}, {"id": 5001, "account_id": 1, "at": base + dt.timedelta(days=3), "cost": Decimal("0.25")}]
    usage = frame(
        spark,
        "usage_logs",
        [{"id": r["id"], "request_id": f"r{r['id']}", "account_id": r["account_id"], "total_cost": str(r["cost"]), "account_rate_multiplier": "1.5", "created_at": r["at"].isoformat(sep=" ")[:19]} for r in rows],
    )
    for r in rows:
        r["cost"] = r["cost"] * Decimal("1.5")
    settings = {
        1: {"mode": "rolling", "hour": 0, "total": Decimal(300), "daily": Decimal(20), "weekly": Decimal(90), "notify": "10%"},
        2: {"mode": "fixed", "hour": 6, "total": None, "daily": Decimal(15), "weekly": None, "notify": "3"},
    }
    extras = {
        1: {"quota_limit": 300, "quota_daily_limit": 20, "quota_weekly_limit": 90, "quota_reset_mode": "rolling", "quota_notify_threshold": "10%"},
        2: {"quota_daily_limit": 15, "quota_reset_mode": "fixed", "quota_reset_hour": 6, "quota_notify_threshold": "3"},
    }
    accounts = frame(spark, "upstream_accounts", [{"id": a, "name": f"a{a}", "platform": "p", "type": "apikey", "status": "active", "extra": json.dumps(e), "created_at": "2024-01-01"} for a, e in extras.items()])
    got = {}
    for r in account_quota(usage, accounts).collect():
        start = r["window_start"].replace(tzinfo=utc) if r["window_start"] is not None else None
        got[(r["account_id"], r["dimension"], start)] = (r["used"], r["exhausted_by"], r["warned_by"], r["limit"])
    want = _brute_quota(rows, settings)
    assert set(got) == set(want)
    assert got == want
    assert any(v[1] is not None for v in want.values()) and any(k[1] == "weekly" for k in want)
