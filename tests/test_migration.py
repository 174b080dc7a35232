"""Imports from another gateway, address lists and rebate matching, on made-up rows."""

from __future__ import annotations

import ipaddress
import random
from decimal import Decimal

from pyspark.sql import functions as F

from meterbook.operators.migration import import_legacy
from meterbook.operators.search import address_bits, ip_policy_audit, network_bits
from meterbook.plans import migration_jobs

from tests.rows import frame


def test_a_rejected_token_takes_its_logs_with_it(spark):
    rows = [
        {"id": 1, "source": "user", "email": " ", "name": "ann", "status": 1, "quota": 750_000, "created_at": 0},
        {"id": 2, "source": "token", "user_id": 1, "key": "a", "status": 1, "remain_quota": 500_000, "used_quota": 250_000, "created_at": 1_700_000_000},
        {"id": 3, "source": "token", "user_id": 1, "key": "a", "status": 1}, {"id": 4, "source": "token", "user_id": 99, "key": "b"},
        {"id": 5, "source": "channel", "type": 14, "status": 1}, {"id": 6, "source": "voucher", "key": "a", "status": 3, "quota": 1, "used_user_id": 1},
        *({"id": 10 + n, "source": "log", "type": 2, "user_id": 1, "token_id": token, "channel_id": 5, "quota": -500_000} for n, token in enumerate((2, 3, 4, None))),
        {"id": 20, "source": "top_up", "user_id": 1, "amount": 7, "money": 0, "payment_status": "success"}, {"id": 21, "source": None}, {"id": 22, "source": "log", "user_id": 1},
    ]
    tables = import_legacy(frame(spark, "legacy_export", rows))
    got = {name: {r["id"]: r for r in df.collect()} for name, df in tables.items()}
    assert {name: sorted(found) for name, found in got.items()} == {
        "app_users": [1], "api_keys": [2], "usage_logs": [10], "payment_orders": [20], "vouchers": [6], "upstream_accounts": [5], "rejected": [3, 4, 11, 12, 13, 21, 22],
    }
    assert {i: r["outcome"] for i, r in got["rejected"].items()} == {3: "repeated_key", 4: "no_user", 11: "no_token", 12: "no_token", 13: "no_token", 21: "unknown_source", 22: "not_usage"}
    assert got["app_users"][1]["balance"] == Decimal("1.5") and got["app_users"][1]["email"] == "user1@legacy.invalid" and got["app_users"][1]["created_at"] is None
    assert (got["api_keys"][2]["quota"], got["api_keys"][2]["quota_used"]) == (Decimal("1.5"), Decimal("0.5"))
    assert got["usage_logs"][10]["actual_cost"] == 1 and got["payment_orders"][20]["amount"] == 7 and got["payment_orders"][20]["status"] == "COMPLETED"
    assert (got["vouchers"][6]["status"], got["vouchers"][6]["used_by"], got["vouchers"][6]["value"]) == ("used", 1, Decimal("0.000002"))


def test_every_record_of_the_export_is_accounted_for(spark, sf001):
    placed, checked = migration_jobs.import_legacy(spark, sf001), migration_jobs.check_migration(spark, sf001)
    assert placed.select("id").distinct().count() == placed.count() == checked.count()
    rejected = placed.where("table_name = 'rejected'")
    assert rejected.count() == checked.where("outcome <> 'kept'").count() > 0


def _bits(text: str | None) -> str | None:
    try:
        a = ipaddress.ip_address((text or "").strip())
    except ValueError:
        return None
    return f"{a.version}{int(a):0{a.max_prefixlen}b}"


def test_addresses_and_networks_compare_by_value(spark):
    rng = random.Random(2)
    texts = ["1.2.3.4", " 1.2.3.4\n", "01.2.3.4", "1.2.3", "256.1.1.1", "1.2.3.4.5", "::", "::1", "1::", "::ffff:1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "::1.2.3.400", "1::2::3", ":1", "1:", ":::", "12345::", "g::", "fe80::1%eth0", "unknown", "", None, "2001:DB8::A", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8::", "1:2:3:4:5:6:7"]
    for _ in range(300):
        a = ipaddress.IPv6Address(rng.getrandbits(128) & rng.choice([2**128 - 1, 0xFFFF << 64 | 0xFFFF, 0xFF << 112]))
        texts += [str(a), a.exploded, str(ipaddress.IPv4Address(rng.getrandbits(32)))]
    df = spark.createDataFrame(list(enumerate(texts)), "i long, t string")
    got = {r["i"]: r["b"] for r in df.select("i", address_bits(F.col("t")).alias("b")).collect()}
    assert {texts[i]: b for i, b in got.items()} == {x: _bits(x) for x in texts}
    nets = ["10.0.0.0/8", "10.1.2.3/8", "1.2.3.4/0", "1.2.3.4/33", "::/0", "2001:db8::/32", "1.2.3.4/x", "1.2.3.4/", "7.7.7.7", "/8"]
    found = [r[0] for r in spark.createDataFrame([(i, n) for i, n in enumerate(nets)], "i int, n string").orderBy("i").select(network_bits(F.col("n"))).collect()]
    assert found == ["4" + _bits("10.0.0.0")[1:9]] * 2 + ["4", None, "6", _bits("2001:db8::")[:33], None, None, _bits("7.7.7.7"), None]


def test_address_lists_deny_first(spark):
    keys = spark.createDataFrame([(1, ["10.0.0.0/8", "2001:db8::/32"], ["10.1.0.0/16"]), (2, None, ["nonsense", None]), (3, ["nonsense"], None), (4, None, [])], "id long, ip_whitelist array<string>, ip_blacklist array<string>")
    asked = [(1, "10.2.0.1"), (1, "10.1.0.1"), (1, "2001:DB8:0::1"), (1, "9.9.9.9"), (1, "unknown"), (2, "1.1.1.1"), (2, None), (3, "1.1.1.1"), (4, None)]
    usage = spark.createDataFrame([(i, k, a) for i, (k, a) in enumerate(asked)], "id long, api_key_id long, ip_address string")
    assert {r["id"]: r["reason"] for r in ip_policy_audit(usage, keys).collect()} == {1: "denied", 3: "not_allowed", 4: "invalid", 6: "invalid", 7: "not_allowed"}
