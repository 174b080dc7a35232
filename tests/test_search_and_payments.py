"""Address policies, attribute and audience segmentation, order amounts, rebates and affiliate balances."""

from decimal import Decimal

from pyspark.sql import functions as F

from meterbook.functions.measures import ts
from meterbook.operators import payments as M
from meterbook.operators import search as S

from tests.rows import frame


def test_ip_policy_deny_wins_and_cidr_by_value(spark):
    keys = frame(
        spark,
        "api_keys",
        [
            {"id": 1, "user_id": 1, "name": "k", "status": "active", "quota": "0", "rate_limit_5h": "0", "rate_limit_1d": "0", "rate_limit_7d": "0", "created_at": "2025-01-01", "ip_whitelist": ["10.0.0.0/8", "2001:db8::/32", "bogus"], "ip_blacklist": ["10.1.2.3"]},
            {"id": 2, "user_id": 1, "name": "k", "status": "active", "quota": "0", "rate_limit_5h": "0", "rate_limit_1d": "0", "rate_limit_7d": "0", "created_at": "2025-01-01", "ip_whitelist": [], "ip_blacklist": []},
        ],
    )
    usage = frame(
        spark,
        "usage_logs",
        [
            {"id": 1, "api_key_id": 1, "ip_address": "10.9.9.9", "created_at": "2025-03-01"},
            {"id": 2, "api_key_id": 1, "ip_address": " 10.1.2.3 ", "created_at": "2025-03-01"},
            {"id": 3, "api_key_id": 1, "ip_address": "2001:0db8:0000::1", "created_at": "2025-03-01"},
            {"id": 4, "api_key_id": 1, "ip_address": "192.168.1.1", "created_at": "2025-03-01"},
            {"id": 5, "api_key_id": 1, "ip_address": "unknown", "created_at": "2025-03-01"},
            {"id": 6, "api_key_id": 1, "ip_address": "::ffff:10.0.0.1", "created_at": "2025-03-01"},
            {"id": 7, "api_key_id": 2, "ip_address": "unknown", "created_at": "2025-03-01"},
        ],
    )
    got = {r["id"]: r["reason"] for r in S.ip_policy_audit(usage, keys).collect()}
    assert got == {2: "denied", 4: "not_allowed", 5: "invalid", 6: "not_allowed"}


def test_users_matching_every_condition(spark):
    base = {"role": "user", "status": "active", "balance": "0", "total_recharged": "0", "balance_notify_threshold_type": "fixed", "concurrency": 1, "rpm_limit": 0, "created_at": "2024-01-01"}
    users = frame(spark, "app_users", [{**base, "id": 1, "email": "A@MAIL3.x", "username": "peter"}, {**base, "id": 2, "email": "b@mail3.x", "username": "bob"}, {**base, "id": 3, "email": "c@mail1.x", "username": "ernie"}])
    got = [r["user_id"] for r in S.users_by_attributes(users, [("email", "mail3"), ("username", "ER")]).collect()]
    assert got == [1]


def test_audience_or_of_and_groups(spark):
    base = {"role": "user", "status": "active", "total_recharged": "0", "balance_notify_threshold_type": "fixed", "concurrency": 1, "rpm_limit": 0, "created_at": "2024-01-01", "email": "e", "username": "u"}
    users = frame(spark, "app_users", [{**base, "id": 1, "balance": "150"}, {**base, "id": 2, "balance": "150"}, {**base, "id": 3, "balance": "1"}, {**base, "id": 4, "balance": "1", "deleted_at": "2025-01-01"}])
    subs = frame(spark, "user_subscriptions", [{"id": 1, "user_id": 1, "group_id": 17, "status": "active", "starts_at": "2025-01-01", "expires_at": "2025-03-01", "created_at": "2025-01-01"}, {"id": 2, "user_id": 2, "group_id": 17, "status": "expired", "starts_at": "2025-01-01", "expires_at": "2025-03-01", "created_at": "2025-01-01"}])
    rules = [[{"balance": (">=", 100)}, {"subscribed_to": [17, 18]}], [{"balance": ("<", 5)}], []]
    got = {r["user_id"]: (r["matched"], r["first_group"]) for r in S.audience(users, subs, rules, ts("2025-02-01")).collect()}
    assert got == {1: (True, 1), 2: (False, None), 3: (True, 2)}


def _order(i, **kw):
    base = {"id": i, "user_id": 1, "user_email": "e", "payment_type": "card", "order_type": "balance", "status": "COMPLETED", "amount": "10", "refund_amount": "0", "fee_rate": "0", "created_at": "2025-01-01", "expires_at": "2025-01-02"}
    base.update(kw)
    return base


def test_fee_rounds_up_to_the_currency_digits(spark):
    orders = frame(spark, "payment_orders", [_order(1, amount="10.01", fee_rate="1.5", currency="usd"), _order(2, amount="1000", fee_rate="0.01", currency=" JPY"), _order(3, amount="1.00", fee_rate="0.1234", currency="KWD"), _order(4, fee_rate="-1")])
    got = {r["id"]: (r["digits"], r["fee"], r["payable"]) for r in M.order_amounts(orders).collect()}
    assert got[1] == (2, Decimal("0.160"), Decimal("10.170"))
    assert got[2] == (0, Decimal("1.000"), Decimal("1001.000"))
    assert got[3] == (3, Decimal("0.002"), Decimal("1.002"))
    assert got[4][1] == Decimal("0")


def test_rebates_are_capped_per_invitee_in_order(spark):
    base = {"role": "user", "status": "active", "balance": "0", "total_recharged": "0", "balance_notify_threshold_type": "fixed", "concurrency": 1, "rpm_limit": 0, "email": "e", "username": "u"}
    users = frame(spark, "app_users", [{**base, "id": 1, "created_at": "2025-01-01"}, {**base, "id": 2, "created_at": "2025-01-01", "inviter_id": 1}])
    orders = frame(spark, "payment_orders", [_order(1, user_id=2, amount="200", created_at="2025-01-02"), _order(2, user_id=2, amount="100", created_at="2025-01-03"), _order(3, user_id=2, amount="100", created_at="2025-01-04"), _order(4, user_id=2, amount="100", created_at="2025-03-01")])
    got = {r["order_id"]: r["rebate"] for r in M.accrue_rebates(orders, users).collect()}
    assert got == {1: Decimal("40"), 2: Decimal("10")}


def test_affiliate_balance_transfer_takes_matured_accruals(spark):
    rows = [
        {"id": 1, "user_id": 1, "source_user_id": 2, "action": "accrue", "amount": "5", "created_at": "2025-01-01"},
        {"id": 2, "user_id": 1, "source_user_id": 3, "action": "accrue", "amount": "7", "frozen_until": "2025-01-20", "created_at": "2025-01-02"},
        {"id": 3, "user_id": 1, "action": "transfer", "amount": "5", "created_at": "2025-01-10"},
        {"id": 4, "user_id": 1, "source_user_id": 2, "action": "accrue", "amount": "2", "created_at": "2025-01-11"},
        {"id": 5, "user_id": 1, "source_user_id": 4, "action": "accrue", "amount": "3", "frozen_until": "2025-06-01", "created_at": "2025-01-12"},
    ]
    got = M.affiliate_balances(frame(spark, "affiliate_ledger", rows), ts("2025-04-01")).first()
    assert (got["available"], got["frozen"], got["lifetime"], got["invitees"]) == (Decimal("9"), Decimal("3"), Decimal("17"), 3)


def test_masked_email(spark):
    df = spark.createDataFrame([(" ab@c.d ",), ("x@y@z",), ("plain",)], "e string")
    assert [r[0] for r in df.select(M.mask_email(F.col("e"))).collect()] == ["a***@c.d", "x***@z", "p***"]
