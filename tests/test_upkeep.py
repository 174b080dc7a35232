"""Writers: idempotent usage append, retention snapshot, purge, billing-key archive, CSV export, expiry."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from meterbook.functions.measures import ts
from meterbook.sources import upkeep as S
from meterbook.sources.ingest import accepted_usage, append_usage

from tests.rows import frame


def _batch(spark):
    return frame(
        spark,
        "usage_logs",
        [
            {"id": 1, "request_id": "a", "created_at": "2025-03-01 10:00:00"},
            {"id": 2, "request_id": "a ", "created_at": "2025-03-01 10:00:03"},
            {"id": 3, "request_id": None, "created_at": "2025-03-02 10:00:00"},
            {"id": 3, "request_id": None, "created_at": "2025-03-02 10:00:00"},
            {"id": 4, "request_id": "b", "created_at": "2025-03-02 11:00:00"},
        ],
    )


def test_append_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "usage")
    first = {r["id"]: (r["status"], r["n_copies"]) for r in append_usage(spark, _batch(spark), path).collect()}
    assert first == {1: ("inserted", 1), 2: ("duplicate", 1), 3: ("inserted", 2), 4: ("inserted", 1)}
    assert spark.read.parquet(path).count() == 3
    second = append_usage(spark, _batch(spark), path)
    assert {r["status"] for r in second.collect()} == {"duplicate"}
    assert spark.read.parquet(path).count() == 3
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "log_date=*"))) == ["log_date=2025-03-01", "log_date=2025-03-02"]


def test_selected_usage_leaves_out_resent_requests_won_before_the_range(spark):
    # Request "b" is sent again on the next day; its first copy lies before the range.
    again = frame(spark, "usage_logs", [{"id": 5, "request_id": "b", "created_at": "2025-03-03 00:00:01"}, {"id": 6, "request_id": "c", "created_at": "2025-03-03 08:00:00"}])
    usage = _batch(spark).unionByName(again)
    selected = accepted_usage(usage, F.col("created_at") >= ts("2025-03-03"))
    assert [r["id"] for r in selected.collect()] == [6]
    assert sorted(r["id"] for r in accepted_usage(usage).collect()) == [1, 3, 4, 6]


def test_retention_snapshot_keeps_only_live_rows(spark, scratch):
    usage = frame(spark, "usage_logs", [{"id": i, "created_at": c} for i, c in enumerate(["2024-12-01", "2025-01-02", "2025-03-30"])])
    out = os.path.join(scratch, "kept")
    S.write_retained(usage, "usage_logs", ts("2025-04-01"), out)
    assert sorted(r["id"] for r in spark.read.parquet(out).collect()) == [1, 2]


def test_purge_needs_a_range_and_keeps_null_comparisons(spark, scratch):
    usage = frame(spark, "usage_logs", [{"id": 1, "account_id": 7, "created_at": "2025-02-02"}, {"id": 2, "account_id": None, "created_at": "2025-02-02"}, {"id": 3, "account_id": 7, "created_at": "2025-03-02"}])
    with pytest.raises(ValueError):
        S.purge_rows(usage, None, ts("2025-02-08"), F.col("account_id") == 7)
    kept = S.purge_rows(usage, ts("2025-02-01"), ts("2025-02-08"), F.col("account_id") == 7)
    assert sorted(r["id"] for r in kept.collect()) == [2, 3]


def test_archive_moves_each_key_once_and_reruns_change_nothing(spark):
    hot = spark.createDataFrame([("a", 1, ts_("2025-01-01")), ("b", 1, ts_("2025-01-20")), ("c", 1, ts_("2025-02-05"))], "request_id string, api_key_id long, created_at timestamp")
    archive = hot.where("request_id = 'a'")
    h1, a1 = S.archive_billing_keys(hot, archive, ts("2025-02-01"))
    h2, a2 = S.archive_billing_keys(h1, a1, ts("2025-02-01"))
    assert sorted(r["request_id"] for r in a2.collect()) == ["a", "b"] and [r["request_id"] for r in h2.collect()] == ["c"]


def ts_(text):
    import datetime as dt

    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_csv_export_neutralises_formulas(spark, scratch):
    # Made-up cell contents that a spreadsheet would run as formulas.
    usage = frame(spark, "usage_logs", [{"id": 1, "model": "=cmd()", "user_agent": "\tx", "inbound_endpoint": None, "actual_cost": "0.5", "created_at": "2025-03-01"}])
    out = os.path.join(scratch, "csv")
    S.export_csv(S.usage_export_rows(usage), out)
    rows = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.csv"))):
        with open(part, newline="") as fh:
            rows += list(csv.DictReader(fh))
    assert len(rows) == 1
    assert rows[0]["model"] == "'=cmd()" and rows[0]["user_agent"] == "'\tx" and rows[0]["actual_cost"] == "0.5000000000"
