"""Charge settlement, balances, quotas and windows against hand-worked cases and brute force."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from meterbook.functions.sequence import greedy_windows, running_sum

from tests.rows import t


def test_running_sum_matches_a_sequential_sum_with_a_hot_key(spark):
    rnd = random.Random(7)
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        key = 0 if rnd.random() < 0.4 else rnd.randint(1, 20)
        rows.append((i, key, start + dt.timedelta(seconds=rnd.randint(0, 10 * 86400)), rnd.randint(-5, 9)))
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp, v long")
    got = {r["id"]: r["running"] for r in running_sum(df, ["k"], [F.col("ts"), F.col("id")], F.col("v"), F.date_trunc("hour", "ts")).collect()}
    want, acc = {}, {}
    for i, k, ts, v in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        acc[k] = acc.get(k, 0) + v
        want[i] = acc[k]
    assert got == want


def _brute_windows(times, length):
    starts, end, cur = [], None, None
    for x in sorted(times):
        if end is None or x >= end:
            cur, end = x, x + length
        starts.append(cur)
    return starts


def _brute_greedy(rows, length):
    """Per key, in order of t: a row at or after the current window's end opens a window at its t."""
    out, state = {}, {}
    for rid, k, x in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        start, end = state.get(k, (None, None))
        if end is None or x >= end:
            start, end = x, x + length
            state[k] = (start, end)
        out[rid] = start
    return out


def test_greedy_windows_match_brute_force_with_a_hot_key_ties_and_nulls(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(4000):
        k = 0 if rnd.random() < 0.4 else rnd.randint(1, 30)
        rows.append((i, k, rnd.randint(0, 200)))
    rows += [(5000, 3, 40), (5001, 3, 40), (5002, 3, 49), (5003, 3, 50)]
    with_nulls = rows + [(6000, None, 7), (6001, 4, None)]
    df = spark.createDataFrame(with_nulls, "id long, k long, t long")
    for batch in (None, "5"):
        prev = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        if batch:
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        try:
            got = {r["id"]: (r["w"], r["w3"]) for r in greedy_windows(df, ["k"], "t", {"w": 10, "w3": 3}).collect()}
        finally:
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", prev)
        want, want3 = _brute_greedy(rows, 10), _brute_greedy(rows, 3)
        assert len(got) == len(with_nulls)
        assert got[6000] == (None, None) and got[6001] == (None, None)
        assert {i: got[i] for i in want} == {i: (want[i], want3[i]) for i in want}


def test_running_sum_keeps_the_decimal_scale(spark):
    rows = [(i, 1, dt.datetime(2025, 1, 1, i % 24, tzinfo=dt.timezone.utc), Decimal("0.0000000001") * (i + 1)) for i in range(48)]
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp, v decimal(38,10)")
    run = running_sum(df, ["k"], [F.col("ts"), F.col("id")], F.col("v"), F.date_trunc("hour", "ts"))
    assert run.schema["running"].dataType.scale == 10
    got = {r["id"]: r["running"] for r in run.collect()}
    acc, want = Decimal(0), {}
    for i, _, _, v in sorted(rows, key=lambda r: (r[2], r[0])):
        acc += v
        want[i] = acc
    assert got == want


def test_windows_of_a_split_key_equal_brute_force(spark):
    rnd = random.Random(8)
    rows = []
    for key, gap in ((1, 2), (2, 9), (3, 40), (4, 1)):
        t = -50
        for _ in range(400):
            # Bursts, ties and pauses of many windows.
            t += rnd.choice([0, 1, rnd.randint(0, gap), rnd.randint(0, gap), 500 if rnd.random() < 0.03 else 1])
            rows.append((len(rows), key, t))
    df = spark.createDataFrame(rows, "id long, k long, t long").repartition(5)
    for split_above in (0, 300, 10_000):
        got = greedy_windows(df.where("k < 4 or id % 2 = 0"), ["k"], "t", {"w": 10, "w3": 3}, split_above)
        kept = [r for r in rows if r[1] < 4 or r[0] % 2 == 0]
        want = {name: _brute_greedy(kept, length) for name, length in (("w", 10), ("w3", 3))}
        assert {r["id"]: (r["w"], r["w3"]) for r in got.collect()} == {r[0]: (want["w"][r[0]], want["w3"][r[0]]) for r in kept}
