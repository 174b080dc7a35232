"""Periodic runs against a comparison of all words at all distances, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from meterbook.llm import periodic_runs


def plain(words: list) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng: random.Random, longest: int = 150) -> list[int]:
    n, kinds = rng.randint(0, longest), rng.choice([1, 2, 3, 5, 40])
    words = [rng.randint(1, kinds) for _ in range(n)]
    if n > 3 and rng.random() < 0.6:
        start = rng.randrange(n)
        period = 1 + (n - start) // rng.randint(2, 8)
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
        if rng.random() < 0.3:
            words[rng.randrange(n)] = 99
    return words


def test_runs_equal_all_comparisons():
    rng = random.Random(7)
    for _ in range(1500):
        words = looping(rng)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == plain(words)


def test_transform_convolves():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**31, (2, 3, 16)).astype(np.uint64)
    both = periodic_runs.transform(periodic_runs.transform(a) * periodic_runs.transform(b) % periodic_runs.PRIME, inverse=True)
    want = [[sum(int(a[r, i]) * int(b[r, (j - i) % 16]) for i in range(16)) % int(periodic_runs.PRIME) for j in range(16)] for r in range(3)]
    assert both.tolist() == want


def test_texts_keep_the_first_period(spark, monkeypatch):
    rng = random.Random(3)
    blanks = [" ", "\n", "\t ", "\x0b", "\r\n"]
    texts = ["".join(f"é{w}\x1c{rng.choice(blanks)}" for w in looping(rng)) for _ in range(80)]
    texts += [None, "", " \n", "a " * 5000, " b" * 11, texts[0], "x y " * 20]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r for r in periodic_runs.with_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain(words) if len(words) < 1000 else [(0, 5000, 1)]
        repeated = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        assert rows[i]["collapsed"] == b" ".join(w for j, w in enumerate(words) if j not in repeated).decode()
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0
