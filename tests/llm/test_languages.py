"""Word languages against all label sequences, and accuracy on held-out, made-up texts that switch language."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest

from meterbook.llm import languages

SOUNDS = {"aa": "ba lo mi ta ru".split(), "bb": "sch ung kei tz orf".split(), "cc": "éa où çi ê aux".split(), "dd": "ция го ный ст ра".split()}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(4)
    rows = [(i, sentence(rng, lang, rng.randint(1, 60)), lang, "x") for i, lang in enumerate(rng.choice(list(SOUNDS)) for _ in range(400))]
    return rows + [(400, None, "aa", "x"), (401, "", "bb", "x"), (402, "12 ² _ !", "aa", "x"), (403, "balo", None, "x"), rows[7], (None, rows[0][1], "aa", "x")]


@pytest.fixture(scope="module")
def model(spark, made_up):
    return languages.fit(spark.createDataFrame(made_up, "doc_id long, text string, lang string, lang_pred string"))


def test_odds_equal_the_sum_over_all_labellings(monkeypatch):
    monkeypatch.setattr(languages, "SEGMENT", 2)
    rng = np.random.default_rng(3)
    odds, moves, bounds = rng.uniform(0.1, 1, (9, 3)).astype(np.float32), rng.uniform(0.1, 1, (3, 3)).astype(np.float32), np.array([0, 5, 5, 6, 9])
    found = languages.word_odds(odds, bounds, moves)
    for start, end in itertools.pairwise(bounds):
        want = np.zeros((end - start, 3))
        for labels in itertools.product(range(3), repeat=end - start):
            weight = moves[:, labels[0]].sum() if labels else 1
            for i, label in enumerate(labels):
                weight *= odds[start + i, label] * (moves[labels[i - 1], label] if i else 1)
            for i, label in enumerate(labels):
                want[i, label] += weight
        np.testing.assert_allclose(found[start:end], want / want.sum(axis=1, keepdims=True), rtol=1e-4)


def test_held_out_texts_and_odd_rows(spark, made_up, model):
    docs = spark.createDataFrame(made_up, "doc_id long, text string, lang string, lang_pred string")
    rows = languages.with_languages(docs, model).collect()
    assert len(rows) == len(made_up)
    held_out = [r for r in rows if r["doc_id"] is not None and r["doc_id"] < 400 and zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1]
    assert len(held_out) > 100 and sum(r["lang"] == r["lang_pred"] for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r["lang_score"] <= 1 for r in rows)
    assert [(r["lang_pred"], r["lang_score"], r["lang_spans"]) for r in rows if r["doc_id"] in (400, 401, 402)] == [("und", 0.0, [])] * 3


def test_switches_are_found(model):
    rng = random.Random(9)
    text = sentence(rng, "aa", 20) + ". " + sentence(rng, "dd", 15) + " - " + sentence(rng, "bb", 25)
    odds, bounds = model.label([text])
    spans = languages._spans(odds, bounds, model.languages).to_pylist()[0]
    assert [s["lang"] for s in spans] == ["aa", "dd", "bb"]
    assert abs(spans[1]["start"] - 20) <= 1 and abs(spans[2]["start"] - 35) <= 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    for known in (docs, docs.limit(0)):
        rows = languages.with_languages(docs, languages.fit(known)).collect()
        assert [(r["lang_pred"], r["lang_score"]) for r in rows] == [("und", 0.0)]
