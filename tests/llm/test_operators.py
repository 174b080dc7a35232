"""Training-data operators against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import collections
import contextlib
import hashlib
import io
import math
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import psutil
import pyarrow as pa
import pytest

from meterbook.llm import context_model, encoding, exact_copies, mixing, packing, repeated_lines, repeated_passages, similar_texts, token_files, toxicity, vector_search
from meterbook.llm.encoding import Encoder, tokenizer_file
from meterbook.llm.tables import kept, tidy

SCHEMA = "doc_id long, text string, source string, n_chars long, key string"


def made_up(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random words with copies, near copies, a shared passage, and rows without text, id, words or source."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    line = lambda k: " ".join(rng.choice(words) for _ in range(k))
    passage = "\n".join(line(25) for _ in range(4))
    texts: list[str | None] = ["\n".join(line(rng.randint(0, 30)) for _ in range(rng.randint(1, 9))) for _ in range(n)]
    texts += [texts[0], texts[1] + " ", line(3) + "\n" + passage, passage + "\n" + line(5), None, "", " \n\t", "one two"]
    base = line(80).split(" ")
    for k in range(8):
        near = list(base)
        near[k * 9] = "changed"
        texts.append(" ".join(near))
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """The same with a row repeated verbatim and one without an id."""
    rows = made_up(2, 20)
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_encoding_equals_whole_texts(name):
    enc = Encoder(tokenizer_file(name))
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "B", "é", "É", "'s", "12", "Σ", ".", "!!", "\xa0", "İ", "<|endoftext|>", "中", "\x1c", "ß", "́", "µ"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        assert np.frombuffer(enc.encode(text), "<u2").tolist() == enc.ids(text)


def test_elias_fano_selects_every_value():
    rng = np.random.default_rng(1)
    for count, bound in ((1, 0), (5, 3), (300, 100_000), (1000, 1000)):
        values = np.sort(rng.integers(0, bound + 1, count))
        assert (token_files.EliasFano.of(values, bound).select(np.arange(count)) == values).all()


def test_token_file_round_trip():
    names, ends, ids = token_files.from_bytes(token_files.to_bytes([4, None, 9], [b"\x01\x00\x02\x00", b"", b"\x05\x00"], 2))
    assert names.tolist() == [4, np.iinfo(np.int64).min, 9] and ends.tolist() == [2, 2, 3] and ids.tolist() == [1, 2, 5]


def test_packing_places_every_id_once(odd, empty, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack(odd, scratch + "/a", path, window=64).collect()
    enc = Encoder(path)
    texts = {r["doc_id"]: np.array([*enc.ids(r["text"] or ""), 0], "<u4") for r in odd.collect()}
    copies = collections.Counter(r["doc_id"] for r in odd.collect())
    packed = {i: np.zeros(len(ids), int) for i, ids in texts.items()}
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        span = slice(r["start"], r["start"] + r["length"])
        assert r["ids"] == texts[r["doc_id"]][span].tolist() and r["ids_crc32"] == zlib.crc32(texts[r["doc_id"]][span])
        assert r["doc_tokens"] == len(texts[r["doc_id"]])
        packed[r["doc_id"]][span] += 1
    assert all((times == copies[i]).all() for i, times in packed.items())
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0
    assert packing.pack(empty, scratch + "/b", path).count() == 0


def test_packing_leaves_no_tokenizer_in_the_workers(odd, scratch):
    path = tokenizer_file("byte_bpe_50k.json")

    def held(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"held": [path in encoding._encoders] * batch.num_rows})

    packing.pack(odd, scratch + "/c", path, window=64).count()
    after = odd.sparkSession.range(0, 64, 1, 8).mapInArrow(held, "held boolean")
    assert not after.filter("held").count()


def test_every_sequence_holds_the_mixture(spark):
    """One source has half of all tokens, some have less than a turn a window; some documents are longer than many windows."""
    rng = random.Random(9)
    share = {"a": 50, "b": 20, "c": 15, None: 9, "d": 3, "e": 2, "f": 1}
    rows = []
    for source, percent in share.items():
        left = percent * 2000
        while left:
            rows.append((len(rows), source, min(left, rng.choice((1, 30, 400, 9000)))))
            left -= rows[-1][2]
    for least in (1, 64):
        sent = {r["row_id"]: r["pieces"] for r in packing.schedule(spark.createDataFrame(rows, "row_id long, source string, n_tokens long"), least=least).collect()}
        stream = np.full(200_000, -1)
        for row, source, tokens in rows:
            assert sum(p["length"] for p in sent[row]) == tokens
            for p in sent[row]:
                assert (stream[p["position"] : p["position"] + p["length"]] == -1).all()
                stream[p["position"] : p["position"] + p["length"]] = list(share).index(source)
        for k, percent in enumerate(share.values()):
            quantum = 1024 * percent / 100
            held = np.array([(stream[at : at + 1024] == k).sum() for at in range(0, 195 * 1024, 1024)])
            # A source is ahead or behind by about a turn at most, over any number of windows.
            turn = max(least, quantum)
            assert abs(np.cumsum(held) - quantum * np.arange(1, 196)).max() <= 1.5 * turn + 64, (percent, least)
            assert abs(held - quantum).max() <= turn + 64


def test_hypergeometric_draws_follow_their_distribution(spark):
    from pyspark.sql import functions as F

    chance = (F.col("id") + 0.5) / 2000
    counts = {r["k"]: r["count"] for r in spark.range(2000).select(mixing.hypergeometric(F.lit(5), F.lit(20), F.lit(8), chance).alias("k")).groupBy("k").count().collect()}
    for k in range(6):
        assert abs(counts.get(k, 0) / 2000 - math.comb(5, k) * math.comb(15, 8 - k) / math.comb(20, 8)) < 0.002


def test_mixture_meets_its_targets(odd):
    rows = mixing.mix(odd).select("_row.source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == odd.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1


def test_mixing_sends_texts_twice_at_most(docs):
    spark, name = docs.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            mixing.mix(docs).explain("formatted")
    finally:
        spark.conf.set(name, before)
    assert len(re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[[^\]]*_row", plan.getvalue())) == 2


def test_exact_copies_keep_the_longest(spark, docs, scratch):
    from pyspark.sql import functions as F

    for digest_bytes in (32, 1):  # one byte makes different texts share a digest
        seen = exact_copies.digests(docs, digest_bytes)
        folder = f"{scratch}/{digest_bytes}"
        seen.write.parquet(folder + "/seen")
        stored = spark.read.parquet(folder + "/seen")
        state = exact_copies.remember(spark.readStream.schema(stored.schema).parquet(folder + "/seen"), folder + "/state")
        groups: dict = {}
        for r in docs.collect():
            text = "".join((r["text"] or "").split())
            groups.setdefault(text, []).append((-len(r["text"] or ""), r["doc_id"]))
        want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
        got = exact_copies.exact_copies(docs, stored, state, folder).select(F.col("doc_id"), "keep_id", "group_size", "kept", "text_sha256").collect()
        assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)


def test_similar_documents_equal_all_pairs(docs, empty, scratch):
    rows = docs.collect()
    sets = []
    for r in rows:
        w = (r["text"] or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                part = [min(part[i], part[j]) if p in (part[i], part[j]) else p for p in part]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts.similar_documents(docs, scratch + "/a").collect()}
    assert got == {r["doc_id"]: (len(s), rows[p]["doc_id"]) for r, s, p in zip(rows, sets, part)}
    assert similar_texts.similar_documents(empty, scratch + "/b").count() == 0


def test_repeated_lines_go_but_the_first(docs, odd, empty, scratch):
    got = {r["doc_id"]: r["text"] for r in repeated_lines.without_repeated_lines(docs, scratch + "/a").collect()}
    rows = docs.collect()
    first, gone = {}, {r["doc_id"]: set() for r in rows}
    for r in rows:
        lines = (r["text"] or "").split("\n")
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if first.setdefault(tuple(lines[a:b]), (r["doc_id"], a)) != (r["doc_id"], a) and len(" ".join(lines[a:b]).split()) >= repeated_lines.MIN_WORDS:
                    gone[r["doc_id"]].update(range(a, b))
    for r in rows:
        want = "\n".join(x for i, x in enumerate((r["text"] or "").split("\n")) if i not in gone[r["doc_id"]])
        assert (got[r["doc_id"]] or "") == want
    assert any(gone.values())
    assert repeated_lines.without_repeated_lines(odd, scratch + "/b").count() == odd.count()
    assert repeated_lines.without_repeated_lines(empty, scratch + "/c").count() == 0


def test_repeated_runs_of_short_lines_go_whatever_their_number(spark, scratch):
    """Made-up lists of short lines and blank ones, with shared runs of all lengths at random places."""
    rng = random.Random(6)
    lines = lambda k: [" ".join(rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(rng.choice((0, 1, 1, 2, 4, 30)))) for _ in range(k)]
    shared = [lines(k) for k in (3, 9, 20, 45, 150)]
    shared.append([f"one two three {i}" for i in range(20)])
    texts = []
    for _ in range(40):
        run = rng.choice(shared)
        a = rng.randint(0, len(run) // 2)
        texts.append("\n".join(lines(rng.randint(0, 5)) + run[a : a + rng.randint(1, len(run))] + lines(rng.randint(0, 5)) + rng.choice(shared)[-9:]))
    texts += ["\n".join(["first", *shared[-1]]), "\n".join([*shared[-1], "last"]), "\n".join(["x y"] * 70)]
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, deleted long")
    gone, first = {i: set() for i in range(len(texts))}, {}
    for i, text in enumerate(texts):
        rows = text.split("\n")
        for a in range(len(rows)):
            for b in range(a + 1, len(rows) + 1):
                if first.setdefault("\n".join(rows[a:b]), (i, a)) != (i, a) and len(" ".join(rows[a:b]).split()) >= repeated_lines.MIN_WORDS:
                    gone[i].update(range(a, b))
    got = {r["doc_id"]: r for r in repeated_lines.without_repeated_lines(table, scratch + "/a").collect()}
    for i, text in enumerate(texts):
        assert got[i]["text"] == "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone[i])
        assert (got[i]["lines_deleted"], got[i]["deleted"]) == (len(gone[i]), i)
    assert got[41]["text"] == "last" and gone[42]


def test_sets_of_a_large_family_are_compared_in_little_memory():
    pick = np.random.default_rng(1)
    sets = [np.unique(pick.integers(0, 65_536, 64).astype(np.uint64)) for _ in range(3000)]
    sets[-1] = sets[0]
    connected = np.minimum(np.arange(len(sets)), 1)
    tracemalloc.start()
    try:
        links = similar_texts._linked(sets, connected)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert links == [(0, len(sets) - 1)]
    assert most < 45_000_000


def test_kept_tables_leave_no_shuffle_files(spark, scratch):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = files.getAllFiles().size()
    kept(spark.range(1000).repartition(7, "id"), scratch, "numbers")
    for _ in range(50):
        if files.getAllFiles().size() <= before:
            break
        time.sleep(0.1)
    assert files.getAllFiles().size() <= before


def test_memory_of_a_task_is_given_back():
    last = []

    def work(batches):
        for n in batches:
            some = [bytes(2000) for _ in range(n)]
            last.append(some[-1])  # lies behind the others, so they don't go by themselves
            yield len(some)

    held = psutil.Process().memory_info().rss
    assert list(tidy(work)(iter([50_000]))) == [50_000]
    assert psutil.Process().memory_info().rss - held < 50_000_000


def test_many_texts_around_one_anchor_are_compared_in_little_memory():
    count, length = 30_000, 400
    text = np.random.default_rng(1).integers(97, 123, length + 8, dtype=np.uint8).tobytes()
    frame = pd.DataFrame({"doc_id": np.arange(count), "key": np.arange(count), "anchor": 5, "start": 3, "offset": 20, "around": [text] * count})
    tracemalloc.start()
    try:
        spans = pd.concat(repeated_passages.repeated_spans(iter([frame[: count // 2], frame[count // 2 :]]), length))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 10 * count * length
    assert len(spans) == count and set(spans["low"]) == {3} and set(spans["high"]) == {3 + length + 8}


def test_repeated_passages_equal_all_windows(docs, empty, scratch):
    length = 60
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    places: dict = {}
    for i, raw in rows:
        for p in range(len(raw) - length + 1):
            places.setdefault(raw[p : p + length], []).append((i, p))
    gone = {i: set() for i, _ in rows}
    for found in places.values():
        if len(found) > 1:
            for i, p in found:
                gone[i].update(range(p, p + length))
    got = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeated_passages.without_repeated_passages(docs, scratch + "/a", length).collect()}
    assert got == {i: (len(gone[i]), sum(p - 1 not in gone[i] for p in gone[i]), bytes(b for p, b in enumerate(raw) if p not in gone[i])) for i, raw in rows}
    assert repeated_passages.without_repeated_passages(empty, scratch + "/b", length).count() == 0


def test_context_scores_count_words_and_sum_to_one(spark, docs, scratch):
    scores = context_model.score_texts(docs, scratch + "/a", "doc_id % 5 != 2", "source").collect()
    counts: dict = {}
    rows = {r["doc_id"]: [*context_model.tokens(r["text"]), b""] for r in docs.collect()}
    for i, words in rows.items():
        if i % 5 != 2:
            for w in words:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in scores:
        words = rows[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words))
        assert r["score"] < 0
    # Whatever came before, the chances of all next bytes add up to one.
    every = spark.createDataFrame([(97, b, 3 if b == 98 else 0, b % 3) for b in range(256)] + [(98, b, 1 if b == 32 else 0, 0) for b in range(256)], "context long, byte long, n0 long, n1 long")
    sums: dict = {}
    for r in context_model.byte_scores(every, 2, scratch + "/b").collect():
        for kind in ("s0", "s1"):
            sums[r["context"], kind] = sums.get((r["context"], kind), 0) + 10 ** r[kind]
    assert all(s == pytest.approx(1) for s in sums.values()) and len(sums) == 4


def test_context_model_beats_single_words_on_held_out_text(spark, empty, odd, scratch):
    """Two made-up languages with spellings of their own; most words of a held-out text are new."""
    rng = random.Random(8)
    parts = {"x": ["ka", "to", "mi", "ru"], "y": ["sch", "er", "ung", "ein"]}
    rows = []
    for i in range(400):
        lang = "xy"[i % 2]
        rows.append((i, " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randint(1, 6))) for _ in range(40)), lang))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held = context_model.score_texts(table, scratch + "/c", "doc_id % 7 != 2").filter("doc_id % 7 = 2").collect()
    assert all(r["score"] > r["base_score"] for r in held) and len(held) == 57
    assert context_model.score_texts(empty, scratch + "/d", "true", "source").count() == 0
    # A row repeated verbatim scores as if it stood there once.
    twice = context_model.score_texts(odd, scratch + "/e", "false", "source").filter("doc_id = 3").collect()
    assert [r["n_tokens"] for r in twice] == [len(context_model.tokens(made_up(2, 20)[3][1])) + 1]


def test_the_order_of_words_changes_a_context_score(spark, scratch):
    """Made-up texts: the last two hold the same words, and only one of them has the pairs that were learned."""
    rows = [(i, "hot tea cold ice " * 5) for i in range(50)] + [(100, "hot tea cold ice"), (101, "ice cold tea hot")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r for r in context_model.score_texts(table, scratch, "doc_id < 50", "'x'").collect()}
    assert scores[100]["base_score"] == pytest.approx(scores[101]["base_score"])
    assert scores[100]["score"] > scores[101]["score"] + 3


def test_context_scores_do_not_depend_on_what_is_at_hand(spark, odd, scratch, monkeypatch):
    scored = lambda name: {(r["doc_id"], r["n_tokens"]): r for r in context_model.score_texts(odd, scratch + name, "doc_id % 3 != 1", "source").collect()}
    near = scored("/near")
    monkeypatch.setattr(context_model, "WORDS_AT_HAND", 20)
    monkeypatch.setattr(context_model, "BYTES_AT_HAND", 50)
    far = scored("/far")
    assert near.keys() == far.keys()
    for key, r in near.items():
        assert list(far[key]) == pytest.approx(list(r))


def test_misspelled_terms_count_and_quotation_softens():
    lexicon = toxicity.Lexicon({"idiot": 2.0, "worthless": 2.0})
    assert lexicon.weight("idiot") == lexicon.weight("idiots") == 2.0
    assert 0 < lexicon.weight("id1ot") < 2 and 0 < lexicon.weight("worthles") < 2 and lexicon.weight("idea") == 0
    assert toxicity.score("you are an idiot", lexicon) > toxicity.score("they said idiot", lexicon) > toxicity.score("a fine day", lexicon)
    assert toxicity.score(None, lexicon) == toxicity.score("", lexicon) == 0


def test_misspelled_first_letters_and_short_terms_count():
    lexicon = toxicity.Lexicon({"idiot": 2.0, "stupid": 2.0, "scum": 2.0, "disgusting": 2.0}, ["scam"])
    for word in ("ydiot", "tupid", "sstupid", "scvm", "cum", "tisgustin"):
        assert 0 < lexicon.weight(word) < 2, word
    assert lexicon.weight("scam") == lexicon.weight("scvn") == lexicon.weight("radiot") == 0


def test_rare_toxic_words_are_learned_but_not_those_of_near_copies(spark):
    """Made-up words: a small group of toxic texts has an insult of its own, and another one is one text with small changes."""
    rng = random.Random(5)
    text = lambda extra: " ".join([*("".join(rng.choice("aeioubdgt") for _ in range(6)) for _ in range(40)), extra])
    copied = text("zorbak").split(" ")
    rows = [(i, text("vilekin" if i % 6 == 0 else "")) for i in range(3000)]
    rows += [(5000 + i, text("quimpel")) for i in range(18)] + [(6000 + i, " ".join([*copied[:i], "changed", *copied[i + 1 :]])) for i in range(18)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0 or i >= 5000)) for i, _ in rows], "doc_id long, toxic int")
    lexicon = toxicity.fit(table, labels)
    assert lexicon.weight("vilekin") > 0 and lexicon.weight("quimpel") > 0 and lexicon.weight("zorbak") == 0
    assert toxicity.fit(table, labels.filter("false")).terms == {}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((300, 32))
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(i, vectors[i].tolist()) for i in (0, 0, 3, 111)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in vector_search.search(vector_search.build_index(table, 100), table.filter("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 300, 10):
        near = unit @ unit[q]
        near[q] = -2
        hits += len(set(got[q]) & set(np.argsort(-near, kind="stable")[:5].tolist()))
    assert len(got) == 30 and hits >= 0.9 * 150
    assert all(len(set(near)) == len(near) == 5 for near in got.values())
