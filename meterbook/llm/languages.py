"""The language of every word of a text, and of the text as a whole.

A linear-chain conditional random field labels the words of texts that may switch between languages.
The features of a word are its beginnings and endings, the letter groups inside it, and the
languages that a lexicon lists it for; learned transitions say how likely the next word stays in the same
language. The forward-backward algorithm gives each word's odds for every language. A text's
language is the one with most expected words.

The lexicon and the weights come from a bounded sample of labelled documents. As they hold one
language mostly, stretches of different ones are strung together to learn from.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from meterbook.llm.tables import slices, table

#: Labelled documents of each language that the model is learned from, about; a fixed random choice beyond that.
SAMPLE_PER_LANGUAGE = 1000
#: Words that each sampled document lends to the training sequences, from a place within it that its text decides.
STRETCH = 25
#: Words of each language in the lexicon, and sampled documents that a word must occur in.
LEXICON_PER_LANGUAGE, FEWEST_TEXTS = 5000, 3
#: Rows of the weight table that letter groups are hashed to.
GROUPS = 1 << 16
#: Letters of the longest group, marks at both ends of the word counted.
LONGEST_GROUP = 4
#: Words of a long text that are passed at once; what comes before and after reaches them through transfer matrices.
SEGMENT = 512
#: Words whose odds are remembered.
REMEMBERED = 500_000

UNDETERMINED = "und"
SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("length", LongType()), StructField("lang", StringType())]))

_WORDS, _STRICT = re.compile(r"[^\W\d_]+"), regex.compile(r"\p{L}+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    found = _WORDS.findall((text or "").lower())
    # The fast pattern takes a few signs for letters, such as superscript digits.
    return found if "".join(found).isalpha() else _STRICT.findall(" ".join(found))


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter groups of all words, how much each counts, and where each word's groups begin."""
    marked = "".join([f"\x02{w}\x03" for w in words])
    letters = np.frombuffer(marked.encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    begins = np.cumsum(sizes) - sizes
    remaining = np.repeat(begins + sizes, sizes) - np.arange(len(letters))
    groups = np.zeros((len(letters), LONGEST_GROUP), np.int64)
    counts = np.zeros((len(letters), LONGEST_GROUP), np.float32)
    inside = np.repeat(1 / np.sqrt(sizes), sizes)
    rolled = np.zeros(len(letters), np.uint64)
    for n in range(1, LONGEST_GROUP + 1):
        rolled[: len(letters) - n + 1] = (rolled[: len(letters) - n + 1] * np.uint64(0x100000001B3)) ^ (letters[n - 1 :] * np.uint64(0x9E3779B97F4A7C15))
        groups[:, n - 1] = ((rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int64) % GROUPS
        # Beginnings and endings count in full; there are few of them, however long the word is.
        affix = (remaining == n) | (remaining == np.repeat(sizes, sizes))
        counts[:, n - 1] = np.where(remaining >= n, np.where(affix, 1.0, inside), 0.0)
    return groups, counts, begins


def _even(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones(rows.shape[-1], rows.dtype))[..., None]


def sweep(odds: np.ndarray, starts: np.ndarray, sizes: np.ndarray, moves: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of every word, all segments side by side.

    ``odds`` has a row for each word. ``before`` and ``after`` are the messages that enter a segment from either side.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    forward, backward = np.empty_like(odds), np.empty_like(odds)
    a, b = before[order], after[order]
    for step in range(int(sizes[0]) if len(sizes) else 0):
        open_ = int(np.searchsorted(-sizes, -step, side="left"))
        at = starts[:open_] + step
        forward[at] = a = _even((a[:open_] @ moves) * odds[at])
        at = starts[:open_] + sizes[:open_] - 1 - step
        backward[at] = b[:open_]
        b = _even((b[:open_] * odds[at]) @ moves.T)
    return forward, backward


def transfers(odds: np.ndarray, starts: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """For each segment the matrix that turns the message before it into the message after it, up to a factor."""
    k = len(moves)
    out = np.tile(np.eye(k, dtype=np.float32), (len(starts), 1, 1))
    for step in range(int(sizes.max()) if len(sizes) else 0):
        open_ = np.flatnonzero(sizes > step)
        passed = (out[open_].reshape(-1, k) @ moves).reshape(-1, k, k) * odds[starts[open_] + step][:, None]
        out[open_] = passed / passed.max(axis=(1, 2), keepdims=True)
    return out


def word_odds(odds: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Each word's probability of every language, given its whole text. Text i has the words from bounds[i] to bounds[i + 1]."""
    k = len(moves)
    pieces = -(-np.diff(bounds) // SEGMENT)
    owner = np.repeat(np.arange(len(pieces)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = bounds[owner] + number * SEGMENT
    sizes = np.minimum(SEGMENT, bounds[owner + 1] - starts)
    before, after = np.full((2, len(starts), k), 1 / k, np.float32)
    long_ = np.flatnonzero(pieces[owner] > 1)
    if len(long_):
        passed = dict(zip(long_.tolist(), transfers(odds, starts[long_], sizes[long_], moves)))
        for i in long_.tolist():
            if number[i]:
                before[i] = _even(before[i - 1] @ passed[i - 1])
        for i in reversed(long_.tolist()):
            if number[i]:
                after[i - 1] = _even(passed[i] @ after[i])
    forward, backward = sweep(odds, starts, sizes, moves, before, after)
    return _even(forward * backward)


@dataclass
class Tagger:
    """A learned model: ``weights`` has a row for each letter group, then one for each set of languages in the lexicon."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray
    seen: dict[str, int] = field(default_factory=dict)
    odds: np.ndarray | None = None

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        unlisted = len(self.languages)
        return *letter_groups(words), np.fromiter((self.lexicon.get(w, unlisted) for w in words), np.int64, len(words)) + GROUPS

    def scores(self, features: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        groups, counts, begins, listed = features
        total = np.zeros((len(groups), len(self.languages)), np.float32)
        for n in range(LONGEST_GROUP):
            total += self.weights[groups[:, n]] * counts[:, n, None]
        return np.add.reduceat(total, begins, axis=0) + self.weights[listed] if len(begins) else total

    def codes(self, words: list[str]) -> np.ndarray:
        """Rows of ``odds`` for the words; new ones are added."""
        if len(self.seen) > REMEMBERED:
            self.seen, self.odds = {}, None
        new = list(set(words).difference(self.seen))
        if new:
            self.seen.update(zip(new, range(len(self.seen), len(self.seen) + len(new))))
            fresh = to_odds(self.scores(self.features(new)))
            self.odds = fresh if self.odds is None else np.concatenate([self.odds, fresh])
        return np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))

    def label(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The probabilities of all words, and the bounds of each text among them."""
        found = [words_of(t) for t in texts]
        bounds = np.concatenate([[0], np.cumsum([len(w) for w in found], dtype=np.int64)])
        codes = self.codes([w for words in found for w in words])
        if not len(codes):
            return np.zeros((0, len(self.languages))), bounds
        return word_odds(self.odds[codes], bounds, np.exp(self.moves)), bounds


def to_odds(scores: np.ndarray) -> np.ndarray:
    """Factors from scores; no language is ruled out by a single word."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), np.float32(-12)))


def train(stretches: list[tuple[int, list[str]]], languages: list[str], lexicon: dict[str, int], rounds: int = 20, rate: float = 0.7, decay: float = 1e-3) -> Tagger:
    """Weights that make the labels of the strung-together stretches most likely, by gradient steps scaled for each weight."""
    k = len(languages)
    model = Tagger(languages, lexicon, np.zeros((GROUPS + k + 1, k), np.float32), np.zeros((k, k), np.float32))
    texts = [w for _, words in stretches for w in words]
    truth = np.repeat([label for label, _ in stretches], [len(w) for _, w in stretches])
    if k < 2 or not texts:
        return model
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(texts))}
    codes = np.fromiter(map(vocabulary.__getitem__, texts), np.int64, len(texts))
    features = model.features(list(vocabulary))
    groups, counts, begins, listed = features
    owner = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(groups))))
    # Ten stretches make a sequence.
    ends = np.cumsum([len(w) for _, w in stretches])
    starts = np.concatenate([[0], ends[9:-1:10]]).astype(np.int64)
    sizes = np.diff(np.append(starts, len(texts)))
    inner = np.setdiff1d(np.arange(len(texts)), starts)
    switched = np.zeros((k, k))
    np.add.at(switched, (truth[inner - 1], truth[inner]), 1)
    flat, even = np.eye(k)[truth], np.full((len(starts), k), 1 / k, np.float32)
    past, past_moves = np.full(model.weights.shape, 1e-6, np.float32), np.full((k, k), 1e-6, np.float32)
    for _ in range(rounds):
        odds, moves = to_odds(model.scores(features))[codes], np.exp(model.moves)
        forward, backward = sweep(odds, starts, sizes, moves, even, even)
        missing = np.zeros((len(begins), k))
        np.add.at(missing, codes, flat - _even(forward * backward))
        pairs = forward[inner - 1][:, :, None] * moves * (odds[inner] * backward[inner])[:, None]
        step_moves = ((switched - (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)) / len(texts)).astype(np.float32)
        step = -decay * model.weights / len(texts)
        for n in range(LONGEST_GROUP):
            for j in range(k):
                step[:GROUPS, j] += np.bincount(groups[:, n], missing[owner, j] * counts[:, n], GROUPS) / len(texts)
        np.add.at(step, listed, missing / len(texts))
        past += step**2
        past_moves += step_moves**2
        model.weights += rate * step / np.sqrt(past)
        model.moves += rate * step_moves / np.sqrt(past_moves)
    return model


def training_sample(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """lang and text of about ``SAMPLE_PER_LANGUAGE`` documents of each language outside the held-out fold."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.crc32(F.col("doc_id").cast("string")) % folds != held_out))
    share = known.groupBy("lang").agg((F.lit(SAMPLE_PER_LANGUAGE) / F.count(F.lit(1))).alias("share"))
    # One row for each language; there are a few hundred in writing.
    return known.select("doc_id", "lang", "text").join(F.broadcast(share), "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("lang", "text")


def fit(docs: DataFrame, folds: int = 3, held_out: int = 1) -> Tagger:
    """The model of the labelled documents (doc_id, lang, text) outside the held-out fold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter((lang, w) for lang, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "text"))) for w in set(words_of(text)))
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([w for _, w in found], pa.string()), pa.array(list(found.values()), pa.int64())], names=["lang", "word", "n"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words_of(t) for t in batch.column("text").to_pylist()]
            begins = [zlib.crc32("".join(w[:9]).encode()) % max(1, len(w) - STRETCH + 1) for w in words]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([w[b : b + STRETCH] for w, b in zip(words, begins)], pa.list_(pa.string()))], names=["lang", "words"])

    sample = training_sample(docs, folds, held_out).persist()
    try:
        languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
        number = {lang: i for i, lang in enumerate(languages)}
        counts = sample.mapInArrow(count, "lang string, word string, n long").groupBy("word", "lang").agg(F.sum("n").alias("n"))
        # A word stands for the language that holds nearly all of its texts.
        typical = counts.groupBy("word").agg(F.sum("n").alias("texts"), F.max(F.struct("n", "lang")).alias("top")).filter((F.col("top.n") >= FEWEST_TEXTS) & (F.col("top.n") >= 0.9 * F.col("texts")))
        ranked = typical.select("word", "top.lang", F.row_number().over(Window.partitionBy("top.lang").orderBy(F.desc("top.n"), "word")).alias("rank"))
        lexicon = {r["word"]: number[r["lang"]] for r in ranked.filter(F.col("rank") <= LEXICON_PER_LANGUAGE).collect()}
        stretches = [(number[r["lang"]], r["words"]) for r in sample.mapInArrow(cut, "lang string, words array<string>").collect() if r["words"]]
    finally:
        sample.unpersist()
    # In an order that no run changes and that mixes the languages.
    stretches.sort(key=lambda s: (zlib.crc32(" ".join(s[1]).encode()), s))
    return train(stretches, languages, lexicon)


def _spans(odds: np.ndarray, bounds: np.ndarray, languages: list[str]) -> pa.Array:
    """For each text the stretches of words with the same likeliest language."""
    label = odds.argmax(axis=1)
    first = np.ones(len(label), bool)
    first[1:] = label[1:] != label[:-1]
    first[bounds[:-1][bounds[:-1] < len(label)]] = True
    at = np.flatnonzero(first)
    owner = np.searchsorted(bounds, at, side="right") - 1
    names = pa.DictionaryArray.from_arrays(pa.array(label[at].astype(np.int32)), pa.array(languages, pa.string())).cast(pa.string())
    spans = pa.StructArray.from_arrays([pa.array(at - bounds[owner]), pa.array(np.diff(np.append(at, len(label)))), names], names=["start", "length", "lang"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds).astype(np.int32)), spans)


def with_languages(docs: DataFrame, model: Tagger) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_spans``, in place of columns of these names.

    ``lang_score`` is the expected share of words in the predicted language. ``lang_spans`` says where the language
    changes: start, length, both in words (runs of letters), and lang. A text that is null or has no letter is
    ``und`` with score 0 and no spans; so is every text if nothing could be learned. Of equally likely languages the first by name is
    taken. Rows are treated one by one, so copies have equal results.
    """
    added = {"lang_pred": StringType(), "lang_score": DoubleType(), "lang_spans": SPANS}
    names = [n for n in docs.columns if n not in added]
    schema = StructType([*docs.select(names).schema.fields, *(StructField(n, kind) for n, kind in added.items())])
    languages, lexicon, weights, moves = model.languages, model.lexicon, model.weights, model.moves

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tagger(languages, lexicon, weights, moves)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist() if languages else [None] * part.num_rows
                odds, bounds = own.label(texts)
                found = np.flatnonzero(np.diff(bounds))
                best, score = np.full(part.num_rows, len(languages)), np.zeros(part.num_rows)
                if len(found):
                    shares = np.add.reduceat(odds.astype(np.float64), bounds[found], axis=0) / np.diff(bounds)[found, None]
                    best[found], score[found] = shares.argmax(axis=1), np.minimum(shares.max(axis=1), 1.0)
                named = pa.DictionaryArray.from_arrays(pa.array(best.astype(np.int32)), pa.array([*languages, UNDETERMINED])).cast(pa.string())
                spans = _spans(odds, bounds, languages) if len(odds) else pa.array([[]] * part.num_rows, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("lang", pa.string())])))
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), named, pa.array(score), spans], names=schema.names)

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, with the fold that nothing was learned from marked as held out."""
    docs = table(spark, root, "documents")
    found = with_languages(docs.select("doc_id", "text"), fit(docs))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.size("lang_spans").alias("n_spans"))
