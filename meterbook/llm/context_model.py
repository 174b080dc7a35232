"""Language-model scores by context-tree weighting over the bytes of texts.

A text is its words, lower-cased, each closed by a space, and one end sign. Every byte is eight
binary decisions. For each decision and each context, the last 0 to ``DEPTH`` bytes of the text, spaces
and earlier words included, Krichevsky-Trofimov estimates are mixed across all depths: with even odds a
context stands for itself or is split by the byte before it, and the counts of the corpus decide between the two.

Training documents fall into kinds, by default their languages, and each kind has a tree of its own. The
kind of a scored text is taken as unknown: its probability is the mean over all trees.

The model is computed in Spark from counts. A context of two bytes and all longer ones that end with it form a
subtree; subtrees are weighed in parallel and handed to the few contexts above them. The result is a table with the
code length of each byte in each context, which grows with the corpus. Every task keeps the most frequent rows at
hand, a bounded number, and all others are joined to the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm.tables import kept, run_folder, slices, table

#: Bytes of context at most; contexts of this length and the next byte fit in 64 bits.
DEPTH = 5
#: Contexts of up to this length lie above the subtrees that are weighed in parallel.
TOP = 2
#: Groups of subtrees that are weighed together.
SUBTREE_PARTS = 256
#: Trees at most. The most frequent kinds get one each, and all further kinds share the last one.
KINDS = 8
#: The byte that ends a text. It can't occur in a word, as white space doesn't.
END = 10
#: The most frequent words and the most frequent bytes in context, which every task keeps at hand; all others are joined.
WORDS_AT_HAND = 100_000
BYTES_AT_HAND = 500_000
#: Different words, or counted bytes in context, that a task holds before it passes them on.
COUNTED_AT_ONCE = 4_000_000
#: Bytes whose contexts are held at once.
STRETCH = 2_000_000
#: Bits for the number of a text among those looked up together. With a context and a byte they fit in 63 bits.
TEXT_BITS = 15


def tokens(text: str | None) -> list[bytes]:
    """The words of the text: runs of other bytes than space and tab to carriage return, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log(Gamma(x)) for x > 0, by Stirling's series after a shift to 8 and above."""
    shift = np.zeros_like(x)
    y = x.astype(float)
    for _ in range(8):
        low = y < 8
        shift[low] -= np.log(y[low])
        y = np.where(low, y + 1, y)
    return shift + (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    half = _log_gamma(np.full(1, 0.5))[0]
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - 2 * half - _log_gamma(zeros + ones + 1.0)


def _columns(name: str, kinds: int) -> list[str]:
    return [f"{name}{k}" for k in range(kinds)]


def _sums(name: str, kinds: int) -> list[Column]:
    return [F.sum(c).alias(c) for c in _columns(name, kinds)]


def _matrix(frame: pd.DataFrame, name: str, kinds: int) -> np.ndarray:
    """The columns ``name`` of all kinds, one row each."""
    return frame[_columns(name, kinds)].to_numpy(float).T


def _steps(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each byte of each text, given as its words: the text's index, and the context and the byte packed into a number.

    The context runs on across spaces. Before a text it holds zeros.
    """
    closed = [bytes(DEPTH) + b" ".join([*words, bytes([END])]) for words in texts]
    sizes = np.fromiter(map(len, closed), np.int64, len(closed))
    data = np.frombuffer(b"".join(closed), np.uint8)
    owner = np.repeat(np.arange(len(closed), dtype=np.int32), sizes)
    inside = np.ones(len(data), bool)
    inside[((np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)).ravel()] = False
    for start in range(DEPTH, len(data), STRETCH):
        end = min(start + STRETCH, len(data))
        key = data[start:end].astype(np.int64)
        for back in range(1, DEPTH + 1):
            key |= data[start - back : end - back].astype(np.int64) << (8 * back)
        yield owner[start:end][inside[start:end]], key[inside[start:end]]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices of bounded text and number."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1 << TEXT_BITS):
            yield from slices(batch.slice(start, 1 << TEXT_BITS), STRETCH)


def counted(docs: DataFrame, kinds: int) -> DataFrame:
    """How often each word and each byte after each context occurs in the training documents.

    A row has either word and c, over all kinds, or key (context and byte) and n0, n1 ..., for each ``kind``.
    Documents whose kind is null are not learned from; what occurs in these alone has 0.
    """
    bits = 8 * (DEPTH + 1)
    names = _columns("n", kinds)

    def rows(words: Counter, found: list[np.ndarray], times: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        tagged, n = np.concatenate(found or [np.zeros(0, np.int64)]), np.concatenate(times or [np.zeros(0, np.int64)])
        key, where = np.unique(tagged & ((1 << bits) - 1), return_inverse=True)
        counts = [np.bincount(where, n * (tagged >> bits == k), len(key)).astype(np.int64) for k in range(kinds)]
        none = lambda size, count, kind=pa.int64(): [pa.nulls(size, kind)] * count
        yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64()), *none(len(words), kinds + 1)], names=["word", "c", "key", *names])
        yield pa.RecordBatch.from_arrays([*none(len(key), 1, pa.binary()), *none(len(key), 1), pa.array(key), *map(pa.array, counts)], names=["word", "c", "key", *names])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The end sign is scored even where nothing was learned.
        words, found, times = Counter({b"": 0}), [], []
        for part in _parts(batches):
            texts = [tokens(text) for text in part.column("text").to_pylist()]
            kind = pc.fill_null(part.column("kind"), kinds).to_numpy(zero_copy_only=False).astype(np.int64)
            for k, text in zip(kind, texts):
                if k < kinds:
                    words.update(text)
                    words[b""] += 1
                else:
                    words.update(dict.fromkeys(text, 0))
            for owner, key in _steps(texts):
                key, n = np.unique(kind[owner] << bits | key, return_counts=True)
                found.append(key)
                times.append(n)
            if len(words) * 8 + sum(map(len, found)) > COUNTED_AT_ONCE:
                yield from rows(words, found, times)
                words, found, times = Counter(), [], []
        yield from rows(words, found, times)

    types = ", ".join(f"{c} long" for c in names)
    return docs.select("text", "kind").mapInArrow(count, f"word binary, c long, key long, {types}").groupBy("word", "key").agg(F.sum("c").alias("c"), *_sums("n", kinds))


class Level:
    """The binary decisions of all contexts of one length, sorted by ``key``: the context, then the bits of the byte so far after a leading 1.

    Counts and probabilities have a row for each kind.
    """

    def __init__(self, key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray | None = None):
        self.key, where = np.unique(key, return_inverse=True)
        add = lambda x: np.stack([np.bincount(where, row, len(self.key)) for row in x])
        self.zeros, self.ones = add(zeros), add(ones)
        self.own = kt_log(self.zeros, self.ones)
        self.weighted = self.own if split is None else np.logaddexp(self.own, add(split)) - np.log(2)

    def above(self, length: int) -> "Level":
        """The same decisions under contexts of ``length`` bytes only."""
        key = (self.key >> 8 & ((1 << (8 * length)) - 1)) << 8 | self.key & 255
        return Level(key, self.zeros, self.ones, self.weighted)


def _decisions(context: np.ndarray, byte: np.ndarray) -> list[np.ndarray]:
    return [context << 8 | (1 << bit) | (byte >> (8 - bit)) for bit in range(8)]


def _leaves(frame: pd.DataFrame, kinds: int) -> Level:
    context, byte, n = frame["context"].to_numpy(), frame["byte"].to_numpy(), _matrix(frame, "n", kinds)
    ones = np.concatenate([n * (byte >> (7 - bit) & 1) for bit in range(8)], axis=1)
    return Level(np.concatenate(_decisions(context, byte)), np.tile(n, 8) - ones, ones)


def _tree(deepest: Level, depth: int, top: int) -> list[Level]:
    """The levels from ``top`` down to ``depth``."""
    levels = [deepest]
    for length in range(depth - 1, top - 1, -1):
        levels.append(levels[-1].above(length))
    return levels[::-1]


def _mix(levels: list[Level], first: int, context: np.ndarray, byte: np.ndarray, mixed: np.ndarray, left: np.ndarray) -> None:
    """Add to ``mixed`` the chance of a one at each decision, from contexts of ``first`` bytes on; ``left`` keeps the odds of longer ones."""
    for length, level in enumerate(levels, first):
        for bit, key in enumerate(_decisions(context & ((1 << (8 * length)) - 1), byte)):
            at = np.searchsorted(level.key, key)
            zeros, ones = level.zeros[:, at], level.ones[:, at]
            # How likely the tree ends at this context, given all that was counted.
            stop = 1.0 if length == DEPTH else np.exp(level.own[:, at] - np.log(2) - level.weighted[:, at])
            mixed[bit] += left[bit] * stop * (ones + 0.5) / (zeros + ones + 1.0)
            left[bit] *= 1 - stop


def byte_scores(counts: DataFrame, kinds: int, folder: str) -> DataFrame:
    """context, byte, n (over all kinds) and s0, s1 ..., the log10 probability of each byte after each context of full depth, by kind."""
    spark = counts.sparkSession
    root = F.col("context").bitwiseAND((1 << (8 * TOP)) - 1)
    counts = kept(counts.withColumn("part", F.pmod(F.xxhash64(root), F.lit(SUBTREE_PARTS))), folder, "contexts")
    parts = ("zeros", "ones", "weighted")

    def subtree(frame: pd.DataFrame) -> pd.DataFrame:
        top = _tree(_leaves(frame, kinds), DEPTH, TOP)[0]
        return pd.DataFrame({"key": top.key} | {f"{p}{k}": getattr(top, p)[k] for p in parts for k in range(kinds)})

    # At most 2^16 contexts of 255 decisions, whatever the size of the corpus.
    types = ", ".join(f"{c} double" for p in parts for c in _columns(p, kinds))
    tops = counts.groupBy("part").applyInPandas(subtree, f"key long, {types}").toArrow()
    joint = Level.above(SimpleNamespace(key=tops["key"].to_numpy(), **{p: np.stack([tops[c].to_numpy() for c in _columns(p, kinds)]) for p in parts}), TOP - 1)
    shared = spark.sparkContext.broadcast(_tree(joint, TOP - 1, 0))

    def score(frame: pd.DataFrame) -> pd.DataFrame:
        context, byte = frame["context"].to_numpy(), frame["byte"].to_numpy()
        mixed, left = np.zeros((8, kinds, len(frame))), np.ones((8, kinds, len(frame)))
        _mix(shared.value, 0, context, byte, mixed, left)
        _mix(_tree(_leaves(frame, kinds), DEPTH, TOP), TOP, context, byte, mixed, left)
        bits = (byte >> np.arange(7, -1, -1)[:, None] & 1)[:, None, :]
        scores = np.log10(np.where(bits, mixed, 1 - mixed)).sum(axis=0)
        return pd.DataFrame({"context": context, "byte": byte, "n": _matrix(frame, "n", kinds).sum(axis=0)} | dict(zip(_columns("s", kinds), scores)))

    types = ", ".join(f"{c} double" for c in _columns("s", kinds))
    return counts.groupBy("part").applyInPandas(score, f"context long, byte long, n double, {types}")


def most_frequent(table: DataFrame, count: str, most: int) -> DataFrame:
    """The rows with the greatest counts, down to a count at which they are ``most`` at most."""
    size = F.floor(F.log2(F.col(count) + 1) * 8)
    least, rows = None, 0
    for r in table.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("size")).collect():
        rows += r["rows"]
        if rows > most:
            break
        least = r["size"]
    return table.filter(F.lit(False) if least is None else size >= least)


def score_texts(docs: DataFrame, folder: str, training: str, kind: str = "lang") -> DataFrame:
    """Score every document (doc_id, text) with a model of those for which the SQL condition ``training`` holds.

    ``kind`` is an SQL expression that groups the training documents; that of a scored document plays no part.
    Returns doc_id, n_tokens and n_known (the end sign counts), train_tokens, base_score (single
    words with add-one smoothing) and score, both as log10 probabilities. A missing text is empty
    and has its end alone, a missing kind is one more kind. Rows repeated verbatim are one document.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.when(F.expr(training), F.coalesce(F.expr(kind).cast("string"), F.lit(""))).alias("kind"))
    frequent_kinds = named.filter("kind is not null").groupBy("kind").count().orderBy(F.desc("count"), "kind").limit(KINDS).collect()
    kinds = max(1, len(frequent_kinds))
    place = F.array_position(F.array(*[F.lit(r["kind"]) for r in frequent_kinds]).cast("array<string>"), F.col("kind"))
    numbered = named.select("text", F.when(place == 0, kinds - 1).otherwise(place - 1).cast("int").alias("kind"))
    found = kept(counted(numbered, kinds), folder, "counts")
    total, different = found.filter("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    floor = float(np.log10(total + different + 1))
    words = found.filter("word is not null").select("word", "c")
    context, byte = F.shiftright("key", 8).alias("context"), F.col("key").bitwiseAND(255).alias("byte")
    names = _columns("s", kinds)
    scores = byte_scores(found.filter("key is not null").select(context, byte, *_columns("n", kinds)), kinds, folder)
    scores = kept(scores.select((F.shiftleft("context", 8) + F.col("byte")).alias("step"), "n", *names), folder, "scores")

    near_words = most_frequent(words, "c", WORDS_AT_HAND).toArrow()
    near_steps = most_frequent(scores, "n", BYTES_AT_HAND).toArrow().sort_by("step")
    near = docs.sparkSession.sparkContext.broadcast((dict(zip(near_words["word"].to_pylist(), near_words["c"].to_pylist())), near_steps["step"].to_numpy(), np.stack([near_steps[s].to_numpy() for s in names])))
    sums = ["n", "seen", "base", *names]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, steps, values = near.value
        for part in _parts(batches):
            texts = [tokens(text) for text in part.column("text").to_pylist()]
            own = np.zeros((len(sums), len(texts)))
            of_word, far_words, of_step, far_steps = [], [], [], []
            for i, text in enumerate(texts):
                c = np.fromiter((counts.get(w, -1) for w in (*text, b"")), np.int64, len(text) + 1)
                far = np.flatnonzero(c < 0)
                own[:3, i] = len(c), np.count_nonzero(c > 0), np.log10(c[c >= 0] + 1).sum() - floor * len(c)
                of_word += [i] * len(far)
                far_words += [text[at] if at < len(text) else b"" for at in far]
            for owner, step in _steps(texts):
                # In sorted order each search and each read is near the last one, which is several times faster.
                both = np.sort(step << TEXT_BITS | owner)
                owner, step = both & ((1 << TEXT_BITS) - 1), both >> TEXT_BITS
                at = np.minimum(np.searchsorted(steps, step), max(len(steps) - 1, 0))
                known = steps[at] == step if len(steps) else np.zeros(len(step), bool)
                for k, value in enumerate(values, 3):
                    own[k] += np.bincount(owner[known], value[at[known]], len(texts))
                of_step.append(owner[~known])
                far_steps.append(step[~known])
            far_steps = np.concatenate(far_steps)
            rows = pa.array(np.concatenate([np.arange(len(texts)), np.array(of_word, np.int64), *of_step]))
            word = pa.concat_arrays([pa.nulls(len(texts), pa.binary()), pa.array(far_words, pa.binary()), pa.nulls(len(far_steps), pa.binary())])
            step = pa.concat_arrays([pa.nulls(len(texts) + len(far_words), pa.int64()), pa.array(far_steps, pa.int64())])
            nothing = pa.nulls(len(far_words) + len(far_steps), pa.float64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(rows), part.column("key").take(rows), word, step, *[pa.concat_arrays([pa.array(row), nothing]) for row in own]], names=["doc_id", "key", "word", "step", *sums])

    types = ", ".join(f"{c} double" for c in sums)
    keyed = named.select("doc_id", "text", F.xxhash64("text").alias("key"))
    parts = kept(keyed.mapInArrow(look_up, f"doc_id long, key long, word binary, step long, {types}"), folder, "found")
    far_words = parts.filter("word is not null").select("doc_id", "key", "word").join(words, "word").select("doc_id", "key", (F.col("c") > 0).cast("double").alias("seen"), F.log10(F.col("c") + 1).alias("base"))
    far_steps = parts.filter("step is not null").select("doc_id", "key", "step").join(scores.drop("n"), "step").drop("step")
    # Rows repeated verbatim add the same again; each has one row of its own sums.
    everything = parts.filter("n is not null").select("doc_id", "key", F.lit(1).alias("copies"), *sums)
    everything = everything.unionByName(far_words, allowMissingColumns=True).unionByName(far_steps, allowMissingColumns=True)
    everything = everything.groupBy("doc_id", "key").agg(*[(F.sum(c) / F.sum("copies")).alias(c) for c in sums])
    each = F.array(*names)
    best = F.array_max(each)
    odds = F.aggregate(each, F.lit(0.0), lambda held, s: held + F.pow(F.lit(10.0), s - best))
    return everything.select(
        "doc_id", F.col("n").cast("long").alias("n_tokens"), F.col("seen").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), (best + F.log10(odds / kinds)).alias("score")
    )


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of them."""
    fold = "crc32(cast(doc_id as string)) % 7"
    scores = score_texts(table(spark, root, "documents"), run_folder(spark, "context-model"), f"{fold} != 2")
    return scores.select("doc_id", F.coalesce(F.expr(f"{fold} = 2"), F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
