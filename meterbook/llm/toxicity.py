"""Toxic documents, found by a lexicon that tolerates misspelling.

The lexicon is learned from labelled documents: beginnings of words that mark toxic texts. It is kept
as a trie. A word is matched by walking the trie together with the rows of the Levenshtein automaton
of the word, so one walk finds every term within the allowed number of edits and
leaves branches that are too far. Most words are far from every term; an index of shortened terms tells so
without a walk. A word that clean texts use is no misspelling. Each hit is weighed by the window of words around it: marks of
quotation or report make it count less, other hits make it count more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from meterbook.llm.similar_texts import shingle_sets
from meterbook.llm.tables import slices, table, text_key, tidy

#: Labelled documents of each class that the lexicon is learned from; a fixed random sample beyond that.
SAMPLE_PER_CLASS = 20_000
#: Letters of the shortest terms and of the longest ones.
SHORTEST, LONGEST = 4, 12
#: A term occurs in this many toxic texts at least, whatever their number.
FEWEST_TEXTS = 4
#: How many times more frequent a term is in toxic texts than in clean ones.
TIMES_MORE = 20
#: Terms expected in the lexicon by chance alone, if toxic and clean texts used the same words.
CHANCE_TERMS = 0.05
#: Letters of a term for each edit that its spelling may differ by; shorter terms may differ by one.
LETTERS_PER_EDIT = 5
#: Parts of a text's shingles that are compared to find near copies in the sample.
SKETCH = 64
#: Words on each side of a hit that decide how it is meant.
CONTEXT = 8
THRESHOLD = 0.7

#: Words that introduce reported speech, and marks that enclose it.
REPORTING = frozenset("said says quoted quote called wrote writes sagte schrieb zitat dit écrit cite dijo escribió cita".split())
QUOTES = "\"“”„«»‹›"
#: Signs that stand in for letters in disguised spellings.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

_WORDS = regex.compile(r"[\p{L}\p{N}@$]+(?:[!*][\p{L}\p{N}@$]+)*")


def _edits(term: str) -> int:
    return max(1, len(term) // LETTERS_PER_EDIT)


def _shortened(word: str, letters: int) -> set[str]:
    """The word and whatever is left of it without up to so many letters."""
    forms = last = {word}
    for _ in range(letters):
        last = {w[:i] + w[i + 1 :] for w in last for i in range(len(w))}
        forms = forms | last
    return forms


def _pieces(term: str, edits: int) -> list[tuple[int, int | None, str]]:
    """Slices of a word within so many edits, one or two, of the term; at least one of them holds what is given here."""
    part = len(term) // (edits + 1)
    ends = [(0, part, term[:part]), (edits * part - len(term), None, term[edits * part :])]
    # With an edit on either side, the middle moves by one letter at most.
    return ends + [(part + by, 2 * part + by, term[part : 2 * part]) for by in (-1, 0, 1) if edits > 1]


class Lexicon:
    """Terms with weights in a trie; matches words that begin with a term, or are one give or take a few edits.

    ``known`` words are spelled as they are meant, so they match without edits or not at all.
    """

    def __init__(self, terms: dict[str, float], known: Iterable[str] = ()):
        self.terms, self.known = terms, frozenset(known)
        self.root: dict = {}
        for term in terms:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        # Two words within k edits of each other are equal once each has lost some k letters or fewer.
        self.near = {n: set() for n in {_edits(t) for t in terms}}
        for term in terms:
            self.near[_edits(term)] |= _shortened(term, _edits(term))
        self.pieces: dict[int, dict[tuple, set[str]]] = {n: {} for n in self.near}
        for term in terms:
            for start, end, piece in _pieces(term, _edits(term)):
                self.pieces[_edits(term)].setdefault((start, end), set()).add(piece)
        self.lengths = {n: (min(own) - n, max(own) + n) for n in self.near for own in [[len(t) for t in terms if _edits(t) == n]]}
        self.seen: dict[str, float] = {}

    def weight(self, word: str) -> float:
        """The weight of the best matching term, halved for each edit; 0 without a match."""
        found = self.seen.get(word)
        if found is None:
            if len(self.seen) > 200_000:
                self.seen.clear()
            found = self.seen[word] = self._match(word)
        return found

    def _match(self, word: str) -> float:
        plain = word.translate(DISGUISES)
        best = self._prefix(plain)
        if best:
            return best if plain == word else best / 2
        return 0.0 if word in self.known else self.misspelled(plain)

    def misspelled(self, plain: str) -> float:
        """The weight of the best term that the whole word differs from by the edits allowed for it."""
        allowed = 0
        for edits, (low, high) in self.lengths.items():
            if edits > allowed and low <= len(plain) <= high:
                for (start, end), held in self.pieces[edits].items():
                    if plain[start:end] in held:
                        if not self.near[edits].isdisjoint(_shortened(plain, edits)):
                            allowed = edits
                        break
        if not allowed:
            return 0.0
        # A state of the automaton is a row of edit distances between the trie's path and each beginning of the word.
        best, pending = 0.0, [(self.root, [*range(len(plain) + 1)])]
        while pending:
            node, row = pending.pop()
            # Whole words only: a misspelled beginning would match too much.
            if "" in node and row[-1] <= _edits(node[""]):
                best = max(best, self.terms[node[""]] / 2 ** row[-1])
            for letter, below in node.items():
                if letter:
                    after = [row[0] + 1]
                    for i, own in enumerate(plain, 1):
                        after.append(min(after[-1] + 1, row[i] + 1, row[i - 1] + (own != letter)))
                    if min(after) <= allowed:
                        pending.append((below, after))
        return best

    def _prefix(self, word: str) -> float:
        node, best = self.root, 0.0
        for letter in word:
            node = node.get(letter)
            if node is None:
                break
            if "" in node:
                best = max(best, self.terms[node[""]])
        return best


def words_of(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def _beginnings(text: str | None) -> set[str]:
    words = {w.translate(DISGUISES) for w in set(words_of(text))}
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def choose_terms(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weights of the terms worth keeping, from how many toxic and clean texts hold each beginning.

    Of beginnings that occur in nearly the same texts the longest is kept, and none that starts with another term.
    """
    rate = max(1, toxic) / max(1, clean)
    terms: dict[str, float] = {}
    longer = Counter()
    for term, (bad, _) in counts.items():
        longer[term[:-1]] = max(longer[term[:-1]], bad)
    for term in sorted(counts, key=lambda t: (len(t), t)):
        bad, good = counts[term]
        if longer[term] < 0.9 * bad and not any(term[:n] in terms for n in range(SHORTEST, len(term))):
            terms[term] = math.log((bad + 0.5) / ((good + 0.5) * rate))
    return {t: min(w, 4.0) for t, w in terms.items() if w > 1.5}


def score(text: str | None, lexicon: Lexicon) -> float:
    """How likely the text is toxic, from 0 to 1."""
    if not text:
        return 0.0
    words = words_of(text)
    weigh = lexicon.weight
    hits = [(i, w) for i, w in enumerate(map(weigh, words)) if w > 0]
    if not hits:
        return 0.02
    quoted = any(q in text for q in QUOTES)
    places = {i for i, _ in hits}
    total = 0.0
    spans = list(_WORDS.finditer(text.lower())) if quoted else []
    for i, weight in hits:
        around = range(max(0, i - CONTEXT), min(len(words), i + CONTEXT + 1))
        if any(words[j] in REPORTING for j in around):
            weight *= 0.5
        if quoted and i < len(spans):
            before, after = text[: spans[i].start()][-80:], text[spans[i].end() :][:80]
            if any(q in before for q in QUOTES) and any(q in after for q in QUOTES):
                weight *= 0.5
        total += weight * (1.25 if any(j in places for j in around if j != i) else 1.0)
    return 1 / (1 + math.exp(-(total - 1.5) * 2))


def training_rows(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """text and toxic of labelled documents outside the held-out fold, at most ``SAMPLE_PER_CLASS`` of each class."""
    known = labels.filter(F.col("toxic").isin(0, 1) & (F.crc32(F.col("doc_id").cast("string")) % folds != held_out)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic")


def sketches(texts: list[str | None]) -> np.ndarray:
    """A row for each text: the smallest shingle in each of ``SKETCH`` parts of their domain, -1 in empty parts."""
    out = np.full((len(texts), SKETCH), -1, np.int64)
    for row, shingles in zip(out, shingle_sets(texts)):
        # They are sorted, so the first of each part is the smallest.
        parts, first = np.unique(shingles >> np.uint64(58), return_index=True)
        row[parts.astype(np.int64)] = (shingles[first] >> np.uint64(1)).astype(np.int64)
    return out


def near_copies(rows: np.ndarray) -> np.ndarray:
    """The family of each sketch: the place of one sketch in it. Near copies agree in half of their parts or more."""
    family = list(range(len(rows)))

    def top(i: int) -> int:
        while family[i] != i:
            family[i] = i = family[family[i]]
        return i

    first: dict[int, int] = {}
    for i, row in enumerate(rows):
        others = {first.setdefault(value, i) for value in row[row >= 0].tolist()} - {i}
        for j in others:
            if 2 * int(((row == rows[j]) & (row >= 0)).sum()) >= int(((row >= 0) | (rows[j] >= 0)).sum()):
                family[top(i)] = top(j)
    return np.array([top(i) for i in range(len(rows))], np.int64)


def _with_families(sample: DataFrame) -> DataFrame:
    """``sample`` with ``family``, the same number for near copies of each other and null for a text without any."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sketches(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([row.tobytes() for row in found], pa.binary())], names=["key", "sketch"])

    # The sample is bounded, and so are its sketches.
    found = sample.select("key", "text").mapInArrow(run, "key long, sketch binary").toArrow()
    family = near_copies(np.frombuffer(b"".join(found.column("sketch").to_pylist()), np.int64).reshape(-1, SKETCH))
    shared = np.bincount(family, minlength=1)[family] > 1
    members = sample.sparkSession.createDataFrame(pa.table({"key": found.column("key").to_numpy()[shared], "family": family[shared]}))
    return sample.join(F.broadcast(members), "key", "left")


def unlikely(bad: Column, good: Column, toxic: int, clean: int) -> Column:
    """How unlikely chance puts a term in so many toxic texts: the Chernoff bound of its odds, as a negative logarithm."""
    share = toxic / (toxic + clean)
    both = bad + good
    return bad * F.log(bad / (both * share)) + F.when(good > 0, good * F.log(good / (both * (1 - share)))).otherwise(0.0)


def fit(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """The lexicon of the labelled sample. Near copies of a text count once, so that their rare words don't look frequent."""

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text, toxic, family in zip(*(batch.column(name).to_pylist() for name in ("text", "toxic", "family"))):
                found.update((toxic, family, b) for b in _beginnings(text))
                found[toxic, family, ""] += 1
            toxics, families, terms = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(toxics, pa.int32()), pa.array(families, pa.int64()), pa.array(terms, pa.string()), pa.array(list(found.values()), pa.int64())], names=["toxic", "family", "term", "n"])

    chosen = training_rows(docs, labels).dropDuplicates(["text"]).withColumn("key", text_key()).persist()
    sample = _with_families(chosen)
    once = sample.mapInArrow(count, "toxic int, family long, term string, n long").groupBy("term", "toxic", "family").agg(F.sum("n").alias("n"))
    texts = F.when(F.col("family").isNull(), F.col("n")).otherwise(1)
    counts = once.groupBy("term").agg(F.sum(F.when(F.col("toxic") == 1, texts).otherwise(0)).alias("bad"), F.sum(F.when(F.col("toxic") == 0, texts).otherwise(0)).alias("good")).persist()
    try:
        totals = counts.filter("term = ''").first()
        if totals is None or not totals["bad"]:
            return Lexicon({})
        toxic, clean = totals["bad"], totals["good"]
        tried = counts.filter((F.col("term") != "") & (F.col("bad") + F.col("good") >= FEWEST_TEXTS))
        least = math.log(max(1, tried.count()) / CHANCE_TERMS)
        marked = tried.filter((F.col("bad") >= FEWEST_TEXTS) & (F.col("bad") > TIMES_MORE * F.col("good") * toxic / max(1, clean)))
        rows = marked.filter(unlikely(F.col("bad"), F.col("good"), toxic, clean) > least).collect()
        terms = choose_terms({r["term"]: (r["bad"], r["good"]) for r in rows}, toxic, clean)
        return Lexicon(terms, _known_words(sample, terms, toxic, clean))
    finally:
        counts.unpersist()
        chosen.unpersist()


def _known_words(sample: DataFrame, terms: dict[str, float], toxic: int, clean: int) -> list[str]:
    """Words close to a term that clean texts use too, and toxic ones not much more often."""

    @tidy
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            found = Counter((toxic, w) for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()) for w in set(words_of(text)) if lexicon.weight(w))
            yield pa.RecordBatch.from_pydict({"toxic": pa.array([t for t, _ in found], pa.int32()), "word": pa.array([w for _, w in found], pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    counts = sample.select("text", "toxic").mapInArrow(close, "toxic int, word string, n long").groupBy("word").pivot("toxic", [0, 1]).sum("n").fillna(0)
    return sorted(r["word"] for r in counts.filter((F.col("0") > 0) & (F.col("1") * clean <= TIMES_MORE * F.col("0") * toxic)).collect())


def with_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with the column ``toxicity``, from 0 to 1; a missing or empty text scores 0."""
    terms, known = lexicon.terms, lexicon.known

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(terms, known)
        for batch in (part for whole in batches for part in slices(whole)):
            scores = pa.array([score(t, own) for t in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's score, with the fold that no label was learned from marked as held out."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    lexicon = fit(docs, table(spark, root, "labels"))
    scored = with_toxicity(docs, lexicon)
    return scored.select("doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
