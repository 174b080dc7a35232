"""Periodic runs: stretches of words that repeat themselves with a period, as stuck generators and broken scrapers leave them.

A run of period p is at least 2p words long. Cut the text into blocks of B words, B a power of two: a
run with p from 2B - 1 to 4B - 2 holds a whole block together with its copy p words later. So at each
scale every block is looked for in the window that follows it. The sum of squared differences
between a block and each place of its window is a convolution, computed for all places at once by a
number-theoretic transform, in exact integers; where it is zero, the distance is a candidate. Each
candidate is extended to both sides as far as the words agree, by bisection on prefix hashes.

Most blocks need no transform: all words of a run come again within its period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from meterbook.llm.tables import slices

#: A prime with 2^30 dividing PRIME - 1; products of two residues fit in 64 unsigned bits.
PRIME, ROOT = np.uint64(3 * 2**30 + 1), 5
#: Prefix hashes are pairs of residues, so different stretches agree with odds of about 2^-62.
BASES = (np.uint64(2_654_435_761), np.uint64(805_459_861))
#: Words of a run at least.
SHORTEST = 12
#: Numbers that one transform holds.
NUMBERS_AT_ONCE = 1 << 18

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) in the field."""
    out = np.ones(max(n, 1), np.uint64)
    size, factor = 1, np.uint64(int(base) % int(PRIME))
    while size < n:
        more = min(size, n - size)
        out[size : size + more] = out[:more] * factor % PRIME
        size, factor = size + more, factor * factor % PRIME
    return out[:n]


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row; the length of the rows is a power of two."""
    count, size = rows.shape
    root = pow(ROOT, (int(PRIME) - 1) // size, int(PRIME))
    powers = _powers(pow(root, -1, int(PRIME)) if inverse else root, max(size // 2, 1))
    # Each step halves the stretch between partners and keeps the result in natural order.
    values, groups, half = rows.reshape(count, size, 1), 1, size // 2
    while half:
        total, gap = values[:, :half] + values[:, half:], values[:, :half] - values[:, half:]
        # Numbers below zero wrap around to very large ones, so the smaller of two candidates is the residue.
        turned = np.minimum(gap, gap + PRIME) * powers[: half * groups : groups][None, :, None] % PRIME
        values = np.concatenate([np.minimum(total, total - PRIME), turned], axis=2)
        groups, half = groups * 2, half // 2
    out = values.reshape(count, size)
    return out * np.uint64(pow(size, -1, int(PRIME))) % PRIME if inverse else out


def matches(codes: np.ndarray, blocks: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks and distances from ``low`` to ``high`` at which they may occur again; no occurrence is missed."""
    places = high - low + 1
    width = 1 << int(places + size - 2).bit_length()
    starts, distances = [], []
    for at in range(0, len(blocks), max(1, NUMBERS_AT_ONCE // width)):
        own = blocks[at : at + max(1, NUMBERS_AT_ONCE // width)]
        first, window = np.zeros((2, len(own), width), np.uint64)
        first[:, :size] = codes[own[:, None] + np.arange(size)]
        # Beyond the end of the text stands its last word; a match with it is found out when it is extended.
        window[:, : places + size - 1] = codes[np.minimum(own[:, None] + low + np.arange(places + size - 1), len(codes) - 1)]
        squares = np.zeros((len(own), places + size), np.uint64)
        np.cumsum(window[:, : places + size - 1] ** 2 % PRIME, axis=1, out=squares[:, 1:])
        # Turning the block around makes the convolution a correlation.
        turned = np.concatenate([first[:, :1], first[:, :0:-1]], axis=1)
        products = transform(transform(turned) * transform(window) % PRIME, inverse=True)[:, :places]
        both = (first**2 % PRIME).sum(axis=1)[:, None] + squares[:, size : size + places] - squares[:, :places]
        row, place = np.nonzero(both % PRIME == 2 * products % PRIME)
        starts.append(own[row])
        distances.append(place + low)
    return (np.concatenate(starts), np.concatenate(distances)) if starts else (np.zeros(0, np.int64), np.zeros(0, np.int64))


class Prefixes:
    """Hashes of all beginnings of the text; tell how far two places agree."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        self.powers = [_powers(base, self.n + 1) for base in BASES]
        self.sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * p[:-1] % PRIME)]) % PRIME for p in self.powers]

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches from a and from b > a are equal."""
        equal = np.ones(len(a), bool)
        for powers, sums in zip(self.powers, self.sums):
            left, right = sums[a + length] + PRIME - sums[a], sums[b + length] + PRIME - sums[b]
            equal &= left % PRIME * powers[b - a] % PRIME == right % PRIME
        return equal

    def extent(self, at: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place the words to the left of it, and from it on, that equal those ``distance`` later."""
        found = []
        for backward in (True, False):
            low, high = np.zeros(len(at), np.int64), at.copy() if backward else self.n - at - distance
            while (low < high).any():
                middle = (low + high + 1) // 2
                first = at - middle if backward else at
                fine = self.same(first, first + distance, middle)
                low, high = np.where(fine, middle, low), np.where(fine, high, middle - 1)
            found.append(low)
        return found[0], found[1]


def _explained(starts: np.ndarray, distances: np.ndarray, size: int, found: list[np.ndarray]) -> np.ndarray:
    """Which blocks lie with their copies in the nearest known run, at a multiple of its period; they would only find it again."""
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    if not len(runs):
        return np.zeros(len(starts), bool)
    runs = runs[np.lexsort((-runs[:, 2], runs[:, 0]))]
    at = np.searchsorted(runs[:, 0], starts, side="right") - 1
    start, length, period = runs[at].T
    return (at >= 0) & (starts + distances + size <= start + length) & (distances % period == 0)


def find_runs(codes: np.ndarray) -> np.ndarray:
    """start, length and smallest period of every maximal run of at least ``SHORTEST`` words and two periods, by start, then period.

    ``codes`` are numbers from 1 that stand for words; equal numbers are equal words.
    """
    n = len(codes)
    if n < SHORTEST:
        return np.zeros((0, 3), np.int64)
    order = np.argsort(codes, kind="stable")
    again = np.full(n, n, np.int64)
    repeats = codes[order[1:]] == codes[order[:-1]]
    again[order[:-1][repeats]] = (order[1:] - order[:-1])[repeats]
    text = codes.astype(np.uint64)
    prefixes, found, size = None, [], 2
    while size == 2 or 4 * size - 2 <= n:
        # The smallest blocks serve all periods below 7 too: their runs have 12 words, whatever the period.
        low, high = (1, 6) if size == 2 else (2 * size - 1, 4 * size - 2)
        within = np.concatenate([[False], again <= high, [False]])
        edges = np.flatnonzero(within[1:] != within[:-1]).reshape(-1, 2)
        # That many words in a row come again within the longest period of this scale.
        edges = edges[edges[:, 1] - edges[:, 0] >= (SHORTEST - high if size == 2 else low)]
        first, last = -(-edges[:, 0] // size), (edges[:, 1] - size) // size
        counts = np.maximum(last - first + 1, 0)
        blocks = (np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())) * size
        blocks = blocks[blocks + low + size <= n]
        if len(blocks):
            prefixes = prefixes or Prefixes(text)
            starts, distances = matches(text, blocks, size, low, min(high, n - 1))
            unknown = (starts + distances < n) & ~_explained(starts, distances, size, found)
            starts, distances = starts[unknown], distances[unknown]
            before, after = prefixes.extent(starts, distances)
            lengths = before + after + distances
            long_enough = lengths >= np.maximum(SHORTEST, 2 * distances)
            found.append(np.stack([starts - before, lengths, distances], axis=1)[long_enough])
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # A multiple of the period finds the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without what repeats in them."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, bounds = lists.flatten(), lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    # White space at either end of a text leaves empty words there.
    real = pc.not_equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    bounds, words = np.concatenate([[0], np.cumsum(real)])[bounds], words.filter(pa.array(real))
    numbers = words.dictionary_encode()
    # A word of its own after each text keeps runs from crossing over.
    shift = np.arange(len(texts))
    places = np.arange(len(words)) + np.repeat(shift, np.diff(bounds))
    codes = np.empty(len(words) + len(texts), np.int64)
    codes[places] = numbers.indices.to_numpy() + 1
    codes[bounds[1:] + shift] = len(numbers.dictionary) + 1 + shift
    runs = find_runs(codes)
    begins = bounds[:-1] + shift
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    stays = (np.cumsum(change[:-1]) == 0)[places]
    left = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(stays)])[bounds].astype(np.int32)), words.filter(pa.array(stays)))
    columns = [runs[:, 0] - begins[owner], runs[:, 1], runs[:, 2]]
    spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=RUNS.elementType.names)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)), spans), pc.binary_join(left, " ")


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, in place of columns of these names.

    ``runs`` holds start (number of the first word), length and period, all in words, of every maximal
    run of at least 12 words and two periods. ``collapsed`` is the text with single blanks
    between words and only the first period of each run. Words lie between ASCII white space. A null or empty text and
    one without words has no runs and an empty ``collapsed``. Rows are treated one by one, so copies have equal results,
    and a text may be as long as one task can hold in words.
    """
    schema = StructType([f for f in docs.schema.fields if f.name not in ("runs", "collapsed")] + [StructField("runs", RUNS), StructField("collapsed", StringType())])
    names = schema.fieldNames()[:-2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *_search(part.column("text"))], names=[*names, "runs", "collapsed"])

    return docs.mapInArrow(run, schema)


def run_digest(found: DataFrame) -> DataFrame:
    """Per document of ``with_runs``: the number of runs, the longest one, and digests of all runs and of what is left."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", *(r[name].cast("string") for name in ("start", "length", "period")))), "\n")
    best = found.withColumn("best", longest)
    length = -F.col("best.shorter")
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        length.alias("length"),
        F.col("best.period").alias("period"),
        F.expr("1000 * -best.shorter div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
