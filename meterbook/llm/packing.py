"""Mixture-controlled packing: deficit round-robin over the sources fills every sequence.

Each source is a queue of documents. With every window of ``window`` tokens a source's deficit grows by its
quantum, its share of the target mixture times ``window``. As soon as the deficit covers a turn, the source sends that many
tokens and carries the rest over. A turn is the quantum in whole tokens; sources with a small share save up for ``least`` tokens,
so that documents aren't cut into crumbs. Sources start at different points of their turns, or small ones would all send at once.

While a queue has documents, its turn ``j`` is due when ``j`` turns' worth of deficit has grown. So the due time of every
piece of a document follows from the tokens ahead of it in its queue, a running sum that Spark computes in parallel,
with no state to hand from window to window or from partition to partition. The pieces in the order of
their due times form one stream of tokens, which is cut into full sequences.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.llm.encoding import Encoder, tokenizer_file
from meterbook.llm.tables import kept, run_folder, slices, table, tidy

WINDOW_TOKENS = 1024
#: Tokens that a source sends at a time at least.
LEAST_TOKENS = 64
#: Parts of one queue, or of the whole stream, that are summed on their own.
SUM_PARTS = 1024


def tokenized(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """row_id, doc_id, source, n_tokens and the packed ids of each document, closed by the id ``end``.

    ``row_id`` is unique once the table is stored; it also tells apart rows repeated verbatim.
    """

    @tidy
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 33
        # Of this task alone: the words it remembers go with it.
        own = Encoder(tokenizer)
        close = array(own.kind, [end]).tobytes()
        for batch in (part for whole in batches for part in slices(whole)):
            ids = [own.encode(text) + close for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(ids)), pa.int64()), batch.column("doc_id"), batch.column("source"), pa.array([len(x) // own.width for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["row_id", "doc_id", "source", "n_tokens", "ids"],
            )
            row += len(ids)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "row_id long, doc_id long, source string, n_tokens long, ids binary")


def _sums_before(rows: DataFrame, keys: list[str], part: str, order: list[str | Column], value: str, out: str) -> DataFrame:
    """The sum of ``value`` over the rows before each one; ``part`` rises along ``order``."""
    ahead = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys, part).agg(F.sum(value).alias("_sum"))
    starts = parts.select(*keys, part, F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(starts, [*keys, part]).withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("_start")


def schedule(lengths: DataFrame, targets: DataFrame | None = None, window: int = WINDOW_TOKENS, least: int = LEAST_TOKENS) -> DataFrame:
    """Place documents (row_id, source, n_tokens) piece by piece in one token stream.

    Returns row_id and ``pieces``: start (the document's tokens before the piece), length and position (the stream's tokens before it).
    ``targets`` (source, weight) sets the mixture; by default each source has the share of its
    tokens, so that all queues end together. Sources without a positive weight come last. Every token is placed.
    """
    queue = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # no source is a queue of its own
    rows = lengths.select("row_id", queue.alias("queue"), "n_tokens")
    supply = rows.groupBy("queue").agg(F.sum("n_tokens").alias("tokens"))
    if targets is None:
        weights = supply.select("queue", F.col("tokens").cast("double").alias("weight"))
    else:
        wanted = targets.groupBy(queue.alias("queue")).agg(F.sum("weight").cast("double").alias("weight"))
        weights = supply.join(wanted, "queue", "left").select("queue", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    total = weights.agg(F.sum("weight").alias("all_weights"))
    quantum = F.greatest(F.lit(1e-6), F.lit(float(window)) * F.col("weight") / F.col("all_weights"))
    phase = F.pmod(F.xxhash64("queue"), F.lit(1 << 20)) / (1 << 20)
    quanta = weights.join(F.broadcast(total)).select("queue", quantum.alias("quantum"), F.greatest(F.lit(least), F.round(quantum)).cast("long").alias("turn"), phase.alias("phase"))

    # Inside a queue the order is a fixed shuffle of its rows, cut into parts of even size.
    mixed = rows.withColumn("_mix", F.xxhash64("row_id")).withColumn("_part", F.shiftright(F.col("_mix"), 54))
    queued = _sums_before(mixed, ["queue"], "_part", ["_mix", "row_id"], "n_tokens", "_ahead")
    end = F.col("_ahead") + F.col("n_tokens")
    # Joined part by part: all rows of a large source never meet in one task.
    shares = mixed.select("queue", "_part").distinct().join(quanta, "queue")
    turns = queued.join(shares, ["queue", "_part"]).withColumn("_turn", F.explode(F.sequence(F.expr("_ahead div turn"), F.expr("(_ahead + n_tokens - 1) div turn"))))
    begin = F.greatest("_ahead", F.col("_turn") * F.col("turn"))
    pieces = turns.select(
        "row_id", "queue", (begin - F.col("_ahead")).alias("start"), (F.least(end, (F.col("_turn") + 1) * F.col("turn")) - begin).alias("length"),
        ((F.col("_turn") + F.col("phase")) * F.col("turn") / F.col("quantum")).alias("due"), begin.alias("_begin"),
    )

    # Equal spans of time hold about as many tokens, so they are even parts of the stream.
    last = quanta.join(supply, "queue").agg(F.max((F.col("tokens") + F.col("turn")) / F.col("quantum")).alias("last_due"))
    parts = pieces.join(F.broadcast(last)).withColumn("_part", F.floor(F.col("due") * F.lit(SUM_PARTS) / (F.col("last_due") + 1)))
    placed = _sums_before(parts, [], "_part", ["due", "queue", "_begin"], "length", "position")
    return placed.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("start", "length", "position"))).alias("pieces"))


def pack(docs: DataFrame, folder: str, tokenizer: str, end: int = 0, window: int = WINDOW_TOKENS, targets: DataFrame | None = None, with_ids: bool = True) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, source, text) into sequences of ``window`` tokens.

    Returns a row for each piece: doc_id, start (the document's ids before it), length, ids_crc32
    (over little-endian unsigned 32-bit ids), doc_tokens, sequence_id, offset and, if asked for, ids.
    All sequences are full but those at the very end of the stream: its rest is cut at powers of
    two, largest first, so that nothing needs padding. A missing text is empty and gives its end id
    alone; missing ids and sources are kept; rows repeated verbatim are packed as often as they occur.
    ``folder`` is a new folder, shared by all executors, for the encoded documents.
    """
    spark = docs.sparkSession
    stored = kept(tokenized(docs, tokenizer, end), folder, "tokens")
    total = stored.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    placed = stored.join(schedule(stored.drop("ids"), targets, window, min(LEAST_TOKENS, window)), "row_id")

    full, rest = divmod(total, window)
    tail = [1 << b for b in reversed(range(window.bit_length())) if rest >> b & 1]
    edges = np.cumsum([full * window, *tail])

    def sequence_of(spot: np.ndarray) -> np.ndarray:
        return np.where(spot < full * window, spot // window, full - 1 + np.searchsorted(edges, spot, side="right"))

    def begin_of(sequence: np.ndarray) -> np.ndarray:
        return np.where(sequence < full, sequence * window, edges[np.maximum(sequence - full, 0)])

    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, column="ids")):
            tokens = batch.column("n_tokens").to_numpy()
            packed = b"".join(batch.column("ids").to_pylist())
            ids = np.frombuffer(packed, f"<u{len(packed) // max(1, tokens.sum())}").astype("<u4")
            turns = batch.column("pieces")
            row = np.repeat(np.arange(len(tokens)), turns.value_lengths().to_numpy())
            start, length, spot = (x.to_numpy() for x in turns.flatten().flatten())
            # A turn is cut where sequences end.
            first = sequence_of(spot)
            parts = sequence_of(spot + length - 1) - first + 1
            turn = np.repeat(np.arange(len(parts)), parts)
            sequence = first[turn] + np.arange(len(turn)) - np.repeat(np.cumsum(parts) - parts, parts)
            low, high = np.maximum(spot[turn], begin_of(sequence)), np.minimum((spot + length)[turn], begin_of(sequence + 1))
            row, size = row[turn], high - low
            # Each id lies in one piece, and the pieces of a document come in order: together they are ``ids``.
            ends = np.cumsum(size)
            raw = memoryview(ids).cast("B")
            sums = [zlib.crc32(raw[a:b]) for a, b in zip((4 * (ends - size)).tolist(), (4 * ends).tolist())]
            numbers = [(start - spot)[turn] + low, size, sums, tokens[row], sequence, low - begin_of(sequence)]
            held = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids, pa.int64())) if with_ids else pa.nulls(len(row), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *[pa.array(x, pa.int64()) for x in numbers], held],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    pieces = placed.select("doc_id", "n_tokens", "pieces", "ids").mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<long>")
    return pieces if with_ids else pieces.drop("ids")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens, each sequence mixed as the whole corpus is."""
    return pack(table(spark, root, "documents"), run_folder(spark, "packing"), tokenizer_file("byte_bpe_50k.json"), with_ids=False)
