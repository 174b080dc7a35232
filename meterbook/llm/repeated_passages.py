"""Passages that occur more than once, cut out byte by byte.

A byte goes if it lies in a passage of ``LENGTH`` bytes that also starts anywhere else. Passages are
compared only where they can match: each is filed under its anchor, the smallest hash among the short
strings inside it. Equal passages have equal anchors at equal offsets. Anchors that occur once end
there, and no text around them is sent. Around the others the surroundings meet in one group, and
every passage in them is compared by a rolling hash at its offset from the anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm.tables import kept, run_folder, slices, table, text_key

LENGTH = 400
#: Bytes of the strings whose hashes choose the anchors.
ANCHOR = 32
#: Passages that are compared at a time; groups of one anchor stay together.
AT_ONCE = 2_000_000
#: Bytes of surroundings that are hashed at a time.
HASHED_AT_ONCE = 1_000_000


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each string of ``length`` bytes, put together from strings of 1, 2, 4 ... bytes."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    part = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    part ^= part >> np.uint64(29)
    base, size, done, total = 0x9E3779B97F4A7C15, 1, 0, None
    while True:
        if length & size:
            if total is None:
                total = part
            else:
                n = len(part) - done
                total = total[:n] * np.uint64(base) + part[done:]
            done += size
        if done == length:
            total = total[: len(data) - length + 1]
            return (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        part = part[:-size] * np.uint64(base) + part[size:]
        base, size = base * base % (1 << 64), size * 2


def anchors(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of each anchor, and the first and last start of the passages it stands for."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    short = min(ANCHOR, length)
    hashes = rolling(data, short)
    low = np.uint64(0xFFFFFFFF)
    # Of equal hashes the rightmost: that depends on nothing but the passage itself.
    best = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
    window, size = length - short + 1, 1
    while size * 2 <= window:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    if size < window:
        best = np.minimum(best[: len(best) - (window - size)], best[window - size :])
    place = (low - (best & low)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return hashes[place[first]].view(np.int64), place[first], first, np.r_[first[1:], len(place)] - 1


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, key, anchor and place of every anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = [anchors(np.frombuffer(_bytes(t), np.uint8), length)[:2] for t in batch.column("text").to_pylist()]
            if found:
                row = pa.array(np.repeat(np.arange(len(found)), [len(p) for _, p in found]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), batch.column("key").take(row), *[pa.array(np.concatenate([f[i] for f in found])) for i in (0, 1)]], names=["doc_id", "key", "anchor", "place"])

    return docs.select("doc_id", "key", "text").mapInArrow(run, "doc_id long, key long, anchor long, place long")


def _surroundings(docs: DataFrame, length: int) -> DataFrame:
    """For each anchor in ``places``: all passages it stands for, as one string that begins at ``start``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A text sends a few times its own size, so only some go at once.
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, around, numbers = [], [], []
                for i, (text, wanted) in enumerate(zip(part.column("text").to_pylist(), part.column("places").to_pylist())):
                    raw = _bytes(text)
                    hashes, place, low, high = anchors(np.frombuffer(raw, np.uint8), length)
                    chosen = np.flatnonzero(np.isin(place, wanted))
                    rows += [i] * len(chosen)
                    numbers.append(np.stack([hashes[chosen], low[chosen], (place - low)[chosen]]))
                    around += [raw[a : b + length] for a, b in zip(low[chosen].tolist(), high[chosen].tolist())]
                row = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(row), part.column("key").take(row), *[pa.array(x) for x in np.concatenate(numbers, axis=1)], pa.array(around, pa.binary())], names=["doc_id", "key", "anchor", "start", "offset", "around"])

    return docs.select("doc_id", "key", "text", "places").mapInArrow(run, "doc_id long, key long, anchor long, start long, offset long, around binary")


def _hashed(frame: pd.DataFrame, length: int) -> tuple[pd.DataFrame, np.ndarray]:
    """``frame`` with ``starts``, the number of passages in each of its texts, instead of the texts, and the hash of every passage."""
    texts = frame["around"].tolist()
    size = np.array([len(t) for t in texts], np.int64)
    starts, ends = size - length + 1, np.cumsum(size)
    # Equal passages lie at the same offset from the same anchor.
    apart = frame["anchor"].to_numpy() * 31 + frame["offset"].to_numpy()
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + HASHED_AT_ONCE, side="right")))
        some, own = size[at:upto], starts[at:upto]
        inside = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        hashes = rolling(np.frombuffer(b"".join(texts[at:upto]), np.uint8), length)[np.repeat(np.cumsum(some) - some, own) + inside]
        found.append(hashes ^ (np.repeat(apart[at:upto], own) - inside).view(np.uint64) * np.uint64(0x94D049BB133111EB))
        at = upto
    return frame.drop(columns="around").assign(starts=starts), np.concatenate(found)


def _compare(parts: list[tuple[pd.DataFrame, np.ndarray]], length: int) -> pd.DataFrame:
    """The spans of bytes in passages that occur twice in ``parts``, which have whole groups of anchors."""
    frame, hashes = pd.concat([rows for rows, _ in parts], ignore_index=True), np.concatenate([h for _, h in parts])
    order = np.argsort(hashes)
    hashes = hashes[order]
    same = hashes[1:] == hashes[:-1]
    hit = np.zeros(len(hashes), bool)
    hit[order[1:][same]] = hit[order[:-1][same]] = True
    ends = np.cumsum(frame["starts"].to_numpy())
    border = np.zeros(len(hashes) + 1, bool)
    border[0] = border[ends] = True
    first = np.flatnonzero(hit & (border[:-1] | ~np.r_[False, hit[:-1]]))
    last = np.flatnonzero(hit & (border[1:] | ~np.r_[hit[1:], False]))
    row = np.searchsorted(ends, first, side="right")
    begin = (frame["start"].to_numpy() - ends + frame["starts"].to_numpy())[row]
    return pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64").to_numpy()[row], "key": frame["key"].to_numpy()[row], "low": begin + first, "high": begin + last + length}).astype({"doc_id": "Int64"})


def repeated_spans(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Spans of repeated passages from surroundings sorted by anchor. Of a group only hashes are held, however many texts it has."""
    waiting, held = [], 0
    for frame in frames:
        if frame.empty:
            continue
        anchor = frame["anchor"].to_numpy()
        # All but the last group are complete; that one may go on in the next frame.
        tail = int(np.searchsorted(anchor, anchor[-1]))
        if tail:
            waiting.append(_hashed(frame.iloc[:tail], length))
            held += len(waiting[-1][1])
            if held > AT_ONCE:
                yield _compare(waiting, length)
                waiting, held = [], 0
        waiting.append(_hashed(frame.iloc[tail:], length))
        held += len(waiting[-1][1])
    if waiting:
        yield _compare(waiting, length)


def _repeats(around: DataFrame, length: int) -> DataFrame:
    """doc_id, key and the spans [low, high) of bytes in repeated passages."""
    return around.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(lambda frames: repeated_spans(frames, length), "doc_id long, key long, low long, high long")


def cut(text: str | None, spans: list[tuple[int, int]]) -> tuple[int, int, int, bytes]:
    """Bytes of the text, removed bytes, removed runs, and what remains."""
    raw, left, at, runs = _bytes(text), [], 0, 0
    for low, high in sorted(spans):
        if low > at or not runs:
            left.append(raw[at:low])
            runs += 1
        at = max(at, high)
    left.append(raw[at:])
    remaining = b"".join(left)
    return len(raw), len(raw) - len(remaining), runs, remaining


def without_repeated_passages(docs: DataFrame, folder: str, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and ``kept``, the remaining UTF-8 bytes of each document.

    Every place of a repeated passage is removed, the first one too, and matches never cross
    documents. A missing text is empty. Rows repeated verbatim are one document: they don't match each other.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    found = kept(_anchor_rows(keyed, length), folder, "anchors").distinct()
    repeated = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    places = kept(found.join(repeated, "anchor").groupBy("doc_id", "key").agg(F.collect_list("place").alias("places")), folder, "places")
    # None of these is ever null, so the texts that a join has sent are in place for what follows by the same columns.
    same = ["_none", "_id", "key"]

    def identified(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"_none": F.col("doc_id").isNull(), "_id": F.coalesce("doc_id", F.lit(0))})

    def beside(side: DataFrame, how: str) -> DataFrame:
        return identified(keyed).join(identified(side).drop("doc_id"), same, how)

    around = _surroundings(beside(places, "inner").dropDuplicates(same), length)
    spans = kept(_repeats(around, length), folder, "spans").groupBy("doc_id", "key").agg(F.collect_list(F.struct("low", "high")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            rows = [cut(t, [(s["low"], s["high"]) for s in spans or []]) for t, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
            size, removed, runs, left = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string()), pa.array(left, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return beside(spans, "left").select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without the passages of 400 bytes that occur again."""
    return without_repeated_passages(table(spark, root, "documents"), run_folder(spark, "repeated-passages")).drop("kept")
