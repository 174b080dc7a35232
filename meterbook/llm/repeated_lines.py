"""Repeated runs of lines, found with a suffix array that is built by prefix doubling.

Each document is a sequence of line ranks. The suffixes of all sequences are ranked by their first
line, then by their first 2, 4, 8 ... lines: the rank of a longer beginning follows from the ranks of its
two halves. Suffixes that share a rank form an interval of the suffix array whose common prefix has that
many lines; a common prefix of another length is two overlapping ones.

A run that repeats counts if it has ``min_words`` words, however many lines they take. Every line of such a
run lies in a stretch of ``min_words`` words within it that is as short as its first or its last line allows.
So these stretches, at most two for each line, are looked up in place of all runs, and doubling goes on until no stretch
is longer. A beginning that occurs once, or that no longer stretch needs, is left out of the next round. Of a repeated run every copy but
the first, in the order of document ids and lines, is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterbook.llm.tables import kept, run_folder, table, text_key

#: Words that a repeated run has at least. Shorter repeats, such as headings and licence lines, are normal text.
MIN_WORDS = 40

_DOC = ["doc_id", "key"]


def _ranked(rows: DataFrame, columns: list[str], folder: str, name: str) -> DataFrame:
    """``rows`` whose ``columns`` occur more than once, with ``rank``, the place of those values in sorted order.

    Values are counted before they are ranked, so a frequent one is a single row. Ranks have gaps, but keep the order.
    """
    repeated = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    # Sorted ranges: the number of the range in the upper bits, the place in it in the lower ones.
    order = kept(repeated.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("rank", F.monotonically_increasing_id() + 1), folder, name)
    return rows.join(order, columns)


def _whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by document in tables that end where a document does, with the number of each row's document in its table."""

    def numbered(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        return rows, changes(rows)

    def changes(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        ids, keys = rows.column("doc_id"), rows.column("key").to_numpy()
        missing, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
        new = (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]) | (missing[1:] != missing[:-1])
        return np.concatenate([[0], np.cumsum(new)])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and changes(pa.Table.from_batches([held[-1].slice(held[-1].num_rows - 1), batch.slice(0, 1)]).combine_chunks())[-1]:
            yield numbered(held)
            held = []
        document = changes(batch)
        last = int(np.searchsorted(document, document[-1]))
        if last:
            yield numbered([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield numbered(held)


def _by_document(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], types: str) -> DataFrame:
    return rows.repartition(*_DOC).sortWithinPartitions(*_DOC, "line").mapInArrow(work, f"doc_id long, key long, line int, {types}")


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """Adds to repeated lines (doc_id, key, line, words, rank) the lengths ``low`` to ``high`` of the stretches that start there; 0 if none does."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, document in _whole_documents(batches):
            line = rows.column("line").to_numpy()
            # Rows repeated verbatim are one document.
            once = np.flatnonzero(np.concatenate([[True], (np.diff(line) != 0) | (np.diff(document) != 0)]))
            rows, line, document = rows.take(pa.array(once)), line[once], document[once]
            at = np.arange(len(line))
            # Lines that occur once lie between the repeated ones and end a run.
            last = np.append(np.flatnonzero((np.diff(line) != 1) | (np.diff(document) != 0)), len(line) - 1) + 1
            run_end = last[np.searchsorted(last, at, side="right")]
            before = np.concatenate([[0], np.cumsum(rows.column("words").to_numpy(), dtype=np.int64)])
            end = np.searchsorted(before, before[:-1] + min_words)
            end = np.where(end <= run_end, np.maximum(end, at + 1), run_end + 1)
            # A stretch may grow at its end as long as it would be too short without its first line.
            following = np.where(at + 1 < run_end, np.append(end[1:], 0), run_end + 1)
            fits = end <= run_end
            low, high = np.where(fits, end - at, 0), np.where(fits, np.maximum(end, following - 1) - at, 0)
            columns = [rows.column(c).combine_chunks() for c in (*_DOC, "line", "rank")]
            yield from pa.table([*columns, pa.array(low, pa.int32()), pa.array(high, pa.int32())], names=[*_DOC, "line", "rank", "low", "high"]).to_batches()

    return _by_document(lines, measure, "rank long, low int, high int")


def _pairs(level: DataFrame, size: int) -> DataFrame:
    """Pairs of beginnings of ``size`` lines (``ahead``, ``behind``) that overlap or touch.

    With ``length``: a stretch of so many lines, from ``size`` to twice that less one. Without: a
    beginning of twice the size that a longer stretch needs.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, document in _whole_documents(batches):
            line, rank, low, high = (rows.column(c).to_numpy().astype(np.int64) for c in ("line", "rank", "low", "high"))
            place = document * (line.max() + high.max() + 2 * size + 1) + line
            needed = np.flatnonzero(np.maximum.accumulate(place + high) >= place + 2 * size)
            first, final = np.maximum(low, size), np.minimum(high, 2 * size - 1)
            count = np.where(high > 0, np.maximum(final - first + 1, 0), 0)
            start = np.repeat(np.arange(len(line)), count)
            length = first[start] + np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count)
            start, length = np.concatenate([needed, start]), np.concatenate([np.full(len(needed), 2 * size), length])
            wanted = place[start] + length - size
            other = np.minimum(np.searchsorted(place, wanted), len(place) - 1)
            found = place[other] == wanted
            start, other, length = start[found], other[found], length[found]
            columns = [rows.column(c).combine_chunks().take(pa.array(start)) for c in (*_DOC, "line", "low", "high")]
            columns += [pa.array(rank[start]), pa.array(rank[other]), pa.array(length.astype(np.int32), mask=length == 2 * size)]
            yield from pa.table(columns, names=[*_DOC, "line", "low", "high", "ahead", "behind", "length"]).to_batches()

    return _by_document(level, pair, "low int, high int, ahead long, behind long, length int")


def repeated_lines(docs: DataFrame, folder: str, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, key (of the text) and the sorted numbers of the lines to delete; documents without any are left out.

    A missing text has no lines. Rows repeated verbatim are one document, so they don't delete each other.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("key"), F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line", "x"))
    words = F.regexp_count("x", F.lit(r"[^\x20\x09-\x0D]+"))
    lines = kept(texts.select(*_DOC, "line", F.xxhash64("x").alias("a"), F.crc32(F.encode("x", "utf-8")).alias("b"), words.alias("words")), folder, "lines")
    level = _stretches(_ranked(lines, ["a", "b"], folder, "order-1").select(*_DOC, "line", "words", "rank"), min_words)
    size, found = 1, []
    while True:
        pairs = kept(_pairs(level, size), folder, f"pairs-{size}")
        found.append(pairs.filter("length is not null").select(*_DOC, "line", "length", "ahead", "behind"))
        longer = pairs.filter("length is null")
        if longer.isEmpty():
            break
        size *= 2
        level = _ranked(longer.drop("length"), ["ahead", "behind"], folder, f"order-{size}").select(*_DOC, "line", "rank", "low", "high")
    stretches = reduce(DataFrame.unionByName, found)
    place, content = F.struct(*_DOC, "line"), ["length", "ahead", "behind"]
    first = stretches.groupBy(*content).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    copies = stretches.join(first, content).filter(~place.eqNullSafe(F.col("first")))
    deleted = copies.select(*_DOC, F.explode(F.sequence("line", F.col("line") + F.col("length") - 1)).alias("line"))
    return deleted.groupBy(*_DOC).agg(F.array_sort(F.collect_set("line")).alias("deleted"))


@F.pandas_udf(StringType())
def _remaining(texts: pd.Series, deleted: pd.Series) -> pd.Series:
    """Each text without its deleted lines; null where none are."""

    def left(text: str | None, gone: list[int] | None) -> str | None:
        if text is None:
            return None
        numbers = set(gone)
        return "\n".join([line for i, line in enumerate(text.split("\n")) if i not in numbers])

    return pd.Series([left(t, d) for t, d in zip(texts, deleted)], dtype=object)


def without_repeated_lines(docs: DataFrame, folder: str, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the later copies of repeated runs; adds ``lines_before`` and ``lines_deleted``, in place of columns of these names.

    The other lines keep their order. A document may end up empty; a missing text stays missing.
    """
    deleted = repeated_lines(docs, folder, min_words).select(F.col("doc_id").alias("id"), F.col("key").alias("text_key"), "deleted")
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), F.col("doc_id").cast("long").alias("own_id"), text_key().alias("own_key"))
    joined = rows.join(deleted, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key")), "left")
    # Only texts that lose lines go through Python.
    text = F.col("row.text")
    remaining = _remaining(F.when(F.col("deleted").isNotNull(), text), "deleted")
    added = {"lines_before": F.coalesce(F.size(F.split(text, "\n")), F.lit(0)), "lines_deleted": F.coalesce(F.size("deleted"), F.lit(0))}
    return joined.select(
        *[(F.when(F.col("deleted").isNull(), text).otherwise(remaining) if name == "text" else F.col(f"row.`{name}`")).alias(name) for name in docs.columns if name not in added],
        *[column.alias(name) for name, column in added.items()],
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the later copies of runs of lines that occur elsewhere."""
    return without_repeated_lines(table(spark, root, "documents"), run_folder(spark, "repeated-lines"))
