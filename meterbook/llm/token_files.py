"""Token files: one concatenated id array per file, with Elias-Fano coded document ends.

A file holds, little-endian throughout: the magic ``TOKEF1``, the width of an
id in bytes (u1), the number of low bits (u1), the number of documents and of
ids (u8 each), the packed low bits, the high-bit vector, the document ids (i8 each) and the ids.

The ends of the documents are a rising sequence ``e_0 <= e_1 <= ...``. Each end is
cut into ``low`` bits, stored as they are, and a high part, stored in unary: bit
``(e_i >> low) + i`` of the vector is set. That takes about ``2 + log2(ids/documents)`` bits
a document. The i-th end is found by selecting the i-th set bit.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.llm.encoding import encode_all, encoder, tokenizer_file
from meterbook.llm.tables import run_folder, table, text_key

MAGIC = b"TOKEF1"
HEAD = struct.Struct("<6sBBQQ")
#: Ids gathered before a file is closed; a task holds one file at a time.
FILE_IDS = 8_000_000


class EliasFano:
    """A rising sequence of whole numbers in near-minimal space."""

    def __init__(self, low: int, count: int, lows: bytes, highs: bytes):
        self.low, self.count, self.lows, self.highs = low, count, lows, highs
        bits = np.frombuffer(highs, np.uint8)
        # Set bits before each byte: select() then looks into one byte only.
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))
        self._bits = bits

    @classmethod
    def of(cls, values: np.ndarray, bound: int) -> "EliasFano":
        """``values`` rise and are at most ``bound``."""
        values = np.asarray(values, np.int64)
        n = len(values)
        low = max(0, int(bound // max(n, 1)).bit_length() - 1)
        lows = ((values[:, None] >> np.arange(low)) & 1).astype(np.uint8)
        highs = np.zeros((bound >> low) + n + 1, np.uint8)
        highs[(values >> low) + np.arange(n)] = 1
        pack = lambda bits: np.packbits(bits.ravel(), bitorder="little").tobytes()
        return cls(low, n, pack(lows), pack(highs))

    @staticmethod
    def sizes(low: int, count: int, bound: int) -> tuple[int, int]:
        """Bytes of the low and of the high part."""
        return (low * count + 7) // 8, ((bound >> low) + count + 8) // 8

    def select(self, which: np.ndarray | int) -> np.ndarray:
        """The values at the positions ``which``."""
        which = np.atleast_1d(np.asarray(which, np.int64))
        at = np.searchsorted(self._before, which, side="right") - 1
        rest = which - self._before[at]
        inside = np.unpackbits(self._bits[at][:, None], axis=1, bitorder="little")
        bit = (np.cumsum(inside, axis=1) <= rest[:, None]).sum(axis=1)
        high = at * 8 + bit - which
        if not self.low:
            return high
        spots = which[:, None] * self.low + np.arange(self.low)
        packed = np.frombuffer(self.lows, np.uint8)
        lows = (packed[spots >> 3] >> (spots & 7).astype(np.uint8)) & 1
        return (high << self.low) | (lows.astype(np.int64) << np.arange(self.low)).sum(axis=1)


def to_bytes(doc_ids: list[int | None], ids: list[bytes], width: int) -> bytes:
    """One token file. A missing document id is stored as the smallest 64-bit number."""
    ends = np.cumsum([len(x) // width for x in ids], dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    code = EliasFano.of(ends, total)
    names = np.array([np.iinfo(np.int64).min if d is None else d for d in doc_ids], "<i8")
    return b"".join([HEAD.pack(MAGIC, width, code.low, len(ids), total), code.lows, code.highs, names.tobytes(), *ids])


def from_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their ends in the id array, and the id array of a token file."""
    magic, width, low, docs, total = HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    a, b = EliasFano.sizes(low, docs, total)
    at = HEAD.size
    code = EliasFano(low, docs, data[at : at + a], data[at + a : at + a + b])
    at += a + b
    ends = code.select(np.arange(docs)) if docs else np.zeros(0, np.int64)
    return np.frombuffer(data, "<i8", docs, at), ends, np.frombuffer(data, f"<u{width}", total, at + 8 * docs)


def _put(folder: str, name: str, data: bytes) -> None:
    """Write under another name, then rename: a reader never sees half a file, and a repeated task replaces its own."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    store.create_dir(path, recursive=True)
    part = posixpath.join(path, f"_{name}-{uuid.uuid4().hex}")
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, posixpath.join(path, name))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text), close it with the id ``end`` and write token files to ``folder``.

    File names sort as the document ids do. Returns the names of the finished files with their
    counts; they are written when that table is computed. Missing ids come first, missing texts
    are empty, and rows repeated verbatim are written as often as they occur.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Ranges by id alone, then the id's rows in a fixed order, so that a repeated task writes the same files.
    sorted_rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", text_key())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        width = encoder(tokenizer).width
        names: list[int | None] = []
        ids: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            name = f"part-{part:06d}-{number:06d}.tok"
            _put(folder, name, to_bytes(names, ids, width))
            return pa.RecordBatch.from_pydict({"name": [name], "docs": [len(ids)], "ids": [size]})

        for batch in batches:
            for name, packed in zip(batch.column("doc_id").to_pylist(), encode_all(tokenizer, batch.column("text").to_pylist(), end)):
                names.append(name)
                ids.append(packed)
                size += len(packed) // width
                if size >= FILE_IDS:
                    yield close()
                    names, ids, size, number = [], [], 0, number + 1
        if ids:
            yield close()

    return sorted_rows.mapInArrow(write, "name string, docs long, ids long")


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """A row for each document of the token files in ``folder``: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, in all files; ``ids_crc32`` is taken
    over the ids as little-endian unsigned 32-bit numbers. ``files`` has a row for each file
    (name, ids) and names the complete ones.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, content in zip(batch.column("base").to_pylist(), batch.column("content")):
                names, ends, ids = from_bytes(content.as_buffer())
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                missing = names == np.iinfo(np.int64).min
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(names, mask=missing), "start": base + starts, "n_tokens": ends - starts, "ids_crc32": pa.array(sums, pa.int64())})

    # One row a file, so this running sum stays small.
    before = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("name", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "*.tok").load(folder)
    found = stored.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
    return found.join(bases, "name").select("base", "content").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents as token files and report each document as read back from them."""
    folder = run_folder(spark, "token-files")
    data, finished = f"{folder}/files", f"{folder}/finished"
    write_token_files(table(spark, root, "documents"), data, tokenizer_file("word_bpe_49k.json"), end=1).write.parquet(finished)
    return read_token_files(spark, data, spark.read.parquet(finished))
