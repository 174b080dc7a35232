"""Nearest vectors by randomly rotated one-bit codes.

A unit vector is rotated at random and each coordinate keeps its sign only. The signs stand for
a corner of the cube on the unit sphere. The inner product of a query with that corner,
divided by the inner product of the vector with its own corner (stored as the correction), is an
unbiased estimate of the cosine. Its error is known from the correction too, so a search ranks by
the estimate and reads the original vectors only where the bounds leave the order open.

Vectors lie in blocks. A search meets each block with each block of queries; both are bounded, and
Spark spreads the meetings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.llm.tables import kept, run_folder, table

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
#: Width of the error bounds: about one estimate in a thousand lies outside.
BOUND = 3.3
SEED = 7


def rotation(dim: int, seed: int = SEED) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng([seed, dim]).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and each vector's inner product with its corner."""
    turned = unit @ rotation(unit.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])


def estimate(codes: np.ndarray, corrections: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines (queries x vectors) and the error bound of each vector."""
    dim = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
    found = (queries @ rotation(dim)).astype(np.float32) @ signs.T / np.sqrt(dim) / corrections
    return found, BOUND * np.sqrt(np.maximum(0, 1 - corrections**2)) / corrections / np.sqrt(max(1, dim - 1))


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and its length, where it has a finite direction. Rows repeated verbatim are one vector."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("dim")).filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine).dropDuplicates(["vec_id", "embedding"])


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """dim, block and its members. Blocks are numbered from 0 for each length of vectors, ``blocks`` counts them."""
    counts = vectors.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    dealt = vectors.join(F.broadcast(counts), "dim").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    return dealt.groupBy("dim", "blocks", "block").agg(F.collect_list(F.struct("vec_id", "embedding")).alias("members"))


def _matrix(members: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    inner = members.flatten()
    ids, vectors = inner.field("vec_id").to_numpy(zero_copy_only=False), inner.field("embedding").flatten().to_numpy(zero_copy_only=False)
    return ids, vectors.reshape(-1, dim).astype(np.float64)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def build_index(vectors: DataFrame, size: int = BLOCK_VECTORS) -> DataFrame:
    """Blocks of all usable vectors (vec_id, embedding): ids, packed codes, corrections and the vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, dim in enumerate(batch.column("dim").to_pylist()):
                ids, found = _matrix(batch.column("members").slice(i, 1), dim)
                codes, corrections = encode(_units(found))
                row = {"dim": [dim], "blocks": [batch.column("blocks")[i].as_py()], "block": [batch.column("block")[i].as_py()], "ids": [ids.astype("<i8").tobytes()], "codes": [codes.tobytes()], "corrections": [corrections.astype("<f8").tobytes()], "vectors": [found.astype("<f8").tobytes()]}
                yield pa.RecordBatch.from_arrays([pa.array(row["dim"], pa.int32()), *[pa.array(row[k]) for k in list(row)[1:]]], names=list(row))

    return _blocks(_usable(vectors), size).mapInArrow(pack, "dim int, blocks long, block long, ids binary, codes binary, corrections binary, vectors binary")


def search(index: DataFrame, queries: DataFrame, k: int = 5, size: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` indexed vectors with the largest cosine to each query, but not the query's own row.

    Returns query_id, rank, vec_id and score. Queries that are null, zero or not finite have no
    result. Vectors meet only those of their own length. Of equal scores the smaller id comes first.
    """
    asked = _blocks(_usable(queries), size).select("dim", F.col("members").alias("asked"))
    counts = index.groupBy("dim").agg(F.max("blocks").alias("_n"))
    spread = asked.join(F.broadcast(counts), "dim").select("dim", "asked", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, dim in enumerate(batch.column("dim").to_pylist()):
                names, wanted = _matrix(batch.column("asked").slice(i, 1), dim)
                raw = lambda column, kind: np.frombuffer(batch.column(column)[i].as_buffer(), kind)
                ids, corrections = raw("ids", "<i8"), raw("corrections", "<f8")
                vectors = _units(raw("vectors", "<f8").reshape(-1, dim))
                wanted = _units(wanted)
                out: list[tuple] = []
                for at in range(0, len(names), 128):
                    guess, error = estimate(raw("codes", np.uint8).reshape(len(ids), -1), corrections, wanted[at : at + 128])
                    for row, name, query in zip(guess, names[at : at + 128], wanted[at : at + 128]):
                        sure = np.where(ids == name, -np.inf, row - error)
                        least = np.partition(sure, -k)[-k] if len(sure) > k else -np.inf
                        near = np.flatnonzero((row + error >= least) & (ids != name))
                        # Row by row, so that equal vectors have equal scores wherever they lie.
                        scores = (vectors[near] * query).sum(axis=1)
                        best = np.lexsort((ids[near], -scores))[:k]
                        out += zip([name] * len(best), ids[near][best], scores[best])
                columns = list(zip(*out)) if out else [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], names=["query_id", "vec_id", "score"])

    found = index.join(spread, ["dim", "block"]).select("dim", "ids", "codes", "corrections", "vectors", "asked").mapInArrow(scan, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by id."""
    vectors = table(spark, root, "embeddings")
    index = kept(build_index(vectors), run_folder(spark, "vector-index"), "blocks")
    return search(index, vectors.filter("vec_id % 50 = 0"))
