"""Exact k-means over whole numbers, with few distances computed.

Each vector remembers its nearest and second-nearest centroid, an upper bound of its distance to the
first and a lower bound of its distance to all others. Centroids move little between rounds, so the
bounds alone settle most vectors. For the rest the search starts from the closer of the two
remembered centroids and walks that centroid's neighbours from near to far. By the triangle
inequality none beyond the sum of the distances to the start and to the second-best find can matter;
that ball shrinks with each better find. Survivors are compared by squared distances in integers,
so ties and results are exact.

Vectors never leave their partition: a round is one pass, and only sums for each cluster travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from meterbook.llm.tables import kept, run_folder, table

#: Components are clipped to this size, so that squared distances of 64 of them fit in 64 bits.
LARGEST = 2**27
#: Relative room for rounding in the bounds, which are floating-point numbers.
SLACK = 1e-9

STATE = "vec_id long, point array<int>, nearest int, second int, upper double, lower double, sums array<long>"


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


class Geometry:
    """Centroids with the distances between them, each one's neighbours from near to far, and how far each one moved."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None = None):
        self.centroids = centroids
        self.between = np.sqrt(((centroids[:, None] - centroids[None]) ** 2).sum(axis=2).astype(np.float64))
        self.order = np.argsort(self.between + np.where(np.eye(len(centroids)), -1.0, 0.0), axis=1, kind="stable")
        self.half = np.take_along_axis(self.between, self.order[:, 1:2], axis=1)[:, 0] / 2 if len(centroids) > 1 else np.full(1, np.inf)
        self.moved = np.zeros(len(centroids)) if before is None else np.sqrt(((centroids - before) ** 2).sum(axis=1).astype(np.float64))
        others = np.where(np.eye(len(centroids)), 0.0, self.moved[None])
        self.others_moved = others.max(axis=1)


def squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points - centroids) ** 2).sum(axis=1)


def assign(points: np.ndarray, nearest: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray, now: Geometry) -> int:
    """Update the four columns of the vectors' state in place; returns how many distances were computed."""
    upper += now.moved[nearest]
    lower -= now.others_moved[nearest] + SLACK * (np.abs(lower) + now.others_moved[nearest])
    settled = lambda rows: upper[rows] * (1 + SLACK) < np.maximum(lower[rows], now.half[nearest[rows]] * (1 - SLACK))
    rows = np.flatnonzero(~settled(slice(None)))
    first = squared(points[rows], now.centroids[nearest[rows]])
    computed = len(rows)
    upper[rows] = np.sqrt(first.astype(np.float64))
    open_ = ~settled(rows)
    rows, best_d = rows[open_], first[open_]
    if not len(rows) or len(now.centroids) == 1:
        return computed
    own, best, other = points[rows], nearest[rows].astype(np.int64), second[rows].astype(np.int64)
    other_d = squared(own, now.centroids[other])
    computed += len(rows)
    swap = (other_d < best_d) | ((other_d == best_d) & (other < best))
    best, other = np.where(swap, other, best), np.where(swap, best, other)
    best_d, other_d = np.where(swap, other_d, best_d), np.where(swap, best_d, other_d)
    start, known, reach = best.copy(), other.copy(), np.sqrt(best_d.astype(np.float64))
    alive = np.arange(len(rows))
    for rank in range(1, len(now.centroids)):
        tried = now.order[start[alive], rank]
        inside = now.between[start[alive], tried] <= (reach[alive] + np.sqrt(other_d[alive].astype(np.float64))) * (1 + SLACK)
        alive, tried = alive[inside], tried[inside]
        fresh = tried != known[alive]
        at, tried = alive[fresh], tried[fresh]
        d = squared(own[at], now.centroids[tried])
        computed += len(at)
        wins = (d < best_d[at]) | ((d == best_d[at]) & (tried < best[at]))
        follows = ~wins & ((d < other_d[at]) | ((d == other_d[at]) & (tried < other[at])))
        other[at], other_d[at] = np.where(wins, best[at], np.where(follows, tried, other[at])), np.where(wins, best_d[at], np.where(follows, d, other_d[at]))
        best[at], best_d[at] = np.where(wins, tried, best[at]), np.where(wins, d, best_d[at])
    nearest[rows], second[rows] = best, other
    upper[rows], lower[rows] = np.sqrt(best_d.astype(np.float64)), np.sqrt(other_d.astype(np.float64))
    return computed


def _points(batch: pa.RecordBatch, dim: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, dim).astype(np.int64)


def _sums(points: np.ndarray, nearest: np.ndarray, k: int) -> np.ndarray:
    """For each cluster how many vectors it has, then their sum by component."""
    out = np.zeros((k, points.shape[1] + 1), np.int64)
    for j in range(k):
        own = points[nearest == j]
        out[j, 0], out[j, 1:] = len(own), own.sum(axis=0)
    return out


def _round(state: DataFrame, now: Geometry) -> DataFrame:
    """The vectors assigned anew. The first row of each batch carries the sums of the batch."""
    k, dim = now.centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _points(batch, dim)
            columns = [batch.column(name).to_numpy(zero_copy_only=False).copy() for name in ("nearest", "second", "upper", "lower")]
            assign(points, *columns, now)
            sums = [_sums(points, columns[0], k).ravel().tolist()] + [None] * (batch.num_rows - 1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("point"), *map(pa.array, columns), pa.array(sums, pa.list_(pa.int64()))], names=["vec_id", "point", "nearest", "second", "upper", "lower", "sums"])

    return state.mapInArrow(run, STATE)


def cluster(vectors: DataFrame, folder: str, k: int = 8, rounds: int = 10, dim: int = 64, scale: int = 1024, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and squared distance of each row of ``vectors`` (vec_id, embedding), and the final centroids.

    Components are multiplied by ``scale`` and rounded down. The ``k`` vectors whose ids have the
    smallest hashes with ``seed`` are the first centroids; each round moves every centroid to the mean of
    its vectors, rounded down. A centroid without vectors stays. Of equally near centroids the smaller
    number wins.

    Left out are rows whose embedding is null, has another length than ``dim`` or holds null or
    non-finite components. Repeated rows and ids count each time. With fewer than ``k`` vectors there
    are as many clusters as vectors, and none for an empty table. Other columns are not read.
    """
    spark = vectors.sparkSession
    fine = (F.size("embedding") == dim) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).filter(F.col("embedding").isNotNull() & fine)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(key.asc_nulls_last(), "embedding").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, dim), np.int64)
    now = Geometry(whole_numbers(np.array([r["embedding"] for r in first]), scale))
    found = len(first)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            points = whole_numbers(batch.column("embedding").flatten().to_numpy(zero_copy_only=False), scale).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * dim), pa.array(points))
            fresh = [np.zeros(n, np.int32), np.full(n, min(1, found - 1), np.int32), np.full(n, np.inf), np.zeros(n)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists, *map(pa.array, fresh), pa.nulls(n, pa.list_(pa.int64()))], names=["vec_id", "point", "nearest", "second", "upper", "lower", "sums"])

    state = usable.mapInArrow(begin, STATE)
    held = None
    for _ in range(rounds):
        # Kept on the executors; a lost one computes its partitions again from the table.
        state = _round(state, now).persist(StorageLevel.MEMORY_AND_DISK)
        sums = np.zeros((found, dim + 1), np.int64)
        for r in state.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect():
            sums.flat[r["at"]] = r["value"]
        moved = np.where(sums[:, :1] > 0, sums[:, 1:] // np.maximum(sums[:, :1], 1), now.centroids)
        now = Geometry(moved, now.centroids)
        if held is not None:
            held.unpersist()
        held = state

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = batch.column("nearest").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("nearest"), pa.array(squared(_points(batch, dim), now.centroids[nearest]))], names=["vec_id", "cluster", "distance"])

    result = kept(_round(state, now).mapInArrow(finish, "vec_id long, cluster int, distance long"), folder, "clusters")
    if held is not None:
        held.unpersist()
    return result, now.centroids


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all embeddings, with how tight each one is and a digest of its centroid."""
    found, centroids = cluster(table(spark, root, "embeddings"), run_folder(spark, "centroids"))
    digests = [(j, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for j, c in enumerate(centroids)]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    total = lambda column: F.sum(F.col(column).cast("decimal(38,0)"))
    each = found.groupBy("cluster").agg(total("distance").alias("own"))
    whole = each.agg(total("own").alias("whole"))
    # One row for each cluster and one for all: a few rows beside any number of vectors.
    sizes = each.join(F.broadcast(whole)).join(F.broadcast(named), "cluster")
    fits = lambda column: F.col(column).try_cast("long")
    return found.join(F.broadcast(sizes), "cluster").select("vec_id", "cluster", "distance", fits("own").alias("cluster_inertia"), fits("whole").alias("inertia"), "centroid_sha256")
