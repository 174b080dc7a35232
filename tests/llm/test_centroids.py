"""Clusters against plain k-means over all distances."""

from __future__ import annotations

import hashlib

import numpy as np

from meterbook.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(vectors: np.ndarray, ids: list[int], k: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    points = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:k]
    means = points[first]
    for left in range(rounds, -1, -1):
        squares = ((points[:, None] - means[None]) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        if left:
            means = np.array([points[nearest == j].sum(axis=0) // (nearest == j).sum() if (nearest == j).any() else means[j] for j in range(len(means))])
    return nearest, squares.min(axis=1)


def test_clusters_equal_plain_k_means(spark, scratch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(rng.integers(0, 3, (400, 1)), 0.6, (400, 6)).astype(np.float32)
    vectors[50:60] = vectors[40]
    vectors[60:90] = np.round(vectors[60:90])
    odd = [(900, None, "x"), (901, [1.0] * 5, "x"), (902, [float("nan")] * 6, "x"), (903, [None] + [1.0] * 5, "x"), (904, [float("inf")] * 6, "x"), (905, [], "x")]
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd, SCHEMA).repartition(5)
    for k in (1, 2, 8, 13):
        found, _ = centroids.cluster(df, f"{scratch}/{k}", k=k, rounds=6, dim=6)
        nearest, squares = plain(vectors, list(range(400)), k, 6)
        assert sorted(map(tuple, found.collect())) == [(i, int(c), int(d)) for i, (c, d) in enumerate(zip(nearest, squares))]


def test_bounds_save_distances():
    rng = np.random.default_rng(2)
    points = rng.integers(0, 1000, (2000, 8))
    points[:, 0] += 10_000 * rng.integers(0, 20, 2000)
    means = points[:40]
    state = [np.zeros(2000, np.int32), np.ones(2000, np.int32), np.full(2000, np.inf), np.zeros(2000)]
    first = centroids.assign(points, *state, centroids.Geometry(means))
    again = centroids.assign(points, *state, centroids.Geometry(means + 1, means))
    assert first < 2000 * 40 and again < first / 2
    assert (state[0] == ((points[:, None] - means[None] - 1) ** 2).sum(axis=2).argmin(axis=1)).all()


def test_few_and_no_vectors(spark, scratch):
    few = spark.createDataFrame([(1, [0.5, 0.25], "x"), (1, [0.5, 0.25], "x"), (None, [9e30, 0.0], "x")], SCHEMA)
    found, means = centroids.cluster(few, scratch + "/few", dim=2)
    assert found.count() == 3 and len(means) == 3
    found, means = centroids.cluster(few.limit(0), scratch + "/none", dim=2)
    assert found.columns == ["vec_id", "cluster", "distance"] and found.count() == 0 and len(means) == 0
