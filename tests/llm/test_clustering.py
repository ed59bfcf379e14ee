"""Clusters against a version that measures every distance in every round."""

import hashlib
import math
import random

import numpy as np

from monthwise.llm.clustering import assign_points, cluster_vectors


def plainly(rows, k, rounds, size):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[0], r[1]))
    centroids = [v for _, v in drawn[:k]]
    squared = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centroids)), key=lambda j: (squared(v, centroids[j]), j))
    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for _, v in kept:
            clusters[nearest(v)].append(v)
        centroids = [[sum(x) // len(c) for x in zip(*c)] if c else old for c, old in zip(clusters, centroids)]
    return sorted((i, nearest(v), squared(v, centroids[nearest(v)])) for i, v in kept), centroids


def test_matches_plain_version(spark):
    rng = random.Random(2)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    vectors = [[x + rng.gauss(0, 0.3) for x in rng.choice(centres)] for _ in range(400)]
    vectors += [[0.5] * 6] * 30 + [[-0.5, 1e3, 0.0, 0.0, 0.0, 0.0], None, [], [1.0] * 5, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = list(enumerate(vectors))
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, cluster string, seen int")
    for k, rounds in ((7, 4), (1, 1), (600, 1)):
        got, centroids = cluster_vectors(table, k, rounds, size=6)
        expected, places = plainly(rows, k, rounds, 6)
        assert sorted(map(tuple, got.collect())) == expected
        found = sorted(map(tuple, centroids.collect()))
        assert [c for _, c, *_ in found] == places
        assert sum(n for *_, n, _ in found) == len(expected) and sum(s for *_, s in found) == sum(d for *_, d in expected)


def test_bounds_save_distances():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (8, 16))
    points = centres[rng.integers(0, 8, 5000)] + rng.integers(-50, 50, (5000, 16))
    places = np.array([centres + rng.integers(-9, 9, (8, 16)) for _ in range(6)])
    cluster, squares, seen = np.zeros(5000, np.int64), np.zeros((5000, 8), np.int64), np.full((5000, 8), -1)
    measured = [assign_points(points, cluster, squares, seen, places[: t + 1]) for t in range(6)]
    assert measured[0] == points.shape[0] * 8 and max(measured[1:]) < measured[0] / 50
    assert (cluster == ((points[:, None] - places[-1]) ** 2).sum(2).argmin(1)).all()


def test_empty_table(spark):
    got, centroids = cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert got.collect() == [] and centroids.collect() == []
