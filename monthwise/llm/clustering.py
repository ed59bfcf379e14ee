"""Cluster vectors around centroids, without measuring most distances again.

Each vector keeps the squared distance to every centroid as it was last measured, and in which round that was. The
driver keeps where every centroid has been. A centroid that has moved by d in all since a distance was measured
can have come nearer by d at most, whatever detours it took. Only centroids that this bound leaves open are measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.store import Stored
from monthwise.session import ship_package

STATE = "vec_id long, point array<int>, cluster int, distance long, squares array<long>, seen array<int>"
LARGEST = 2**27  # larger components count as this, so that sums and squares fit 64 bits
ROUNDING = 1e-9  # more than square roots and norms are off by, relative to their size


def assign_points(points: np.ndarray, cluster: np.ndarray, squares: np.ndarray, seen: np.ndarray, places: np.ndarray) -> int:
    """Put every point into the cluster of its nearest centroid, the first of equally near ones.

    `places[t]` holds the centroids of round t; the last are those to assign to. `squares` and `seen` are what was measured
    and when (-1: never). Changes the arrays in place; returns how many distances were measured.
    """
    now, t = places[-1], len(places) - 1
    moved = np.sqrt(((places - now) ** 2).sum(2)) * (1 + ROUNDING)
    each = np.arange(len(points))
    measured = 0

    def measure(rows: np.ndarray, j: int) -> None:
        nonlocal measured
        rows = rows[seen[rows, j] != t]
        apart = points[rows] - now[j]
        squares[rows, j] = np.einsum("ij,ij->i", apart, apart)
        seen[rows, j] = t
        measured += len(rows)

    reach = np.sqrt(squares)
    drift = np.where(seen < 0, np.inf, moved[seen, np.arange(len(now))])
    least = reach * (1 - ROUNDING) - drift
    doubtful = np.flatnonzero((least <= (reach * (1 + ROUNDING) + drift)[each, cluster][:, None]).sum(1) > 1)
    for j in range(len(now)):  # the own centroid first, which narrows down the others
        measure(doubtful[cluster[doubtful] == j], j)
    own = np.sqrt(squares[doubtful, cluster[doubtful]]) * (1 + ROUNDING)
    near = least[doubtful] <= own[:, None]
    near[np.arange(len(doubtful)), cluster[doubtful]] = True
    for j in range(len(now)):
        measure(doubtful[near[:, j]], j)
    cluster[doubtful] = np.where(near, squares[doubtful], np.iinfo(np.int64).max).argmin(1)
    return measured


def _assign(places: np.ndarray, last: bool):
    k, t = places.shape[1], len(places) - 1

    def matrix(column: pa.Array, kind) -> np.ndarray:
        return np.array(column.flatten(), kind).reshape(len(column), -1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            points, cluster = matrix(batch.column(1), np.int64), np.array(batch.column(2), np.int64)
            if t:
                squares, seen = matrix(batch.column(4), np.int64), matrix(batch.column(5), np.int64)
            else:
                squares, seen = np.zeros((n, k), np.int64), np.full((n, k), -1)
            assign_points(points, cluster, squares, seen, places)
            apart = points - places[-1][cluster]
            lists = lambda x, kind: pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * k), pa.array(x.ravel(), kind))
            kept = [pa.nulls(n, pa.list_(kind)) if last else lists(x, kind) for x, kind in ((squares, pa.int64()), (seen, pa.int32()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cluster, pa.int32()), pa.array(np.einsum("ij,ij->i", apart, apart)), *kept],
                ["vec_id", "point", "cluster", "distance", "squares", "seen"],
            )

    return assign


def whole_points(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, point) of the vectors with `size` finite components, each as floor(scale * x)."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    sound = vectors.filter((F.size("embedding") == size) & F.forall("embedding", finite))
    limit = float(LARGEST)
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(limit)), F.lit(-limit))).cast("int")
    return sound.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", whole).alias("point"))


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Clusters of the `embedding` of each row of `vectors`, in whole numbers, so that every run gives the same.

    Components become floor(scale * x). Vectors of another size, or with a null or non-finite component, are left out. The
    first centroids are the `k` vectors whose vec_id has the smallest hash; each of `rounds` rounds assigns all vectors
    and moves every centroid that has any to the floor of their mean; then they are assigned once more.

    Returns (vec_id, cluster, distance) of each vector, where distance is squared, and (cluster, centroid, vectors, inertia) of
    each centroid, also of empty ones. Without any vector, both are empty. Repeated rows count each on their own. Components
    are cut off at 2^27 after scaling.
    """
    ship_package(vectors.sparkSession)
    spark = vectors.sparkSession
    points = whole_points(vectors, size, scale)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(drawn, "vec_id", "point").limit(k).collect()
    places = np.array([[r["point"] for r in first]], np.int64).reshape(1, len(first), size)
    nothing = F.lit(None)
    rows = points.select(
        "vec_id", "point", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
        nothing.cast("array<long>").alias("squares"), nothing.cast("array<int>").alias("seen"),
    )
    state = None
    for t in range(rounds + 1):
        before, state = state, Stored(rows.mapInArrow(_assign(places, t == rounds), STATE), "clusters")
        rows = state.frame
        if before:
            before.drop()
        if t < rounds:
            sums = rows.groupBy("cluster").agg(F.count("*").alias("n"), *(F.sum(F.col("point")[i]) for i in range(size))).collect()
            moved = places[-1].copy()
            for cluster, n, *total in sums:  # at most k rows
                moved[cluster] = [s // n for s in total]
            places = np.concatenate([places, moved[None]])
    named = spark.createDataFrame([(j, c.tolist()) for j, c in enumerate(places[-1])], "cluster int, centroid array<long>")
    found = rows.groupBy("cluster").agg(F.count("*").alias("vectors"), F.sum("distance").alias("inertia"))
    zero = F.lit(0).cast("long")
    centroids = named.join(found, "cluster", "left").select(
        "cluster", "centroid", F.coalesce("vectors", zero).alias("vectors"), F.coalesce("inertia", zero).alias("inertia")
    )
    return rows.select("vec_id", "cluster", "distance"), centroids
