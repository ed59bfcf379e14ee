"""Connected components of a large graph, by joins and minima."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.store import Stored

LINKS = 1 << 21  # links that a task holds at once


def least_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id of the links that reaches a smaller one, and the smallest that it reaches."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = np.arange(len(ids))
    a, b = at[: len(a)], at[len(a) :]
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    moved = root != np.arange(len(ids))
    return ids[moved], ids[root[moved]]


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links that a task reads by direct ones to the smallest id that they reach."""
    held, n = [], 0

    def shortened() -> pa.RecordBatch:
        a, b = (np.concatenate([batch.column(c).to_numpy() for batch in held]) for c in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in least_reached(a, b)], ["a", "b"])

    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= LINKS:
            yield shortened()
            held, n = [], 0
    if held:
        yield shortened()


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every id is linked to one smaller id only, and that one to none."""
    ends = links.select("a", F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    ids = ends.groupBy("a").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return ids.filter("up > 1 or up = 1 and n > 1").agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches, from links (a, b) of whole numbers.

    In every pass each task first shortens the paths among the links that it reads. Then larger neighbours, and
    after them smaller ones, are linked to the smallest id around, until the links form stars; the number
    of passes grows with the logarithm of the longest path. Each pass is a pre-aggregated minimum and a join that can split
    the links of a node with very many of them. Ids without a link are not returned.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    now = Stored(links.distinct(), "links")
    while not _are_stars(now.frame):
        short = Stored(now.frame.mapInArrow(_shorten, "a long, b long"), "links")
        now.drop()
        both = short.frame.union(short.frame.select("b", "a"))
        large = both.filter("b > a").join(_least(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = Stored(large.filter("a != b").distinct(), "links")
        short.drop()
        least = _least(large.frame)
        small = large.frame.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.union(least.select("a", F.col("least").alias("b")))
        now = Stored(small.filter("a != b").distinct(), "links")
        large.drop()
    return now.frame.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.frame.select("b", "b").distinct())
