"""Mix sources to target weights by a threshold on a hash of each document.

A source's words are summed in 1024 buckets of the hash. The running total tells in which bucket
the target is reached; only that bucket is divided again, until it holds a single document. The
documents below the threshold are then taken by a filter, without sorting any of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from monthwise.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
BITS, DEPTH = 10, 6


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add `target` to (source, source_size): the words to take from each source.

    Sources in order of name, null last, have the given weights, repeating. Together they get `share`
    times all words, by weight. No target exceeds `most` times its source; the excess goes to the
    others by weight. So every target is the smaller of that limit and a common level times its weight.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit([float(w) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    full = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = full.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(full.rowsBetween(0, W.unboundedFollowing))
    # The first source, by limit per weight, that stays under its limit sets the level for all after it.
    level = F.when(level * F.col("weight") <= F.col("limit"), level)
    rows = rows.withColumn("level", level).withColumn("level", F.min_by("level", F.when(F.col("level").isNotNull(), F.col("limit") / F.col("weight"))).over(everything))
    return rows.withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit"))).select(
        "source", "source_size", "target"
    )


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _place() -> Column:
    return F.xxhash64(F.lit("mix"), "doc_id").bitwiseAND(2 ** (BITS * DEPTH) - 1)


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: name, source_size, target, whole and until.

    Documents of a source are taken `whole` times, and once more if their place is below `until`.
    """
    sized = stored(docs.select(F.col("source").cast("string").alias("source"), _size().alias("size"), _place().alias("place")), "mix-sizes")
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    targets = source_targets(totals, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("whole", whole.cast("long")), "mix-targets")

    # `start` is the part of the hash found so far and `need` the words still to find from there on.
    need = F.col("target") - F.col("whole") * F.col("source_size")
    found = targets.select(F.col("source").alias("name"), need.alias("need"), F.lit(0).cast("long").alias("start"))
    for depth in range(1, DEPTH + 1):
        shift = BITS * (DEPTH - depth)
        inside = F.shiftright("place", shift + BITS) == F.shiftright("start", shift + BITS)
        buckets = (
            sized.join(found.select("name", "need", "start"), F.col("source").eqNullSafe(F.col("name")) & inside)
            .groupBy("name", "need", F.shiftright("place", shift).alias("bucket"))
            .agg(F.sum("size").alias("size"), F.min("place").alias("low"), F.max("place").alias("high"))
        )
        running = W.partitionBy("name").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
        left = F.col("need") - F.coalesce(F.sum("size").over(running), F.lit(0))
        reached = buckets.withColumn("left", left).filter("size > left")
        at = F.struct("left", "bucket", "size", (F.col("low") < F.col("high")).alias("several"))
        found = stored(
            reached.groupBy("name")
            .agg(F.min_by(at, "bucket").alias("at"))
            .select("name", F.col("at.left").alias("need"), F.shiftleft("at.bucket", shift).alias("start"), "at.size", "at.several"),
            "mix-thresholds",
        )
        if not found.filter("several").head(1):
            break
    # One document is left at the threshold; it is taken if that comes nearer to the target.
    until = F.col("start") + F.when(F.col("need") * 2 >= F.col("size"), F.lit(2**shift)).otherwise(F.lit(0))
    return stored(
        targets.join(found.select("name", until.alias("until")), F.col("source").eqNullSafe(F.col("name")), "left").select(
            F.col("source").alias("name"), "source_size", "target", "whole", F.coalesce("until", F.lit(0)).alias("until")
        ),
        "mix-plan",
    )


def _copies(most: float) -> Column:
    """How often to take a document; those without words could else exceed the limit, as they do not count towards it."""
    return F.least(F.col("whole") + (_place() < F.col("until")).cast("long"), F.lit(int(most)).cast("long"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often to take each document so that every source comes near its target number of words.

    Returns one row per row of `docs`: doc_id, source, size (words; a null text has none), source_size,
    target (see `source_targets`), copies and taken (copies times size). Every document of a source is
    taken as often as the target holds the source whole; those with a small hash of their doc_id are taken once
    more. Each source ends within half a document of its target. The same table always gives the same mix.
    Rows that share a doc_id are taken together, and so are all rows without one.
    """
    plan = mix_plan(docs, weights, share, most)
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), _size().alias("size"))
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("copies", _copies(most))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The rows of `docs`, each as often as `mix_sources` takes it."""
    plan = mix_plan(docs, weights, share, most).select("name", "whole", "until")
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.struct(*docs.columns).alias("row"))
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn("copies", _copies(most)).filter("copies > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
