"""Exact duplicates, with very frequent texts found first and settled without a shuffle.

Each task keeps a Misra-Gries summary of the digests it reads. The merged summaries
hold every digest that makes up more than 2/1024 of the rows; these few are counted
exactly and broadcast, so that their rows never meet in one task. All other digests are
grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from monthwise.llm.store import stored
from monthwise.session import ship_package

COUNTERS = 1024


def _frequent(counters: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        for batch in batches:
            for pair in pc.value_counts(batch.column(0)).to_pylist():
                held[pair["values"]] = held.get(pair["values"], 0) + pair["counts"]
            if len(held) > counters:
                least = sorted(held.values(), reverse=True)[counters]
                held = {k: n - least for k, n in held.items() if n > least}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["digest", "n"]
        )

    return summarise


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Groups of equal texts; of each, the row with the largest doc_id stays.

    Returns one row per row of `docs`: doc_id, keep_id, group_size, kept and digest (SHA-256 of the
    text in UTF-8; a null text counts as empty). Rows that repeat the doc_id and text that
    stay are all kept. Rows without a doc_id go if a row of their text has one, else stay.
    """
    ship_package(docs.sparkSession)
    digests = stored(
        docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")), "text-digests"
    )
    group = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    summary = digests.select("digest").mapInArrow(_frequent(counters), "digest binary, n long")
    often = summary.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters)
    # At most `counters` digests of 32 bytes are broadcast here, and as many groups below.
    winners = stored(digests.join(F.broadcast(often.select("digest")), "digest").groupBy("digest").agg(*group), "frequent-texts")
    hot = digests.join(F.broadcast(winners), "digest")
    same = W.partitionBy("digest")
    rest = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    rest = rest.withColumns({"keep_id": F.max("doc_id").over(same), "group_size": F.count("*").over(same)})
    return hot.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
