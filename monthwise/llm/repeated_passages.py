"""Remove passages that occur more than once in a corpus, byte for byte.

Every string of 200 bytes has an anchor: the position in it whose 73 following
bytes have the smallest hash. Equal strings have their anchor at the same offset,
so only strings with the same anchor text need comparing, and neighbouring
strings share an anchor: a corpus has one anchor for about 60 bytes. Strings of
one anchor form a block, which is ranked by two texts: its core, which all
its strings contain, and its whole extent. Spark sorts the blocks by these ranks, so
that equals are neighbours. A block whose core is unique has no repeated string; a
block whose extent is repeated has only repeated strings; any other is split into
smaller blocks with longer cores (73, then 193, then 200 bytes) and ranked again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.store import Stored, partitions, stored
from monthwise.llm.text_hash import Lane, U, mix, slices
from monthwise.session import ship_package

LENGTH = 200
SHARE = 128  # strings that can share an anchor
CORE, EXTENT = Lane(11), Lane(12)

BLOCK = "core long, extent long, doc_id long, first int, last int, anchor int, known boolean"
RANKED = BLOCK + ", same int, edge int, part int"
CORE_BEFORE, CORE_AFTER, EXTENT_BEFORE, EXTENT_AFTER = 1, 2, 4, 8


def _anchors(data: np.ndarray, bounds: np.ndarray, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the strings that share an anchor, and the anchor; positions in `data`."""
    n, size = len(data), LENGTH - SHARE + 1
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n - size + 1)
    shift = U(max(24, n.bit_length()))
    low = (U(1) << shift) - U(1)
    # The position in the low bits makes the leftmost of equal hashes the smallest.
    least = (CORE.stretch(prefix, at, at + size) & ~low) | at.astype(U)
    step = 1
    while step < SHARE:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    change = np.zeros(n + 1, np.int32)
    start, end = bounds[:-1], bounds[1:] - LENGTH + 1
    long = end > start
    np.add.at(change, start[long], 1)
    np.add.at(change, end[long], -1)
    first = np.flatnonzero(np.cumsum(change)[: n - LENGTH + 1])
    if not len(first):
        return (first,) * 3
    anchor = (least[first] & low).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1] + 1)])
    return first[new], first[np.r_[new[1:] - 1, len(first) - 1]], anchor[new]


def _split(core: np.ndarray, extent: np.ndarray, first, last, anchor, size: int):
    """Cut blocks into blocks of at most `size` strings, at multiples of `size` before the anchor.

    Returns the number of the old block, the ranks, and first and last start.
    """
    low, high = (anchor - last) // size, (anchor - first) // size
    n = high - low + 1
    old = np.repeat(np.arange(len(n)), n)
    block = np.arange(len(old)) - np.repeat(np.cumsum(n) - n, n) + low[old]
    a = anchor[old]
    first, last = np.maximum(first[old], a - block * size - size + 1), np.minimum(last[old], a - block * size)
    inner = a - block * size
    place = mix((block * 1024 + size).astype(U))
    ranks = CORE.stretch(core, inner, inner + LENGTH - size + 1) + place
    reach = mix((a - first).astype(U) * U(1 << 20) + (a - last).astype(U))
    return old, ranks, EXTENT.stretch(extent, first, last + LENGTH) + reach, first, last


def _batch(core, extent, doc_id, first, last, anchor, known) -> pa.RecordBatch:
    ints = [pa.array(x.astype(np.int32)) for x in (first, last, anchor)]
    ranks = [pa.array(x.view(np.int64)) for x in (core, extent)]
    return pa.RecordBatch.from_arrays(
        [*ranks, doc_id, *ints, known], ["core", "extent", "doc_id", "first", "last", "anchor", "known"]
    )


def _blocks_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for row, data, bounds in slices(batch.column(1)):
            core, extent = CORE.prefix(data), EXTENT.prefix(data)
            first, last, anchor = _anchors(data, bounds, core)
            old, a, b, first, last = _split(core, extent, first, last, anchor, SHARE)
            text = np.searchsorted(bounds, first, "right") - 1
            begin = bounds[text]
            known = pa.array(np.zeros(len(old), bool))
            yield _batch(a, b, ids.take(pa.array(text + row)), first - begin, last - begin, anchor[old] - begin, known)


def _blocks_of_contexts(size: int):
    """Blocks of `size` strings from (doc_id, first, last, anchor, known, context, begin)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last, anchor, begin = (np.asarray(batch.column(c), dtype=np.int64) for c in (1, 2, 3, 6))
            for row, data, bounds in slices(batch.column(5)):
                some = slice(row, row + len(bounds) - 1)
                shift = bounds[:-1] - begin[some]
                core, extent = CORE.prefix(data), EXTENT.prefix(data)
                at = [x[some] + shift for x in (first, last, anchor)]
                old, a, b, f, t = _split(core, extent, *at, size)
                back = shift[old]
                take = pa.array(old + row)
                yield _batch(
                    a, b, batch.column(0).take(take), f - back, t - back, at[2][old] - back, batch.column(4).take(take)
                )

    return split


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Note for each block of a sorted partition whether its neighbours have its core or its extent.

    Blocks that are alone are dropped. The first and the last of the partition stay and are
    marked 1 and 2 (3: both), as one of their neighbours lies in another partition.
    """
    part = TaskContext.get().partitionId()
    held, before, mark = None, 0, 1

    def out(rows: pa.Table, same: np.ndarray, edge: np.ndarray) -> Iterator[pa.RecordBatch]:
        keep = np.flatnonzero((same > 0) | (edge > 0))
        rows = rows.take(pa.array(keep))
        for name, x in (("same", same[keep]), ("edge", edge[keep]), ("part", np.full(len(keep), part))):
            rows = rows.append_column(name, pa.array(x.astype(np.int32)))
        yield from rows.combine_chunks().to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        core, extent = np.asarray(rows["core"]), np.asarray(rows["extent"])
        like = core[1:] == core[:-1]
        alike = like & (extent[1:] == extent[:-1])
        same = np.zeros(len(core), np.int64)
        same[0] = before
        same[1:] += like * CORE_BEFORE + alike * EXTENT_BEFORE
        before = int(same[-1])
        same[:-1] += like * CORE_AFTER + alike * EXTENT_AFTER
        edge = np.zeros(len(core), np.int64)
        edge[0] = mark
        if len(core) > 1:
            yield from out(rows.slice(0, len(core) - 1), same[:-1], edge[:-1])
            mark = 0
        held = rows.slice(len(core) - 1)
    if held is not None:
        yield from out(held, np.array([before]), np.array([2 + mark]))


def _ranked(blocks: DataFrame, n: int) -> DataFrame:
    """Blocks that share their core with another one, with what they have in common with their neighbours."""
    spark = blocks.sparkSession
    given = Stored(blocks, "passage-blocks")
    order = ["core", "extent", "doc_id", "first"]
    ordered = given.frame.repartitionByRange(n, *order).sortWithinPartitions(*order)
    out = stored(ordered.mapInArrow(_compare, RANKED), "passage-ranks")
    given.drop()
    # At most two rows of each partition come to the driver, which compares them across the borders.
    rows = [r.asDict() for r in out.filter("edge > 0").orderBy("part", "edge").collect()]
    for a, b in zip(rows, rows[1:]):
        if a["part"] != b["part"] and a["core"] == b["core"]:
            alike = a["extent"] == b["extent"]
            a["same"] |= CORE_AFTER | (EXTENT_AFTER if alike else 0)
            b["same"] |= CORE_BEFORE | (EXTENT_BEFORE if alike else 0)
    edges = spark.createDataFrame([tuple(r.values()) for r in rows], RANKED)
    return out.filter("edge = 0").union(edges).filter("same > 0")


REPEATED = f"same >= {EXTENT_BEFORE}"
# Of blocks with the same extent, the outer ones stay to be compared with others of the same core.
OPEN = (
    f"same & {CORE_BEFORE | EXTENT_BEFORE} = {CORE_BEFORE} or same & {CORE_AFTER | EXTENT_AFTER} = {CORE_AFTER}"
)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges of texts that are covered by a string of 200 bytes that occurs again anywhere.

    Returns doc_id, first and last: every string of 200 bytes that starts in between is repeated.
    Ranges may touch or overlap. A null text is empty.
    """
    ship_package(docs.sparkSession)
    n = partitions(docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranked = _ranked(texts.mapInArrow(_blocks_of_texts, BLOCK), n)
    spans = [ranked]
    still = (
        ranked.filter(OPEN)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "last", "anchor", F.expr(f"known or {REPEATED}").alias("known"))).alias("b"))
    )
    contexts = stored(
        texts.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(still.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")))
        .select("doc_id", "text", F.explode("b").alias("b"))
        .select(
            "doc_id",
            "b.*",
            F.substring("text", F.col("b.first") + 1, F.col("b.last") - F.col("b.first") + LENGTH).alias("context"),
            F.col("b.first").alias("begin"),
        )
        .filter(F.length("context") == F.col("last") - F.col("first") + LENGTH),
        "passage-contexts",
    )
    ranked = _ranked(contexts.mapInArrow(_blocks_of_contexts(8), BLOCK), n)
    spans.append(ranked)
    again = ranked.filter(OPEN).select(
        F.col("doc_id").alias("id"), "first", "last", F.col("anchor").alias("a"), F.expr(f"known or {REPEATED}").alias("known")
    )
    around = contexts.select("doc_id", F.col("first").alias("begin"), "anchor", "context").dropDuplicates(
        ["doc_id", "anchor", "begin"]
    )
    rest = again.join(
        around,
        F.col("id").eqNullSafe(F.col("doc_id"))
        & (F.col("a") == F.col("anchor"))
        & (F.col("first") >= F.col("begin"))
        & (F.col("last") - F.col("begin") + LENGTH <= F.length("context")),
    ).select("doc_id", "first", "last", "anchor", "known", "context", "begin")
    spans.append(_ranked(rest.mapInArrow(_blocks_of_contexts(1), BLOCK), n))
    found = [s.filter(REPEATED).filter("not known").select("doc_id", "first", "last") for s in spans]
    return found[0].union(found[1]).union(found[2])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            text = text.as_py() or b""
            if not spans.is_valid or not len(spans):
                kept.append(text)
                removed.append([])
                continue
            at = spans.values
            first = np.asarray(at.field("first"), dtype=np.int64)
            order = np.argsort(first, kind="stable")
            first = first[order]
            end = np.minimum(np.asarray(at.field("last"), dtype=np.int64)[order] + LENGTH, len(text))
            reach = np.maximum.accumulate(end)
            new = np.flatnonzero(np.r_[True, first[1:] > reach[:-1]])
            first, end = first[new], reach[np.r_[new[1:] - 1, len(reach) - 1]]
            removed.append([{"start": int(a), "end": int(b)} for a, b in zip(first, end) if a < b])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *end], [*first, len(text)])))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(t.as_py() or b"") for t in batch.column(1)], pa.int64()),
                pa.array(kept, pa.binary()),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ],
            ["doc_id", "n_bytes", "kept", "removed"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every text without the bytes covered by a string of 200 bytes that starts anywhere else too.

    Returns one row per row of `docs`: doc_id, n_bytes, kept (the bytes that stay, joined; they
    may break a character) and removed (the maximal ranges taken out, as byte offsets).
    Strings are judged on the input, so no copy of a repeated passage stays. A null text is
    empty; texts under 200 bytes stay whole. A repeated row is a repetition of its text. Rows may lack a doc_id or share one.
    """
    # Tells rows apart; rows with the same text and doc_id have the same ranges.
    key = F.xxhash64("doc_id", "text")
    spans = (
        repeated_spans(docs.select(key.alias("doc_id"), "text"))
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), key.alias("key"))
        .join(spans, "key", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(
            _cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
        )
    )
