"""Near-duplicate documents by SimHash, compared through the number of bits set in short segments.

A fingerprint of 64 bits is mapped to 32 counts, one for each two bits. Two fingerprints differ in at least as many bits as
their counts do in sum (Manhattan distance), so similar ones are near each other on the grid of counts. If they differ in at
most four bits, then without one third of the counts, that with most differences, by two at most: from both, one step along one
count leads to a common cell. Fingerprints therefore enter three grids, each without another third, in their own cell and all
neighbouring ones; those that meet in a cell are compared bit by bit.

Not all pairs of a crowded cell are compared. Each member is compared with one of the cell first, and connected components
are built from these links. Only members outside the component of that one are then compared with the rest of the cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.components import components
from monthwise.llm.store import Stored, partitions
from monthwise.llm.text_hash import LOWER, SPACE, slices, words
from monthwise.session import ship_package

SEED = 42
MOST_BITS = 4  # the grids' thirds and single steps are made for this distance
BLOCK = (1 << 16) - 1  # shingles whose bits are counted at once, so that a count takes 16 bits


def _shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts with one space between words; start, end and text number of every run of `size` words, or of a shorter text."""
    start, end, owner = words(data, bounds)
    length = end - start
    after = np.cumsum(length + 1)  # where each word and its space end
    solid = ~SPACE[data]
    joined = np.full(int(after[-1]) if len(after) else 0, 0x20, np.uint8)
    place = np.ones(len(joined), bool)
    place[after - 1] = False
    joined[place] = LOWER[data[solid]]
    edge = np.searchsorted(owner, np.arange(len(bounds)))
    first, last = edge[owner], edge[owner + 1] - 1
    at = np.arange(len(owner))
    begins = np.flatnonzero((at + size - 1 <= last) | (at == first))
    ends = np.minimum(begins + size - 1, last[begins])
    return joined.tobytes(), (after - length - 1)[begins], after[ends] - 1, owner[begins]


def fingerprints(data: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit number for each text: the bits that more than half of its shingles' hashes have."""
    text, start, end, owner = _shingles(data, bounds, size)
    n = len(bounds) - 1
    counts, digest = np.zeros((n, 64), np.int64), xxhash.xxh64_intdigest
    fourth = np.uint64(0x0001000100010001)
    for k in range(0, len(start), BLOCK):
        spans = zip(start[k : k + BLOCK].tolist(), end[k : k + BLOCK].tolist())
        hashes = np.array([digest(text[a:b], SEED) for a, b in spans], "<u8")
        texts, first = np.unique(owner[k : k + BLOCK], return_index=True)
        for bit in range(16):  # four bits, 16 apart, are added up in one number
            sums = np.add.reduceat(hashes >> np.uint64(bit) & fourth, first)
            counts[texts, bit::16] += sums.view("<u2").reshape(-1, 4)
    often = 2 * counts > np.bincount(owner, minlength=n)[:, None]
    return np.packbits(often, axis=1, bitorder="little").view("<u8").ravel()


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                prints = pa.array(fingerprints(data, bounds, size).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(prints)), prints], ["doc_id", "print"])

    return sign


def _signed(bits: int) -> int:
    """The long with these 64 bits."""
    return bits - (bits >> 63 << 64)


def _cells(frame: DataFrame) -> DataFrame:
    """Add `cell`: every row once for its own cell and each neighbouring one, in each of the three grids."""
    low = 0x5555555555555555  # the lower of each two bits
    a, b = F.col("print").bitwiseAND(low), F.shiftrightunsigned("print", 1).bitwiseAND(low)
    counts = a.bitwiseXOR(b).bitwiseOR(F.shiftleft(a.bitwiseAND(b), 1))  # each two bits now hold how many of them were set

    def around(left_out: range) -> Column:
        # No count is 3, so counts of 3 tell which third a grid lacks.
        third = sum(3 << 2 * k for k in left_out)
        # A count changes by one if its lower bit or both bits flip, unless that makes it 3.
        flips = [0] + [_signed(bits << 2 * k) for k in range(32) if k not in left_out for bits in (1, 3)]
        own = counts.bitwiseOR(_signed(third))
        kept = _signed(low & ~third)
        valid = lambda c: c.bitwiseAND(F.shiftrightunsigned(c, 1)).bitwiseAND(kept) == 0
        return F.filter(F.transform(F.lit(flips).cast("array<long>"), lambda f: own.bitwiseXOR(f)), valid)

    return frame.select("*", F.explode(F.concat(*map(around, (range(11), range(11, 22), range(22, 32))))).alias("cell"))


def _near(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MOST_BITS


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Add `component` to different values of `print`: the smallest one that steps of up to four bits reach."""
    n = partitions(prints)
    prints = prints.select("print").repartition(n, "print")  # a few bytes become a hundred rows
    cells = _cells(prints).repartition(n, "cell")
    # Any member can stand for a cell. By a hash, they differ from cell to cell, so that a crowd soon hangs together.
    one = F.min_by("print", F.xxhash64("print", "cell")).alias("one")
    met = Stored(cells.groupBy("cell").agg(one, F.count("*").alias("n")).filter("n > 1"), "simhash-cells")
    # Most cells have one member and end here; who is in the others is stored, so that no cell is built again.
    members = Stored(cells.join(met.frame, "cell"), "simhash-members")
    met.drop()
    first = members.frame.filter(_near("print", "one") & (F.col("print") != F.col("one")))
    links = Stored(first.select(F.col("print").alias("a"), F.col("one").alias("b")).distinct(), "simhash-links")
    placed = Stored(components(links.frame), "simhash-components")
    links.drop()

    # A cell of two is settled. In larger ones, members of another component than that of `one` are open.
    of = lambda name: placed.frame.select(F.col("id").alias(name), F.col("component").alias(f"of_{name}"))
    crowded = members.frame.filter("n > 2").join(of("print"), "print", "left").join(of("one"), "one", "left")
    crowded = crowded.select("cell", "print", F.coalesce("of_print", "print").alias("b"), F.coalesce("of_one", "one").alias("main"))
    others = crowded.filter("b != main").select("cell", F.col("print").alias("other"), F.col("b").alias("a"))
    pairs = others.join(crowded, "cell").filter((F.col("a") != F.col("b")) & _near("print", "other"))
    pairs = Stored(pairs.select("a", "b").distinct(), "simhash-open")
    members.drop()
    named = prints.join(placed.frame.withColumnRenamed("id", "print"), "print", "left")
    named = named.withColumn("component", F.coalesce("component", "print"))
    if pairs.frame.head(1):
        merged = components(pairs.frame).select(F.col("id").alias("component"), F.col("component").alias("whole"))
        named = named.join(merged, "component", "left").select("print", F.coalesce("whole", "component").alias("component"))
    return named


def near_fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits at most, directly or through others.

    A bit of the fingerprint is set if more than half of the text's shingles have it in their XXH64 hash. Shingles are runs of
    `size` words with one space between them, A-Z lower-cased, each as often as it occurs; a text of fewer words is one shingle.
    A null text or one without words has fingerprint 0 and is linked like any other. Returns one row per row of `docs`:
    doc_id, fingerprint (long) and component_id, the smallest doc_id of the group; it is null only if no row of the group has one.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = Stored(texts.mapInArrow(_sign(size), "doc_id long, print long"), "simhash-prints").frame
    classes = Stored(signed.groupBy("print").agg(F.min("doc_id").alias("least")), "simhash-classes")
    placed = Stored(link_fingerprints(classes.frame).join(classes.frame, "print"), "simhash-placed").frame
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(smallest, "component").select("print", "component_id")
    return signed.join(named, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")
