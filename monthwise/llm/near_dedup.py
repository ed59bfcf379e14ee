"""Near-duplicate documents by min-max hashing, confirmed on whole sets of word shingles.

64 permutations of a document's shingles give 128 signature values, as both the smallest and the
largest value of each count. They form 32 bands of 4; two documents of similarity 0.8
share no band with a probability of 5e-8. Documents with equal sets are one class.
In each band, every class is compared with that of the smallest key only. That comparison keeps in
which shingles the two sets differ, and these short differences then settle, exactly,
every pair of classes of the same band that this one has not linked yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.components import components
from monthwise.llm.store import partitions, stored
from monthwise.llm.text_hash import LOWER, Lane, U, mix, slices, windows, words
from monthwise.session import ship_package

PERMUTATIONS, ROWS = 64, 4
WORD = Lane(21)
FACTORS = np.random.default_rng(22).integers(0, 2**63, PERMUTATIONS, dtype=U) * U(2) + U(1)
BLOCK = 2000  # members of a group that one comparison block holds
SENT_KEYS = 4_000_000  # keys that are sent to every executor, about 32 MB; a longer list is joined by a shuffle


def _shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, joined in order, and the bounds of each text's share."""
    data = LOWER[data]
    start, end, owner = words(data, bounds)
    word = WORD.stretch(WORD.prefix(data), start, end)
    n = len(bounds) - 1
    hashes, at = windows(word, owner, size)
    owners = owner[at]
    few = np.bincount(owner, minlength=n)
    for k in range(1, size):  # a text of fewer words is one shingle
        texts = np.flatnonzero(few == k)
        if len(texts):
            whole, first = windows(word, owner, k)
            short = np.isin(owner[first], texts)
            hashes = np.concatenate([hashes, mix(whole[short] + U(k))])
            owners = np.concatenate([owners, owner[first][short]])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    if len(hashes):
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])]
        hashes, owners = hashes[new], owners[new]
    return hashes, np.searchsorted(owners, np.arange(n + 1))


SIGNED = "doc_id long, row_key long, n_shingles long, set_a long, set_b long, bands array<long>"


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(2)):
                sets, at = _shingle_sets(data, bounds, size)
                n = np.diff(at)
                some = np.flatnonzero(n)
                begin = at[:-1][some]
                total = np.zeros((2, len(n)), U)
                values = np.zeros((len(some), 2 * PERMUTATIONS), U)
                if len(some):
                    total[0, some] = np.add.reduceat(sets, begin)
                    total[1, some] = np.add.reduceat(mix(sets), begin)
                    for k, factor in enumerate(FACTORS):
                        permuted = sets * factor
                        values[:, 2 * k] = np.minimum.reduceat(permuted, begin)
                        values[:, 2 * k + 1] = np.maximum.reduceat(permuted, begin)
                bands = np.zeros((len(some), 2 * PERMUTATIONS // ROWS), U)
                for k in range(ROWS):
                    bands = mix(bands + values[:, k::ROWS])
                bands += np.arange(bands.shape[1], dtype=U)
                ends = np.zeros(len(n) + 1, np.int32)
                ends[some + 1] = bands.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(n)),
                        batch.column(1).slice(row, len(n)),
                        pa.array(n),
                        *(pa.array(t.view(np.int64)) for t in total),
                        pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(bands.view(np.int64).ravel())),
                    ],
                    ["doc_id", "row_key", "n_shingles", "set_a", "set_b", "bands"],
                )

    return sign


COMPARED = "root long, id long, n long, n_root long, linked boolean, differs array<long>"


def _compare(size: int, percent: int):
    """Compare the sets of a group's members with that of its root, which comes first: (root, part, member, text)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, base = None, np.zeros(0, U)
        for batch in batches:
            roots, ids = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for row, data, bounds in slices(batch.column(3)):
                sets, at = _shingle_sets(data, bounds, size)
                out = []
                for k in range(len(at) - 1):
                    own, r, i = sets[at[k] : at[k + 1]], roots[row + k], ids[row + k]
                    if i == r:
                        root, base = r, own
                        continue
                    assert r == root
                    differs = np.setxor1d(own, base, assume_unique=True)
                    both = len(own) + len(base)
                    linked = 100 * (both - len(differs)) >= percent * (both + len(differs))
                    out.append((r, i, len(own), len(base), linked, differs.view(np.int64)))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(pa.array([x[c] for x in out], pa.int64()) for c in range(4)),
                            pa.array([x[4] for x in out], pa.bool_()),
                            pa.array([x[5] for x in out], pa.list_(pa.int64())),
                        ],
                        ["root", "id", "n", "n_root", "linked", "differs"],
                    )

    return compare


def _settle(percent: int):
    """Links between a block of a group's members and the members that its root has not linked.

    Rows are (root, part, asks, id, component, n, differs), sorted by the first three, members of the
    block first. Two sets differ in what exactly one of them has against the root.
    """

    def links(rows: list, asks: list) -> Iterator[tuple[int, int]]:
        if not rows or not asks:
            return
        sizes = np.array([len(r[6]) for r in rows])
        terms, owner = np.concatenate([r[6] for r in rows]), np.repeat(np.arange(len(rows)), sizes)
        order = np.argsort(terms, kind="stable")
        terms, owner = terms[order], owner[order]
        n, ids, comp = (np.array([r[c] for r in rows]) for c in (5, 3, 4))
        for a in asks:
            low, high = np.searchsorted(terms, a[6]), np.searchsorted(terms, a[6], "right")
            count = high - low
            hits = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            shared = np.bincount(owner[hits], minlength=len(rows))
            differ, both = sizes + len(a[6]) - 2 * shared, n + a[5]
            near = np.flatnonzero((100 * (both - differ) >= percent * (both + differ)) & (comp != a[4]))
            for k in near[np.unique(comp[near], return_index=True)[1]]:
                yield int(a[3]), int(ids[k])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, asks = None, [], []
        for batch in batches:
            found = []
            cols = [batch.column(c).to_pylist() for c in range(6)]
            for k, differs in enumerate(batch.column(6)):
                row = (*(c[k] for c in cols), np.asarray(differs.values, dtype=np.int64))
                if row[:2] != key:
                    found += links(rows, asks)
                    key, rows, asks = row[:2], [], []
                (asks if row[2] else rows).append(row)
                if len(asks) >= BLOCK:
                    found += links(rows, asks)
                    asks = []
            yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in (0, 1)], ["a", "b"])
        found = list(links(rows, asks))
        yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in (0, 1)], ["a", "b"])

    return settle


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `texts` whose id is listed in `ids`. Unless the list is very long, it travels to the texts, and no other text is shuffled."""
    few = ids.count() <= SENT_KEYS
    return texts.join(F.broadcast(ids) if few else ids, "id", "left_semi")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of word shingles overlap by `percent` of their union or more.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text of fewer
    than `shingle_words` words is one shingle; a null text or one without words has none and is linked
    with nothing. Returns one row per row of `docs`: doc_id, n_shingles, component_id (the smallest
    doc_id that links reach, its own included) and kept (whether that is its own). Rows are told apart by doc_id
    and text, so texts that share a doc_id are compared each for itself. Rows without a doc_id join groups like any
    other; a group in which no row has one gets no component_id, and all its rows are kept.
    """
    ship_package(docs.sparkSession)
    n = partitions(docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    signed = stored(texts.mapInArrow(_sign(shingle_words), SIGNED), "near-signatures")
    # A class is named after the smallest key of its rows, by which its text is found again.
    first_of = [F.min("row_key").alias("id"), F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")]
    classes = stored(signed.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(*first_of), "near-classes")
    bands = classes.select("id", F.explode("bands").alias("band"))
    roots = stored(
        bands.groupBy("band").agg(F.min("id").alias("root"), F.count("*").alias("n")).filter("n > 1").drop("n"), "near-roots"
    )
    pairs = stored(bands.join(roots, "band").filter("id != root").select("root", "id").distinct(), "near-pairs")

    parts = pairs.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    member = pairs.join(parts, "root").select("root", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id")
    root = parts.select("root", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("root").alias("id"))
    members = member.union(root)
    compared_ids = stored(members.select("id").distinct(), "near-compared-ids")
    wanted = texts_of(texts.select(F.col("row_key").alias("id"), "text"), compared_ids)
    asked = members.join(wanted.dropDuplicates(["id"]), "id")
    compared = stored(
        asked.select("root", "part", "id", "text")
        .repartition(n, "root", "part")
        .sortWithinPartitions("root", "part", F.col("id") != F.col("root"))
        .mapInArrow(_compare(shingle_words, percent), COMPARED),
        "near-compared",
    )
    links = compared.filter("linked").select(F.col("id").alias("a"), F.col("root").alias("b"))
    first = stored(components(links), "near-components")

    # What the roots have left open: members of another component than their root.
    placed = compared.join(first, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = stored(
        placed.join(first.select(F.col("id").alias("root"), F.col("component").alias("root_component")), "root", "left")
        .join(parts, "root")
        .withColumn("open", F.col("component") != F.coalesce("root_component", "root"))
        .select("root", "parts", "open", "id", "component", "n", "differs"),
        "near-placed",
    )
    busy = placed.groupBy("root").agg(F.count("*").alias("members"), F.max("open").alias("any")).filter("any and members > 1")
    rows = placed.join(busy.select("root"), "root", "left_semi")
    hold = rows.select("root", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(0).alias("asks"), "id", "component", "n", "differs")
    ask = rows.filter("open").select("root", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("asks"), "id", "component", "n", "differs")
    more = (
        hold.union(ask)
        .repartition(n, "root", "part")
        .sortWithinPartitions("root", "part", "asks")
        .mapInArrow(_settle(percent), "a long, b long")
    )
    label = components(first.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    linked = stored(classes.select("set_a", "set_b", "id", "doc_id").join(label, "id"), "near-linked")
    least = linked.groupBy("component").agg(F.min("doc_id").alias("least"))
    of_class = linked.join(least, "component").select("set_a", "set_b", "least")
    alone = classes.join(linked.select("id"), "id", "left_anti").select("set_a", "set_b", F.col("doc_id").alias("least"))
    of_class = stored(of_class.union(alone), "near-labels")
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return (
        signed.join(of_class, ["set_a", "set_b"], "left")
        .withColumn("component_id", component)
        .select("doc_id", "n_shingles", "component_id", (F.col("component_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"))
    )
