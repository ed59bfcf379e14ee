"""Tokenize documents and pack them into sequences of a fixed length with little padding.

Only the number of pieces of each length is needed to plan: from the longest length to the shortest, pieces go to
the sequences that are shortest so far. The plan treats all sequences of equal content as one pattern with a count.
Pieces then find their place by their length and their rank among the pieces of that length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from monthwise.llm.store import partitions, stored
from monthwise.llm.text_hash import Lane, U, slices, words
from monthwise.session import ship_package

MOST_WORDS = 2_000_000  # words whose ids a worker remembers
LETTER, MARK = np.zeros(256, bool), np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK[list(b".,;:!?")] = True
WORD = Lane(61)


class WordIds:
    """Ids of texts, for a tokenizer that treats the stretches between white space independently.

    Each different word is tokenized once and then known by its 64-bit hash.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        one, two, both, upper = self.tokenize(["a", ",", "a,", "A"])
        self.splits, self.folds = both == one + two, upper == one
        self.forget()

    def forget(self) -> None:
        self.words, self.begin, self.count = np.zeros(0, U), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def tokenize(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add the ids of new words, whose hashes ascend."""
        found = self.tokenize(words)
        count = np.fromiter(map(len, found), np.int64, len(found))
        begin = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, count.sum())])
        at = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, at, hashes)
        self.begin, self.count = np.insert(self.begin, at, begin), np.insert(self.count, at, count)

    def words_of(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes, and start and end of each word. Fewer words differ if the tokenizer lets case and final marks be split off."""
        text = data.tobytes().lower()
        if not any(s in text for s in self.special):
            if self.splits and len(data):
                bounds = np.union1d(bounds, np.flatnonzero(LETTER[data[:-1]] & MARK[data[1:]]) + 1)
            if self.folds:
                data = np.frombuffer(text, np.uint8)
        return data, *words(data, bounds)[:2]

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, and the bounds of each text's share."""
        data, start, end = self.words_of(data, bounds)
        hashes, first, at = np.unique(WORD.stretch(WORD.prefix(data), start, end), return_index=True, return_inverse=True)
        if len(self.words) + len(hashes) > MOST_WORDS:
            self.forget()
        at_most = np.append(self.words, U(0))[np.searchsorted(self.words, hashes)]
        new = at_most != hashes
        if new.any():
            raw = data.tobytes()
            self.learn(hashes[new], [raw[a:b].decode() for a, b in zip(start[first[new]], end[first[new]])])
        known = np.searchsorted(self.words, hashes)[at] if len(at) else at
        begin, count = self.begin[known], self.count[known]
        ends = np.r_[0, np.cumsum(count)]
        shares = ends[np.searchsorted(start, bounds)]
        return self.ids[np.repeat(begin - ends[:-1], count) + np.arange(ends[-1])], shares


_LOADED: dict[str, WordIds] = {}


def _pieces(path: str, end_id: int, size: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _LOADED:
            _LOADED[path] = WordIds(path)
        encode = _LOADED[path]
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for row, data, bounds in slices(batch.column(1)):
                every, at = encode(data, bounds)
                rows, pieces = [], []
                for k in range(len(bounds) - 1):
                    own = np.append(every[at[k] : at[k + 1]], np.uint32(end_id)).astype("<u4", copy=False)
                    for start in range(0, len(own), size):
                        piece = own[start : start + size]
                        rows.append((doc_ids[row + k], start, len(piece), zlib.crc32(piece), len(own)))
                        if with_ids:
                            pieces.append(piece)
                columns = [pa.array([r[c] for r in rows], pa.int64()) for c in range(5)]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    ends = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces).view(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return cut


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, first sequence, offset).

    Pieces of a length with ranks from `first rank` to that of the next entry lie in sequences of ascending number,
    one in each. `counts` has the number of pieces by length, so time and memory do not depend on it.
    """
    plan, patterns, sequences = [], [], 0  # patterns: (tokens so far, first sequence, number of sequences)
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            if not patterns or patterns[0][0] + length > size:
                more = -(-left // (size // length))
                heapq.heappush(patterns, (0, sequences, more))
                sequences += more
            filled, first, n = heapq.heappop(patterns)
            take = min(n, left)
            plan.append((length, rank, first, filled))
            heapq.heappush(patterns, (filled + length, first, take))
            if take < n:
                heapq.heappush(patterns, (filled, first + take, n - take))
            rank, left = rank + take, left - take
    return plan


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, size: int = 4096, with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and place them in sequences of at most `size` ids.

    `tokenizer_path` is a tokenizer file, present on all executors, that treats stretches of text between
    white space independently. `end_id` follows each document; a null text is just that id. Documents longer than `size` are cut. Returns one row per
    piece: doc_id, start (ids of its document before it), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), doc_tokens, sequence_id and offset, and with `with_ids` the ids. The pieces of a
    sequence fill it from 0 without gaps. Rows that repeat a doc_id are packed once each.
    """
    ship_package(docs.sparkSession)
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stored(texts.mapInArrow(_pieces(tokenizer_path, end_id, size, with_ids), columns), "token-pieces")

    # Ranks: a common length is dealt over many slots, which are counted first and then ranked on their own.
    slot = F.pmod(F.xxhash64("doc_id", "start"), F.lit(partitions(docs))).alias("slot")
    slots = pieces.groupBy("length", slot).count()
    before = F.sum("count").over(W.partitionBy("length").orderBy("slot").rowsBetween(W.unboundedPreceding, -1))
    slots = stored(slots.withColumn("before", F.coalesce(before, F.lit(0))), "length-slots")
    # One row for each length up to `size` comes to the driver.
    counts = {r["length"]: r["n"] for r in slots.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    # The plan's size depends on `size` alone: some ten thousand rows, which are broadcast.
    rows = sorted(plan_sequences(counts, size))
    ends = [b[1] if a[0] == b[0] else counts[a[0]] for a, b in zip(rows, [*rows[1:], (0, 0)])]
    plan = docs.sparkSession.createDataFrame(
        [(*row, end) for row, end in zip(rows, ends)], "plan_length long, from_rank long, sequence long, offset long, to_rank long"
    )

    ranked = pieces.withColumn("slot", slot).withColumn("own", F.row_number().over(W.partitionBy("length", "slot").orderBy("doc_id", "start")))
    ranked = ranked.join(slots.drop("count"), ["length", "slot"]).withColumn("rank", (F.col("before") + F.col("own") - 1).cast("long"))
    here = (F.col("length") == F.col("plan_length")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    return ranked.join(F.broadcast(plan), here).select(
        *pieces.columns, (F.col("sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"), "offset"
    )
