"""Score documents by how usual their word sequences are in the rest of the corpus.

Stupid backoff: a word scores the share of the occurrences of the words before it in which it follows them, both counted
in all other documents. If none has the sequence, the first of its words is left out, at 0.4 times the score; a word
left alone scores its share of all words.

Documents are dealt into groups. Each group asks once for every different sequence that it has, so that no
sequence is too frequent for one task. The hashes it asks for ascend and are cut into ranges, one for each counting
task; the counts come back in the same order and need no keys.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.store import partitions, stored
from monthwise.llm.text_hash import LOWER, Lane, U, slices, windows, words
from monthwise.session import ship_package

WORD = Lane(51)
ORDER = 3  # words in the longest sequences
BACKOFF = np.log(0.4)
ALL = np.zeros(1, U)  # stands for any word, so that its count is that of all words

ASKED = "step int, part int, home int, n int, keys binary, times binary"
COUNTED = "step int, home int, part int, n int, counts binary"
SUMS = "doc_id long, n_words long, n_seen long, log_score double"


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed after putting their first bytes together, then their second ones, and so on."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(blob: bytes, n: int) -> np.ndarray:
    data = np.frombuffer(pa.decompress(blob, 8 * n, "zstd"), np.uint8)
    return np.ascontiguousarray(data.reshape(8, n).T).view("<u8").ravel()


def _sequences(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Text number of every word; for each length up to `order`, hashes of the sequences and number of their first word."""
    hashes, owners = [np.zeros(0, U)], [np.zeros(0, np.int64)]
    for row, data, bounds in slices(texts):
        data = LOWER[data]
        start, end, owner = words(data, bounds)
        hashes.append(WORD.stretch(WORD.prefix(data), start, end))
        owners.append(owner + row)
    word, owner = np.concatenate(hashes), np.concatenate(owners)
    return owner, [windows(word, owner, size) for size in range(1, order + 1)]


def _inquiry(texts: pa.Table, order: int) -> Generator[tuple[np.ndarray, np.ndarray], np.ndarray, pa.Table]:
    """Score a group of texts by questions: yields ascending hashes and how often the group has each, takes how often all have."""
    owner, sequences = _sequences(texts["text"], order)
    n, (single, _), (pairs, _) = len(texts), *sequences[:2]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    longest = np.minimum(place, order - 1)  # words before each one that can be looked at

    def elsewhere(at: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For the sequence that starts at each word, how often other documents have it."""
        _, same, own = np.unique(owner[first] * len(counts) + at, return_inverse=True, return_counts=True)
        out = np.zeros(len(owner) + 1, np.int64)
        out[first] = counts[at] - own[same]
        return out

    keys, at, times = np.unique(np.concatenate([single, pairs]), return_inverse=True, return_counts=True)
    answer = yield np.concatenate([ALL, keys]), np.append(len(owner), times)
    total, counts = answer[0], answer[1:]
    log = np.log(counts[at[: len(single)]] / max(total, 1)) + longest * BACKOFF
    before = elsewhere(at[: len(single)], sequences[0][1], counts)
    n_seen = np.zeros(n, np.int64)
    at, first = at[len(single) :], sequences[1][1]
    for size in range(2, order + 1):
        if size > 2:
            hashes, first = sequences[size - 1]
            possible = (before[first] > 0) & (before[first + 1] > 0)
            first = first[possible]
            keys, at, times = np.unique(hashes[possible], return_inverse=True, return_counts=True)
            counts = yield keys, times
        other = elsewhere(at, first, counts)
        seen = first[other[first] > 0]
        last = seen + size - 1
        log[last] = np.log(other[seen] / before[seen]) + (longest[last] - size + 1) * BACKOFF
        before = other
        if size == 2:
            n_seen = np.bincount(owner[last], minlength=n)
    columns = [np.bincount(owner, minlength=n), n_seen, np.bincount(owner, log, n).astype(float)]
    return pa.table([texts["doc_id"], *map(pa.array, columns)], ["doc_id", "n_words", "n_seen", "log_score"])


def _resume(texts: pa.Table, order: int, counted: pa.Table | None, steps: int):
    """The question that follows `steps` answers, or the scores after the last one."""
    rows = sorted(counted.to_pylist(), key=lambda row: (row["step"], row["part"])) if counted else []
    inquiry = _inquiry(texts, order)
    question = next(inquiry)
    for step in range(steps):
        answer = np.concatenate([np.zeros(0, U), *(_unpacked(r["counts"], r["n"]) for r in rows if r["step"] == step)]).astype(np.int64)
        if len(answer) != len(question[0]):
            raise ValueError("the documents changed while they were scored")
        try:
            question = inquiry.send(answer)
        except StopIteration as done:
            return done.value
    return question


def _ask(order: int, parts: int, step: int):
    """One row for each range of hashes: the different sequences that a group of texts asks for, and how often it has them."""
    limits = np.array([(p << 64) // parts for p in range(parts)], U)

    def ask(texts: pa.Table, counted: pa.Table | None) -> pa.Table:
        keys, times = _resume(texts, order, counted, step)
        cuts = np.append(np.searchsorted(keys, limits), len(keys))
        home, rows = texts["home"][0].as_py(), []
        for p in np.flatnonzero(np.diff(cuts)).tolist():
            some = slice(cuts[p], cuts[p + 1])
            steps = np.diff(keys[some], prepend=U(0))
            rows.append((step, p, home, len(steps), _packed(steps), _packed(times[some])))
        kinds = [*[pa.int32()] * 4, pa.binary(), pa.binary()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["step", "part", "home", "n", "keys", "times"])

    return ask


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer every row with the counts that its sequences have in all groups together."""
    asked, keys, times = [], [], []
    for batch in batches:
        for step, part, home, n, steps, often in zip(*(c.to_pylist() for c in batch.columns)):
            asked.append((step, home, part, n))
            keys.append(np.cumsum(_unpacked(steps, n), dtype=U))
            times.append(_unpacked(often, n))
    if not asked:
        return
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, np.concatenate(times)).astype(np.int64)
    ends = np.cumsum([n for *_, n in asked])
    for row, end in zip(asked, ends):
        columns = [pa.array([x], pa.int32()) for x in row]
        answer = pa.array([_packed(counts[at[end - row[-1] : end]])], pa.binary())
        yield pa.RecordBatch.from_arrays([*columns, answer], ["step", "home", "part", "n", "counts"])


def score_ngrams(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """How usual the words of each document are after the words before them, judged by all other documents.

    Returns one row per doc_id: n_words (runs of characters other than ASCII white space, A-Z lower-cased),
    n_seen (word pairs that another document has too), log_score (the sum of the words' natural
    logarithms) and score (their mean; null without words). Rows that share a doc_id are documents
    of their own for the counts and are then added up, and so are rows without one. Sequences of up to `order` words (two at
    least) are counted, each by its own 64-bit hash.
    """
    ship_package(docs.sparkSession)
    n = partitions(docs)
    home = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n + n // 2)).cast("int")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", home.alias("home"))
    groups = texts.groupBy("home")
    first = _ask(order, n, 0)
    asked = groups.applyInArrow(lambda some: first(some, None), ASKED)
    counted = asked.repartitionById(n, F.col("part")).mapInArrow(_count, COUNTED)
    for step in range(1, order - 1):
        asked = groups.cogroup(counted.groupBy("home")).applyInArrow(_ask(order, n, step), ASKED)
        counted = counted.union(asked.repartitionById(n, F.col("part")).mapInArrow(_count, COUNTED))
    score = lambda some, answers: _resume(some, order, answers, order - 1)
    scored = groups.cogroup(counted.groupBy("home")).applyInArrow(score, SUMS)
    sums = scored.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_words", "n_seen", "log_score")))
    return stored(sums, "ngram-scores").withColumn("score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
