"""Score toxicity with a factorization machine over hashed terms.

Besides a weight for each term, the model learns a short vector for each; the products of these vectors weigh
pairs of terms, such as an insult and the group it is aimed at. Terms are words and their first
five bytes, under 64-bit hashes. The model is fitted on a bounded sample of labelled rows, on the few thousand
terms that tell the labels apart best, and scores all documents where they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.store import stored
from monthwise.llm.text_hash import LOWER, Lane, U, slices, words
from monthwise.session import ship_package

TERM = Lane(41)
#: Bytes that are part of a word: letters, digits and everything beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
STEM = 5
SAMPLE = 8_000
TERMS = 4096
FACTORS = 6
PULL = 12  # squared standard errors by which a term must tell the labels apart


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of all texts, and the text of each."""
    data = LOWER[data]
    start, end, owner = words(np.where(LETTER[data], data, np.uint8(32)), bounds)
    prefix = TERM.prefix(data)
    whole = TERM.stretch(prefix, start, end)
    long = end - start > STEM
    stem = TERM.stretch(prefix, start[long], start[long] + STEM) + U(1)
    return np.concatenate([whole, stem]), np.concatenate([owner, owner[long]])


def _distinct(terms: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    new = np.r_[True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])][: len(terms)]
    return terms[new], owner[new]


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in slices(batch.column(1)):
            terms, owner = _distinct(*_terms(data, bounds))
            ends = np.searchsorted(owner, np.arange(len(bounds))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(terms.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(bounds) - 1), lists], ["label", "terms"])


@dataclass
class Machine:
    """A fitted model: y = bias + sum of weights + sum over pairs of terms of the products of their vectors."""

    terms: np.ndarray  # sorted hashes
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, terms: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Probability of the label for each of n texts, from their terms."""
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            known = self.terms[at] == terms
            at, owner = _distinct(at[known], owner[known])
        else:
            at, owner = np.zeros(0, np.int64), np.zeros(0, np.int64)
        y = self.bias + np.bincount(owner, self.weights[at], n)
        for v in self.vectors.T:
            y += (np.bincount(owner, v[at], n) ** 2 - np.bincount(owner, v[at] ** 2, n)) / 2
        return 1 / (1 + np.exp(-np.clip(y, -50, 50)))


def _fit(texts: list[np.ndarray], labels: np.ndarray, terms: int, epochs: int = 12, seed: int = 42) -> Machine:
    n = max(len(texts), 1)
    rate = min(max(labels.mean() if len(labels) else 0.0, 1e-3), 1 - 1e-3)
    bias = math.log(rate / (1 - rate))
    every = np.concatenate(texts) if texts else np.zeros(0, U)
    marks = np.repeat(labels, [len(t) for t in texts])
    known, at = np.unique(every, return_inverse=True)
    seen, hits = np.bincount(at, minlength=len(known)), np.bincount(at, marks, len(known))
    # How far a term's share of toxic texts lies above the overall one.
    pull = np.maximum(hits - seen * rate, 0) ** 2 / (seen * rate * (1 - rate) + 0.1)
    chosen = np.sort(np.argsort(-pull * (seen > 2), kind="stable")[:terms])
    chosen = chosen[(seen[chosen] > 2) & (pull[chosen] > PULL)]
    known = known[chosen]
    place = np.full(len(seen), -1)
    place[chosen] = np.arange(len(chosen))
    rows, cols = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), place[at] if len(at) else at
    rows, cols = rows[cols >= 0], cols[cols >= 0]
    ends = np.searchsorted(rows, np.arange(len(texts) + 1))
    rng = np.random.default_rng(seed)
    p = np.concatenate([np.zeros((len(known), 1)), rng.normal(0, 0.02, (len(known), FACTORS))], axis=1)
    mean, square, step = np.zeros_like(p), np.zeros_like(p), 0
    for _ in range(epochs if len(known) else 0):
        order = rng.permutation(len(texts))
        for some in np.array_split(order, math.ceil(n / 256)):
            x = np.zeros((len(some), len(known)), np.float32)
            for k, i in enumerate(some):
                x[k, cols[ends[i] : ends[i + 1]]] = 1
            w, v = p[:, 0], p[:, 1:]
            inner = x @ v
            y = bias + x @ w + (inner**2 - x @ v**2).sum(1) / 2
            error = (1 / (1 + np.exp(-np.clip(y, -50, 50))) - labels[some]) / len(some)
            grad = np.concatenate([(x.T @ error)[:, None], x.T @ (error[:, None] * inner) - (x.T @ error)[:, None] * v], axis=1)
            grad += 1e-4 * p
            step += 1
            mean = 0.9 * mean + 0.1 * grad
            square = 0.99 * square + 0.01 * grad**2
            p = p - 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Machine(known, bias, p[:, 0], p[:, 1:])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, terms: int = TERMS) -> Machine:
    """Fit the model on at most `sample` documents with a label in `labels` (doc_id, toxic), chosen by a hash of doc_id.

    Rows with a null label are left out. Without labelled rows every text gets the score of a label rate of 0.001.
    """
    ship_package(docs.sparkSession)
    place = F.xxhash64(F.lit("sample"), F.col("doc_id"))
    chosen = labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    chosen = chosen.orderBy(place, "doc_id", "toxic").limit(sample)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text").mapInArrow(_term_lists, "label double, terms array<long>")
    table = rows.toArrow()
    lists = table["terms"].combine_chunks()
    texts = [np.asarray(t.values).view(U) for t in lists]
    return _fit(texts, np.asarray(table["label"], dtype=float), terms)


def score_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """doc_id and score (0 to 1) of every row of `docs`, from its whole text; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                n = len(bounds) - 1
                scores = machine.scores(*_terms(data, bounds), n)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), pa.array(scores)], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(texts.mapInArrow(score, "doc_id long, score double"), "toxicity-scores")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the fit, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
