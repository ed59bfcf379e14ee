"""Find documents with unusual text statistics by robust multivariate distances.

For each language and source, the minimum covariance determinant estimate describes the central
three quarters of the documents: starting from the medians, the documents nearest to the centre give
a new mean and covariance, and so on. Each step is two aggregations over a narrow table of
whole numbers, so that sums are exact and the same in every run. Documents far from the centre, by Mahalanobis
distance, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.store import stored
from monthwise.llm.text_hash import SPACE, Lane, slices, windows, words
from monthwise.session import ship_package

HASH = Lane(31)
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]

UNIT = 1000  # features are whole thousandths
#: Standard deviations, in feature units, below which a feature is taken to vary by chance.
LEAST_SPREAD = (0.6, 0.08, 0.02, 0.05, 0.08, 0.05)
FEATURES = [f"f{k}" for k in range(len(LEAST_SPREAD))]
CENTRAL = 0.75
#: Covariance of a normal sample over that of its central three quarters, in six dimensions.
CONSISTENCY = 1.33
STEPS = 4
FAR = 100.0  # squared distance; a normal sample of six features stays below 45, so only gross outliers go


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in slices(batch.column(-1)):
            n = len(bounds) - 1
            of = lambda at: np.bincount(np.searchsorted(bounds, at, "right") - 1, minlength=n)
            start, end, owner = words(data, bounds)
            prefix = HASH.prefix(data)
            hashes, at = windows(HASH.stretch(prefix, start, end), owner, 3)
            order = np.lexsort((hashes, owner[at]))
            same = (hashes[order][1:] == hashes[order][:-1]) & (owner[at][order][1:] == owner[at][order][:-1])
            twice = at[order[np.r_[same, False] | np.r_[False, same]]] if len(order) else at
            covered = np.zeros(len(start), bool)
            for k in range(3):
                covered[twice + k] = True

            breaks = data == 10
            first = np.unique(np.r_[bounds[:-1][np.diff(bounds) > 0], np.flatnonzero(breaks) + 1])
            first = first[first < len(data)]
            last = np.minimum(np.r_[first[1:], len(data)], bounds[np.searchsorted(bounds, first, "right")])
            last = last - breaks[last - 1]
            solid = np.r_[0, np.cumsum(~SPACE[data])]
            full = solid[last] > solid[first]
            first, last = first[full], last[full]
            text = np.searchsorted(bounds, first, "right") - 1
            line = HASH.stretch(prefix, first, last)
            order = np.lexsort((line, text))
            again = (line[order][1:] == line[order][:-1]) & (text[order][1:] == text[order][:-1])
            character = (data & 0xC0) != 0x80
            counts = [
                np.bincount(owner, minlength=n),
                of(np.flatnonzero(character & ~SPACE[data])),
                of(np.flatnonzero(SYMBOL[data])),
                np.bincount(text[order[1:]][again], minlength=n) if len(order) else np.zeros(n),
                np.bincount(owner[covered], minlength=n),
                np.bincount(text, minlength=n),
                of(np.flatnonzero((data >= 65) & (data <= 90))),
            ]
            keep = batch.slice(row, n)
            yield pa.RecordBatch.from_arrays(
                [*keep.columns[:-1], *(pa.array(c.astype(np.int64)) for c in counts)], [*keep.schema.names[:-1], *STATS]
            )


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and counts of every whole text: words (runs of characters other than ASCII white
    space), their characters, symbols (#*$%&|<>), repeated lines, words in repeated windows of three words,
    lines with a word, and capitals A-Z. A null text counts as empty."""
    ship_package(docs.sparkSession)
    counts = ", ".join(f"{s} long" for s in STATS)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), "text")
    return rows.mapInArrow(_count, f"doc_id long, lang string, source string, {counts}")


def _features() -> list[Column]:
    n = F.greatest("n_words", F.lit(1))
    lines = F.greatest("n_lines", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    values = [
        F.log1p("n_words"),
        F.log(chars / n),
        F.sqrt(F.col("n_symbols") / chars),
        F.col("n_dup_lines") / lines,
        F.col("n_repeat_words") / n,
        F.sqrt(F.col("n_capitals") / chars),
    ]
    return [F.round(v * UNIT).cast("long").alias(f) for v, f in zip(values, FEATURES)]


def _model(start: bool):
    """Centre and inverse covariance of each group, from medians or from sums over its central documents."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = len(FEATURES)
        least = np.diag(np.square(LEAST_SPREAD))
        for groups in batches:
            centres, inverses = [], []
            for g in groups.itertuples(index=False):
                if start:
                    q = np.array([list(m) for m in g.middle], dtype=float) / UNIT
                    centre, spread = q[:, 1], (q[:, 2] - q[:, 0]) / 1.349
                    cov = np.diag(spread**2)
                else:
                    centre = np.array([float(x) for x in g.sums]) / g.n / UNIT
                    cov = np.array([float(x) for x in g.products]).reshape(p, p) / g.n / UNIT**2
                    cov = (cov - np.outer(centre, centre)) * CONSISTENCY
                centres.append(centre)
                inverses.append(np.linalg.inv(cov + least).ravel())
            yield pd.DataFrame({"g_lang": groups["lang"], "g_source": groups["source"], "centre": centres, "inverse": inverses})

    return fit


MODEL = "g_lang string, g_source string, centre array<double>, inverse array<double>"


def _distances(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add the squared distance of each row to its group's centre, in hundredths."""
    p = len(FEATURES)
    off = [F.col(f) / UNIT - F.get("centre", F.lit(k)) for k, f in enumerate(FEATURES)]
    total = sum((off[a] * off[b] * F.get("inverse", F.lit(a * p + b)) for a in range(p) for b in range(p)), F.lit(0.0))
    same = F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source"))
    return rows.join(model, same).withColumn("distance", F.round(total * 100).cast("long")).drop(*model.columns)


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: int = 50, far: float = FAR) -> DataFrame:
    """Text statistics of every document, and whether it is kept.

    `base_failed` marks texts of fewer than `least_words` words, and those with more than `most_repeated`
    percent of their words in windows of three words that occur twice. `kept` is false for them and for documents whose
    squared distance from the centre of their language and source exceeds `far`. A null language or source is a group
    of its own. A group's estimate never assumes less spread than LEAST_SPREAD, so a group of a few
    documents, or of equal ones, rejects only what is far off. One row for each row of `docs`.
    """
    rows = stored(text_statistics(docs).select("*", *_features()), "text-statistics")
    rows = rows.withColumn("base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    sound = rows.filter("not base_failed")
    quartiles = F.array(*(F.percentile(f, F.lit([0.25, 0.5, 0.75])) for f in FEATURES)).alias("middle")
    model = stored(sound.groupBy("lang", "source").agg(quartiles).mapInPandas(_model(True), MODEL), "quality-model")
    for _ in range(STEPS):
        at = _distances(sound, model)
        # Distances take at most some thousand values here, which bounds the counts kept for the percentile.
        ring = F.round(F.log1p(F.col("distance") / 100) * 200).cast("long")
        limit = at.groupBy("lang", "source").agg(F.percentile(ring, F.lit(CENTRAL)).alias("limit"))
        limit = stored(limit.select(F.col("lang").alias("l"), F.col("source").alias("s"), "limit"), "quality-limits")
        near = at.join(limit, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))).filter(ring <= F.col("limit"))
        sums = near.groupBy("lang", "source").agg(
            F.count("*").alias("n"),
            F.array(*(F.sum(f) for f in FEATURES)).alias("sums"),
            F.array(*(F.sum(F.col(a) * F.col(b)) for a in FEATURES for b in FEATURES)).alias("products"),
        )
        model = stored(sums.mapInPandas(_model(False), MODEL), "quality-model")
    failed = rows.filter("base_failed").withColumn("distance", F.lit(None).cast("long"))
    kept = F.coalesce(F.col("distance") <= round(far * 100), F.lit(False))
    return _distances(sound, model).unionByName(failed).withColumn("kept", kept).drop(*FEATURES)
