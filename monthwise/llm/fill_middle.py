"""Rearrange documents for fill-in-the-middle training, cut between words or lines.

Every byte of a text belongs to one of five classes. A wavelet matrix over the classes answers how many bytes of
a class lie before any position. Sums of these ranks count characters, words or lines, and
bisection on such a count finds the place of a cut, for all texts of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.text_hash import slices, words
from monthwise.session import ship_package

# Classes of bytes: inside a character; a character; a line feed; the last byte of a word, inside a character or not.
INSIDE, CHARACTER, LINE_FEED, WORD_INSIDE, WORD_CHARACTER = range(5)
CHARACTERS = (CHARACTER, LINE_FEED, WORD_CHARACTER)
UNITS = {"word": (WORD_INSIDE, WORD_CHARACTER), "line": (LINE_FEED,)}
LEVELS = 3
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

MADE = "doc_id long, n_units long, form string, output string, prefix_chars long, middle_chars long"


class WaveletMatrix:
    """Ranks of small numbers: for each bit, from the highest, the numbers are parted by it, zeros first."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(LEVELS)):
            ones = (values >> bit & 1).astype(bool)
            packed = np.zeros((len(ones) // 64 + 1) * 8, np.uint8)
            packed[: (len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            packed = packed.view("<u8")
            before = np.zeros(len(packed), np.int64)
            np.cumsum(np.bitwise_count(packed[:-1]), out=before[1:])
            self.levels.append((bit, packed, before, len(ones) - np.count_nonzero(ones)))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How many of the first `at` numbers equal `value`."""
        at = np.append(at, 0)
        for bit, packed, before, zeros in self.levels:
            mask = (np.uint64(1) << (at % 64).astype(np.uint64)) - np.uint64(1)
            ones = before[at // 64] + np.bitwise_count(packed[at // 64] & mask)
            at = zeros + ones if value >> bit & 1 else at - ones
        return at[:-1] - at[-1]


class Cuts:
    """Counts of characters and units, and the places of cuts, in texts that lie one after the other."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, unit: str):
        inside = data & 0xC0 == 0x80
        classes = np.where(inside, INSIDE, np.where(data == 0x0A, LINE_FEED, CHARACTER)).astype(np.uint8)
        last = words(data, bounds)[1] - 1
        classes[last] = np.where(inside[last], WORD_INSIDE, WORD_CHARACTER)
        self.ranks, self.unit = WaveletMatrix(classes), UNITS[unit]
        self.start, self.end = bounds[:-1], bounds[1:]
        self.before = self._count(self.unit, self.start)
        closed = np.isin(classes[self.end[self.end > self.start] - 1], self.unit)
        self.units = self._count(self.unit, self.end) - self.before
        self.units[self.end > self.start] += ~closed  # what follows the last boundary is a unit too

    def _count(self, classes: tuple[int, ...], at: np.ndarray) -> np.ndarray:
        return sum(self.ranks.rank(c, at) for c in classes)

    def characters(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._count(CHARACTERS, end) - self._count(CHARACTERS, start)

    def after(self, n: np.ndarray) -> np.ndarray:
        """Where the first `n` units of each text end."""
        low, high = self.start.copy(), self.end.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self._count(self.unit, middle) - self.before >= n
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low


def _rearrange(unit: str):
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                part = batch.slice(row, len(bounds) - 1)
                form = part.column(2).to_pylist()
                cuts = Cuts(data, bounds, unit)
                one, two = (part.column(c).to_numpy() % (cuts.units + 1) for c in (3, 4))
                first, second = cuts.after(np.minimum(one, two)), cuts.after(np.maximum(one, two))
                moved = pa.array([f == "plain" for f in form])
                raw, out = data.tobytes(), []
                for f, a, b, c, d in zip(form, *(x.tolist() for x in (cuts.start, first, second, cuts.end))):
                    prefix, middle, suffix = raw[a:b], raw[b:c], raw[c:d]
                    if f == "psm":
                        out.append(b"".join([marks[0], prefix, marks[1], suffix, marks[2], middle]))
                    elif f == "spm":
                        out.append(b"".join([marks[1], suffix, marks[0], prefix, marks[2], middle]))
                    else:
                        out.append(raw[a:d])
                sizes = [cuts.characters(cuts.start, first), cuts.characters(first, second)]
                none = pa.scalar(None, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(cuts.units), part.column(2), pa.array(out, pa.string())]
                    + [pa.compute.if_else(moved, none, pa.array(s)) for s in sizes],
                    ["doc_id", "n_units", "form", "output", "prefix_chars", "middle_chars"],
                )

    return rearrange


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, unit: str = "word", seed: int = 42) -> DataFrame:
    """Move the middle of `percent` of all documents to their end, with marks that tell the parts.

    Two cuts, drawn from a hash of `seed` and doc_id, part a text into prefix, middle and suffix. They lie after a
    whole number of units: words with the white space before them, or lines; what is left at the end is a
    unit too. `form` is "psm" (prefix, suffix, middle), "spm" (suffix first, `suffix_first` percent of
    the moved ones) or "plain" for texts that stay as they are; so do empty ones and those that hold a mark.

    Returns one row per row of `docs`: doc_id, n_units, form, output, prefix_chars and middle_chars (null if plain).
    A null text is empty. Rows that share a doc_id draw the same numbers, and so do rows without one.
    """
    ship_package(docs.sparkSession)
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    stays = (F.coalesce("text", F.lit("")) == "") | F.col("text").rlike("<[PSM]>") | (draw(2) % 100 >= percent)
    form = F.when(stays, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", form.alias("form"), draw(0).alias("one"), draw(1).alias("two"))
    return rows.mapInArrow(_rearrange(unit), MADE)


def restored(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` had before it, from its output and form."""
    middle = F.substring_index(output, MIDDLE, -1)
    head = F.substring_index(output, MIDDLE, 1)
    return (
        F.when(form == "psm", F.concat(F.substr(F.substring_index(head, SUFFIX, 1), F.lit(4)), middle, F.substring_index(head, SUFFIX, -1)))
        .when(form == "spm", F.concat(F.substring_index(head, PREFIX, -1), middle, F.substr(F.substring_index(head, PREFIX, 1), F.lit(4))))
        .otherwise(output)
    )
