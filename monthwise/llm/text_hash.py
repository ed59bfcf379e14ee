"""Vectorised word splitting and substring hashing over the UTF-8 bytes of many texts at once.

A slice is a run of texts that lie one after the other in one byte buffer.
Every byte value is mapped to a random 64-bit number and the numbers are summed
with growing powers of an odd base, so that the hash of any stretch of the
buffer comes from two prefix sums, however long the stretch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = x ^ (x >> U(30))
    x = x * U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U(27))
    x = x * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


class Powers:
    """Growing powers of the base and of its inverse, shared by all hash functions."""

    base = 0x5851F42D4C957F2D
    up = down = np.ones(1, U)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) <= n:
            size = max(n + 1, SLICE_BYTES + 1)
            up, down = np.full(size, cls.base, U), np.full(size, pow(cls.base, -1, 2**64), U)
            up[0] = down[0] = 1
            cls.up, cls.down = np.cumprod(up, dtype=U), np.cumprod(down, dtype=U)


class Lane:
    """One independent hash function for stretches of a buffer."""

    def __init__(self, seed: int):
        self.table = np.random.default_rng(seed).integers(0, 2**64, 256, dtype=U)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        Powers.reach(len(data))
        sums = np.zeros(len(data) + 1, U)
        np.cumsum(self.table[data] * Powers.up[: len(data)], out=sums[1:])
        return sums

    def stretch(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end], one for each pair of positions."""
        return mix((prefix[end] - prefix[start]) * Powers.down[start] + (end - start).astype(U))


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of runs of texts of about `limit` bytes; bounds has one entry more than the run has texts.

    A null text counts as empty. A text longer than `limit` has a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, n)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word: a run of bytes other than space, tab, line feed, VT, FF and CR."""
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:] = ~solid[:-1]
    after[:-1] = ~solid[1:]
    start = np.flatnonzero(solid & (before | edge[:-1]))
    end = np.flatnonzero(solid & (after | edge[1:])) + 1
    return start, end, np.searchsorted(bounds, start, "right") - 1


def windows(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of `size` words that lies in one text, and the number of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U), np.zeros(0, np.int64)
    at = np.flatnonzero(owner[:n] == owner[size - 1 :])
    out = hashes[at]
    for k in range(1, size):
        out = out * U(0x9E3779B97F4A7C15) + hashes[at + k]
    return mix(out), at
