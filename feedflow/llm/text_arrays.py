"""Texts as flat code-point arrays, so that token work is whole-array arithmetic.

A batch of texts becomes one array of code points with a gap between texts.
A span's hash is a difference of prefix sums of a polynomial in an odd base:
modulo 2**64 the base has an inverse, so every span hashes alike wherever it
stands, and all spans of a batch are hashed at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Characters handled at once; bounds a worker's memory unless one text is longer.
BATCH_CHARS = 1 << 19

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 ... base**(size-1) modulo 2**64; the table grows by doubling and is kept."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 20), base, dtype=U64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (two multiply-shift steps)."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


class TextBatch:
    """Code points of several texts; text i covers starts[i] to ends[i], with a one-character gap after it."""

    def __init__(self, texts: list[str], fold_case: bool = False):
        self.joined = "\n".join(texts) + "\n"
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), dtype=np.uint32)
        if fold_case:
            self.codes = np.where(self.codes < len(SMALL), SMALL[np.minimum(self.codes, len(SMALL) - 1)], self.codes)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self._sums: np.ndarray | None = None

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's characters."""
        if self._sums is None:
            self._sums = np.zeros(len(self.codes) + 1, dtype=U64)
            np.cumsum((self.codes + np.uint32(1)) * _power_table(BASE, len(self.codes)), out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * _power_table(INVERSE, len(self.codes) + 1)[start])

    def of(self, table: np.ndarray) -> np.ndarray:
        """Each character's entry in a table by code point; those past its end share the last entry."""
        return table[np.minimum(self.codes, len(table) - 1)]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, text index) of every run of characters for which `inside` holds; gaps end a run."""
        inside = inside.copy()
        inside[self.ends] = False
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        start, end = edges[::2], edges[1::2]
        return start, end, np.searchsorted(self.ends, start)


#: By code point, up to the last white space: white space, letter or digit, capital. Later characters count as letters.
POINTS = [chr(c) for c in range(0x3002)]
SPACE = np.array([c.isspace() for c in POINTS])
WORD = np.array([c.isalnum() for c in POINTS[:-1]] + [True])
CAPITAL = np.array([c.isupper() for c in POINTS])
#: The small letter of each code point, where it is a single one.
SMALL = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in POINTS], dtype=np.uint32)


def strings(texts: pa.Array) -> Iterator[str]:
    """The texts of a column one at a time, null as the empty text; a whole column of strings would be large."""
    return (text.as_py() or "" for text in texts)


def batches(texts: Iterable[str], limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Cut texts into consecutive runs of about `limit` characters; a longer text stands alone."""
    run: list[str] = []
    size = 0
    for text in texts:
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield run


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end: each item's group, and its place in the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)
