"""Find stretches of text that repeat with a period, and fold each to its first period.

A run is a stretch of words in which words one period apart are identical, that
holds at least four periods and six words, and that no neighbouring word extends.

Texts become arrays of word numbers, and a suffix array sorts them by what
follows. Blocks of 2, 4, 8, ... words are laid over the texts. Where a block
lies in a run whose period is no longer than the block, its occurrences in the
window behind it form a progression, and the distance to the first is the
period. The occurrences of a block are a range of the suffix array, in which a
wavelet tree finds the next one; each distance found is then followed in both
directions to the ends of its stretch.

Words are what lies between white space (space, tab and line ends). Null texts
hold no words. Rows are judged alone, so repeated rows get equal results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.text_arrays import batches, strings

#: A run holds this many periods and words at least. Blocks are laid densely enough for four periods.
LEAST_PERIODS, LEAST_WORDS = 4, 6
RUN = "struct<start: int, length: int, period: int>"


def number_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts, with a number of its own before, between and after them; and where each text begins.

    Equal words get one number within a text and different numbers in different texts.
    """
    parts, begins, used, at = [np.array([-1])], [], 0, 1
    for i, words in enumerate(texts):
        numbers = defaultdict(count(used).__next__)
        parts += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.array([-2 - i])]
        begins.append(at)
        used, at = used + len(numbers), at + len(words) + 1
    return np.concatenate(parts), np.array(begins)


def sort_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and the blocks that occur again: start, length, and their range in the suffix array.

    Suffixes are sorted by their first word, then by twice as many words each
    time. Suffixes that agree so far are a range; later steps only reorder it.
    """
    suffixes = np.argsort(codes)
    slots, key = np.arange(len(codes)), codes[suffixes]
    place = np.empty(len(codes), np.int64)
    blocks, length = [], 1
    while True:
        first = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
        sizes = np.diff(first, append=len(key))
        low, size = np.repeat(slots[first], sizes), np.repeat(sizes, sizes)
        place[suffixes[slots]] = low
        slots, low, size = slots[size > 1], low[size > 1], size[size > 1]
        if not len(slots):
            return suffixes, np.concatenate(blocks, axis=1) if blocks else np.empty((4, 0), np.int64)
        start = suffixes[slots]
        if length > 1:
            laid = start % (length if length <= 8 else length // 2) == 0
            blocks.append(np.stack((start, np.full(len(start), length), low, low + size))[:, laid])
        key = low * len(codes) + place[start + length]
        order = np.argsort(key)
        suffixes[slots], key = start[order], key[order]
        length *= 2


class WaveletTree:
    """Finds the next greater value within a range of an array of distinct numbers from 0 on."""

    def __init__(self, values: np.ndarray):
        self.bits = range(max(1, int(len(values)).bit_length()) - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate(([0], np.cumsum(~one))))
            values = np.concatenate((values[~one], values[one]))

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest number above `value` in places low to high (excluded), or -1."""
        rank = np.zeros(len(low), np.int64)
        a, b = low, high
        for bit, zeros in zip(self.bits, self.zeros):
            one = (value + 1) >> bit & 1 == 1
            za, zb = zeros[a], zeros[b]
            rank += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        exists = rank < high - low
        found = np.zeros(len(low), np.int64)
        a, b = low, high
        for bit, zeros in zip(self.bits, self.zeros):
            za, zb = zeros[a], zeros[b]
            one = rank >= zb - za
            rank -= np.where(one, zb - za, 0)
            found += one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        return np.where(exists, found, -1)


def stretch(codes: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around `at` whose words equal those one period on; the numbers between texts end it."""
    step, end = 64, at
    while True:
        part = codes[end : min(end + step, len(codes) - period)]
        differs = part != codes[end + period : end + period + len(part)]
        if differs.any():
            end += int(differs.argmax()) + period
            break
        end, step = end + len(part), 2 * step
    step, start = 64, at
    while True:
        low = max(0, start - step)
        differs = codes[low:start] != codes[low + period : start + period]
        if differs.any():
            return start - int(differs[::-1].argmax()), end
        start, step = low, 2 * step


def find_runs(texts: list[list[bytes]]) -> Iterator[list[tuple[int, int, int]]]:
    """(start, length, period) of every run of each text, by start, then period."""
    codes, begins = number_words(texts)
    suffixes, (start, length, low, high) = sort_suffixes(codes)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if len(start):
        distance = WaveletTree(suffixes).successor(low, high, start) - start
        found = (distance > 0) & (distance <= length)
        known = end = -1
        for period, at in sorted(set(zip(distance[found].tolist(), start[found].tolist()))):
            if period == known and at < end:
                continue  # within the last stretch
            first, end = stretch(codes, at, period)
            known = period
            if end - first >= max(LEAST_WORDS, LEAST_PERIODS * period):
                text = int(np.searchsorted(begins, first, side="right")) - 1
                runs[text].append((first - int(begins[text]), end - first, period))
    return map(sorted, runs)


def fold(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by a space, without those that a run repeats."""
    if runs:
        inside = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            inside[start + period] += 1
            inside[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(inside[:-1]) == 0)]
    return b" ".join(words)


def fold_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with `runs`, an array of (start, length, period) in words, and `folded`, the text without repeats.

    Columns of those names are replaced.
    """

    def scan(texts: pa.Array) -> pa.Array:
        runs, folded = [], []
        for batch in batches(strings(texts)):
            words = [text.encode("utf-8").split() for text in batch]
            for text, found in zip(words, find_runs(words)):
                runs.append(found)
                folded.append(fold(text, found))
        sizes = np.concatenate(([0], np.cumsum([len(r) for r in runs]))).astype(np.int32)
        flat = np.array([run for found in runs for run in found], np.int32).reshape(-1, 3)
        parts = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(sizes), parts), pa.array(folded, pa.string())], ["runs", "folded"])

    both = F.arrow_udf(scan, f"runs array<{RUN}>, folded string")(F.col(text_col))
    return docs.withColumns({"runs": both["runs"], "folded": both["folded"]})
