"""Byte-level BPE encoding and decoding with a published rank file.

Encoding is a two-tier lookup. Pre-tokens are found by array arithmetic, and
a minimal perfect hash over the vocabulary resolves all pre-tokens that are
whole entries at once; a hit counts only if its characters are equal. The
rest are merged pair by pair with a heap over linked bytes, lowest rank
first, and remembered by the worker.

Null texts count as empty and give no ids. Rows never interact, so repeated
rows, ties and extra columns pass through unchanged. Null or unknown ids
decode to no bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.llm.text_arrays import U64, TextBatch, batches, mix, spread, strings

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Ends that stay one pre-token with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Merged pre-tokens that a worker gathers before it forgets those not seen since it last did.
REMEMBERED = 220_000
#: Ids decoded in one step, unless one list is longer.
DECODED_AT_ONCE = 200_000
#: Displacements that the perfect hash tests in one step.
TRIED_AT_ONCE = 64


@cache
def character_classes() -> np.ndarray:
    """Class of every code point, as the tokenizer library's own regular expressions see it.

    Unicode adds letters every year, so the table is asked for, not derived
    from whichever Unicode version this Python has.
    """
    single_bytes = {bytes([b]): b for b in range(256)}
    points = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        probe = tiktoken.Encoding("probe", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(probe.encode_ordinary(points)).decode("utf-8")
        table[np.frombuffer(found.encode("utf-32-le"), dtype=np.uint32)] = kind
    return table


def pre_tokens(batch: TextBatch, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every pre-token, as the usual byte-level split pattern finds them.

    A pre-token is a run of letters, of numbers or of other signs, with one
    plain space before it if there is one; an apostrophe with a contraction;
    or white space, whose last character is left to what follows it.
    """
    codes = batch.codes
    kind = classes[codes]
    gap = np.zeros(len(codes) + 2, dtype=bool)
    gap[batch.ends + 1] = True
    gap[0] = gap[-1] = True
    before_gap, here_gap, after_gap = gap[:-2], gap[1:-1], gap[2:]
    space = (kind == SPACE) & ~here_gap
    changed = np.diff(kind, prepend=255) != 0
    space_before = np.concatenate(([False], space[:-1]))
    last_space = space & ~np.concatenate((space[1:], [False])) & ~after_gap
    bound = space_before & (np.concatenate(([0], codes[:-1])) == 32)
    first = before_gap | here_gap | np.where(space, ~space_before | last_space, (changed | space_before) & ~bound)
    for at in np.flatnonzero((codes == 39) & first):
        for ending in CONTRACTIONS:
            stop = at + 1 + len(ending)
            if batch.joined.startswith(ending, at + 1) and not here_gap[at + 1 : stop].any():
                first[at + 1 : stop] = False
                first[stop] = first[stop] or kind[stop] == LETTER
                break
    start = np.flatnonzero(first)
    end = np.append(start[1:], len(codes))
    real = ~here_gap[start]
    return start[real], end[real]


class PerfectHash:
    """A minimal perfect hash: n distinct 64-bit keys to the slots 0 ... n-1.

    Keys fall into small buckets. From the largest bucket on, each takes the
    first displacement that sends its keys to free slots; buckets of one key
    name their slot directly, as a negative displacement.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.displacement = np.zeros(max(1, self.size // 3), dtype=np.int64)
        bucket = self._bucket(keys)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if self.size else []
        taken = np.zeros(self.size, dtype=bool)
        for group in sorted((g for g in groups if len(g) > 1), key=len, reverse=True):
            shifts = np.arange(TRIED_AT_ONCE)
            while True:
                slots = np.sort(self._displaced(keys[group], shifts[:, None]), axis=1)
                fits = ~taken[slots].any(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1)
                if fits.any():
                    break
                shifts += TRIED_AT_ONCE
            best = fits.argmax()
            taken[slots[best]] = True
            self.displacement[bucket[group[0]]] = shifts[best]
        singles = np.array([g[0] for g in groups if len(g) == 1], dtype=np.int64)
        self.displacement[bucket[singles]] = -1 - np.flatnonzero(~taken)[: len(singles)]

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys % U64(len(self.displacement))).astype(np.int64)

    def _displaced(self, keys: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (mix(keys + shift.astype(U64) * U64(0xA0761D6478BD642F)) % U64(max(1, self.size))).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; keys outside the set get the slot of some other key."""
        shift = self.displacement[self._bucket(keys)]
        return np.where(shift < 0, -1 - shift, self._displaced(keys, np.maximum(shift, 0)))


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: join the adjacent parts of lowest rank, leftmost first, until none can be joined.

    Parts are linked by their first bytes. A heap entry holds a pair's rank
    above the place of its left part; it is stale if that pair's rank has changed.
    """
    size = len(piece)
    rank_of = ranks.get
    following = list(range(1, size + 1))
    previous = list(range(-1, size))
    rank = [rank_of(piece[i : i + 2], -1) for i in range(size - 1)]
    rank.append(-1)
    heap = [(r << 32) + i for i, r in enumerate(rank) if r >= 0]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        left = entry & 0xFFFFFFFF
        if rank[left] != entry >> 32:
            continue
        right = following[left]
        after = following[left] = following[right]
        rank[right] = -1
        if after < size:
            previous[after] = left
            rank[left] = r = rank_of(piece[left : following[after]], -1)
            if r >= 0:
                heappush(heap, (r << 32) + left)
        else:
            rank[left] = -1
        before = previous[left]
        if before >= 0:
            rank[before] = r = rank_of(piece[before:after], -1)
            if r >= 0:
                heappush(heap, (r << 32) + before)
    ids, left = [], 0
    while left < size:
        ids.append(ranks[piece[left : following[left]]])
        left = following[left]
    return ids


class Vocabulary:
    """The tokens of a rank file, laid out for whole-array lookups both ways."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.classes = character_classes()
        self.name = f"{path}:{len(self.ranks)}:{os.path.getsize(path)}"
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.byte_count = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        self.byte_start = np.cumsum(self.byte_count) - self.byte_count
        self.all_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        whole = {}
        for token, rank in self.ranks.items():
            try:
                whole[token.decode("utf-8")] = rank
            except UnicodeDecodeError:
                pass  # part of a character: no text holds it as a pre-token
        batch = TextBatch(list(whole))
        keys, kept = np.unique(batch.span_hash(batch.starts, batch.ends), return_index=True)
        self.hash = PerfectHash(keys)
        entry = np.empty(len(keys), dtype=np.int64)
        entry[self.hash.slots(keys)] = kept
        self.codes = batch.codes
        self.code_start, self.code_count = batch.starts[entry], (batch.ends - batch.starts)[entry]
        self.slot_rank = np.fromiter(whole.values(), dtype=np.int32, count=len(whole))[entry]

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and the number of ids of each text."""
        parts = [self._encode_batch(TextBatch(run)) for run in batches(texts)]
        if not parts:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _encode_batch(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        start, end = pre_tokens(batch, self.classes)
        hashes = batch.span_hash(start, end)
        slot = self.hash.slots(hashes)
        hit = self.code_count[slot] == end - start
        token, place = spread(np.where(hit, end - start, 0))
        wrong = batch.codes[start[token] + place] != self.codes[self.code_start[slot][token] + place]
        hit[token[wrong]] = False
        missed = np.flatnonzero(~hit)
        _, sample, alike = np.unique(hashes[missed], return_index=True, return_inverse=True)
        merged = self._merge_all(batch.joined, start[missed[sample]].tolist(), end[missed[sample]].tolist())
        sizes = np.fromiter(map(len, merged), dtype=np.int64, count=len(merged)) // 4
        count = np.ones(len(start), dtype=np.int64)
        count[missed] = sizes[alike]
        first = np.cumsum(count) - count
        ids = np.empty(int(count.sum()), dtype=np.int32)
        ids[first[hit]] = self.slot_rank[slot[hit]]
        token, place = spread(count[missed])
        packed = np.frombuffer(b"".join(merged), dtype=np.int32)
        ids[first[missed][token] + place] = packed[(np.cumsum(sizes) - sizes)[alike][token] + place]
        total = np.concatenate(([0], np.cumsum(count)))
        return ids, total[np.searchsorted(start, batch.ends)] - total[np.searchsorted(start, batch.starts)]

    def _merge_all(self, joined: str, start: list[int], end: list[int]) -> list[bytes]:
        """The ids of each missed pre-token as packed 32-bit integers, remembered between batches."""
        recent, older = _merged.get(self.name, ({}, {}))
        if len(recent) > REMEMBERED:
            recent, older = {}, recent
        _merged[self.name] = recent, older
        out = []
        for a, b in zip(start, end):
            piece = joined[a:b]
            ids = recent.get(piece)
            if ids is None:
                ids = older.get(piece) or np.array(merge_pairs(piece.encode("utf-8"), self.ranks), np.int32).tobytes()
                recent[piece] = ids
            out.append(ids)
        return out

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All bytes of the id lists end to end, and the number of bytes of each list."""
        known = (ids >= 0) & (ids < len(self.byte_count))
        ids = np.where(known, ids, 0)
        sizes = np.where(known, self.byte_count[ids], 0)
        token, place = spread(sizes)
        total = np.concatenate(([0], np.cumsum(sizes)))
        ends = np.cumsum(counts)
        return self.all_bytes[self.byte_start[ids][token] + place], total[ends] - total[ends - counts]


_merged: dict[str, tuple[dict[str, bytes], dict[str, bytes]]] = {}


def _offsets(counts: np.ndarray) -> pa.Buffer:
    return pa.py_buffer(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))


def _id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.Array.from_buffers(pa.int32(), len(counts) + 1, [None, _offsets(counts)]), pa.array(ids))


def _decoded(ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    """The bytes of each id list, decoded in steps of bounded size."""
    ends = np.cumsum(counts)
    data, sizes, low = [np.empty(0, np.uint8)], [np.empty(0, np.int64)], 0
    while low < len(counts):
        done = ends[low] - counts[low]
        high = max(low + 1, int(np.searchsorted(ends, done + DECODED_AT_ONCE, side="right")))
        chunk, size = vocabulary.decode(ids[done : ends[high - 1]], counts[low:high])
        data.append(chunk)
        sizes.append(size)
        low = high
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, _offsets(np.concatenate(sizes)), pa.py_buffer(np.concatenate(data))])


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that each list of ids stands for."""

    def bytes_of(lists: pa.Array) -> pa.Array:
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        return _decoded(lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False), counts, vocabulary)

    return F.arrow_udf(bytes_of, "binary")(ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """All columns of `docs`, with `token_ids` and the `decoded` bytes; columns of those names are replaced.

    One function returns both: as two, the second would encode every text anew.
    """

    def coded(texts: pa.Array) -> pa.Array:
        ids, counts = vocabulary.encode(strings(texts))
        return pa.StructArray.from_arrays([_id_lists(ids, counts), _decoded(ids, counts, vocabulary)], ["token_ids", "decoded"])

    both = F.arrow_udf(coded, "token_ids array<int>, decoded binary")(F.col(text_col))
    return docs.withColumns({"token_ids": both["token_ids"], "decoded": both["decoded"]})
