"""Words of whole texts as 64-bit hashes, computed for a batch of documents at once.

A word is a longest run of bytes that are neither a space nor one of
``\\t \\n \\v \\f \\r``; A-Z count as a-z, all other characters as they are.
Every byte of every text is read; null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Texts are hashed in slices of about this many bytes, so that the work arrays stay in cache.
SLICE_BYTES = 1 << 18

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for many numbers far faster than ``np.unique``, which hashes them."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    return data + ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range of ``data``."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = data.astype(np.uint64)
    terms += np.uint64(1)
    terms *= up[: len(data)]
    np.cumsum(terms, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of documents ``first`` to ``first + len(counts) - 1`` of a batch."""

    first: int
    counts: np.ndarray  # words per document
    hashes: np.ndarray  # uint64, one per word, in text order
    starts: np.ndarray  # byte position of each word in ``data``
    ends: np.ndarray
    data: np.ndarray  # the hashed bytes

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), at


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole documents of about ``size`` bytes; a longer text is a run of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def words_of(texts: pa.Array) -> Iterator[Words]:
    """The hashed words of a column of texts, a slice of whole documents at a time."""
    data, offsets = text_buffers(texts)
    for i, j in slices(offsets):
        part = fold_case(data[offsets[i] : offsets[j]])
        at = offsets[i : j + 1] - offsets[i]
        inside = ~is_space(part)
        edge = np.zeros(len(part) + 1, bool)
        edge[at] = True
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1] | edge[1:-1]
        closes[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        counts = np.diff(np.searchsorted(starts, at))
        yield Words(i, counts, range_hashes(part, starts, ends), starts, ends, part)


class HashIndex:
    """Numbers distinct 64-bit keys 0, 1, 2, ... and finds the numbers of many keys at once."""

    def __init__(self, bits: int = 16):
        self.size = 0
        self._clear(bits)

    def _clear(self, bits: int) -> None:
        self._mask = np.int64((1 << bits) - 1)
        self._keys = np.zeros(1 << bits, np.uint64)  # 0: free
        self._numbers = np.zeros(1 << bits, np.int32)

    @staticmethod
    def _key(keys: np.ndarray) -> np.ndarray:
        return np.where(keys == 0, np.uint64(1), keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys not added."""
        keys = self._key(keys)
        at = keys.view(np.int64) & self._mask
        there = self._keys[at]
        hit = there == keys
        found = np.where(hit, self._numbers[at], np.int32(-1))
        left = np.flatnonzero(~hit & (there != 0))
        at = at[left]
        while len(left):
            at = at + 1 & self._mask
            there = self._keys[at]
            hit = there == keys[left]
            found[left[hit]] = self._numbers[at[hit]]
            on = ~hit & (there != 0)
            at, left = at[on], left[on]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Number further keys, each distinct and not added before, in the order given."""
        keys = self._key(keys)
        total = self.size + len(keys)
        if 2 * total > len(self._keys):
            old = self._keys != 0
            known, numbers = self._keys[old], self._numbers[old]
            self._clear(int(2 * total).bit_length())
            self._place(known, numbers)
        self._place(keys, np.arange(self.size, total, dtype=np.int32))
        self.size = total

    def _place(self, keys: np.ndarray, numbers: np.ndarray) -> None:
        at = keys.view(np.int64) & self._mask
        while len(keys):
            free = self._keys[at] == 0
            self._keys[at[free]] = keys[free]  # of several keys for one place the last stays
            stays = self._keys[at] == keys
            self._numbers[at[stays]] = numbers[stays]
            at, keys, numbers = at[~stays] + 1 & self._mask, keys[~stays], numbers[~stays]
