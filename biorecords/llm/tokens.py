"""Vectorised text handling for Arrow batches: words, their hashes, and hashes of runs of words.

All texts of a slice are handled as one byte array, so no Python loop touches single words. A run's
hash is a polynomial over 64-bit words taken from prefix sums, so any run costs the same to hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes; one text is never cut.
SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, _U), _BASE_INVERSE: np.ones(1, _U)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


BYTES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bytes that words consist of. Bytes from 128 on belong to letters and signs outside ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
NOT_NEWLINE = np.arange(256) != 10
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES * 2), base, _U)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


class Runs:
    """Hashes of runs of consecutive items, each from two prefix sums."""

    def __init__(self, items: np.ndarray):
        self.sums = np.zeros(len(items) + 1, _U)
        np.cumsum(items * _power(_BASE, len(items)), out=self.sums[1:])
        self.inverse = _power(_BASE_INVERSE, len(items) + 1)

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[start])


@dataclass
class Words:
    """Words of several texts: the words of text i are those from `bounds[i]` to `bounds[i + 1]`."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return Runs(BYTES[self.data]).hashes(self.start, self.stop)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins and ends in it; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(values if values is not None else b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words(texts: pa.Array, inside: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Maximal runs of `inside` bytes in each text; a null text has none."""
    data, offsets = raw_bytes(texts)
    if lower:
        data = _LOWER[data]
    within = np.zeros(len(data) + 2, bool)
    within[1:-1] = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(within[1:] & (edge | ~within[:-1]))
    stop = np.flatnonzero(within[:-1] & (edge | ~within[1:]))
    return Words(data, start, stop, np.searchsorted(start, offsets))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of about SLICE_BYTES of text, one row at least."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        number = np.cumsum(size, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """`start[i], start[i] + 1, ...` with `count[i]` values for each i, one after the other."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + count, count)


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's longs."""
    return pa.array(x.view(np.int64))


class Lookup:
    """Positions of 64-bit keys in a fixed array of distinct keys, by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.mask = _U((1 << max(4, int(len(keys) * 2).bit_length())) - 1)
        self.keys = np.zeros(int(self.mask) + 1, _U)
        self.at = np.full(int(self.mask) + 1, -1, np.int32)
        left = np.arange(len(keys), dtype=np.int32)
        slot = keys & self.mask
        while len(left):
            free = self.at[slot] < 0
            self.at[slot[free]] = left[free]
            placed = self.at[slot] == left
            self.keys[slot[placed]] = keys[left[placed]]
            left, slot = left[~placed], (slot[~placed] + _U(1)) & self.mask

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        slot = keys & self.mask
        found = self.at[slot]
        left = np.flatnonzero((found >= 0) & (self.keys[slot] != keys))
        while len(left):
            slot[left] = (slot[left] + _U(1)) & self.mask
            found[left] = self.at[slot[left]]
            left = left[(found[left] >= 0) & (self.keys[slot[left]] != keys[left])]
        return found
