"""SuperMinHash signatures of word-shingle sets, and the exact sets themselves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from biorecords.llm.tokens import Runs, mix, ranges, words

_U = np.uint64

# Slots in a signature. A prime, so that `a * level + b` runs through every slot once.
SLOTS = 97


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, text after text; and where each text's begin.

    A text of fewer than `size` words has its whole sequence as one shingle; one without words has none.
    """
    found = words(texts, lower=True)
    counts, start = found.counts, found.bounds[:-1]
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = ranges(start, n)
    length = np.repeat(np.minimum(counts, size), n)
    hashes = Runs(found.hashes()).hashes(first, first + length)
    ends = np.cumsum(n)
    sets = [np.unique(hashes[b - a : b]) for a, b in zip(n, ends)]
    bounds = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=bounds[1:])
    return (np.concatenate(sets) if sets else hashes), bounds


def superminhash(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of SLOTS values for each set.

    Each element ranks all slots by a permutation of its own and offers slot number `rank` the value
    `rank + fraction`; a slot keeps the smallest offer. Ranks are served one after the other, and a set is
    done as soon as all its slots hold smaller values than the next rank could offer.
    """
    n = len(bounds) - 1
    signature = np.full((n, SLOTS), np.iinfo(np.uint64).max, _U)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    step = mix(elements ^ _U(0x5851F42D4C957F2D)) % _U(SLOTS - 1) + _U(1)
    slot = mix(elements ^ _U(0x14057B7EF767814F)) % _U(SLOTS)
    flat = signature.reshape(-1)
    for rank in range(SLOTS):
        if not len(elements):
            break
        value = (mix(elements + _U(rank)) >> _U(32)) | _U(rank << 32)
        np.minimum.at(flat, owner * SLOTS + slot.astype(np.int64), value)
        open_sets = signature.max(axis=1) >= _U((rank + 1) << 32)
        left = open_sets[owner]
        elements, owner, step, slot = elements[left], owner[left], step[left], slot[left]
        slot = (slot + step) % _U(SLOTS)
    return signature


def band_hashes(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of `rows` slots; equal bands of two sets at the same place have equal hashes."""
    bands = SLOTS // rows
    out = np.tile(np.arange(bands, dtype=_U), (len(signature), 1))
    for r in range(rows):
        out = mix(out + mix(signature[:, r : bands * rows : rows]))
    return out
