"""Benchmark decontamination: suffix arrays over the documents, searched for every passage of the benchmark."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.llm.tokens import ALPHANUMERIC, Lookup, mix, ranges, slices, words

_U = np.uint64

# Words in a passage that counts as copied.
WINDOW = 13
# The benchmark is searched in blocks of at most this many bytes of text, so tasks hold one at a time.
BLOCK_BYTES = 16 << 20


@dataclass
class Passages:
    """The passages of some benchmark items as rows of word numbers (from 1, padded with 0), and where they are from."""

    vocabulary: np.ndarray
    pairs: np.ndarray
    keys: np.ndarray
    length: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    names: list[str | None]


def _pairs(numbers: np.ndarray) -> np.ndarray:
    return mix(numbers[:-1].astype(_U) << _U(32) | numbers[1:].astype(_U))


def _key(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * numbers.shape[1]}").reshape(-1)


def passages(names: list[str | None], texts: list[str | None], window: int) -> Passages:
    found = words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    hashes = found.hashes()
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    pairs = np.unique(_pairs(numbers + 1))
    numbers = np.append(numbers + 1, np.zeros(window, np.int64))
    n = np.where(found.counts >= window, found.counts - window + 1, np.minimum(found.counts, 1))
    start = ranges(found.bounds[:-1], n)
    item = np.repeat(np.arange(len(names)), n)
    length = np.minimum(found.counts, window)[item]
    rows = numbers[start[:, None] + np.arange(window)] * (np.arange(window) < length[:, None])
    keys, which = np.unique(_key(rows), return_inverse=True)
    order = np.argsort(which, kind="stable")
    first = np.searchsorted(which[order], np.arange(len(keys) + 1))
    return Passages(
        vocabulary, pairs, keys, length[order][first[:-1]], first,
        item[order], (start - found.bounds[item])[order], names,
    )


def _search(hashes: np.ndarray, stop: np.ndarray, p: Passages, known: Lookup, pairs: Lookup, window: int):
    """Every occurrence of a passage: its number and the word where it begins.

    `stop` has the end of the text for each word. The suffix array holds the suffixes that can match at all:
    those whose neighbouring words also follow one another somewhere in the benchmark.
    """
    numbers = known(hashes) + 1
    follows = np.append((pairs(_pairs(numbers)) >= 0), False) & (np.arange(len(numbers)) + 1 < stop)
    breaks = np.flatnonzero(~follows)
    run = breaks[np.searchsorted(breaks, np.arange(len(numbers)))] - np.arange(len(numbers)) + 1
    suffix = np.flatnonzero((numbers > 0) & (run >= p.length.min()))
    if not len(suffix):
        return np.zeros(0, np.int64), suffix
    padded = np.append(numbers, np.zeros(window, numbers.dtype))
    rows = padded[suffix[:, None] + np.arange(window)] * (np.arange(window) < run[suffix, None])
    keys = _key(rows)
    order = np.argsort(keys, kind="stable")
    keys, suffix = keys[order], suffix[order]
    wanted = p.keys.view(">u4").reshape(-1, window)
    last = _key(np.where(np.arange(window) < p.length[:, None], wanted, 0xFFFFFFFF))
    low, high = np.searchsorted(keys, p.keys, "left"), np.searchsorted(keys, last, "right")
    return np.repeat(np.arange(len(low)), high - low), suffix[ranges(low, high - low)]


def _overlap(texts: pa.Array, blocks: list[Broadcast], window: int) -> pa.StructArray:
    found = words(texts, ALPHANUMERIC, lower=True)
    hashes, total = found.hashes(), len(found.start)
    text = np.repeat(np.arange(len(texts)), found.counts)
    stop = found.bounds[1:][text]
    step = np.zeros(total + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    longest = np.zeros(len(texts), np.int64)
    for block in blocks if total else ():
        p, known, pairs = block.value
        which, at = _search(hashes, stop, p, known, pairs, window)
        if not len(which):
            continue
        np.add.at(step, at, 1)
        np.add.at(step, at + p.length[which], -1)
        n = np.diff(p.first)[which]
        source = ranges(p.first[which], n)
        at, length = np.repeat(at, n), np.repeat(p.length[which], n)
        item, shift = p.item[source], p.place[source] - at
        order = np.lexsort((at, shift, item, text[at]))
        at, item, shift, length = at[order], item[order], shift[order], length[order]
        # Passages that follow one another in the text and in the item are one longer match.
        new = np.append(True, (np.diff(at) != 1) | (np.diff(shift) != 0) | (np.diff(item) != 0) | (np.diff(text[at]) != 0))
        begin = np.flatnonzero(new)
        match = np.diff(np.append(begin, len(at))) - 1 + length[begin]
        np.maximum.at(longest, text[at[begin]], match)
        for t, i in zip(text[at[begin]].tolist(), item[begin].tolist()):
            if p.names[i] is not None:
                items[t].add(p.names[i])
    hit = np.append(0, np.cumsum(np.cumsum(step[:-1]) > 0))
    return pa.StructArray.from_arrays(
        [
            pa.array(found.counts), pa.array(hit[found.bounds[1:]] - hit[found.bounds[:-1]]),
            pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(longest),
        ],
        names=["n_words", "n_hit", "items", "longest_match"],
    )


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int) -> list[Broadcast]:
    """The benchmark's passages in broadcast blocks; the driver holds the items of one block at a time."""
    out, names, texts, size = [], [], [], 0
    context = benchmark.sparkSession.sparkContext

    def close() -> None:
        p = passages(names, texts, window)
        if len(p.keys):
            out.append(context.broadcast((p, Lookup(p.vocabulary), Lookup(p.pairs))))

    for name, body in benchmark.select(F.col(item_id).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        names.append(name)
        texts.append(body)
        size += len(body)
        if size >= BLOCK_BYTES:
            close()
            names, texts, size = [], [], 0
    close()
    return out


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> Column:
    """A struct column `(n_words, n_hit, items, longest_match)` for `docs`.

    Words are runs of ASCII letters (in lower case), digits and characters outside ASCII. `n_hit` counts the
    words inside any run of `window` words that also stands in a benchmark item, `items` lists those items, sorted,
    and `longest_match` is the longest common run. An item of fewer words must occur as a whole. Null and
    empty texts, on either side, have no words. An item without id is searched for but not listed.
    """
    blocks = _blocks(benchmark, item_id, item_text, window)

    @F.arrow_udf("n_words long, n_hit long, items array<string>, longest_match long")
    def overlap(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in texts:
            yield pa.concat_arrays([_overlap(r["text"], blocks, window) for r in slices([pa.record_batch([array], names=["text"])])])

    return overlap(F.col(text))


def contaminated(overlap: Column) -> Column:
    """Whether a twentieth of a text's words or more comes from the benchmark."""
    return (overlap["n_hit"] > 0) & (20 * overlap["n_hit"] >= overlap["n_words"])
