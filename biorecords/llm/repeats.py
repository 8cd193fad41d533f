"""Seed and extend: long runs of items (words or lines) that documents share.

Winnowing picks the smallest of every `window - seed + 1` neighbouring seed hashes, so any run of `window`
items holds a picked seed, and equal runs pick the same one. Seeds that occur once are dropped at once. The
rest are joined and extended both ways: first by the whole stretch of windows that picked the seed, which
settles copies, then window by window, for one document of each distinct stretch only. No step forms pairs of
documents, so a passage in a third of all documents costs no more than its own length each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.llm.storage import stored
from biorecords.llm.tokens import Runs, mix, ranges, signed, slices, words

_U = np.uint64


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of `width` values, the index of its smallest, the leftmost of equals."""
    at, size = np.arange(len(values)), 1
    while size < width and len(values):
        step = min(size, width - size)
        take = values[:-step] <= values[step:]
        at = np.where(take, at[:-step], at[step:])
        values = np.where(take, values[:-step], values[step:])
        size += step
    return at


def _seeds(inside: np.ndarray, window: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found = words(rows["text"], inside)
            if len(found.start) < window:
                continue
            items = found.hashes()
            runs = Runs(items)
            first = np.arange(len(items) - seed + 1)
            seeds = runs.hashes(first, first + seed)
            picked = leftmost_minima(seeds, window - seed + 1)
            start = ranges(found.bounds[:-1], np.maximum(found.counts - window + 1, 0))
            if not len(start):
                continue
            picked = picked[start]
            new = np.flatnonzero(np.append(True, (np.diff(picked) != 0) | (np.diff(start) != 1)))
            last = np.append(new[1:], len(start)) - 1
            begin, end = start[new], start[last]
            stretch = mix(runs.hashes(begin, end + window) + (picked[new] - begin).astype(_U))
            text = np.searchsorted(found.bounds, begin, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"].take(pa.array(text)),
                    rows["text_hash"].take(pa.array(text)),
                    signed(seeds[picked[new]]),
                    signed(stretch),
                    pa.array((begin - found.bounds[text]).astype(np.int32)),
                    pa.array((end - begin + 1).astype(np.int32)),
                ],
                names=["doc_id", "text_hash", "seed", "stretch", "start", "n"],
            )

    return run


def _windows(inside: np.ndarray, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found = words(rows["text"], inside)
            runs = Runs(found.hashes())
            asked = rows["asked"]
            spans = asked.flatten()
            text = np.repeat(np.arange(len(asked)), np.diff(asked.offsets.to_numpy()))
            n = spans.field("n").to_numpy().astype(np.int64)
            place = ranges(spans.field("start").to_numpy().astype(np.int64), n)
            text = np.repeat(text, n)
            begin = found.bounds[text] + place
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"].take(pa.array(text)),
                    rows["text_hash"].take(pa.array(text)),
                    signed(runs.hashes(begin, begin + window)),
                    pa.array(place.astype(np.int32)),
                ],
                names=["doc_id", "text_hash", "hash", "start"],
            )

    return run


def keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """`(doc_id, text, text_hash)`; the hash tells rows apart that repeat a doc_id with another text."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))


def repeated_windows(docs: DataFrame, inside: np.ndarray, window: int, seed: int, within: bool) -> DataFrame:
    """Windows of `window` items that also start earlier: `(doc_id, text_hash, spans)` with an array of
    `(start, n)`, each naming the first items of `n` neighbouring windows.

    `docs` comes from `keyed`; items are runs of `inside` bytes. Earlier means in a document with a smaller
    doc_id or, if `within`, also further up in the same one. Rows without a doc_id take no part.
    """
    docs = docs.where("doc_id IS NOT NULL")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def place() -> Column:
        return F.struct("doc_id", "start") if within else F.col("doc_id")

    key = f"doc_id {id_type}, text_hash long"
    seeds = stored(
        docs.mapInArrow(_seeds(inside, window, seed), f"{key}, seed long, stretch long, start int, n int"), "seeds"
    )
    shared = seeds.groupBy("seed").agg(F.min(place()).alias("lo"), F.max(place()).alias("hi")).where("lo < hi")
    seeds = stored(seeds.join(shared.select("seed"), "seed", "left_semi"), "shared-seeds")

    stretches = seeds.groupBy("seed", "stretch").agg(F.min(place()).alias("first"))
    several = stretches.groupBy("seed").agg((F.count("*") > 1).alias("several"))
    extended = seeds.join(stretches.join(several, "seed"), ["seed", "stretch"])
    copy = F.col("first") < place()
    extended = stored(
        extended.where(copy | F.col("several")).select("doc_id", "text_hash", "start", "n", copy.alias("copy")), "stretches"
    )

    asked = extended.where("NOT copy").groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "n")).alias("asked"))
    single = stored(
        docs.join(asked, ["doc_id", "text_hash"]).mapInArrow(_windows(inside, window), f"{key}, hash long, start int"),
        "windows",
    )
    first = single.groupBy("hash").agg(F.min(place()).alias("lo"), F.max(place()).alias("hi")).where("lo < hi")
    later = single.join(first, "hash").where(F.col("lo") < place()).select("doc_id", "text_hash", "start", F.lit(1).alias("n"))
    return (
        extended.where("copy").select("doc_id", "text_hash", "start", "n").union(later)
        .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    )


def merged(spans: pa.Scalar, window: int, items: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal covered runs of items as starts and stops."""
    step = np.zeros(items + 1, np.int64)
    if spans.is_valid and len(spans.values):
        start = spans.values.field("start").to_numpy()
        np.add.at(step, start, 1)
        np.add.at(step, start + spans.values.field("n").to_numpy() + window - 1, -1)
    covered = np.concatenate([[False], np.cumsum(step[:-1]) > 0, [False]])
    edge = np.flatnonzero(covered[1:] != covered[:-1])
    return edge[::2], edge[1::2]
