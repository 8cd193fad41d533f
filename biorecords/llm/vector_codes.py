"""Compression of vectors to short codes: each part of a vector becomes the number of the nearest entry in its codebook."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Components are held to this size in whole steps, so that all squared distances fit into 64 bits.
LARGEST = 1 << 20
# Points in a leaf of the tree over a batch's parts, and the size in numbers of the largest array made for a batch.
LEAF = 16
BATCH_NUMBERS = 1 << 23


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(finite & (F.size(vector) > 0))


def _steps(column: pa.Array, steps: int, parts: int) -> np.ndarray:
    """Vectors of equal length as whole steps, by part: (parts, vectors, width)."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(values * steps), -LARGEST, LARGEST).astype(np.int64)
    return np.ascontiguousarray(whole.reshape(len(column), parts, -1).transpose(1, 0, 2))


class Tree:
    """A balanced tree over the points of every part, with the bounding box and the sum of each node.

    Points are sorted along a space-filling curve, and each node covers a run of them. `low[k]` and `high[k]` hold
    the boxes of level k, from the root at 0 to the leaves. The last leaf repeats its last point, which counts once.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        parts, n, width = points.shape
        self.depth = max(0, (-(-n // leaf) - 1).bit_length())
        self.leaf, self.size = leaf, leaf << self.depth
        order = np.argsort(self._curve(points), axis=1, kind="stable")
        self.order = np.pad(order, ((0, 0), (0, self.size - n)), mode="edge")
        self.points = np.take_along_axis(points, self.order[..., None], 1)
        self.counts = (np.arange(self.size) < n).astype(np.int64)
        leaves = self.points.reshape(parts, -1, leaf, width)
        self.low, self.high = [leaves.min(2)], [leaves.max(2)]
        for _ in range(self.depth):
            self.low.insert(0, self.low[0].reshape(parts, -1, 2, width).min(2))
            self.high.insert(0, self.high[0].reshape(parts, -1, 2, width).max(2))
        self.sums = np.zeros((parts, self.size + 1, width), np.int64)
        np.cumsum(self.points * self.counts[:, None], axis=1, out=self.sums[:, 1:])

    @staticmethod
    def _curve(points: np.ndarray) -> np.ndarray:
        """Positions along a Z-order curve over the leading bits of each component."""
        low = points.min(axis=1, keepdims=True)
        axes = min(points.shape[2], 62)
        bits = min(8, 62 // axes)
        shift = max(0, int((points - low).max()).bit_length() - bits)
        cells, curve = (points - low) >> shift, np.zeros(points.shape[:2], np.int64)
        for bit in range(bits):
            for axis in range(axes):
                curve |= (cells[..., axis] >> bit & 1) << (bit * axes + axis)
        return curve


def nearest(points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The nearest entry to every point of each part, as runs of points in the order of their tree.

    Yields the tree over `points`, then arrays `(part, start, stop, entry)`. Both trees are walked together, from the
    roots down. A pair of nodes is dropped when even its nearest corners are farther apart than
    some other pair's farthest. A node with one entry left is assigned as a whole; leaves that keep several
    compare the exact distance of each point. Of equally near entries the lower index wins.
    """
    tree, other = Tree(points, LEAF), Tree(entries, 1)
    yield tree
    part = np.arange(len(points))
    node = here = np.zeros(len(points), np.int64)
    for level in range(max(tree.depth, other.depth) + 1):
        k, j = min(level, tree.depth), min(level, other.depth)
        if level:
            a = [0, 1] if level <= tree.depth else [0]
            b = [0, 1] if level <= other.depth else [0]
            grow = len(a) * len(b)
            part = np.repeat(part, grow)
            node = np.repeat(node, grow) * len(a) + np.tile(np.repeat(a, len(b)), len(node))
            here = np.repeat(here, grow) * len(b) + np.tile(np.tile(b, len(a)), len(here))
            order = np.argsort(part << 40 | node, kind="stable")
            part, node, here = part[order], node[order], here[order]
        low, high = tree.low[k][part, node], tree.high[k][part, node]
        below, above = other.low[j][part, here], other.high[j][part, here]
        least = np.square(np.maximum(0, np.maximum(below - high, low - above))).sum(1)
        most = np.square(np.maximum(high - below, above - low)).sum(1)
        groups = part << 40 | node
        first = np.flatnonzero(np.diff(groups, prepend=-1))
        sizes = np.diff(first, append=len(groups))
        keep = least <= np.repeat(np.minimum.reduceat(most, first), sizes)
        part, node, here, groups = part[keep], node[keep], here[keep], groups[keep]
        if j == other.depth:
            first = np.flatnonzero(np.diff(groups, prepend=-1))
            alone = np.repeat(np.diff(first, append=len(groups)) == 1, np.diff(first, append=len(groups)))
            span = tree.size >> k
            yield part[alone], node[alone] * span, (node[alone] + 1) * span, other.order[part[alone], here[alone]]
            part, node, here, groups = part[~alone], node[~alone], here[~alone], groups[~alone]
        if not len(part):
            return
    entry = other.order[part, here]
    away = np.square(tree.points.reshape(len(points), -1, LEAF, points.shape[2])[part, node] - entries[part, entry][:, None]).sum(2)
    first = np.flatnonzero(np.diff(groups, prepend=-1))
    best = np.minimum.reduceat(away * entries.shape[1] + entry[:, None], first) % entries.shape[1]
    start = (node[first] * LEAF)[:, None] + np.arange(LEAF)
    yield np.repeat(part[first], LEAF), start.ravel(), start.ravel() + 1, best.ravel()


def _batches(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, steps: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the rows that have vectors of the codebooks' length, with their parts."""
    rows = max(LEAF, BATCH_NUMBERS // max(1, codebooks.size))
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            piece = batch.slice(at, rows)
            yield piece, _steps(piece["vector"], steps, len(codebooks))


def _of_length(vectors: DataFrame, codebooks: np.ndarray, vector: str) -> DataFrame:
    return usable(vectors, vector).where(F.size(vector) == codebooks.shape[0] * codebooks.shape[2])


def fit_codebooks(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, steps: int = 256, vec_id: str = "vec_id", vector: str = "embedding"
) -> np.ndarray:
    """Codebooks (parts, entries, width) in whole steps of 1 / `steps`, by `rounds` of Lloyd's method over all vectors.

    Vectors are cut into `parts` equal parts. Entries start as the parts of the vectors with the smallest ids; null
    ids come last. In each round every task adds up the parts nearest to each entry, and entries become the mean of their parts,
    rounded down; one without parts stays. Only these sums pass through the driver: their number depends on the
    codebooks' size alone. Vectors with a missing or non-finite component, and those that differ in length from
    the first, are left out; no vectors at all give empty codebooks. Sums are exact, so results don't depend on partitions.
    """
    seeds = usable(vectors, vector).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    seeds = seeds.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).toArrow()["vector"].combine_chunks()
    if not len(seeds):
        return np.zeros((parts, 0, 0), np.int64)
    width = len(seeds[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    seeds = seeds.filter(pa.array([len(x) == width for x in seeds]))
    codebooks = _steps(seeds, steps, parts)
    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
            for _, points in _batches(batches, codebooks, steps):
                tree, *runs = nearest(points, codebooks)
                upto = np.concatenate([[0], np.cumsum(tree.counts)])
                for part, start, stop, entry in runs:
                    np.add.at(sums, (part, entry), tree.sums[part, stop] - tree.sums[part, start])
                    np.add.at(counts, (part, entry), upto[stop] - upto[start])
            part, entry = np.nonzero(counts)
            yield pa.record_batch({"part": part, "entry": entry, "n": counts[part, entry], "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

        found = _of_length(vectors, codebooks, vector).select(F.col(vector).alias("vector"))
        found = found.mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
        totals = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(codebooks.shape[2])]
        found = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).toPandas().to_numpy(np.int64)
        codebooks = codebooks.copy()
        codebooks[found[:, 0], found[:, 1]] = found[:, 3:] // found[:, 2:3]
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, steps: int = 256, keys: tuple[str, ...] = ("vec_id",), vector: str = "embedding") -> DataFrame:
    """`keys`, `codes` (the nearest entry's index for each part) and `error` (squared distance in steps) of each vector.

    Vectors that `fit_codebooks` leaves out have no row.
    """
    rows = _of_length(vectors, codebooks, vector).select(*keys, F.col(vector).alias("vector"))
    schema = rows.drop("vector").schema.add("codes", T.ArrayType(T.IntegerType())).add("error", "long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, points in _batches(batches, codebooks, steps):
            tree, *runs = nearest(points, codebooks)
            codes = np.zeros(points.shape[:2], np.int64)
            for part, start, stop, entry in runs:
                part, entry = np.repeat(part, stop - start), np.repeat(entry, stop - start)
                codes[part, tree.order[part, _ranges(start, stop)]] = entry
            error = np.square(points - np.take_along_axis(codebooks, codes[..., None], 1)).sum((0, 2))
            codes = pa.array(list(codes.T.astype(np.int32)), pa.list_(pa.int32()))
            yield pa.record_batch([*piece.columns[:-1], codes, pa.array(error)], [*piece.schema.names[:-1], "codes", "error"])

    return rows.mapInArrow(encode, schema)


def _ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    ends = np.cumsum(stop - start)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(stop - ends, stop - start)
