"""SentencePiece encoding and decoding with the pieces of a published model.

A text is cut before every space and around line breaks, which no piece crosses. For frequent cuts ("words")
the lattice is a table: all substrings are joined to the piece table, grouped by word and folded from left to
right, keeping the cheapest way to each place. Encoding looks words up; the others are folded in the task.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biorecords.llm.storage import stored
from biorecords.llm.tokens import BYTES, Lookup, Runs, ranges, raw_bytes, slices

_U = np.uint64

# Words with at least this share of all words are encoded once, by the table; there can be a million at most.
WORD_SHARE = 1e-6
# Longer words are folded where they occur.
WORD_BYTES = 48
# Words that are counted together before rare ones are left out.
COUNTED_WORDS = 4_000_000
# Words of WORD_BYTES at most whose pieces a task remembers.
REMEMBERED = 100_000


@dataclass
class PieceModel:
    """`costs` has the id and cost of each piece, with plain spaces; `texts` the bytes of each id."""

    costs: dict[str, tuple[int, int]]
    bytes_first: int
    byte_cost: int
    texts: list[bytes]

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.costs))

    @cached_property
    def edges(self) -> dict[str, tuple[tuple[int, ...], float]]:
        """Ids and cost of each piece, and endless cost for beginnings of pieces that are none themselves."""
        begun = {p[:k]: ((), math.inf) for p in self.costs for k in range(1, len(p))}
        return begun | {p: ((i,), c) for p, (i, c) in self.costs.items()}


def read_pieces(path: str | None = None) -> PieceModel:
    """Read a SentencePiece model file; by default `piece_bpe_32k.model` in the folder TOKENIZER_DIR.

    Costs are negative log-probabilities in thousandths. Files of merge rules have ranks instead, all whole
    numbers; by Zipf's law a piece of rank r costs log(r + 1). Characters without a piece are spelled in bytes.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    texts = [b""] * len(ids)
    scores = {}
    for i in ids:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            texts[i] = bytes([int(piece[1:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            piece = piece.replace("▁", " ")
            texts[i] = piece.encode()
            if model.get_score(i) > -1e8:
                scores[piece] = i, model.get_score(i)
    ranks = all(s == int(s) for _, s in scores.values())
    costs = {p: (i, round(1000 * (math.log(1 - s) if ranks else -s))) for p, (i, s) in scores.items()}
    return PieceModel(costs, model.piece_to_id("<0x00>"), max(c for _, c in costs.values()) + 10_000, texts)


def cheapest(word: str, model: PieceModel) -> list[int]:
    """The pieces of one word with the lowest sum of costs; among equals, with the longest last piece."""
    edges, n = model.edges, len(word)
    cost, back = [0] + [math.inf] * n, [(0, ())] * (n + 1)
    for start in range(n):
        so_far = cost[start]
        for stop in range(start + 1, n + 1):
            edge = edges.get(word[start:stop])
            if edge is None:
                break
            if so_far + edge[1] < cost[stop]:
                cost[stop] = so_far + edge[1]
                back[stop] = start, edge[0]
        if word[start] not in model.costs:
            spelled = word[start].encode()
            if so_far + model.byte_cost * len(spelled) < cost[start + 1]:
                cost[start + 1] = so_far + model.byte_cost * len(spelled)
                back[start + 1] = start, tuple(model.bytes_first + b for b in spelled)
    out, at = [], n
    while at:
        at, ids = back[at]
        out.append(ids)
    return [i for ids in reversed(out) for i in ids]


def _cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with a space before each text, where words begin (and the end), and the words' bounds by text."""
    data, offsets = raw_bytes(texts)
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], 32)
    offsets = offsets + np.append(0, np.cumsum(filled))
    line = data == 10
    begin = line | (data == 32)
    begin[1:] |= line[:-1]
    begin[offsets[:-1][filled]] = True
    start = np.flatnonzero(begin)
    return data, np.append(start, len(data)), np.searchsorted(start, offsets)


def _distinct(data: np.ndarray, start: np.ndarray, size: np.ndarray, hashes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each different word once: their bytes, sizes and hashes, and their numbers added up."""
    hashes, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    return data[ranges(start[first], size[first])], size[first], hashes, np.bincount(word, n, len(hashes)).astype(np.int64)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short words that make up WORD_SHARE of some millions of neighbouring words, with their numbers.

    Only the different words of each slice are held.
    """
    parts: list[tuple[np.ndarray, ...]] = []

    def counted() -> pa.RecordBatch:
        data, size, hashes, n = (np.concatenate(x) for x in zip(*parts))
        data, size, _, n = _distinct(data, np.cumsum(size) - size, size, hashes, n)
        keep = n >= WORD_SHARE * total
        chosen = data[ranges((np.cumsum(size) - size)[keep], size[keep])]
        offsets = np.append(0, np.cumsum(size[keep])).astype(np.int32)
        text = pa.Array.from_buffers(pa.string(), int(keep.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(chosen.tobytes())])
        return pa.RecordBatch.from_arrays([text, pa.array(n[keep])], names=["word", "n"])

    total = 0
    for rows in slices(batches):
        data, start, _ = _cut(rows["text"])
        size = np.diff(start)
        total += len(size)
        start, size = start[:-1][size <= WORD_BYTES], size[size <= WORD_BYTES]
        parts.append(_distinct(data, start, size, Runs(BYTES[data]).hashes(start, start + size), np.ones(len(size))))
        if total >= COUNTED_WORDS:
            yield counted()
            parts, total = [], 0
    if total:
        yield counted()


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """`(word, ids)` for each distinct `word`: the cheapest path through the lattice of its pieces."""
    spark = words.sparkSession
    rows = [(p, [i], c) for p, (i, c) in model.costs.items()]
    # The table is as large as the model file, whatever the corpus. Words stay in one place from here on.
    table = F.broadcast(spark.createDataFrame(rows, "piece string, ids array<int>, cost long"))
    words = words.select("word", F.length("word").alias("n")).where("n > 0").repartition("word")
    spans = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("start")).select(
        "word", "n", "start", F.explode(F.sequence(F.col("start") + 1, F.least("n", F.col("start") + model.longest))).alias("stop")
    )
    spans = spans.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("stop") - F.col("start")))
    code = F.hex(F.encode("piece", "UTF-8"))
    spelled = F.transform(
        F.sequence(F.lit(1), F.octet_length("piece")),
        lambda k: (F.conv(F.substring(code, 2 * k - 1, F.lit(2)), 16, 10).cast("int") + model.bytes_first),
    )
    edges = spans.join(table, "piece", "left").where("ids IS NOT NULL OR stop = start + 1").select(
        "word", "n", "start", "stop", F.coalesce("ids", spelled).alias("ids"),
        F.coalesce("cost", F.octet_length("piece") * F.lit(model.byte_cost).cast("long")).alias("cost"),
    )
    lattice = edges.groupBy("word", "n").agg(F.collect_list(F.struct("start", "stop", "ids", "cost")).alias("edges"))
    begin = F.array(F.struct(F.lit(0).cast("long").alias("cost"), F.lit(0).alias("start"), F.array().cast("array<int>").alias("ids")))

    def step(best: Column, place: Column) -> Column:
        ways = F.transform(
            F.filter("edges", lambda e: e["stop"] == place),
            lambda e: F.struct(
                (best[e["start"]]["cost"] + e["cost"]).alias("cost"), e["start"].alias("start"),
                F.concat(best[e["start"]]["ids"], e["ids"]).alias("ids"),
            ),
        )
        return F.concat(best, F.array(F.array_min(ways)))

    path = F.aggregate(F.sequence(F.lit(1), F.col("n")), begin, step, lambda best: F.element_at(best, -1)["ids"])
    return lattice.select("word", path.alias("ids"))


class Encoder:
    """Encodes texts with a table of frequent words and folds the others."""

    def __init__(self, model: PieceModel, words: pa.Array, ids: pa.ListArray):
        data, offsets = raw_bytes(words)
        self.model = model
        self.known = Lookup(Runs(BYTES[data]).hashes(offsets[:-1], offsets[1:]))
        self.ids = ids.flatten().to_numpy()
        self.size = np.diff(ids.offsets.to_numpy()).astype(np.int64)
        self.first = np.cumsum(self.size) - self.size
        self.remembered: dict[int, list[int]] = {}

    def _folded(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray, hashes: np.ndarray) -> list[list[int]]:
        if len(self.remembered) > REMEMBERED:
            self.remembered.clear()
        body, out = data.tobytes(), []
        for a, b, h in zip(start.tolist(), stop.tolist(), hashes.tolist()):
            ids = self.remembered.get(h)
            if ids is None:
                ids = cheapest(body[a:b].decode(), self.model)
                if b - a <= WORD_BYTES:
                    self.remembered[h] = ids
            out.append(ids)
        return out

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, start, bounds = _cut(texts)
        start, stop = start[:-1], start[1:]
        hashes = Runs(BYTES[data]).hashes(start, stop)
        at = self.known(hashes)
        rare = np.flatnonzero(at < 0)
        folded = self._folded(data, start[rare], stop[rare], hashes[rare])
        size = self.size[at] if len(self.size) else np.zeros(len(at), np.int64)
        size[rare] = [len(x) for x in folded]
        ends = np.cumsum(size)
        ids = np.empty(ends[-1] if len(ends) else 0, np.int32)
        common = at >= 0
        ids[ranges((ends - size)[common], size[common])] = self.ids[ranges(self.first[at[common]], size[common])]
        ids[ranges((ends - size)[rare], size[rare])] = [i for x in folded for i in x]
        offsets = np.append(0, ends)[bounds].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=texts.is_null())


def fit_encoder(docs: DataFrame, model: PieceModel, text: str = "text") -> Encoder:
    """Encode the frequent words of `docs`. Which words these are changes the speed only, never the pieces.

    Repeated rows count as often as they occur.
    """
    found = docs.select(F.col(text).alias("text")).mapInArrow(_frequent, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = stored(found, "words")
    total = found.agg(F.sum("n")).first()[0] or 0
    table = encode_words(found.where(F.col("n") >= WORD_SHARE * total), model).toArrow().combine_chunks()
    columns = [table[c].combine_chunks() if table.num_rows else pa.array([], t) for c, t in (("word", pa.string()), ("ids", pa.list_(pa.int32())))]
    return Encoder(model, *columns)


def encode(spark: SparkSession, encoder: Encoder, text: str | Column = "text") -> Column:
    """The piece ids of a text as an array column. A null text gives null, an empty one no pieces."""
    shared = spark.sparkContext.broadcast(encoder)

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in texts:
            yield pa.concat_arrays([shared.value.encode(rows["text"]) for rows in slices([pa.record_batch([array], names=["text"])])])

    return ids(text)


class Decoder:
    """Spells the texts of piece ids."""

    def __init__(self, model: PieceModel):
        self.size = np.array([len(t) for t in model.texts])
        self.first = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(model.texts), np.uint8)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        out = []
        for a in range(0, len(ids), 256):
            part = ids.slice(a, 256)
            flat = part.flatten().to_numpy()
            n = np.array([0 if x is None else x for x in part.value_lengths().to_pylist()], np.int64)
            body = self.data[ranges(self.first[flat], self.size[flat])].tobytes()
            ends = np.append(0, np.cumsum(self.size[flat]))[np.append(0, np.cumsum(n))].tolist()
            for start, stop, valid in zip(ends, ends[1:], part.is_valid().to_pylist()):
                out.append(body[start:stop].removeprefix(b" ").decode(errors="replace") if valid else None)
        return pa.array(out, pa.string())


def decode(spark: SparkSession, model: PieceModel, ids: str | Column = "ids") -> Column:
    """The text that an array of piece ids spells. Ids without text, such as marks of beginning and end, add none."""
    shared = spark.sparkContext.broadcast(Decoder(model))

    @F.arrow_udf("string")
    def text(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield shared.value.decode(array)

    return text(ids)


def encode_and_verify(spark: SparkSession, encoder: Encoder, text: str | Column = "text") -> Column:
    """`struct<ids, exact>`: the piece ids of a text, and whether they decode to that very text.

    Both directions run in one Python process per task, a slice of the texts at a time.
    """
    shared = spark.sparkContext.broadcast((encoder, Decoder(encoder.model)))

    @F.arrow_udf("ids array<int>, exact boolean")
    def verified(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = shared.value
        for array in texts:
            ids, exact = [], []
            for rows in slices([pa.record_batch([array], names=["text"])]):
                ids.append(encoder.encode(rows["text"]))
                same = pc.equal(decoder.decode(ids[-1]), rows["text"].cast(pa.string()))
                exact.append(pc.fill_null(same, True))
            yield pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(exact)], names=["ids", "exact"])

    return verified(text)
