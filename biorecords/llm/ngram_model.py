"""A backoff language model as a weighted automaton, learned from a corpus and run over texts.

Every run of one or two words that the corpus has is a state. From a state seen N times, a word that was seen n
times behind it has an arc with the probability (n + S * p) / (N + S), where p is the word's probability in the next
shorter state. Any other word takes the failure arc, with the weight S / (N + S), to that shorter state, and so on
down to the root, where every word has an arc. The probabilities behind each state sum to 1.

The automaton grows with the corpus, so no task holds it. Texts are dealt to blocks. A block asks for the counts of
its distinct n-grams, and says how often its own texts have them; each range of n-gram keys adds up what all blocks
say and answers with the sums. That is the part of the automaton that the block's texts walk through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from biorecords.llm.tokens import mix, signed, slices, words

_U = np.uint64

ORDER = 3
# S above: how many sightings the shorter state's opinion is worth.
STRENGTH = 16.0
# Bytes of text in a block on average. There are as many ranges of n-gram keys as there are blocks.
BLOCK_BYTES = 12_000_000
# Tokens that are turned into Python numbers at once.
STRETCH = 1 << 16

END = _U(0x5DEECE66D)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts, each text closed by END, and the number of tokens of each text."""
    found = words(texts, lower=True)
    return np.insert(found.hashes(), found.bounds[1:], END), found.counts + 1


def _grams(tokens: np.ndarray, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, the sorted keys of the distinct n-grams, the tokens at which one ends, and which one.

    `place` holds the place of each token in its text. Keys have 56 bits.
    """
    grams = tokens
    for k in range(ORDER):
        if k:
            grams = mix(np.append(_U(0), grams[:-1]) * _U(0x9E3779B97F4A7C15) + grams)
        ends = np.flatnonzero(place >= k)
        keys, at = np.unique(grams[ends] >> _U(8), return_inverse=True)
        yield keys, ends, at


def _block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of a block of texts, the place of each in its text, and the number of tokens of each text."""
    parts = [_tokens(rows["text"]) for rows in slices(iter(block.select(["text"]).to_batches()))]
    tokens, sizes = (np.concatenate(x) for x in zip(*parts))
    return tokens, np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes


def _pack(x: np.ndarray) -> bytes:
    """Whole numbers as bytes, those of equal weight together, as most of the high ones are 0."""
    return pa.compress(np.ascontiguousarray(x.astype(np.int64).view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, n * 8, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _by_range(keys: np.ndarray, n: np.ndarray, ranges: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Sorted keys and their counts, packed for each range of keys: its number, its size, steps between keys, counts."""
    cuts = np.searchsorted(keys, (np.arange(ranges + 1) * (2.0**56 / ranges)).astype(_U))
    for i in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[i], cuts[i + 1])
        yield int(i), int(cuts[i + 1] - cuts[i]), _pack(np.diff(keys[part], prepend=_U(0))), _pack(n[part])


def _received(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and counts of all rows of a range, and where each row ends."""
    sizes = rows["size"].to_pylist()
    keys = np.concatenate([np.cumsum(_unpack(x.as_py(), s)) for x, s in zip(rows["grams"], sizes)])
    return keys, np.concatenate([_unpack(x.as_py(), s) for x, s in zip(rows["n"], sizes)]), np.cumsum(sizes)


def _table(rows: list[tuple], names: str) -> pa.Table:
    types = [pa.binary() if x in ("grams", "n") else pa.int64() for x in names.split()]
    return pa.table([pa.array([row[i] for row in rows], t) for i, t in enumerate(types)], names=names.split())


def _list_words(ranges: int):
    """For each range of keys, the distinct words of a few texts and their counts."""

    def packed(held: list[np.ndarray]) -> list[pa.RecordBatch]:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return _table(list(_by_range(keys, n, ranges)), "range size grams n").to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for rows in slices(batches):
            held.append(_tokens(rows["text"])[0] >> _U(8))
            if sum(map(len, held)) >= BLOCK_BYTES // 4:
                yield from packed(held)
                held = []
        if held:
            yield from packed(held)

    return run


def _count_words(rows: pa.Table) -> pa.Table:
    """The number of words and of distinct words in a range of keys."""
    keys, n, _ = _received(rows)
    return pa.table({"total": [int(n.sum())], "distinct": [len(np.unique(keys))]})


def _ask(ranges: int):
    """For each length and range of keys, the distinct n-grams of a block and how often its learned texts have them."""

    def run(key: tuple, block: pa.Table) -> pa.Table:
        tokens, place, sizes = _block(block)
        learned = np.repeat(block["learned"].to_numpy(), sizes)
        rows = []
        for k, (keys, ends, at) in enumerate(_grams(tokens, place)):
            n = np.bincount(at[learned[ends]], minlength=len(keys))
            rows += [(key[0].as_py(), k, *row) for row in _by_range(keys, n, ranges)]
        return _table(rows, "block length range size grams n")

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """How often all learned texts have the n-grams that each block asks for."""
    keys, n, ends = _received(asked)
    _, at = np.unique(keys, return_inverse=True)
    total = np.bincount(at, weights=n).astype(np.int64)[at]
    answers = pa.array([_pack(x) for x in np.split(total, ends[:-1])], pa.binary())
    return asked.select(["block", "length", "range", "size"]).append_column("n", answers)


def _walk(p: np.ndarray, n: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The probability of each token, on a walk from the left through the automaton.

    `p` has the probabilities at the root, `n` the counts of the one, two and three words that end at each token.
    `one` and `two` are the counts of the states that the last word and the last two words lead to. An end leads
    back to the root, from which the next text starts.
    """
    out = np.empty(len(p))
    states = np.where(ends, 0, n[:2])
    one = two = 0
    for a in range(0, len(p), STRETCH):
        stretch = slice(a, a + STRETCH)
        found = []
        for root, pair, triple, next_one, next_two in zip(*(x[stretch].tolist() for x in (p, n[1], n[2], *states))):
            shorter = (pair + STRENGTH * root) / (one + STRENGTH)
            found.append((triple + STRENGTH * shorter) / (two + STRENGTH))
            one, two = next_one, next_two
        out[stretch] = found
    return out


def score(docs: DataFrame, learned: Column, key: str | Column = "doc_id", text: str = "text") -> DataFrame:
    """`(key, n_tokens, n_known, train_tokens, base_score, score)` for each row of `docs`.

    The automaton is learned from the rows for which `learned` is true, from every n-gram they have. Words are separated
    by ASCII white space, with ASCII letters in lower case; each text closes with an end token. Null texts count as empty,
    repeated rows count and are returned as often as they occur, and other columns are ignored.

    `score` is the automaton's base-10 log-probability of the text and its end, `base_score` that of single words alone,
    `n_known` the number of tokens that the learned texts have, and `train_tokens` the number of all their tokens.
    """
    rows = docs.select(
        (F.col(key) if isinstance(key, str) else key).alias("key"), F.col(text).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned")
    )
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    listed = rows.where("learned").select("text").mapInArrow(_list_words(blocks), "range long, size long, grams binary, n binary")
    counts = listed.groupBy("range").applyInArrow(_count_words, "total long, distinct long")
    total, distinct = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct")]).first()

    def walk(block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by([("length", "ascending"), ("range", "ascending")])
        counted = np.concatenate([_unpack(x.as_py(), s) for x, s in zip(answers["n"], answers["size"].to_pylist())])
        tokens, place, sizes = _block(block)
        n = np.zeros((ORDER, len(tokens)), np.int64)
        for k, (keys, ends, at) in enumerate(_grams(tokens, place)):
            n[k, ends] = counted[: len(keys)][at]
            counted = counted[len(keys) :]
        first = np.cumsum(sizes) - sizes
        root = (n[0] + 0.5) / (total + 0.5 * (distinct + 1))
        found = _walk(root, n, np.append(place[1:], 0) == 0)
        sums = [np.add.reduceat(x, first) for x in ((n[0] > 0).astype(np.int64), np.log10(root), np.log10(found))]
        return pa.table([block["key"], pa.array(sizes), *map(pa.array, sums)], names=["key", "n_tokens", "n_known", "base_score", "score"])

    # Both uses of the dealt texts read the same shuffle.
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)))
    asked = dealt.groupBy("block").applyInArrow(_ask(blocks), "block long, length long, range long, size long, grams binary, n binary")
    answers = asked.groupBy("length", "range").applyInArrow(_answer, "block long, length long, range long, size long, n binary")
    schema = StructType([rows.schema["key"], *StructType.fromDDL("n_tokens long, n_known long, base_score double, score double")])
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(walk, schema)
    return scored.select("key", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
