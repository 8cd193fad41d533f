"""Language identification with error-correcting output codes over byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.llm.tokens import raw_bytes, slices

# N-grams of this many bytes are hashed to this many features.
GRAM_BYTES, FEATURES = 3, 1 << 16
# Up to this many languages have a classifier for every way to split them in two; more get random splits.
MOST_EXHAUSTIVE, RANDOM_BITS = 7, 127
# Predictions with a lower score are flagged as ambiguous.
AMBIGUOUS = 0.2

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts, one after the other, and how many each text has."""
    data, offsets = raw_bytes(texts)
    data, length = _LETTERS[data].astype(np.uint32), np.diff(offsets)
    if len(data) < GRAM_BYTES:
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    inside = np.ones(len(data), bool)
    for k in range(1, GRAM_BYTES):
        ends = np.cumsum(length) - k
        inside[ends[length >= k]] = False
    n = np.maximum(length - GRAM_BYTES + 1, 0)
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)[inside[: len(code)]], n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features by language, summed over the whole partition."""
    totals: dict[str, np.ndarray] = {}
    for rows in slices(batches):
        grams, n = _grams(rows["text"])
        coded = rows["lang"].dictionary_encode()
        own = np.repeat(coded.indices.to_numpy(), n)
        for k, lang in enumerate(coded.dictionary.to_pylist()):
            counts = np.bincount(grams[own == k], minlength=FEATURES)
            totals[lang] = totals.get(lang, 0) + counts
    for lang, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(counts[at])], names=["lang", "feature", "n"]
        )


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """One row of +1 and -1 for each language; no column has equal signs only, and no two split alike."""
    if languages < 2:
        return np.zeros((languages, 0))
    if languages <= MOST_EXHAUSTIVE:
        splits = list(product([1, -1], repeat=languages - 1))[1:]
        return np.array([(1, *s) for s in splits]).T
    rng = np.random.default_rng(seed)
    drawn = rng.choice([-1, 1], (languages, 4 * RANDOM_BITS))
    drawn = rng.permutation(np.unique(drawn * drawn[0], axis=1), axis=1)
    return drawn[:, np.abs(drawn.sum(axis=0)) < languages][:, :RANDOM_BITS]


class LanguageModel:
    """A linear classifier for each bit of the codewords; its size depends on the number of languages only."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.codes = codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        up, down = self.codes > 0, self.codes < 0
        mean = lambda side: (side.T @ share) / np.maximum(side.sum(axis=0), 1)[:, None]
        self.weights = (np.log(mean(up)) - np.log(mean(down))).T.astype(np.float32)
        # What each language's own texts score on average, as seen from its side of the split.
        expected = (share @ self.weights) * self.codes
        self.scale = np.maximum(expected.mean(axis=0), 1e-9) if len(languages) else np.zeros(0)
        # A bit counts as much as it separates the language nearest to the border.
        self.trust = np.maximum(expected.min(axis=0), 0) if len(languages) else np.zeros(0)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        grams, n = _grams(texts)
        label, score = np.zeros(len(texts), np.int64), np.ones(len(texts))
        if len(self.languages) > 1:
            sums = np.zeros((len(texts), self.codes.shape[1]))
            filled = np.flatnonzero(n)
            if len(filled):
                sums[filled] = np.add.reduceat(self.weights[grams], (np.cumsum(n) - n)[filled], axis=0, dtype=np.float64)
            margin = sums / np.maximum(n, 1)[:, None] / self.scale
            loss = np.maximum(0, 1 - margin[:, None, :] * self.codes[None]) @ self.trust
            order = np.sort(loss, axis=1)
            label = loss.argmin(axis=1)
            score = np.where(order[:, 0] < order[:, 1], 1 - order[:, 0] / np.maximum(order[:, 1], 1e-12), 0.0)
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & bool(self.languages)
        names = np.array([*self.languages, "und"], object)[np.where(known, label, len(self.languages))]
        score = np.clip(np.where(known, score, 0.0), 0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score), pa.array(known & (score < AMBIGUOUS))], names=["lang", "score", "ambiguous"]
        )


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the classifiers on every row of `docs` that has a text and a language.

    The driver receives FEATURES counts for each language, however many documents there are.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counted = labelled.mapInArrow(_count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), FEATURES))
    counts[np.searchsorted(languages, table["lang"]) if languages else [], table["feature"]] = table["n"]
    return LanguageModel(languages, counts)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column `(lang, score, ambiguous)` for `docs`, from nothing but its text.

    Each classifier gives a margin for its bit; the language whose codeword loses least, with clear bits
    weighing more, is the prediction. `score` is 0 where the two best are equal and 1 where the best loses
    nothing. Null texts, texts without a letter, and all texts if no language was learned, are `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in texts:
            parts = [shared.value.predict(rows["text"]) for rows in slices([pa.record_batch([array], names=["text"])])]
            yield pa.concat_arrays(parts)

    return identify(F.col(text))
