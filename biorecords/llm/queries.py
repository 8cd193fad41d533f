"""The corpus operators over a folder of Parquet tables: each takes `(spark, base)` and covers whole tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from biorecords.llm import ngram_model
from biorecords.llm.decontaminate import benchmark_overlap as overlap_with
from biorecords.llm.decontaminate import contaminated
from biorecords.llm.language import identify_language, learn_languages
from biorecords.llm.lines import remove_repeated_lines
from biorecords.llm.mixing import mix_sources
from biorecords.llm.near_duplicates import near_duplicates
from biorecords.llm.personal_data import BASE_KINDS, find_personal_data
from biorecords.llm.pieces import encode_and_verify, fit_encoder, read_pieces
from biorecords.llm.quality import quality_verdicts
from biorecords.llm.sharding import shard_documents
from biorecords.llm.storage import stored
from biorecords.llm.substrings import remove_repeated_passages
from biorecords.llm.vector_codes import encode_vectors, fit_codebooks
from biorecords.sources.tables import read_table


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def _fold(folds: int):
    """The part of the documents, of `folds` equal ones by a hash of doc_id, that a document is in."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def substring_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Words left in each document after passages of 50 words that an earlier document has are cut."""
    cut = remove_repeated_passages(_documents(spark, base))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")


def line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the runs of lines that occurred before."""
    cut = remove_repeated_lines(_documents(spark, base))
    return cut.select("row.doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are similar by 0.8 or more."""
    return near_duplicates(_documents(spark, base), size=4).drop("text_hash", "chosen")


def quality_filter(spark: SparkSession, base: str) -> DataFrame:
    """Counts over each document and whether it passes the limits of its language and source."""
    return quality_verdicts(_documents(spark, base)).withColumnRenamed("key", "doc_id")


def mixture_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in 40 shards that have equal numbers of rows and the same mixture of sources."""
    rows = shard_documents(_documents(spark, base), shards=40)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return rows.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "source")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Spans of personal data in each document: counts, a digest of the basic kinds, and all of them."""
    found = find_personal_data(_documents(spark, base))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")

    def counted(kind):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(k) for k in BASE_KINDS]
    basic = F.filter("spans", lambda x: x["kind"].isin(BASE_KINDS))
    digest = F.sha2(listed(basic), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listed(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))


def language_id(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learned from two thirds of them; the others are held out."""
    docs = _documents(spark, base)
    model = learn_languages(docs.where(_fold(3) != 1))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out")
    found = docs.select("doc_id", held_out, identify_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that stand in passages of 13 words from the benchmark, and the items these are from."""
    docs = _documents(spark, base)
    found = docs.select("doc_id", overlap_with(docs, read_table(spark, base, "benchmark")).alias("o"))
    items = F.sha2(F.array_join("o.items", ","), 256).alias("items_sha256")
    n_items = F.size("o.items").cast("long").alias("n_items")
    return found.select("doc_id", "o.n_words", "o.n_hit", n_items, items, contaminated(F.col("o")).alias("contaminated"), "o.longest_match")


def piece_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its exact text."""
    docs = _documents(spark, base)
    encoded = docs.select("doc_id", encode_and_verify(spark, fit_encoder(docs, read_pieces())).alias("e")).select("doc_id", "e.*")
    return encoded.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_pieces"), "ids", "exact")


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of each document under a backoff model learned from four fifths of them."""
    docs = _documents(spark, base)
    held_out = F.coalesce(_fold(5) == 1, F.lit(False)).alias("held_out")
    scores = ngram_model.score(docs, _fold(5) != 1, F.struct("doc_id", held_out))
    return scores.select("key.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes of 16 bytes for all vectors, their errors, and the errors added up for each label."""
    vectors = read_table(spark, base, "embeddings")
    codebooks = fit_codebooks(vectors, parts=16, entries=64, rounds=2)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stored(encode_vectors(vectors, codebooks, keys=("vec_id", "label")), "vector-codes")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    label = F.struct("label").alias("group")
    sums = coded.groupBy(label).agg(F.sum("error").alias("label_error"))
    rows = coded.select("vec_id", code.alias("code"), "error", label).join(sums, "group")
    return rows.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes that has half as many words again as the corpus."""
    docs = _documents(spark, base)
    place = F.row_number().over(W.orderBy(F.asc_nulls_last("source")))
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (place - 1) % 3 + 1).alias("weight"))
    return mix_sources(docs, weights, share=1.5, limit=2.0).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
