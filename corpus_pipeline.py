"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode the table `documents`.

Each stage takes `(spark, docs, base)` and works on all that the one before it kept; `base` is the folder of
Parquet tables. Stages before the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biorecords.llm.decontaminate import benchmark_overlap, contaminated
from biorecords.llm.lines import remove_repeated_lines
from biorecords.llm.near_duplicates import near_duplicates
from biorecords.llm.pieces import encode_and_verify, fit_encoder, read_pieces
from biorecords.llm.quality import quality_verdicts
from biorecords.llm.storage import stored
from biorecords.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality_verdicts(docs, F.struct("*")).where("kept").select("key.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without runs of lines that occurred before; those with no line left go."""
    cut = remove_repeated_lines(docs).where("n_removed = 0 OR n_removed < n_lines")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[F.when(F.col("n_removed") > 0, changed[c]).otherwise(F.col(f"row.{c}")).alias(c) if c in changed else f"row.{c}" for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its 5-word shingles."""
    chosen = near_duplicates(docs).where("chosen").select(F.col("doc_id").alias("chosen_id"), F.col("text_hash").alias("chosen_text"))
    text_hash = F.xxhash64("text")
    same = F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (text_hash == F.col("chosen_text"))
    return docs.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that take less than a twentieth of their words from the benchmark."""
    return docs.where(~contaminated(benchmark_overlap(docs, read_table(spark, base, "benchmark"))))


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its exact text."""
    encoder = fit_encoder(docs, read_pieces())
    encoded = docs.select("doc_id", "lang", "source", encode_and_verify(spark, encoder).alias("e"))
    return encoded.select("doc_id", "lang", "source", "e.ids", "e.exact")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table `documents`, each written before the next one reads it."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
