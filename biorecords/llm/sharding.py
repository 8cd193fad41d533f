"""Cutting a shuffled corpus into shards that all have the mixture of the whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from biorecords.llm.storage import stored


def _rank(rows: DataFrame, groups: list[str], bucket: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 by `bucket`, then `order`.

    Buckets are ranked on their own and start behind the rows of the buckets before them, so a group of any
    size is spread over many tasks.
    """
    before = W.partitionBy(*groups).orderBy(bucket).rowsBetween(W.unboundedPreceding, -1)
    starts = rows.groupBy(*groups, bucket).count().withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    inner = F.row_number().over(W.partitionBy(*groups, bucket).orderBy(*order))
    ranked = rows.withColumn("inner", inner).join(starts.drop("count"), [*groups, bucket])
    return ranked.withColumn(name, F.col("start") + F.col("inner") - 1).drop("start", "inner", bucket)


def shard_by_mixture(docs: DataFrame, key: Column, source: Column, shards: int, seed: int = 0) -> DataFrame:
    """`docs` with `shard` (from 0) and `slot` (gapless from 0 in each shard).

    Rows are shuffled within their source by a seeded hash of `key`, interleaved by their relative rank in it,
    and cut into equal parts. Shard sizes differ by one row at most, and each shard has its share of every source,
    give or take a row or so. Null sources form one of their own. Rows with equal keys are neighbours in
    the order; name more columns in `key` where that matters. `docs` is read more than once, so pass a stored
    table, without columns that begin with an underscore.
    """
    rows = docs.withColumn("_key", F.xxhash64(F.lit(seed), key)).withColumn("_source", F.xxhash64(F.lit(seed), source))
    total = docs.count()
    # As many buckets as each then has rows.
    buckets = max(1, round(total**0.5))
    sizes = rows.groupBy("_source").agg(F.count("*").alias("_size"))
    rows = rows.withColumn("_bucket", F.pmod("_key", F.lit(buckets)))
    rows = _rank(rows, ["_source"], "_bucket", ["_key"], "_rank").join(sizes, "_source")
    rows = rows.withColumn("_place", (F.col("_rank") + 0.5) / F.col("_size"))
    rows = rows.withColumn("_all", F.lit(0)).withColumn("_bucket", F.floor(F.col("_place") * buckets))
    rows = _rank(rows, ["_all"], "_bucket", ["_place", "_source", "_rank"], "_at")
    rows = rows.withColumn("shard", F.expr(f"_at * {shards} div {max(1, total)}").cast("int"))
    rows = rows.withColumn("slot", F.expr(f"_at - (shard * {total}L + {shards - 1}) div {shards}"))
    return rows.drop("_key", "_source", "_rank", "_size", "_place", "_all", "_at")


def shard_documents(docs: DataFrame, shards: int = 40, seed: int = 0, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """`(doc_id, size, text_crc32, source, shard, slot)` for each row of `docs`.

    `size` is the UTF-8 length of the text plus 16 for the record around it; a null text counts as empty. The
    texts themselves stay where they are: only these columns are shuffled.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.col(source).alias("source"),
    )
    key = F.xxhash64("doc_id", "text_crc32", "size")
    return shard_by_mixture(stored(rows, "shard-rows"), key, F.col("source"), shards, seed)
