"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from biorecords.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def spread_by_weight(sources: DataFrame, total: float, limit: float) -> DataFrame:
    """`sources` with `target`: shares of `total` by `weight`, but `limit` times `source_size` at most.

    What a full source can't take goes to the others by their weights, until none is above its limit.
    """
    most, weight = F.lit(float(limit)) * F.col("source_size"), F.col("weight")
    level, n_full = 0.0, 0
    while True:
        full = most <= level * weight
        now = sources.agg(
            F.count_if(full).alias("n_full"), F.sum(F.when(full, most).otherwise(0.0)).alias("given"),
            F.sum(F.when(full, 0.0).otherwise(weight)).alias("weights"),
        ).first()
        if level and now.n_full == n_full or not now.weights:
            return sources.withColumn("target", F.least(most, level * weight))
        level, n_full = max(0.0, total - now.given) / now.weights, now.n_full


def _cuts(placed: DataFrame) -> DataFrame:
    """Where in the order of each source the words of its first documents come nearest to `rest`.

    Sizes are added up by bucket first. Only documents of the bucket in which the cut falls are then put in order.
    """
    order = W.partitionBy("key")
    upto = F.sum("words").over(order.orderBy("bucket"))
    buckets = placed.groupBy("key", "rest", "bucket").agg(F.sum("size").alias("words")).withColumn("upto", upto)
    edges = buckets.where("upto - words <= rest AND rest < upto").selectExpr("key", "bucket", "rest - upto + words AS left")
    inside = placed.join(edges, ["key", "bucket"]).groupBy("key", "bucket", "left", "place").agg(F.sum("size").alias("words"))
    inside = inside.withColumn("upto", F.sum("words").over(order.orderBy("place")))
    last = F.max(F.when(F.col("upto") - F.col("words") / 2 <= F.col("left"), F.col("place")))
    return inside.groupBy("key", F.col("bucket").alias("cut_bucket")).agg(last.alias("cut_place"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.5, limit: float = 2.0, length_power: float = 0.5, seed: int = 0,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """`(doc_id, source, size, source_size, target, copies, taken)`: how often a mix of all sources takes each document.

    The mix has `share` times the words of `docs`, dealt to the sources by `weights` (`source`, `weight`), but no more than
    `limit` times a source's own words; a source without a weight gets nothing. Every document of a source is taken
    as many whole times as its target holds the source. Pareto order sampling chooses those taken once more:
    documents are ranked by the odds of a random number over their own odds of inclusion, and the first are taken
    until the source's words come nearest to its target. Odds grow with a document's length to `length_power`, so that
    the last places, which decide how near that is, mostly fall to short documents.

    Random numbers are hashes of `seed`, id and text, so a rerun chooses the same rows. Rows equal in both are
    taken or left together. Null sources form one of their own; a null or wordless text has size 0 and is never taken.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.struct(F.col(source).alias("source")).alias("key"),
        F.regexp_count(body, F.lit(WORD)).cast("long").alias("size"), F.xxhash64(F.lit(seed), F.col(doc_id), body).alias("draw"),
    ), "mix-rows")
    given = weights.select(F.struct("source").alias("key"), F.col("weight").cast("double")).dropDuplicates(["key"])
    sizes = rows.groupBy("key").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n_docs"))
    sizes = stored(sizes.join(given, "key", "left").fillna(0.0, ["weight"]), "mix-sources")
    words, n_docs = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("n_docs"), F.lit(0))).first()
    targets = spread_by_weight(sizes, share * words, limit)
    targets = targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = stored(targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")

    # A random number strictly between 0 and 1, and its odds over those of the document, again as a share of 1.
    u = (F.shiftrightunsigned("draw", 12) + 0.5) / F.lit(2.0**52)
    odds = F.pow(F.col("size") * F.col("n_docs") / F.col("source_size"), F.lit(float(length_power)))
    place = F.when(F.col("size") > 0, u / (u + (1 - u) * odds))
    # As many buckets as each then has documents.
    bucket = F.floor(F.col("place") * max(1, round(n_docs**0.5)))
    placed = rows.join(targets, "key").withColumn("place", place).withColumn("bucket", bucket)
    cuts = stored(_cuts(placed.where("size > 0")), "mix-cuts")
    chosen = F.expr("bucket < cut_bucket OR (bucket = cut_bucket AND place <= cut_place)")
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(chosen, F.lit(False)).cast("long")).otherwise(0)
    mixed = placed.join(cuts, "key", "left").withColumn("copies", copies.cast("long"))
    return mixed.select("doc_id", "key.source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
