"""Approximate counts, quantiles, heavy hitters and reproducible samples.

Sketches are merged from per-task partial states, so a hot group never has its
values gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biorecords.functions.text import is_blank, strip
from biorecords.interpret.taxonomy import species_key
from biorecords.plans import common as C
from biorecords.operators.documents import document_json
from biorecords.plans.pipelines import aspects
from biorecords.session import materialize
from biorecords.sources import tables as T

# HLL sketch sizes (log2 of buckets): relative standard error about 0.8% and 0.4%.
SPECIES_LG_K = 14
IDS_LG_K = 16


def approx_species_per_country(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_taxon(spark, base, C.with_location(spark, base, C.records_for(spark, base, "location", "taxon")))
    d = d.select(F.col("location.countryCode").alias("countryCode"), species_key(F.col("taxon")).alias("_s"))
    d = d.where(F.col("countryCode").isNotNull() & F.col("_s").isNotNull())
    return d.groupBy("countryCode").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_s", SPECIES_LG_K)).cast("double").alias("species_estimate")
    )


def approx_distinct_ids_per_dataset(spark: SparkSession, base: str) -> DataFrame:
    r = C.raw(spark, base)
    valid_id = F.when(~is_blank(F.col("id")), F.col("id"))
    return r.groupBy("dataset_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(valid_id, IDS_LG_K)), F.lit(0)).cast("double").alias(
            "ids_estimate"
        ),
    )


def approx_measurement_quantiles(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_measurement(C.records_for(spark, base, "measurement"))
    it = d.select(F.explode("measurement.items").alias("item")).select(
        C.norm_type(F.col("item.type")).alias("type"), F.col("item.numericValue").alias("v")
    )
    it = it.where(F.col("type").isNotNull() & F.col("v").isNotNull())
    g = it.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.5, 0.9, 0.99], 10000).alias("q")
    )
    return g.select("type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def _unit_interval(seed: int, key: F.Column) -> F.Column:
    h = F.xxhash64(F.lit(seed), key)
    return (F.abs(h % F.lit(1 << 53)) / F.lit(float(1 << 53))).alias("_u")


def stratified_sample(docs: DataFrame, stratum: str, per_stratum: int, seed: int, oversample: float = 3.0) -> DataFrame:
    """Exactly `min(per_stratum, m)` rows per stratum of `m` rows, each equally likely, reproducible by seed.

    Every row gets a pseudo-random key in [0, 1) from the seed and its id; the
    sample is the `per_stratum` smallest keys of each stratum. Rather than
    sorting whole strata, rows below a per-stratum key threshold (sized from
    the stratum's count so that it holds a few times `per_stratum` rows) are
    ranked; strata that came up short are retried with a larger threshold, in the
    end with all their rows. Rows without a stratum are not sampled.
    """
    keyed = docs.where(F.col(stratum).isNotNull()).withColumn("_u", _unit_interval(seed, F.col("id")))
    sizes = keyed.groupBy(stratum).agg(F.count(F.lit(1)).alias("_m"))
    w = Window.partitionBy(stratum).orderBy("_u", "id")
    factor = oversample
    result = None
    pending = sizes
    while True:
        thresholds = pending.withColumn("_t", F.least(F.lit(1.0), F.lit(factor * per_stratum) / F.col("_m")))
        cand = keyed.join(thresholds, stratum).where(F.col("_u") < F.col("_t"))
        picked = cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_stratum)
        got = picked.groupBy(stratum).agg(F.count(F.lit(1)).alias("_g"))
        full = materialize(thresholds.join(got, stratum, "left").where(
            F.coalesce(F.col("_g"), F.lit(0)) >= F.least(F.col("_m"), F.lit(per_stratum))
        ).select(stratum))
        done = picked.join(full, stratum, "left_semi").drop("_rn", "_t", "_m")
        result = done if result is None else result.unionByName(done)
        pending = materialize(pending.join(full, stratum, "left_anti"))
        if pending.isEmpty():
            break
        factor *= 4
    return result.drop("_u")


def stratified_document_sample(spark: SparkSession, base: str) -> DataFrame:
    """Serviceless documents of 100 records per dataset; only the sampled records are interpreted."""
    picked = materialize(stratified_sample(C.records_for(spark, base), "dataset_key", 100, seed=42)).select("id")
    raw = C.raw(spark, base).join(picked, "id", "left_semi")
    d = aspects(raw, {"multimedia": C.table(spark, base, T.MULTIMEDIA)}, C.table(spark, base, T.VOCABULARY), C.AS_OF)
    return d.select("id", "dataset_key", document_json(d).alias("json"))


def heavy_hitters(names: DataFrame, support: float = 0.01) -> DataFrame:
    """`(name, count_estimate, rank)` for names on more than three quarters of `support` of all rows.

    Counts are exact. A popular name is counted in each task before the shuffle.
    """
    counts = materialize(names.where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).cast("double").alias("count_estimate")))
    total = counts.agg(F.sum("count_estimate").alias("_n"))
    found = counts.crossJoin(F.broadcast(total)).where(F.col("count_estimate") > 0.75 * support * F.col("_n")).drop("_n")
    # At most 4 / (3 * support) names are left to rank.
    return found.withColumn("rank", F.row_number().over(Window.orderBy(F.col("count_estimate").desc(), "name")))


def heavy_hitter_names(spark: SparkSession, base: str) -> DataFrame:
    r = C.raw(spark, base)
    return heavy_hitters(r.select(strip(F.col("scientificName")).alias("name")))
