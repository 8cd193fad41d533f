"""Jobs over the taxon backbone's links, and clustering of duplicate occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biorecords.interpret.taxonomy import species_key
from biorecords.operators.clusters import cluster_points
from biorecords.operators.taxon_graph import resolve_synonyms, subtree_counts, taxon_lineage as lineage_rows
from biorecords.plans import common as C
from biorecords.sources import tables as T

# Records of one species and day within this many degrees in latitude and longitude are linked.
LINK_DEGREES = 0.001


def synonym_chain_resolution(spark: SparkSession, base: str) -> DataFrame:
    C.prepare(spark)
    return resolve_synonyms(C.table(spark, base, T.TAXA))


def taxon_lineage(spark: SparkSession, base: str) -> DataFrame:
    C.prepare(spark)
    return lineage_rows(C.table(spark, base, T.TAXA))


def taxon_subtree_counts(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_taxon(spark, base, C.records_for(spark, base, "taxon"))
    attached = C.narrow(d, F.col("taxon.acceptedKey").alias("acceptedKey"))
    return subtree_counts(C.table(spark, base, T.TAXA), attached)


def duplicate_occurrence_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Records in clusters of two or more same-species, same-day records linked within 0.001 degrees."""
    recs = C.records_for(spark, base, "temporal", "location", "taxon")
    d = C.with_taxon(spark, base, C.with_location(spark, base, C.with_temporal(recs)))
    d = d.withColumn("_species", species_key(F.col("taxon")))
    cand = C.narrow(
        d,
        "id",
        "dataset_key",
        F.col("_species").alias("taxonKey"),
        F.col("temporal.eventStart").alias("eventDate"),
        F.col("temporal.precision").alias("precision"),
        F.col("location.latitude").alias("lat"),
        F.col("location.longitude").alias("lon"),
    ).where(
        F.col("taxonKey").isNotNull()
        & (F.col("precision") == "DAY")
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
    )
    labelled = cluster_points(cand, ["taxonKey", "eventDate"], "lat", "lon", LINK_DEGREES)
    with_ds = labelled.join(cand.select("id", "dataset_key"), "id")
    sizes = with_ds.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.count_distinct("dataset_key").alias("datasets")
    )
    return with_ds.join(sizes, "cluster_id").where(F.col("size") >= 2).select("id", "cluster_id", "size", "datasets")
