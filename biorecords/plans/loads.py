"""Jobs over a base folder of tables: the index loads and the steps that make them up.

Every function takes `(spark, base)`, where `base` holds the Parquet tables,
and returns a DataFrame; nothing is collected. Jobs that write take a `target`;
without one they write to a new folder under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biorecords.functions.text import clean
from biorecords.operators import dedup as D
from biorecords.operators.documents import to_documents
from biorecords.operators.extensions import attach_extensions
from biorecords.operators.geocode import geocode_points as geocode_distinct_points
from biorecords.operators.merge import merge_by_id
from biorecords.operators.taxon_match import match_forms, with_canonical_form
from biorecords.operators.verbatim import verbatim_records as unpivot_terms
from biorecords.operators.verbatim import with_verbatim
from biorecords.functions.text import REAL_PATTERN
from biorecords.plans import common as C
from biorecords.plans.pipelines import aspects
from biorecords.session import run_dir
from biorecords.sinks.documents import (
    bulk_batches, read_documents, upsert_by_id, write_bulk, write_bulk_text, write_documents, write_upserted,
)
from biorecords.sources import tables as T

RAW_ORDER = (
    "id dataset_key ingested_at basisOfRecord sex lifeStage establishmentMeans typeStatus individualCount "
    "eventDate year month day dateIdentified modified decimalLatitude decimalLongitude countryCode country "
    "minimumElevationInMeters maximumElevationInMeters minimumDepthInMeters maximumDepthInMeters "
    "coordinateUncertaintyInMeters scientificName associatedMedia occurrenceRemarks"
).split()


def serviceless_aspects(spark, base) -> DataFrame:
    media = C.table(spark, base, T.MULTIMEDIA)
    return aspects(C.raw(spark, base), {"multimedia": media}, C.table(spark, base, T.VOCABULARY), C.AS_OF)


def standard_aspects(spark, base, *more: str) -> DataFrame:
    """The standard aspects of every unique record, and those of the extensions named in `more`."""
    extensions = {"multimedia": C.table(spark, base, T.MULTIMEDIA)} | {e: C.table(spark, base, f"{e}_raw") for e in more}
    vocab, countries, taxa = (C.table(spark, base, t) for t in (T.VOCABULARY, T.COUNTRIES, T.TAXA))
    return aspects(C.raw(spark, base), extensions, vocab, C.AS_OF, countries, taxa, C.MAX_DISTANCE)


def measurement_aspects(spark, base) -> DataFrame:
    return standard_aspects(spark, base, "measurement")


def _published(spark: SparkSession, documents: DataFrame, target: str | None, mode: str) -> DataFrame:
    """Write `documents` to the table `target`, or to a new one in the checkpoint folder, and read it back."""
    target = target or run_dir(spark, "documents")
    write_documents(documents, target, mode)
    return read_documents(spark, target)


def serviceless_index_load(spark: SparkSession, base: str, target: str | None = None, mode: str = "error") -> DataFrame:
    """One document per unique record with basic, temporal, multimedia and verbatim parts.

    Like the other loads, writes the documents to the table `target` and reads them back. An existing target is refused, unless
    `mode` is "overwrite": so a load that was stopped can be run again.
    """
    return _published(spark, to_documents(serviceless_aspects(spark, base)), target, mode)


def standard_index_load(spark: SparkSession, base: str, target: str | None = None, mode: str = "error") -> DataFrame:
    """Serviceless documents plus location and taxon resolved against polygons and backbone."""
    return _published(spark, to_documents(standard_aspects(spark, base)), target, mode)


def measurement_index_load(spark: SparkSession, base: str, target: str | None = None, mode: str = "error") -> DataFrame:
    """The full variant: standard documents plus the measurement object."""
    return _published(spark, to_documents(measurement_aspects(spark, base)), target, mode)


def incremental_index_upsert(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The existing index with the new load's documents replacing same-id ones, written to a new location."""
    target = target or run_dir(spark, "index")
    existing = C.table(spark, base, T.INDEXED_DOCS)
    write_upserted(upsert_by_id(existing, measurement_index_load(spark, base), C.LOAD_TS), target)
    return spark.read.parquet(target)


def bulk_request_export(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The full documents cut into bulk requests of at most 1000 documents and 5 MiB.

    The requests are stored as a table in `<target>/batches` and their bodies as text files in `<target>/bodies`.
    """
    target = target or run_dir(spark, "bulk")
    batches = bulk_batches(measurement_index_load(spark, base), "occurrence", max_docs=1000, max_bytes=5 * 1024 * 1024)
    write_bulk(batches, f"{target}/batches")
    stored = spark.read.parquet(f"{target}/batches")
    write_bulk_text(stored, f"{target}/bodies")
    return stored


def write_document_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the serviceless documents to a new table (refusing an existing one) and read it back."""
    return serviceless_index_load(spark, base)


def verbatim_records(spark: SparkSession, base: str) -> DataFrame:
    """`(id, term, value)` for every non-NULL raw term of every unique record."""
    return unpivot_terms(C.records(spark, base))


def _ordered(df: DataFrame, order) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in order])


def dedup_drop_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """One row per id whose copies all agree (earliest landing kept)."""
    order = [c for c in RAW_ORDER if c != "ingested_at"] + ["ingested_at"]
    return _ordered(D.dedup_by_id(C.raw(spark, base), "drop_conflicts"), order)


def dedup_keep_one(spark: SparkSession, base: str) -> DataFrame:
    """One row per id: the least copy when copies disagree."""
    return _ordered(D.dedup_by_id(C.raw(spark, base), "keep_one"), RAW_ORDER)


def dedup_drop_all(spark: SparkSession, base: str) -> DataFrame:
    """Only ids occurring exactly once."""
    return _ordered(D.dedup_by_id(C.raw(spark, base), "drop_all"), RAW_ORDER)


def latest_record_version(spark: SparkSession, base: str) -> DataFrame:
    """The most recently landed copy of each id."""
    return _ordered(D.latest_by_id(C.raw(spark, base)), RAW_ORDER)


def duplicate_id_audit(spark: SparkSession, base: str) -> DataFrame:
    """Ids on two or more rows, with copies, versions and the terms that differ."""
    return D.duplicate_audit(C.raw(spark, base))


def quarantine_rejected_records(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Every raw row the duplicate filter rejects, with BLANK_ID, CONFLICT or COPY.

    The rows are written to `<target>/rows` and their number for each reason to `<target>/reasons`.
    """
    target = target or run_dir(spark, "quarantine")
    _ordered(D.quarantine(C.raw(spark, base)), RAW_ORDER + ["reason"]).write.parquet(f"{target}/rows")
    rows = spark.read.parquet(f"{target}/rows")
    rows.groupBy("reason").agg(F.count("*").alias("rows")).write.parquet(f"{target}/reasons")
    return rows


def interpret_basic(spark: SparkSession, base: str) -> DataFrame:
    return C.flatten_aspect(C.with_basic(spark, base, C.records_for(spark, base, "basic")), "basic")


def interpret_temporal(spark: SparkSession, base: str) -> DataFrame:
    return C.flatten_aspect(C.with_temporal(C.records_for(spark, base, "temporal")), "temporal")


def interpret_location(spark: SparkSession, base: str) -> DataFrame:
    return C.flatten_aspect(C.with_location(spark, base, C.records_for(spark, base, "location")), "location")


def interpret_taxonomy(spark: SparkSession, base: str) -> DataFrame:
    return C.flatten_aspect(C.with_taxon(spark, base, C.records_for(spark, base, "taxon")), "taxon")


def interpret_multimedia(spark: SparkSession, base: str) -> DataFrame:
    return C.flatten_aspect(C.with_multimedia(C.records_for(spark, base, "multimedia")), "multimedia")


def interpret_measurement(spark: SparkSession, base: str) -> DataFrame:
    return C.flatten_aspect(C.with_measurement(C.records_for(spark, base, "measurement")), "measurement")


def attach_extensions_job(spark: SparkSession, base: str) -> DataFrame:
    """Each record's measurement and multimedia rows, nested and sorted."""
    recs = C.records_for(spark, base)
    out = attach_extensions(
        recs.select("id"),
        {"measurement": C.table(spark, base, T.MEASUREMENT), "multimedia": C.table(spark, base, T.MULTIMEDIA)},
    )
    return out.select("id", "ext_measurement", "ext_multimedia")


def merged_aspects(spark: SparkSession, base: str) -> DataFrame:
    """Aspect tables kept separately and merged by id: basic for records stating a basis of record,
    temporal for records with an event date, multimedia for records with at least one item."""
    recs = C.records_for(spark, base, "basic", "temporal", "multimedia")
    basic = C.with_basic(spark, base, recs).where(F.col("basisOfRecord").isNotNull()).select("id", "basic")
    temporal = C.with_temporal(recs).where(F.col("eventDate").isNotNull()).select("id", "temporal")
    media = C.with_multimedia(recs).where(F.size("multimedia.items") > 0).select("id", "multimedia")
    merged = merge_by_id({"basic": basic, "temporal": temporal, "multimedia": media})
    return merged.select("id", "basic", "temporal", "multimedia")


def merge_aspects_by_id(spark: SparkSession, base: str) -> DataFrame:
    return merged_aspects(spark, base)


def render_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents rendered from separately merged aspects plus each record's raw terms and media rows."""
    merged = merged_aspects(spark, base)
    recs = C.records(spark, base, ("multimedia",))
    verb = with_verbatim(recs, ["multimedia"]).select(F.col("id").alias("_vid"), "verbatim")
    joined = merged.join(verb, merged["id"] == verb["_vid"], "left").drop("_vid")
    return to_documents(joined)


def geocode_points(spark: SparkSession, base: str) -> DataFrame:
    """The containing country of every distinct valid, non-zero coordinate pair in the raw rows."""
    r = C.raw(spark, base)
    lat_s, lon_s = clean(F.col("decimalLatitude")), clean(F.col("decimalLongitude"))
    pts = (
        r.select(lat_s.alias("_a"), lon_s.alias("_o"))
        .where(F.col("_a").rlike(REAL_PATTERN) & F.col("_o").rlike(REAL_PATTERN))
        .select(F.col("_a").try_cast("double").alias("latitude"), F.col("_o").try_cast("double").alias("longitude"))
        .where(
            F.col("latitude").between(-90, 90)
            & F.col("longitude").between(-180, 180)
            & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
        )
    )
    return geocode_distinct_points(pts, C.table(spark, base, T.COUNTRIES))


def match_taxon_names(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct trimmed scientific name matched to the backbone."""
    names = C.raw(spark, base).select(clean(F.col("scientificName")).alias("scientificName")).where(
        F.col("scientificName").isNotNull()
    ).distinct()
    names = with_canonical_form(names, "scientificName", "canonicalName")
    matches = match_forms(names.select("canonicalName"), C.table(spark, base, T.TAXA), C.MAX_DISTANCE)
    out = names.join(matches, "canonicalName", "left")
    return out.select("scientificName", "canonicalName", "taxonKey", "acceptedKey", "matchType", "distance")
