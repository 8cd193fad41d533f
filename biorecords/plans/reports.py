"""Data-quality and biodiversity reports over interpreted records.

Each is a few aggregations over the struct columns the interpreters add; the
partial aggregates combine map-side, so hot datasets, species or countries are
reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biorecords.functions.text import is_blank, strip
from biorecords.interpret.basic import BASIC_TERMS
from biorecords.interpret.taxonomy import species_key, species_name
from biorecords.operators.documents import document_json
from biorecords.operators.extensions import orphan_rows
from biorecords.operators.verbatim import raw_terms
from biorecords.plans import common as C
from biorecords.plans import loads as L
from biorecords.sources import tables as T
from biorecords.functions.text import snake_upper


def _species(df: DataFrame) -> DataFrame:
    return df.withColumn("_species", species_key(F.col("taxon")))


def _located_species(spark, base) -> DataFrame:
    recs = C.records_for(spark, base, "location", "taxon")
    d = _species(C.with_taxon(spark, base, C.with_location(spark, base, recs)))
    return C.narrow(d, "id", "dataset_key", "location", "taxon", "_species")


def dense_rank_desc(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """Competition rank (1, 1, 3) by descending `value`, without a single-partition window.

    The distinct values form a small table; a running count over it gives the
    rank of each value, which joins back to the rows.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.withColumn(out, (F.coalesce(F.sum("_k").over(w), F.lit(0)) + 1).cast("int")).drop("_k")
    return df.join(ranks, value)


def basis_of_record_summary(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_basic(spark, base, C.records_for(spark, base, "basic"))
    return d.groupBy(F.col("basic.basisOfRecord").alias("basisOfRecord")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.array_contains("basic.issues", "BASIS_OF_RECORD_INVALID").cast("long")).alias("invalid"),
    )


def issue_frequency(spark: SparkSession, base: str) -> DataFrame:
    d = L.measurement_aspects(spark, base)
    aspects = ["basic", "temporal", "location", "taxon", "multimedia", "measurement"]
    issues = F.array_distinct(F.concat(*[F.col(f"{a}.issues") for a in aspects]))
    per_doc = C.narrow(d, issues.alias("_issues"))
    total = per_doc.agg(F.count(F.lit(1)).alias("_total"))
    counts = per_doc.select(F.explode("_issues").alias("issue")).groupBy("issue").agg(
        F.count(F.lit(1)).alias("documents")
    )
    return counts.crossJoin(F.broadcast(total)).select(
        "issue", "documents", (F.col("documents") / F.col("_total")).alias("share")
    )


def dataset_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    raw = C.raw(spark, base)
    recs = C.records_for(spark, base, "basic", "temporal", "location", "taxon")
    d = _species(C.with_taxon(spark, base, C.with_location(spark, base, C.with_temporal(C.with_basic(spark, base, recs)))))
    any_issue = (
        (F.size("basic.issues") + F.size("temporal.issues") + F.size("location.issues") + F.size("taxon.issues")) > 0
    )
    per_rec = d.groupBy("dataset_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("location.latitude").alias("with_coordinates"),
        F.count("_species").alias("with_species"),
        F.count("temporal.eventStart").alias("with_event_date"),
        F.sum(any_issue.cast("long")).alias("with_issues"),
    )
    per_raw = raw.groupBy("dataset_key").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.sum(is_blank(F.col("id")).cast("long")).alias("blank_ids")
    )
    ids = raw.where(~is_blank(F.col("id"))).select("dataset_key", "id").distinct()
    dropped = ids.join(recs.select(F.col("id").alias("_rid")), F.col("id") == F.col("_rid"), "left_anti")
    per_drop = dropped.groupBy("dataset_key").agg(F.count(F.lit(1)).alias("dropped_ids"))
    out = per_raw.join(per_drop, "dataset_key", "left").join(per_rec, "dataset_key", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "dataset_key",
        "raw_rows",
        "blank_ids",
        F.coalesce("dropped_ids", zero).alias("dropped_ids"),
        F.coalesce("records", zero).alias("records"),
        F.coalesce("with_coordinates", zero).alias("with_coordinates"),
        F.coalesce("with_species", zero).alias("with_species"),
        F.coalesce("with_event_date", zero).alias("with_event_date"),
        F.coalesce("with_issues", zero).alias("with_issues"),
    )


def orphan_extension_rows(spark: SparkSession, base: str) -> DataFrame:
    return orphan_rows(
        C.raw(spark, base),
        {"measurement": C.table(spark, base, T.MEASUREMENT), "multimedia": C.table(spark, base, T.MULTIMEDIA)},
    )


def species_counts_by_country(spark: SparkSession, base: str) -> DataFrame:
    d = _located_species(spark, base).where(
        F.col("_species").isNotNull() & F.col("location.countryCode").isNotNull()
    )
    return d.groupBy(F.col("location.countryCode").alias("countryCode"), F.col("_species").alias("taxonKey")).agg(
        F.min(species_name(F.col("taxon"))).alias("canonicalName"), F.count(F.lit(1)).alias("records")
    )


def species_richness_by_country(spark: SparkSession, base: str) -> DataFrame:
    d = _located_species(spark, base).where(F.col("location.countryCode").isNotNull())
    return d.groupBy(F.col("location.countryCode").alias("countryCode")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("_species").alias("species")
    )


def occurrence_grid_counts(spark: SparkSession, base: str) -> DataFrame:
    d = _located_species(spark, base).where(
        F.col("location.latitude").isNotNull() & F.col("location.longitude").isNotNull()
    )
    return d.groupBy(
        F.floor("location.latitude").cast("int").alias("cell_lat"),
        F.floor("location.longitude").cast("int").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("records"), F.count_distinct("_species").alias("species"))


def _rank_name(rank: str):
    return F.get(F.filter("taxon.classification", lambda e: e["rank"] == rank), 0)["name"]


def yearly_counts_by_class(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_taxon(spark, base, C.with_temporal(C.records_for(spark, base, "temporal", "taxon")))
    d = C.narrow(d, F.col("temporal.year").alias("year"), _rank_name("CLASS").alias("class"), "taxon.taxonKey")
    d = d.where(F.col("year").isNotNull() & F.col("class").isNotNull() & F.col("taxonKey").isNotNull())
    return d.groupBy("year", "class").agg(F.count(F.lit(1)).alias("records"))


def name_match_summary(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_taxon(spark, base, C.records_for(spark, base, "taxon"))
    name = F.when(strip(F.col("scientificName")) != "", strip(F.col("scientificName")))
    return d.groupBy(F.col("taxon.matchType").alias("matchType")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct(name).alias("names")
    )


def unmatched_name_frequency(spark: SparkSession, base: str) -> DataFrame:
    from biorecords.operators.taxon_match import with_canonical_form

    d = C.with_taxon(spark, base, C.records_for(spark, base, "taxon")).where(F.col("taxon.matchType") == "NONE")
    d = with_canonical_form(d.select("scientificName"), "scientificName", "canonicalName")
    d = d.select("canonicalName", strip(F.col("scientificName")).alias("_n"))
    grouped = d.groupBy("canonicalName").agg(
        F.count(F.lit(1)).alias("records"), F.sort_array(F.collect_set("_n")).alias("spellings")
    )
    return dense_rank_desc(grouped, "records").select("canonicalName", "records", "spellings", "rank")


def synonym_usage(spark: SparkSession, base: str) -> DataFrame:
    taxa = C.table(spark, base, T.TAXA)
    d = C.with_taxon(spark, base, C.records_for(spark, base, "taxon")).select(F.col("taxon.taxonKey").alias("synonymKey"))
    counts = d.where(F.col("synonymKey").isNotNull()).groupBy("synonymKey").agg(F.count(F.lit(1)).alias("records"))
    syn = taxa.where(F.col("acceptedKey").isNotNull()).select(
        F.col("taxonKey").alias("synonymKey"), F.col("canonicalName").alias("synonymName"), "acceptedKey"
    )
    acc = taxa.select(F.col("taxonKey").alias("_ak"), F.col("canonicalName").alias("acceptedName"))
    out = counts.join(syn, "synonymKey").join(acc, F.col("acceptedKey") == F.col("_ak"), "left")
    return out.select("synonymKey", "synonymName", "acceptedKey", "acceptedName", "records")


def country_mismatch_pairs(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_location(spark, base, C.records_for(spark, base, "location"), keep_geocoded=True)
    d = C.narrow(d, "dataset_key", "location", "geocodedCountry").where(F.array_contains("location.issues", "COUNTRY_MISMATCH"))
    return d.groupBy(F.col("location.countryCode").alias("stated"), F.col("geocodedCountry").alias("geocoded")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("dataset_key").alias("datasets")
    )


def _items(df: DataFrame, aspect: str, *extra: str) -> DataFrame:
    return df.select("id", *extra, F.explode(f"{aspect}.items").alias("item"))


def measurement_type_summary(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_measurement(C.records_for(spark, base, "measurement"))
    it = _items(d, "measurement").select("id", C.norm_type(F.col("item.type")).alias("type"), "item.numericValue")
    return it.groupBy("type").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("id").alias("records"),
        F.count("numericValue").alias("numeric_items"),
        F.min("numericValue").alias("min_value"),
        F.max("numericValue").alias("max_value"),
        F.avg("numericValue").alias("mean_value"),
    )


def measurement_unit_variants(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_measurement(C.records_for(spark, base, "measurement"))
    it = _items(d, "measurement").where(F.col("item.unit").isNotNull())
    it = it.select(
        C.norm_type(F.col("item.type")).alias("type"),
        F.lower(strip(F.col("item.unit"))).alias("unit_norm"),
        strip(F.col("item.unit")).alias("_u"),
    )
    return it.groupBy("type", "unit_norm").agg(
        F.sort_array(F.collect_set("_u")).alias("spellings"), F.count(F.lit(1)).alias("items")
    )


def media_format_summary(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_multimedia(C.records_for(spark, base, "multimedia"))
    it = _items(d, "multimedia").select("id", "item.format", "item.type")
    return it.groupBy("format", "type").agg(F.count(F.lit(1)).alias("items"), F.count_distinct("id").alias("records"))


def shared_media_identifiers(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_multimedia(C.records_for(spark, base, "multimedia"))
    it = _items(d, "multimedia", "dataset_key").select("id", "dataset_key", "item.identifier")
    g = it.groupBy("identifier").agg(
        F.count_distinct("id").alias("records"), F.count_distinct("dataset_key").alias("datasets")
    )
    return g.where(F.col("records") >= 2)


def species_date_range(spark: SparkSession, base: str) -> DataFrame:
    d = _species(C.with_taxon(spark, base, C.with_temporal(C.records_for(spark, base, "temporal", "taxon"))))
    d = C.narrow(d, "_species", "temporal").where(F.col("_species").isNotNull() & F.col("temporal.eventStart").isNotNull())
    return d.groupBy(F.col("_species").alias("taxonKey")).agg(
        F.min("temporal.eventStart").alias("first_date"),
        F.max("temporal.eventEnd").alias("last_date"),
        F.count(F.lit(1)).alias("records"),
    )


def species_elevation_range(spark: SparkSession, base: str) -> DataFrame:
    d = _located_species(spark, base).where(F.col("_species").isNotNull() & F.col("location.elevation").isNotNull())
    return d.groupBy(F.col("_species").alias("taxonKey")).agg(
        F.min("location.elevation").alias("min_elevation"),
        F.max("location.elevation").alias("max_elevation"),
        F.count(F.lit(1)).alias("records"),
    )


def taxonomic_rollup_counts(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_taxon(spark, base, C.records_for(spark, base, "taxon")).where(F.size("taxon.classification") > 0)
    d = d.select(_rank_name("KINGDOM").alias("kingdom"), F.explode("taxon.classification").alias("e"))
    return d.groupBy(F.col("e.rank").alias("rank"), "kingdom", F.col("e.name").alias("name")).agg(
        F.count(F.lit(1)).alias("records")
    )


def date_precision_histogram(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_temporal(C.records_for(spark, base, "temporal"))
    century = (F.floor(F.year("temporal.eventStart") / 100) * 100).cast("int")
    return d.groupBy(F.col("temporal.precision").alias("precision"), century.alias("century")).agg(
        F.count(F.lit(1)).alias("records")
    )


def uncertainty_class_counts(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_location(spark, base, C.records_for(spark, base, "location"))
    u = F.col("location.uncertaintyMeters")
    cls = (
        F.when(u.isNull(), F.lit("none"))
        .when(u <= 10, F.lit("<=10"))
        .when(u <= 100, F.lit("<=100"))
        .when(u <= 1000, F.lit("<=1000"))
        .when(u <= 10000, F.lit("<=10000"))
        .otherwise(F.lit(">10000"))
    )
    return d.groupBy(cls.alias("class")).agg(
        F.count(F.lit(1)).alias("records"), F.count("location.latitude").alias("with_coordinates")
    )


def type_specimen_register(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_taxon(spark, base, C.with_basic(spark, base, C.records_for(spark, base, "basic", "taxon")))
    d = C.narrow(d, "id", "dataset_key", "basic", "taxon").where(F.col("basic.typeStatus").isNotNull())
    return d.select(
        "id",
        F.col("basic.typeStatus").alias("typeStatus"),
        F.col("taxon.taxonKey").alias("taxonKey"),
        F.col("taxon.canonicalName").alias("canonicalName"),
        F.col("taxon.matchType").alias("matchType"),
        "dataset_key",
    )


def introduced_species_by_country(spark: SparkSession, base: str) -> DataFrame:
    recs = C.records_for(spark, base, "basic", "temporal", "location", "taxon")
    d = C.with_temporal(C.with_basic(spark, base, recs))
    d = _species(C.with_taxon(spark, base, C.with_location(spark, base, d)))
    d = C.narrow(d, "_species", "temporal", "basic", "location").where(
        F.col("basic.establishmentMeans").isin("INTRODUCED", "NATURALISED", "INVASIVE")
        & F.col("_species").isNotNull()
        & F.col("location.countryCode").isNotNull()
    )
    return d.groupBy(F.col("location.countryCode").alias("countryCode"), F.col("_species").alias("taxonKey")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sort_array(F.collect_set("basic.establishmentMeans")).alias("means"),
        F.min("temporal.year").alias("first_year"),
    )


def sex_ratio_by_species(spark: SparkSession, base: str) -> DataFrame:
    d = _species(C.with_taxon(spark, base, C.with_basic(spark, base, C.records_for(spark, base, "basic", "taxon"))))
    d = C.narrow(d, "_species", "basic").where(F.col("_species").isNotNull() & F.col("basic.sex").isin("MALE", "FEMALE"))
    g = d.groupBy(F.col("_species").alias("taxonKey")).agg(
        F.sum((F.col("basic.sex") == "MALE").cast("long")).alias("males"),
        F.sum((F.col("basic.sex") == "FEMALE").cast("long")).alias("females"),
    )
    return g.withColumn("ratio", F.when(F.col("females") > 0, F.col("males") / F.col("females")))


def abundance_by_species_year(spark: SparkSession, base: str) -> DataFrame:
    d = _species(C.with_taxon(spark, base, C.with_temporal(C.with_basic(spark, base, C.records_for(spark, base, "basic", "temporal", "taxon")))))
    d = C.narrow(d, "_species", "temporal", "basic").where(
        F.col("_species").isNotNull() & F.col("temporal.year").isNotNull() & F.col("basic.individualCount").isNotNull()
    )
    return d.groupBy(F.col("_species").alias("taxonKey"), F.col("temporal.year").alias("year")).agg(
        F.sum(F.col("basic.individualCount").cast("long")).alias("individuals"), F.count(F.lit(1)).alias("records")
    )


def species_measurement_stats(spark: SparkSession, base: str) -> DataFrame:
    d = _species(C.with_taxon(spark, base, C.with_measurement(C.records_for(spark, base, "taxon", "measurement"))))
    d = C.narrow(d, "id", "_species", "measurement").where(F.col("_species").isNotNull())
    it = _items(d, "measurement", "_species").select(
        F.col("_species").alias("taxonKey"), C.norm_type(F.col("item.type")).alias("type"), "item.numericValue"
    )
    it = it.where(F.col("type").isNotNull() & F.col("numericValue").isNotNull())
    return it.groupBy("taxonKey", "type").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("numericValue").alias("mean"),
        F.stddev_samp("numericValue").alias("stddev"),
        F.min("numericValue").alias("min"),
        F.max("numericValue").alias("max"),
    )


def term_completeness_by_dataset(spark: SparkSession, base: str) -> DataFrame:
    recs = C.records(spark, base)
    terms = [t for t in raw_terms(recs) if t != "dataset_key"]
    filled = recs.groupBy("dataset_key").agg(F.count(F.lit(1)).alias("records"), *[F.count_if(~is_blank(F.col(t))).alias(t) for t in terms])
    long = filled.unpivot(["dataset_key", "records"], terms, "term", "filled")
    return long.select("dataset_key", "term", "records", "filled", (F.col("filled") / F.col("records")).alias("share"))


def invalid_term_values(spark: SparkSession, base: str) -> DataFrame:
    d = C.with_basic(spark, base, C.records_for(spark, base, "basic"))
    failed = [
        F.when(
            F.array_contains("basic.issues", f"{snake_upper(term)}_INVALID") & F.col(f"basic.{term}").isNull(),
            F.struct(F.lit(term).alias("field"), strip(F.col(term)).alias("value")),
        )
        for term in BASIC_TERMS
    ]
    u = d.select("dataset_key", F.explode(F.array_compact(F.array(*failed))).alias("failed")).select("dataset_key", "failed.*")
    return u.groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("dataset_key").alias("datasets")
    )


def document_size_by_dataset(spark: SparkSession, base: str) -> DataFrame:
    d = L.measurement_aspects(spark, base)
    docs = d.select("dataset_key", document_json(d).alias("json"))
    sized = docs.select("dataset_key", F.octet_length("json").cast("long").alias("bytes"))
    return sized.groupBy("dataset_key").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("bytes").alias("total_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.sum((F.col("bytes") > 5 * 1024 * 1024).cast("long")).alias("over_limit"),
    )


def cross_dataset_duplicates(spark: SparkSession, base: str) -> DataFrame:
    d = _species(C.with_taxon(spark, base, C.with_location(spark, base, C.with_temporal(C.records_for(spark, base, "temporal", "location", "taxon")))))
    d = C.narrow(d, "id", "dataset_key", "_species", "temporal", "location").where(
        F.col("_species").isNotNull()
        & (F.col("temporal.precision") == "DAY")
        & F.col("location.latitude").isNotNull()
        & F.col("location.longitude").isNotNull()
    )
    g = d.groupBy(
        F.col("_species").alias("taxonKey"),
        F.col("temporal.eventStart").alias("eventDate"),
        F.round("location.latitude", 3).alias("lat3"),
        F.round("location.longitude", 3).alias("lon3"),
    ).agg(
        F.count_distinct("dataset_key").alias("datasets"),
        F.count(F.lit(1)).alias("records"),
        F.sort_array(F.collect_list("id")).alias("ids"),
    )
    return g.where(F.col("datasets") >= 2)


def decimal_places(text: Column) -> Column:
    """Decimal places that a published real number needs in plain notation; trailing zeros need none."""
    parts = r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
    whole, fraction, exponent = (F.regexp_extract(text, parts, i) for i in (1, 2, 3))
    digits = F.concat(whole, fraction)
    significant = F.regexp_replace(digits, "0+$", "")
    # Held to a billion, beyond which a number is 0 or infinite anyway.
    shift = F.least(F.greatest(F.coalesce(exponent.try_cast("double"), F.lit(0.0)), F.lit(-1e9)), F.lit(1e9)).cast("bigint")
    places = F.length(fraction) - shift - F.length(digits) + F.length(significant)
    return F.when(significant == "", 0).otherwise(F.greatest(places, F.lit(0))).cast("int")


def coordinate_precision_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset, how many decimals the published coordinates carry: coarse or rounded points have few."""
    d = C.with_location(spark, base, C.records_for(spark, base, "location"))
    d = C.narrow(d, "dataset_key", "decimalLatitude", "decimalLongitude", "location.latitude").where("latitude IS NOT NULL")
    decimals = F.greatest(decimal_places(strip(F.col("decimalLatitude"))), decimal_places(strip(F.col("decimalLongitude"))))
    counts = d.groupBy("dataset_key", decimals.alias("decimals")).agg(F.count(F.lit(1)).alias("records"))
    return counts.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy("dataset_key")))


def measurement_unit_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Per measurement type and canonical unit, the items that convert to it and the range of converted values.

    A unit is looked up as written, else in lower case; items without a known unit have no canonical one.
    """
    row = F.struct("unit", "canonicalUnit", "factor", "offset")
    units = C.table(spark, base, T.UNITS)
    exact = units.groupBy(F.col("unit").alias("_unit")).agg(F.min(row).alias("_exact"))
    lower = units.groupBy(F.lower("unit").alias("_lower")).agg(F.min(row).alias("_any_case"))
    d = C.with_measurement(C.records_for(spark, base, "measurement"))
    it = _items(d, "measurement").select(C.norm_type(F.col("item.type")).alias("type"), "item.unit", "item.numericValue")
    it = it.join(exact, F.col("unit") == F.col("_unit"), "left").join(lower, F.lower("unit") == F.col("_lower"), "left")
    it = it.select("type", "numericValue", F.coalesce("_exact", "_any_case").alias("to"))
    value = F.col("numericValue") * F.col("to.factor") + F.col("to.offset")
    it = it.select("type", F.col("to.canonicalUnit").alias("canonical_unit"), F.when(F.abs(value) < float("inf"), value).alias("value"))
    return it.groupBy("type", "canonical_unit").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("value").alias("numeric_items"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def species_reporting_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per species and year, the share of visits to its known cells that found it, whatever the recording effort.

    A visit is a one-degree cell on a day with a sighting of any species. Visits
    are counted per cell and year before they meet the species of the cell.
    """
    recs = C.records_for(spark, base, "temporal", "location", "taxon")
    d = _species(C.with_taxon(spark, base, C.with_location(spark, base, C.with_temporal(recs))))
    d = C.narrow(d, "_species", "temporal.precision", "temporal.eventStart", "location.latitude", "location.longitude")
    d = d.where("_species IS NOT NULL AND precision = 'DAY' AND latitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)")
    cell = [F.floor("latitude").alias("cell_lat"), F.floor("longitude").alias("cell_lon")]
    seen = C.narrow(d.select(F.col("_species").alias("taxonKey"), *cell, "eventStart").distinct(), "*")
    year = F.year("eventStart").alias("year")
    visits = seen.select("cell_lat", "cell_lon", "eventStart").distinct().groupBy("cell_lat", "cell_lon", year).agg(F.count(F.lit(1)).alias("visits"))
    known = seen.select("taxonKey", "cell_lat", "cell_lon").distinct()
    expected = known.join(visits, ["cell_lat", "cell_lon"]).groupBy("taxonKey", "year").agg(F.sum("visits").alias("visits"))
    found = seen.groupBy("taxonKey", year).agg(F.count(F.lit(1)).alias("detections"))
    out = expected.join(found, ["taxonKey", "year"], "left").fillna(0, "detections")
    return out.withColumn("rate", F.col("detections") / F.col("visits"))
