"""Inputs shared by the jobs in `biorecords.plans`: reading the tables and building interpreted records."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biorecords.functions.text import WS_CLASS, strip
from biorecords.interpret.basic import BASIC_TERMS, interpret_basic, vocabulary_lookup
from biorecords.interpret.location import interpret_location
from biorecords.interpret.measurement import interpret_measurement
from biorecords.interpret.multimedia import interpret_multimedia
from biorecords.interpret.taxonomy import interpret_taxonomy
from biorecords.interpret.temporal import interpret_temporal
from biorecords.operators.dedup import dedup_by_id
from biorecords.operators.extensions import attach_extensions
from biorecords.session import materialize
from biorecords.sources import tables as T

# Reference date for the DATE_UNLIKELY rule, fixed so reruns give the same documents.
AS_OF = _dt.date(2026, 7, 1)
# Time stamp given to documents loaded into an existing index.
LOAD_TS = _dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)
# Fuzzy name matching allows this many edits.
MAX_DISTANCE = 1
# Raw terms that each interpreter reads, beside its extension.
ASPECT_TERMS = {
    "basic": (*BASIC_TERMS, "individualCount"),
    "temporal": ("eventDate", "year", "month", "day", "dateIdentified", "modified"),
    "location": (
        "decimalLatitude", "decimalLongitude", "countryCode", "country", "minimumElevationInMeters",
        "maximumElevationInMeters", "minimumDepthInMeters", "maximumDepthInMeters", "coordinateUncertaintyInMeters",
    ),
    "taxon": ("scientificName",),
    "multimedia": ("associatedMedia",),
    "measurement": (),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings these plans rely on.

    The interpreters build wide projections over many aliases; Catalyst's
    constraint propagation grows combinatorially on such plans without ever
    pruning anything here, so it is switched off. Time zone handling does not
    depend on the session: hours and days are computed from epoch seconds.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    return spark


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return T.read_table(prepare(spark), base, name)


def raw(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, T.OCCURRENCE)


def _nested(spark: SparkSession, base: str, recs: DataFrame, extensions: tuple[str, ...]) -> DataFrame:
    tables = {"multimedia": T.MULTIMEDIA, "measurement": T.MEASUREMENT}
    return attach_extensions(recs, {name: table(spark, base, tables[name]) for name in extensions})


def records(spark: SparkSession, base: str, extensions: tuple[str, ...] = ()) -> DataFrame:
    """Duplicate-filtered occurrence records (default policy) with all terms and the named extensions nested."""
    return _nested(spark, base, dedup_by_id(raw(spark, base)), extensions)


def records_for(spark: SparkSession, base: str, *aspects: str) -> DataFrame:
    """Duplicate-filtered records with just the id, the dataset, and what the interpreters of `aspects` read."""
    terms = ["id", "dataset_key", *(t for a in aspects for t in ASPECT_TERMS[a])]
    recs = dedup_by_id(raw(spark, base))
    recs = recs.select(*[c for c in recs.columns if c in terms])
    # Stored once, with few columns: every interpreter and lookup of a report reads this copy.
    return materialize(_nested(spark, base, recs, tuple(a for a in ("multimedia", "measurement") if a in aspects)))


def with_basic(spark, base, df: DataFrame) -> DataFrame:
    return interpret_basic(df, lookup=vocabulary_lookup(table(spark, base, T.VOCABULARY)))


def with_temporal(df: DataFrame) -> DataFrame:
    return interpret_temporal(df, AS_OF)


def with_location(spark, base, df: DataFrame, keep_geocoded: bool = False) -> DataFrame:
    return interpret_location(df, table(spark, base, T.COUNTRIES), keep_geocoded=keep_geocoded)


def with_taxon(spark, base, df: DataFrame) -> DataFrame:
    return interpret_taxonomy(df, table(spark, base, T.TAXA), max_distance=MAX_DISTANCE)


def with_multimedia(df: DataFrame) -> DataFrame:
    return interpret_multimedia(df)


def with_measurement(df: DataFrame) -> DataFrame:
    return interpret_measurement(df)


def narrow(df: DataFrame, *cols) -> DataFrame:
    """Store just the columns a report needs and continue from that copy.

    A filter on an interpreted field would otherwise be pushed down through
    every staged projection of the interpreters, inlining each alias on the
    way; filtering the stored narrow copy keeps plans small.
    """
    return materialize(df.select(*cols))


def flatten_aspect(df: DataFrame, aspect: str, id_col: str = "id") -> DataFrame:
    """`(id, <aspect fields>...)` from an aspect struct column."""
    return df.select(id_col, f"{aspect}.*")


def norm_type(c: Column) -> Column:
    """Measurement type for grouping: trimmed, lower-cased, inner white space runs made one space."""
    t = F.lower(F.regexp_replace(strip(c), f"{WS_CLASS}+", " "))
    return F.when(t != "", t)
