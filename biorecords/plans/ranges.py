"""Reports on where species occur: range sizes and isolated records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biorecords.interpret.location import coordinates
from biorecords.interpret.taxonomy import species_key
from biorecords.operators.isolation import isolated_points
from biorecords.operators.ranges import range_sizes
from biorecords.plans import common as C

# A record farther than this from all others of its species is worth a review.
ISOLATED_KM = 500.0


def species_points(spark: SparkSession, base: str) -> DataFrame:
    """`(id, taxonKey, lat, lon)` of unique records with a species and usable coordinates other than (0, 0)."""
    recs = C.records_for(spark, base, "location", "taxon")
    placed = C.with_taxon(spark, base, recs).withColumn("place", coordinates(recs))
    points = C.narrow(placed, "id", species_key(F.col("taxon")).alias("taxonKey"), "place.lat", "place.lon")
    return points.where("taxonKey IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)")


def species_range_size(spark: SparkSession, base: str) -> DataFrame:
    """Extent of occurrence and area of occupancy of each species, as extinction risk assessments define them."""
    return range_sizes(species_points(spark, base), "taxonKey", "lat", "lon")


def isolated_occurrences(spark: SparkSession, base: str) -> DataFrame:
    """Records more than 500 km from every other record of their species: often misidentified or misplaced ones."""
    return isolated_points(species_points(spark, base), "taxonKey", "lat", "lon", ISOLATED_KM)
