"""The headline count: unique occurrences and linked media rows per basis of record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biorecords.plans import common as C


def basis_of_record_media_counts(spark: SparkSession, base: str) -> DataFrame:
    """`(basisOfRecord, occurrences, media_rows)`: records after the duplicate filter, with their
    raw multimedia extension rows counted before any cleaning; NULL holds missing or invalid values."""
    recs = C.with_basic(spark, base, C.records_for(spark, base, "basic", "multimedia"))
    return recs.groupBy(F.col("basic.basisOfRecord").alias("basisOfRecord")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum(F.size("ext_multimedia")).cast("long").alias("media_rows")
    )
