"""Reading the Parquet tables a load works from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OCCURRENCE = "occurrence_raw"
MEASUREMENT = "measurement_raw"
MULTIMEDIA = "multimedia_raw"
INDEXED_DOCS = "indexed_docs"
COUNTRIES = "country_polygons"
TAXA = "taxon_backbone"
VOCABULARY = "term_vocabulary"
UNITS = "measurement_units"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read `<base>/<name>.parquet`; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
