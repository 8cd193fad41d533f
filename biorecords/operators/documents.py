"""Rendering merged aspects and the raw record as one JSON document per id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.functions.text import issues_of

# Aspects in the order they appear in a document.
ASPECT_ORDER = ("basic", "temporal", "location", "taxon", "multimedia", "measurement")


def document_struct(df: DataFrame, id_col: str = "id"):
    aspects = [a for a in ASPECT_ORDER if a in df.columns]
    issues = issues_of(*[F.col(a)["issues"] for a in aspects]) if aspects else F.array().cast("array<string>")
    fields = [F.col(id_col).alias("id"), *[F.col(a) for a in aspects], issues.alias("issues")]
    if "verbatim" in df.columns:
        fields.append(F.col("verbatim"))
    return F.struct(*fields)


def document_json(df: DataFrame, id_col: str = "id") -> Column:
    """The document of each row as JSON text.

    NULL fields are omitted, empty arrays kept and dates written as yyyy-MM-dd;
    rendering is `to_json` in the JVM.
    """
    return F.to_json(document_struct(df, id_col), {"dateFormat": "yyyy-MM-dd"})


def to_documents(df: DataFrame, id_col: str = "id") -> DataFrame:
    """`(id, json)`: top-level `id`, one object per aspect present, merged sorted issues, and `verbatim`."""
    return df.select(F.col(id_col).alias("id"), document_json(df, id_col).alias("json"))
