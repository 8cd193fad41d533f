"""Measurement-or-fact aspect: typed items from the nested measurement extension rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.functions.dates import parse_span
from biorecords.functions.text import clean, extension_terms, issue_if, issues_of, once, real_of


def with_measurement(df: DataFrame, name: str = "measurement") -> DataFrame:
    """Add the measurement aspect struct from the nested `ext_measurement` rows, each of which is cleaned and parsed once."""
    if "ext_measurement" not in df.columns:
        raise ValueError("interpret_measurement needs an ext_measurement column; attach the extension first")
    term = extension_terms(df, "ext_measurement")
    cleaned = F.transform(
        F.col("ext_measurement"),
        lambda r: F.struct(
            clean(term(r, "measurementType")).alias("type"),
            clean(term(r, "measurementValue")).alias("value"),
            clean(term(r, "measurementUnit")).alias("unit"),
            clean(term(r, "measurementDeterminedDate")).alias("date"),
        ),
    )

    def parsed(x: Column) -> Column:
        return F.struct(
            x["type"].alias("type"),
            x["value"].alias("value"),
            x["unit"].alias("unit"),
            real_of(x["value"]).alias("numericValue"),
            parse_span(x["date"]).alias("date"),
        )

    def aspect(found: Column, kept: Column) -> Column:
        items = F.sort_array(
            F.transform(
                kept,
                lambda x: F.struct(
                    x["type"].alias("type"),
                    x["value"].alias("value"),
                    x["unit"].alias("unit"),
                    x["numericValue"].alias("numericValue"),
                    x["date"]["start"].alias("determinedDate"),
                ),
            )
        )
        empty = F.size(kept) < F.size(found)
        bad_date = F.exists(kept, lambda x: x["date"]["present"] & ~x["date"]["valid"])
        issues = issues_of(issue_if(empty, "MEASUREMENT_EMPTY"), issue_if(bad_date, "MEASUREMENT_DATE_INVALID"))
        return F.struct(items.alias("items"), issues.alias("issues"))

    def from_rows(found: Column) -> Column:
        filled = F.filter(found, lambda x: x["type"].isNotNull() | x["value"].isNotNull())
        return once(F.transform(filled, parsed), lambda kept: aspect(found, kept))

    return df.withColumn(name, once(cleaned, from_rows))


def interpret_measurement(df: DataFrame) -> DataFrame:
    """Add a `measurement` struct column.

    Type, value and unit are cleaned (case kept, units never converted);
    `numericValue` is set when the value is a plain real, a text value being a
    fact. Rows with neither type nor value are dropped with MEASUREMENT_EMPTY.
    The determination date is the first day covered (MEASUREMENT_DATE_INVALID
    when unusable). Repeats are kept and items sorted.
    """
    return with_measurement(df)
