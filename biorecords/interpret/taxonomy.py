"""Taxon aspect: the record's scientific name matched to the backbone, with classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.functions.text import col_or_null, issues_of
from biorecords.operators.taxon_match import match_forms, with_canonical_form
from biorecords.session import materialize


def species_key(taxon: Column) -> Column:
    """The accepted species key of a taxon aspect: EXACT or FUZZY matches whose accepted row is a species."""
    last = F.get(taxon["classification"], F.size(taxon["classification"]) - 1)
    is_species = F.coalesce(last["rank"] == "SPECIES", F.lit(False))
    return F.when(taxon["matchType"].isin("EXACT", "FUZZY") & is_species, taxon["acceptedKey"])


def species_name(taxon: Column) -> Column:
    """Canonical name of the accepted species row, when `species_key` is set."""
    last = F.get(taxon["classification"], F.size(taxon["classification"]) - 1)
    return F.when(species_key(taxon).isNotNull(), last["name"])


def taxon_lookup(df: DataFrame, taxa: DataFrame, max_distance: int = 1) -> DataFrame:
    """`(_form, _match)`: the match of every distinct canonical form found in `df`."""
    # Distinct names first: so each is taken apart once, and joins that `df` has gained since its records were read are not run for it.
    names = materialize(df.select(col_or_null("scientificName", df.columns).alias("_name")).distinct())
    forms = with_canonical_form(names, "_name", "canonicalName")
    m = match_forms(forms, taxa, max_distance)
    return m.select(
        F.col("canonicalName").alias("_form"),
        F.struct("taxonKey", "acceptedKey", "matchedName", "rank", "matchType", "classification").alias("_match"),
    )


def taxon_struct(m, has_name):
    return F.struct(
        m["taxonKey"].alias("taxonKey"),
        m["acceptedKey"].alias("acceptedKey"),
        m["matchedName"].alias("canonicalName"),
        m["rank"].alias("rank"),
        F.when(has_name, m["matchType"]).alias("matchType"),
        F.when(
            has_name, F.coalesce(m["classification"], F.array().cast("array<struct<rank:string,name:string>>"))
        ).alias("classification"),
        issues_of(
            F.when(
                has_name & (m["matchType"] != "EXACT"), F.array(F.concat(F.lit("TAXON_MATCH_"), m["matchType"]))
            ).otherwise(F.array().cast("array<string>"))
        ).alias("issues"),
    )


def interpret_taxonomy(df: DataFrame, taxa: DataFrame, max_distance: int = 1, names_of: DataFrame | None = None) -> DataFrame:
    """Add a `taxon` struct column.

    The canonical form of `scientificName` is matched by exact, fuzzy and genus
    tiers; `acceptedKey` follows a synonym one step and `classification` is the
    accepted row's. Anything but EXACT adds `TAXON_MATCH_<matchType>`; a missing
    name leaves every field NULL and adds no issue.

    The matches of the distinct names are computed once, stored in the
    checkpoint folder and joined back by name. `names_of` names rows that have
    all names of `df` and are cheaper to read.
    """
    lookup = materialize(taxon_lookup(df if names_of is None else names_of, taxa, max_distance))
    staged = with_canonical_form(df.withColumn("_name", col_or_null("scientificName", df.columns)), "_name", "_form")
    joined = staged.join(lookup, "_form", "left")
    return joined.withColumn("taxon", taxon_struct(F.col("_match"), F.col("_form").isNotNull())).drop("_form", "_match", "_name")
